"""A Bloom filter stored as a DataFrame, so that it can scale beyond a single machine.

The filter is blocked (Putze, Sanders and Singler, 2007): all bits for a key are in one 256-bit
block, and each block is a row. It is built with a grouped bitwise OR and probed with a join on the
block index. It uses about two bytes per key and has a false positive rate below 0.5%.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

FILTER_SCHEMA = (
    "n_blocks long, block long, bits_0 long, bits_1 long, bits_2 long, bits_3 long"
)

_WORD_COLUMNS = ("bits_0", "bits_1", "bits_2", "bits_3")
_KEYS_PER_BLOCK = 18


def _block_index(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return a mask per block word, setting two bits each chosen by six bits of a second hash."""
    second_hash = xxhash64(key, lit(1))

    def select_bit(index: int) -> Column:
        position = shiftright(second_hash, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), position)

    return {
        word: select_bit(2 * i).bitwiseOR(select_bit(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }


def build_filter(
    df: DataFrame, key: str, expected_keys: int | None = None
) -> DataFrame:
    """Build a Bloom filter on ``key``, estimating ``expected_keys`` in an extra pass if omitted."""
    if expected_keys is None:
        expected_keys = df.agg(approx_count_distinct(key)).first()[0]
    n_blocks = max(1, math.ceil(expected_keys / _KEYS_PER_BLOCK))
    return (
        df.groupBy(_block_index(key, n_blocks).alias("block"))
        .agg(*(bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()))
        .select(lit(n_blocks).cast("long").alias("n_blocks"), "block", *_WORD_COLUMNS)
    )


def probe_filter(df: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_seen``, which is true for all keys in the filter and for rare false positives."""
    first_block = bloom_filter.select("n_blocks").first()
    if first_block is None:
        return df.withColumn("maybe_seen", lit(False))
    all_bits_set = least(
        *(col(word).bitwiseAND(mask) == mask for word, mask in _bit_masks(key).items())
    )
    return (
        df.withColumn("block", _block_index(key, first_block.n_blocks))
        .join(bloom_filter, "block", "left")
        .select(*df.columns, coalesce(all_bits_set, lit(False)).alias("maybe_seen"))
    )
