"""Parse and aggregate key-value job output: the first token is the key, the second an integer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    get,
    lit,
    max_by,
    raise_error,
    try_divide,
    when,
)

from linework.functions.columns import with_pushdown_barrier
from linework.functions.numbers import exact_sum, try_parse_long
from linework.functions.text import tokens
from linework.operators.lengths import COUNT, LENGTH


def _parse_counter_lines(lines: DataFrame, keys: Sequence[str] | None) -> DataFrame:
    """Return the lines with a requested ``key``, adding an ``amount`` that is null if malformed."""
    key = get("_tokens", 0)
    return (
        lines.withColumn("_tokens", with_pushdown_barrier(tokens("line")))
        .filter(key.isNotNull() if keys is None else key.isin(list(keys)))
        .withColumns({"key": key, "amount": try_parse_long(get("_tokens", 1))})
        .drop("_tokens")
    )


def parse_counters(
    lines: DataFrame, keys: Sequence[str] | None = None, strict: bool = False
) -> DataFrame:
    """Replace ``line`` with ``key`` and ``amount``. Extra tokens and blank lines are ignored.

    Args:
        keys: The keys to keep; all by default.
        strict: Fail if a requested key has no integer value, instead of dropping the line.
    """
    parsed = _parse_counter_lines(lines, keys)
    if strict:
        parse_error = raise_error(
            format_string("no integer after the key: '%s'", "line")
        )
        return parsed.withColumn("amount", coalesce("amount", parse_error)).drop("line")
    return parsed.filter(col("amount").isNotNull()).drop("line")


def find_malformed_counters(
    lines: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Return each ``line`` that has a requested key but no integer after it."""
    return (
        _parse_counter_lines(lines, keys).filter(col("amount").isNull()).select("line")
    )


def sum_by_key(
    df: DataFrame, key: str = "key", amount_col: str = "amount"
) -> DataFrame:
    """The exact ``total`` of each key. A total beyond 64 bits fails the run."""
    return df.groupBy(key).agg(exact_sum(amount_col).alias("total"))


def compute_means_from_totals(
    lines: DataFrame, order_by: str, *group_cols: str
) -> DataFrame:
    """Compute ``item_count``, ``total_length`` and ``mean_length`` from stored length totals.

    If a key repeats within a group of ``group_cols``, its last value by ``order_by`` is used. A
    missing key counts as 0, and the mean is null if there are no items.
    """
    item_count, total_length = (
        coalesce(max_by("amount", when(col("key") == key, col(order_by))), lit(0))
        for key in (COUNT, LENGTH)
    )
    return (
        parse_counters(lines, [COUNT, LENGTH])
        .groupBy(*group_cols)
        .agg(item_count.alias("item_count"), total_length.alias("total_length"))
        .withColumn("mean_length", try_divide("total_length", "item_count"))
    )
