"""SentencePiece encoding and decoding, using a max-plus parallel scan for long documents.

A long document is split into fixed-size chunks regardless of piece boundaries. Each chunk yields
the transfer matrix between the pieces that could span its two boundaries. The matrices are combined
by :func:`linework.llm.maxplus.boundary_states`, and each chunk is then backtraced independently
between its entry and exit states on the best path. A document that fits in one chunk needs no scan
and is encoded without a shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    first,
    flatten,
    isnull,
    length,
    make_valid_utf8,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    when,
)

from linework.llm.arrays import slice_by_budget, list_sizes
from linework.llm.documents import folded, serialize_row, restore_columns
from linework.llm.lattice import (
    Lattice,
    TextChunk,
    min_block_size,
    build_unchunked_lattice,
)
from linework.llm.maxplus import MATRIX_TYPE, to_matrix_array, boundary_states
from linework.llm.skew import explode_range
from linework.llm.vocabulary import Vocabulary
from linework.llm.words import text_batches, make_text_udf
from linework.llm.workspace import Workspace

_TOKEN_BATCH_SIZE = 1 << 20
_CHUNK_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "start": pa.int32(), "end": pa.int32()}
)
_CHUNKS_TYPE = "array<struct<text: string, start: int, end: int>>"


def _encode_whole(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        ids = build_unchunked_lattice(vocabulary, batch["text"]).token_ids()
        lossless = pc.equal(
            vocabulary.decode(ids), batch["text"].fill_null("").cast(pa.binary())
        )
        yield pa.record_batch(
            {"row": batch["row"], "token_ids": ids, "lossless": lossless}
        )


def _split_into_chunks(texts: pa.Array, vocabulary: Vocabulary, size: int) -> pa.Array:
    def make_chunk(text: str, start: int) -> TextChunk:
        offset = max(start - vocabulary.longest, 0)
        end = min(start + size, len(text))
        return TextChunk(
            text[offset : end + vocabulary.longest], start - offset, end - offset
        )

    chunks = [
        [tuple(make_chunk(text, start)) for start in range(0, max(len(text), 1), size)]
        for text in vocabulary.normalised(texts)
    ]
    return pa.array(chunks, pa.list_(_CHUNK_ARROW_TYPE))


def _encode_long_documents(
    long_docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int
) -> DataFrame:
    def build_lattice(*chunk_cols: pa.Array) -> Lattice:
        return Lattice(
            vocabulary,
            [*map(TextChunk, *(column.to_pylist() for column in chunk_cols))],
        )

    def compute_transfer_matrices(*chunk_cols: pa.Array) -> pa.Array:
        return to_matrix_array(build_lattice(*chunk_cols).transfer_matrices())

    def backtrace(*columns: pa.Array) -> pa.Array:
        *chunk_cols, entries, exits = columns
        return build_lattice(*chunk_cols).token_ids(
            [*zip(entries.to_pylist(), exits.to_pylist())]
        )

    split_udf = make_text_udf(
        partial(_split_into_chunks, vocabulary=vocabulary, size=chunk_chars),
        _CHUNKS_TYPE,
    )
    # Duplicate rows are counted and encoded once. Only the first chunk carries the other columns.
    doc_metadata = when(col("part") == 0, struct("row", "digest"))
    chunks = (
        long_docs.select(
            "row", sha2("text", 256).alias("digest"), split_udf("text").alias("chunks")
        )
        .withColumn("sequence", sha2(concat("digest", serialize_row()), 256))
        .select(
            "sequence", "row", "digest", posexplode("chunks").alias("part", "chunk")
        )
        .groupBy("sequence", "part")
        .agg(
            first("chunk").alias("chunk"),
            first(doc_metadata).alias("head"),
            count("*").alias("n"),
        )
        .select("sequence", "part", "head", "n", "chunk.*")
        .withColumn(
            "matrix",
            make_text_udf(compute_transfer_matrices, MATRIX_TYPE)(*TextChunk._fields),
        )
    )
    with Workspace() as workspace:
        chunks = workspace.store(chunks, lasting=True, n_parts=F.max("part") + 1)
        states = boundary_states(chunks.rows, chunks.seen["n_parts"] or 0)
        states = workspace.join_side(states, lasting=True)

    ids = make_text_udf(backtrace, "array<int>")(*TextChunk._fields, "entry", "exit")
    ordered_ids = flatten(sort_array(collect_list(struct("part", "ids")))["ids"])
    lossless = sha2(decode_tokens("token_ids", vocabulary), 256) == col("head.digest")
    return (
        chunks.rows.join(states, ["sequence", "part"])
        .select("sequence", "part", "head", "n", ids.alias("ids"))
        .repartition("sequence")
        .groupBy("sequence", "n")
        .agg(
            first("head", ignorenulls=True).alias("head"),
            ordered_ids.alias("token_ids"),
        )
        .withColumn("lossless", lossless)
        .withColumn("copy", explode_range(col("n")))
        .select("head.row", "token_ids", "lossless")
    )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = 32768
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and a ``lossless`` flag for whether it round-trips.

    No start or end token is added. Encoding is lossy if the model normalises the text or lacks one
    of its characters, or if the text contains U+2581, which SentencePiece treats as a space. Null
    and empty texts both encode to no tokens. Each input row produces one output row, regardless of
    ids or duplicates, and empty input produces empty output.

    Args:
        chunk_chars: Longer texts are split into chunks of this length and distributed across tasks.
    """
    if chunk_chars < min_block_size(vocabulary):
        raise ValueError(
            f"a chunk holds at least {min_block_size(vocabulary)} characters"
        )
    packed_docs = folded(docs)
    text = make_valid_utf8("text").alias("text")
    # Check the byte length first: it is cheap and rules out almost all texts.
    is_long = (octet_length("text") > chunk_chars) & (length("text") > chunk_chars)
    long_docs = packed_docs.filter(is_long).select("row", text)
    short_docs = packed_docs.filter(~is_long | isnull("text")).select("row", text)

    schema = short_docs.select(
        "row", array().cast("array<int>").alias("token_ids")
    ).schema
    encode = partial(_encode_whole, vocabulary=vocabulary)
    encoded = short_docs.mapInArrow(
        encode, schema.add("lossless", "boolean").toNullable()
    )
    encoded = encoded.unionByName(
        _encode_long_documents(long_docs, vocabulary, chunk_chars)
    )
    new_columns = {name: col(name) for name in ("token_ids", "lossless")}
    return restore_columns(encoded, docs.drop("text").columns, **new_columns)


def decode_tokens(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Start and end tokens are skipped, null or out-of-range ids decode as the unknown token, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode(ids: pa.Array) -> pa.Array:
        slices = slice_by_budget(list_sizes(ids), _TOKEN_BATCH_SIZE)
        texts = pa.concat_arrays(
            [vocabulary.decode(ids[batch_slice]) for batch_slice in slices]
        )
        return pc.if_else(ids.is_valid(), texts, None)

    return make_valid_utf8(arrow_udf(decode, "binary")(token_ids).cast("string"))
