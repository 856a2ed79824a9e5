"""Process whole-file contents in chunks, so memory use does not depend on the decompressed size.

Spark has no built-in expression to decompress gzip or to get the byte offset of a line.
"""

import codecs
import sys
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20

# zlib copies the unused input after each gzip member, so keep compressed reads small.
_COMPRESSED_READ_BYTES = 1 << 13
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_LINE_OVERHEAD_BYTES = 64
_STATS_FIELDS = {
    "n_bytes": pa.int64(),
    "has_bom": pa.bool_(),
    "valid_utf8": pa.bool_(),
    **dict.fromkeys(("n_crlf", "n_lf", "n_cr"), pa.int64()),
}
_STATS_SCHEMA = "n_bytes long, has_bom boolean, valid_utf8 boolean, n_crlf long, n_lf long, n_cr long"


def _decompress_gzip(data: memoryview) -> Iterator[bytes]:
    pos = 0
    while True:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            compressed = (
                decompressor.unconsumed_tail
                or data[pos : (pos := min(pos + _COMPRESSED_READ_BYTES, len(data)))]
            )
            chunk = decompressor.decompress(compressed, CHUNK_BYTES)
            if not compressed and not chunk:
                raise zlib.error("the last member is cut short")
            yield chunk
        pos -= len(decompressor.unused_data)
        if pos == len(data):
            return


def iter_content_chunks(path: str, data: memoryview) -> Iterator[bytes]:
    """Yield a file's content in chunks, decompressing ``.gz`` files. A CRLF is never split.

    Raises:
        zlib.error: If a ``.gz`` file does not consist of one or more complete gzip members.
    """
    offsets = range(0, len(data), CHUNK_BYTES)
    raw_chunks = (bytes(data[offset : offset + CHUNK_BYTES]) for offset in offsets)
    trailing_cr = b""
    for chunk in _decompress_gzip(data) if path.endswith(".gz") else raw_chunks:
        chunk = trailing_cr + chunk
        trailing_cr = b"\r" if chunk.endswith(b"\r") else b""
        yield chunk.removesuffix(trailing_cr)
    yield trailing_cr


def _align_chunks_to_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Re-chunk a byte stream so that it is split only at line boundaries."""
    pending = []
    for chunk in chunks:
        if boundary := max(chunk.rfind(b"\n"), chunk.rfind(b"\r")) + 1:
            yield b"".join([*pending, chunk[:boundary]])
            pending = []
        pending.append(chunk[boundary:])
    yield b"".join(pending)


def iter_lines_with_offsets(
    path: str, data: memoryview
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield ``(offsets, lines)`` batches, with byte offsets into the decompressed content."""
    offset = 0
    for chunk in _align_chunks_to_lines(iter_content_chunks(path, data)):
        if not offset and chunk.startswith(codecs.BOM_UTF8):
            offset = len(codecs.BOM_UTF8)
            chunk = chunk.removeprefix(codecs.BOM_UTF8)
        *line_offsets, offset = accumulate(
            map(len, chunk.splitlines(keepends=True)), initial=offset
        )
        yield line_offsets, chunk.splitlines()


def _iter_files(
    paths: pa.Array, contents: pa.Array
) -> Iterator[tuple[str, memoryview]]:
    return zip(
        paths.to_pylist(), (memoryview(content.as_buffer()) for content in contents)
    )


def _iter_line_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_line_batch(
        batch: pa.RecordBatch, row_indices: list, offsets: list, lines: list
    ) -> pa.RecordBatch:
        return (
            batch.drop_columns("file_bytes")
            .take(pa.array(row_indices, pa.int64()))
            .append_column("position", pa.array(offsets, pa.int64()))
            .append_column("line", pa.array(lines, pa.binary()))
        )

    for batch in batches:
        row_indices, offsets, lines, buffered_bytes = [], [], [], 0
        for row_index, (path, data) in enumerate(
            _iter_files(batch["file_path"], batch["file_bytes"])
        ):
            try:
                for chunk_offsets, chunk_lines in iter_lines_with_offsets(path, data):
                    row_indices += [row_index] * len(chunk_lines)
                    offsets += chunk_offsets
                    lines += chunk_lines
                    buffered_bytes += sum(
                        map(len, chunk_lines)
                    ) + _LINE_OVERHEAD_BYTES * len(chunk_lines)
                    if buffered_bytes >= CHUNK_BYTES:
                        yield build_line_batch(batch, row_indices, offsets, lines)
                        row_indices, offsets, lines, buffered_bytes = [], [], [], 0
            except zlib.error as exc:
                raise ValueError(f"damaged gzip file: {path}") from exc
        yield build_line_batch(batch, row_indices, offsets, lines)


def explode_file_lines(files_df: DataFrame) -> DataFrame:
    """Explode the ``file_bytes`` of each ``file_path`` into one row per ``line``.

    Lines are split and decoded the same way as in the text file reader. ``position`` is the line's
    byte offset in the decompressed content. A corrupt gzip file fails the job.
    """
    schema = (
        files_df.drop("file_bytes").schema.add("position", "long").add("line", "binary")
    )
    lines_df = files_df.mapInArrow(_iter_line_batches, schema)
    return lines_df.withColumn("line", make_valid_utf8(col("line").cast("string")))


def _compute_file_stats(path: str, data: memoryview) -> tuple | None:
    decoder = codecs.getincrementaldecoder("utf-8")("ignore")
    prefix = b""
    n_bytes = 0
    n_valid_bytes = 0
    n_crlf = 0
    n_lf = 0
    n_cr = 0
    try:
        for chunk in iter_content_chunks(path, data):
            prefix += chunk[: len(codecs.BOM_UTF8) - len(prefix)]
            n_bytes += len(chunk)
            n_valid_bytes += len(decoder.decode(chunk).encode())
            n_crlf += chunk.count(b"\r\n")
            n_lf += chunk.count(b"\n")
            n_cr += chunk.count(b"\r")
    except zlib.error:
        return None
    line_ending_counts = (n_crlf, n_lf - n_crlf, n_cr - n_crlf)
    return (
        n_bytes,
        prefix == codecs.BOM_UTF8,
        n_valid_bytes == n_bytes,
        *line_ending_counts,
    )


def content_stats(path_col: str, content_col: str) -> Column:
    """Return a struct of a file's size, encoding and line-ending stats, or null if corrupt."""

    def compute_stats(paths: pa.Array, contents: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_file_stats(*file) for file in _iter_files(paths, contents)],
            pa.struct(_STATS_FIELDS),
        )

    return arrow_udf(compute_stats, _STATS_SCHEMA)(path_col, content_col)
