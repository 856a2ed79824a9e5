"""NumPy helpers for processing ragged arrays within Spark tasks.

A ragged array is a flat array of values with ``offsets``: row ``i`` runs from ``offsets[i]`` up to
``offsets[i + 1]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every row."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that differ from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive positions that are equal in every column."""
    return np.diff(np.flatnonzero(run_starts(*columns)), append=len(columns[0]))


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``budget``. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes. The result is indexed by window start."""
    if width == 1:
        return hashes
    if len(hashes) < width:
        return hashes[:0]
    half_width = (width + 1) // 2
    half_hashes = window_hashes(hashes, half_width)
    return (
        splitmix64_finalize(half_hashes[: half_width - width] + np.uint64(width))
        + half_hashes[width - half_width :]
    )


def pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's records into one binary value to amortise Spark's per-row overhead."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * records.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(records).view(np.uint8))
    values = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, data]
    )
    return values.cast(pa.binary())


def unpack_records(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records and offsets of a column produced by :func:`pack_records`."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    records = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return records, (byte_offsets - byte_offsets[0]) // records.itemsize


def extract_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract each span as one binary value. Spans must be in ascending order and not overlap."""
    offsets = np.zeros(2 * len(starts) + 1, np.int64)
    offsets[1::2], offsets[2::2] = starts, ends
    return pack_records(values, offsets).take(np.arange(1, len(offsets), 2))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
