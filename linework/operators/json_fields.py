"""Discover the JSON fields in log lines.

Spark's JSON functions accept trailing text and duplicate keys and cannot traverse arbitrary
nesting, so lines are parsed in Python. Each task emits one row per field and Arrow batch.
"""

import json
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, timestamp_micros, unix_micros

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INVALID = ("", "invalid")
_TYPE_NAMES = {
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def _build_json_object(pairs: list[tuple[str, object]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("an object repeats a name")
    return members


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _strict_decoder() -> json.JSONDecoder:
    """Return a strict RFC 8259 decoder. Numbers decode to their text length, so any size works."""
    return json.JSONDecoder(
        object_pairs_hook=_build_json_object,
        parse_int=len,
        parse_float=len,
        parse_constant=_reject_constant,
    )


def _decode_deeply_nested(line: str) -> object:
    """Decode a line that is nested too deeply for the fast scanner, which uses the C stack."""
    decoder = _strict_decoder()
    original_limit = sys.getrecursionlimit()
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    sys.setrecursionlimit(original_limit + 2 * len(line))
    try:
        return decoder.decode(line)
    finally:
        sys.setrecursionlimit(original_limit)


def _fields(line: str, decoder: json.JSONDecoder) -> tuple[tuple[str, str], ...]:
    try:
        try:
            value = decoder.decode(line)
        except RecursionError:
            value = _decode_deeply_nested(line)
    except ValueError:
        value = None
    if not isinstance(value, dict):
        return (_INVALID,)
    fields, queue = [], [("", value)]
    for prefix, members in queue:
        for name, member in members.items():
            path = f"{prefix}/{name.replace('~', '~0').replace('/', '~1')}"
            fields.append((path, _TYPE_NAMES[type(member)]))
            if isinstance(member, dict):
                queue.append((path, member))
    return tuple(fields)


def _count_fields(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = _strict_decoder()
    for batch in batches:
        timestamps_by_schema = {}
        for line, landed_at in zip(
            batch["line"].to_pylist(), batch["landed"].to_numpy().tolist()
        ):
            timestamps_by_schema.setdefault(_fields(line, decoder), []).append(
                landed_at
            )
        timestamps_by_field = {}
        for fields, timestamps in timestamps_by_schema.items():
            for field in fields:
                timestamps_by_field.setdefault(field, []).extend(timestamps)
        rows = [
            (
                path.encode(errors="surrogatepass"),
                json_type,
                len(timestamps),
                min(timestamps),
                max(timestamps),
            )
            for (path, json_type), timestamps in timestamps_by_field.items()
        ]
        yield pa.record_batch(
            [*map(list, zip(*rows))], ["path", "kind", "n", "first", "last"]
        )


def discover_fields(lines: DataFrame) -> DataFrame:
    """Return ``n_lines``, ``first_landed`` and ``last_landed`` per ``field_path`` and ``json_type``.

    Paths are JSON Pointers. Objects are traversed to any depth, but arrays are not. Lines that are
    not exactly one JSON object without duplicate keys are reported with an empty path and the type
    ``invalid``.
    """
    timestamped = lines.select("line", unix_micros("landed_at").alias("landed"))
    return (
        timestamped.mapInArrow(
            _count_fields, "path binary, kind string, n long, first long, last long"
        )
        .groupBy(
            make_valid_utf8(col("path").cast("string")).alias("field_path"),
            col("kind").alias("json_type"),
        )
        .agg(
            F.sum("n").alias("n_lines"),
            timestamp_micros(F.min("first")).alias("first_landed"),
            timestamp_micros(F.max("last")).alias("last_landed"),
        )
    )
