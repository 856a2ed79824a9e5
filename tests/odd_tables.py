"""Small edge-case test tables. All data is synthetic, including the corrupt records."""

import gzip
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG_MAX, LONG_MIN = 2**63 - 1, -(2**63)
BOM = "\ufeff"

FEEDS = [
    "a",
    "A",
    "",
    None,
    "007",
    "7",
    "x/y=%41 z",
    "~a",
    "__HIVE_DEFAULT_PARTITION__",
    "é",
]

TEXT_LINES = [
    *[
        "",
        " ",
        "\t\f",
        "to be or",
        "  not\tto be ",
        "To be,",
        "ta ta ta",
        "lonely",
        "10",
        "9",
        "B",
    ],
    *[
        "中文",
        "a\U0001f600",
        "～",
        "\U0001f600",
        "a\xa0b",
        "a\x0bb",
        "a\fb",
        "e\u0301 é",
        "a\x00b",
    ],
    *[
        "a\x01 a",
        "x\u2028y \x85",
        "tail \u2028",
        f"{BOM}first",
        f"{BOM}",
        f"{BOM}{BOM} x",
    ],
    *[
        "ERR-1 ERR-1 xERR-17y WARN-007",
        "err-1 WARN- ERR-١",
        '"quoted", back\\slash',
        "1.5 (ERR-",
    ],
    *[
        "01/02/2016 03/04/2016 05/06/2016",
        "101/02/2016 01/02/20161 99/99/0000\t ",
        "w" * 9000,
    ],
    None,
]
NUMBER_LINES = [
    *[
        "",
        " 4",
        "4 ",
        "5.0",
        "x",
        "+",
        "-",
        "1e3",
        "٣",
        "\\N",
        "4\u2028",
        "\x001",
        "--1",
        None,
    ],
    *["0", "-0", "+2", "007", "7", "0" * 40 + "8", "1", "-1", "10", "11", "12", "-3"],
    *map(
        str,
        [LONG_MAX, LONG_MAX - 1, LONG_MIN, LONG_MIN + 1, LONG_MAX + 1, LONG_MIN - 1],
    ),
]
COUNTER_LINES = [
    *[
        "count\t4",
        "length 26",
        " count  5 extra",
        "count\t0",
        "length\t-7",
        "length\t+9",
        "count",
    ],
    *[
        "Count\t3",
        "length\t1.5",
        "other\tx",
        "word\t4294967296",
        "word\t-1",
        f"{BOM}k\t1",
        "",
        " ",
    ],
    f"count\t{LONG_MAX + 1}",
    None,
]
SIDE_FILES = {
    "notice.txt": ["b", "", 'a "1"', "b", f"{BOM}z"],
    "stop_words.txt": ["to", " be\tor ", "", "to", "unused"],
    "phrases.txt": [
        "to be",
        "to be",
        "o b",
        "",
        " ",
        "1.5",
        "(ERR-",
        "\U0001f600",
        "ta ta",
        "q.*",
    ],
    "areas.txt": [
        "# code and name",
        "B1|Old",
        "B1|New|Town",
        "|Nowhere",
        "B2|",
        "",
        "X|Unused",
    ],
}
RAW_FILES = {
    "in/notes/mixed.txt": b"\xef\xbb\xbfa\r\nb\rc\n\nd\xff\ne",
    "in/notes/copy of (1) 100%+.txt": b"to be\r\r\n\n\r",
    "in/notes/empty.txt": b"",
    "in/notes/only-mark.txt": b"\xef\xbb\xbf",
    "in/notes/marks.txt": b"\xef\xbb\xbf\xef\xbb\xbfa\n\xef\xbb\xbfb\n",
    "in/notes/two.txt.gz": gzip.compress(b"one\ntw") + gzip.compress(b"o\n\xe4\xb8"),
    "in/notes/deeper/still/far.txt": b"far\n",
    "in/logs/sub/near.log": "x\u2028y\x85z\x0b\n".encode(),
    "in/logs/broken.log": b"\xed\xa0\x80 \xf0\x9f\x98\n\xc0\xaf\xe2\x82\r\n\xf4\x90\x80\x80",
    "in/logs/nothing.log.gz": gzip.compress(b""),
    "in/logs/_temporary/half.log": b"hidden\n",
    "in/logs/_k=v": b"hidden\n",
    "in/logs/.cut.log.gz": gzip.compress(b"cut short " * 50)[:-9],
    "in/logs/.padded.gz": gzip.compress(b"x") + b"\0\0",
    "in/logs/.zero.gz": b"",
    "in/.trash/plain.gz": b"not gzip",
    "top.txt": b"\n",
}


def record_lines(rng: random.Random) -> list[str | None]:
    timestamps = ["2015-03-09 14:02:51", "2015-05-31 23:59:59", "2014-12-01 00:00:00"]
    timestamps += ["2015-06-01 00:00:00", "1000-01-01 00:00:00", "2015-09-27 02:50:00"]
    invalid_timestamps = [
        "2015-02-29 10:00:00",
        "2015-03-09 24:00:00",
        "2015-03-09",
        "\\N",
        "x2015-019",
    ]
    column_values = [
        [*map(str, range(12)), "+3", "007", "x", ""],
        ["hot"] * 5 + ["AC1", "ac1", "é", "", "\\N"],
        ["2014-08-31", "2015-02-30", "2015-3-9", "0000-01-01", "", "\\N"],
        ["B1", "B2", "b1", "B1 ", "", "\\N"],
        ["data", "data", "voice", "Data", ""],
        ["5", "-20", "+7", "007", "0", "4294967296", "1.5", " 3", "", "\\N"],
        timestamps * 2 + invalid_timestamps,
    ]
    suffixes = [
        "",
        "",
        "",
        "|",
        "||",
        "|app",
        "|web|",
        "|kiosk",
        "|\\N",
        "|App",
        "|web|extra",
    ]
    lines = [
        "|".join(map(rng.choice, column_values)) + rng.choice(suffixes)
        for _ in range(400)
    ]
    return [
        *lines,
        "",
        "||",
        "2015-01",
        "3|2015-02-01|z",
        f"{BOM}|2015-01",
        "|||||||x",
        None,
    ]


def event_lines(rng: random.Random) -> list[str | None]:
    timestamps = [
        f"2016-06-01T{time}Z"
        for time in ("08:00:00", "08:30:00", "09:00:01", "23:59:59")
    ]
    timestamps += [
        "2016-06-05T00:00:00Z",
        "1969-12-31T23:59:59Z",
        "1000-01-01T00:00:00Z",
    ]
    invalid_timestamps = [
        "2016-02-30T00:00:00Z",
        "2016-06-01T23:59:60Z",
        "2016-06-01 08:00:00",
        "",
    ]
    ids = [f"e{i}" for i in range(120)]
    edge_case_ids = [
        "",
        "NOMatch",
        "E1",
        " e1",
        "tab\there",
        f"{BOM}e",
        "\U0001f600",
        "～",
        "a\u2028b",
    ]
    lines = []
    for _ in range(300):
        event = {
            "eventId": rng.choice(rng.choice([ids, ids, ids, ["hot"], edge_case_ids])),
            "parentId": rng.choice([*ids, "hot", "lost", ""]),
            "type": rng.choice(["view", "tap", ""]),
            "userId": rng.choice(["u1", "u1", "u2", ""]),
            "ts": rng.choice(timestamps * 2 + invalid_timestamps),
            "page": "/é",
        }
        fields = [
            f'"{name}":"{value}"'
            for name, value in event.items()
            if rng.random() < 0.92
        ]
        rng.shuffle(fields)
        for attempt in range(1, rng.choice([2, 2, 3])):
            lines.append("{" + ",".join([*fields, f'"try":{attempt}']) + "}")
    malformed_lines = [
        '{"eventId": "spaced"}',
        '{"eventId":7}',
        '{"eventId":"cut',
        '{"ev',
        "\tat x",
    ]
    return [
        *lines,
        *malformed_lines,
        'log "eventId":"p" "eventId":"q"',
        '{"eventId":"x\\"y"}',
        "",
        None,
    ]


def _make_line_table(
    rng: random.Random, lines: list, n_rows: int, base_timestamps: list[datetime]
) -> pa.Table:
    """Build a table containing every line, skewed toward the first, with some duplicate rows."""
    time_offsets = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(hours=1),
        timedelta(minutes=-30),
    ]
    lines = [*lines, *rng.choices(lines, k=n_rows), *[lines[0]] * (n_rows // 2)]
    rows = [
        {
            "file_id": rng.choice([1, 1, 1, -5, 10, 2**40 + 1]),
            "byte_offset": i * 30_011,
            "feed": rng.choice(FEEDS),
            "landed_at": rng.choice(base_timestamps) + rng.choice(time_offsets),
            "line": line,
        }
        for i, line in enumerate(rng.sample(lines, len(lines)))
    ]
    rows += rng.choices(rows, k=len(rows) // 5)
    return pa.Table.from_pylist(rng.sample(rows, len(rows)))


def write_tables(data_dir: Path, empty: bool = False) -> str:
    """Write each table as three Parquet files (one if ``empty``) and return the directory path."""
    rng = random.Random(7)
    june_dates = [datetime(2016, 6, day, tzinfo=UTC) for day in (1, 2, 6, 8, 11, 14)]
    month_starts = [datetime(2015, month, 1, tzinfo=UTC) for month in (1, 4, 9, 12)]
    side_rows = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in SIDE_FILES.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    tables = {
        "text_lines": _make_line_table(rng, TEXT_LINES, 100, june_dates),
        "number_lines": _make_line_table(rng, NUMBER_LINES[::-1], 200, june_dates),
        "counter_lines": _make_line_table(rng, COUNTER_LINES, 20, june_dates),
        "record_lines": _make_line_table(rng, record_lines(rng), 100, month_starts),
        "event_lines": _make_line_table(rng, event_lines(rng), 100, june_dates),
        "side_lines": pa.Table.from_pylist(side_rows),
        "raw_files": pa.table(
            {"file_path": [*RAW_FILES], "file_bytes": [*RAW_FILES.values()]}
        ),
        "old_output_lines": pa.table(
            {"line": [*TEXT_LINES[:-1], *rng.choices(TEXT_LINES[:-1], k=30)]}
        ),
        "new_output_lines": pa.table(
            {"line": [*TEXT_LINES[3:-1], *rng.choices(TEXT_LINES[:-1], k=30), "new"]}
        ),
        "documents": pa.table(
            {"text": [*TEXT_LINES, "two\r\nlines\n", "two\r\nlines\n"]}
        ),
    }
    for name, table in tables.items():
        (data_dir / f"{name}.parquet").mkdir()
        rows_per_file = 0 if empty else len(table) // 3 + 1
        for part in range(1 if empty else 3):
            path = data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(table.slice(part * rows_per_file, rows_per_file), path)
    return str(data_dir)
