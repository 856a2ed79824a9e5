"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, plus some that need escaping.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "alone",
    "size",
    "kept",
    "repeats",
    "bits",
    "salt",
    "a.b",
    "back`tick",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "Two WORDS",
    "no\xa0break and\x85next É é 😀 漢字 \x00 end\r\nsecond line\n\n",
    "x" * 5000,
    "again " * 400,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 2000
) -> list[str]:
    """Generate random words with a long-tailed frequency distribution."""
    return [f"w{int(vocabulary ** rng.random())}ord" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"e{rng.randrange(40)}"] * rng.randint(0, 1)
    return words


def documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` rows, coalesced to three partitions."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array([(*row, "web")[2] for row in rows], pa.string()),
    }
    if clashing:
        columns |= {
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
        # Include a map column, which Spark can neither hash nor compare.
        columns["tags"] = pa.array(
            [[("a", 1)]] * len(rows), pa.map_(pa.string(), pa.int32())
        )
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_rows_with_edge_cases(texts: list[str | None]) -> list[tuple]:
    """Enumerate ``texts`` and the edge cases, then add a duplicate row, reused ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under the same id"),
        (None, texts[2]),
        (None, None),
    ]


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted((tuple(row) for row in rows), key=repr)


def assert_columns_pass_through(
    result: DataFrame, replaced: tuple[str, ...] = ()
) -> None:
    """Assert that the conflicting columns added by :func:`documents` are unchanged."""
    table = result.toArrow()
    assert len(set(table.column_names)) == len(table.column_names)
    for name in set(CONFLICTING_COLUMNS) - set(replaced):
        assert set(table[name].to_pylist()) == {name}
