"""Apply a ``sed``-style edit script to every line. Patterns are Java regular expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace

from linework.functions.columns import with_pushdown_barrier


@dataclass(frozen=True)
class Substitute:
    """Replace all matches, left to right. ``$1`` in the replacement refers to the first group."""

    pattern: str
    replacement: str

    def apply(self, lines: DataFrame) -> DataFrame:
        edited = regexp_replace("line", self.pattern, self.replacement)
        return lines.withColumn("line", with_pushdown_barrier(edited))


@dataclass(frozen=True)
class Delete:
    """Drop the lines that contain a match."""

    pattern: str

    def apply(self, lines: DataFrame) -> DataFrame:
        return lines.filter(~col("line").rlike(self.pattern))


Edit = Substitute | Delete

# Rewrites DD/MM/YYYY as YYYY-MM-DD, strips trailing spaces and tabs, and drops empty lines.
CLEANUP_EDITS = (
    Substitute(r"([0-9]{2})(?<![0-9]{3})/([0-9]{2})/([0-9]{4})(?![0-9])", "$3-$2-$1"),
    Substitute(r"(?<![ \t])[ \t]++\z", ""),
    Delete(r"\A\z"),
)


def apply_edits(lines: DataFrame, edits: Sequence[Edit]) -> DataFrame:
    """Apply the edits to ``line`` in order, and add a ``changed`` flag."""
    lines = lines.withColumn("_original", col("line"))
    for edit in edits:
        lines = edit.apply(lines)
    return lines.withColumn("changed", col("line") != col("_original")).drop(
        "_original"
    )
