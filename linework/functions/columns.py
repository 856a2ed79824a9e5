"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def with_pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown so the expression is evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression into each
    predicate, so a line would be split or searched once per condition. A filter cannot be pushed
    below a generator it depends on. Use as a top-level expression in ``select`` or ``withColumn``.
    """
    return explode(array(column))
