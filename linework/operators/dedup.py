"""Deduplicate rows by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def _select_row_per_key(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in rows.columns if name != key and name not in order_by]
    selected = rows.groupBy(key).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_row")
    )
    return selected.select(key, "_row.*").select(*rows.columns)


def deduplicate_by_key(
    rows: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row for each key by ``order_by``, breaking ties on the other columns.

    The result is deterministic because it depends only on the values. An aggregate is used rather
    than a window so that each task shuffles one row per key, however often the key occurs.
    """
    return _select_row_per_key(rows, key, order_by, F.min)


def latest_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Like :func:`deduplicate_by_key`, but return the last row for each key."""
    return _select_row_per_key(rows, key, order_by, F.max)
