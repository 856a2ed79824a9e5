"""Helpers for assigning document keys and protecting passthrough columns from name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from linework.operators.joins import skew_safe_left_join

# Surrogate keys range from this value to the maximum signed 64-bit integer.
FIRST_SURROGATE_KEY = 1 << 62

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def folded(docs: DataFrame) -> DataFrame:
    """Nest every column except ``text`` in a single ``row`` struct."""
    passthrough_columns = [_quoted_col(name) for name in docs.columns if name != "text"]
    return docs.select(
        struct(*passthrough_columns).alias("row"), col("text").cast("string")
    )


def restore_columns(
    rows: DataFrame, columns: list[str], **new_columns: Column
) -> DataFrame:
    """Undo :func:`folded` and append ``new_columns``, replacing any columns of the same name."""
    retained_columns = [
        col("text") if name == "text" else col("row")[name].alias(name)
        for name in columns
        if name.lower() not in new_columns
    ]
    return rows.select(
        *retained_columns, *(column.alias(name) for name, column in new_columns.items())
    )


def serialize_row() -> Column:
    """Serialize the ``row`` struct from :func:`folded` to JSON for hashing and ordering."""
    return to_json("row", _TIMESTAMP_FORMAT_OPTIONS)


def with_document_key(docs: DataFrame) -> DataFrame:
    """Apply :func:`folded` and add a ``key`` that identifies and orders the documents.

    The key is the ``doc_id``. Documents with a null id, and all but one of the distinct texts
    sharing an id, get a surrogate key: a hash of id and text, at or above
    :data:`FIRST_SURROGATE_KEY`. Only rows with the same id and text share a key. ``alone`` flags
    the rows whose key is known to be unique.
    """
    rows = folded(docs).withColumn("key", col("row.doc_id").cast("long"))
    key = col("key")
    text_hash = xxhash64("text", isnull("text"))
    if rows.groupBy(key).count().filter(key.isNull() | (col("count") > 1)).count() == 0:
        return rows.withColumn("alone", lit(True))

    duplicate_keys = (
        rows.groupBy(key)
        .agg(F.min(text_hash).alias("owner"), count("*").alias("n"))
        .filter(key.isNotNull() & (col("n") > 1))
    )
    rows = rows.withColumns(
        {"text_hash": text_hash, "row_hash": xxhash64(serialize_row())}
    )
    rows = skew_safe_left_join(
        rows, duplicate_keys, ["key"], spread_by=["text_hash", "row_hash"]
    )
    is_unique = key.isNotNull() & col("owner").isNull()
    surrogate_key = (
        shiftrightunsigned(xxhash64(key, "text_hash"), 2) + FIRST_SURROGATE_KEY
    )
    resolved_key = when(is_unique | (col("owner") == col("text_hash")), key).otherwise(
        surrogate_key
    )
    return rows.select(
        "row", "text", resolved_key.alias("key"), is_unique.alias("alone")
    )


def deduplicate_by_key(rows: DataFrame) -> DataFrame:
    """Deduplicate :func:`with_document_key` rows by key, without shuffling known unique rows."""
    representative = min_by(struct(*rows.columns), serialize_row()).alias("choice")
    deduplicated = (
        rows.filter(~col("alone")).groupBy("key").agg(representative).select("choice.*")
    )
    return rows.filter("alone").unionByName(deduplicated)
