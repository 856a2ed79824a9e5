"""Parse, backfill and aggregate pipe-delimited usage records.

The old layout has seven fields and ends with the record timestamp. The new layout appends the
channel, so a record that still ends with a timestamp from the old layout's months is missing it.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    split,
    struct,
    when,
)

from linework.functions.columns import with_pushdown_barrier
from linework.functions.fields import (
    DELIMITER,
    NULL_MARKER,
    field,
    field_value,
    last_field_matches,
    split_fields,
)
from linework.functions.numbers import exact_sum, try_parse_long
from linework.functions.text import append_suffix
from linework.functions.times import parse_date, parse_plain_time, utc_month
from linework.operators.joins import skew_safe_left_join
from linework.operators.ordering import get_range_partition_count, running_totals
from linework.sources.tables import ARRIVAL_COLUMNS, POSITION_COLUMNS

# The months exported in the old layout, and the null field used to backfill their records.
OLD_LAYOUT_MONTHS = "2015-0[1-5]"
MISSING_FIELD = r"|\N"

RECORD_ID, ACCOUNT, OPENED_ON, AREA, SERVICE, AMOUNT, RECORDED_AT, CHANNEL = range(1, 9)
LAYOUT_FIELD_COUNTS = (RECORDED_AT, CHANNEL)

RECORD_SCHEMA = (
    "record_id long, account string, opened_on date, area string, service string, amount long, "
    "recorded_at timestamp, channel string"
)

# A field number and a predicate on that field's text.
Condition = tuple[int, Callable[[Column], Column]]


def filter_last_field(lines: DataFrame, pattern: str = OLD_LAYOUT_MONTHS) -> DataFrame:
    """Return rows whose last non-empty field contains a match for the regex."""
    return lines.filter(last_field_matches("line", pattern))


def backfill(
    lines: DataFrame, suffix: str, pattern: str = OLD_LAYOUT_MONTHS
) -> DataFrame:
    """Return each full ``line`` selected by :func:`filter_last_field`, with the suffix appended."""
    return filter_last_field(lines, pattern).select(
        append_suffix("line", suffix).alias("line")
    )


def backfill_with_passthrough(
    lines: DataFrame, suffix: str, pattern: str = OLD_LAYOUT_MONTHS
) -> DataFrame:
    """Like :func:`backfill`, but all other rows and columns pass through unchanged."""
    backfilled_line = when(
        last_field_matches("line", pattern), append_suffix("line", suffix)
    )
    return lines.withColumn("line", backfilled_line.otherwise(col("line")))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the ``fields`` array column that :func:`linework.functions.fields.field` reads."""
    return lines.withColumn("fields", with_pushdown_barrier(split_fields("line")))


def filter_complete_records(lines: DataFrame) -> DataFrame:
    """Return rows whose number of ``fields`` matches either layout."""
    return with_fields(lines).filter(size("fields").isin(*LAYOUT_FIELD_COUNTS))


def _with_integer_field(
    records: DataFrame, field_no: int, output_col: str
) -> DataFrame:
    """Parse a field into a new integer column, dropping records where parsing fails."""
    parsed_df = records.withColumn(
        output_col, with_pushdown_barrier(try_parse_long(field(field_no)))
    )
    return parsed_df.filter(col(output_col).isNotNull())


def select_fields(
    lines: DataFrame, field_numbers: Sequence[int], conditions: Sequence[Condition] = ()
) -> DataFrame:
    """Filter records by all conditions and project the given fields into ``line``, like ``awk``."""
    filters = (predicate(field(field_no)) for field_no, predicate in conditions)
    filtered_df = reduce(
        lambda df, condition: df.filter(condition), filters, with_fields(lines)
    )
    return filtered_df.select(
        concat_ws(DELIMITER, *map(field, field_numbers)).alias("line")
    )


def count_layouts(lines: DataFrame, pattern: str = OLD_LAYOUT_MONTHS) -> DataFrame:
    """Count all lines and backfill candidates by feed, arrival month and field count."""
    return lines.groupBy(
        "feed",
        utc_month("landed_at").alias("landed_month"),
        size(split_fields("line")).alias("n_fields"),
    ).agg(
        F.count("*").alias("n_lines"),
        count_if(last_field_matches("line", pattern)).alias("n_selected"),
    )


def parse_records(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse each line into the columns of :data:`RECORD_SCHEMA`, preserving ``keep_cols``.

    Invalid records have a rejection ``reason`` and their raw ``line``. Both are null otherwise.
    """
    typed_cols = {
        "record_id": try_parse_long(field(RECORD_ID)),
        "account": field_value(ACCOUNT),
        "opened_on": parse_date(field(OPENED_ON)),
        "area": field_value(AREA),
        "service": field_value(SERVICE),
        "amount": try_parse_long(field(AMOUNT)),
        "recorded_at": parse_plain_time(field(RECORDED_AT)),
        "channel": field_value(CHANNEL),
    }
    reason = (
        when(~size("fields").isin(*LAYOUT_FIELD_COUNTS), "field_count")
        .when(col("record_id").isNull(), "bad_record_id")
        .when(col("amount").isNull() & field_value(AMOUNT).isNotNull(), "bad_amount")
        .when(col("recorded_at").isNull(), "bad_time")
    )
    validated_df = (
        with_fields(lines)
        .withColumns(typed_cols)
        .withColumn("reason", with_pushdown_barrier(reason))
    )
    rejected_line = when(isnotnull("reason"), col("line")).alias("line")
    return validated_df.select(*keep_cols, *typed_cols, "reason", rejected_line)


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile each ``field_no`` with absent, null and distinct counts and integer statistics.

    Ties for ``top_value`` resolve to the smallest value. Values are pre-aggregated into counts, so
    a very frequent value becomes a single row and causes no skew.
    """
    fields = when(col("fields") != array(lit("")), col("fields"))
    exploded_df = with_fields(lines).select(posexplode(fields).alias("place", "text"))
    count = col("count")
    has_value = ~col("text").isin("", NULL_MARKER)
    most_frequent = F.min(when(has_value, struct((-count).alias("rank"), "text")))
    n_lines = lines.agg(F.count("*")).scalar()
    return (
        exploded_df.groupBy("place", "text")
        .count()
        .withColumn("integer", try_parse_long("text"))
        .groupBy((col("place") + 1).alias("field_no"))
        .agg(
            (n_lines - F.sum(count)).alias("n_absent"),
            F.sum(when(has_value, 0).otherwise(count)).alias("n_null"),
            count_if(has_value).alias("n_distinct"),
            most_frequent["text"].alias("top_value"),
            coalesce(-most_frequent["rank"], lit(0)).alias("n_top"),
            F.sum(when(isnull("integer"), 0).otherwise(count)).alias("n_integer"),
            F.min("integer").alias("min_integer"),
            F.max("integer").alias("max_integer"),
        )
    )


def get_record_versions(lines: DataFrame) -> DataFrame:
    """Return ``record_id``, arrival columns and ``line`` for complete records with integer IDs."""
    versions = _with_integer_field(
        filter_complete_records(lines), RECORD_ID, "record_id"
    )
    return versions.select("record_id", *ARRIVAL_COLUMNS, "line")


def count_rejects(lines: DataFrame) -> DataFrame:
    """Count rejected lines by feed and ``reason``, with the arrival columns of the earliest."""
    rejected_df = parse_records(lines, "feed", *ARRIVAL_COLUMNS).filter(
        isnotnull("reason")
    )
    return (
        rejected_df.groupBy("feed", "reason")
        .agg(
            F.count("*").alias("n_lines"),
            F.min(struct(*ARRIVAL_COLUMNS)).alias("first"),
        )
        .select("feed", "reason", "n_lines", "first.*")
    )


def find_corrections(lines: DataFrame) -> DataFrame:
    """Find records whose amount changed between versions, even if the change was later reverted."""
    versions = _with_integer_field(
        filter_complete_records(lines), RECORD_ID, "record_id"
    )
    arrival_order = struct(*ARRIVAL_COLUMNS)
    return (
        _with_integer_field(versions, AMOUNT, "amount")
        .groupBy("record_id")
        .agg(
            min_by("amount", arrival_order).alias("first_amount"),
            max_by("amount", arrival_order).alias("latest_amount"),
            F.min("amount").alias("least_amount"),
            F.max("amount").alias("greatest_amount"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .filter(col("least_amount") != col("greatest_amount"))
    )


def total_by_area(lines: DataFrame, area_lines: DataFrame) -> DataFrame:
    """Count records and sum amounts by area and service, then join the area name.

    Args:
        area_lines: ``line_no`` and ``line`` of a ``code|name`` lookup file. The last entry for
            each code is used.
    """
    entry = split("line", f"[{DELIMITER}]", 2)
    area_names = (
        area_lines.filter(col("line").contains(DELIMITER))
        .groupBy(entry[0].alias("area"))
        .agg(max_by(entry[1], "line_no").alias("area_name"))
    )
    totals = (
        _with_integer_field(filter_complete_records(lines), AMOUNT, "amount")
        .groupBy(field(AREA).alias("area"), field(SERVICE).alias("service"))
        .agg(F.count("*").alias("n_lines"), exact_sum("amount").alias("total"))
    )
    joined_df = skew_safe_left_join(totals, area_names, ["area"], spread_by=["service"])
    return joined_df.select("area", "service", "area_name", "n_lines", "total")


def build_account_ledger(lines: DataFrame) -> DataFrame:
    """Return each account's amounts with their chronological ``place`` and ``running_total``.

    Timestamps are compared as strings, with ties broken by file position. Duplicate rows are
    counted once. A 64-bit overflow fails the job.
    """
    entries = (
        _with_integer_field(filter_complete_records(lines), AMOUNT, "amount")
        .select(
            field_value(ACCOUNT).alias("account"),
            field(RECORDED_AT).alias("time"),
            *POSITION_COLUMNS,
            "amount",
        )
        .filter(col("account").isNotNull())
        .distinct()
    )
    totals = {"place": lit(1), "running_total": col("amount")}
    n_chunks = get_range_partition_count(lines)
    ledger = running_totals(
        entries, "account", ["time", *POSITION_COLUMNS], totals, n_chunks
    )
    return ledger.select(
        "account", "place", *POSITION_COLUMNS, "amount", "running_total"
    )
