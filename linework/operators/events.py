"""Deduplicate event logs and report on their duplicates.

Event ids can be heavily skewed. Every operator here therefore aggregates an id's rows first, and
applies windows only to one row per id (or user) and time bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    regexp_replace,
    stack,
    struct,
    when,
)

from linework.functions.columns import ColumnOrName, with_pushdown_barrier
from linework.functions.events import (
    EVENT_ID_PATTERN,
    event_field,
    event_id,
    invalid_id_reason,
)
from linework.functions.text import NO_MATCH, extract_key
from linework.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    micros_between,
    parse_iso_time,
    period_number,
    utc_date,
)
from linework.operators.dedup import deduplicate_by_key
from linework.operators.ordering import up_to_current_row
from linework.sources.tables import ARRIVAL_COLUMNS

# Matches a line's delivery attempt counter, which differs between resends.
ATTEMPT_PATTERN = ',"try":[0-9]+'

EVENT_SCHEMA = (
    "event_id string, event_type string, user_id string, parent_id string, page string, "
    "event_time timestamp, event_day date"
)

# Maps each column to its source JSON field in an event line.
_JSON_FIELD_BY_COLUMN = {
    "event_type": "type",
    "user_id": "userId",
    "parent_id": "parentId",
    "page": "page",
    "event_time": "ts",
}


def event_columns(*names: str) -> list[Column]:
    """Extract typed :data:`EVENT_SCHEMA` columns from ``line``. Missing fields are null."""
    raw_fields = {
        name: event_field("line", _JSON_FIELD_BY_COLUMN[name]) for name in names
    }
    return [
        (parse_iso_time(value) if name == "event_time" else value).alias(name)
        for name, value in raw_fields.items()
    ]


def with_event_id(lines: DataFrame) -> DataFrame:
    """Add ``event_id`` and keep only the rows with a valid id."""
    with_ids = lines.withColumn("event_id", with_pushdown_barrier(event_id("line")))
    return with_ids.filter(col("event_id").isNotNull())


def without_event_id(lines: DataFrame) -> DataFrame:
    """Return the rows without a valid id, as ``reason`` and ``line``."""
    return lines.filter(event_id("line").isNull()).select(
        invalid_id_reason("line").alias("reason"), "line"
    )


def deduplicate_lines_by_key(
    lines: DataFrame, pattern: str = EVENT_ID_PATTERN, default: str = NO_MATCH
) -> DataFrame:
    """Return the smallest ``line`` per ``event_key``. All lines without a match share one key."""
    keyed = lines.select(
        extract_key("line", pattern, default).alias("event_key"), "line"
    )
    return deduplicate_by_key(keyed, "event_key")


def _deduplicate_by_arrival(
    deliveries: DataFrame, columns: Sequence[ColumnOrName], arrival: Sequence[str]
) -> DataFrame:
    projected = deliveries.select(
        "event_id", struct(*arrival).alias("_arrival"), *columns
    )
    return deduplicate_by_key(projected, "event_id", ["_arrival"]).drop("_arrival")


def get_first_deliveries(
    lines: DataFrame, *columns: ColumnOrName, arrival: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Return ``event_id`` and the given columns from each id's earliest delivery.

    The columns are computed before the shuffle, so raw lines are shuffled only if requested.
    """
    return _deduplicate_by_arrival(with_event_id(lines), columns, arrival)


def parse_events(
    lines: DataFrame, arrival: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Parse each row into its arrival and event columns, for :func:`deduplicate_parsed_events`.

    A row without an id or a valid timestamp gets a rejection ``reason`` and keeps its ``line``.
    Both are null for valid rows.
    """
    reason = when(col("event_id").isNull(), invalid_id_reason("line"))
    reason = reason.when(col("event_time").isNull(), "bad_time")
    return (
        lines.withColumn("event_id", event_id("line"))
        .select(*arrival, "line", "event_id", *event_columns(*_JSON_FIELD_BY_COLUMN))
        .withColumn("reason", with_pushdown_barrier(reason))
        .withColumn("line", when(isnotnull("reason"), col("line")))
    )


def deduplicate_parsed_events(
    parsed: DataFrame, arrival: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Return each event's first valid row from :func:`parse_events`, as :data:`EVENT_SCHEMA`."""
    events = _deduplicate_by_arrival(
        parsed.filter(isnull("reason")), list(_JSON_FIELD_BY_COLUMN), arrival
    )
    return events.withColumn("event_day", utc_date("event_time"))


def count_duplicates(lines: DataFrame) -> DataFrame:
    """Count first deliveries, duplicates and lines without an id, per feed and arrival day."""
    group_cols = ["feed", "landed_day"]
    lines = lines.withColumn("landed_day", utc_date("landed_at"))
    arrivals = lines.select(*group_cols, event_id("line").isNull().alias("lacks_id"))
    first_deliveries = get_first_deliveries(lines, *group_cols).select(
        *group_cols, lit(True).alias("is_first")
    )
    n_lines = count("lacks_id")
    n_without_id = count_if("lacks_id")
    n_first = count_if("is_first")
    return (
        arrivals.unionByName(first_deliveries, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            n_lines.alias("n_lines"),
            n_first.alias("n_first"),
            (n_lines - n_first - n_without_id).alias("n_duplicate"),
            n_without_id.alias("n_without_id"),
        )
    )


def find_conflicts(
    lines: DataFrame, ignore_pattern: str = ATTEMPT_PATTERN
) -> DataFrame:
    """Return the ids whose lines still differ after removing matches of ``ignore_pattern``."""
    return (
        with_event_id(lines)
        .groupBy("event_id", regexp_replace("line", ignore_pattern, ""))
        .count()
        .groupBy("event_id")
        .agg(F.sum("count").alias("n_lines"), count("*").alias("n_contents"))
        .filter(col("n_contents") > 1)
    )


def resend_delay_histogram(lines: DataFrame) -> DataFrame:
    """Count resends by the number of whole hours since the same id's previous delivery.

    Duplicate rows count once. Deliveries within one clock hour are less than an hour apart, so they
    only need to be counted; just the first and last of each hour are sorted.
    """
    hourly_buckets = (
        with_event_id(lines)
        .select("event_id", *ARRIVAL_COLUMNS)
        .distinct()
        .groupBy("event_id", period_number("landed_at", SECONDS_PER_HOUR))
        .agg(
            count("*").alias("n"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
        .withColumn(
            "previous",
            lag("last").over(Window.partitionBy("event_id").orderBy("first")),
        )
    )
    micros_per_hour = lit(SECONDS_PER_HOUR * MICROS_PER_SECOND)
    delay_hours = call_function(
        "div", micros_between("previous", "first"), micros_per_hour
    )
    zero = lit(0).cast("long")
    one = lit(1).cast("long")
    resends = stack(lit(2), delay_hours, one, zero, col("n") - 1)

    # These unpartitioned windows process only one row per hour of delay.
    delay_window = Window.orderBy("delay_hours")
    cumulative_resends = F.sum("n_resends").over(up_to_current_row(delay_window))
    full_window = delay_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        hourly_buckets.select(resends.alias("delay_hours", "n"))
        .filter(col("delay_hours").isNotNull() & (col("n") > 0))
        .groupBy("delay_hours")
        .agg(F.sum("n").alias("n_resends"))
        .withColumn(
            "covered_share", cumulative_resends / F.sum("n_resends").over(full_window)
        )
    )


def count_daily(
    lines: DataFrame, late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Count deduplicated events, distinct users and late arrivals per event day and type."""
    events = get_first_deliveries(
        lines, "landed_at", *event_columns("event_type", "user_id", "event_time")
    )
    is_late = (
        micros_between("event_time", "landed_at")
        > late_after_seconds * MICROS_PER_SECOND
    )
    return (
        events.filter(col("event_time").isNotNull())
        .groupBy(utc_date("event_time").alias("event_day"), "event_type")
        .agg(
            count("*").alias("n_events"),
            count_distinct("user_id").alias("n_users"),
            count_if(is_late).alias("n_late"),
        )
    )


def sessionize(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Group each user's deduplicated events into sessions, split at gaps over ``gap_seconds``.

    Events in a time bucket as long as the gap always share a session. They are therefore
    pre-aggregated to one row per user and bucket, which bounds a busy user's rows by the time span.
    """
    buckets = (
        get_first_deliveries(lines, *event_columns("user_id", "event_time"))
        .dropna(subset=["user_id", "event_time"])
        .groupBy("user_id", period_number("event_time", max(gap_seconds, 1)))
        .agg(
            F.min("event_time").alias("start"),
            F.max("event_time").alias("end"),
            count("*").alias("n"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("start")
    idle_micros = micros_between(lag("end").over(user_window), "start")
    return (
        buckets.withColumn("after_gap", idle_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn(
            "session", count_if("after_gap").over(up_to_current_row(user_window))
        )
        .groupBy("user_id", "session")
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            F.sum("n").alias("n_events"),
        )
        .drop("session")
    )
