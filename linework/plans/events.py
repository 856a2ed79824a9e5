"""Queries on event logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from linework.functions import text
from linework.functions.events import (
    EVENT_ID_PATTERN,
    event_id,
    event_key,
    field_pattern,
)
from linework.jobs.events import (
    load_events,
    read_keyed_events,
    write_first_deliveries,
    write_one_line_per_key,
)
from linework.operators import dedup, events
from linework.operators.chains import find_roots
from linework.operators.json_fields import discover_fields
from linework.operators.templates import describe_unmatched
from linework.plans import sql
from linework.plans.inputs import (
    read_non_null_lines,
    stamped_job,
    create_table_job,
    text_job,
)
from linework.sources.outputs import (
    read_output,
    read_rejected,
    read_table_output,
    split_columns,
)
from linework.sources.tables import ARRIVAL_COLUMNS, POSITION_COLUMNS


def _read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_non_null_lines(spark, data_dir, "event_lines")


def extract_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each line's event and user keys, using a default when the regex does not match."""
    return _read_event_lines(spark, data_dir).select(
        *POSITION_COLUMNS,
        text.extract_key("line", EVENT_ID_PATTERN).alias("event_key"),
        text.extract_key("line", field_pattern("userId")).alias("user_key"),
    )


LINE_KEYS_SQL = f"""
SELECT file_id, byte_offset, {sql.key()} AS event_key, {sql.key("userId")} AS user_key
FROM {sql.EVENTS}
"""


def one_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines by event key, keeping the earliest arrival."""
    lines = _read_event_lines(spark, data_dir)
    keyed_df = lines.select(
        event_key("line").alias("event_key"), *ARRIVAL_COLUMNS, "line"
    )
    return dedup.deduplicate_by_key(keyed_df, "event_key", ARRIVAL_COLUMNS)


EARLIEST_PER_KEY_SQL = f"""
SELECT {sql.key()} AS event_key, {sql.LANDED_AT} AS landed_at, file_id, byte_offset, line
FROM {sql.EVENTS} QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY {sql.ARRIVAL_ORDER}) = 1
"""


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and sort lines by event key. All lines without an ID share one key."""
    return events.deduplicate_lines_by_key(_read_event_lines(spark, data_dir)).orderBy(
        "event_key"
    )


LINE_PER_KEY_SQL = f"""
SELECT {sql.key()} AS event_key, min(line) AS line FROM {sql.EVENTS} GROUP BY 1 ORDER BY 1
"""


def dedup_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the deduplication job on exported log files and return its output with line numbers."""
    with text_job(spark, data_dir, "event_lines") as files:
        write_one_line_per_key(files)
    return read_keyed_events(spark, files.output)


NUMBERED_LINE_PER_KEY_SQL = f"""
SELECT row_number() OVER (ORDER BY event_key) AS line_no, event_key, line FROM ({LINE_PER_KEY_SQL})
"""


def dedup_events_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each event's first delivery, plus the lines rejected for having no ID."""
    files = create_table_job(spark, data_dir, "event_lines")
    write_first_deliveries(files)
    deduplicated_df = read_output(spark, files.output).select(
        lit("kept").alias("outcome"), event_id("line").alias("event_id"), "line"
    )
    rejected_df = split_columns(
        read_rejected(spark, files.output), outcome="string", line="string"
    )
    return deduplicated_df.unionByName(rejected_df, allowMissingColumns=True)


DELIVERY_OUTCOMES_SQL = f"""
SELECT 'kept' AS outcome, event_id, line FROM {sql.FIRST_DELIVERIES}
UNION ALL
SELECT CASE WHEN {sql.has_field("eventId")} THEN 'empty_id'
            WHEN contains(line, '"eventId"') THEN 'malformed_id' ELSE 'no_id' END, NULL, line
FROM {sql.EVENTS} WHERE {sql.field("eventId")} IS NULL
"""


def load_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job on exported log files and return the typed, deduplicated table."""
    with stamped_job(spark, data_dir, "event_lines") as files:
        load_events(files)
    return read_table_output(spark, files.output, events.EVENT_SCHEMA)


TYPED_EVENTS_SQL = f"""
SELECT event_id, {sql.field("type")} AS event_type, {sql.field("userId")} AS user_id,
       {sql.field("parentId")} AS parent_id, {sql.field("page")} AS page,
       {sql.EVENT_TIME} AS event_time, event_time::DATE AS event_day
FROM {sql.EVENTS_WITH_ID} WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {sql.ARRIVAL_ORDER}) = 1
"""


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first deliveries, duplicates and lines without an ID per feed and day."""
    return events.count_duplicates(_read_event_lines(spark, data_dir))


DUPLICATE_COUNTS_SQL = f"""
SELECT feed, {sql.LANDED_AT}::DATE AS landed_day, count(*) AS n_lines,
       count(event_id) FILTER (delivery = 1) AS n_first,
       count(event_id) FILTER (delivery > 1) AS n_duplicate,
       count(*) FILTER (event_id IS NULL) AS n_without_id
FROM (
    SELECT *, {sql.field("eventId")} AS event_id,
           row_number() OVER (PARTITION BY event_id ORDER BY {sql.ARRIVAL_ORDER}) AS delivery
    FROM {sql.EVENTS}
)
GROUP BY ALL
"""


def conflicting_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs with conflicting payloads, where deduplication would lose data."""
    return events.find_conflicts(_read_event_lines(spark, data_dir))


CONFLICTS_SQL = f"""
SELECT event_id, count(*) AS n_lines,
       count(DISTINCT regexp_replace(line, ',"try":[0-9]+', '', 'g')) AS n_contents
FROM {sql.EVENTS_WITH_ID} GROUP BY event_id HAVING n_contents > 1
"""


def resend_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of resend delays, for sizing the deduplication window."""
    return events.resend_delay_histogram(_read_event_lines(spark, data_dir))


RESEND_DELAYS_SQL = f"""
SELECT delay_hours, count(*) AS n_resends,
       sum(count(*)) OVER (ORDER BY delay_hours) / sum(count(*)) OVER () AS covered_share
FROM (
    SELECT (epoch_us(landed_at) - lag(epoch_us(landed_at)) OVER by_time) // 3600000000
               AS delay_hours
    FROM (SELECT DISTINCT * FROM {sql.EVENTS_WITH_ID})
    WINDOW by_time AS (PARTITION BY event_id ORDER BY landed_at)
)
WHERE delay_hours IS NOT NULL GROUP BY delay_hours
"""


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events, distinct users and late arrivals per event day and type."""
    return events.count_daily(_read_event_lines(spark, data_dir))


DAILY_EVENT_COUNTS_SQL = f"""
SELECT event_time::DATE AS event_day, {sql.field("type")} AS event_type, count(*) AS n_events,
       count(DISTINCT {sql.field("userId")}) AS n_users,
       count(*) FILTER ({sql.LANDED_AT} > event_time + INTERVAL 24 HOUR) AS n_late
FROM (SELECT *, {sql.EVENT_TIME} AS event_time FROM {sql.FIRST_DELIVERIES})
WHERE event_time IS NOT NULL GROUP BY ALL
"""


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events per user, ending a session after more than 30 minutes of inactivity."""
    return events.sessionize(_read_event_lines(spark, data_dir), gap_seconds=1800)


SESSIONS_SQL = f"""
WITH timed AS (
    SELECT {sql.field("userId")} AS user_id, {sql.EVENT_TIME} AS ts, count(*) AS n
    FROM {sql.FIRST_DELIVERIES} WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT *, epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM gaps
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, sum(n)::BIGINT AS n_events
FROM numbered GROUP BY user_id, visit
"""


def event_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's root ancestor and its depth in the parent chain."""
    lines = _read_event_lines(spark, data_dir)
    return find_roots(
        events.get_first_deliveries(lines, *events.event_columns("parent_id"))
    )


CHAIN_ROOTS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT event_id, {sql.field("parentId")} AS parent_id FROM {sql.FIRST_DELIVERIES}
), rooted AS (
    SELECT event_id, event_id AS root_id, 0::BIGINT AS depth FROM links
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT event_id FROM links)
    UNION ALL
    SELECT links.event_id, root_id, depth + 1 FROM links JOIN rooted ON parent_id = rooted.event_id
)
SELECT event_id, root_id, depth FROM links LEFT JOIN rooted USING (event_id)
"""


def unmatched_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return templates of lines the ID regex misses, most frequent first, with pattern hints."""
    return describe_unmatched(_read_event_lines(spark, data_dir)).orderBy(
        desc("n_lines"), "template"
    )


def discover_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log's JSON fields with their types and first-seen times to detect schema drift."""
    return discover_fields(read_non_null_lines(spark, data_dir, "event_lines"))
