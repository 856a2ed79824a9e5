"""Data quality checks on feed deliveries."""

from pyspark.sql import DataFrame, SparkSession

from linework.functions.times import SECONDS_PER_HOUR
from linework.operators import deliveries, records
from linework.plans import sql
from linework.plans.inputs import read_non_null_lines, read_all_rows


def repeated_file_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text files that were read more than once, which inflates their word counts."""
    return deliveries.find_duplicate_reads(read_all_rows(spark, data_dir, "text_lines"))


DUPLICATE_READS_SQL = """
SELECT file_id, count(DISTINCT byte_offset) AS n_lines, count(*) - n_lines AS n_extra,
       max(times_read) AS most_reads
FROM (SELECT *, count(*) OVER (PARTITION BY file_id, byte_offset) AS times_read FROM text_lines)
GROUP BY file_id HAVING n_extra > 0
"""


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivery gaps longer than three hours in event feeds expected to send a file hourly."""
    return deliveries.find_delivery_gaps(
        read_all_rows(spark, data_dir, "event_lines"), 3 * SECONDS_PER_HOUR
    )


DELIVERY_GAPS_SQL = f"""
SELECT feed, silent_from, coalesce(next, latest) AS silent_until, next IS NULL AS ongoing
FROM (
    SELECT feed, {sql.LANDED_AT} AS silent_from, max({sql.LANDED_AT}) OVER () AS latest,
           lead({sql.LANDED_AT}) OVER (PARTITION BY feed ORDER BY landed_at) AS next
    FROM event_lines
)
WHERE feed IS NOT NULL AND silent_until > silent_from + INTERVAL 3 HOUR
"""


def rejected_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records the load rejects by feed and reason, with the first occurrence's position."""
    return records.count_rejects(read_non_null_lines(spark, data_dir, "record_lines"))


REJECT_COUNTS_SQL = rf"""
SELECT feed, reason, count(*) OVER (PARTITION BY feed, reason) AS n_lines,
       {sql.LANDED_AT} AS landed_at, file_id, byte_offset
FROM (
    SELECT *, CASE
        WHEN len(f) NOT IN (7, 8) THEN 'field_count'
        WHEN {sql.integer("f[1]")} IS NULL THEN 'bad_record_id'
        WHEN {sql.integer("f[6]")} IS NULL AND f[6] NOT IN ('', '\N') THEN 'bad_amount'
        WHEN {sql.plain_timestamp("f[7]")} IS NULL THEN 'bad_time'
    END AS reason
    FROM {sql.RECORDS}
)
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, reason ORDER BY {sql.ARRIVAL_ORDER}) = 1
"""


def record_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records re-exported with a different amount, which invalidates earlier totals."""
    return records.find_corrections(
        read_non_null_lines(spark, data_dir, "record_lines")
    )


CORRECTIONS_SQL = f"""
SELECT record_id, first(amount ORDER BY {sql.ARRIVAL_ORDER}) AS first_amount,
       last(amount ORDER BY {sql.ARRIVAL_ORDER}) AS latest_amount,
       min(amount) AS least_amount, max(amount) AS greatest_amount,
       min({sql.LANDED_AT}) AS first_landed, max({sql.LANDED_AT}) AS last_landed
FROM (
    SELECT *, {sql.integer("f[1]")} AS record_id, {sql.integer("f[6]")} AS amount
    FROM {sql.COMPLETE_RECORDS}
)
WHERE record_id IS NOT NULL AND amount IS NOT NULL
GROUP BY record_id HAVING count(DISTINCT amount) > 1
"""
