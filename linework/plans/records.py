"""Queries on pipe-separated usage records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from linework.functions import fields, text
from linework.functions.numbers import try_parse_long
from linework.jobs.records import (
    load_records,
    write_backfilled,
    write_extracts_by_feed,
    write_selected_fields,
)
from linework.operators import records
from linework.operators.sorting import sort_lines
from linework.plans import sql
from linework.plans.inputs import (
    read_non_null_lines,
    read_side_file,
    create_table_job,
    text_job,
)
from linework.sources.outputs import (
    read_numbered_output,
    read_output,
    read_partitioned_output,
    read_table_output,
)
from linework.sources.tables import POSITION_COLUMNS


def _read_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_non_null_lines(spark, data_dir, "record_lines")


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each record into fields and extract the last field."""
    return _read_record_lines(spark, data_dir).select(
        *POSITION_COLUMNS,
        fields.split_fields("line").alias("line_fields"),
        fields.last_field("line").alias("last_field"),
    )


SPLIT_FIELDS_SQL = f"""
SELECT file_id, byte_offset, f AS line_fields, f[-1] AS last_field FROM {sql.RECORDS}
"""


def filter_last_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose last field is a timestamp from January to May 2015."""
    return records.filter_last_field(_read_record_lines(spark, data_dir)).select("line")


OLD_LAYOUT_LINES_SQL = f"SELECT line FROM {sql.RECORDS} WHERE {sql.IS_OLD_LAYOUT}"


def append_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a field containing the null marker to every record."""
    extended_line = text.append_suffix("line", records.MISSING_FIELD)
    return _read_record_lines(spark, data_dir).select(
        *POSITION_COLUMNS, extended_line.alias("line")
    )


EXTENDED_LINES_SQL = (
    rf"SELECT file_id, byte_offset, line || '|\N' AS line FROM {sql.RECORDS}"
)


def backfill_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the missing field in records from the old layout's months and sort ascending."""
    return sort_lines(
        records.backfill(_read_record_lines(spark, data_dir), records.MISSING_FIELD)
    )


BACKFILLED_LINES_SQL = (
    rf"SELECT line || '|\N' AS line FROM ({OLD_LAYOUT_LINES_SQL}) ORDER BY 1"
)


def backfill_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill job on text files and return its output with line numbers."""
    with text_job(spark, data_dir, "record_lines") as files:
        write_backfilled(files, records.MISSING_FIELD)
    return read_numbered_output(spark, files.output)


NUMBERED_BACKFILLED_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY line) AS line_no, line FROM ({BACKFILLED_LINES_SQL})
"""


def lazy_output_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract old-layout records and report each feed's line count and whether it has a file."""
    files = create_table_job(spark, data_dir, "record_lines")
    write_extracts_by_feed(files)
    output_df = read_partitioned_output(spark, files.output, "feed")
    feeds_df = spark.read.schema("feed string").parquet(files.inputs)
    return (
        output_df.unionByName(feeds_df, allowMissingColumns=True)
        .groupBy("feed")
        .agg(
            count("line").alias("n_lines"),
            (count("file_name") > 0).alias("has_data_file"),
        )
    )


EXTRACT_SIZES_SQL = f"""
SELECT feed, count(*) FILTER ({sql.IS_OLD_LAYOUT}) AS n_lines, n_lines > 0 AS has_data_file
FROM (SELECT feed, {sql.FIELDS} AS f FROM record_lines) GROUP BY feed
"""


def awk_select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back account, time, amount and channel for data usage with amount > 0."""
    files = create_table_job(spark, data_dir, "record_lines")
    write_selected_fields(
        files,
        numbers=[records.ACCOUNT, records.RECORDED_AT, records.AMOUNT, records.CHANNEL],
        conditions=[
            (records.SERVICE, lambda service: service == "data"),
            (records.AMOUNT, lambda amount: try_parse_long(amount) > 0),
        ],
    )
    return read_output(spark, files.output)


DATA_USAGE_FIELDS_SQL = f"""
SELECT concat(f[2], '|', f[7], '|', f[6], '|', f[8]) AS line
FROM {sql.RECORDS} WHERE f[5] = 'data' AND {sql.integer("f[6]")} > 0
"""


def record_layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and backfill candidates by feed, month and layout to show layout changes."""
    return records.count_layouts(_read_record_lines(spark, data_dir))


LAYOUT_COUNTS_SQL = f"""
SELECT feed, strftime({sql.LANDED_AT}, '%Y-%m') AS landed_month, len(f)::INT AS n_fields,
       count(*) AS n_lines, count(*) FILTER ({sql.IS_OLD_LAYOUT}) AS n_selected
FROM {sql.RECORDS} GROUP BY ALL
"""


def load_records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records of both layouts into a typed table and return it."""
    with text_job(spark, data_dir, "record_lines") as files:
        load_records(files)
    return read_table_output(spark, files.output, records.RECORD_SCHEMA)


TYPED_RECORDS_SQL = rf"""
SELECT {sql.integer("v[1]")} AS record_id, v[2] AS account, {sql.date("v[3]")} AS opened_on,
       v[4] AS area, v[5] AS service, {sql.integer("v[6]")} AS amount,
       {sql.plain_timestamp("v[7]")} AS recorded_at, v[8] AS channel
FROM (SELECT [nullif(nullif(x, ''), '\N') FOR x IN f] AS v FROM {sql.COMPLETE_RECORDS})
WHERE record_id IS NOT NULL AND recorded_at IS NOT NULL AND (amount IS NOT NULL OR v[6] IS NULL)
"""


def area_totals_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts by area and service, looking up area names in a side file."""
    areas_df = read_side_file(spark, data_dir, "areas.txt")
    return records.total_by_area(_read_record_lines(spark, data_dir), areas_df)


AREA_TOTALS_SQL = f"""
SELECT area, service, area_name, n_lines, total
FROM (
    SELECT f[4] AS area, f[5] AS service, count(*) AS n_lines,
           sum({sql.integer("f[6]")})::BIGINT AS total
    FROM {sql.COMPLETE_RECORDS} WHERE {sql.integer("f[6]")} IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT split_part(line, '|', 1) AS area,
           arg_max(substr(line, strpos(line, '|') + 1), line_no) AS area_name
    FROM side_lines WHERE file_name = 'areas.txt' AND contains(line, '|') GROUP BY ALL
) USING (area)
"""


def account_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's running total of amounts, ordered by record time."""
    return records.build_account_ledger(_read_record_lines(spark, data_dir))


RUNNING_TOTALS_SQL = rf"""
SELECT f[2] AS account, row_number() OVER by_time AS place, file_id, byte_offset, amount,
       (sum(amount) OVER by_time)::BIGINT AS running_total
FROM (SELECT DISTINCT *, {sql.integer("f[6]")} AS amount FROM {sql.COMPLETE_RECORDS})
WHERE amount IS NOT NULL AND f[2] NOT IN ('', '\N')
WINDOW by_time AS (PARTITION BY f[2] ORDER BY f[7], file_id, byte_offset)
"""


def profile_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each record field to check data quality before a backfill or load."""
    return records.profile_fields(read_non_null_lines(spark, data_dir, "record_lines"))


FIELD_PROFILE_SQL = rf"""
WITH fields AS (
    SELECT generate_subscripts(f, 1)::INT AS field_no, nullif(nullif(unnest(f), ''), '\N') AS value
    FROM {sql.RECORDS} WHERE f <> ['']
),
counted AS (
    SELECT *, {sql.integer("value")} AS number,
           count(value) OVER (PARTITION BY field_no, value) AS n
    FROM fields
)
SELECT field_no, (SELECT count(line) FROM record_lines) - count(*) AS n_absent,
       count(*) - count(value) AS n_null, count(DISTINCT value) AS n_distinct,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS n_top,
       count(number) AS n_integer, min(number) AS min_integer, max(number) AS max_integer
FROM counted GROUP BY field_no
"""
