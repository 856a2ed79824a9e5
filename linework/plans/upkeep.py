"""Queries for the maintenance jobs that preprocess, compact and reconcile text files."""

from pyspark.sql import DataFrame, SparkSession

from linework.jobs import JobFiles
from linework.jobs.compaction import compact_logs, read_compacted
from linework.jobs.editing import write_folded_records
from linework.jobs.sorting import write_differences
from linework.plans import sql
from linework.plans.inputs import exported, create_table_job, table_path
from linework.sources.outputs import read_output, split_columns
from linework.storage.scratch import new_scratch_path

ARCHIVE_FILE_BYTES = 1 << 20


def compare_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose counts differ between the pre- and post-migration outputs."""
    old_df, new_df = (
        spark.read.parquet(table_path(data_dir, table)).select("line")
        for table in ("old_output_lines", "new_output_lines")
    )
    with exported(old_df) as old_path, exported(new_df) as new_path:
        files = JobFiles(spark, old_path, new_scratch_path(spark, "output"))
        write_differences(files, new_path)
    output_df = read_output(spark, files.output)
    diff_df = split_columns(output_df, n_old="long", n_new="long", line="string")
    return diff_df.select("line", "n_old", "n_new")


OUTPUT_DIFFERENCES_SQL = """
SELECT line, coalesce(old.n, 0) AS n_old, coalesce(new.n, 0) AS n_new
FROM (SELECT line, count(*) AS n FROM old_output_lines GROUP BY line) AS old
FULL JOIN (SELECT line, count(*) AS n FROM new_output_lines GROUP BY line) AS new USING (line)
WHERE n_old <> n_new
"""


def compact_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the event log into compressed archives by feed and day, then read it back."""
    files = create_table_job(spark, data_dir, "event_lines")
    compact_logs(files, ARCHIVE_FILE_BYTES)
    return read_compacted(spark, files.output)


ARCHIVED_LINES_SQL = f"""
SELECT feed, landed_day, line_no,
       dense_rank() OVER (PARTITION BY feed, landed_day ORDER BY part)::INT AS part_no, line
FROM (
    SELECT *, row_number() OVER archive AS line_no,
           (sum(strlen(line) + 1) OVER archive - strlen(line) - 1) // {ARCHIVE_FILE_BYTES} AS part
    FROM (SELECT *, {sql.LANDED_AT}::DATE AS landed_day FROM {sql.deduplicated_lines("event_lines")})
    WINDOW archive AS (PARTITION BY feed, landed_day ORDER BY {sql.ARRIVAL_ORDER})
)
"""


def fold_multiline_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each paragraph of every text file into a single line for line-oriented jobs."""
    return write_folded_records(create_table_job(spark, data_dir, "text_lines"))


MULTILINE_RECORDS_SQL = rf"""
SELECT file_id, min(byte_offset) AS first_offset, count(*) AS n_lines,
       string_agg(line, ' ' ORDER BY byte_offset) AS record_text
FROM (
    SELECT *, regexp_full_match(line, '[ \t]*') AS separates,
           sum(separates::INT) OVER (PARTITION BY file_id ORDER BY byte_offset) AS record
    FROM {sql.deduplicated_lines("text_lines")}
)
WHERE NOT separates GROUP BY file_id, record
"""
