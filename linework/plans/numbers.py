"""Queries on files containing one integer per line."""

from pyspark.sql import DataFrame, SparkSession

from linework.functions.numbers import integer_problem, try_parse_long
from linework.jobs.sorting import write_sorted_numbers
from linework.operators import numbers
from linework.operators.ordering import exact_percentiles
from linework.plans import sql
from linework.plans.inputs import read_non_null_lines, read_all_rows, text_job
from linework.sources.outputs import read_numbered_output
from linework.sources.tables import POSITION_COLUMNS


def _read_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbers.parse_numbers(read_non_null_lines(spark, data_dir, "number_lines"))


def parse_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse each line as a 64-bit integer, returning its value or the failure reason."""
    return read_all_rows(spark, data_dir, "number_lines").select(
        *POSITION_COLUMNS,
        try_parse_long("line").alias("number"),
        integer_problem("line").alias("problem"),
    )


PARSED_NUMBERS_SQL = f"""
SELECT file_id, byte_offset, {sql.integer()} AS number,
       CASE WHEN number IS NOT NULL THEN NULL
            WHEN line IS NULL THEN 'missing'
            WHEN line = '' THEN 'empty'
            WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN 'overflow'
            ELSE 'malformed' END AS problem
FROM number_lines
"""


def sort_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all integers in ascending order."""
    return numbers.sort_numbers(read_non_null_lines(spark, data_dir, "number_lines"))


SORTED_NUMBERS_SQL = f"SELECT number FROM {sql.NUMBERS} ORDER BY number"


def sort_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the numeric sort job, rejecting malformed lines, and return its numbered output."""
    with text_job(spark, data_dir, "number_lines") as files:
        write_sorted_numbers(files)
    output_df = read_numbered_output(spark, files.output)
    return output_df.select("line_no", output_df.line.cast("long").alias("number"))


NUMBERED_NUMBERS_SQL = f"""
SELECT row_number() OVER (ORDER BY number) AS line_no, number FROM {sql.NUMBERS}
"""


def number_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact minimum, quartiles, p90, p99 and maximum of each feed's integers."""
    percentiles = [0, 25, 50, 75, 90, 99, 100]
    return exact_percentiles(
        _read_integers(spark, data_dir), "feed", "number", percentiles
    )


NUMBER_PERCENTILES_SQL = f"""
SELECT feed, pct, ascending[greatest((pct * len(ascending) + 99) // 100, 1)] AS number
FROM (
    SELECT feed, unnest([0, 25, 50, 75, 90, 99, 100]) AS pct, list_sort(list(number)) AS ascending
    FROM {sql.NUMBERS} GROUP BY feed
)
"""


def number_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive integers to detect missing and duplicate sequence numbers."""
    return numbers.find_consecutive_runs(_read_integers(spark, data_dir))


NUMBER_RUNS_SQL = f"""
SELECT min(number) AS run_start, max(number) AS run_end, count(*) AS n_lines
FROM (SELECT number, number::HUGEINT - dense_rank() OVER (ORDER BY number) AS run
      FROM {sql.NUMBERS})
GROUP BY run
"""


def check_sorted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's integers for ascending order and report the first out-of-order offset."""
    return numbers.find_descents(_read_integers(spark, data_dir))


DESCENTS_SQL = f"""
SELECT file_id, count(*) AS n_numbers, count(*) FILTER (descends) AS n_descents,
       min(byte_offset) FILTER (descends) AS first_descent_offset
FROM (
    SELECT *, number < lag(number) OVER (PARTITION BY file_id ORDER BY byte_offset) AS descends
    FROM (SELECT DISTINCT * FROM {sql.NUMBERS})
)
GROUP BY file_id
"""
