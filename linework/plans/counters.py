"""Queries on the key-value counter files written by previous runs."""

from pyspark.sql import DataFrame, SparkSession

from linework.jobs.counters import write_counter_totals, write_wanted_counters
from linework.operators.counters import compute_means_from_totals
from linework.operators.lengths import COUNT, LENGTH
from linework.plans import sql
from linework.plans.inputs import read_non_null_lines, create_table_job, text_job
from linework.sources.outputs import read_output, split_columns

_COUNTERS = f"""(
    SELECT file_id, byte_offset, t[1] AS counter_key, {sql.integer("t[2]")} AS amount
    FROM (SELECT *, {sql.tokens()} AS t FROM counter_lines) WHERE amount IS NOT NULL
)"""


def kv_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``count`` and ``length`` values from counter files as typed rows."""
    with text_job(spark, data_dir, "counter_lines") as files:
        write_wanted_counters(files, [COUNT, LENGTH])
    return split_columns(
        read_output(spark, files.output), metric="string", total="long"
    )


LENGTH_COUNTERS_SQL = f"""
SELECT counter_key AS metric, amount AS total
FROM {_COUNTERS} WHERE counter_key IN ('count', 'length')
"""


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum counters by key across all runs and return the written totals."""
    files = create_table_job(spark, data_dir, "counter_lines")
    write_counter_totals(files)
    return split_columns(
        read_output(spark, files.output), counter_key="string", total="long"
    )


COUNTER_TOTALS_SQL = f"""
SELECT counter_key, sum(amount)::BIGINT AS total FROM {_COUNTERS} GROUP BY counter_key
"""


def stored_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean length from the totals stored in each counter file."""
    return compute_means_from_totals(
        read_non_null_lines(spark, data_dir, "counter_lines"), "byte_offset", "file_id"
    )


STORED_MEANS_SQL = f"""
SELECT file_id,
       coalesce(arg_max(amount, byte_offset) FILTER (counter_key = 'count'), 0) AS item_count,
       coalesce(arg_max(amount, byte_offset) FILTER (counter_key = 'length'), 0) AS total_length,
       total_length / nullif(item_count, 0) AS mean_length
FROM {_COUNTERS} WHERE counter_key IN ('count', 'length') GROUP BY file_id
"""
