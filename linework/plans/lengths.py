"""Queries on line and word lengths."""

from pyspark.sql import DataFrame, SparkSession

from linework.functions.text import utf16_length
from linework.jobs.lengths import report_mean_length, write_length_totals
from linework.operators import lengths
from linework.operators.words import words
from linework.plans import sql
from linework.plans.inputs import read_non_null_lines, text_job
from linework.sources.outputs import read_output, split_columns
from linework.sources.tables import POSITION_COLUMNS

_LINE_LENGTHS = f"(SELECT *, {sql.length()} AS size FROM {sql.TEXT})"
_WORD_LENGTHS = f"(SELECT *, {sql.length('word')} AS size FROM {sql.WORDS})"
_TOTALS = """
SELECT unnest(['count', 'length']) AS metric, unnest([count(*), sum(size)::BIGINT]) AS total
FROM {} HAVING count(*) > 0
"""
_MEAN = """
SELECT count(*) AS {}, coalesce(sum(size), 0)::BIGINT AS total_length,
       sum(size) / count(*) AS mean_length
FROM {}
"""


def line_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and length of each line."""
    lines = read_non_null_lines(spark, data_dir, "text_lines")
    return lines.select(*POSITION_COLUMNS, utf16_length("line").alias("line_length"))


LINE_LENGTHS_SQL = (
    f"SELECT file_id, byte_offset, size AS line_length FROM {_LINE_LENGTHS}"
)


def token_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token occurrence with its length."""
    return lengths.word_lengths(read_non_null_lines(spark, data_dir, "text_lines"))


TOKEN_LENGTHS_SQL = f"SELECT word, size AS word_length FROM {_WORD_LENGTHS}"


def metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit ``count`` and ``length`` metrics per line, which sum by key to the length totals."""
    return lengths.emit_length_metrics(
        read_non_null_lines(spark, data_dir, "text_lines"), *POSITION_COLUMNS
    )


METRIC_ROWS_SQL = f"""
SELECT file_id, byte_offset, unnest(['count', 'length']) AS metric, unnest([1, size]) AS amount
FROM {_LINE_LENGTHS}
"""


def line_length_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of lines and their total length."""
    return lengths.length_totals(read_non_null_lines(spark, data_dir, "text_lines"))


def line_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the length totals job on exported text files and return its output."""
    with text_job(spark, data_dir, "text_lines") as files:
        write_length_totals(files)
    return split_columns(
        read_output(spark, files.output), metric="string", total="long"
    )


LINE_TOTALS_SQL = _TOTALS.format(_LINE_LENGTHS)


def word_length_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of token occurrences and their total length."""
    return lengths.length_totals(
        words(read_non_null_lines(spark, data_dir, "text_lines")), "word"
    )


WORD_TOTALS_SQL = _TOTALS.format(_WORD_LENGTHS)


def line_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean line length from the totals written by the job."""
    with text_job(spark, data_dir, "text_lines") as files:
        report = report_mean_length(files)
    return report.withColumnRenamed("item_count", "line_count")


LINE_TOTALS_AND_MEAN_SQL = _MEAN.format("line_count", _LINE_LENGTHS)


def word_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean word length from the totals written by the job."""
    with text_job(spark, data_dir, "text_lines") as files:
        report = report_mean_length(files, of_words=True)
    return report.withColumnRenamed("item_count", "word_count")


WORD_TOTALS_AND_MEAN_SQL = _MEAN.format("word_count", _WORD_LENGTHS)


def mean_line_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean line length, including empty lines."""
    return lengths.mean_length(read_non_null_lines(spark, data_dir, "text_lines"))


MEAN_LINE_LENGTH_SQL = f"SELECT mean_length FROM ({LINE_TOTALS_AND_MEAN_SQL})"


def mean_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean length over all token occurrences rather than distinct words."""
    return lengths.mean_length(
        words(read_non_null_lines(spark, data_dir, "text_lines")), "word"
    )


MEAN_WORD_LENGTH_SQL = f"SELECT mean_length FROM ({WORD_TOTALS_AND_MEAN_SQL})"


def word_length_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, median and maximum of word lengths per feed."""
    return lengths.describe_word_lengths(
        read_non_null_lines(spark, data_dir, "text_lines")
    )


WORD_LENGTH_STATS_SQL = f"""
SELECT feed, count(*) AS n_tokens, avg(size) AS mean_length, stddev_pop(size) AS stddev_length,
       median(size)::DOUBLE AS median_length, max(size) AS max_length
FROM {_WORD_LENGTHS} GROUP BY feed
"""


def line_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of line lengths with cumulative counts."""
    return lengths.length_histogram(read_non_null_lines(spark, data_dir, "text_lines"))


LINE_LENGTH_HISTOGRAM_SQL = f"""
SELECT size AS line_length, count(*) AS n, (sum(count(*)) OVER (ORDER BY size))::BIGINT AS n_up_to
FROM {_LINE_LENGTHS} GROUP BY size
"""


def line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p1, p25, p50, p75 and p99 line lengths per event feed without sorting the lines."""
    return lengths.length_quantiles(
        read_non_null_lines(spark, data_dir, "event_lines"), [1, 25, 50, 75, 99]
    )


LINE_LENGTH_QUANTILES_SQL = f"""
SELECT feed, pct, len(sizes) AS n_lines, sizes[(pct * len(sizes) + 99) // 100] AS line_length
FROM (
    SELECT feed, unnest([1, 25, 50, 75, 99]) AS pct, list_sort(list({sql.length()})) AS sizes
    FROM {sql.EVENTS} GROUP BY feed
)
"""


def longest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of the 100 longest event lines."""
    return lengths.find_longest(
        read_non_null_lines(spark, data_dir, "event_lines"), k=100
    )


LONGEST_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY {sql.length()} DESC, file_id, byte_offset) AS place,
       file_id, byte_offset, {sql.length()} AS line_length
FROM {sql.deduplicated_lines("event_lines")} QUALIFY place <= 100
"""


def file_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line, word, length and byte statistics for each text file."""
    return lengths.describe_files(read_non_null_lines(spark, data_dir, "text_lines"))


FILE_LINE_STATS_SQL = f"""
SELECT file_id, count(*) AS n_lines, count(*) FILTER (len({sql.tokens()}) = 0) AS n_blank,
       sum(len({sql.tokens()}))::BIGINT AS n_tokens, sum({sql.length()})::BIGINT AS total_length,
       max({sql.length()}) AS max_length, sum(strlen(line))::BIGINT AS n_bytes
FROM {sql.deduplicated_lines("text_lines")} GROUP BY file_id
"""
