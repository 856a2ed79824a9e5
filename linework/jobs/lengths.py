"""Jobs that compute the total and mean length of lines or words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from linework.jobs.files import JobFiles
from linework.operators.counters import compute_means_from_totals
from linework.operators.lengths import length_totals
from linework.operators.words import words
from linework.sinks.text import write_lines
from linework.sources.outputs import read_output


def write_length_totals(files: JobFiles, of_words: bool = False) -> None:
    """Write the ``count`` and total ``length`` of lines or words to one file, if there are any."""
    lines = files.read()
    totals = length_totals(words(lines), "word") if of_words else length_totals(lines)
    write_lines(totals, files.output, single_file=True)


def read_mean_length(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved totals as one row of ``item_count``, ``total_length`` and ``mean_length``."""
    totals = read_output(spark, folder).withColumn(
        "place", monotonically_increasing_id()
    )
    return compute_means_from_totals(totals, "place")


def report_mean_length(files: JobFiles, of_words: bool = False) -> DataFrame:
    """Write the totals and return the mean computed from the output file."""
    write_length_totals(files, of_words)
    return read_mean_length(files.spark, files.output)
