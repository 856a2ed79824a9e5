"""Tokenization, word count and inverted index jobs for text files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, when

from linework.jobs.files import JobFiles
from linework.operators.joins import HOT_GROUP_ROWS, with_group_total
from linework.operators.ordering import sort_by_key
from linework.operators.words import count_words, tokenize, build_word_postings
from linework.session import ensure_parallelism, estimate_partition_count
from linework.sinks.tables import write_table
from linework.sinks.text import write_copies
from linework.sources.outputs import read_table_output
from linework.storage.scratch import save_with

# Output names for a word count with named copies: the main output and the two standard copies.
MAIN_OUTPUT = "main"
NAMED_COPIES = ("name111", "name222")

INDEX_SCHEMA = "word string, file_id long, n long, first_offset long, n_files long"
_INDEX_PARTITION_COLUMNS = ("n_buckets", "bucket")
_HOT_BUCKET = -1


def write_tokens(files: JobFiles) -> None:
    """Write ``token<TAB>1`` for every token occurrence, with no aggregation, sort or shuffle."""
    files.write(tokenize(files.read()))


def write_word_counts(files: JobFiles, copies: Sequence[str] = ()) -> None:
    """Write ``word<TAB>count``, sorted by word.

    With ``copies``, the output has a subfolder for the main result and one for each named copy.
    """
    counts = sort_by_key(count_words(ensure_parallelism(files.read())), "word")
    if copies:
        write_copies(counts, files.output, [MAIN_OUTPUT, *copies], files.single_file)
    else:
        files.write(counts)


def _hash_bucket(word: Column) -> Column:
    # Matches Spark's hash partitioning, so all non-hot words in a task share one bucket.
    return pmod(F.hash(word), col("n_buckets"))


def write_word_index(files: JobFiles, hot_files: int = HOT_GROUP_ROWS) -> None:
    """Write an inverted index of a line table, partitioned by each word's hash bucket.

    The index has one row per word and file rather than a posting list per word, and each row
    includes the word's document frequency. Hot words, found in more than ``hot_files`` files, are
    spread across tasks and get a dedicated bucket, so no task writes more than two files.
    """
    postings, metrics = save_with(
        build_word_postings(files.read_table()), n_rows=count("*")
    )
    n_buckets = estimate_partition_count(files.spark, metrics["n_rows"])
    bucket = when(col("n_files") > hot_files, _HOT_BUCKET).otherwise(
        _hash_bucket(col("word"))
    )
    index = (
        with_group_total(
            postings, "word", lit(1), "n_files", "file_id", n_buckets, hot_files
        )
        .withColumn("n_buckets", lit(n_buckets))
        .withColumn("bucket", bucket)
        .sortWithinPartitions(*_INDEX_PARTITION_COLUMNS, "word")
    )
    write_table(index, files.output, partition_by=_INDEX_PARTITION_COLUMNS)


def read_word_index(
    spark: SparkSession, folder: str, word: str | None = None
) -> DataFrame:
    """Read the index, or one word's rows from its hash bucket, falling back to the hot bucket."""
    index = read_table_output(
        spark, folder, f"{INDEX_SCHEMA}, n_buckets int, bucket int"
    )
    if word is not None:
        postings = index.filter(col("word") == word)
        index = postings.filter(col("bucket") == _hash_bucket(lit(word)))
        if index.isEmpty():
            index = postings.filter(col("bucket") == _HOT_BUCKET)
    return index.drop(*_INDEX_PARTITION_COLUMNS)
