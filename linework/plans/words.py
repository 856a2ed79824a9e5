"""Word-level queries on free text."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from linework.jobs.words import (
    NAMED_COPIES,
    read_word_index,
    write_tokens,
    write_word_counts,
    write_word_index,
)
from linework.operators import words
from linework.operators.centrality import rank_words
from linework.plans import sql
from linework.plans.inputs import (
    read_non_null_lines,
    read_side_file,
    create_table_job,
    table_path,
    text_job,
)
from linework.session import ensure_parallelism
from linework.sinks.text import COPY_COLUMN
from linework.sources.outputs import (
    read_numbered_output,
    read_output,
    read_partitioned_output,
    split_columns,
)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences in a table of multi-line documents."""
    documents_df = spark.read.schema("text string").parquet(
        table_path(data_dir, "documents")
    )
    return words.count_words(ensure_parallelism(documents_df), text="text")


DOCUMENT_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({sql.tokens("text")}) AS word FROM documents) GROUP BY word
"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token occurrence, with a count of 1."""
    return words.tokenize(read_non_null_lines(spark, data_dir, "text_lines"))


def tokenize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tokenization job on text files and return its output."""
    with text_job(spark, data_dir, "text_lines") as files:
        write_tokens(files)
    return split_columns(read_output(spark, files.output), word="string", n="long")


TOKENS_SQL = f"SELECT word, 1::BIGINT AS n FROM {sql.WORDS}"


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job and return its main output and two named copies."""
    with text_job(spark, data_dir, "text_lines") as files:
        write_word_counts(files, NAMED_COPIES)
    output_df = read_partitioned_output(spark, files.output, COPY_COLUMN).drop(
        "file_name"
    )
    return split_columns(output_df, word="string", n="long")


WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM {sql.WORDS} GROUP BY word"
COPIED_WORD_COUNTS_SQL = f"""
SELECT unnest(['main', 'name111', 'name222']) AS output_name, word, n FROM ({WORD_COUNTS_SQL})
"""


def vocabulary_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts to a single sorted file and return its numbered lines."""
    files = create_table_job(spark, data_dir, "text_lines", single_file=True)
    write_word_counts(files)
    return read_numbered_output(spark, files.output)


VOCABULARY_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY word) AS line_no, word || chr(9) || n AS line
FROM ({WORD_COUNTS_SQL})
"""


def top_words_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words per feed, excluding stop words."""
    stop_words_df = read_side_file(spark, data_dir, "stop_words.txt")
    return words.top_words(
        read_non_null_lines(spark, data_dir, "text_lines"), stop_words_df, k=100
    )


STOP_WORDS_SQL = f"""
SELECT DISTINCT unnest({sql.tokens()}) AS word FROM side_lines WHERE file_name = 'stop_words.txt'
"""
TOP_WORDS_SQL = f"""
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, word) AS place,
       word, count(*) AS n
FROM {sql.WORDS} WHERE word NOT IN ({STOP_WORDS_SQL})
GROUP BY feed, word QUALIFY place <= 100
"""


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back an inverted index with each word's count and first offset per file."""
    files = create_table_job(spark, data_dir, "text_lines")
    write_word_index(files)
    return read_word_index(spark, files.output)


WORD_INDEX_SQL = f"""
SELECT word, file_id, count(*) AS n, min(byte_offset) AS first_offset,
       count(*) OVER (PARTITION BY word) AS n_files
FROM (SELECT *, unnest({sql.tokens()}) AS word FROM {sql.deduplicated_lines("text_lines")})
GROUP BY word, file_id
"""


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bigram's count and its relative frequency given the first word."""
    return words.count_word_pairs(read_non_null_lines(spark, data_dir, "text_lines"))


WORD_PAIRS_SQL = f"""
SELECT first_word, second_word, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY first_word) AS pair_share
FROM (
    SELECT unnest(t) AS first_word, unnest(t[2:]) AS second_word
    FROM (SELECT {sql.tokens()} AS t FROM text_lines)
)
WHERE second_word IS NOT NULL GROUP BY first_word, second_word
"""


def vocabulary_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which words appeared, disappeared or changed in frequency since 8 June 2016."""
    cutoff = datetime(2016, 6, 8, tzinfo=UTC)
    return words.compare_periods(
        read_non_null_lines(spark, data_dir, "text_lines"), cutoff
    )


VOCABULARY_CHANGE_SQL = f"""
SELECT *, CASE WHEN n_before = 0 THEN 'new' WHEN n_after = 0 THEN 'gone' ELSE 'kept' END AS status,
       if(status = 'kept', (n_after / sum(n_after) OVER ()) / (n_before / sum(n_before) OVER ()),
          NULL) AS ratio
FROM (
    SELECT word, count(*) FILTER ({sql.LANDED_AT} < '2016-06-08') AS n_before,
           count(*) - n_before AS n_after
    FROM {sql.WORDS} GROUP BY word
)
"""


def word_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's keyword score using PageRank on the word adjacency graph."""
    return rank_words(
        read_non_null_lines(spark, data_dir, "text_lines"), iterations=10, damping=0.85
    )


_RANK_STEP_SQL = """,
scores_{after} AS MATERIALIZED (
    SELECT word, 0.15 / v + 0.85 * (coalesce(received, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores_{before}
        WHERE word NOT IN (SELECT first_word FROM edges)
    ) / v) AS score
    FROM nodes LEFT JOIN (
        SELECT second_word, sum(score * pair_share) AS received
        FROM edges JOIN scores_{before} ON word = first_word GROUP BY second_word
    ) ON word = second_word
)"""
WORD_RANK_SQL = f"""
WITH edges AS MATERIALIZED ({WORD_PAIRS_SQL}),
nodes AS MATERIALIZED (SELECT word, count(*) OVER () AS v FROM ({WORD_COUNTS_SQL})),
scores_0 AS (SELECT word, 1 / v AS score FROM nodes)
{"".join(_RANK_STEP_SQL.format(before=step, after=step + 1) for step in range(10))}
SELECT word, score FROM scores_10
"""
