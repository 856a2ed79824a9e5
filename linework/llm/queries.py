"""Predefined queries that run each operator with standard settings on a directory of tables.

They read ``documents`` (``doc_id``, ``text``, ``source``), ``embeddings`` (``vec_id``,
``embedding``) and ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from linework.llm.chat import format_conversations
from linework.llm.language_model import score_documents
from linework.llm.line_dedup import remove_similar_lines
from linework.llm.mixing import round_robin_weights, plan_mix
from linework.llm.neighbours import build_index, search_index
from linework.llm.piece_codec import encode_documents
from linework.llm.quality import (
    Policy,
    apply_policy,
    build_rule_results,
    explain_rejections,
)
from linework.llm.simhash import near_duplicate_groups
from linework.llm.substring_dedup import remove_repeats
from linework.llm.token_counts import count_tokens
from linework.llm.vocabulary import load_vocabulary
from linework.llm.workspace import Workspace
from linework.storage.paths import escape_glob

# A budget of 1.5 times the corpus word count, with at most two epochs per source.
STANDARD_MIX = {"weigh": round_robin_weights([5, 2, 1]), "budget": 1.5, "max_epochs": 2}
# The rules that every policy requires.
BASE_RULES = Policy(0, required=("too_short", "repeated_phrases"))

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "documents").select("doc_id", "text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SentencePiece tokens in each document."""
    return count_tokens(_read_texts(spark, data_dir), load_vocabulary()).drop("text")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and flag whether the tokens round-trip."""
    encoded = encode_documents(_read_texts(spark, data_dir), load_vocabulary())
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


UNREPEATED_WORDS_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (SELECT *, whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
covered AS (
    SELECT *,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of 35 or more words; return word counts and a text digest."""
    single_spaced = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(single_spaced, lit("")), 256).alias("kept_sha256")
    deduplicated = remove_repeats(_read_texts(spark, data_dir), min_words=35)
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least 0.8 to an earlier line's."""
    deduplicated = remove_similar_lines(_read_texts(spark, data_dir), threshold=0.8)
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on a 6/7 split."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 7
    scored = score_documents(
        _read_texts(spark, data_dir), trains=~fold.eqNullSafe(2), order=3
    )
    return scored.scores.select(
        "doc_id",
        (~col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(scored.totals.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


BASE_MEASURES_SQL = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format(text="text")} AS words,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT *, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS phrase
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
judged AS (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS repeats FROM windows),
covered AS (
    SELECT *,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS repeated
    FROM judged
),
sums AS (
    SELECT doc_id, sum(length(word)) AS chars, count(*) FILTER (repeated) AS repeated
    FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN sums USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, its failed rules, and whether it passes the current policy.

    If dropping a single rule would recover a document, its row also reports the total number of
    documents that dropping that rule would recover.
    """
    with Workspace() as workspace:
        rule_results = workspace.store(
            build_rule_results(_read_texts(spark, data_dir)), lasting=True
        ).rows
    results = explain_rejections(apply_policy(rule_results))
    results = results.withColumn("base_failed", ~BASE_RULES.keeps(col("failures")))
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    leading_cols = ("doc_id", *base_cols, "kept")
    return results.select(*leading_cols, *results.drop(*leading_cols).columns)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its component's minimum id at Hamming radius 2."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, radius=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    mix = plan_mix(_read_table(spark, data_dir, "documents"), **STANDARD_MIX)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector with an id divisible by 20."""
    vectors = _read_table(spark, data_dir, "embeddings")
    neighbours = search_index(
        build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )
    return neighbours.orderBy("query_id", "rank")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles and format it as ChatML with its training spans."""
    return format_conversations(_read_table(spark, data_dir, "conversations"))
