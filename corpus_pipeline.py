"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``. Its output is materialised as Parquet and read back
as the next stage's input. Usage: ``corpus_pipeline.py TABLES OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from linework.llm.documents import folded, restore_columns
from linework.llm.line_dedup import remove_similar_lines
from linework.llm.mixing import mix_documents
from linework.llm.piece_codec import encode_documents
from linework.llm.quality import filter_by_policy
from linework.llm.queries import STANDARD_MIX
from linework.llm.simhash import drop_near_duplicates
from linework.llm.vocabulary import load_vocabulary
from linework.llm.workspace import Workspace
from linework.session import build_session
from linework.storage import filesystem
from linework.storage.paths import escape_glob
from linework.storage.scratch import cleanup_scratch_dirs


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, such as those with null or empty text."""
    return filter_by_policy(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents whose lines are all removed.

    Documents with no words pass through unchanged. ``n_chars`` is recomputed if present.
    """
    nested_df = folded(docs).withColumn("doc_id", col("row.doc_id"))
    all_lines_removed = (col("n_lines") > 0) & (col("n_removed") == col("n_lines"))
    deduped_df = restore_columns(
        remove_similar_lines(nested_df, threshold=0.8).filter(~all_lines_removed),
        docs.columns,
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and order documents using the standard mix. Each document appears at most twice."""
    return mix_documents(docs, **STANDARD_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ids, validated by a round-trip decode."""
    return encode_documents(docs, load_vocabulary())


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(escape_glob(f"{sf_dir}/documents.parquet"))
    with Workspace() as workspace:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            docs = workspace.store(
                stage(spark, docs, sf_dir), lasting=stage_number == len(STAGES)
            ).rows
    return docs


def main() -> None:
    """Run the pipeline on a folder of tables, and write its result to a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder to write, which must not exist yet")
    args = parser.parse_args()
    with build_session("linework corpus pipeline") as spark:
        if filesystem.glob_paths(spark, escape_glob(args.output)):
            parser.error(f"{args.output} exists already")
        try:
            run(spark, args.tables).write.parquet(args.output)
        finally:
            cleanup_scratch_dirs(spark)


if __name__ == "__main__":
    main()
