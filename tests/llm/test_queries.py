"""Tests for the predefined queries, run against the shared test tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linework.llm import queries
from linework.llm.neighbours import build_index, recall, brute_force_search
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import (
    assert_matches_sql,
    assert_same_table,
    get_data_dir,
    connect_duckdb,
)

EXPECTED_SCHEMAS = {
    queries.unrepeated_lines: "doc_id:bigint,n_lines:bigint,n_removed:bigint,text:string",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,"
    "source:string",
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Copy the smallest shared tables, adding documents with edge-case texts and null columns."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "embeddings", "conversations"):
        table = pq.read_table(f"{get_data_dir('sf0.001')}/{name}.parquet")
        if name == "documents":
            edge_case_rows = [
                {"doc_id": -i, "text": text}
                for i, text in enumerate(EDGE_CASE_TEXTS, 1)
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_unrepeated_words_matches_reference_sql(spark, tables):
    result = queries.unrepeated_words(spark, tables)
    assert_matches_sql(result, queries.UNREPEATED_WORDS_SQL, tables)


def test_base_quality_metrics_match_sql_and_failing_documents_are_rejected(
    spark, tables
):
    quality_df = queries.quality_verdicts(spark, tables)
    with connect_duckdb(tables) as connection:
        expected = pa.table(connection.sql(queries.BASE_MEASURES_SQL))
    assert_same_table(quality_df.select(expected.column_names).toArrow(), expected)
    assert quality_df.filter("kept AND base_failed").isEmpty()


def test_token_counts_and_ids_match_sentencepiece(spark, tables, vocabulary):
    docs = pq.read_table(f"{tables}/documents.parquet").to_pydict()
    token_ids = dict(
        zip(
            docs["doc_id"], (vocabulary.processor.encode(t or "") for t in docs["text"])
        )
    )
    assert dict(queries.token_counts(spark, tables).collect()) == {
        doc_id: len(token_ids[doc_id]) for doc_id in token_ids
    }
    encoded = sorted(queries.encoded_documents(spark, tables).collect())
    assert encoded == [
        (doc_id, token_ids[doc_id], True, len(token_ids[doc_id]))
        for doc_id in sorted(token_ids)
    ]


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_query_returns_expected_schema_and_one_row_per_document(spark, tables, query):
    result = query(spark, tables)
    assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    doc_ids = pq.read_table(f"{tables}/documents.parquet")["doc_id"].to_pylist()
    assert sorted(row.doc_id for row in result.collect()) == sorted(doc_ids)


def test_nearest_neighbours_meets_recall_threshold(spark, tables):
    embeddings_df = spark.read.parquet(f"{tables}/embeddings.parquet")
    approx_df = queries.nearest_neighbours(spark, tables)
    expected_schema = "query_id:bigint,rank:int,vec_id:bigint,score:double"
    assert approx_df.schema.simpleString() == f"struct<{expected_schema}>"
    exact_df = brute_force_search(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 20 = 0"), 20
    )
    assert (
        approx_df.count() == exact_df.count() > 0 and recall(approx_df, exact_df) >= 0.9
    )


def test_every_turn_is_formatted(spark, tables):
    n_turns = sum(
        row.n_turns for row in queries.formatted_chats(spark, tables).collect()
    )
    assert n_turns == pq.read_table(f"{tables}/conversations.parquet").num_rows
