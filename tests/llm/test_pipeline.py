"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    make_rows_with_edge_cases,
    generate_words,
)


def wrap_words(words: list[str], per_line: int) -> str:
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, len(words), per_line)
    )


def test_pipeline_output_reflects_every_stage(spark, tmp_path, vocabulary):
    rng = random.Random(1)
    originals = [generate_words(rng, 240, 100_000) for _ in range(40)]
    clean_texts = [wrap_words(words, 20) for words in originals]
    footer = "all rights in this made-up page are reserved by nobody"
    texts = [f"{text}\n{footer} {n}" for n, text in enumerate(clean_texts)]
    low_quality_text, near_duplicate = (
        "#|# " * 200,
        wrap_words(originals[3], 120).capitalize(),
    )
    texts += [low_quality_text, None, clean_texts[5], near_duplicate]
    rows = [(n, text, "ab"[n % 4 > 0]) for n, text in enumerate(texts)]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    for row in result:
        expected = clean_texts[row.doc_id] if row.doc_id else texts[0]
        assert vocabulary.processor.decode(row.token_ids) == expected
        assert row.lossless and row.n_chars == len(expected)
    sample_counts = Counter(row.doc_id for row in result)
    assert sample_counts.keys() == set(range(40)) and max(sample_counts.values()) == 2
    assert Counter(row.source for row in result) == {"a": 20, "b": 40}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    rng = random.Random(1)
    rows = make_rows_with_edge_cases(
        [wrap_words(generate_words(rng, size), 30) for size in (100, 30_000, 80)]
    )
    rows = [(*row, [None, "web"][n % 2]) for n, row in enumerate(rows)]
    docs = documents(spark, rows, clashing=True)
    docs = docs.withColumn("n_lines", lit("mine"))
    result = stage(spark, docs, "")
    assert_columns_pass_through(result)
    assert {row.n_lines for row in result.collect()} == {"mine"}
    assert result.dtypes == docs.dtypes or stage is corpus_pipeline.STAGES[-1][1]
    assert stage(spark, docs.limit(0), "").collect() == []
