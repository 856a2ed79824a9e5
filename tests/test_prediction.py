"""Tests that compare feed and channel predictions with Python baselines on held-out files."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from linework.jobs.prediction import read_accuracy, write_predictions
from linework.operators.joins import BROADCAST_LIMIT_SETTING
from linework.operators.naive_bayes import train_word_model
from linework.operators.prediction import CHANNELS, guess_feeds, impute_channels
from linework.operators.rules import train_rules
from linework.plans import estimates, sql
from linework.plans.inputs import read_non_null_lines, create_table_job
from linework.session import session_settings
from tests.support import get_data_dir, connect_duckdb, collect_tuples


def read_distinct_rows(data_dir, table):
    statement = (
        f"SELECT file_id, byte_offset, feed, line FROM {sql.deduplicated_lines(table)}"
    )
    return connect_duckdb(data_dir).sql(statement).fetchall()


def split(examples):
    """Split ``(file_id, offset, features, label)`` rows into training and keyed prediction sets."""
    training, prediction_set = [], {}
    for file_id, offset, features, label in examples:
        if label is not None and file_id % 5:
            training.append((features, label))
        else:
            prediction_set[file_id, offset, label is not None] = (features, label)
    return training, prediction_set


def load_text_examples(data_dir):
    return split(
        (file_id, offset, words, feed)
        for file_id, offset, feed, line in read_distinct_rows(data_dir, "text_lines")
        if (words := tuple(re.findall("[^ \t\f]+", line)))
    )


def load_record_examples(data_dir):
    return split(
        (
            file_id,
            offset,
            tuple(fields[3:6]),
            next((f for f in fields[7:] if f in CHANNELS), None),
        )
        for file_id, offset, _, line in read_distinct_rows(data_dir, "record_lines")
        if len(fields := line.rstrip("|").split("|")) in (7, 8)
    )


def validate_and_collect_predictions(predictions_df, training, wanted):
    """Assert model-independent invariants and return the predictions by key."""
    rows = collect_tuples(predictions_df)
    assert Counter(row[:3] for row in rows) == Counter(wanted.keys())
    assert {row[3] for row in rows} <= ({label for _, label in training} or {None})
    feature_prediction_pairs = {(wanted[row[:3]][0], row[3]) for row in rows}
    assert len(feature_prediction_pairs) == len(dict(feature_prediction_pairs))
    return {row[:3]: row[3] for row in rows}


def accuracy(predictions, wanted):
    is_correct = [
        predictions[key] == label
        for key, (_, label) in wanted.items()
        if label is not None
    ]
    return sum(is_correct) / len(is_correct)


@pytest.mark.parametrize("broadcast_limit", [64 << 20, 50_000])
@pytest.mark.parametrize("tables", ["odd", "shared"])
def test_feed_predictions_match_naive_bayes_reference(
    spark, odd_data, tables, broadcast_limit
):
    data_dir = odd_data if tables == "odd" else get_data_dir("sf0.01")
    training, prediction_set = load_text_examples(data_dir)
    n_lines = Counter(label for _, label in training)
    counts_by_label = defaultdict(Counter)
    for words, label in training:
        counts_by_label[label].update(words)
    vocabulary = set().union(*counts_by_label.values())
    denominators = {
        label: counts.total() + len(vocabulary)
        for label, counts in counts_by_label.items()
    }

    def score(words, label):
        likelihoods = [
            (counts_by_label[label][word] + 1) / denominators[label]
            for word in words
            if word in vocabulary
        ]
        return sum(map(math.log, [n_lines[label], *likelihoods]))

    with session_settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        predictions = validate_and_collect_predictions(
            estimates.guess_line_feed(spark, data_dir), training, prediction_set
        )
    for key, (words, _) in prediction_set.items():
        best_score = max(score(words, label) for label in counts_by_label)
        assert score(words, predictions[key]) == pytest.approx(
            best_score, abs=1e-6 * (len(words) + 1)
        )


def test_model_schema_is_independent_of_feed_count(spark):
    def train_and_predict(n_feeds):
        lines_df = spark.range(n_feeds).selectExpr(
            "id",
            "'feed' || id AS feed",
            "concat_ws(' ', 'own' || id, 'kin' || id % 50) AS line",
        )
        model = train_word_model(lines_df, "feed")
        return model, model.predict(lines_df, ["id"], "guessed")

    (small_model, _), (large_model, predictions_df) = train_and_predict(
        3
    ), train_and_predict(2000)
    assert small_model.word_counts.schema == large_model.word_counts.schema
    assert small_model.labels.schema == large_model.labels.schema
    assert sorted(collect_tuples(predictions_df)) == [
        (i, f"feed{i}") for i in range(2000)
    ]


def test_label_with_no_matching_words_can_be_predicted(spark):
    rows = [("terse", "a")] * 9 + [("wordy", "b " * 99 + "rare")]
    model = train_word_model(
        spark.createDataFrame(rows, "feed string, line string"), "feed"
    )
    test_df = spark.createDataFrame(
        enumerate(["rare", "b b", "unseen"]), "id long, line string"
    )
    expected = [(0, "terse"), (1, "wordy"), (2, "terse")]
    assert sorted(collect_tuples(model.predict(test_df, ["id"], "guessed"))) == expected


@pytest.mark.parametrize(("scale", "gain"), [("sf0.01", 0.03), ("sf0.1", 0.1)])
def test_channel_imputation_beats_per_service_majority_baseline(spark, scale, gain):
    training, prediction_set = load_record_examples(get_data_dir(scale))
    label_counts = defaultdict(Counter)
    for (_, service, _), label in training:
        label_counts[service][label] += 1
    majority_labels = {
        service: max(sorted(counts), key=counts.get)
        for service, counts in label_counts.items()
    }
    baseline = {
        key: majority_labels.get(features[1])
        for key, (features, _) in prediction_set.items()
    }

    job = create_table_job(spark, get_data_dir(scale), "record_lines")
    predictions = validate_and_collect_predictions(
        write_predictions(job, impute_channels), training, prediction_set
    )
    assert (
        accuracy(predictions, prediction_set)
        > accuracy(baseline, prediction_set) + gain
    )
    assert read_accuracy(spark, job.output).first().accuracy == accuracy(
        predictions, prediction_set
    )


def test_channel_imputation_handles_edge_case_records(spark, as_if_large, odd_data):
    result = estimates.impute_missing_channel(spark, odd_data)
    assert validate_and_collect_predictions(result, *load_record_examples(odd_data))


@pytest.mark.parametrize(
    ("predict", "table"),
    [(guess_feeds, "text_lines"), (impute_channels, "record_lines")],
)
def test_held_out_files_are_excluded_from_training(spark, odd_data, predict, table):
    result = predict(
        read_non_null_lines(spark, odd_data, table).withColumn(
            "file_id", col("file_id") * 5
        )
    )
    assert {row[-1] for row in collect_tuples(result.rows)} == {None}
    assert result.n_held_out > 0
    assert result.accuracy == 0


@pytest.mark.parametrize(
    "query", [estimates.guess_line_feed, estimates.impute_missing_channel]
)
def test_empty_input_returns_no_predictions(spark, empty_data, query):
    assert collect_tuples(query(spark, empty_data)) == []


def test_rule_exception_requires_sufficient_support(spark):
    rows = (
        [("s", "usual", "b")] * 40
        + [("s", "rare", "a")] * 2
        + [("s", "clear", "a")] * 9
    )
    rows += [("tie", "usual", "b"), ("tie", "usual", "a")]
    training_df = spark.createDataFrame(rows, "main string, other string, label string")
    model = train_rules(training_df, "label", ["b", "a"], "main", ["other"])

    cases = [
        ("s", "rare", "b"),
        ("s", "clear", "a"),
        ("tie", "x", "a"),
        ("unseen", "clear", "b"),
    ]
    test_df = spark.createDataFrame(
        [case[:2] for case in cases], "main string, other string"
    )
    assert sorted(
        collect_tuples(model.predict(test_df, test_df.columns, "guess"))
    ) == sorted(cases)
