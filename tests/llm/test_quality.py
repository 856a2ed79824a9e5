"""Tests for text quality metrics, rule failure bitmasks, policies and ablations."""

import random
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from linework.llm.quality import (
    CURRENT_POLICY,
    RULES,
    STRICT_LAYOUT_POLICY,
    compute_ablations,
    apply_policy,
    build_rule_results,
    explain_rejections,
    filter_by_policy,
)
from linework.llm.text_measures import measure
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    make_rows_with_edge_cases,
    generate_words,
    split_words,
)
from tests.support import get_data_dir, get_physical_plan

FRAGMENTS = [
    "a",
    "b",
    "É",
    "AB",
    "#|",
    "😀",
    " ",
    " ",
    "\n",
    "\r",
    "\x0b",
    "\xa0",
    "a b a ",
]
TEXTS = st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_metrics_match_python_reference(texts):
    for text, metrics in zip(texts, measure(pa.array(texts, pa.string())).to_pylist()):
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        repeat_starts = [
            i for i, trigram in enumerate(trigrams) if trigrams.count(trigram) > 1
        ]
        expected = {
            "n_words": len(words),
            "word_chars": len("".join(words)),
            "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
            "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(
                {i + offset for i in repeat_starts for offset in range(3)}
            ),
            "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
            "n_shouted_words": sum(word.isupper() and len(word) > 1 for word in words),
            "n_top_word": max(Counter(words).values(), default=0),
        }
        assert expected.items() <= metrics.items()


def make_low_quality_texts() -> dict[tuple[str, ...], str]:
    """Return synthetic texts keyed by the rules they fail."""
    words = [f"word{n}" for n in range(100)]
    lines = [" ".join(words[i : i + 10]) for i in range(0, 100, 10)]
    return {
        (): " ".join(words[:50]),
        ("too_short",): " ".join(words[:49]),
        ("repeated_phrases",): " ".join(words + words[:34]),
        ("short_words",): " ".join(a + b for a in "abcdefgh" for b in "abcdefgh"),
        ("long_words",): " ".join(word * 2 for word in words),
        ("many_symbols",): " ".join(f"#{word}" for word in words),
        ("few_letters",): " ".join(words + [str(1000 + n) for n in range(26)]),
        ("bullet_list",): "\n".join(f"  • {line}" for line in lines),
        ("teaser_lines",): "\n".join(f"{line}... " for line in lines),
        ("bullet_list", "teaser_lines"): "\n".join(f"- {line}…" for line in lines),
        ("some_repeated_lines",): "\nfooter\n".join(lines),
        ("some_repeated_lines", "mostly_repeated_lines"): "\nfooter\nheader\n".join(
            lines
        ),
        ("shouting",): " ".join(words).upper(),
        ("stuffed_word",): " cheap ".join(words),
    }


def test_evaluates_policies_and_ablations_from_stored_rule_results(spark, tmp_path):
    failed_rules, texts = zip(*make_low_quality_texts().items())
    build_rule_results(documents(spark, list(enumerate(texts)))).write.parquet(
        str(tmp_path / "ledger")
    )
    rule_results = spark.read.parquet(str(tmp_path / "ledger"))

    def passes_policy(policy, rules) -> bool:
        return (
            not set(rules) & set(policy.required)
            and len(set(rules) & set(policy.advisory)) < 2
        )

    policies = (STRICT_LAYOUT_POLICY, CURRENT_POLICY)
    report = {
        (row.policy_version, row.rule): row
        for row in compute_ablations(rule_results, policies).collect()
    }
    for policy in policies:
        decisions = apply_policy(rule_results, policy).orderBy("doc_id").collect()
        assert [tuple(row.failed_rules) for row in decisions] == list(failed_rules)
        assert [row.kept for row in decisions] == [
            passes_policy(policy, rules) for rules in failed_rules
        ]
        for name, _ in RULES:
            row = report[policy.version, name]
            assert row.n_failing == sum(name in rules for rules in failed_rules) > 0
            assert row.n_kept == sum(
                passes_policy(policy, rules) for rules in failed_rules
            )
            assert row.n_kept + row.n_regained == sum(
                passes_policy(policy, {*f} - {name}) for f in failed_rules
            )
    bullet_list_row = report[2, "bullet_list"]
    assert (bullet_list_row.always_with, bullet_list_row.ever_with) == (
        0b01000000,
        0b11000000,
    )


def test_rejection_reports_single_responsible_rule(spark):
    rule_masks = {rule.name: 1 << bit for bit, rule in enumerate(RULES)}
    cases = [
        ((), None, None),
        (("teaser_lines",), None, None),
        (("too_short",), "too_short", 2),
        (("too_short", "teaser_lines"), "too_short", 2),
        (("too_short", "shouting"), None, None),
        (("bullet_list", "teaser_lines"), "bullet_list", 1),
    ]
    rows = [
        (n, sum(map(rule_masks.get, case[0])), "mine", "old")
        for n, case in enumerate(cases)
    ]
    rule_results = spark.createDataFrame(
        rows, ["doc_id", "failures", "rule", "n_regained"]
    )
    explanations = sorted(explain_rejections(rule_results).drop("failures").collect())
    assert explanations == [(n, "mine", *case[1:]) for n, case in enumerate(cases)]


def test_filters_edge_case_rows_independently_in_single_pass(spark):
    rng = random.Random(1)
    rows = make_rows_with_edge_cases(
        [" ".join(generate_words(rng, size)) for size in (60, 200_000, 90)]
    )
    docs = documents(spark, rows, clashing=True)
    assert build_rule_results(docs).count() == len(rows)
    filtered_df = filter_by_policy(docs)
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        0: 2,
        1: 1,
        2: 1,
        None: 1,
    }
    assert filtered_df.columns == docs.columns
    assert_columns_pass_through(filtered_df)
    plan = get_physical_plan(filter_by_policy(docs))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_policy_decisions_match_quality_labels(spark):
    docs, labels = (
        spark.read.parquet(f"{get_data_dir('sf0.01')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    decisions_df = (
        apply_policy(build_rule_results(docs))
        .filter("n_words >= 50")
        .join(labels, "doc_id")
    )
    is_correct = (col("kept") == (col("quality") == 1)).cast("double")
    assert decisions_df.agg(avg(is_correct)).first()[0] > 0.99


def test_handles_empty_input(spark):
    rule_results = build_rule_results(documents(spark, []))
    assert (
        apply_policy(rule_results).collect()
        == compute_ablations(rule_results).collect()
        == []
    )
    assert explain_rejections(rule_results).collect() == []
