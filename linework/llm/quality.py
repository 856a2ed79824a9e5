"""Text quality rules, with results stored as a failure bitmask.

Metrics are computed once per text, and each rule is evaluated once into one bit of ``failures``.
The rule results table holds that bitmask and the metrics. Policies and ablations read only that
table, so trying another policy never rescans the corpus. Most thresholds come from Rae et al.
(2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_and,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from linework.llm.documents import folded, restore_columns
from linework.llm.text_measures import METRICS, measure
from linework.llm.words import make_text_udf


class Rule(NamedTuple):
    """A named SQL predicate over the metrics that is true when a text fails."""

    name: str
    fails: str


# A rule's index is its bit position. Stored results depend on this order, so append new rules.
RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("short_words", "word_chars < 3 * n_words"),
    Rule("long_words", "word_chars > 10 * n_words"),
    Rule("many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule("few_letters", "100 * n_letter_words < 80 * n_words"),
    Rule("bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule("teaser_lines", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule("some_repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("mostly_repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("shouting", "100 * n_shouted_words > 50 * n_words"),
    Rule("stuffed_word", "100 * n_top_word > 30 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """Keeps texts that fail no ``required`` rules and at most ``tolerated`` ``advisory`` rules."""

    version: int
    required: tuple[str, ...]
    advisory: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failures: Column, rules: Sequence[Rule] = RULES) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""
        rule_names = [rule.name for rule in rules]

        def count_failures(selected_names: tuple[str, ...]) -> Column:
            mask = sum(1 << rule_names.index(name) for name in set(selected_names))
            return bit_count(failures.bitwiseAND(mask))

        return (count_failures(self.required) == 0) & (
            count_failures(self.advisory) <= self.tolerated
        )


_WORD_RULES = ("short_words", "long_words", "many_symbols", "few_letters")
_PROSE_RULES = ("too_short", "repeated_phrases", *_WORD_RULES)
_LAYOUT_RULES = ("bullet_list", "teaser_lines", "some_repeated_lines")

STRICT_LAYOUT_POLICY = Policy(1, required=_PROSE_RULES + _LAYOUT_RULES)
# A single layout failure, such as a duplicated footer, no longer rejects a document.
CURRENT_POLICY = Policy(
    2,
    required=(*_PROSE_RULES, "mostly_repeated_lines", "shouting", "stuffed_word"),
    advisory=_LAYOUT_RULES,
)


def _has_bit(failures: Column, bit: int) -> Column:
    return failures.bitwiseAND(1 << bit) != 0


def _clear_bit(failures: Column, bit: int) -> Column:
    return failures.bitwiseAND(~(1 << bit))


def _evaluate_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    if len(rules) > 63:
        raise ValueError("a ledger has room for 63 rules")
    metrics_udf = make_text_udf(measure, ", ".join(f"{name} long" for name in METRICS))
    failure_bits = (
        when(expr(rule.fails), 1 << bit).otherwise(0) for bit, rule in enumerate(rules)
    )
    return (
        folded(docs)
        .withColumn("measures", metrics_udf(make_valid_utf8("text")))
        .select("row", "text", "measures.*")
        .withColumn("failures", sum(failure_bits, lit(0).cast("long")))
    )


def build_rule_results(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the ``doc_id``, metrics and ``failures`` bitmask of each row.

    Each row is evaluated independently on its full text, so ids may be null or non-unique, and
    duplicate rows produce duplicate results. Null text is treated as empty and fails ``too_short``.
    Empty input returns no rows.
    """
    return _evaluate_rules(docs, rules).select("row.doc_id", *METRICS, "failures")


def apply_policy(
    rule_results: DataFrame,
    policy: Policy = CURRENT_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add the ``kept`` flag, ``failed_rules`` names and ``policy_version`` to the rule results."""
    failures = col("failures")
    failed_names = [
        when(_has_bit(failures, bit), rule.name) for bit, rule in enumerate(rules)
    ]
    return rule_results.withColumns(
        {
            "kept": policy.keeps(failures, rules),
            "failed_rules": array_compact(array(failed_names)),
            "policy_version": lit(policy.version),
        }
    )


def compute_ablations(
    rule_results: DataFrame,
    policies: Sequence[Policy] = (CURRENT_POLICY,),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Compute each rule's impact under each policy from a single count of rows per bitmask.

    Returns:
        One row per ``policy_version`` and ``rule``, with ``n_failing`` (rows failing the rule),
        ``n_kept`` (rows the policy keeps), ``n_regained`` (extra rows kept if the rule were
        dropped), and ``always_with`` and ``ever_with`` (the bitwise AND and OR of the failing rows'
        bitmasks, null if there are none). Empty input returns no rows.
    """
    failures = col("failures")
    row_count = col("count")
    cases = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule.name).alias("rule"),
            _has_bit(failures, bit).alias("fails"),
            policy.keeps(failures, rules).alias("kept"),
            policy.keeps(_clear_bit(failures, bit), rules).alias("kept_without"),
        )
        for policy in policies
        for bit, rule in enumerate(rules)
    ]

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    return (
        rule_results.groupBy(failures)
        .count()
        .select(failures, row_count, inline(array(cases)))
        .groupBy("policy_version", "rule")
        .agg(
            count_where(col("fails")).alias("n_failing"),
            count_where(col("kept")).alias("n_kept"),
            count_where(col("kept_without") & ~col("kept")).alias("n_regained"),
            bit_and(when(col("fails"), failures)).alias("always_with"),
            bit_or(when(col("fails"), failures)).alias("ever_with"),
        )
    )


def explain_rejections(
    rule_results: DataFrame,
    policy: Policy = CURRENT_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add each row's ``decisive_rule`` and that rule's ablation count, ``n_regained``.

    The decisive rule is the first rule whose removal would make a rejected text pass the policy.
    Both columns are null for kept texts, and when removing a single rule would not be enough.
    """
    failures = col("failures")
    candidate_rules = [
        when(policy.keeps(_clear_bit(failures, bit), rules), rule.name)
        for bit, rule in enumerate(rules)
    ]
    decisive_rule = when(~policy.keeps(failures, rules), coalesce(*candidate_rules))
    # Safe to broadcast: one row per rule, regardless of input size.
    ablations = compute_ablations(rule_results, [policy], rules).select(
        "rule", "n_regained"
    )
    return (
        rule_results.drop("n_regained")
        .withColumn("decisive_rule", decisive_rule)
        .join(broadcast(ablations), col("decisive_rule") == ablations["rule"], "left")
        .drop(ablations["rule"])
    )


def filter_by_policy(
    docs: DataFrame, policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Rules run inline to avoid a join."""
    passing_docs = _evaluate_rules(docs, rules).filter(
        policy.keeps(col("failures"), rules)
    )
    return restore_columns(passing_docs, docs.columns)
