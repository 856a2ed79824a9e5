"""Rule-based classifier that predicts a categorical field using base rules and exceptions.

Each value of the primary feature maps to its most frequent label. A secondary feature adds an
exception only where another label leads by a statistically significant margin. Small datasets thus
yield just the base rules, and larger ones a more precise model that is still readable as a table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    element_at,
    greatest,
    lit,
    sqrt,
    when,
)

from linework.operators.joins import skew_safe_left_join, materialize_with_size
from linework.storage.scratch import checkpoint_with

# Sign test threshold, in standard deviations, that a label's lead must exceed to add an exception.
MIN_LEAD = 2.0


@dataclass(frozen=True)
class RuleModel:
    """A trained rule-based classifier.

    Attributes:
        main: Name of the primary feature.
        fallback: Most frequent label overall, used for unseen values. None without training rows.
        rules: The primary feature and its predicted label in ``rule``.
        exceptions: Maps each secondary feature to a DataFrame with the primary feature, that
            secondary feature, ``confidence`` and ``exception``.
    """

    main: str
    fallback: str | None
    rules: DataFrame
    exceptions: dict[str, DataFrame]

    def predict(
        self, df: DataFrame, id_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the predicted label as ``output_col``, preferring the highest-confidence exception.

        Args:
            id_cols: Columns that uniquely identify a row.
        """
        input_cols = df.columns
        df = skew_safe_left_join(df, self.rules, [self.main], id_cols).select(
            *input_cols,
            coalesce("rule", lit(self.fallback)).alias(output_col),
            lit(0.0).alias("_best"),
        )
        should_override = col("confidence") > col("_best")
        for feature, exceptions in self.exceptions.items():
            df = skew_safe_left_join(
                df, exceptions, [self.main, feature], id_cols
            ).select(
                *input_cols,
                when(should_override, col("exception"))
                .otherwise(col(output_col))
                .alias(output_col),
                greatest("confidence", "_best").alias("_best"),
            )
        return df.drop("_best")


def train_rules(
    df: DataFrame,
    label_col: str,
    labels: Sequence[str],
    primary_col: str,
    secondary_cols: Sequence[str],
) -> RuleModel:
    """Train on rows whose ``label_col`` is in ``labels``. Features must not be null.

    A single pass counts labels per feature combination, and all later steps use those counts.
    Ties resolve to the label that sorts first.
    """
    labels = sorted(labels)
    count_cols = [f"n_{i}" for i in range(len(labels))]
    label_counts, metrics = checkpoint_with(
        df.filter(col(label_col).isin(labels))
        .groupBy(primary_col, *secondary_cols)
        .agg(
            *(
                count_if(col(label_col) == label).alias(name)
                for label, name in zip(labels, count_cols)
            )
        ),
        **{name: coalesce(F.sum(name), lit(0)) for name in count_cols},
    )
    label_totals = [metrics[name] for name in count_cols]
    fallback = (
        labels[label_totals.index(max(label_totals))] if any(label_totals) else None
    )

    def count_labels_by(*features: str) -> DataFrame:
        return label_counts.groupBy(*features).agg(
            array(*map(F.sum, count_cols)).alias("votes")
        )

    def lookup_by_key(keys: Column, key: Column, values: Column) -> Column:
        return element_at(values, array_position(keys, key).cast("int"))

    votes = col("votes")
    max_votes = array_max("votes")
    top_label = lookup_by_key(votes, max_votes, lit(labels))
    rules, rules_bytes = materialize_with_size(
        count_labels_by(primary_col).select(primary_col, top_label.alias("rule"))
    )

    rule_votes = lookup_by_key(lit(labels), col("rule"), votes)
    n_rows = aggregate(votes, lit(0).cast("long"), lambda acc, n: acc + n)
    confidence = ((max_votes + 1) / (n_rows + len(labels))).alias("confidence")
    exceptions = {
        feature: skew_safe_left_join(
            count_labels_by(primary_col, feature),
            rules,
            [primary_col],
            [feature],
            rules_bytes,
        )
        .filter(max_votes - rule_votes > MIN_LEAD * sqrt(max_votes + rule_votes))
        .select(primary_col, feature, confidence, top_label.alias("exception"))
        for feature in secondary_cols
    }
    return RuleModel(primary_col, fallback, rules, exceptions)
