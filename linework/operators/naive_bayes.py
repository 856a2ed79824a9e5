"""Multinomial naive Bayes over the tokens of lines, for any number of words and labels.

With add-one smoothing, a label's score for a line of ``m`` in-vocabulary tokens is

    log(label lines) - m * log(label tokens + vocabulary size) + sum over tokens of log(count + 1)

A word with a count of zero for the label adds nothing to the sum, so a line is joined only to the
labels it shares a word with. Of the other labels, only the best for its ``m`` is a candidate.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    rint,
    struct,
    transform,
    when,
)

from linework.operators.joins import (
    broadcast_limit,
    skew_safe_left_join,
    materialize_with_size,
    size_in_bytes,
)
from linework.operators.words import count_words, words
from linework.storage.scratch import checkpoint, checkpoint_with

# Logarithms are stored as fixed-point integers, in millionths. Unlike floats, these sum to the same
# score in any order, so identical lines always get the same label.
_SCALE = 1_000_000


def _scaled_log(value: Column) -> Column:
    return rint(log(value) * _SCALE).cast("long")


def _label_sort_key(terms: Column, gain: Column | int) -> Column:
    """Return a sort key whose minimum is a line's best-scoring label, with ties broken by name."""
    loss = col("n_known") * terms["per_token"] - terms["prior"] - gain
    return struct(loss.alias("loss"), terms["guess"].alias("guess"))


@dataclass(frozen=True)
class WordModel:
    """A trained multinomial naive Bayes model.

    Attributes:
        word_counts: The count (``n``) of each ``word`` under each label (``guess``).
        labels: One ``terms`` struct per ``guess``, holding ``prior``, ``per_token`` and ``guess``.
        n_tokens: The number of training tokens.
        word_bytes, label_bytes: The sizes of the two tables.
    """

    word_counts: DataFrame
    labels: DataFrame
    n_tokens: int
    word_bytes: int
    label_bytes: int

    def predict(
        self, lines: DataFrame, id_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Return ``id_cols`` and the predicted label, as ``output_col``, for each line with a token.

        Out-of-vocabulary words are ignored. Ties are broken by label name, and a model without
        labels predicts null.
        """
        gain = F.sum(_scaled_log(col("n") + 1)).alias("gain")
        # Only one row per vocabulary word is flagged, so each in-vocabulary token counts once.
        n_known = F.sum(count_if("first_of_word")).over(Window.partitionBy(*id_cols))
        gains = (
            self._counted(words(lines, *id_cols), id_cols)
            .groupBy(*id_cols, "guess")
            .agg(gain, n_known.alias("n_known"))
        )
        sort_key = when(isnotnull("guess"), _label_sort_key(col("terms"), col("gain")))
        best_labels = checkpoint(
            skew_safe_left_join(
                gains, self.labels, ["guess"], id_cols, self.label_bytes
            )
            .groupBy(*id_cols, "n_known")
            .agg(F.min(sort_key).alias("best"))
        )
        best_labels = skew_safe_left_join(
            best_labels, self._best_by_length(best_labels), ["n_known"], id_cols
        )
        return best_labels.select(
            *id_cols, least("best", "best_by_length")["guess"].alias(output_col)
        )

    def _best_by_length(self, lines: DataFrame) -> DataFrame:
        """Return the best label per distinct ``n_known``, assuming no label has the line's words.

        Among labels with the same prior, only the one with the fewest tokens can be best. These
        candidates have distinct line counts, so there are at most sqrt(2 * training lines) of them.
        """
        best_by_prior = self.labels.groupBy("terms.prior").agg(
            F.min("terms").alias("terms")
        )
        candidates = best_by_prior.agg(collect_list("terms")).scalar()
        lengths = (
            lines.select("n_known").distinct().withColumn("contenders", candidates)
        )
        best_label = array_min(
            transform("contenders", lambda terms: _label_sort_key(terms, 0))
        )
        return lengths.select("n_known", best_label.alias("best_by_length"))

    def _counted(self, tokens: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Join tokens to their counts, shuffling at most the tokens of rare words."""
        counts = self.word_counts
        limit_bytes = broadcast_limit(tokens.sparkSession)
        if self.word_bytes <= limit_bytes:
            return tokens.join(broadcast(counts), "word", "left")

        # Broadcast only frequent words. The tokens-per-byte threshold keeps them within the limit.
        density = (F.sum("n") / size_in_bytes(counts)).alias("density")
        frequent_words = (
            counts.groupBy("word")
            .agg(density)
            .filter(col("density") * limit_bytes > self.n_tokens)
        )
        joined = tokens.join(
            broadcast(counts.join(frequent_words, "word", "semi")), "word", "left"
        )
        unmatched = joined.filter(col("n").isNull()).select(*tokens.columns)
        rare_joined = skew_safe_left_join(
            unmatched, counts, ["word"], id_cols, self.word_bytes
        )
        return joined.filter(col("n").isNotNull()).unionByName(rare_joined)


def train_word_model(lines: DataFrame, label_col: str) -> WordModel:
    """Train a model from the word counts of each label. Rows with a null label are ignored."""
    lines = lines.select(col(label_col).alias("guess"), "line").filter(
        isnotnull("guess")
    )
    counts = count_words(lines, "guess")
    first_labels = counts.groupBy("word").agg(
        F.min("guess").alias("guess"), F.sum("n").alias("n_word")
    )
    counts = counts.join(first_labels, ["guess", "word"], "left").select(
        "word", "guess", "n", isnotnull("n_word").alias("first_of_word")
    )
    counts, metrics = checkpoint_with(
        counts,
        n_words=count_if("first_of_word"),
        n_tokens=coalesce(F.sum("n"), lit(0)),
        n_bytes=size_in_bytes(counts),
    )

    n_tokens = coalesce(F.sum("n"), lit(0))
    terms = struct(
        _scaled_log(count_if(isnull("n"))).alias("prior"),
        _scaled_log(n_tokens + max(metrics["n_words"], 1)).alias("per_token"),
        "guess",
    )
    lines_and_counts = lines.select("guess").unionByName(
        counts, allowMissingColumns=True
    )
    labels, label_bytes = materialize_with_size(
        lines_and_counts.groupBy("guess").agg(terms.alias("terms"))
    )
    return WordModel(
        counts, labels, metrics["n_tokens"], metrics["n_bytes"], label_bytes
    )
