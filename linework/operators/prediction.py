"""Predict unknown feeds and impute missing channels, with holdout accuracy.

The holdout set consists of entire files, because lines from the same file are correlated and would
otherwise inflate accuracy. Duplicate rows are counted once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log2,
    signum,
    when,
)

from linework.functions.fields import field
from linework.functions.numbers import try_parse_long
from linework.functions.text import has_token
from linework.operators import records
from linework.operators.naive_bayes import train_word_model
from linework.operators.rules import train_rules
from linework.sources.tables import POSITION_COLUMNS
from linework.storage.scratch import checkpoint, checkpoint_with

# Valid source channels for a record.
CHANNELS = ("app", "web", "shop", "phone", "kiosk")
HOLD_OUT_ONE_FILE_IN = 5


@dataclass(frozen=True)
class Predictions:
    """Predictions for unlabelled rows and for the holdout set.

    Attributes:
        rows: ``file_id``, ``byte_offset``, ``held_out`` and the predicted label.
    """

    rows: DataFrame
    n_held_out: int
    n_correct: int

    @property
    def accuracy(self) -> float | None:
        """Fraction of holdout rows predicted correctly, or None if the holdout set is empty."""
        return self.n_correct / self.n_held_out if self.n_held_out else None


def _split_train_predict(
    examples: DataFrame, hold_out_one_in: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate examples and split them into training and inference sets by label and file."""
    is_labelled = col("label").isNotNull()
    is_held_out = is_labelled & (col("file_id") % hold_out_one_in == 0)
    examples = checkpoint(examples.distinct()).withColumn("held_out", is_held_out)
    return examples.filter(is_labelled & ~is_held_out), examples.filter(
        ~is_labelled | is_held_out
    )


def _evaluate_predictions(predictions: DataFrame, prediction_col: str) -> Predictions:
    predictions, metrics = checkpoint_with(
        predictions.select(*POSITION_COLUMNS, "held_out", prediction_col, "label"),
        n_held_out=count_if("held_out"),
        n_correct=count_if(col("held_out") & (col(prediction_col) == col("label"))),
    )
    return Predictions(predictions.drop("label"), **metrics)


def guess_feeds(
    lines: DataFrame, hold_out_one_in: int = HOLD_OUT_ONE_FILE_IN
) -> Predictions:
    """Predict ``guessed_feed`` from a line's words. Lines with no tokens are excluded."""
    examples = lines.select(*POSITION_COLUMNS, "line", col("feed").alias("label"))
    train_df, inference_df = _split_train_predict(
        examples.filter(has_token("line")), hold_out_one_in
    )
    model = train_word_model(train_df, "label")
    id_cols = [*POSITION_COLUMNS, "held_out", "label"]
    return _evaluate_predictions(
        model.predict(inference_df, id_cols, "guessed_feed"), "guessed_feed"
    )


def _magnitude_bucket(amount: Column) -> Column:
    """Bucket an amount on a signed log2 scale in steps of 0.5. Invalid amounts share one bucket."""
    value = try_parse_long(amount).cast("double")
    bucket = signum(value) * floor(2 * log2(F.abs(value) + 1))
    return coalesce(bucket.cast("int").cast("string"), lit("unknown"))


def impute_channels(
    lines: DataFrame, hold_out_one_in: int = HOLD_OUT_ONE_FILE_IN
) -> Predictions:
    """Predict the ``channel`` of complete records from their service, area and amount."""
    channel = field(records.CHANNEL)
    examples = records.filter_complete_records(lines).select(
        *POSITION_COLUMNS,
        field(records.SERVICE).alias("service"),
        field(records.AREA).alias("area"),
        _magnitude_bucket(field(records.AMOUNT)).alias("magnitude"),
        when(channel.isin(*CHANNELS), channel).alias("label"),
    )
    train_df, inference_df = _split_train_predict(examples, hold_out_one_in)
    model = train_rules(train_df, "label", CHANNELS, "service", ["area", "magnitude"])
    return _evaluate_predictions(
        model.predict(inference_df, POSITION_COLUMNS, "channel"), "channel"
    )
