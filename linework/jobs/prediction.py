"""Jobs that predict missing labels and report accuracy on held-out files."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linework.jobs.files import JobFiles
from linework.operators.prediction import Predictions
from linework.sinks.folders import mark_complete, replacing_writer
from linework.sinks.tables import write_table
from linework.sources.outputs import read_table_output

ACCURACY_FOLDER = "_accuracy"
ACCURACY_SCHEMA = "n_held_out long, n_correct long, accuracy double"

_log = logging.getLogger(__name__)


def write_predictions(
    files: JobFiles, predict: Callable[[DataFrame], Predictions]
) -> DataFrame:
    """Train on a line table, write the predictions and accuracy, and return the predictions."""
    predictions = predict(files.read_table())
    _log.info(
        "accuracy on %d held-out lines: %s",
        predictions.n_held_out,
        predictions.accuracy,
    )
    metrics = files.spark.range(1, numPartitions=1).select(
        lit(predictions.n_held_out).cast("long").alias("n_held_out"),
        lit(predictions.n_correct).cast("long").alias("n_correct"),
        lit(predictions.accuracy).cast("double").alias("accuracy"),
    )
    replacing_writer(predictions.rows).parquet(files.output)
    write_table(metrics, f"{files.output}/{ACCURACY_FOLDER}")
    mark_complete(files.spark, files.output)
    return read_table_output(files.spark, files.output, predictions.rows.schema)


def read_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Read the single row of accuracy metrics stored in a predictions folder."""
    return read_table_output(spark, f"{folder}/{ACCURACY_FOLDER}", ACCURACY_SCHEMA)
