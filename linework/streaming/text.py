"""Streaming jobs on free text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from linework.functions.text import utf16_length
from linework.functions.times import utc_date
from linework.jobs.incremental import merge_word_counts, word_count_table
from linework.storage.batch_table import BatchTable
from linework.streaming.base import StreamJob, merge_updates


class WordCountStream(StreamJob):
    """Maintains a running count ``n`` for each ``word``.

    The stored counts are the only state. A streaming aggregation would duplicate the vocabulary in
    the state store and require a lookup for every word of every micro-batch.
    """

    @property
    def table(self) -> BatchTable:
        return word_count_table(self.spark, f"{self.folder}/counts")

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            merge_word_counts(self.table, batch_id, batch_df)

        return lines.select("line").writeStream.foreachBatch(merge_batch)

    def result(self) -> DataFrame:
        return self.table.read().select("word", "n")


class LineMeanStream(StreamJob):
    """Maintains the daily ``line_count``, ``total_length`` and ``mean_length`` for each feed."""

    @property
    def table(self) -> BatchTable:
        def get_latest_totals(totals_df: DataFrame) -> DataFrame:
            # Totals never decrease, so the maximum is the latest value.
            max_exprs = (
                F.max(name).alias(name) for name in ("line_count", "total_length")
            )
            return totals_df.groupBy("feed", "landed_day").agg(*max_exprs)

        schema = "feed string, landed_day date, line_count long, total_length long"
        return BatchTable(
            self.spark, f"{self.folder}/totals", schema, get_latest_totals
        )

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        totals_df = lines.groupBy(
            "feed", utc_date("landed_at").alias("landed_day")
        ).agg(
            count("*").alias("line_count"),
            F.sum(utf16_length("line")).alias("total_length"),
        )
        return totals_df.writeStream.outputMode("update").foreachBatch(
            lambda updates_df, batch_id: merge_updates(self.table, updates_df, batch_id)
        )

    def result(self) -> DataFrame:
        mean_length = col("total_length") / col("line_count")
        return self.table.read().withColumn("mean_length", mean_length)
