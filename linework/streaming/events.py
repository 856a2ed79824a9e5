"""Streaming jobs for event logs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from linework.functions.columns import with_pushdown_barrier
from linework.functions.events import event_key
from linework.functions.times import utc_hour
from linework.operators.events import event_columns, with_event_id
from linework.operators.joins import anti_join_existing
from linework.storage import filesystem
from linework.storage.batch_table import BatchTable
from linework.storage.paths import escape_glob
from linework.storage.scratch import checkpoint_with
from linework.streaming.base import StreamJob, deduplicate_stream, merge_updates


class DedupStream(StreamJob):
    """Appends one ``line`` per ``event_key`` when the key is first seen. State holds only keys."""

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        keyed_df = lines.select(event_key("line").alias("event_key"), "line")
        deduplicated_df = deduplicate_stream(keyed_df, ["event_key"])
        return deduplicated_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/events"
        )

    def result(self) -> DataFrame:
        output_paths = filesystem.glob_paths(
            self.spark, f"{escape_glob(self.folder)}/events"
        )
        reader = self.spark.read.schema("event_key string, line string")
        return reader.parquet(*map(escape_glob, output_paths))


class HourlyEventsStream(StreamJob):
    """Maintains exact distinct event counts per event-time hour and event type."""

    @property
    def table(self) -> BatchTable:
        def sum_counts(counts_df: DataFrame) -> DataFrame:
            total = F.sum("n_events").alias("n_events")
            return counts_df.groupBy("hour_start", "event_type").agg(total)

        schema = "hour_start timestamp, event_type string, n_events long"
        return BatchTable(self.spark, f"{self.folder}/hours", schema, sum_counts)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        event_time, event_type = event_columns("event_time", "event_type")
        events_df = (
            with_event_id(lines)
            .select("event_id", event_time, event_type)
            .withColumn("hour_start", with_pushdown_barrier(utc_hour("event_time")))
            .filter(col("hour_start").isNotNull())
            .drop("event_time")
        )

        def merge_counts(batch_df: DataFrame, batch_id: int) -> None:
            counts_df = batch_df.groupBy("hour_start", "event_type").agg(
                count("*").alias("n_events")
            )
            merge_updates(self.table, counts_df, batch_id)

        return deduplicate_stream(
            events_df, events_df.columns
        ).writeStream.foreachBatch(merge_counts)

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class ResendAlertStream(StreamJob):
    """Emits one alert per event ID, in the batch where its delivery count reaches the threshold.

    The result holds those IDs' current ``n_deliveries``, ``first_landed`` and ``last_landed``.
    """

    threshold: int = 10

    @property
    def table(self) -> BatchTable:
        def get_latest_stats(deliveries_df: DataFrame) -> DataFrame:
            return deliveries_df.groupBy("event_id").agg(
                F.max("n_deliveries").alias("n_deliveries"),
                F.min("first_landed").alias("first_landed"),
                F.max("last_landed").alias("last_landed"),
            )

        schema = "event_id string, n_deliveries long, first_landed timestamp, last_landed timestamp"
        return BatchTable(
            self.spark, f"{self.folder}/deliveries", schema, get_latest_stats
        )

    @property
    def alerts(self) -> BatchTable:
        """The table of alerts, with the delivery count and batch ID at the time of each alert."""
        schema = "event_id string, n_deliveries long, batch long"
        # Event IDs are unique across batches, so compaction only needs an identity combine.
        return BatchTable(
            self.spark, f"{self.folder}/alerts", schema, combine=lambda df: df
        )

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        frequent_events_df = (
            with_event_id(lines)
            .groupBy("event_id")
            .agg(
                count("*").alias("n_deliveries"),
                F.min("landed_at").alias("first_landed"),
                F.max("landed_at").alias("last_landed"),
            )
            .filter(col("n_deliveries") >= self.threshold)
        )
        return frequent_events_df.writeStream.outputMode("update").foreachBatch(
            self._record
        )

    def _record(self, updates_df: DataFrame, batch_id: int) -> None:
        updates_df, metrics = checkpoint_with(updates_df, n=count("*"))
        if not metrics["n"]:
            return
        self.table.merge(batch_id, updates_df)
        new_alerts_df = anti_join_existing(updates_df, self.alerts.read(), "event_id")
        new_alerts_df, metrics = checkpoint_with(new_alerts_df, n=count("*"))
        if metrics["n"]:
            batch_col = lit(batch_id).cast("long").alias("batch")
            self.alerts.merge(
                batch_id, new_alerts_df.select("event_id", "n_deliveries", batch_col)
            )

    def result(self) -> DataFrame:
        return self.table.read()
