"""Base class and shared helpers for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linework.session import session_settings, get_shuffle_partitions
from linework.storage.batch_table import BatchTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# State grows with the input, so keep it on disk in RocksDB and upload only each batch's changelog.
_LARGE_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in one directory.

    When restarted on the same directory, it resumes from the checkpoint with exactly-once
    semantics.
    """

    spark: SparkSession
    folder: str

    @abstractmethod
    def writer(self, lines: DataFrame) -> DataStreamWriter:
        """Define the transformations and sink for a stream of lines."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the stored result as of the last completed batch."""

    def start(
        self, lines: DataFrame, follow: bool = False, partitions: int | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or keep running if ``follow`` is set.

        Args:
            partitions: Number of state partitions. Defaults to the session's shuffle partitions
                and cannot be changed after the first start on a directory.
        """
        writer = self.writer(lines).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        if not follow:
            writer = writer.trigger(availableNow=True)
        # A query copies the session's configuration when it starts.
        with _query_start_lock:
            settings = {
                key: self.spark.conf.get(key, None) or value
                for key, value in _LARGE_STATE_SETTINGS.items()
            }
            settings["spark.sql.shuffle.partitions"] = (
                partitions or get_shuffle_partitions(self.spark)
            )
            with session_settings(self.spark, settings):
                return writer.start()


def merge_updates(table: BatchTable, updates_df: DataFrame, batch_id: int) -> None:
    """Idempotently merge one micro-batch of a stateful stream into a table."""
    if not table.merge(batch_id, updates_df):
        # Spark commits a batch's state only when its rows are consumed, so force evaluation.
        updates_df.write.format("noop").mode("append").save()


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, emitting each key in the batch where it first appears.

    Streaming deduplication shuffles every row by key, with no partial aggregation. Duplicates are
    therefore first dropped map-side, within each Arrow batch.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.arange(0, len(batch))
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)
