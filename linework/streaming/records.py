"""A streaming job for pipe-delimited records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from linework.operators.records import OLD_LAYOUT_MONTHS, backfill
from linework.sinks.text import write_lines
from linework.sources.outputs import read_completed_outputs
from linework.streaming.base import StreamJob


@dataclass(frozen=True)
class BackfillStream(StreamJob):
    """Writes each incoming record whose last field matches ``pattern``, with ``suffix`` appended.

    Each batch is a separate text output under ``lines``, overwritten if the batch is retried.
    Any tool can therefore read the files without Spark's file sink metadata log.
    """

    suffix: str
    pattern: str = OLD_LAYOUT_MONTHS

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        return backfill(lines, self.suffix, self.pattern).writeStream.foreachBatch(
            lambda batch_df, batch_id: write_lines(
                batch_df, f"{self.folder}/lines/{batch_id:010d}"
            )
        )

    def result(self) -> DataFrame:
        return read_completed_outputs(self.spark, f"{self.folder}/lines")
