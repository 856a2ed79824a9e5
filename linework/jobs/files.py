"""Input and output configuration for jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linework.sinks.text import write_lines
from linework.sources.archive import read_archived_lines, read_archive
from linework.sources.tables import ARRIVAL_COLUMNS, read_line_table
from linework.sources.text import (
    Paths,
    to_path_list,
    read_lines,
    read_lines_with_metadata,
    read_lines_with_embedded_metadata,
)
from linework.storage.paths import validate_output_path

INPUT_FORMATS = ("text", "stamped", "table")
_ARRIVAL_ORDER_COLUMNS = ("landed_at", "file_path", "position")


@dataclass(frozen=True)
class JobFiles:
    """Input and output settings for a job run. Rejects an output that would overwrite an input.

    Attributes:
        inputs: Files, directories or globs, read as a single unordered dataset of lines.
        output: The directory that the job overwrites.
        single_file: Write one ordered file instead of multiple part files.
        recursive: Read input directories recursively.
        input_format: ``text`` files, ``stamped`` text with per-line metadata, or a line ``table``.
        archive: A table of text files to resolve the input paths against.
    """

    spark: SparkSession
    inputs: Paths
    output: str
    single_file: bool = False
    recursive: bool = False
    input_format: str = "text"
    archive: str | None = None

    def __post_init__(self) -> None:
        if self.input_format not in INPUT_FORMATS:
            raise ValueError(
                f"the input format is one of {INPUT_FORMATS}, not {self.input_format}"
            )
        if self.archive and self.input_format != "text":
            raise ValueError("an archive holds plain text files")
        if self.archive:
            validate_output_path(
                self.spark, self.output, [self.archive], recursive=True
            )
        else:
            recursive = self.recursive or self.input_format == "table"
            validate_output_path(
                self.spark, self.output, to_path_list(self.inputs), recursive
            )

    def check_table_columns(self) -> None:
        """Raise if an input table lacks required columns, since it would otherwise appear empty."""
        if self.archive:
            paths = [self.archive]
            required_cols = {"file_path", "file_bytes"}
        elif self.input_format == "table":
            paths = to_path_list(self.inputs)
            required_cols = {*ARRIVAL_COLUMNS, "line"}
        else:
            return
        if missing_cols := required_cols - set(self.spark.read.parquet(*paths).columns):
            raise ValueError(
                f"the input table lacks the columns {sorted(missing_cols)}"
            )

    def read(self) -> DataFrame:
        """Read the input as a ``line`` column plus any metadata columns its format provides."""
        if self.archive:
            archive_df = read_archive(self.spark, self.archive)
            return read_archived_lines(archive_df, self.inputs, self.recursive)
        if self.input_format == "table":
            return read_line_table(self.spark, self.inputs)
        if self.input_format == "stamped":
            return read_lines_with_embedded_metadata(
                self.spark, self.inputs, self.recursive
            )
        return read_lines(self.spark, self.inputs, self.recursive)

    def read_with_arrival(self) -> tuple[DataFrame, tuple[str, str, str]]:
        """Return the input DataFrame and the names of its arrival time, file and position columns."""
        if self.input_format != "text":
            return self.read(), ARRIVAL_COLUMNS
        if self.archive:
            return self.read(), _ARRIVAL_ORDER_COLUMNS
        return (
            read_lines_with_metadata(self.spark, self.inputs, self.recursive),
            _ARRIVAL_ORDER_COLUMNS,
        )

    def read_table(self) -> DataFrame:
        """Read the input as a line table, raising an error for any other input format."""
        if self.input_format != "table":
            raise ValueError(
                "this job reads a line table; the ingest job makes one of text files"
            )
        return self.read()

    def read_side_file(self, path: str) -> DataFrame:
        """Read an auxiliary text file, which must exist and must not be overwritten by the output."""
        validate_output_path(self.spark, self.output, [path])
        return read_lines(self.spark, path)

    def write(self, df: DataFrame, rejected: DataFrame | None = None) -> None:
        """Overwrite the output with the rows of ``df`` as tab-separated lines."""
        write_lines(df, self.output, self.single_file, rejected)
