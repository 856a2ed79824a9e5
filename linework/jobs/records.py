"""Jobs that process files of pipe-delimited records."""

from collections.abc import Sequence

from pyspark.sql.functions import isnotnull, isnull

from linework.jobs.files import JobFiles
from linework.operators.records import (
    OLD_LAYOUT_MONTHS,
    Condition,
    backfill,
    filter_last_field,
    select_fields,
    parse_records,
)
from linework.operators.sorting import sort_lines
from linework.sinks.tables import write_table
from linework.sinks.text import write_partitioned_lines
from linework.storage.scratch import temporary_table


def write_backfilled(
    files: JobFiles, suffix: str, pattern: str = OLD_LAYOUT_MONTHS
) -> None:
    """Write the records whose last field matches, with the suffix appended, in ascending order."""
    files.write(sort_lines(backfill(files.read(), suffix, pattern)))


def write_selected_fields(
    files: JobFiles, numbers: Sequence[int], conditions: Sequence[Condition] = ()
) -> None:
    """Write the selected fields, in the given order, of the records that meet all conditions."""
    files.write(select_fields(files.read(), numbers, conditions))


def write_extracts_by_feed(files: JobFiles, pattern: str = OLD_LAYOUT_MONTHS) -> None:
    """Write the records whose last field matches, with one partition folder per matching feed."""
    matching_records = filter_last_field(files.read_table(), pattern)
    write_partitioned_lines(
        matching_records.select("feed", "line"), files.output, by="feed"
    )


def load_records(files: JobFiles) -> None:
    """Load both layouts into one typed Parquet table and quarantine invalid lines with a reason."""
    with temporary_table(parse_records(files.read())) as parsed:
        records = parsed.filter(isnull("reason")).drop("reason", "line")
        rejected = parsed.filter(isnotnull("reason")).select("reason", "line")
        write_table(records, files.output, rejected=rejected)
