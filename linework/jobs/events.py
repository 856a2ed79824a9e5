"""Jobs that deduplicate and load event logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, length, substr

from linework.functions.events import EVENT_ID_PATTERN, event_key
from linework.functions.text import NO_MATCH
from linework.jobs.files import JobFiles
from linework.operators.events import (
    get_first_deliveries,
    deduplicate_parsed_events,
    deduplicate_lines_by_key,
    parse_events,
    without_event_id,
)
from linework.operators.ordering import sort_by_key
from linework.sinks.tables import write_table
from linework.sources.outputs import read_numbered_output
from linework.storage.scratch import temporary_table


def write_one_line_per_key(
    files: JobFiles, pattern: str = EVENT_ID_PATTERN, default: str = NO_MATCH
) -> None:
    """Write one ``key<TAB>line`` per key, sorted by key. Unmatched lines share the default key."""
    files.write(
        sort_by_key(
            deduplicate_lines_by_key(files.read(), pattern, default), "event_key"
        )
    )


def read_keyed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read an output keyed by event id as ``line_no``, ``event_key`` and ``line``.

    An id may contain a tab, so the key is extracted from the event instead of splitting on tabs.
    """
    keyed_df = read_numbered_output(spark, folder).withColumn(
        "event_key", event_key("line")
    )
    event_line = substr("line", length("event_key") + 2)
    return keyed_df.select("line_no", "event_key", event_line.alias("line"))


def write_first_deliveries(files: JobFiles) -> None:
    """Write the earliest line for each event. Lines without a valid id are rejected with a reason."""
    lines, arrival_cols = files.read_with_arrival()
    deduped_df = get_first_deliveries(lines, "line", arrival=arrival_cols).select(
        "line"
    )
    files.write(deduped_df, rejected=without_event_id(lines))


def load_events(files: JobFiles) -> None:
    """Load events into a typed, deduplicated table partitioned by event day, rejecting invalid lines.

    Sorting by time gives each task a few consecutive days, or part of a high-volume day. This
    produces evenly sized files instead of one file per task per day.
    """
    lines, arrival_cols = files.read_with_arrival()
    with temporary_table(parse_events(lines, arrival_cols)) as parsed_df:
        sorted_df = deduplicate_parsed_events(parsed_df, arrival_cols).orderBy(
            "event_day", "event_time", "event_id"
        )
        rejected_df = parsed_df.filter(isnotnull("reason")).select("reason", "line")
        write_table(
            sorted_df, files.output, partition_by=["event_day"], rejected=rejected_df
        )
