"""CLI subcommand definitions and their arguments.

Options are passed to job functions by keyword, so their names must match the parameter names.
"""

import argparse
import logging
import operator
import re
from collections.abc import Callable
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from linework.functions.events import EVENT_ID_PATTERN
from linework.functions.numbers import try_parse_long
from linework.functions.text import NO_MATCH
from linework.jobs import (
    compaction,
    counters,
    editing,
    events,
    incremental,
    ingest,
    lengths,
    records,
    sorting,
    summaries,
    words,
)
from linework.jobs.files import INPUT_FORMATS, JobFiles
from linework.jobs.prediction import write_predictions
from linework.operators.editing import Delete, Substitute
from linework.operators.folding import BLANK_LINE
from linework.operators.prediction import guess_feeds, impute_channels
from linework.operators.records import OLD_LAYOUT_MONTHS, Condition
from linework.plans.catalog import all_queries, describe_queries
from linework.plans.inputs import table_location
from linework.sinks.tables import write_table
from linework.storage.batch_table import BatchTable
from linework.storage.filesystem import glob_paths
from linework.storage.paths import validate_output_path, escape_glob
from linework.streaming.base import StreamJob
from linework.streaming.events import DedupStream, HourlyEventsStream, ResendAlertStream
from linework.streaming.records import BackfillStream
from linework.streaming.sources import stream_line_table, stream_text_files
from linework.streaming.text import LineMeanStream, WordCountStream

Arguments = dict[str, dict[str, Any]]

_log = logging.getLogger(__name__)


class Command(NamedTuple):
    """A subcommand with ``argparse`` settings in ``arguments``, invoked as ``run(spark, **arguments)``."""

    name: str
    summary: str
    arguments: Arguments
    run: Callable[..., object]
    details: str | None = None


def _parse_condition(text: str) -> Condition:
    match = re.fullmatch(r"([1-9][0-9]*)([=~<>])(.*)", text)
    if not match:
        raise argparse.ArgumentTypeError(
            "expected a field number, one of = ~ < > and a value"
        )
    field_number = int(match[1])
    op = match[2]
    value = match[3]
    if op == "=":
        return field_number, lambda field: field == value
    if op == "~":
        return field_number, lambda field: field.rlike(value)
    compare = operator.lt if op == "<" else operator.gt
    bound = int(value)
    return field_number, lambda field: compare(try_parse_long(field), bound)


class _AppendEditAction(argparse.Action):
    """Collect edits of all types into one list, preserving command-line order."""

    def __call__(self, parser, namespace, values, option_string=None):
        namespace.edits = [*namespace.edits, self.const(*values)]


def _flag(help_text: str) -> dict[str, Any]:
    return {"action": "store_true", "help": help_text}


_PATH_ARGS = {
    "inputs": {"nargs": "+", "metavar": "INPUT", "help": "a file, a folder or a glob"},
    "output": {"metavar": "OUTPUT", "help": "the folder to write"},
}
_READ_ARGS = {
    "--recursive": _flag("read the subfolders of input folders too"),
    "--input-format": {"choices": INPUT_FORMATS, "default": "text"},
    "--archive": {
        "metavar": "TABLE",
        "help": "look the inputs up in this table of files",
    },
}
_SINGLE_FILE_ARGS = {"--single-file": _flag("deliver one ordered file")}
_STRICT_ARGS = {
    "--strict": _flag("fail on a malformed line instead of setting it aside")
}
_OF_WORDS_ARGS = {"--of-words": _flag("measure words instead of lines")}
_MONTH_PATTERN_ARGS = {
    "--pattern": {
        "default": OLD_LAYOUT_MONTHS,
        "help": "what the last field must contain",
    }
}
_BACKFILL_ARGS = {
    "--suffix": {"required": True, "help": r"text to append, such as '|\N'"},
    **_MONTH_PATTERN_ARGS,
}
_KEY_ARGS = {
    "--pattern": {
        "default": EVENT_ID_PATTERN,
        "help": "a pattern whose group 1 is the key",
    },
    "--default": {"default": NO_MATCH, "help": "the key of lines without a match"},
}
_COPIES_ARGS = {
    "--copies": {
        "default": words.NAMED_COPIES,
        "type": lambda text: text.split(","),
        "help": "the names of the copies, separated by commas",
    }
}
_EDIT_KWARGS = {"dest": "edits", "action": _AppendEditAction, "default": []}
_EDIT_ARGS = {
    "--substitute": {
        **_EDIT_KWARGS,
        "const": Substitute,
        "nargs": 2,
        "metavar": ("PATTERN", "TEXT"),
    },
    "--delete": {**_EDIT_KWARGS, "const": Delete, "nargs": 1, "metavar": "PATTERN"},
}
_FIELD_ARGS = {
    "--fields": {
        "dest": "numbers",
        "required": True,
        "type": lambda text: [int(number) for number in text.split(",")],
        "help": "field numbers, such as 2,7,6",
    },
    "--where": {
        "dest": "conditions",
        "action": "append",
        "default": [],
        "type": _parse_condition,
        "help": "such as 5=data, '7~^2015' or '6>0'; may be repeated",
    },
}
_COUNTER_KEY_ARGS = {"--key": {"dest": "keys", "action": "append", "required": True}}
_SIDE_FILE_ARGS = {"--side-file": {"required": True, "help": "the text file to repeat"}}
_MULTILINE_ARGS = {
    "--separator": {
        "default": BLANK_LINE,
        "help": "a pattern for the lines between records",
    },
    "--joiner": {"default": " ", "help": "the text between the lines of a record"},
}
_TARGET_SIZE_ARGS = {
    "--target-bytes": {
        "type": int,
        "default": compaction.TARGET_BYTES,
        "help": "the uncompressed size of a file",
    }
}

_FILE_SETTINGS = (
    "inputs",
    "output",
    "single_file",
    "recursive",
    "input_format",
    "archive",
)


def _run_file_job(
    job: Callable[..., object], spark: SparkSession, **options: Any
) -> None:
    settings = {name: options.pop(name) for name in _FILE_SETTINGS if name in options}
    files = JobFiles(spark, **settings)
    files.check_table_columns()
    job(files, **options)


def _file_job(
    name: str, job: Callable, summary: str, options: Arguments | None = None
) -> Command:
    return Command(
        name,
        summary,
        _PATH_ARGS | (options or {}) | _READ_ARGS,
        partial(_run_file_job, job),
    )


def _text_job(
    name: str, job: Callable, summary: str, options: Arguments | None = None
) -> Command:
    return _file_job(name, job, summary, (options or {}) | _SINGLE_FILE_ARGS)


def _table_job(
    name: str, job: Callable, summary: str, options: Arguments | None = None
) -> Command:
    run = partial(_run_file_job, job, input_format="table")
    return Command(
        name, f"{summary}, from line tables", _PATH_ARGS | (options or {}), run
    )


def _stream_job(
    name: str, job: type[StreamJob], summary: str, options: Arguments | None = None
) -> Command:
    def run(spark, source, output, input_format, follow, **settings) -> None:
        validate_output_path(spark, output, [source], recursive=True)
        read_stream = (
            stream_line_table if input_format == "table" else stream_text_files
        )
        job(spark, output, **settings).start(
            read_stream(spark, source), follow
        ).awaitTermination()

    arguments = {
        "source": {"metavar": "INPUT", "help": "the folder in which files land"},
        "output": {
            "metavar": "OUTPUT",
            "help": "the folder of the job's result and progress",
        },
        "--input-format": {"choices": ("text", "table"), "default": "text"},
        "--follow": _flag("keep waiting for more files"),
    }
    return Command(name, summary, arguments | (options or {}), run)


_BATCH_ARGS = {
    "--batch": {"type": int, "required": True, "help": "a number is applied only once"}
}


def _make_merge_job(
    open_table: Callable[[SparkSession, str], BatchTable],
    merge: Callable[[BatchTable, int, DataFrame], bool],
) -> Callable[[JobFiles, int], None]:
    def merge_batch(files: JobFiles, batch: int) -> None:
        if not merge(open_table(files.spark, files.output), batch, files.read()):
            _log.info("batch %d was applied before, so nothing changed", batch)

    return merge_batch


def _print_mean_length(files: JobFiles, of_words: bool) -> None:
    mean = lengths.report_mean_length(files, of_words).first().mean_length
    print(f"mean length: {'undefined' if mean is None else mean}")


def _print_comparison(files: JobFiles, other: str) -> None:
    print("equal" if sorting.write_differences(files, other) else "different")


def _backfill_table(spark: SparkSession, table: str, suffix: str, pattern: str) -> None:
    line_table = incremental.stored_line_table(spark, table)
    if not line_table.exists():
        raise FileNotFoundError(f"there is no stored table at {table}")
    incremental.backfill_table(line_table, suffix, pattern)


def _write_seen_keys(files: JobFiles) -> None:
    summaries.write_seen_keys(files.read(), files.output)


def _check_seen_keys(files: JobFiles, seen: str) -> None:
    validate_output_path(files.spark, files.output, [seen])
    files.write(summaries.check_seen_keys(files.read(), seen))


# Maps each merge or streaming job to the reader for its output directory.
_RESULT_READERS = {
    "merge-word-counts": lambda *args: incremental.word_count_table(*args).read(),
    "merge-events": lambda *args: incremental.event_table(*args).read(),
    "merge-records": lambda *args: incremental.record_table(*args).read(),
    "merge-daily-summaries": summaries.read_daily_estimates,
    "store-lines": lambda *args: incremental.stored_line_table(*args).read(),
    "stream-word-count": lambda *args: WordCountStream(*args).result(),
    "stream-line-mean": lambda *args: LineMeanStream(*args).result(),
    "stream-dedup": lambda *args: DedupStream(*args).result(),
    "stream-hourly-events": lambda *args: HourlyEventsStream(*args).result(),
    "stream-resend-alerts": lambda *args: ResendAlertStream(*args).result(),
}


def _export(spark: SparkSession, made_by: str, folder: str, output: str) -> None:
    validate_output_path(spark, output, [escape_glob(folder)], recursive=True)
    if not glob_paths(spark, escape_glob(folder)):
        raise FileNotFoundError(f"there is nothing at {folder}")
    write_table(_RESULT_READERS[made_by](spark, folder), output)


def _report(spark: SparkSession, query: str, data_dir: str, output: str) -> None:
    validate_output_path(
        spark, output, [table_location(escape_glob(data_dir), "*")], recursive=True
    )
    write_table(all_queries()[query](spark, data_dir), output)


COMMANDS = (
    _text_job("tokenize", words.write_tokens, "write each token with a count of 1"),
    _text_job("count-words", words.write_word_counts, "count each word"),
    _text_job(
        "count-words-with-copies",
        words.write_word_counts,
        "count each word into a main output and named copies",
        _COPIES_ARGS,
    ),
    _file_job(
        "length-totals",
        lengths.write_length_totals,
        "total the lengths",
        _OF_WORDS_ARGS,
    ),
    _file_job(
        "mean-length",
        _print_mean_length,
        "total the lengths and print the mean",
        _OF_WORDS_ARGS,
    ),
    _text_job("sort-lines", sorting.write_sorted_lines, "sort lines by their bytes"),
    _text_job(
        "sort-lengths", sorting.write_sorted_lengths, "sort the lengths of all lines"
    ),
    _text_job(
        "sort-numbers",
        sorting.write_sorted_numbers,
        "sort one integer per line",
        _STRICT_ARGS,
    ),
    _text_job(
        "replicate-side-file",
        sorting.write_replicated_side_file,
        "write a side file once per input line, sorted",
        _SIDE_FILE_ARGS,
    ),
    _text_job(
        "edit", editing.write_edited_lines, "substitute in and delete lines", _EDIT_ARGS
    ),
    _text_job(
        "compare-lines",
        _print_comparison,
        "list the lines that the input and another input do not hold equally often",
        {"--other": {"required": True, "help": "the text to compare with"}},
    ),
    _text_job(
        "sum-counters",
        counters.write_counter_totals,
        "total key and value lines by key",
    ),
    _text_job(
        "pick-counters",
        counters.write_wanted_counters,
        "keep the key and value lines with wanted keys",
        _COUNTER_KEY_ARGS | _STRICT_ARGS,
    ),
    _text_job(
        "backfill",
        records.write_backfilled,
        "complete old-layout records",
        _BACKFILL_ARGS,
    ),
    _text_job(
        "select-fields",
        records.write_selected_fields,
        "filter and project",
        _FIELD_ARGS,
    ),
    _file_job("load-records", records.load_records, "load records into a typed table"),
    _text_job(
        "dedup-events",
        events.write_one_line_per_key,
        "keep one line per key",
        _KEY_ARGS,
    ),
    _text_job(
        "first-deliveries",
        events.write_first_deliveries,
        "keep each event's first line",
    ),
    _file_job("load-events", events.load_events, "load events into a table by day"),
    _file_job(
        "remember-keys", _write_seen_keys, "store a compact filter of event keys"
    ),
    _text_job(
        "screen-keys",
        _check_seen_keys,
        "say which event keys a stored filter may hold",
        {"--seen": {"required": True, "help": "an output of remember-keys"}},
    ),
    _file_job("ingest", ingest.write_line_table, "turn text files into a line table"),
    _table_job("index-words", words.write_word_index, "build an inverted index"),
    _table_job(
        "fold-records",
        editing.write_folded_records,
        "fold multi-line records",
        _MULTILINE_ARGS,
    ),
    _table_job(
        "compact-logs",
        compaction.compact_logs,
        "pack lines by feed and day",
        _TARGET_SIZE_ARGS,
    ),
    _table_job(
        "extract-by-feed",
        records.write_extracts_by_feed,
        "split records by feed",
        _MONTH_PATTERN_ARGS,
    ),
    _table_job(
        "guess-feeds", partial(write_predictions, predict=guess_feeds), "predict feeds"
    ),
    _table_job(
        "impute-channels",
        partial(write_predictions, predict=impute_channels),
        "predict channels",
    ),
    _file_job(
        "merge-word-counts",
        _make_merge_job(incremental.word_count_table, incremental.merge_word_counts),
        "add a batch to stored word counts",
        _BATCH_ARGS,
    ),
    _file_job(
        "merge-events",
        _make_merge_job(incremental.event_table, incremental.merge_new_events),
        "add a batch's unseen events to a stored table",
        _BATCH_ARGS,
    ),
    _table_job(
        "merge-records",
        _make_merge_job(incremental.record_table, incremental.merge_record_versions),
        "keep the latest version of each record",
        _BATCH_ARGS,
    ),
    _table_job(
        "merge-daily-summaries",
        _make_merge_job(summaries.daily_summary_table, summaries.merge_daily_summaries),
        "keep a sketch of each day's event keys",
        _BATCH_ARGS,
    ),
    _table_job(
        "store-lines",
        _make_merge_job(incremental.stored_line_table, BatchTable.merge),
        "add a batch to a table that can be backfilled",
        _BATCH_ARGS,
    ),
    Command(
        "backfill-table",
        "complete old-layout records inside a table made by store-lines",
        {"table": {"metavar": "TABLE"}} | _BACKFILL_ARGS,
        _backfill_table,
    ),
    _stream_job("stream-word-count", WordCountStream, "keep word counts current"),
    _stream_job(
        "stream-line-mean", LineMeanStream, "keep daily mean line lengths current"
    ),
    _stream_job(
        "stream-backfill",
        BackfillStream,
        "complete records as they arrive",
        _BACKFILL_ARGS,
    ),
    _stream_job("stream-dedup", DedupStream, "pass on one line per event key"),
    _stream_job(
        "stream-hourly-events", HourlyEventsStream, "count distinct events per hour"
    ),
    _stream_job(
        "stream-resend-alerts",
        ResendAlertStream,
        "raise an alert for each event id that is delivered often",
        {"--threshold": {"type": int, "default": ResendAlertStream.threshold}},
    ),
    Command(
        "export",
        "write the current result of a merging or streaming job as a plain Parquet table",
        {
            "made_by": {
                "choices": list(_RESULT_READERS),
                "metavar": "JOB",
                "help": "%(choices)s",
            },
            "folder": {"metavar": "FOLDER", "help": "that job's output"},
            "output": _PATH_ARGS["output"],
        },
        _export,
    ),
    Command(
        "report",
        "run a ready-made query on a folder of tables and store its result as Parquet",
        {
            "query": {
                "choices": list(all_queries()),
                "metavar": "QUERY",
                "help": "see below",
            },
            "data_dir": {"metavar": "TABLES", "help": "the folder of the tables"},
            "output": _PATH_ARGS["output"],
        },
        _report,
        details=describe_queries(),
    ),
)
