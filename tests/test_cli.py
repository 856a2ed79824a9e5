"""End-to-end tests that run jobs through the CLI and verify their output files."""

import gzip
import os
import re
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linework.cli import main
from linework.commands import COMMANDS
from linework.jobs import incremental
from linework.jobs.words import read_word_index
from linework.plans import merges, streams
from linework.streaming.text import WordCountStream
from tests.support import (
    list_data_files,
    connect_duckdb,
    collect_tuples,
    values,
    write_files,
    read_output_lines,
)

TEXT_LINES = ["to be or", "", "  not\tto be ", "To be,"]
EXPECTED_WORD_COUNTS = ["To\t1", "be\t2", "be,\t1", "not\t1", "or\t1", "to\t2"]
RECORDS = ["1|a|2015-03-09", "2|b|2015-06-01", "3|2015-02-01|z", "4|d|2015-05-31||"]
RECORDS += ["10||x2015-019"]
EVENTS = [
    '{"eventId":"a","v":2}',
    '{"eventId":"a","v":1}',
    '{"eventId":""}',
    '{"eventId":7}',
    "x",
]


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(spark, tmp_path, out):
    """Return a helper that runs a job on lines split between a directory and a gzip file."""

    def run_job(job, lines, *options, status=0):
        first, rest = (
            "".join(f"{line}\n" for line in part) for part in (lines[:1], lines[1:])
        )
        write_files(
            tmp_path, {"in/a.txt": first, "later.gz": gzip.compress(rest.encode())}
        )
        paths = [str(tmp_path / "in"), str(tmp_path / "*.gz"), str(out)]
        assert main([job, *options, *paths], spark) == status
        return read_output_lines(out) if not any(out.rglob("*.parquet")) else None

    return run_job


def read_table_rows(table_dir, *columns):
    return sorted(
        zip(*pq.read_table(table_dir, columns=list(columns)).to_pydict().values())
    )


@pytest.mark.parametrize(
    ("job", "options", "lines", "expected"),
    [
        ("count-words", [], TEXT_LINES, EXPECTED_WORD_COUNTS),
        ("count-words", [], ["a\x01 a"], ["a\t1", "a\x01\t1"]),
        ("length-totals", [], TEXT_LINES, ["count\t4", "length\t26"]),
        ("length-totals", ["--of-words"], TEXT_LINES, ["count\t8", "length\t18"]),
        (
            "sort-lengths",
            [],
            TEXT_LINES * 2,
            ["0", "0", "6", "6", "8", "8", "12", "12"],
        ),
        ("sort-lines", [], [*"😀a～9éB", "10", ""], ["", "10", *"9Baé～😀"]),
        (
            "sort-numbers",
            ["--strict"],
            "10 -3 +2 007 10".split(),
            "-3 2 7 10 10".split(),
        ),
        ("sum-counters", [], ["b 1", "a\t2 x", "b -4", "c x"], ["a\t2", "b\t-3"]),
        (
            "backfill",
            ["--suffix", "|\\N"],
            [*RECORDS, "", "||"],
            ["10||x2015-019|\\N", "1|a|2015-03-09|\\N", "4|d|2015-05-31|||\\N"],
        ),
        (
            "backfill",
            ["--suffix", "!", "--pattern", "^z"],
            RECORDS,
            ["3|2015-02-01|z!"],
        ),
        (
            "dedup-events",
            [],
            EVENTS,
            ['\t{"eventId":""}', "NOMatch\tx", f"a\t{EVENTS[1]}"],
        ),
        (
            "dedup-events",
            ["--pattern", "(.)!", "--default", "?"],
            ["b!", "c"],
            ["?\tc", "b\tb!"],
        ),
        (
            "edit",
            ["--delete", "^b", "--substitute", "(a+)", "b$1", "--delete", "baa"],
            ["z", "a", "aa", "b", "c"],
            ["z", "ba", "c"],
        ),
        (
            "select-fields",
            [
                "--fields",
                "3,1,5",
                "--where",
                "1>1",
                "--where",
                "1<10",
                "--where",
                "3~^2015",
            ],
            RECORDS,
            ["2015-06-01|2|", "2015-05-31|4|"],
        ),
    ],
)
def test_job_writes_expected_lines(run, job, options, lines, expected):
    assert run(job, lines, *options) == expected


def test_tokenize_does_not_aggregate(run):
    assert sorted(run("tokenize", ["b a", " b"])) == ["a\t1", "b\t1", "b\t1"]


def test_writes_word_counts_to_each_named_output(run, out, as_if_large):
    run("count-words-with-copies", TEXT_LINES)
    for name in ("main", "name111", "name222"):
        assert read_output_lines(out / f"output_name={name}") == EXPECTED_WORD_COUNTS


@pytest.mark.parametrize(
    "job", ["sort-lengths", "sort-numbers", "sort-lines", "count-words"]
)
def test_single_file_option_writes_same_output_to_one_file(run, out, as_if_large, job):
    lines = [str(number**3) for number in range(-50, 50)]
    multi_file_output = run(job, lines)
    assert run(job, lines, "--single-file") == multi_file_output
    assert len(list_data_files(out)) == 1


def test_mean_lengths_are_printed(run, out, capsys):
    run("mean-length", TEXT_LINES)
    run("mean-length", TEXT_LINES, "--of-words")
    run("mean-length", [" "], "--of-words")
    printed_means = [
        line.removeprefix("mean length: ")
        for line in capsys.readouterr().out.splitlines()
    ]
    assert printed_means == ["6.5", "2.25", "undefined"]
    assert list_data_files(out) == [] and (out / "_SUCCESS").exists()


def test_side_file_is_replicated_per_input_line(run, out, tmp_path):
    side_file = write_files(tmp_path, {"side.txt": "b\na\nb\n"}) + "/side.txt"
    assert (
        run("replicate-side-file", ["x", "", "y"], "--side-file", side_file)
        == ["a"] * 3 + ["b"] * 6
    )
    preserved_output = run(
        "replicate-side-file", ["x"], "--side-file", f"{side_file}.absent", status=1
    )
    output_file = str(list_data_files(out)[0])
    assert (
        run("replicate-side-file", ["x"], "--side-file", output_file, status=1)
        == preserved_output
    )
    assert len(preserved_output) == 9
    assert run("replicate-side-file", [], "--side-file", side_file) == []


def test_compare_lines_ignores_order(run, tmp_path, capsys):
    other_dir = write_files(tmp_path / "other", {"part": "b\na\nb\n"})
    assert run("compare-lines", ["b", "b", "a"], "--other", other_dir) == []
    assert run("compare-lines", ["b", "", "a"], "--other", other_dir) == [
        "1\t0\t",
        "1\t2\tb",
    ]
    assert capsys.readouterr().out.split() == ["equal", "different"]


def test_malformed_numbers_are_quarantined_or_fail_in_strict_mode(run, out):
    malformed_lines = ["", " 4", "5.0", "9223372036854775808"]
    assert run("sort-numbers", ["2", "1", *malformed_lines]) == ["1", "2"]
    assert sorted(read_output_lines(out / "_rejected")) == malformed_lines
    run("sort-numbers", ["2", "4 "], "--strict", status=1)


def test_malformed_counters_are_quarantined_or_fail_in_strict_mode(run, out):
    lines = ["other x", "count\t4", "count 1.5", "", "count 5 more"]
    assert run("pick-counters", lines, "--key", "count") == ["count\t4", "count\t5"]
    assert read_output_lines(out / "_rejected") == ["count 1.5"]
    assert run("pick-counters", lines[:2], "--key", "count", "--strict") == ["count\t4"]
    run("pick-counters", lines, "--key", "count", "--strict", status=1)


def test_first_deliveries_deduplicates_text_input_and_rejects_invalid_ids(run, out):
    assert run("first-deliveries", EVENTS) == [EVENTS[0]]
    reasons = ["empty_id", "malformed_id", "no_id"]
    assert read_output_lines(out / "_rejected") == [
        *map("\t".join, zip(reasons, EVENTS[2:]))
    ]


def test_load_events_overwrites_previous_load(run, out):
    run("load-events", ['"eventId":"old","ts":"2001-01-01T00:00:00Z"'])
    timestamps = ["soon", "2016-06-02T23:00:00Z", "2016-06-01T00:00:00Z"]
    lines = [f'"eventId":"a","ts":"{timestamp}"' for timestamp in timestamps]
    run("load-events", [*lines, "x"])
    assert [path.name for path in out.glob("event_day=*")] == ["event_day=2016-06-02"]
    assert sorted(read_output_lines(out / "_rejected")) == [
        f"bad_time\t{lines[0]}",
        "no_id\tx",
    ]


def test_rejected_records_include_reason(run, out):
    timestamp = "2015-03-09 14:02:51"
    rejected_by_reason = {
        "bad_amount": f"2|||||1.5|{timestamp}",
        "bad_record_id": f"id|||||5|{timestamp}",
        "bad_time": "3|||||5|2015-03-09",
        "field_count": "4|a",
    }
    run("load-records", [f"1|||||\\N|{timestamp}|web|", *rejected_by_reason.values()])
    assert read_table_rows(out, "record_id", "amount", "channel") == [(1, None, "web")]
    assert read_output_lines(out / "_rejected") == [
        *map("\t".join, rejected_by_reason.items())
    ]


def test_ingest_index_and_report_pipeline(spark, tmp_path, out):
    input_dir = write_files(
        tmp_path / "in", {"a+b c/1.txt": "é x\n\nx x\n", "d/2.txt": "y\n"}
    )
    table_dir = tmp_path / "tables" / "text_lines.parquet"
    assert main(["ingest", "--recursive", input_dir, str(table_dir)], spark) == 0
    expected = [
        ("a+b c", 0, "é x"),
        ("a+b c", 5, ""),
        ("a+b c", 6, "x x"),
        ("d", 0, "y"),
    ]
    assert read_table_rows(table_dir, "feed", "byte_offset", "line") == expected

    assert main(["index-words", str(table_dir), str(out)], spark) == 0
    assert collect_tuples(read_word_index(spark, str(out), "x").drop("file_id")) == [
        ("x", 3, 0, 1)
    ]
    assert (
        main(["report", "mean_line_length", str(table_dir.parent), str(out)], spark)
        == 0
    )
    assert read_table_rows(out, "mean_length") == [(1.75,)]
    assert (
        main(
            ["report", "mean_line_length", str(table_dir.parent), str(table_dir)], spark
        )
        == 1
    )


def test_backfill_table_updates_stored_lines(spark, run, out, tmp_path):
    table_dir = str(tmp_path / "stored")
    assert main(["backfill-table", "--suffix", "|x", table_dir], spark) == 1
    run("ingest", RECORDS[:2])
    assert main(["store-lines", "--batch", "1", str(out), table_dir], spark) == 0
    assert main(["backfill-table", "--suffix", "|x", table_dir], spark) == 0
    lines_df = incremental.stored_line_table(spark, table_dir).read().select("line")
    assert sorted(values(lines_df)) == ["1|a|2015-03-09|x", "2|b|2015-06-01"]


def test_resubmitting_batch_is_idempotent(spark, run, out, tmp_path):
    for batch_id in ("1", "1", "2"):
        run("merge-word-counts", ["a a"], "--batch", batch_id)
    export_dir = str(tmp_path / "plain")
    assert (
        main(["export", "merge-word-counts", f"{out}-absent", export_dir], spark) == 1
    )
    assert main(["export", "merge-word-counts", str(out), export_dir], spark) == 0
    assert read_table_rows(export_dir, "word", "n", "first_batch", "last_batch") == [
        ("a", 4, 1, 2)
    ]


@pytest.mark.parametrize(
    ("job", "options", "statement"),
    [
        (
            "merge-events",
            ["--batch", "1", "--input-format", "table"],
            merges.MERGED_EVENTS_SQL,
        ),
        ("merge-records", ["--batch", "1"], merges.LATEST_RECORDS_SQL),
        ("stream-line-mean", ["--input-format", "table"], streams.DAILY_LINE_MEANS_SQL),
        (
            "stream-resend-alerts",
            ["--input-format", "table"],
            streams.FREQUENT_DELIVERIES_SQL,
        ),
    ],
    ids=["events", "records", "means", "alerts"],
)
def test_stored_results_can_be_exported(
    spark, odd_data, tmp_path, out, job, options, statement
):
    table_name = re.search(r"\w+_lines", statement)[0]
    assert (
        main([job, *options, f"{odd_data}/{table_name}.parquet", str(out)], spark) == 0
    )
    assert main(["export", job, str(out), str(tmp_path / "plain")], spark) == 0
    expected = connect_duckdb(odd_data).sql(statement).fetchall()
    assert len(pq.read_table(tmp_path / "plain")) == len(expected) > 0


def test_screen_keys_flags_previously_seen_keys(spark, run, tmp_path):
    history_dir = write_files(tmp_path / "old", {"a": EVENTS[0]})
    seen_keys_path = str(tmp_path / "seen")
    assert main(["remember-keys", history_dir, seen_keys_path], spark) == 0
    output_lines = run(
        "screen-keys", [*EVENTS[:2], '"eventId":"b"'], "--seen", seen_keys_path
    )
    assert sorted(output_lines) == ["a\t2\ttrue", "b\t1\tfalse"]


def test_stream_processes_only_new_files_on_each_run(spark, tmp_path, out):
    for name in ("1.txt", "2.txt"):
        landing_dir = write_files(tmp_path / "landing", {name: "a\n"})
        assert main(["stream-word-count", landing_dir, str(out)], spark) == 0
    assert collect_tuples(WordCountStream(spark, str(out)).result()) == [("a", 2)]


def test_rerun_with_no_matches_clears_previous_output(run, out):
    run("backfill", RECORDS, "--suffix", "|x")
    write_files(out, {"_temporary/0/part-1": "half", "part-99999": "stray\n"})
    assert run("backfill", RECORDS, "--suffix", "|x", "--pattern", "1999") == []
    assert [path.name for path in out.glob("[!.]*")] == ["_SUCCESS"]


def test_refuses_to_overwrite_input(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.txt": "keep me\n"})
    assert main(["tokenize", f"{input_dir}/a.txt", input_dir], spark) == 1
    assert Path(input_dir, "a.txt").read_text() == "keep me\n"


def test_missing_input_fails_without_modifying_output(spark, run, out, tmp_path):
    previous_output = run("count-words", TEXT_LINES)
    assert main(["count-words", str(tmp_path / "absent"), str(out)], spark) == 1
    assert read_output_lines(out) == previous_output


def test_table_with_wrong_schema_fails_instead_of_reading_as_empty(
    spark, odd_data, out
):
    documents_path = f"{odd_data}/documents.parquet"
    archive_path = f"{odd_data}/raw_files.parquet"
    assert (
        main(["tokenize", "--input-format", "table", documents_path, str(out)], spark)
        == 1
    )
    assert main(["tokenize", "--archive", documents_path, ".", str(out)], spark) == 1
    assert (
        main(["tokenize", "--archive", archive_path, "in/*/*/still", str(out)], spark)
        == 0
    )
    assert read_output_lines(out) == ["far\t1"]


@pytest.mark.parametrize("job", [command.name for command in COMMANDS])
def test_missing_arguments_exit_with_usage_error(job, capsys):
    assert main([job, "only-one-path"]) == 2
    assert "usage" in capsys.readouterr().err
    assert main([job, "--help"]) == 0


def test_backfill_requires_suffix():
    assert main(["backfill", "in", "out"]) == 2


def test_module_entry_point_runs_job(tmp_path, out):
    input_dir = write_files(tmp_path / "in", {"a.txt": "b a b\n"})
    command = [sys.executable, "-m", "linework", "count-words", input_dir, str(out)]
    env = {**os.environ, "PYTHONPATH": str(Path(__file__).parents[1])}
    subprocess.run(command, env=env, cwd=tmp_path, check=True, timeout=300)
    assert read_output_lines(out) == ["a\t1", "b\t2"]
