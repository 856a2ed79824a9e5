"""Test streaming jobs with mid-batch failures, late data and duplicate lines."""

import os
import re
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from linework.plans import sql, streams
from linework.session import session_settings
from linework.sources.tables import read_line_table
from linework.storage import filesystem
from linework.streaming.base import StreamJob
from linework.streaming.events import DedupStream, HourlyEventsStream, ResendAlertStream
from linework.streaming.records import BackfillStream
from linework.streaming.replay import replay
from linework.streaming.sources import stream_text_files
from linework.streaming.text import LineMeanStream, WordCountStream
from tests.support import (
    JUNE_1,
    get_data_dir,
    connect_duckdb,
    collect_tuples,
    values,
    write_files,
)


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that writes a file to the landing directory and runs a job.

    With ``crash=True``, the job fails just after writing a result and is then restarted.
    """
    landing_dir = tmp_path / "landing"
    create_marker = filesystem.create_marker

    def create_marker_then_fail(*args):
        create_marker(*args)
        raise OSError("stopped")

    def write_and_run(job, lines, crash=False, landed_at=JUNE_1):
        relative_path = f"feed a/{len(list(landing_dir.glob('*/*')))}.txt"
        write_files(
            landing_dir, {relative_path: "".join(f"{line}\n" for line in lines)}
        )
        os.utime(landing_dir / relative_path, (landed_at.timestamp(),) * 2)
        if crash:
            with monkeypatch.context() as patch:
                patch.setattr(filesystem, "create_marker", create_marker_then_fail)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    job.start(
                        stream_text_files(spark, str(landing_dir))
                    ).awaitTermination()
        job.start(stream_text_files(spark, str(landing_dir))).awaitTermination()

    return write_and_run


def make_event_line(event_id, time_of_day="08:00:00", day="2016-06-01"):
    return f'{{"eventId":"{event_id}","type":"tap","ts":"{day}T{time_of_day}Z"}}'


def test_words_are_counted_exactly_once(spark, tmp_path, deliver):
    job = WordCountStream(spark, str(tmp_path / "job"))
    deliver(job, ["a b", "a"], crash=True)
    assert dict(collect_tuples(job.result())) == {"a": 2, "b": 1}
    deliver(job, ["b c"], crash=True)
    assert dict(collect_tuples(job.result())) == {"a": 2, "b": 2, "c": 1}


def test_file_arriving_years_late_updates_daily_mean(spark, tmp_path, deliver):
    job = LineMeanStream(spark, str(tmp_path / "job"))
    deliver(job, ["abc", ""])
    deliver(job, ["x"], crash=True, landed_at=datetime(2020, 1, 1, tzinfo=UTC))
    deliver(job, ["abcdef"])
    assert sorted(collect_tuples(job.result())) == [
        ("feed a", date(2016, 6, 1), 3, 9, 3.0),
        ("feed a", date(2020, 1, 1), 1, 1, 1.0),
    ]


def test_backfilled_lines_are_written_exactly_once(spark, tmp_path, deliver):
    job = BackfillStream(spark, str(tmp_path / "job"), suffix='|"x"')
    deliver(job, ["1|2015-01", "1|2015-01", "2|2015-06"], crash=True)
    deliver(job, ["nothing to select"])
    deliver(job, ["3|2015-05|"])
    assert sorted(values(job.result())) == [
        '1|2015-01|"x"',
        '1|2015-01|"x"',
        '3|2015-05||"x"',
    ]


def test_dedup_state_survives_restart(spark, tmp_path, deliver):
    job = DedupStream(spark, str(tmp_path / "job"))
    deliver(job, [make_event_line("a")] * 3 + ["no id"])
    # Simulate a crash after the output is written but before the batch is committed.
    for commit_file in (tmp_path / "job" / "progress" / "commits").iterdir():
        commit_file.unlink()
    deliver(
        job,
        [make_event_line("a", "07:00:00"), make_event_line("b"), "another without id"],
    )
    expected = [
        ("NOMatch", "no id"),
        ("a", make_event_line("a")),
        ("b", make_event_line("b")),
    ]
    assert sorted(collect_tuples(job.result())) == expected


def test_hourly_counts_include_late_events_and_ignore_duplicates(
    spark, tmp_path, deliver
):
    job = HourlyEventsStream(spark, str(tmp_path / "job"))
    deliver(
        job,
        [
            make_event_line("a"),
            make_event_line("a", "08:59:59"),
            make_event_line("z", day="2030-01-01"),
        ],
        crash=True,
    )
    late_events = [
        make_event_line("a"),
        make_event_line("b", "08:30:00"),
        make_event_line("a", "09:00:00"),
        make_event_line("c", "25:00:00"),
    ]
    deliver(job, late_events)
    hour = (unix_seconds("hour_start") - int(JUNE_1.timestamp())) / 3600
    assert sorted(collect_tuples(job.result().select(hour, "n_events")))[:2] == [
        (8, 2),
        (9, 1),
    ]


def test_alert_is_emitted_once_when_threshold_is_reached(spark, tmp_path, deliver):
    job = ResendAlertStream(spark, str(tmp_path / "job"), threshold=3)
    deliver(job, [make_event_line("a")] * 2 + [make_event_line("b")] * 4)
    deliver(
        job,
        [make_event_line("a"), make_event_line("b"), make_event_line("c")],
        crash=True,
    )
    deliver(job, [make_event_line("a"), make_event_line("c")])
    assert sorted(collect_tuples(job.alerts.read())) == [("a", 3, 1), ("b", 4, 0)]
    assert dict(collect_tuples(job.result().select("event_id", "n_deliveries"))) == {
        "a": 4,
        "b": 5,
    }
    assert len(list((tmp_path / "job" / "alerts").glob("0*"))) == 2


def test_state_is_stored_on_disk_without_changing_session_conf(
    spark, tmp_path, deliver
):
    original_conf = spark.conf.getAll
    deliver(DedupStream(spark, str(tmp_path / "job")), [make_event_line("a")])
    assert any((tmp_path / "job" / "progress" / "state").rglob("*.changelog"))
    assert spark.conf.getAll == original_conf


def test_follow_mode_processes_backlog_in_bounded_batches(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "landing", {f"{number}.txt": "word\n" for number in range(3)}
    )
    job = WordCountStream(spark, str(tmp_path / "job"))
    query = job.start(
        stream_text_files(spark, landing_dir, max_batch_bytes=5), follow=True
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_tuples(job.table.read()) == [("word", 3, 0, 2)]


@pytest.mark.parametrize("layout", ["one file", "many files", "partition folders"])
def test_replay_reads_table_in_place_and_restarts_between_batches(
    spark, odd_data, tmp_path, monkeypatch, layout
):
    table_path = f"{get_data_dir('sf0.001') if layout == 'one file' else odd_data}/text_lines.parquet"
    lines_df = read_line_table(spark, table_path)
    if layout == "partition folders":
        table_path = str(tmp_path / "table")
        lines_df = lines_df.filter("feed IN ('a', 'é')")
        lines_df.write.partitionBy("feed").parquet(table_path)
    queries, original_start = [], StreamJob.start

    def start_spy(*args, **kwargs):
        assert not any(query.isActive for query in queries)
        queries.append(original_start(*args, **kwargs))
        return queries[-1]

    monkeypatch.setattr(StreamJob, "start", start_spy)
    job = LineMeanStream(spark, str(tmp_path / "job"))
    replay(job, table_path)
    assert [[batch.batchId for batch in query.recentProgress] for query in queries] == [
        [0],
        [1],
        [2],
    ]
    assert all(query.lastProgress.stateOperators[0].numRowsUpdated for query in queries)
    source_descriptions = {
        re.sub("[{}]", "", source.description)
        for source in queries[-1].lastProgress.sources
    }
    assert source_descriptions == {f"FileStreamSource[file:{table_path}]"}
    totals_df = job.result().groupBy("feed").agg(F.sum("line_count"))
    assert dict(collect_tuples(totals_df)) == dict(
        collect_tuples(lines_df.groupBy("feed").count())
    )


@pytest.mark.parametrize("tables", ["odd", "shared", "empty"])
def test_stream_dedup_emits_one_input_line_per_key(request, spark, tables):
    is_shared = tables == "shared"
    data_dir = (
        get_data_dir("sf0.01")
        if is_shared
        else request.getfixturevalue(f"{tables}_data")
    )
    input_rows = set(
        connect_duckdb(data_dir)
        .sql(f"SELECT {sql.key()}, line FROM {sql.EVENTS}")
        .fetchall()
    )
    output_rows = collect_tuples(streams.stream_dedup_events(spark, data_dir))
    assert set(output_rows) <= input_rows
    assert Counter(key for key, _ in output_rows) == Counter(
        {key for key, _ in input_rows}
    )
