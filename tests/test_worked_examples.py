"""Test report queries on small synthetic inputs against hand-calculated expected results."""

from collections import Counter
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linework.plans import (
    counters,
    events,
    lengths,
    quality,
    records,
    search,
    upkeep,
    words,
)
from tests.support import JUNE_1

HOUR = timedelta(hours=1)
DAY_1, DAY_2 = date(2016, 6, 1), date(2016, 6, 2)
LINE_TABLE_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "byte_offset": pa.int64(),
        "feed": pa.string(),
        "landed_at": pa.timestamp("us", "UTC"),
        "line": pa.string(),
    }
)


class Line(NamedTuple):
    """A line table row. Its byte offset is 10 times its index; ``at`` is hours since June 1."""

    text: str | None
    at: float = 0
    feed: str | None = "a"
    file: int = 1
    reads: int = 1


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on input lines and assert its rows, ignoring order, with timestamps as hours."""

    def normalize_value(value):
        value = (value - JUNE_1) / HOUR if isinstance(value, datetime) else value
        return round(value, 6) if isinstance(value, float) else value

    def assert_query_result(query, lines, expected, side_input=("none.txt", [""])):
        lines = [line if isinstance(line, Line) else Line(line) for line in lines]
        rows = [
            (line.file, 10 * index, line.feed, JUNE_1 + line.at * HOUR, line.text)
            for index, line in enumerate(lines)
            for _ in range(line.reads)
        ]
        table = pa.table([*map(list, zip(*reversed(rows)))], schema=LINE_TABLE_SCHEMA)
        for kind in ("text", "event", "record", "counter"):
            pq.write_table(table, tmp_path / f"{kind}_lines.parquet")
        name, texts = side_input
        side_rows = [
            {"file_name": name, "line_no": n, "line": s} for n, s in enumerate(texts, 1)
        ]
        pq.write_table(pa.Table.from_pylist(side_rows), tmp_path / "side_lines.parquet")
        actual = (
            row.values() for row in query(spark, str(tmp_path)).toArrow().to_pylist()
        )
        assert Counter(tuple(map(normalize_value, row)) for row in actual) == Counter(
            tuple(map(normalize_value, row)) for row in expected
        )

    return assert_query_result


def make_event_line(event_id, time_of_day="00:00:00", user="u", kind="tap"):
    time = f"2016-06-01T{time_of_day}Z"
    return f'{{"eventId":"{event_id}","type":"{kind}","userId":"{user}","ts":"{time}"}}'


def make_record_line(record_id, amount, area="B1", time="2015-03-09 14:02:51"):
    return f"{record_id}|account|2014-01-01|{area}|data|{amount}|{time}"


def test_repeated_file_reads(check):
    lines = [
        Line("a", reads=3),
        Line(None, reads=2),
        "b",
        Line("a", file=2),
        Line("a", file=2),
    ]
    check(quality.repeated_file_reads, lines, [(1, 3, 3, 3)])


def test_feed_silences_include_feed_that_never_resumes(check):
    lines = [Line("", hour) for hour in (0, 3, 6.5, 7, 68)] + [Line(None, 1, "stops")]
    lines += [Line("", 0, None), Line("", 70, None)]
    expected = [("a", 3, 6.5, False), ("a", 7, 68, False), ("stops", 1, 70, True)]
    check(quality.feed_silences, lines, expected)


def test_rejected_record_counts(check):
    lines = [
        Line("1|2", 5),
        Line("", 2),
        make_record_line(1, "\\N"),
        make_record_line("x", "y"),
        make_record_line(2, "1.5"),
    ]
    lines.append(
        Line(make_record_line(3, 4, time="2015-02-29 00:00:00"), feed=None, reads=2)
    )
    expected = [("a", "field_count", 2, 2, 1, 10), ("a", "bad_record_id", 1, 0, 1, 30)]
    expected += [("a", "bad_amount", 1, 0, 1, 40), (None, "bad_time", 2, 0, 1, 50)]
    check(quality.rejected_record_counts, lines, expected)


def test_record_corrections_include_reverted_correction(check):
    lines = [
        Line(make_record_line(1, amount), hour) for hour, amount in enumerate([5, 9, 5])
    ]
    lines += [
        make_record_line(2, 7),
        make_record_line(2, "+007"),
        make_record_line(2, "x"),
        Line(make_record_line(3, 1), 4),
        make_record_line(3, -2),
    ]
    check(
        quality.record_corrections,
        lines,
        [(1, 5, 5, 5, 9, 0, 2), (3, -2, 1, -2, 1, 0, 4)],
    )


def test_gap_of_exactly_1800_seconds_does_not_split_session(check):
    lines = [
        make_event_line(1),
        make_event_line(2, "00:30:00"),
        make_event_line(3, "00:30:00"),
        make_event_line(4, "01:00:01"),
    ]
    lines += [
        Line(make_event_line(1, "00:45:00"), at=1),
        make_event_line(5, "00:50:00", user=""),
        make_event_line(6, user="v"),
    ]
    start = 1 + 1 / 3600
    check(
        events.event_sessions,
        lines,
        [("u", 0, 0.5, 3), ("u", start, start, 1), ("v", 0, 0, 1)],
    )


def test_resend_delays_are_rounded_down_and_ties_give_zero(check):
    lines = [Line(make_event_line(1), hour) for hour in (0.5, 0.5, 1.49, 2.49, 5.48)]
    lines += [
        Line(make_event_line(2), reads=2),
        make_event_line(""),
        make_event_line(""),
    ]
    check(events.resend_delays, lines, [(0, 2, 0.5), (1, 1, 0.75), (2, 1, 1.0)])


def test_event_arriving_after_exactly_24_hours_is_not_late(check):
    lines = [
        Line(make_event_line(1), 24),
        Line(make_event_line(2), 24.001),
        Line(make_event_line(1, kind="resent"), 30),
    ]
    lines += [
        make_event_line(3, user="", kind=""),
        make_event_line(4, "25:00:00"),
        Line(make_event_line(4), 1),
    ]
    check(
        events.daily_event_counts,
        lines,
        [(DAY_1, "tap", 2, 1, 1), (DAY_1, None, 1, 0, 0)],
    )


def test_duplicate_report_breaks_arrival_ties_by_file_id(check):
    lines = [
        Line(make_event_line(1), file=2),
        Line(make_event_line(1), feed=None, reads=2),
        make_event_line(""),
        "no id",
        None,
    ]
    lines += [Line(make_event_line(1), 24), Line(make_event_line(2), 24)]
    expected = [
        ("a", DAY_1, 3, 0, 1, 2),
        (None, DAY_1, 2, 1, 1, 0),
        ("a", DAY_2, 2, 1, 1, 0),
    ]
    check(events.duplicate_report, lines, expected)


def test_conflicting_events_ignore_only_attempt_number(check):
    lines = ['"eventId":"a","try":1', '"eventId":"a","try":22', '"eventId":"a"']
    lines += [
        Line('"eventId":"b"', reads=2),
        '"eventId":"b" ',
        '"eventId":"" 1',
        '"eventId":"" 2',
    ]
    check(events.conflicting_events, lines, [("b", 3, 2)])


def test_schema_discovery_requires_strict_json_objects(check):
    nested = '{"deep":' + "[" * 30_000 + "]" * 30_000 + "}"
    valid = [Line(' {"a":1e999,"r":{"x/~":null,"":{}}}\t', 3)]
    valid += [Line('{"\\u0061":-0,"A":true}', 5, reads=2)]
    valid += ['{"a":"text","l":[{"inner":1}],"n":' + "9" * 5000 + "}", "{}", nested]
    invalid = [
        "",
        "[]",
        "7",
        '{"a":1} x',
        'x {"a":1}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
    ]
    invalid += ["{'a':1}"]
    invalid += [
        '{"a":1,"\\u0061":2}',
        '{"l":[{"b":1,"b":1}]}',
        '{"a":"\t"}',
        "\ufeff{}",
        nested[:-2],
    ]
    expected = [
        ("", "invalid", 14, 0, 0),
        ("/a", "number", 3, 3, 5),
        ("/A", "boolean", 2, 5, 5),
    ]
    expected += [("/r", "object", 1, 3, 3), ("/r/x~1~0", "null", 1, 3, 3)]
    expected += [("/r/", "object", 1, 3, 3)]
    expected += [
        ("/a", "string", 1, 0, 0),
        ("/l", "array", 1, 0, 0),
        ("/n", "number", 1, 0, 0),
    ]
    expected += [("/deep", "array", 1, 0, 0)]
    check(events.discover_event_schema, [*valid, *invalid, None], expected)


def test_record_layout_census(check):
    lines = [
        "",
        "||",
        "1|2015-05|",
        "2|2015-06",
        Line("|2015-01", at=-0.001, feed=None),
        None,
    ]
    expected = [
        ("a", "2016-06", 1, 2, 0),
        ("a", "2016-06", 2, 2, 1),
        (None, "2016-05", 2, 1, 1),
    ]
    check(records.record_layout_census, lines, expected)


def test_area_lookup_uses_last_entry_for_duplicate_code(check):
    lines = [
        make_record_line(1, 5),
        Line(make_record_line(1, -2), reads=2),
        make_record_line(2, "x"),
        make_record_line(3, 7, area="b1"),
    ]
    areas = ("areas.txt", ["B1|Zed", "b1", "B1|New|Town", "X|Unused"])
    expected = [("B1", "data", "New|Town", 3, 1), ("b1", "data", None, 1, 7)]
    check(records.area_totals_lookup, lines, expected, areas)


def test_profile_record_fields(check):
    lines = ["10||x", "9|\\N|", "+10", "b", "b", "9", "", "|||", None]
    expected = [(1, 2, 0, 4, "9", 2, 4, 9, 10), (2, 6, 2, 0, None, 0, 0, None, None)]
    check(
        records.profile_record_fields,
        lines,
        [*expected, (3, 7, 0, 1, "x", 1, 0, None, None)],
    )


def test_median_word_length_with_even_word_count(check):
    lines = [
        "a 😀",
        "ccc\tdddddd",
        Line("xy xy zz", feed=None),
        Line(" ", feed="blank"),
    ]
    expected = [("a", 4, 3.0, 3.5**0.5, 2.5, 6), (None, 3, 2.0, 0.0, 2.0, 2)]
    check(lengths.word_length_spread, lines, expected)


def test_line_length_histogram(check):
    lines = ["", "😀", Line("a ", reads=2), "abcde", None]
    check(lengths.line_length_histogram, lines, [(0, 1, 1), (2, 3, 4), (5, 1, 5)])


def test_file_line_stats(check):
    lines = [Line("é 😀", reads=2), " \t", "", Line("\xa0", file=2), Line(None, file=3)]
    check(
        lengths.file_line_stats, lines, [(1, 3, 2, 2, 6, 4, 9), (2, 1, 0, 1, 1, 1, 2)]
    )


def test_vocabulary_change_later_period_starts_at_midnight(check):
    lines = [
        "kept gone gone",
        Line("gone", at=7 * 24 - 0.001),
        Line("kept new", at=7 * 24),
    ]
    expected = [
        ("kept", 1, 1, "kept", 2),
        ("gone", 3, 0, "gone", None),
        ("new", 0, 1, "new", None),
    ]
    check(words.vocabulary_change, lines, expected)


def test_word_pairs_overlap_but_never_cross_lines(check):
    expected = [("a", "a", 2, 0.5), ("a", "b", 2, 0.5), ("b", "A", 1, 1.0)]
    check(words.word_pair_counts, ["a a a b", "c", "a\tb A"], expected)


def test_grep_match_counts(check):
    lines = ["ERR-12 xERR-12y", "WARN-3 err-1 ERR- ERR-1", Line("ERR-9", reads=2)]
    expected = [
        ("ERR-12", 2, 1, 1),
        ("ERR-9", 2, 2, 2),
        ("ERR-1", 1, 1, 3),
        ("WARN-3", 1, 1, 4),
    ]
    check(search.grep_match_counts, lines, expected)


def test_grep_side_phrases(check):
    lines = [Line("to be to be", reads=2), Line("auto bell", file=2), "To  be", "1x5"]
    phrases = ("phrases.txt", ["to be", "to be", " be", "", "1.5"])
    check(
        search.grep_side_phrases,
        lines,
        [("to be", 3, 2), (" be", 4, 2), ("1.5", 0, 0)],
        phrases,
    )


def test_stored_means(check):
    lines = [
        "count\t2",
        "length 7 extra",
        "count\t4",
        "count\t1.5",
        Line("length\t3", file=2),
    ]
    lines.append(Line("Count\t1", file=3))
    check(counters.stored_means, lines, [(1, 4, 7, 1.75), (2, 0, 3, None)])


def test_multiline_records_end_at_blank_line_or_eof(check):
    lines = [
        "a ",
        None,
        Line("\xa0", reads=2),
        " \t",
        "",
        "b",
        Line("c", file=2),
        Line("", file=3),
    ]
    expected = [(1, 0, 2, "a  \xa0"), (1, 50, 1, "b"), (2, 60, 1, "c")]
    check(upkeep.fold_multiline_records_job, lines, expected)
