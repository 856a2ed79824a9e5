"""Tests for column expressions on edge cases where naive use of Spark built-ins is subtly wrong."""

import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, timestamp_micros, unix_seconds

from linework.functions import events, fields, numbers, text, times
from linework.session import session_settings
from tests.odd_tables import LONG_MAX, LONG_MIN
from tests.support import values

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return values(df.select(function("x")))


def assert_function_outputs(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def test_tokens_split_only_on_the_five_delimiters(spark):
    cases = {
        "  not\tto be ": ["not", "to", "be"],
        "a\fb\r\nc": ["a", "b", "c"],
        "a\xa0b\x0bc\u2028d\u3000e": ["a\xa0b\x0bc\u2028d\u3000e"],
        "To be,": ["To", "be,"],
        " \t": [],
    }
    assert_function_outputs(spark, text.tokens, cases)


def test_length_counts_utf16_code_units(spark):
    assert_function_outputs(
        spark,
        text.utf16_length,
        {"": 0, "abc": 3, "中文": 2, "a\U0001f600": 3, None: None},
    )


@hypothesis_settings
@given(st.lists(st.text(), min_size=30, max_size=30))
def test_length_matches_python_utf16_encoding(spark, texts):
    expected = [len(value.encode("utf-16-be")) // 2 for value in texts]
    assert apply(spark, text.utf16_length, texts) == expected


def test_event_key_distinguishes_empty_id_from_no_match(spark):
    cases = {
        '{"eventId":"a","v":2}': "a",
        '{"eventId":""}': "",
        '{"eventId": "b"}': "NOMatch",
        '{"eventId":7}': "NOMatch",
        '{"EVENTID":"c"}': "NOMatch",
        'log "eventId":"p" "eventId":"q"': "p",
        '{"eventId":"x\\"y"}': "x\\",
        "": "NOMatch",
    }
    assert_function_outputs(spark, events.event_key, cases)


def test_extract_key_accepts_custom_pattern_and_default(spark):
    assert_function_outputs(
        spark,
        lambda x: text.extract_key(x, r"id=(\d*)", "?"),
        {"id=7 id=8": "7", "no": "?"},
    )


def test_tab_separated_writes_null_as_empty_field(spark):
    assert_function_outputs(
        spark, lambda x: text.tab_separated(x, lit(1)), {None: "\t1", '"a"': '"a"\t1'}
    )


@hypothesis_settings
@given(st.lists(st.text(alphabet='|| a\\é"', max_size=8), min_size=30, max_size=30))
def test_field_splitting_ignores_trailing_pipes(spark, lines):
    split_lines = apply(spark, fields.split_fields, lines)
    assert split_lines == [line.rstrip("|").split("|") for line in lines]
    assert apply(spark, fields.last_field, lines) == [
        parts[-1] for parts in split_lines
    ]


def test_field_index_is_one_based():
    with pytest.raises(ValueError, match="from 1"):
        fields.field(0)


def test_invalid_integers_are_classified_by_error_type(spark):
    cases = {None: "missing", "": "empty", "+2": None, "-0": None, str(LONG_MIN): None}
    cases |= dict.fromkeys(
        [" 4", "4 ", "4\n", "5.0", "1e3", "+", "٣", "4L"], "malformed"
    )
    cases |= dict.fromkeys([str(LONG_MAX + 1), str(LONG_MIN - 1)], "overflow")
    assert_function_outputs(spark, numbers.integer_problem, cases)


@hypothesis_settings
@given(
    st.lists(st.from_regex(r"[+-]?0{0,3}[0-9]{0,20}[ .]?", fullmatch=True), min_size=30)
)
def test_try_parse_long_matches_python_reference(spark, texts):
    def reference_parse(value):
        is_valid = (
            re.fullmatch("[+-]?[0-9]+", value) and LONG_MIN <= int(value) <= LONG_MAX
        )
        return int(value) if is_valid else None

    assert apply(spark, numbers.try_parse_long, texts) == [*map(reference_parse, texts)]


def test_parse_long_error_includes_invalid_input(spark):
    assert apply(spark, numbers.parse_long, ["007"]) == [7]
    with pytest.raises(Exception, match="not a 64-bit integer: ' 4'"):
        apply(spark, numbers.parse_long, [" 4"])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_exact_sum_fails_only_if_final_total_overflows(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        amounts = [LONG_MAX, LONG_MAX, -LONG_MAX]
        assert apply(spark, numbers.exact_sum, amounts, "long") == [LONG_MAX]
        with pytest.raises(Exception, match="beyond 64 bits"):
            apply(spark, numbers.exact_sum, [LONG_MAX, 1], "long")


def test_datetime_parsing_requires_valid_value_and_exact_format(spark):
    epoch_seconds = int(datetime(2016, 2, 29, 8, 5, 9, tzinfo=UTC).timestamp())
    invalid = [
        "2015-02-29T08:05:09Z",
        "2016-02-29T24:00:00Z",
        "2016-02-29T23:59:60Z",
        "",
        None,
    ]
    invalid += [
        "2016-2-29T08:05:09Z",
        "2016-02-29T08:05:09",
        "2016-02-29T08:05:09Z\x85",
    ]
    iso_cases = {"2016-02-29T08:05:09Z": epoch_seconds} | dict.fromkeys(invalid)
    assert_function_outputs(
        spark, lambda x: unix_seconds(times.parse_iso_time(x)), iso_cases
    )
    plain_cases = {
        "2016-02-29 08:05:09": epoch_seconds,
        " 2016-02-29 08:05:09": None,
        "2016-02-29": None,
    }
    assert_function_outputs(
        spark, lambda x: unix_seconds(times.parse_plain_time(x)), plain_cases
    )
    assert_function_outputs(
        spark, times.parse_date, {"2016-02-29": date(2016, 2, 29), "2016-02-29 x": None}
    )


def test_utc_date_before_and_after_epoch(spark):
    cases = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        86_399_999_999: date(1970, 1, 1),
    }
    assert_function_outputs(
        spark, lambda x: times.utc_date(timestamp_micros(x)), cases, "long"
    )
