"""Test template mining for lines that do not match the ID pattern, using synthetic logs."""

import re

import pytest

from linework.operators.templates import describe_unmatched
from linework.plans import events, sql
from tests.support import get_data_dir, connect_duckdb, make_lines_df, collect_tuples

NAMES = [prefix + suffix for prefix in "abcdé" for suffix in "vwxy"]

LINES_BY_TEMPLATE = {
    '{"queue":<number>,"type":"<text>"}': [
        '{"queue":1.5,"type":"in, another order"}',
        *(f'{{"type":"ping","queue":{n}}}' for n in range(-3, 30)),
    ],
    '{"eventId": "<text>"}': [f'{{"eventId": "{name}\\"x: "}}' for name in NAMES],
    '{"eventId":<number>,"v2":true}': [
        f'{{"eventId":{n},"v2":true}}' for n in range(5)
    ],
    '{"event_id":"<text>"}': ['{"event_id":"only once"}'],
    '{"eventId":"<text>': ['{"eventId":"cut', '{"eventId":"' + "long\\n" * 20_000],
    "<time> WARN lost <id>": [
        f"2016-06-0{n}T08:05:09Z WARN lost u{n}7f" for n in range(1, 8)
    ],
    "\tat <*>": [f"\tat {name}.{name}z {name}q" for name in NAMES],
    "<number>.<id>": ["1." * 200_000 + "1a"],
    "-- log reopened --": ["-- log reopened --"] * 4,
    "": ["", ""],
}


@pytest.mark.usefixtures("as_if_large")
def test_infers_expected_templates(spark):
    lines = [line for group in LINES_BY_TEMPLATE.values() for line in group]
    templates_df = describe_unmatched(
        make_lines_df(spark, [*lines, '{"eventId":"matched"}'])
    )
    expected = [(template, len(group)) for template, group in LINES_BY_TEMPLATE.items()]
    assert sorted(collect_tuples(templates_df.select("template", "n_lines"))) == sorted(
        expected
    )
    assert dict(
        collect_tuples(templates_df.dropna().select("template", "id_pattern"))
    ) == {
        '{"eventId": "<text>"}': r'"eventId"\s*:\s*"(.*?)"',
        '{"eventId":<number>,"v2":true}': r'"eventId"\s*:\s*(-?[0-9]+)',
        '{"event_id":"<text>"}': r'"event_id"\s*:\s*"(.*?)"',
    }


@pytest.mark.parametrize("tables", ["odd", "shared", "empty"])
def test_unmatched_lines_are_counted_and_id_patterns_match_examples(
    request, spark, tables
):
    is_shared = tables == "shared"
    data_dir = (
        get_data_dir("sf0.1")
        if is_shared
        else request.getfixturevalue(f"{tables}_data")
    )
    unmatched_sql = (
        f"SELECT line FROM {sql.EVENTS} WHERE NOT {sql.has_field('eventId')}"
    )
    unmatched_lines = [
        line for (line,) in connect_duckdb(data_dir).sql(unmatched_sql).fetchall()
    ]

    templates = events.unmatched_line_templates(spark, data_dir).collect()
    assert sum(row.n_lines for row in templates) == len(unmatched_lines)
    assert {row.example for row in templates} <= set(unmatched_lines)
    assert all(
        re.search(row.id_pattern, row.example) for row in templates if row.id_pattern
    )
    assert not unmatched_lines or sum(row.share for row in templates[:25]) > 0.9
