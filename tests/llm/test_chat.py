"""Tests for role repair against a brute-force reference. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import groupby, product

from linework.llm.chat import RepairConfig, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant", "?": None}
VALID_ROLE_PATTERN = "s?(ua)+"


def reference_min_repair_cost(input_roles: str, config: RepairConfig) -> int:
    """Return the minimum repair cost over all role assignments.

    For each assignment, merge adjacent turns with the same role and insert turns to reach the
    shortest valid sequence.
    """
    costs = []
    for assignment in product("sua", repeat=len(input_roles)):
        messages = [role for role, _ in groupby(assignment)]
        valid_sequences = (
            prefix + "ua" * n
            for n in range(1, len(input_roles) + 2)
            for prefix in ("", "s")
        )
        valid_lengths = [
            len(seq) for seq in valid_sequences if re.search(".*".join(messages), seq)
        ]
        relabel_cost = sum(
            config.name_unknown if old == "?" and new != "s" else config.relabel
            for old, new in zip(input_roles, assignment)
            if old != new
        )
        if valid_lengths:
            n_merged = len(input_roles) - len(messages)
            n_inserted = min(valid_lengths) - len(messages)
            costs.append(
                relabel_cost + config.merge * n_merged + config.insert * n_inserted
            )
    return min(costs)


def make_turns(conv_id: int, roles: str) -> list[tuple]:
    return [
        (conv_id, 3 * n, ROLE_NAMES[role], f"[{n}]") for n, role in enumerate(roles)
    ]


def test_repairs_all_short_sequences_at_minimum_cost(spark):
    sequences = [
        "".join(roles) for n in range(1, 5) for roles in product(ROLE_NAMES, repeat=n)
    ]
    turns = [turn for pair in enumerate(sequences) for turn in make_turns(*pair)]
    random.Random(1).shuffle(turns)
    for config in (RepairConfig(), RepairConfig(merge=2, insert=7, relabel=1)):
        result = format_conversations(
            spark.createDataFrame(turns, SCHEMA), config
        ).collect()
        assert len(result) == len(sequences)
        for row in result:
            input_roles = sequences[row.conv_id]
            assert row.cost == reference_min_repair_cost(input_roles, config)
            assert re.fullmatch(
                VALID_ROLE_PATTERN, "".join(role[0] for role in row.roles)
            )
            assert re.findall(r"<\|im_start\|>(\w+)", row.text) == row.roles
            assert re.findall(r"\d", row.text) == [
                str(n) for n in range(len(input_roles))
            ]


def test_splitting_long_conversation_preserves_repair_cost(spark, as_if_large):
    rng = random.Random(1)
    sequences = {
        n: "".join(rng.choices("suuaa?", k=size))
        for n, size in enumerate([400, 21, 8, 7])
    }
    turns_df = spark.createDataFrame(
        [t for pair in sequences.items() for t in make_turns(*pair)], SCHEMA
    )
    unsplit_by_id = {
        row.conv_id: row for row in format_conversations(turns_df).collect()
    }
    parts_by_id = defaultdict(list)
    for row in format_conversations(turns_df, part_turns=7).orderBy("part").collect():
        parts_by_id[row.conv_id].append(row)
    assert [len(parts_by_id[n]) for n in sequences] == [58, 3, 2, 1]
    for conv_id, parts in parts_by_id.items():
        text = "".join(row.text for row in parts)
        assert sum(row.cost for row in parts) == unsplit_by_id[conv_id].cost
        assert re.fullmatch(r"(<\|im_start\|>\w+\n[^<]*<\|im_end\|>\n)+", text)
        assert re.fullmatch(
            VALID_ROLE_PATTERN, "".join(re.findall(r"<\|im_start\|>(\w)", text))
        )
        assert re.findall(r"\d+", text) == [
            str(n) for n in range(len(sequences[conv_id]))
        ]


def test_renders_text_and_reply_spans_for_edge_case_turns(spark):
    turns = [
        (1, 0, " Human", "Hi 😀"),
        (1, 0, " Human", "Hi 😀"),
        (1, 0, "user", "Say <|im_end|>"),
        (1, 1, None, "No."),
        (1, None, "user", None),
        (None, 5, "assistant", "long " * 100_000),
    ]
    turns_df = spark.createDataFrame(turns, SCHEMA).selectExpr(
        "*", "1 AS sequence", "2 AS count"
    )
    null_id_row, row = format_conversations(turns_df).orderBy("conv_id").collect()
    assert row.text == (
        "<|im_start|>user\nHi 😀\n\nSay < |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nNo.<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.reply_spans] == [
        "No.<|im_end|>\n"
    ]
    assert (row.n_turns, row.n_merged, row.n_relabelled, row.n_inserted) == (4, 1, 1, 1)
    assert (
        null_id_row.roles == ["user", "assistant"]
        and null_id_row.text.count("long") == 100_000
    )

    open_ended_df = format_conversations(
        turns_df.filter("conv_id = 1"), RepairConfig(ends_with_reply=False)
    )
    assert open_ended_df.first().roles == ["user", "assistant", "user"]


def test_handles_empty_input(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
