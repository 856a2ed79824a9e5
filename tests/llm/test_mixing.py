"""Tests for data mixing: per-source targets, block scheduling and output documents."""

import math
import random
from collections import Counter, defaultdict

import pytest

from linework.llm.mixing import (
    round_robin_weights,
    golden_stride,
    weights_from_table,
    mix_documents,
    plan_mix,
)
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    make_rows_with_edge_cases,
    split_words,
)

SOURCES = ["", "Zed", "big", "blank", "small", "é", "￿", "😀", None]
SETTINGS = {
    "weigh": round_robin_weights([5, 2, 1]),
    "budget": 1.5,
    "max_epochs": 2,
    "block_words": 16,
}


def make_skewed_source_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = rng.choices(SOURCES, [3, 4, 30, 1, 1, 9, 2, 6, 5], k=400)
    sizes = [rng.randrange(60) * (source != "blank") for source in sources]
    return [
        (n, "w " * size, source) for n, (size, source) in enumerate(zip(sizes, sources))
    ]


def reference_budget_allocation(sizes: dict, weights: dict, budget: float) -> dict:
    targets = {}
    while uncapped := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            s: 2 * sizes[s] for s in uncapped if scale * weights[s] > 2 * sizes[s]
        }
        targets |= capped or {source: scale * weights[source] for source in uncapped}
    return targets


def test_sources_meet_targets_in_evenly_interleaved_blocks(spark, as_if_large):
    rows = make_skewed_source_rows()
    sizes = {
        name: sum(len(split_words(t)) for _, t, s in rows if s == name)
        for name in SOURCES
    }
    targets = reference_budget_allocation(
        sizes, dict(zip(SOURCES, [5, 2, 1] * 3)), 1.5 * sum(sizes.values())
    )
    mix = plan_mix(documents(spark, rows), **SETTINGS)

    planned = mix.documents.orderBy("doc_id").collect()
    sampled_words = Counter()
    assert len(planned) == len(rows)
    for row, (_, text, source) in zip(planned, rows):
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source]) <= 0.5 for source in SOURCES
    )

    slots, read_offsets = defaultdict(list), Counter()
    for part in mix.schedule.orderBy("slot", "place").collect():
        assert part.place == len(slots[part.slot])
        assert part.start == read_offsets[part.doc_id, part.epoch]
        read_offsets[part.doc_id, part.epoch] = part.end
        slots[part.slot] += [rows[part.doc_id][2]] * (part.end - part.start)
    assert list(slots) == list(range(mix.n_slots))
    assert all(len(set(block)) == 1 for block in slots.values())
    for source in SOURCES:
        source_slots = [slot for slot, block in slots.items() if block[0] == source]
        assert all(len(slots[slot]) == 16 for slot in source_slots[:-1])
        assert all(
            abs(rank - slot * len(source_slots) / mix.n_slots) < 4
            for rank, slot in enumerate(source_slots)
        )


def test_plan_depends_on_seed_but_not_row_order(spark):
    def collect_schedule(rows: list[tuple], seed: int) -> list:
        return sorted(
            plan_mix(documents(spark, rows), **SETTINGS, seed=seed).schedule.collect()
        )

    rows = make_skewed_source_rows()
    assert (
        collect_schedule(rows[::-1], 0)
        == collect_schedule(rows, 0)
        != collect_schedule(rows, 1)
    )


def test_weight_table_with_budget_exceeding_epoch_caps(spark):
    rows = [(1, "a b c", "books"), (2, "d e", None), (3, "f", "unlisted")]
    weights = spark.createDataFrame(
        [("books", 1.0), (None, 3.0)], "source string, weight double"
    )
    mix = plan_mix(
        documents(spark, rows), weights_from_table(weights), budget=9, max_epochs=2.5
    )
    planned = sorted(mix.documents.select("doc_id", "target", "taken").collect())
    assert planned == [(1, 7.5, 7), (2, 5, 5), (3, 0, 0)]


def test_mixed_documents_follow_schedule_and_preserve_columns(spark):
    docs = documents(
        spark,
        make_rows_with_edge_cases(["a b", "long " * 30_000, "c d e"]),
        clashing=True,
    )
    mix = plan_mix(docs, **SETTINGS)
    assert mix.documents.count() == docs.count() - 1
    scheduled_ids = (
        mix.schedule.filter("start = 0")
        .orderBy("slot", "place")
        .select("doc_id")
        .collect()
    )
    mixed_df = mix_documents(docs, **SETTINGS)
    assert mixed_df.select("doc_id").collect() == scheduled_ids
    assert mixed_df.columns == docs.columns
    assert_columns_pass_through(mixed_df)


@pytest.mark.parametrize("n_slots", [1, 2, 6, 1000, 30030, 10**11])
def test_stride_is_coprime_with_slot_count(n_slots):
    assert math.gcd(golden_stride(n_slots), n_slots) == 1


def test_handles_empty_input_and_blank_documents(spark):
    assert mix_documents(documents(spark, []), **SETTINGS).collect() == []
    planned_df = plan_mix(documents(spark, [(1, None), (2, " ")]), **SETTINGS).documents
    assert sorted(planned_df.select("doc_id", "target", "taken").collect()) == [
        (1, 0, 0),
        (2, 0, 0),
    ]
