"""Test token counting, encoding and decoding against the SentencePiece library."""

import random
import struct
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linework.llm.lattice import build_unchunked_lattice
from linework.llm.maxplus import best_states, boundary_states, times
from linework.llm.piece_codec import decode_tokens, encode_documents
from linework.llm.token_counts import count_tokens
from linework.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    sort_rows,
    make_rows_with_edge_cases,
    generate_words,
)
from tests.support import get_physical_plan

FRAGMENTS = [*"abc \r\né𝄞", "ab" * 20, "the", "ing", " " * 19, "=" * 9, "▁"]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field. The payload must be shorter than 128 bytes."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


@pytest.fixture(scope="module")
def unigram():
    """Build a synthetic unigram model with byte fallback and no input normalization."""
    rng = random.Random(1)
    subwords = ["".join(chars) for n in (2, 3, 4) for chars in product("abc", repeat=n)]
    subwords = [
        *"abc▁",
        "▁▁",
        "c▁a",
        *rng.sample(subwords + [f"▁{s}" for s in subwords], 70),
    ]
    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        ("<unk>", 0, unknown_type),
        *((f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    pieces += [
        (subword, -rng.randrange(64, 640) / 64, normal_type) for subword in subwords
    ]
    serialized_pieces = b"".join(
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )
    byte_fallback_spec = b"\x98\x02\x01"
    keep_whitespace_spec = b"\x20\x00"
    return Vocabulary(
        serialized_pieces
        + encode_protobuf_field(2, byte_fallback_spec)
        + encode_protobuf_field(3, keep_whitespace_spec)
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_bpe_tokens_match_sentencepiece(vocabulary, texts):
    lattice = build_unchunked_lattice(vocabulary, pa.array(texts))
    expected = [vocabulary.processor.encode(text) for text in texts]
    assert lattice.token_ids().to_pylist() == expected
    assert lattice.token_counts().tolist() == [len(ids) for ids in expected]


@settings(deadline=None, max_examples=60)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_unigram_tokens_match_sentencepiece_except_for_ties_at_forced_splits(
    unigram, texts
):
    lattice = build_unchunked_lattice(unigram, pa.array(texts))
    counts = lattice.token_counts()
    encodings = lattice.token_ids().to_pylist()
    for i, (text, ids) in enumerate(zip(texts, encodings)):
        expected_ids = unigram.processor.encode(text)
        assert ids == expected_ids or i in lattice.open_blocks
        assert unigram.scores[ids].sum() == unigram.scores[expected_ids].sum()
        assert unigram.processor.decode(ids) == unigram.processor.decode(expected_ids)
        assert counts[i] == len(ids)


def test_trie_stores_shared_prefix_once(vocabulary):
    trie = build_unchunked_lattice(
        vocabulary, pa.array(["token tokens token", "tokenise token"])
    ).trie
    assert len(trie.parent) == 1 + len("▁token") + len("s") + len("ise")


def make_edge_case_documents() -> list[tuple]:
    rng = random.Random(1)
    mixed_texts = [
        "".join(rng.choices(FRAGMENTS[:-1], k=size)) for size in (700, 30, 300)
    ]
    long_word = "".join(rng.choices("abc", k=3000))
    return make_rows_with_edge_cases(
        [
            *mixed_texts,
            long_word,
            " " * 700,
            " ".join(generate_words(rng, 500)),
            "b" * 100,
            "c" * 199,
        ]
    )


def test_count_tokens_handles_edge_cases_without_shuffle(spark, vocabulary):
    rows = make_edge_case_documents()
    counts_df = count_tokens(documents(spark, rows, clashing=True), vocabulary)
    expected = [
        (doc_id, text, len(vocabulary.processor.encode(text or "")))
        for doc_id, text in rows
    ]
    actual_df = counts_df.select("doc_id", "text", "n_tokens")
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
    assert_columns_pass_through(counts_df)
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("chunk_chars", [100, 32768])
def test_chunked_encoding_matches_unchunked_and_round_trips(
    spark, vocabulary, chunk_chars
):
    rows = make_edge_case_documents()
    encoded_df = encode_documents(
        documents(spark, rows, clashing=True), vocabulary, chunk_chars
    )
    assert_columns_pass_through(encoded_df)
    actual_df = encoded_df.select(
        "doc_id", "token_ids", "lossless", decode_tokens("token_ids", vocabulary)
    )
    expected = [
        (doc_id, vocabulary.processor.encode(text or ""), True, text or "")
        for doc_id, text in rows
    ]
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_chunked_unigram_encoding_has_optimal_score(spark, as_if_large, unigram):
    texts = [text or "" for _, text in make_edge_case_documents()]
    encoded_df = encode_documents(
        documents(spark, list(enumerate(texts))), unigram, chunk_chars=37
    )
    for text, row in zip(texts, encoded_df.orderBy("doc_id").collect(), strict=True):
        assert row.lossless
        expected_ids = unigram.processor.encode(text)
        assert unigram.scores[row.token_ids].sum() == unigram.scores[expected_ids].sum()


def test_decodes_edge_case_ids_and_flags_lossy_encoding(spark, vocabulary):
    hello_id = vocabulary.ids["▁Hello"]
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    id_lists = [None, [], [1, hello_id, 2], [hello_id, None, -4, 10**6], [lead_byte_id]]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    texts = [
        text for (text,) in ids_df.select(decode_tokens("ids", vocabulary)).collect()
    ]
    assert texts == [None, "", "Hello", "Hello ⁇  ⁇  ⁇ ", "�"]
    space_marker_df = documents(spark, [(1, "a▁b"), (2, "a▁b" * 50)])
    encoded_df = encode_documents(space_marker_df, vocabulary, chunk_chars=64)
    assert [row.lossless for row in encoded_df.collect()] == [False, False]


def test_multilevel_scan_finds_optimal_path(spark):
    rng = np.random.default_rng(1)
    dims = [1, *rng.integers(1, 5, 29), 1]
    matrices = [
        rng.integers(-50, 0, shape).astype(float) for shape in zip(dims, dims[1:])
    ]
    rows = [("long", part, matrix.tolist()) for part, matrix in enumerate(matrices)]
    schema = "sequence string, part int, matrix array<array<double>>"
    parts_df = spark.createDataFrame([*rows, ("short", 0, [[-1.0]])], schema)
    *steps, short_row = sorted(
        boundary_states(parts_df, len(matrices), fan_in=3).collect()
    )
    assert short_row == ("short", 0, 0, 0)
    assert [step.exit for step in steps[:-1]] == [step.entry for step in steps[1:]]
    best_score = reduce(times, matrices).item()
    assert (
        sum(matrices[step.part][step.entry, step.exit] for step in steps) == best_score
    )
    states = best_states(matrices)
    assert (
        sum(
            matrix[transition]
            for matrix, transition in zip(matrices, zip(states, states[1:]))
        )
        == best_score
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    docs_df = documents(spark, [])
    assert count_tokens(docs_df, vocabulary).collect() == []
    assert encode_documents(docs_df, vocabulary).collect() == []
