"""Tests for vectorized word splitting and hashing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linework.llm.words import Words
from tests.llm.corpus import split_words

FRAGMENTS = [
    "a",
    "b",
    "\x00",
    "é",
    "abcdefg",
    "abcdefgh" * 2,
    " ",
    "\n",
    "\x0b",
    "\x1f",
]
TEXTS = st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=50).map("".join)


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_hashes_match_iff_words_are_equal(texts):
    expected = [word for text in texts for word in split_words(text)]
    words = Words(pa.array(texts, pa.string()))
    assert words.sizes.tolist() == [len(split_words(text)) for text in texts]
    assert words.single_spaced()[0].decode() == "".join(f"{word} " for word in expected)
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


def test_single_character_edit_changes_hash_at_any_position_and_word_length():
    paddings = ["x" * size for size in range(50)]
    variants = [
        prefix + char + suffix
        for prefix in paddings
        for char in "y\0"
        for suffix in paddings
    ]
    assert len(set(Words(pa.array(variants, pa.string())).hashes())) == len(variants)
