"""Test word splitting and hashing against a pure Python reference."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tariffloom.llm.arrays import flatten_binary_column, row_slices
from tariffloom.llm.words import (
    PRESERVE_CASE,
    LETTERS_AND_DIGITS,
    LOWER_CASE,
    split_words,
    window_hashes,
)

TEXTS = st.lists(
    st.none() | st.text("abAB1_-é\xa0\x00\x1c \t\n\x0b", max_size=30), max_size=8
)
TOKENIZATION_RULES = {
    "as written": (PRESERVE_CASE, lambda text: re.findall(rb"[^\x20\x09-\x0D]+", text)),
    "lower case": (
        LOWER_CASE,
        lambda text: re.findall(rb"[^\x20\x09-\x0D]+", text.lower()),
    ),
    "letters": (
        LETTERS_AND_DIGITS,
        lambda text: re.findall(rb"[a-z0-9\x80-\xFF]+", text.lower()),
    ),
}


@pytest.mark.parametrize("name", TOKENIZATION_RULES)
@settings(derandomize=True, database=None, deadline=None)
@given(texts=TEXTS, length=st.integers(1, 3))
def test_window_hashes_match_if_and_only_if_words_match(name, texts, length):
    rule, reference_split = TOKENIZATION_RULES[name]
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], rule)
    hashes, offsets = window_hashes(words.hashes(), words.offsets, length)

    expected = [reference_split((text or "").encode()) for text in texts]
    windows = [
        [tuple(w[i : i + length]) for i in range(len(w) - length + 1)] for w in expected
    ]
    assert words.counts().tolist() == list(map(len, expected))
    assert np.diff(offsets).tolist() == list(map(len, windows))
    pairs = set(zip(hashes.tolist(), sum(windows, []), strict=True))
    assert len(pairs) == len(set(hashes.tolist())) == len(set(sum(windows, [])))


def test_adversarial_words_for_polynomial_hashes_do_not_collide():
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    complement = thue_morse.translate(str.maketrans("ab", "ba"))
    first_hash, second_hash = split_words(
        pa.array([thue_morse, complement]), PRESERVE_CASE
    ).hashes()
    assert first_hash != second_hash


def test_row_slices_cover_all_rows_and_isolate_oversized_rows():
    _, offsets = flatten_binary_column(pa.array(["ab", None, "c", "defghi", "", "j"]))
    assert list(row_slices(offsets, 3)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
