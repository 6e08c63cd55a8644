"""Batch word tokenization and Rabin-Karp hashing of words and word n-grams."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tariffloom.llm.arrays import (
    flatten_binary_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_slices,
)

# Approximate amount of text a task processes at a time, to keep temporary arrays small.
CHUNK_BYTES = 2**18

# Two independent odd multipliers for polynomial hashes modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
SECOND_HASH_BASE = 0xD1342543DE82EF95

# Inputs of at least this length can be crafted to collide under a polynomial hash modulo 2**64.
_LONG_WORD_BYTES = 128
_SPACE = ord(" ")


def _build_word_rule(separators: Iterable[int], lower: bool) -> bytes:
    """Build a byte translation table mapping separators to spaces and, optionally, A-Z to a-z."""
    table = bytearray(range(256))
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table.lower() if lower else table)


_WHITESPACE = b" \t\n\v\f\r"
PRESERVE_CASE = _build_word_rule(_WHITESPACE, lower=False)
LOWER_CASE = _build_word_rule(_WHITESPACE, lower=True)
LETTERS_AND_DIGITS = _build_word_rule(
    (code for code in range(128) if not chr(code).isalnum()), True
)


@dataclass(frozen=True)
class WordSpans:
    """Word boundaries for a batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``, and text
    ``t`` contains words ``offsets[t]`` to ``offsets[t + 1]`` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = np.empty(len(self.starts), np.uint64)
        for chunk in row_slices(
            np.append(self.starts, len(self.data)), CHUNK_BYTES // 4
        ):
            starts = self.starts[chunk]
            ends = self.ends[chunk]
            values = self.data[starts[0] : ends[-1]] + np.uint64(1)
            hashes[chunk] = span_hashes(values, starts - starts[0], ends - starts[0])
        for i in np.flatnonzero(self.ends - self.starts >= _LONG_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    return row_slices(flatten_binary_column(texts)[1], CHUNK_BYTES)


def rechunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the ``text`` column of each holds about ``CHUNK_BYTES``."""
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            yield batch[chunk]


def split_words(texts: pa.Array, translation_table: bytes) -> WordSpans:
    """Tokenize all ``texts`` into words in one vectorized pass. Null texts produce no words."""
    raw, text_offsets = flatten_binary_column(texts)
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    in_word = data != _SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def span_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = HASH_BASE
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each ``values[start:end]`` in constant time per span.

    A span's polynomial is the difference of two prefix sums, divided by ``base ** start``.
    """
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    prefix_sums = lengths_to_offsets(values * powers, np.uint64)
    inverses = powers[len(values) - 1 - starts] * np.uint64(
        pow(base, -len(values), 2**64)
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses)


def window_hashes(
    word_hashes: np.ndarray,
    offsets: np.ndarray,
    length: int,
    base: int = HASH_BASE,
    keep_short: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signed hash of every n-gram of ``length`` words, along with per-text offsets.

    A shorter text produces no n-grams, or a single one of all its words if ``keep_short`` is set.
    """
    word_counts = np.diff(offsets)
    ngram_counts = np.maximum(word_counts - length + 1, (word_counts > 0) & keep_short)
    starts = concat_ranges(offsets[:-1], ngram_counts)
    ends = starts + np.repeat(np.minimum(word_counts, length), ngram_counts)
    return span_hashes(word_hashes, starts, ends, base).view(
        np.int64
    ), lengths_to_offsets(ngram_counts)
