"""Hashed n-gram features for a batch of texts."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tariffloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from tariffloom.llm.words import HASH_BASE

# Features are hashed into this many buckets, which fixes the size of every model.
BUCKET_BITS = 18
NUM_BUCKETS = 2**BUCKET_BITS

_CHARACTERS_AT_ONCE = 2**16

# Occurrences of one feature type in a batch, as parallel arrays of text indices and buckets.
Occurrences = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: text ``t`` has its distinct buckets and values at ``offsets[t]:offsets[t + 1]``."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bounds = self.offsets[1:-1]
        return zip(
            np.split(self.buckets, bounds), np.split(self.values, bounds), strict=True
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, given one value for each stored entry."""
        non_empty = np.diff(self.offsets) > 0
        sums = np.zeros(len(non_empty), values.dtype)
        sums[non_empty] = np.add.reduceat(values, self.offsets[:-1][non_empty])
        return sums


def to_buckets(hashes: np.ndarray) -> np.ndarray:
    """Map each unsigned 64-bit hash to a bucket using its top bits."""
    return (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def character_ngrams(
    texts: Sequence[str], orders: range, within_words: bool
) -> Iterator[Occurrences]:
    """Yield the hashed character n-grams of the texts for each length in ``orders``.

    Whitespace runs collapse to one space, and each text is padded with a space at both ends. With
    ``within_words``, a space may only begin or end an n-gram. Blank texts have no n-grams.
    """
    padded = [
        f" {' '.join(words)} " if (words := text.split()) else "" for text in texts
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets([len(text) for text in padded])
    for start in range(0, max(len(code_points), 1), _CHARACTERS_AT_ONCE):
        end = min(start + _CHARACTERS_AT_ONCE + orders.stop, len(code_points))
        text_indices = offsets_to_row_indices(offsets.clip(start, end))
        yield from _leading_ngrams(
            code_points[start:end], text_indices, orders, within_words
        )


def _leading_ngrams(
    code_points: np.ndarray, text_indices: np.ndarray, orders: range, within_words: bool
) -> Iterator[Occurrences]:
    """Yield the n-grams that start within the first ``_CHARACTERS_AT_ONCE`` code points."""
    hashes = np.ones(len(code_points), np.uint64)
    is_valid = np.ones(len(code_points), bool)
    for order in range(1, orders.stop):
        count = min(max(len(code_points) - order + 1, 0), _CHARACTERS_AT_ONCE)
        hashes = (hashes[:count] + code_points[order - 1 :][:count]) * np.uint64(
            HASH_BASE
        )
        is_valid = is_valid[:count] & (
            text_indices[:count] == text_indices[order - 1 :][:count]
        )
        if within_words and order > 2:
            is_valid &= code_points[order - 2 :][:count] != ord(" ")
        if order in orders:
            yield text_indices[:count][is_valid], to_buckets(hashes[is_valid])


def count_features(occurrences: Iterable[Occurrences], texts: int) -> SparseRows:
    """Count occurrences per text and bucket. ``texts`` is the number of texts in the batch."""
    key_dtype = np.min_scalar_type((texts + 1) * NUM_BUCKETS)
    keys = np.concatenate(
        [
            (text_indices * NUM_BUCKETS + buckets).astype(key_dtype)
            for text_indices, buckets in occurrences
        ]
    )
    keys.sort()
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    offsets = np.searchsorted(keys, np.arange(texts + 1, dtype=key_dtype) * NUM_BUCKETS)
    return SparseRows(
        (keys % NUM_BUCKETS).astype(np.int32), np.diff(runs).astype(np.float32), offsets
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
