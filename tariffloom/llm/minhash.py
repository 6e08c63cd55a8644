"""Circulant MinHash (Li and Li, 2021) of word shingles, and its bands."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tariffloom.llm.arrays import to_list_array, mix64, lengths_to_offsets
from tariffloom.llm.words import HASH_BASE, LOWER_CASE, split_words, window_hashes

# Odd multipliers of the two permutations of the 32-bit numbers.
_MURMUR3_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)
_LOWBIAS32_MULTIPLIERS = (0x7FEB352D, 0x846CA68B)


@dataclass(frozen=True)
class MinHash:
    """What counts as a near copy, and how candidates are found.

    Two texts are near copies if their sets of ``shingle_words`` consecutive words have a Jaccard
    similarity of ``min_percent`` or more. A signature has ``bands * band_rows`` coordinates.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    band_rows: int = 4

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows) < 1:
            raise ValueError("Shingles and bands cannot be empty.")
        if not 0 < self.min_percent <= 100:
            raise ValueError("The similarity must lie between 1 and 100 percent.")

    def miss_chance(self) -> float:
        """How likely a pair right at the threshold shares no band: 2.5e-7 by default."""
        return (1 - (self.min_percent / 100) ** self.band_rows) ** self.bands

    def is_near(self, overlap, size, other_size):
        """Whether sets of these sizes with this overlap are near copies; for columns or arrays."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct 64-bit shingle hashes in ascending order, with offsets per text."""
        words = split_words(texts, LOWER_CASE)
        shingles, offsets = window_hashes(
            words.hashes(), words.offsets, self.shingle_words, keep_short=True
        )
        for own in np.split(shingles, offsets[1:-1]):
            own.sort()
        distinct = np.ones(len(shingles) + 1, bool)
        distinct[1:-1] = shingles[1:] != shingles[:-1]
        distinct[offsets] = True
        return shingles[distinct[:-1]], lengths_to_offsets(distinct[:-1])[offsets]

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row of coordinates for each of the non-empty sets that begin at ``starts``.

        One permutation scatters the shingles. Coordinate ``k`` is the set's least value under a
        second permutation, shifted circularly by ``k`` places.
        """
        scattered = _permute(shingles.astype(np.uint32), _MURMUR3_MULTIPLIERS)
        shifts = np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint32)
        return np.column_stack(
            [
                np.minimum.reduceat(
                    _permute(scattered - shift, _LOWBIAS32_MULTIPLIERS), starts
                )
                for shift in shifts
            ]
        )

    def band_keys(self, texts: pa.Array) -> pa.StructArray:
        """Per text, the ``size`` of its set and a bucket key per band. An empty set has no keys."""
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        signatures = self.signatures(shingles, offsets[:-1][sizes > 0])
        keys = np.arange(self.bands, dtype=np.uint64)
        for coordinates in np.split(signatures, self.band_rows, axis=1):
            keys = mix64(keys * np.uint64(HASH_BASE) + coordinates)
        buckets = to_list_array(
            keys.ravel().view(np.int64), lengths_to_offsets((sizes > 0) * self.bands)
        )
        return pa.record_batch({"size": sizes, "buckets": buckets}).to_struct_array()


def _permute(values: np.ndarray, multipliers: tuple[int, int]) -> np.ndarray:
    """Permute 32-bit numbers in place; each step can be undone, so no table is needed."""
    values *= np.uint32(multipliers[0])
    values ^= values >> np.uint32(16)
    values *= np.uint32(multipliers[1])
    return values
