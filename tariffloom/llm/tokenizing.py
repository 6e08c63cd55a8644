"""Tokenize texts with a ``tokenizers`` file inside Spark tasks.

Most words in a corpus repeat, but the library re-encodes every occurrence. Texts are therefore
pre-tokenized at boundaries the tokenizer would split on anyway, and each task encodes a distinct
piece once and caches it. This produces the same ids several times faster.
"""

import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tariffloom.llm.arrays import (
    to_binary_array,
    flatten_binary_column,
    batch_by_weight,
    lengths_to_offsets,
    concat_ranges,
    row_slices,
    decode_strings,
)
from tariffloom.llm.frames import limit_arrow_batch_size, partition_count
from tariffloom.llm.words import rechunk_batches

# Limit the size of the tokenizer file because it is broadcast.
MAX_FILE_BYTES = 2**27

# Per-task limits on input partitions and cached pieces.
_PARTITIONS_PER_TASK = 8
_REMEMBERED_PIECES = 800_000

_BUNDLE_BYTES = 2**23
_BYTES_PER_CALL = 2**11

# A rare single-token word, used as a delimiter when many words are encoded as one text.
_SEPARATOR = " `"

# Byte class flags. A _SOLID byte cannot start a whitespace character or a special token.
_GAP, _SOLID, _LETTER, _STOP = 1, 2, 4, 8
_BYTE_CLASSES = bytes(
    _GAP * (code in b" \n")
    + _SOLID * (code > 0x20 and code not in b"\xc2\xe1\xe2\xe3<[")
    + _LETTER * bytes([code]).isalpha()
    + _STOP * (code in b'.,;:!?"#$%&()*+-/=@^~')
    for code in range(256)
)

# Detects tokenizers that merge across piece boundaries or add markers at them.
_PROBE_TEXT = "It's the end. Of the  line,\n\n   e.g. www.site.com?!\nWe'll\r\nsee: 12 345 é 中 \n x.\n"


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer and the end-of-document id appended to every text."""

    definition: Broadcast
    end_id: int
    vocabulary: int
    piecewise: bool

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian dtype for the token ids."""
        return np.dtype("<u2" if self.vocabulary <= 2**16 else "<u4")

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield small chunks of rows with the token ids and offsets of their ``text`` column.

        The end id is the only special token added. A null or empty text yields only the end id.
        """
        cache = _PieceCache(_load(self.definition.value), self.piecewise)
        for chunks in batch_by_weight(
            rechunk_batches(batches), lambda chunk: chunk["text"].nbytes, _BUNDLE_BYTES
        ):
            encoded = cache.encode([chunk["text"] for chunk in chunks])
            for chunk, (ids, offsets) in zip(chunks, encoded, strict=True):
                terminated_ids = np.insert(
                    ids.astype(self.dtype), offsets[1:], self.end_id
                )
                yield chunk, terminated_ids, offsets + np.arange(len(offsets))


def load_encoder(spark: SparkSession, path: str, end_id: int) -> Encoder:
    """Load a ``tokenizers`` JSON file on the driver and broadcast it to the executors.

    A relative ``path`` is resolved against ``TOKENIZER_DIR``. Falls back to encoding whole texts
    if piecewise encoding changes the token ids of a probe text.
    """
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.stat().st_size > MAX_FILE_BYTES or end_id < 0:
        raise ValueError(
            f"{file} is too large to broadcast, or the end id is negative."
        )
    definition = file.read_text(encoding="utf-8")
    tokenizer = _load(definition)
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = "\n\n".join([_PROBE_TEXT, "x", *added_tokens])
    piecewise_ids, _ = next(
        _PieceCache(tokenizer, piecewise=True).encode([pa.array([probe])])
    )
    piecewise = (
        piecewise_ids.tolist() == tokenizer.encode(probe, add_special_tokens=False).ids
    )
    vocab_size = max(end_id, *tokenizer.get_vocab().values()) + 1
    return Encoder(
        spark.sparkContext.broadcast(definition), end_id, vocab_size, piecewise
    )


def partition_for_encoding(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, coalescing for more cache hits while using every core."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_waves = partition_count(
        texts.rdd.getNumPartitions(), num_cores * _PARTITIONS_PER_TASK
    )
    return texts.coalesce(num_waves * num_cores)


def _load(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _PieceCache:
    """Per-task cache of distinct pieces and their token ids, in insertion order."""

    def __init__(self, tokenizer: Tokenizer, piecewise: bool):
        self._tokenizer = tokenizer
        self._piecewise = piecewise
        self._known = pa.array([], pa.binary())
        self._ids, self._lengths = _encode_individually(tokenizer, self._known)

    def encode(
        self, columns: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids and per-text offsets for each text column."""
        pieces, piece_offsets = zip(
            *(_pretokenize(texts, self._piecewise) for texts in columns), strict=True
        )
        cache_indices = self._learn(pieces)
        token_offsets = lengths_to_offsets(self._lengths)
        for indices, text_offsets in zip(cache_indices, piece_offsets, strict=True):
            lengths = self._lengths.take(indices)
            yield self._ids.take(
                concat_ranges(token_offsets.take(indices), lengths)
            ), lengths_to_offsets(lengths)[text_offsets]

    def _learn(self, pieces: Sequence[pa.Array]) -> list[np.ndarray]:
        """Encode and cache any new pieces, and return the cache index of every piece."""
        # Frequent pieces tend to appear early, so evict the newest entries when over the limit.
        cached = self._known[:_REMEMBERED_PIECES]
        lengths = self._lengths[:_REMEMBERED_PIECES]
        dict_array = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
        cache_indices = _lookup_piece_indices(cached, dict_array.dictionary)
        pa.default_memory_pool().release_unused()

        is_word = _is_word_start(dict_array.dictionary) & self._piecewise
        word_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_word, ~is_word)
        )
        misses = np.concatenate([word_misses, other_misses])
        cache_indices[misses] = len(cached) + np.arange(len(misses))
        self._known = pa.concat_arrays([cached, dict_array.dictionary.take(misses)])
        encoded = [
            (self._ids[: lengths.sum()], lengths),
            *_encode_batched(self._tokenizer, dict_array.dictionary.take(word_misses)),
            _encode_individually(
                self._tokenizer, dict_array.dictionary.take(other_misses)
            ),
        ]
        self._ids, self._lengths = map(np.concatenate, zip(*encoded, strict=True))
        split_offsets = lengths_to_offsets(
            [len(column_pieces) for column_pieces in pieces]
        )[1:-1]
        return np.split(
            cache_indices.take(dict_array.indices.to_numpy()), split_offsets
        )


def _lookup_piece_indices(cached: pa.Array, pieces: pa.Array) -> np.ndarray:
    """Return the index in ``cached`` of each of the distinct ``pieces``, or -1 if absent.

    The hash table is built on ``pieces``, by far the smaller side, and probed with ``cached``.
    """
    matches = pc.index_in(cached, value_set=pieces).fill_null(-1).to_numpy()
    cache_indices = np.full(len(pieces), -1, np.int32)
    cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return cache_indices


def _is_word_start(pieces: pa.Array) -> np.ndarray:
    """Flag pieces starting with ``_GAP`` then ``_SOLID``, which never merge with preceding text."""
    data, byte_offsets = flatten_binary_column(pieces)
    classes = np.pad(_classify_bytes(data), (0, 2))
    starts = byte_offsets[:-1]
    return (
        (np.diff(byte_offsets) > 1)
        & (classes[starts] & _GAP > 0)
        & (classes[starts + 1] & _SOLID > 0)
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)


def _pretokenize(texts: pa.Array, piecewise: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces and return them with per-text offsets.

    Splits fall before the space or newline that precedes a word, and between a letter and the
    punctuation that follows it.
    """
    data, byte_offsets = flatten_binary_column(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if piecewise:
        classes = _classify_bytes(data)
        prev_class, next_class = classes[:-1], classes[1:]
        is_boundary[:-2] = (prev_class & _GAP > 0) & (next_class & _SOLID > 0)
        # Don't split at a text's trailing whitespace: the next word belongs to another text.
        is_boundary[byte_offsets - 1] = False
        is_boundary[1:-1] |= (prev_class & _LETTER > 0) & (next_class & _STOP > 0)
    is_boundary[byte_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, split_offsets), np.searchsorted(
        split_offsets, byte_offsets
    )


def _encode_batched(
    tokenizer: Tokenizer, words: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token ids and lengths of ``words``, encoded in batches to avoid per-word overhead.

    A batch falls back to word-by-word encoding if any word contains the separator's token id.
    """
    separator_ids = tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
    data, byte_offsets = flatten_binary_column(
        pc.binary_join_element_wise(words, b"", _SEPARATOR.encode())
    )
    for rows in row_slices(byte_offsets, _BYTES_PER_CALL):
        text = (
            data[byte_offsets[rows.start] : byte_offsets[rows.stop]]
            .tobytes()
            .decode(errors="replace")
        )
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, np.uint32)
        word_ends = (
            np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else []
        )
        if len(word_ends) == rows.stop - rows.start:
            yield np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        else:
            yield _encode_individually(tokenizer, words[rows])


def _encode_individually(
    tokenizer: Tokenizer, pieces: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [np.zeros(0, np.uint32)]
    lengths = np.zeros(len(pieces), np.int64)
    for rows in row_slices(flatten_binary_column(pieces)[1], _BYTES_PER_CALL):
        words = decode_strings(pieces[rows])
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.uint32))
        lengths[rows] = np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )
    return np.concatenate(ids), lengths
