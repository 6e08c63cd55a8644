"""Pack documents into training sequences with online, bounded-space bin packing.

Each partition keeps a fixed number of windows (bins) open. A piece goes into the best-fitting
window; if it fits none, the fullest is emitted to make room. Only the windows still open at the
end are shuffled, to be merged with those of neighbouring partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import chain, count
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tariffloom.llm.arrays import batch_by_weight
from tariffloom.llm.tokenizing import Encoder, partition_for_encoding
from tariffloom.session import materialize

# Number of partitions whose leftover windows are merged in one task.
PARTITIONS_PER_MERGE = 64

# Each partition gets a range of sequence ids, with the upper half reserved for merged leftovers.
_IDS_PER_PARTITION = 2**34
_TOKENS_PER_BATCH = 2**19

_PIECE_FIELDS = ("doc_id", "row", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
        "leftover": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Piece:
    """A contiguous span of a document's token ``ids``, beginning at position ``start``."""

    doc_id: int | None
    row: int
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = replace(self, start=self.start + length, ids=self.ids[length:])
        return replace(self, ids=self.ids[:length]), remainder


@dataclass
class Window:
    """A sequence being packed, with ``free`` tokens of remaining capacity."""

    free: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> "Window":
        """Append a piece, which must fit in the remaining capacity."""
        self.pieces.append(piece)
        self.free -= len(piece.ids)
        return self


@dataclass
class BestFitPacker:
    """Best-fit packing with at most ``open_windows`` open windows, sorted fullest first."""

    length: int
    open_windows: int
    max_padding: int
    windows: list[Window] = field(default_factory=list)

    def pack(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack ``pieces`` and yield windows as they close. Open windows remain in ``windows``."""
        for piece in pieces:
            while len(piece.ids) >= self.length:
                head, piece = piece.cut(self.length)
                yield Window(self.length).add(head)
            if len(piece.ids):
                yield from self._place(piece)

    def _place(self, piece: Piece) -> Iterator[Window]:
        free_space = attrgetter("free")
        if (
            len(self.windows) == self.open_windows
            and len(piece.ids) > self.windows[-1].free
        ):
            fullest = self.windows.pop(0)
            if fullest.free > self.max_padding:
                head, piece = piece.cut(fullest.free)
                fullest.add(head)
            yield fullest
        best_fit_index = bisect_left(self.windows, len(piece.ids), key=free_space)
        fits = best_fit_index < len(self.windows)
        window = (
            self.windows.pop(best_fit_index) if fits else Window(self.length)
        ).add(piece)
        if window.free:
            insort(self.windows, window, key=free_space)
        else:
            yield window


def pack_sequences(
    docs: DataFrame,
    encoder: Encoder,
    length: int = 1024,
    open_windows: int = 64,
    max_padding: int = 8,
) -> DataFrame:
    """Tokenize each row's full ``text`` and pack it into sequences of at most ``length`` tokens.

    A sequence has ``sequence_id``, ``n_tokens``, ``ids`` (binary, of ``encoder.dtype``) and its
    ``pieces``: ``doc_id``, ``row``, ``start`` in the document, ``length``, ``doc_tokens`` and
    ``offset`` in the sequence. ``ids`` is padded to ``length`` with the EOS token, unless
    ``n_tokens`` is a power of two.

    A document is split into full sequences and one remainder. The remainder is split again only to
    fill a window that would close with more than ``max_padding`` free slots, or to merge leftovers.

    A null or empty text encodes to just the EOS token. Rows with a null or duplicate ``doc_id`` are
    packed too, and ``row`` distinguishes them. Empty input gives empty output, and extra columns
    are ignored.
    """
    if min(length, open_windows) < 1:
        raise ValueError("Packing needs at least one window of at least one token.")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(length, open_windows, max_padding)
        sequence_ids = count(TaskContext.get().partitionId() * _IDS_PER_PARTITION)
        yield from _build_sequence_batches(
            packer.pack(_encode_documents(batches, encoder)),
            sequence_ids,
            encoder,
            False,
        )
        yield from _build_sequence_batches(packer.windows, sequence_ids, encoder, True)

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        min_id = min(leftovers["sequence_id"].to_pylist())
        sequence_ids = count(
            min_id - min_id % _IDS_PER_PARTITION + _IDS_PER_PARTITION // 2
        )
        pieces = _unpack_pieces(leftovers, encoder.dtype)
        windows = _repack(pieces, BestFitPacker(length, open_windows, max_padding))
        return pa.Table.from_batches(
            _build_sequence_batches(windows, sequence_ids, encoder, False),
            _SEQUENCE_SCHEMA,
        )

    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    texts = partition_for_encoding(docs).withColumn(
        "row", F.monotonically_increasing_id()
    )
    packed = materialize(texts.mapInArrow(pack_partition, schema))
    merge_key = F.expr(f"sequence_id DIV {_IDS_PER_PARTITION * PARTITIONS_PER_MERGE}")
    leftovers = packed.where("leftover").withColumn("neighbours", merge_key)
    merged = materialize(
        leftovers.groupBy("neighbours").applyInArrow(merge_leftovers, schema)
    )
    return packed.where(~F.col("leftover")).unionByName(merged).drop("leftover")


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[Piece]:
    for chunk, ids, offsets in encoder.encode(batches):
        key_columns = chunk["doc_id"].to_pylist(), chunk["row"].to_pylist()
        for doc_id, row, token_ids in zip(
            *key_columns, np.split(ids, offsets[1:-1]), strict=True
        ):
            yield Piece(doc_id, row, 0, len(token_ids), token_ids.copy())


def _unpack_pieces(sequences: pa.Table, dtype: np.dtype) -> Iterator[Piece]:
    for sequence in sequences.to_pylist():
        ids = np.frombuffer(sequence["ids"], dtype)
        for piece in sequence["pieces"]:
            token_ids = ids[piece["offset"] : piece["offset"] + piece["length"]]
            yield Piece(
                piece["doc_id"],
                piece["row"],
                piece["start"],
                piece["doc_tokens"],
                token_ids,
            )


def _repack(pieces: Iterable[Piece], packer: BestFitPacker) -> Iterator[Window]:
    """Repack pieces longest first (best-fit decreasing), then merge underfilled windows."""
    yield from packer.pack(
        sorted(pieces, key=lambda piece: (-len(piece.ids), piece.row, piece.start))
    )
    yield from (
        window for window in packer.windows if window.free <= packer.max_padding
    )
    underfilled = (
        window.pieces for window in packer.windows if window.free > packer.max_padding
    )
    final_packer = BestFitPacker(
        packer.length, open_windows=1, max_padding=packer.max_padding
    )
    yield from final_packer.pack(chain.from_iterable(underfilled))
    yield from final_packer.windows


def _build_sequence_batches(
    windows: Iterable[Window],
    sequence_ids: Iterator[int],
    encoder: Encoder,
    leftover: bool,
) -> Iterator[pa.RecordBatch]:
    rows = (
        _build_sequence_row(window, next(sequence_ids), encoder)
        | {"leftover": leftover}
        for window in windows
    )
    for batch in batch_by_weight(rows, lambda row: row["n_tokens"], _TOKENS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(batch, _SEQUENCE_SCHEMA)


def _build_sequence_row(window: Window, number: int, encoder: Encoder) -> dict:
    pieces, num_tokens = [], 0
    for piece in window.pieces:
        size = len(piece.ids)
        pieces.append(
            (piece.doc_id, piece.row, piece.start, size, piece.doc_tokens, num_tokens)
        )
        num_tokens += size
    padding = np.full(
        0 if num_tokens.bit_count() == 1 else window.free, encoder.end_id, encoder.dtype
    )
    ids = b"".join([*(piece.ids for piece in window.pieces), padding])
    return {"sequence_id": number, "n_tokens": num_tokens, "ids": ids, "pieces": pieces}
