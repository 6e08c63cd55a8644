"""Tests for sequence packing: each token appears in exactly one piece, with little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tariffloom.llm import packing, queries
from tariffloom.llm.packing import BestFitPacker, Piece, pack_sequences
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, plain_ids, stored

TOKENIZER = "byte_bpe_50k.json"


def pack_lengths(packer: BestFitPacker, lengths: list[int]) -> list[list[int]]:
    """Pack dummy pieces of the given lengths and return the piece lengths in each closed window."""
    pieces = (
        Piece(n, n, 0, length, np.zeros(length)) for n, length in enumerate(lengths)
    )
    return [
        [len(piece.ids) for piece in window.pieces] for window in packer.pack(pieces)
    ]


def test_packer_picks_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(length=10, open_windows=2, max_padding=10)
    assert pack_lengths(packer, [5, 7, 2, 26, 5]) == [[10], [10], [7, 2], [5, 5]]
    assert [window.free for window in packer.windows] == [4]


@pytest.mark.parametrize(
    "lengths", [[600] * 300, random.Random(1).choices(range(1, 3000), k=900)]
)
def test_closed_windows_do_not_exceed_max_padding(lengths):
    packer = BestFitPacker(length=1024, open_windows=8, max_padding=8)
    closed = pack_lengths(packer, lengths)
    assert all(1016 <= sum(window) <= 1024 for window in closed)
    assert len(packer.windows) <= 8
    assert sum(map(sum, closed)) + sum(
        1024 - window.free for window in packer.windows
    ) == sum(lengths)


def test_every_document_can_be_reconstructed_from_packed_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITIONS_PER_MERGE", 3)
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS, parts=6)
    encoder = queries.load_packing_encoder(spark)
    sequences = collect_rows(pack_sequences(docs, encoder, length=256, open_windows=4))

    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], encoder.dtype).tolist()
        offset = 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            offset += piece["length"]
            pieces_by_doc[piece["doc_id"], piece["row"]][piece["start"]] = ids[
                piece["offset"] : offset
            ]
        assert offset == sequence["n_tokens"]
        assert ids[offset:] == ([] if offset.bit_count() == 1 else [0] * (256 - offset))

    actual = [
        (key[0], *sum((pieces[s] for s in sorted(pieces)), []))
        for key, pieces in pieces_by_doc.items()
    ]
    expected = [
        (row["doc_id"], *plain_ids(TOKENIZER, row["text"], 0))
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(actual) == Counter(expected)
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert sum(sequence["n_tokens"] < 248 for sequence in sequences) <= 2


def test_query_lists_each_piece_with_its_checksum(spark, sample_tables, empty_corpus):
    pieces = collect_rows(
        queries.packed_pieces(spark, sample_tables).orderBy("doc_id", "start")
    )
    ids_by_doc = {
        row["doc_id"]: plain_ids(TOKENIZER, row["text"], 0)
        for row in stored(sample_tables)
    }
    doc_offsets = Counter()
    for piece in pieces:
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(token_ids),
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
        piece_tokens = token_ids[piece["start"] : doc_offsets[piece["doc_id"]]]
        assert piece["ids_crc32"] == zlib.crc32(np.array(piece_tokens, "<u4"))
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert doc_offsets.total() > 0.99 * 1024 * len(
        {piece["sequence_id"] for piece in pieces}
    )
    assert queries.packed_pieces(spark, empty_corpus).isEmpty()
