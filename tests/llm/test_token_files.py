"""Test tokenization against the tokenizers library, and lossless round trips of token files."""

import json
import os
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tariffloom.llm import queries, stream_vbyte, tokenizing, words
from tariffloom.llm.token_files import read_token_files, write_token_files
from tariffloom.llm.tokenizing import load_encoder
from tests.compare import collect_rows
from tests.llm.corpus import make_documents_df, plain_ids, make_prose, stored

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aBΣ7.,;:!?'\t\r\n\n   \x0b\x1c\x7f\x85\xa0́   　﻿é—中📶",
    *["'s", "'ll", "word", "<|endoftext|>"],
    *['"#', "$%", "&(", ")*", "+-", "/=", "=\u0338", "@^", "~", " word"],
]


def encode_to_lists(encoder, texts: list) -> list[list[int]]:
    batches = encoder.encode([pa.record_batch({"text": pa.array(texts, pa.string())})])
    return [
        token_ids.tolist()
        for _, ids, offsets in batches
        for token_ids in np.split(ids, offsets[1:-1])
    ]


@pytest.mark.parametrize("file", [WORDS, BYTES])
def test_piecewise_encoding_matches_full_text_encoding(spark, monkeypatch, file):
    monkeypatch.setattr(words, "CHUNK_BYTES", 1_000)
    monkeypatch.setattr(tokenizing, "_BUNDLE_BYTES", 5_000)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 900)
    rng = random.Random(1)
    texts = [
        None,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(5_000)),
    ]
    encoder = load_encoder(spark, file, end_id=3)
    assert encoder.piecewise
    assert encode_to_lists(encoder, texts) == [
        plain_ids(file, text, 3) for text in texts
    ]
    assert encode_to_lists(encoder, [None, ""]) == [[3], [3]]


@pytest.mark.parametrize("file", [WORDS, BYTES])
def test_encodes_trailing_and_standalone_punctuation(spark, file):
    encoder = load_encoder(spark, file, end_id=3)
    texts = [
        f"a b{char} c{char}'s {char} 7{char} d{char * 3}e {char}f"
        for char in punctuation
    ]
    assert encode_to_lists(encoder, texts) == [
        plain_ids(file, text, 3) for text in texts
    ]


def test_add_prefix_space_disables_piecewise_encoding(spark, out):
    tokenizer_config = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTES).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    Path(out, "marking.json").write_text(json.dumps(tokenizer_config))

    encoder = load_encoder(spark, f"{out}/marking.json", end_id=70_000)
    assert not encoder.piecewise
    assert encode_to_lists(encoder, ["a.\nb"]) == [
        plain_ids(f"{out}/marking.json", "a.\nb", 70_000)
    ]


def test_stream_vbyte_packs_four_lengths_per_control_byte():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 255])
    )
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [*range(1, 11), 255, 0, 0, 0]


@settings(derandomize=True, database=None, deadline=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 2**16, 2**24 - 1, 2**24])
    )
)
def test_stream_vbyte_round_trips_uint32_values(numbers):
    encoded = stream_vbyte.encode(np.array(numbers, np.uint32))
    assert stream_vbyte.decode(*encoded, len(numbers)).tolist() == numbers


def test_token_files_contain_all_documents_in_id_order(spark, corpus):
    index = collect_rows(queries.token_file_index(spark, corpus).orderBy("start"))
    end_offsets = accumulate(row["n_tokens"] for row in index)
    assert [row["start"] for row in index] == [0, *end_offsets][:-1]
    assert index == sorted(
        index, key=lambda row: (row["doc_id"] is None, row["doc_id"])
    )

    expected = [
        (row["doc_id"], plain_ids(WORDS, row["text"], 1)) for row in stored(corpus)
    ]
    assert Counter(
        (row["doc_id"], row["n_tokens"], row["ids_crc32"]) for row in index
    ) == Counter(
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))) for doc_id, ids in expected
    )


def test_sharded_files_round_trip_and_corruption_is_detected(spark, out):
    texts = [make_prose(n, n % 90) for n in range(300)]
    token_dir = f"{out}/two words"
    encoder = load_encoder(spark, WORDS, end_id=1)
    write_token_files(
        make_documents_df(spark, texts),
        encoder,
        token_dir,
        8_000,
        tokens_per_block=1_000,
    )
    expected = [token for text in texts for token in plain_ids(WORDS, text, 1)]

    shards = sorted(Path(token_dir, "shards").glob("*.tok"))
    assert len(shards) > 3
    assert sum(file.stat().st_size for file in shards) < 1.7 * len(expected)
    counts = Counter(expected)
    counts_by_rank = [
        counts[token] for token in np.fromfile(f"{token_dir}/ranks.u32", "<u4")
    ]
    assert counts_by_rank == sorted(counts_by_rank, reverse=True)

    # Simulate a partial file left by a failed task attempt, then a corrupted byte in a shard.
    Path(token_dir, "shards", "00000000-lost.tok").write_bytes(
        shards[0].read_bytes()[:99]
    )
    rows = collect_rows(
        read_token_files(spark, token_dir, tokens_per_task=9_000).orderBy("start")
    )
    assert (
        np.frombuffer(b"".join(row["ids"] for row in rows), "<u4").tolist() == expected
    )
    shards[0].write_bytes(shards[0].read_bytes()[:-1] + b"\xff")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, token_dir).collect()
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, texts), encoder, token_dir)
