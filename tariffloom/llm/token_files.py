"""Read and write a corpus as binary files of token ids, in ascending ``doc_id`` order.

Token ids are replaced by their corpus-wide frequency rank, most frequent first, so that most take
one byte in Stream VByte. Folder layout:

``ranks.u32``       the token id for each rank, as little-endian unsigned 32-bit integers
``shards/*.tok``    concatenated blocks of whole documents
``blocks``          a Parquet index with each block's file, byte offset and first token position

Blocks are also little-endian. The header holds the magic bytes ``TOK1``, the document and token
counts (64 bits each) and a CRC-32 of the body. The body holds the document ids and per-document
token counts (64 bits each), one byte per document that is 1 if its id is null, the control bytes
and the data bytes.

Each task attempt writes its own file, and ``blocks`` is committed last. It references only files
from successful attempts, so readers never see partial output from a lost executor.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.llm.arrays import (
    to_binary_array,
    flatten_binary_column,
    lengths_to_offsets,
    row_slices,
)
from tariffloom.llm.frames import partition_count
from tariffloom.llm.stream_vbyte import decode, encode
from tariffloom.llm.tokenizing import Encoder, partition_for_encoding
from tariffloom.operators.running import add_window_measures, cumulative_sum
from tariffloom.session import materialize, scratch_folder
from tariffloom.sources import files

TOKENS_PER_FILE = 2**24
TOKENS_PER_BLOCK = 2**18

_MAGIC_BYTES = b"TOK1"
_HEADER_FORMAT = "<4sQQI"
_BLOCK_INDEX_SCHEMA = "part long, file string, position long, bytes long, tokens long"


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    tokens_per_file: int = TOKENS_PER_FILE,
    tokens_per_block: int = TOKENS_PER_BLOCK,
) -> None:
    """Tokenize each row's full ``text`` into a new ``folder`` accessible to all executors.

    A null or empty text yields only the end id. Rows that share a ``doc_id`` are all written,
    ordered by content hash, and null ids sort last. Empty input produces an empty corpus.
    A text longer than a block gets its own block, and other columns are ignored.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    with scratch_folder(spark, "tokens") as staging_path:
        _tokenize_documents(docs, encoder).write.option("compression", "zstd").parquet(
            staging_path
        )
        tokenized = spark.read.parquet(staging_path)
        counts = _count_token_ids(tokenized, encoder)
        ranked_ids = np.argsort(-counts, kind="stable").astype("<u4")
        files.create_file(spark, f"{folder}/ranks.u32", ranked_ids.tobytes())

        # The row id lets a skewed doc_id, even one with a third of all rows, span many files.
        sort_keys = [F.asc_nulls_last("doc_id"), "content", "row"]
        num_partitions = partition_count(int(counts.sum()), tokens_per_file)
        sorted_docs = tokenized.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        shards_uri = files.qualify_path(spark, f"{folder}/shards")
        blocks = _write_shards(
            sorted_docs, shards_uri, ranked_ids, encoder.dtype, tokens_per_block
        )
        blocks = materialize(blocks)
    block_index = add_window_measures(
        blocks, [], ["part", "position"], end=cumulative_sum(F.col("tokens"))
    )
    start = (F.col("end") - F.col("tokens")).alias("start")
    block_index.select("file", "position", "bytes", "tokens", start).write.parquet(
        f"{folder}/blocks"
    )


def read_token_files(
    spark: SparkSession, folder: str, tokens_per_task: int = TOKENS_PER_FILE
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt block raises an error.
    """
    ranked_ids = np.frombuffer(files.read_bytes(spark, f"{folder}/ranks.u32"), "<u4")
    shards_uri = files.qualify_path(spark, f"{folder}/shards")

    def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(shards_uri)
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{block['file']}") as file:
                content = file.read_at(block["bytes"], block["position"])
            doc_ids, lengths, ranks = decode_block(content)
            offsets = lengths_to_offsets(lengths)
            ids = to_binary_array(ranked_ids.take(ranks), offsets)
            starts = block["start"] + offsets[:-1]
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": starts, "n_tokens": lengths, "ids": ids}
            )

    blocks = spark.read.parquet(f"{folder}/blocks")
    num_partitions = partition_count(
        blocks.agg(F.sum("tokens")).first()[0], tokens_per_task
    )
    repartitioned = blocks.repartitionByRange(num_partitions, "start")
    return repartitioned.mapInArrow(
        read_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def encode_block(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    """Serialize one block to bytes."""
    doc_table = np.concatenate([doc_ids.fill_null(0).to_numpy(), lengths]).astype("<i8")
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    body = b"".join(
        section.tobytes() for section in (doc_table, null_mask, *encode(ranks))
    )
    return (
        struct.pack(
            _HEADER_FORMAT, _MAGIC_BYTES, len(lengths), len(ranks), zlib.crc32(body)
        )
        + body
    )


def decode_block(content: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize one block into document ids, per-document token counts and token ranks."""
    magic, num_docs, num_tokens, checksum = struct.unpack_from(_HEADER_FORMAT, content)
    body = np.frombuffer(content, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    if magic != _MAGIC_BYTES or checksum != zlib.crc32(body):
        raise ValueError("A block of tokens is damaged.")
    section_sizes = [8 * num_docs, 8 * num_docs, num_docs, -(-num_tokens // 4)]
    doc_id_bytes, lengths, null_mask, control, data = np.split(
        body, np.cumsum(section_sizes)
    )
    doc_ids = pa.array(doc_id_bytes.view("<i8"), mask=null_mask.view(bool))
    return doc_ids, lengths.view("<i8"), decode(control, data, num_tokens)


def _tokenize_documents(docs: DataFrame, encoder: Encoder) -> DataFrame:
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids, offsets in encoder.encode(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": to_binary_array(ids, offsets)}
            )

    tiebreakers = {"content": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
    return (
        partition_for_encoding(docs)
        .mapInArrow(tokenize, "doc_id long, ids binary")
        .withColumns(tiebreakers)
    )


def _count_token_ids(tokenized: DataFrame, encoder: Encoder) -> np.ndarray:
    """Return the corpus frequency of each token id in the vocabulary."""
    vocab_size = encoder.vocabulary
    dtype = encoder.dtype

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for _, _, ids in _iter_blocks(batches, dtype, TOKENS_PER_BLOCK):
            counts += np.bincount(ids, minlength=vocab_size)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "count": counts[seen_ids]})

    partial_counts = tokenized.select("doc_id", "ids").mapInArrow(
        count_tokens, "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype, tokens_per_block: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, lengths and token ids in blocks of about ``tokens_per_block`` tokens."""
    for batch in batches:
        data, byte_offsets = flatten_binary_column(batch["ids"])
        ids = data.view(dtype)
        offsets = byte_offsets // dtype.itemsize
        for rows in row_slices(offsets, tokens_per_block):
            doc_offsets = offsets[rows.start : rows.stop + 1]
            yield batch["doc_id"][rows], np.diff(doc_offsets), ids[
                doc_offsets[0] : doc_offsets[-1]
            ]


def _write_shards(
    sorted_docs: DataFrame,
    shards_uri: str,
    ranked_ids: np.ndarray,
    dtype: np.dtype,
    tokens_per_block: int,
) -> DataFrame:
    """Write one shard per non-empty partition and return an index row for each block."""
    id_to_rank = np.argsort(ranked_ids).astype(np.uint32)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _iter_blocks(batches, dtype, tokens_per_block)
        if (first_block := next(blocks, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        filename = f"{partition_id:08d}-{uuid.uuid4().hex}.tok"
        index_rows = []
        fs, root = _resolve_filesystem(shards_uri)
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{filename}") as file:
            for doc_ids, lengths, ids in chain([first_block], blocks):
                content = encode_block(doc_ids, lengths, id_to_rank.take(ids))
                location = {
                    "part": partition_id,
                    "file": filename,
                    "position": file.tell(),
                }
                index_rows.append(
                    location | {"bytes": len(content), "tokens": len(ids)}
                )
                file.write(content)
        yield pa.RecordBatch.from_pylist(index_rows)

    return sorted_docs.select("doc_id", "ids").mapInArrow(
        write_partition, _BLOCK_INDEX_SCHEMA
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and a path within it."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
