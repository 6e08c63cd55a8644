"""Substring deduplication: remove passages that already occur in an earlier document.

1. Compute two Rabin-Karp hashes per sliding window of words, one for comparison and one for
   bucketing, so the false-positive rate per window does not grow with the corpus.
2. Aggregate each bucket to find the windows that also occur under a smaller ``doc_id``.
3. Join those windows back to their documents, merge them into maximal intervals and remove them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.llm.arrays import (
    flatten_binary_column,
    batch_by_weight,
    to_list_array,
    flatten_list_column,
)
from tariffloom.llm.frames import (
    Batches,
    attach,
    broadcast_if_small,
    digest,
    map_texts,
    partition_count,
    temp_column_name,
    make_text_udf,
    expand_struct,
)
from tariffloom.llm.hash_counts import (
    HashGroups,
    assign_buckets,
    group_by_bucket,
    aggregate_buckets,
    group_by_hash,
)
from tariffloom.llm.words import (
    PRESERVE_CASE,
    SECOND_HASH_BASE,
    split_words,
    window_hashes,
)
from tariffloom.session import materialize

# Number of windows a task sorts at once. Window counts are estimated from the text size in bytes.
WINDOWS_PER_BATCH = 1_000_000
_BYTES_PER_WORD = 6

# Maximum rows per id that share one list of duplicate windows. Ids with more rows are skewed.
ROWS_PER_ID = 8

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start:long,end:long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, windows_at_once: int = WINDOWS_PER_BATCH
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs under a smaller ``doc_id``.

    Return all rows with ``text`` deduplicated, plus ``n_words``, ``n_removed`` and
    ``removed_spans`` (zero-based word positions, end exclusive). Words are split on ASCII
    whitespace and compared exactly. The remaining text keeps its spacing, and duplicates are
    detected on the original input.

    Null texts stay null and have no words; texts shorter than a window are unchanged. Passages
    repeated only within one document, or across rows with the same ``doc_id``, are kept. Rows
    with a null ``doc_id`` are excluded from matching. Texts are never truncated for hashing,
    empty input gives empty output, and existing columns with the output names are overwritten.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    hashes_col = temp_column_name()
    annotated = _with_duplicate_windows(
        docs, find_duplicate_windows(docs, window, windows_at_once), window, hashes_col
    )
    dedup_udf = make_text_udf(
        partial(_remove_duplicate_spans, window=window), _DEDUP_RESULT_SCHEMA
    )
    return expand_struct(annotated, dedup_udf("text", hashes_col)).drop(hashes_col)


def find_duplicate_windows(
    docs: DataFrame, window: int, windows_at_once: int = WINDOWS_PER_BATCH
) -> DataFrame:
    """Return ``doc_id`` and ``hash`` for each window that also occurs under a smaller id."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    num_buckets = partition_count(text_bytes, windows_at_once * _BYTES_PER_WORD)

    def hash_and_preaggregate(chunks: Batches) -> Batches:
        hashed = (_hash_windows(chunk, window, num_buckets) for chunk in chunks)
        for batch in batch_by_weight(
            hashed, lambda columns: len(columns[0]), windows_at_once
        ):
            yield from _preaggregate_windows(
                *map(np.concatenate, zip(*batch, strict=True)), num_buckets
            )

    # A window's bucket depends on the rest of its batch, so task retries must see the same order.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    entries = map_texts(
        sorted_texts,
        hash_and_preaggregate,
        "bucket int, hash array<long>, owner array<long>",
    )
    return aggregate_buckets(entries, _is_later_occurrence, "owner").withColumnRenamed(
        "owner", "doc_id"
    )


def _with_duplicate_windows(
    docs: DataFrame, duplicates: DataFrame, window: int, output_col: str
) -> DataFrame:
    """Add the hashes of each document's duplicate windows to ``docs`` as ``output_col``.

    ``duplicates`` is grouped by id. A skewed id, such as a placeholder shared by many texts, would
    produce an unbounded list, so its windows are looked up per text instead.
    """
    doc_id = F.col("doc_id")
    skewed_id_col = temp_column_name()
    counts = docs.groupBy(doc_id.alias(skewed_id_col)).count().dropna()
    skewed_ids = materialize(
        counts.filter(F.col("count") > ROWS_PER_ID).select(skewed_id_col)
    )
    if skewed_ids.isEmpty():
        return _with_hashes(docs, doc_id, duplicates, output_col)

    skewed_ids, is_skewed = broadcast_if_small(skewed_ids), doc_id == F.col(
        skewed_id_col
    )
    inputs = docs, _checkpoint_and_free_shuffle(duplicates)
    regular_docs, regular_duplicates = (
        df.join(skewed_ids, is_skewed, "left_anti") for df in inputs
    )
    skewed_docs, skewed_duplicates = (
        df.join(skewed_ids, is_skewed, "left_semi") for df in inputs
    )

    text_key = F.struct(doc_id, digest("text").alias("digest"))
    window_hash_udf = make_text_udf(
        partial(_window_hash_lists, window=window), "array<long>"
    )
    duplicates_by_text = (
        skewed_docs.select(text_key.alias("identity"), "text")
        .dropDuplicates(["identity"])
        .select("identity", window_hash_udf("text").alias("hashes"))
        .select("identity", "identity.doc_id", F.explode("hashes").alias("hash"))
        .join(skewed_duplicates, ["doc_id", "hash"], "left_semi")
        .select("identity", "hash")
    )
    joined_by_id = _with_hashes(regular_docs, doc_id, regular_duplicates, output_col)
    return joined_by_id.union(
        _with_hashes(skewed_docs, text_key, duplicates_by_text, output_col)
    )


def _with_hashes(
    docs: DataFrame, join_key: Column, duplicates: DataFrame, output_col: str
) -> DataFrame:
    """Collect the (key, hash) rows of ``duplicates`` into a set per key and join it to ``docs``."""
    hashes_by_key = (
        duplicates.toDF("key", "hash")
        .groupBy("key")
        .agg(F.collect_set("hash").alias(output_col))
    )
    return attach(docs, join_key, _checkpoint_and_free_shuffle(hashes_by_key))


def _checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and delete its shuffle files to free disk space for the text shuffle."""
    checkpointed = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def _window_hash_lists(texts: pa.Array, window: int) -> pa.ListArray:
    words = split_words(texts, PRESERVE_CASE)
    return to_list_array(*window_hashes(words.hashes(), words.offsets, window))


def _hash_windows(
    chunk: pa.RecordBatch, window: int, num_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the bucket, hash and document id of every window."""
    words = split_words(chunk["text"], PRESERVE_CASE)
    word_hashes = words.hashes()
    hashes, offsets = window_hashes(word_hashes, words.offsets, window)
    bucket_hashes, _ = window_hashes(
        word_hashes, words.offsets, window, SECOND_HASH_BASE
    )
    doc_ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))
    return assign_buckets(bucket_hashes, num_buckets), hashes, doc_ids


def _is_later_occurrence(counted: HashGroups, owners: np.ndarray) -> np.ndarray:
    return owners > counted.lowest[counted.of_entry]


def _preaggregate_windows(
    bucket_ids: np.ndarray, hashes: np.ndarray, owners: np.ndarray, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's windows so that very common passages do not cause bucket skew.

    Only the occurrence with the batch's smallest ``doc_id`` goes to the window's primary bucket.
    Later occurrences go, with a copy of the first, to a bucket salted by that ``doc_id``, where
    the same aggregation flags them as duplicates.
    """
    groups = group_by_hash(hashes, owners)
    needs_salt = _is_later_occurrence(groups, owners)
    first_indices = np.empty(len(groups.hashes), np.int64)
    first_indices[groups.of_entry[~needs_salt]] = np.flatnonzero(~needs_salt)
    primary_rows = np.sort(first_indices)
    yield group_by_bucket(
        bucket_ids[primary_rows], hash=hashes[primary_rows], owner=owners[primary_rows]
    )

    needs_salt[first_indices[groups.shared()]] = True
    salted_buckets = assign_buckets(
        bucket_ids[needs_salt] + groups.lowest[groups.of_entry[needs_salt]], num_buckets
    )
    yield group_by_bucket(
        salted_buckets, hash=hashes[needs_salt], owner=owners[needs_salt]
    )


def _remove_duplicate_spans(
    texts: pa.Array, repeated: pa.Array, window: int
) -> pa.StructArray:
    """Merge each text's duplicate windows into word intervals and remove them."""
    words = split_words(texts, PRESERVE_CASE)
    data, byte_offsets = flatten_binary_column(texts)
    hashes, window_offsets = window_hashes(words.hashes(), words.offsets, window)
    dup_hashes, dup_offsets = flatten_list_column(repeated)

    output_texts = texts.cast(pa.binary()).to_pylist()
    removed_spans = [[] for _ in output_texts]
    for row in np.flatnonzero(np.diff(dup_offsets)):
        row_hashes = hashes[window_offsets[row] : window_offsets[row + 1]]
        is_duplicate = np.isin(
            row_hashes, dup_hashes[dup_offsets[row] : dup_offsets[row + 1]]
        )
        if not is_duplicate.any():
            continue
        intervals = _merge_windows(np.flatnonzero(is_duplicate), window)
        word_starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
        split_offsets = np.append(word_starts, byte_offsets[row + 1])[intervals.ravel()]
        kept_ranges = np.concatenate(
            [[byte_offsets[row]], split_offsets, [byte_offsets[row + 1]]]
        ).reshape(-1, 2)
        output_texts[row] = b"".join(data[start:end] for start, end in kept_ranges)
        removed_spans[row] = list(map(tuple, intervals.tolist()))

    columns = {
        "text": pa.array(output_texts, pa.binary()).view(pa.string()),
        "n_words": words.counts(),
        "n_removed": pa.array(
            [sum(end - start for start, end in spans) for spans in removed_spans]
        ),
        "removed_spans": pa.array(removed_spans, pa.list_(_SPAN_TYPE)),
    }
    return pa.record_batch(columns).to_struct_array()


def _merge_windows(starts: np.ndarray, window: int) -> np.ndarray:
    """Merge overlapping or adjacent windows into intervals. ``starts`` must be ascending."""
    gaps = np.flatnonzero(np.diff(starts) > window)
    return np.column_stack(
        [starts[np.append(0, gaps + 1)], starts[np.append(gaps, -1)] + window]
    )
