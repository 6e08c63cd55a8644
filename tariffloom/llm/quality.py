"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2016).

Words, word bigrams and within-word character n-grams are hashed to learned embeddings. A document
is represented by its mean embedding, which a softmax layer maps to label probabilities.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.llm.arrays import mix64, offsets_to_row_indices, decode_strings
from tariffloom.llm.frames import make_text_udf
from tariffloom.llm.ngrams import (
    NUM_BUCKETS,
    Occurrences,
    character_ngrams,
    count_features,
    softmax,
    to_buckets,
)
from tariffloom.llm.training import balanced_sample
from tariffloom.llm.words import PRESERVE_CASE, split_words, text_chunks

_SUBWORD_LENGTHS = range(3, 5)
_MAX_EPOCHS = 100


@dataclass(frozen=True)
class QualityModel:
    """An embedding per feature bucket, and the softmax layer for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 16_000_000,
    embedding_dim: int = 16,
    num_updates: int = 24_000,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1, keyed by ``doc_id``) from document text.

    Runs about ``num_updates`` SGD steps on a class-balanced sample of untruncated texts, limited
    to ``max_rows`` and ``max_bytes``. The bias is then adjusted to match the true class priors.

    Null and other label values are ignored, duplicate labels count once, and a document with both
    labels is an example of both classes. With no training examples, every text scores 0.5.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    valid_labels = valid_labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    sample = balanced_sample(docs, valid_labels, max_rows, max_bytes, seed)
    targets = np.array(sample.classes, int)[sample.targets]
    examples = []
    for rows in text_chunks(sample.texts):
        feature_counts = count_features(
            _extract_features(sample.texts[rows]), rows.stop - rows.start
        )
        examples += [
            (buckets, counts / counts.sum()) for buckets, counts in feature_counts
        ]

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((NUM_BUCKETS, embedding_dim), np.float32)
    output = rng.standard_normal((embedding_dim, 2), np.float32)
    epochs = min(math.ceil(num_updates / max(len(examples), 1)), _MAX_EPOCHS)
    indices = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for index, lr in zip(
        indices, np.linspace(learning_rate, 0, len(indices)).tolist(), strict=True
    ):
        buckets, frequencies = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ vectors
        error = softmax(doc_embedding @ output)
        error[targets[index]] -= 1
        embeddings[buckets] = vectors - np.outer(frequencies, lr * (output @ error))
        output -= np.outer(doc_embedding, lr * error)

    class_totals = np.zeros(2)
    class_totals[sample.classes] = sample.totals
    bias = np.log((class_totals + 1) / (np.bincount(targets, minlength=2) + 1))
    return QualityModel(embeddings, output, bias if examples else np.zeros(2))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the full, untruncated text, so nulls in other columns and duplicate
    rows are allowed. Null and blank texts have no features and score roughly the prior of label 1.
    Empty input gives empty output, and existing ``score`` or ``predicted`` columns are overwritten.
    """
    # Mean pooling and the output layer are linear, so executors only need one weight per bucket.
    bucket_weights = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(bucket_weights)
    prior = float(model.bias[1] - model.bias[0])

    def score_batch(texts: pa.Array) -> pa.Array:
        sums = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        for text_indices, buckets in _extract_features(texts):
            sums += np.bincount(
                text_indices, broadcast_weights.value.take(buckets), len(texts)
            )
            counts += np.diff(np.searchsorted(text_indices, np.arange(len(texts) + 1)))
        logits = prior + sums / np.maximum(counts, 1)
        return pa.array(np.exp(-np.logaddexp(0, -logits)))

    scored = docs.withColumn("score", make_text_udf(score_batch, "double")("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _extract_features(texts: pa.Array) -> Iterator[Occurrences]:
    """Yield hashed word, word bigram and subword features, preserving case."""
    words = split_words(texts, PRESERVE_CASE)
    text_indices = offsets_to_row_indices(words.offsets)
    hashes = words.hashes()
    yield text_indices, to_buckets(hashes)
    # Bigrams are hashed by the difference of their word hashes, so all doubled words share one
    # embedding and repetition is detected even for words not seen in training.
    same_text = text_indices[1:] == text_indices[:-1]
    yield text_indices[1:][same_text], to_buckets(mix64(np.diff(hashes)[same_text]))
    yield from character_ngrams(
        decode_strings(texts), _SUBWORD_LENGTHS, within_words=True
    )
