"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are TF-IDF weights of hashed n-grams. The model is trained with follow-the-regularised-
leader (FTRL) under L1 and L2 penalties (McMahan et al., 2013). Probabilities are calibrated by
temperature scaling on a holdout set.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.llm.arrays import decode_strings
from tariffloom.llm.frames import Batches, map_texts, make_text_udf, expand_struct
from tariffloom.llm.ngrams import (
    NUM_BUCKETS,
    SparseRows,
    character_ngrams,
    count_features,
    softmax,
)
from tariffloom.llm.training import balanced_sample
from tariffloom.llm.words import text_chunks

UNDETERMINED = "und"

_NGRAM_LENGTHS = range(1, 4)

# Hold out every fifth example of each language for the temperature grid search.
_HOLDOUT_SLICE = slice(4, None, 5)
_TEMPERATURES = np.geomspace(0.02, 20, 200)

_Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with per-bucket ``idf`` and per-language ``weights`` for ``active`` buckets."""

    languages: np.ndarray
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    temperature: float


@dataclass(frozen=True)
class Ftrl:
    """FTRL settings: the learning rate ``alpha / (beta + sqrt(n))`` and elastic-net penalties."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: Sequence[_Example], targets: np.ndarray, classes: int
    ) -> np.ndarray:
        """Fit one row of weights per bucket. The L1 penalty leaves most weights exactly zero."""
        z, sq_grad_sums = np.zeros((2, NUM_BUCKETS, classes), np.float32)
        for _ in range(self.epochs):
            for (buckets, values), target in zip(examples, targets, strict=True):
                old_z = z[buckets]
                old_sums = sq_grad_sums[buckets]
                weights = self._weights(old_z, old_sums)
                error = softmax(values @ weights)
                error[target] -= 1
                gradient = np.outer(values, error)
                new_sums = old_sums + gradient**2
                sigma = (np.sqrt(new_sums) - np.sqrt(old_sums)) / self.alpha
                z[buckets], sq_grad_sums[buckets] = (
                    old_z + gradient - sigma * weights,
                    new_sums,
                )
        return self._weights(z, sq_grad_sums)

    def _weights(self, z: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )


DEFAULT_FTRL = Ftrl()


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 16_000_000,
    optimizer: Ftrl = DEFAULT_FTRL,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Rows with a null ``doc_id``, ``text`` or ``lang`` are ignored. Spark computes document
    frequencies over all remaining rows. Weights and temperature are fitted on a deduplicated,
    language-balanced sample of at most ``max_rows`` untruncated texts and ``max_bytes``. With no
    training examples, the model always predicts ``und``.
    """
    labelled_docs = docs.select("doc_id", "text", F.col("lang").alias("label")).dropna()
    idf = _inverse_document_frequencies(labelled_docs)
    sample = balanced_sample(labelled_docs, labelled_docs, max_rows, max_bytes, seed)
    if not sample.classes:
        return LanguageModel(
            np.array([], str), idf, np.zeros(0, int), np.zeros((0, 0)), 1.0
        )
    examples = [
        example
        for chunk in text_chunks(sample.texts)
        for example in _tf_idf(decode_strings(sample.texts[chunk]), idf)
    ]

    is_holdout = np.zeros(len(examples), bool)
    for target in range(len(sample.classes)):
        is_holdout[np.flatnonzero(sample.targets == target)[_HOLDOUT_SLICE]] = True
    train_indices = np.random.default_rng(seed).permutation(np.flatnonzero(~is_holdout))
    train_examples = [examples[i] for i in train_indices]
    weights = optimizer.fit(
        train_examples, sample.targets[train_indices], len(sample.classes)
    )
    logits = np.array(
        [
            values @ weights[buckets]
            for buckets, values in compress(examples, is_holdout)
        ]
    )
    temperature = fit_temperature(logits, sample.targets[is_holdout])
    active = np.flatnonzero(weights.any(axis=1))
    return LanguageModel(
        np.array(sample.classes), idf, active, weights[active].T, temperature
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its calibrated probability, ``score``.

    Predictions depend only on the full, untruncated text, so other columns may be null and rows
    may be duplicated. Null texts and texts without letters get ``und`` with a score of 0. Ties go
    to the language that sorts first. Empty input returns no rows, and existing columns with the
    output names are replaced.
    """
    # The model's size is bounded by the fixed number of buckets and the limit on classes.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> pa.StructArray:
        return _predict(decode_strings(texts), LanguageModel(**broadcast_model.value))

    return expand_struct(
        docs, make_text_udf(predict, "lang_pred string, score double")("text")
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature with the lowest log loss, or 1 if there are no examples.

    Label smoothing acts as one extra misclassified example, so that a perfectly classified sample
    does not drive the temperature to zero.
    """
    if not len(targets):
        return 1.0
    smoothing = 1 / (len(targets) + 2)
    soft_targets = (
        np.eye(logits.shape[1])[targets] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            soft_targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        ).sum()

    return float(min(_TEMPERATURES, key=log_loss))


def _ngram_counts(texts: Sequence[str]) -> SparseRows:
    ngrams = character_ngrams(
        [text.lower() for text in texts], _NGRAM_LENGTHS, within_words=False
    )
    return count_features(ngrams, len(texts))


def _tf_idf(texts: Sequence[str], idf: np.ndarray) -> SparseRows:
    """Compute TF-IDF with sublinear term frequency, L2-normalized per text."""
    counts = _ngram_counts(texts)
    values = (1 + np.log(counts.values)) * idf[counts.buckets]
    norms = np.repeat(np.sqrt(counts.sums(values**2)), np.diff(counts.offsets))
    return SparseRows(counts.buckets, values / norms, counts.offsets)


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF per bucket, using an extra bucket for the total document count."""

    def count_doc_freqs(chunks: Batches) -> Batches:
        doc_freqs = np.zeros(NUM_BUCKETS + 1, np.int64)
        for chunk in chunks:
            np.add.at(
                doc_freqs, _ngram_counts(decode_strings(chunk["text"])).buckets, 1
            )
            doc_freqs[NUM_BUCKETS] += len(chunk)
        nonzero_buckets = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "holders": doc_freqs[nonzero_buckets]}
        )

    partial_counts = map_texts(
        docs.select("text"), count_doc_freqs, "bucket long, holders long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_BUCKETS + 1)
    doc_freqs[totals["bucket"].to_numpy()] = totals["holders"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[NUM_BUCKETS]) / (1 + doc_freqs[:NUM_BUCKETS]))
    ).astype(np.float32)


def _predict(texts: Sequence[str], model: LanguageModel) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    rows_with_letters = [
        i for i, text in enumerate(texts) if any(map(str.isalpha, text))
    ]
    if rows_with_letters and len(model.languages):
        features = _tf_idf([texts[i] for i in rows_with_letters], model.idf)
        dense = np.zeros(NUM_BUCKETS, np.float32)
        logits = np.zeros((len(rows_with_letters), len(model.languages)))
        for language, weights in enumerate(model.weights):
            dense[model.active] = weights
            logits[:, language] = features.sums(
                dense.take(features.buckets) * features.values
            )
        labels[rows_with_letters] = model.languages[logits.argmax(axis=1)]
        scores[rows_with_letters] = softmax(logits / model.temperature).max(axis=1)
    columns = {"lang_pred": pa.array(labels, pa.string()), "score": scores}
    return pa.record_batch(columns).to_struct_array()
