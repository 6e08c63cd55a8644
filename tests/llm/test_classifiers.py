"""Tests for the quality classifier and language identification, evaluated on held-out data."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tariffloom.llm import ngrams, queries
from tariffloom.llm.language import (
    Ftrl,
    LanguageModel,
    fit_language_model,
    fit_temperature,
    identify_language,
)
from tariffloom.llm.ngrams import character_ngrams, count_features, softmax
from tariffloom.llm.quality import QualityModel, fit_quality_model, score_quality
from tariffloom.llm.training import balanced_sample, load_model, save_model
from tests.builders import frame
from tests.compare import assert_same_rows, collect_by_key, collect_rows, collect_tuples
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_LABELS,
    document,
    make_documents_df,
    make_prose,
    stored,
    write_corpus,
)


def fold(doc_id: int | None, num_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


def test_quality_classifier_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = collect_by_key(queries.quality_scores(spark, data_dir), "doc_id")
    assert all(
        row["held_out"] == (fold(doc_id, 5) == 0) for doc_id, row in scores.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scores.values())

    held_out = [
        label for label in stored(data_dir, "labels") if fold(label["doc_id"], 5) == 0
    ]
    confusion_matrix = Counter(
        (row["quality"], scores[row["doc_id"]]["predicted"]) for row in held_out
    )
    assert confusion_matrix[1, 0] <= 0.005 * confusion_matrix[1, 1]
    assert confusion_matrix[0, 1] <= 0.05 * confusion_matrix[0, 0]


def test_language_model_is_accurate_and_calibrated_on_held_out_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    predictions = collect_by_key(
        queries.language_predictions(spark, data_dir), "doc_id"
    )
    assert all(
        row["held_out"] == (fold(doc_id, 3) == 1) for doc_id, row in predictions.items()
    )

    rows = [
        row | predictions[row["doc_id"]]
        for row in stored(data_dir)
        if fold(row["doc_id"], 3) == 1
    ]
    accuracy = np.mean([row["lang"] == row["lang_pred"] for row in rows])
    assert accuracy >= 0.98
    assert np.mean([row["score"] for row in rows]) == pytest.approx(accuracy, abs=0.02)


def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, odd_corpus, tmp_path
):
    docs = [
        row
        | {"source": "other"}
        | ({"lang": "zz"} if fold(row["doc_id"], 3) == 1 else {})
        for row in EDGE_CASE_DOCUMENTS
    ]
    labels = [
        row | ({"quality": 0} if fold(row["doc_id"], 5) == 0 else {})
        for row in EDGE_CASE_LABELS
    ]
    modified_corpus = write_corpus(tmp_path, docs[::-1], labels, [])
    for query in (queries.quality_scores, queries.language_predictions):
        results = collect_rows(query(spark, odd_corpus))
        assert len(results) == len(EDGE_CASE_DOCUMENTS)
        assert all(
            0 <= row["score"] <= 1 and row["held_out"] is not None for row in results
        )
        assert_same_rows(collect_rows(query(spark, modified_corpus)), results)


def test_language_is_undetermined_for_texts_without_letters(spark):
    model = fit_language_model(
        make_documents_df(spark, [document(1, make_prose(1, 30), lang="xx")])
    )
    docs = make_documents_df(spark, [None, "", " \n", "12 ½ 📶 _", "回", "a"])
    predictions = collect_tuples(
        identify_language(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1:] for row in predictions] == [("und", 0.0)] * 4 + [("xx", 1.0)] * 2


def test_models_without_training_data_return_default_predictions(spark, empty_corpus):
    docs = make_documents_df(
        spark, [document(1, "some words", lang=None), document(2, None, lang=None)]
    )
    quality = score_quality(
        docs, fit_quality_model(docs, frame(spark, [], LABEL_SCHEMA))
    )
    assert collect_tuples(quality, "score", "predicted") == [(0.5, 1)] * 2
    languages = identify_language(docs, fit_language_model(docs))
    assert collect_tuples(languages, "lang_pred", "score") == [("und", 0.0)] * 2
    assert queries.quality_scores(spark, empty_corpus).isEmpty()
    assert queries.language_predictions(spark, empty_corpus).isEmpty()


def test_save_load_round_trip_preserves_scores(spark, out):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS[-40:])
    for model_cls, model, predict in [
        (
            QualityModel,
            fit_quality_model(docs, frame(spark, EDGE_CASE_LABELS, LABEL_SCHEMA)),
            score_quality,
        ),
        (LanguageModel, fit_language_model(docs), identify_language),
    ]:
        save_model(spark, model, f"{out}/{model_cls.__name__}")
        loaded = load_model(spark, model_cls, f"{out}/{model_cls.__name__}")
        assert collect_tuples(predict(docs, loaded)) == collect_tuples(
            predict(docs, model)
        )


def test_sample_is_bounded_balanced_and_does_not_truncate_texts(spark):
    texts = [make_prose(n, 10) for n in range(1_000)]
    docs = make_documents_df(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") < 8).alias("label"))

    row_limited = balanced_sample(docs, labels, max_rows=50, max_bytes=10**6, seed=0)
    assert (row_limited.classes, row_limited.totals.tolist()) == (
        [False, True],
        [992, 8],
    )
    assert Counter(row_limited.targets.tolist()) == {0: 42, 1: 8}
    byte_limited = balanced_sample(
        docs, labels, max_rows=50, max_bytes=1_000, seed=0
    ).texts.to_pylist()
    assert 900 < len("".join(byte_limited)) <= 1_000
    assert set(byte_limited) < set(texts)


def test_document_frequencies_cover_all_rows_not_just_the_sample(spark):
    docs = make_documents_df(spark, ["q"] * 9 + ["z"] * 90)
    ((_, buckets),) = character_ngrams(["q"], range(1, 2), within_words=False)
    idf = fit_language_model(docs, max_rows=2).idf
    assert idf[buckets].tolist() == pytest.approx([1, 1 + np.log(100 / 10), 1])


@pytest.mark.parametrize("within_words", [False, True])
def test_character_ngrams_match_naive_slicing(monkeypatch, within_words):
    monkeypatch.setattr(ngrams, "_CHARACTERS_AT_ONCE", 5)
    texts = ["abab  ab\nc", "", "é📶é📶", " ", "x"]
    feature_counts = count_features(
        character_ngrams(texts, range(2, 5), within_words), len(texts)
    )
    for text, (_, counts) in zip(texts, feature_counts, strict=True):
        padded = f" {' '.join(text.split())} " if text.strip() else ""
        grams = [
            padded[i : i + n] for n in (2, 3, 4) for i in range(len(padded) - n + 1)
        ]
        expected = Counter(
            gram for gram in grams if not (within_words and " " in gram[1:-1])
        )
        assert sorted(counts) == sorted(expected.values())


def test_l1_penalty_zeroes_uninformative_features():
    targets = np.arange(200) % 2
    examples = [
        (np.array([target, 2]), np.array([1, 0.1], np.float32)) for target in targets
    ]
    weights = Ftrl(l1=0.5).fit(examples, targets, classes=2)
    assert np.flatnonzero(weights.any(axis=1)).tolist() == [0, 1]
    assert weights[:2].argmax(axis=1).tolist() == [0, 1]


def test_calibration_recovers_the_true_temperature():
    rng = np.random.default_rng(0)
    logits = 6 * rng.normal(size=(4_000, 3))
    targets = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits / 3)]
    )
    assert fit_temperature(logits, targets) == pytest.approx(3, rel=0.1)
