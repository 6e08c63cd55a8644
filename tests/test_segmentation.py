"""Test segmentation models against brute-force NumPy reference implementations."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler

from tariffloom.functions.instants import as_instant
from tariffloom.models.segment_reports import compare_segment_counts, silhouette
from tariffloom.models.segmenter import (
    Scaling,
    Segmenter,
    assign_segments,
    load_model,
    save_model,
    train_segmenter,
)
from tariffloom.operators.features import compute_customer_features
from tariffloom.plans import segmentation
from tariffloom.queries import segments
from tariffloom.queries.data import CUTOFF, DataFolder, create_run_database
from tariffloom.schemas import FEATURES, MESSAGE_SCHEMA, SCORE_SCHEMA
from tariffloom.sources.state import TableSet
from tariffloom.sources.topic import FileTopic
from tariffloom.streaming.runner import await_all
from tariffloom.streaming.segments import (
    LIVE_CENTROIDS,
    adapt_segments,
    load_adapted_model,
)
from tests import odd_rows
from tests.builders import (
    write_stream_file,
    as_json,
    at,
    delivery,
    delete_last_commit,
    frame,
    split_into_chunks,
    message,
)
from tests.compare import assert_same_rows, collect_by_key, collect_rows, collect_tuples


def expected_features(events: list[dict]) -> dict[int, list[float]]:
    """Compute the five reference features for each customer, ordered by customer ID."""

    def get_non_null_values(customer_events, event_type, field):
        values = (
            event["payload"][field]
            for event in customer_events
            if event["event_type"] == event_type
        )
        return [value for value in values if value is not None]

    result = {}
    for customer_id in sorted({event["customer_id"] for event in events}):
        customer_events = [
            event for event in events if event["customer_id"] == customer_id
        ]
        tenures = [event["customer"]["tenure_months"] for event in customer_events]
        result[customer_id] = [
            np.mean([tenure for tenure in tenures if tenure is not None] or [0]),
            np.mean(get_non_null_values(customer_events, "invoice", "amount") or [0]),
            sum(event["event_type"] == "support_call" for event in customer_events),
            sum(get_non_null_values(customer_events, "usage", "data_gb")),
            get_non_null_values(customer_events, "payment", "status").count("failed"),
        ]
    return result


POINTS = np.array(list(expected_features(odd_rows.HISTORY).values()))


def squared_distances(points, centroids) -> np.ndarray:
    return ((np.array(points)[:, None] - np.array(centroids)[None]) ** 2).sum(axis=2)


def nearest(points, centroids) -> np.ndarray:
    return squared_distances(points, centroids).argmin(axis=1)


def means(points, labels) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def expected_silhouette(points, labels) -> float:
    scores = []
    for distances, label in zip(squared_distances(points, points), labels, strict=True):
        peer_count = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(peer_count, 1)
        inter_dist = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if peer_count else 0
        )
    return np.mean(scores)


def collect_columns(df) -> dict[str, list]:
    return df.orderBy("customer_id").toArrow().to_pydict()


def make_usage_features(spark, *usage_gb):
    """Build features for customers who differ only in data usage."""
    events = [delivery(n, customer_id=n, data_gb=gb) for n, gb in enumerate(usage_gb)]
    return compute_customer_features(frame(spark, events))


def test_training_converges_with_four_segments_and_reports_silhouette(
    spark, odd_tables
):
    trained = collect_columns(segments.train_segmenter_job(spark, odd_tables))
    labels = np.array(trained["segment"])

    assert np.array([trained[name] for name in FEATURES]).T == pytest.approx(POINTS)
    assert set(labels) == {0, 1, 2, 3}
    assert list(nearest(POINTS, means(POINTS, labels))) == list(labels)
    assert trained["silhouette"] == pytest.approx(
        [expected_silhouette(POINTS, labels)] * len(labels)
    )
    assert len(set(trained["scored_at"])) == 1


def test_scaled_training_clusters_standardized_log_features(spark, odd_tables):
    trained = collect_columns(segments.train_scaled_segmenter(spark, odd_tables))
    labels = np.array(trained["segment"])
    log_features = np.log1p(POINTS.clip(min=0))
    scaled = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0, ddof=1
    )

    assert np.array(trained["scaled"]) == pytest.approx(scaled)
    assert set(labels) == {0, 1, 2, 3}
    assert list(nearest(scaled, means(scaled, labels))) == list(labels)
    assert ((scaled - means(scaled, labels)[labels]) ** 2).sum() <= 0.8 * (
        scaled**2
    ).sum()


def test_reloaded_model_scores_new_activity_with_trained_centroids(spark, odd_tables):
    result = collect_by_key(
        segments.train_reload_and_score(spark, odd_tables), "customer_id"
    )
    centroid_by_segment = {
        row["trained_segment"]: row["centre"] for row in result.values()
    }
    centroids = [centroid_by_segment[segment] for segment in range(4)]
    recent_features = expected_features(
        [e for e in odd_rows.HISTORY if e["event_time"] > as_instant(CUTOFF)]
    )

    assert 0 < len(recent_features) < len(result)
    for customer_id, point in expected_features(odd_rows.HISTORY).items():
        row = result[customer_id]
        assert row["trained_segment"] == nearest([point], centroids)[0]
        if customer_id in recent_features:
            assert row["recent_features"] == pytest.approx(recent_features[customer_id])
            assert (
                row["recent_segment"]
                == nearest([recent_features[customer_id]], centroids)[0]
            )
        else:
            assert row["recent_features"] is row["recent_segment"] is None


def test_tuning_selects_and_saves_model_with_best_silhouette(spark, out):
    trials = collect_by_key(
        segmentation.tune_segment_count(frame(spark, odd_rows.HISTORY), out), "k"
    )

    assert sorted(trials) == list(range(2, 9))
    for k, trial in trials.items():
        distances = squared_distances(POINTS, trial["centres"])
        assert len(set(map(tuple, trial["centres"]))) == k
        assert trial["sizes"] == list(
            np.bincount(distances.argmin(axis=1), minlength=k)
        )
        assert trial["cost"] == pytest.approx(distances.min(axis=1).sum())
        assert trial["silhouette"] == pytest.approx(
            expected_silhouette(POINTS, distances.argmin(axis=1))
        )
    (chosen,) = [trial for trial in trials.values() if trial["chosen"]]
    assert chosen["silhouette"] == max(trial["silhouette"] for trial in trials.values())
    assert list(map(list, load_model(spark, out).centres.values())) == chosen["centres"]


def test_candidate_k_is_capped_at_distinct_feature_vector_count(spark):
    _, trials = compare_segment_counts(
        make_usage_features(spark, 1.0, 1.0, 2.0, 2.0, 9.0)
    )
    assert collect_tuples(trials, "k") == [(2,), (3,)]


def test_refinement_matches_k_means_initialized_from_saved_centroids(spark, odd_tables):
    saved_centroids = dict(
        sorted(collect_by_key(odd_rows.CENTROIDS, "segment").items())
    )
    centroids = np.array(
        [[row[name] for name in FEATURES] for row in saved_centroids.values()]
    )
    iterations, max_shift = 0, np.inf
    while max_shift > 1e-4 and iterations < 20:
        labels = nearest(POINTS, centroids)
        previous = centroids.copy()
        centroids[np.unique(labels)] = means(POINTS, labels)
        iterations = iterations + 1
        max_shift = np.linalg.norm(centroids - previous, axis=1).max()

    sizes = np.bincount(labels, minlength=len(saved_centroids))
    expected = np.column_stack(
        [list(saved_centroids), centroids, sizes, [iterations] * len(saved_centroids)]
    )
    refined = collect_tuples(segments.refine_segment_centres(spark, odd_tables))
    assert np.array(refined) == pytest.approx(expected)


def test_refinement_does_not_overwrite_existing_model(spark, out):
    model = Segmenter({0: (0.0,) * 5})
    save_model(spark, model, out)
    with pytest.raises(Exception, match="already exists"):
        segmentation.refine_segments(frame(spark, [delivery(1)]), out, out)
    assert load_model(spark, out) == model


def test_training_rejects_fewer_customers_than_segments(spark):
    with pytest.raises(ValueError, match="Cannot fit 4 segments to 3 customers"):
        train_segmenter(make_usage_features(spark, 1.0, 2.0, 3.0))


@pytest.mark.parametrize("scaled", [False, True])
def test_identical_customers_form_one_segment_without_silhouette(spark, scaled):
    features = make_usage_features(spark, *[0.1] * 6)
    model = train_segmenter(features, scaled=scaled)
    assert len(model.centres) == 1
    assert silhouette(model, features) is None


def test_outlier_does_not_cause_empty_segments(spark):
    features = make_usage_features(spark, 1e12, *map(float, range(25)))
    labelled = assign_segments(train_segmenter(features), features)
    assert {row["segment"] for row in collect_rows(labelled)} == {0, 1, 2, 3}


def test_training_is_independent_of_input_partitioning(spark):
    features = make_usage_features(spark, *(float(n * n % 37) for n in range(60)))
    first, second = (train_segmenter(features.repartition(n)).centres for n in (1, 7))
    assert np.array(list(first.values())) == pytest.approx(
        np.array(list(second.values()))
    )


def test_save_overwrites_existing_model_and_preserves_scaling(spark, out):
    scaled_model = Segmenter(
        {3: (0.1, 0.2, 0.3, 0.4, 1 / 3)}, Scaling((1.0,) * 5, (2.0,) * 5)
    )
    for model in (Segmenter({0: (0.0,) * 5, 1: (1.0,) * 5}), scaled_model):
        save_model(spark, model, out)
        assert load_model(spark, out) == model


def test_loaded_mllib_pipeline_matches_mllib_results(spark, out):
    features = compute_customer_features(frame(spark, odd_rows.HISTORY))
    assembler = VectorAssembler(inputCols=sorted(FEATURES), outputCol="features")
    pipeline_model = Pipeline(stages=[assembler, KMeans(k=3, seed=1)]).fit(features)
    pipeline_model.save(f"{out}/model")

    model = load_model(spark, f"{out}/model")
    predictions = pipeline_model.transform(features)
    assert assign_segments(model, predictions).filter("segment != prediction").isEmpty()
    assert silhouette(model, features) == pytest.approx(
        ClusteringEvaluator().evaluate(predictions)
    )


def test_scoring_overwrites_snapshot_and_serving_table(spark, odd_tables, out):
    data = DataFolder(spark, odd_tables)
    serving_db = create_run_database(spark)
    for cutoff in (at(days=-9), CUTOFF):
        segmentation.score_new_activity(
            data.history(), data.model_path(), cutoff, out, serving_db
        )

    served_scores = serving_db.read_table(segmentation.SCORES.name)
    active_ids = {
        e["customer_id"]
        for e in odd_rows.HISTORY
        if e["event_time"] > as_instant(CUTOFF)
    }
    assert collect_by_key(served_scores, "customer_id").keys() == active_ids
    assert collect_tuples(served_scores) == collect_tuples(
        spark.read.parquet(out), *SCORE_SCHEMA.names
    )


def test_live_centroids_are_decayed_means_of_saved_centroids_and_assigned_points(
    spark, out
):
    initial_model = Segmenter(
        {0: (12.0, 0.0, 0.0, 10.0, 0.0), 7: (12.0, 0.0, 0.0, 1000.0, 0.0)}
    )
    topic = FileTopic(f"{out}/topic")
    target = f"{out}/target"
    half_life = timedelta(days=10)

    def process_usage_event(offset, days, usage_gb):
        event = delivery(offset, time=at(days=days), data_gb=usage_gb)
        write_stream_file(
            topic.path, [message(offset, as_json(event))] * 2, MESSAGE_SCHEMA
        )
        await_all(
            adapt_segments(
                spark, topic, initial_model, target, half_life, prior_weight=1
            )
        )
        delete_last_commit(f"{target}/_checkpoint")
        centroids = load_adapted_model(TableSet(spark, target), initial_model).centres
        return {
            segment: centroid[FEATURES.index("usage_gb")]
            for segment, centroid in centroids.items()
        }

    assert process_usage_event(1, 0, 20.0) == pytest.approx({0: (10 + 20) / 2, 7: 1000})
    # After one half-life, the centroid's weight has decayed from 2 to 1 and usage from 20 GB to 10.
    assert process_usage_event(2, 10, 25.0) == pytest.approx(
        {0: (15 + 35) / 2, 7: 1000}
    )


def test_adaptation_keeps_all_segments_and_leaves_unused_centroids_unchanged(
    spark, odd_tables
):
    centroids = collect_by_key(
        segments.stream_adaptive_segmenter(spark, odd_tables), "segment"
    )
    assert centroids.keys() == collect_by_key(odd_rows.CENTROIDS, "segment").keys()
    assert centroids[9]["shift"] == pytest.approx(0, abs=1e-6)
    assert centroids[0]["shift"] > 0.1


@pytest.mark.parametrize("company", [0, 50], ids=["alone", "in a small batch"])
def test_far_future_event_time_does_not_stall_adaptation(spark, out, company):
    initial_model = Segmenter({0: (12.0, 0.0, 0.0, 10.0, 0.0)})
    topic = FileTopic(f"{out}/topic")

    def process_batch(events):
        write_stream_file(
            topic.path,
            [message(event["seq"], as_json(event)) for event in events],
            MESSAGE_SCHEMA,
        )
        await_all(adapt_segments(spark, topic, initial_model, f"{out}/target"))
        return collect_rows(TableSet(spark, f"{out}/target").read(LIVE_CENTROIDS))[0]

    on_time_events = [
        delivery(seq, customer_id=seq, data_gb=10.0) for seq in range(company)
    ]
    before = process_batch(
        [*on_time_events, delivery(99, time=at(days=3650), data_gb=10.0)]
    )
    after = process_batch(
        [delivery(seq, customer_id=seq, data_gb=90.0) for seq in range(100, 600)]
    )
    assert after["as_of"] == at(minutes=599)
    assert after["weight"] > before["weight"] + 490
    assert after["usage_gb"] > 80


def test_single_batch_and_weekly_batches_produce_same_centroids(spark, out):
    initial_model = Segmenter(
        {0: (12.0, 0.0, 0.0, 10.0, 0.0), 1: (12.0, 0.0, 0.0, 60.0, 0.0)}
    )
    events = [
        delivery(day, "usage", day % 5, at(days=day), data_gb=day) for day in range(21)
    ]
    messages = [message(event["seq"], as_json(event)) for event in events]
    for name, batch_count in (("whole", 1), ("weekly", 3)):
        for batch in split_into_chunks(messages, batch_count):
            write_stream_file(f"{out}/{name}", batch, MESSAGE_SCHEMA)
            await_all(
                adapt_segments(
                    spark,
                    FileTopic(f"{out}/{name}"),
                    initial_model,
                    f"{out}/{name}-out",
                )
            )
    single_batch, weekly = (
        TableSet(spark, f"{out}/{name}-out") for name in ("whole", "weekly")
    )
    assert_same_rows(
        collect_rows(single_batch.read(LIVE_CENTROIDS)),
        collect_rows(weekly.read(LIVE_CENTROIDS)),
    )


def test_training_rejects_k_above_max_loadable_segments(spark):
    features = compute_customer_features(
        frame(spark, [delivery(n, customer_id=n) for n in range(300)])
    )
    with pytest.raises(ValueError, match="at most 256"):
        train_segmenter(features, k=300)
