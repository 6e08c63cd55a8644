"""Train segmentation models, score customers with saved models and publish the scores."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.instants import run_timestamp
from tariffloom.models.segment_reports import compare_segment_counts, silhouette
from tariffloom.models.segmenter import (
    SEED,
    DEFAULT_NUM_SEGMENTS,
    Segmenter,
    assign_segments,
    load_model,
    refine_segmenter,
    save_model,
    train_segmenter,
)
from tariffloom.operators.deliveries import filter_events_after
from tariffloom.operators.features import compute_customer_features
from tariffloom.schemas import (
    CENTROID_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    SCORE_SCHEMA,
    build_schema,
)
from tariffloom.session import run_concurrently, create_literal_df, materialize
from tariffloom.sources.database import Database
from tariffloom.sources.state import Table, TableSet
from tariffloom.sources.tables import write_snapshot

SCORES = Table("customer_segment_scores", SCORE_SCHEMA, key=("customer_id",))
MAX_CANDIDATE_SEGMENTS = 8

_log = logging.getLogger(__name__)


def train_segments(
    history: DataFrame,
    model_path: str,
    snapshot_path: str,
    serving_db: Database | None = None,
    k: int = DEFAULT_NUM_SEGMENTS,
    seed: int = SEED,
    scaled: bool = False,
    now: str | datetime | None = None,
) -> DataFrame:
    """Train and evaluate a model on the full history, save it and publish each customer's segment.

    Returns the snapshot, which also includes the features and the model's silhouette score.
    """
    spark = history.sparkSession
    features = materialize(compute_customer_features(history))
    model = train_segmenter(features, k, seed, scaled)
    silhouette_score, _ = run_concurrently(
        spark,
        [
            partial(silhouette, model, features),
            partial(save_model, spark, model, model_path),
        ],
    )
    _log.info(
        "Fitted %d segments with silhouette %s.", len(model.centres), silhouette_score
    )
    scores = assign_segments(model, features).withColumns(
        {
            "silhouette": F.lit(silhouette_score).cast(DOUBLE),
            "scored_at": run_timestamp(now),
        }
    )
    return _publish_scores(scores, snapshot_path, serving_db)


def score_new_activity(
    history: DataFrame,
    model_path: str,
    cutoff: str | datetime,
    snapshot_path: str,
    serving_db: Database | None = None,
    now: str | datetime | None = None,
) -> DataFrame:
    """Score customers active after ``cutoff`` using only that activity; return the snapshot.

    The model is not retrained, so totals from a short period are compared with centroids fitted on
    the full history. The serving table is overwritten, so inactive customers lose their scores;
    use :func:`merge_new_scores` to keep them.
    """
    model = load_model(history.sparkSession, model_path)
    return _publish_scores(
        _compute_new_scores(history, model, cutoff, now), snapshot_path, serving_db
    )


def merge_new_scores(
    state: TableSet,
    history: DataFrame,
    model_path: str,
    cutoff: str | datetime,
    now: str | datetime | None = None,
) -> DataFrame:
    """Upsert scores for activity after ``cutoff``; return all scores with their upsert outcome."""
    model = load_model(state.spark, model_path)
    new_scores = materialize(
        _compute_new_scores(history, model, cutoff, now).select(*SCORE_SCHEMA.names)
    )
    existing_customers = state.read(SCORES).select(
        "customer_id", F.lit(True).alias("was_stored")
    )
    state.commit({SCORES: new_scores})

    outcome = (
        F.when(F.col("is_fresh").isNull(), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return (
        state.read(SCORES)
        .join(existing_customers, "customer_id", "left")
        .join(
            new_scores.select("customer_id", F.lit(True).alias("is_fresh")),
            "customer_id",
            "left",
        )
        .select(*SCORE_SCHEMA.names, outcome.alias("outcome"))
    )


def validate_saved_model(model_path: str, training_snapshot: DataFrame) -> Segmenter:
    """Load a saved model, raising if it does not reproduce the labels in its training snapshot."""
    model = load_model(training_snapshot.sparkSession, model_path)
    predictions = assign_segments(
        model, training_snapshot.withColumnRenamed("segment", "trained_segment")
    )
    if mismatch_count := predictions.filter("segment != trained_segment").count():
        raise RuntimeError(
            f"The model at {model_path} relabels {mismatch_count} training customers."
        )
    return model


def refine_segments(
    history: DataFrame, model_path: str, new_model_path: str
) -> DataFrame:
    """Warm-start a saved model on current features, save it to a new path; return its centroids."""
    spark = history.sparkSession
    features = materialize(compute_customer_features(history))
    model, segment_sizes, iterations = refine_segmenter(
        load_model(spark, model_path), features
    )
    save_model(spark, model, new_model_path, overwrite=False)
    rows = [
        (segment, *centroid, segment_sizes.get(segment, 0), iterations)
        for segment, centroid in model.centres.items()
    ]
    return create_literal_df(
        spark, rows, build_schema(CENTROID_SCHEMA, customers=LONG, rounds=INT)
    )


def tune_segment_count(
    history: DataFrame,
    model_path: str,
    max_segments: int = MAX_CANDIDATE_SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Try k from 2 to ``max_segments``, save the best model by silhouette; return all trials."""
    features = materialize(compute_customer_features(history))
    best_model, trials = compare_segment_counts(
        features, range(2, max_segments + 1), seed
    )
    if best_model is not None:
        save_model(history.sparkSession, best_model, model_path)
    return trials


def _compute_new_scores(
    history: DataFrame,
    model: Segmenter,
    cutoff: str | datetime,
    now: str | datetime | None,
) -> DataFrame:
    features = compute_customer_features(filter_events_after(history, cutoff))
    return assign_segments(model, features).withColumn("scored_at", run_timestamp(now))


def _publish_scores(
    scores: DataFrame, snapshot_path: str, serving_db: Database | None
) -> DataFrame:
    snapshot = write_snapshot(scores, snapshot_path)
    if serving_db is not None:
        serving_db.publish_table(
            snapshot.select(*SCORE_SCHEMA.names), SCORES.name, SCORES.key
        )
    return snapshot
