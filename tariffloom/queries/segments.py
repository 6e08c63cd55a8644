"""Queries for customer features and for segmentation model training, scoring and reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.models import segment_reports
from tariffloom.models.segmenter import Segmenter, load_model
from tariffloom.operators import features
from tariffloom.plans import segmentation
from tariffloom.queries import sql
from tariffloom.queries.data import CUTOFF, REPORT_TIME, DataFolder, create_run_database
from tariffloom.schemas import FEATURES
from tariffloom.session import materialize, new_run_folder
from tariffloom.sources.state import TableSet
from tariffloom.sources.tables import write_snapshot
from tariffloom.streaming.segments import (
    LIVE_CENTROIDS,
    LIVE_SCORES,
    adapt_segments,
    score_live,
)

_NEW_ACTIVITY_SQL = f"event_history WHERE event_time > TIMESTAMPTZ '{CUTOFF}'"


def _load_model_and_features(
    spark: SparkSession, data_dir: str
) -> tuple[Segmenter, DataFrame]:
    data = DataFolder(spark, data_dir)
    return load_model(spark, data.model_path()), features.compute_customer_features(
        data.history()
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five behavioural features per customer, as columns and as a vector."""
    history = DataFolder(spark, data_dir).history()
    return features.assemble_features(features.compute_customer_features(history))


CUSTOMER_FEATURES_SQL = f"""
SELECT *, [{", ".join(FEATURES)}]::DOUBLE[] AS features
FROM (SELECT customer_id, {sql.FEATURE_COLUMNS} FROM event_history GROUP BY customer_id)"""


def monthly_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write point-in-time customer features as of each month end, for backtesting."""
    snapshots = features.build_monthly_feature_snapshots(
        DataFolder(spark, data_dir).history()
    )
    return write_snapshot(
        snapshots, new_run_folder(spark, "feature-snapshots"), ["month"]
    )


MONTHLY_FEATURE_SNAPSHOTS_SQL = f"""
SELECT month, customer_id, {sql.FEATURE_COLUMNS}
FROM event_history
JOIN (SELECT DISTINCT {sql.utc_month("archived_at")} AS month FROM event_history)
    ON {sql.utc_month("archived_at")} <= month
GROUP BY month, customer_id"""


def scoring_feature_drift(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Measure feature drift between the training data and the scoring data."""
    return features.compute_feature_drift(DataFolder(spark, data_dir).history(), cutoff)


FEATURE_DRIFT_SQL = f"""
WITH customers AS (
    SELECT false AS scored, {sql.FEATURE_COLUMNS} FROM event_history GROUP BY customer_id
    UNION ALL SELECT true, {sql.FEATURE_COLUMNS} FROM {_NEW_ACTIVITY_SQL} GROUP BY customer_id),
stacked AS (
    SELECT scored, unnest({list(FEATURES)}) AS feature,
        unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS value
    FROM customers),
gaps AS (
    SELECT *, sum(scored::INT) OVER below / nullif(sum(scored::INT) OVER whole, 0)
        - sum(1 - scored::INT) OVER below / sum(1 - scored::INT) OVER whole AS gap
    FROM stacked
    WINDOW whole AS (PARTITION BY feature),
        below AS (PARTITION BY feature ORDER BY value::VARCHAR::DECIMAL(38, 6)))
SELECT feature, count(*) FILTER (NOT scored) AS training_customers,
    count(*) FILTER (scored) AS scoring_customers, avg(value) FILTER (NOT scored) AS training_mean,
    avg(value) FILTER (scored) AS scoring_mean, max(abs(gap)) AS distance
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN gaps USING (feature) GROUP BY feature"""


def train_segmenter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four segments on the full history, evaluate and save the model, and publish scores."""
    history = DataFolder(spark, data_dir).history()
    run_dir = new_run_folder(spark, "training")
    serving_db = create_run_database(spark)
    scores = segmentation.train_segments(
        history, f"{run_dir}/model", f"{run_dir}/segments", serving_db
    )
    return scores.withColumn("segment", F.col("segment").cast("int"))


def train_scaled_segmenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four segments on scaled features so that a few very large accounts do not dominate."""
    history = DataFolder(spark, data_dir).history()
    run_dir = new_run_folder(spark, "scaled-training")
    scores = segmentation.train_segments(
        history, f"{run_dir}/model", f"{run_dir}/segments", scaled=True
    )
    scaled_vector = load_model(spark, f"{run_dir}/model").scaling.vector()
    return scores.select(
        "customer_id", scaled_vector.alias("scaled"), F.col("segment").cast("int")
    )


def score_new_activity_job(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Score the customers active after ``cutoff`` with the saved model, and publish the scores."""
    data = DataFolder(spark, data_dir)
    snapshot_dir = new_run_folder(spark, "latest-scores")
    return segmentation.score_new_activity(
        data.history(after=cutoff),
        data.model_path(),
        cutoff,
        snapshot_dir,
        create_run_database(spark),
    )


NEW_ACTIVITY_SEGMENTS_SQL = f"""
WITH {sql.build_segment_assignment_cte(_NEW_ACTIVITY_SQL)}
SELECT * EXCLUDE (distance) FROM placed"""


def train_reload_and_score(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Train, save and reload a segmenter, then compare training and new-activity assignments."""
    history = DataFolder(spark, data_dir).history()
    run_dir = new_run_folder(spark, "train-and-score")
    model_path = f"{run_dir}/model"
    segment = F.col("segment")
    training_scores = segmentation.train_segments(
        history, model_path, f"{run_dir}/segments"
    )
    model = segmentation.validate_saved_model(model_path, training_scores)
    recent_scores = segmentation.score_new_activity(
        history, model_path, cutoff, f"{run_dir}/latest"
    ).select(
        "customer_id",
        features.build_feature_vector().alias("recent_features"),
        segment.cast("int").alias("recent_segment"),
    )
    return training_scores.select(
        "customer_id",
        segment.cast("int").alias("trained_segment"),
        model.centre_of(segment).alias("centre"),
    ).join(recent_scores, "customer_id", "left")


def merge_segment_scores(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, now: str = REPORT_TIME
) -> DataFrame:
    """Upsert new scores into the stored scores, so that inactive customers keep their segment."""
    data = DataFolder(spark, data_dir)
    state = data.resumed_state(segmentation.SCORES)
    recent_events = data.history(after=cutoff)
    return segmentation.merge_new_scores(
        state, recent_events, data.model_path(), cutoff, now
    )


MERGED_SCORES_SQL = f"""
WITH {sql.build_segment_assignment_cte(_NEW_ACTIVITY_SQL)}
SELECT customer_id, segment, TIMESTAMPTZ '{REPORT_TIME}' AS scored_at,
    CASE WHEN customer_id IN (SELECT customer_id FROM stored_scores)
        THEN 'updated' ELSE 'inserted' END AS outcome
FROM placed
UNION ALL
SELECT *, 'kept' FROM stored_scores WHERE customer_id NOT IN (SELECT customer_id FROM placed)"""


def refine_segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the saved centroids and retrain to convergence, preserving segment IDs."""
    data = DataFolder(spark, data_dir)
    refined_path = new_run_folder(spark, "refined")
    return segmentation.refine_segments(data.history(), data.model_path(), refined_path)


def choose_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models with two to eight segments and select the count by silhouette score."""
    history = DataFolder(spark, data_dir).history()
    return segmentation.tune_segment_count(history, new_run_folder(spark, "chosen"))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, typical behaviour and billing risk of each saved segment."""
    return segment_reports.segment_profiles(*_load_model_and_features(spark, data_dir))


SEGMENT_PROFILES_SQL = f"""
WITH {sql.build_segment_assignment_cte()}
SELECT segment, count(customer_id) AS customers,
    count(customer_id) / greatest((SELECT count(*) FROM placed), 1) AS share,
    {", ".join(f"avg(placed.{name}) AS {name}" for name in FEATURES)},
    median(placed.usage_gb) AS median_usage_gb,
    avg((placed.failed_payments >= 2)::INT) AS repeat_failure_share
FROM segment_centres LEFT JOIN placed USING (segment) GROUP BY segment"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions from stored segments to segments recomputed from history."""
    stored_scores = DataFolder(spark, data_dir).stored(segmentation.SCORES)
    return segment_reports.segment_migration(
        *_load_model_and_features(spark, data_dir), stored_scores
    )


SEGMENT_MIGRATION_SQL = f"""
WITH {sql.build_segment_assignment_cte()}
SELECT s.segment AS from_segment, p.segment AS to_segment, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY s.segment) AS share
FROM stored_scores s FULL JOIN placed p USING (customer_id) GROUP BY 1, 2"""


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's silhouette score on current customers, per segment and overall."""
    model, features_df = _load_model_and_features(spark, data_dir)
    return segment_reports.silhouette_by_segment(model, materialize(features_df))


SEGMENT_SILHOUETTE_SQL = f"""
WITH {sql.build_segment_assignment_cte()},
mean_distances AS (
    SELECT x.customer_id, x.segment, y.segment AS other,
        avg({" + ".join(f"(x.{name} - y.{name}) ** 2" for name in FEATURES)}) AS distance
    FROM placed x LEFT JOIN placed y ON x.customer_id != y.customer_id GROUP BY 1, 2, 3),
scores AS (
    SELECT segment, min(distance) FILTER (other = segment) AS a,
        min(distance) FILTER (other != segment) AS b,
        CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS score
    FROM mean_distances GROUP BY customer_id, segment)
SELECT segment, count(*) AS customers, avg(score) AS silhouette,
    (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores GROUP BY segment"""


def segment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers farthest from their centroid, each with its top contributing feature."""
    return segment_reports.segment_outliers(*_load_model_and_features(spark, data_dir))


SEGMENT_OUTLIERS_SQL = f"""
WITH {sql.build_segment_assignment_cte()}
SELECT customer_id, segment,
    row_number() OVER (PARTITION BY segment ORDER BY round(distance, 6) DESC, customer_id)
        AS position,
    distance, {list(FEATURES)}[list_position(gaps, list_max(gaps))] AS main_feature
FROM (SELECT p.*, [{", ".join(f"abs(p.{name} - c.{name})" for name in FEATURES)}] AS gaps
    FROM placed p JOIN segment_centres c USING (segment))
QUALIFY position <= (count(*) OVER (PARTITION BY segment) + 99) // 100"""


def stream_segment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update customer features and segments from the live topic using the saved model."""
    data = DataFolder(spark, data_dir)
    run_dir = new_run_folder(spark, "live-scores")
    score_live(
        spark, data.topic(), load_model(spark, data.model_path()), run_dir
    ).awaitTermination()
    return TableSet(spark, run_dir).read(LIVE_SCORES)


TOPIC_SCORES_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.build_segment_assignment_cte("readable")}
SELECT * EXCLUDE (distance) FROM placed"""


def stream_adaptive_segmenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adapt the saved centroids to the live topic and return each with the distance it moved."""
    data = DataFolder(spark, data_dir)
    run_dir = new_run_folder(spark, "live-centres")
    model = load_model(spark, data.model_path())
    adapt_segments(spark, data.topic(), model, run_dir).awaitTermination()
    initial_centroid = model.centre_of(F.col("segment"))
    shift = F.sqrt(
        sum((F.col(name) - initial_centroid[i]) ** 2 for i, name in enumerate(FEATURES))
    )
    return TableSet(spark, run_dir).read(LIVE_CENTROIDS).withColumn("shift", shift)
