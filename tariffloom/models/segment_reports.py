"""Segmentation reports: profiles, silhouette scores, segment migration and outliers."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tariffloom.functions.numbers import safe_divide
from tariffloom.models.segmenter import (
    SEED,
    Segmenter,
    assign_segments,
    double_sql,
    fit_centres,
    mean_point,
    squared_distance_sql,
    training_set,
)
from tariffloom.operators.operations import REPEAT_FAILURE_THRESHOLD
from tariffloom.operators.running import row_number, add_window_measures, partition_sum
from tariffloom.schemas import DOUBLE, FEATURES, BOOLEAN, INT, LONG, build_schema
from tariffloom.session import run_concurrently, create_literal_df

_CANDIDATE_SCHEMA = build_schema(
    k=INT,
    customers=LONG,
    centres=ArrayType(ArrayType(DOUBLE)),
    sizes=ArrayType(LONG),
    cost=DOUBLE,
    silhouette=DOUBLE,
    chosen=BOOLEAN,
)


def with_silhouette(assigned: DataFrame) -> DataFrame:
    """Add each assigned customer's exact ``silhouette`` score using squared Euclidean distance.

    The mean squared distance from a point to a segment's members equals its squared distance to
    their mean plus their variance, so per-segment statistics replace pairwise comparisons.
    A customer in a singleton segment scores 0. With only one segment, the score is null.
    """
    variance_expr = F.expr(
        " + ".join(f"var_pop(point[{i}])" for i in range(len(FEATURES)))
    )
    stats = (
        assigned.groupBy("segment")
        .agg(F.count("*"), mean_point(), variance_expr)
        .collect()
    )
    if len(stats) < 2:
        return assigned.withColumn("silhouette", F.lit(None).cast(DOUBLE))

    intra_dists, inter_dists = [], []
    for segment, size, mean, variance in stats:
        mean_dist = f"({squared_distance_sql(mean)} + {double_sql(variance)})"
        mean_dist_excluding_self = f"try_divide({mean_dist} * {size}, {size - 1})"
        intra_dists.append(
            f"if(segment = {segment}L, {mean_dist_excluding_self}, null)"
        )
        inter_dists.append(f"if(segment != {segment}L, {mean_dist}, null)")
    a, b = F.col("_own"), F.col("_other")
    return assigned.selectExpr(
        "*",
        f"coalesce({', '.join(intra_dists)}) AS _own",
        f"least({', '.join(inter_dists)}) AS _other",
    ).select(
        *assigned.columns, safe_divide(b - a, F.greatest(a, b)).alias("silhouette")
    )


def silhouette(model: Segmenter, features: DataFrame) -> float | None:
    """Return the mean silhouette score, or ``None`` if fewer than two segments are non-empty."""
    return with_silhouette(model.place(features)).agg(F.avg("silhouette")).first()[0]


def silhouette_by_segment(model: Segmenter, features: DataFrame) -> DataFrame:
    """Return the mean silhouette score of each non-empty segment, along with the overall mean."""
    score_sum = F.col("scores")
    customers = F.col("customers")
    all_segments = Window.partitionBy()
    overall_mean = F.sum(score_sum).over(all_segments) / F.sum(customers).over(
        all_segments
    )
    return (
        with_silhouette(model.place(features))
        .groupBy("segment")
        .agg(F.count("*").alias("customers"), F.sum("silhouette").alias("scores"))
        .select(
            "segment",
            customers,
            (score_sum / customers).alias("silhouette"),
            overall_mean.alias("overall_silhouette"),
        )
    )


def compare_segment_counts(
    features: DataFrame, k_values: Iterable[int] = range(2, 9), seed: int = SEED
) -> tuple[Segmenter | None, DataFrame]:
    """Fit a model for each ``k`` the data supports and return the best model and all results.

    The best model has the highest silhouette score, with ties broken by the smallest ``k``.
    """
    spark, k_values = features.sparkSession, sorted(k_values)

    def evaluate_k(
        customers: DataFrame, k: int
    ) -> tuple[Segmenter, list[int], float, float]:
        model = fit_centres(customers, k, seed)
        sizes = F.array(
            *(F.count_if(F.col("segment") == segment) for segment in model.centres)
        )
        scored = with_silhouette(model.place(customers))
        return (
            model,
            *scored.agg(sizes, F.sum("squared_distance"), F.avg("silhouette")).first(),
        )

    with training_set(features) as customers:
        num_distinct = customers.select(*FEATURES).distinct().count()
        k_values = [k for k in k_values if k <= num_distinct]
        results = run_concurrently(
            spark, [partial(evaluate_k, customers, k) for k in k_values]
        )

    best_model = max(results, key=lambda result: result[-1])[0] if results else None
    rows = [
        (
            k,
            sum(sizes),
            list(model.centres.values()),
            sizes,
            cost,
            score,
            model is best_model,
        )
        for k, (model, sizes, cost, score) in zip(k_values, results, strict=True)
    ]
    return best_model, create_literal_df(spark, rows, _CANDIDATE_SCHEMA)


def segment_profiles(model: Segmenter, features: DataFrame) -> DataFrame:
    """Return size, feature means, exact median usage and billing risk per segment, even if empty."""
    ranked = add_window_measures(
        assign_segments(model, features),
        ["segment"],
        ["usage_gb", "customer_id"],
        position=row_number(),
        members=partition_sum(F.lit(1)),
    )
    is_median_row = F.abs(2 * F.col("position") - F.col("members") - 1) <= 1
    has_repeat_failures = F.col("failed_payments") >= REPEAT_FAILURE_THRESHOLD
    segments = create_literal_df(
        features.sparkSession, zip(model.centres), build_schema(segment=LONG)
    )
    profiles = (
        ranked.unionByName(segments, allowMissingColumns=True)
        .groupBy("segment")
        .agg(
            F.count("position").alias("customers"),
            *(F.avg(name).alias(name) for name in FEATURES),
            F.avg(F.when(is_median_row, F.col("usage_gb"))).alias("median_usage_gb"),
            F.avg(has_repeat_failures.cast("int")).alias("repeat_failure_share"),
        )
    )
    share = safe_divide("customers", F.sum("customers").over(Window.partitionBy()))
    return profiles.select(
        "segment", "customers", share.alias("share"), *profiles.columns[2:]
    )


def segment_migration(
    model: Segmenter, features: DataFrame, scores: DataFrame
) -> DataFrame:
    """Count customers by stored and current segment. A null segment means unassigned."""
    previous = scores.select("customer_id", F.col("segment").alias("from_segment"))
    current = assign_segments(model, features).withColumnRenamed(
        "segment", "to_segment"
    )
    from_segment_total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return (
        previous.join(current, "customer_id", "full")
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
        .withColumn("share", F.col("customers") / from_segment_total)
    )


def segment_outliers(
    model: Segmenter, features: DataFrame, percent: int = 1
) -> DataFrame:
    """Return the ``percent`` of each segment's customers farthest from its centroid, rounded up.

    ``main_feature`` names the feature that deviates most from the centroid.
    """
    assigned = (
        model.place(features)
        .select(
            "customer_id",
            "segment",
            "point",
            F.sqrt("squared_distance").alias("distance"),
        )
        .withColumn("farthest", -F.round("distance", 6))
    )
    ranked = add_window_measures(
        assigned,
        ["segment"],
        ["farthest", "customer_id"],
        position=row_number(),
        members=partition_sum(F.lit(1)),
    )
    deviations = F.zip_with(
        "point", model.centre_of(F.col("segment")), lambda x, c: F.abs(x - c)
    )
    max_deviation_index = F.array_position(deviations, F.array_max(deviations)).cast(
        "int"
    )
    return ranked.filter(
        100 * (F.col("position") - 1) < percent * F.col("members")
    ).select(
        "customer_id",
        "segment",
        "position",
        "distance",
        F.element_at(F.lit(list(FEATURES)), max_deviation_index).alias("main_feature"),
    )
