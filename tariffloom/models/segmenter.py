"""K-means customer segmentation: training, saving, loading and scoring.

A fitted model is a small set of centroids. Scoring compiles them into one column expression,
which needs no join or shuffle and works on both batch and streaming DataFrames.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tariffloom.operators.features import build_feature_vector
from tariffloom.schemas import CENTROID_SCHEMA, DOUBLE, FEATURES, STRING, build_schema
from tariffloom.session import cached, create_literal_df
from tariffloom.sources import files
from tariffloom.sources.tables import read_parquet

# K-means defaults: number of segments, random seed and stopping criteria.
DEFAULT_NUM_SEGMENTS = 4
SEED = 42
MAX_ITERATIONS = 20
TOLERANCE = 1e-4

# The segment count is capped because scoring compiles all centroids into one expression.
MAX_SEGMENTS = 256

Point = tuple[float, ...]

_SAVED_MODEL_SCHEMA = build_schema(
    CENTROID_SCHEMA,
    feature_order=ArrayType(STRING),
    means=ArrayType(DOUBLE),
    deviations=ArrayType(DOUBLE),
)
_CUSTOMERS_PER_TASK = 500_000
_MIN_TRAINING_TASKS = 4


@dataclass(frozen=True)
class Scaling:
    """Log-transforms each feature with ``ln(1 + max(x, 0))``, then standardizes it to a z-score."""

    means: Point
    deviations: Point

    @classmethod
    def fit(cls, features: DataFrame) -> "Scaling":
        """Compute the means and sample standard deviations of the log-transformed features."""
        means = F.array(
            *(F.coalesce(F.avg(value), F.lit(0.0)) for value in cls._damped())
        )
        stddevs = F.array(
            *(
                F.when(F.min(x) < F.max(x), F.stddev_samp(x)).otherwise(0.0)
                for x in cls._damped()
            )
        )
        return cls(*map(tuple, features.agg(means, stddevs).first()))

    def vector(self) -> Column:
        """Return the scaled features as an array column. Constant features scale to 0."""
        feature_stats = zip(self._damped(), self.means, self.deviations, strict=True)
        z_scores = (
            (value - mean) / stddev if stddev else F.lit(0.0)
            for value, mean, stddev in feature_stats
        )
        return F.array(*z_scores)

    @staticmethod
    def _damped() -> list[Column]:
        return [F.log1p(F.greatest(F.col(name), F.lit(0.0))) for name in FEATURES]


@dataclass(frozen=True)
class Segmenter:
    """Centroids by segment id, in feature order, and the optional scaling used to fit them."""

    centres: Mapping[int, Point]
    scaling: Scaling | None = None

    def place(self, features: DataFrame) -> DataFrame:
        """Add each row's feature vector (``point``), nearest ``segment`` and ``squared_distance``.

        Ties are broken by the lowest segment id.
        """
        candidates = ", ".join(
            f"struct({squared_distance_sql(centroid)} AS squared_distance, {segment}L AS segment)"
            for segment, centroid in self.centres.items()
        )
        return (
            _with_point(features, self.scaling)
            .selectExpr("*", f"array_min(array({candidates})) AS nearest")
            .select("*", "nearest.*")
            .drop("nearest")
        )

    def centre_of(self, segment: Column) -> Column:
        """Return the centroid of a segment as an array column."""
        entries = ", ".join(
            f"{segment_id}L, array({', '.join(map(double_sql, centroid))})"
            for segment_id, centroid in self.centres.items()
        )
        return F.expr(f"map({entries})")[segment]


def double_sql(value: float) -> str:
    """Format a double as a SQL literal without losing precision."""
    return f"double('{float(value)!r}')"


def squared_distance_sql(centroid: Sequence[float]) -> str:
    """Build SQL for the squared Euclidean distance from the ``point`` column to ``centroid``."""
    diffs = (
        f"(point[{index}] - {double_sql(value)})"
        for index, value in enumerate(centroid)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def mean_point() -> Column:
    """Return an aggregate expression for the element-wise mean of the ``point`` column."""
    return F.expr(
        f"array({', '.join(f'avg(point[{i}])' for i in range(len(FEATURES)))})"
    )


def _with_point(features: DataFrame, scaling: Scaling | None) -> DataFrame:
    return features.withColumn(
        "point", scaling.vector() if scaling else build_feature_vector()
    )


def assign_segments(model: Segmenter, features: DataFrame) -> DataFrame:
    """Add each customer's ``segment`` without refitting the model."""
    return model.place(features).drop("point", "squared_distance")


@contextmanager
def training_set(features: DataFrame, at_least: int = 0) -> Iterator[DataFrame]:
    """Repartition and cache features for training; raise if there are fewer than ``at_least`` rows.

    MLlib samples initial centroids per partition, so a seed alone does not make a fit reproducible.
    This partitioning depends only on the customers, not on the input files or the cluster.
    """
    num_customers = features.count()
    if num_customers < at_least:
        raise ValueError(
            f"Cannot fit {at_least} segments to {num_customers} customers."
        )
    num_tasks = max(_MIN_TRAINING_TASKS, math.ceil(num_customers / _CUSTOMERS_PER_TASK))
    partitioned = features.repartition(num_tasks, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    with cached(partitioned):
        yield partitioned


def train_segmenter(
    features: DataFrame,
    k: int = DEFAULT_NUM_SEGMENTS,
    seed: int = SEED,
    scaled: bool = False,
) -> Segmenter:
    """Fit ``k`` segments to customer features, optionally applying :class:`Scaling` first."""
    with training_set(features, at_least=k) as customers:
        return fit_centres(
            customers, k, seed, Scaling.fit(customers) if scaled else None
        )


def fit_centres(
    customers: DataFrame, k: int, seed: int, scaling: Scaling | None = None
) -> Segmenter:
    """Run k-means on a :func:`training_set`.

    An extreme outlier dominates the sampling probability of an initialization step, so MLlib's
    default of two steps can yield fewer than ``k`` centroids. One step per centroid avoids this.
    """
    if k > MAX_SEGMENTS:
        raise ValueError(f"A segmenter has at most {MAX_SEGMENTS} segments, not {k}.")
    vectors = _with_point(customers, scaling).select(
        array_to_vector("point").alias("features")
    )
    fitted = KMeans(
        k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE, initSteps=k
    ).fit(vectors)
    clusters = zip(fitted.clusterCenters(), fitted.summary.clusterSizes, strict=False)
    centroids = [tuple(map(float, centroid)) for centroid, size in clusters if size]
    model = Segmenter(dict(enumerate(centroids)), scaling)

    # Reinitialize each empty cluster at the point farthest from its nearest centroid.
    while len(model.centres) < k:
        farthest = (
            model.place(customers)
            .orderBy(F.desc("squared_distance"), "customer_id")
            .first()
        )
        if math.sqrt(farthest.squared_distance) <= 1e-12 * math.hypot(*farthest.point):
            break
        model = replace(
            model, centres={**model.centres, len(model.centres): tuple(farthest.point)}
        )
    return model


def refine_segmenter(
    model: Segmenter, features: DataFrame
) -> tuple[Segmenter, dict[int, int], int]:
    """Warm-start k-means from the model's centroids so that segment ids stay stable.

    Returns the refined model, the segment sizes in the last iteration, and the iteration count.
    MLlib's DataFrame API does not accept initial centroids, so each iteration runs as a single
    aggregation that returns one row per segment.
    """
    iterations, converged = 0, False
    with training_set(features) as customers:
        while iterations < MAX_ITERATIONS and not converged:
            assigned = model.place(customers)
            stats = (
                assigned.groupBy("segment").agg(F.count("*"), mean_point()).collect()
            )
            means = {segment: tuple(mean) for segment, _, mean in stats}
            converged = all(
                math.dist(means[s], model.centres[s]) <= TOLERANCE for s in means
            )
            model = replace(model, centres={**model.centres, **means})
            iterations += 1
    return model, {segment: size for segment, size, _ in stats}, iterations


def save_model(
    spark: SparkSession, model: Segmenter, path: str, overwrite: bool = True
) -> None:
    """Save the model as a Parquet table of centroids, with its feature order and scaling."""
    scaling = (
        (model.scaling.means, model.scaling.deviations)
        if model.scaling
        else (None, None)
    )
    rows = [
        (segment, *centroid, FEATURES, *scaling)
        for segment, centroid in model.centres.items()
    ]
    model_df = create_literal_df(spark, rows, _SAVED_MODEL_SCHEMA).coalesce(1)
    model_df.write.parquet(path, mode="overwrite" if overwrite else "error")


def load_model(spark: SparkSession, path: str) -> Segmenter:
    """Load a model from a centroid table or an MLlib pipeline of VectorAssembler and KMeans."""
    if files.exists(spark, f"{path}/stages"):
        assembler, kmeans = PipelineModel.load(path).stages
        indices = [assembler.getInputCols().index(name) for name in FEATURES]
        centroids = (
            tuple(map(float, centroid[indices])) for centroid in kmeans.clusterCenters()
        )
        return Segmenter(dict(enumerate(centroids)))

    rows = (
        read_parquet(spark, path, _SAVED_MODEL_SCHEMA)
        .orderBy("segment")
        .take(MAX_SEGMENTS + 1)
    )
    if not 1 <= len(rows) <= MAX_SEGMENTS:
        raise ValueError(
            f"The model at {path} must have from 1 to {MAX_SEGMENTS} centres."
        )
    first_row = rows[0]
    if tuple(first_row.feature_order or FEATURES) != FEATURES:
        raise ValueError(
            f"The model at {path} was fitted on {first_row.feature_order}."
        )
    return Segmenter(
        {row.segment: tuple(row[name] for name in FEATURES) for row in rows},
        (
            Scaling(tuple(first_row.means), tuple(first_row.deviations))
            if first_row.means
            else None
        ),
    )
