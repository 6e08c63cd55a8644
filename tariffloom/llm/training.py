"""Size-limited training samples for classifiers, and model persistence."""

from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffloom.llm.arrays import from_bytes, to_bytes
from tariffloom.sources import files

MAX_CLASSES = 256


@dataclass(frozen=True)
class TrainingSample:
    """Full ``texts``, deterministically shuffled, with their class indices in ``targets``.

    ``classes`` holds the labels in ascending order, and ``totals`` their row counts before sampling.
    """

    texts: pa.Array
    targets: np.ndarray
    classes: list
    totals: np.ndarray


def balanced_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> TrainingSample:
    """Sample up to ``max_rows`` texts and ``max_bytes`` in total, as class-balanced as possible.

    ``labels`` has ``doc_id`` and ``label``. Rows are sampled by a hash of the id, so the result is
    independent of partitioning. Null ids and labels are ignored, null texts are treated as empty,
    and texts are deduplicated within each class. Texts larger than a tenth of ``max_bytes`` are
    skipped, never truncated.
    """
    labels = labels.select("doc_id", "label").dropna().distinct()
    class_counts = dict(
        labels.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"A classifier can tell at most {MAX_CLASSES} labels apart.")
    if not class_counts:
        return TrainingSample(
            pa.array([], pa.string()), np.zeros(0, int), [], np.zeros(0, int)
        )

    # Order rows by approximate rank within their class, so the first rows cover classes evenly.
    target = F.array_position(F.lit(list(class_counts)), F.col("label")) - 1
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
    approx_rank = uniform_hash * F.lit(list(class_counts.values()))[target]
    sampled_labels = (
        labels.select("doc_id", target.alias("target"), approx_rank.alias("turn"))
        .filter(F.col("turn") < 2 * max_rows)
        .orderBy("turn", "doc_id", "target")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rank_window = Window.orderBy("turn", "target")
    sample = (
        texts.filter(F.octet_length("text") <= max_bytes // 10)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "target", "turn")
        .agg(F.min("text").alias("text"))
        .groupBy("text", "target")
        .agg(F.min("turn").alias("turn"))
        .withColumn("bytes", F.sum(F.octet_length("text")).over(rank_window))
        .filter(F.col("bytes") <= max_bytes)
        .toArrow()
    )
    texts = sample["text"].combine_chunks()
    targets = sample["target"].to_numpy()
    return TrainingSample(
        texts, targets, list(class_counts), np.array(list(class_counts.values()))
    )


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Write a quality or language model to a new file on any filesystem accessible to Spark."""
    files.create_file(spark, path, to_bytes(model))


def load_model(spark: SparkSession, model_class: type, path: str) -> Any:
    """Load a ``model_class`` instance written by :func:`save_model`."""
    return from_bytes(model_class, files.read_bytes(spark, path))
