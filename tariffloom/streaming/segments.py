"""Streaming customer segmentation: scoring with a fixed model, and updating the model online."""

from bisect import bisect_left
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tariffloom.functions.instants import to_micros, period_index
from tariffloom.functions.numbers import total
from tariffloom.models.segmenter import Segmenter, assign_segments
from tariffloom.operators.features import build_feature_terms, derive_features_from_sums
from tariffloom.operators.messages import ARRIVAL_ORDER, decode_events
from tariffloom.schemas import (
    CENTROID_SCHEMA,
    DOUBLE,
    FEATURES,
    TIMESTAMP,
    LONG,
    build_schema,
)
from tariffloom.session import create_literal_df, materialize
from tariffloom.sources.state import Table, TableSet
from tariffloom.sources.topic import Topic
from tariffloom.streaming.dedup import (
    PROCESSED_OFFSETS,
    filter_new_messages,
    build_offset_bitmaps,
)
from tariffloom.streaming.runner import Changes, maintain_tables

LIVE_SCORES = Table(
    "live_scores",
    build_schema(
        customer_id=LONG,
        tenure_months=DOUBLE,
        monthly_charge=DOUBLE,
        support_calls=LONG,
        usage_gb=DOUBLE,
        failed_payments=LONG,
        segment=LONG,
    ),
    key=("customer_id",),
)

# ``weight`` is the centroid's effective customer count after time decay, as of ``as_of``.
LIVE_CENTROIDS = Table(
    "live_centres",
    build_schema(CENTROID_SCHEMA, weight=DOUBLE, as_of=TIMESTAMP),
    key=("segment",),
)

# Running sums used to derive each customer's features, as of ``time`` (epoch microseconds).
_FEATURE_SUMS = Table(
    "feature_sums",
    build_schema(
        customer_id=LONG,
        time=LONG,
        tenure_sum=DOUBLE,
        tenure_values=DOUBLE,
        charge_sum=DOUBLE,
        charge_values=DOUBLE,
        support_calls=DOUBLE,
        usage_gb=DOUBLE,
        failed_payments=DOUBLE,
    ),
    key=("customer_id",),
)

# An event-time gap of more than this many steps is treated as clock skew.
_MAX_STEPS_AHEAD = 4


def score_live(
    spark: SparkSession,
    topic: Topic,
    model: Segmenter,
    target: str,
    interval: float | None = None,
) -> StreamingQuery:
    """Keep ``LIVE_SCORES`` up to date, rescoring and upserting only the customers in each batch."""

    def rescore(tables: TableSet, terms: DataFrame) -> dict[Table, DataFrame]:
        sums = materialize(
            _accumulate_feature_sums(
                terms, tables.lookup(_FEATURE_SUMS, terms), F.lit(1)
            )
        )
        scores = assign_segments(
            model, sums.select("customer_id", *derive_features_from_sums())
        )
        return {_FEATURE_SUMS: sums, LIVE_SCORES: scores}

    return _maintain_from_feature_terms(topic.stream(spark), target, rescore, interval)


def adapt_segments(
    spark: SparkSession,
    topic: Topic,
    model: Segmenter,
    target: str,
    half_life: timedelta = timedelta(days=30),
    prior_weight: float = 10.0,
    step: timedelta = timedelta(days=7),
    interval: float | None = None,
) -> StreamingQuery:
    """Update ``LIVE_CENTROIDS`` with streaming k-means so that segments track recent behaviour.

    An event's weight halves after each ``half_life`` of event time, in both the customer features
    and the centroids. For each ``step`` of event time in a batch, active customers are assigned
    to segments by their decayed features, and each centroid moves to the weighted mean of itself
    and its new members. The saved centroids start with a weight of ``prior_weight`` customers.
    Segment ids never change.

    The event-time clock tracks the events around each batch's median. Events with outlier
    timestamps are treated as current, and a batch of only outliers decays the centroids by at
    most a few steps, so clock skew cannot stall updates.
    """
    if min(half_life, step) <= timedelta(0) or prior_weight <= 0:
        raise ValueError(
            "The half-life, the step and the prior weight must be above 0."
        )
    initial_rows = [
        (segment, *centroid, prior_weight, None)
        for segment, centroid in model.centres.items()
    ]
    initial_centroids = create_literal_df(spark, initial_rows, LIVE_CENTROIDS.schema)
    TableSet(spark, target).create_absent({LIVE_CENTROIDS: initial_centroids})
    updater = _StreamingKMeansUpdater(model, half_life, step)
    return _maintain_from_feature_terms(topic.stream(spark), target, updater, interval)


def load_adapted_model(tables: TableSet, base_model: Segmenter) -> Segmenter:
    """Return a model with the current live centroids, ready for saving or scoring."""
    rows = tables.read(LIVE_CENTROIDS).select(*CENTROID_SCHEMA.names).collect()
    centroids = {segment: tuple(centroid) for segment, *centroid in sorted(rows)}
    return Segmenter(centroids, base_model.scaling)


def _maintain_from_feature_terms(
    messages: DataFrame, target: str, compute_changes: Changes, interval: float | None
) -> StreamingQuery:
    """Update tables from readable messages' feature terms, deduplicated by partition and offset."""

    def prepare_batch(tables: TableSet, batch_df: DataFrame) -> DataFrame:
        terms = (term.alias(name) for name, term in build_feature_terms().items())
        event_time = F.unix_micros("event_time").alias("time")
        decoded = decode_events(filter_new_messages(tables, batch_df)).filter(
            "readable"
        )
        return decoded.select(*ARRIVAL_ORDER, "customer_id", event_time, *terms)

    def process_batch(
        tables: TableSet, prepared_df: DataFrame
    ) -> dict[Table, DataFrame]:
        terms = prepared_df.drop(*ARRIVAL_ORDER)
        return {
            **compute_changes(tables, terms),
            PROCESSED_OFFSETS: build_offset_bitmaps(prepared_df),
        }

    return maintain_tables(messages, target, process_batch, interval, prepare_batch)


def _accumulate_feature_sums(
    terms: DataFrame, sums: DataFrame, weight: Column
) -> DataFrame:
    """Return updated, weighted sums and the latest event time for each customer in ``terms``."""
    return (
        terms.withColumn("active", F.col("time"))
        .unionByName(sums, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.max("active").alias("time"),
            *(
                total(F.col(name) * weight).alias(name)
                for name in build_feature_terms()
            ),
        )
        .filter(F.col("time").isNotNull())
    )


@dataclass(frozen=True)
class _StreamingKMeansUpdater:
    """Updates feature sums and centroids from a batch of terms. Times are in microseconds."""

    original: Segmenter
    half_life: timedelta
    step: timedelta

    def __call__(self, tables: TableSet, terms: DataFrame) -> dict[Table, DataFrame]:
        model = load_adapted_model(tables, self.original)
        state_df = tables.read(LIVE_CENTROIDS).select(
            "segment", "weight", F.unix_micros("as_of")
        )
        segments, weights, (clock, *_) = zip(*state_df.collect(), strict=True)
        weights = dict(zip(segments, weights, strict=True))

        sums = tables.lookup(_FEATURE_SUMS, terms)
        step_times = self._step_times(terms, clock)
        event_time = F.col("time")
        half_life = to_micros(self.half_life)
        for step_start, step_end in zip([None, *step_times], step_times, strict=False):
            step_terms = (
                terms if step_start is None else terms.filter(event_time > step_start)
            )
            step_terms = (
                step_terms
                if step_end == step_times[-1]
                else step_terms.filter(event_time <= step_end)
            )
            decay = F.pow(0.5, F.greatest(step_end - event_time, F.lit(0)) / half_life)
            active_sums = materialize(_accumulate_feature_sums(step_terms, sums, decay))
            elapsed = (
                0 if clock is None else min(max(step_end - clock, 0), self._reach())
            )
            decayed_weights = {
                s: weight * 0.5 ** (elapsed / half_life)
                for s, weight in weights.items()
            }
            members = active_sums.select(
                decay.alias("weight"), *derive_features_from_sums()
            )
            (model, weights), clock = (
                _update_centroids(model, decayed_weights, members),
                step_end,
            )
            inactive_sums = sums.join(active_sums, "customer_id", "left_anti")
            sums = materialize(
                active_sums.withColumn("time", F.lit(step_end)).unionByName(
                    inactive_sums
                )
            )

        rows = [
            (segment, *centroid, weights[segment])
            for segment, centroid in model.centres.items()
        ]
        centroids = create_literal_df(
            tables.spark, rows, build_schema(CENTROID_SCHEMA, weight=DOUBLE)
        )
        as_of = F.timestamp_micros(F.lit(clock))
        return {
            _FEATURE_SUMS: sums,
            LIVE_CENTROIDS: centroids.withColumn("as_of", as_of),
        }

    def _reach(self) -> int:
        return _MAX_STEPS_AHEAD * to_micros(self.step)

    def _step_times(self, terms: DataFrame, clock: int | None) -> list[int]:
        """Return the latest event time per period around the batch median, excluding outliers."""
        period = period_index(F.timestamp_micros("time"), self.step)
        periods = sorted(
            terms.groupBy(period).agg(F.max("time"), F.count("*")).collect()
        )
        _, times, counts = zip(*periods, strict=True)
        first = last = bisect_left(list(accumulate(counts)), sum(counts) / 2)
        while first > 0 and times[first] - times[first - 1] <= self._reach():
            first -= 1
        while last + 1 < len(times) and times[last + 1] - times[last] <= self._reach():
            last += 1
        if clock is None or clock - times[last] > self._reach():
            return list(times[first : last + 1])
        return [time for time in times[first : last + 1] if time > clock] or [clock]


def _update_centroids(
    model: Segmenter, weights: dict[int, float], members: DataFrame
) -> tuple[Segmenter, dict[int, float]]:
    """Run one k-means step: move each centroid to the weighted mean of itself and its members."""
    weight = F.col("weight")
    sum_exprs = (
        F.sum(F.col("point")[index] * weight) for index in range(len(FEATURES))
    )
    segment_totals = (
        model.place(members)
        .filter(weight > 0)
        .groupBy("segment")
        .agg(F.sum(weight), *sum_exprs)
    )
    centroids, weights = dict(model.centres), dict(weights)
    for segment, added_weight, *weighted_sums in segment_totals.collect():
        old_weight, weights[segment] = weights[segment], weights[segment] + added_weight
        pairs = zip(centroids[segment], weighted_sums, strict=True)
        centroids[segment] = tuple(
            (value * old_weight + weighted_sum) / weights[segment]
            for value, weighted_sum in pairs
        )
    return replace(model, centres=centroids), weights
