"""Customer activity over time: sessionization, alert level changes and event correlation.

Each operator incrementally updates a previous result with new events, so streaming jobs can apply
it per micro-batch. With an empty previous result, it is equivalent to the batch computation.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffloom.functions.instants import to_micros, micros_between, period_index
from tariffloom.functions.numbers import safe_divide, total
from tariffloom.operators.joins import prefilter_by_keys, salted_join
from tariffloom.operators.operations import alert_level
from tariffloom.operators.running import (
    add_window_measures,
    cumulative_sum,
    previous_non_null,
)
from tariffloom.session import materialize

SESSION_GAP = timedelta(minutes=30)
CALL_WINDOW = timedelta(hours=72)


def _aggregate_spans(spans: DataFrame, *group_cols: str) -> DataFrame:
    return spans.groupBy("customer_id", *group_cols).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(total(name).alias(name) for name in ("events", "data_gb", "minutes")),
    )


def aggregate_usage_bursts(usage: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate usage events per customer into tumbling windows of length ``gap``.

    Events in the same window always belong to the same session. Each customer has at most one row
    per window, so sessionization partitions are bounded by the time range, not by event volume.
    """
    event_spans = usage.withColumns(
        {
            "period": period_index("event_time", gap),
            "started_at": F.col("event_time"),
            "ended_at": F.col("event_time"),
            "events": F.lit(1),
        }
    )
    return _aggregate_spans(event_spans, "period").drop("period")


def merge_sessions(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each customer's usage bursts and existing sessions that are at most ``gap`` apart."""
    window = Window.partitionBy("customer_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = micros_between(previous_end, "started_at")
    sessionized = spans.withColumn("opens", idle_micros > to_micros(gap)).withColumn(
        "session", F.count_if("opens").over(window)
    )
    return _aggregate_spans(sessionized, "session").drop("session")


def payment_window_counts(payments: DataFrame, days: int = 7) -> DataFrame:
    """Count payments and failures per contract type in sliding windows of ``days`` days.

    A window starts at every UTC midnight. Payments are pre-aggregated by day, so only the daily
    totals are replicated across windows, not the individual rows.
    """
    day = F.window("event_time", "1 day").start.alias("day")
    daily = payments.groupBy(day, "contract_type").agg(
        F.count("*").alias("payments"), F.count_if("failed").alias("failed_payments")
    )
    window = F.window("day", f"{days} days", "1 day")
    windowed = daily.select(
        window.start.alias("window_start"), window.end.alias("window_end"), "*"
    )
    return merge_window_counts(windowed)


def merge_window_counts(counts: DataFrame) -> DataFrame:
    """Sum the counts by window and contract type, and compute the failure rate."""
    return (
        counts.groupBy("window_start", "window_end", "contract_type")
        .agg(*(F.sum(name).alias(name) for name in ("payments", "failed_payments")))
        .withColumn("failure_rate", safe_divide("failed_payments", "payments"))
    )


def select_alert_level_events(events: DataFrame, state: DataFrame) -> DataFrame:
    """Select at least the failures in ``events`` and the event after each customer's first failure.

    No other event can change an alert level, so :func:`alert_level_changes` needs only these.
    Filtering by customer and ``seq`` avoids shuffling the ids and timestamps of other events.
    Events with the same key are kept together, and those with a null in either column are
    always kept.
    """
    keys = ["customer_id", "seq"]
    failed = F.col("failed")
    seq = F.col("seq")
    failed_or_null_key = materialize(
        _union_with_state(events, state)
        .filter(failed | F.isnull("customer_id") | seq.isNull())
        .select(*keys, "is_new", "failed")
    )
    failures = failed_or_null_key.filter(failed)
    first_failures = failures.groupBy("customer_id").agg(
        F.min(seq).alias("failed_at"),
        F.bool_or(~F.col("is_new") | seq.isNull()).alias("before_any_seq"),
    )
    candidate_keys = prefilter_by_keys(events.select(*keys), failures, ["customer_id"])
    next_keys = (
        salted_join(candidate_keys, first_failures, "customer_id", "seq", "inner")
        .filter(F.col("before_any_seq") | (F.col("failed_at") < seq))
        .groupBy("customer_id")
        .agg(F.min(seq).alias("seq"))
    )
    return prefilter_by_keys(
        events, failed_or_null_key.select(*keys).unionByName(next_keys), keys
    )


def get_latest_non_failures(events: DataFrame) -> DataFrame:
    """Return the ``seq`` of each customer's latest non-failure event, without its id or timestamp.

    Together with :func:`select_alert_level_events`, this is all :func:`continued_standings` needs.
    If a failure has the same ``seq``, this row sorts first, so the full event rows break the tie.
    """
    non_failures = events.filter(~F.col("failed"))
    latest = non_failures.groupBy("customer_id").agg(F.max("seq").alias("seq"))
    return latest.withColumn("failed", F.lit(False))


def alert_level_changes(events: DataFrame, state: DataFrame) -> DataFrame:
    """Filter deduplicated ``events`` to those that change their customer's alert level.

    Both inputs have ``customer_id``, ``seq`` and ``failed``. Each ``state`` row summarizes a
    customer's prior events: it holds the latest one and the total number of ``failures``.
    """
    failed = F.col("failed")
    cumulative_failures = F.col("failures_so_far")
    timeline = add_window_measures(
        _union_with_state(events, state),
        ["customer_id"],
        ["is_new", "seq", "event_time", "event_id"],
        failures_so_far=cumulative_sum(F.col("failures")),
        previous_failed=previous_non_null(failed),
    )
    old_level = alert_level(
        cumulative_failures - F.col("failures"), F.col("previous_failed")
    )
    new_level = alert_level(cumulative_failures, failed)
    return timeline.filter(F.col("is_new") & (old_level != new_level)).select(
        "event_id",
        "seq",
        "customer_id",
        "event_time",
        new_level.alias("alert_level"),
        cumulative_failures.cast("int").alias("failed_payments"),
    )


def continued_standings(events: DataFrame, state: DataFrame) -> DataFrame:
    """Apply ``events`` to ``state`` and return the updated state of the affected customers."""
    sort_key = F.struct("is_new", "seq", "event_time", "event_id")
    return (
        _union_with_state(events, state)
        .groupBy("customer_id")
        .agg(
            F.max_by("seq", sort_key).alias("seq"),
            F.max_by("failed", sort_key).alias("failed"),
            F.sum("failures").alias("failures"),
            F.bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )


def _union_with_state(events: DataFrame, state: DataFrame) -> DataFrame:
    updates = events.withColumns(
        {"failures": F.col("failed").cast("long"), "is_new": F.lit(True)}
    )
    return updates.unionByName(
        state.withColumn("is_new", F.lit(False)), allowMissingColumns=True
    )


def calls_after_failure(
    new_events: DataFrame, prior_events: DataFrame, lookback: timedelta = CALL_WINDOW
) -> DataFrame:
    """As-of join support calls to the customer's latest failed payment within ``lookback``.

    Both inputs contain calls and failures, distinguished by ``is_call``. A match is returned only
    if its call or failure is in ``new_events``. Using a window over a single timeline avoids
    pairing every call with every failure.
    """
    timeline = new_events.withColumn("is_new", F.lit(True)).unionByName(
        prior_events.withColumn("is_new", F.lit(False))
    )
    is_call = F.col("is_call")
    # Calls sort after failures with the same timestamp, so those failures count as preceding them.
    matched = add_window_measures(
        timeline,
        ["customer_id"],
        ["event_time", "is_call", "seq", "event_id"],
        failure=previous_non_null(
            F.when(~is_call, F.struct("event_id", "event_time", "is_new"))
        ),
    )
    in_window = micros_between("failure.event_time", "event_time") <= to_micros(
        lookback
    )
    return matched.filter(
        is_call & in_window & (F.col("is_new") | F.col("failure.is_new"))
    ).select(
        F.col("event_id").alias("call_event_id"),
        "customer_id",
        F.col("event_time").alias("called_at"),
        "reason",
        F.col("failure.event_id").alias("failure_event_id"),
        F.col("failure.event_time").alias("failed_at"),
    )
