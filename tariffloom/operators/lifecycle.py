"""Customer retention, plan change and support metrics, computed from deduplicated events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffloom.functions.events import is_event_type
from tariffloom.functions.instants import (
    to_micros,
    micros_between,
    shift_timestamp,
    utc_date,
    utc_month,
)
from tariffloom.functions.numbers import round_to_cents
from tariffloom.operators.deliveries import deduplicate_deliveries
from tariffloom.operators.running import (
    add_window_measures,
    partition_sum,
    cumulative_sum,
)
from tariffloom.schemas import MONEY_TOTAL
from tariffloom.session import materialize

# The known support call reasons. Anything else is reported as "other".
SUPPORT_REASONS = ("billing", "network", "upgrade", "technical")


def compute_cohort_retention(history: DataFrame) -> DataFrame:
    """Compute the share of each cohort that is active in later months.

    A customer's cohort is the month and contract type of their earliest event. Both windows run
    over monthly aggregates, so each partition has at most one row per month.
    """
    events = deduplicate_deliveries(
        history, "customer_id", "event_time", "seq", "customer.contract_type"
    )
    active_months = events.groupBy(
        "customer_id", utc_month("event_time").alias("month")
    ).agg(
        F.min_by("contract_type", F.struct("event_time", "seq")).alias("contract_type")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    cohort_activity = active_months.select(
        F.first("month").over(customer_window).alias("cohort_month"),
        F.first("contract_type").over(customer_window).alias("contract_type"),
        "month",
    )
    cohort_cols = ("cohort_month", "contract_type")
    cohort_size = F.first("active").over(
        Window.partitionBy(*cohort_cols).orderBy("month")
    )
    start, current = (
        F.year(name) * 12 + F.month(name) for name in ("cohort_month", "month")
    )
    return (
        cohort_activity.groupBy(*cohort_cols, "month")
        .agg(F.count("*").alias("active"))
        .select(
            *cohort_cols,
            (current - start).alias("months_since"),
            cohort_size.alias("cohort_size"),
            F.col("active").alias("active_customers"),
            (F.col("active") / cohort_size).alias("retention"),
        )
    )


def build_plan_change_matrix(history: DataFrame) -> DataFrame:
    """Count plan transitions, with each one's share of all changes from the same plan."""
    changes = deduplicate_deliveries(
        history,
        "customer_id",
        "payload.from_plan",
        "payload.to_plan",
        "customer.tenure_months",
        where=is_event_type("plan_change"),
    )
    transitions = changes.groupBy("from_plan", "to_plan").agg(
        F.count("*").alias("changes"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg("tenure_months").alias("mean_tenure_months"),
    )
    share = F.col("changes") / F.sum("changes").over(Window.partitionBy("from_plan"))
    return transitions.select(
        "from_plan",
        "to_plan",
        "changes",
        "customers",
        share.alias("share"),
        "mean_tenure_months",
    )


def compute_usage_around_plan_change(
    history: DataFrame, span: timedelta = timedelta(days=30)
) -> DataFrame:
    """Total usage events and data in the ``span`` before and after each change to another plan.

    A range join would pair each change with all nearby usage. Instead, this samples the customer's
    cumulative usage at the change and one ``span`` either side of it, and takes the differences.
    """
    is_plan_change = is_event_type("plan_change") & (
        F.col("payload.from_plan") != F.col("payload.to_plan")
    )
    change = F.struct(
        "event_id",
        F.col("event_time").alias("changed_at"),
        "payload.from_plan",
        "payload.to_plan",
    )
    events = deduplicate_deliveries(
        history,
        "customer_id",
        "event_time",
        "seq",
        is_event_type("usage").alias("is_usage"),
        F.when(is_event_type("usage"), round_to_cents("payload.data_gb")).alias("gb"),
        F.when(is_plan_change, change).alias("change"),
        where=is_event_type("usage") | is_plan_change,
    )
    is_usage, step = F.col("is_usage"), F.col("step")
    steps = F.when(is_usage, F.lit([0])).otherwise(F.lit([-1, 0, 1]))
    sample_time = F.coalesce(
        *(
            F.when(step == n, shift_timestamp("event_time", n * span))
            for n in (0, -1, 1)
        )
    )
    # Samples sort before usage at the same timestamp, so periods are half-open: [start, end).
    samples = add_window_measures(
        events.withColumn("step", F.explode(steps)).withColumn(
            "event_time", sample_time
        ),
        ["customer_id"],
        ["event_time", "is_usage", "seq"],
        events_so_far=cumulative_sum(is_usage.cast("int")),
        gb_so_far=cumulative_sum(F.col("gb")),
    ).filter(~is_usage)

    def compute_delta(measure: str, start: int) -> Column:
        earlier, later = (
            F.max(F.when(step == n, F.col(measure))) for n in (start, start + 1)
        )
        return later - earlier

    return samples.groupBy(
        "change.event_id",
        "customer_id",
        "change.changed_at",
        "change.from_plan",
        "change.to_plan",
    ).agg(
        compute_delta("events_so_far", -1).alias("events_before"),
        compute_delta("events_so_far", 0).alias("events_after"),
        compute_delta("gb_so_far", -1).cast(MONEY_TOTAL).alias("gb_before"),
        compute_delta("gb_so_far", 0).cast(MONEY_TOTAL).alias("gb_after"),
    )


def compute_support_load(
    history: DataFrame, repeat_within: timedelta = timedelta(days=7)
) -> DataFrame:
    """Aggregate support calls, callers, resolution times and repeat calls by month and reason."""
    if repeat_within < timedelta(days=1):
        raise ValueError("Repeat calls are counted within one day or more.")
    reason = F.lower(F.trim("payload.reason"))
    calls = materialize(
        deduplicate_deliveries(
            history,
            utc_month("event_time").alias("month"),
            F.when(reason.isin(*SUPPORT_REASONS), reason)
            .otherwise("other")
            .alias("reason"),
            "customer_id",
            "event_time",
            F.col("payload.resolution_minutes").alias("minutes"),
            where=is_event_type("support_call"),
        )
    )
    counts = _count_calls(calls, repeat_within)
    resolution_stats = _compute_resolution_stats(calls)
    return counts.join(resolution_stats, ["month", "reason"], "left").select(
        "month",
        "reason",
        "calls",
        "customers",
        "mean_minutes",
        "p90_minutes",
        "repeat_calls",
    )


def _count_calls(calls: DataFrame, repeat_within: timedelta) -> DataFrame:
    """Count calls, callers and repeat calls by month and reason.

    For a given customer and reason, every call after the first of the day is a repeat, so the
    window needs only one row per day.
    """
    daily_calls = calls.groupBy(
        "customer_id", "reason", "month", utc_date("event_time")
    ).agg(
        F.count("*").alias("calls"),
        F.min("event_time").alias("first_call"),
        F.max("event_time").alias("last_call"),
    )
    call_window = Window.partitionBy("customer_id", "reason").orderBy("first_call")
    gap_micros = micros_between(F.lag("last_call").over(call_window), "first_call")
    repeats = F.col("calls") - F.when(
        gap_micros <= to_micros(repeat_within), 0
    ).otherwise(1)
    return (
        daily_calls.withColumn("repeats", repeats)
        .groupBy("month", "reason")
        .agg(
            F.sum("calls").alias("calls"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("repeats").alias("repeat_calls"),
        )
    )


def _compute_resolution_stats(calls: DataFrame) -> DataFrame:
    """Compute the mean and exact 90th percentile of resolution minutes from a histogram."""
    count, minutes = F.col("count"), F.col("minutes")
    histogram = add_window_measures(
        calls.filter(minutes.isNotNull()).groupBy("month", "reason", "minutes").count(),
        ["month", "reason"],
        ["minutes"],
        at_or_below=cumulative_sum(count),
        timed=partition_sum(count),
    )
    at_or_above_p90 = 10 * F.col("at_or_below") >= 9 * F.col("timed")
    return histogram.groupBy("month", "reason").agg(
        (F.sum(minutes.cast("double") * count) / F.sum(count)).alias("mean_minutes"),
        F.min(F.when(at_or_above_p90, minutes)).alias("p90_minutes"),
    )
