"""Approximate aggregates from mergeable, bounded-size sketches. Replays are not deduplicated."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.instants import utc_date, utc_month
from tariffloom.operators.deliveries import filter_events_by_type

ACTIVE_WINDOW_DAYS = (1, 7, 30)
USAGE_QUANTILES = {"p50_gb": 0.5, "p90_gb": 0.9, "p99_gb": 0.99}

# 2^14 HyperLogLog registers: at most 16 KB per day, with a standard error of 0.8%.
_HLL_PRECISION = 14

# A frequent-items sketch with m counters has a count error of at most 3.5/m of all rows.
_COUNTERS_PER_HOT_CUSTOMER = 40


def build_daily_customer_sketches(history: DataFrame) -> DataFrame:
    """Compute the exact event count and an HLL sketch of distinct customers per UTC event date."""
    return history.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("customer_id", _HLL_PRECISION).alias("customers"),
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over trailing 1, 7 and 30-day windows from daily sketches."""
    age_days = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.lit(list(range(max(ACTIVE_WINDOW_DAYS)))))
    )
    merged_sketches = {
        f"active_{days}d": F.hll_union_agg(F.when(age_days < days, F.col("customers")))
        for days in ACTIVE_WINDOW_DAYS
    }
    return (
        exploded.groupBy(F.date_add("event_date", age_days).alias("event_date"))
        .agg(
            F.sum(F.when(age_days == 0, F.col("events"))).alias("events"),
            *(
                F.hll_sketch_estimate(sketch).alias(name)
                for name, sketch in merged_sketches.items()
            ),
        )
        .filter(F.col("events").isNotNull())
    )


def estimate_usage_quantiles(
    history: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and upper quantiles of GB per usage event, by month and internet service."""
    quantiles = F.percentile_approx(
        "payload.data_gb", list(USAGE_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        filter_events_by_type(history, "usage")
        .filter(F.col("payload.data_gb").isNotNull())
        .groupBy(utc_month("event_time").alias("month"), "customer.internet_service")
        .agg(
            F.count("*").alias("events"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(USAGE_QUANTILES)
            ),
        )
    )


def find_hot_customers(history: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers with at least ``min_share`` of all events, in one pass and bounded memory.

    The estimation error is under 10% of the threshold. Filtering at 75% of the threshold
    therefore includes every customer above the threshold and none below half of it.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"The share must be above 0 and at most 1, not {min_share}.")
    k, num_counters = (
        math.ceil(n / min_share) for n in (2, _COUNTERS_PER_HOT_CUSTOMER)
    )
    top_k = F.call_function(
        "approx_top_k", F.col("customer_id"), F.lit(k), F.lit(num_counters)
    )
    return (
        history.agg(top_k.alias("top"), F.count("*").alias("total_events"))
        .select(
            F.inline("top").alias("customer_id", "estimated_events"), "total_events"
        )
        .filter(F.col("estimated_events") >= 0.75 * min_share * F.col("total_events"))
    )
