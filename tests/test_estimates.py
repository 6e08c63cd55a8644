"""Tests for sketch accuracy against exact results, and for risk model features."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from tariffloom.models import risk
from tariffloom.operators import sketches
from tests import odd_rows
from tests.builders import at, delivery, event_id, frame
from tests.compare import collect_by_key, collect_rows

FIRST_DELIVERIES = list(
    {event["event_id"]: event for event in reversed(odd_rows.HISTORY)}.values()
)


@pytest.fixture(scope="module")
def crowd(spark):
    """Return events with high enough cardinality to force every sketch to approximate."""
    return spark.range(120_000, numPartitions=6).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 = 1 THEN -2 WHEN id % 61 = 2 THEN -3"
        " WHEN id % 250 = 4 THEN -4 ELSE id % 50021 END AS customer_id",
        "timestamp_seconds(1767225600 + id * 30 + if(id > 60000, 864000, 0)) AS event_time",
        "'usage' AS event_type",
        "struct(if(id % 2 = 0, 'DSL', null) AS internet_service) AS customer",
        "struct(if(id % 9 = 0, null, pmod(hash(id), 100000) / 1e3 - 5) AS data_gb) AS payload",
    )


@pytest.fixture(params=["crowd", "odd rows"])
def history(request, spark, crowd):
    return crowd if request.param == "crowd" else frame(spark, odd_rows.HISTORY)


def area_under_roc(rows: list[dict], label_col: str, score_col: str) -> float:
    positive_scores = np.array([row[score_col] for row in rows if row[label_col]])
    negative_scores = np.array([row[score_col] for row in rows if not row[label_col]])
    return (np.sign(positive_scores[:, None] - negative_scores[None]).mean() + 1) / 2


def test_active_customer_estimates_are_within_five_percent(history):
    customers_by_day = defaultdict(list)
    for event in collect_rows(history.select("event_time", "customer_id")):
        customers_by_day[event["event_time"].date()].append(event["customer_id"])
    daily_sketches_df = sketches.build_daily_customer_sketches(history)
    estimates = collect_by_key(
        sketches.estimate_active_customers(daily_sketches_df), "event_date"
    )

    assert estimates.keys() == customers_by_day.keys()
    for day, row in estimates.items():
        assert row["events"] == len(customers_by_day[day])
        for window_days in sketches.ACTIVE_WINDOW_DAYS:
            daily_ids = (
                customers_by_day.get(day - timedelta(days=lag), ())
                for lag in range(window_days)
            )
            exact_count = len(set().union(*daily_ids))
            assert row[f"active_{window_days}d"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_usage_quantile_rank_error_is_within_half_a_percent(history):
    groups = defaultdict(list)
    for event in collect_rows(history):
        if event["event_type"] == "usage" and event["payload"]["data_gb"] is not None:
            month = event["event_time"].date().replace(day=1)
            groups[month, event["customer"]["internet_service"]].append(
                event["payload"]["data_gb"]
            )
    estimates = collect_rows(sketches.estimate_usage_quantiles(history))

    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(groups[row["month"], row["internet_service"]])
        assert row["events"] == len(values)
        for name, quantile in sketches.USAGE_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            assert (
                row[name]
                in values[min_rank - 1 : math.ceil((quantile + 0.005) * len(values))]
            )


def test_finds_all_hot_customers_with_counts_within_error_bound(history):
    counts = Counter(
        event["customer_id"] for event in collect_rows(history.select("customer_id"))
    )
    hot_customers = collect_by_key(sketches.find_hot_customers(history), "customer_id")

    threshold = counts.total() / 100
    assert {
        customer for customer, count in counts.items() if count >= threshold
    } <= hot_customers.keys()
    for customer, row in hot_customers.items():
        assert counts[customer] >= threshold / 2
        assert row["estimated_events"] == pytest.approx(
            counts[customer], abs=threshold / 2
        )
        assert row["total_events"] == counts.total()


def test_payment_features_use_only_strictly_earlier_outcomes(spark):
    history = [
        delivery(1, "payment", time=at(days=2), status="failed"),
        delivery(2, "payment", time=at(days=2), status="failed"),
        delivery(3, "payment", time=at(days=3), status="paid"),
        delivery(4, "payment", time=at(days=1), status="paid"),
    ]
    examples = collect_by_key(
        risk.build_payment_examples(frame(spark, history)), "event_id"
    )
    ordered_rows = [examples[event_id(seq)] for seq in (4, 1, 2, 3)]
    assert [math.expm1(row["log_payments"]) for row in ordered_rows] == pytest.approx(
        [0, 1, 1, 3]
    )
    assert [math.expm1(row["log_failures"]) for row in ordered_rows] == pytest.approx(
        [0, 0, 0, 2]
    )
    assert [row["last_failed"] for row in ordered_rows] == [0, 0, 0, 1]
