"""Test the ledger, summaries and alerts against example data and a sequential reference."""

from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from tariffloom.operators import dashboard
from tariffloom.plans import operations
from tariffloom.plans.operations import (
    ALERTS,
    LEDGER,
    NEW_EVENTS,
    RESOLUTIONS,
    SUMMARIES,
)
from tariffloom.session import new_run_folder
from tariffloom.sources import files
from tariffloom.sources.state import TableSet
from tests import odd_rows
from tests.builders import at, delivery, event_id, frame
from tests.compare import collect_by_key, collect_rows, collect_tuples

EXAMPLE_EVENTS = [
    delivery(1, "payment", 1, status="failed", amount=70.5),
    delivery(2, "usage", 1, data_gb=2.0, minutes=30),
    delivery(3, "payment", 1, at(minutes=1), replays=1, status="failed", amount=70.5),
    delivery(4, "payment", 2, status="failed", amount=40.0),
    delivery(5, "payment", 2, status="failed", amount=40.0),
    delivery(6, "invoice", 2, status="issued", amount=45.0),
    delivery(7, "payment", 3, status="paid", amount=20.0),
    delivery(8, "payment", 3, status="failed"),
    delivery(9, "usage", 4, data_gb=5.0, minutes=100),
    delivery(10, "plan_change", 4),
    delivery(11, "support_call", 4, at(hours=-1)),
]


def collect_tables(state: TableSet, *tables) -> list:
    return [collect_tuples(state.read(table)) for table in tables]


def expected_summaries(deliveries: list[dict]) -> dict[int, dict]:
    """Compute reference summaries by applying deduplicated events sequentially."""
    defaults = dict.fromkeys(SUMMARIES.schema.names) | {
        "failed_payments": 0,
        "events_processed": 0,
    }
    seen_ids, summaries = set(), {}
    for event in deliveries:
        if event["event_id"] in seen_ids:
            continue
        seen_ids.add(event["event_id"])
        row = summaries.setdefault(event["customer_id"], dict(defaults))
        status = event["payload"]["status"]
        amount = event["payload"]["amount"]
        is_failed = event["event_type"] == "payment" and status == "failed"
        row["customer_id"] = event["customer_id"]
        row["last_event_time"], row["last_event_type"] = (
            event["event_time"],
            event["event_type"],
        )
        row["payment_status"] = row["payment_status"] if status is None else status
        row["payment_amount"] = (
            row["payment_amount"] if amount is None else Decimal(amount)
        )
        row["failed_payments"] += is_failed
        row["events_processed"] += 1
        row["alert_level"] = (
            "high" if is_failed or row["failed_payments"] >= 2 else "normal"
        )
    return summaries


def test_example_events_produce_expected_summaries_and_alerts(spark, out):
    state = TableSet(spark, out)
    operations.catch_up(state, frame(spark, EXAMPLE_EVENTS))
    summaries = state.read(SUMMARIES)
    alerts = state.read(ALERTS)

    assert collect_tuples(summaries) == [
        (1, at(minutes=2), "usage", "failed", Decimal("70.50"), 1, "normal", 2),
        (2, at(minutes=6), "invoice", "issued", Decimal("45.00"), 2, "high", 3),
        (3, at(minutes=8), "payment", "failed", Decimal("20.00"), 1, "high", 2),
        (4, at(hours=-1), "support_call", None, None, 0, "normal", 3),
    ]
    assert collect_tuples(alerts, "event_id", "message") == [
        (event_id(1), "Payment failed: 70.5"),
        (event_id(4), "Payment failed: 40.0"),
        (event_id(5), "Payment failed: 40.0"),
        (event_id(8), "Payment failed: 0"),
    ]
    assert collect_tuples(dashboard.overview_metrics(summaries, alerts)) == [(4, 10, 4)]
    recent = dashboard.recent_customers(summaries, n=3)
    assert collect_tuples(recent, "position", "customer_id") == [(1, 3), (2, 2), (3, 1)]


_FIELDS = st.fixed_dictionaries(
    {
        "event_type": st.sampled_from(["payment", "invoice"]),
        "customer_id": st.integers(1, 6),
        "time": st.sampled_from([at(hours=hour) for hour in range(3)]),
        "replays": st.integers(0, 25),
        "status": st.sampled_from(["failed", "paid", "", None]),
        "amount": st.sampled_from([None, 0.25, -3.0]),
    }
)


@search_settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(_FIELDS, min_size=20, max_size=40), st.integers(1, 19))
def test_overlapping_runs_match_sequential_reference(spark, fields, split):
    deliveries = [delivery(seq, **values) for seq, values in enumerate(fields)]
    state = TableSet(spark, new_run_folder(spark, "fold"))
    for archived in (deliveries[:split], deliveries):
        operations.catch_up(state, frame(spark, archived))
    assert collect_by_key(state.read(SUMMARIES), "customer_id") == expected_summaries(
        deliveries
    )


def test_catch_up_can_be_retried_after_failure_before_commit(spark, out, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "create_file", fail_commit)
        operations.catch_up(TableSet(spark, out), frame(spark, EXAMPLE_EVENTS))
    state = TableSet(spark, out)
    assert collect_tables(state, LEDGER, SUMMARIES, ALERTS) == [[], [], []]

    operations.catch_up(state, frame(spark, EXAMPLE_EVENTS))
    assert collect_by_key(state.read(SUMMARIES), "customer_id") == expected_summaries(
        EXAMPLE_EVENTS
    )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (operations.catch_up, (LEDGER, SUMMARIES, ALERTS)),
        (operations.record_new_events, (LEDGER, NEW_EVENTS)),
        (operations.rebuild_summaries, (SUMMARIES,)),
        (operations.backfill_alerts, (ALERTS,)),
        (operations.resolve_alerts, (ALERTS, RESOLUTIONS)),
    ],
)
def test_job_is_idempotent(spark, out, job, tables):
    state = TableSet(spark, out)
    history = frame(spark, odd_rows.HISTORY)
    state.create_absent({ALERTS: frame(spark, odd_rows.ALERTS, ALERTS.schema)})
    before = collect_tables(state, *tables)

    job(state, history)
    after_first_run = collect_tables(state, *tables)
    job(state, history)
    assert before != after_first_run == collect_tables(state, *tables)


def test_record_new_events_keeps_first_delivery_unchanged(spark, out):
    first = delivery(5, "payment", amount=1.0)
    modified_replay = delivery(9, "usage", 2, replays=5)
    state = TableSet(spark, out)
    operations.record_new_events(
        state, frame(spark, [modified_replay, first]), now=at(days=1)
    )
    assert collect_rows(state.read(NEW_EVENTS)) == [first]
    assert collect_tuples(state.read(LEDGER)) == [(event_id(5), at(days=1))]


def test_payment_failure_only_in_replay_raises_no_alert(spark, out):
    history = [
        delivery(1, "payment", status="paid"),
        delivery(2, "payment", replays=1, status="failed"),
    ]
    state = TableSet(spark, out)
    operations.backfill_alerts(state, frame(spark, history))
    assert state.read(ALERTS).isEmpty()


def test_catch_up_after_rebuild_counts_each_event_once(spark, out):
    state = TableSet(spark, out)
    operations.catch_up(state, frame(spark, EXAMPLE_EVENTS[8:]))
    operations.rebuild_summaries(state, frame(spark, EXAMPLE_EVENTS[:5]))
    operations.catch_up(state, frame(spark, EXAMPLE_EVENTS))
    assert collect_by_key(state.read(SUMMARIES), "customer_id") == expected_summaries(
        EXAMPLE_EVENTS
    )


@pytest.mark.parametrize("order", [1, -1])
def test_ledger_cannot_be_reused_for_different_table(spark, out, order):
    first_job, second_job = [operations.record_new_events, operations.catch_up][::order]
    first_job(TableSet(spark, out), frame(spark, EXAMPLE_EVENTS))
    with pytest.raises(ValueError, match="another folder"):
        second_job(TableSet(spark, out), frame(spark, EXAMPLE_EVENTS))
