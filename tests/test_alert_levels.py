"""Test that the alert level stream detects every change while sorting only events around failures."""

import random

from tariffloom.operators import activity as operators
from tariffloom.schemas import BOOLEAN, HISTORY, build_schema
from tariffloom.sources.lake import stream_history
from tariffloom.sources.state import TableSet
from tariffloom.streaming import activity
from tariffloom.streaming.runner import await_all
from tests.builders import write_stream_file, at, delivery, frame
from tests.compare import assert_same_rows, collect_rows, collect_tuples


def run_alert_stream(spark, base_dir: str, events: list[dict]) -> TableSet:
    write_stream_file(f"{base_dir}/history", events, HISTORY)
    await_all(
        activity.watch_alert_levels(
            stream_history(spark, f"{base_dir}/history"), f"{base_dir}/levels"
        )
    )
    return TableSet(spark, f"{base_dir}/levels")


def test_only_events_around_failures_are_shuffled_with_their_ids(
    spark, out, monkeypatch
):
    id_counts = []

    def with_id_count(operator):
        def wrapper(events_df, state_df):
            id_counts.append(events_df.filter("event_id IS NOT NULL").count())
            return operator(events_df, state_df)

        return wrapper

    for name in ("alert_level_changes", "continued_standings"):
        monkeypatch.setattr(operators, name, with_id_count(getattr(operators, name)))
    events = [delivery(seq) for seq in range(12_000)]
    for seq in (100, 11_000):
        events[seq] = delivery(seq, "payment", status="failed")

    changes_df = run_alert_stream(spark, out, events).read(activity.LEVEL_CHANGES)
    assert collect_tuples(changes_df, "seq", "alert_level", "failed_payments") == [
        (100, "high", 1),
        (101, "normal", 1),
        (11_000, "high", 2),
    ]
    assert id_counts == [3, 3]


def test_stream_matches_unfiltered_batch_with_ties_nulls_and_replays(
    spark, out, spread_out
):
    choice = random.Random(0).choice

    def make_edge_case_event(number: int) -> dict:
        failed = choice([True, False, False, False])
        return delivery(
            number, "payment", status="failed" if failed else choice(["paid", None])
        ) | {
            "customer_id": choice([None] * 5 + list(range(200))),
            "seq": choice([None, -(2**63), -1, 0, 1, 2, 7, 2**63 - 1]),
            "event_time": choice([None, at(), at(days=1)]),
            "failed": failed,
        }

    expected_changes, expected_state = [], {}
    for batch_start in (0, 600, 1200):
        events = [make_edge_case_event(batch_start + number) for number in range(600)]
        if not batch_start:
            events[0]["event_id"] = None
        events_df = frame(spark, events, build_schema(HISTORY, failed=BOOLEAN))
        state_df = frame(
            spark, list(expected_state.values()), activity._ALERT_STATE.schema
        )
        expected_changes += collect_rows(
            operators.alert_level_changes(events_df, state_df)
        )
        state_updates = collect_rows(operators.continued_standings(events_df, state_df))
        expected_state |= {row["customer_id"]: row for row in state_updates}

        tables = run_alert_stream(spark, out, events + events[:50])
        assert_same_rows(
            collect_rows(tables.read(activity.LEVEL_CHANGES)), expected_changes
        )
        assert_same_rows(
            collect_rows(tables.read(activity._ALERT_STATE)),
            list(expected_state.values()),
        )


def test_batch_without_failures_changes_level_only_directly_after_failure(spark, out):
    assert (
        collect_rows(
            run_alert_stream(spark, out, [delivery(1)]).read(activity.LEVEL_CHANGES)
        )
        == []
    )
    run_alert_stream(spark, out, [delivery(2, "payment", status="failed")])
    changes_df = run_alert_stream(spark, out, [delivery(3), delivery(4)]).read(
        activity.LEVEL_CHANGES
    )
    assert collect_tuples(changes_df, "seq", "alert_level") == [
        (2, "high"),
        (3, "normal"),
    ]
