"""Tests for publishing, refreshing and loading insights, and for the dashboard built on them."""

from pathlib import Path

import pytest

from tariffloom.plans import insights
from tariffloom.plans.dashboard import build_dashboard
from tariffloom.plans.insights import (
    InsightTargets,
    load_daily_totals,
    read_daily_totals,
)
from tariffloom.plans.operations import ALERTS, SUMMARIES
from tariffloom.queries.insights import DAILY_TOTALS_SQL, STACKED_INSIGHTS_SQL
from tariffloom.schemas import HISTORY
from tariffloom.sources.lake import Archive, stream_history
from tariffloom.streaming.insights import InsightRefresher
from tests import odd_rows
from tests.builders import (
    write_stream_file,
    at,
    delivery,
    delete_last_commit,
    frame,
    split_into_chunks,
)
from tests.compare import assert_matches_sql, collect_rows, collect_tuples
from tests.sessions import create_database


@pytest.fixture
def targets(spark, out) -> InsightTargets:
    return InsightTargets(f"{out}/snapshots", create_database(spark))


def fail(*_):
    raise OSError("unreachable")


def test_rerun_overwrites_snapshots_and_serving_tables(spark, targets):
    history = [
        delivery(1, "payment", status="failed"),
        delivery(2, "payment", replays=1, status="failed"),
        delivery(3, "payment", status="Failed"),
        delivery(4, "payment"),
        delivery(5, "usage", data_gb=1.0),
        delivery(6, "usage", data_gb=2.0),
        delivery(7, "usage", customer={"internet_service": None}, minutes=9),
    ]
    for events in (odd_rows.HISTORY, history):
        insights.publish_insights(frame(spark, events), targets)

    expected = {
        "event_volume": [("payment", 4), ("usage", 3)],
        "payment_failure_rate": [(4, 2, 0.5)],
        "usage_by_service": [(None, None, 9), ("DSL", 1.5, None)],
    }
    for name, rows in expected.items():
        assert collect_tuples(spark.read.parquet(f"{targets.snapshots}/{name}")) == rows
        assert collect_tuples(targets.serving.read_table(f"analytics_{name}")) == rows


def test_streaming_refresh_with_restarts_matches_batch_result(
    spark, odd_tables, out, targets
):
    for chunk in split_into_chunks(odd_rows.HISTORY):
        write_stream_file(f"{out}/history", chunk, HISTORY)
        refresher = InsightRefresher(targets, f"{out}/checkpoint")
        refresher.run(stream_history(spark, f"{out}/history"), until_caught_up=True)
        delete_last_commit(f"{out}/checkpoint/stream")
    assert_matches_sql(targets.served(), STACKED_INSIGHTS_SQL, odd_tables)


def test_failed_refresh_does_not_stop_stream_and_succeeds_on_retry(
    spark, out, targets, monkeypatch
):
    write_stream_file(f"{out}/history", [delivery(1)], HISTORY)
    refresher = InsightRefresher(targets, f"{out}/checkpoint")
    with monkeypatch.context() as patch:
        patch.setattr(targets.serving, "publish_table", fail)
        history_df = stream_history(spark, f"{out}/history")
        refresher.start(history_df, until_caught_up=True).awaitTermination()
    assert not targets.serving.has_table(insights.VOLUME.name)

    refresher.try_refresh()
    assert collect_tuples(targets.serving.read_table(insights.VOLUME.name)) == [
        ("usage", 1)
    ]


@pytest.mark.parametrize("seconds", [29, 86_401])
def test_rejects_out_of_range_refresh_interval(out, targets, seconds):
    with pytest.raises(ValueError, match="30 to 86400"):
        InsightRefresher(targets, out, seconds)


def test_incremental_load_overwrites_only_affected_partitions(spark, out):
    def list_output_files() -> set[Path]:
        return set(Path(out, "daily").glob("event_date=*/*.parquet"))

    history = [
        delivery(1, time=at(days=0)),
        delivery(2, time=at(days=1)),
        delivery(3, time=at(days=0), archived_at=at(days=9)),
    ]
    archive = Archive(f"{out}/history")
    write_stream_file(archive.path, history, HISTORY)
    load_daily_totals(spark, archive, f"{out}/daily", through=at(days=1))
    first_run_files = list_output_files()
    load_daily_totals(spark, archive, f"{out}/daily")
    second_run_files = list_output_files()
    load_daily_totals(spark, archive, f"{out}/daily")

    assert {file.parent.name for file in first_run_files ^ second_run_files} == {
        "event_date=2026-01-01"
    }
    assert list_output_files() == second_run_files
    assert collect_tuples(read_daily_totals(spark, f"{out}/daily"), "events") == [
        (1,),
        (2,),
    ]


def test_incremental_load_recovers_from_partial_write(
    spark, odd_tables, out, monkeypatch
):
    archive = Archive(f"{odd_tables}/event_history.parquet")
    target = f"{out}/daily"
    replace_partitions = insights.replace_partitions

    def fail_after_partial_write(df, *args):
        replace_partitions(df.filter("event_date < '2026-02-01'"), *args)
        fail()

    load_daily_totals(spark, archive, target, through=at(days=2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(insights, "replace_partitions", fail_after_partial_write)
        load_daily_totals(spark, archive, target, through=at(days=130))
    load_daily_totals(spark, archive, target)
    assert_matches_sql(read_daily_totals(spark, target), DAILY_TOTALS_SQL, odd_tables)


def test_dashboard_without_tables_shows_zeros_and_both_notices(spark, out, targets):
    overview_df = build_dashboard(targets.serving, f"{out}/panels")
    assert collect_tuples(overview_df) == [(0, 0, 0, [], [], [], [], [], 0.0)]
    (headline,) = collect_rows(spark.read.parquet(f"{out}/panels/headline"))
    assert len(headline["notices"]) == 2


def test_missing_analytics_tables_do_not_affect_operational_panels(spark, out, targets):
    for table, rows in ((SUMMARIES, odd_rows.SUMMARIES), (ALERTS, odd_rows.ALERTS)):
        targets.serving.publish_table(frame(spark, rows, table.schema), table.name)
    (overview,) = collect_rows(build_dashboard(targets.serving, f"{out}/panels"))

    assert overview["customers"] == len(odd_rows.SUMMARIES)
    assert len(overview["recent_customers"]) == len(overview["recent_alerts"]) == 10
    assert overview["latest_scored"] == overview["event_types"] == []
    ((notice,),) = [
        row["notices"]
        for row in collect_rows(spark.read.parquet(f"{out}/panels/headline"))
    ]
    assert insights.VOLUME.name in notice
