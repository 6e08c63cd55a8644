"""Events must be retained even when clock skew shifts their timestamps by centuries."""

from datetime import UTC, datetime

import pytest

from tariffloom.queries import archive, insights, operations, segments
from tests.builders import as_json, at, delivery, message, request, write_tables
from tests.compare import assert_matches_sql, collect_tuples

TIMES = [
    datetime(year, 1, 1, tzinfo=UTC) for year in (987, 1500, 1969, 1970, 2026, 9998)
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    history = [
        delivery(seq, time=event_time, data_gb=1.0)
        for seq, event_time in enumerate(TIMES)
    ]
    history.append(delivery(len(TIMES), time=TIMES[0], archived_at=at(days=300)))
    messages = [message(event["seq"], as_json(event)) for event in history]
    rows_by_table = {"event_history": history, "topic_messages": messages}
    return write_tables(tmp_path_factory.mktemp("clocks"), rows_by_table)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (archive.archive_events_job, archive.ARCHIVED_MESSAGES_SQL),
        (insights.daily_insights_incremental, insights.DAILY_TOTALS_SQL),
        (segments.monthly_feature_snapshots, segments.MONTHLY_FEATURE_SNAPSHOTS_SQL),
    ],
    ids=["archive", "daily totals", "monthly features"],
)
def test_date_partitioned_tables_accept_extreme_dates(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables), statement, tables)


def test_bounded_dedup_never_drops_first_delivery(spark, tables):
    emitted_counts = collect_tuples(
        archive.stream_dedup_bounded_state(spark, tables), "emitted"
    )
    assert emitted_counts == [(1,)] * (len(TIMES) + 1)


def test_requests_with_boundary_timestamps_are_archived(spark, tmp_path):
    timestamps = ["9999-12-31T23:59:59-05:00", "0001-01-01T00:00:00+01:00"]
    requests = [
        request(n, as_json(delivery(n), event_time=ts))
        for n, ts in enumerate(timestamps)
    ]
    data_dir = write_tables(tmp_path, {"ingest_requests": requests})
    totals_df = operations.requests_to_dashboard_job(spark, data_dir)
    assert collect_tuples(totals_df, "rejected", "archived", "events") == [(0, 2, 2)]
