"""Streaming results must match batch results regardless of micro-batch boundaries and restarts.

The edge-case tables are written in chunks, each processed by a new run. Every run except the last
has its final checkpoint commit deleted to simulate a crash after writing, so the next run replays
that micro-batch.
"""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from tariffloom import queries, schemas
from tariffloom.models.segmenter import load_model
from tariffloom.plans.operations import ALERTS, LEDGER, SUMMARIES
from tariffloom.queries.data import DataFolder
from tariffloom.queries.ingest import UNREADABLE_MESSAGES_SQL
from tariffloom.sources.lake import (
    read_archive_index,
    read_archive_lines,
    stream_history,
)
from tariffloom.sources.state import TableSet
from tariffloom.sources.tables import stream_requests
from tariffloom.sources.topic import FileTopic
from tariffloom.streaming import activity
from tariffloom.streaming.archive import archive_events, sink_raw_events
from tariffloom.streaming.dedup import (
    DISTINCT_EVENTS,
    stream_dedup,
    stream_dedup_within_watermark,
)
from tariffloom.streaming.ingest import INGEST_QUALITY, monitor_ingest_quality
from tariffloom.streaming.operations import QUARANTINE, run_operations
from tariffloom.streaming.platform import Platform
from tariffloom.streaming.runner import await_all
from tariffloom.streaming.segments import LIVE_SCORES, score_live
from tests import odd_rows
from tests.builders import (
    write_stream_file,
    as_json,
    at,
    delivery,
    delete_last_commit,
    split_into_chunks,
    request,
)
from tests.compare import (
    assert_matches_sql,
    collect_by_key,
    collect_rows,
    collect_tuples,
)
from tests.sessions import create_database

STREAM_INPUTS = {
    "history": (odd_rows.HISTORY, schemas.HISTORY),
    "topic": (odd_rows.MESSAGES, schemas.MESSAGE_SCHEMA),
    "requests": (odd_rows.REQUESTS, schemas.REQUEST_SCHEMA),
}


def run_with_restarts(base_dir: str, source: str, run_stream, pieces: int = 3) -> None:
    """Write a table under ``base_dir`` in chunks, calling ``run_stream`` with its path after each."""
    rows, schema = STREAM_INPUTS[source]
    for chunk in split_into_chunks(rows, pieces):
        for commits_dir in Path(base_dir).rglob("commits"):
            delete_last_commit(commits_dir.parent)
        write_stream_file(f"{base_dir}/{source}", chunk, schema)
        run_stream(f"{base_dir}/{source}")


def test_archive_stores_each_message_intact_exactly_once(spark, odd_tables, out):
    archive_path = f"{out}/archive"
    quarantine_path = f"{out}/unreadable"

    def run_stream(source_dir):
        topic = FileTopic(source_dir)
        await_all(
            archive_events(
                spark, topic, archive_path, quarantine_path, f"{out}/checkpoint", 4
            )
        )

    run_with_restarts(out, "topic", run_stream)
    archived_df = read_archive_index(spark, archive_path)
    assert_matches_sql(archived_df, queries.archive.ARCHIVED_MESSAGES_SQL, odd_tables)
    assert_matches_sql(
        spark.read.parquet(quarantine_path), UNREADABLE_MESSAGES_SQL, odd_tables
    )
    assert (
        max(file.read_text().count("\n") for file in Path(archive_path).rglob("*.txt"))
        == 4
    )

    messages_by_position = {
        (row["msg_partition"], row["msg_offset"]): row for row in odd_rows.MESSAGES
    }
    for (line,) in collect_tuples(read_archive_lines(spark, archive_path), "value"):
        record = json.loads(line)
        original = json.loads(
            messages_by_position[record["msg_partition"], record["msg_offset"]][
                "msg_value"
            ]
        )
        metadata = {
            key: record[key]
            for key in (*schemas.POSITION_SCHEMA.names, "seq", "archived_at")
        }
        assert record == original | metadata


@pytest.mark.parametrize("kind", ["catalog", "jdbc"])
def test_raw_table_stores_each_message_exactly_once(spark, odd_tables, out, kind):
    database = create_database(spark, kind)

    def run_stream(source_dir):
        messages_df = FileTopic(source_dir).stream(spark)
        await_all(
            sink_raw_events(messages_df, database, "raw_events", f"{out}/checkpoint")
        )

    run_with_restarts(out, "topic", run_stream)
    raw_df = database.read_table("raw_events")
    assert_matches_sql(raw_df, queries.archive.RAW_MESSAGES_SQL, odd_tables)


def test_consumer_keeps_ledger_summaries_and_alerts_consistent(spark, odd_tables, out):
    data = DataFolder(spark, odd_tables)
    state_path = f"{out}/state"
    serving_db = create_database(spark, "jdbc")
    TableSet(spark, state_path).create_absent(
        {t: data.stored(t) for t in (LEDGER, SUMMARIES, ALERTS)}
    )

    def run_stream(source_dir):
        await_all(
            run_operations(FileTopic(source_dir).stream(spark), state_path, serving_db)
        )

    run_with_restarts(out, "topic", run_stream)
    state = TableSet(spark, state_path)
    expected_sql = {
        SUMMARIES: queries.operations.SUMMARIES_AFTER_TOPIC_SQL,
        ALERTS: queries.operations.ALERTS_AFTER_TOPIC_SQL,
    }
    for table, statement in expected_sql.items():
        assert_matches_sql(state.read(table), statement, odd_tables)
        assert_matches_sql(serving_db.read_table(table.name), statement, odd_tables)
    assert_matches_sql(state.read(QUARANTINE), UNREADABLE_MESSAGES_SQL, odd_tables)

    total_processed = sum(
        row["events_processed"] for row in collect_rows(state.read(SUMMARIES))
    )
    newly_processed = total_processed - sum(
        row["events_processed"] for row in odd_rows.SUMMARIES
    )
    event_ids = collect_tuples(state.read(LEDGER), "event_id")
    assert (
        len(event_ids) == len(set(event_ids)) == len(odd_rows.LEDGER) + newly_processed
    )


def test_dedup_emits_first_parseable_message_per_event(spark, odd_tables, out):
    def run_stream(source_dir):
        await_all(stream_dedup(FileTopic(source_dir).stream(spark), f"{out}/target"))

    run_with_restarts(out, "topic", run_stream)
    deduplicated_df = TableSet(spark, f"{out}/target").read(DISTINCT_EVENTS)
    assert_matches_sql(deduplicated_df, queries.archive.FIRST_MESSAGES_SQL, odd_tables)


def test_live_scores_reflect_all_messages_per_customer(spark, odd_tables, out):
    model = load_model(spark, DataFolder(spark, odd_tables).model_path())

    def run_stream(source_dir):
        await_all(score_live(spark, FileTopic(source_dir), model, f"{out}/target"))

    run_with_restarts(out, "topic", run_stream)
    scores_df = TableSet(spark, f"{out}/target").read(LIVE_SCORES)
    assert_matches_sql(scores_df, queries.segments.TOPIC_SCORES_SQL, odd_tables)


def test_hourly_ingest_quality_counts_each_request_once(spark, odd_tables, out):
    def run_stream(source_dir):
        await_all(
            monitor_ingest_quality(stream_requests(spark, source_dir), f"{out}/target")
        )

    run_with_restarts(out, "requests", run_stream)
    hourly_quality_df = TableSet(spark, f"{out}/target").read(INGEST_QUALITY)
    assert_matches_sql(
        hourly_quality_df, queries.ingest.HOURLY_INGEST_QUALITY_SQL, odd_tables
    )


@pytest.mark.parametrize(
    ("watch", "read", "statement"),
    [
        (
            activity.watch_alert_levels,
            lambda tables: tables.read(activity.LEVEL_CHANGES),
            queries.activity.ALERT_LEVEL_CHANGES_SQL,
        ),
        (
            activity.watch_payment_failures,
            lambda tables: tables.read(activity.FAILURE_WINDOWS),
            queries.activity.PAYMENT_FAILURE_WINDOWS_SQL,
        ),
        (
            activity.watch_sessions,
            activity.read_sessions,
            queries.activity.USAGE_SESSIONS_SQL,
        ),
        (
            activity.watch_calls_after_failure,
            lambda tables: tables.read(activity.CALL_LINKS),
            queries.activity.CALLS_AFTER_FAILURE_SQL,
        ),
    ],
    ids=["alert levels", "failure windows", "sessions", "calls"],
)
def test_late_events_update_streaming_views(
    spark, odd_tables, out, watch, read, statement
):
    def run_stream(source_dir):
        await_all(watch(stream_history(spark, source_dir), f"{out}/target"))

    run_with_restarts(out, "history", run_stream)
    assert_matches_sql(read(TableSet(spark, f"{out}/target")), statement, odd_tables)


def test_late_event_merges_adjacent_sessions(spark, out):
    def ingest_and_collect_sessions(*minutes):
        events = [
            delivery(minute, time=at(minutes=minute), data_gb=1.0) for minute in minutes
        ]
        write_stream_file(f"{out}/history", events, schemas.HISTORY)
        await_all(
            activity.watch_sessions(
                stream_history(spark, f"{out}/history"), f"{out}/target"
            )
        )
        sessions_df = activity.read_sessions(TableSet(spark, f"{out}/target"))
        return collect_tuples(sessions_df, "started_at", "events")

    assert ingest_and_collect_sessions(0, 60, 91) == [
        (at(), 1),
        (at(minutes=60), 1),
        (at(minutes=91), 1),
    ]
    assert ingest_and_collect_sessions(30) == [(at(), 3), (at(minutes=91), 1)]


def test_bounded_dedup_drops_duplicates_within_watermark_and_evicts_expired_ids(
    spark, out
):
    def make_delivery(seq, arrival_hours, replays=None):
        return delivery(
            seq,
            time=at(days=-400),
            replays=replays,
            archived_at=at(hours=arrival_hours),
        )

    batches = [
        [make_delivery(1, 0), make_delivery(2, 1, replays=1), make_delivery(3, 2)],
        [make_delivery(4, 23.9, replays=1), make_delivery(5, 100)],
        [make_delivery(6, 101, replays=1), make_delivery(7, 101, replays=5)],
    ]
    state_row_counts = []
    for batch in batches:
        write_stream_file(f"{out}/history", batch, schemas.HISTORY)
        history_df = stream_history(spark, f"{out}/history")
        query = stream_dedup_within_watermark(
            history_df, f"{out}/target", timedelta(hours=24)
        )
        query.awaitTermination()
        state_row_counts.append(query.lastProgress.stateOperators[0].numRowsTotal)

    emitted_rows = collect_rows(spark.read.parquet(f"{out}/target").orderBy("seq"))
    assert emitted_rows == [batches[0][0], batches[0][2], batches[1][1], batches[2][0]]
    assert state_row_counts == [2, 1, 2]


def test_hot_key_is_partially_deduplicated_before_final_shuffle(spark, out):
    for start_seq in range(0, 3000, 1000):
        duplicates = [
            delivery(seq, time=at(), replays=0)
            for seq in range(start_seq, start_seq + 1000)
        ]
        write_stream_file(f"{out}/history", duplicates, schemas.HISTORY)
    query = stream_dedup_within_watermark(
        stream_history(spark, f"{out}/history"), f"{out}/target"
    )
    query.awaitTermination()

    final_dedup, partial_dedup = query.recentProgress[0].stateOperators
    dropped_counts = [
        op.customMetrics["numDroppedDuplicateRows"]
        for op in (partial_dedup, final_dedup)
    ]
    assert dropped_counts == [2997, 2]
    assert spark.read.parquet(f"{out}/target").count() == 1


def test_platform_resumes_all_stages_after_restart(spark, odd_tables, out):
    platform = Platform(f"{out}/platform", create_database(spark))

    def run_stream(source_dir):
        platform.run(stream_requests(spark, source_dir))

    run_with_restarts(out, "requests", run_stream, pieces=2)
    assert_matches_sql(
        platform.overview(), queries.operations.PLATFORM_TOTALS_SQL, odd_tables
    )


def test_running_platform_processes_requests_arriving_after_startup(spark, out):
    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert not platform_future.done(), platform_future.exception()
            assert time.monotonic() < deadline
            time.sleep(0.2)

    Path(out, "requests").mkdir()
    sync_marker = f"served_{SUMMARIES.name}"
    platform = Platform(f"{out}/platform", create_database(spark))
    with ThreadPoolExecutor() as pool:
        platform_future = pool.submit(
            platform.run, stream_requests(spark, f"{out}/requests"), 0.5
        )
        try:
            wait_for(
                lambda: Path(
                    platform.path("checkpoints/insights/stream/metadata")
                ).exists()
            )
            write_stream_file(
                f"{out}/requests",
                [request(1, as_json(delivery(1)))],
                schemas.REQUEST_SCHEMA,
            )
            wait_for(
                lambda: sync_marker
                in TableSet(spark, platform.path("operations")).marks
            )
            wait_for(
                lambda: read_archive_lines(spark, platform.path("archive")).count()
            )
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_tuples(
        platform.serving.read_table(SUMMARIES.name), "events_processed"
    ) == [(1,)]


def test_bounded_dedup_emits_every_id_with_limited_duplicates(spark, odd_tables):
    counts_by_id = collect_by_key(
        queries.archive.stream_dedup_bounded_state(spark, odd_tables), "event_id"
    )
    assert counts_by_id.keys() == {event["event_id"] for event in odd_rows.HISTORY}
    for event_id, row in counts_by_id.items():
        arrival_times = [
            event["archived_at"]
            for event in odd_rows.HISTORY
            if event["event_id"] == event_id
        ]
        assert row["deliveries"] == len(arrival_times)
        assert (
            1
            <= row["emitted"]
            <= min(
                len(arrival_times), 1 + (max(arrival_times) - min(arrival_times)).days
            )
        )
