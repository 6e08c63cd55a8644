"""Tests for micro-batch read cost and the consumer's interaction with backfills and recovery."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tariffloom import queries
from tariffloom.models.segmenter import load_model
from tariffloom.plans.operations import (
    ALERTS,
    LEDGER,
    SUMMARIES,
    backfill_alerts,
    catch_up,
)
from tariffloom.queries.data import DataFolder
from tariffloom.schemas import MESSAGE_SCHEMA
from tariffloom.sources.state import TableSet
from tariffloom.sources.topic import FileTopic
from tariffloom.streaming import activity, operations
from tariffloom.streaming.archive import archive_events
from tariffloom.streaming.dedup import stream_dedup, stream_dedup_within_watermark
from tariffloom.streaming.operations import (
    RECOVERY_COMMITS,
    recover_operations,
    run_operations,
)
from tariffloom.streaming.segments import score_live
from tests import odd_rows
from tests.builders import (
    write_stream_file,
    as_json,
    at,
    delivery,
    event_id,
    frame,
    message,
)
from tests.compare import assert_matches_sql, collect_tuples

FAILURES = [delivery(seq, "payment", status="failed") for seq in range(9)]


def consume(spark, out: str, events: list[dict], target: str = "state"):
    write_stream_file(
        f"{out}/topic",
        [message(event["seq"], as_json(event)) for event in events],
        MESSAGE_SCHEMA,
    )
    query = run_operations(FileTopic(f"{out}/topic").stream(spark), f"{out}/{target}")
    query.awaitTermination()
    return query


def totals(state: TableSet) -> tuple[int, int, int]:
    events_processed = state.read(SUMMARIES).agg(F.sum("events_processed")).first()[0]
    return events_processed, state.read(LEDGER).count(), state.read(ALERTS).count()


def stop(*_):
    raise OSError("stopped")


@pytest.mark.parametrize("ids", [1_000, 10_000])
def test_rows_read_per_batch_are_independent_of_ledger_size(
    spark, out, monkeypatch, ids
):
    ledger_rows = [
        {"event_id": event_id(100 + n), "processed_at": at()} for n in range(ids)
    ]
    TableSet(spark, f"{out}/state").create_absent(
        {LEDGER: frame(spark, ledger_rows, LEDGER.schema)}
    )
    consume(spark, out, FAILURES[:3])

    row_counts, original_stored = [], TableSet._stored

    def spy_stored(*args):
        row_counts.append(original_stored(*args).count())
        return original_stored(*args)

    with monkeypatch.context() as patch:
        patch.setattr(TableSet, "_stored", spy_stored)
        query = consume(spark, out, [*FAILURES[2:5], delivery(50, replays=100)])
    assert sum(progress.numInputRows for progress in query.recentProgress) == 4
    assert sum(row_counts) == 1
    assert totals(TableSet(spark, f"{out}/state")) == (5, ids + 5, 5)


def test_events_backfilled_between_runs_or_after_failure_are_not_reapplied(
    spark, out, monkeypatch
):
    consume(spark, out, FAILURES[:1])
    catch_up(TableSet(spark, f"{out}/state"), frame(spark, FAILURES[:2]))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(operations, "_summaries", stop)
        consume(spark, out, FAILURES[1:5])

    state = TableSet(spark, f"{out}/state")
    catch_up(state, frame(spark, [FAILURES[2], FAILURES[5]]))
    backfill_alerts(state, frame(spark, [FAILURES[3], FAILURES[6]]))
    state.commit({ALERTS: state.read(ALERTS).withColumn("resolved", F.lit(True))})
    consume(spark, out, FAILURES[5:])

    state = TableSet(spark, f"{out}/state")
    assert totals(state) == (9, 9, 9)
    open_alerts = collect_tuples(state.read(ALERTS).filter("NOT resolved"), "event_id")
    assert open_alerts == [(event_id(n),) for n in (4, 7, 8)]


def test_reprocessing_after_checkpoint_loss_does_not_double_count(spark, out):
    for events in (FAILURES[:2], FAILURES[2:4]):
        consume(spark, out, events)
    Path(out, "copy").mkdir()
    for batch_dir in TableSet(spark, f"{out}/state").batch_folders():
        Path(out, "copy", batch_dir).symlink_to(Path(out, "state", batch_dir))
    consume(spark, out, FAILURES[4:], target="copy")
    assert totals(TableSet(spark, f"{out}/copy")) == (9, 9, 9)


@pytest.mark.parametrize(
    ("start", "rows", "has_state"),
    [
        (
            lambda data, out: run_operations(data.topic().stream(data.spark), out),
            "MESSAGES",
            True,
        ),
        (
            lambda data, out: stream_dedup(data.topic().stream(data.spark), out),
            "MESSAGES",
            True,
        ),
        (
            lambda data, out: stream_dedup_within_watermark(data.history_stream(), out),
            "HISTORY",
            True,
        ),
        (
            lambda data, out: activity.watch_sessions(data.history_stream(), out),
            "HISTORY",
            True,
        ),
        (
            lambda data, out: archive_events(
                data.spark,
                data.topic(),
                f"{out}/json",
                f"{out}/unreadable",
                f"{out}/checkpoint",
            ),
            "MESSAGES",
            False,
        ),
        (
            lambda data, out: score_live(
                data.spark, data.topic(), load_model(data.spark, data.model_path()), out
            ),
            "MESSAGES",
            False,
        ),
    ],
    ids=["consumer", "dedup", "bounded dedup", "sessions", "archive", "scoring"],
)
def test_stream_reads_source_once_and_stays_in_jvm(
    spark, odd_tables, out, capsys, start, rows, has_state
):
    query = start(DataFolder(spark, odd_tables), out)
    query.awaitTermination()
    query.explain()
    assert "InArrow" not in capsys.readouterr().out
    assert query.recentProgress[0].numInputRows == len(getattr(odd_rows, rows))
    assert bool(query.lastProgress.stateOperators) == has_state


def test_interrupted_recovery_resumes_from_last_commit(spark, odd_tables, monkeypatch):
    data = DataFolder(spark, odd_tables)
    original_commit_step = operations._commit_step
    target = data.resumed_state(ALERTS).root

    def recover(messages_per_commit: int) -> None:
        messages_df = data.topic().stream(spark)
        recover_operations(
            data.history(), messages_df, target, messages_per_commit
        ).awaitTermination()

    def commit_then_fail(state, *args):
        original_commit_step(state, *args)
        events_processed, ledger_count, _ = totals(TableSet(spark, target))
        assert events_processed == ledger_count
        stop()

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="OSError: stopped"
    ):
        patch.setattr(operations, "_commit_step", commit_then_fail)
        recover(100)
    recover(90)

    state = TableSet(spark, target)
    expected_sql = queries.operations.RECOVERED_SUMMARIES_SQL
    summaries_sql = f"SELECT * EXCLUDE (open_alerts, commits) FROM ({expected_sql})"
    assert_matches_sql(state.read(SUMMARIES), summaries_sql, odd_tables)
    commit_sizes_df = state.read(RECOVERY_COMMITS).groupBy("commit").sum("messages")
    assert collect_tuples(commit_sizes_df) == [(1, 100), (2, 90), (3, 70)]
