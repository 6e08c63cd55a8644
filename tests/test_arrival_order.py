"""Test arrival order and arrival time in archives, including bare envelopes from external tools."""

import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tariffloom.cli import main
from tariffloom.operators.operations import build_customer_summaries
from tariffloom.plans.archive import import_archive, compact_archive
from tariffloom.plans.insights import load_daily_totals, read_daily_totals
from tariffloom.schemas import ENVELOPE_SCHEMA, MESSAGE_SCHEMA
from tariffloom.sources.lake import Archive, read_history, stream_history
from tariffloom.sources.state import TableSet
from tariffloom.sources.topic import FileTopic
from tariffloom.streaming import activity
from tariffloom.streaming import archive as archiving
from tariffloom.streaming.dedup import stream_dedup_within_watermark
from tariffloom.streaming.runner import await_all
from tests import odd_rows
from tests.builders import write_stream_file, as_json, at, delivery, event_id, message
from tests.compare import collect_rows, collect_tuples


def write_bare_envelopes(root: str, arrival_date: datetime, *lines: dict | str) -> None:
    """Add a file of bare envelopes to the partition for the given arrival date."""
    partition_dir = Path(root, f"{arrival_date:year=%Y/month=%m/day=%d}")
    partition_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(Path(root).rglob("*.json")))
    file = partition_dir / f"events+0+{file_index}.json"
    file.write_text(
        "\n".join(line if isinstance(line, str) else as_json(line) for line in lines)
    )
    os.utime(file, (time.time() + file_index,) * 2)


def archive_topic(spark, base_dir: str, messages: list[dict]) -> None:
    write_stream_file(f"{base_dir}/topic", messages, MESSAGE_SCHEMA)
    paths = (f"{base_dir}/json", f"{base_dir}/unreadable", f"{base_dir}/checkpoint")
    await_all(archiving.archive_events(spark, FileTopic(f"{base_dir}/topic"), *paths))


def read_ordered_event_ids(spark, path: str) -> list[str]:
    return [
        id_ for _, id_ in collect_tuples(read_history(spark, path), "seq", "event_id")
    ]


def test_late_and_future_events_in_bare_archive_are_loaded_and_emitted(spark, out):
    root = f"{out}/bare"
    batches = [
        (at(days=10), delivery(1, time=at(days=10)), delivery(2, time=at(days=900))),
        (at(days=11), delivery(3, time=at(days=11)), delivery(4, time=at(days=-40))),
        (at(days=3), delivery(5, time=at(days=3))),
    ]
    for batch in batches:
        write_bare_envelopes(root, *batch)
        load_daily_totals(spark, Archive(root), f"{out}/daily")
        await_all(
            stream_dedup_within_watermark(
                stream_history(spark, root), f"{out}/distinct"
            )
        )

    expected_totals = [(at(days=days).date(), 1) for days in (-40, 3, 10, 11, 900)]
    assert (
        collect_tuples(read_daily_totals(spark, f"{out}/daily"), "event_date", "events")
        == expected_totals
    )
    assert spark.read.parquet(f"{out}/distinct").count() == 5
    assert read_ordered_event_ids(spark, root) == list(map(event_id, (5, 1, 2, 4, 3)))
    arrivals = collect_tuples(read_history(spark, root), "event_id", "archived_at")
    assert [(archived_at - at()).days for _, archived_at in arrivals] == [
        10,
        10,
        11,
        11,
        3,
    ]


@pytest.mark.parametrize("order", [1, -1])
def test_timestamp_ties_are_broken_by_event_id_in_batch_and_streaming(
    spark, out, order
):
    tied_events = [
        delivery(1, "payment", time=at(), status="failed"),
        delivery(2, time=at()),
    ]
    write_bare_envelopes(f"{out}/bare", at(), *tied_events[::order])
    summaries_df = build_customer_summaries(read_history(spark, f"{out}/bare"))
    assert collect_tuples(summaries_df, "last_event_type", "alert_level") == [
        ("usage", "normal")
    ]

    await_all(
        activity.watch_alert_levels(
            stream_history(spark, f"{out}/bare"), f"{out}/levels"
        )
    )
    changes_df = TableSet(spark, f"{out}/levels").read(activity.LEVEL_CHANGES)
    assert collect_tuples(changes_df, "event_id") == [(event_id(1),), (event_id(2),)]


def test_order_is_preserved_for_extreme_offsets_and_partitions(spark, out):
    positions = [
        (0, 4096),
        (1, 0),
        (1, 5000),
        (2**60, 1),
        (2**60 + 1, 0),
        (2**63 - 1, 0),
    ]
    messages = [
        message(offset, as_json(delivery(number, time=at(hours=-number))), partition)
        for number, (offset, partition) in enumerate(positions)
    ]
    for batch in (messages[3::-1], messages[::-1]):
        archive_topic(spark, out, batch)
    compact_archive(spark, f"{out}/json", f"{out}/parquet")
    for path in (f"{out}/json", f"{out}/parquet"):
        assert read_ordered_event_ids(spark, path) == list(map(event_id, range(6)))


def test_restart_after_partial_write_archives_events_exactly_once(
    spark, out, monkeypatch
):
    write_lines = archiving._write_lines

    def fail_after_partial_write(messages_df, *args):
        write_lines(messages_df.filter("seq % 2 = 0"), *args)
        raise OSError("stopped")

    messages = [
        message(n, as_json(delivery(n, time=at(days=n // 3)))) for n in range(1, 10)
    ]
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(archiving, "_write_lines", fail_after_partial_write)
        archive_topic(spark, out, messages[:7])
    archive_topic(spark, out, messages[5:])
    archived_rows = collect_tuples(
        read_history(spark, f"{out}/json"), "seq", "event_id"
    )
    assert archived_rows == [(n, event_id(n)) for n in range(1, 10)]


def test_daily_totals_update_when_compaction_overwrites_partitions(spark, out):
    for number in (1, 2):
        archive_topic(spark, out, [message(number, as_json(delivery(number)))])
        compact_archive(spark, f"{out}/json", f"{out}/parquet", first_day=at().date())
        load_daily_totals(spark, Archive(f"{out}/parquet"), f"{out}/daily")
        assert collect_tuples(read_daily_totals(spark, f"{out}/daily"), "events") == [
            (number,)
        ]


def test_malformed_lines_can_be_quarantined(spark, out):
    # The second line is intentionally truncated.
    write_bare_envelopes(f"{out}/bare", at(), delivery(1), '{"event_id": ')
    history_df = read_history(spark, f"{out}/bare", quarantine=f"{out}/damaged")
    assert collect_tuples(history_df, "event_id") == [(event_id(1),)]
    ((file, line),) = collect_tuples(spark.read.parquet(f"{out}/damaged"))
    assert file.endswith("/day=01/events+0+0.json") and line == '{"event_id": '

    main(
        [
            "compact",
            f"--history={out}/bare?quarantine={out}/damaged",
            f"--target={out}/parquet",
        ]
    )
    assert read_ordered_event_ids(spark, f"{out}/parquet") == [event_id(1)]


def test_only_requested_fields_are_decoded(spark, out):
    write_bare_envelopes(out, at(), delivery(1, "payment", amount=2.0, status="paid"))
    projected_df = read_history(spark, out, fields=["event_type", "payload.status"])
    assert collect_rows(projected_df) == [
        {"event_type": "payment", "payload": {"status": "paid"}}
    ]


def test_projected_fields_from_native_archive_match_full_decode(spark, out):
    archive_topic(spark, out, odd_rows.MESSAGES)
    projected_df = read_history(
        spark, f"{out}/json", at(days=40), ENVELOPE_SCHEMA.names
    )
    decoded_df = read_history(spark, f"{out}/json", at(days=40)).select(
        *ENVELOPE_SCHEMA.names
    )
    assert collect_tuples(projected_df) == collect_tuples(decoded_df) != []

    # This line is intentionally truncated.
    write_bare_envelopes(f"{out}/json", at(), as_json(delivery(1))[:-1])
    with pytest.raises(Exception, match="Unreadable line"):
        read_history(spark, f"{out}/json", fields=["event_id"]).collect()


def test_archiver_rejects_directory_not_partitioned_by_event_date(spark, out):
    write_bare_envelopes(f"{out}/json", at(), delivery(1))
    with pytest.raises(ValueError, match="not filed by event day"):
        archive_topic(spark, out, [])


def test_import_renumbers_only_partitions_with_new_files(spark, out):
    root, new_year = f"{out}/bare", at()
    previous_day = new_year - timedelta(days=1)

    def run_import() -> tuple[list, set[Path]]:
        imported_df = import_archive(spark, root, f"{out}/adopted", f"{out}/damaged")
        rows = collect_tuples(imported_df, "arrival_date", "position", "event_id")
        return rows, set(Path(out, "adopted").glob("arrival_date=*/*.parquet"))

    # The second line is intentionally invalid JSON.
    write_bare_envelopes(root, previous_day, delivery(5), "oops", delivery(5))
    write_bare_envelopes(root, new_year, delivery(9, time=at(days=500)))
    _, files_before = run_import()
    write_bare_envelopes(root, previous_day, delivery(1))
    rows, files_after = run_import()

    expected = [
        (previous_day, 1, 1),
        (previous_day, 2, 5),
        (previous_day, 3, 5),
        (new_year, 1, 9),
    ]
    assert rows == [
        (day.date(), position, event_id(n)) for day, position, n in expected
    ]
    assert {file.parent.name for file in files_before ^ files_after} == {
        "arrival_date=2025-12-31"
    }
    assert run_import() == (rows, files_after)
    assert collect_tuples(spark.read.parquet(f"{out}/damaged"), "value") == [("oops",)]
