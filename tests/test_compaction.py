"""Tests that archive compaction scans its source once and still detects data loss."""

from pathlib import Path

import pytest

from tariffloom.plans import archive
from tariffloom.sources import lake
from tests.builders import as_json, at, delivery, event_id, frame
from tests.compare import assert_same_rows, collect_rows, collect_tuples
from tests.sessions import bytes_read

EVENTS = [delivery(seq) for seq in (10, 20, 30)]


def append_lines(out: str, *lines: str) -> Path:
    file = Path(out, "json", f"{at():year=%Y/month=%m/day=%d}", "added.json")
    file.write_text("\n".join(lines))
    return file


def compact(spark, out: str, **options):
    return archive.compact_archive(spark, f"{out}/json", f"{out}/parquet", **options)


def test_json_source_is_read_once(spark, out):
    lake.write_json_archive(frame(spark, EVENTS), f"{out}/json")
    # Unknown keys are not copied to Parquet, so this padded line dominates the bytes read.
    padded_prefix = (
        '{"seq":1,"archived_at":"2026-01-01T00:00:00Z","padding":"' + "x" * 10**6 + '",'
    )
    file_size = (
        append_lines(out, padded_prefix + as_json(delivery(1))[1:]).stat().st_size
    )

    bytes_before = bytes_read(spark)
    assert collect_tuples(compact(spark, out), "deliveries") == [(4,)]
    assert file_size <= bytes_read(spark) - bytes_before < 1.5 * file_size


def test_totals_reuse_reconciliation_metrics(spark, out, capsys):
    lake.write_json_archive(frame(spark, EVENTS), f"{out}/json")
    compact(spark, out).explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_line_lost_in_decoding_aborts_partition_overwrite(spark, out, monkeypatch):
    lake.write_json_archive(frame(spark, EVENTS), f"{out}/json")
    original_decode = lake.decode_lines
    monkeypatch.setattr(
        lake, "decode_lines", lambda df, **_: original_decode(df).filter("seq != 20")
    )
    with pytest.raises(RuntimeError, match="3 lines for these days, but 2 events"):
        compact(spark, out)
    assert not Path(out, "parquet").exists()


def test_line_misplaced_in_later_partition_aborts_overwrite(spark, out):
    lake.write_json_archive(frame(spark, EVENTS), f"{out}/json")
    append_lines(out, as_json(delivery(1, time=at(days=-1))))
    with pytest.raises(RuntimeError, match="4 lines for these days, but 3 events"):
        compact(spark, out, first_day=at().date())
    assert not Path(out, "parquet").exists()


def test_row_lost_on_write_raises(spark, out, monkeypatch):
    lake.write_json_archive(frame(spark, EVENTS), f"{out}/json")
    original_write = archive.replace_partitions
    monkeypatch.setattr(
        archive,
        "replace_partitions",
        lambda df, *args: original_write(df.filter("seq != 20"), *args),
    )
    with pytest.raises(RuntimeError, match="now holds 2"):
        compact(spark, out)


def test_line_without_seq_renumbers_entire_archive(spark, out):
    lake.write_json_archive(frame(spark, EVENTS), f"{out}/json", "archived_at")
    append_lines(out, as_json(delivery(99)))
    compact(spark, out)
    actual = collect_tuples(
        lake.read_history(spark, f"{out}/parquet"), "seq", "event_id"
    )
    assert actual == list(enumerate(map(event_id, (99, 10, 20, 30)), 1))


def test_preserves_duplicates_nulls_and_empty_strings(spark, out):
    history = [*EVENTS, EVENTS[0], delivery(40, reason="") | {"customer": None}]
    lake.write_json_archive(frame(spark, history), f"{out}/json", "archived_at")
    assert collect_tuples(
        compact(spark, out), "deliveries", "events", "reason_chars"
    ) == [(5, 4, 0)]
    assert_same_rows(collect_rows(lake.read_history(spark, f"{out}/parquet")), history)


def test_empty_archive_returns_no_totals(spark, out):
    lake.write_json_archive(frame(spark, []), f"{out}/json")
    assert collect_rows(compact(spark, out)) == []
    assert collect_rows(compact(spark, out, first_day=at().date())) == []


def test_incremental_run_without_recent_partitions_returns_no_totals(spark, out):
    lake.write_json_archive(frame(spark, EVENTS), f"{out}/json")
    assert collect_rows(compact(spark, out, first_day=at(days=1).date())) == []
