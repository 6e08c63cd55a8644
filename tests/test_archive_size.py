"""Test that archive rewrites are lossless and keep shuffle volume and storage size low."""

import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq

from tariffloom.operators.quality import compute_control_totals
from tariffloom.plans import archive
from tariffloom.sources.lake import read_history, write_json_archive
from tests import odd_rows
from tests.builders import as_json, at, delivery, event_id, frame
from tests.compare import collect_by_key, collect_rows, collect_tuples


def read_codecs(root: str, pattern: str) -> set[str]:
    footers = map(pq.read_metadata, Path(root).glob(pattern))
    return {footer.row_group(0).column(0).compression for footer in footers}


def write_gzip_events(root: str, day_offset: int, events: list[dict]) -> None:
    partition_dir = Path(root, f"{at(days=day_offset):year=%Y/month=%m/day=%d}")
    partition_dir.mkdir(parents=True)
    (partition_dir / "events.json.gz").write_bytes(
        gzip.compress("\n".join(map(as_json, events)).encode())
    )


def test_gzip_json_archive_preserves_lines_and_reduces_size(spark, out):
    history_df = frame(spark, [delivery(seq, minutes=seq) for seq in range(500)])
    write_json_archive(history_df, f"{out}/plain")
    write_json_archive(history_df, f"{out}/packed", compression="gzip")
    (uncompressed,) = (file.read_bytes() for file in Path(out, "plain").rglob("part-*"))
    (compressed,) = (file.read_bytes() for file in Path(out, "packed").rglob("part-*"))
    assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
        uncompressed.splitlines()
    )
    assert len(compressed) < len(uncompressed) / 4


def test_gzip_archive_compacts_losslessly_to_zstd_parquet(spark, out):
    write_json_archive(
        frame(spark, odd_rows.HISTORY), f"{out}/json", "archived_at", "gzip"
    )
    archive.compact_archive(spark, f"{out}/json", f"{out}/parquet")
    compacted_df = read_history(spark, f"{out}/parquet")
    assert collect_by_key(compacted_df, "seq") == collect_by_key(
        odd_rows.HISTORY, "seq"
    )
    assert read_codecs(f"{out}/parquet", "**/*.parquet") == {"ZSTD"}


def test_control_totals_count_distinct_ids_per_date_and_keep_rows_with_nulls(spark):
    replays = [delivery(2, replays=1), delivery(3, replays=1, time=at(days=1))]
    history = [
        delivery(1),
        *replays,
        delivery(4) | {"event_time": None, "event_id": None},
    ]
    totals = collect_rows(compute_control_totals(frame(spark, history)))
    counts = {row["event_date"]: (row["deliveries"], row["events"]) for row in totals}
    assert counts == {at().date(): (2, 1), at(days=1).date(): (1, 1), None: (1, 0)}


def test_import_shuffles_events_once(spark, out, monkeypatch, capsys):
    replace_partitions = archive.replace_partitions

    def explain_and_write(df, *args):
        df.explain("formatted")
        replace_partitions(df, *args)

    monkeypatch.setattr(archive, "replace_partitions", explain_and_write)
    write_gzip_events(f"{out}/bare", 0, [delivery(1), delivery(2)])
    archive.import_archive(spark, f"{out}/bare", f"{out}/adopted", f"{out}/damaged")
    assert (
        len(re.findall(r"\) Exchange\nInput .*payload#", capsys.readouterr().out)) == 1
    )
    assert read_codecs(f"{out}/adopted", "arrival_date=*/*.parquet") == {"ZSTD"}


def test_import_checkpoints_events_once(spark, out, monkeypatch):
    dataframe_cls = type(spark.range(0))
    checkpointed_columns = []
    checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_columns.extend(df.columns)
        return checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    write_gzip_events(f"{out}/bare", 0, [delivery(1), delivery(2)])
    archive.import_archive(spark, f"{out}/bare", f"{out}/adopted", f"{out}/damaged")
    assert checkpointed_columns.count("payload") == 1


def test_import_splits_only_large_partitions_into_multiple_files(
    spark, out, monkeypatch, spread_out
):
    monkeypatch.setattr(archive, "_LINES_PER_FILE", 100)
    seqs_by_day = {0: [*range(500, 0, -1), *[7] * 500], 1: [*range(30)]}
    for day, seqs in seqs_by_day.items():
        write_gzip_events(f"{out}/bare", day, list(map(delivery, seqs)))
    imported_df = archive.import_archive(
        spark, f"{out}/bare", f"{out}/adopted", f"{out}/damaged"
    )

    assert collect_tuples(imported_df, "arrival_date", "position", "event_id") == [
        (at(days=day).date(), position, event_id(seq))
        for day, seqs in seqs_by_day.items()
        for position, seq in enumerate(sorted(seqs), 1)
    ]
    large_row_counts, small_row_counts = (
        [pq.read_metadata(file).num_rows for file in partition_dir.glob("*.parquet")]
        for partition_dir in sorted(Path(out, "adopted").glob("arrival_date=*"))
    )
    assert 8 <= len(large_row_counts) <= 12 and max(large_row_counts) < 150
    assert small_row_counts == [30]
