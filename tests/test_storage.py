"""Tests for state tables, SQL databases and the event archive."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tariffloom.plans import maintenance, operations
from tariffloom.plans.archive import compact_archive
from tariffloom.plans.operations import ALERTS, LEDGER, SUMMARIES
from tariffloom.schemas import (
    DOUBLE,
    BOOLEAN,
    TIMESTAMP,
    LONG,
    MONEY,
    STRING,
    build_schema,
)
from tariffloom.sources import files
from tariffloom.sources.database import CatalogDatabase
from tariffloom.sources.jdbc import open_database
from tariffloom.sources.lake import read_history, write_json_archive
from tariffloom.sources.state import Table, TableSet
from tariffloom.sources.tables import (
    append_absent,
    build_key_range_filter,
    repartition_for_parallelism,
)
from tests import odd_rows
from tests.builders import as_json, at, delivery, envelope, event_id, frame
from tests.compare import collect_by_key, collect_rows, collect_tuples
from tests.sessions import create_database

PAIR_SCHEMA = build_schema(name=STRING, amount=LONG)
LATEST = Table("latest", PAIR_SCHEMA, key=("name",))
LOG = Table("log", PAIR_SCHEMA)


def pairs(spark, **amounts):
    return frame(
        spark, [{"name": name, "amount": n} for name, n in amounts.items()], PAIR_SCHEMA
    )


def list_files(directory: str) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


def test_batch_compaction_reduces_directory_count_and_preserves_rows(
    spark, out, monkeypatch
):
    monkeypatch.setattr(maintenance, "COMMITS_PER_MERGE", 4)
    num_commits = 13
    for batch_id in range(num_commits):
        batch_df = pairs(spark, always=batch_id, **{f"only_{batch_id:02d}": batch_id})
        tables = TableSet(spark, out)
        tables.commit({LATEST: batch_df, LOG: batch_df}, {"batch": batch_id})
        maintenance.compact_if_due(tables)

    tables = TableSet(spark, out)
    unique_rows = [
        (f"only_{batch_id:02d}", batch_id) for batch_id in range(num_commits)
    ]
    assert tables.marks["batch"] == num_commits - 1
    assert [len(tables.batches[table]) for table in (LATEST, LOG)] == [2, 4]
    assert len(tables.batch_folders()) == 4 + 4
    for _ in range(2):
        maintenance.merge_batches(tables)
        assert collect_tuples(tables.read(LATEST)) == [
            ("always", num_commits - 1),
            *unique_rows,
        ]
        assert collect_tuples(tables.read(LOG)) == [
            *(("always", n) for n in range(num_commits)),
            *unique_rows,
        ]
        assert collect_tuples(tables.changes_since(LATEST, 3)) == [
            ("always", num_commits - 1),
            *unique_rows[3:],
        ]
    assert len(tables.batch_folders()) == 2


def test_merge_reports_but_never_deletes_directories_from_previous_run(
    spark, out, monkeypatch
):
    for batch_id in range(2):
        TableSet(spark, out).commit({LOG: pairs(spark, a=batch_id)})
    files_before = list_files(out)
    monkeypatch.setattr(files, "_own_folders", set())
    for _ in range(2):
        assert len(maintenance.merge_batches(TableSet(spark, out))) == 2
    assert files_before < list_files(out)


def test_empty_commit_adds_no_files(spark, out):
    tables = TableSet(spark, out)
    tables.commit({LATEST: pairs(spark, a=1)}, {"batch": 0})
    files_before = list_files(out)
    tables.commit({LATEST: pairs(spark), LOG: pairs(spark)}, {"batch": 0})
    assert list_files(out) == files_before


def test_commit_is_atomic_when_one_write_fails(spark, out):
    failing_df = pairs(spark, a=1).withColumn(
        "amount", F.raise_error("broken").cast("long")
    )
    with pytest.raises(Exception, match="broken"):
        TableSet(spark, out).commit({LOG: pairs(spark, a=1), LATEST: failing_df})
    assert TableSet(spark, out).read(LOG).isEmpty()


def test_conflicting_concurrent_commit_is_rejected(spark, out):
    first_writer = TableSet(spark, out)
    second_writer = TableSet(spark, out)
    first_writer.commit({LATEST: pairs(spark, a=1)})
    with pytest.raises(FileExistsError):
        second_writer.commit({LATEST: pairs(spark, a=2)})
    assert collect_tuples(TableSet(spark, out).read(LATEST)) == [("a", 1)]


def test_seed_rows_do_not_overwrite_existing_table(spark, out):
    tables = TableSet(spark, out)
    tables.create_absent({LATEST: pairs(spark, a=1)})
    tables.create_absent({LATEST: pairs(spark, b=2), LOG: pairs(spark, c=3)})
    assert collect_tuples(tables.read(LATEST).union(tables.read(LOG))) == [
        ("a", 1),
        ("c", 3),
    ]


@pytest.mark.parametrize("groups", [3, 200])
def test_key_range_filter_selects_rows_in_range(spark, groups):
    df = spark.range(5000).withColumn("group", F.col("id") % groups)
    recent_df = df.filter("id BETWEEN 4000 AND 4600")
    assert collect_tuples(
        df.filter(build_key_range_filter(recent_df, ["id", "group"]))
    ) == collect_tuples(recent_df)


def test_repartitions_only_tables_with_few_small_files(spark, out):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(100, numPartitions=1)
    df.write.parquet(f"{out}/one")
    df.repartition(parallelism).write.parquet(f"{out}/many")
    assert (
        repartition_for_parallelism(df, f"{out}/one").rdd.getNumPartitions()
        == parallelism
    )
    assert repartition_for_parallelism(df, f"{out}/many") is df


@pytest.fixture(params=["catalog", "jdbc"])
def database(request, spark):
    return create_database(spark, request.param)


def test_column_types_round_trip_through_database(spark, database):
    schema = build_schema(
        text=STRING, number=DOUBLE, money=MONEY, instant=TIMESTAMP, flag=BOOLEAN
    )
    values = ("回線\n'" * 20_000, 0.1, Decimal("-1.05"), at(microseconds=1), True)
    rows = [dict(zip(schema.names, values, strict=True)), {"text": ""}, {}]
    database.publish_table(frame(spark, rows, schema), "everything")
    assert collect_tuples(database.read_table("everything")) == collect_tuples(
        frame(spark, rows, schema)
    )


def test_overwrite_upsert_and_insert_if_absent(spark, database):
    database.publish_table(pairs(spark, gone=0), "pairs", ["name"])
    database.publish_table(pairs(spark, a=1, b=1), "pairs", ["name"])
    database.upsert_table(pairs(spark, b=2, c=2), "pairs", ["name"])
    database.insert_absent(pairs(spark, c=3, d=3), "pairs", ["name"])
    assert collect_tuples(database.read_table("pairs")) == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
        ("d", 3),
    ]


def test_schema_evolution_preserves_existing_rows_and_columns(spark, database):
    existing_df = pairs(spark, a=1).select(F.lit("theirs").alias("note"), "name")
    database.publish_table(existing_df, "pairs", ["name"])
    database.insert_absent(pairs(spark, b=2), "pairs", ["name"])
    assert collect_tuples(database.read_table("pairs"), "name", "amount", "note") == [
        ("a", None, "theirs"),
        ("b", 2, None),
    ]


def test_keys_differing_in_case_or_length_remain_distinct(spark, database):
    amounts_by_name = {
        "a": 1,
        "A": 2,
        "a ": 3,
        "": 4,
        "x" * 5_000: 5,
        "x" * 5_000 + "y": 6,
    }
    for _ in range(2):
        database.insert_absent(pairs(spark, **amounts_by_name), "pairs", ["name"])
    assert dict(collect_tuples(database.read_table("pairs"))) == amounts_by_name


@pytest.mark.parametrize("write", ["publish_table", "upsert_table", "insert_absent"])
def test_failed_write_preserves_existing_rows(spark, database, write):
    database.publish_table(pairs(spark, a=1), "pairs", ["name"])
    failing_df = spark.range(2).selectExpr(
        "'b' AS name", "bigint(raise_error('broken')) AS amount"
    )
    with pytest.raises(Exception, match="broken"):
        getattr(database, write)(failing_df, "pairs", ["name"])
    assert collect_tuples(database.read_table("pairs")) == [("a", 1)]


def test_writes_to_externally_created_table_use_its_primary_key(spark):
    database = create_database(spark, "jdbc")
    database._transact(
        'CREATE TABLE "pairs" ("name" VARCHAR(64) PRIMARY KEY, "amount" BIGINT)'
    )
    database.insert_absent(pairs(spark, a=1, b=1), "pairs", ["name"])
    database.upsert_table(pairs(spark, b=2), "pairs", ["name"])
    assert collect_tuples(database.read_table("pairs")) == [("a", 1), ("b", 2)]


def test_append_does_not_commit_temporary_files_from_killed_job(spark, out):
    df = pairs(spark, a=1)
    df.write.parquet(f"{out}/_temporary/0/task_202601010000_0001_m_000000")
    append_absent(df, out, ["amount"])
    assert collect_tuples(spark.read.parquet(out)) == [("a", 1)]


def test_mysql_ddl_uses_primary_keys_microseconds_and_binary_collation(
    spark, monkeypatch
):
    mysql = open_database(spark, "jdbc:mysql://db/billing")
    statements = []
    monkeypatch.setattr(mysql, "has_table", lambda _: False)
    monkeypatch.setattr(mysql, "_transact", statements.append)
    mysql.ensure_table(LEDGER.name, LEDGER.schema, ["event_id"])
    mysql.ensure_table(SUMMARIES.name, SUMMARIES.schema, SUMMARIES.key)
    mysql.ensure_table("raw", PAIR_SCHEMA, ["amount"], primary=False)

    assert statements[0] == (
        'CREATE TABLE "processed_events" (`event_id` LONGTEXT, `processed_at` DATETIME(6), '
        '`event_id_sha256` VARCHAR(64) NOT NULL, PRIMARY KEY ("event_id_sha256")) '
        "CHARACTER SET utf8mb4 COLLATE utf8mb4_bin"
    )
    assert "`payment_amount` DECIMAL(18,2)" in statements[1]
    assert 'PRIMARY KEY ("customer_id")' in statements[1]
    assert ', KEY ("amount")' in statements[2]


def test_catalog_rejects_cluster_without_shared_warehouse():
    conf = {"spark.sql.warehouse.dir": "file:/home/job/spark-warehouse"}
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn"), conf=conf
    )
    with pytest.raises(RuntimeError, match="spark.sql.warehouse.dir"):
        CatalogDatabase(cluster_session, "serving")


def test_missing_table_and_unsafe_table_name_raise(database):
    with pytest.raises(LookupError):
        database.read_table("absent")
    with pytest.raises(ValueError):
        database.has_table("pairs; DROP TABLE pairs")


def test_new_catalog_discovers_existing_tables(spark, out):
    CatalogDatabase(spark, "first_run", out).publish_table(pairs(spark, a=1), "pairs")
    assert collect_tuples(
        CatalogDatabase(spark, "second_run", out).read_table("pairs")
    ) == [("a", 1)]


def test_serving_sync_applies_changes_and_preserves_resolved_alerts(
    spark, out, database
):
    failures = [delivery(seq, "payment", seq, status="failed") for seq in (1, 2)]
    state = TableSet(spark, out)
    operations.catch_up(state, frame(spark, failures[:1]))
    operations.sync_serving_tables(state, database)
    resolved_df = state.read(ALERTS).withColumn("resolved", F.lit(True))
    database.upsert_table(resolved_df, ALERTS.name, ALERTS.key)

    operations.catch_up(state, frame(spark, [*failures, delivery(3, "usage", 1)]))
    operations.sync_serving_tables(state, database)
    assert collect_tuples(database.read_table(SUMMARIES.name)) == collect_tuples(
        state.read(SUMMARIES)
    )
    for alerts_df in (
        database.read_table(ALERTS.name),
        TableSet(spark, out).read(ALERTS),
    ):
        flags = collect_tuples(alerts_df, "event_id", "resolved")
        assert flags == [(event_id(1), True), (event_id(2), False)]


def test_serving_sync_without_changes_is_noop(spark, out):
    state = TableSet(spark, f"{out}/state")
    serving_db = CatalogDatabase(spark, "idle", f"{out}/sql")
    operations.catch_up(state, frame(spark, [delivery(1, "payment", status="failed")]))
    operations.sync_serving_tables(state, serving_db, (SUMMARIES, ALERTS, LEDGER))
    files_before = list_files(out)
    operations.sync_serving_tables(state, serving_db, (SUMMARIES, ALERTS, LEDGER))
    assert list_files(out) == files_before


def test_archive_compaction_is_lossless_and_idempotent(spark, out):
    source, target = f"{out}/json", f"{out}/parquet"
    write_json_archive(frame(spark, odd_rows.HISTORY), source, filed_by="archived_at")
    original_contents = {
        file: file.read_bytes() for file in Path(source).rglob("*.txt")
    }

    for _ in range(2):
        totals_df = compact_archive(spark, source, target)
    assert collect_by_key(read_history(spark, target), "seq") == collect_by_key(
        odd_rows.HISTORY, "seq"
    )
    assert sum(row["deliveries"] for row in collect_rows(totals_df)) == len(
        odd_rows.HISTORY
    )
    assert {
        file: file.read_bytes() for file in Path(source).rglob("*.txt")
    } == original_contents

    expected_partitions = {
        f"{event['event_time']:year=%Y/month=%m/day=%d}" for event in odd_rows.HISTORY
    }
    actual_partitions = [
        str(file.parent.relative_to(target)) for file in Path(target).rglob("*.parquet")
    ]
    assert sorted(actual_partitions) == sorted(expected_partitions)


def test_incremental_compaction_requires_event_time_partitioning(spark, out):
    history_df = frame(
        spark, [delivery(seq, time=at(days=seq - 1)) for seq in range(3)]
    )
    for partition_col in ("event_time", "archived_at"):
        write_json_archive(history_df, f"{out}/{partition_col}", partition_col)

    with pytest.raises(ValueError, match="compacted whole"):
        compact_archive(spark, f"{out}/archived_at", f"{out}/parquet", at().date())
    compact_archive(spark, f"{out}/event_time", f"{out}/parquet", at().date())
    assert collect_tuples(read_history(spark, f"{out}/parquet"), "seq") == [(1,), (2,)]
    assert collect_tuples(read_history(spark, f"{out}/parquet", after=at()), "seq") == [
        (2,)
    ]


@pytest.mark.parametrize("filed_by", ["event_time", "archived_at"])
def test_cutoff_returns_later_events_regardless_of_partitioning(spark, out, filed_by):
    history = [
        delivery(1, time=at(days=5)),
        delivery(2, time=at(days=5, microseconds=1), archived_at=at(days=-1)),
        delivery(3, time=at(days=-1), archived_at=at(days=9)),
    ]
    write_json_archive(frame(spark, history), f"{out}/json", filed_by)
    after_cutoff_df = read_history(
        spark, f"{out}/json", after="2026-01-06T05:30:00+05:30"
    )
    assert collect_rows(after_cutoff_df) == [history[1]]


def test_corrupt_record_fails_read_unless_its_partition_is_pruned(spark, out):
    archive_path = f"{out}/json"
    recent_event = delivery(2, time=at(days=5))
    write_json_archive(frame(spark, [delivery(1), recent_event]), archive_path)
    # Synthetic corrupt record: a truncated JSON line.
    Path(archive_path, "year=2026/month=01/day=01/damaged.txt").write_text(
        '{"event_id": '
    )

    assert collect_rows(read_history(spark, archive_path, after=at(days=2))) == [
        recent_event
    ]
    with pytest.raises(Exception, match="Unreadable line"):
        read_history(spark, archive_path).collect()


def test_reads_externally_written_json_lines(spark, out):
    events = [delivery(seq, data_gb=1.5) for seq in (1, 2)]
    Path(out, "events.json").write_text("\n\n".join(map(as_json, events)))
    sorted_rows = collect_rows(read_history(spark, out).orderBy("seq"))
    assert list(map(envelope, sorted_rows)) == list(map(envelope, events))
