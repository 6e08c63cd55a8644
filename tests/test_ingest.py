"""Tests for the jobs that ingest events into the topic, using reference results and round trips."""

import json
import os
import uuid
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tariffloom import schemas
from tariffloom.operators.messages import (
    decode_headers,
    serialize_envelope,
    build_keyed_messages,
)
from tariffloom.plans import ingest
from tariffloom.queries import ingest as queries
from tariffloom.sources import files
from tariffloom.sources.tables import read_customers
from tariffloom.sources.topic import FileTopic, KafkaTopic
from tariffloom.streaming.runner import await_all, for_each_batch
from tests import odd_rows
from tests.builders import (
    write_stream_file,
    as_json,
    at,
    delivery,
    envelope,
    frame,
    message,
    request,
)
from tests.compare import (
    assert_matches_sql,
    collect_by_key,
    collect_rows,
    run_sql,
    collect_tuples,
)

NOW = at(days=400)


def expected_customers() -> dict[int, dict]:
    return {
        row["customer_id"]: {
            name: row.get(name, row["tenure"]) for name in schemas.CUSTOMER_SCHEMA.names
        }
        for row in odd_rows.CUSTOMER_SHEET
        if (row["customer_id"] or 0) >= 1 and row["tenure"] is not None
    }


def run_wrap_activity(spark, out):
    activity_df = frame(spark, odd_rows.ACTIVITY, schemas.ACTIVITY_SCHEMA)
    sheet_df = frame(spark, odd_rows.CUSTOMER_SHEET, schemas.CUSTOMER_SHEET_SCHEMA)
    return ingest.write_activity_envelopes(
        activity_df, sheet_df, f"{out}/json", f"{out}/aside", NOW
    )


def test_envelopes_match_reference_customer_lookup(spark, odd_tables):
    customers = expected_customers()
    matched = {
        row["activity_id"]: row
        for row in odd_rows.ACTIVITY
        if row["customer_id"] in customers
    }
    envelopes = collect_by_key(
        queries.build_envelopes_job(spark, odd_tables, NOW.isoformat()), "activity_id"
    )

    assert envelopes.keys() == matched.keys()
    new_ids = [
        envelopes[activity_id]["event_id"]
        for activity_id, row in matched.items()
        if not row["event_id"]
    ]
    assert len(set(new_ids)) == len(new_ids) > 0
    assert all(new_id == str(uuid.UUID(new_id)) for new_id in new_ids)
    for activity_id, row in matched.items():
        assert envelopes[activity_id] == row | {
            "event_id": row["event_id"] or envelopes[activity_id]["event_id"],
            "event_time": row["event_time"] or NOW,
            "customer": customers[row["customer_id"]],
        }


def test_every_activity_is_written_with_all_customer_fields_or_quarantined(spark, out):
    run_wrap_activity(spark, out)
    written = [
        json.loads(line) for (line,) in collect_tuples(spark.read.text(f"{out}/json"))
    ]
    quarantined = collect_rows(spark.read.parquet(f"{out}/aside"))

    assert all(
        list(event["customer"]) == schemas.CUSTOMER_SCHEMA.names for event in written
    )
    assert collect_by_key(written + quarantined, "activity_id").keys() == {
        row["activity_id"] for row in odd_rows.ACTIVITY
    }


def test_generated_event_ids_are_deterministic(spark, out):
    first_run_ids = collect_tuples(
        run_wrap_activity(spark, out), "activity_id", "event_id"
    )
    assert (
        collect_tuples(run_wrap_activity(spark, out), "activity_id", "event_id")
        == first_run_ids
    )


def test_published_messages_match_accepted_requests(spark, odd_tables):
    published_df = queries.ingest_events_job(spark, odd_tables)
    assert_matches_sql(
        published_df.drop("msg_value"), queries.ACCEPTED_HEADERS_SQL, odd_tables
    )

    bodies = {row["request_id"]: row["body"] for row in odd_rows.REQUESTS}
    for row in collect_rows(published_df):
        body = json.loads(bodies[row["request_id"]])
        value = json.loads(row["msg_value"])
        value["event_time"] = datetime.fromisoformat(value["event_time"])
        assert value == envelope(body | row)


def test_every_request_is_published_or_quarantined_exactly_once_after_retry(spark, out):
    topic = FileTopic(f"{out}/topic")
    for requests in (odd_rows.REQUESTS[:120], odd_rows.REQUESTS):
        ingest.ingest_requests(
            frame(spark, requests, schemas.REQUEST_SCHEMA), topic, f"{out}/refused"
        )

    messages = collect_rows(topic.read(spark))
    quarantined = collect_rows(spark.read.parquet(f"{out}/refused"))
    request_ids = [row["msg_offset"] for row in messages] + [
        row["request_id"] for row in quarantined
    ]
    assert sorted(request_ids) == [row["request_id"] for row in odd_rows.REQUESTS]
    assert all(row.pop("errors") and row in odd_rows.REQUESTS for row in quarantined)


def test_replay_round_trips_archived_events(spark, odd_tables):
    replayed = collect_by_key(queries.replay_archive_to_topic(spark, odd_tables), "seq")
    assert len(replayed) == len(odd_rows.HISTORY)

    partitions_by_key = defaultdict(set)
    for event in odd_rows.HISTORY:
        row = replayed[event["seq"]]
        assert envelope(row) == envelope(event)
        assert row["msg_key"] == str(event["customer_id"])
        assert "\n" not in row["msg_value"]
        assert json.loads(row["msg_value"]) == envelope(event) | {
            "event_time": event["event_time"].isoformat(timespec="microseconds"),
            "payload": {
                key: value
                for key, value in event["payload"].items()
                if value is not None
            },
        }
        partitions_by_key[row["msg_key"]].add(row["msg_partition"])
    assert all(
        partitions in ({0}, {1}, {2}) for partitions in partitions_by_key.values()
    )


def test_replay_serializes_only_after_range_shuffle(
    spark, odd_tables, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    queries.replay_archive_to_topic(spark, odd_tables)
    after_shuffle, before_shuffle = capsys.readouterr().out.split(
        "Exchange rangepartitioning"
    )
    assert "msg_value" in after_shuffle
    assert "msg_value" not in before_shuffle
    assert (
        "RoundRobinPartitioning" in before_shuffle
    ), "a single file is still spread over the cores"


# Synthetic test data: events with one null column each, and an exact duplicate pair.
INCOMPLETE_EVENTS = [
    delivery(seq) | {name: None} for seq, name in enumerate(schemas.HISTORY.names)
]
DUPLICATE_EVENTS = [delivery(20, reason="")] * 2


@pytest.mark.parametrize("events", [[], INCOMPLETE_EVENTS + DUPLICATE_EVENTS])
def test_replay_and_retry_preserve_nulls_and_duplicates(spark, spread_out, out, events):
    topic = FileTopic(f"{out}/topic")
    history_df = frame(spark, events)
    expected = collect_tuples(
        build_keyed_messages(history_df, serialize_envelope(), "seq")
    )
    for _ in range(2):
        ingest.replay_archive(history_df, topic)
        assert collect_tuples(topic.read(spark)) == expected


def test_replay_retry_does_not_duplicate_messages(spark, out):
    topic = FileTopic(f"{out}/topic")
    for events in (odd_rows.HISTORY[100:300], odd_rows.HISTORY):
        ingest.replay_archive(frame(spark, events), topic)
    messages_df = spark.read.parquet(topic.path)
    assert collect_tuples(messages_df, "origin_number") == [
        (e["seq"],) for e in odd_rows.HISTORY
    ]
    assert len(collect_by_key(messages_df, "msg_offset")) == len(odd_rows.HISTORY)


def test_batches_with_same_source_ids_get_consecutive_offsets(spark, out):
    topic = FileTopic(f"{out}/topic")
    events = [delivery(seq) for seq in range(1, 7)]
    for _ in range(2):
        for batch in (events[:3], events[3:]):
            requests = [
                request(request_id, as_json(event))
                for request_id, event in enumerate(batch, 1)
            ]
            ingest.ingest_requests(
                frame(spark, requests, schemas.REQUEST_SCHEMA), topic, f"{out}/refused"
            )
        ingest.replay_archive(frame(spark, events[:3]), topic)

    published = collect_tuples(
        decode_headers(topic.read(spark)), "msg_offset", "event_id"
    )
    assert published == list(enumerate((e["event_id"] for e in events + events[:3]), 1))


def test_publish_is_atomic_and_appends_after_other_producers_messages(
    spark, out, monkeypatch
):
    topic = FileTopic(f"{out}/topic")
    history_df = frame(spark, [delivery(1), delivery(3)])
    write_stream_file(topic.path, [message(7, "theirs")], schemas.MESSAGE_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(files, "reveal_own", lambda *_: None)
        ingest.replay_archive(history_df, topic)
    assert collect_tuples(topic.read(spark), "msg_offset") == [(7,)]
    ingest.replay_archive(history_df, topic)
    assert collect_tuples(topic.read(spark), "msg_offset") == [(7,), (8,), (10,)]


def test_stream_with_one_file_per_trigger_reads_in_offset_order(spark, spread_out, out):
    topic = FileTopic(f"{out}/topic", max_files_per_trigger=1)
    batches = []
    for seq_range in (range(1, 41), range(41, 44)):
        ingest.replay_archive(
            frame(spark, list(map(delivery, seq_range))).repartition(4), topic
        )

    def record_offsets(batch_df, _):
        batches.append(collect_tuples(batch_df, "msg_offset"))

    await_all(
        for_each_batch(topic.stream(spark), record_offsets, f"{out}/checkpoint", None)
    )
    assert len(batches) > 5
    assert [offset for batch in batches for (offset,) in batch] == list(range(1, 44))


def test_file_mtimes_follow_task_order_regardless_of_completion_time(spark, out):
    parts = [
        Path(out, f"part-{task:05d}-c000.parquet") for task in (0, 7, 99_999, 100_000)
    ]
    for part, mtime in zip(parts, (300, 100, 300, 200), strict=True):
        part.touch()
        os.utime(part, (mtime, mtime))
    files.set_mtimes_in_task_order(spark, out)
    assert [part.stat().st_mtime_ns // 10**6 for part in parts] == list(
        range(300_000, 300_004)
    )


def test_kafka_replay_sends_bounded_batches_in_order_and_resumes_on_retry(
    spark, out, monkeypatch
):
    sent_batches = []

    def fake_send(_, records_df):
        if len(sent_batches) == 2 and not recovered:
            raise OSError("unreachable")
        sent_batches.append(
            [
                (row["partition"], json.loads(row["value"]))
                for row in collect_rows(records_df)
            ]
        )

    monkeypatch.setattr(KafkaTopic, "send", fake_send)
    topic = KafkaTopic(
        "broker:9092", "billing", progress=f"{out}/sent", messages_per_send=40
    )
    events = [
        delivery(2**60 + n, customer_id=n % 2 * n, time=at(hours=n)) for n in range(130)
    ]
    recovered = False
    with pytest.raises(OSError):
        ingest.replay_archive(frame(spark, events[::-1]), topic)
    recovered = True
    ingest.replay_archive(frame(spark, events), topic)

    assert list(map(len, sent_batches)) == [40, 40, 40, 10]
    partition_times = [
        (partition, event["event_time"])
        for batch in sent_batches
        for partition, event in batch
    ]
    assert sorted(partition_times, key=lambda pair: pair[0]) == sorted(
        set(partition_times)
    )


def test_unreadable_messages_are_quarantined_verbatim(spark, odd_tables, out):
    ingest.decode_topic(frame(spark, odd_rows.MESSAGES, schemas.MESSAGE_SCHEMA), out)
    assert run_sql(queries.UNREADABLE_MESSAGES_SQL, odd_tables).num_rows > 0
    assert_matches_sql(
        spark.read.parquet(out), queries.UNREADABLE_MESSAGES_SQL, odd_tables
    )


def test_customer_csv_load_quarantines_invalid_rows_with_reason(spark, out):
    Path(out, "customers.csv").write_text(
        "CustomerID,Tenure,ContractType,InternetService,PaymentMethod,MonthlyCharges,TotalCharges\n"
        "1,3,Month,DSL,Card,20.5,61.5\n"
        '1,4,"Two\nYear",Fiber,,n/a,\n'
        "1,many,Month,DSL,Card,20.5,\n"
        ",3,Month,DSL,Card,20.5,\n"
        "0,3,Month,DSL,Card,20.5,\n"
    )
    sheet_df = read_customers(spark, f"{out}/customers.csv")
    dimension_df = ingest.load_customers(
        sheet_df, f"{out}/dimension", f"{out}/unusable"
    )

    assert collect_tuples(dimension_df) == [
        (1, 2, "Two\nYear", "Fiber", None, 4, None, 3)
    ]
    assert collect_tuples(
        spark.read.parquet(f"{out}/unusable"), "sheet_row", "reason"
    ) == [
        (3, "missing_tenure"),
        (4, "missing_customer_id"),
        (5, "customer_id_below_one"),
    ]
