"""Tests for message decoding and encoding, using synthetic and deliberately malformed messages."""

import json

import pytest

from tariffloom.operators.messages import decode_events
from tariffloom.schemas import ENVELOPE_SCHEMA, MESSAGE_SCHEMA, PAYLOAD_SCHEMA
from tariffloom.sources.topic import (
    FileTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from tests.builders import as_json, delivery, envelope, frame, message
from tests.compare import collect_by_key, collect_rows

EVENT = delivery(1, "payment", amount=70.5, status="failed")
NULL_PAYLOAD = dict.fromkeys(PAYLOAD_SCHEMA.names)


def decode_values(spark, *values) -> list[dict]:
    messages_df = frame(
        spark, [message(n, value) for n, value in enumerate(values)], MESSAGE_SCHEMA
    )
    by_offset = collect_by_key(decode_events(messages_df), "msg_offset")
    return [by_offset[offset] for offset in range(len(values))]


def test_valid_message_decodes_to_original_event(spark):
    (row,) = decode_values(spark, as_json(EVENT, unknown=[1]))
    assert row["readable"]
    assert envelope(row) == envelope(EVENT)


def test_unreadable_messages_have_null_envelope_fields(spark):
    values = [
        None,
        "",
        "null",
        as_json(EVENT)[:-1],
        as_json(EVENT) + "{}",
        as_json(EVENT, event_id=1),
        as_json(EVENT, event_time=1_767_225_600),
        as_json(EVENT, event_type=None),
        as_json(EVENT, customer_id="7"),
        as_json(EVENT, customer_id=7.0),
        as_json(EVENT, customer_id=2**63),
        as_json(EVENT, payload=[]),
        as_json(EVENT, without="payload"),
    ]
    for row in decode_values(spark, *values):
        assert row["readable"] is False, row["msg_value"]
        assert envelope(row) == dict.fromkeys(ENVELOPE_SCHEMA.names)


def test_type_mismatch_nulls_only_affected_field(spark):
    payload = {
        "amount": "48.20",
        "minutes": 12.5,
        "status": False,
        "invoice_id": 7,
        "data_gb": 3,
    }
    bad_payload_row, bad_customer_row = decode_values(
        spark, as_json(EVENT, payload=payload), as_json(EVENT, customer=json.dumps({}))
    )
    assert bad_payload_row["payload"] == NULL_PAYLOAD | {"data_gb": 3.0}
    assert envelope(bad_customer_row) == envelope(EVENT) | {"customer": None}


def test_decoding_does_not_validate_or_normalise(spark):
    overrides = {"event_id": " Not-A-UUID", "event_type": "refund", "customer_id": -1}
    (row,) = decode_values(spark, as_json(EVENT, **overrides))
    assert envelope(row) == envelope(EVENT) | overrides


def test_duplicate_json_key_uses_last_value_even_on_type_mismatch(spark):
    (row,) = decode_values(
        spark, as_json(EVENT).replace('"failed"', '"failed", "amount": "x"')
    )
    assert row["payload"] == NULL_PAYLOAD | {"status": "failed"}


def test_from_kafka_converts_records_to_messages(spark):
    record_sql = "SELECT binary('7') key, binary('é') value, 'billing' topic, 2 partition, 9L offset"
    assert collect_rows(from_kafka(spark.sql(record_sql))) == [
        message(9, "é", partition=2, key="7")
    ]


def test_to_kafka_orders_records_by_offset_per_key(spark, spread_out):
    messages = [message(n, str(n), key=str(n % 5)) for n in reversed(range(50))]
    records = collect_rows(to_kafka(frame(spark, messages, MESSAGE_SCHEMA)))
    for key in range(5):
        values = [
            int(record["value"]) for record in records if record["key"] == str(key)
        ]
        assert values == list(range(key, 50, 5))


def test_kafka_topic_reads_from_earliest_and_writes_with_acks_all():
    topic = open_topic("kafka://one:9092,two:9092/billing?maxOffsetsPerTrigger=500")
    assert topic == KafkaTopic(
        "one:9092,two:9092", "billing", {"maxOffsetsPerTrigger": "500"}
    )
    assert topic.read_options()["startingOffsets"] == "earliest"
    assert topic.write_options()["kafka.acks"] == "all"
    assert topic.write_options()["kafka.enable.idempotence"] == "true"


def test_non_kafka_uri_opens_file_topic_and_incomplete_kafka_uri_raises():
    assert open_topic("hdfs:///billing/topic") == FileTopic("hdfs:///billing/topic")
    with pytest.raises(ValueError):
        open_topic("kafka://no-topic-name")
