"""Ingestion queries that encode raw activity and requests as messages and decode them to events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.operators import validation
from tariffloom.operators.messages import decode_events, decode_headers
from tariffloom.plans import ingest
from tariffloom.queries import sql
from tariffloom.queries.data import DataFolder
from tariffloom.schemas import (
    CUSTOMER_SCHEMA,
    ENVELOPE_SCHEMA,
    HEADER_SCHEMA,
    POSITION_SCHEMA,
)
from tariffloom.session import new_run_folder
from tariffloom.sources.state import TableSet
from tariffloom.sources.tables import repartition_for_parallelism
from tariffloom.sources.topic import FileTopic
from tariffloom.streaming.ingest import INGEST_QUALITY, monitor_ingest_quality


def load_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer master sheet into a dimension table and quarantine invalid rows."""
    output_dir = new_run_folder(spark, "customers")
    customer_master = DataFolder(spark, data_dir).sheet()
    return ingest.load_customers(
        customer_master, f"{output_dir}/dimension", f"{output_dir}/unusable"
    )


CUSTOMER_DIMENSION_SQL = f"""
WITH {sql.MASTER_CTE}
SELECT customer_id, sheet_row, contract_type, internet_service, payment_method,
    tenure AS tenure_months, monthly_charges,
    (SELECT count(*) FROM subscriber_master s WHERE s.customer_id = master.customer_id)
        AS source_rows
FROM master"""


def build_envelopes_job(
    spark: SparkSession, data_dir: str, now: str = "2027-01-01T00:00:00Z"
) -> DataFrame:
    """Wrap raw activity in JSON envelopes with an event ID, timestamp and customer snapshot."""
    data = DataFolder(spark, data_dir)
    output_dir = new_run_folder(spark, "envelopes")
    return ingest.write_activity_envelopes(
        data.activity(), data.sheet(), f"{output_dir}/json", f"{output_dir}/aside", now
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the envelope rules and list all of its invalid fields."""
    requests = DataFolder(spark, data_dir).requests()
    validated = ingest.partition_requests_by_validity(
        requests, new_run_folder(spark, "validation")
    )
    return validated.select("request_id", "accepted", "errors")


REQUEST_ERRORS_SQL = f"""
WITH {sql.VALIDATED_CTE}
SELECT request_id, errors = [] AS accepted, errors FROM validated"""


def missing_customer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each request's missing required customer fields, with a message for the producer."""
    return validation.find_missing_customer_fields(
        DataFolder(spark, data_dir).requests()
    )


MISSING_CUSTOMER_FIELDS_SQL = f"""
WITH {sql.VALIDATED_CTE}
SELECT request_id,
    [key FOR key IN {CUSTOMER_SCHEMA.names} IF NOT list_contains(json_keys(customer_json), key)]
        AS missing,
    'Missing customer fields: [''' || array_to_string(missing, ''', ''') || ''']' AS message
FROM request_members WHERE json_type(customer_json) = 'OBJECT' AND missing != []"""


def ingest_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid requests as messages keyed by customer, and read them back."""
    output_dir = new_run_folder(spark, "ingest")
    topic = FileTopic(f"{output_dir}/topic")
    ingest.ingest_requests(
        DataFolder(spark, data_dir).requests(), topic, f"{output_dir}/refused"
    )
    return decode_headers(topic.read(spark)).select(
        F.col("msg_offset").alias("request_id"),
        "msg_key",
        "msg_value",
        *HEADER_SCHEMA.names,
    )


ACCEPTED_HEADERS_SQL = f"""
WITH {sql.VALIDATED_CTE}
SELECT request_id, customer_id::VARCHAR AS msg_key, event_id, event_time, event_type, customer_id
FROM validated WHERE errors = []"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic messages into typed events, flagging and quarantining malformed messages."""
    messages = DataFolder(spark, data_dir).messages()
    return ingest.decode_topic(messages, new_run_folder(spark, "unreadable"))


DECODED_MESSAGES_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT msg_partition, msg_offset, event_id IS NOT NULL AS readable,
    event_id, event_time, event_type, customer_id, customer, payload
FROM message_members LEFT JOIN readable USING (msg_partition, msg_offset)"""

UNREADABLE_MESSAGES_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT msg_partition, msg_offset, msg_key, msg_value
FROM message_members ANTI JOIN readable USING (msg_partition, msg_offset)"""


def replay_archive_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a topic so consumers can rebuild state; return the decoded events."""
    data = DataFolder(spark, data_dir)
    topic = FileTopic(new_run_folder(spark, "replay"))
    ingest.replay_archive(
        repartition_for_parallelism(data.history(), data.path("event_history")), topic
    )
    return decode_events(topic.read(spark)).select(
        F.col("msg_offset").alias("seq"),
        "msg_key",
        *POSITION_SCHEMA.names,
        "msg_value",
        *ENVELOPE_SCHEMA.names,
    )


def stream_ingest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed requests per hour: accepted, rejected, and rejected by invalid field."""
    state_dir = new_run_folder(spark, "ingest-quality")
    monitor_ingest_quality(
        DataFolder(spark, data_dir).request_stream(), state_dir
    ).awaitTermination()
    return TableSet(spark, state_dir).read(INGEST_QUALITY)


HOURLY_INGEST_QUALITY_SQL = f"""
WITH {sql.VALIDATED_CTE}
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS requests,
    count(*) FILTER (errors = []) AS accepted,
    count(*) FILTER (errors != []) AS rejected,
    {", ".join(f"count(*) FILTER ('{name}' IN errors) AS bad_{name}" for name in validation.ERROR_FIELDS)}
FROM validated GROUP BY ALL"""
