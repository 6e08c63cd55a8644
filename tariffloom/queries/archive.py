"""Queries that write the archive, extract events from it and deduplicate streams."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.operators.deliveries import failed_payments
from tariffloom.queries import sql
from tariffloom.queries.data import CUTOFF, DataFolder, create_run_database
from tariffloom.schemas import HISTORY
from tariffloom.session import new_run_folder
from tariffloom.sources.lake import read_archive_index
from tariffloom.sources.state import TableSet
from tariffloom.sources.tables import read_parquet
from tariffloom.streaming.archive import (
    RECORDS_PER_FILE,
    archive_events,
    sink_raw_events,
)
from tariffloom.streaming.dedup import (
    DISTINCT_EVENTS,
    stream_dedup,
    stream_dedup_within_watermark,
)


def archive_events_job(
    spark: SparkSession, data_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> DataFrame:
    """Stream the topic to a JSON archive partitioned by UTC date, and read the archive back."""
    topic = DataFolder(spark, data_dir).topic()
    output_dir = new_run_folder(spark, "archive")
    output_paths = (
        f"{output_dir}/events",
        f"{output_dir}/unreadable",
        f"{output_dir}/checkpoint",
    )
    archive_events(spark, topic, *output_paths, records_per_file).awaitTermination()
    return read_archive_index(spark, f"{output_dir}/events")


ARCHIVED_MESSAGES_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT msg_partition, msg_offset, event_id, event_time, event_type, customer_id,
    strftime(filed, '%Y') AS year, strftime(filed, '%m') AS month, strftime(filed, '%d') AS day
FROM (SELECT *, {sql.utc_date("event_time")} AS filed FROM readable)"""


def raw_event_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every streamed message verbatim into a raw SQL table, and read the table back."""
    messages = DataFolder(spark, data_dir).topic().stream(spark)
    database = create_run_database(spark)
    sink_raw_events(
        messages, database, "raw_events", new_run_folder(spark, "raw")
    ).awaitTermination()
    return database.read_table("raw_events")


RAW_MESSAGES_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT msg_partition, msg_offset, msg_key, msg_value, event_id, event_time, event_type, customer_id
FROM message_members LEFT JOIN readable USING (msg_partition, msg_offset)"""


def events_after_cutoff(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return archived deliveries with an event time strictly after the ISO-8601 ``cutoff``."""
    return DataFolder(spark, data_dir).history(after=cutoff).drop("archived_at")


EVENTS_AFTER_CUTOFF_SQL = f"""
SELECT * EXCLUDE (archived_at) FROM event_history WHERE event_time > TIMESTAMPTZ '{CUTOFF}'"""


def failed_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived delivery of a failed payment, for billing review."""
    return failed_payments(DataFolder(spark, data_dir).history()).select(
        "seq",
        "event_id",
        "event_time",
        "customer_id",
        "payload.amount",
        "payload.method",
        "customer.contract_type",
    )


FAILED_PAYMENT_EVENTS_SQL = f"""
SELECT seq, event_id, event_time, customer_id, payload.amount, payload.method,
    customer.contract_type
FROM event_history WHERE {sql.IS_FAILED_PAYMENT}"""


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once topic into a table with exactly one row per event."""
    target = new_run_folder(spark, "distinct-events")
    stream_dedup(
        DataFolder(spark, data_dir).topic().stream(spark), target
    ).awaitTermination()
    return TableSet(spark, target).read(DISTINCT_EVENTS)


FIRST_MESSAGES_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT event_id, event_time, event_type, customer_id, customer, payload, msg_partition, msg_offset
FROM first_messages"""


def stream_dedup_bounded_state(
    spark: SparkSession, data_dir: str, hours: float = 24
) -> DataFrame:
    """Deduplicate within a watermark of ``hours``, and count input and output rows per event id."""
    data = DataFolder(spark, data_dir)
    target = new_run_folder(spark, "recent-distinct")
    stream_dedup_within_watermark(
        data.history_stream(), target, timedelta(hours=hours)
    ).awaitTermination()
    input_ids = data.history(fields=["event_id"]).select(
        "*", F.lit(False).alias("passed")
    )
    output_ids = read_parquet(spark, target, HISTORY).select("event_id", F.lit(True))
    input_count = F.count_if(~F.col("passed")).alias("deliveries")
    output_count = F.count_if("passed").alias("emitted")
    return (
        input_ids.union(output_ids).groupBy("event_id").agg(input_count, output_count)
    )
