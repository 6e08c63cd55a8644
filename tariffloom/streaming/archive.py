"""Streaming sinks that write the topic to the JSON archive and to a raw SQL table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tariffloom.functions.instants import date_partition_columns, utc_date
from tariffloom.operators.messages import (
    ARRIVAL_ORDER,
    decode_headers,
    get_unreadable_messages,
)
from tariffloom.operators.running import row_number, add_window_measures
from tariffloom.plans.maintenance import compact_if_due
from tariffloom.schemas import HEADER_SCHEMA, MESSAGE_SCHEMA, build_schema
from tariffloom.session import cached, run_concurrently, materialize
from tariffloom.sources import files, lake
from tariffloom.sources.database import Database
from tariffloom.sources.state import TableSet
from tariffloom.sources.tables import (
    append_absent,
    create_append_writer,
    build_key_range_filter,
)
from tariffloom.sources.topic import Topic
from tariffloom.streaming.dedup import (
    PROCESSED_OFFSETS,
    filter_new_messages,
    build_offset_bitmaps,
)
from tariffloom.streaming.runner import for_each_batch

RECORDS_PER_FILE = 500_000
RAW_MESSAGE_SCHEMA = build_schema(MESSAGE_SCHEMA, HEADER_SCHEMA)


def archive_events(
    spark: SparkSession,
    topic: Topic,
    archive: str,
    quarantine: str,
    checkpoint: str,
    records_per_file: int = RECORDS_PER_FILE,
    interval: float | None = None,
) -> StreamingQuery:
    """Archive readable messages partitioned by UTC event date; append the rest to ``quarantine``.

    Re-sent events are kept, because the archive records every delivery. ``seq`` is assigned in
    order of offset, then partition. Offsets are committed after the records are written, so an
    interrupted batch is anti-joined against its date partitions on retry and only the missing
    records are appended.
    """
    if records_per_file < 1:
        raise ValueError("A file must hold at least one record.")
    if not lake.is_partitioned_by_event_time(spark, archive):
        if files.exists(spark, archive) and any(files.iter_data_files(spark, archive)):
            raise ValueError(
                f"{archive} holds an archive that is not filed by event day."
            )
        lake.mark_partitioned_by_event_time(spark, archive)

    def append_batch(batch: DataFrame, _: int) -> None:
        progress = TableSet(spark, f"{archive}/_progress")
        decoded = materialize(decode_headers(filter_new_messages(progress, batch)))
        message_count, readable_count = decoded.agg(
            F.count("*"), F.count_if("readable")
        ).first()
        if not message_count:
            return
        archived_count = progress.marks.get("lines", 0)
        numbered = _assign_sequence_numbers(decoded.filter("readable"), archived_count)
        if progress.marks.get("writing"):
            numbered = _filter_unarchived(archive, numbered)
        progress.commit({}, {"writing": True})
        write_quarantine = partial(
            append_absent, get_unreadable_messages(decoded), quarantine, ARRIVAL_ORDER
        )
        run_concurrently(
            spark,
            [
                partial(_write_lines, numbered, archive, records_per_file),
                write_quarantine,
            ],
        )
        marks = {"lines": archived_count + readable_count, "writing": False}
        progress.commit({PROCESSED_OFFSETS: build_offset_bitmaps(decoded)}, marks)
        compact_if_due(progress)

    return for_each_batch(topic.stream(spark), append_batch, checkpoint, interval)


def _assign_sequence_numbers(messages: DataFrame, after: int) -> DataFrame:
    projected = messages.select(*ARRIVAL_ORDER, "msg_value", "event_time")
    numbered = add_window_measures(projected, [], ARRIVAL_ORDER, seq=row_number())
    return numbered.withColumn("seq", F.col("seq") + after)


def _filter_unarchived(archive: str, messages: DataFrame) -> DataFrame:
    event_days = (
        messages.select(F.unix_date(utc_date("event_time"))).distinct().collect()
    )
    partition_filter = F.unix_date(lake.get_partition_date()).isin(
        [day for (day,) in event_days]
    )
    archived = lake.read_archive_index(messages.sparkSession, archive).filter(
        partition_filter
    )
    return messages.join(archived, list(ARRIVAL_ORDER), "left_anti")


def _write_lines(messages: DataFrame, archive: str, records_per_file: int) -> None:
    """Append JSON lines by event date, rebalancing to limit small files and split skewed dates."""
    partition_cols = lake.DAY_PARTITION_SCHEMA.names
    with_dates = messages.withColumns(date_partition_columns("event_time"))
    lines = with_dates.select(
        lake.build_archive_line().alias("value"), *partition_cols
    ).hint("rebalance", *partition_cols)
    create_append_writer(lines).option(
        "maxRecordsPerFile", records_per_file
    ).partitionBy(*partition_cols).text(archive)


def sink_raw_events(
    messages: DataFrame,
    database: Database,
    table: str,
    checkpoint: str,
    interval: float | None = None,
) -> StreamingQuery:
    """Append every message verbatim, with its decoded header, to a table without a primary key.

    The table is created, or its schema extended, first. Writes are idempotent: offsets already in
    the table are skipped, which handles both redeliveries and batches replayed after a restart.
    """
    database.ensure_table(table, RAW_MESSAGE_SCHEMA, ARRIVAL_ORDER, primary=False)

    def append_batch(batch: DataFrame, _: int) -> None:
        with cached(batch.distinct()) as deduplicated:
            rows = decode_headers(deduplicated).select(*RAW_MESSAGE_SCHEMA.names)
            database.insert_absent(
                rows,
                table,
                ARRIVAL_ORDER,
                build_key_range_filter(deduplicated, ARRIVAL_ORDER),
            )

    return for_each_batch(messages, append_batch, checkpoint, interval)
