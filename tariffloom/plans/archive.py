"""Batch jobs that convert a JSON archive to Parquet and deduplicate it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions.instants import date_partition_columns
from tariffloom.functions.numbers import total
from tariffloom.operators.deliveries import deduplicate_deliveries
from tariffloom.operators.quality import compute_control_totals, compute_daily_metrics
from tariffloom.operators.running import row_number, add_window_measures
from tariffloom.schemas import (
    DATE,
    ENVELOPE_SCHEMA,
    HISTORY,
    LONG,
    STRING,
    build_schema,
)
from tariffloom.session import materialize, get_observed_metrics
from tariffloom.sources import lake
from tariffloom.sources.state import Table, TableSet
from tariffloom.sources.tables import read_parquet, replace_partitions, write_snapshot

IMPORTED_ARCHIVE_SCHEMA = build_schema(
    build_schema(arrival_date=DATE, position=LONG), ENVELOPE_SCHEMA
)

_IMPORTED_FILES = Table("adopted_files", build_schema(file=STRING))

# Event ids account for most of an archive's size, and Snappy, the default, barely compresses them.
_COMPRESSION = "zstd"

# A date partition with more than about this many lines is numbered and written by several tasks.
_LINES_PER_FILE = 250_000


def compact_archive(
    spark: SparkSession,
    source: str,
    target: str,
    first_day: date | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Copy a JSON archive to Parquet partitioned by event day; return the copy's control totals.

    This enables column and partition pruning for analytics. The source is not modified, and a
    rerun overwrites partitions instead of appending. Nothing is overwritten unless every source
    line is parsed as an event or, if it is unreadable, written to the given ``quarantine``.
    With ``first_day``, an incremental run reads and overwrites only the days that can still change.
    """
    by_event_day = lake.is_partitioned_by_event_time(spark, source)
    if first_day and not by_event_day:
        raise ValueError(
            f"{source} is not filed by event day, so it must be compacted whole."
        )
    partition_filter = (
        lake.build_partition_filter(first_day) if first_day else F.lit(True)
    )
    partition_columns = lake.DAY_PARTITION_SCHEMA.names
    partition_exprs = date_partition_columns("event_time")

    # Collect line and event counts as observed metrics during the decoding pass.
    lines = lake.read_archive_lines(spark, source).filter(partition_filter)
    missing_metadata_count = F.count_if(lake.lacks_archive_metadata()).alias("bare")
    lines = lines.observe("lines", F.count("*").alias("all"), missing_metadata_count)
    deliveries = (
        lake.parse_deliveries(
            lines, by_event_day, quarantine=quarantine, renumber=False
        )
        .withColumns(partition_exprs)
        .observe("events", F.count_if(partition_filter).alias("wanted"))
        .drop("file", *partition_columns)
    )
    events = materialize(deliveries)
    line_metrics = get_observed_metrics(deliveries, "lines")
    quarantined_count = spark.read.parquet(quarantine).count() if quarantine else 0
    expected_count = line_metrics["all"] - quarantined_count
    event_count = get_observed_metrics(deliveries, "events")["wanted"]
    if expected_count != event_count:
        raise RuntimeError(
            f"{source} holds {expected_count} lines for these days, but {event_count} events."
        )

    if line_metrics["bare"]:
        events = lake.reassign_sequence_numbers(events)
    events = events.select(*HISTORY.names).withColumns(partition_exprs)
    replace_partitions(
        events.hint("rebalance", *partition_columns),
        target,
        partition_columns,
        _COMPRESSION,
    )
    lake.mark_partitioned_by_event_time(spark, target)
    compacted = read_parquet(
        spark, target, build_schema(HISTORY, lake.DAY_PARTITION_SCHEMA)
    ).filter(partition_filter)
    daily_metrics = materialize(compute_daily_metrics(compacted))
    (written_count,) = daily_metrics.agg(total("deliveries")).first()
    if written_count != expected_count:
        raise RuntimeError(
            f"{source} holds {expected_count} events, but {target} now holds {written_count}."
        )
    return compute_control_totals(compacted, daily_metrics)


def import_archive(
    spark: SparkSession, archive: str, target: str, quarantine: str
) -> DataFrame:
    """Import another tool's daily partitions of envelopes without metadata; return the table.

    ``arrival_date`` comes from the partition path, and ``position`` numbers a date's lines sorted
    by their fields, so neither depends on file names or line order. Each call reads and overwrites
    only the dates with new files, and commits the file list last, so it is safe to interrupt and
    rerun. Unreadable lines, and lines outside any partition, go to ``quarantine`` with their file.
    """
    progress = TableSet(spark, f"{target}/_progress")
    imported_files = progress.read(_IMPORTED_FILES)
    new_files = materialize(
        lake.list_archive_files(spark, archive).join(
            imported_files, "file", "left_anti"
        )
    )
    partition_date = F.coalesce(
        lake.parse_partition_date("file").cast("string"), F.lit("")
    )
    if affected_dates := [
        day for (day,) in new_files.select(partition_date).distinct().collect()
    ]:
        lines = lake.read_archive_lines(spark, archive).filter(
            partition_date.isin(affected_dates)
        )
        decoded = lake.decode_lines(lines).withColumn(
            "arrival_date", lake.parse_partition_date("file")
        )
        is_valid = F.col("readable") & F.col("arrival_date").isNotNull()
        rejected_record = F.when(~is_valid, F.struct("file", "value")).alias("refused")
        line_id = F.monotonically_increasing_id().alias("line")
        decoded = materialize(
            decoded.select(
                "arrival_date", *ENVELOPE_SCHEMA.names, rejected_record, line_id
            )
        )

        events = decoded.filter(F.col("refused").isNull()).drop("refused")
        numbered = add_window_measures(
            events,
            ["arrival_date"],
            [*lake.LINE_ORDER, "line"],
            materialized=True,
            slice_rows=_LINES_PER_FILE,
            position=row_number(),
        )
        replace_partitions(
            numbered.select(*IMPORTED_ARCHIVE_SCHEMA.names),
            target,
            ["arrival_date"],
            _COMPRESSION,
        )
        rejected_lines = decoded.filter(F.col("refused").isNotNull()).select(
            "refused.*", "arrival_date"
        )
        replace_partitions(rejected_lines, quarantine, ["arrival_date"])
        progress.commit({_IMPORTED_FILES: new_files})
    return read_parquet(spark, target, IMPORTED_ARCHIVE_SCHEMA, missing_ok=True)


def remove_replays(history: DataFrame, target: str) -> None:
    """Overwrite ``target`` with a deduplicated archive that keeps each event's first delivery.

    Every financial or customer lifecycle report starts by shuffling all event ids to deduplicate.
    Reading this copy gives the same results without that shuffle and allows predicate pushdown.
    Insights and features count replays, so they need the full archive.
    """
    events = deduplicate_deliveries(history).withColumns(
        date_partition_columns("event_time")
    )
    write_snapshot(events, target, lake.DAY_PARTITION_SCHEMA.names)
    lake.mark_partitioned_by_event_time(history.sparkSession, target)
    lake.mark_without_replays(history.sparkSession, target)
