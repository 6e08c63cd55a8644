"""Publish the three insight tables and load daily totals incrementally."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions.instants import as_instant
from tariffloom.operators import insights
from tariffloom.schemas import (
    EVENT_VOLUME_SCHEMA,
    BOOLEAN,
    PAYMENT_FAILURE_RATE_SCHEMA,
    STRING,
    USAGE_BY_SERVICE_SCHEMA,
    build_schema,
)
from tariffloom.session import run_concurrently, materialize
from tariffloom.sources.database import Database
from tariffloom.sources.lake import Archive, list_archive_files
from tariffloom.sources.state import Table, TableSet
from tariffloom.sources.tables import read_parquet, replace_partitions, write_snapshot

VOLUME = Table("analytics_event_volume", EVENT_VOLUME_SCHEMA)
FAILURE_RATE = Table("analytics_payment_failure_rate", PAYMENT_FAILURE_RATE_SCHEMA)
USAGE = Table("analytics_usage_by_service", USAGE_BY_SERVICE_SCHEMA)

_INSIGHT_BUILDERS = {
    VOLUME: insights.event_volume,
    FAILURE_RATE: insights.payment_failure_rate,
    USAGE: insights.usage_by_service,
}

# Each archive file's contribution to the daily table. ``due`` is false for rows past the cutoff.
_FILE_TOTALS = Table(
    "file_totals", build_schema(insights.DAILY_TOTALS_SCHEMA, file=STRING, due=BOOLEAN)
)
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class InsightTargets:
    """Output targets for insights: a folder of Parquet snapshots and a serving database."""

    snapshots: str
    serving: Database

    def publish(self, totals: DataFrame) -> None:
        """Overwrite all three snapshots and serving tables from precomputed totals."""

        def publish_insight(table: Table) -> None:
            path = f"{self.snapshots}/{table.name.removeprefix('analytics_')}"
            self.serving.publish_table(
                write_snapshot(_INSIGHT_BUILDERS[table](totals), path), table.name
            )

        run_concurrently(
            self.serving.spark,
            [partial(publish_insight, table) for table in _INSIGHT_BUILDERS],
        )
        _log.info(
            "Published the insights to %s and to the serving tables.", self.snapshots
        )

    def served(self) -> DataFrame:
        """Return the union of the three serving tables."""
        return insights.union_insights(
            *(self.serving.read_table(t.name) for t in _INSIGHT_BUILDERS)
        )


def publish_insights(history: DataFrame, targets: InsightTargets) -> None:
    """Compute the three insights in one scan of the full history and overwrite their outputs."""
    targets.publish(materialize(insights.compute_insight_totals(history)))


def load_daily_totals(
    spark: SparkSession,
    archive: Archive,
    target: str,
    through: str | datetime | None = None,
) -> None:
    """Incrementally load daily totals for events archived up to ``through`` (default: all).

    Progress is tracked per file rather than by a timestamp in the data. Fully loaded files are
    skipped, and the totals of files replaced by compaction are dropped; a date with no remaining
    files keeps its last totals. Only changed date partitions are overwritten. They are recorded as
    pending before any is written, so the next run completes an interrupted load.
    """
    progress = TableSet(spark, f"{target}/_progress")
    _finish_load(progress, target)

    stored_totals = progress.read(_FILE_TOTALS)
    archive_files = materialize(list_archive_files(spark, archive.path))
    completed_files = (
        stored_totals.groupBy("file")
        .agg(F.min("due").alias("due"))
        .filter("due")
        .join(archive_files, "file")
    )
    pending_files = [
        file
        for (file,) in archive_files.join(
            completed_files, "file", "left_anti"
        ).collect()
    ]
    fields = ("file", "event_time", "archived_at", *insights.TOTALS_FIELDS)
    deliveries = archive.read(spark, fields=fields).filter(
        F.col("file").isin(pending_files)
    )

    within_cutoff, marks = F.lit(True), {}
    if through is not None:
        high_watermark = max(
            as_instant(through), as_instant(progress.marks.get("through", through))
        )
        within_cutoff = F.col("archived_at") <= F.lit(high_watermark)
        marks = {"through": high_watermark.isoformat()}
    new_totals = materialize(
        insights.compute_daily_totals(deliveries, "file", within_cutoff.alias("due"))
    )

    count_columns = [F.unix_date("event_date").alias("day"), "file", "events"]
    old_counts = (
        stored_totals.join(completed_files, "file", "left_anti")
        .filter("due")
        .select(*count_columns)
    )
    new_counts = new_totals.filter("due").select(*count_columns)
    changed_days = (
        old_counts.exceptAll(new_counts)
        .union(new_counts.exceptAll(old_counts))
        .select("day")
        .distinct()
    )
    if pending_days := sorted(day for (day,) in changed_days.collect()):
        totals = stored_totals.join(completed_files, "file", "left_semi").unionByName(
            new_totals
        )
        progress.commit(
            {_FILE_TOTALS: totals},
            marks | {"open_days": pending_days},
            replace=[_FILE_TOTALS],
        )
        _finish_load(progress, target)


def read_daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily totals, returning an empty DataFrame if nothing has been loaded yet."""
    return read_parquet(spark, path, insights.DAILY_TOTALS_SCHEMA, missing_ok=True)


def _finish_load(progress: TableSet, target: str) -> None:
    if pending_days := progress.marks.get("open_days"):
        file_totals = (
            progress.read(_FILE_TOTALS)
            .filter("due")
            .filter(F.unix_date("event_date").isin(pending_days))
        )
        # Each date has few rows, so opening files dominates the cost. Spread it across all cores.
        num_cores = progress.spark.sparkContext.defaultParallelism
        daily_totals = insights.merge_daily_totals(file_totals).repartition(
            num_cores, "event_date"
        )
        replace_partitions(daily_totals, target, ["event_date"])
        progress.commit({}, {"open_days": []})
