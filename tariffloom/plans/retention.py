"""Data retention: copy the customer tables with inactive customers purged."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.instants import as_instant, date_partition_columns
from tariffloom.session import run_concurrently, materialize
from tariffloom.sources import files, lake
from tariffloom.sources.state import TableSet
from tariffloom.sources.tables import read_parquet, write_snapshot

ARCHIVE_TABLE_NAME = "event_history"


def find_inactive_customers(history: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Return customers whose latest delivery, including replays, was archived before ``cutoff``."""
    last_seen = history.groupBy("customer_id").agg(
        F.max("archived_at").alias("last_seen")
    )
    return last_seen.filter(F.col("last_seen") < F.lit(as_instant(cutoff))).select(
        "customer_id"
    )


def purge_inactive_customers(
    tables: Mapping[str, DataFrame], target: str, cutoff: str | datetime
) -> DataFrame:
    """Copy each table to a new folder, excluding inactive customers, and return an audit report.

    ``tables`` must include the archive under ``ARCHIVE_TABLE_NAME``; its copy is partitioned by
    event date. The report has ``rows_before`` and ``rows_after`` per table and customer, the latter
    counted from the written copy. Purged rows are never written under ``target``. The source tables
    are left for their owner to delete once the report is approved. An interrupted run resumes with
    the unfinished tables.
    """
    spark = tables[ARCHIVE_TABLE_NAME].sparkSession
    cutoff_iso = as_instant(cutoff).isoformat()
    progress = TableSet(spark, f"{target}/_progress")
    if progress.marks.get("cutoff") != cutoff_iso and files.exists(spark, target):
        raise FileExistsError(f"{target} exists, and is not this erasure's own folder.")
    progress.commit({}, {"cutoff": cutoff_iso})
    inactive_customers = materialize(
        find_inactive_customers(tables[ARCHIVE_TABLE_NAME], cutoff)
    )

    def write_purged_copy(table_name: str) -> DataFrame:
        source = tables[table_name]
        path = f"{target}/{table_name}.parquet"
        if not files.exists(spark, f"{path}/_SUCCESS"):
            retained_rows = source.join(
                inactive_customers, "customer_id", "left_anti"
            ).select(*source.columns)
            partition_columns = (
                date_partition_columns("event_time")
                if table_name == ARCHIVE_TABLE_NAME
                else {}
            )
            write_snapshot(
                retained_rows.withColumns(partition_columns),
                path,
                list(partition_columns),
            )
        if table_name == ARCHIVE_TABLE_NAME:
            lake.mark_partitioned_by_event_time(spark, path)
        source_ids = source.select("customer_id", F.lit(False).alias("kept"))
        target_ids = read_parquet(spark, path, source.schema).select(
            "customer_id", F.lit(True)
        )
        return source_ids.union(target_ids).withColumn("table_name", F.lit(table_name))

    is_target_row = F.col("kept")
    row_counts = (
        reduce(
            DataFrame.union,
            run_concurrently(
                spark, [partial(write_purged_copy, table_name) for table_name in tables]
            ),
        )
        .groupBy("table_name", "customer_id")
        .agg(
            F.count_if(~is_target_row).alias("rows_before"),
            F.count_if(is_target_row).alias("rows_after"),
        )
    )
    return (
        row_counts.join(
            inactive_customers.withColumn("departed", F.lit(True)),
            "customer_id",
            "left",
        )
        .fillna(False, ["departed"])
        .select("table_name", "customer_id", "departed", "rows_before", "rows_after")
    )
