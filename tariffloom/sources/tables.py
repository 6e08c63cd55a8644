"""I/O helpers for Parquet tables, snapshots and the customer sheet."""

import math
import secrets
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffloom.schemas import CUSTOMER_SHEET_SCHEMA, REQUEST_SCHEMA
from tariffloom.session import create_empty_df
from tariffloom.sources import files

# Maps table column names to their headers in the customer workbook.
SHEET_HEADERS = {
    "customer_id": "CustomerID",
    "contract_type": "ContractType",
    "internet_service": "InternetService",
    "payment_method": "PaymentMethod",
    "tenure": "Tenure",
    "monthly_charges": "MonthlyCharges",
}

_MAX_RANGES = 64
_ROW_GROUP_BYTES = 128 * 2**20


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, missing_ok: bool = False
) -> DataFrame:
    """Read Parquet with an explicit schema. With ``missing_ok``, a missing path yields no rows."""
    if missing_ok and not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a directory or a single file as a stream, oldest file first."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source accepts only directories and globs, so pass a single file as a glob.
    return reader.load(
        f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    )


def repartition_for_parallelism(rows: DataFrame, path: str) -> DataFrame:
    """Repartition ``rows`` across all cores, unless the files at ``path`` give enough parallelism.

    Parsing or serializing JSON costs far more than a shuffle, and one task reads a whole row group.
    """
    spark = rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    file_sizes = (
        files.size(spark, file) for file in files.iter_data_files(spark, path)
    )
    cumulative_row_groups = accumulate(
        math.ceil(size / _ROW_GROUP_BYTES) for size in file_sizes
    )
    return (
        rows
        if any(count >= parallelism for count in cumulative_row_groups)
        else rows.repartition(parallelism)
    )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the requests pending validation."""
    return repartition_for_parallelism(read_parquet(spark, path, REQUEST_SCHEMA), path)


def stream_requests(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the requests as a stream. Files must be added in order of receipt."""
    return repartition_for_parallelism(
        stream_files(spark, path, REQUEST_SCHEMA, max_files_per_trigger), path
    )


def write_snapshot(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back.

    Rebalancing keeps the file count per partition low while still splitting skewed partitions.
    """
    rebalanced_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    rebalanced_df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    compression: str | None = None,
) -> None:
    """Overwrite only the partitions of a Parquet table that appear in ``rows``.

    Each task writes one file per table partition it holds, so repartition ``rows`` first.
    """
    writer = rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", compression=compression)


def build_key_range_filter(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a key range filter covering all ``rows``, for data skipping on an ever-growing table.

    The first key is a number that increases over time, such as an offset. Its range is computed per
    group of the remaining keys, such as the partition, or globally if there are too many groups.
    """
    range_key, *group_keys = keys
    key_ranges = (
        rows.groupBy(*group_keys)
        .agg(F.min(range_key), F.max(range_key))
        .take(_MAX_RANGES + 1)
    )
    if len(key_ranges) > _MAX_RANGES:
        return build_key_range_filter(rows, [range_key])
    combined_filter = F.lit(False)
    for *group_values, lower_bound, upper_bound in key_ranges:
        group_filter = F.col(range_key).between(lower_bound, upper_bound)
        for name, value in zip(group_keys, group_values, strict=True):
            group_filter &= F.col(name) == value
        combined_filter |= group_filter
    return combined_filter


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Create an append writer for ``rows`` that does not commit orphaned output from other jobs.

    Hadoop commits all completed task output under the job's attempt ID, which is always 0 in Spark.
    A random attempt ID prevents a killed job's output from being committed with this write.
    """
    attempt_id = secrets.randbelow(2**31)
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def append_absent(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append only the rows missing from the Parquet table, so that retries are idempotent.

    Rows are matched on ``keys``, and a row that differs in any other column is treated as new.
    """
    spark = rows.sparkSession
    if files.exists(spark, path):
        existing_df = read_parquet(spark, path, rows.schema).filter(
            build_key_range_filter(rows, keys)
        )
        source_df, target_df = (
            df.withColumn("_hash", F.xxhash64(*rows.columns))
            for df in (rows, existing_df)
        )
        rows = source_df.join(target_df, [*keys, "_hash"], "left_anti").select(
            *rows.columns
        )
    create_append_writer(rows).parquet(path)


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """Read the customer sheet from a Parquet table or a single-file CSV export of the workbook.

    For CSV input, line order determines ``sheet_row``, and values that fail to cast become null.
    """
    if not path.lower().endswith(".csv"):
        return read_parquet(spark, path, CUSTOMER_SHEET_SCHEMA)
    raw_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    typed_columns = (
        F.col(header).try_cast(CUSTOMER_SHEET_SCHEMA[name].dataType).alias(name)
        for name, header in SHEET_HEADERS.items()
    )
    return raw_df.select(
        (F.monotonically_increasing_id() + 1).alias("sheet_row"), *typed_columns
    )
