"""Test helpers for temporary session config overrides, read metrics and per-test databases."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tariffloom.sources.database import Database
from tariffloom.sources.jdbc import open_database

# Use multiple partitions and disable automatic broadcast joins so tiny inputs behave like large ones.
MULTI_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def bytes_read(spark: SparkSession) -> int:
    """Return the total bytes the session has read through Hadoop file systems so far."""
    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(stats.getBytesRead() for stats in fs_stats)


def create_database(spark: SparkSession, backend: str = "catalog") -> Database:
    """Create an empty database. The ``jdbc`` backend uses Derby embedded in the driver JVM."""
    name = f"serving_{uuid.uuid4().hex}"
    return open_database(
        spark, f"jdbc:derby:memory:{name};create=true" if backend == "jdbc" else name
    )
