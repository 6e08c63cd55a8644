"""SparkSession setup, shared scratch space and helpers for running Spark actions."""

import json
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, wraps
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tariffloom.sources import files

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Microsecond timestamps carry min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Long-running streams checkpoint in every micro-batch; let Spark clean up those files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep the last value of a duplicate JSON key. Decoding also enables this in other sessions.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Jobs rebuild their plans for every micro-batch. To reduce that overhead, skip per-expression
    # call site capture and reuse compiled generated code across batches and streams.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "tariffloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tariffloom-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path for this run under the shared folder."""
    return files.new_folder(get_shared_folder(spark), name)


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a temporary path under the shared folder and delete it on exit."""
    folder = new_run_folder(spark, name)
    try:
        yield folder
    finally:
        files.delete_owned_folder(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so that executor loss cannot change the result."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def get_observed_metrics(rows: DataFrame, name: str) -> dict[str, Any]:
    """Return the metrics collected by ``observe(name, ...)`` when ``rows`` was materialized.

    An ``Observation`` would make the session unserializable, and fitted MLlib models reference it.
    """
    return json.loads(rows._jdf.queryExecution().observedMetrics().apply(name).json())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in the block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def built_once(build: Callable) -> Callable:
    """Memoize the column expressions returned by ``build`` for the lifetime of the SparkContext.

    Building a large expression takes thousands of JVM calls, too many to repeat per micro-batch.
    """
    cache_by_context = WeakKeyDictionary()

    @wraps(build)
    def wrapper(*args):
        return cache_by_context.setdefault(SparkContext.getOrCreate(), cache(build))(
            *args
        )

    return wrapper


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, that needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return create_literal_df(spark, [], schema)
