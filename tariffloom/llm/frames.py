"""DataFrame utilities shared by the operators."""

import math
import uuid
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.llm.words import (
    PRESERVE_CASE,
    rechunk_batches,
    split_words,
    text_chunks,
)

# Row limit for broadcasting a lookup table with a few numeric columns.
MAX_BROADCAST_ROWS = 200_000

Batches = Iterable[pa.RecordBatch]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size.

    Spark defaults to 64 MB, and each task holds several copies of a batch off-heap. There is no
    per-call option, so the setting persists for the session. It does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` in small chunks, without splitting ``text`` values."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: func(rechunk_batches(batches)), schema)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to small chunks of texts and any extra columns."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = text_chunks(columns[0])
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic so the optimizer does not copy the UDF into filters on its result.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def word_count(text: Column | str, translation_table: bytes = PRESERVE_CASE) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return make_text_udf(
        lambda texts: pa.array(split_words(texts, translation_table).counts()), "long"
    )(text)


def digest(text: Column | str) -> Column:
    """Return the SHA-256 hash of ``text`` truncated to 16 bytes, treating null as empty."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def partition_count(total: int | None, partition_size: int) -> int:
    """Return the number of partitions needed for ``total`` items, with a minimum of one."""
    return max(math.ceil((total or 0) / partition_size), 1)


def hash_partition(key: Column | str, parts: Column | int) -> Column:
    """Hash ``key`` to a partition ID in ``[0, parts)``."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def apply_preserving_schema(
    df: DataFrame, operator: Callable[[DataFrame], DataFrame], **overrides: Column
) -> DataFrame:
    """Apply ``operator``, preserving the input columns and their values in the returned rows.

    Only ``text`` and the columns in ``overrides`` may change. Columns added by the operator are
    dropped, and any others it overwrote are restored.
    """
    quoted = {name: F.col(f"`{name.replace('`', '``')}`") for name in df.columns}
    backups = {
        name: temp_column_name()
        for name in df.columns
        if name not in (*overrides, "text")
    }
    result = operator(
        df.withColumns({backup: quoted[name] for name, backup in backups.items()})
    )
    output_cols = (
        quoted | {name: F.col(backup) for name, backup in backups.items()} | overrides
    )
    return result.select(*(output_cols[name].alias(name) for name in df.columns))


def attach(df: DataFrame, key: Column, lookup: DataFrame) -> DataFrame:
    """Left-join ``lookup`` where its first column equals ``key``, and add its other columns.

    Pass a checkpointed ``lookup`` so that adaptive query execution can split skewed join keys
    across tasks, which it cannot do when joining against an aggregate.
    """
    key_col = temp_column_name()
    struct_col = temp_column_name()
    lookup_key, *value_cols = lookup.columns
    values = lookup.select(
        F.col(lookup_key).alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    joined = df.withColumn(key_col, key).join(values, key_col, "left")
    return joined.withColumns(
        {name: F.col(struct_col)[name] for name in value_cols}
    ).drop(key_col, struct_col)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Count a checkpointed lookup of fixed-width rows, and broadcast it only if it is small."""
    return F.broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup
