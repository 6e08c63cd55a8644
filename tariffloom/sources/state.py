"""Parquet state tables with atomic multi-table commits.

The ledger, summaries and alerts must be updated atomically, or a failure between two writes would
double-count events. Each batch is written to a new directory and made visible by a commit marker::

    <root>/<batch>/<table>/*.parquet
    <root>/<batch>/_COMMITTED

The marker lists the batches that currently make up each table. Nothing is overwritten, so a lost
task or interrupted job leaves the tables unchanged. Each root supports a single writer at a time.
"""

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffloom.operators.joins import prefilter_by_keys
from tariffloom.schemas import LONG, build_schema
from tariffloom.session import run_concurrently, create_empty_df
from tariffloom.sources import files

VERSION_COLUMN = "_version"
_COMMIT_MARKER = "_COMMITTED"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """A state table definition. Rows are upserted if it has a ``key`` and appended otherwise."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()


class TableSet:
    """A snapshot of the tables under ``root``, taken when opened, plus this instance's commits.

    ``batches`` lists each table's batch directories, ``version`` is the number of commits, and
    ``marks`` holds the progress checkpoints committed with the data.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        marker = self._newest_marker()
        self.version: int = marker["version"]
        self.marks: dict[str, object] = marker["marks"]
        self.batches: dict[Table, list[str]] = {
            Table(
                name, StructType.fromJson(metadata["schema"]), tuple(metadata["key"])
            ): metadata["batches"]
            for name, metadata in marker["tables"].items()
        }

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        return self.versioned(table, self.batches.get(table, [])).drop(VERSION_COLUMN)

    def changes_since(self, table: Table, version: int) -> DataFrame:
        """Return the current rows written after ``version``, without scanning older batches."""
        newer_batches = [
            batch
            for batch in self.batches.get(table, [])
            if get_batch_version(batch) > version
        ]
        return (
            self.versioned(table, newer_batches)
            .filter(F.col(VERSION_COLUMN) > version)
            .drop(VERSION_COLUMN)
        )

    def versioned(self, table: Table, batches: Sequence[str]) -> DataFrame:
        """Return the latest records in ``batches``, each with the version that first wrote it."""
        return _get_latest_records(
            table, self._stored(table, batches), len(batches) > 1
        )

    def lookup(
        self,
        table: Table,
        keys_df: DataFrame,
        on: Sequence[str] = (),
        where: Column | None = None,
        **array_keys: Column,
    ) -> DataFrame:
        """Return a superset of the current rows that match ``keys_df`` on the join keys.

        ``on`` lists the join keys and defaults to the table key. Unmatched rows are filtered at the
        scan where that is cheap, and ``where`` adds a further scan filter. ``array_keys`` supplies
        join keys as arrays in which any element may match. Any of these conditions that holds for
        an older version of a row must also hold for its current version.
        """
        batches = self.batches.get(table)
        if not batches:
            return create_empty_df(self.spark, table.schema)
        df = self._stored(table, batches).filter(
            F.lit(True) if where is None else where
        )
        for name, values in array_keys.items():
            df = df.withColumn(name, F.explode(values))
        candidates_df = prefilter_by_keys(df, keys_df, on or table.key)
        return _get_latest_records(
            table, candidates_df, len(batches) > 1 or bool(array_keys)
        ).drop(VERSION_COLUMN, *array_keys)

    def create_absent(self, tables: Mapping[Table, DataFrame]) -> None:
        """Initialize missing tables with the given rows, leaving existing tables unchanged."""
        missing_tables = {
            table: df for table, df in tables.items() if table not in self.batches
        }
        self.commit(missing_tables, replace=missing_tables)

    def commit(
        self,
        changes: Mapping[Table, DataFrame],
        marks: Mapping[str, object] | None = None,
        replace: Collection[Table] = (),
        keep: Mapping[Table, list[str]] | None = None,
    ) -> None:
        """Commit ``changes`` and ``marks`` atomically. No-op commits are discarded.

        Tables in ``replace`` drop their previous batches, except those listed in ``keep``.
        """
        batch_dir = files.new_folder(self.root, f"{self.version + 1:010d}")
        writes = [
            partial(self._write, table, df, batch_dir) for table, df in changes.items()
        ]
        batches = self.batches | {
            table: (keep or {}).get(table, []) for table in replace
        }
        for table, has_rows in zip(
            changes, run_concurrently(self.spark, writes), strict=True
        ):
            if has_rows:
                batches[table] = [*batches.get(table, []), batch_dir.rpartition("/")[2]]
        marks = {**self.marks, **(marks or {})}
        if (batches, marks) == (self.batches, self.marks):
            files.delete_owned_folder(self.spark, batch_dir)
            return

        if self._newest_marker()["version"] != self.version:
            raise FileExistsError(
                f"Another job has written to {self.root} since it was opened."
            )
        table_metadata = {
            table.name: {
                "schema": table.schema.jsonValue(),
                "key": table.key,
                "batches": table_batches,
            }
            for table, table_batches in batches.items()
        }
        marker = {"version": self.version + 1, "marks": marks, "tables": table_metadata}
        files.create_file(
            self.spark, f"{batch_dir}/{_COMMIT_MARKER}", json.dumps(marker).encode()
        )
        self.version, self.batches, self.marks = self.version + 1, batches, marks
        _log.info("Committed version %d of %s.", self.version, self.root)

    def batch_folders(self) -> list[str]:
        """List all batch directories on disk, oldest first, including unreferenced ones."""
        return [
            name
            for name in files.list_folder_names(self.spark, self.root)
            if name[0].isdigit()
        ]

    def _write(self, table: Table, df: DataFrame, batch_dir: str) -> bool:
        """Write one table's changes to ``batch_dir`` and return whether any rows were written."""
        typed_columns = (
            F.col(field.name).cast(field.dataType) for field in table.schema
        )
        version = (
            F.col(VERSION_COLUMN)
            if VERSION_COLUMN in df.columns
            else F.lit(self.version + 1).cast(LONG)
        )
        df = df.select(*typed_columns, version.alias(VERSION_COLUMN))
        path = f"{batch_dir}/{table.name}"
        df.write.parquet(path)
        return not self.spark.read.schema(df.schema).parquet(path).isEmpty()

    def _stored(self, table: Table, batches: Sequence[str]) -> DataFrame:
        schema = build_schema(table.schema, **{VERSION_COLUMN: LONG})
        if not batches:
            return create_empty_df(self.spark, schema)
        paths = (f"{self.root}/{batch}/{table.name}" for batch in batches)
        return self.spark.read.schema(schema).parquet(*paths)

    def _newest_marker(self) -> dict:
        for batch in reversed(self.batch_folders()):
            if files.exists(
                self.spark, path := f"{self.root}/{batch}/{_COMMIT_MARKER}"
            ):
                return json.loads(files.read_bytes(self.spark, path))
        return {"version": 0, "marks": {}, "tables": {}}


def get_batch_version(batch: str) -> int:
    """Parse the commit version from a batch directory name."""
    return int(batch.partition("-")[0])


def _get_latest_records(
    table: Table, df: DataFrame, may_have_duplicates: bool
) -> DataFrame:
    """Return the latest record per key. Keys have few rows per batch, so windows stay small."""
    if not (table.key and may_have_duplicates):
        return df
    row_num = F.row_number().over(
        Window.partitionBy(*table.key).orderBy(F.desc(VERSION_COLUMN))
    )
    return df.withColumn("_age", row_num).filter("_age = 1").drop("_age")
