"""Serving database interface and its Spark catalog implementation. See also ``jdbc``."""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffloom.session import cached, create_empty_df
from tariffloom.sources import files
from tariffloom.sources.tables import create_append_writer


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is safe to interpolate into SQL; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"Not a plain SQL identifier: {name!r}.")
    return name


class Database(ABC):
    """Base class for reading and writing the tables in one Spark catalog namespace."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = namespace

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(self._qualified(table))

    def read_table(self, table: str) -> DataFrame:
        """Refresh and read the table, so that writes from other applications are visible."""
        if not self.has_table(table):
            raise LookupError(f"There is no table {table!r} in the database.")
        self.spark.sql(f"REFRESH TABLE {self._qualified(table)}")
        return self.spark.table(self._qualified(table))

    def ensure_table(
        self,
        table: str,
        schema: StructType,
        keys: Sequence[str] = (),
        primary: bool = True,
    ) -> None:
        """Create the table if it does not exist, or add missing columns, preserving existing rows.

        Where supported, ``keys`` become the primary key if ``primary`` is true, else a plain index.
        """
        if not self.has_table(table):
            self._create(table, schema, keys, primary)
            return
        existing_cols = {name.lower() for name in self.read_table(table).columns}
        missing = StructType(
            [field for field in schema if field.name.lower() not in existing_cols]
        )
        if missing:
            self._add_columns(table, missing)

    @abstractmethod
    def publish_table(
        self, df: DataFrame, table: str, keys: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``df`` (unique by ``keys``), keeping the old rows on failure."""

    @abstractmethod
    def upsert_table(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Upsert ``df`` (unique by ``keys``), replacing existing rows with matching keys."""

    @abstractmethod
    def insert_absent(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        scan_filter: Column | None = None,
    ) -> None:
        """Append the rows of ``df`` (unique by ``keys``) whose keys are not yet in the table.

        The optional ``scan_filter`` limits the table scan; every row of ``df`` must satisfy it.
        """

    @abstractmethod
    def _create(
        self, table: str, schema: StructType, keys: Sequence[str], primary: bool
    ) -> None:
        """Create an empty table."""

    def _add_columns(self, table: str, schema: StructType) -> None:
        columns = (
            f"{validate_identifier(field.name)} {field.dataType.simpleString()}"
            for field in schema
        )
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table)} ADD COLUMNS ({', '.join(columns)})"
        )

    def _qualified(self, table: str) -> str:
        return f"{self.namespace}.{validate_identifier(table)}"


class CatalogDatabase(Database):
    """A database of Parquet tables in the session catalog, created if it does not exist.

    Each publish writes a new version folder and updates the table location once it completes.
    Without a metastore, catalog entries do not persist between runs, so tables are re-registered
    from their latest complete version.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        super().__init__(spark, validate_identifier(name))
        if location is None and not spark.sparkContext.master.startswith("local"):
            if re.fullmatch(
                "file:.*/spark-warehouse/?", spark.conf.get("spark.sql.warehouse.dir")
            ):
                raise RuntimeError(
                    "Set spark.sql.warehouse.dir to a folder that executors share."
                )
        location_clause = "" if location is None else "LOCATION :location"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} {location_clause}",
            {"location": location},
        )
        self._location = location or spark.catalog.getDatabase(name).locationUri
        self._served: dict[str, str] = {}

    def has_table(self, table: str) -> bool:
        if (folders := self._complete_folders(table)) and self._served.get(
            table
        ) != folders[-1]:
            latest_df = self.spark.read.parquet(folders[-1], mergeSchema=True)
            self._switch(table, folders[-1], latest_df.schema)
        return super().has_table(table)

    def attach(self, table: str, path: str) -> None:
        """Register external Parquet data as a read-only view without copying it."""
        source = "parquet.`" + path.replace("`", "``") + "`"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._qualified(table)} AS SELECT * FROM {source}"
        )

    def publish_table(
        self, df: DataFrame, table: str, keys: Sequence[str] = ()
    ) -> None:
        """Publish a new table version, retaining the previous one for active readers.

        Older versions are deleted only if this run wrote them.
        """
        old_folders = self._complete_folders(table)
        version = (
            int(old_folders[-1].rpartition("/")[2].partition("-")[0]) + 1
            if old_folders
            else 1
        )
        folder = files.new_folder(f"{self._location}/{table}", f"{version:010d}")
        df.write.parquet(folder)
        self._switch(table, folder, df.schema)
        for stale_folder in old_folders[:-1]:
            files.delete_owned_folder(self.spark, stale_folder)

    def upsert_table(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Upsert ``df`` by rewriting the whole table, since Parquet files are immutable."""
        if not self.has_table(table):
            self.publish_table(df, table)
        elif not df.isEmpty():
            unchanged_df = self.read_table(table).join(df, list(keys), "left_anti")
            self.publish_table(
                unchanged_df.unionByName(df, allowMissingColumns=True), table
            )

    def insert_absent(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        scan_filter: Column | None = None,
    ) -> None:
        self.ensure_table(table, df.schema)
        target_df = self.read_table(table)
        existing_df = (
            target_df if scan_filter is None else target_df.filter(scan_filter)
        )
        with cached(df.join(existing_df, list(keys), "left_anti")) as new_df:
            if not new_df.isEmpty():
                aligned_df = target_df.filter(F.lit(False)).unionByName(
                    new_df, allowMissingColumns=True
                )
                self._append(aligned_df, table)

    def _append(self, df: DataFrame, table: str) -> None:
        if table in self._served:
            create_append_writer(df).parquet(self._served[table])
            self.spark.catalog.refreshTable(self._qualified(table))
        else:
            df.write.insertInto(self._qualified(table))

    def _create(
        self, table: str, schema: StructType, keys: Sequence[str], primary: bool
    ) -> None:
        self.publish_table(create_empty_df(self.spark, schema), table)

    def _switch(self, table: str, folder: str, schema: StructType) -> None:
        """Set the table location to ``folder``, re-registering it only if the schema differs."""
        name = self._qualified(table)
        current_schema = (
            self.spark.table(name).schema.simpleString()
            if super().has_table(table)
            else None
        )
        if current_schema == schema.simpleString():
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION :folder", {"folder": folder}
            )
        else:
            if (
                current_schema
                and self.spark.catalog.getTable(name).tableType != "EXTERNAL"
            ):
                raise ValueError(
                    f"{name} is not a table of this library; it is left as it is."
                )
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.catalog.createTable(name, folder, "parquet", schema)
        self._served[table] = folder

    def _complete_folders(self, table: str) -> list[str]:
        table_dir = f"{self._location}/{validate_identifier(table)}"
        folders = (
            f"{table_dir}/{name}"
            for name in files.list_folder_names(self.spark, table_dir)
        )
        return [
            folder
            for folder in folders
            if files.exists(self.spark, f"{folder}/_SUCCESS")
        ]
