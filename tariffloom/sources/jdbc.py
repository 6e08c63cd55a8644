"""Serving tables in any database with a JDBC driver."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VarcharType

from tariffloom.schemas import STRING, build_schema
from tariffloom.session import cached
from tariffloom.sources.database import CatalogDatabase, Database, validate_identifier

# Databases cannot index unbounded text, so string keys are indexed by their SHA-256 hash, stored in
# an extra column with this suffix. Tables created by other tools have no hash column and are
# matched on the raw string, up to MySQL's maximum index length.
_HASH_SUFFIX = "_sha256"
_VARCHAR_KEY_TYPE = VarcharType(768)

_MAX_STAGING_ATTEMPTS = 3
_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"

# Spark's default MySQL types limit timestamps to whole seconds from 1970 to 2038 and compare text
# case-insensitively. DATETIME has no time zone, so the connection reads and writes it as UTC.
_MYSQL_TYPES = {"timestamp": "DATETIME(6)", "string": "LONGTEXT"}
_MYSQL_CHARSET_CLAUSE = "CHARACTER SET utf8mb4 COLLATE utf8mb4_bin"
_MYSQL_OPTIONS = {"connectionTimeZone": "UTC", "preserveInstants": "true"}


class JdbcDatabase(Database):
    """An external database. ``options`` are Spark's JDBC options, such as ``user`` and ``driver``.

    Executors load rows into a staging table in parallel. A single SQL transaction then applies them
    to the target table, so readers never see partial changes and a failed write is rolled back.
    """

    def __init__(
        self, spark: SparkSession, url: str, max_connections: int = 8, **options: str
    ):
        super().__init__(spark, f"jdbc_{uuid.uuid4().hex}")
        self._url = url
        self._options = options
        self._max_connections = max_connections
        catalog_key = f"spark.sql.catalog.{self.namespace}"
        spark.conf.set(catalog_key, _JDBC_CATALOG)
        for name, value in {"url": url, **options}.items():
            spark.conf.set(f"{catalog_key}.{name}", value)

    def read_table(self, table: str) -> DataFrame:
        df = super().read_table(table)
        return df.drop(*(name + _HASH_SUFFIX for name in df.columns))

    def publish_table(
        self, df: DataFrame, table: str, keys: Sequence[str] = ()
    ) -> None:
        with self._staged(df, table, keys) as (_, insert_sql, _):
            self._transact(f'DELETE FROM "{table}"', insert_sql)

    def upsert_table(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        with self._staged(df, table, keys) as (staging_table, insert_sql, join_keys):
            self._transact(
                f'DELETE FROM "{table}" WHERE {_build_exists_clause(staging_table, table, join_keys)}',
                insert_sql,
            )

    def insert_absent(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        target_filter: Column | None = None,
    ) -> None:
        with self._staged(df, table, keys) as (staging_table, insert_sql, join_keys):
            self._transact(
                f"{insert_sql} WHERE NOT {_build_exists_clause(table, staging_table, join_keys)}"
            )

    def _create(
        self, table: str, schema: StructType, keys: Sequence[str], primary: bool
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE {self._qualified(table)} ({_build_column_definitions(schema, keys, {})})"
        )
        if index_columns := _format_column_list(_get_index_columns(schema, keys)):
            primary_key_sql = f'ALTER TABLE "{table}" ADD PRIMARY KEY ({index_columns})'
            index_sql = f'CREATE INDEX "{table}_key" ON "{table}" ({index_columns})'
            self._transact(primary_key_sql if primary else index_sql)

    @contextmanager
    def _staged(
        self, df: DataFrame, table: str, keys: Sequence[str]
    ) -> Iterator[tuple[str, str, list[str]]]:
        """Load ``df`` into a new staging table. Yield its name, the INSERT statement that copies it
        to ``table``, and the indexed columns to use as join keys."""
        self.ensure_table(table, df.schema, keys)
        target_columns = super().read_table(table).columns
        unhashed_key_types = {
            key: _VARCHAR_KEY_TYPE
            for key in _get_string_keys(df.schema, keys)
            if key + _HASH_SUFFIX not in target_columns
        }
        schema = build_schema(
            **{field.name: field.dataType for field in df.schema} | unhashed_key_types
        )
        hashed_df = df.withColumns(
            {
                key + _HASH_SUFFIX: F.sha2(key, 256)
                for key in _get_string_keys(schema, keys)
            }
        )
        staging_table = f"stage_{uuid.uuid4().hex}"
        columns = _format_column_list(hashed_df.columns)
        self._create(staging_table, schema, keys, primary=False)
        try:
            self._load(hashed_df, staging_table)
            insert_sql = f'INSERT INTO "{table}" ({columns}) SELECT {columns} FROM "{staging_table}"'
            yield staging_table, insert_sql, _get_index_columns(schema, keys)
        finally:
            self.spark.sql(f"DROP TABLE {self._qualified(staging_table)}")

    def _load(self, df: DataFrame, staging_table: str) -> None:
        """Load the staging table, retrying on a row count mismatch.

        A task that is lost after committing writes its rows twice, which the count detects.
        """
        with cached(df):
            expected_count = df.count()
            for _ in range(_MAX_STAGING_ATTEMPTS):
                writer = df.coalesce(self._max_connections).write
                writer.insertInto(self._qualified(staging_table), overwrite=True)
                if self.read_table(staging_table).count() == expected_count:
                    return
        raise RuntimeError(f"Could not stage exactly {expected_count} rows.")

    def _transact(self, *statements: str) -> None:
        """Execute statements in a single transaction. They must use ANSI identifier quoting."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._options)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(
                        statement.replace('"', quote)
                    )
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


class MySqlDatabase(JdbcDatabase):
    """A MySQL database with lossless column type mappings."""

    def __init__(
        self, spark: SparkSession, url: str, max_connections: int = 8, **options: str
    ):
        super().__init__(spark, url, max_connections, **_MYSQL_OPTIONS | options)

    def _create(
        self, table: str, schema: StructType, keys: Sequence[str], primary: bool
    ) -> None:
        definitions = [_build_column_definitions(schema, keys, _MYSQL_TYPES)]
        if index_columns := _format_column_list(_get_index_columns(schema, keys)):
            definitions.append(
                f"{'PRIMARY KEY' if primary else 'KEY'} ({index_columns})"
            )
        self._transact(
            f'CREATE TABLE "{validate_identifier(table)}" ({", ".join(definitions)}) {_MYSQL_CHARSET_CLAUSE}'
        )

    def _add_columns(self, table: str, schema: StructType) -> None:
        columns = _build_column_definitions(schema, (), _MYSQL_TYPES)
        self._transact(
            f'ALTER TABLE "{validate_identifier(table)}" ADD COLUMN ({columns})'
        )


def open_database(spark: SparkSession, address: str, **options: str) -> Database:
    """Open a database by ``jdbc:`` URL or by its name in the Spark catalog."""
    if not address.startswith("jdbc:"):
        return CatalogDatabase(spark, address)
    database_cls = MySqlDatabase if address.startswith("jdbc:mysql:") else JdbcDatabase
    return database_cls(spark, address, **options)


def _get_string_keys(schema: StructType, keys: Sequence[str]) -> list[str]:
    return [key for key in keys if schema[key].dataType == STRING]


def _get_index_columns(schema: StructType, keys: Sequence[str]) -> list[str]:
    """Return the columns to index for ``keys``, using the hash column for each string key."""
    return [
        key + _HASH_SUFFIX if key in _get_string_keys(schema, keys) else key
        for key in keys
    ]


def _build_column_definitions(
    schema: StructType, keys: Sequence[str], type_overrides: dict[str, str]
) -> str:
    """Build DDL column definitions, using Spark type names unless mapped in ``type_overrides``."""
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    column_types |= {
        key + _HASH_SUFFIX: "varchar(64)" for key in _get_string_keys(schema, keys)
    }
    constraints = dict.fromkeys(_get_index_columns(schema, keys), " NOT NULL")
    return ", ".join(
        f"`{validate_identifier(name)}` {type_overrides.get(type_name, type_name.upper())}{constraints.get(name, '')}"
        for name, type_name in column_types.items()
    )


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f'"{validate_identifier(name)}"' for name in columns)


def _build_exists_clause(
    inner_table: str, outer_table: str, join_keys: Sequence[str]
) -> str:
    join_condition = " AND ".join(
        f'"{inner_table}"."{key}" = "{outer_table}"."{key}"' for key in join_keys
    )
    return f'EXISTS (SELECT 1 FROM "{inner_table}" WHERE {join_condition})'
