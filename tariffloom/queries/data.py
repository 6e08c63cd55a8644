"""Readers for the platform's input tables, and helpers that create per-run output locations."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tariffloom import schemas
from tariffloom.plans.operations import ALERTS, LEDGER, SUMMARIES
from tariffloom.plans.segmentation import SCORES
from tariffloom.session import new_run_folder
from tariffloom.sources.database import CatalogDatabase
from tariffloom.sources.lake import read_history, stream_history
from tariffloom.sources.state import Table, TableSet
from tariffloom.sources.tables import (
    read_customers,
    read_parquet,
    read_requests,
    stream_requests,
)
from tariffloom.sources.topic import FileTopic

# Query parameter defaults: the cutoff for "new" activity, and the as-of date and time for reports.
CUTOFF = "2026-09-15T10:00:00+00:00"
REPORT_DATE = date(2026, 10, 1)
REPORT_TIME = f"{REPORT_DATE}T00:00:00+00:00"

_STORED_TABLE_NAMES = {
    LEDGER: "stored_ledger",
    SUMMARIES: "stored_operations",
    ALERTS: "stored_alerts",
    SCORES: "stored_scores",
}

# Tables other than the archive that contain customer data.
CUSTOMER_TABLES = (
    "subscriber_master",
    "stored_operations",
    "stored_alerts",
    "stored_scores",
)


@dataclass(frozen=True)
class DataFolder:
    """Reader for the tables under ``root``, each a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/{name}.parquet"

    def history(
        self, after: str | None = None, fields: Sequence[str] = schemas.HISTORY.names
    ) -> DataFrame:
        """Read the archive, one row per delivery. Selecting ``fields`` speeds up JSON reads."""
        return read_history(self.spark, self.path("event_history"), after, fields)

    def history_stream(self) -> DataFrame:
        """Read the archive as a stream."""
        return stream_history(self.spark, self.path("event_history"))

    def topic(self) -> FileTopic:
        """Return the file-backed message topic."""
        return FileTopic(self.path("topic_messages"))

    def messages(self) -> DataFrame:
        """Read the topic's messages as a batch DataFrame."""
        return self.topic().read(self.spark)

    def requests(self) -> DataFrame:
        """Read the unvalidated ingest requests."""
        return read_requests(self.spark, self.path("ingest_requests"))

    def request_stream(self) -> DataFrame:
        """Read the ingest requests as a stream."""
        return stream_requests(self.spark, self.path("ingest_requests"))

    def activity(self) -> DataFrame:
        """Read the raw activity records, which have no event envelope yet."""
        return read_parquet(
            self.spark, self.path("raw_activity"), schemas.ACTIVITY_SCHEMA
        )

    def sheet(self) -> DataFrame:
        """Read the manually maintained customer master."""
        return read_customers(self.spark, self.path("subscriber_master"))

    def customer_tables(self) -> dict[str, DataFrame]:
        """Return the archive and the other customer tables with all columns, keyed by name."""
        other_tables = {
            name: self.spark.read.parquet(self.path(name)) for name in CUSTOMER_TABLES
        }
        return {"event_history": self.history(), **other_tables}

    def model_path(self) -> str:
        """Return the path of the saved segmentation model."""
        return self.path("segment_centres")

    def stored_path(self, table: Table) -> str:
        """Return the path of a state table written by previous runs."""
        return self.path(_STORED_TABLE_NAMES[table])

    def stored(self, table: Table) -> DataFrame:
        """Read a state table written by previous runs."""
        return read_parquet(self.spark, self.stored_path(table), table.schema)

    def resumed_state(self, *tables: Table) -> TableSet:
        """Create a new set of state tables initialized from the stored ``tables``."""
        state = TableSet(self.spark, new_run_folder(self.spark, "state"))
        state.create_absent({table: self.stored(table) for table in tables})
        return state


def create_run_database(spark: SparkSession) -> CatalogDatabase:
    """Create a uniquely named serving database in the shared directory."""
    return CatalogDatabase(
        spark, f"serving_{uuid.uuid4().hex}", new_run_folder(spark, "serving")
    )
