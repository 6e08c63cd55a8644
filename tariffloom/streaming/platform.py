"""End-to-end pipeline under one directory: requests, topic, archive, operations and insights."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.operators import dashboard
from tariffloom.operators.insights import TOTALS_FIELDS
from tariffloom.plans.insights import FAILURE_RATE, InsightTargets
from tariffloom.plans.operations import ALERTS, SUMMARIES
from tariffloom.schemas import REQUEST_SCHEMA
from tariffloom.sources.database import Database
from tariffloom.sources.lake import read_archive_lines, stream_history
from tariffloom.sources.state import TableSet
from tariffloom.sources.tables import read_parquet
from tariffloom.sources.topic import FileTopic, Topic
from tariffloom.streaming.archive import archive_events
from tariffloom.streaming.ingest import publish_requests
from tariffloom.streaming.insights import InsightRefresher
from tariffloom.streaming.operations import run_operations
from tariffloom.streaming.runner import await_all


@dataclass(frozen=True)
class Platform:
    """Orchestrates all stages, storing outputs, checkpoints and the default topic in ``root``."""

    root: str
    serving: Database
    topic: Topic | None = None

    def run(self, requests: DataFrame, interval: float | None = None) -> None:
        """Run every stage on the ``requests`` stream. Each stage resumes from its own checkpoint.

        With an ``interval``, the stages run concurrently until one fails. Otherwise, each stage
        processes all available upstream output, and the call returns.
        """
        spark = requests.sparkSession
        run_once = interval is None
        archive = self.path("archive")
        topic = self.topic or FileTopic(self.path("topic")).created(spark)

        ingest_query = publish_requests(
            requests,
            topic,
            self.path("refused"),
            self._checkpoint("ingest"),
            interval=interval,
        )
        if run_once:
            await_all(ingest_query)

        operations_query = run_operations(
            topic.stream(spark),
            self.path("operations"),
            self.serving,
            interval=interval,
        )
        archive_query = archive_events(
            spark,
            topic,
            archive,
            self.path("unreadable"),
            self._checkpoint("archive"),
            interval=interval,
        )
        if run_once:
            await_all(operations_query, archive_query)

        targets = InsightTargets(self.path("insights"), self.serving)
        history = stream_history(
            spark, archive, fields=TOTALS_FIELDS, file_format="json"
        )
        InsightRefresher(targets, self._checkpoint("insights")).run(
            history,
            ingest_query,
            operations_query,
            archive_query,
            until_caught_up=run_once,
        )

    def overview(self) -> DataFrame:
        """Return a single row of summary metrics, each read from the relevant stage's output."""
        spark = self.serving.spark
        state = TableSet(spark, self.path("operations"))
        summaries = state.read(SUMMARIES)
        return dashboard.combine_single_row_results(
            read_parquet(spark, self.path("refused"), REQUEST_SCHEMA).agg(
                F.count("*").alias("rejected")
            ),
            read_archive_lines(spark, self.path("archive")).agg(
                F.count("*").alias("archived")
            ),
            self.serving.read_table(FAILURE_RATE.name).select(
                "payments", "failure_rate"
            ),
            dashboard.active_customers(summaries),
            dashboard.events_processed(summaries),
            dashboard.open_alert_count(state.read(ALERTS)).toDF("open_alerts"),
            summaries.agg(
                F.count_if(F.col("alert_level") == "high").alias("high_alert_customers")
            ),
        )

    def path(self, output: str) -> str:
        """Return the path of the named stage output."""
        return f"{self.root}/{output}"

    def _checkpoint(self, stage: str) -> str:
        return self.path(f"checkpoints/{stage}")
