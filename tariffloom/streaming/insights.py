"""Incremental refresh of the published insights from newly archived events."""

import logging
import threading

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tariffloom.operators.insights import TOTALS_SCHEMA, compute_insight_totals
from tariffloom.plans.insights import InsightTargets
from tariffloom.plans.maintenance import compact_if_due
from tariffloom.sources.state import Table, TableSet
from tariffloom.streaming.runner import await_all, for_each_batch

# Default, minimum and maximum refresh intervals, in seconds.
REFRESH_SECONDS = 60
MIN_REFRESH_SECONDS = 30
MAX_REFRESH_SECONDS = 86_400

_TOTALS = Table("totals", TOTALS_SCHEMA)
_log = logging.getLogger(__name__)


class InsightRefresher:
    """Adds newly archived events to running totals and republishes the insights from them.

    Each refresh reads only new data. Totals are committed before they are published, so a failed
    refresh loses no data and is retried at the next interval, even if no new events arrive.
    """

    def __init__(
        self, targets: InsightTargets, checkpoint: str, interval: int = REFRESH_SECONDS
    ):
        if not MIN_REFRESH_SECONDS <= interval <= MAX_REFRESH_SECONDS:
            raise ValueError(
                f"The interval must be {MIN_REFRESH_SECONDS} to {MAX_REFRESH_SECONDS} seconds."
            )
        self._targets = targets
        self._checkpoint = checkpoint
        self._interval = interval
        self._totals = TableSet(targets.serving.spark, f"{checkpoint}/saved")
        self._published_version: int | None = None
        self._lock = threading.Lock()

    def start(
        self, history: DataFrame, until_caught_up: bool = False
    ) -> StreamingQuery:
        """Start a background query that refreshes the insights from the ``history`` stream."""
        interval = None if until_caught_up else self._interval
        checkpoint = f"{self._checkpoint}/stream"
        return for_each_batch(
            compute_insight_totals(history),
            self._save,
            checkpoint,
            interval,
            "complete",
        )

    def run(
        self,
        history: DataFrame,
        *upstream_queries: StreamingQuery,
        until_caught_up: bool = False,
    ) -> None:
        """Refresh until the stream terminates or one of the ``upstream_queries`` fails.

        If the final attempt to publish the totals fails, its error is raised.
        """
        query = self.start(history, until_caught_up)
        await_all(
            query, *upstream_queries, every=self._interval, meanwhile=self.try_refresh
        )
        self.refresh()

    def refresh(self) -> None:
        """Publish the saved totals unless the current version is already published."""
        with self._lock:
            if self._published_version != self._totals.version:
                self._targets.publish(self._totals.read(_TOTALS))
                self._published_version = self._totals.version

    def try_refresh(self) -> None:
        """Refresh if totals have been saved, logging any exception instead of raising it."""
        try:
            if self._totals.version:
                self.refresh()
        except Exception:
            _log.exception(
                "Refreshing the insights failed; trying again in %d s.", self._interval
            )

    def _save(self, totals: DataFrame, _: int) -> None:
        with self._lock:
            self._totals.commit({_TOTALS: totals}, replace=[_TOTALS])
            compact_if_due(self._totals)
        self.try_refresh()
