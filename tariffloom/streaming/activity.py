"""Incrementally maintained customer activity views, streamed from the archive in arrival order.

No view uses a watermark, because an event may arrive weeks late and must still update the result.
Spark's built-in session windows and stream joins would have to retain and rescan a customer's full
history in one task. Instead, each micro-batch looks up only the stored rows its events can affect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tariffloom.functions.events import is_failed_payment, is_event_type
from tariffloom.functions.instants import DAY, to_micros, period_index, shift_timestamp
from tariffloom.operators import activity
from tariffloom.schemas import (
    DOUBLE,
    BOOLEAN,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    build_schema,
)
from tariffloom.session import materialize
from tariffloom.sources.state import Table, TableSet
from tariffloom.sources.tables import build_key_range_filter
from tariffloom.streaming.dedup import maintain_from_first_deliveries

LEVEL_CHANGES = Table(
    "alert_level_changes",
    build_schema(
        event_id=STRING,
        seq=LONG,
        customer_id=LONG,
        event_time=TIMESTAMP,
        alert_level=STRING,
        failed_payments=INT,
    ),
)
FAILURE_WINDOWS = Table(
    "payment_failure_windows",
    build_schema(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        contract_type=STRING,
        payments=LONG,
        failed_payments=LONG,
        failure_rate=DOUBLE,
    ),
    key=("window_start", "contract_type"),
)
CALL_LINKS = Table(
    "calls_after_failure",
    build_schema(
        call_event_id=STRING,
        customer_id=LONG,
        called_at=TIMESTAMP,
        reason=STRING,
        failure_event_id=STRING,
        failed_at=TIMESTAMP,
    ),
    key=("call_event_id",),
)

_ALERT_STATE = Table(
    "standings",
    build_schema(customer_id=LONG, seq=LONG, failed=BOOLEAN, failures=LONG),
    key=("customer_id",),
)
_SESSIONS = Table(
    "sessions",
    build_schema(
        customer_id=LONG,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        events=LONG,
        data_gb=DOUBLE,
        minutes=LONG,
        absorbed=BOOLEAN,
    ),
    key=("customer_id", "started_at"),
)
_CALLS_AND_FAILURES = Table(
    "calls_and_failures",
    build_schema(
        event_id=STRING,
        seq=LONG,
        customer_id=LONG,
        event_time=TIMESTAMP,
        is_call=BOOLEAN,
        reason=STRING,
        period=LONG,
    ),
)
_EVENT_COLUMNS = ("event_id", "seq", "customer_id", "event_time")


def watch_alert_levels(
    history: DataFrame, target: str, interval: float | None = None
) -> StreamingQuery:
    """Append a row to ``LEVEL_CHANGES`` whenever a customer's alert level changes."""

    def compute_changes(tables: TableSet, events: DataFrame) -> dict[Table, DataFrame]:
        alert_state = materialize(tables.lookup(_ALERT_STATE, events))
        level_events = materialize(
            activity.select_alert_level_events(events, alert_state)
        )
        latest_non_failures = activity.get_latest_non_failures(events)
        state_events = level_events.unionByName(
            latest_non_failures, allowMissingColumns=True
        )
        return {
            LEVEL_CHANGES: activity.alert_level_changes(level_events, alert_state),
            _ALERT_STATE: activity.continued_standings(state_events, alert_state),
        }

    columns = (*_EVENT_COLUMNS, is_failed_payment().alias("failed"))
    return maintain_from_first_deliveries(
        history, target, compute_changes, interval, columns
    )


def watch_payment_failures(
    history: DataFrame, target: str, interval: float | None = None
) -> StreamingQuery:
    """Maintain ``FAILURE_WINDOWS``: failure rates per contract type in sliding one-week windows."""

    def compute_changes(
        tables: TableSet, payments: DataFrame
    ) -> dict[Table, DataFrame]:
        new_counts = activity.payment_window_counts(payments)
        stored = tables.lookup(FAILURE_WINDOWS, new_counts)
        return {
            FAILURE_WINDOWS: activity.merge_window_counts(
                new_counts.unionByName(stored)
            )
        }

    columns = (
        "event_time",
        "customer.contract_type",
        is_failed_payment().alias("failed"),
    )
    return maintain_from_first_deliveries(
        history,
        target,
        compute_changes,
        interval,
        columns,
        where=is_event_type("payment"),
    )


def watch_sessions(
    history: DataFrame, target: str, interval: float | None = None
) -> StreamingQuery:
    """Sessionize each customer's usage events. Read the result with :func:`read_sessions`."""
    gap = activity.SESSION_GAP

    def compute_changes(tables: TableSet, usage: DataFrame) -> dict[Table, DataFrame]:
        bursts = activity.aggregate_usage_bursts(usage)
        lookup_days = _day_buckets(
            shift_timestamp("started_at", -gap), shift_timestamp("ended_at", gap)
        )
        lookup_keys = bursts.select("customer_id", F.explode(lookup_days).alias("day"))
        min_event_micros = usage.agg(F.min(F.unix_micros("event_time"))).first()[0]
        in_range = F.col("ended_at") >= F.timestamp_micros(
            F.lit(min_event_micros - to_micros(gap))
        )
        session_days = _day_buckets("started_at", "ended_at")
        stored = _drop_merged_sessions(
            tables.lookup(
                _SESSIONS, lookup_keys, lookup_keys.columns, in_range, day=session_days
            )
        )
        merged = activity.merge_sessions(bursts.unionByName(stored))
        upserts = merged.join(stored, [*_SESSIONS.key, "events"], "left_anti")
        tombstones = stored.join(merged, list(_SESSIONS.key), "left_anti")
        return {
            _SESSIONS: upserts.withColumn("absorbed", F.lit(False)).unionByName(
                tombstones.withColumn("absorbed", F.lit(True))
            )
        }

    columns = ("customer_id", "event_time", "payload.data_gb", "payload.minutes")
    return maintain_from_first_deliveries(
        history,
        target,
        compute_changes,
        interval,
        columns,
        where=is_event_type("usage"),
    )


def read_sessions(tables: TableSet) -> DataFrame:
    """Return the current sessions, excluding those merged into an earlier one by a late event."""
    return _drop_merged_sessions(tables.read(_SESSIONS))


def _day_buckets(start: Column | str, end: Column | str) -> Column:
    return F.sequence(period_index(start, DAY), period_index(end, DAY))


def _drop_merged_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.filter(~F.col("absorbed")).drop("absorbed")


def watch_calls_after_failure(
    history: DataFrame, target: str, interval: float | None = None
) -> StreamingQuery:
    """Link support calls to prior payment failures in ``CALL_LINKS``, in any arrival order."""

    def compute_changes(tables: TableSet, events: DataFrame) -> dict[Table, DataFrame]:
        adjacent_periods = F.sequence(F.col("period") - 1, F.col("period") + 1)
        lookup_keys = events.select(
            "customer_id", F.explode(adjacent_periods).alias("period")
        )
        in_range = build_key_range_filter(lookup_keys, ["period"])
        stored = tables.lookup(
            _CALLS_AND_FAILURES, lookup_keys, lookup_keys.columns, in_range
        )
        return {
            CALL_LINKS: activity.calls_after_failure(events, stored),
            _CALLS_AND_FAILURES: events,
        }

    is_call = is_event_type("support_call")
    period = period_index("event_time", activity.CALL_WINDOW)
    columns = (
        *_EVENT_COLUMNS,
        is_call.alias("is_call"),
        "payload.reason",
        period.alias("period"),
    )
    return maintain_from_first_deliveries(
        history,
        target,
        compute_changes,
        interval,
        columns,
        where=is_call | is_failed_payment(),
    )
