"""Event filters and deduplication of replayed deliveries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.events import is_failed_payment, is_event_type
from tariffloom.functions.instants import as_instant

ARCHIVE_ORDER = ("seq",)

_DEDUPLICATED_METADATA = {"tariffloom.no_replays": True}


def filter_events_by_type(events: DataFrame, event_type: str) -> DataFrame:
    """Return the events whose type is exactly ``event_type``."""
    return events.filter(is_event_type(event_type))


def failed_payments(events: DataFrame) -> DataFrame:
    """Return the payments whose status is exactly ``failed``."""
    return events.filter(is_failed_payment())


def filter_events_after(events: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Return the events that occurred strictly after ``cutoff``, regardless of arrival time."""
    return events.filter(F.col("event_time") > F.lit(as_instant(cutoff)))


def arrival_sort_key(order_by: Sequence[str]) -> Column:
    """Combine the ``order_by`` columns into a single sort key."""
    return F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)


def mark_deduplicated(events: DataFrame) -> DataFrame:
    """Mark event ids as unique, so :func:`deduplicate_deliveries` filters without a shuffle.

    The flag persists in the ``event_id`` column metadata, so do not add deliveries to the result.
    """
    return events.withMetadata("event_id", _DEDUPLICATED_METADATA)


def deduplicate_deliveries(
    deliveries: DataFrame,
    *columns: Column | str,
    where: Column | None = None,
    order_by: Sequence[str] = ARCHIVE_ORDER,
) -> DataFrame:
    """Return the earliest delivery of each event id, selecting ``columns`` (all by default).

    ``where`` applies only to the first delivery: a replay never replaces it, even if its content
    differs. Deliveries that fail ``where`` still take part in deduplication, but only their id
    and sort key are shuffled. Duplicates are aggregated map-side, so even a heavily replayed id
    shuffles only one row per task.
    """
    if deliveries.schema["event_id"].metadata == _DEDUPLICATED_METADATA:
        return (deliveries if where is None else deliveries.filter(where)).select(
            *columns or ["*"]
        )
    candidates = build_dedup_candidates(deliveries, columns, where, order_by)
    deduplicated = candidates.groupBy("event_id").agg(first_arriving_event())
    return extract_deduplicated_events(
        deduplicated, deliveries.select(*columns or ["*"]).columns
    )


def build_dedup_candidates(
    deliveries: DataFrame,
    columns: Sequence[Column | str],
    where: Column | None,
    order_by: Sequence[str],
) -> DataFrame:
    """Select each delivery's id, ``arrival`` key and ``event`` struct (null if ``where`` fails)."""
    columns = columns or deliveries.columns
    column_names = deliveries.select(*columns).columns
    named_columns = zip(columns, column_names, strict=True)
    event_struct = F.struct(
        *(column for column, name in named_columns if name != "event_id")
    )
    event = event_struct if where is None else F.when(where, event_struct)
    return deliveries.select(
        "event_id", event.alias("event"), arrival_sort_key(order_by).alias("arrival")
    )


def first_arriving_event() -> Column:
    """Return an aggregate that picks the earliest-arriving ``event`` among an id's candidates."""
    return F.min_by("event", "arrival").alias("event")


def extract_deduplicated_events(
    deduplicated: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Flatten the non-null ``event`` structs, preserving partitioning by id for later joins."""
    return (
        deduplicated.filter(F.col("event").isNotNull())
        .select("event_id", "event.*")
        .select(*columns)
    )


def filter_unprocessed_events(
    deliveries: DataFrame, ledger: DataFrame, order_by: Sequence[str] = ARCHIVE_ORDER
) -> DataFrame:
    """Return the first delivery of each event id that is not in the ledger of processed ids."""
    return deduplicate_deliveries(deliveries, order_by=order_by).join(
        ledger, "event_id", "left_anti"
    )


def build_ledger_entries(events: DataFrame, processed_at: Column) -> DataFrame:
    """Build the ledger rows that mark already deduplicated ``events`` as processed."""
    return events.select("event_id", processed_at.alias("processed_at"))
