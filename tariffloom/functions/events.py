"""Null-safe predicates over typed events. String comparisons are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_event_type(event_type: str) -> Column:
    """Check whether the event has the given type."""
    return F.col("event_type").eqNullSafe(event_type)


def is_failed_payment() -> Column:
    """Check whether the event is a payment with status ``failed``. False if the status is null."""
    return is_event_type("payment") & F.col("payload.status").eqNullSafe("failed")


def is_paid_payment() -> Column:
    """Check whether the event is a payment with status ``paid``."""
    return is_event_type("payment") & F.col("payload.status").eqNullSafe("paid")


def payload_field(event_type: str, field: str) -> Column:
    """Return a payload field for ``event_type``, or null for other types even if it is set."""
    return F.when(is_event_type(event_type), F.col(f"payload.{field}"))
