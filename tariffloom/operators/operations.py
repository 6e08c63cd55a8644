"""Incremental per-customer summaries and the alert levels derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.events import is_failed_payment
from tariffloom.functions.labels import matching_labels
from tariffloom.functions.numbers import round_to_cents
from tariffloom.operators.deliveries import ARCHIVE_ORDER, arrival_sort_key
from tariffloom.schemas import DOUBLE, HEADER_SCHEMA, STRING, build_schema

# Once a customer reaches this many failed payments, the alert level stays high permanently.
REPEAT_FAILURE_THRESHOLD = 2

# The only payload fields required by summaries and alerts.
OPERATIONAL_PAYLOAD_SCHEMA = build_schema(status=STRING, amount=DOUBLE)


def alert_level(failure_count: Column, last_event_failed: Column) -> Column:
    """Return ``high`` after repeated failures or if the last event failed, else ``normal``."""
    return F.when(
        (failure_count >= REPEAT_FAILURE_THRESHOLD) | last_event_failed, "high"
    ).otherwise("normal")


def select_operational_fields(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select only the fields that summaries and alerts need, to reduce shuffle and cache size."""
    payload = F.struct(
        *(f"payload.{name}" for name in OPERATIONAL_PAYLOAD_SCHEMA.names)
    ).alias("payload")
    return events.select(*HEADER_SCHEMA.names, payload, *extra_columns)


def build_customer_summaries(
    events: DataFrame, order_by: Sequence[str] = ARCHIVE_ORDER
) -> DataFrame:
    """Aggregate deduplicated ``events`` into one summary per customer.

    "Last" refers to arrival order, so a late event can move ``last_event_time`` backwards. Status
    and amount independently take the last non-null value from any event type. All aggregates
    support partial aggregation, so a hot customer key is reduced before the shuffle.
    """
    sort_key = arrival_sort_key(order_by)

    def last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), sort_key))

    enriched = events.withColumns(
        {
            "status": F.col("payload.status"),
            "amount": round_to_cents("payload.amount"),
            "failed": is_failed_payment(),
        }
    )
    return enriched.groupBy("customer_id").agg(
        last_non_null("event_time").alias("last_event_time"),
        last_non_null("event_type").alias("last_event_type"),
        last_non_null("status").alias("payment_status"),
        last_non_null("amount").alias("payment_amount"),
        F.count_if("failed").cast("int").alias("failed_payments"),
        alert_level(F.count_if("failed"), last_non_null("failed")).alias("alert_level"),
        F.count("*").alias("events_processed"),
    )


def merge_customer_summaries(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` with the ``stored`` summaries, returning only the updated customers."""

    def coalesce_latest(name: str) -> Column:
        return F.coalesce(f"fresh.{name}", f"stored.{name}").alias(name)

    def sum_counts(name: str) -> Column:
        return F.col(f"fresh.{name}") + F.coalesce(f"stored.{name}", F.lit(0))

    update_is_high = F.col("fresh.alert_level") == "high"
    return (
        updates.alias("fresh")
        .join(stored.alias("stored"), "customer_id", "left")
        .select(
            "customer_id",
            coalesce_latest("last_event_time"),
            coalesce_latest("last_event_type"),
            coalesce_latest("payment_status"),
            coalesce_latest("payment_amount"),
            sum_counts("failed_payments").alias("failed_payments"),
            alert_level(sum_counts("failed_payments"), update_is_high).alias(
                "alert_level"
            ),
            sum_counts("events_processed").alias("events_processed"),
        )
    )


def audit_state(summaries: DataFrame, alerts: DataFrame) -> DataFrame:
    """Reconcile summaries with alerts, returning one row per customer and inconsistency."""
    alert_counts = alerts.groupBy("customer_id").agg(F.count("*").alias("alerts"))
    failure_count = F.col("failed_payments")
    level = F.col("alert_level")
    level_too_low = (failure_count >= REPEAT_FAILURE_THRESHOLD) & (level != "high")
    level_too_high = (failure_count == 0) & (level != "normal")
    issues = matching_labels(
        {
            "no_summary": failure_count.isNull(),
            "count_differs": failure_count != F.col("alerts"),
            "wrong_level": level_too_low | level_too_high,
        }
    )
    return (
        summaries.join(alert_counts, "customer_id", "full")
        .fillna(0, ["alerts"])
        .select(
            "customer_id",
            F.explode(issues).alias("issue"),
            "alerts",
            failure_count,
            level,
        )
    )
