"""The customer dimension, and customer attribute history derived from events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.labels import first_matching_label, matching_labels
from tariffloom.operators.deliveries import deduplicate_deliveries
from tariffloom.operators.running import (
    row_number,
    add_window_measures,
    partition_sum,
    next_non_null,
    previous_non_null,
)

ATTRIBUTES = ("contract_type", "internet_service", "payment_method")


def _rejection_reason() -> Column:
    return first_matching_label(
        {
            "missing_customer_id": F.col("customer_id").isNull(),
            "customer_id_below_one": F.col("customer_id") < 1,
            "missing_tenure": F.col("tenure").isNull(),
        }
    )


def find_invalid_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Return the customer sheet rows that fail validation, with the rejection ``reason``."""
    return sheet.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def build_customer_dimension(sheet: DataFrame) -> DataFrame:
    """Return each customer's latest valid row from the manual sheet, without merging fields."""
    record = F.struct(
        "sheet_row",
        *ATTRIBUTES,
        F.col("tenure").alias("tenure_months"),
        "monthly_charges"
    )
    latest = F.max_by(record, F.when(_rejection_reason().isNull(), F.col("sheet_row")))
    return (
        sheet.groupBy("customer_id")
        .agg(latest.alias("entry"), F.count("*").alias("source_rows"))
        .filter(F.col("entry").isNotNull())
        .select("customer_id", "entry.*", "source_rows")
    )


def find_master_mismatches(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Find active customers missing from the master or whose latest event conflicts with it.

    ``differing`` lists the attributes that differ between that event and the master. Attributes
    that are null in the event are ignored.
    """
    events = deduplicate_deliveries(
        history, "customer_id", "event_time", "seq", "customer"
    )
    latest_snapshots = events.groupBy("customer_id").agg(
        F.max("event_time").alias("last_seen_at"),
        F.max_by("customer", F.struct("event_time", "seq")).alias("seen"),
    )
    mismatches = matching_labels(
        {
            name: F.col("seen")[name].isNotNull()
            & ~F.col("seen")[name].eqNullSafe(F.col(name))
            for name in ATTRIBUTES
        }
    )
    return (
        latest_snapshots.join(customers, "customer_id", "left")
        .select(
            "customer_id", "sheet_row", "last_seen_at", mismatches.alias("differing")
        )
        .filter(F.col("sheet_row").isNull() | (F.size("differing") > 0))
    )


def build_attribute_history(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's contract, service and payment method.

    A version covers consecutive events, in event-time order, that match on all three attributes.
    It is valid until the next version starts. Snapshots with any null attribute are skipped.
    """
    attributes = [F.col("customer")[name].alias(name) for name in ATTRIBUTES]
    snapshots = deduplicate_deliveries(
        history,
        "customer_id",
        "event_time",
        "seq",
        F.struct(*attributes).alias("attributes"),
        where=F.least(*(value.isNotNull() for value in attributes)),
    )
    version_starts = add_window_measures(
        snapshots,
        ["customer_id"],
        ["event_time", "seq"],
        previous=previous_non_null(F.col("attributes")),
        position=row_number(),
        all_events=partition_sum(F.lit(1)),
    ).filter(~F.col("attributes").eqNullSafe(F.col("previous")))
    versions = add_window_measures(
        version_starts.drop("previous", "seq"),
        ["customer_id"],
        ["position"],
        version=row_number(),
        following=next_non_null(F.struct("event_time", "position")),
    )
    end_position = F.coalesce("following.position", F.col("all_events") + 1)
    return versions.select(
        "customer_id",
        "version",
        "attributes.*",
        F.col("event_time").alias("valid_from"),
        F.col("following.event_time").alias("valid_to"),
        (end_position - F.col("position")).alias("events"),
    )
