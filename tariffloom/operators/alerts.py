"""Billing alerts: raising them, resolving them and working through the backlog."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.events import is_paid_payment
from tariffloom.functions.instants import utc_date
from tariffloom.functions.labels import age_band
from tariffloom.functions.numbers import format_plain_decimal
from tariffloom.operators.deliveries import failed_payments, deduplicate_deliveries
from tariffloom.operators.joins import prefilter_by_keys
from tariffloom.operators.running import row_number, add_window_measures, next_non_null
from tariffloom.schemas import ALERT_SCHEMA


def billing_alerts(events: DataFrame) -> DataFrame:
    """One unresolved alert per failed payment among distinct ``events``."""
    amount = F.coalesce(format_plain_decimal(F.col("payload.amount")), F.lit("0"))
    return failed_payments(events).select(
        "event_id",
        "customer_id",
        F.lit("failed_payment").alias("alert_type"),
        F.concat(F.lit("Payment failed: "), amount).alias("message"),
        F.col("event_time").alias("created_at"),
        F.lit(False).alias("resolved"),
    )


def find_new_alerts(events: DataFrame, existing: DataFrame) -> DataFrame:
    """The alerts for ``events`` that do not exist yet. Existing ones keep their resolved flag."""
    return billing_alerts(events).join(existing, "event_id", "left_anti")


def open_alerts(alerts: DataFrame) -> DataFrame:
    """The alerts that nobody has resolved."""
    return alerts.filter(~F.col("resolved"))


def resolve_recovered_alerts(alerts: DataFrame, history: DataFrame) -> DataFrame:
    """The open alerts whose customer has since paid, now resolved, with the first such payment.

    Joining on the customer would pair every alert with every payment. Instead both are laid out
    on one timeline, on which each alert looks ahead to the next payment.
    """
    waiting = open_alerts(alerts).select(
        "customer_id",
        F.col("created_at").alias("event_time"),
        F.struct(*ALERT_SCHEMA.names).alias("alert"),
    )
    payments = deduplicate_deliveries(
        history, "customer_id", "event_time", "seq", "event_id", where=is_paid_payment()
    )
    timeline = (
        prefilter_by_keys(payments, waiting, ["customer_id"])
        .unionByName(waiting, allowMissingColumns=True)
        .withColumn("is_alert", F.col("alert").isNotNull())
    )
    # An alert sorts behind payments of the same instant: only a strictly later one resolves it.
    matched = add_window_measures(
        timeline,
        ["customer_id"],
        ["event_time", "is_alert", "seq", "alert"],
        payment=next_non_null(
            F.when(~F.col("is_alert"), F.struct("event_id", "event_time"))
        ),
    )
    return (
        matched.filter(F.col("is_alert") & F.col("payment").isNotNull())
        .select(
            "alert.*",
            F.col("payment.event_id").alias("resolved_by"),
            F.col("payment.event_time").alias("resolved_at"),
        )
        .withColumn("resolved", F.lit(True))
    )


def alert_aging(
    alerts: DataFrame, summaries: DataFrame, report_date: date
) -> DataFrame:
    """The open alerts counted by age in days and by their customer's alert level."""
    band = age_band(F.datediff(F.lit(report_date), utc_date("created_at")))
    return (
        open_alerts(alerts)
        .groupBy("customer_id", band.alias("age_band"))
        .agg(F.count("*").alias("alerts"), F.min("created_at").alias("oldest"))
        .join(summaries, "customer_id", "left")
        .groupBy("age_band", "alert_level")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.count("*").alias("customers"),
            F.min("oldest").alias("oldest_created_at"),
        )
    )


def retention_worklist(
    summaries: DataFrame, alerts: DataFrame, scores: DataFrame, customers: DataFrame
) -> DataFrame:
    """Customers with an open alert or a high level, ranked within their segment.

    Those with more open alerts come first, and among them those who are charged more.
    """
    backlog = (
        open_alerts(alerts)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("open_alerts"),
            F.min("created_at").alias("oldest_alert_at"),
        )
    )
    urgency = {
        "most_alerts": -F.col("open_alerts"),
        "charge_unknown": F.col("monthly_charges").isNull(),
        "highest_charge": -F.col("monthly_charges"),
    }
    at_risk = (
        summaries.select("customer_id", "alert_level")
        .join(backlog, "customer_id", "full")
        .fillna(0, ["open_alerts"])
        .filter((F.col("open_alerts") > 0) | (F.col("alert_level") == "high"))
        .join(scores.select("customer_id", "segment"), "customer_id", "left")
        .join(customers.select("customer_id", "monthly_charges"), "customer_id", "left")
        .withColumns(urgency)
    )
    return add_window_measures(
        at_risk, ["segment"], [*urgency, "customer_id"], priority=row_number()
    ).select(
        "customer_id",
        "segment",
        "priority",
        "alert_level",
        "open_alerts",
        "oldest_alert_at",
        "monthly_charges",
    )
