"""Overview metrics and panels for the operations dashboard. All sort orders are deterministic."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffloom.functions.numbers import total
from tariffloom.operators.alerts import open_alerts

PANEL_ROWS = 10


def combine_single_row_results(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames with different columns and at most one row each into exactly one row."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return unioned.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )


def active_customers(summaries: DataFrame) -> DataFrame:
    """Count all customers seen to date."""
    return summaries.agg(F.count("*").alias("customers"))


def events_processed(summaries: DataFrame) -> DataFrame:
    """Count the distinct events processed."""
    return summaries.agg(total("events_processed").alias("events"))


def open_alert_count(alerts: DataFrame) -> DataFrame:
    """Count the failed payments awaiting review."""
    return open_alerts(alerts).agg(F.count("*").alias("failed_payments"))


def overview_metrics(summaries: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the three overview metrics as one row. Each is 0 if its table is empty."""
    return combine_single_row_results(
        active_customers(summaries),
        events_processed(summaries),
        open_alert_count(alerts),
    )


def _with_row_number(panel: DataFrame, *order_by: Column | str) -> DataFrame:
    """Number a panel's rows. They are limited or one per label, so a global window is safe."""
    return panel.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def _top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` rows, numbered. Each task keeps its top ``n``, avoiding a full sort."""
    return _with_row_number(df.orderBy(*order_by).limit(n), *order_by)


def recent_customers(summaries: DataFrame, n: int = PANEL_ROWS) -> DataFrame:
    """Return the ``n`` most recently active customers."""
    last_activity = summaries.select(
        "customer_id", "last_event_type", "last_event_time"
    )
    return _top_n(last_activity, n, F.desc_nulls_last("last_event_time"), "customer_id")


def recent_alerts(
    alerts: DataFrame, n: int = PANEL_ROWS, open_only: bool = True
) -> DataFrame:
    """Return the ``n`` latest alerts, by default only unresolved ones."""
    return _top_n(
        open_alerts(alerts) if open_only else alerts,
        n,
        F.desc("created_at"),
        "event_id",
    )


def latest_segments(scores: DataFrame, n: int = PANEL_ROWS) -> DataFrame:
    """Return the ``n`` most recently scored customers."""
    return _top_n(scores, n, F.desc("scored_at"), "customer_id")


def event_volume_report(volume: DataFrame) -> DataFrame:
    """Rank event types, most frequent first."""
    ranked = _with_row_number(volume, F.desc("events"), F.asc_nulls_last("event_type"))
    return ranked.select("event_type", "events", "position")


def usage_report(usage: DataFrame) -> DataFrame:
    """Rank services by call minutes, with mean data usage rounded to two decimals.

    Rounding to nine decimals first stops floating-point error from affecting halfway values.
    """
    rounded = usage.withColumn(
        "average_data_gb", F.round(F.round("average_data_gb", 9), 2)
    )
    return _with_row_number(
        rounded, F.desc_nulls_last("minutes"), F.asc_nulls_last("internet_service")
    )


def payment_report(failure_rate: DataFrame) -> DataFrame:
    """Return the payment counts, with the exact failure rate rounded half up to two decimals."""
    payments = F.greatest("payments", F.lit(1))
    percent = F.call_function(
        "div", 200 * F.col("failed_payments") + payments, 2 * payments
    )
    return failure_rate.withColumn("failure_rate", percent / 100)


def collect_panel_column(panel: DataFrame, column: str, alias: str) -> DataFrame:
    """Collect a panel column into a single array in display order, including nulls."""
    sorted_rows = F.sort_array(F.collect_list(F.struct("position", column)))
    return panel.agg(sorted_rows[column].alias(alias))
