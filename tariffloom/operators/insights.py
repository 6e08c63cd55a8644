"""Event volume, payment failure rate and usage by service.

All three are derived from one small table of additive totals, so the history is scanned once,
and the totals can be maintained by a stream or by incremental loads. Replays are included.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.events import is_failed_payment, is_event_type, payload_field
from tariffloom.functions.instants import utc_date
from tariffloom.functions.numbers import safe_divide, total
from tariffloom.schemas import DATE, DOUBLE, LONG, STRING, build_schema

_DIMENSIONS_SCHEMA = build_schema(event_type=STRING, internet_service=STRING)
_MEASURES_SCHEMA = build_schema(
    events=LONG, failed_payments=LONG, data_values=LONG, data_gb=DOUBLE, minutes=LONG
)
TOTALS_SCHEMA = build_schema(_DIMENSIONS_SCHEMA, _MEASURES_SCHEMA)
DAILY_TOTALS_SCHEMA = build_schema(build_schema(event_date=DATE), TOTALS_SCHEMA)

# The only archive fields needed to compute the totals.
TOTALS_FIELDS = (
    "event_type",
    "customer.internet_service",
    "payload.status",
    "payload.data_gb",
    "payload.minutes",
)


def compute_insight_totals(events: DataFrame, *group_cols: Column) -> DataFrame:
    """Compute totals for all three insights by ``group_cols``, event type and internet service."""
    return _totals(events, *group_cols, "event_type", "customer.internet_service")


def compute_totals_by_type(events: DataFrame) -> DataFrame:
    """Compute totals by event type only, which is enough for volume and failure rate."""
    return _totals(events, "event_type")


def _totals(events: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate the measures by ``group_cols``. A sum with no input values is null."""
    return events.groupBy(*group_cols).agg(
        F.count("*").alias("events"),
        F.count_if(is_failed_payment()).alias("failed_payments"),
        F.count(payload_field("usage", "data_gb")).alias("data_values"),
        F.sum(payload_field("usage", "data_gb")).alias("data_gb"),
        F.sum(payload_field("usage", "minutes")).alias("minutes"),
    )


def event_volume(totals: DataFrame) -> DataFrame:
    """Return the number of events of each type."""
    return totals.groupBy("event_type").agg(F.sum("events").alias("events"))


def payment_failure_rate(totals: DataFrame) -> DataFrame:
    """Return one row with payment count, failure count and failure rate, all 0 if no payments."""
    return (
        totals.filter(is_event_type("payment"))
        .agg(
            total("events").alias("payments"),
            total("failed_payments").alias("failed_payments"),
        )
        .withColumn("failure_rate", safe_divide("failed_payments", "payments"))
    )


def usage_by_service(totals: DataFrame) -> DataFrame:
    """Compute mean data per usage event and total call minutes by the event's internet service."""
    return (
        totals.filter(is_event_type("usage"))
        .groupBy("internet_service")
        .agg(
            F.try_divide(F.sum("data_gb"), F.sum("data_values")).alias(
                "average_data_gb"
            ),
            F.sum("minutes").alias("minutes"),
        )
    )


def union_insights(
    volume: DataFrame, failure_rate: DataFrame, usage: DataFrame
) -> DataFrame:
    """Union the three insights into one table, with nulls in the columns that do not apply."""

    def tag_insight(name: str, df: DataFrame) -> DataFrame:
        labelled = df.withColumnsRenamed(
            dict.fromkeys(_DIMENSIONS_SCHEMA.names, "label")
        )
        return labelled.select(F.lit(name).alias("insight"), "*")

    return (
        tag_insight("event_volume", volume)
        .unionByName(
            tag_insight("payment_failure_rate", failure_rate), allowMissingColumns=True
        )
        .unionByName(tag_insight("usage_by_service", usage), allowMissingColumns=True)
    )


def compute_daily_totals(events: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the insight totals by UTC event date and ``group_cols``."""
    return compute_insight_totals(
        events, utc_date("event_time").alias("event_date"), *group_cols
    )


def merge_daily_totals(partial_totals: DataFrame) -> DataFrame:
    """Sum partial daily totals. A sum with no input values is 0."""
    sums = (total(name).alias(name) for name in _MEASURES_SCHEMA.names)
    return partial_totals.groupBy("event_date", *_DIMENSIONS_SCHEMA.names).agg(*sums)
