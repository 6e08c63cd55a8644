"""The five customer behaviour features shared by training and scoring. Replays are included."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffloom.functions.events import is_failed_payment, is_event_type, payload_field
from tariffloom.functions.instants import as_instant, utc_month
from tariffloom.functions.numbers import safe_divide, total
from tariffloom.operators.running import (
    add_window_measures,
    partition_sum,
    cumulative_sum,
)
from tariffloom.schemas import FEATURES, STRING, build_schema
from tariffloom.session import create_literal_df, materialize


def build_feature_terms() -> dict[str, Column]:
    """Return the per-event expressions that are summed to derive the features."""
    tenure = F.col("customer.tenure_months").cast("double")
    charge = payload_field("invoice", "amount")
    return {
        "tenure_sum": tenure,
        "tenure_values": tenure.isNotNull().cast("long"),
        "charge_sum": charge,
        "charge_values": charge.isNotNull().cast("long"),
        "support_calls": is_event_type("support_call").cast("long"),
        "usage_gb": payload_field("usage", "data_gb"),
        "failed_payments": is_failed_payment().cast("long"),
    }


def sum_feature_terms(events: DataFrame, *group_cols: Column) -> DataFrame:
    """Sum the terms from :func:`build_feature_terms` by customer and ``group_cols``."""
    sums = (total(term).alias(name) for name, term in build_feature_terms().items())
    return events.groupBy("customer_id", *group_cols).agg(*sums)


def derive_features_from_sums() -> list[Column]:
    """Derive the five features, in order, from the sums of :func:`build_feature_terms`."""
    return [
        safe_divide("tenure_sum", "tenure_values").alias("tenure_months"),
        safe_divide("charge_sum", "charge_values").alias("monthly_charge"),
        *map(F.col, FEATURES[2:]),
    ]


def compute_customer_features(events: DataFrame) -> DataFrame:
    """Compute mean tenure, mean invoice, support calls, data usage and failed payments.

    Returns one row per customer. A feature with no input values is 0.
    """
    return sum_feature_terms(events).select("customer_id", *derive_features_from_sums())


def build_feature_vector() -> Column:
    """Return the feature columns as an array of doubles, in model order."""
    return F.array(*(F.col(name).cast("double") for name in FEATURES))


def assemble_features(features: DataFrame) -> DataFrame:
    """Add the unscaled feature vector as column ``features``."""
    return features.withColumn("features", build_feature_vector())


def build_monthly_feature_snapshots(history: DataFrame) -> DataFrame:
    """Build point-in-time customer features from the events archived by the end of each month.

    The history is first aggregated to one row per customer and month, so the number of months
    bounds both the window and the collected list. Each row is then forward-filled until the
    customer's next active month.
    """
    monthly = materialize(
        sum_feature_terms(history, utc_month("archived_at").alias("since"))
    )
    month_rows = monthly.select(F.col("since").cast("string")).distinct().collect()
    months = F.lit(sorted(row.since for row in month_rows)).cast("array<date>")

    customer_window = Window.partitionBy("customer_id").orderBy("since")
    cumulative = monthly.withColumns(
        {name: F.sum(name).over(customer_window) for name in build_feature_terms()}
        | {"until": F.lead("since").over(customer_window)}
    )
    since, until = F.col("since"), F.col("until")
    covered_months = F.filter(
        months, lambda month: (month >= since) & (until.isNull() | (month < until))
    )
    month = F.explode(covered_months).alias("month")
    return cumulative.select(month, "customer_id", *derive_features_from_sums())


def compute_feature_drift(history: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Measure each feature's drift between the training and scoring populations.

    Training uses every customer's full history; scoring uses only events after ``cutoff``.
    ``distance`` is the exact Kolmogorov-Smirnov statistic on values rounded to six decimals. If a
    population is empty, its mean and the distance are null. The archive is scanned once.
    """
    is_recent = (F.col("event_time") > F.lit(as_instant(cutoff))).alias("recent")
    scored_flags = F.when(F.col("recent"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    is_scored, value = F.col("scored"), F.col("value")
    histogram = (
        sum_feature_terms(history, is_recent)
        .withColumn("scored", F.explode(scored_flags))
        .groupBy("customer_id", "scored")
        .agg(*(F.sum(name).alias(name) for name in build_feature_terms()))
        .select("scored", *derive_features_from_sums())
        .unpivot("scored", list(FEATURES), "feature", "value")
        .groupBy("feature", F.round(value, 6).alias("level"))
        .agg(
            F.count_if(~is_scored).alias("training"),
            F.count_if(is_scored).alias("scoring"),
            F.sum(F.when(~is_scored, value)).alias("training_sum"),
            F.sum(F.when(is_scored, value)).alias("scoring_sum"),
        )
    )
    samples = ("training", "scoring")
    measures = {f"{sample}_so_far": cumulative_sum(F.col(sample)) for sample in samples}
    measures |= {f"{sample}_all": partition_sum(F.col(sample)) for sample in samples}
    training_cdf, scoring_cdf = (
        F.try_divide(f"{sample}_so_far", f"{sample}_all") for sample in samples
    )
    means = {
        sample: F.try_divide(F.sum(f"{sample}_sum"), F.sum(sample))
        for sample in samples
    }
    feature_names = create_literal_df(
        history.sparkSession, zip(FEATURES), build_schema(feature=STRING)
    )
    return (
        add_window_measures(histogram, ["feature"], ["level"], **measures)
        .unionByName(feature_names, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            *(total(sample).alias(f"{sample}_customers") for sample in samples),
            *(mean.alias(f"{sample}_mean") for sample, mean in means.items()),
            F.max(F.abs(training_cdf - scoring_cdf)).alias("distance"),
        )
    )
