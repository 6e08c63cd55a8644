"""Logistic regression models for payment failure and customer lapse (inactivity).

Both are evaluated on a later period than they are trained on. Features are point-in-time
correct: they use only events from before the prediction time.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, VarianceThresholdSelector, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.events import is_failed_payment, is_event_type
from tariffloom.functions.instants import DAY, to_micros, micros_between
from tariffloom.operators.deliveries import deduplicate_deliveries
from tariffloom.operators.running import (
    add_window_measures,
    cumulative_sum,
    previous_non_null,
)
from tariffloom.schemas import DOUBLE, build_schema
from tariffloom.session import cached, create_literal_df

PAYMENT_NUMERIC_FEATURES = (
    "log_amount",
    "log_tenure",
    "log_failures",
    "log_payments",
    "last_failed",
)
PAYMENT_CATEGORICAL_FEATURES = ("contract_type", "internet_service", "method")

# Customers are active if they have an event in this window before a date, and lapsed if none after.
LAPSE_WINDOW = timedelta(days=60)
LAPSE_NUMERIC_FEATURES = (
    "idle_months",
    "log_idle",
    "log_events",
    "log_missed",
    "log_failures",
    "log_calls",
)

_NUM_HASH_FEATURES = 256
_REGULARIZATION_STRENGTH = 20.0
_MIN_PROBABILITY = 1e-9


def fit_classifier(
    examples: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> PipelineModel:
    """Fit a logistic regression of the boolean ``label_col`` on numeric and categorical columns.

    Categoricals are hashed, so dirty values cannot inflate a vocabulary and null or unseen values
    can still be scored. Iteratively reweighted least squares converges in a few passes, whereas
    gradient descent needs about a hundred. Light regularization, which weakens as the data grows,
    limits overfitting to rare categories. As in Laplace smoothing, one pseudo-count per class
    allows fitting on data that contains only one class.
    """
    prior_rows = [(label, label / 1000) for label in (0.0, 1.0)]
    schema = build_schema(label=DOUBLE, **{numeric_cols[0]: DOUBLE})
    training_df = (
        examples.select(
            *numeric_cols,
            *categorical_cols,
            F.col(label_col).cast(DOUBLE).alias("label"),
        )
        .unionByName(
            create_literal_df(examples.sparkSession, prior_rows, schema).coalesce(1),
            allowMissingColumns=True,
        )
        .fillna(0.0, list(numeric_cols))
    )
    stages, input_cols = [], list(numeric_cols)
    if categorical_cols:
        stages.append(
            FeatureHasher(
                numFeatures=_NUM_HASH_FEATURES,
                inputCols=categorical_cols,
                outputCol="labels",
            )
        )
        input_cols.append("labels")
    with cached(training_df):
        reg_param = _REGULARIZATION_STRENGTH / training_df.count()
        stages += [
            VectorAssembler(inputCols=input_cols, outputCol="inputs"),
            VarianceThresholdSelector(featuresCol="inputs", outputCol="features"),
            GeneralizedLinearRegression(
                family="binomial", regParam=reg_param, tol=1e-4
            ),
        ]
        return Pipeline(stages=stages).fit(training_df)


def with_probability(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the predicted ``probability``, clipped to lie strictly between 0 and 1."""
    low = F.lit(_MIN_PROBABILITY)
    high = F.lit(1 - _MIN_PROBABILITY)
    clipped = F.greatest(low, F.least(high, F.col("prediction")))
    return model.transform(examples).select(
        *examples.columns, clipped.alias("probability")
    )


def log_loss(label_col: str, probability: Column) -> Column:
    """Return an aggregate expression for the mean negative log-likelihood of the true labels."""
    return F.avg(
        -F.log(F.when(F.col(label_col), probability).otherwise(1 - probability))
    )


def compute_roc_auc(
    scored: DataFrame, label_col: str, score_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact ROC AUC of each score column; null unless both classes are present."""
    positives = F.col("hits")
    negatives = F.col("misses")
    class_counts = (
        scored.unpivot(label_col, list(score_cols), "score", "value")
        .groupBy("score", "value")
        .agg(
            F.count_if(label_col).alias("hits"),
            F.count_if(~F.col(label_col)).alias("misses"),
        )
    )
    concordant_pairs = positives * (F.col("misses_so_far") - negatives / 2)
    auc = F.try_divide(
        F.sum(concordant_pairs), F.sum(positives).cast(DOUBLE) * F.sum(negatives)
    )
    return (
        add_window_measures(
            class_counts, ["score"], ["value"], misses_so_far=cumulative_sum(negatives)
        )
        .groupBy("score")
        .agg(auc.alias("area_under_roc"))
    )


def _damped(value: Column | str) -> Column:
    return F.log1p(F.greatest(value, F.lit(0.0)))


def build_payment_examples(history: DataFrame) -> DataFrame:
    """Build one labelled example per payment from its attributes and prior payment history."""
    payments = deduplicate_deliveries(
        history,
        "event_id",
        "customer_id",
        "event_time",
        "seq",
        is_failed_payment().alias("failed"),
        "customer.contract_type",
        "customer.internet_service",
        "payload.method",
        _damped("payload.amount").alias("log_amount"),
        _damped("customer.tenure_months").alias("log_tenure"),
        where=is_event_type("payment"),
    )
    # Split each payment into an attempt row and an outcome row. Outcomes sort after all attempts
    # with the same timestamp, which prevents leakage from an attempt's own or simultaneous outcomes.
    is_outcome = F.col("is_outcome")
    timeline = payments.withColumn(
        "is_outcome", F.explode(F.lit([False, True]))
    ).select(
        "customer_id",
        "event_time",
        "seq",
        is_outcome,
        F.when(is_outcome, F.col("failed").cast("int")).alias("outcome"),
        F.when(~is_outcome, F.struct(*payments.columns)).alias("attempt"),
    )
    running_stats = add_window_measures(
        timeline,
        ["customer_id"],
        ["event_time", "is_outcome", "seq"],
        payments=cumulative_sum(is_outcome.cast("int")),
        failures=cumulative_sum(F.col("outcome")),
        last_failed=previous_non_null(F.col("outcome")),
    )
    return running_stats.filter(~is_outcome).select(
        "attempt.*",
        _damped("payments").alias("log_payments"),
        _damped("failures").alias("log_failures"),
        F.coalesce("last_failed", F.lit(0.0)).alias("last_failed"),
    )


def build_lapse_examples(history: DataFrame, dates: Sequence[datetime]) -> DataFrame:
    """Build recent-activity features and a lapse label for the customers active as of each date."""
    event_time = F.col("event_time")
    events = deduplicate_deliveries(
        history,
        "customer_id",
        event_time,
        is_failed_payment().alias("failed"),
        is_event_type("support_call").alias("called"),
        where=(event_time >= F.lit(min(dates) - LAPSE_WINDOW))
        & (event_time < F.lit(max(dates) + LAPSE_WINDOW)),
    )
    age_micros = micros_between(event_time, "as_of")
    window_micros = to_micros(LAPSE_WINDOW)
    before_cutoff = age_micros > 0
    activity = (
        events.withColumn("as_of", F.explode(F.array(*map(F.lit, dates))))
        .filter((age_micros > -window_micros) & (age_micros <= window_micros))
        .groupBy("as_of", "customer_id")
        .agg(
            (F.min(F.when(before_cutoff, age_micros)) / to_micros(DAY)).alias(
                "idle_days"
            ),
            F.bool_and(before_cutoff).alias("lapsed"),
            F.count_if(before_cutoff).alias("events"),
            F.count_if(before_cutoff & F.col("failed")).alias("failures"),
            F.count_if(before_cutoff & F.col("called")).alias("calls"),
        )
        .filter(F.col("events") > 0)
    )
    idle_days = F.col("idle_days")
    # Expected number of events during the idle period, given the customer's prior event rate.
    expected_events = idle_days * F.col("events") / (LAPSE_WINDOW.days + 1 - idle_days)
    return activity.select(
        "as_of",
        "customer_id",
        idle_days,
        "lapsed",
        (idle_days / 30).alias("idle_months"),
        _damped(idle_days).alias("log_idle"),
        _damped(expected_events).alias("log_missed"),
        *(
            _damped(name).alias(f"log_{name}")
            for name in ("events", "failures", "calls")
        ),
    )
