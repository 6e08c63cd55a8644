"""Streaming queries on customer activity, using the archive as the source."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tariffloom.queries import sql
from tariffloom.queries.data import DataFolder
from tariffloom.session import new_run_folder
from tariffloom.sources.state import TableSet
from tariffloom.streaming import activity


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    watch: Callable[[DataFrame, str], StreamingQuery],
) -> TableSet:
    target = new_run_folder(spark, "activity")
    watch(DataFolder(spark, data_dir).history_stream(), target).awaitTermination()
    return TableSet(spark, target)


def stream_alert_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that changed a customer's alert level to high or back to normal."""
    return _run_stream_to_completion(spark, data_dir, activity.watch_alert_levels).read(
        activity.LEVEL_CHANGES
    )


ALERT_LEVEL_CHANGES_SQL = f"""
WITH {sql.FIRST_DELIVERIES_CTE},
levels AS (
    SELECT event_id, seq, customer_id, event_time,
        CASE WHEN {sql.IS_FAILED_PAYMENT} OR sum({sql.IS_FAILED_PAYMENT}::INT) OVER own >= 2 THEN 'high' ELSE 'normal' END
            AS alert_level,
        sum({sql.IS_FAILED_PAYMENT}::INT) OVER own::INT AS failed_payments
    FROM firsts WINDOW own AS (PARTITION BY customer_id ORDER BY seq))
SELECT * FROM levels
QUALIFY alert_level != lag(alert_level, 1, 'normal') OVER (PARTITION BY customer_id ORDER BY seq)"""


def stream_payment_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment failure rate per contract type over sliding seven-day windows."""
    tables = _run_stream_to_completion(spark, data_dir, activity.watch_payment_failures)
    return tables.read(activity.FAILURE_WINDOWS)


PAYMENT_FAILURE_WINDOWS_SQL = f"""
WITH {sql.FIRST_DELIVERIES_CTE}
SELECT opens::TIMESTAMP AT TIME ZONE 'UTC' AS window_start,
    (opens + 7)::TIMESTAMP AT TIME ZONE 'UTC' AS window_end,
    customer.contract_type, count(*) AS payments, count(*) FILTER ({sql.IS_FAILED_PAYMENT}) AS failed_payments,
    failed_payments / payments AS failure_rate
FROM (SELECT *, {sql.utc_date("event_time")} - unnest(range(7))::INT AS opens
    FROM firsts WHERE event_type = 'payment')
GROUP BY 1, 2, 3"""


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's usage events, merging sessions that a late event connects."""
    return activity.read_sessions(
        _run_stream_to_completion(spark, data_dir, activity.watch_sessions)
    )


USAGE_SESSIONS_SQL = f"""
WITH {sql.FIRST_DELIVERIES_CTE},
usage AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time, seq)
        + INTERVAL 30 MINUTES AS opens
    FROM firsts WHERE event_type = 'usage')
SELECT customer_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
    coalesce(sum(payload.data_gb), 0) AS data_gb,
    coalesce(sum(payload.minutes), 0)::BIGINT AS minutes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_time, seq)
    AS session FROM usage)
GROUP BY customer_id, session"""


def stream_calls_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join support calls to the customer's latest failed payment in the preceding 72 hours."""
    return _run_stream_to_completion(
        spark, data_dir, activity.watch_calls_after_failure
    ).read(activity.CALL_LINKS)


CALLS_AFTER_FAILURE_SQL = f"""
WITH {sql.FIRST_DELIVERIES_CTE}
SELECT c.event_id AS call_event_id, c.customer_id, c.event_time AS called_at, c.payload.reason,
    f.event_id AS failure_event_id, f.event_time AS failed_at
FROM firsts c JOIN (SELECT * FROM firsts WHERE {sql.IS_FAILED_PAYMENT}) f ON f.customer_id = c.customer_id
    AND f.event_time BETWEEN c.event_time - INTERVAL 72 HOURS AND c.event_time
WHERE c.event_type = 'support_call'
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY f.event_time DESC, f.seq DESC) = 1"""
