"""Queries for the three insights and the dashboard combining them with the operational tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.operators import dashboard, insights
from tariffloom.operators.dashboard import PANEL_ROWS
from tariffloom.plans.dashboard import build_dashboard
from tariffloom.plans.insights import (
    InsightTargets,
    load_daily_totals,
    publish_insights,
    read_daily_totals,
)
from tariffloom.plans.operations import ALERTS, SUMMARIES
from tariffloom.plans.segmentation import SCORES
from tariffloom.queries import sql
from tariffloom.queries.data import CUTOFF, DataFolder, create_run_database
from tariffloom.session import new_run_folder
from tariffloom.sources.lake import Archive
from tariffloom.streaming.insights import REFRESH_SECONDS, InsightRefresher

_INSIGHTS_CTE = f"""
volume AS (SELECT event_type, count(*) AS events FROM event_history GROUP BY ALL),
rate AS (
    SELECT count(*) AS payments, count(*) FILTER ({sql.IS_FAILED_PAYMENT}) AS failed_payments,
        failed_payments / greatest(payments, 1) AS failure_rate
    FROM event_history WHERE event_type = 'payment'),
usage AS (
    SELECT customer.internet_service, avg(payload.data_gb) AS average_data_gb,
        sum(payload.minutes)::BIGINT AS minutes
    FROM event_history WHERE event_type = 'usage' GROUP BY ALL)"""


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).history(fields=insights.TOTALS_FIELDS)


def _create_run_targets(spark: SparkSession) -> InsightTargets:
    return InsightTargets(new_run_folder(spark, "insights"), create_run_database(spark))


def batch_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish event volume, payment failure rate and usage by service; return the served rows."""
    targets = _create_run_targets(spark)
    publish_insights(_read_history(spark, data_dir), targets)
    return targets.served()


def insights_refresh_job(
    spark: SparkSession, data_dir: str, interval: int = REFRESH_SECONDS
) -> DataFrame:
    """Refresh the insights from the archive stream until caught up; return the served rows."""
    targets = _create_run_targets(spark)
    refresher = InsightRefresher(targets, new_run_folder(spark, "refresh"), interval)
    refresher.run(DataFolder(spark, data_dir).history_stream(), until_caught_up=True)
    return targets.served()


STACKED_INSIGHTS_SQL = f"""
WITH {_INSIGHTS_CTE}
SELECT 'event_volume' AS insight, event_type AS label, events FROM volume
UNION ALL BY NAME SELECT 'payment_failure_rate' AS insight, * FROM rate
UNION ALL BY NAME SELECT 'usage_by_service' AS insight, * RENAME (internet_service AS label)
    FROM usage"""


def daily_insights_incremental(
    spark: SparkSession, data_dir: str, split: str = CUTOFF
) -> DataFrame:
    """Load daily totals incrementally, up to ``split`` and then the rest; return the table."""
    archive = Archive(DataFolder(spark, data_dir).path("event_history"))
    output_dir = new_run_folder(spark, "daily")
    load_daily_totals(spark, archive, output_dir, through=split)
    load_daily_totals(spark, archive, output_dir)
    return read_daily_totals(spark, output_dir)


DAILY_TOTALS_SQL = f"""
SELECT {sql.utc_date("event_time")} AS event_date, event_type, customer.internet_service,
    count(*) AS events, count(*) FILTER ({sql.IS_FAILED_PAYMENT}) AS failed_payments,
    count(payload.data_gb) FILTER (event_type = 'usage') AS data_values,
    coalesce(sum(payload.data_gb) FILTER (event_type = 'usage'), 0) AS data_gb,
    coalesce(sum(payload.minutes) FILTER (event_type = 'usage'), 0)::BIGINT AS minutes
FROM event_history GROUP BY 1, 2, 3"""


def dashboard_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the insights, register the stored tables and build the dashboard from both."""
    data = DataFolder(spark, data_dir)
    targets = _create_run_targets(spark)
    publish_insights(_read_history(spark, data_dir), targets)
    for table in (SUMMARIES, ALERTS, SCORES):
        targets.serving.attach(table.name, data.stored_path(table))
    return build_dashboard(targets.serving, new_run_folder(spark, "dashboard"))


DASHBOARD_OVERVIEW_SQL = f"""
WITH {_INSIGHTS_CTE}
SELECT count(*) AS customers, coalesce(sum(events_processed), 0)::BIGINT AS events,
    (SELECT count(*) FROM stored_alerts WHERE NOT resolved) AS failed_payments,
    coalesce(list(customer_id ORDER BY last_event_time DESC NULLS LAST, customer_id), [])[:10]
        AS recent_customers,
    (SELECT coalesce(list(event_id ORDER BY created_at DESC, event_id), [])[:10]
        FROM stored_alerts WHERE NOT resolved) AS recent_alerts,
    (SELECT coalesce(list(customer_id ORDER BY scored_at DESC, customer_id), [])[:10]
        FROM stored_scores) AS latest_scored,
    (SELECT coalesce(list(event_type ORDER BY events DESC, event_type), []) FROM volume)
        AS event_types,
    (SELECT coalesce(list(internet_service
        ORDER BY minutes DESC NULLS LAST, internet_service NULLS LAST), []) FROM usage) AS services,
    (SELECT failure_rate FROM rate) AS failure_rate
FROM stored_operations"""


def overview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total counts of customers, processed events and open alerts."""
    data = DataFolder(spark, data_dir)
    return dashboard.overview_metrics(data.stored(SUMMARIES), data.stored(ALERTS))


OVERVIEW_METRICS_SQL = (
    f"SELECT customers, events, failed_payments FROM ({DASHBOARD_OVERVIEW_SQL})"
)


def recent_customers(
    spark: SparkSession, data_dir: str, n: int = PANEL_ROWS
) -> DataFrame:
    """Return the ``n`` most recently active customers."""
    return dashboard.recent_customers(DataFolder(spark, data_dir).stored(SUMMARIES), n)


RECENT_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY last_event_time DESC NULLS LAST, customer_id)::INT AS position,
    customer_id, last_event_type, last_event_time
FROM stored_operations QUALIFY position <= 10"""


def recent_alerts(spark: SparkSession, data_dir: str, n: int = PANEL_ROWS) -> DataFrame:
    """Return the ``n`` latest alerts for each scope: ``open`` (unresolved only) and ``all``."""
    alerts = DataFolder(spark, data_dir).stored(ALERTS)
    open_alerts, all_alerts = (
        dashboard.recent_alerts(alerts, n, scope == "open").select(
            F.lit(scope).alias("scope"), "*"
        )
        for scope in ("open", "all")
    )
    return open_alerts.union(all_alerts)


RECENT_ALERTS_SQL = """
SELECT scope,
    row_number() OVER (PARTITION BY scope ORDER BY created_at DESC, event_id)::INT AS position,
    * EXCLUDE (scope)
FROM (SELECT 'open' AS scope, * FROM stored_alerts WHERE NOT resolved
    UNION ALL SELECT 'all', * FROM stored_alerts)
QUALIFY position <= 10"""


def latest_segment_scores(
    spark: SparkSession, data_dir: str, n: int = PANEL_ROWS
) -> DataFrame:
    """Return the ``n`` most recently scored customers with their segments."""
    return dashboard.latest_segments(DataFolder(spark, data_dir).stored(SCORES), n)


LATEST_SEGMENT_SCORES_SQL = """
SELECT row_number() OVER (ORDER BY scored_at DESC, customer_id)::INT AS position, *
FROM stored_scores QUALIFY position <= 10"""


def event_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank event types by archived event count."""
    event_types = DataFolder(spark, data_dir).history(fields=["event_type"])
    volume = insights.event_volume(event_types.withColumn("events", F.lit(1)))
    return dashboard.event_volume_report(volume)


EVENT_VOLUME_REPORT_SQL = f"""
WITH {_INSIGHTS_CTE}
SELECT *, row_number() OVER (ORDER BY events DESC, event_type)::INT AS position FROM volume"""


def usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank internet services by call minutes, with mean data volume per usage event."""
    totals = insights.compute_insight_totals(_read_history(spark, data_dir))
    return dashboard.usage_report(insights.usage_by_service(totals))


USAGE_REPORT_SQL = f"""
WITH {_INSIGHTS_CTE}
SELECT row_number() OVER (ORDER BY minutes DESC NULLS LAST, internet_service NULLS LAST)::INT
        AS position,
    internet_service, round(average_data_gb::DECIMAL(38, 9), 2)::DOUBLE AS average_data_gb, minutes
FROM usage"""


def payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and failed payment counts, and the failure rate rounded to two decimals."""
    totals = insights.compute_totals_by_type(_read_history(spark, data_dir))
    return dashboard.payment_report(insights.payment_failure_rate(totals))


PAYMENT_REPORT_SQL = f"""
WITH {_INSIGHTS_CTE}
SELECT payments, failed_payments,
    ((1000 * failed_payments // greatest(payments, 1) + 5) // 10) / 100 AS failure_rate
FROM rate"""
