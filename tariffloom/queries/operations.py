"""Streaming, backfill and audit queries for the event ledger, customer summaries and alerts."""

import math
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.operators import alerts
from tariffloom.operators.customers import build_customer_dimension
from tariffloom.operators.messages import ARRIVAL_ORDER
from tariffloom.operators.operations import audit_state
from tariffloom.plans import operations
from tariffloom.plans.operations import (
    ALERTS,
    LEDGER,
    NEW_EVENTS,
    RESOLUTIONS,
    SUMMARIES,
)
from tariffloom.plans.segmentation import SCORES
from tariffloom.queries import sql
from tariffloom.queries.data import (
    REPORT_DATE,
    REPORT_TIME,
    DataFolder,
    create_run_database,
)
from tariffloom.session import new_run_folder
from tariffloom.sources.state import TableSet
from tariffloom.sources.tables import write_snapshot
from tariffloom.streaming.operations import recover_operations, run_operations
from tariffloom.streaming.platform import Platform

_UNPROCESSED_PREDICATE = "event_id NOT IN (SELECT event_id FROM stored_ledger)"


def _summaries_sql(events: str, stored_summaries: str = "stored_operations") -> str:
    return f"""
SELECT customer_id,
    coalesce(n.time, s.last_event_time) AS last_event_time,
    coalesce(n.type, s.last_event_type) AS last_event_type,
    coalesce(n.status, s.payment_status) AS payment_status,
    coalesce(n.amount, s.payment_amount) AS payment_amount,
    (coalesce(n.failures, 0) + coalesce(s.failed_payments, 0))::INT AS failed_payments,
    CASE WHEN n.events IS NULL THEN s.alert_level
        WHEN n.last_failed OR n.failures + coalesce(s.failed_payments, 0) >= 2 THEN 'high'
        ELSE 'normal' END AS alert_level,
    coalesce(n.events, 0) + coalesce(s.events_processed, 0) AS events_processed
FROM (
    SELECT customer_id, arg_max(event_time, seq) AS time, arg_max(event_type, seq) AS type,
        arg_max(payload.status, seq) AS status,
        arg_max({sql.round_to_cents("payload.amount")}, seq) AS amount,
        arg_max({sql.IS_FAILED_PAYMENT}, seq) AS last_failed,
        count(*) FILTER ({sql.IS_FAILED_PAYMENT}) AS failures, count(*) AS events
    FROM {events} GROUP BY customer_id) n
FULL JOIN (SELECT * FROM {stored_summaries}) s USING (customer_id)"""


def _alerts_sql(events: str) -> str:
    return f"""
SELECT * FROM stored_alerts
UNION ALL
SELECT event_id, customer_id, 'failed_payment',
    'Payment failed: ' || CASE WHEN payload.amount IS NULL THEN '0'
        WHEN payload.amount::VARCHAR NOT LIKE '%e%' THEN payload.amount::VARCHAR
        ELSE regexp_replace(
            payload.amount::VARCHAR::DECIMAL(38, 15)::VARCHAR, '(\\d)0+$', '\\1') END,
    event_time, false
FROM (SELECT * FROM {events})
WHERE {sql.IS_FAILED_PAYMENT} AND event_id NOT IN (SELECT event_id FROM stored_alerts)"""


def operations_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the streamed topic to the stored ledger, summaries and alerts; return the summaries."""
    data = DataFolder(spark, data_dir)
    state_dir = data.resumed_state(LEDGER, SUMMARIES, ALERTS).root
    run_operations(data.topic().stream(spark), state_dir).awaitTermination()
    return TableSet(spark, state_dir).read(SUMMARIES)


SUMMARIES_AFTER_TOPIC_SQL = f"""
WITH {sql.DECODED_CTE}
{_summaries_sql(f"first_messages WHERE {_UNPROCESSED_PREDICATE}")}"""


def stream_billing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create one alert per streamed failed payment, leaving existing alerts unchanged."""
    data = DataFolder(spark, data_dir)
    state_dir = data.resumed_state(LEDGER, ALERTS).root
    run_operations(
        data.topic().stream(spark), state_dir, alerts_only=True
    ).awaitTermination()
    return TableSet(spark, state_dir).read(ALERTS)


ALERTS_AFTER_TOPIC_SQL = f"WITH {sql.DECODED_CTE} {_alerts_sql(f'first_messages WHERE {_UNPROCESSED_PREDICATE}')}"


def recover_operations_job(
    spark: SparkSession, data_dir: str, messages_per_commit: int = 0
) -> DataFrame:
    """Rebuild lost state from the archive, then consume the topic (in three commits by default)."""
    data = DataFolder(spark, data_dir)
    if not messages_per_commit:
        backlog_size = data.messages().select(*ARRIVAL_ORDER).distinct().count()
        messages_per_commit = max(math.ceil(backlog_size / 3), 1)
    state_dir = data.resumed_state(ALERTS).root
    messages = data.topic().stream(spark)
    recover_operations(
        data.history(), messages, state_dir, messages_per_commit
    ).awaitTermination()

    state = TableSet(spark, state_dir)
    open_alerts_by_customer = alerts.open_alerts(state.read(ALERTS)).groupBy(
        "customer_id"
    )
    return (
        state.read(SUMMARIES)
        .join(
            open_alerts_by_customer.agg(F.count("*").alias("open_alerts")),
            "customer_id",
            "left",
        )
        .fillna(0, ["open_alerts"])
        .withColumn(
            "commits", F.lit(state.marks.get("recovery_commits", 0)).cast("long")
        )
    )


RECOVERED_SUMMARIES_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.FIRST_DELIVERIES_CTE},
applied AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY archived_at IS NULL, seq) AS seq)
    FROM (SELECT * FROM firsts
        UNION ALL BY NAME SELECT * FROM first_messages ANTI JOIN firsts USING (event_id))),
raised AS ({_alerts_sql("applied")})
SELECT *,
    (SELECT count(*) FROM raised WHERE raised.customer_id = summaries.customer_id AND NOT resolved)
        AS open_alerts,
    (SELECT ceil(count(*) / greatest(ceil(count(*) / 3), 1))::BIGINT FROM message_members)
        AS commits
FROM ({_summaries_sql("applied", "stored_operations WHERE false")}) summaries"""


def serve_operations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the summaries, alerts and ledger to keyed serving tables and return their union."""
    tables = (SUMMARIES, ALERTS, LEDGER)
    serving_db = create_run_database(spark)
    operations.sync_serving_tables(
        DataFolder(spark, data_dir).resumed_state(*tables), serving_db, tables
    )
    serving_dfs = (
        serving_db.read_table(t.name).withColumn("table_name", F.lit(t.name))
        for t in tables
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), serving_dfs
    )
    key_columns = ["table_name", "customer_id", "event_id"]
    return combined.select(*key_columns, *combined.drop(*key_columns).columns)


SERVED_TABLES_SQL = """
SELECT 'customer_operations' AS table_name, customer_id, NULL::VARCHAR AS event_id,
    * EXCLUDE (customer_id)
FROM stored_operations
UNION ALL BY NAME SELECT 'billing_alerts' AS table_name, * FROM stored_alerts
UNION ALL BY NAME SELECT 'processed_events' AS table_name, * FROM stored_ledger"""


def requests_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw requests to published insights; return overview metrics."""
    platform = Platform(new_run_folder(spark, "platform"), create_run_database(spark))
    platform.run(DataFolder(spark, data_dir).request_stream())
    return platform.overview()


PLATFORM_TOTALS_SQL = f"""
WITH {sql.VALIDATED_CTE},
accepted AS (SELECT * FROM validated WHERE errors = []),
distinct_events AS (SELECT * FROM accepted QUALIFY seq = min(seq) OVER (PARTITION BY event_id)),
summaries AS ({_summaries_sql("distinct_events", "stored_operations WHERE false")})
SELECT (SELECT count(*) FROM validated WHERE errors != []) AS rejected,
    count(*) AS archived,
    count(*) FILTER (event_type = 'payment') AS payments,
    count(*) FILTER ({sql.IS_FAILED_PAYMENT}) / greatest(payments, 1) AS failure_rate,
    (SELECT count(*) FROM summaries) AS customers,
    (SELECT count(*) FROM distinct_events) AS events,
    (SELECT count(*) FROM distinct_events WHERE {sql.IS_FAILED_PAYMENT}) AS open_alerts,
    (SELECT count(*) FROM summaries WHERE alert_level = 'high') AS high_alert_customers
FROM accepted"""


def ledger_new_events(
    spark: SparkSession, data_dir: str, now: str = REPORT_TIME
) -> DataFrame:
    """Insert unprocessed archived events into the ledger and return the updated ledger."""
    data = DataFolder(spark, data_dir)
    state = data.resumed_state(LEDGER)
    operations.record_new_events(state, data.history(), now)
    return (
        state.read(LEDGER)
        .join(state.read(NEW_EVENTS), "event_id", "left")
        .select(
            *LEDGER.schema.names,
            F.col("seq").isNotNull().alias("is_new"),
            F.col("seq").alias("first_seq"),
            "customer_id",
        )
    )


LEDGER_AFTER_ARCHIVE_SQL = f"""
WITH {sql.FIRST_DELIVERIES_CTE}
SELECT event_id, TIMESTAMPTZ '{REPORT_TIME}' AS processed_at, true AS is_new, seq AS first_seq,
    customer_id
FROM firsts WHERE {_UNPROCESSED_PREDICATE}
UNION ALL
SELECT event_id, processed_at, false, NULL, NULL FROM stored_ledger"""


def customer_operations_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every customer's summary and alert level from the archive alone."""
    data = DataFolder(spark, data_dir)
    state = data.resumed_state()
    operations.rebuild_summaries(state, data.history())
    return state.read(SUMMARIES)


SUMMARIES_FROM_ARCHIVE_SQL = f"""
WITH {sql.FIRST_DELIVERIES_CTE}
{_summaries_sql("firsts", "stored_operations WHERE false")}"""


def merge_customer_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge archived events missing from the ledger into the summaries after an outage."""
    data = DataFolder(spark, data_dir)
    state = data.resumed_state(LEDGER, SUMMARIES)
    operations.catch_up(state, data.history())
    return state.read(SUMMARIES)


SUMMARIES_AFTER_ARCHIVE_SQL = f"WITH {sql.FIRST_DELIVERIES_CTE} {_summaries_sql(f'firsts WHERE {_UNPROCESSED_PREDICATE}')}"


def billing_alerts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing alerts for archived failed payments, leaving existing alerts unchanged."""
    data = DataFolder(spark, data_dir)
    state = data.resumed_state(ALERTS)
    operations.backfill_alerts(state, data.history())
    return state.read(ALERTS)


ALERTS_AFTER_ARCHIVE_SQL = f"WITH {sql.FIRST_DELIVERIES_CTE} {_alerts_sql('firsts')}"


def resolve_recovered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve open alerts for customers who have since paid, and record the resolving payment."""
    data = DataFolder(spark, data_dir)
    state = data.resumed_state(ALERTS)
    operations.resolve_alerts(state, data.history())
    return state.read(ALERTS).join(state.read(RESOLUTIONS), "event_id", "left")


RESOLVED_ALERTS_SQL = f"""
WITH {sql.FIRST_DELIVERIES_CTE}
SELECT a.* REPLACE (a.resolved OR p.seq IS NOT NULL AS resolved),
    p.event_id AS resolved_by, p.event_time AS resolved_at
FROM stored_alerts a LEFT JOIN (SELECT * FROM firsts WHERE {sql.IS_SUCCESSFUL_PAYMENT}) p
    ON NOT a.resolved AND p.customer_id = a.customer_id AND p.event_time > a.created_at
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY p.event_time, p.seq) = 1"""


def open_alert_aging(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate unresolved alerts by aging bucket and customer alert level."""
    data = DataFolder(spark, data_dir)
    return alerts.alert_aging(data.stored(ALERTS), data.stored(SUMMARIES), report_date)


OPEN_ALERT_AGING_SQL = f"""
SELECT {sql.age_band("created_at", REPORT_DATE)} AS age_band,
    alert_level, count(*) AS alerts, count(DISTINCT customer_id) AS customers,
    min(created_at) AS oldest_created_at
FROM stored_alerts LEFT JOIN stored_operations USING (customer_id)
WHERE NOT resolved GROUP BY ALL"""


def retention_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the customers at billing risk within each segment, for retention action."""
    data = DataFolder(spark, data_dir)
    worklist = alerts.retention_worklist(
        *map(data.stored, (SUMMARIES, ALERTS, SCORES)),
        build_customer_dimension(data.sheet()),
    )
    return write_snapshot(worklist, new_run_folder(spark, "worklist"))


RETENTION_WORKLIST_SQL = f"""
WITH {sql.MASTER_CTE},
backlog AS (
    SELECT customer_id, count(*) AS alerts, min(created_at) AS oldest_alert_at
    FROM stored_alerts WHERE NOT resolved GROUP BY ALL)
SELECT customer_id, segment,
    row_number() OVER (PARTITION BY segment
        ORDER BY alerts DESC NULLS LAST, monthly_charges DESC NULLS LAST, customer_id) AS priority,
    alert_level, coalesce(alerts, 0) AS open_alerts, oldest_alert_at, monthly_charges
FROM (SELECT customer_id FROM backlog
    UNION SELECT customer_id FROM stored_operations WHERE alert_level = 'high')
LEFT JOIN backlog USING (customer_id) LEFT JOIN stored_operations USING (customer_id)
LEFT JOIN stored_scores USING (customer_id) LEFT JOIN master USING (customer_id)"""


def operations_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose stored summary and alerts are inconsistent."""
    data = DataFolder(spark, data_dir)
    return audit_state(data.stored(SUMMARIES), data.stored(ALERTS))


STATE_DISAGREEMENTS_SQL = """
SELECT * FROM (
    SELECT customer_id, unnest([
        CASE WHEN alert_level IS NULL THEN 'no_summary' END,
        CASE WHEN failed_payments != coalesce(raised, 0) THEN 'count_differs' END,
        CASE WHEN failed_payments >= 2 AND alert_level != 'high'
            OR failed_payments = 0 AND alert_level != 'normal' THEN 'wrong_level' END]) AS issue,
        coalesce(raised, 0) AS alerts, failed_payments, alert_level
    FROM stored_operations
    FULL JOIN (SELECT customer_id, count(*) AS raised FROM stored_alerts GROUP BY ALL)
        USING (customer_id))
WHERE issue IS NOT NULL"""
