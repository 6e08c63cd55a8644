"""Reports on customer attribute changes, retention and support calls."""

from pyspark.sql import DataFrame, SparkSession

from tariffloom.operators import lifecycle
from tariffloom.operators.customers import (
    build_attribute_history,
    build_customer_dimension,
    find_master_mismatches,
)
from tariffloom.plans.retention import purge_inactive_customers
from tariffloom.queries import sql
from tariffloom.queries.data import CUSTOMER_TABLES, DataFolder
from tariffloom.session import new_run_folder
from tariffloom.sources.tables import write_snapshot

RETENTION_CUTOFF = "2026-04-01T00:00:00Z"


def customer_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's SCD Type 2 history of contract, service and payment method."""
    versions = build_attribute_history(DataFolder(spark, data_dir).history())
    return write_snapshot(versions, new_run_folder(spark, "attribute-history"))


ATTRIBUTE_HISTORY_SQL = f"""
WITH {sql.FIRST_DELIVERIES_CTE},
snapshots AS (
    SELECT customer_id, event_time, customer.contract_type, customer.internet_service,
        customer.payment_method,
        row_number() OVER (PARTITION BY customer_id ORDER BY event_time, seq) AS place
    FROM firsts
    WHERE (customer.contract_type || customer.internet_service || customer.payment_method)
        IS NOT NULL),
runs AS (
    SELECT customer_id, contract_type, internet_service, payment_method, run,
        min(place) AS place, min(event_time) AS valid_from, count(*) AS events
    FROM (SELECT *, place - row_number() OVER (
        PARTITION BY customer_id, contract_type, internet_service, payment_method
        ORDER BY place) AS run
        FROM snapshots)
    GROUP BY ALL)
SELECT customer_id, row_number() OVER own AS version, contract_type, internet_service,
    payment_method, valid_from, lead(valid_from) OVER own AS valid_to, events
FROM runs WINDOW own AS (PARTITION BY customer_id ORDER BY place)"""


def customer_master_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose master record is missing or differs from their latest event."""
    data = DataFolder(spark, data_dir)
    return find_master_mismatches(
        data.history(), build_customer_dimension(data.sheet())
    )


MASTER_MISMATCHES_SQL = f"""
WITH {sql.FIRST_DELIVERIES_CTE}, {sql.MASTER_CTE},
newest AS (
    SELECT customer_id, event_time AS last_seen_at, customer.* FROM firsts
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_time DESC, seq DESC) = 1)
SELECT customer_id, sheet_row, last_seen_at,
    [found[1] FOR found IN [
        ['contract_type', n.contract_type, m.contract_type],
        ['internet_service', n.internet_service, m.internet_service],
        ['payment_method', n.payment_method, m.payment_method]]
        IF found[2] IS NOT NULL AND found[2] IS DISTINCT FROM found[3]] AS differing
FROM newest n LEFT JOIN master m USING (customer_id)
WHERE sheet_row IS NULL OR differing != []"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort still active in later months, by contract type."""
    return lifecycle.compute_cohort_retention(DataFolder(spark, data_dir).history())


COHORT_RETENTION_SQL = f"""
WITH {sql.FIRST_DELIVERIES_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month, contract_type) AS cohort_size
    FROM (SELECT customer_id, {sql.utc_month("event_time")} AS cohort_month, customer.contract_type
        FROM firsts
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_time, seq) = 1))
SELECT cohort_month, contract_type,
    date_diff('month', cohort_month, {sql.utc_month("event_time")})::INT AS months_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention
FROM firsts JOIN members USING (customer_id) GROUP BY 1, 2, 3, 4"""


def plan_change_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the internet plan transition matrix, with counts and shares per source plan."""
    return lifecycle.build_plan_change_matrix(DataFolder(spark, data_dir).history())


PLAN_CHANGE_MATRIX_SQL = f"""
WITH {sql.FIRST_DELIVERIES_CTE}
SELECT payload.from_plan, payload.to_plan, count(*) AS changes,
    count(DISTINCT customer_id) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY payload.from_plan) AS share,
    avg(customer.tenure_months) AS mean_tenure_months
FROM firsts WHERE event_type = 'plan_change' GROUP BY 1, 2"""


def usage_around_plan_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum customer data usage in the 30 days before and after each change to a different plan."""
    return lifecycle.compute_usage_around_plan_change(
        DataFolder(spark, data_dir).history()
    )


USAGE_AROUND_PLAN_CHANGE_SQL = f"""
WITH {sql.FIRST_DELIVERIES_CTE},
usage AS (
    SELECT customer_id, event_time AS used_at, {sql.round_to_cents("payload.data_gb")} AS gb
    FROM firsts WHERE event_type = 'usage')
SELECT event_id, c.customer_id, event_time AS changed_at, payload.from_plan, payload.to_plan,
    count(*) FILTER (used_at < event_time) AS events_before,
    count(*) FILTER (used_at >= event_time) AS events_after,
    coalesce(sum(gb) FILTER (used_at < event_time), 0)::DECIMAL(28, 2) AS gb_before,
    coalesce(sum(gb) FILTER (used_at >= event_time), 0)::DECIMAL(28, 2) AS gb_after
FROM (SELECT * FROM firsts
    WHERE event_type = 'plan_change' AND payload.from_plan != payload.to_plan) c
LEFT JOIN usage u ON u.customer_id = c.customer_id
    AND used_at >= event_time - INTERVAL 720 HOURS AND used_at < event_time + INTERVAL 720 HOURS
GROUP BY 1, 2, 3, 4, 5"""


def support_load_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate support calls, resolution times and repeat calls by month and reason."""
    return lifecycle.compute_support_load(DataFolder(spark, data_dir).history())


SUPPORT_LOAD_SQL = f"""
WITH {sql.FIRST_DELIVERIES_CTE},
calls AS (
    SELECT *, payload.resolution_minutes AS minutes,
        CASE WHEN lower(trim(payload.reason, ' ')) IN ('billing', 'network', 'upgrade', 'technical')
            THEN lower(trim(payload.reason, ' ')) ELSE 'other' END AS reason
    FROM firsts WHERE event_type = 'support_call')
SELECT {sql.utc_month("event_time")} AS month, reason, count(*) AS calls,
    count(DISTINCT customer_id) AS customers, avg(minutes) AS mean_minutes,
    list(minutes ORDER BY minutes NULLS LAST)[(9 * count(minutes) + 9) // 10] AS p90_minutes,
    count(*) FILTER (event_time <= previous + INTERVAL 168 HOURS) AS repeat_calls
FROM (SELECT *, lag(event_time) OVER (PARTITION BY customer_id, reason ORDER BY event_time, seq)
    AS previous FROM calls)
GROUP BY 1, 2"""


def erase_departed_customers_job(
    spark: SparkSession, data_dir: str, cutoff: str = RETENTION_CUTOFF
) -> DataFrame:
    """Copy each customer table without inactive customers; return before and after row counts."""
    tables = DataFolder(spark, data_dir).customer_tables()
    return purge_inactive_customers(tables, new_run_folder(spark, "retained"), cutoff)


_CUSTOMER_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, customer_id FROM {name}"
    for name in ("event_history", *CUSTOMER_TABLES)
)
ERASURE_AUDIT_SQL = f"""
SELECT table_name, customer_id, coalesce(last_seen < '{RETENTION_CUTOFF}', false) AS departed,
    count(*) AS rows_before, CASE WHEN departed THEN 0 ELSE count(*) END AS rows_after
FROM ({_CUSTOMER_ROWS_SQL})
LEFT JOIN (SELECT customer_id, max(archived_at) AS last_seen FROM event_history GROUP BY ALL)
    USING (customer_id)
GROUP BY 1, 2, 3"""
