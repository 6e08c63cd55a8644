"""Reports on invoices, payments and customer value."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tariffloom.operators import billing
from tariffloom.operators.customers import build_customer_dimension
from tariffloom.queries import sql
from tariffloom.queries.data import REPORT_DATE, DataFolder
from tariffloom.session import new_run_folder
from tariffloom.sources.tables import write_snapshot

_ENTRIES_CTE = f"""{sql.FIRST_DELIVERIES_CTE},
entries AS (
    SELECT *, {sql.round_to_cents("payload.amount")} AS amount, {sql.utc_month("event_time")} AS month,
        {sql.IS_FAILED_PAYMENT} AS is_failed, {sql.IS_SUCCESSFUL_PAYMENT} AS is_paid
    FROM firsts)"""


def failed_payment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the rate and value of failed payments by month, contract type and method."""
    return billing.failed_payment_value(DataFolder(spark, data_dir).history())


FAILED_PAYMENT_VALUE_SQL = f"""
WITH {_ENTRIES_CTE}
SELECT (3 - grouping(month) - grouping(contract_type) - grouping(method))::INT AS level,
    month, contract_type, method, count(*) AS payments,
    count(*) FILTER (is_failed) AS failed_payments, avg(is_failed::INT) AS failure_rate,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS attempted_value,
    coalesce(sum(amount) FILTER (is_failed), 0)::DECIMAL(28, 2) AS failed_value
FROM (SELECT *, customer.contract_type, payload.method FROM entries WHERE event_type = 'payment')
GROUP BY ROLLUP (month, contract_type, method) HAVING count(*) > 0"""


def payment_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's episodes of consecutive failed payments, with time to recovery."""
    return billing.failure_episodes(DataFolder(spark, data_dir).history())


FAILURE_EPISODES_SQL = f"""
WITH {_ENTRIES_CTE},
runs AS (
    SELECT customer_id, run, count(*) FILTER (is_failed) AS failures,
        min(event_time) AS started_at, max(event_time) FILTER (is_failed) AS last_failed_at,
        min(event_time) FILTER (is_paid) AS recovered_at
    FROM (SELECT *, sum(is_paid::INT) OVER (PARTITION BY customer_id ORDER BY event_time, seq)
        - is_paid::INT AS run FROM entries WHERE is_failed OR is_paid)
    GROUP BY customer_id, run)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY run) AS episode,
    failures, started_at, last_failed_at, recovered_at,
    (epoch_us(recovered_at) - epoch_us(started_at)) / 3.6e9 AS hours_to_recover
FROM runs WHERE failures > 0"""


def monthly_customer_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's monthly invoiced, paid and failed amounts with a running balance."""
    statements = billing.monthly_statements(DataFolder(spark, data_dir).history())
    return write_snapshot(statements, new_run_folder(spark, "statements"), ["month"])


MONTHLY_STATEMENTS_SQL = f"""
WITH {_ENTRIES_CTE}
SELECT *,
    sum(invoiced - paid) OVER (PARTITION BY customer_id ORDER BY month)::DECIMAL(28, 2) AS balance
FROM (
    SELECT customer_id, month,
        coalesce(sum(amount) FILTER (event_type = 'invoice'), 0)::DECIMAL(28, 2) AS invoiced,
        coalesce(sum(amount) FILTER (is_paid), 0)::DECIMAL(28, 2) AS paid,
        coalesce(sum(amount) FILTER (is_failed), 0)::DECIMAL(28, 2) AS failed
    FROM entries WHERE event_type IN ('invoice', 'payment') GROUP BY customer_id, month)"""


def invoice_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate payments to invoices in FIFO order and return the paid and outstanding amounts."""
    return billing.invoice_settlement(DataFolder(spark, data_dir).history())


INVOICE_SETTLEMENT_SQL = f"""
WITH {_ENTRIES_CTE},
totals AS (
    SELECT *,
        sum(amount) OVER (PARTITION BY customer_id, is_paid ORDER BY event_time, seq) AS so_far
    FROM entries WHERE amount > 0 AND (is_paid OR event_type = 'invoice')),
payments AS (SELECT * FROM totals WHERE is_paid)
SELECT i.event_id, i.customer_id, i.event_time AS invoiced_at, i.amount,
    least(i.amount, greatest(coalesce(paid, 0) - i.so_far + i.amount, 0))::DECIMAL(18, 2)
        AS paid_amount,
    (i.amount - paid_amount)::DECIMAL(18, 2) AS open_amount, p.event_time AS settled_at
FROM (SELECT * FROM totals WHERE NOT is_paid) i
LEFT JOIN (SELECT customer_id, sum(amount) AS paid FROM payments GROUP BY ALL) USING (customer_id)
ASOF LEFT JOIN payments p ON p.customer_id = i.customer_id AND i.so_far <= p.so_far"""


def receivables_aging(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate outstanding invoice amounts by aging bucket."""
    return billing.receivables_aging(DataFolder(spark, data_dir).history(), report_date)


RECEIVABLES_AGING_SQL = f"""
SELECT {sql.age_band("invoiced_at", REPORT_DATE)} AS age_band,
    count(*) AS invoices, count(DISTINCT customer_id) AS customers,
    sum(open_amount)::DECIMAL(28, 2) AS open_value, min(invoiced_at) AS oldest_invoiced_at
FROM ({INVOICE_SETTLEMENT_SQL}) WHERE open_amount > 0 GROUP BY ALL"""


def repeated_invoice_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoice ids and report whether a customer was billed twice."""
    return billing.find_duplicate_invoice_ids(DataFolder(spark, data_dir).history())


REPEATED_INVOICE_IDS_SQL = f"""
WITH {_ENTRIES_CTE}
SELECT payload.invoice_id, count(*) AS invoices, count(DISTINCT customer_id) AS customers,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS invoiced_value,
    invoices - customers AS double_billed
FROM entries WHERE event_type = 'invoice' AND payload.invoice_id IS NOT NULL
GROUP BY 1 HAVING invoices > 1"""


def invoice_charge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose amount does not match the monthly charge in the customer dimension."""
    data = DataFolder(spark, data_dir)
    return billing.invoice_charge_audit(
        data.history(), build_customer_dimension(data.sheet())
    )


INVOICE_FINDINGS_SQL = f"""
WITH {_ENTRIES_CTE}, {sql.MASTER_CTE}
SELECT event_id, customer_id,
    CASE WHEN sheet_row IS NULL THEN 'unknown_customer' WHEN amount IS NULL THEN 'no_amount'
        WHEN expected IS NULL THEN 'no_charge' WHEN amount > expected THEN 'over'
        WHEN amount < expected THEN 'under' END AS finding,
    amount, expected, (amount::DECIMAL(19, 2) - expected)::DECIMAL(19, 2) AS difference
FROM entries
LEFT JOIN (SELECT *, {sql.round_to_cents("monthly_charges")} AS expected FROM master) USING (customer_id)
WHERE event_type = 'invoice' AND finding IS NOT NULL"""


def customer_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers into deciles by total amount paid to show revenue concentration."""
    return billing.value_deciles(DataFolder(spark, data_dir).history())


VALUE_DECILES_SQL = f"""
WITH {_ENTRIES_CTE}
SELECT *, row_number() OVER ranking AS position,
    (1 + 10 * (row_number() OVER ranking - 1) // count(*) OVER ())::INT AS decile,
    sum(paid_value) OVER ranking::DOUBLE / nullif(sum(paid_value) OVER (), 0) AS cumulative_share
FROM (SELECT customer_id, coalesce(sum(amount) FILTER (is_paid), 0)::DECIMAL(28, 2) AS paid_value
    FROM entries GROUP BY customer_id)
WINDOW ranking AS (ORDER BY paid_value DESC, customer_id)"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly billed revenue changes into new, returning, expansion, contraction and churn."""
    return billing.revenue_bridge(DataFolder(spark, data_dir).history())


REVENUE_BRIDGE_SQL = f"""
WITH {_ENTRIES_CTE},
billed AS (
    SELECT customer_id, month, sum(amount) AS revenue
    FROM entries WHERE event_type = 'invoice' AND amount > 0 GROUP BY ALL),
paired AS (
    SELECT month, was, revenue,
        month = (SELECT min(month) FROM billed b WHERE b.customer_id = n.customer_id) AS is_first
    FROM billed n FULL JOIN (
        SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, revenue AS was FROM billed)
        USING (customer_id, month))
SELECT month, coalesce(COLUMNS(* EXCLUDE (month)), 0)::DECIMAL(28, 2) AS "\\0"
FROM (
    SELECT month, sum(was) AS opening_revenue, sum(revenue) FILTER (is_first) AS new_revenue,
        sum(revenue) FILTER (was IS NULL AND NOT is_first) AS returning_revenue,
        sum(revenue - was) FILTER (revenue > was) AS expansion,
        sum(was - revenue) FILTER (revenue < was) AS contraction,
        sum(was) FILTER (revenue IS NULL) AS lost_revenue, sum(revenue) AS closing_revenue
    FROM paired WHERE month <= (SELECT max(month) FROM billed) GROUP BY month)"""


def unbilled_usage(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find the months in which a customer had usage but no invoice."""
    data = DataFolder(spark, data_dir)
    return billing.unbilled_usage(
        data.history(), build_customer_dimension(data.sheet()), report_date
    )


UNBILLED_USAGE_SQL = f"""
WITH {_ENTRIES_CTE}, {sql.MASTER_CTE},
invoices AS (SELECT * FROM entries WHERE event_type = 'invoice'),
used AS (
    SELECT customer_id, month, count(*) AS usage_events,
        coalesce(sum(payload.data_gb), 0) AS data_gb,
        coalesce(sum(payload.minutes), 0)::BIGINT AS minutes
    FROM entries ANTI JOIN invoices USING (customer_id, month)
    WHERE event_type = 'usage' AND month < date_trunc('month', DATE '{REPORT_DATE}') GROUP BY ALL)
SELECT used.*,
    (SELECT max(event_time) FROM invoices i
        WHERE i.customer_id = used.customer_id AND i.month < used.month) AS last_invoiced_at,
    monthly_charges
FROM used LEFT JOIN master USING (customer_id)"""
