"""Data quality reports on replays, late arrivals, missing deliveries and schema drift."""

from pyspark.sql import DataFrame, SparkSession

from tariffloom.operators import quality, topic_health
from tariffloom.plans.operations import LEDGER
from tariffloom.queries import sql
from tariffloom.queries.data import DataFolder
from tariffloom.schemas import CUSTOMER_SCHEMA, PAYLOAD_SCHEMA


def replay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare insight totals, which include replays, with the deduplicated operational totals."""
    return quality.compute_replay_impact(DataFolder(spark, data_dir).history())


REPLAY_IMPACT_SQL = f"""
SELECT event_type, count(*) AS deliveries, count(*) FILTER (is_first) AS events,
    avg((NOT is_first)::INT) AS replay_rate,
    count(*) FILTER ({sql.IS_FAILED_PAYMENT}) AS failures_all,
    count(*) FILTER ({sql.IS_FAILED_PAYMENT} AND is_first) AS failures_first,
    coalesce(sum(payload.data_gb), 0) AS data_gb_all,
    coalesce(sum(payload.data_gb) FILTER (is_first), 0) AS data_gb_first,
    coalesce(sum(payload.minutes), 0)::BIGINT AS minutes_all,
    coalesce(sum(payload.minutes) FILTER (is_first), 0)::BIGINT AS minutes_first
FROM (SELECT *, seq = min(seq) OVER (PARTITION BY event_id) AS is_first FROM event_history)
GROUP BY event_type"""


def event_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs sent with conflicting content, which deduplication would silently hide."""
    return quality.find_event_id_conflicts(DataFolder(spark, data_dir).history())


EVENT_ID_CONFLICTS_SQL = """
WITH contents AS (
    SELECT *, to_json((event_time, event_type, customer_id, customer, payload))::VARCHAR AS content
    FROM event_history)
SELECT event_id, count(*) AS deliveries, count(DISTINCT content) AS versions, min(seq) AS first_seq,
    min(seq) FILTER (content != original) AS conflict_seq,
    [name FOR name IN [
        CASE WHEN count(DISTINCT customer) > 1 THEN 'customer' END,
        CASE WHEN count(DISTINCT customer_id) > 1 THEN 'customer_id' END,
        CASE WHEN count(DISTINCT event_time) > 1 THEN 'event_time' END,
        CASE WHEN count(DISTINCT event_type) > 1 THEN 'event_type' END,
        CASE WHEN count(DISTINCT payload) > 1 THEN 'payload' END] IF name IS NOT NULL] AS differing
FROM (SELECT *, first(content) OVER (PARTITION BY event_id ORDER BY seq) AS original FROM contents)
GROUP BY event_id HAVING versions > 1"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival delays and counts of events that are out of order for their customer."""
    return quality.profile_late_arrivals(DataFolder(spark, data_dir).history())


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH {sql.FIRST_DELIVERIES_CTE}
SELECT {sql.utc_date("archived_at")} AS archive_date, count(*) AS events,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 3600) AS over_hour,
    count(*) FILTER (delay > 86400) AS over_day,
    max(delay) AS max_delay_seconds,
    count(*) FILTER (event_time < newest) AS out_of_order
FROM (SELECT *, (epoch_us(archived_at) - epoch_us(event_time)) / 1e6 AS delay,
    max(event_time) OVER (PARTITION BY customer_id ORDER BY seq) AS newest FROM firsts)
GROUP BY 1"""


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topic events that are missing from the archive, the ledger or both."""
    data = DataFolder(spark, data_dir)
    return quality.find_undelivered_events(
        data.messages(), data.history(), data.stored(LEDGER)
    )


UNDELIVERED_EVENTS_SQL = f"""
WITH {sql.DECODED_CTE},
traced AS (
    SELECT event_id, min(event_time) AS event_time, count(*) AS messages,
        (SELECT count(*) FROM event_history h WHERE h.event_id = readable.event_id)
            AS archived_rows,
        event_id IN (SELECT event_id FROM stored_ledger) AS in_ledger
    FROM readable GROUP BY event_id)
SELECT *, CASE WHEN in_ledger THEN 'archive' WHEN archived_rows > 0 THEN 'ledger' ELSE 'both' END
    AS missing_from
FROM traced WHERE archived_rows = 0 OR NOT in_ledger"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the operations consumer's lag for each topic partition."""
    data = DataFolder(spark, data_dir)
    return topic_health.compute_consumer_lag(data.messages(), data.stored(LEDGER))


CONSUMER_LAG_SQL = f"""
WITH {sql.DECODED_CTE},
traced AS (
    SELECT msg_partition, msg_offset, event_id, event_time,
        event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM stored_ledger) AS waits
    FROM message_members LEFT JOIN readable USING (msg_partition, msg_offset))
SELECT msg_partition, count(*) AS messages, count(*) FILTER (event_id IS NULL) AS unreadable,
    count(*) FILTER (waits) AS pending, min(msg_offset) FILTER (waits) AS resume_offset,
    max(msg_offset) AS last_offset, min(event_time) FILTER (waits) AS oldest_pending_at
FROM traced GROUP BY msg_partition"""


def topic_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's load and the key or routing errors that break per-customer order."""
    return topic_health.audit_routing(DataFolder(spark, data_dir).messages())


TOPIC_ROUTING_SQL = f"""
WITH {sql.DECODED_CTE},
routed AS (
    SELECT msg_partition, msg_key, customer_id,
        count(*) OVER (PARTITION BY customer_id, msg_partition) AS here,
        count(*) OVER (PARTITION BY customer_id) AS anywhere
    FROM message_members JOIN readable USING (msg_partition, msg_offset))
SELECT msg_partition, count(*) AS messages, count(DISTINCT customer_id) AS customers,
    first(customer_id ORDER BY here DESC, customer_id) AS busiest_customer_id,
    max(here) / count(*) AS busiest_share,
    count(*) FILTER (msg_key IS DISTINCT FROM customer_id::VARCHAR) AS miskeyed_messages,
    count(DISTINCT customer_id) FILTER (here < anywhere) AS split_customers
FROM routed GROUP BY msg_partition"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in customer and payload, with first and last seen times."""
    return quality.profile_schema_drift(DataFolder(spark, data_dir).messages())


SCHEMA_DRIFT_SQL = f"""
WITH {sql.DECODED_CTE},
sections AS (
    SELECT *, 'customer' AS section, customer_json AS body, {CUSTOMER_SCHEMA.names} AS known FROM readable
    UNION ALL SELECT *, 'payload', payload_json, {PAYLOAD_SCHEMA.names} FROM readable),
fields AS (SELECT *, unnest(list_distinct(json_keys(body))) AS field FROM sections)
SELECT event_type, section, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS messages, min(event_time) AS first_seen, max(event_time) AS last_seen,
    list_contains(known, field) AS declared
FROM (SELECT *, json_type({sql.extract_json_field("body", "field")}) AS kind FROM fields) GROUP BY ALL"""


def payload_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unexpected payload fields per event type; validation rejects neither."""
    return quality.compute_payload_completeness(DataFolder(spark, data_dir).history())


PAYLOAD_COMPLETENESS_SQL = """
SELECT event_type, field,
    CASE event_type
        WHEN 'usage' THEN field IN ('data_gb', 'minutes')
        WHEN 'invoice' THEN field IN ('invoice_id', 'amount', 'status')
        WHEN 'payment' THEN field IN ('amount', 'status', 'method')
        WHEN 'support_call' THEN field IN ('reason', 'resolution_minutes')
        WHEN 'plan_change' THEN field IN ('from_plan', 'to_plan', 'reason')
        ELSE false END AS expected,
    events, filled, CASE WHEN expected THEN events - filled ELSE filled END AS violations
FROM (
    SELECT event_type, count(*) AS events, count(COLUMNS(* EXCLUDE (event_type)))
    FROM (SELECT event_type, payload.* FROM event_history) GROUP BY event_type)
UNPIVOT (filled FOR field IN (COLUMNS(* EXCLUDE (event_type, events))))"""
