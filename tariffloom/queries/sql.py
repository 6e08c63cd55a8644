"""DuckDB SQL fragments shared by the query modules' ``_SQL`` statements."""

from datetime import date

from tariffloom.schemas import (
    CUSTOMER_SCHEMA,
    DOUBLE,
    FEATURES,
    LONG,
    PAYLOAD_SCHEMA,
    STRING,
)

IS_FAILED_PAYMENT = (
    "coalesce(event_type = 'payment' AND payload.status = 'failed', false)"
)
IS_SUCCESSFUL_PAYMENT = (
    "coalesce(event_type = 'payment' AND payload.status = 'paid', false)"
)


def round_to_cents(expr: str) -> str:
    """Round a double half up to cents via its string form; null on ``decimal(18,2)`` overflow."""
    return f"TRY_CAST({expr}::VARCHAR AS DECIMAL(18, 2))"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"({timestamp} AT TIME ZONE 'UTC')::DATE"


def utc_month(timestamp: str) -> str:
    """Return SQL for the first day of a timestamp's UTC month."""
    return f"date_trunc('month', {timestamp} AT TIME ZONE 'UTC')::DATE"


def age_band(timestamp: str, report_date: date) -> str:
    """Return SQL for the aging bucket, by days from a timestamp's UTC date to ``report_date``."""
    age_days = f"DATE '{report_date}' - {utc_date(timestamp)}"
    return f"""CASE WHEN {age_days} <= 7 THEN '0-7' WHEN {age_days} <= 30 THEN '8-30'
        WHEN {age_days} <= 90 THEN '31-90' ELSE '91+' END"""


def parse_strict_json_object(text: str) -> str:
    """The text as JSON if it is one strict object. DuckDB alone allows NaN and trailing commas."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
        AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf') THEN {text}::JSON END"""


def extract_json_field(json_expr: str, key: str) -> str:
    """Extract ``key``, a SQL expression, from a JSON object, using the last value if duplicated."""
    position = f"list_position(list_reverse(json_keys({json_expr})), {key})"
    return f"list_reverse(json_extract({json_expr}, '$.*'))[{position}]"


def _cast_json_value(json_expr: str, data_type) -> str:
    json_types, sql_type = {
        STRING: ("'VARCHAR'", "VARCHAR"),
        LONG: ("'BIGINT', 'UBIGINT'", "BIGINT"),
        DOUBLE: ("'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE"),
    }[data_type]
    return f"""CASE WHEN json_type({json_expr}) IN ({json_types})
        THEN TRY_CAST(({json_expr} ->> '$') AS {sql_type}) END"""


def _cast_json_struct(json_expr: str, schema) -> str:
    fields = (
        f"{f.name} := {_cast_json_value(extract_json_field(json_expr, repr(f.name)), f.dataType)}"
        for f in schema
    )
    return f"CASE WHEN json_type({json_expr}) = 'OBJECT' THEN struct_pack({', '.join(fields)}) END"


def _parse_timestamp(text: str) -> str:
    time_regex = r"([01]\d|2[0-3]):[0-5]\d"
    offset_regex = r"([+-])(\d\d):(\d\d)$"
    timestamp_regex = (
        rf"\d{{4}}-\d\d-\d\d[T ]{time_regex}(:[0-5]\d(\.\d+)?)?(Z|[+-]{time_regex})?"
    )
    sign, hours, minutes = (
        f"regexp_extract({text}, '{offset_regex}', {n})" for n in (1, 2, 3)
    )
    local_timestamp = (
        f"TRY_CAST(regexp_replace({text}, 'Z$|{offset_regex}', '') AS TIMESTAMP)"
    )
    return f"""CASE WHEN regexp_full_match({text}, '{timestamp_regex}') AND {text} NOT LIKE '0000%'
        THEN make_timestamptz(epoch_us({local_timestamp})
            - 60000000 * coalesce(TRY_CAST({sign} || {hours} AS BIGINT) * 60
                + TRY_CAST({sign} || {minutes} AS BIGINT), 0)) END"""


def _extract_envelope_fields(source: str, json_column: str) -> str:
    return f"""SELECT *,
        {_cast_json_value(extract_json_field("document", "'event_id'"), STRING)} AS id_text,
        {_cast_json_value(extract_json_field("document", "'event_time'"), STRING)} AS time_text,
        {_cast_json_value(extract_json_field("document", "'event_type'"), STRING)} AS type_text,
        {extract_json_field("document", "'customer_id'")} AS customer_id_json,
        {extract_json_field("document", "'customer'")} AS customer_json,
        {extract_json_field("document", "'payload'")} AS payload_json
    FROM (SELECT *, {parse_strict_json_object(json_column)} AS document FROM {source})"""


FIRST_DELIVERIES_CTE = """firsts AS (
    SELECT * FROM event_history QUALIFY seq = min(seq) OVER (PARTITION BY event_id))"""

DECODED_CTE = f"""message_members AS MATERIALIZED (
    {_extract_envelope_fields("(SELECT DISTINCT * FROM topic_messages)", "msg_value")}),
readable AS MATERIALIZED (
    SELECT * FROM (
        SELECT msg_partition, msg_offset, id_text AS event_id,
            {_parse_timestamp("time_text")} AS event_time, type_text AS event_type,
            {_cast_json_value("customer_id_json", LONG)} AS customer_id,
            {_cast_json_struct("customer_json", CUSTOMER_SCHEMA)} AS customer,
            {_cast_json_struct("payload_json", PAYLOAD_SCHEMA)} AS payload,
            customer_json, payload_json,
            row_number() OVER (ORDER BY msg_offset, msg_partition) AS seq
        FROM message_members)
    WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND event_type IS NOT NULL
        AND customer_id IS NOT NULL AND payload IS NOT NULL),
first_messages AS (
    SELECT * FROM readable QUALIFY seq = min(seq) OVER (PARTITION BY event_id))"""

VALIDATED_CTE = rf"""request_members AS MATERIALIZED ({_extract_envelope_fields("ingest_requests", "body")}),
request_fields AS MATERIALIZED (
    SELECT request_id, request_id AS seq, received_at, document, customer_json,
        CASE WHEN regexp_full_match(id_text,
            '[[:xdigit:]]{{32}}|[[:xdigit:]]{{8}}(-[[:xdigit:]]{{4}}){{3}}-[[:xdigit:]]{{12}}')
            THEN id_text::UUID::VARCHAR END AS event_id,
        {_parse_timestamp("time_text")} AS event_time,
        CASE WHEN type_text IN ('usage', 'invoice', 'payment', 'support_call', 'plan_change')
            THEN type_text END AS event_type,
        TRY_CAST(regexp_extract(customer_id_json ->> '$', '^0*([1-9]\d*)(\.0+)?$', 1) AS BIGINT)
            AS customer_id,
        {_cast_json_struct("payload_json", PAYLOAD_SCHEMA)} AS payload
    FROM request_members),
validated AS (
    SELECT *, CASE WHEN document IS NULL THEN ['body'] ELSE [name FOR name IN [
        CASE WHEN NOT coalesce(list_has_all(json_keys(customer_json), {CUSTOMER_SCHEMA.names}), false)
            THEN 'customer' END,
        CASE WHEN customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN event_id IS NULL THEN 'event_id' END,
        CASE WHEN event_time IS NULL THEN 'event_time' END,
        CASE WHEN event_type IS NULL THEN 'event_type' END,
        CASE WHEN payload IS NULL THEN 'payload' END] IF name IS NOT NULL] END AS errors
    FROM request_fields)"""

MASTER_CTE = """master AS (
    SELECT * FROM subscriber_master WHERE customer_id >= 1 AND tenure IS NOT NULL
    QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY customer_id))"""

FEATURE_COLUMNS = f"""coalesce(avg(customer.tenure_months), 0) AS tenure_months,
    coalesce(avg(payload.amount) FILTER (event_type = 'invoice'), 0) AS monthly_charge,
    count(*) FILTER (event_type = 'support_call') AS support_calls,
    coalesce(sum(payload.data_gb) FILTER (event_type = 'usage'), 0) AS usage_gb,
    count(*) FILTER ({IS_FAILED_PAYMENT}) AS failed_payments"""


def build_segment_assignment_cte(source: str = "event_history") -> str:
    """Build the ``placed`` CTE: each customer's features, nearest segment and centroid distance."""
    squared_distance = " + ".join(f"(f.{name} - c.{name}) ** 2" for name in FEATURES)
    return f"""placed AS (
    SELECT f.*, c.segment, sqrt({squared_distance}) AS distance
    FROM (SELECT customer_id, {FEATURE_COLUMNS} FROM {source} GROUP BY customer_id) f,
        segment_centres c
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance, c.segment) = 1)"""
