"""Explicit schemas for every table the platform reads or maintains.

Schema inference is avoided: it costs a pass over the data and omits fields no row populates yet.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def build_schema(*parts: StructType, **fields: DataType) -> StructType:
    """Concatenate the schemas in ``parts`` and append ``fields`` as nullable columns."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Payload fields that producers are expected to populate for each event type.
PAYLOAD_FIELDS_BY_TYPE = {
    "usage": ("data_gb", "minutes"),
    "invoice": ("invoice_id", "amount", "status"),
    "payment": ("amount", "status", "method"),
    "support_call": ("reason", "resolution_minutes"),
    "plan_change": ("from_plan", "to_plan", "reason"),
}
EVENT_TYPES = tuple(PAYLOAD_FIELDS_BY_TYPE)

CUSTOMER_SCHEMA = build_schema(
    contract_type=STRING,
    internet_service=STRING,
    payment_method=STRING,
    tenure_months=LONG,
)
PAYLOAD_SCHEMA = build_schema(
    data_gb=DOUBLE,
    minutes=LONG,
    invoice_id=STRING,
    amount=DOUBLE,
    status=STRING,
    method=STRING,
    reason=STRING,
    resolution_minutes=LONG,
    from_plan=STRING,
    to_plan=STRING,
)
HEADER_SCHEMA = build_schema(
    event_id=STRING, event_time=TIMESTAMP, event_type=STRING, customer_id=LONG
)
ENVELOPE_SCHEMA = build_schema(
    HEADER_SCHEMA, customer=CUSTOMER_SCHEMA, payload=PAYLOAD_SCHEMA
)

# Event schemas by pipeline stage: activity, request, message, archived delivery.
ACTIVITY_SCHEMA = build_schema(
    build_schema(activity_id=LONG), HEADER_SCHEMA, payload=PAYLOAD_SCHEMA
)
REQUEST_SCHEMA = build_schema(request_id=LONG, received_at=TIMESTAMP, body=STRING)
POSITION_SCHEMA = build_schema(msg_partition=INT, msg_offset=LONG)
MESSAGE_SCHEMA = build_schema(POSITION_SCHEMA, msg_key=STRING, msg_value=STRING)
HISTORY = build_schema(build_schema(seq=LONG), ENVELOPE_SCHEMA, archived_at=TIMESTAMP)

CUSTOMER_SHEET_SCHEMA = build_schema(
    sheet_row=LONG,
    customer_id=LONG,
    contract_type=STRING,
    internet_service=STRING,
    payment_method=STRING,
    tenure=LONG,
    monthly_charges=DOUBLE,
)

# Operational state.
LEDGER_SCHEMA = build_schema(event_id=STRING, processed_at=TIMESTAMP)
SUMMARY_SCHEMA = build_schema(
    customer_id=LONG,
    last_event_time=TIMESTAMP,
    last_event_type=STRING,
    payment_status=STRING,
    payment_amount=MONEY,
    failed_payments=INT,
    alert_level=STRING,
    events_processed=LONG,
)
ALERT_SCHEMA = build_schema(
    event_id=STRING,
    customer_id=LONG,
    alert_type=STRING,
    message=STRING,
    created_at=TIMESTAMP,
    resolved=BOOLEAN,
)

# Published insights.
EVENT_VOLUME_SCHEMA = build_schema(event_type=STRING, events=LONG)
PAYMENT_FAILURE_RATE_SCHEMA = build_schema(
    payments=LONG, failed_payments=LONG, failure_rate=DOUBLE
)
USAGE_BY_SERVICE_SCHEMA = build_schema(
    internet_service=STRING, average_data_gb=DOUBLE, minutes=LONG
)

# Segmentation. FEATURES defines the element order of every feature vector and centroid.
FEATURES = (
    "tenure_months",
    "monthly_charge",
    "support_calls",
    "usage_gb",
    "failed_payments",
)
CENTROID_SCHEMA = build_schema(segment=LONG, **dict.fromkeys(FEATURES, DOUBLE))
SCORE_SCHEMA = build_schema(customer_id=LONG, segment=LONG, scored_at=TIMESTAMP)
