"""Serialization and deserialization between typed events and JSON messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tariffloom.functions.identifiers import topic_partition
from tariffloom.functions.instants import (
    JSON_TIMESTAMP_OPTIONS,
    format_timestamp,
    parse_timestamp,
)
from tariffloom.functions.json_values import (
    prevent_pushdown,
    merge_json_objects,
    strict_cast,
    with_parsed_json,
)
from tariffloom.schemas import (
    ENVELOPE_SCHEMA,
    HEADER_SCHEMA,
    MESSAGE_SCHEMA,
    STRING,
    build_schema,
)
from tariffloom.session import built_once

TOPIC_PARTITIONS = 3

# Messages arrive in offset order. The partition is only a tiebreaker for equal offsets.
ARRIVAL_ORDER = ("msg_offset", "msg_partition")

# Envelope field types in the JSON wire format, where the timestamp is a string.
WIRE_FIELDS = {field.name: field.dataType for field in ENVELOPE_SCHEMA} | {
    "event_time": STRING
}

# Spark cannot prune unused fields from a JSON string, so header-only jobs skip these explicitly.
HEADER_ONLY_OVERRIDES = {"customer": build_schema(), "payload": build_schema()}


def parse_envelope(df: DataFrame, text: str, **field_overrides: DataType) -> DataFrame:
    """Add ``readable`` and the six envelope columns, parsed from the JSON in column ``text``.

    A record is readable if it is a single strict JSON object with a string id and type, an
    ISO-8601 timestamp, an integer customer id and an object payload. Otherwise all envelope
    columns are null. Inside ``customer`` and ``payload``, a JSON type mismatch nulls only the
    affected field. ``field_overrides`` adds top-level fields or overrides either object's type.
    """
    schema = build_schema(**WIRE_FIELDS | field_overrides)
    header, is_readable, envelope_columns = _build_envelope_columns(schema)
    return (
        with_parsed_json(df, text, schema)
        .withColumn("header", prevent_pushdown(header))
        .withColumn("readable", is_readable)
        .select(*df.columns, "readable", *envelope_columns)
    )


@built_once
def _build_envelope_columns(schema: StructType) -> tuple[Column, Column, list[Column]]:
    """Build the typed header, readable flag and fields (null if unreadable) of ``document``."""
    fields = {
        field.name: strict_cast(F.col("document")[field.name], field.dataType)
        for field in schema
    }
    fields["event_time"] = parse_timestamp(fields["event_time"])
    header = F.struct(*(fields[name].alias(name) for name in HEADER_SCHEMA.names))

    is_readable = F.col("document.payload").isNotNull()
    for name in HEADER_SCHEMA.names:
        fields[name] = F.col("header")[name]
        is_readable &= fields[name].isNotNull()
    envelope_columns = [
        F.when(F.col("readable"), value).alias(name) for name, value in fields.items()
    ]
    return header, is_readable, envelope_columns


def decode_events(messages: DataFrame) -> DataFrame:
    """Add ``readable`` and the typed envelope to topic messages. Malformed input never raises."""
    return parse_envelope(messages, "msg_value")


def decode_headers(messages: DataFrame) -> DataFrame:
    """Decode only the headers. Faster than :func:`decode_events`: skips customer and payload."""
    return parse_envelope(messages, "msg_value", **HEADER_ONLY_OVERRIDES).drop(
        *HEADER_ONLY_OVERRIDES
    )


def clear_readable_raw_values(decoded: DataFrame) -> DataFrame:
    """Null the raw value of readable messages to save space; only quarantined ones need it."""
    return decoded.withColumn(
        "msg_value", F.when(~F.col("readable"), F.col("msg_value"))
    )


def get_readable_events(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded events with their topic partition and offset."""
    return decoded.filter("readable").drop("readable", "msg_key", "msg_value")


def get_unreadable_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages to quarantine, with their partition, offset and raw value."""
    return decoded.filter(~F.col("readable")).select(*MESSAGE_SCHEMA.names)


def to_json_object(*fields: Column | str, keep_nulls: bool = True) -> Column:
    """Serialize the fields as single-line JSON, with UTC timestamps at microsecond precision."""
    options = {
        **JSON_TIMESTAMP_OPTIONS,
        "ignoreNullFields": str(not keep_nulls).lower(),
    }
    return F.to_json(F.struct(*fields), options)


def format_wire_header() -> list[Column | str]:
    """Return the four header columns formatted for JSON serialization."""
    event_time = format_timestamp("event_time").alias("event_time")
    return [
        event_time if name == "event_time" else name for name in HEADER_SCHEMA.names
    ]


def serialize_envelope(*extra_columns: str) -> Column:
    """Serialize a typed event as JSON, with any ``extra_columns`` as additional top-level fields.

    The customer keeps all four keys even when null, because ingest checks that they are present.
    The payload omits null fields, which belong to other event types.
    """
    payload_json = F.when(F.col("payload").isNull(), '{"payload":null}').otherwise(
        to_json_object("payload", keep_nulls=False)
    )
    return merge_json_objects(
        to_json_object(*extra_columns, *format_wire_header(), "customer"), payload_json
    )


def build_keyed_messages(
    events: DataFrame,
    value: Column,
    offset_column: str,
    num_partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Build messages keyed by customer id, so that each customer maps to one partition.

    ``offset_column`` must be unique and increase in arrival order. Reusing it as the offset
    preserves per-customer ordering without numbering, and therefore sorting, a whole partition.
    """
    key = F.col("customer_id").cast("string")
    return events.select(
        topic_partition(key, num_partitions).alias("msg_partition"),
        F.col(offset_column).alias("msg_offset"),
        key.alias("msg_key"),
        value.alias("msg_value"),
    )
