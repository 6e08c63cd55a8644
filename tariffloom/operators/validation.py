"""Validation of incoming requests, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffloom.functions.exact_numbers import (
    unwrap_numbers,
    wrap_numbers,
    choose_number_marker,
)
from tariffloom.functions.identifiers import canonical_uuid, parse_positive_id
from tariffloom.functions.instants import parse_timestamp
from tariffloom.functions.json_values import (
    ANY_VALUE,
    prevent_pushdown,
    has_key,
    is_object,
    strict_cast,
    with_parsed_json,
)
from tariffloom.functions.labels import matching_labels
from tariffloom.operators.messages import (
    TOPIC_PARTITIONS,
    WIRE_FIELDS,
    to_json_object,
    build_keyed_messages,
    format_wire_header,
)
from tariffloom.schemas import (
    CUSTOMER_SCHEMA,
    ENVELOPE_SCHEMA,
    EVENT_TYPES,
    REQUEST_SCHEMA,
    STRING,
    build_schema,
)
from tariffloom.session import built_once

# Fields that can fail validation: the request body as a whole, or any envelope field.
ERROR_FIELDS = ("body", *ENVELOPE_SCHEMA.names)

# Customer and payload are parsed as variants, because they are published with all their keys.
_BODY_SCHEMA = build_schema(
    **WIRE_FIELDS | {"customer": ANY_VALUE, "payload": ANY_VALUE}
)


@built_once
def _build_normalized_event() -> Column:
    """Build a struct of the six envelope fields in canonical form, each null if it is invalid."""
    body = F.col("document")
    event_type = strict_cast(body["event_type"], STRING)
    customer = body["customer"]
    has_required_keys = F.least(
        *(has_key(customer, key) for key in CUSTOMER_SCHEMA.names)
    )
    return F.struct(
        canonical_uuid(strict_cast(body["event_id"], STRING)).alias("event_id"),
        parse_timestamp(strict_cast(body["event_time"], STRING)).alias("event_time"),
        F.when(event_type.isin(*EVENT_TYPES), event_type).alias("event_type"),
        parse_positive_id(body["customer_id"], F.col("wrapping")).alias("customer_id"),
        F.when(has_required_keys, customer).alias("customer"),
        F.when(is_object(body["payload"]), body["payload"]).alias("payload"),
    )


def validate_events(requests: DataFrame) -> DataFrame:
    """Add ``errors``, ``accepted`` and the normalized ``event`` to requests with a JSON ``body``.

    ``errors`` lists every invalid field, or only ``body`` if that is not a strict JSON object:

    - ``event_id`` is a case-insensitive UUID, with or without hyphens;
    - ``event_time`` is a valid ISO-8601 timestamp;
    - ``event_type`` exactly matches one of the five types;
    - ``customer_id`` represents a positive integer;
    - ``customer`` is an object with the four snapshot keys, whose values may be null;
    - ``payload`` is any object.
    """
    invalid_fields = matching_labels(
        {name: F.col("event")[name].isNull() for name in ENVELOPE_SCHEMA.names}
    )
    errors = F.when(F.col("document").isNull(), F.array(F.lit("body"))).otherwise(
        invalid_fields
    )
    wrapped = requests.withColumn(
        "wrapping", choose_number_marker(F.col("body"))
    ).withColumn("exact_body", wrap_numbers(F.col("body"), F.col("wrapping")))
    return (
        with_parsed_json(wrapped, "exact_body", _BODY_SCHEMA)
        .withColumn("event", prevent_pushdown(_build_normalized_event()))
        .withColumn("errors", errors)
        .withColumn("accepted", F.size("errors") == 0)
        .drop("document", "exact_body")
    )


def normalize_events(validated: DataFrame) -> DataFrame:
    """Return accepted requests as canonical events. Customer and payload stay intact as variants,
    and ``wrapping`` holds the marker for any numbers that variant parsing would have altered.
    """
    return validated.filter("accepted").select("request_id", "event.*", "wrapping")


def build_accepted_messages(
    validated: DataFrame, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Build one keyed message per accepted request, including retries, in order of receipt."""
    value = unwrap_numbers(
        to_json_object(*format_wire_header(), "customer", "payload"), F.col("wrapping")
    )
    return build_keyed_messages(
        normalize_events(validated), value, "request_id", num_partitions
    )


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests with their body and every invalid field."""
    return validated.filter(~F.col("accepted")).select(*REQUEST_SCHEMA.names, "errors")


def find_missing_customer_fields(requests: DataFrame) -> DataFrame:
    """List required keys missing from each request's customer object, with a message for senders."""
    body_schema = build_schema(
        customer=build_schema(**dict.fromkeys(CUSTOMER_SCHEMA.names, ANY_VALUE))
    )
    customer = F.col("document.customer")
    missing_fields = matching_labels(
        {key: customer[key].isNull() for key in CUSTOMER_SCHEMA.names}
    )
    error_message = F.format_string(
        "Missing customer fields: ['%s']", F.array_join("missing", "', '")
    )
    return (
        with_parsed_json(requests, "body", body_schema)
        .filter(customer.isNotNull())
        .select("request_id", missing_fields.alias("missing"))
        .filter(F.size("missing") > 0)
        .withColumn("message", error_message)
    )


def compute_hourly_ingest_quality(validated: DataFrame) -> DataFrame:
    """Count requests per UTC hour of receipt: total, accepted, rejected and errors per field."""
    return validated.groupBy(
        F.window("received_at", "1 hour").start.alias("hour_start")
    ).agg(
        F.count("*").alias("requests"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        *(
            F.count_if(F.array_contains("errors", name)).alias(f"bad_{name}")
            for name in ERROR_FIELDS
        ),
    )
