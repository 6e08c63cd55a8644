"""Fuzz tests comparing decoding and validation with Python's JSON parser on corrupted input."""

import json
import random
import re
from decimal import Decimal

from tariffloom.functions.instants import as_instant
from tariffloom.operators.messages import decode_events, decode_headers
from tariffloom.operators.validation import validate_events
from tariffloom.schemas import (
    CUSTOMER_SCHEMA,
    DOUBLE,
    ENVELOPE_SCHEMA,
    EVENT_TYPES,
    HEADER_SCHEMA,
    TIMESTAMP,
    LONG,
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
    STRING,
)
from tests.builders import as_json, delivery, envelope, frame, message, request
from tests.compare import collect_rows

_VALID_JSON = as_json(
    delivery(1, "payment", 7, amount=70.5, minutes=3, status="failed")
)
_CHARACTERS = [*'{}[]":,\\/-+.eE0019 \t\n\r\x00\x0c', *"'Zé\xa0\ufeff", "", "", ""]
_VALUES = (r"""null true [] {} [{}] "" "7" "7.00" "07" "7." "-7" "a\/b" "\x"
    "\u0667" "\u0037" "\ud83d\udcf6"
    0 -0 07 7. .7 +7 7.0 7.10 1e-2 0.1234567890123456789 9223372036854775807 9223372036854775808
    -9223372036854775808 123456789012345678901234567890123456789012 NaN -Infinity "NaN" TRUE /**/7
    "2026-01-01T00:00" "2026-13-01T00:00" "2026-01-01T00:00:00." "2026-01-01t00:00z" "usage"
    """).split()


def generate_corrupted_json() -> list[str]:
    """Mutate valid JSON with each test value in each field, plus random single-character edits."""
    value_matches = re.finditer(r'(?<=": )("[^"]*"|[0-9.]+)', _VALID_JSON)
    edits = [(*match.span(), value) for match in value_matches for value in _VALUES]
    rng = random.Random(7)
    for position in [0, len(_VALID_JSON)] * 50 + rng.choices(
        range(len(_VALID_JSON)), k=4000
    ):
        edits.append((position, position + rng.randrange(2), rng.choice(_CHARACTERS)))
    return [
        _VALID_JSON[:start] + text + _VALID_JSON[end:] for start, end, text in edits
    ]


def parse_strict_object(text: str) -> dict | None:
    try:
        parsed = json.loads(text, parse_float=Decimal, parse_constant=int)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def coerce_to_type(value, data_type):
    if data_type == TIMESTAMP:
        try:
            return as_instant(value) if isinstance(value, str) else None
        except ValueError:
            return None
    if data_type == STRING:
        return value if isinstance(value, str) else None
    if data_type == LONG:
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    if data_type == DOUBLE:
        return float(value) if type(value) in (int, Decimal) else None
    if not isinstance(value, dict):
        return None
    return {
        field.name: coerce_to_type(value.get(field.name), field.dataType)
        for field in data_type
    }


def expected_event(text: str) -> dict:
    event = coerce_to_type(parse_strict_object(text) or {}, ENVELOPE_SCHEMA)
    is_readable = all(
        event[name] is not None for name in (*HEADER_SCHEMA.names, "payload")
    )
    return event if is_readable else dict.fromkeys(ENVELOPE_SCHEMA.names)


def expected_errors(text: str) -> list[str]:
    body = parse_strict_object(text)
    if body is None:
        return ["body"]
    event = coerce_to_type(body, ENVELOPE_SCHEMA)
    event_id_mask = re.sub("[0-9a-fA-F]", "0", event["event_id"] or "")
    customer_id_match = re.fullmatch(r"([0-9]+)(\.0+)?", str(body.get("customer_id")))
    checks = {
        "event_id": event_id_mask in ("0" * 32, "00000000-0000-0000-0000-000000000000"),
        "event_time": event["event_time"] is not None,
        "event_type": event["event_type"] in EVENT_TYPES,
        "customer_id": customer_id_match and 1 <= int(customer_id_match[1]) < 2**63,
        "customer": event["customer"]
        and set(CUSTOMER_SCHEMA.names) <= body["customer"].keys(),
        "payload": event["payload"] is not None,
    }
    return sorted(name for name, passed in checks.items() if not passed)


def test_decoding_matches_python_reference(spark):
    json_strings = generate_corrupted_json()
    messages_df = frame(
        spark, [message(*pair) for pair in enumerate(json_strings)], MESSAGE_SCHEMA
    )
    decoded = collect_rows(decode_events(messages_df))
    assert len(decoded) == len(json_strings)
    mismatches = [
        row for row in decoded if envelope(row) != expected_event(row["msg_value"])
    ]
    assert mismatches == []
    assert collect_rows(decode_headers(messages_df)) == [
        {
            name: value
            for name, value in row.items()
            if name not in ("customer", "payload")
        }
        for row in decoded
    ]


def test_validation_matches_python_reference(spark):
    json_strings = generate_corrupted_json()
    requests_df = frame(
        spark, [request(*pair) for pair in enumerate(json_strings)], REQUEST_SCHEMA
    )
    validated = collect_rows(validate_events(requests_df).select("body", "errors"))
    assert len(validated) == len(json_strings)
    assert [
        row for row in validated if row["errors"] != expected_errors(row["body"])
    ] == []
