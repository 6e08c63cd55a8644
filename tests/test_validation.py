"""Tests for each envelope validation rule, using synthetic and deliberately malformed bodies."""

import json
from decimal import Decimal

import pytest

from tariffloom.operators.messages import decode_headers
from tariffloom.operators.validation import (
    build_accepted_messages,
    find_missing_customer_fields,
    validate_events,
)
from tariffloom.schemas import REQUEST_SCHEMA
from tests.builders import (
    CUSTOMER_SNAPSHOT,
    as_json,
    delivery,
    event_id,
    frame,
    request,
)
from tests.compare import collect_by_key, collect_rows, collect_tuples

EVENT = delivery(0xABC, "payment", amount=70.5, status="failed")
VALID_JSON = as_json(EVENT)

CASES = {
    "plain": (VALID_JSON, []),
    "several lines": (VALID_JSON.replace(", ", ",\r\n") + "\n", []),
    "bare upper-case id": (as_json(EVENT, event_id="A" * 32), []),
    "zoneless time": (as_json(EVENT, event_time="2026-01-01 10:00"), []),
    "quoted customer id": (as_json(EVENT, customer_id="7"), []),
    "customer id with zero decimals": (as_json(EVENT, customer_id=7.0), []),
    "largest customer id": (as_json(EVENT, customer_id=2**63 - 1), []),
    "null and extra customer keys": (
        as_json(EVENT, customer=dict.fromkeys([*CUSTOMER_SNAPSHOT, "x"])),
        [],
    ),
    "empty payload": (as_json(EVENT, payload={}), []),
    "unknown field": (as_json(EVENT, source="app"), []),
    "repeated key, last good": ('{"event_type": "refund", ' + VALID_JSON[1:], []),
    "repeated key, last bad": (
        VALID_JSON[:-1] + ', "event_type": "refund"}',
        ["event_type"],
    ),
    "no body": (None, ["body"]),
    "empty body": ("", ["body"]),
    "cut off": (VALID_JSON[:-1], ["body"]),
    "array": (f"[{VALID_JSON}]", ["body"]),
    "quoted object": (json.dumps(VALID_JSON), ["body"]),
    "text after the object": (VALID_JSON + " x", ["body"]),
    "two objects": (f"{VALID_JSON},{VALID_JSON}", ["body"]),
    "bracket after the object": (VALID_JSON + "]", ["body"]),
    "single quotes": (VALID_JSON.replace('"', "'"), ["body"]),
    "trailing comma": (VALID_JSON[:-1] + ",}", ["body"]),
    "not a number": (VALID_JSON.replace("70.5", "NaN"), ["body"]),
    "short id": (as_json(EVENT, event_id="abc"), ["event_id"]),
    "number as id": (as_json(EVENT, event_id=int("1" * 32)), ["event_id"]),
    "key in another case": (VALID_JSON.replace("event_id", "Event_Id"), ["event_id"]),
    "date without time": (as_json(EVENT, event_time="2026-01-01"), ["event_time"]),
    "type in another case": (as_json(EVENT, event_type="Payment"), ["event_type"]),
    "customer id zero": (as_json(EVENT, customer_id=0), ["customer_id"]),
    "negative customer id": (as_json(EVENT, customer_id=-7), ["customer_id"]),
    "fractional customer id": (as_json(EVENT, customer_id=7.5), ["customer_id"]),
    "boolean customer id": (as_json(EVENT, customer_id=True), ["customer_id"]),
    "padded customer id": (as_json(EVENT, customer_id=" 7"), ["customer_id"]),
    "customer id too large": (as_json(EVENT, customer_id=2**63), ["customer_id"]),
    "incomplete customer": (
        as_json(EVENT, customer={"tenure_months": 1}),
        ["customer"],
    ),
    "customer keys in an array": (
        as_json(EVENT, customer=list(CUSTOMER_SNAPSHOT)),
        ["customer"],
    ),
    "payload in a string": (as_json(EVENT, payload="{}"), ["payload"]),
    "null payload": (as_json(EVENT, payload=None), ["payload"]),
    "no fields": (
        "{}",
        ["customer", "customer_id", "event_id", "event_time", "event_type", "payload"],
    ),
}


def requests(spark, *bodies):
    return frame(
        spark,
        [request(request_id, body) for request_id, body in enumerate(bodies)],
        REQUEST_SCHEMA,
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    validated_df = validate_events(
        requests(spark, *(body for body, _ in CASES.values()))
    )
    results_by_id = collect_by_key(validated_df.drop("event"), "request_id")
    return {case: results_by_id[request_id] for request_id, case in enumerate(CASES)}


@pytest.mark.parametrize("case", CASES)
def test_validation_reports_expected_errors(verdicts, case):
    _, expected_errors = CASES[case]
    assert (verdicts[case]["errors"], verdicts[case]["accepted"]) == (
        expected_errors,
        not expected_errors,
    )


def test_published_message_is_normalized_and_preserves_nested_objects(spark):
    customer = CUSTOMER_SNAPSHOT | {"tenure_months": None, "vip": True}
    payload = {"tags": [1, {"a": None}]}
    body = as_json(
        EVENT,
        event_id=event_id(0xABC).upper().replace("-", ""),
        event_time="2026-01-01T05:30:00.1234567+05:30",
        customer_id="007.00",
        customer=customer,
        payload=payload,
        source="app",
    )
    (message,) = collect_rows(
        build_accepted_messages(validate_events(requests(spark, body)))
    )
    assert message["msg_key"] == "7"
    assert json.loads(message["msg_value"]) == {
        "event_id": event_id(0xABC),
        "event_time": "2026-01-01T00:00:00.123456+00:00",
        "event_type": "payment",
        "customer_id": 7,
        "customer": customer,
        "payload": payload,
    }


def test_customer_id_is_validated_without_precision_loss_in_any_notation(spark):
    expected_ids = {
        "7.00000000000000000001": None,
        "7." + "0" * 60 + "1": None,
        "7." + "0" * 60: 7,
        "70.0": 70,
        "9007199254740993e0": 9_007_199_254_740_993,
        "9.223372036854775807E+18": 2**63 - 1,
        "9.223372036854775808E+18": None,
        "1200e-2": 12,
        "1250e-2": None,
        "0.007e3": 7,
        "0e5": None,
        "-7e0": None,
        "1e400": None,
        "1e99999999999": None,
        '"7e0"': None,
    }
    bodies = (
        VALID_JSON.replace('"customer_id": 1', f'"customer_id": {literal}')
        for literal in expected_ids
    )
    results = collect_tuples(
        validate_events(requests(spark, *bodies)), "request_id", "event.customer_id"
    )
    assert (
        dict(
            zip(expected_ids, (customer_id for _, customer_id in results), strict=True)
        )
        == expected_ids
    )


def test_published_message_preserves_numeric_precision(spark):
    long_numbers = f"{'9' * 42}, 0.{'1' * 50}, {'7' * 1500}"
    numbers = f'[1e400, -2.5E-400, 1.10, "1e5]", "\\" 2e5,", {long_numbers}]'
    body = VALID_JSON.replace("70.5", f'1e400, "1e5,": {numbers}')
    (message,) = collect_rows(
        build_accepted_messages(validate_events(requests(spark, body)))
    )
    expected, actual = (
        json.loads(text, parse_float=Decimal) for text in (body, message["msg_value"])
    )
    assert actual["payload"] == expected["payload"]

    malformed_bodies = [
        VALID_JSON.replace("70.5", text)
        for text in ("01e5", "1.e5", "+1e5", "1e5.0", "{1e5: 2}")
    ]
    assert (
        collect_tuples(validate_events(requests(spark, *malformed_bodies)), "errors")
        == [(["body"],)] * 5
    )


def test_timestamps_outside_four_digit_utc_years_round_trip(spark):
    timestamps = [
        "9999-12-31T23:59:59.999999-23:59",
        "0001-01-01T00:00+01:00",
        "0001-01-01T00:00Z",
    ]
    validated_df = validate_events(
        requests(spark, *(as_json(EVENT, event_time=t) for t in timestamps))
    )
    decoded_df = decode_headers(build_accepted_messages(validated_df))
    assert collect_tuples(
        decoded_df.selectExpr("msg_offset", "unix_micros(event_time)")
    ) == [
        (0, 253_402_300_799_999_999 + 86_340_000_000),
        (1, -62_135_596_800_000_000 - 3_600_000_000),
        (2, -62_135_596_800_000_000),
    ]


def test_missing_fields_are_reported_only_when_customer_is_an_object(spark):
    customer = {"internet_service": None, "Tenure_Months": 1}
    incomplete_body = as_json(EVENT, event_id="bad", customer=customer)
    other_bodies = (
        VALID_JSON,
        as_json(EVENT, customer=[]),
        as_json(EVENT, customer=None),
        incomplete_body[:-1],
        None,
    )
    missing_fields = ["contract_type", "payment_method", "tenure_months"]
    assert collect_tuples(
        find_missing_customer_fields(requests(spark, incomplete_body, *other_bodies))
    ) == [(0, missing_fields, f"Missing customer fields: {missing_fields}")]
