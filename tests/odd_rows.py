"""A full set of small input tables covering edge cases.

All data is synthetic, and the malformed JSON is intentional. The data is skewed: one customer has a
third of the events and one event ID is replayed many times. Timestamps include ties and fall on
day, session and cutoff boundaries. Amounts include half cents and values that overflow a decimal.
"""

import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal

from tariffloom import schemas
from tests.builders import as_json, delivery, event_id, message, request

HOT_CUSTOMER = 7
CUSTOMERS = (*range(1, 31), 2**40)

_random = random.Random(20_260_101)

_DAYS = [
    datetime(*parts, tzinfo=UTC)
    for parts in [
        (2026, 1, 1),
        (2026, 1, 31),
        (2026, 3, 8, 5),
        (2026, 5, 1),
        (2026, 6, 20),
        (2026, 8, 1),
        (2026, 9, 15, 10),
    ]
]
_TICK = timedelta(microseconds=1)
_TIME_OFFSETS = [timedelta(hours=hours) for hours in (0, 0, 0.5, 1, 72, 168)]
_DELAYS = [timedelta(hours=hours) for hours in (-2, 0, 0, 1, 24, 400)]

_AMOUNTS = [None, 0.0, -5.0, 1e-7, 0.005, 1.005, 2.675, 40.0, 40.0, 70.55, 1.2e7, 1e17]
_STATUSES = ["paid"] * 4 + ["failed"] * 4 + ["Failed", "failed ", "", None]
_PLANS = ["DSL", "DSL", "Fiber", "Fiber", "DSL ", "", None]
_CONTRACTS = ["Month"] * 6 + ["TwoYear", "month", None]
_METHODS = ["Card"] * 6 + ["Bank", "", None]
_REASONS = ["billing", " Billing ", "network", "", None, '回線 "down"\nagain 📶\\']


def _pick(values):
    return _random.choice(values)


def _random_customer_id() -> int:
    return HOT_CUSTOMER if _random.random() < 1 / 3 else _pick(CUSTOMERS)


def _random_timestamp() -> datetime:
    return _pick(_DAYS) + _pick(_TIME_OFFSETS) + _pick([-1, 0, 0, 1]) * _TICK


def _random_payload(event_type: str) -> dict:
    return {
        "usage": {
            "data_gb": _pick(
                [None, -1.5, 0.125, 2.675, 8.0, _random.randrange(900) / 100]
            ),
            "minutes": _pick([None, 0, 30, 2**33]),
        },
        "invoice": {
            "invoice_id": _pick([None, *(f"INV-{number}" for number in range(30))]),
            "amount": _pick(_AMOUNTS[:-2]),
            "status": _pick(["issued", "issued", "failed", None]),
        },
        "payment": {
            "amount": _pick(_AMOUNTS),
            "status": _pick(_STATUSES),
            "method": _pick(_METHODS),
        },
        "support_call": {
            "reason": _pick(_REASONS),
            "resolution_minutes": _pick([None, 3, 9, 45]),
        },
        "plan_change": {"from_plan": _pick(_PLANS), "to_plan": _pick(_PLANS)},
    }.get(event_type, {})


def _make_deliveries(first_seq: int, count: int) -> list[dict]:
    rows = []
    for seq in range(first_seq, first_seq + 3 * count, 3):
        event_type = _pick(
            [*schemas.EVENT_TYPES * 4, *["usage", "payment"] * 3, "Payment"]
        )
        event_time = _random_timestamp()
        row = delivery(
            seq,
            event_type,
            _random_customer_id(),
            event_time,
            archived_at=event_time + _pick(_DELAYS) + _pick([0, 1]) * _TICK,
            customer={
                "contract_type": _pick(_CONTRACTS),
                "internet_service": _pick(["DSL"] * 8 + _PLANS),
                "payment_method": _pick(_METHODS),
                "tenure_months": _pick([None, 0, 12, 71]),
            },
            **_random_payload(_pick([event_type] * 12 + ["payment", "none"])),
        )
        if rows and _random.random() < 0.2:
            original = _pick([rows[0], _pick(rows), _pick(rows)])
            duplicate = original | {"seq": seq, "archived_at": row["archived_at"]}
            row = _pick([duplicate, row | {"event_id": original["event_id"]}])
        rows.append(row)
    return rows


def _serialise_with_noise(event: dict) -> str | None:
    """Serialise the event as JSON, sometimes returning an edge-case or invalid variant."""
    valid_json = as_json(event)
    event_time = event["event_time"]
    edge_cases = [
        as_json(
            event,
            event_time=event_time.astimezone(
                timezone(timedelta(hours=-9.5))
            ).isoformat(),
        ),
        as_json(event, event_time=event_time.replace(tzinfo=None).isoformat(" ")),
        as_json(event, event_id=event["event_id"].upper().replace("-", "")),
        as_json(event, customer_id=str(event["customer_id"])),
        as_json(event, customer_id=float(event["customer_id"])),
        as_json(event, customer={"tenure_months": "12", "a.b": [1]}),
        as_json(event, customer="none"),
        as_json(
            event, payload={"amount": "48.20", "status": "failed", "minutes": 12.5}
        ),
        as_json(
            event, payload={"amount": 40, "status": False, "extra": {"deep": None}}
        ),
        as_json(event, seq="mine", msg_offset=-1, note=None),
        valid_json.replace(", ", ",\r\n\t"),
        '{"event_type": "refund", ' + valid_json[1:],
    ]
    invalid_cases = [
        None,
        "",
        "[]",
        valid_json[:-9],
        valid_json + "}",
        as_json(event, event_time="2026-02-30T10:00:00Z"),
        as_json(event, without="payload", customer_id=0),
        as_json(event, payload="{}", event_id=5),
    ]
    return _pick([valid_json] * 6 + [_pick(edge_cases)] * 3 + [_pick(invalid_cases)])


def _make_messages(events: list[dict]) -> list[dict]:
    rows = []
    offsets = dict.fromkeys(range(3), 2**31 - 20)
    for event in events:
        partition = _pick([event["customer_id"]] * 30 + [0]) % 3
        offsets[partition] += _pick([1, 1, 2])
        key = _pick([str(event["customer_id"])] * 20 + [None, ""])
        rows.append(
            message(offsets[partition], _serialise_with_noise(event), partition, key)
        )
    rows.sort(key=lambda row: (row["msg_offset"], row["msg_partition"]))
    for index in _random.sample(range(1, len(rows)), 25):
        rows.insert(index, _pick(rows[:index]))
    return rows


def _make_activity(events: list[dict]) -> list[dict]:
    rows = [
        {
            "activity_id": event["seq"],
            "event_id": _pick([None, None, event["event_id"]]),
            "event_time": _pick([None, event["event_time"], event["event_time"]]),
            "event_type": _pick([None, *[event["event_type"]] * 8]),
            "customer_id": _pick([None, 999, *[event["customer_id"]] * 8]),
            "payload": _pick([None, *[event["payload"]] * 8]),
        }
        for event in events
    ]
    return rows + rows[:10]


def _rows_from_columns(schema, *columns) -> list[dict]:
    return [
        dict(zip(schema.names, values, strict=True))
        for values in zip(*columns, strict=True)
    ]


def _random_column(count: int, values) -> list:
    return [_pick(values) for _ in range(count)]


# The first three datasets are in arrival order so that tests can stream them in micro-batches.
HISTORY = _make_deliveries(2**32, 600)
_PUBLISHED_EVENTS = HISTORY[-60:] + _make_deliveries(10_000, 200)
MESSAGES = _make_messages(_PUBLISHED_EVENTS)
REQUESTS = [
    request(2 * n, _serialise_with_noise(event))
    for n, event in enumerate(_make_deliveries(20_000, 200))
]

ACTIVITY = _make_activity(_make_deliveries(30_000, 80))
CUSTOMER_SHEET = _rows_from_columns(
    schemas.CUSTOMER_SHEET_SCHEMA,
    range(60),
    _random_column(60, [None, 0, -1, *CUSTOMERS[3:]]),
    _random_column(60, _CONTRACTS),
    _random_column(60, _PLANS),
    _random_column(60, _METHODS),
    _random_column(60, [None, 0, 12, 71]),
    _random_column(60, _AMOUNTS),
)
_APPLIED_IDS = sorted(
    {event["event_id"] for event in HISTORY[5:50] + _PUBLISHED_EVENTS[40:90]}
)
LEDGER = _rows_from_columns(
    schemas.LEDGER_SCHEMA,
    [*_APPLIED_IDS, event_id(1)],
    _random_column(len(_APPLIED_IDS) + 1, _DAYS),
)
SUMMARIES = _rows_from_columns(
    schemas.SUMMARY_SCHEMA,
    [*range(4, 22), 901, 902],
    _random_column(20, [None, *_DAYS]),
    _random_column(20, [None, *schemas.EVENT_TYPES]),
    _random_column(20, _STATUSES),
    _random_column(20, [None, Decimal("12.30")]),
    _random_column(20, [0, 0, 1, 1, 2]),
    _random_column(20, ["normal", "normal", "high", "HIGH"]),
    _random_column(20, [1, 5, 2**33]),
)
_ALERTED_IDS = sorted(
    {event["event_id"] for event in HISTORY[-80:] + _PUBLISHED_EVENTS[80:120]}
)[::2]
ALERTS = [
    {
        "event_id": alerted_id,
        "customer_id": _random_customer_id(),
        "alert_type": "failed_payment",
        "message": "Payment failed: 1.0",
        "created_at": _random_timestamp() + timedelta(days=_pick([0, 0, 9])),
        "resolved": _random.random() < 0.4,
    }
    for alerted_id in _ALERTED_IDS
]
SCORES = _rows_from_columns(
    schemas.SCORE_SCHEMA,
    [*range(10, 29), 903],
    _random_column(20, range(4)),
    _random_column(20, _DAYS[:2]),
)

# Segments 5 and 1 share a centroid to exercise tie-breaking. Segment 9 is too distant to be assigned.
CENTROIDS = _rows_from_columns(
    schemas.CENTROID_SCHEMA,
    [5, 1, 2, 9, 0],
    [25.0, 25.0, 40.0, 1e6, 10.0],
    [30.0, 30.0, 5.0, 1e6, 5.0],
    [2.0, 2.0, 2.0, 1e6, 1.0],
    [10.0, 10.0, 10.0, 1e6, 5.0],
    [1.0, 1.0, 1.0, 1e6, 0.0],
)

TABLES = {
    name: _random.sample(rows, len(rows))
    for name, rows in {
        "event_history": HISTORY,
        "topic_messages": MESSAGES,
        "ingest_requests": REQUESTS,
        "raw_activity": ACTIVITY,
        "subscriber_master": CUSTOMER_SHEET,
        "stored_ledger": LEDGER,
        "stored_operations": SUMMARIES,
        "stored_alerts": ALERTS,
        "stored_scores": SCORES,
        "segment_centres": CENTROIDS,
    }.items()
}
