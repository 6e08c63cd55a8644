"""Builders for small synthetic events, messages and tables used in tests."""

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tariffloom import schemas

START = datetime(2026, 1, 1, tzinfo=UTC)

TABLE_SCHEMAS = {
    "event_history": schemas.HISTORY,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "ingest_requests": schemas.REQUEST_SCHEMA,
    "raw_activity": schemas.ACTIVITY_SCHEMA,
    "subscriber_master": schemas.CUSTOMER_SHEET_SCHEMA,
    "stored_ledger": schemas.LEDGER_SCHEMA,
    "stored_operations": schemas.SUMMARY_SCHEMA,
    "stored_alerts": schemas.ALERT_SCHEMA,
    "stored_scores": schemas.SCORE_SCHEMA,
    "segment_centres": schemas.CENTROID_SCHEMA,
}

CUSTOMER_SNAPSHOT = {
    "contract_type": "Month",
    "internet_service": "DSL",
    "payment_method": "Card",
    "tenure_months": 12,
}


def at(**offset: float) -> datetime:
    """Return ``START`` plus an offset given as ``timedelta`` keyword arguments."""
    return START + timedelta(**offset)


def event_id(number: int) -> str:
    """Return a deterministic event UUID for ``number``."""
    return str(uuid.UUID(int=number))


def delivery(
    seq: int,
    event_type: str = "usage",
    customer_id: int = 1,
    time: datetime | None = None,
    replays: int | None = None,
    archived_at: datetime | None = None,
    customer: Mapping | None = None,
    **payload,
) -> dict:
    """Build an event history row. ``replays`` is the ``seq`` of the delivery whose id it reuses."""
    time = time or at(minutes=seq)
    return {
        "seq": seq,
        "event_id": event_id(seq if replays is None else replays),
        "event_time": time,
        "event_type": event_type,
        "customer_id": customer_id,
        "customer": CUSTOMER_SNAPSHOT | dict(customer or {}),
        "payload": dict.fromkeys(schemas.PAYLOAD_SCHEMA.names) | payload,
        "archived_at": archived_at or time,
    }


def envelope(event: Mapping) -> dict:
    """Extract an event's six envelope fields."""
    return {name: event[name] for name in schemas.ENVELOPE_SCHEMA.names}


def as_json(event: Mapping, without: str = "", **changes) -> str:
    """Serialise an event as a producer would, overriding top-level fields with ``changes``."""
    payload = {
        name: value for name, value in event["payload"].items() if value is not None
    }
    body = envelope(event) | {
        "event_time": event["event_time"].isoformat(),
        "payload": payload,
    }
    return json.dumps(
        {name: value for name, value in (body | changes).items() if name != without}
    )


def message(
    offset: int, value: str | None, partition: int = 0, key: str | None = "1"
) -> dict:
    """Build a topic message row."""
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_key": key,
        "msg_value": value,
    }


def request(number: int, body: str | None) -> dict:
    """Build an unvalidated ingest request row."""
    return {"request_id": number, "received_at": at(minutes=7 * number), "body": body}


def frame(
    spark: SparkSession, rows: Sequence[dict], schema=schemas.HISTORY
) -> DataFrame:
    """Create a DataFrame from rows, using the event history schema by default."""
    return spark.createDataFrame(_to_arrow(rows, schema), schema)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_stream_file(
    source_dir: str, rows: Sequence[dict], schema: StructType
) -> None:
    """Atomically add a Parquet file to a streaming source directory."""
    source_path = Path(source_dir)
    source_path.mkdir(exist_ok=True)
    name = f"{len(list(source_path.iterdir())):04d}.parquet"
    pq.write_table(_to_arrow(rows, schema), source_path / f".{name}")
    (source_path / f".{name}").rename(source_path / name)


def split_into_chunks(
    rows: Sequence[dict], num_chunks: int = 3
) -> list[Sequence[dict]]:
    """Split rows into chunks of roughly equal size, preserving order."""
    return [
        rows[len(rows) * n // num_chunks : len(rows) * (n + 1) // num_chunks]
        for n in range(num_chunks)
    ]


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def _to_arrow(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
