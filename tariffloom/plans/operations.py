"""Maintain the operational tables: the processed-event ledger, customer summaries and alerts.

The streaming consumer and these backfills share the same :class:`TableSet`. The ledger records
which events have been processed and is committed atomically with the table they are applied to.
These jobs can therefore be rerun, or run after one another, without double-counting events.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom import schemas
from tariffloom.functions.events import is_failed_payment
from tariffloom.functions.instants import run_timestamp
from tariffloom.operators.alerts import (
    find_new_alerts,
    open_alerts,
    resolve_recovered_alerts,
)
from tariffloom.operators.deliveries import (
    ARCHIVE_ORDER,
    deduplicate_deliveries,
    build_ledger_entries,
    filter_unprocessed_events,
)
from tariffloom.operators.operations import (
    merge_customer_summaries,
    build_customer_summaries,
    select_operational_fields,
)
from tariffloom.session import materialize
from tariffloom.sources.database import Database
from tariffloom.sources.state import Table, TableSet

LEDGER = Table("processed_events", schemas.LEDGER_SCHEMA)
SUMMARIES = Table("customer_operations", schemas.SUMMARY_SCHEMA, key=("customer_id",))
ALERTS = Table("billing_alerts", schemas.ALERT_SCHEMA, key=("event_id",))
RESOLUTIONS = Table(
    "alert_resolutions",
    schemas.build_schema(
        event_id=schemas.STRING,
        resolved_by=schemas.STRING,
        resolved_at=schemas.TIMESTAMP,
    ),
)
NEW_EVENTS = Table("new_events", schemas.HISTORY)


def claim_ledger(state: TableSet, target_table: Table) -> dict[str, str]:
    """Return the commit metadata that records ``target_table`` as the owner of the ledger.

    Raises ``ValueError`` if another table owns it. Two independently loaded tables cannot share a
    ledger, because each would skip the events processed for the other.
    """
    default_owner = SUMMARIES if SUMMARIES in state.batches else target_table
    if (owner := state.marks.get("ledger_of", default_owner.name)) != target_table.name:
        raise ValueError(
            f"The ledger under {state.root} belongs to {owner}; use another folder."
        )
    return {"ledger_of": target_table.name}


def catch_up(
    state: TableSet, history: DataFrame, now: str | datetime | None = None
) -> None:
    """Apply unprocessed archived events to the summaries, alerts and ledger in one commit."""
    marks = claim_ledger(state, SUMMARIES)
    deliveries = select_operational_fields(history, *ARCHIVE_ORDER)
    events = materialize(filter_unprocessed_events(deliveries, state.read(LEDGER)))
    changes = {
        LEDGER: build_ledger_entries(events, run_timestamp(now)),
        SUMMARIES: merge_customer_summaries(
            state.read(SUMMARIES), build_customer_summaries(events)
        ),
        ALERTS: find_new_alerts(events, state.read(ALERTS)),
    }
    state.commit(changes, marks)


def record_new_events(
    state: TableSet, history: DataFrame, now: str | datetime | None = None
) -> None:
    """Append each unprocessed event's first delivery in full and record its id in the ledger."""
    marks = claim_ledger(state, NEW_EVENTS)
    events = materialize(filter_unprocessed_events(history, state.read(LEDGER)))
    state.commit(
        {NEW_EVENTS: events, LEDGER: build_ledger_entries(events, run_timestamp(now))},
        marks,
    )


def rebuild_summaries(
    state: TableSet, history: DataFrame, now: str | datetime | None = None
) -> None:
    """Rebuild the summaries and ledger from the archive alone, overwriting both."""
    events = materialize(
        deduplicate_deliveries(select_operational_fields(history, *ARCHIVE_ORDER))
    )
    ledger_entries = build_ledger_entries(events, run_timestamp(now))
    changes = {SUMMARIES: build_customer_summaries(events), LEDGER: ledger_entries}
    state.commit(changes, claim_ledger(state, SUMMARIES), replace=changes)


def backfill_alerts(state: TableSet, history: DataFrame) -> None:
    """Create missing alerts for archived failed payments, regardless of the ledger."""
    deliveries = select_operational_fields(history, *ARCHIVE_ORDER)
    failed_payments = deduplicate_deliveries(deliveries, where=is_failed_payment())
    state.commit({ALERTS: find_new_alerts(failed_payments, state.read(ALERTS))})


def resolve_alerts(state: TableSet, history: DataFrame) -> None:
    """Resolve open alerts for customers who have since paid, and record the resolving payment."""
    resolved_alerts = materialize(resolve_recovered_alerts(state.read(ALERTS), history))
    state.commit({ALERTS: resolved_alerts, RESOLUTIONS: resolved_alerts})


def sync_serving_tables(
    state: TableSet, serving_db: Database, tables: Sequence[Table] = (SUMMARIES, ALERTS)
) -> None:
    """Sync ``tables`` to the serving database, and sync alerts resolved there back to ``state``.

    Only rows changed since the last sync are sent, as absolute values by key, so an interrupted
    sync is safe to retry. Manually resolved alerts are never reopened.
    """
    marks = {}
    for table in tables:
        version_key = f"served_{table.name}"
        table_exists = serving_db.has_table(table.name)
        changed_rows = state.changes_since(
            table, state.marks.get(version_key, 0) if table_exists else 0
        )
        if not (table_exists and changed_rows.isEmpty()):
            _sync_serving_table(changed_rows, table, serving_db)
            marks[version_key] = state.version + 1

    state_updates = {}
    if ALERTS in tables:
        resolved_ids = (
            serving_db.read_table(ALERTS.name).filter("resolved").select("event_id")
        )
        manually_resolved = open_alerts(state.read(ALERTS)).join(
            resolved_ids, "event_id", "left_semi"
        )
        state_updates[ALERTS] = manually_resolved.withColumn("resolved", F.lit(True))
    state.commit(state_updates, marks)


def _sync_serving_table(
    changed_rows: DataFrame, table: Table, serving_db: Database
) -> None:
    if table == SUMMARIES:
        serving_db.upsert_table(changed_rows, table.name, table.key)
        return
    serving_db.insert_absent(changed_rows, table.name, ["event_id"])
    if (
        table == ALERTS
        and not (resolved_alerts := changed_rows.filter("resolved")).isEmpty()
    ):
        unsynced_alerts = resolved_alerts.join(
            open_alerts(serving_db.read_table(table.name)), "event_id", "left_semi"
        )
        serving_db.upsert_table(unsynced_alerts, table.name, table.key)
