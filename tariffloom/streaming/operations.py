"""Streaming consumer and disaster recovery for the operational tables."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tariffloom.functions.instants import run_timestamp
from tariffloom.operators.alerts import find_new_alerts
from tariffloom.operators.deliveries import (
    build_dedup_candidates,
    failed_payments,
    build_ledger_entries,
    filter_unprocessed_events,
)
from tariffloom.operators.messages import (
    ARRIVAL_ORDER,
    get_readable_events,
    get_unreadable_messages,
    parse_envelope,
    clear_readable_raw_values,
)
from tariffloom.operators.operations import (
    OPERATIONAL_PAYLOAD_SCHEMA,
    merge_customer_summaries,
    build_customer_summaries,
)
from tariffloom.operators.running import row_number, add_window_measures
from tariffloom.plans.maintenance import compact_if_due
from tariffloom.plans.operations import (
    ALERTS,
    LEDGER,
    SUMMARIES,
    catch_up,
    claim_ledger,
    sync_serving_tables,
)
from tariffloom.schemas import BOOLEAN, INT, LONG, MESSAGE_SCHEMA, STRING, build_schema
from tariffloom.session import materialize, create_empty_df, scratch_folder
from tariffloom.sources import files
from tariffloom.sources.database import Database
from tariffloom.sources.state import Table, TableSet
from tariffloom.sources.tables import stream_files, write_snapshot
from tariffloom.streaming.dedup import (
    PROCESSED_OFFSETS,
    deduplicate_claims,
    filter_new_messages,
    build_offset_bitmaps,
)
from tariffloom.streaming.runner import for_each_batch

QUARANTINE = Table("unreadable_messages", MESSAGE_SCHEMA, key=ARRIVAL_ORDER)
RECOVERY_COMMITS = Table(
    "recovery_commits",
    build_schema(
        commit=LONG,
        msg_partition=INT,
        first_offset=LONG,
        last_offset=LONG,
        messages=LONG,
    ),
)

_KNOWN_ID_SCHEMA = build_schema(event_id=STRING, applied=BOOLEAN)


def run_operations(
    messages: DataFrame,
    target: str,
    serving_db: Database | None = None,
    alerts_only: bool = False,
    interval: float | None = None,
) -> StreamingQuery:
    """Apply each streamed event exactly once to the ledger, alerts and customer summaries.

    All tables under ``target``, including the quarantine, are updated in one commit per batch.
    Applied IDs are tracked in streaming state, so a batch appends to the ledger without reading
    it. On startup, IDs applied by other jobs since the last sync are loaded into the state. If the
    checkpoint is lost, the whole ledger is loaded, so replaying the topic does not double-count.
    ``serving_db`` is synced after each batch.
    """
    spark, checkpoint = messages.sparkSession, f"{target}/_checkpoint"
    state = TableSet(spark, target)
    marks = claim_ledger(state, ALERTS if alerts_only else SUMMARIES)
    if serving_db is not None and serving_db.has_table(ALERTS.name):
        sync_serving_tables(state, serving_db)

    is_resuming = files.exists(spark, f"{checkpoint}/offsets")
    if not is_resuming and "batch" in state.marks:
        state.commit({}, {"batch": -1, "told_version": 0})
    unsynced_ids = _read_known_ids(state, state.marks.get("told_version", 0))
    if not (is_resuming and unsynced_ids.isEmpty()):
        unsynced_ids.write.mode("append").parquet(f"{checkpoint}/known_ids")
    decoded = _decode_for_operations(messages)
    stream = _filter_unapplied(
        decoded, stream_files(spark, f"{checkpoint}/known_ids", _KNOWN_ID_SCHEMA)
    )

    # An interrupted batch is replayed with its original input, which lacks the newly synced IDs.
    pending_ids = (
        unsynced_ids if is_resuming else create_empty_df(spark, _KNOWN_ID_SCHEMA)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal pending_ids
        rows = materialize(
            batch.join(pending_ids.filter("applied"), "event_id", "left_anti")
        )
        state = TableSet(spark, target)
        if batch_id > state.marks.get("batch", -1):
            events = get_readable_events(rows)
            changes = {
                QUARANTINE: get_unreadable_messages(rows),
                LEDGER: build_ledger_entries(events, run_timestamp(None)),
                ALERTS: find_new_alerts(
                    events.filter(~F.col("has_alert")), pending_ids
                ),
            }
            if not alerts_only:
                changes[SUMMARIES] = _summaries(state, events)
            state.commit(
                changes, marks | {"batch": batch_id, "told_version": state.version + 1}
            )
        pending_ids = create_empty_df(spark, _KNOWN_ID_SCHEMA)
        if serving_db is not None:
            sync_serving_tables(state, serving_db)
        compact_if_due(state)

    return for_each_batch(stream, process_batch, checkpoint, interval)


def recover_operations(
    history: DataFrame, messages: DataFrame, target: str, messages_per_commit: int
) -> StreamingQuery:
    """Rebuild lost tables from the archive, then replay the whole topic in size-limited commits.

    An event in both sources is applied once, using the archived copy, and existing alerts keep
    their flags. Each commit records its offset ranges in ``RECOVERY_COMMITS``, and an interrupted
    run resumes after the last commit.
    """
    if messages_per_commit < 1:
        raise ValueError("A commit must cover at least one message.")
    spark = messages.sparkSession
    catch_up(TableSet(spark, target), history)

    def process_backlog(batch: DataFrame, _: int) -> None:
        state = TableSet(spark, target)
        numbered = add_window_measures(
            filter_new_messages(state, batch), [], ARRIVAL_ORDER, step=row_number()
        )
        decoded = _decode_for_operations(
            numbered.withColumn("step", F.ceil(F.col("step") / messages_per_commit))
        )
        with scratch_folder(spark, "backlog") as staging_dir:
            backlog = write_snapshot(decoded, f"{staging_dir}/messages", ["step"])
            readable = get_readable_events(backlog)
            unprocessed = filter_unprocessed_events(
                readable, state.read(LEDGER), ARRIVAL_ORDER
            )
            events = write_snapshot(unprocessed, f"{staging_dir}/events", ["step"])
            for step in range(math.ceil(backlog.count() / messages_per_commit)):
                step_filter = F.col("step") == step + 1
                _commit_step(
                    state, backlog.filter(step_filter), events.filter(step_filter)
                )

    return for_each_batch(
        messages, process_backlog, f"{target}/_recovery", interval=None
    )


def _commit_step(state: TableSet, decoded: DataFrame, events: DataFrame) -> None:
    commit_id = state.marks.get("recovery_commits", 0) + 1
    offset_ranges = decoded.groupBy(
        F.lit(commit_id).alias("commit"), "msg_partition"
    ).agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("messages"),
    )
    changes = {
        LEDGER: build_ledger_entries(events, run_timestamp(None)),
        SUMMARIES: _summaries(state, events),
        ALERTS: find_new_alerts(events, state.lookup(ALERTS, failed_payments(events))),
        QUARANTINE: get_unreadable_messages(decoded),
        PROCESSED_OFFSETS: build_offset_bitmaps(decoded),
        RECOVERY_COMMITS: offset_ranges,
    }
    state.commit(changes, {"recovery_commits": commit_id})
    compact_if_due(state)


def _decode_for_operations(messages: DataFrame) -> DataFrame:
    """Parse only the fields that operations need, keeping the raw text of unreadable messages."""
    parsed = parse_envelope(
        messages,
        "msg_value",
        customer=build_schema(),
        payload=OPERATIONAL_PAYLOAD_SCHEMA,
    )
    return clear_readable_raw_values(parsed).drop("customer")


def _summaries(state: TableSet, events: DataFrame) -> DataFrame:
    batch_summaries = build_customer_summaries(events, ARRIVAL_ORDER)
    return merge_customer_summaries(state.lookup(SUMMARIES, events), batch_summaries)


def _read_known_ids(state: TableSet, since_version: int) -> DataFrame:
    """Return IDs written to the ledger (flagged ``applied``) or alerts after ``since_version``."""
    applied_ids = state.changes_since(LEDGER, since_version).select(
        "event_id", F.lit(True).alias("applied")
    )
    return applied_ids.union(
        state.changes_since(ALERTS, since_version).select("event_id", F.lit(False))
    )


def _filter_unapplied(decoded: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return a stream of the first message for each unapplied ID, plus unreadable messages."""
    offset_key = F.concat_ws(" ", F.lit("at"), *ARRIVAL_ORDER)
    dedup_key = F.coalesce(F.concat(F.lit("id "), "event_id"), offset_key).alias(
        "event_id"
    )
    keyed_messages = decoded.select(
        dedup_key, F.struct("*").alias("message"), *ARRIVAL_ORDER
    )
    candidates = build_dedup_candidates(
        keyed_messages, ["message"], None, ARRIVAL_ORDER
    )
    metadata = known_ids.withColumn("event_id", F.concat(F.lit("id "), "event_id"))
    deduplicated = deduplicate_claims(
        candidates, metadata, F.max("applied").alias("applied")
    )
    is_unapplied = ~F.col("applied").eqNullSafe(True)
    has_alert = F.col("applied").isNotNull().alias("has_alert")
    return deduplicated.filter(is_unapplied).select("event.message.*", has_alert)
