"""Command-line interface: one subcommand per deployed job, plus ``query`` for reports.

Each subcommand is a registered function whose parameters become CLI options. Parameters without
a default are required.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from tariffloom import queries, schemas
from tariffloom.functions.instants import as_instant
from tariffloom.models.segmenter import SEED, DEFAULT_NUM_SEGMENTS, load_model
from tariffloom.operators.insights import TOTALS_FIELDS
from tariffloom.operators.messages import TOPIC_PARTITIONS
from tariffloom.plans import archive as compaction
from tariffloom.plans import ingest as intake
from tariffloom.plans import maintenance, operations, retention, risk, segmentation
from tariffloom.plans.dashboard import build_dashboard
from tariffloom.plans.insights import (
    InsightTargets,
    load_daily_totals,
    publish_insights,
)
from tariffloom.queries.data import DataFolder
from tariffloom.session import build_session
from tariffloom.sources import tables
from tariffloom.sources.database import Database
from tariffloom.sources.jdbc import open_database
from tariffloom.sources.lake import open_archive
from tariffloom.sources.state import Table, TableSet
from tariffloom.sources.topic import open_topic
from tariffloom.streaming import activity as live_activity
from tariffloom.streaming import segments as live_segments
from tariffloom.streaming.archive import (
    RECORDS_PER_FILE,
    archive_events,
    sink_raw_events,
)
from tariffloom.streaming.dedup import stream_dedup, stream_dedup_within_watermark
from tariffloom.streaming.ingest import publish_requests, monitor_ingest_quality
from tariffloom.streaming.insights import REFRESH_SECONDS, InsightRefresher
from tariffloom.streaming.operations import recover_operations, run_operations
from tariffloom.streaming.platform import Platform
from tariffloom.streaming.runner import await_all

# Credentials come from the environment because command-line arguments are visible to other users.
_DATABASE_ENV_VARS = {
    "user": "TARIFFLOOM_DB_USER",
    "password": "TARIFFLOOM_DB_PASSWORD",
    "driver": "TARIFFLOOM_DB_DRIVER",
}

# Maps each option name to its type converter and help text.
_OPTIONS = {
    "activity": (str, "Parquet table of activity without envelopes"),
    "as_of": (
        as_instant,
        "ISO-8601 date and time; the model learns only from earlier events",
    ),
    "checkpoint": (str, "folder in which the stream keeps its progress"),
    "cutoff": (
        as_instant,
        "ISO-8601 date and time that separates old events from new ones",
    ),
    "data": (str, "folder of input tables, each called <name>.parquet"),
    "database": (str, "a jdbc: URL, or the name of a database in Spark's catalog"),
    "files_per_batch": (
        int,
        "most input files in one micro-batch, to work off a backlog in steps",
    ),
    "first_day": (
        date.fromisoformat,
        "leave the event days before this date as they are",
    ),
    "history": (
        open_archive,
        "the event archive: PATH, or PATH?format=json&quarantine=FOLDER",
    ),
    "hours": (float, "how long an event id is remembered"),
    "interval": (
        float,
        "seconds between micro-batches; without it, stop once caught up",
    ),
    "messages_per_commit": (int, "most topic messages that one commit covers"),
    "model": (str, "folder of the saved segmenter"),
    "most": (int, "largest number of segments to try"),
    "name": (str, "the query to run; the README lists them"),
    "now": (as_instant, "ISO-8601 time to stamp on the run instead of the clock's"),
    "parameters": (str, "the query's own, as in report_date=2026-11-01&n=20"),
    "partitions": (int, "partitions of the topic"),
    "quarantine": (str, "folder for the rows that cannot be used"),
    "records_per_file": (int, "most messages in one archive file"),
    "refresh": (int, "seconds between refreshes, from 30 to 86,400"),
    "requests": (str, "Parquet table of raw requests"),
    "scaled": (bool, "fit on rescaled features"),
    "seed": (int, "random seed of the fit"),
    "segments": (int, "number of segments"),
    "sheet": (str, "the customer master: a Parquet table or a CSV export"),
    "state": (
        str,
        "folder of maintained tables, such as the ledger, summaries and alerts",
    ),
    "stored_alerts": (str, "Parquet table of alerts to start from"),
    "stored_ledger": (str, "Parquet table of applied ids to start from"),
    "stored_scores": (str, "Parquet table of scores to start from"),
    "stored_summaries": (str, "Parquet table of summaries to start from"),
    "table": (str, "name of the SQL table"),
    "target": (str, "folder to write to"),
    "topic": (
        open_topic,
        "kafka://host:port/name?option=value, or FOLDER?maxFilesPerTrigger=N",
    ),
    "until_caught_up": (bool, "stop once everything so far is published"),
}

_COMMANDS: dict[str, Callable[..., None]] = {}


def _command(job: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS[job.__name__.replace("_", "-")] = job
    return job


def _connect_database(spark: SparkSession, address: str | None) -> Database | None:
    if address is None:
        return None
    options = {key: os.getenv(env_var) for key, env_var in _DATABASE_ENV_VARS.items()}
    return open_database(
        spark, address, **{key: value for key, value in options.items() if value}
    )


def _load_initial_state(
    spark: SparkSession, state: str, paths: dict[Table, str | None]
) -> TableSet:
    state_tables = TableSet(spark, state)
    state_tables.create_absent(
        {
            t: tables.read_parquet(spark, path, t.schema)
            for t, path in paths.items()
            if path
        }
    )
    return state_tables


@_command
def load_customers(spark, sheet, target, quarantine):
    """Load the customer master into a dimension table with one row per customer."""
    intake.load_customers(tables.read_customers(spark, sheet), target, quarantine)


@_command
def build_envelopes(spark, activity, sheet, target, quarantine, now=None):
    """Wrap raw activity in JSON event envelopes."""
    df = tables.read_parquet(spark, activity, schemas.ACTIVITY_SCHEMA)
    intake.write_activity_envelopes(
        df, tables.read_customers(spark, sheet), target, quarantine, now
    )


@_command
def ingest(spark, requests, topic, quarantine, partitions=TOPIC_PARTITIONS):
    """Validate a table of requests and publish the accepted events."""
    intake.ingest_requests(
        tables.read_requests(spark, requests), topic, quarantine, partitions
    )


@_command
def ingest_stream(
    spark,
    requests,
    topic,
    quarantine,
    checkpoint,
    partitions=TOPIC_PARTITIONS,
    files_per_batch=None,
    interval=None,
):
    """Validate requests as their files arrive and publish the accepted events."""
    stream_df = tables.stream_requests(spark, requests, files_per_batch)
    await_all(
        publish_requests(stream_df, topic, quarantine, checkpoint, partitions, interval)
    )


@_command
def watch_ingest(spark, requests, target, files_per_batch=None, interval=None):
    """Count accepted and rejected requests per hour as they arrive."""
    stream_df = tables.stream_requests(spark, requests, files_per_batch)
    await_all(monitor_ingest_quality(stream_df, target, interval))


@_command
def archive(
    spark,
    topic,
    target,
    quarantine,
    checkpoint,
    records_per_file=RECORDS_PER_FILE,
    interval=None,
):
    """Archive the topic as JSON partitioned by UTC date."""
    paths = (target, quarantine, checkpoint)
    await_all(archive_events(spark, topic, *paths, records_per_file, interval))


@_command
def sink_raw(spark, topic, database, table, checkpoint, interval=None):
    """Copy every message verbatim into a SQL table."""
    serving_db = _connect_database(spark, database)
    await_all(
        sink_raw_events(topic.stream(spark), serving_db, table, checkpoint, interval)
    )


@_command
def dedup(spark, topic, target, interval=None):
    """Deduplicate the topic into a table with exactly one row per event."""
    await_all(stream_dedup(topic.stream(spark), target, interval))


@_command
def dedup_recent(
    spark, history, target, hours=24.0, files_per_batch=None, interval=None
):
    """Stream the archive to the target, dropping duplicates within the watermark delay."""
    stream_df = history.stream(spark, files_per_batch)
    await_all(
        stream_dedup_within_watermark(
            stream_df, target, timedelta(hours=hours), interval
        )
    )


@_command
def consume(
    spark,
    topic,
    state,
    database=None,
    stored_ledger=None,
    stored_summaries=None,
    stored_alerts=None,
    interval=None,
):
    """Apply each topic event exactly once to the ledger, summaries and alerts."""
    initial_paths = {
        operations.LEDGER: stored_ledger,
        operations.SUMMARIES: stored_summaries,
        operations.ALERTS: stored_alerts,
    }
    _load_initial_state(spark, state, initial_paths)
    serving_db = _connect_database(spark, database)
    await_all(run_operations(topic.stream(spark), state, serving_db, interval=interval))


def _backfill(spark, job, history, state, database) -> None:
    state_tables = TableSet(spark, state)
    job(state_tables, history.read(spark))
    if database:
        operations.sync_serving_tables(state_tables, _connect_database(spark, database))


@_command
def catch_up(spark, history, state, database=None):
    """Apply archived events that are missing from the ledger after an outage."""
    _backfill(spark, operations.catch_up, history, state, database)


@_command
def rebuild_summaries(spark, history, state, database=None):
    """Rebuild the summaries and ledger from the archive, overwriting their contents."""
    _backfill(spark, operations.rebuild_summaries, history, state, database)


@_command
def backfill_alerts(spark, history, state, database=None):
    """Backfill missing alerts for archived failed payments."""
    _backfill(spark, operations.backfill_alerts, history, state, database)


@_command
def resolve_alerts(spark, history, state, database=None):
    """Resolve open alerts for customers who have since paid."""
    _backfill(spark, operations.resolve_alerts, history, state, database)


@_command
def record_new_events(spark, history, state, now=None):
    """Record the first delivery of each archived event not yet in the state directory."""
    operations.record_new_events(TableSet(spark, state), history.read(spark), now)


@_command
def recover(spark, history, topic, state, messages_per_commit, stored_alerts=None):
    """Rebuild lost tables from the archive, then process the topic backlog in bounded commits."""
    _load_initial_state(spark, state, {operations.ALERTS: stored_alerts})
    messages = topic.stream(spark)
    await_all(
        recover_operations(history.read(spark), messages, state, messages_per_commit)
    )


@_command
def serve(spark, state, database):
    """Sync summaries, alerts and the ledger to SQL tables, and read back staff-resolved alerts."""
    serving_tables = (operations.SUMMARIES, operations.ALERTS, operations.LEDGER)
    operations.sync_serving_tables(
        TableSet(spark, state), _connect_database(spark, database), serving_tables
    )


@_command
def merge_batches(spark, state):
    """Compact state tables and list obsolete directories. Run only while no job is writing."""
    print(*maintenance.merge_batches(TableSet(spark, state)), sep="\n")


@_command
def replay(spark, history, topic, partitions=TOPIC_PARTITIONS):
    """Replay the archive to the topic so that consumers can rebuild their state."""
    intake.replay_archive(history.read(spark), topic, partitions)


@_command
def compact(spark, history, target, first_day=None):
    """Compact a JSON archive into Parquet partitioned by event date."""
    compaction.compact_archive(
        spark, history.path, target, first_day, history.quarantine
    )


@_command
def adopt(spark, history, target, quarantine):
    """Incrementally import another tool's date-partitioned archive of raw envelopes."""
    compaction.import_archive(spark, history.path, target, quarantine)


@_command
def erase_departed(spark, data, cutoff, target):
    """Copy tables without customers last archived before a cutoff, and write an audit report."""
    audit_df = retention.purge_inactive_customers(
        DataFolder(spark, data).customer_tables(), target, cutoff
    )
    tables.write_snapshot(audit_df, f"{target}/proof")


@_command
def remove_replays(spark, history, target):
    """Write a deduplicated copy of the archive so that reports can skip deduplication."""
    compaction.remove_replays(history.read(spark), target)


@_command
def insights(spark, history, target, database):
    """Overwrite the event volume, payment failure rate and usage by service tables."""
    targets = InsightTargets(target, _connect_database(spark, database))
    publish_insights(history.read(spark, fields=TOTALS_FIELDS), targets)


@_command
def refresh_insights(
    spark,
    history,
    target,
    database,
    checkpoint,
    refresh=REFRESH_SECONDS,
    files_per_batch=None,
    until_caught_up=False,
):
    """Periodically refresh the three insight tables as new events are archived."""
    targets = InsightTargets(target, _connect_database(spark, database))
    refresher = InsightRefresher(targets, checkpoint, refresh)
    stream_df = history.stream(spark, files_per_batch, TOTALS_FIELDS)
    refresher.run(stream_df, until_caught_up=until_caught_up)


@_command
def daily_totals(spark, history, target):
    """Update the daily insight totals with events archived since the last load."""
    load_daily_totals(spark, history, target)


@_command
def watch_alert_levels(spark, history, target, files_per_batch=None, interval=None):
    """Record every change in each customer's alert level."""
    stream_df = history.stream(spark, files_per_batch)
    await_all(live_activity.watch_alert_levels(stream_df, target, interval))


@_command
def watch_payment_failures(spark, history, target, files_per_batch=None, interval=None):
    """Track the payment failure rate per contract type over sliding one-week windows."""
    stream_df = history.stream(spark, files_per_batch)
    await_all(live_activity.watch_payment_failures(stream_df, target, interval))


@_command
def watch_sessions(spark, history, target, files_per_batch=None, interval=None):
    """Update each customer's usage sessions as events arrive."""
    stream_df = history.stream(spark, files_per_batch)
    await_all(live_activity.watch_sessions(stream_df, target, interval))


@_command
def watch_calls(spark, history, target, files_per_batch=None, interval=None):
    """Join support calls to preceding failed payments."""
    stream_df = history.stream(spark, files_per_batch)
    await_all(live_activity.watch_calls_after_failure(stream_df, target, interval))


@_command
def train(
    spark,
    history,
    model,
    target,
    database=None,
    segments=DEFAULT_NUM_SEGMENTS,
    seed=SEED,
    scaled=False,
):
    """Fit and save the segmentation model, and publish every customer's segment."""
    events = history.read(spark)
    serving_db = _connect_database(spark, database)
    segmentation.train_segments(
        events, model, target, serving_db, segments, seed, scaled
    )


@_command
def score(spark, history, model, cutoff, target, database=None):
    """Score activity after a cutoff with the saved segmentation model."""
    events = history.read(spark, cutoff)
    serving_db = _connect_database(spark, database)
    segmentation.score_new_activity(events, model, cutoff, target, serving_db)


@_command
def merge_scores(spark, history, model, cutoff, state, stored_scores=None, now=None):
    """Upsert scores for activity after a cutoff. Inactive customers keep their existing segment."""
    state_tables = _load_initial_state(
        spark, state, {segmentation.SCORES: stored_scores}
    )
    segmentation.merge_new_scores(
        state_tables, history.read(spark, cutoff), model, cutoff, now
    )


@_command
def choose_segments(
    spark, history, model, most=segmentation.MAX_CANDIDATE_SEGMENTS, seed=SEED
):
    """Tune the number of segments and save the model with the best silhouette score."""
    segmentation.tune_segment_count(history.read(spark), model, most, seed).show()


@_command
def refine(spark, history, model, target):
    """Refit a saved segmentation model on current customers (warm start) and save a new model."""
    segmentation.refine_segments(history.read(spark), model, target).show()


@_command
def score_live(spark, topic, model, target, interval=None):
    """Update customer features and segments as events arrive on the topic."""
    await_all(
        live_segments.score_live(
            spark, topic, load_model(spark, model), target, interval
        )
    )


@_command
def adapt(spark, topic, model, target, interval=None):
    """Update a saved model's centroids from the topic, decaying the weight of older activity."""
    segmenter = load_model(spark, model)
    await_all(
        live_segments.adapt_segments(spark, topic, segmenter, target, interval=interval)
    )


@_command
def payment_risk(spark, history, as_of, target):
    """Train on earlier payments and predict the failure probability of later ones."""
    risk.model_payment_failures(history.read(spark), as_of, target)


@_command
def lapse_risk(spark, history, as_of, target):
    """Train a model to predict each active customer's probability of becoming inactive."""
    risk.model_lapses(history.read(spark), as_of, target)


@_command
def forecast_value(spark, history, as_of, target):
    """Train a model to forecast how much each customer will pay in the next 90 days."""
    risk.forecast_value(history.read(spark), as_of, target)


@_command
def dashboard(spark, database, target):
    """Write the dashboard's headline metrics and panels from the serving tables."""
    build_dashboard(_connect_database(spark, database), target).show(
        truncate=False, vertical=True
    )


@_command
def platform(
    spark, requests, target, database, topic=None, files_per_batch=None, interval=None
):
    """Run the full pipeline, from raw requests to published insights, under one directory."""
    pipeline = Platform(target, _connect_database(spark, database), topic)
    pipeline.run(tables.stream_requests(spark, requests, files_per_batch), interval)
    pipeline.overview().show(truncate=False, vertical=True)


@_command
def query(spark, name, data, parameters="", target=None):
    """Run a query on a directory of tables, and show the result or write it to a new directory."""
    query_params = dict(
        pair.partition("=")[::2] for pair in parameters.split("&") if pair
    )
    result = queries.get_query(name, query_params)(spark, data)
    if target is None:
        result.show(truncate=False)
    else:
        result.write.parquet(target)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        "tariffloom", description="Billing analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for param in list(inspect.signature(job).parameters.values())[1:]:
            arg_type, help_text = _OPTIONS[param.name]
            flag = f"--{param.name.replace('_', '-')}"
            if arg_type is bool:
                subparser.add_argument(flag, action="store_true", help=help_text)
            else:
                required = param.default is param.empty
                subparser.add_argument(
                    flag,
                    type=arg_type,
                    required=required,
                    default=param.default,
                    help=help_text,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tariffloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"tariffloom {name}")
    _COMMANDS[name](spark, **options)
