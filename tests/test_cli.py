"""Tests for the CLI, from argument validation to end-to-end job pipelines."""

import uuid
from pathlib import Path

import pytest

from tariffloom import queries
from tariffloom.cli import main
from tariffloom.schemas import HISTORY, MESSAGE_SCHEMA
from tariffloom.sources.state import TableSet
from tests import odd_rows
from tests.builders import write_stream_file, split_into_chunks
from tests.compare import assert_matches_sql, collect_rows, run_sql, collect_tuples

TABLES = {
    "activity": "raw_activity",
    "history": "event_history",
    "model": "segment_centres",
    "requests": "ingest_requests",
    "sheet": "subscriber_master",
    "topic": "topic_messages",
}


def run(command: str, **options) -> None:
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    main([command, *flags])


def test_jobs_run_end_to_end_from_ingest_to_dashboard(spark, odd_tables, out):
    topic, archive, model = (f"{out}/{name}" for name in ("topic", "archive", "model"))
    requests = f"{odd_tables}/ingest_requests.parquet"
    database = f"serving_{uuid.uuid4().hex}"
    common_options = {"history": f"{out}/compacted", "database": database}

    run("ingest", requests=requests, topic=topic, quarantine=f"{out}/refused")
    run(
        "archive",
        topic=topic,
        target=archive,
        quarantine=f"{out}/bad",
        checkpoint=f"{out}/saved",
    )
    run(
        "sink-raw", topic=topic, database=database, table="raw", checkpoint=f"{out}/raw"
    )
    run(
        "compact",
        history=archive,
        target=common_options["history"],
        first_day="2025-01-01",
    )
    run("consume", topic=topic, state=f"{out}/state", database=database)
    run("catch-up", state=f"{out}/state", **common_options)
    run("insights", target=f"{out}/insights", **common_options)
    run("train", model=model, target=f"{out}/segments", **common_options)
    run(
        "score",
        model=model,
        cutoff="2026-06-01T00:00Z",
        target=f"{out}/latest",
        **common_options,
    )
    run("dashboard", database=database, target=f"{out}/panels")

    (expected,) = run_sql(
        queries.operations.PLATFORM_TOTALS_SQL, odd_tables
    ).to_pylist()
    assert collect_rows(spark.read.parquet(f"{out}/panels/headline")) == [
        {
            "customers": expected["customers"],
            "events": expected["events"],
            "failed_payments": expected["open_alerts"],
            "notices": [],
        }
    ]
    assert spark.table(f"{database}.raw").count() == expected["archived"]
    assert (
        spark.read.parquet(f"{out}/panels/payments").first().payments
        == expected["payments"]
    )
    assert spark.read.parquet(f"{out}/panels/latest_segments").count() == 10


@pytest.mark.parametrize(
    "line",
    [
        "load-customers --sheet={sheet} --target={target} --quarantine={other}",
        "build-envelopes --activity={activity} --sheet={sheet} --target={target}"
        " --quarantine={other}",
        "ingest-stream --requests={requests} --topic={target} --quarantine={other}/refused"
        " --checkpoint={other}/saved --files-per-batch=1",
        "watch-ingest --requests={requests} --target={target}",
        "dedup --topic={topic} --target={target}",
        "dedup-recent --history={history} --target={target} --hours=2",
        "rebuild-summaries --history={history} --state={target}",
        "record-new-events --history={history}?format=parquet --state={target}",
        "recover --history={history} --topic={topic} --state={target} --messages-per-commit=200",
        "erase-departed --data={data} --cutoff=2026-09-01T00:00Z --target={target}",
        "merge-scores --history={history} --model={model} --cutoff=2026-08-01T00:00Z"
        " --state={target}",
        "forecast-value --history={history} --as-of=2026-08-01T00:00Z --target={target}",
        "replay --history={history} --topic={target} --partitions=12",
        "refresh-insights --history={history} --target={target} --database=refreshed"
        " --checkpoint={other} --until-caught-up",
        "remove-replays --history={history} --target={target}",
        "daily-totals --history={history} --target={target}",
        "watch-alert-levels --history={history} --target={target}",
        "watch-payment-failures --history={history} --target={target}",
        "watch-sessions --history={history} --target={target}",
        "watch-calls --history={history} --target={target}",
        "choose-segments --history={history} --model={target} --most=3",
        "refine --history={history} --model={model} --target={target}",
        "score-live --topic={topic} --model={model} --target={target}",
        "adapt --topic={topic} --model={model} --target={target}",
        "payment-risk --history={history} --as-of=2026-08-01T00:00Z --target={target}",
        "lapse-risk --history={history} --as-of=2026-08-01T00:00Z --target={target}",
        "platform --requests={requests} --target={target} --database=whole_platform",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_output_to_target(spark, odd_tables, out, line):
    paths = {alias: f"{odd_tables}/{name}.parquet" for alias, name in TABLES.items()}
    paths |= {"target": f"{out}/target", "other": f"{out}/other", "data": odd_tables}
    main([arg.format(**paths) for arg in line.split()])
    assert any(Path(paths["target"]).rglob("part-*"))


def test_query_command_runs_named_query(spark, odd_tables, out):
    run("query", name="payment_report", data=odd_tables, target=f"{out}/report")
    report_df = spark.read.parquet(f"{out}/report")
    assert_matches_sql(report_df, queries.insights.PAYMENT_REPORT_SQL, odd_tables)


def test_alerts_are_backfilled_resolved_merged_and_served(spark, odd_tables, out):
    history = f"{odd_tables}/event_history.parquet"
    database = f"serving_{uuid.uuid4().hex}"
    run("backfill-alerts", history=history, state=out, database=database)
    run("resolve-alerts", history=history, state=out)
    run("merge-batches", state=out)
    run("serve", state=out, database=database)
    assert collect_tuples(
        spark.table(f"{database}.billing_alerts").select("resolved").distinct()
    ) == [
        (False,),
        (True,),
    ]


@pytest.mark.parametrize(
    ("line", "rows", "schema"),
    [
        (
            "consume --topic={source}?maxFilesPerTrigger=1 --state={target}",
            "MESSAGES",
            MESSAGE_SCHEMA,
        ),
        (
            "watch-sessions --history={source} --files-per-batch=1 --target={target}",
            "HISTORY",
            HISTORY,
        ),
    ],
    ids=["topic", "archive"],
)
def test_backlog_is_processed_in_micro_batches(spark, out, line, rows, schema):
    for chunk in split_into_chunks(getattr(odd_rows, rows)):
        write_stream_file(f"{out}/source", chunk, schema)
    main(line.format(source=f"{out}/source", target=f"{out}/target").split())
    assert TableSet(spark, f"{out}/target").marks["batch"] == 2


def test_query_command_accepts_report_date_parameter(spark, odd_tables, out):
    options = {
        "name": "open_alert_aging",
        "data": odd_tables,
        "target": f"{out}/report",
    }
    run("query", parameters="report_date=2030-01-01", **options)
    assert set(collect_tuples(spark.read.parquet(f"{out}/report"), "age_band")) == {
        ("91+",)
    }
    with pytest.raises(ValueError, match="report_date"):
        run("query", parameters="date=2030-01-01", **options)


def test_unknown_query_error_lists_valid_names():
    with pytest.raises(ValueError, match="payment_report"):
        queries.get_query("payment_reports")


@pytest.mark.parametrize(
    "cutoff", [{}, {"cutoff": "2026-09-15"}], ids=["absent", "no time"]
)
def test_score_command_requires_valid_cutoff(cutoff, capsys):
    with pytest.raises(SystemExit):
        run("score", history="events", model="model", target="scores", **cutoff)
    assert "--cutoff" in capsys.readouterr().err.splitlines()[-1]


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in queries.get_queries() if f"`{name}`" not in readme] == []
