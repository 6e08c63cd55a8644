"""Batch job that builds the operations dashboard datasets from serving tables only."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffloom.operators import dashboard
from tariffloom.plans.insights import FAILURE_RATE, USAGE, VOLUME
from tariffloom.plans.operations import ALERTS, SUMMARIES
from tariffloom.plans.segmentation import SCORES
from tariffloom.session import run_concurrently, create_empty_df
from tariffloom.sources.database import Database
from tariffloom.sources.state import Table
from tariffloom.sources.tables import write_snapshot

_TABLES_BY_NOTICE = {
    "The consumer has not created these tables yet": (SUMMARIES, ALERTS),
    "These analytics have not been published yet": (
        SCORES,
        VOLUME,
        FAILURE_RATE,
        USAGE,
    ),
}


def build_dashboard(
    serving_db: Database, target: str, row_limit: int = dashboard.PANEL_ROWS
) -> DataFrame:
    """Write the headline metrics and the six panels under ``target``; return a one-row summary.

    A missing table yields metrics of 0 and an empty panel, and is listed in the headline's
    ``notices``. The other panels are not affected.
    """
    table_dfs, notices = _read_serving_tables(serving_db)
    metrics = dashboard.overview_metrics(table_dfs[SUMMARIES], table_dfs[ALERTS])
    datasets = {
        "headline": metrics.withColumn("notices", F.lit(notices).cast("array<string>")),
        "recent_customers": dashboard.recent_customers(table_dfs[SUMMARIES], row_limit),
        "recent_alerts": dashboard.recent_alerts(table_dfs[ALERTS], row_limit),
        "latest_segments": dashboard.latest_segments(table_dfs[SCORES], row_limit),
        "event_volume": dashboard.event_volume_report(table_dfs[VOLUME]),
        "usage": dashboard.usage_report(table_dfs[USAGE]),
        "payments": dashboard.payment_report(table_dfs[FAILURE_RATE]),
    }
    write_tasks = [
        partial(write_snapshot, df, f"{target}/{name}") for name, df in datasets.items()
    ]
    snapshots = dict(
        zip(datasets, run_concurrently(serving_db.spark, write_tasks), strict=True)
    )
    return dashboard.combine_single_row_results(
        snapshots["headline"].drop("notices"),
        dashboard.collect_panel_column(
            snapshots["recent_customers"], "customer_id", "recent_customers"
        ),
        dashboard.collect_panel_column(
            snapshots["recent_alerts"], "event_id", "recent_alerts"
        ),
        dashboard.collect_panel_column(
            snapshots["latest_segments"], "customer_id", "latest_scored"
        ),
        dashboard.collect_panel_column(
            snapshots["event_volume"], "event_type", "event_types"
        ),
        dashboard.collect_panel_column(
            snapshots["usage"], "internet_service", "services"
        ),
        table_dfs[FAILURE_RATE].select("failure_rate"),
    ).fillna(0.0, ["failure_rate"])


def _read_serving_tables(
    serving_db: Database,
) -> tuple[dict[Table, DataFrame], list[str]]:
    """Return a DataFrame per dashboard table (empty if missing) and notices for missing tables."""
    table_dfs, notices = {}, []
    for notice, tables in _TABLES_BY_NOTICE.items():
        missing_tables = []
        for table in tables:
            if serving_db.has_table(table.name):
                table_dfs[table] = serving_db.read_table(table.name)
            else:
                table_dfs[table] = create_empty_df(serving_db.spark, table.schema)
                missing_tables.append(table.name)
        if missing_tables:
            notices.append(f"{notice}: {', '.join(missing_tables)}.")
    return table_dfs, notices
