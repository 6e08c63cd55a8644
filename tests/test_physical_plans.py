"""Test physical plan properties that determine whether a query scales to a large cluster."""

import re

import pytest

from tariffloom.operators.messages import decode_events
from tariffloom.operators.validation import build_accepted_messages, validate_events
from tariffloom.plans.archive import remove_replays
from tariffloom.queries import archive, billing, insights, segments
from tariffloom.queries.data import DataFolder
from tests.compare import assert_matches_sql
from tests.sessions import changed_settings


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield capture_plan


def get_scanned_fields(plan: str) -> set[str]:
    """Return the names of all fields read by the plan's file scans."""
    return set(
        re.findall(r"(\w+):(?!struct)", "".join(re.findall(r"ReadSchema: (.*)", plan)))
    )


def test_cutoff_filter_is_pushed_down(spark, sample_tables, plan_of):
    plan = plan_of(archive.events_after_cutoff(spark, sample_tables))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(event_time", plan)
    assert "Exchange" not in plan


def test_failed_payment_filter_is_pushed_down(spark, sample_tables, plan_of):
    plan = plan_of(archive.failed_payment_events(spark, sample_tables))
    assert re.search(
        r"PushedFilters: \[.*\(event_type,payment\).*\(payload.status,failed\)", plan
    )


@pytest.mark.parametrize(
    ("query", "fields"),
    [
        (insights.event_volume_report, {"event_type"}),
        (insights.payment_report, {"event_type", "status"}),
        (
            insights.usage_report,
            {"event_type", "internet_service", "data_gb", "minutes"},
        ),
    ],
)
def test_report_prunes_unused_columns(spark, sample_tables, plan_of, query, fields):
    assert get_scanned_fields(plan_of(query(spark, sample_tables))) == fields


def test_features_use_partial_aggregation_and_single_shuffle(
    spark, sample_tables, plan_of
):
    plan = plan_of(segments.customer_features(spark, sample_tables))
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert "event_id" not in get_scanned_fields(plan)


def test_deduplication_uses_partial_aggregation(spark, sample_tables, plan_of):
    plan = plan_of(billing.failed_payment_value(spark, sample_tables))
    assert "partial_min_by" in plan
    assert plan.count("FileScan") == 1


def test_reports_on_deduplicated_history_skip_event_id_shuffle(
    spark, odd_tables, out, plan_of
):
    remove_replays(
        DataFolder(spark, odd_tables).history(), f"{out}/event_history.parquet"
    )
    report = billing.failed_payment_value(spark, out)

    plan = plan_of(report)
    assert "event_id" not in get_scanned_fields(plan)
    assert re.search(r"PushedFilters: \[.*\(event_type,payment\)", plan)
    assert_matches_sql(report, billing.FAILED_PAYMENT_VALUE_SQL, odd_tables)
    settlements = billing.invoice_settlement(spark, out)
    assert_matches_sql(settlements, billing.INVOICE_SETTLEMENT_SQL, odd_tables)


def test_recent_customers_avoids_global_sort(spark, sample_tables, plan_of):
    plan = plan_of(insights.recent_customers(spark, sample_tables))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_json_is_parsed_once_without_python_udfs(spark, sample_tables, plan_of):
    data = DataFolder(spark, sample_tables)
    failures = decode_events(data.messages()).filter(
        "readable AND payload.status = 'failed'"
    )
    for result in (failures, build_accepted_messages(validate_events(data.requests()))):
        plan = plan_of(result)
        assert plan.count("parseJson") == 1
        assert "Python" not in plan
