"""Compare every query that can be expressed in SQL with its reference SQL, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tariffloom.queries import (
    activity,
    archive,
    billing,
    customers,
    ingest,
    insights,
    operations,
    quality,
    segments,
)
from tests.compare import assert_matches_sql
from tests.sessions import MULTI_PARTITION_SETTINGS, changed_settings

REFERENCE_SQL = {
    ingest.load_customer_master: ingest.CUSTOMER_DIMENSION_SQL,
    ingest.validate_requests: ingest.REQUEST_ERRORS_SQL,
    ingest.missing_customer_fields: ingest.MISSING_CUSTOMER_FIELDS_SQL,
    ingest.decode_messages: ingest.DECODED_MESSAGES_SQL,
    ingest.stream_ingest_quality: ingest.HOURLY_INGEST_QUALITY_SQL,
    archive.archive_events_job: archive.ARCHIVED_MESSAGES_SQL,
    archive.raw_event_sink_job: archive.RAW_MESSAGES_SQL,
    archive.events_after_cutoff: archive.EVENTS_AFTER_CUTOFF_SQL,
    archive.failed_payment_events: archive.FAILED_PAYMENT_EVENTS_SQL,
    archive.stream_dedup_events: archive.FIRST_MESSAGES_SQL,
    operations.operations_consumer_job: operations.SUMMARIES_AFTER_TOPIC_SQL,
    operations.stream_billing_alerts: operations.ALERTS_AFTER_TOPIC_SQL,
    operations.recover_operations_job: operations.RECOVERED_SUMMARIES_SQL,
    operations.serve_operations_job: operations.SERVED_TABLES_SQL,
    operations.requests_to_dashboard_job: operations.PLATFORM_TOTALS_SQL,
    operations.ledger_new_events: operations.LEDGER_AFTER_ARCHIVE_SQL,
    operations.customer_operations_backfill: operations.SUMMARIES_FROM_ARCHIVE_SQL,
    operations.merge_customer_operations: operations.SUMMARIES_AFTER_ARCHIVE_SQL,
    operations.billing_alerts_backfill: operations.ALERTS_AFTER_ARCHIVE_SQL,
    operations.resolve_recovered_alerts: operations.RESOLVED_ALERTS_SQL,
    operations.open_alert_aging: operations.OPEN_ALERT_AGING_SQL,
    operations.retention_worklist: operations.RETENTION_WORKLIST_SQL,
    operations.operations_state_audit: operations.STATE_DISAGREEMENTS_SQL,
    insights.batch_insights_job: insights.STACKED_INSIGHTS_SQL,
    insights.insights_refresh_job: insights.STACKED_INSIGHTS_SQL,
    insights.daily_insights_incremental: insights.DAILY_TOTALS_SQL,
    insights.dashboard_overview_job: insights.DASHBOARD_OVERVIEW_SQL,
    insights.overview_metrics: insights.OVERVIEW_METRICS_SQL,
    insights.recent_customers: insights.RECENT_CUSTOMERS_SQL,
    insights.recent_alerts: insights.RECENT_ALERTS_SQL,
    insights.latest_segment_scores: insights.LATEST_SEGMENT_SCORES_SQL,
    insights.event_volume_report: insights.EVENT_VOLUME_REPORT_SQL,
    insights.usage_report: insights.USAGE_REPORT_SQL,
    insights.payment_report: insights.PAYMENT_REPORT_SQL,
    quality.replay_impact: quality.REPLAY_IMPACT_SQL,
    quality.event_id_conflicts: quality.EVENT_ID_CONFLICTS_SQL,
    quality.late_arrival_profile: quality.LATE_ARRIVAL_PROFILE_SQL,
    quality.delivery_reconciliation: quality.UNDELIVERED_EVENTS_SQL,
    quality.consumer_lag: quality.CONSUMER_LAG_SQL,
    quality.topic_routing_audit: quality.TOPIC_ROUTING_SQL,
    quality.payload_schema_drift: quality.SCHEMA_DRIFT_SQL,
    quality.payload_completeness: quality.PAYLOAD_COMPLETENESS_SQL,
    billing.failed_payment_value: billing.FAILED_PAYMENT_VALUE_SQL,
    billing.payment_failure_episodes: billing.FAILURE_EPISODES_SQL,
    billing.monthly_customer_statement: billing.MONTHLY_STATEMENTS_SQL,
    billing.invoice_settlement: billing.INVOICE_SETTLEMENT_SQL,
    billing.receivables_aging: billing.RECEIVABLES_AGING_SQL,
    billing.repeated_invoice_ids: billing.REPEATED_INVOICE_IDS_SQL,
    billing.invoice_charge_audit: billing.INVOICE_FINDINGS_SQL,
    billing.customer_value_deciles: billing.VALUE_DECILES_SQL,
    billing.revenue_bridge: billing.REVENUE_BRIDGE_SQL,
    billing.unbilled_usage: billing.UNBILLED_USAGE_SQL,
    customers.customer_attribute_history: customers.ATTRIBUTE_HISTORY_SQL,
    customers.customer_master_audit: customers.MASTER_MISMATCHES_SQL,
    customers.cohort_retention: customers.COHORT_RETENTION_SQL,
    customers.plan_change_matrix: customers.PLAN_CHANGE_MATRIX_SQL,
    customers.usage_around_plan_change: customers.USAGE_AROUND_PLAN_CHANGE_SQL,
    customers.support_load_by_reason: customers.SUPPORT_LOAD_SQL,
    customers.erase_departed_customers_job: customers.ERASURE_AUDIT_SQL,
    activity.stream_alert_level_changes: activity.ALERT_LEVEL_CHANGES_SQL,
    activity.stream_payment_failure_windows: activity.PAYMENT_FAILURE_WINDOWS_SQL,
    activity.stream_activity_sessions: activity.USAGE_SESSIONS_SQL,
    activity.stream_calls_after_failure: activity.CALLS_AFTER_FAILURE_SQL,
    segments.customer_features: segments.CUSTOMER_FEATURES_SQL,
    segments.monthly_feature_snapshots: segments.MONTHLY_FEATURE_SNAPSHOTS_SQL,
    segments.scoring_feature_drift: segments.FEATURE_DRIFT_SQL,
    segments.merge_segment_scores: segments.MERGED_SCORES_SQL,
    segments.segment_profiles: segments.SEGMENT_PROFILES_SQL,
    segments.segment_migration: segments.SEGMENT_MIGRATION_SQL,
    segments.segment_silhouette: segments.SEGMENT_SILHOUETTE_SQL,
    segments.segment_outliers: segments.SEGMENT_OUTLIERS_SQL,
    segments.stream_segment_scoring: segments.TOPIC_SCORES_SQL,
}


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables", "empty_tables"])
def tables(request, spark):
    """Yield each dataset, partitioning ``odd_tables`` so its hot customer key spans tasks."""
    with changed_settings(
        spark, MULTI_PARTITION_SETTINGS if request.param == "odd_tables" else {}
    ):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Run the selected comparisons concurrently, since each alone leaves most cores idle."""

    def compare(query):
        assert_matches_sql(query(spark, tables), REFERENCE_SQL[query], tables)

    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {query: pool.submit(compare, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()


def test_new_activity_scores_match_reference_sql_and_share_timestamp(spark, tables):
    scores = segments.score_new_activity_job(spark, tables)
    assert_matches_sql(
        scores.drop("scored_at"), segments.NEW_ACTIVITY_SEGMENTS_SQL, tables
    )
    assert scores.select("scored_at").distinct().count() <= 1
