"""Every query with an exact result, against its plain SQL definition on realistic, awkward and empty tables."""

from functools import partial

import pytest

from freightloom.analytics import queries as analytics
from freightloom.analytics import sql as analytics_sql
from freightloom.events import queries as events
from freightloom.events import sql as events_sql
from freightloom.loading import queries as loading
from freightloom.loading import sql as loading_sql
from freightloom.plans import queries as plans
from freightloom.plans import sql as plans_sql
from freightloom.quality import queries as quality
from freightloom.quality import sql as quality_sql
from freightloom.reports import queries as reports
from freightloom.reports import sql as reports_sql
from freightloom.session import run_concurrently
from freightloom.streaming import queries as streaming
from freightloom.streaming import sql as streaming_sql
from tests.comparing import assert_matches_sql, get_physical_plan

QUERY_SQL_PAIRS = [
    (streaming.stream_to_silver, streaming_sql.KEY_COUNTS_AFTER_INGEST),
    (streaming.stream_resume, streaming_sql.ROWS_PER_SHIPMENT),
    (streaming.stream_source, streaming_sql.RECEIVED_MESSAGES),
    (streaming.raw_archive, events_sql.PAYLOAD_TEXTS),
    (streaming.stream_load_customers, streaming_sql.LOADED_CUSTOMERS),
    (streaming.stream_load_shipments, streaming_sql.LOADED_SHIPMENTS),
    (streaming.stream_load_delivery_status, streaming_sql.LOADED_STATUS_ROWS),
    (streaming.stream_load_metadata, streaming_sql.LOADED_METADATA_ROWS),
    (streaming.incremental_report_refresh, streaming_sql.REVENUE_AND_COST_AFTER_INGEST),
    (streaming.stream_latest_status, streaming_sql.TRACKING_TABLE),
    (streaming.stream_dedup_messages, streaming_sql.DEDUPLICATED_MESSAGES),
    (streaming.stream_hourly_status_counts, streaming_sql.HOURLY_STATUS_COUNTS),
    (streaming.stream_sliding_ontime_rate, streaming_sql.SLIDING_ON_TIME_RATES),
    (streaming.stream_revenue_by_region, streaming_sql.NEW_REVENUE_PER_REGION),
    (streaming.stream_delay_alerts, streaming_sql.DELAY_ALERTS),
    (streaming.stream_silent_shipments, streaming_sql.INACTIVITY_GAPS),
    (streaming.stream_pickup_to_delivery, streaming_sql.PICKUP_DELIVERY_MATCHES),
    (streaming.stream_vehicle_sessions, streaming_sql.VEHICLE_SESSIONS),
    (streaming.stream_arrival_lag, streaming_sql.DAILY_ARRIVAL_LAG),
    (plans.refresh_operational, plans_sql.OPERATIONAL_REFRESH_LOG),
    (plans.refresh_historical, plans_sql.HISTORICAL_REFRESH_LOG),
    (plans.messages_to_reports, plans_sql.REVENUE_AND_COST_OF_ACCEPTED_MESSAGES),
    (plans.warehouse_load_and_publish, plans_sql.WAREHOUSE_CONTROL_TOTALS),
    (plans.live_report_views, plans_sql.VIEW_CONTROL_TOTALS),
    (plans.export_zone, plans_sql.EXPORTED_SIZES),
    (events.decode_payload, events_sql.PAYLOAD_TEXTS),
    (events.parse_events, events_sql.PARSED_MESSAGES),
    (events.flatten_structs, events_sql.FLATTENED_EVENTS),
    (events.pad_ids, events_sql.PADDED_IDS),
    (events.lower_enums, events_sql.LOWER_CASE_CATEGORIES),
    (events.label_sensitivity, events_sql.SENSITIVITY_LABELS),
    (events.default_delay_reason, events_sql.DELAY_REASONS),
    (events.cast_timestamps, events_sql.EVENT_TIMES),
    (events.clean_events, events_sql.CLEANED_EVENTS),
    (events.silver_customers, events_sql.CUSTOMER_ROWS),
    (events.silver_shipments, events_sql.SHIPMENT_ROWS),
    (events.silver_delivery_status, events_sql.STATUS_ROWS),
    (events.silver_metadata, events_sql.METADATA_ROWS),
    (events.quarantine_messages, events_sql.REJECTED_MESSAGES),
    (events.payload_schema_drift, events_sql.SCHEMA_DRIFT),
    (loading.table_scan, loading_sql.STORED_SHIPMENTS),
    (loading.table_append, events_sql.METADATA_ROWS),
    (loading.dedup_batch, loading_sql.DEDUPLICATED_CUSTOMERS),
    (loading.new_keys_only, loading_sql.NEW_CUSTOMERS),
    (loading.insert_if_absent, loading_sql.NEW_SHIPMENTS),
    (loading.append_history, events_sql.STATUS_ROWS),
    (loading.load_metrics, loading_sql.LOAD_METRICS),
    (loading.backfill_from_archive, loading_sql.MISSED_STATUS_ROWS),
    (loading.repair_keyed_tables, loading_sql.REPAIRED_SHIPMENTS),
    (loading.compact_status_history, loading_sql.MONTHLY_COMPACTION_STATS),
    (loading.upsert_customer_profiles, loading_sql.MERGED_CUSTOMERS),
    (loading.customer_change_history, loading_sql.CUSTOMER_VERSIONS),
    (quality.check_unique, quality_sql.DUPLICATE_KEYS),
    (quality.check_not_null, quality_sql.MISSING_IDS),
    (quality.quality_report, quality_sql.CHECK_FAILURES),
    (quality.check_accepted_values, quality_sql.UNKNOWN_CATEGORIES),
    (quality.check_value_ranges, quality_sql.OUT_OF_RANGE_VALUES),
    (quality.check_shipment_lifecycle, quality_sql.LIFECYCLE_VIOLATIONS),
    (quality.status_history_gaps, quality_sql.STATUS_HISTORY_GAPS),
    (quality.reconcile_stored_tables, quality_sql.UNRECONCILED_SHIPMENTS),
    (reports.total_shipments_by_shipment_type, reports_sql.SHIPMENTS_PER_TYPE),
    (reports.shipments_by_priority_level, reports_sql.SHIPMENTS_PER_PRIORITY),
    (reports.revenue_vs_cost_by_transport_mode, reports_sql.REVENUE_AND_COST_PER_MODE),
    (reports.average_shipment_cost_by_priority, reports_sql.MEAN_COST_PER_PRIORITY),
    (reports.insurance_vs_penalty_costs, reports_sql.INSURANCE_AND_PENALTIES),
    (reports.active_customers_by_region, reports_sql.CUSTOMERS_PER_REGION),
    (reports.customer_type_distribution, reports_sql.CUSTOMER_TYPE_SHARES),
    (reports.top_revenue_generating_customers, reports_sql.TOP_CUSTOMERS),
    (reports.delivery_attempts_per_shipment, reports_sql.STATUS_ROWS_PER_SHIPMENT),
    (reports.ontime_delivery_rate, reports_sql.ON_TIME_PERCENTAGE),
    (reports.reasons_for_delay, reports_sql.ROWS_PER_DELAY_REASON),
    (reports.shipment_volume_over_time, reports_sql.VOLUME_PER_DAY),
    (reports.vehicle_utilization, reports_sql.ROWS_PER_VEHICLE),
    (reports.warehouse_utilization, reports_sql.ROWS_PER_WAREHOUSE),
    (reports.current_status_of_active_shipments, reports_sql.UNDELIVERED_STATUS_ROWS),
    (reports.delayed_shipments, reports_sql.LATE_STATUS_ROWS),
    (reports.distance_traveled, reports_sql.DISTANCE_PER_SHIPMENT),
    (
        reports.customer_acquisition_by_region,
        reports_sql.CUSTOMERS_PER_MONTH_AND_REGION,
    ),
    (reports.customer_retention_trends, reports_sql.CUSTOMERS_PER_MONTH),
    (reports.monthly_revenue_cost, reports_sql.REVENUE_AND_COST_PER_MONTH),
    (reports.shipment_type_revenue, reports_sql.REVENUE_PER_MONTH_AND_TYPE),
    (reports.shipment_types_over_time, reports_sql.VOLUME_PER_MONTH_AND_TYPE),
    (reports.shipment_vol_by_season, reports_sql.VOLUME_PER_QUARTER),
    (analytics.latest_shipment_status, analytics_sql.LATEST_STATUS),
    (analytics.shipment_status_periods, analytics_sql.STATUS_PERIODS),
    (analytics.status_transitions, analytics_sql.STATUS_TRANSITIONS),
    (analytics.overdue_shipments, analytics_sql.OVERDUE_SHIPMENTS),
    (analytics.daily_open_backlog, analytics_sql.DAILY_BACKLOG),
    (analytics.estimate_revisions, analytics_sql.ESTIMATE_REVISIONS),
    (analytics.cold_chain_exposure, analytics_sql.COLD_CHAIN_EXPOSURE),
    (analytics.order_fulfilment, analytics_sql.ORDER_FULFILMENT),
    (analytics.delay_hotspots, analytics_sql.DELAY_HOTSPOTS),
    (analytics.lane_performance, analytics_sql.LANE_PERFORMANCE),
    (analytics.agent_scorecard, analytics_sql.AGENT_SCORECARD),
    (analytics.warehouse_lead_times, analytics_sql.WAREHOUSE_LEAD_TIMES),
    (analytics.warehouse_volume_spikes, analytics_sql.WAREHOUSE_VOLUME_SPIKES),
    (analytics.shipment_summary_table, analytics_sql.SHIPMENT_SUMMARY),
    (analytics.profit_cube, analytics_sql.PROFIT_CUBE),
    (analytics.monthly_revenue_growth, analytics_sql.MONTHLY_REVENUE_GROWTH),
    (analytics.revenue_concentration, analytics_sql.REVENUE_CONCENTRATION),
    (analytics.customer_cohort_retention, analytics_sql.COHORT_RETENTION),
    (analytics.customer_rfm_scores, analytics_sql.RFM_SCORES),
]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_its_sql(
    spark, sample_dir, awkward_dir, empty_dir, always_probe, query, sql
):
    def compare(data_dir: str) -> int:
        result = query(spark, data_dir)
        plan = get_physical_plan(result)
        assert not [step for step in UNSCALABLE_OPERATORS if step in plan]
        return assert_matches_sql(result, data_dir, sql)

    folders = (sample_dir, awkward_dir, empty_dir)
    sample_rows, awkward_rows, _ = run_concurrently(
        spark, [partial(compare, folder) for folder in folders]
    )
    assert sample_rows > 0 and awkward_rows > 0
