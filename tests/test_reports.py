import re
from datetime import datetime

import pytest

from freightloom.loading.loads import Batch, load_batch
from freightloom.plans.export import export_zones
from freightloom.plans.refresh import refresh, refresh_historical, refresh_operational
from freightloom.plans.sql import HISTORICAL_REPORTS, OPERATIONAL_REPORTS
from freightloom.reports import historical, operational, queries
from freightloom.reports.catalog import ALL_REPORTS, HISTORICAL, OPERATIONAL, Report
from freightloom.reports.store import ReportStore
from freightloom.schema import (
    CUSTOMERS,
    DELIVERY_STATUS,
    SHIPMENT_METADATA,
    SHIPMENTS,
    STORED_TABLES,
)
from freightloom.sources.datasets import read_stored_tables
from freightloom.sources.store import TableStore
from tests.building import timestamp_at, make_cleaned_events, make_df
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan


def test_shipment_is_counted_once_per_status_row(spark):
    duplicate_shipments = [
        {"shipment_id": "S1", "insurance_coverage": 100.0},
        {"shipment_id": "S1"},
    ]
    shipments_df = make_df(spark, SHIPMENTS.schema, duplicate_shipments)
    statuses_df = make_df(
        spark,
        DELIVERY_STATUS.schema,
        [{"shipment_id": "S1", "delivery_penalty": 1.0}] * 3,
    )
    assert_same_rows(
        operational.insurance_vs_penalty_costs(shipments_df, statuses_df),
        [(300.0, 6.0)],
    )
    assert_same_rows(
        operational.delivery_attempts_per_shipment(statuses_df), [("S1", 3)]
    )


def test_null_delivery_date_is_neither_on_time_nor_delayed(spark):
    rows = [
        {"estimated_delivery_date": timestamp_at(0), "actual_delivery_date": ts}
        for ts in (timestamp_at(-24), timestamp_at(0), timestamp_at(1), None)
    ]
    statuses_df = make_df(spark, DELIVERY_STATUS.schema, rows)
    assert_same_rows(operational.ontime_delivery_rate(statuses_df), [(50.0,)])
    assert operational.delayed_shipments(statuses_df).count() == 1


def test_groups_same_month_across_years(spark):
    shipments_df = make_df(
        spark, SHIPMENTS.schema, [{"shipment_id": "S1", "revenue_generated": 10.0}]
    )
    orders = [
        {"shipment_id": "S1", "order_date": datetime(year, 1, 5)}
        for year in (2024, 2025)
    ]
    monthly_df = historical.aggregate_monthly_orders(
        shipments_df, make_df(spark, SHIPMENT_METADATA.schema, orders)
    )
    assert_same_rows(historical.monthly_revenue_cost(monthly_df), [(1, 20.0, None)])


def test_top_customers_breaks_ties_by_id(spark):
    ids = [f"C{number:02}" for number in range(11)]
    # Synthetic customer names.
    customer_rows = [
        {
            "customer_id": key,
            "first_name": "Ann",
            "last_name": None if key == "C00" else "Lee",
        }
        for key in ids
    ]
    shipments_df = make_df(
        spark,
        SHIPMENTS.schema,
        [{"customer_id": key, "revenue_generated": 5.0} for key in ids],
    )
    customers_df = make_df(spark, CUSTOMERS.schema, customer_rows[::-1])
    top_customers = operational.top_revenue_generating_customers(
        customers_df, shipments_df
    ).collect()
    assert [row.customer_id for row in top_customers] == ids[:10]
    assert [row.customer_name for row in top_customers[:2]] == [None, "Ann Lee"]


# Sort columns for each ordered report; a leading minus sign means descending.
SORT_ORDERS = {
    queries.total_shipments_by_shipment_type: ["-total_shipments"],
    queries.shipments_by_priority_level: ["-total_shipments"],
    queries.revenue_vs_cost_by_transport_mode: ["-total_revenue"],
    queries.average_shipment_cost_by_priority: ["-avg_cost"],
    queries.active_customers_by_region: ["-active_customers"],
    queries.top_revenue_generating_customers: ["-total_revenue"],
    queries.delivery_attempts_per_shipment: ["-attempt_count"],
    queries.reasons_for_delay: ["-occurrences"],
    queries.shipment_volume_over_time: ["shipment_date"],
    queries.vehicle_utilization: ["-total_shipments"],
    queries.warehouse_utilization: ["-total_shipments"],
    queries.customer_acquisition_by_region: ["month", "-new_customers"],
    queries.customer_retention_trends: ["month"],
    queries.monthly_revenue_cost: ["month"],
    queries.shipment_type_revenue: ["month", "-revenue"],
    queries.shipment_types_over_time: ["month", "-shipment_count"],
    queries.shipment_vol_by_season: ["quarter"],
}


@pytest.mark.parametrize("query", SORT_ORDERS)
def test_reports_have_expected_sort_order(spark, awkward_dir, query):
    def sort_key(row):
        values = [
            (row[name.lstrip("-")], name.startswith("-")) for name in SORT_ORDERS[query]
        ]
        return [
            (value is None, -value if descending and value else value)
            for value, descending in values
        ]

    keys = [sort_key(row) for row in query(spark, awkward_dir).collect()]
    assert len(keys) > 1 and keys == sorted(keys)


def test_reports_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    tables = read_stored_tables(spark, sample_dir)
    plans = {
        report.name: get_physical_plan(report.build(tables)) for report in ALL_REPORTS
    }
    for plan in plans.values():
        column_counts = [
            scan.count(":") for scan in re.findall(r"ReadSchema: struct<(.*)>", plan)
        ]
        assert column_counts and max(column_counts) <= 5
    assert "Not(EqualTo(delay_reason,n/a))" in plans["reasons_for_delay"]
    assert (
        "Not(EqualTo(current_status,delivered))"
        in plans["current_status_of_active_shipments"]
    )
    assert "Exchange" not in plans["delayed_shipments"]
    assert "TakeOrderedAndProject" in plans["top_revenue_generating_customers"]


def test_refresh_overwrites_reports_unless_quality_check_fails(spark, store, tmp_path):
    def load_and_refresh(event):
        load_batch(
            Batch.of(make_cleaned_events(spark, {"order_date": "2025-01-05", **event})),
            store,
            null_key=False,
        )
        return refresh_historical(store, TableStore(spark, str(tmp_path / "reports")))

    def read_published_volume():
        return TableStore(spark, str(tmp_path / "reports")).read(
            "shipment_vol_by_season"
        )

    load_and_refresh({"shipment_id": "S1", "customer_id": "C1"})
    successful_refresh = load_and_refresh({"shipment_id": "S2", "customer_id": "C1"})
    assert list(successful_refresh.published) == [report.name for report in HISTORICAL]
    assert_same_rows(read_published_volume(), [(1, 2)])

    blocked_refresh = load_and_refresh({"shipment_id": "S3"})
    assert (blocked_refresh.failed_checks, blocked_refresh.published) == (
        {"shipments.customer_id.not_null": 1},
        {},
    )
    assert_same_rows(read_published_volume(), [(1, 2)])


def test_large_reports_are_views_that_stay_live_after_blocked_refresh(
    spark, store, tmp_path
):
    def load_event(**event):
        load_batch(
            Batch.of(
                make_cleaned_events(spark, {"current_status": "Pending", **event})
            ),
            store,
            null_key=False,
        )

    def open_report_store():
        return ReportStore(spark, str(tmp_path / "reports"))

    load_event(shipment_id="S1", customer_id="C1")
    refresh_operational(store, open_report_store())
    materialized = {
        path.name
        for path in (tmp_path / "reports").iterdir()
        if list(path.rglob("*.parquet"))
    }
    assert (
        materialized == {report.name for report in OPERATIONAL if not report.is_large}
        and len(materialized) == 13
    )
    assert open_report_store().names() == sorted(report.name for report in OPERATIONAL)

    load_event(shipment_id="S2")
    assert refresh_operational(store, open_report_store()).failures == 1
    assert open_report_store().read("current_status_of_active_shipments").count() == 2
    assert_same_rows(
        open_report_store().read("total_shipments_by_shipment_type"), [(None, 1)]
    )


def test_views_with_shared_join_reflect_new_loads_and_store_no_data(
    spark, store, tmp_path
):
    def load_event(number):
        event = {
            "shipment_id": f"S{number}",
            "customer_id": f"C{number}",
            "order_date": "2025-07-01",
        }
        load_batch(
            Batch.of(
                make_cleaned_events(
                    spark, {**event, "revenue_generated": 10.0, "shipment_cost": 1.0}
                )
            ),
            store,
        )

    report_store = ReportStore(spark, str(tmp_path / "reports"))
    report_store.define_views(HISTORICAL, store)
    for load_count in (1, 2):
        load_event(load_count)
        shared_reports = report_store.read_reports(share_inputs=True)
        assert_same_rows(
            shared_reports["monthly_revenue_cost"],
            [(7, 10.0 * load_count, 1.0 * load_count)],
        )
    for name, report_df in report_store.read_reports().items():
        assert_same_rows(shared_reports[name], report_df)
        assert not any(
            "/shipments/" in file for file in shared_reports[name].inputFiles()
        )
    assert not list((tmp_path / "reports").rglob("*.parquet"))


def test_refresh_switches_between_views_and_materialized_reports(
    spark, store, tmp_path
):
    def get_volume_after_refresh_and_load(view_mode):
        refresh(
            store,
            ReportStore(spark, str(tmp_path)),
            [Report(historical.shipment_vol_by_season)],
            view_mode,
        )
        load_batch(Batch.of(make_cleaned_events(spark, {})), store, [SHIPMENT_METADATA])
        return (
            ReportStore(spark, str(tmp_path))
            .read("shipment_vol_by_season")
            .first()
            .shipment_volume
        )

    assert [
        get_volume_after_refresh_and_load(view_mode)
        for view_mode in ("all", "all", "none", "all")
    ] == [1, 2, 2, 4]
    assert len(list(tmp_path.glob("_views/*.json"))) == 3


def test_export_dirs_contain_only_latest_export_as_plain_parquet(
    spark, empty_dir, awkward_dir, tmp_path
):
    zones = {
        "processed": {name: f"SELECT * FROM {name}" for name in STORED_TABLES},
        "analytics": OPERATIONAL_REPORTS | HISTORICAL_REPORTS,
    }
    for data_dir in (awkward_dir, empty_dir):
        export_zones(
            TableStore(spark, str(tmp_path / "store"), data_dir), str(tmp_path)
        )
        for zone, datasets in zones.items():
            assert sorted(path.name for path in (tmp_path / zone).iterdir()) == sorted(
                datasets
            )
            for name, sql in datasets.items():
                assert_matches_sql(
                    spark.read.parquet(str(tmp_path / zone / name)), data_dir, sql
                )
    (archived_dir,) = tmp_path.glob("_earlier/*/processed/customers")
    assert_matches_sql(
        spark.read.parquet(str(archived_dir)), awkward_dir, "FROM customers"
    )


def test_export_rejects_unmanaged_directory(store, tmp_path):
    (tmp_path / "processed" / "customers").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="processed/customers"):
        export_zones(store, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["processed"]
