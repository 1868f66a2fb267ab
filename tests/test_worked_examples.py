"""Edge-case tests for analytics queries and data quality checks, using small inputs and hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from freightloom.analytics import queries as analytics
from freightloom.loading import queries as loading
from freightloom.quality import queries as quality
from tests.building import timestamp_at, make_message_rows, write_data_dir
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_data_dir(tmp_path, **tables))


def day(day_offset):
    """Return the date of ``timestamp_at(24 * day_offset)``."""
    return date(2025, 7, 1) + timedelta(days=day_offset)


def make_scan_event(shipment_id, hours, status=None, **extra_fields):
    return {
        "shipment_id": shipment_id,
        "last_updated": None if hours is None else timestamp_at(hours),
        "current_status": status,
        **extra_fields,
    }


def make_delivery_event(shipment_id, hours_late, **extra_fields):
    return {
        "shipment_id": shipment_id,
        "estimated_delivery_date": timestamp_at(0),
        "actual_delivery_date": timestamp_at(hours_late),
        **extra_fields,
    }


def make_booking_event(shipment_id, customer_id=None, revenue=None, **extra_fields):
    return {
        "shipment_id": shipment_id,
        "customer_id": customer_id,
        "revenue_generated": revenue,
        **extra_fields,
    }


def order(shipment_id, order_date, **extra_fields):
    return {"shipment_id": shipment_id, "order_date": order_date, **extra_fields}


def test_latest_status_selects_whole_row_and_breaks_ties_by_lowest_value(run):
    scans = [
        make_scan_event("A", 1, "pending", current_country="X"),
        make_scan_event("A", 2, "delivered"),
        make_scan_event("A", 2, "delayed"),
        make_scan_event("A", 2),
    ]
    result_df = run(
        analytics.latest_shipment_status,
        delivery_status=[
            *scans,
            make_scan_event("B", None, "delivered"),
            make_scan_event(None, 9),
        ],
    )
    assert_same_rows(
        result_df,
        [
            ("A", "delayed", None, None, timestamp_at(2), True),
            ("B", "delivered", None, None, None, False),
        ],
    )


def test_status_periods_are_contiguous_and_count_distinct_timestamps(run):
    scans = [
        make_scan_event("A", hours, status)
        for hours, status in [
            (0, "p"),
            (0, "p"),
            (1, "p"),
            (2, "p"),
            (2, "d"),
            (5, "p"),
        ]
    ]
    expected = [
        ("A", 1, "p", timestamp_at(0), timestamp_at(2), 2),
        ("A", 2, "d", timestamp_at(2), timestamp_at(5), 1),
        ("A", 3, "p", timestamp_at(5), None, 1),
    ]
    assert_same_rows(
        run(analytics.shipment_status_periods, delivery_status=scans), expected
    )


def test_transitions_include_tied_timestamps_and_repeated_statuses(run):
    scans = [
        make_scan_event("A", 0, "a"),
        make_scan_event("A", 0, "b"),
        make_scan_event("A", 0, "b"),
        make_scan_event("B", 0, "a"),
        make_scan_event("B", 3, "b"),
        make_scan_event("B", 3.5, "b"),
    ]
    expected = [("a", "b", 2, 2, 1.5, 3.0), ("b", "b", 1, 1, 0.5, 0.5)]
    assert_same_rows(run(analytics.status_transitions, delivery_status=scans), expected)


def test_shipment_due_today_is_not_overdue(run):
    scans = [
        make_scan_event("yesterday", 1, estimated_delivery_date=timestamp_at(47)),
        make_scan_event("today", 1, estimated_delivery_date=timestamp_at(48)),
        make_scan_event(
            "arrived", 1, "delivered", estimated_delivery_date=timestamp_at(0)
        ),
        make_scan_event(None, 71),
    ]
    shipments = [
        make_booking_event("yesterday", "C2", insurance_coverage=9.0),
        make_booking_event("yesterday", "C1", insurance_coverage=1.0),
    ]
    result_df = run(
        analytics.overdue_shipments, delivery_status=scans, shipments=shipments
    )
    assert_same_rows(result_df, [("yesterday", day(1), 1, timestamp_at(1), "C1", 9.0)])


def test_backlog_fills_date_gaps_and_does_not_reopen_delivered_shipments(run):
    scans = [
        make_scan_event("A", 0),
        make_scan_event("A", 49, "delivered"),
        make_scan_event("A", 99, "pending"),
        make_scan_event("B", 23, "delivered"),
        make_scan_event("C", 48),
    ]
    expected = [(day(0), 2, 1, 1), (day(1), 0, 0, 1), (day(2), 1, 1, 1)]
    assert_same_rows(run(analytics.daily_open_backlog, delivery_status=scans), expected)


def test_reverted_estimate_counts_as_two_revisions_and_time_of_day_is_ignored(run):
    estimates = [
        ("A", 0, 24),
        ("A", 1, 24),
        ("A", 1, 72),
        ("A", 2, 24),
        ("A", 3, 24),
        ("B", 0, 24),
        ("B", 1, 47),
    ]
    scans = [
        make_scan_event(
            shipment_id, hours, estimated_delivery_date=timestamp_at(eta_hours)
        )
        for shipment_id, hours, eta_hours in estimates
    ]
    assert_same_rows(
        run(analytics.estimate_revisions, delivery_status=scans),
        [("A", 2, day(1), day(1), 0, timestamp_at(2))],
    )


def test_open_cold_chain_delay_extends_to_latest_scan_across_all_shipments(run):
    scans = [
        make_scan_event("A", 0, "delayed"),
        make_scan_event("A", 1.5, "in transit"),
        make_scan_event("A", 8, "delayed"),
        make_scan_event("B", 10, "delayed"),
    ]
    shipments = [
        make_booking_event("A", temperature_sensitivity="sensitive"),
        make_booking_event("A", insurance_coverage=7.0),
        make_booking_event("B"),
    ]
    assert_same_rows(
        run(analytics.cold_chain_exposure, delivery_status=scans, shipments=shipments),
        [("A", 2, 3.5, True, 7.0)],
    )


def test_lane_performance_uses_max_calendar_days_late_per_shipment(run):
    shipments = [
        make_booking_event(shipment_id, transport_mode="air") for shipment_id in "AABC"
    ] + [make_booking_event("A")]
    deliveries = [
        make_delivery_event("A", -24),
        make_delivery_event("A", 48),
        make_delivery_event("B", 23),
    ]
    expected = [
        (None, None, "air", 3, 2, 1, 50.0, 2.0),
        (None, None, None, 1, 1, 1, 0.0, 2.0),
    ]
    assert_same_rows(
        run(
            analytics.lane_performance, shipments=shipments, delivery_status=deliveries
        ),
        expected,
    )


def test_scorecard_fully_attributes_shipment_to_each_assigned_agent(run):
    assignments = [
        {"delivery_agent_id": agent_id, "shipment_id": shipment_id}
        for agent_id, shipment_id in ("1A", "1A", "1B", "2A", "3B")
    ]
    deliveries = [
        make_delivery_event("A", 1, delivery_attempts=1.0, delivery_penalty=5.0),
        make_scan_event("A", 0, "delivered", delivery_attempts=3.0),
    ]
    expected = [
        ("1", 2, 1, 1, 3.0, 5.0),
        ("2", 1, 1, 1, 3.0, 5.0),
        ("3", 1, 0, 0, None, 0.0),
    ]
    assert_same_rows(
        run(
            analytics.agent_scorecard,
            shipment_metadata=assignments,
            delivery_status=deliveries,
        ),
        expected,
    )


def test_lead_time_quantiles_interpolate_and_exclude_negative_values(run):
    orders = [
        order(
            str(lead_days),
            timestamp_at(23),
            shipment_created_date=timestamp_at(24 * lead_days),
            warehouse_id="W",
        )
        for lead_days in (-1, 0, 1, 1, 11)
    ]
    assert_same_rows(
        run(analytics.warehouse_lead_times, shipment_metadata=orders),
        [("W", 4, 1, 4.0, 1.0, 9.0)],
    )


def test_volume_spike_strictly_exceeds_twice_the_trailing_28_day_mean(run):
    daily_volumes = {0: 70, 28: 5, 29: 5, 30: 4}
    orders = [
        order(str(n), timestamp_at(24 * day_offset), warehouse_id="W")
        for day_offset, volume in daily_volumes.items()
        for n in range(volume)
    ]
    expected = [
        (day(0), 70, 0.0, True),
        (day(28), 5, 2.5, False),
        (day(29), 5, 5 / 28, True),
        (day(30), 4, 10 / 28, False),
    ]
    assert_same_rows(
        run(analytics.warehouse_volume_spikes, shipment_metadata=orders).drop(
            "warehouse_id"
        ),
        expected,
    )


def test_shipment_summary_deduplicates_replayed_rows(run):
    duplicate_scans = [
        make_scan_event(
            "A", 5, "delivered", distance_traveled=10.0, delivery_penalty=0.5
        )
    ] * 2
    result_df = run(
        analytics.shipment_summary_table,
        shipments=[
            make_booking_event("A", "C2", 1.0),
            make_booking_event("A", "C1", 9.0, shipment_cost=2.25),
            make_booking_event("B"),
        ],
        customers=[
            {"customer_id": "C1", "customer_region": region}
            for region in ("South", "North", None)
        ],
        shipment_metadata=[
            order("A", timestamp_at(30), vehicle_id="V"),
            order("A", timestamp_at(3), vehicle_id="V"),
        ],
        delivery_status=[*duplicate_scans, make_scan_event("A", 7, "delivered")],
    )
    unmatched_row = ("B", None, None, None, None, None, 0, 0, None, 0.0, 0.0, None)
    assert_same_rows(
        result_df,
        [
            (
                "A",
                "C1",
                9.0,
                2.25,
                "North",
                day(0),
                1,
                2,
                timestamp_at(5),
                10.0,
                0.5,
                6.25,
            ),
            unmatched_row,
        ],
    )


def test_profit_cube_distinguishes_null_dimensions_from_subtotals(run):
    shipments = [
        make_booking_event("A", "C", 5.0, shipment_cost=5.0),
        make_booking_event("A", "C", 1.0, shipment_cost=3.0),
        make_booking_event(None, None, 9.0),
    ]
    expected = [
        (grouping_id, None, None, None, 3, 1, 15.0, 8.0, -2.0, 1)
        for grouping_id in range(8)
    ]
    assert_same_rows(run(analytics.profit_cube, shipments=shipments), expected)


def test_revenue_growth_resets_ytd_total_each_year_and_avoids_division_by_zero(run):
    shipments = [
        make_booking_event("A", None, 10.0),
        make_booking_event("A", None, 4.0),
        make_booking_event("B", None, 20.0),
        make_booking_event("C", None, 30.0),
    ]
    orders = [
        order("A", datetime(2024, 1, 31)),
        order("B", datetime(2024, 12, 1)),
        order("C", datetime(2025, 1, 1)),
    ]
    rows = sorted(
        run(
            analytics.monthly_revenue_growth,
            shipments=shipments,
            shipment_metadata=orders,
        ).collect()
    )
    expected = [
        (1, 10.0, 10.0, None, None),
        (0, 0.0, 10.0, 0.0, None),
        (1, 20.0, 30.0, None, None),
        (1, 30.0, 30.0, 1.5, 3.0),
    ]
    assert len(rows) == 13 and [row[1:] for row in (*rows[:2], *rows[-2:])] == expected


def test_revenue_concentration_compares_totals_exactly_and_excludes_non_positive_totals(
    run,
):
    customer_revenues = [
        ("B", 0.1),
        ("B", 0.2),
        ("A", 0.3),
        ("C", 0.395),
        ("D", 1.0),
        ("D", -1.0),
    ]
    result_df = run(
        analytics.revenue_concentration,
        shipments=[
            make_booking_event(None, *customer_revenue)
            for customer_revenue in customer_revenues
        ],
    )
    assert_same_rows(
        result_df,
        [("C", 0.4, 1, 0.4, 0.4), ("A", 0.3, 2, 0.3, 0.7), ("B", 0.3, 3, 0.3, 1.0)],
    )


def test_cohort_retention_counts_months_across_year_boundary(run):
    shipments = [
        make_booking_event("1", "A"),
        make_booking_event("2", "A"),
        make_booking_event("3", "B"),
    ]
    orders = [
        order("1", datetime(2024, 12, 31)),
        order("2", datetime(2025, 2, 1)),
        order("3", datetime(2024, 12, 1)),
    ]
    expected = [(date(2024, 12, 1), 0, 2, 2, 1.0), (date(2024, 12, 1), 2, 1, 2, 0.5)]
    assert_same_rows(
        run(
            analytics.customer_cohort_retention,
            shipments=shipments,
            shipment_metadata=orders,
        ),
        expected,
    )


def test_tied_customers_get_equal_rfm_scores(run):
    shipments = [
        make_booking_event("1", "A", 5.0),
        make_booking_event("1", "A", 2.0),
        make_booking_event("2", "B", 5.0),
        make_booking_event("2", "C", 9.0),
        make_booking_event("3", "C"),
    ]
    orders = [
        order("1", timestamp_at(0)),
        order("2", timestamp_at(48)),
        order("3", timestamp_at(24)),
    ]
    expected = [
        ("A", 2, 1, 5.0, 1, 1, 1),
        ("B", 0, 1, 5.0, 2, 1, 1),
        ("C", 0, 2, 9.0, 2, 4, 4),
    ]
    assert_same_rows(
        run(
            analytics.customer_rfm_scores, shipments=shipments, shipment_metadata=orders
        ),
        expected,
    )


def test_customer_history_orders_late_arriving_messages_by_event_time(run):
    region_updates = [(0, "North"), (1, "North"), (9, "North"), (5, "East"), (5, None)]
    messages = make_message_rows(
        {
            "customer_id": "C",
            "last_updated": timestamp_at(hours),
            "customer_region": region,
        }
        for hours, region in region_updates
    )
    result_df = run(loading.customer_change_history, shipment_messages=messages)
    expected = [
        (1, "North", timestamp_at(0), timestamp_at(5)),
        (2, None, timestamp_at(5), timestamp_at(9)),
        (3, "North", timestamp_at(9), None),
    ]
    assert_same_rows(
        result_df.select("version_no", "customer_region", "valid_from", "valid_to"),
        expected,
    )


def test_reconciliation_reports_only_shipments_inconsistent_across_tables(run):
    history_rows = [
        {"shipment_id": shipment_id}
        for shipment_id in ("sound", "anonymous", "stranger", "unbooked", None)
    ]
    result_df = run(
        quality.reconcile_stored_tables,
        customers=[{"customer_id": "C"}],
        shipments=[
            make_booking_event("sound", "C"),
            make_booking_event("anonymous"),
            make_booking_event("stranger", "c"),
            make_booking_event("unseen", "C"),
        ],
        delivery_status=history_rows,
        shipment_metadata=history_rows,
    )
    assert_same_rows(
        result_df,
        [
            ("stranger", 1, 1, 1, True),
            ("unbooked", 0, 1, 1, False),
            ("unseen", 1, 0, 0, False),
        ],
    )


def test_accepted_values_check_requires_exact_match_and_ignores_nulls(run):
    shipments = [
        {"transport_mode": mode} for mode in ("air", "Air", "Air", "air ", "", None)
    ]
    expected = [
        ("shipments", "transport_mode", value, count)
        for value, count in (("Air", 2), ("air ", 1), ("", 1))
    ]
    assert_same_rows(run(quality.check_accepted_values, shipments=shipments), expected)


def test_value_range_bounds_are_inclusive(run):
    shipments = [
        {"shipment_weight": weight} for weight in (0.4, 0.5, 50.0, 50.5, 500.0, None)
    ]
    result_df = run(quality.check_value_ranges, shipments=shipments).drop(
        "table_name", "column_name"
    )
    assert_same_rows(result_df, [("below", 1, 0.4, 0.4), ("above", 2, 50.5, 500.0)])


def test_history_gaps_include_every_day_of_long_outage_and_exclude_exactly_half_baseline(
    run,
):
    daily_volumes = [10] * 28 + [0] * 30 + [4] * 12 + [5, 10]
    scans = [
        make_scan_event("A", 24 * day_offset)
        for day_offset, volume in enumerate(daily_volumes)
        for _ in range(volume)
    ]
    expected = [
        (day(day_offset), daily_volumes[day_offset], 10.0)
        for day_offset in range(28, 70)
    ]
    assert_same_rows(run(quality.status_history_gaps, delivery_status=scans), expected)


def test_lifecycle_rules_compare_with_strictly_earlier_rows_and_skip_null_comparisons(
    run,
):
    scans = [
        make_scan_event("A", 23, "pending", delivery_attempts=1.0),
        make_scan_event("A", 24, "pending", delivery_attempts=2.0),
        make_scan_event("A", 24, "delivered", delivery_attempts=1.0),
        *[make_scan_event("A", hours, "delayed") for hours in (30, 30, 40)],
        make_scan_event("A", 40, None, delivery_attempts=1.0),
        make_scan_event("B", 0, "delivered", actual_delivery_date=timestamp_at(0)),
        make_scan_event("B", 1, "returned"),
    ]
    metadata_rows = [
        {"shipment_id": shipment_id, "shipment_created_date": timestamp_at(hours)}
        for shipment_id, hours in (("A", 47), ("A", 99), ("C", 0))
    ]
    expected = [
        ("A", "before_creation", 1, timestamp_at(23), timestamp_at(23)),
        ("A", "conflicting_status", 1, timestamp_at(24), timestamp_at(24)),
        ("A", "undated_delivery", 1, timestamp_at(24), timestamp_at(24)),
        ("A", "moved_after_delivery", 2, timestamp_at(30), timestamp_at(40)),
        ("A", "attempts_fell", 1, timestamp_at(40), timestamp_at(40)),
    ]
    assert_same_rows(
        run(
            quality.check_shipment_lifecycle,
            delivery_status=scans,
            shipment_metadata=metadata_rows,
        ),
        expected,
    )
