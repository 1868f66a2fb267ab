"""Test that sketch-based queries match exact results within their stated error bounds."""

import math
from collections import Counter

import pytest

from freightloom.analytics import queries as analytics
from freightloom.quality import queries as quality
from freightloom.quality.profile import ID_COLUMNS, profile_columns, find_heavy_hitters
from freightloom.schema import STORED_TABLES, STRING
from tests.comparing import fetch_sql_rows


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_active_customers(spark, any_dir):
    exact_rows = fetch_sql_rows(
        any_dir,
        """SELECT kind, date_trunc(kind, order_date)::DATE, count(DISTINCT customer_id)
        FROM shipments JOIN shipment_metadata USING (shipment_id), unnest(['month', 'quarter', 'year']) AS kinds (kind)
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row.n_customers
        for row in analytics.approx_active_customers(spark, any_dir).collect()
    }
    assert estimates == {
        (granularity, start): approx_count(count)
        for granularity, start, count in exact_rows
    }


def test_delivery_time_quantiles(spark, any_dir):
    exact_rows = fetch_sql_rows(
        any_dir,
        """SELECT shipment_type, transport_mode, list(hours ORDER BY hours)
        FROM (SELECT shipment_id, shipment_type, transport_mode,
                date_diff('microsecond', min(last_updated),
                          min(last_updated) FILTER (current_status = 'delivered')) / 3.6e9 AS hours
              FROM shipments JOIN delivery_status USING (shipment_id) GROUP BY ALL)
        WHERE hours IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row
        for row in analytics.approx_delivery_time_quantiles(spark, any_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for shipment_type, transport_mode, durations in exact_rows:
        row = estimates[shipment_type, transport_mode]
        assert row.n_shipments == len(durations)
        for quantile, estimate in (
            (0.5, row.p50_hours),
            (0.9, row.p90_hours),
            (0.99, row.p99_hours),
        ):
            lower_bound = durations[
                max(math.floor((quantile - 0.005) * len(durations)), 1) - 1
            ]
            upper_bound = durations[math.ceil((quantile + 0.005) * len(durations)) - 1]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def assert_heavy_hitters(heavy_hitters, values):
    counts = Counter(value for value in values if value is not None)
    total = counts.total()
    assert {value for value, count in counts.items() if count >= 0.01 * total} <= {
        row.id_value for row in heavy_hitters
    }
    for row in heavy_hitters:
        assert counts[row.id_value] >= 0.009 * total
        assert abs(row.estimated_rows - counts[row.id_value]) <= 0.001 * total
        assert row.non_null_rows == total


def test_heavy_hitters(spark, any_dir):
    heavy_hitters = quality.approx_heavy_hitters(spark, any_dir).collect()
    for name in ID_COLUMNS:
        values = [
            value
            for (value,) in fetch_sql_rows(
                any_dir, f"SELECT {name} FROM shipment_metadata"
            )
        ]
        assert_heavy_hitters(
            [row for row in heavy_hitters if row.column_name == name], values
        )


def test_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'just in' WHEN id % 112 = 1 THEN 'just out' ELSE string(id) END AS code"
    )
    assert_heavy_hitters(
        find_heavy_hitters(df, ["code"]).collect(), df.toArrow()["code"].to_pylist()
    )


def test_column_profile(spark, any_dir):
    expected = {}
    for name, table in STORED_TABLES.items():
        rows = fetch_sql_rows(any_dir, f"SELECT * FROM {name}")
        for index, field in enumerate(table.schema):
            values = [row[index] for row in rows if row[index] is not None]
            blank_count = max_length = None
            if field.dataType == STRING:
                blank_count = sum(not value.strip(" ") for value in values)
                max_length = max(map(len, values), default=None)
            null_count = len(rows) - len(values)
            expected[name, field.name] = (
                len(rows),
                null_count,
                blank_count,
                max_length,
                approx_count(len(set(values))),
            )
    assert {
        row[:2]: row[2:]
        for row in quality.approx_column_profile(spark, any_dir).collect()
    } == expected


def test_distinct_count_is_within_tolerance_at_high_cardinality(spark):
    assert profile_columns(
        spark.range(500_000)
    ).first().distinct_values == approx_count(500_000)
