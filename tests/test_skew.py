"""Verify that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, struct

from freightloom.operators import joins
from freightloom.operators.dedup import deduplicate_by_key, filter_new_keys
from freightloom.operators.skew import SALT_COLUMN, HotKeys
from freightloom.operators.sliced_window import (
    lead_struct,
    max_before,
    apply_ordered_window,
    row_number,
    lag_struct,
    running_sum,
    total,
)
from freightloom.reports.historical import aggregate_monthly_orders
from freightloom.session import setting
from tests.comparing import assert_same_rows, get_physical_plan

ROW_COUNT = 12_000


@pytest.fixture
def skewed(spark):
    """Return skewed data: half the rows share a hot key with tightly clustered times, and a sixth have a null key."""
    return spark.range(ROW_COUNT).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 != 0 THEN string(id % 997) END AS key",
        "if(id < 10, -1e15 * id, id) AS time",
        "id * 7919 % 101 AS amount",
        "nullif(id * 31 % 5003, 0) AS reading",
    )


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE and auto-broadcast, which at this size would coalesce to one partition and broadcast every join."""
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


def get_max_partition_fraction(rows) -> float:
    return max(rows.rdd.glom().map(len).collect()) / ROW_COUNT


def all_measures(rows, window):
    amount = col("amount")
    return window.annotate(
        rows,
        before=lag_struct("reading"),
        after=lead_struct("reading"),
        place=row_number(),
        so_far=running_sum(amount),
        overall=total(amount),
        record=max_before("reading"),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_matches_native_window(skewed, keys):
    window = Window.partitionBy(*keys).orderBy("time")
    expected_df = skewed.select(
        "*",
        lag(struct("reading")).over(window),
        lead(struct("reading")).over(window),
        F.row_number().over(window),
        F.sum("amount").over(window),
        F.sum("amount").over(Window.partitionBy(*keys)),
        F.max("reading").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert_same_rows(
        apply_ordered_window(skewed, keys, ["time"], all_measures), expected_df
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_distributes_hot_key(skewed, fixed_partitions, keys):
    assert (
        get_max_partition_fraction(
            apply_ordered_window(skewed, keys, ["time"], all_measures)
        )
        < 0.3
    )


def test_salted_join_matches_plain_join_and_distributes_hot_key(
    skewed, fixed_partitions
):
    lookup_df = skewed.filter("key != '1'").groupBy("key").count()
    hot_keys = HotKeys.find(skewed, "key")
    joined_df = joins.salted_join(
        skewed, lookup_df, "key", hot_keys, spread_by="time", how="left"
    )
    assert len(hot_keys.hashes) == 2 and SALT_COLUMN not in joined_df.columns
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
    assert get_max_partition_fraction(joined_df) < 0.3


def test_deduplication_reduces_each_key_before_any_shuffle_or_join(
    skewed, fixed_partitions
):
    new_df = filter_new_keys(
        deduplicate_by_key(skewed, ["key"], ["time"]),
        skewed.filter("amount = 1"),
        ["key"],
    )
    plan = get_physical_plan(new_df)
    operators = [line.split()[1] for line in plan.splitlines() if line.startswith("(")]
    assert (
        operators.index("WindowGroupLimit")
        < operators.index("Exchange")
        < operators.index("SortMergeJoin")
    )
    assert operators.count("Exchange") == 2


@pytest.mark.parametrize(
    ("batch_size", "is_broadcast"),
    [
        (10, True),
        (joins.MAX_BROADCAST_KEYS + 1, True),
        (joins.MAX_BROADCAST_KEYS * joins.MAX_KEYS_PER_WORD + 1, False),
    ],
)
def test_batch_is_broadcast_only_within_size_limit(skewed, batch_size, is_broadcast):
    filtered_df = joins.prefilter_by_batch_keys(
        skewed, skewed.filter("key = '5'").select("key").distinct(), ["key"], batch_size
    )
    assert ("BroadcastExchange" in get_physical_plan(filtered_df)) == is_broadcast
    assert_same_rows(
        filtered_df, skewed.filter("key = '5'") if is_broadcast else skewed
    )


def test_large_batch_uses_bounded_prefilter_without_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 250)
    filtered_df = joins.prefilter_by_batch_keys(
        spark.range(100_000), spark.range(0, 100_000, 100), ["id"], 1000
    )
    assert (
        filtered_df.filter("id % 100 = 0").count() == 1000
        and filtered_df.count() < 3000
    )


def test_aqe_splits_historical_join_on_skewed_shipment_id(spark):
    shipments_df = spark.range(60_000).selectExpr(
        "if(id % 10 = 0, string(id), 'hot') AS shipment_id",
        "md5(string(id)) AS customer_id",
        "1D AS revenue_generated",
        "1D AS shipment_cost",
    )
    metadata_df = shipments_df.selectExpr(
        "shipment_id", "date_add(DATE '2025-01-01', length(shipment_id)) AS order_date"
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"),
    ):
        monthly_df = aggregate_monthly_orders(
            shipments_df, metadata_df, by=["customer_id"]
        )
        assert len(monthly_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(monthly_df)


def test_salted_join_distributes_composite_hot_key(skewed, fixed_partitions):
    df = skewed.withColumn("kind", expr("if(key = 'hot', 0, amount % 3)"))
    join_keys = ["key", "kind"]
    lookup_df = df.groupBy(join_keys).count()
    joined_df = joins.salted_join(
        df, lookup_df, join_keys, HotKeys.probed(df, join_keys), spread_by="time"
    )
    assert get_max_partition_fraction(joined_df) < 0.3
    assert_same_rows(joined_df, df.join(lookup_df, join_keys))


def test_replication_factor_scales_with_key_frequency(spark):
    df = spark.range(ROW_COUNT).selectExpr("if(id % 2 = 0, 0, id % 12) AS key")
    lookup_df = spark.range(13).toDF("key")
    replica_counts = dict(
        HotKeys.probed(df, "key")
        .replicate(lookup_df, "key")
        .groupBy("key")
        .count()
        .collect()
    )
    assert replica_counts.pop(0) > 12
    assert all(
        1 < count <= 4 if key % 2 else count == 1
        for key, count in replica_counts.items()
    )
