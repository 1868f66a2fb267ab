"""Test that the models outperform naive baselines on held-out orders and handle edge-case input."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from freightloom.events.sql import CLEANED_MESSAGES
from freightloom.models import churn, examples, predictors, queries
from freightloom.models.forecast import forecast_daily_volume
from freightloom.models.segments import segment_customers
from freightloom.schema import SHIPMENT_METADATA, SHIPMENTS
from freightloom.sources.datasets import read_tables
from freightloom.sources.store import TableStore
from freightloom.sources.topic import FolderTopic
from freightloom.streaming.arrival import DeliveryEta
from freightloom.streaming.queries import stream_delivery_eta
from tests.building import timestamp_at, make_df, make_messages_df
from tests.comparing import assert_same_rows, fetch_sql_rows

LABEL_SQL_BY_QUERY = {
    queries.predict_late_delivery: "bool_or(actual_delivery_date > estimated_delivery_date)",
    queries.predict_delivery_days: "(min(actual_delivery_date) FILTER (current_status = 'delivered'))::DATE - ordered",
    queries.predict_shipment_cost: "min(shipment_cost)",
}


def query_expected_labels(data_dir, query, period):
    return fetch_sql_rows(
        data_dir,
        f"""SELECT shipment_id, {LABEL_SQL_BY_QUERY[query]} AS outcome
        FROM (FROM shipments QUALIFY count(*) OVER (PARTITION BY shipment_id) = 1)
        JOIN (SELECT shipment_id, min(order_date)::DATE AS ordered FROM shipment_metadata GROUP BY ALL)
            USING (shipment_id)
        LEFT JOIN delivery_status USING (shipment_id)
        WHERE ordered {"<" if period == "earlier" else ">="} DATE '2025-04-01'
        GROUP BY shipment_id, ordered HAVING outcome IS NOT NULL""",
    )


def query_daily_volumes(data_dir):
    rows = fetch_sql_rows(
        data_dir,
        """SELECT warehouse_id, order_date::DATE, count(DISTINCT shipment_id) FROM shipment_metadata
        WHERE warehouse_id IS NOT NULL AND shipment_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""",
    )
    return {(warehouse, day): volume for warehouse, day, volume in rows}


def test_late_delivery_model_meets_auc_and_calibration_thresholds(spark, large_dir):
    rows = queries.predict_late_delivery(spark, large_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        query_expected_labels(large_dir, queries.predict_late_delivery, "later"),
    )
    is_late = np.array([row.is_late for row in rows])
    scores = np.array([row.late_probability for row in rows])
    assert (scores[is_late, None] > scores[None, ~is_late]).mean() >= 0.62
    assert abs(scores.mean() - is_late.mean()) <= 0.07
    assert 0 <= scores.min() and scores.max() <= 1


@pytest.mark.parametrize(
    ("query", "ratio"),
    [(queries.predict_delivery_days, 0.85), (queries.predict_shipment_cost, 0.8)],
)
def test_regression_models_outperform_median_baseline(spark, large_dir, query, ratio):
    rows = query(spark, large_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], query_expected_labels(large_dir, query, "later")
    )
    actual, predicted = np.array([row[1:] for row in rows]).T
    median = np.median(
        [label for _, label in query_expected_labels(large_dir, query, "earlier")]
    )
    assert np.abs(actual - predicted).mean() <= ratio * np.abs(actual - median).mean()


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", LABEL_SQL_BY_QUERY)
def test_all_held_out_examples_have_valid_predictions(spark, request, data, query):
    data_dir = request.getfixturevalue(data)
    rows = query(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], query_expected_labels(data_dir, query, "later")
    )
    assert all(0 <= row[2] < math.inf for row in rows)


def test_backtest_has_no_label_leakage_and_saved_model_reproduces_scores(
    spark, sample_dir, tmp_path
):
    cutoff = date(2025, 4, 1)
    predictor = predictors.SHIPMENT_COST
    original_df = examples.cost_examples(
        *read_tables(spark, sample_dir, "shipments", "shipment_metadata")
    )
    is_held_out = col("order_day") >= cutoff.isoformat()
    tampered_df = original_df.withColumn(
        "shipment_cost", when(is_held_out, 1e6).otherwise(col("shipment_cost"))
    )
    predictor.backtest(tampered_df, cutoff, str(tmp_path / "tampered"))
    saved_model = PipelineModel.load(str(tmp_path / "tampered"))
    rescored_df = predictor.score(
        saved_model, original_df.filter(is_held_out).drop("shipment_cost")
    )
    expected_df = predictor.backtest(original_df, cutoff, str(tmp_path / "honest"))
    assert_same_rows(
        rescored_df.select("shipment_id", "expected_cost"),
        expected_df.drop("shipment_cost"),
    )


@pytest.mark.parametrize(
    "predictor", [predictors.LATE_DELIVERY, predictors.SHIPMENT_COST]
)
@pytest.mark.parametrize("training_rows", [0, 1])
def test_model_scores_invalid_bookings_with_little_or_no_training_data(
    spark, tmp_path, predictor, training_rows
):
    weights = [None, -1.0, 0.0, math.nan, math.inf, 1e11]
    bookings_df = make_df(
        spark,
        SHIPMENTS.schema,
        [{"shipment_weight": weight, "shipment_cost": 9.0} for weight in weights],
    )
    bookings_df = bookings_df.selectExpr(
        "*", "date(NULL) AS order_day", "false AS is_late"
    )
    model = predictor.train(bookings_df.limit(training_rows), str(tmp_path / "model"))
    scored_rows = predictor.score(model, bookings_df).collect()
    assert [0 <= row[predictor.prediction] < math.inf for row in scored_rows] == [
        True
    ] * len(weights)


def test_segments_meet_explained_variance_threshold(spark, large_dir):
    rows = queries.customer_segments(spark, large_dir).collect()
    features_sql = """SELECT customer_id, count(*), ifnull(avg(revenue_generated), 0), ifnull(avg(shipment_weight), 0),
        count(*) FILTER (shipment_type IN ('express', 'overnight')) / count(*)
        FROM shipments WHERE customer_id IS NOT NULL GROUP BY ALL"""
    assert_same_rows([row[:5] for row in rows], fetch_sql_rows(large_dir, features_sql))
    features = np.array([(math.log(row.n_shipments), *row[2:5]) for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    within_cluster_sse = sum(
        ((features[segments == k] - features[segments == k].mean(axis=0)) ** 2).sum()
        for k in range(5)
    )
    assert within_cluster_sse <= 0.6 * (features**2).sum()


@pytest.mark.parametrize(
    "weights",
    [[], [1.0], [1.0, 1.0, 1.0], [1.0, 1.0, 2.0, 7.0], [1.0, 1.0, None, math.nan]],
)
def test_customers_with_identical_features_share_segment_on_small_inputs(
    spark, weights
):
    rows = [
        {
            "customer_id": str(index),
            "shipment_weight": weight,
            "revenue_generated": weight,
            "shipment_type": shipment_type,
        }
        for index, weight in enumerate(weights)
        for shipment_type in (
            ["express"] if weight == 1.0 else ["standard", "standard"]
        )
    ]
    segmented_rows = segment_customers(make_df(spark, SHIPMENTS.schema, rows)).collect()
    assert [row.segment in range(5) for row in segmented_rows] == [True] * len(weights)
    assert len({row.segment for row in segmented_rows if row.avg_weight == 1.0}) <= 1


def test_forecast_covers_every_known_warehouse_and_day(spark, any_dir):
    volumes = query_daily_volumes(any_dir)
    start = date(2025, 5, 1)
    days = [start + timedelta(days=offset) for offset in range(28)]
    known_warehouses = {warehouse for warehouse, day in volumes if day < start}
    rows = queries.forecast_daily_volume(spark, any_dir).collect()
    expected = [
        (warehouse, day, volumes.get((warehouse, day), 0))
        for warehouse in known_warehouses
        for day in days
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.forecast_volume < math.inf for row in rows)


def test_forecast_outperforms_trailing_mean_baseline(spark, large_dir):
    lookback_start = date(2025, 4, 3)
    forecast_start = date(2025, 5, 1)
    recent_volumes = [
        volume
        for (_, day), volume in query_daily_volumes(large_dir).items()
        if lookback_start <= day < forecast_start
    ]
    grouped_by_day = queries.forecast_daily_volume(spark, large_dir).groupBy(
        "forecast_day"
    )
    daily_totals_df = grouped_by_day.sum("actual_volume", "forecast_volume")
    actual, forecast = np.array([row[1:] for row in daily_totals_df.collect()]).T
    assert (
        np.abs(actual - forecast).mean()
        <= 0.7 * np.abs(actual - sum(recent_volumes) / 28).mean()
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    monday = datetime(2025, 5, 5)
    order_dates = [
        monday - timedelta(weeks=weeks_ago) for weeks_ago in range(1, 9)
    ] * 2 + [monday - timedelta(days=6), monday] * 50
    rows = [
        {"warehouse_id": "W", "shipment_id": str(index), "order_date": day}
        for index, day in enumerate(order_dates)
    ]
    forecast_df = forecast_daily_volume(
        make_df(spark, SHIPMENT_METADATA.schema, rows), monday.date(), horizon_days=2
    )
    assert_same_rows(
        forecast_df, [("W", date(2025, 5, 5), 50, 2.0), ("W", date(2025, 5, 6), 0, 0.0)]
    )


def test_forecast_includes_warehouse_without_recent_orders(spark):
    monday = datetime(2025, 5, 5)
    orders = [
        ("recent", monday - timedelta(weeks=weeks_ago)) for weeks_ago in range(1, 9)
    ] + [("old", datetime(2015, 1, 1))]
    rows = [
        {"warehouse_id": warehouse, "shipment_id": str(day), "order_date": day}
        for warehouse, day in orders
    ]
    forecast_df = forecast_daily_volume(
        make_df(spark, SHIPMENT_METADATA.schema, rows), monday.date(), horizon_days=1
    )
    volumes = dict(forecast_df.select("warehouse_id", "forecast_volume").collect())
    assert 0 < volumes["old"] < 0.01 and volumes["old"] + volumes[
        "recent"
    ] == pytest.approx(1)


CUSTOMER_LABELS_SQL = """
SELECT customer_id, count(*) FILTER (ordered < '2025-04-01') AS past,
    NOT bool_or(ordered BETWEEN '2025-04-01' AND '2025-06-30')
FROM (SELECT DISTINCT customer_id, shipment_id FROM shipments)
JOIN (SELECT shipment_id, min(order_date)::DATE AS ordered FROM shipment_metadata GROUP BY ALL) USING (shipment_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING past > 0
"""

SCAN_LABELS_SQL = f"""
WITH scans AS MATERIALIZED ({CLEANED_MESSAGES})
SELECT msg_offset, shipment_id, last_updated,
    if(delivered >= last_updated, epoch(delivered - last_updated) / 3600, NULL)
FROM scans LEFT JOIN (
    SELECT shipment_id, min(last_updated) AS delivered FROM scans WHERE current_status = 'delivered' GROUP BY ALL
) USING (shipment_id)
WHERE shipment_id IS NOT NULL AND last_updated IS NOT NULL AND current_status IN ('pending', 'in transit', 'delayed')
"""


def test_churn_model_meets_auc_and_calibration_thresholds(spark, large_dir):
    rows = queries.predict_customer_churn(spark, large_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], fetch_sql_rows(large_dir, CUSTOMER_LABELS_SQL)
    )
    churned = np.array([row.churned for row in rows])
    scores = np.array([row.churn_probability for row in rows])
    assert (scores[churned, None] > scores[None, ~churned]).mean() >= 0.54
    assert abs(scores.mean() - churned.mean()) <= 0.1


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_churn_scores_all_existing_customers_without_leaking_future_bookings(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    cutoff = date(2025, 4, 1)
    rows = queries.predict_customer_churn(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], fetch_sql_rows(data_dir, CUSTOMER_LABELS_SQL)
    )
    customers_df, *order_dfs = read_tables(
        spark, data_dir, "customers", "shipments", "shipment_metadata"
    )
    pre_cutoff_args = (
        customers_df,
        churn.get_customer_bookings(*order_dfs).filter(col("order_day") < cutoff),
        cutoff,
    )
    pre_cutoff_scores_df = churn.score_churn(
        churn.train_churn_model(*pre_cutoff_args, str(tmp_path / "model")),
        *pre_cutoff_args,
    )
    assert_same_rows(
        pre_cutoff_scores_df.select("customer_id", "churn_probability"),
        [(row[0], row[3]) for row in rows],
    )


@pytest.mark.parametrize(
    "data", ["sample_dir", "large_dir", "awkward_dir", "empty_dir"]
)
def test_eta_covers_all_in_progress_scans_and_halves_median_baseline_error(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    rows = stream_delivery_eta(spark, data_dir).collect()
    assert_same_rows(
        [(*row[:3], row.actual_hours) for row in rows],
        fetch_sql_rows(data_dir, SCAN_LABELS_SQL),
    )
    assert all(0 <= row.predicted_hours < math.inf for row in rows)
    if data in ("sample_dir", "large_dir"):
        predicted, actual = np.array(
            [row[3:] for row in rows if row.actual_hours is not None]
        ).T
        assert (
            np.abs(actual - predicted).mean()
            <= 0.5 * np.abs(actual - np.median(actual)).mean()
        )


def test_eta_monitor_reuses_saved_model_after_restart(spark, sample_dir, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    scan = {
        "shipment_id": "S1",
        "current_status": "Pending",
        "last_updated": timestamp_at(0),
    }
    for offset, base_dir in enumerate([sample_dir, None]):
        monitor = DeliveryEta(
            spark,
            str(tmp_path / "monitor"),
            TableStore(spark, str(tmp_path / "store"), base_dir),
        )
        topic.publish(make_messages_df(spark, [scan], offset))
        monitor.catch_up(topic)
    first_eta, second_eta = (row.predicted_hours for row in monitor.result().collect())
    assert first_eta == second_eta > 0
