"""Predict at the start of a quarter which customers will churn, i.e. make no bookings in it.

The model is trained on the previous quarter, with features computed as of its start and labels taken from its
bookings. This avoids data leakage from the target quarter and lets a saved model score any later quarter.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
)

from freightloom.analytics.orders import order_days
from freightloom.models.predictors import Predictor
from freightloom.operators.joins import salted_join
from freightloom.operators.skew import HotKeys
from freightloom.sources.scratch import materialize

MONTHS_PER_QUARTER = 3

CHURN = Predictor(
    "churned",
    "churn_probability",
    numbers={
        "volume": "ln(past_bookings)",
        "recent_volume": "log1p(recent_bookings)",
        "absence": "log1p(days_since_last / 90)",
        "tenure": "log1p(days_since_first / 90)",
    },
    is_probability=True,
    categories={
        "kind": "coalesce(trim(customer_type), '')",
        "habit": "string(least(past_bookings, 8))",
    },
    buckets=64,
)


def get_customer_bookings(
    shipments: DataFrame, shipment_metadata: DataFrame
) -> DataFrame:
    """Return ``customer_id`` and ``order_day`` for each distinct customer-shipment pair with an order date."""
    pairs = shipments.select("customer_id", "shipment_id").dropna().distinct()
    hot_keys = HotKeys.find(shipments, "shipment_id")
    return salted_join(
        pairs, order_days(shipment_metadata), "shipment_id", hot_keys, "customer_id"
    ).drop("shipment_id")


def train_churn_model(
    customers: DataFrame, bookings: DataFrame, quarter_start: date, model_path: str
) -> PipelineModel:
    """Train on the bookings before ``quarter_start`` and save the model to a new path."""
    examples = _build_churn_features(
        customers, bookings, add_months(lit(quarter_start), -MONTHS_PER_QUARTER)
    )
    return CHURN.train(materialize(examples), model_path)


def score_churn(
    model: PipelineModel, customers: DataFrame, bookings: DataFrame, quarter_start: date
) -> DataFrame:
    """Return the quarter's ``churn_probability`` and ``churned`` label to date for customers with prior bookings."""
    scored = CHURN.score(
        model, _build_churn_features(customers, bookings, lit(quarter_start))
    )
    return scored.select("customer_id", "past_bookings", "churned", "churn_probability")


def _build_churn_features(
    customers: DataFrame, bookings: DataFrame, cutoff: Column
) -> DataFrame:
    """Build features as of ``cutoff`` and the following quarter's churn label for customers with prior bookings."""
    order_day = col("order_day")
    past_order_day = when(order_day < cutoff, order_day)
    booking_stats = bookings.groupBy("customer_id").agg(
        count(past_order_day).alias("past_bookings"),
        count_if(past_order_day >= add_months(cutoff, -MONTHS_PER_QUARTER)).alias(
            "recent_bookings"
        ),
        datediff(cutoff, F.max(past_order_day)).alias("days_since_last"),
        datediff(cutoff, F.min(past_order_day)).alias("days_since_first"),
        bool_and(
            (order_day < cutoff) | (order_day >= add_months(cutoff, MONTHS_PER_QUARTER))
        ).alias("churned"),
    )
    customer_types = customers.groupBy("customer_id").agg(
        F.min("customer_type").alias("customer_type")
    )
    return booking_stats.filter("past_bookings > 0").join(
        customer_types, "customer_id", "left"
    )
