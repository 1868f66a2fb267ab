"""Predict the hours remaining until a shipment is delivered from a single scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from freightloom.functions.delivery import delivery_time
from freightloom.functions.times import hours_between
from freightloom.models.predictors import Predictor
from freightloom.operators.dedup import deduplicate_by_key
from freightloom.operators.joins import salted_join
from freightloom.operators.skew import HotKeys
from freightloom.schema import IN_PROGRESS_STATUSES

# Model input columns. Every message contains all of them, so scoring needs no lookups.
SCAN_COLUMNS = (
    "current_status",
    "last_updated",
    "estimated_delivery_date",
    "current_country",
    "current_postal_code",
    "delivery_attempts",
    "delay_reason",
)
ROUTE_COLUMNS = (
    "transport_mode",
    "shipment_type",
    "origin_country",
    "destination_country",
    "destination_postal_code",
)


def _feature_cross(*exprs: str) -> str:
    return f"string(array({', '.join(f'string({expr})' for expr in exprs)}))"


_HOURS_TO_ESTIMATE = (
    "CAST(estimated_delivery_date - last_updated AS DECIMAL(18, 6)) / 3600"
)
# Buckets are narrow near the estimated delivery time and widen further from it.
_TIME_REMAINING_BUCKET = (
    f"signum({_HOURS_TO_ESTIMATE}) * least(round(sqrt(abs({_HOURS_TO_ESTIMATE}))), 25)"
)
_ROUTE = _feature_cross("trim(transport_mode)", "origin_country = destination_country")
_DELIVERY_STAGE = """CASE WHEN delivery_attempts > 0 THEN 'door' WHEN current_country != destination_country THEN 'abroad'
    WHEN current_postal_code = destination_postal_code THEN 'depot' ELSE 'country' END"""

REMAINING_HOURS = Predictor(
    "actual_hours",
    "predicted_hours",
    numbers={"promised": f"ln(12 + least(greatest({_HOURS_TO_ESTIMATE}, 0), 1000))"},
    categories={
        "stage": _feature_cross("current_status", _DELIVERY_STAGE, _ROUTE),
        "service": _feature_cross("trim(shipment_type)", _DELIVERY_STAGE, _ROUTE),
        "time_left": _feature_cross(_TIME_REMAINING_BUCKET, _DELIVERY_STAGE),
        "hindrance": _feature_cross("current_status", "trim(delay_reason)"),
        "time_of_day": _feature_cross("hour(last_updated) div 4", _DELIVERY_STAGE),
        "weekday": _feature_cross("weekday(last_updated)"),
    },
    buckets=1024,
)


def with_remaining_hours(
    scans: DataFrame, deliveries: DataFrame, how: str = "left"
) -> DataFrame:
    """Join scans to ``deliveries`` on ``shipment_id`` and replace ``delivered_at`` with ``actual_hours``.

    ``actual_hours`` is the time from scan to delivery, or null if the delivery precedes the scan.
    """
    hot_keys = HotKeys.find(scans, "shipment_id")
    joined = salted_join(
        scans, deliveries, "shipment_id", hot_keys, spread_by="last_updated", how=how
    )
    scanned_at = col("last_updated")
    delivered_at = col("delivered_at")
    remaining_hours = when(
        delivered_at >= scanned_at, hours_between(scanned_at, delivered_at)
    )
    return joined.withColumn("actual_hours", remaining_hours).drop("delivered_at")


def build_remaining_hours_examples(
    shipments: DataFrame, delivery_status: DataFrame
) -> DataFrame:
    """Build training examples from in-progress scans of shipments delivered later, with route columns if available."""
    deliveries = (
        delivery_status.groupBy("shipment_id")
        .agg(F.min(delivery_time()).alias("delivered_at"))
        .dropna()
    )
    routes = deduplicate_by_key(
        shipments.select("shipment_id", *ROUTE_COLUMNS), ["shipment_id"], ROUTE_COLUMNS
    )
    scans = delivery_status.filter(
        col("current_status").isin(*IN_PROGRESS_STATUSES)
    ).select("shipment_id", *SCAN_COLUMNS)
    return with_remaining_hours(
        scans, deliveries.join(routes, "shipment_id", "left"), "inner"
    ).dropna(subset="actual_hours")
