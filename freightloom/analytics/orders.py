"""Shipment order dates. The metadata has one row per event, so it is aggregated or deduplicated before any join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from freightloom.functions.times import month_start
from freightloom.operators.joins import salted_join
from freightloom.operators.skew import HotKeys


def order_days(shipment_metadata: DataFrame) -> DataFrame:
    """Return the earliest ``order_day`` for each shipment that has an order date."""
    return (
        _filter_dated_shipments(shipment_metadata)
        .groupBy("shipment_id")
        .agg(F.min("order_date").cast("date").alias("order_day"))
    )


def customer_order_months(
    shipments: DataFrame, shipment_metadata: DataFrame
) -> DataFrame:
    """Return ``customer_id`` and ``order_month`` for each shipment and each of its recorded order months."""
    months = _filter_dated_shipments(shipment_metadata).select(
        "shipment_id", month_start(col("order_date")).alias("order_month")
    )
    bookings = shipments.select("shipment_id", "customer_id").filter(
        "customer_id IS NOT NULL"
    )
    hot_keys = HotKeys.find(shipments, "shipment_id")
    return salted_join(
        bookings.distinct(), months.distinct(), "shipment_id", hot_keys, "customer_id"
    ).drop("shipment_id")


def warehouse_orders(shipment_metadata: DataFrame) -> DataFrame:
    """Return metadata rows with a non-null warehouse ID, shipment ID and order date."""
    return _filter_dated_shipments(shipment_metadata).filter("warehouse_id IS NOT NULL")


def daily_warehouse_volume(shipment_metadata: DataFrame) -> DataFrame:
    """Count distinct shipments as ``volume`` per ``warehouse_id`` and ``order_day``."""
    return (
        warehouse_orders(shipment_metadata)
        .groupBy("warehouse_id", col("order_date").cast("date").alias("order_day"))
        .agg(count_distinct("shipment_id").alias("volume"))
    )


def _filter_dated_shipments(shipment_metadata: DataFrame) -> DataFrame:
    return shipment_metadata.filter(
        "shipment_id IS NOT NULL AND order_date IS NOT NULL"
    )
