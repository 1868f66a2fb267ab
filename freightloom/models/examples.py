"""Labelled examples for the shipment models: booking-time features joined with observed outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, datediff, first, struct

from freightloom.analytics.orders import order_days
from freightloom.functions.delivery import is_delivered, is_late

BOOKING_COLUMNS = (
    "shipment_type",
    "priority_level",
    "transport_mode",
    "temperature_sensitivity",
    "origin_country",
    "destination_country",
    "shipment_weight",
    "shipment_length",
    "shipment_width",
    "shipment_height",
)


def get_bookings(
    shipments: DataFrame, shipment_metadata: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each shipment's booking columns and ``order_day``. Duplicated IDs are ambiguous and are excluded."""
    columns = (*BOOKING_COLUMNS, *extra_columns)
    unique_shipments = (
        shipments.groupBy("shipment_id")
        .agg(count("*").alias("copies"), first(struct(*columns)).alias("booking"))
        .filter("copies = 1")
    )
    return unique_shipments.select("shipment_id", "booking.*").join(
        order_days(shipment_metadata), "shipment_id"
    )


def lateness_examples(
    shipments: DataFrame, shipment_metadata: DataFrame, delivery_status: DataFrame
) -> DataFrame:
    """Return bookings with both actual and estimated delivery dates, labelled with ``is_late``."""
    labels = (
        delivery_status.filter(
            "actual_delivery_date IS NOT NULL AND estimated_delivery_date IS NOT NULL"
        )
        .groupBy("shipment_id")
        .agg(bool_or(is_late()).alias("is_late"))
    )
    return get_bookings(shipments, shipment_metadata).join(labels, "shipment_id")


def delivery_day_examples(
    shipments: DataFrame, shipment_metadata: DataFrame, delivery_status: DataFrame
) -> DataFrame:
    """Return delivered bookings, labelled with the ``actual_days`` from order to delivery."""
    delivery_dates = (
        delivery_status.filter(is_delivered() & col("actual_delivery_date").isNotNull())
        .groupBy("shipment_id")
        .agg(F.min("actual_delivery_date").alias("delivered_on"))
    )
    delivered = get_bookings(shipments, shipment_metadata).join(
        delivery_dates, "shipment_id"
    )
    return delivered.withColumn(
        "actual_days", datediff("delivered_on", "order_day")
    ).drop("delivered_on")


def cost_examples(shipments: DataFrame, shipment_metadata: DataFrame) -> DataFrame:
    """Return bookings with a non-null ``shipment_cost``."""
    return get_bookings(shipments, shipment_metadata, "shipment_cost").filter(
        "shipment_cost IS NOT NULL"
    )
