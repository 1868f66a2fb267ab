"""Shipment delivery expressions over the ``delivery_status`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from freightloom.schema import DELIVERED


def is_delivered() -> Column:
    return col("current_status") == DELIVERED


def delivery_time() -> Column:
    """Return ``last_updated`` for delivered rows, otherwise null. The minimum per shipment is its delivery time."""
    return when(is_delivered(), col("last_updated"))


def is_late() -> Column:
    """Return whether delivery was after the estimated date, or null if either date is missing."""
    return col("actual_delivery_date") > col("estimated_delivery_date")


def is_on_time() -> Column:
    """Return whether delivery was on or before the estimated date, or null if either date is missing."""
    return ~is_late()
