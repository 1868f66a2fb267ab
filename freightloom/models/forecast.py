"""Forecast daily order volume per warehouse."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    datediff,
    explode,
    greatest,
    lit,
    percentile,
    sequence,
    weekday,
)

from freightloom.analytics.orders import daily_warehouse_volume
from freightloom.operators.calendar import fill_missing_periods
from freightloom.sources.scratch import materialize

# Weight of the day before the forecast starts. Weights are rounded up to integers, so the minimum is 1.
_WEIGHT_SCALE = 1_000_000


def forecast_daily_volume(
    shipment_metadata: DataFrame,
    start: date,
    horizon_days: int = 28,
    half_life_days: float = 28,
) -> DataFrame:
    """Forecast daily volume from ``start`` using all prior history, and return it alongside the actual volume.

    The forecast is top-down because per-warehouse data is too sparse to show weekly seasonality. The network total
    for each weekday is a weighted median, which is robust to one-off sales, and is allocated to warehouses by their
    weighted share of all orders. Weights decay exponentially, halving every ``half_life_days``, but never reach 0.
    """
    end = start + timedelta(days=horizon_days)
    volumes = materialize(
        daily_warehouse_volume(
            shipment_metadata.filter(col("order_date") < _start_of_day(end))
        )
    )
    history = volumes.filter(col("order_day") < _date_literal(start))
    age_days = datediff(_date_literal(start), "order_day") - 1
    weight = greatest(
        ceil(_WEIGHT_SCALE * F.pow(0.5, age_days / half_life_days)), lit(1)
    )

    weighted_volume = F.sum(col("volume").cast("double") * weight)
    warehouse_shares = (
        history.groupBy("warehouse_id")
        .agg(weighted_volume.alias("orders"))
        .select(
            "warehouse_id",
            (col("orders") / history.select(weighted_volume).scalar()).alias("share"),
        )
    )
    return (
        warehouse_shares.withColumn("order_day", _explode_date_range(start, end))
        .withColumn("weekday", weekday("order_day"))
        .join(broadcast(_compute_weekday_medians(history, start, weight)), "weekday")
        .join(volumes, ["warehouse_id", "order_day"], "left")
        .selectExpr(
            "warehouse_id",
            "order_day AS forecast_day",
            "coalesce(volume, 0) AS actual_volume",
            "share * typical_total AS forecast_volume",
        )
    )


def _compute_weekday_medians(
    history: DataFrame, start: date, weight: Column
) -> DataFrame:
    """Return the weighted median network volume for all seven weekdays, counting days without orders as 0."""
    last_week = history.sparkSession.range(1, numPartitions=1).select(
        _explode_date_range(start - timedelta(7), start), lit(0)
    )
    volumes = history.select("order_day", "volume").union(last_week)
    daily_totals = volumes.groupBy("order_day").agg(F.sum("volume").alias("total"))
    by_weekday = fill_missing_periods(daily_totals, "order_day", "day").groupBy(
        weekday("order_day").alias("weekday")
    )
    return by_weekday.agg(percentile("total", 0.5, weight).alias("typical_total"))


def _explode_date_range(start: date, end_exclusive: date) -> Column:
    return explode(
        sequence(_date_literal(start), _date_literal(end_exclusive - timedelta(days=1)))
    )


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def _start_of_day(day: date) -> Column:
    return _date_literal(day).cast("timestamp_ntz")
