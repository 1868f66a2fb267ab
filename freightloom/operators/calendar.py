"""Gap filling for daily and monthly time series."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lead,
    sequence,
    when,
)


def fill_missing_periods(
    totals: DataFrame, date_column: str, unit: Literal["day", "month"]
) -> DataFrame:
    """Add a zero-filled row for each missing day or month between the first and last dates.

    ``totals`` has one row per date, so its size is bounded by the date range and it fits in a single partition.
    """
    date = col(date_column)
    step = expr(f"INTERVAL 1 {unit}")
    gap_end = coalesce(date_sub(lead(date).over(Window.orderBy(date)), 1), date)
    exploded = totals.withColumn("_until", gap_end).withColumn(
        "_date", explode(sequence(date, "_until", step))
    )
    metric_columns = [name for name in totals.columns if name != date_column]
    return exploded.select(
        col("_date").alias(date_column),
        *[
            when(col("_date") == date, col(name)).otherwise(0).alias(name)
            for name in metric_columns
        ],
    )
