"""The six historical reports, intended for quarterly refresh.

They show seasonality by grouping on the month or quarter of the order date across all years. Five of them roll
up ``aggregate_monthly_orders``, so a refresh joins the two large tables once instead of five times.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    month,
    quarter,
)

ORDER_DIMENSIONS = ("customer_id", "shipment_type")


def aggregate_monthly_orders(
    shipments: DataFrame,
    shipment_metadata: DataFrame,
    by: Sequence[str] = ORDER_DIMENSIONS,
) -> DataFrame:
    """Aggregate the shipment-metadata join by ``month`` and the ``by`` columns.

    Returns the joined row count (``pairs``), ``revenue`` and ``cost``, counting each shipment once per metadata
    row. To avoid join fan-out, metadata is pre-aggregated to at most 13 rows per shipment (12 months plus null)
    and the row counts are used as weights. If one shipment ID is stored under many customers, adaptive query
    execution splits the skewed join partition.
    """
    shipment_totals_df = shipments.groupBy("shipment_id", *by).agg(
        count("*").alias("pairs"),
        F.sum("revenue_generated").alias("revenue"),
        F.sum("shipment_cost").alias("cost"),
    )
    metadata_counts_df = shipment_metadata.groupBy(
        "shipment_id", month("order_date").alias("month")
    ).count()
    return (
        shipment_totals_df.join(metadata_counts_df, "shipment_id")
        .groupBy("month", *by)
        .agg(
            *[
                F.sum(col(name) * col("count")).alias(name)
                for name in ("pairs", "revenue", "cost")
            ]
        )
    )


def customer_acquisition_by_region(
    monthly_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count distinct customers with orders per month and region, both new and returning."""
    regions_df = customers.select("customer_id", "customer_region").distinct()
    monthly_customers_df = (
        monthly_orders.select("month", "customer_id")
        .distinct()
        .join(regions_df, "customer_id")
    )
    return _aggregate_by_month(
        monthly_customers_df, "customer_region", new_customers=count("*")
    )


def customer_retention_trends(monthly_orders: DataFrame) -> DataFrame:
    """Count distinct customers with orders per month, both new and returning."""
    return _aggregate_by_month(
        monthly_orders, repeat_customers=count_distinct("customer_id")
    )


def monthly_revenue_cost(monthly_orders: DataFrame) -> DataFrame:
    """Sum revenue and cost per month."""
    return _aggregate_by_month(
        monthly_orders, total_revenue=F.sum("revenue"), total_cost=F.sum("cost")
    )


def shipment_type_revenue(monthly_orders: DataFrame) -> DataFrame:
    """Sum revenue per month and shipment type."""
    return _aggregate_by_month(
        monthly_orders, "shipment_type", revenue=F.sum("revenue")
    )


def shipment_types_over_time(monthly_orders: DataFrame) -> DataFrame:
    """Count joined shipment-metadata rows per month and shipment type."""
    return _aggregate_by_month(
        monthly_orders, "shipment_type", shipment_count=F.sum("pairs")
    )


def shipment_vol_by_season(shipment_metadata: DataFrame) -> DataFrame:
    """Count metadata rows per quarter."""
    return (
        shipment_metadata.groupBy(quarter("order_date").alias("quarter"))
        .agg(count("*").alias("shipment_volume"))
        .orderBy(asc_nulls_last("quarter"))
    )


def _aggregate_by_month(
    df: DataFrame, *group_cols: str, **measures: Column
) -> DataFrame:
    """Aggregate by month and ``group_cols``, sorting by month ascending, then by the first measure descending."""
    agg_df = df.groupBy("month", *group_cols).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    first_measure_desc = desc_nulls_last(next(iter(measures)))
    return agg_df.orderBy(
        asc_nulls_last("month"), first_measure_desc, *map(asc_nulls_last, group_cols)
    )
