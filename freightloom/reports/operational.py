"""The 17 operational reports, intended for refresh every few minutes.

Rows are counted as stored: duplicates and null IDs are included, grouping keys are not normalized, and nulls form
their own group. See ``freightloom.analytics`` for equivalents that count each shipment once. DataFrame parameter
names must match the stored table names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    lit,
)

from freightloom.functions.delivery import is_delivered, is_late, is_on_time
from freightloom.functions.measures import percentage
from freightloom.schema import NO_DELAY_REASON


def total_shipments_by_shipment_type(shipments: DataFrame) -> DataFrame:
    """Count rows per shipment type."""
    return _aggregate_and_sort(shipments, "shipment_type", total_shipments=count("*"))


def shipments_by_priority_level(shipments: DataFrame) -> DataFrame:
    """Count rows per priority level."""
    return _aggregate_and_sort(shipments, "priority_level", total_shipments=count("*"))


def revenue_vs_cost_by_transport_mode(shipments: DataFrame) -> DataFrame:
    """Sum revenue and cost per transport mode."""
    return _aggregate_and_sort(
        shipments,
        "transport_mode",
        total_revenue=F.sum("revenue_generated"),
        total_cost=F.sum("shipment_cost"),
    )


def average_shipment_cost_by_priority(shipments: DataFrame) -> DataFrame:
    """Return the average shipment cost per priority level."""
    return _aggregate_and_sort(
        shipments, "priority_level", avg_cost=avg("shipment_cost")
    )


def insurance_vs_penalty_costs(
    shipments: DataFrame, delivery_status: DataFrame
) -> DataFrame:
    """Sum insurance coverage and penalties over the shipment-status join.

    A shipment's insurance is counted once per status row. To avoid join fan-out, each side is pre-aggregated to
    one row per shipment, and its sum is weighted by the other side's row count.
    """
    insurance_df = shipments.groupBy("shipment_id").agg(
        F.sum("insurance_coverage").alias("insurance"),
        count("*").alias("shipment_rows"),
    )
    penalties_df = delivery_status.groupBy("shipment_id").agg(
        F.sum("delivery_penalty").alias("penalty"), count("*").alias("status_rows")
    )
    return insurance_df.join(penalties_df, "shipment_id").selectExpr(
        "sum(insurance * status_rows) AS total_insurance",
        "sum(penalty * shipment_rows) AS total_penalty",
    )


def active_customers_by_region(customers: DataFrame) -> DataFrame:
    """Count distinct customers per region. Every stored customer is considered active."""
    return _aggregate_and_sort(
        customers, "customer_region", active_customers=count_distinct("customer_id")
    )


def customer_type_distribution(customers: DataFrame) -> DataFrame:
    """Return the percentages of individual and business customers. The denominator includes all other types."""
    percentage_exprs = {
        f"{type_name}_customer_percentage": percentage(
            count_if(col("customer_type") == type_name), count("*")
        )
        for type_name in ("individual", "business")
    }
    return customers.agg(*[expr.alias(name) for name, expr in percentage_exprs.items()])


def top_revenue_generating_customers(
    customers: DataFrame, shipments: DataFrame, *, top: int = 10
) -> DataFrame:
    """Return the top customers by revenue. Duplicate customer rows with the same ID and name multiply the total.

    Revenue is pre-aggregated per customer, so a customer with many shipments contributes one row to the join.
    """
    full_name = concat("first_name", lit(" "), "last_name").alias("customer_name")
    names_df = customers.groupBy("customer_id", full_name).agg(
        count("*").alias("customer_rows")
    )
    revenue_df = shipments.groupBy("customer_id").agg(
        F.sum("revenue_generated").alias("revenue")
    )
    return (
        names_df.join(revenue_df, "customer_id")
        .selectExpr(
            "customer_id", "customer_name", "revenue * customer_rows AS total_revenue"
        )
        .orderBy(
            desc_nulls_last("total_revenue"),
            "customer_id",
            asc_nulls_last("customer_name"),
        )
        .limit(top)
    )


def delivery_attempts_per_shipment(delivery_status: DataFrame) -> DataFrame:
    """Count status rows per shipment. Each row counts as an attempt; ``delivery_attempts`` is ignored."""
    return _aggregate_and_sort(delivery_status, "shipment_id", attempt_count=count("*"))


def ontime_delivery_rate(delivery_status: DataFrame) -> DataFrame:
    """Return the percentage of status rows with an on-time delivery. The denominator includes rows with null dates."""
    return delivery_status.agg(
        F.round(percentage(count_if(is_on_time()), count("*")), 2).alias(
            "on_time_percentage"
        )
    )


def reasons_for_delay(delivery_status: DataFrame) -> DataFrame:
    """Count status rows per delay reason, excluding null and ``n/a``."""
    with_reason_df = delivery_status.filter(col("delay_reason") != NO_DELAY_REASON)
    return _aggregate_and_sort(with_reason_df, "delay_reason", occurrences=count("*"))


def shipment_volume_over_time(shipment_metadata: DataFrame) -> DataFrame:
    """Count metadata rows per order date, earliest first. Dates with no rows are omitted."""
    return (
        shipment_metadata.groupBy(col("order_date").cast("date").alias("shipment_date"))
        .agg(count("*").alias("shipment_volume"))
        .orderBy(asc_nulls_last("shipment_date"))
    )


def vehicle_utilization(shipment_metadata: DataFrame) -> DataFrame:
    """Count metadata rows per vehicle."""
    return _aggregate_and_sort(
        shipment_metadata, "vehicle_id", total_shipments=count("*")
    )


def warehouse_utilization(shipment_metadata: DataFrame) -> DataFrame:
    """Count metadata rows per warehouse."""
    return _aggregate_and_sort(
        shipment_metadata, "warehouse_id", total_shipments=count("*")
    )


def current_status_of_active_shipments(delivery_status: DataFrame) -> DataFrame:
    """Return all rows with a status other than delivered, even if the shipment was delivered later."""
    return delivery_status.filter(~is_delivered()).select(
        "shipment_id",
        "current_status",
        "current_address",
        "current_country",
        "last_updated",
    )


def delayed_shipments(delivery_status: DataFrame) -> DataFrame:
    """Return all status rows whose actual delivery date is later than the estimate."""
    return delivery_status.filter(is_late()).select(
        "shipment_id", "estimated_delivery_date", "actual_delivery_date", "delay_reason"
    )


def distance_traveled(delivery_status: DataFrame) -> DataFrame:
    """Sum the distance traveled across each shipment's status rows."""
    return delivery_status.groupBy("shipment_id").agg(
        F.sum("distance_traveled").alias("total_distance_traveled")
    )


def _aggregate_and_sort(df: DataFrame, group_col: str, **measures: Column) -> DataFrame:
    """Aggregate by ``group_col`` and sort by the first measure descending.

    Ties are broken by ``group_col``. This makes the order deterministic and avoids partition skew in the sort
    when millions of shipments have the same count.
    """
    agg_df = df.groupBy(group_col).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    return agg_df.orderBy(
        desc_nulls_last(next(iter(measures))), asc_nulls_last(group_col)
    )
