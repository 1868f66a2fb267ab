"""Revenue and profit by shipment, service, month and customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lag,
    lit,
    try_divide,
    year,
)

from freightloom.analytics.orders import order_days
from freightloom.functions.delivery import delivery_time
from freightloom.functions.measures import to_money_decimal
from freightloom.functions.times import month_start
from freightloom.operators.calendar import fill_missing_periods
from freightloom.operators.dedup import deduplicate_by_key
from freightloom.operators.joins import salted_join
from freightloom.operators.skew import HotKeys
from freightloom.operators.sliced_window import (
    OrderedWindow,
    apply_ordered_window,
    row_number,
    running_sum,
    total,
)
from freightloom.sources.scratch import materialize
from freightloom.sources.store import TableStore

SUMMARY_TABLE = "shipment_summary"
CUBE_DIMENSIONS = ("shipment_type", "priority_level", "transport_mode")


def shipment_summary(
    customers: DataFrame,
    shipments: DataFrame,
    delivery_status: DataFrame,
    shipment_metadata: DataFrame,
) -> DataFrame:
    """Join all four stored tables into one row per shipment so that dashboards do not double-count.

    Each table is reduced to one row per join key first. Joining the two history tables directly would
    cause a quadratic fan-out of each shipment's events.
    """
    booking_columns = ("customer_id", "revenue_generated", "shipment_cost")
    bookings = deduplicate_by_key(
        shipments.filter("shipment_id IS NOT NULL"), ["shipment_id"], booking_columns
    )
    orders = shipment_metadata.groupBy("shipment_id").agg(
        F.min("order_date").cast("date").alias("order_day"),
        count_distinct("vehicle_id").alias("vehicles"),
    )
    delivery_metrics = (
        delivery_status.distinct()
        .groupBy("shipment_id")
        .agg(
            count("*").alias("status_events"),
            F.min(delivery_time()).alias("delivered_at"),
            F.sum("distance_traveled").alias("total_distance"),
            F.sum("delivery_penalty").alias("total_penalty"),
        )
    )
    regions = customers.groupBy("customer_id").agg(
        F.min("customer_region").alias("customer_region")
    )

    per_shipment = bookings.join(orders, "shipment_id", "left").join(
        delivery_metrics, "shipment_id", "left"
    )
    hot_keys = HotKeys.find(shipments, "customer_id")
    enriched = salted_join(
        per_shipment,
        regions,
        "customer_id",
        hot_keys,
        spread_by="shipment_id",
        how="left",
    )
    return enriched.selectExpr(
        "shipment_id",
        *booking_columns,
        "customer_region",
        "order_day",
        "coalesce(vehicles, 0) AS vehicles",
        "coalesce(status_events, 0) AS status_events",
        "delivered_at",
        "coalesce(total_distance, 0) AS total_distance",
        "coalesce(total_penalty, 0) AS total_penalty",
        # The inner round removes floating-point error that could make an exact half cent round down.
        "round(round(revenue_generated - shipment_cost - coalesce(total_penalty, 0), 8), 2) AS profit",
    )


def write_shipment_summary(store: TableStore) -> DataFrame:
    """Rebuild the store's summary table and return it."""
    return store.publish(SUMMARY_TABLE, shipment_summary(**store.read_stored_tables()))


def profit_cube(shipments: DataFrame) -> DataFrame:
    """Aggregate revenue, cost and profit for every grouping set of shipment type, priority and transport mode.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), so 7 is the grand total. The
    cube expands its input eightfold, so it is pre-aggregated to one row per customer and dimension combination.
    """
    measures = {
        "total_revenue": F.sum("revenue_generated"),
        "total_cost": F.sum("shipment_cost"),
        "profit": F.sum(col("revenue_generated") - col("shipment_cost")),
        "loss_making": count_if(col("shipment_cost") > col("revenue_generated")),
    }
    pre_aggregated = shipments.groupBy(*CUBE_DIMENSIONS, "customer_id").agg(
        count("*").alias("n"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("n").alias("n_shipments"),
        count_distinct("customer_id").alias("n_customers"),
        *[F.sum(name).alias(name) for name in measures],
    )
    return cube.select(
        "rollup_level", *CUBE_DIMENSIONS, "n_shipments", "n_customers", *measures
    )


def monthly_revenue_growth(
    shipments: DataFrame, shipment_metadata: DataFrame
) -> DataFrame:
    """Compute revenue per calendar month, with year-to-date totals and month-over-month and year-over-year ratios."""
    prices = shipments.groupBy("shipment_id").agg(
        coalesce(F.max("revenue_generated"), lit(0.0)).alias("price")
    )
    monthly_revenue = (
        prices.join(order_days(shipment_metadata), "shipment_id")
        .groupBy(month_start(col("order_day")).alias("order_month"))
        .agg(count("*").alias("n_shipments"), F.sum("price").alias("revenue"))
    )
    # These windows process only one row per calendar month.
    month_window = Window.orderBy("order_month")
    ytd_window = month_window.partitionBy(year("order_month"))
    return fill_missing_periods(monthly_revenue, "order_month", "month").withColumns(
        {
            "year_to_date_revenue": F.sum("revenue").over(ytd_window),
            "month_ratio": try_divide("revenue", lag("revenue", 1).over(month_window)),
            "year_ratio": try_divide("revenue", lag("revenue", 12).over(month_window)),
        }
    )


def revenue_concentration(shipments: DataFrame) -> DataFrame:
    """Rank customers with positive revenue and compute their individual and cumulative shares of the total."""

    def add_rank_and_totals(df: DataFrame, window: OrderedWindow) -> DataFrame:
        amount = col("amount")
        return window.annotate(
            df,
            revenue_rank=row_number(),
            so_far=running_sum(amount),
            overall=total(amount),
        )

    customer_revenue = materialize(
        shipments.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.sum(to_money_decimal(col("revenue_generated"))).alias("amount"))
        .filter("amount > 0")
    ).withColumn("highest_first", -col("amount"))
    return apply_ordered_window(
        customer_revenue, [], ["highest_first", "customer_id"], add_rank_and_totals
    ).selectExpr(
        "customer_id",
        "double(amount) AS revenue",
        "revenue_rank",
        "double(amount) / double(overall) AS revenue_share",
        "double(so_far) / double(overall) AS cumulative_share",
    )
