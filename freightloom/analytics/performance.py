"""Performance metrics for lanes, agents and warehouses, computed over distinct shipments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    percentile_approx,
    unix_date,
    when,
)

from freightloom.analytics.orders import daily_warehouse_volume
from freightloom.functions.delivery import delivery_time, is_delivered, is_late
from freightloom.functions.measures import percentage
from freightloom.functions.times import hours_between
from freightloom.operators.joins import salted_join
from freightloom.operators.skew import HotKeys

LANE = ("origin_country", "destination_country", "transport_mode")

# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def lane_performance(shipments: DataFrame, delivery_status: DataFrame) -> DataFrame:
    """Compute on-time delivery metrics per origin, destination and transport mode.

    A shipment is finished once a row has both actual and estimated delivery dates. Its delay is the maximum over those rows.
    """
    outcomes = (
        delivery_status.filter(
            "actual_delivery_date IS NOT NULL AND estimated_delivery_date IS NOT NULL"
        )
        .groupBy("shipment_id")
        .agg(
            F.max(datediff("actual_delivery_date", "estimated_delivery_date")).alias(
                "days_late"
            )
        )
    )
    lanes = (
        shipments.filter("shipment_id IS NOT NULL")
        .select("shipment_id", *LANE)
        .distinct()
    )
    was_late = col("days_late") > 0
    return (
        _with_outcomes(lanes, shipments, outcomes, "origin_country", "left")
        .groupBy(*LANE)
        .agg(
            count("*").alias("n_shipments"),
            count("days_late").alias("finished"),
            count_if(was_late).alias("late"),
            percentage(count_if(~was_late), count("days_late")).alias(
                "on_time_percentage"
            ),
            avg(when(was_late, col("days_late"))).alias("avg_days_late"),
        )
    )


def agent_scorecard(
    shipment_metadata: DataFrame, delivery_status: DataFrame
) -> DataFrame:
    """Aggregate deliveries, lateness, attempts and penalties per agent. Shared shipments count fully for each agent."""
    assignments = (
        shipment_metadata.filter(
            "delivery_agent_id IS NOT NULL AND shipment_id IS NOT NULL"
        )
        .select("delivery_agent_id", "shipment_id")
        .distinct()
    )
    outcomes = delivery_status.groupBy("shipment_id").agg(
        bool_or(is_delivered()).alias("was_delivered"),
        bool_or(is_late()).alias("was_late"),
        F.max("delivery_attempts").alias("attempts"),
        F.max("delivery_penalty").alias("penalty"),
    )
    return (
        _with_outcomes(
            assignments, shipment_metadata, outcomes, "delivery_agent_id", "left"
        )
        .groupBy("delivery_agent_id")
        .agg(
            count("*").alias("n_shipments"),
            count_if("was_delivered").alias("delivered"),
            count_if("was_late").alias("late"),
            avg("attempts").alias("avg_attempts"),
            coalesce(F.sum("penalty"), lit(0.0)).alias("total_penalty"),
        )
    )


def warehouse_lead_times(shipment_metadata: DataFrame) -> DataFrame:
    """Summarise days from order to shipment creation per warehouse. Negative lead times are counted, not averaged.

    Exact quantiles are computed from a histogram of whole days, so memory usage does not grow with a
    warehouse's shipment volume.
    """
    lead_times = (
        shipment_metadata.filter("warehouse_id IS NOT NULL AND shipment_id IS NOT NULL")
        .groupBy("warehouse_id", "shipment_id")
        .agg(
            datediff(F.min("shipment_created_date"), F.min("order_date")).alias("days")
        )
    )
    histogram = (
        lead_times.filter("days IS NOT NULL")
        .groupBy("warehouse_id", "days")
        .agg(count("*").alias("n"))
    )
    is_valid = col("days") >= 0
    frequency = col("n")
    valid_days = when(is_valid, col("days"))
    return histogram.groupBy("warehouse_id").agg(
        F.sum(frequency).alias("n_shipments"),
        F.sum(when(is_valid, 0).otherwise(frequency)).alias("negative_leads"),
        (F.sum(valid_days * frequency) / F.sum(when(is_valid, frequency))).alias(
            "avg_days"
        ),
        F.percentile(valid_days, 0.5, frequency).alias("median_days"),
        F.percentile(valid_days, 0.9, frequency).alias("p90_days"),
    )


def warehouse_volume_spikes(
    shipment_metadata: DataFrame,
    trailing_days: int = 28,
    factor: int = 2,
    min_volume: int = 5,
) -> DataFrame:
    """Flag spikes in each warehouse's daily volume relative to its trailing mean. Days with no orders count as 0."""
    window = (
        Window.partitionBy("warehouse_id")
        .orderBy(unix_date("order_day"))
        .rangeBetween(-trailing_days, -1)
    )
    trailing_mean = coalesce(F.sum("volume").over(window), lit(0)) / trailing_days
    is_spike = (col("volume") >= min_volume) & (
        col("volume") > factor * col("trailing_mean")
    )
    return (
        daily_warehouse_volume(shipment_metadata)
        .withColumn("trailing_mean", trailing_mean)
        .withColumn("is_spike", is_spike)
    )


def delivery_time_quantiles(
    shipments: DataFrame, delivery_status: DataFrame
) -> DataFrame:
    """Estimate p50, p90 and p99 hours from first scan to delivery per shipment type and transport mode."""
    transit_times = (
        delivery_status.groupBy("shipment_id")
        .agg(
            hours_between(F.min("last_updated"), F.min(delivery_time())).alias("hours")
        )
        .filter("hours IS NOT NULL")
    )
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "hours", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    services = shipments.select(
        "shipment_id", "shipment_type", "transport_mode"
    ).distinct()
    return (
        _with_outcomes(services, shipments, transit_times, "shipment_type", "inner")
        .groupBy("shipment_type", "transport_mode")
        .agg(
            count("*").alias("n_shipments"),
            *[
                estimates[index].alias(f"p{percentile}_hours")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def _with_outcomes(
    df: DataFrame, source_df: DataFrame, outcomes: DataFrame, spread_by: str, how: str
) -> DataFrame:
    """Join deduplicated ``df`` to shipment outcomes, detecting hot keys on ``source_df`` to avoid a shuffle."""
    return salted_join(
        df,
        outcomes,
        "shipment_id",
        HotKeys.find(source_df, "shipment_id"),
        spread_by,
        how,
    )
