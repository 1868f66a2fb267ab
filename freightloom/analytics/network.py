"""Analytics on the delivery network derived from tracking scans. Locations are keyed by country and postal code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
)

from freightloom.analytics.tracking import consecutive_scans
from freightloom.functions.measures import percentage
from freightloom.functions.times import hours_between
from freightloom.operators.graph import page_rank, shortest_paths
from freightloom.schema import DELAYED
from freightloom.sources.scratch import materialize

DELAY_CAUSES = ("weather", "customs", "traffic")


def shipment_legs(delivery_status: DataFrame) -> DataFrame:
    """Return each shipment leg from a ``source`` location to a different ``target``, with its duration in ``hours``."""
    legs = consecutive_scans(
        delivery_status, "current_country", "current_postal_code"
    ).select(
        "shipment_id",
        expr(
            "struct(before.current_country AS country, before.current_postal_code AS postal_code) AS source"
        ),
        expr(
            "struct(current_country AS country, current_postal_code AS postal_code) AS target"
        ),
        hours_between(col("before.last_updated"), col("last_updated")).alias("hours"),
    )
    return legs.filter("source != target")


def hub_importance(delivery_status: DataFrame) -> DataFrame:
    """Compute the PageRank of each location, weighting edges by distinct shipment count."""
    edges = (
        shipment_legs(delivery_status)
        .groupBy("source", "target")
        .agg(count_distinct("shipment_id").alias("weight"))
    )
    return page_rank(materialize(edges)).selectExpr(
        "node.*", "inbound_weight", "rank AS importance"
    )


def fastest_routes(delivery_status: DataFrame) -> DataFrame:
    """Compute the minimum transit hours and minimum hop count from the busiest location to each reachable location.

    Edge cost is the mean transit time. Zero-duration legs are excluded as scan errors.
    """
    edges = materialize(
        shipment_legs(delivery_status)
        .filter("hours > 0")
        .groupBy("source", "target")
        .agg(avg("hours").alias("cost"), count("*").alias("legs"))
    )
    departures = edges.groupBy(col("source").alias("node")).agg(
        F.sum("legs").alias("legs")
    )
    busiest_node = departures.orderBy(desc("legs"), "node").limit(1)
    return shortest_paths(edges.drop("legs"), busiest_node).selectExpr(
        "node.*", "least_cost AS best_hours", "fewest_links"
    )


def delay_hotspots(delivery_status: DataFrame) -> DataFrame:
    """Count scanned and delayed shipments per location, with a breakdown by delay cause.

    Counts are of distinct shipments rather than scans, so a container that reports every minute is counted once.
    """
    is_delayed = col("current_status") == DELAYED
    flags = {"delayed": is_delayed} | {
        cause: is_delayed & (col("delay_reason") == cause) for cause in DELAY_CAUSES
    }
    shipment_locations = (
        delivery_status.withColumnsRenamed(
            {"current_country": "country", "current_postal_code": "postal_code"}
        )
        .filter(
            "shipment_id IS NOT NULL AND country IS NOT NULL AND postal_code IS NOT NULL"
        )
        .groupBy("country", "postal_code", "shipment_id")
        .agg(*[bool_or(condition).alias(name) for name, condition in flags.items()])
    )
    return (
        shipment_locations.groupBy("country", "postal_code")
        .agg(
            count("*").alias("n_shipments"),
            *[count_if(name).alias(name) for name in flags]
        )
        .withColumn(
            "delayed_percentage", percentage(col("delayed"), col("n_shipments"))
        )
    )
