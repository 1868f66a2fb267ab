"""Query entry points that run each analysis on the stored tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from freightloom.analytics import customers, network, performance, revenue, tracking
from freightloom.sources.datasets import read_table, read_tables
from freightloom.sources.store import create_scratch_store


def latest_shipment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each shipment."""
    return tracking.latest_shipment_status(
        read_table(spark, data_dir, "delivery_status")
    )


def shipment_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each shipment's consecutive scans with the same status into periods."""
    return tracking.shipment_status_periods(
        read_table(spark, data_dir, "delivery_status")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of shipment status transitions."""
    return tracking.status_transitions(read_table(spark, data_dir, "delivery_status"))


def overdue_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undelivered shipments that are past their estimated delivery date."""
    return tracking.overdue_shipments(
        *read_tables(spark, data_dir, "delivery_status", "shipments")
    )


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open shipments at the end of each day."""
    return tracking.daily_open_backlog(read_table(spark, data_dir, "delivery_status"))


def estimate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments whose estimated delivery date was revised."""
    return tracking.estimate_revisions(read_table(spark, data_dir, "delivery_status"))


def cold_chain_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each temperature-sensitive shipment spent delayed."""
    return tracking.cold_chain_exposure(
        *read_tables(spark, data_dir, "shipments", "delivery_status")
    )


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each order was fully delivered."""
    return tracking.order_fulfilment(
        *read_tables(spark, data_dir, "shipments", "delivery_status")
    )


def lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time delivery metrics per origin, destination and transport mode."""
    return performance.lane_performance(
        *read_tables(spark, data_dir, "shipments", "delivery_status")
    )


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deliveries, lateness, attempts and penalties per agent."""
    return performance.agent_scorecard(
        *read_tables(spark, data_dir, "shipment_metadata", "delivery_status")
    )


def warehouse_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise order-to-shipment lead times per warehouse."""
    return performance.warehouse_lead_times(
        read_table(spark, data_dir, "shipment_metadata")
    )


def warehouse_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order volume per warehouse and flag spikes."""
    return performance.warehouse_volume_spikes(
        read_table(spark, data_dir, "shipment_metadata")
    )


def approx_delivery_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per shipment type and transport mode."""
    return performance.delivery_time_quantiles(
        *read_tables(spark, data_dir, "shipments", "delivery_status")
    )


def profit_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, cost and profit with all subtotals by shipment type, priority and transport mode."""
    return revenue.profit_cube(read_table(spark, data_dir, "shipments"))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and growth ratios."""
    return revenue.monthly_revenue_growth(
        *read_tables(spark, data_dir, "shipments", "shipment_metadata")
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue and compute their shares of the total."""
    return revenue.revenue_concentration(read_table(spark, data_dir, "shipments"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.customer_cohort_retention(
        *read_tables(spark, data_dir, "shipments", "shipment_metadata")
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores per customer."""
    return customers.customer_rfm_scores(
        *read_tables(spark, data_dir, "shipments", "shipment_metadata")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer IDs linked by a shared email or phone number."""
    return customers.customer_identity_clusters(
        read_table(spark, data_dir, "customers")
    )


def hub_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each location, weighted by shipment volume."""
    return network.hub_importance(read_table(spark, data_dir, "delivery_status"))


def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths from the busiest location to each reachable location."""
    return network.fastest_routes(read_table(spark, data_dir, "delivery_status"))


def delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed shipments by location and cause."""
    return network.delay_hotspots(read_table(spark, data_dir, "delivery_status"))


def shipment_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary table (one row per shipment) to scratch storage and return it."""
    return revenue.write_shipment_summary(create_scratch_store(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches to scratch storage and estimate active customers per month, quarter and year."""
    return customers.active_customer_estimates(
        customers.write_customer_sketches(create_scratch_store(spark, data_dir))
    )
