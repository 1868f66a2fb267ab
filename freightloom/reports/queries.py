"""Entry points that run the 23 standard reports on the stored tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from freightloom.reports import historical, operational
from freightloom.sources.datasets import read_table, read_tables


def total_shipments_by_shipment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments per shipment type."""
    return operational.total_shipments_by_shipment_type(
        read_table(spark, data_dir, "shipments")
    )


def shipments_by_priority_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments per priority level."""
    return operational.shipments_by_priority_level(
        read_table(spark, data_dir, "shipments")
    )


def revenue_vs_cost_by_transport_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue and cost per transport mode."""
    return operational.revenue_vs_cost_by_transport_mode(
        read_table(spark, data_dir, "shipments")
    )


def average_shipment_cost_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average shipment cost per priority level."""
    return operational.average_shipment_cost_by_priority(
        read_table(spark, data_dir, "shipments")
    )


def insurance_vs_penalty_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total insurance coverage and total delivery penalties."""
    return operational.insurance_vs_penalty_costs(
        *read_tables(spark, data_dir, "shipments", "delivery_status")
    )


def active_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per region."""
    return operational.active_customers_by_region(
        read_table(spark, data_dir, "customers")
    )


def customer_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of individual and business customers."""
    return operational.customer_type_distribution(
        read_table(spark, data_dir, "customers")
    )


def top_revenue_generating_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return operational.top_revenue_generating_customers(
        *read_tables(spark, data_dir, "customers", "shipments")
    )


def delivery_attempts_per_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status rows per shipment."""
    return operational.delivery_attempts_per_shipment(
        read_table(spark, data_dir, "delivery_status")
    )


def ontime_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall on-time delivery percentage."""
    return operational.ontime_delivery_rate(
        read_table(spark, data_dir, "delivery_status")
    )


def reasons_for_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each delay reason."""
    return operational.reasons_for_delay(read_table(spark, data_dir, "delivery_status"))


def shipment_volume_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment volume per order date."""
    return operational.shipment_volume_over_time(
        read_table(spark, data_dir, "shipment_metadata")
    )


def vehicle_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count metadata rows per vehicle."""
    return operational.vehicle_utilization(
        read_table(spark, data_dir, "shipment_metadata")
    )


def warehouse_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count metadata rows per warehouse."""
    return operational.warehouse_utilization(
        read_table(spark, data_dir, "shipment_metadata")
    )


def current_status_of_active_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status and location for rows with a status other than delivered."""
    return operational.current_status_of_active_shipments(
        read_table(spark, data_dir, "delivery_status")
    )


def delayed_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that missed their estimated delivery date."""
    return operational.delayed_shipments(read_table(spark, data_dir, "delivery_status"))


def distance_traveled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the distance traveled per shipment."""
    return operational.distance_traveled(read_table(spark, data_dir, "delivery_status"))


def customer_acquisition_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers with orders per month of the year and region."""
    customers = read_table(spark, data_dir, "customers")
    return historical.customer_acquisition_by_region(
        _load_monthly_orders(spark, data_dir, "customer_id"), customers
    )


def customer_retention_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers with orders per month of the year."""
    return historical.customer_retention_trends(
        _load_monthly_orders(spark, data_dir, "customer_id")
    )


def monthly_revenue_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue and cost per month of the year."""
    return historical.monthly_revenue_cost(_load_monthly_orders(spark, data_dir))


def shipment_type_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per month of the year and shipment type."""
    return historical.shipment_type_revenue(
        _load_monthly_orders(spark, data_dir, "shipment_type")
    )


def shipment_types_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment volume per month of the year and shipment type."""
    return historical.shipment_types_over_time(
        _load_monthly_orders(spark, data_dir, "shipment_type")
    )


def shipment_vol_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment volume per quarter of the year."""
    return historical.shipment_vol_by_season(
        read_table(spark, data_dir, "shipment_metadata")
    )


def _load_monthly_orders(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return historical.aggregate_monthly_orders(
        *read_tables(spark, data_dir, "shipments", "shipment_metadata"), by
    )
