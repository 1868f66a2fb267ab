"""Data quality checks and profiling queries for the stored tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from freightloom.quality import checks, gaps, lifecycle, profile, reconcile
from freightloom.sources.datasets import read_stored_tables, read_table, read_tables


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer and shipment IDs."""
    return checks.find_duplicate_keys(
        read_stored_tables(spark, data_dir, checks.REQUIRED_COLUMNS)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where a required ID is null."""
    return checks.find_missing_ids(
        read_stored_tables(spark, data_dir, checks.REQUIRED_COLUMNS)
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical values outside the accepted set."""
    return checks.unknown_categories(
        read_stored_tables(spark, data_dir, checks.ACCEPTED_VALUES)
    )


def check_value_ranges(
    spark: SparkSession, data_dir: str, ranges: checks.Ranges = checks.VALUE_RANGES
) -> DataFrame:
    """Return the count, minimum and maximum of out-of-range values."""
    return checks.implausible_values(
        read_stored_tables(spark, data_dir, ranges), ranges
    )


def check_shipment_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose scans conflict with each other or with their metadata, grouped by violated rule."""
    return lifecycle.check_shipment_lifecycle(
        *read_tables(spark, data_dir, "delivery_status", "shipment_metadata")
    )


def status_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with far fewer status rows than expected."""
    return gaps.status_history_gaps(read_table(spark, data_dir, "delivery_status"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each check that gates a refresh."""
    return checks.build_quality_report(
        read_stored_tables(spark, data_dir, checks.REQUIRED_COLUMNS)
    )


def reconcile_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments that are inconsistent across the stored tables."""
    return reconcile.reconcile_stored_tables(**read_stored_tables(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks and distinct values of every stored column."""
    return profile.profile_tables(read_stored_tables(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments, warehouses, agents and vehicles that account for at least 1% of all events."""
    return profile.find_heavy_hitters(read_table(spark, data_dir, "shipment_metadata"))
