"""Reconciliation of the stored tables, which become inconsistent when a load fails or runs more than once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit

from freightloom.operators.joins import salted_join
from freightloom.operators.skew import HotKeys
from freightloom.operators.stacking import union_with_source


def reconcile_stored_tables(
    customers: DataFrame,
    shipments: DataFrame,
    delivery_status: DataFrame,
    shipment_metadata: DataFrame,
) -> DataFrame:
    """Return the shipment IDs that fail reconciliation, with their row count in each table.

    An ID reconciles if it has exactly one ``shipments`` row, references no unknown customer, and has equal,
    nonzero status and metadata row counts. The tables are unioned and aggregated rather than joined, so hot
    shipment keys benefit from map-side aggregation and the counts need only one shuffle.
    """
    customer_ids_df = (
        customers.select("customer_id").distinct().withColumn("is_known", lit(True))
    )
    hot_keys = HotKeys.find(shipments, "customer_id")
    joined_df = salted_join(
        shipments,
        customer_ids_df,
        "customer_id",
        hot_keys,
        spread_by="shipment_id",
        how="left",
    )
    source_dfs = {
        "shipment_rows": joined_df.selectExpr(
            "shipment_id", "customer_id IS NOT NULL AND is_known IS NULL AS orphan"
        ),
        "status_rows": delivery_status.selectExpr("shipment_id", "false AS orphan"),
        "metadata_rows": shipment_metadata.selectExpr("shipment_id", "false AS orphan"),
    }
    count_exprs = [count_if(col("source") == name).alias(name) for name in source_dfs]
    return (
        union_with_source(source_dfs, "source")
        .filter("shipment_id IS NOT NULL")
        .groupBy("shipment_id")
        .agg(*count_exprs, bool_or("orphan").alias("unknown_customer"))
        .filter(
            "shipment_rows != 1 OR status_rows = 0 OR status_rows != metadata_rows OR unknown_customer"
        )
    )
