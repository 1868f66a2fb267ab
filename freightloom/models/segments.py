"""Customer segmentation based on shipping behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, log, when

from freightloom.sources.scratch import materialize

FAST_SERVICES = ("express", "overnight")


def compute_customer_behaviour(shipments: DataFrame) -> DataFrame:
    """Compute each customer's shipment count, mean revenue, mean weight and express or overnight share."""
    return (
        shipments.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_shipments"),
            coalesce(avg("revenue_generated"), lit(0.0)).alias("avg_revenue"),
            coalesce(avg("shipment_weight"), lit(0.0)).alias("avg_weight"),
            (count_if(col("shipment_type").isin(*FAST_SERVICES)) / count("*")).alias(
                "express_share"
            ),
        )
    )


def segment_customers(
    shipments: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's behaviour metrics and ``segment``, using k-means on the standardised metrics.

    The shipment count is log-transformed so that one very large account does not dominate that feature's scale.
    """
    behaviour = materialize(compute_customer_behaviour(shipments))
    if behaviour.isEmpty():
        return behaviour.withColumn("segment", lit(0))
    features = {
        "_size": log("n_shipments"),
        "_revenue": _finite_or_null(col("avg_revenue")),
        "_weight": _finite_or_null(col("avg_weight")),
        "_speed": col("express_share"),
    }
    assembled = VectorAssembler(inputCols=list(features), outputCol="_point").transform(
        behaviour.withColumns(features)
    )
    scaled = (
        StandardScaler(inputCol="_point", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    # Spark would pick the block solver for dense vectors, but it fails with fewer distinct points than clusters.
    model = KMeans(
        k=num_segments, seed=seed, predictionCol="segment", tol=0.01, solver="row"
    ).fit(scaled)
    return model.transform(scaled).select(*behaviour.columns, "segment")


def _finite_or_null(value: Column) -> Column:
    """Replace null, non-finite and extreme values with 0. One NaN or infinity would make every centroid NaN."""
    return when(F.abs(value) < 1e100, value).otherwise(0.0)
