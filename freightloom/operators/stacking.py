"""Helpers for unioning DataFrames and creating the small constant DataFrames used to pad those unions."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_source(
    sources: Mapping[str, DataFrame], source_column: str
) -> DataFrame:
    """Union DataFrames like ``union_all``, adding a leading column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(source_column), "*") for name, df in sources.items()
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it can be eliminated."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def create_literal_df(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create a small DataFrame with one row per value. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )


def count_rows_by_source(
    sources: Mapping[str, DataFrame], source_column: str
) -> DataFrame:
    """Compute each source's ``row_count`` in a single aggregation, reporting 0 for empty sources."""
    spark = next(iter(sources.values())).sparkSession
    zeros_df = create_literal_df(spark, source_column, sources).withColumn("n", lit(0))
    ones_df = union_with_source(
        {name: df.selectExpr("1 AS n") for name, df in sources.items()}, source_column
    )
    return (
        ones_df.unionByName(zeros_df)
        .groupBy(source_column)
        .agg(F.sum("n").alias("row_count"))
    )


def compute_control_totals(
    sources: Mapping[str, DataFrame], source_column: str
) -> DataFrame:
    """Compute each source's ``row_count`` and ``control_total`` (the sum of all long and double values, if any)."""
    totals = {}
    for name, df in sources.items():
        sum_exprs = ", ".join(
            f"sum(double(`{column}`))"
            for column, dtype in df.dtypes
            if dtype in ("bigint", "double")
        )
        total_expr = f"aggregate(array({sum_exprs}), double(NULL), (total, part) -> coalesce(total + part, total, part))"
        totals[name] = df.selectExpr(
            "count(*) AS row_count", f"{total_expr} AS control_total"
        )
    return union_with_source(totals, source_column)
