"""Data profiling with fixed-size sketches. Each table is scanned once, and its rows are never shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructField

from freightloom.functions.measures import distinct_sketch
from freightloom.operators.stacking import create_literal_df, union_with_source
from freightloom.schema import STRING

# A frequent-items sketch of this size has a count error below 0.03% of the row count.
TRACKED_VALUES = 10_000
SKETCH_ERROR = 0.0005

ID_COLUMNS = ("shipment_id", "warehouse_id", "delivery_agent_id", "vehicle_id")

# Map-side sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: exact counts of rows, nulls and blanks, the longest text, and estimated distinct values."""
    partial_profiles_df = (
        df.withColumn("_group", _merge_group())
        .groupBy("_group")
        .agg(array(*map(_partial_profile, df.schema)).alias("columns"))
        .select(inline("columns"))
    )
    names_df = create_literal_df(df.sparkSession, "column_name", df.columns)
    is_string = col("column_name").isin(
        [field.name for field in df.schema if field.dataType == STRING]
    )
    zeros_df = names_df.withColumns(
        {"row_count": lit(0), "null_count": lit(0), "blank_count": when(is_string, 0)}
    )
    return (
        partial_profiles_df.unionByName(zeros_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("row_count", "null_count", "blank_count")
            ],
            F.max("max_length").alias("max_length"),
            hll_sketch_estimate(
                hll_union_agg("sketch", allowDifferentLgConfigK=True)
            ).alias("distinct_values"),
        )
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_with_source(
        {name: profile_columns(df) for name, df in tables.items()}, "table_name"
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str] = ID_COLUMNS, min_share: float = 0.01
) -> DataFrame:
    """Return values that make up at least ``min_share`` of a string column's non-null rows, with estimated counts.

    There are no false negatives. Values that fall short by less than 0.1% of the rows may also be returned.
    """
    if min_share < 4 * SKETCH_ERROR:
        raise ValueError(f"The sketch cannot resolve shares below {4 * SKETCH_ERROR}")
    threshold = min_share - SKETCH_ERROR
    max_candidates = int(1 / (threshold - SKETCH_ERROR)) + 1
    sketches_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .withColumn("_group", _merge_group())
        .groupBy("column_name", "_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {TRACKED_VALUES}) AS sketch"),
            count("*").alias("n"),
        )
    )
    merged_df = sketches_df.groupBy("column_name").agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_VALUES}) AS sketch"),
        F.sum("n").alias("non_null_rows"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {max_candidates})) AS (id_value, estimated_rows)"
    return merged_df.selectExpr("column_name", top_k_expr, "non_null_rows").filter(
        col("estimated_rows") >= threshold * col("non_null_rows")
    )


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(MERGE_GROUPS))


def _partial_profile(field: StructField) -> Column:
    quoted_name = f"`{field.name}`"
    string_col = quoted_name if field.dataType == STRING else None
    return struct(
        lit(field.name).alias("column_name"),
        expr("count(*) AS row_count"),
        expr(f"count(*) - count({quoted_name}) AS null_count"),
        expr(
            f"count_if(trim({string_col}) = '') AS blank_count"
            if string_col
            else "bigint(NULL) AS blank_count"
        ),
        expr(
            f"max(length({string_col})) AS max_length"
            if string_col
            else "int(NULL) AS max_length"
        ),
        distinct_sketch(field.name).alias("sketch"),
    )
