"""Deduplicate rows by key or against an existing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row for each key. Null keys form one group.

    ``order_by`` lists column names, each optionally followed by ``DESC``. Nulls always sort last.

    Spark plans this as a partial ``WindowGroupLimit`` before the shuffle, so each map task emits one row
    per key and hot keys do not overload a reducer.
    """
    order_clause = ", ".join(f"{column} NULLS LAST" for column in order_by)
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_clause})"
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def filter_new_keys(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows of ``batch`` whose key exists in ``stored``. Null keys never match, so those rows are kept.

    Deduplicate ``batch`` first; the join then reuses that partitioning and has no hot key on either side.
    A left outer join is used because the optimizer would push an anti join below the deduplication.
    """
    stored_keys = stored.selectExpr(*keys).distinct().selectExpr("*", "true AS _stored")
    return (
        batch.join(stored_keys, list(keys), "left")
        .filter("_stored IS NULL")
        .selectExpr(*batch.columns)
    )


def filter_new_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct rows of ``batch`` that are not in ``stored``, using null-safe equality.

    Uses a single aggregation instead of ``subtract``, whose join would shuffle all duplicates of a row to one task.
    """
    columns = batch.columns
    combined = batch.selectExpr(*columns, "false AS _stored").union(
        stored.selectExpr(*columns, "true AS _stored")
    )
    return (
        combined.groupBy(*columns)
        .agg(F.max("_stored").alias("_stored"))
        .filter("NOT _stored")
        .drop("_stored")
    )
