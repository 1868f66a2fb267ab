"""Materialized intermediate tables with known row counts, and operations that use those counts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from freightloom.operators.joins import MAX_BROADCAST_KEYS
from freightloom.operators.skew import SAMPLE_ROWS_PER_SHARE, HotKeys
from freightloom.session import setting
from freightloom.sources.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class MaterializedTable:
    """Rows persisted to shared storage, so they can be read repeatedly and survive executor loss."""

    rows: DataFrame
    count: int
    total: int


def store(rows: DataFrame, summing: Column | None = None) -> MaterializedTable:
    """Materialize ``rows``, computing the row count and the ``total`` of an integer column in the same pass.

    Upstream shuffle files are removed immediately, so a chain of steps only needs disk space for the largest one.
    """
    observation = Observation()
    total = F.sum(lit(0) if summing is None else summing)
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        materialized = materialize(
            rows.observe(observation, F.count("*").alias("count"), total.alias("total"))
        )
    return MaterializedTable(
        materialized, observation.get["count"], observation.get["total"] or 0
    )


def select_join_keys(table: MaterializedTable, key: str) -> DataFrame:
    """Select a bigint key for a semi or anti join. Small key sets are broadcast to avoid shuffling the other side."""
    keys = table.rows.select(key)
    return broadcast(keys) if table.count <= MAX_BROADCAST_KEYS else keys


def find_hot_keys(table: MaterializedTable, key: str) -> HotKeys:
    """Find skewed values of ``key``. Even fairly small tables are sampled, since each row may represent a document."""
    return (
        HotKeys.probed(table.rows, key, table.count)
        if table.count >= SAMPLE_ROWS_PER_SHARE
        else HotKeys()
    )


def with_group_totals(
    table: MaterializedTable, key: str, **aggregates: Column
) -> DataFrame:
    """Add fixed-size aggregates, grouped by the non-null ``key``, to each row. Handles heavily skewed keys.

    Regular keys use a window. Rows with hot keys are never shuffled: they are aggregated map-side, and
    their totals, at most a few per shuffle partition, are attached with a broadcast join.
    """
    df = table.rows
    window_exprs = {
        name: aggregate.over(Window.partitionBy(key))
        for name, aggregate in aggregates.items()
    }
    hot_keys = find_hot_keys(table, key)
    if not hot_keys.hashes:
        return df.withColumns(window_exprs)
    is_hot = hot_keys.holds(key)
    totals = (
        df.filter(is_hot)
        .groupBy(key)
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )
    return (
        df.filter(~is_hot)
        .withColumns(window_exprs)
        .unionByName(df.filter(is_hot).join(broadcast(totals), key))
    )
