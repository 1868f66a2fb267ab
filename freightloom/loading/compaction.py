"""Compact the status history, removing duplicates left by replayed batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from freightloom.functions.times import month_start
from freightloom.schema import DELIVERY_STATUS
from freightloom.sources.store import TableStore

STATUS_MONTH = "status_month"


def compact_status_history(store: TableStore) -> DataFrame:
    """Deduplicate the status history, rewrite it partitioned by month, and return a monthly summary.

    Rows with a null timestamp get their own partition. The new copy replaces the old only once complete, and
    ingestion can continue in the meantime.
    """
    history = store.table(DELIVERY_STATUS.name)
    snapshot = history.snapshot()
    # Rebalancing writes a small month as one file and splits a large one across many tasks.
    by_month = (
        snapshot.rows.distinct()
        .withColumn(STATUS_MONTH, _status_month())
        .hint("rebalance", STATUS_MONTH)
    )
    compacted = by_month.sortWithinPartitions(STATUS_MONTH, "last_updated")
    history.replace(compacted, instead_of=snapshot, partition_by=[STATUS_MONTH])
    return _summarize_compaction(snapshot.rows, status_history_by_month(store))


def status_history_by_month(store: TableStore) -> DataFrame:
    """Read the status history with a ``status_month`` column. Filtering on it prunes the compacted partitions."""
    return store.table(DELIVERY_STATUS.name).read_filed(STATUS_MONTH, _status_month())


def _status_month() -> Column:
    return month_start(col("last_updated"))


def _summarize_compaction(before: DataFrame, after: DataFrame) -> DataFrame:
    before_stats = before.groupBy(_status_month().alias("month")).agg(
        count("*").alias("rows_before")
    )
    after_stats = after.groupBy(STATUS_MONTH).agg(
        count("*").alias("rows_after"),
        count_distinct("shipment_id").alias("n_shipments"),
        F.sum("distance_traveled").alias("total_distance"),
    )
    return before_stats.join(
        after_stats, col("month").eqNullSafe(col("status_month"))
    ).select(
        "status_month", "rows_before", "rows_after", "n_shipments", "total_distance"
    )
