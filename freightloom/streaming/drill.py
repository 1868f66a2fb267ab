"""A recovery drill that verifies the ingest recovers from an outage, using its actual storage backend."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from freightloom.config import Settings
from freightloom.loading.loads import Batch
from freightloom.operators.stacking import union_with_source
from freightloom.sources.store import Store
from freightloom.streaming.ingest import run_ingest
from freightloom.streaming.replay import split_by_offset_range


class PlannedStop(Exception):
    """Fails the ingest at the worst point: after a batch is written but before it is committed to the checkpoint."""


def ingest_with_simulated_outage(messages: DataFrame, settings: Settings) -> None:
    """Ingest recorded messages with a failure injected midway. Build ``settings`` with ``create_replay_settings``.

    The first chunk loads normally and the second triggers the failure. The rest arrive while the job is down.
    The final run must resume from the checkpoint, skip the writes it has already made, and process the backlog.
    """
    spark = messages.sparkSession
    chunks = split_by_offset_range(messages, min_parts=3)
    for index, chunk in enumerate(chunks):
        settings.topic.publish(chunk)
        if index == 0:
            run_ingest(spark, settings)
        elif index == 1:
            try:
                run_ingest(spark, settings, after_load=_stop)
            except StreamingQueryException as error:
                if PlannedStop.__name__ not in str(error):
                    raise
    run_ingest(spark, settings)


def count_rows_per_shipment(store: Store) -> DataFrame:
    """Count rows per shipment in the shipment, status and metadata tables to detect lost or duplicated messages."""
    sources = {
        "shipment_rows": store.read("shipments").select("shipment_id", "customer_id"),
        "status_rows": store.read("delivery_status").selectExpr(
            "shipment_id", "NULL AS customer_id"
        ),
        "metadata_rows": store.read("shipment_metadata").selectExpr(
            "shipment_id", "NULL AS customer_id"
        ),
    }
    shipment_count, *history_counts = [
        count_if(col("source") == name).alias(name) for name in sources
    ]
    return (
        union_with_source(sources, "source")
        .filter("shipment_id IS NOT NULL")
        .groupBy("shipment_id")
        .agg(shipment_count, F.min("customer_id").alias("customer_id"), *history_counts)
    )


def _stop(batch: Batch) -> None:
    raise PlannedStop(batch.label)
