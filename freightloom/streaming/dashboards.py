"""Monitors that maintain small aggregate tables for live dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from freightloom.events.cleaning import clean_events, clean_messages, source_fields
from freightloom.events.parsing import with_event_fields
from freightloom.functions.delivery import is_on_time
from freightloom.functions.measures import percentage
from freightloom.functions.times import hours
from freightloom.loading.loads import Batch
from freightloom.operators.joins import salted_join
from freightloom.operators.skew import HotKeys
from freightloom.schema import (
    MESSAGE,
    DOUBLE,
    STRING,
    TIMESTAMP_NTZ,
    LONG,
    build_struct,
)
from freightloom.session import SHUFFLE_PARTITIONS, run_concurrently
from freightloom.sources.folder_table import FolderTable
from freightloom.sources.live_tables import TotalsTable, UpsertTable
from freightloom.sources.store import Store
from freightloom.sources.topic import Topic
from freightloom.streaming.monitor import Monitor, append_new_keys


class HourlyStatusCounts(Monitor):
    """Aggregates event count and distance by hour and status.

    Messages whose event time is too far from their own arrival time are quarantined. A watermark would compare
    them with other messages instead, making the result depend on batch boundaries, and would drop them silently.
    """

    TOLERANCE_HOURS = 24
    _COLUMNS = ("last_updated", "current_status", "distance_traveled")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_schema = build_struct(
            hour_start=TIMESTAMP_NTZ,
            current_status=STRING,
            events=LONG,
            total_distance=DOUBLE,
        )
        self._counts = TotalsTable(
            spark, f"{folder}/counts", counts_schema, ["hour_start", "current_status"]
        )
        self._untimely = FolderTable(spark, f"{folder}/untimely", MESSAGE)

    def prepare(self, messages: DataFrame) -> DataFrame:
        abs_arrival_lag = F.abs(col("received_at") - col("last_updated"))
        return (
            clean_events(with_event_fields(messages, source_fields(self._COLUMNS)))
            .withColumn(
                "is_timely",
                coalesce(abs_arrival_lag <= hours(self.TOLERANCE_HOURS), lit(False)),
            )
            .withColumn("payload", when(~col("is_timely"), col("payload")))
        )

    def apply(self, batch: Batch) -> None:
        increments = batch.rows.filter("is_timely").select(
            window("last_updated", "1 hour").start.alias("hour_start"),
            "current_status",
            lit(1).alias("events"),
            col("distance_traveled").alias("total_distance"),
        )
        run_concurrently(
            self.spark,
            [
                lambda: self._counts.add(increments, batch.label),
                lambda: self._untimely.append(
                    batch.rows.filter("NOT is_timely"), batch.label
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def untimely_messages(self) -> DataFrame:
        """Return the quarantined messages, unmodified."""
        return self._untimely.read()


class SlidingOnTimeRate(Monitor):
    """Computes the on-time rate per transport mode over 24-hour windows that slide every six hours."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        rates_schema = build_struct(
            window_start=TIMESTAMP_NTZ,
            transport_mode=STRING,
            deliveries=LONG,
            on_time=LONG,
            on_time_percentage=DOUBLE,
        )
        self._rates = UpsertTable(
            spark, f"{folder}/rates", rates_schema, ["window_start", "transport_mode"]
        )

    def query_settings(self) -> dict[str, str]:
        # The state grows by only four rows per day and mode regardless of volume, and each state store
        # partition adds a commit to every batch.
        return {SHUFFLE_PARTITIONS: "4"}

    def prepare(self, messages: DataFrame) -> DataFrame:
        columns = [
            "last_updated",
            "estimated_delivery_date",
            "actual_delivery_date",
            "transport_mode",
        ]
        return (
            clean_messages(messages, columns)
            .filter(is_on_time().isNotNull())
            .groupBy(window("last_updated", "24 hours", "6 hours"), "transport_mode")
            .agg(
                count("*").alias("deliveries"), count_if(is_on_time()).alias("on_time")
            )
            .withColumn("window_start", col("window.start"))
            .withColumn(
                "on_time_percentage",
                F.round(percentage(col("on_time"), col("deliveries")), 2),
            )
        )

    def apply(self, batch: Batch) -> None:
        self._rates.upsert(batch.rows, batch.label)

    def result(self) -> DataFrame:
        return self._rates.read()


class RevenueByRegion(Monitor):
    """Maintains running revenue and cost by customer region for shipments that were not stored at the first run.

    Each shipment is counted once, using its first message. The stored region is looked up in every batch and takes
    precedence over the one in the message. Existing shipment IDs are snapshotted once, at the first run, because a
    concurrent ingest also stores every new shipment, sometimes just before this job sees it.
    """

    reads_store = True

    def __init__(self, spark: SparkSession, folder: str, store: Store):
        super().__init__(spark, folder)
        self._store = store
        self._known = FolderTable(
            spark, f"{folder}/known", build_struct(shipment_id=STRING)
        )
        counted_schema = build_struct(
            shipment_id=STRING,
            customer_id=STRING,
            customer_region=STRING,
            revenue_generated=DOUBLE,
            shipment_cost=DOUBLE,
        )
        self._counted = FolderTable(spark, f"{folder}/counted", counted_schema)
        totals_schema = build_struct(
            customer_region=STRING,
            new_shipments=LONG,
            total_revenue=DOUBLE,
            total_cost=DOUBLE,
        )
        self._totals = TotalsTable(
            spark, f"{folder}/totals", totals_schema, ["customer_region"]
        )

    def start(self, topic: Topic, trigger: str) -> StreamingQuery:
        if not self._known.exists():
            self._known.append(self._store.read("shipments"))
        return super().start(topic, trigger)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return clean_messages(messages, self._counted.schema.names).filter(
            "shipment_id IS NOT NULL"
        )

    def apply(self, batch: Batch) -> None:
        append_new_keys(
            self._counted, batch, ["shipment_id"], also_known=self._known.read()
        )
        new_shipments = self._counted.read_load(batch.label)
        regions = (
            batch.narrow(self._store.read("customers"), "customer_id")
            .groupBy("customer_id")
            .agg(F.min("customer_region").alias("stored_region"))
        )
        hot_keys = HotKeys.find(new_shipments, "customer_id", batch.size)
        enriched = salted_join(
            new_shipments,
            regions,
            "customer_id",
            hot_keys,
            spread_by="shipment_id",
            how="left",
        )
        increments = enriched.selectExpr(
            "coalesce(stored_region, customer_region) AS customer_region",
            "1 AS new_shipments",
            "revenue_generated AS total_revenue",
            "shipment_cost AS total_cost",
        )
        self._totals.add(increments, batch.label)

    def result(self) -> DataFrame:
        return self._totals.read()
