"""Streaming monitors that maintain per-shipment state."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lead,
    struct,
    when,
)

from freightloom.events.cleaning import clean_messages
from freightloom.functions.delivery import delivery_time, is_delivered, is_late
from freightloom.functions.times import hours, hours_between, tumbling_window_index
from freightloom.loading.loads import Batch
from freightloom.operators.dedup import filter_new_keys
from freightloom.operators.joins import skew_join_many_to_many
from freightloom.operators.runs import sessionize
from freightloom.schema import (
    DELAYED,
    DELIVERED,
    DOUBLE,
    PENDING,
    STRING,
    TIMESTAMP_NTZ,
    LONG,
    build_struct,
)
from freightloom.session import (
    SHUFFLE_PARTITIONS,
    cached,
    run_concurrently,
    shuffle_partitions,
)
from freightloom.sources.folder_table import FolderTable
from freightloom.sources.live_tables import TotalsTable, UpsertTable
from freightloom.streaming.monitor import Monitor, append_new_keys

# Per-shipment state outgrows the heap, so store it on executor disks with RocksDB.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LatestStatus(Monitor):
    """Upsert each shipment's latest message into a tracking table. Late data never overwrites a newer record.

    Messages are compared in Spark's state store, so micro-batches never read the table.
    ``state_partitions`` is fixed on the first run and defaults to the session's shuffle partition count.
    """

    output_mode = "update"
    _DETAILS = (
        "current_status",
        "current_address",
        "current_country",
        "estimated_delivery_date",
    )

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        super().__init__(spark, folder)
        self._state_partitions = state_partitions or shuffle_partitions(spark)
        tracking_schema = build_struct(
            shipment_id=STRING,
            msg_offset=LONG,
            current_status=STRING,
            last_updated=TIMESTAMP_NTZ,
            current_address=STRING,
            current_country=STRING,
            estimated_delivery_date=TIMESTAMP_NTZ,
        )
        self._tracking = UpsertTable(
            spark, f"{folder}/tracking", tracking_schema, ["shipment_id"]
        )

    def query_settings(self) -> dict[str, str]:
        return {
            **ROCKSDB_STATE_STORE_CONFIG,
            SHUFFLE_PARTITIONS: str(self._state_partitions),
        }

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            clean_messages(messages, ["shipment_id", "last_updated", *self._DETAILS])
            .filter("shipment_id IS NOT NULL")
            .groupBy("shipment_id")
            .agg(
                F.max(struct("last_updated", "msg_offset", *self._DETAILS)).alias(
                    "newest"
                )
            )
            .select("shipment_id", "newest.*")
        )

    def apply(self, batch: Batch) -> None:
        self._tracking.upsert(batch.rows, batch.label)

    def result(self) -> DataFrame:
        return self._tracking.read()


class DelayAlerts(Monitor):
    """Emit one alert for a shipment's first delay event and one for its first late-delivery event."""

    _DETAILS = ("customer_id", "delay_reason", "current_country")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        detail_fields = dict.fromkeys(self._DETAILS, STRING)
        alert_schema = build_struct(
            shipment_id=STRING,
            alert_kind=STRING,
            msg_offset=LONG,
            received_at=TIMESTAMP_NTZ,
            **detail_fields,
        )
        self._alerts = FolderTable(spark, f"{folder}/alerts", alert_schema)

    def prepare(self, messages: DataFrame) -> DataFrame:
        alert_kinds = array(
            when(col("current_status") == DELAYED, "delayed"),
            when(is_late(), "late_delivery"),
        )
        condition_cols = (
            "current_status",
            "estimated_delivery_date",
            "actual_delivery_date",
        )
        return (
            clean_messages(messages, ["shipment_id", *condition_cols, *self._DETAILS])
            .withColumn("alert_kind", explode(alert_kinds))
            .filter("shipment_id IS NOT NULL AND alert_kind IS NOT NULL")
            .drop(*condition_cols)
        )

    def apply(self, batch: Batch) -> None:
        append_new_keys(self._alerts, batch, ["shipment_id", "alert_kind"])

    def result(self) -> DataFrame:
        return self._alerts.read()


class SilentShipments(Monitor):
    """Detect inactivity gaps of more than two days while a shipment is undelivered.

    State is one row per event session, including the gap that follows it. This is enough for a late message
    to shorten, split or remove a gap. An open gap extends to the latest arrival time, so its duration is
    computed at read time to avoid rewriting the rows of inactive shipments.
    """

    MAX_QUIET_HOURS = 48

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        session_schema = build_struct(
            shipment_id=STRING,
            first_seen=TIMESTAMP_NTZ,
            last_seen=TIMESTAMP_NTZ,
            resumed_at=TIMESTAMP_NTZ,
            delivered_at=TIMESTAMP_NTZ,
        )
        self._silences = UpsertTable(
            spark, f"{folder}/silences", session_schema, ["shipment_id"]
        )
        self._clock = TotalsTable(
            spark,
            f"{folder}/clock",
            build_struct(received_at=TIMESTAMP_NTZ),
            [],
            {"received_at": F.max},
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return clean_messages(
            messages, ["shipment_id", "last_updated", "current_status"]
        )

    def apply(self, batch: Batch) -> None:
        run_concurrently(
            self.spark,
            [
                lambda: self._silences.upsert(
                    self._revised_silences(batch), batch.label
                ),
                lambda: self._clock.add(batch.rows.select("received_at"), batch.label),
            ],
        )

    def result(self) -> DataFrame:
        gap_start = col("last_seen")
        gap_end = coalesce(
            "resumed_at", self._clock.read().select(F.max("received_at")).scalar()
        )
        return (
            self._silences.read()
            .filter("delivered_at IS NULL OR last_seen < delivered_at")
            .filter(gap_end - gap_start > hours(self.MAX_QUIET_HOURS))
            .select(
                "shipment_id",
                gap_start.alias("silent_since"),
                "resumed_at",
                hours_between(gap_start, gap_end).alias("silent_hours"),
            )
        )

    def _revised_silences(self, batch: Batch) -> DataFrame:
        """Recompute all rows for the batch's shipments by merging their stored sessions with the new events."""
        new_spans = (
            batch.rows.filter("shipment_id IS NOT NULL AND last_updated IS NOT NULL")
            .groupBy(
                "shipment_id",
                tumbling_window_index(col("last_updated"), self.MAX_QUIET_HOURS).alias(
                    "slot"
                ),
            )
            .agg(
                F.min("last_updated").alias("first_seen"),
                F.max("last_updated").alias("last_seen"),
                F.min(delivery_time()).alias("delivered_at"),
            )
        )
        stored_sessions = self._silences.read(
            narrow=lambda df: batch.narrow(df, "shipment_id")
        )
        spans = new_spans.unionByName(stored_sessions, allowMissingColumns=True)
        sessions = (
            sessionize(spans, "shipment_id", self.MAX_QUIET_HOURS)
            .groupBy("shipment_id", "burst_no")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.min("delivered_at").alias("delivered_at"),
                count("slot").alias("new_spans"),
            )
        )
        ordered_window = Window.partitionBy("shipment_id").orderBy("burst_no")
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return sessions.withColumns(
            {
                "resumed_at": lead("first_seen").over(ordered_window),
                "delivered_at": F.min("delivered_at").over(unbounded_window),
                "new_spans": F.sum("new_spans").over(unbounded_window),
            }
        ).filter("new_spans > 0")


class PickupToDelivery(Monitor):
    """Join each pickup to its shipment's deliveries within the next ten days, regardless of arrival order."""

    MAX_TRANSIT_HOURS = 240

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        milestone_schema = build_struct(
            shipment_id=STRING, current_status=STRING, last_updated=TIMESTAMP_NTZ
        )
        self._milestones = FolderTable(spark, f"{folder}/milestones", milestone_schema)
        match_schema = build_struct(
            shipment_id=STRING,
            picked_up_at=TIMESTAMP_NTZ,
            delivered_at=TIMESTAMP_NTZ,
            transit_hours=DOUBLE,
        )
        self._matches = FolderTable(spark, f"{folder}/matches", match_schema)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return (
            clean_messages(messages, self._milestones.schema.names)
            .filter("shipment_id IS NOT NULL AND last_updated IS NOT NULL")
            .filter(col("current_status").isin(PENDING, DELIVERED))
        )

    def apply(self, batch: Batch) -> None:
        append_new_keys(self._milestones, batch, self._milestones.schema.names)
        new_df = self._milestones.read_load(batch.label)
        existing_df = batch.narrow(
            self._milestones.read(without=batch.label), "shipment_id"
        )
        with cached(existing_df):
            self._matches.append(
                self._match(new_df, existing_df.union(new_df)).union(
                    self._match(existing_df, new_df)
                ),
                batch.label,
            )

    def result(self) -> DataFrame:
        """Return all matches, plus currently unmatched pickups with null delivery columns."""
        matches = self._matches.read()
        unmatched_pickups = filter_new_keys(
            self._pickups(self._milestones.read()),
            matches,
            ["shipment_id", "picked_up_at"],
        )
        return matches.unionByName(unmatched_pickups, allowMissingColumns=True)

    @staticmethod
    def _pickups(milestones: DataFrame) -> DataFrame:
        return milestones.filter(col("current_status") == PENDING).selectExpr(
            "shipment_id", "last_updated AS picked_up_at"
        )

    def _match(self, pickup_side: DataFrame, delivery_side: DataFrame) -> DataFrame:
        """Range-join pickups to deliveries by time bucket. Only the pickup's bucket and the next one can match."""
        picked_up_at = col("picked_up_at")
        delivered_at = col("delivered_at")
        max_hours = self.MAX_TRANSIT_HOURS
        pickup_bucket = tumbling_window_index(picked_up_at, max_hours)
        pickups = self._pickups(pickup_side).withColumn(
            "slot", explode(array(pickup_bucket, pickup_bucket + 1))
        )
        deliveries = (
            delivery_side.filter(is_delivered())
            .selectExpr("shipment_id", "last_updated AS delivered_at")
            .withColumn("slot", tumbling_window_index(delivered_at, max_hours))
        )
        return (
            skew_join_many_to_many(
                pickups, deliveries, ["shipment_id", "slot"], spread_by="picked_up_at"
            )
            .filter((delivered_at - picked_up_at).between(hours(0), hours(max_hours)))
            .select(
                "shipment_id",
                picked_up_at,
                delivered_at,
                hours_between(picked_up_at, delivered_at).alias("transit_hours"),
            )
        )
