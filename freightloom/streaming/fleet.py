"""Streaming monitor for vehicle utilization."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    sequence,
)

from freightloom.events.cleaning import clean_messages
from freightloom.functions.times import tumbling_window_index
from freightloom.loading.loads import Batch
from freightloom.operators.joins import narrow_to_slots
from freightloom.operators.runs import sessionize
from freightloom.schema import DOUBLE, STRING, TIMESTAMP_NTZ, LONG, build_struct
from freightloom.session import cached, run_concurrently
from freightloom.sources.folder_table import FolderTable
from freightloom.sources.live_tables import UpsertTable
from freightloom.streaming.monitor import Monitor


class VehicleSessions(Monitor):
    """Sessionizes each vehicle's events, starting a new session after a gap of more than four hours.

    Spark's session windows require a watermark, which would drop late events that bridge two sessions, and do not
    support distinct counts. Instead, each batch is merged into the stored sessions near its events, and only
    changed sessions are upserted. Distinct shipment counts are not additive across a merge, so they are recomputed
    from a table of shipments per vehicle and time slot (tumbling window); a slot never spans two sessions.
    """

    MAX_BREAK_HOURS = 4

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        sessions_schema = build_struct(
            vehicle_id=STRING,
            session_start=TIMESTAMP_NTZ,
            session_end=TIMESTAMP_NTZ,
            events=LONG,
            n_shipments=LONG,
            total_distance=DOUBLE,
        )
        self._sessions = UpsertTable(
            spark,
            f"{folder}/sessions",
            sessions_schema,
            ["vehicle_id", "session_start"],
        )
        self._cargo = FolderTable(
            spark,
            f"{folder}/cargo",
            build_struct(vehicle_id=STRING, slot=LONG, shipment_id=STRING),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        columns = ["vehicle_id", "last_updated", "shipment_id", "distance_traveled"]
        return (
            clean_messages(messages.select("payload"), columns)
            .filter("vehicle_id IS NOT NULL AND last_updated IS NOT NULL")
            .withColumn("slot", self._slot("last_updated"))
        )

    def apply(self, batch: Batch) -> None:
        new_cargo = batch.rows.select(*self._cargo.schema.names).distinct()
        with cached(self._changed_sessions(batch)) as updates:
            session_slots = Batch.of(self._slots_of(updates))
            cargo = session_slots.narrow(
                self._cargo.read(without=batch.label), "vehicle_id", "slot"
            ).union(new_cargo)
            superseded_keys = updates.select(
                "vehicle_id", explode("earlier_starts").alias("session_start")
            )
            run_concurrently(
                self.spark,
                [
                    lambda: self._cargo.append(new_cargo, batch.label),
                    lambda: self._sessions.upsert(
                        self._with_shipments(updates, cargo),
                        batch.label,
                        superseded_keys,
                    ),
                ],
            )

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _changed_sessions(self, batch: Batch) -> DataFrame:
        """Return the sessions with new events, each with the start times of the stored sessions it supersedes."""
        new_spans = batch.rows.groupBy("vehicle_id", "slot").agg(
            F.min("last_updated").alias("first_seen"),
            F.max("last_updated").alias("last_seen"),
            count("*").alias("events"),
            F.sum("distance_traveled").alias("total_distance"),
        )
        # Sessions only grow, so if one version's slot range covers an event, so does every newer version's.
        slot_range = self._slot("session_start") - 1, self._slot("session_end") + 1
        slot_filter = partial(
            narrow_to_slots,
            batch=batch.rows,
            key="vehicle_id",
            slots=slot_range,
            batch_size=batch.size,
        )
        stored = self._sessions.read(narrow=slot_filter).selectExpr(
            "*", "session_start AS first_seen", "session_end AS last_seen"
        )
        return (
            sessionize(
                new_spans.unionByName(stored, allowMissingColumns=True),
                "vehicle_id",
                self.MAX_BREAK_HOURS,
            )
            .groupBy("vehicle_id", "burst_no")
            .agg(
                F.min("first_seen").alias("session_start"),
                F.max("last_seen").alias("session_end"),
                F.sum("events").alias("events"),
                F.sum("total_distance").alias("total_distance"),
                collect_list("session_start").alias("earlier_starts"),
                count("slot").alias("new_spans"),
            )
            .filter("new_spans > 0")
        )

    def _slots_of(self, sessions: DataFrame) -> DataFrame:
        slots = explode(
            sequence(self._slot("session_start"), self._slot("session_end"))
        )
        return sessions.select("vehicle_id", "session_start", slots.alias("slot"))

    def _with_shipments(self, sessions: DataFrame, cargo: DataFrame) -> DataFrame:
        shipment_counts = (
            self._slots_of(sessions)
            .join(cargo, ["vehicle_id", "slot"])
            .groupBy("vehicle_id", "session_start")
            .agg(count_distinct("shipment_id").alias("n_shipments"))
        )
        return sessions.join(shipment_counts, ["vehicle_id", "session_start"])

    def _slot(self, time_column: str) -> Column:
        return tumbling_window_index(col(time_column), self.MAX_BREAK_HOURS)
