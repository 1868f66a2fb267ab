"""Topic health monitors for duplicate, late and out-of-order messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, sha2, unhex
from pyspark.sql.types import BinaryType, StructType

from freightloom.events.cleaning import clean_messages
from freightloom.functions.times import exact_seconds_between
from freightloom.loading.loads import Batch
from freightloom.operators.sliced_window import (
    OrderedWindow,
    max_before,
    apply_ordered_window,
)
from freightloom.schema import (
    DATE,
    MESSAGE,
    DOUBLE,
    STRING,
    TIMESTAMP_NTZ,
    LONG,
    build_struct,
)
from freightloom.session import cached, run_concurrently
from freightloom.sources.folder_table import FolderTable
from freightloom.sources.live_tables import TotalsTable, UpsertTable
from freightloom.streaming.monitor import Monitor, append_new_keys


class MessageDeduplicator(Monitor):
    """Deduplicate messages by payload across the entire stream, keeping the first occurrence.

    Payloads are compared by SHA-256 digest. The output table also serves as the deduplication state, and each
    batch reads only its digest column. Null payloads are dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._passed = FolderTable(
            spark,
            f"{folder}/passed",
            StructType([*MESSAGE, *build_struct(digest=BinaryType())]),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.filter("payload IS NOT NULL").withColumn(
            "digest", unhex(sha2("payload", 256))
        )

    def apply(self, batch: Batch) -> None:
        append_new_keys(self._passed, batch, ["digest"])

    def result(self) -> DataFrame:
        return self._passed.read().drop("digest")


class ArrivalLag(Monitor):
    """Track message lag and the number of events that are out of order within their shipment, per arrival day."""

    # A message with a higher lag has missed the operational refresh that should have included it.
    LATE_SECONDS = 120

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metrics_schema = build_struct(
            arrival_day=DATE,
            messages=LONG,
            undated=LONG,
            late=LONG,
            max_lag_seconds=DOUBLE,
            out_of_order=LONG,
        )
        self._figures = TotalsTable(
            spark,
            f"{folder}/figures",
            metrics_schema,
            ["arrival_day"],
            {"max_lag_seconds": F.max},
        )
        self._newest = UpsertTable(
            spark,
            f"{folder}/newest",
            build_struct(shipment_id=STRING, last_updated=TIMESTAMP_NTZ),
            ["shipment_id"],
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return clean_messages(messages, ["shipment_id", "last_updated"])

    def apply(self, batch: Batch) -> None:
        # Add each shipment's latest event time from previous batches as a row with a null offset, which sorts first.
        previous_state = self._newest.read(
            batch.label, narrow=lambda df: batch.narrow(df, "shipment_id")
        )
        with cached(previous_state):
            timeline = batch.rows.unionByName(previous_state, allowMissingColumns=True)
            row_count = batch.size + previous_state.count()
            run_concurrently(
                self.spark,
                [
                    lambda: self._figures.add(
                        self._daily_figures(timeline, row_count), batch.label
                    ),
                    lambda: self._newest.upsert(
                        self._newest_times(timeline), batch.label
                    ),
                ],
            )

    def result(self) -> DataFrame:
        return self._figures.read()

    def _daily_figures(self, timeline: DataFrame, row_count: int) -> DataFrame:
        def with_previous_max_event_time(
            messages: DataFrame, window: OrderedWindow
        ) -> DataFrame:
            return window.annotate(messages, newest_before=max_before("last_updated"))

        lag_seconds = exact_seconds_between(col("last_updated"), col("received_at"))
        return (
            apply_ordered_window(
                timeline,
                ["shipment_id"],
                ["msg_offset"],
                with_previous_max_event_time,
                row_count,
            )
            .filter("msg_offset IS NOT NULL")
            .groupBy(col("received_at").cast("date").alias("arrival_day"))
            .agg(
                count("*").alias("messages"),
                count_if(col("last_updated").isNull()).alias("undated"),
                count_if(lag_seconds > self.LATE_SECONDS).alias("late"),
                F.max(lag_seconds).cast("double").alias("max_lag_seconds"),
                count_if(
                    expr("shipment_id IS NOT NULL AND last_updated < newest_before")
                ).alias("out_of_order"),
            )
        )

    @staticmethod
    def _newest_times(timeline: DataFrame) -> DataFrame:
        return (
            timeline.filter("shipment_id IS NOT NULL")
            .groupBy("shipment_id")
            .agg(
                F.max("last_updated").alias("last_updated"),
                count("msg_offset").alias("new_messages"),
            )
            .filter("new_messages > 0")
        )
