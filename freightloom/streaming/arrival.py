"""A streaming monitor that predicts delivery ETAs for live tracking."""

from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from freightloom.events.cleaning import clean_messages
from freightloom.functions.delivery import is_delivered
from freightloom.loading.loads import Batch
from freightloom.models.arrival import (
    REMAINING_HOURS,
    ROUTE_COLUMNS,
    SCAN_COLUMNS,
    build_remaining_hours_examples,
    with_remaining_hours,
)
from freightloom.schema import (
    DELIVERED,
    DOUBLE,
    STRING,
    TIMESTAMP_NTZ,
    IN_PROGRESS_STATUSES,
    LONG,
    build_struct,
)
from freightloom.session import run_concurrently
from freightloom.sources.files import Folder
from freightloom.sources.folder_table import FolderTable
from freightloom.sources.scratch import materialize
from freightloom.sources.store import Store
from freightloom.sources.topic import Topic
from freightloom.streaming.monitor import Monitor

_MODEL = "model"


class DeliveryEta(Monitor):
    """Predicts the hours remaining until delivery for each incoming scan of an in-progress shipment.

    The first run trains a model on the stored tables and saves it for later runs to reuse. Batches are stateless
    and append-only. Deliveries are also recorded so that each prediction can be compared with the actual outcome.
    """

    reads_store = True

    def __init__(self, spark: SparkSession, folder: str, store: Store):
        super().__init__(spark, folder)
        self._store = store
        self._folder = Folder(spark, folder)
        prediction_schema = build_struct(
            msg_offset=LONG,
            shipment_id=STRING,
            last_updated=TIMESTAMP_NTZ,
            predicted_hours=DOUBLE,
        )
        self._predictions = FolderTable(
            spark, f"{folder}/predictions", prediction_schema
        )
        self._deliveries = FolderTable(
            spark,
            f"{folder}/deliveries",
            build_struct(shipment_id=STRING, last_updated=TIMESTAMP_NTZ),
        )

    def start(self, topic: Topic, trigger: str) -> StreamingQuery:
        if not self._folder.contains(_MODEL):
            training_df = build_remaining_hours_examples(
                self._store.read("shipments"), self._store.read("delivery_status")
            )
            staging_dir = f"_training-{uuid4().hex}"
            REMAINING_HOURS.train(
                materialize(training_df), self._folder.new_child(staging_dir)
            )
            self._folder.move(staging_dir, _MODEL)
        return super().start(topic, trigger)

    def prepare(self, messages: DataFrame) -> DataFrame:
        scans_df = (
            clean_messages(
                messages.drop("received_at"),
                ["shipment_id", *SCAN_COLUMNS, *ROUTE_COLUMNS],
            )
            .filter("shipment_id IS NOT NULL AND last_updated IS NOT NULL")
            .filter(col("current_status").isin(*IN_PROGRESS_STATUSES, DELIVERED))
        )
        scored_df = REMAINING_HOURS.score(
            PipelineModel.load(self._folder.child(_MODEL)), scans_df
        )
        return scored_df.select(*self._predictions.schema.names, "current_status")

    def apply(self, batch: Batch) -> None:
        run_concurrently(
            self.spark,
            [
                lambda: self._predictions.append(
                    batch.rows.filter(~is_delivered()), batch.label
                ),
                lambda: self._deliveries.append(
                    batch.rows.filter(is_delivered()), batch.label
                ),
            ],
        )

    def result(self) -> DataFrame:
        """Return all predictions, with ``actual_hours`` until the shipment's first delivery if it followed the scan."""
        deliveries_df = (
            self._deliveries.read()
            .groupBy("shipment_id")
            .agg(F.min("last_updated").alias("delivered_at"))
        )
        outcomes_df = with_remaining_hours(self._predictions.read(), deliveries_df)
        return outcomes_df.select(*self._predictions.schema.names, "actual_hours")
