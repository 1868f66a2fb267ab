"""Shared lifecycle for streaming jobs: startup, micro-batch handling and termination."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from freightloom.config import AVAILABLE_NOW
from freightloom.loading.loads import Batch
from freightloom.session import cached, setting
from freightloom.sources.topic import Topic

_POLL_SECONDS = 1

# A query copies the session config when it starts. Start jobs one at a time so none inherits another's overrides.
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """Base class for streaming jobs that pass each micro-batch from the topic to ``apply``.

    After a failure, Spark replays the last batch with the same rows and label. A job therefore has
    exactly-once semantics if all its writes use the batch label as their idempotency key.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, progress_dir: str):
        self.spark = spark
        self.progress_dir = progress_dir

    @abstractmethod
    def prepare(self, messages: DataFrame) -> DataFrame:
        """Transform the message stream into the rows that ``apply`` receives."""

    @abstractmethod
    def apply(self, batch: Batch) -> None:
        """Process one micro-batch, which is cached and never empty."""

    def query_settings(self) -> Mapping[str, str]:
        """Return Spark config overrides that apply only to this job's query."""
        return {}

    def start(self, topic: Topic, trigger: str) -> StreamingQuery:
        """Start the job, resuming from its checkpoint if one exists."""
        stream_df = self.prepare(topic.subscribe(self.spark, self.progress_dir))
        writer = stream_df.writeStream.outputMode(self.output_mode).foreachBatch(
            self._receive
        )
        with _QUERY_START_LOCK, ExitStack() as overrides:
            for key, value in self.query_settings().items():
                overrides.enter_context(setting(self.spark, key, value))
            return start_query(writer, self.progress_dir, trigger)

    def catch_up(self, topic: Topic) -> None:
        """Process all available messages, then stop."""
        await_all([self.start(topic, AVAILABLE_NOW)])

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart from 0 with a new checkpoint. Include the query ID, which is stored in the checkpoint,
        # so a new batch 0 is not mistaken for one that was already loaded.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with cached(batch_df):
            batch = Batch.of(batch_df, f"batch{batch_id}-{query_id}")
            if batch.size:
                self.apply(batch)


def start_query(
    writer: DataStreamWriter, progress_dir: str, trigger: str
) -> StreamingQuery:
    """Start a checkpointed query. ``trigger`` is an interval such as ``"30 seconds"``, or ``AVAILABLE_NOW``."""
    trigger_kwargs = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    return (
        writer.option("checkpointLocation", f"{progress_dir}/checkpoint")
        .trigger(**trigger_kwargs)
        .start()
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. As soon as one fails, stop the others and raise its error."""
    running: list[StreamingQuery] = []
    try:
        for query in queries:
            running.append(query)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
