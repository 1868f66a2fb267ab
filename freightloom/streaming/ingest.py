"""Streaming ingestion from the topic into the raw archive and the four stored tables."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from freightloom.config import Settings
from freightloom.events import quarantine
from freightloom.events.cleaning import (
    clean_events,
    clean_messages,
    source_fields,
    stored_columns,
)
from freightloom.loading.loads import Batch, by_arrival, load_batch
from freightloom.schema import STORED_TABLES, Table
from freightloom.session import run_concurrently
from freightloom.sources.store import Store
from freightloom.streaming.archive import start_archive
from freightloom.streaming.job import StreamJob, await_all

QUARANTINE_TABLE = "quarantine"


class TableLoader(StreamJob):
    """Loads messages into the stored tables.

    A single query writes all tables, so each message is read and parsed once and the tables are never more than
    one batch out of sync. Keyed tables keep the first message to arrive for each key. They skip messages with
    a null key, which never matches a stored row and would otherwise add another row in every batch.

    ``after_load`` runs after a batch is written but before the checkpoint commit, so it may see a batch twice.
    """

    def __init__(
        self,
        store: Store,
        progress_dir: str,
        tables: Iterable[Table] = STORED_TABLES.values(),
        after_load: Callable[[Batch], None] | None = None,
    ):
        super().__init__(store.spark, progress_dir)
        self.store = store
        self.tables = list(tables)
        self._after_load = after_load

    def prepare(self, messages: DataFrame) -> DataFrame:
        return clean_messages(messages.drop("received_at"), stored_columns(self.tables))

    def apply(self, batch: Batch) -> None:
        load_batch(batch, self.store, self.tables, by_arrival, null_key=False)
        if self._after_load is not None:
            self._after_load(batch)


class QuarantiningTableLoader(TableLoader):
    """A ``TableLoader`` that routes messages without valid IDs to the store's quarantine table."""

    def prepare(self, messages: DataFrame) -> DataFrame:
        return clean_events(
            quarantine.validate_messages(
                messages, source_fields(stored_columns(self.tables))
            )
        )

    def apply(self, batch: Batch) -> None:
        rejected = Batch.of(quarantine.get_rejected_messages(batch.rows), batch.label)
        accepted = replace(
            batch, rows=quarantine.accepted(batch.rows), size=batch.size - rejected.size
        )
        load_tables = super().apply
        run_concurrently(
            self.spark,
            [lambda: self._set_aside(rejected), lambda: load_tables(accepted)],
        )

    def _set_aside(self, rejected: Batch) -> None:
        if rejected.size:
            self.store.table(QUARANTINE_TABLE, quarantine.REJECTED_SCHEMA).append(
                rejected.rows, rejected.label
            )


def run_ingest(
    spark: SparkSession,
    settings: Settings,
    after_load: Callable[[Batch], None] | None = None,
) -> None:
    """Run the archive and table loader queries until both terminate. If either fails, stop both and raise the error.

    Checkpoint locations are stable across runs, so a restart neither skips nor duplicates messages.
    """
    loader_class = QuarantiningTableLoader if settings.quarantine else TableLoader
    loader = loader_class(
        settings.open_store(spark),
        f"{settings.zone('progress')}/tables",
        after_load=after_load,
    )

    def start_queries() -> Iterator[StreamingQuery]:
        yield start_archive(spark, settings)
        yield loader.start(settings.require_topic(), settings.load_trigger)

    await_all(start_queries())
