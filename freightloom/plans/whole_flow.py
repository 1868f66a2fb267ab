"""End-to-end pipelines from messages or events to published reports, for scheduled deployments."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from freightloom.config import AVAILABLE_NOW, Settings, require_populated_store
from freightloom.events.cleaning import clean_events, stored_columns
from freightloom.loading.loads import Batch, load_batch
from freightloom.plans.refresh import RefreshResult, refresh
from freightloom.reports.catalog import ALL_REPORTS
from freightloom.schema import STORED_TABLES
from freightloom.sources.store import TableStore
from freightloom.streaming.ingest import run_ingest


def run_message_pipeline(
    spark: SparkSession, settings: Settings, allow_empty: bool = False
) -> RefreshResult:
    """Archive and load messages received since the last run, validate the tables, and publish all 23 reports.

    Messages without valid ids are always quarantined here, since a single one would block the refresh. Raises an
    error if the store has never been loaded, unless ``allow_empty`` is set.
    """
    run_ingest(
        spark,
        replace(
            settings,
            load_trigger=AVAILABLE_NOW,
            archive_trigger=AVAILABLE_NOW,
            quarantine=True,
        ),
    )
    return _publish_all(spark, settings, allow_empty)


def run_event_pipeline(
    events: DataFrame, settings: Settings, label: str
) -> RefreshResult:
    """Clean typed events, stage them in the processed zone, load and validate the tables, and publish all 23 reports.

    Events without a shipment or customer id are dropped. Existing rows are never updated. Retries are idempotent:
    rerunning with the same ``label`` loads the same processed rows, and only into the tables that still lack them.
    """
    spark = events.sparkSession
    cleaned_df = clean_events(events).dropna(subset=["shipment_id", "customer_id"])
    cleaned_df = cleaned_df.select(stored_columns(STORED_TABLES.values()))
    processed_store = TableStore(
        spark,
        settings.zone("processed"),
        None,
        settings.file_format,
        settings.file_options,
    )
    events_table = processed_store.table("events", cleaned_df.schema)
    events_table.append(cleaned_df, label)
    load_batch(
        Batch.of(events_table.read_load(label), label), settings.open_store(spark)
    )
    return _publish_all(spark, settings)


def _publish_all(
    spark: SparkSession, settings: Settings, allow_empty: bool = False
) -> RefreshResult:
    store = (
        settings.open_store(spark)
        if allow_empty
        else require_populated_store(settings.open_store(spark))
    )
    return refresh(store, settings.open_reports(spark), ALL_REPORTS, settings.views())
