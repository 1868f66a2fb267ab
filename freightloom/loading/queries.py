"""Dry runs of the load and maintenance jobs on a data directory. They write only to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from freightloom.events.cleaning import clean_events, project_to_table
from freightloom.loading import backfill, compaction, loads, profiles, repair
from freightloom.loading.loads import Batch
from freightloom.operators import dedup
from freightloom.schema import CUSTOMERS, DELIVERY_STATUS, SHIPMENT_METADATA, SHIPMENTS
from freightloom.sources.datasets import read_table
from freightloom.sources.store import create_scratch_store


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``shipments`` table by name from a scratch store backed by the data directory."""
    return create_scratch_store(spark, data_dir).read(SHIPMENTS.name)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the typed events' metadata rows to a table that does not exist yet, and read it back."""
    table = create_scratch_store(spark).table(SHIPMENT_METADATA.name)
    table.append(
        project_to_table(
            read_table(spark, data_dir, "shipment_events"), SHIPMENT_METADATA
        )
    )
    return table.read()


def dedup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the typed events to one ``customers`` row per id."""
    return loads.dedup_batch(_cleaned_events(spark, data_dir), CUSTOMERS)


def new_keys_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed events' deduplicated ``customers`` rows whose id is not yet in the table."""
    existing = read_table(spark, data_dir, CUSTOMERS.name)
    return dedup.filter_new_keys(
        dedup_batch(spark, data_dir), existing, [CUSTOMERS.key]
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed events into ``shipments`` as one batch, and return the rows that were appended."""
    store = create_scratch_store(spark, data_dir)
    batch = Batch.of(_cleaned_events(spark, data_dir), "bulk")
    loads.insert_if_absent(batch, store, SHIPMENTS)
    return store.table(SHIPMENTS.name).read_load(batch.label)


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed events into ``delivery_status`` as one batch, and return the rows that were appended."""
    store = create_scratch_store(spark, data_dir)
    batch = Batch.of(_cleaned_events(spark, data_dir), "bulk")
    loads.append_history(batch, store, DELIVERY_STATUS)
    return store.table(DELIVERY_STATUS.name).read_load(batch.label)


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the typed events that each table would receive, skip and write."""
    existing = {
        table.name: read_table(spark, data_dir, table.name)
        for table in (CUSTOMERS, SHIPMENTS)
    }
    return loads.load_metrics(_cleaned_events(spark, data_dir), existing)


def backfill_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived payloads into the stored tables, and return the status rows that were missing."""
    store = create_scratch_store(spark, data_dir)
    backfill.backfill_from_archive(
        read_table(spark, data_dir, "archived_payloads"), store, "backfill"
    )
    return store.table(DELIVERY_STATUS.name).read_load("backfill")


def repair_keyed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair ``customers`` and ``shipments``, and return the repaired ``shipments``."""
    store = create_scratch_store(spark, data_dir)
    repair.repair_keyed_tables(store)
    return store.read(SHIPMENTS.name)


def compact_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact ``delivery_status``, and return monthly row counts before and after compaction."""
    return compaction.compact_status_history(create_scratch_store(spark, data_dir))


def upsert_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the typed events into ``customers``, and return the table with each row's ``change_kind``."""
    return profiles.upsert_customer_profiles(
        _cleaned_events(spark, data_dir), create_scratch_store(spark, data_dir)
    )


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 customer history derived from the messages, and return it."""
    return profiles.write_customer_history(
        read_table(spark, data_dir, "shipment_messages"), create_scratch_store(spark)
    )


def _cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(read_table(spark, data_dir, "shipment_events"))
