"""Backfill rows missing from the stored tables using the raw archive, for example after an outage."""

from functools import partial

from pyspark.sql import DataFrame

from freightloom.events.cleaning import clean_messages, stored_columns
from freightloom.loading.loads import Batch, insert_if_absent
from freightloom.operators.dedup import filter_new_rows
from freightloom.schema import STORED_TABLES, Table
from freightloom.session import cached, run_concurrently
from freightloom.sources.store import Store


def backfill_from_archive(
    payloads: DataFrame, store: Store, label: str | None = None
) -> None:
    """Parse the archived ``payload`` strings and insert the rows missing from each table.

    The archive has no offsets, so history rows are matched by content. The backfill is idempotent, needs
    no outage date range and never modifies existing rows. Events without a shipment id are ignored,
    which includes all malformed payloads.
    """
    tables = STORED_TABLES.values()
    events = clean_messages(payloads.select("payload"), stored_columns(tables)).filter(
        "shipment_id IS NOT NULL"
    )
    insert_missing_keys = partial(insert_if_absent, null_key=False)
    with cached(events):
        batch = Batch.of(events, label)
        run_concurrently(
            store.spark,
            [
                partial(
                    insert_missing_keys if table.key else _append_missing,
                    batch,
                    store,
                    table,
                )
                for table in tables
            ],
        )


def _append_missing(batch: Batch, store: Store, table: Table) -> None:
    if batch.size:
        history = store.table(table.name)
        # Prefiltering on all columns, not just the id, also prunes the long history of a high-volume shipment.
        existing = batch.narrow(history.read(), *table.columns)
        history.append(
            filter_new_rows(batch.rows.selectExpr(*table.columns), existing),
            batch.label,
        )
