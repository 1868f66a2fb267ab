"""Load a batch of cleaned events into the stored tables.

``customers`` and ``shipments`` are insert-only, with one row per key. The two history tables append every
row. A load with a ``label`` is safe to retry after a failure: tables that already committed it are skipped.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from freightloom.operators.dedup import deduplicate_by_key, filter_new_keys
from freightloom.operators.joins import prefilter_by_batch_keys
from freightloom.operators.stacking import union_with_source
from freightloom.schema import STORED_TABLES, Table
from freightloom.session import run_concurrently
from freightloom.sources.store import Store

log = logging.getLogger(__name__)

Precedence = Callable[[Table], Sequence[str]]
"""Returns the sort columns that determine which row is kept per key when deduplicating a batch."""


def by_event_time(table: Table) -> list[str]:
    """Order by earliest event time, breaking ties on the value columns, so the result is independent of row order."""
    return ["last_updated", *table.value_columns]


def by_arrival(table: Table) -> list[str]:
    """Order by message offset. The first arrival also wins across batches, so batch boundaries have no effect."""
    return ["msg_offset"]


@dataclass(frozen=True)
class Batch:
    """Rows that are loaded together. ``size`` is the row count, used to decide what can be broadcast."""

    rows: DataFrame
    size: int
    label: str | None = None

    @classmethod
    def of(cls, df: DataFrame, label: str | None = None) -> "Batch":
        return cls(df, df.count(), label)

    def narrow(self, existing: DataFrame, *keys: str) -> DataFrame:
        """Prefilter ``existing`` to the rows that may share a key with this batch."""
        return prefilter_by_batch_keys(existing, self.rows, keys, self.size)


class LoadCounts(NamedTuple):
    """Row counts from loading a batch into one table. All are 0 if the load was skipped."""

    rows_received: int = 0
    duplicates_in_batch: int = 0
    already_stored: int = 0
    rows_written: int = 0
    dropped_without_key: int = 0


def dedup_batch(
    events: DataFrame, table: Table, precedence: Precedence = by_event_time
) -> DataFrame:
    """Deduplicate the cleaned ``events`` to one ``table`` row per key. Null is treated as a key value."""
    return deduplicate_by_key(events, [table.key], precedence(table)).selectExpr(
        *table.columns
    )


def insert_if_absent(
    batch: Batch,
    store: Store,
    table: Table,
    precedence: Precedence = by_event_time,
    null_key: bool = True,
) -> LoadCounts:
    """Append one row for each key not yet in the table. Counts are collected during the write.

    A null key never matches, so every batch containing one adds a row for it. With ``null_key=False``, such
    rows are dropped and counted separately. A missing table is treated as empty; any other failure to read the
    existing keys fails the load.
    """
    if _should_skip_load(batch, store, table):
        return LoadCounts()
    target = store.table(table.name)
    dedup_obs = Observation()
    write_obs = Observation()
    candidates = (
        batch.rows if null_key else batch.rows.filter(col(table.key).isNotNull())
    )
    n_dropped = 0 if null_key else batch.size - candidates.count()
    deduplicated = dedup_batch(candidates, table, precedence).observe(
        dedup_obs, expr("count(*) AS n")
    )
    new_rows = filter_new_keys(
        deduplicated, batch.narrow(target.read(), table.key), [table.key]
    )
    target.append(new_rows.observe(write_obs, expr("count(*) AS n")), batch.label)
    n_keys = dedup_obs.get["n"]
    n_new_keys = write_obs.get["n"]
    return LoadCounts(
        batch.size,
        batch.size - n_dropped - n_keys,
        n_keys - n_new_keys,
        n_new_keys,
        n_dropped,
    )


def append_history(batch: Batch, store: Store, table: Table) -> LoadCounts:
    """Append every row, including late-arriving rows and duplicates."""
    if _should_skip_load(batch, store, table):
        return LoadCounts()
    store.table(table.name).append(batch.rows, batch.label)
    return LoadCounts(rows_received=batch.size, rows_written=batch.size)


def load_batch(
    batch: Batch,
    store: Store,
    tables: Iterable[Table] = STORED_TABLES.values(),
    precedence: Precedence = by_event_time,
    null_key: bool = True,
) -> dict[str, LoadCounts]:
    """Load all ``tables`` concurrently and return the counts for each. Cache the batch before calling."""
    insert = partial(insert_if_absent, precedence=precedence, null_key=null_key)
    loads = {
        table.name: partial(
            insert if table.key else append_history, batch, store, table
        )
        for table in tables
    }
    counts = dict(zip(loads, run_concurrently(store.spark, loads.values())))
    for name, table_counts in counts.items():
        log.info("Batch %s into %s: %s", batch.label, name, table_counts)
    return counts


def load_metrics(events: DataFrame, existing: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-table ``LoadCounts`` for a dry run of loading the cleaned ``events``. Nothing is written.

    ``existing`` maps the name of each keyed table to its current rows.
    """
    counts = {
        name: (
            _keyed_counts(events, existing[name], table.key)
            if table.key
            else _history_counts(events)
        )
        for name, table in STORED_TABLES.items()
    }
    return union_with_source(counts, "table_name").withColumn(
        "rows_written", expr("rows_received - duplicates_in_batch - already_stored")
    )


def _should_skip_load(batch: Batch, store: Store, table: Table) -> bool:
    return batch.size == 0 or store.table(table.name).has_load(batch.label)


def _keyed_counts(events: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    existing_keys = existing.select(key).distinct().withColumn("is_stored", lit(True))
    rows_received = coalesce(F.sum("count"), lit(0))
    return (
        events.groupBy(key)
        .count()
        .join(existing_keys, key, "left")
        .agg(
            rows_received.alias("rows_received"),
            (rows_received - count("*")).alias("duplicates_in_batch"),
            count("is_stored").alias("already_stored"),
        )
    )


def _history_counts(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "count(*) AS rows_received", "0L AS duplicates_in_batch", "0L AS already_stored"
    )
