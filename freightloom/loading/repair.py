"""Remove the null and duplicate keys that block report refreshes."""

from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructType

from freightloom.operators.dedup import deduplicate_by_key
from freightloom.operators.joins import salted_join
from freightloom.operators.skew import HotKeys
from freightloom.quality.checks import REQUIRED_COLUMNS, check_unique
from freightloom.schema import CUSTOMERS, SHIPMENTS, LONG, Table, build_struct
from freightloom.session import run_concurrently
from freightloom.sources.folder_table import FolderTable
from freightloom.sources.scratch import materialize
from freightloom.sources.store import TableStore


def repair_keyed_tables(store: TableStore) -> None:
    """Rewrite ``customers`` and ``shipments`` so that they pass the quality gate.

    Drops rows missing a required id and keeps the first row per key, ordered by the value columns. Dropped rows
    are first appended to ``removed_rows``, so no data is lost. The repair is idempotent.
    """
    run_concurrently(
        store.spark,
        [partial(_repair, store, table) for table in (CUSTOMERS, SHIPMENTS)],
    )


def removed_rows(store: TableStore, table: Table) -> FolderTable:
    """Return the quarantine table, which holds each distinct removed row and the number of ``copies`` removed."""
    return store.table(
        f"{table.name}_removed", StructType([*table.schema, *build_struct(copies=LONG)])
    )


def _repair(store: TableStore, table: Table) -> None:
    """Repair one table. Only invalid rows are grouped and sorted; valid rows, the vast majority, are copied as is."""
    target = store.table(table.name)
    snapshot = target.snapshot()
    has_ids = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS[table.name])
    )

    # Materialize the duplicate keys so Spark knows their size and broadcasts a small set instead of shuffling wide rows.
    duplicate_keys = materialize(
        check_unique(snapshot.rows.filter(has_ids), table.key).toDF(
            table.key, "n_records"
        )
    )
    hot_keys = HotKeys.find(snapshot.rows, table.key)
    flagged = salted_join(
        snapshot.rows,
        duplicate_keys,
        table.key,
        hot_keys,
        spread_by=table.value_columns[0],
        how="left",
    )
    is_valid = has_ids & col("n_records").isNull()

    invalid = materialize(
        flagged.filter(~is_valid)
        .groupBy(*table.columns)
        .agg(count("*").alias("copies"))
    )
    retained = deduplicate_by_key(
        invalid.filter(has_ids), [table.key], table.value_columns
    )
    signed_counts = invalid.union(retained.withColumn("copies", lit(-1)))
    removed = (
        signed_counts.groupBy(*table.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )

    removed_rows(store, table).append(removed)
    target.replace(
        flagged.filter(is_valid).drop("n_records").unionByName(retained.drop("copies")),
        instead_of=snapshot,
    )
