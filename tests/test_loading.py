from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from freightloom.events.sql import CLEANED_ARCHIVE
from freightloom.loading import sql
from freightloom.loading.backfill import backfill_from_archive
from freightloom.loading.compaction import (
    compact_status_history,
    status_history_by_month,
)
from freightloom.loading.loads import (
    Batch,
    LoadCounts,
    insert_if_absent,
    load_batch,
    load_metrics,
)
from freightloom.loading.profiles import upsert_customer_profiles
from freightloom.loading.repair import removed_rows, repair_keyed_tables
from freightloom.operators import joins
from freightloom.quality.checks import build_quality_report
from freightloom.schema import CUSTOMERS, SHIPMENT_METADATA, SHIPMENTS, STORED_TABLES
from freightloom.session import setting
from freightloom.sources.datasets import read_table
from freightloom.sources.store import TableStore
from tests.building import timestamp_at, make_cleaned_events, collect_column
from tests.comparing import assert_same_rows, get_physical_plan, fetch_sql_rows


@pytest.fixture
def awkward_store(spark, awkward_dir, tmp_path):
    return TableStore(spark, str(tmp_path), awkward_dir)


@pytest.fixture(params=["few keys", "too many keys to broadcast"])
def either_join(spark, request, monkeypatch):
    if request.param == "few keys":
        yield
    else:
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            yield


def test_keyed_table_keeps_earliest_event_of_first_batch_and_history_keeps_all(
    spark, store, either_join
):
    first_batch_df = make_cleaned_events(
        spark,
        {"shipment_id": "S1", "last_updated": timestamp_at(5), "shipment_cost": 5.0},
        {"shipment_id": "S1x", "last_updated": timestamp_at(4), "shipment_cost": 4.0},
        {"shipment_id": "S1", "shipment_cost": 0.0},
    )
    second_batch_df = make_cleaned_events(
        spark,
        {"shipment_id": "S1", "last_updated": timestamp_at(1)},
        {"shipment_id": "s1", "shipment_cost": 9.0},
    )
    load_batch(Batch.of(first_batch_df), store)
    expected_metrics_df = load_metrics(second_batch_df, store.read_stored_tables())
    load_counts = load_batch(Batch.of(second_batch_df), store)
    assert load_counts == {
        row.table_name: LoadCounts(*row[1:]) for row in expected_metrics_df.collect()
    }
    assert collect_column(store.read("shipments"), "shipment_cost") == [4.0, 9.0]
    assert (
        store.read("delivery_status").count()
        == store.read("shipment_metadata").count()
        == 5
    )


def test_load_is_idempotent_per_label(spark, store):
    batch = Batch.of(make_cleaned_events(spark, {"shipment_id": "S1"}), "monday")
    assert load_batch(batch, store) == dict.fromkeys(
        STORED_TABLES, LoadCounts(1, 0, 0, 1)
    )
    assert load_batch(batch, store) == dict.fromkeys(STORED_TABLES, LoadCounts())
    assert [df.count() for df in store.read_stored_tables().values()] == [1, 1, 1, 1]


def test_reports_counts_for_batches_with_only_null_or_existing_keys(spark, store):
    keyed_batch = Batch.of(make_cleaned_events(spark, {"customer_id": "C1"}))
    null_key_batch = Batch.of(make_cleaned_events(spark, {}, {}).repartition(2))
    assert insert_if_absent(keyed_batch, store, CUSTOMERS) == LoadCounts(1, 0, 0, 1)
    assert insert_if_absent(keyed_batch, store, CUSTOMERS) == LoadCounts(1, 0, 1, 0)
    assert insert_if_absent(
        null_key_batch, store, CUSTOMERS, null_key=False
    ) == LoadCounts(2, dropped_without_key=2)


def test_empty_batch_writes_nothing(spark, store):
    load_batch(Batch.of(make_cleaned_events(spark)), store)
    assert not Path(store.root).exists()


def test_load_fails_when_existing_keys_are_unreadable(spark, store):
    insert_if_absent(
        Batch.of(make_cleaned_events(spark, {"customer_id": "C1"})), store, CUSTOMERS
    )
    (load_dir,) = store.table("customers").current_paths()
    # Simulate a corrupt Parquet file.
    Path(load_dir, "part-damaged.parquet").write_text("these bytes are not Parquet")
    with pytest.raises(Exception, match="part-damaged"):
        insert_if_absent(
            Batch.of(make_cleaned_events(spark, {"customer_id": "C1"})),
            store,
            CUSTOMERS,
        )
    assert store.table("customers").current_paths() == [load_dir]


def test_backfill_inserts_missing_rows_and_is_idempotent(
    spark, awkward_dir, awkward_store, either_join
):
    for label in ("first", "second"):
        backfill_from_archive(
            read_table(spark, awkward_dir, "archived_payloads"), awkward_store, label
        )
    archive_sql = f"({CLEANED_ARCHIVE}) WHERE shipment_id IS NOT NULL"
    missing_metadata_sql = f"SELECT {', '.join(SHIPMENT_METADATA.columns)} FROM {archive_sql} EXCEPT FROM shipment_metadata"
    inserted_metadata_df = awkward_store.table("shipment_metadata").read_load("first")
    assert_same_rows(
        inserted_metadata_df, fetch_sql_rows(awkward_dir, missing_metadata_sql)
    )
    for table in (CUSTOMERS, SHIPMENTS):
        existing_keys_sql = f"SELECT {table.key} FROM {table.name}"
        missing_keys_sql = f"SELECT {table.key} FROM {archive_sql} AND {table.key} IS NOT NULL EXCEPT {existing_keys_sql}"
        inserted_df = awkward_store.table(table.name).read_load("first")
        assert_same_rows(
            inserted_df.select(table.key), fetch_sql_rows(awkward_dir, missing_keys_sql)
        )
    assert all(
        awkward_store.table(name).read_load("second").isEmpty()
        for name in STORED_TABLES
    )


def test_repair_is_lossless_and_idempotent_and_passes_quality_checks(
    spark, awkward_dir, awkward_store, either_join
):
    for _ in range(2):
        repair_keyed_tables(awkward_store)
    assert (
        collect_column(
            build_quality_report(awkward_store.read_stored_tables()), "failures"
        )
        == [0] * 5
    )
    for table, expected_sql in (
        (CUSTOMERS, sql.REPAIRED_CUSTOMERS),
        (SHIPMENTS, sql.REPAIRED_SHIPMENTS),
    ):
        retained_rows = awkward_store.read(table.name).collect()
        quarantined_rows = [
            row[:-1]
            for row in removed_rows(awkward_store, table).read().collect()
            for _ in range(row.copies)
        ]
        assert_same_rows(retained_rows, fetch_sql_rows(awkward_dir, expected_sql))
        assert_same_rows(
            retained_rows + quarantined_rows, read_table(spark, awkward_dir, table.name)
        )


def test_compaction_partitions_by_month_and_rerun_replaces_output(
    awkward_dir, awkward_store
):
    compact_status_history(awkward_store)
    rerun_stats_df = compact_status_history(awkward_store)
    assert rerun_stats_df.filter(col("rows_before") != col("rows_after")).isEmpty()
    distinct_rows = fetch_sql_rows(
        awkward_dir, "SELECT DISTINCT * FROM delivery_status"
    )
    assert_same_rows(awkward_store.read("delivery_status"), distinct_rows)
    (compacted_dir,) = awkward_store.table("delivery_status").current_paths()
    months = {
        path.name.removeprefix("status_month=")
        for path in Path(compacted_dir).glob("status_month=*")
    }
    assert months == {"2025-02-01", "2025-03-01", "__HIVE_DEFAULT_PARTITION__"}
    assert len(list(Path(compacted_dir).rglob("*.parquet"))) == len(months)


def test_month_filter_prunes_partitions_and_includes_later_appends(
    spark, awkward_dir, awkward_store
):
    compact_status_history(awkward_store)
    load_batch(
        Batch.of(
            make_cleaned_events(
                spark,
                {"last_updated": datetime(2025, 2, 1)},
                {"last_updated": timestamp_at(0)},
            )
        ),
        awkward_store,
    )
    february_df = status_history_by_month(awkward_store).filter(
        "status_month = DATE '2025-02-01'"
    )
    compacted_rows = fetch_sql_rows(
        awkward_dir,
        "SELECT DISTINCT * FROM delivery_status WHERE month(last_updated) = 2",
    )
    assert february_df.count() == len(compacted_rows) + 1
    assert "PartitionFilters: [isnotnull(status_month" in get_physical_plan(february_df)


def test_upsert_replaces_entire_row_with_latest_and_is_idempotent(spark, store):
    load_batch(
        Batch.of(
            make_cleaned_events(
                spark,
                {"customer_id": "C1", "customer_region": "Old"},
                {"customer_id": "C2"},
            )
        ),
        store,
    )
    updates_df = make_cleaned_events(
        spark,
        {
            "customer_id": "C1",
            "last_updated": timestamp_at(2),
            "customer_type": "Business",
        },
        {
            "customer_id": "C1",
            "last_updated": timestamp_at(1),
            "customer_region": "Stale",
        },
        {"customer_id": "C3"},
    )
    columns = ("customer_id", "customer_type", "customer_region")
    expected = [
        ("C1xxxxxxxx", "business", None),
        ("C2xxxxxxxx", None, None),
        ("C3xxxxxxxx", None, None),
    ]
    assert collect_column(
        upsert_customer_profiles(updates_df, store), "change_kind"
    ) == ["inserted", "replaced", "untouched"]
    assert_same_rows(
        upsert_customer_profiles(updates_df, store).select(*columns), expected
    )
    assert_same_rows(store.read("customers").select(*columns), expected)
