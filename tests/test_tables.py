from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error

from freightloom.schema import DELIVERY_STATUS, STRING, LONG, build_struct
from freightloom.sources.datasets import read_table
from freightloom.sources.folder_table import FolderTable
from freightloom.sources.live_tables import TotalsTable, UpsertTable
from freightloom.sources.scratch import scratch_folder, get_shared_folder
from freightloom.sources.store import TableStore
from tests.building import collect_column, make_df
from tests.comparing import assert_same_rows

ID_SCHEMA = build_struct(id=LONG)
KEY_VALUE_SCHEMA = build_struct(key=STRING, value=LONG)


def numbers(spark, *values):
    return make_df(spark, ID_SCHEMA, [{"id": value} for value in values]).coalesce(1)


def create_key_value_df(spark, *rows):
    return make_df(
        spark, KEY_VALUE_SCHEMA, [{"key": key, "value": value} for key, value in rows]
    ).coalesce(1)


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that opens a new instance of the same table, simulating a separate run."""
    return lambda: FolderTable(spark, str(tmp_path / "table"), ID_SCHEMA)


def test_missing_table_reads_as_empty_and_is_created_on_first_append(spark, reopen):
    assert not reopen().exists()
    assert (reopen().read().dtypes, reopen().read().count()) == ([("id", "bigint")], 0)
    reopen().append(numbers(spark, 1))
    assert collect_column(reopen().read(), "id") == [1]


def test_labelled_append_is_idempotent(spark, reopen):
    for label in ("monday", "monday", None, None):
        reopen().append(numbers(spark, 1), label)
    assert collect_column(reopen().read(), "id") == [1, 1, 1]
    assert collect_column(reopen().read(without="monday"), "id") == [1, 1]


def test_append_rejects_path_traversal_in_label(spark, reopen):
    with pytest.raises(ValueError):
        reopen().append(numbers(spark, 1), "../elsewhere")


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, reopen, tmp_path):
    uncommitted_writer = numbers(spark, 9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(str(tmp_path / "table" / "00000001-00000001-v0-monday"))
    assert reopen().read().count() == 0
    reopen().append(numbers(spark, 1), "monday")
    assert collect_column(reopen().read(), "id") == [1]


def test_failed_replace_leaves_table_unchanged(spark, reopen):
    reopen().append(numbers(spark, 1))
    with pytest.raises(PySparkException):
        reopen().replace(
            spark.range(3).select(
                raise_error(lit("disk full")).cast("long").alias("id")
            )
        )
    assert collect_column(reopen().read(), "id") == [1]
    reopen().replace(numbers(spark, 2))
    assert collect_column(reopen().read(), "id") == [2]


def test_replace_preserves_committed_labels_and_rows_appended_after_snapshot(
    spark, reopen
):
    reopen().append(numbers(spark, 1, 1), "monday")
    snapshot = reopen().snapshot()
    reopen().append(numbers(spark, 2), "tuesday")
    reopen().replace(snapshot.rows.distinct(), instead_of=snapshot)
    reopen().append(numbers(spark, 1, 1), "monday")
    assert collect_column(reopen().read(), "id") == [1, 2]


def test_merge_appends_compacts_folders_and_preserves_rows(spark, reopen):
    table = reopen()
    for value in range(5):
        table.append(numbers(spark, value))
        if value in (2, 4):
            table.merge_appends()
    assert (len(table.current_paths()), table.merge_appends()) == (2, 0)
    assert len(table.superseded_paths()) == 4
    assert collect_column(reopen().read(), "id") == [0, 1, 2, 3, 4]


def test_repeated_appends_trigger_compaction_and_cleanup(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path), ID_SCHEMA, merge_every=3)
    for value in range(10):
        table.append(numbers(spark, value), f"batch{value}")
    assert collect_column(table.read(), "id") == list(range(10))
    assert collect_column(table.read(without="batch9"), "id") == list(range(9))
    assert (len(table.current_paths()), len(list(tmp_path.iterdir()))) == (4, 7)


def test_replace_conflicting_with_compaction_raises_without_data_loss(spark, reopen):
    reopen().append(numbers(spark, 1, 1))
    snapshot = reopen().snapshot()
    reopen().append(numbers(spark, 2))
    reopen().merge_appends()
    with pytest.raises(RuntimeError, match="run this one again"):
        reopen().replace(snapshot.rows.distinct(), instead_of=snapshot)
    assert collect_column(reopen().read(), "id") == [1, 1, 2]


def test_replace_succeeds_during_concurrent_streaming_appends_and_compaction(
    spark, reopen, tmp_path, monkeypatch
):
    stream_table = FolderTable(spark, str(tmp_path / "table"), ID_SCHEMA, merge_every=2)
    original_save = DataFrameWriter.save

    def save_after_appends(writer, path):
        monkeypatch.undo()
        for value in range(2, 8):
            stream_table.append(numbers(spark, value))
        assert path not in stream_table.superseded_paths()
        original_save(writer, path)

    stream_table.append(numbers(spark, 1, 1))
    snapshot = reopen().snapshot()
    monkeypatch.setattr(DataFrameWriter, "save", save_after_appends)
    reopen().replace(snapshot.rows.distinct(), instead_of=snapshot)
    assert collect_column(reopen().read(), "id") == list(range(1, 8))


def test_catalog_view_points_to_latest_published_version(spark, tmp_path):
    spark.sql(f"CREATE DATABASE dashboards LOCATION '{tmp_path / 'database'}'")
    for value in (1, 2):
        TableStore(spark, str(tmp_path / "reports"), database="dashboards").publish(
            "figures", numbers(spark, value)
        )
        assert collect_column(spark.table("dashboards.figures"), "id") == [value]


def test_cleanup_only_removes_folders_written_by_same_instance(spark, reopen):
    reopen().replace(numbers(spark, 1))
    (previous_run_path,) = reopen().current_paths()
    table = reopen()
    table.replace(numbers(spark, 2))
    (current_run_path,) = table.current_paths()
    table.replace(numbers(spark, 3))
    table.discard_own_superseded()
    assert Path(previous_run_path).exists() and not Path(current_run_path).exists()
    assert collect_column(table.read(), "id") == [3]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_store_appends_without_modifying_base_tables(
    spark, awkward_dir, tmp_path, file_format
):
    base_df = read_table(spark, awkward_dir, DELIVERY_STATUS.name)
    files_before = sorted(Path(awkward_dir).iterdir())
    store = TableStore(
        spark, str(tmp_path), awkward_dir, file_format, {"maxRecordsPerFile": "400"}
    )
    store.table(DELIVERY_STATUS.name).append(base_df)
    assert_same_rows(store.read(DELIVERY_STATUS.name), base_df.union(base_df))
    assert sorted(Path(awkward_dir).iterdir()) == files_before
    assert len(list(tmp_path.rglob(f"*.{file_format}"))) == 2


def test_store_raises_on_missing_base_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TableStore(spark, str(tmp_path), str(tmp_path / "nowhere"))


@pytest.mark.parametrize("fold_every", [2, 64])
def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path, fold_every):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fold_every)
    table.upsert(
        create_key_value_df(spark, ("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)),
        "one",
    )
    table.upsert(
        create_key_value_df(spark, ("a", 3), (None, 2)),
        "two",
        removed_keys=create_key_value_df(spark, ("a", 0), ("b", 0), ("c", 0)),
    )
    table.upsert(create_key_value_df(spark, ("d", 4)), "three")
    for _ in range(2):
        table.upsert(create_key_value_df(spark, ("c", 5)), "four")
    assert_same_rows(table.read(), [("a", 3), ("c", 5), ("d", 4), (None, 2)])
    assert_same_rows(table.read(without="four"), [("a", 3), ("d", 4), (None, 2)])


def test_totals_apply_each_batch_once_and_clean_up_old_versions(spark, tmp_path):
    totals = TotalsTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for label in ("one", "two", "three", "four", "four", "one"):
        totals.add(create_key_value_df(spark, ("a", 1), ("a", 2), (None, None)), label)
    TotalsTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).add(
        create_key_value_df(spark, ("a", 100)), "four"
    )
    assert_same_rows(totals.read(), [("a", 12), (None, None)])
    assert len(list(tmp_path.iterdir())) <= 2


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_path = scratch_folder(spark, "test")
    second_path = scratch_folder(spark, "test")
    assert first_path != second_path and second_path.startswith(
        get_shared_folder(spark)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_is_created_when_unset_in_local_mode():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    folder = get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert checkpoint_dirs == [folder] and Path(folder).is_dir()
