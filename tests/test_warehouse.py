"""Test the jobs against a warehouse connector, using a small file-backed data source as a fake warehouse."""

from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema

from freightloom.config import AVAILABLE_NOW, Settings
from freightloom.loading.loads import Batch, load_batch
from freightloom.plans.refresh import refresh
from freightloom.plans.whole_flow import run_event_pipeline
from freightloom.reports.catalog import Report
from freightloom.reports.historical import monthly_revenue_cost, shipment_vol_by_season
from freightloom.schema import EVENT, SHIPMENT_METADATA, SHIPMENTS
from freightloom.streaming.ingest import run_ingest
from tests.building import make_cleaned_events, make_df, make_messages_df
from tests.comparing import assert_same_rows


def create_fake_connector() -> type[DataSource]:
    """Return a file-backed data source class. The classes are local so Spark serializes them to workers by value."""

    class Reader(DataSourceReader):
        def __init__(self, folder, n_partitions):
            self.files = list(
                (folder / (folder / "version.txt").read_text()).glob("*.parquet")
            )
            self.tasks = n_partitions

        def partitions(self):
            return [InputPartition(partition_id) for partition_id in range(self.tasks)]

        def read(self, partition):
            for file in self.files[partition.value :: self.tasks]:
                yield from pq.read_table(file).to_batches()

    class Writer(DataSourceArrowWriter):
        def __init__(self, folder, schema, overwrite):
            folder.mkdir(parents=True, exist_ok=True)
            (folder / "columns.txt").write_text(schema.simpleString())
            if overwrite or not (folder / "version.txt").exists():
                (folder / "version.txt").write_text(uuid4().hex)
            self.folder = folder / (folder / "version.txt").read_text()
            self.schema = to_arrow_schema(schema)
            self.folder.mkdir(exist_ok=True)

        def write(self, batches):
            for batch in batches:
                pq.write_table(
                    pa.Table.from_batches([batch]).cast(self.schema),
                    self.folder / f"{uuid4()}.parquet",
                )
            return WriterCommitMessage()

    class StandIn(DataSource):
        def folder(self):
            return Path(self.options["account"], self.options["dbtable"])

        def schema(self):
            return (self.folder() / "columns.txt").read_text()

        def reader(self, schema):
            return Reader(self.folder(), int(self.options.get("numPartitions", 1)))

        def writer(self, schema, overwrite):
            if self.options.get("role") == "reader":
                raise PermissionError("this role may not write")
            return Writer(self.folder(), schema.toNullable(), overwrite)

    return StandIn


@pytest.fixture
def settings(tmp_path):
    return Settings.from_dict(
        {
            "root": str(tmp_path),
            "topic": {"kind": "folder", "path": str(tmp_path / "topic")},
            # Dummy password, used only in tests.
            "warehouse": {
                "format": "StandIn",
                "options": {"account": str(tmp_path / "account"), "password": "sesame"},
            },
            "load_trigger": AVAILABLE_NOW,
            "archive_trigger": AVAILABLE_NOW,
        }
    )


def test_ingest_creates_and_loads_warehouse_tables_without_duplicates_on_retry(
    spark, settings
):
    def crash(batch):
        raise OSError("power cut")

    spark.dataSource.register(create_fake_connector())
    event = {
        "shipment_id": "S1",
        "customer_id": "C1",
        "revenue_generated": 5.0,
        "order_date": "2025-03-01",
    }
    settings.topic.publish(make_messages_df(spark, [event]))
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_ingest(spark, settings, after_load=crash)
    settings.topic.publish(
        make_messages_df(spark, [event | {"revenue_generated": 7.0}], first_offset=1)
    )
    run_ingest(spark, settings)

    tables = settings.open_store(spark).read_stored_tables()
    assert_same_rows(Report(monthly_revenue_cost).build(tables), [(3, 10.0, None)])


def test_warehouse_settings_hide_credentials_and_reject_folder_store_access(
    spark, settings
):
    assert "sesame" not in repr(settings)
    with pytest.raises(ValueError, match="warehouse"):
        settings.open_folder_store(spark)


def test_warehouse_applies_per_table_names_and_options_and_overwrites_reports(
    spark, tmp_path
):
    def make_settings(**report_options):
        tables = {
            "shipment_metadata": {
                "name": "db.silver.metadata",
                "read_options": {"numPartitions": "3"},
            },
            "shipment_vol_by_season": {
                "name": "db.gold.seasons",
                "write_options": report_options,
            },
        }
        warehouse = {
            "format": "StandIn",
            "options": {"account": str(tmp_path)},
            "tables": tables,
            "report_schema": "db.gold",
        }
        return Settings.from_dict({"root": str(tmp_path), "warehouse": warehouse})

    def publish_report(settings):
        return refresh(
            store, settings.open_reports(spark), [Report(shipment_vol_by_season)]
        ).published

    spark.dataSource.register(create_fake_connector())
    store = make_settings().open_store(spark)
    batch = Batch.of(
        make_cleaned_events(
            spark,
            {"shipment_id": "S1", "customer_id": "C1", "order_date": "2025-03-01"},
        )
    )
    load_batch(batch, store)
    publish_report(make_settings())
    load_batch(batch, store, [SHIPMENT_METADATA])
    assert_same_rows(
        publish_report(make_settings())["shipment_vol_by_season"], [(1, 2)]
    )
    assert (tmp_path / "db.silver.metadata").is_dir() and (
        tmp_path / "db.gold.seasons"
    ).is_dir()
    assert store.read("shipment_metadata").rdd.getNumPartitions() == 3
    with pytest.raises(Exception, match="may not write"):
        publish_report(make_settings(role="reader"))


def test_pipeline_loads_processed_batch_once_and_skips_publish_on_failed_check(
    spark, tmp_path
):
    warehouse = {
        "format": "folders",
        "options": {"root": str(tmp_path / "db")},
        "report_schema": "gold",
    }
    settings = Settings.from_dict({"root": str(tmp_path), "warehouse": warehouse})
    load_batch(
        Batch.of(make_cleaned_events(spark, {"shipment_id": "no customer"})),
        settings.open_store(spark),
        [SHIPMENTS],
    )
    events_df = make_df(
        spark,
        EVENT,
        [{"shipment_id": "S1", "customer_id": "C1"}] * 2 + [{"shipment_id": "S2"}],
    )
    for _ in range(2):
        assert run_event_pipeline(events_df, settings, "monday").failures == 1
    assert (
        spark.read.parquet(
            *map(str, tmp_path.glob("processed/events/*-monday"))
        ).count()
        == 2
    )
    assert [
        df.count() for df in settings.open_store(spark).read_stored_tables().values()
    ] == [1, 2, 2, 2]
    assert not (tmp_path / "db" / "gold").exists()
