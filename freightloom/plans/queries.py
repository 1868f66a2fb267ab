"""Trial runs of the multi-step jobs on a data folder. Output goes to scratch storage, never to the input folder."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from freightloom.config import Settings
from freightloom.loading.repair import repair_keyed_tables
from freightloom.operators.stacking import (
    compute_control_totals,
    create_literal_df,
    count_rows_by_source,
    union_with_source,
)
from freightloom.plans import export, whole_flow
from freightloom.plans.refresh import RefreshResult, refresh
from freightloom.reports.catalog import ALL_REPORTS, HISTORICAL, OPERATIONAL, Report
from freightloom.reports.store import ReportStore
from freightloom.session import run_concurrently
from freightloom.sources.datasets import read_table
from freightloom.sources.scratch import materialize, scratch_folder, short_lived
from freightloom.sources.store import create_scratch_store
from freightloom.sources.warehouse import FOLDERS, TableLocation, Warehouse
from freightloom.streaming.ingest import run_ingest
from freightloom.streaming.replay import (
    split_by_offset_range,
    replay,
    create_replay_settings,
)

# Models a warehouse with pre-existing tables that follow their own naming convention.
WAREHOUSE_TABLES = {
    "customers": TableLocation("shipment_db.silver.customers"),
    "shipments": TableLocation("shipment_db.silver.shipments"),
    "delivery_status": TableLocation("shipment_db.silver.delivery_status"),
    "shipment_metadata": TableLocation("shipment_db.silver.metadata"),
}
WAREHOUSE_REPORTS = "shipment_db.gold"


def refresh_operational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the 17 operational reports before and after a repair, and return a log of what each run published."""
    return _refresh_before_and_after_repair(spark, data_dir, OPERATIONAL)


def refresh_historical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the six historical reports before and after a repair, and return a log of what each run published."""
    return _refresh_before_and_after_repair(spark, data_dir, HISTORICAL)


def export_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored tables and all reports, and return the row and column counts of each exported dataset."""
    zones = export.export_zones(
        create_scratch_store(spark, data_dir), scratch_folder(spark, "export")
    )
    return union_with_source(
        {zone: _get_dataset_sizes(datasets) for zone, datasets in zones.items()}, "zone"
    )


def messages_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end message pipeline on an empty store, and return revenue and cost per transport mode."""
    settings = create_replay_settings(spark, quarantine=True)
    *earlier_batches, last_batch = split_by_offset_range(
        read_table(spark, data_dir, "shipment_messages")
    )
    for batch in earlier_batches:
        settings.topic.publish(batch)
        run_ingest(spark, settings)
    settings.topic.publish(last_batch)
    result = whole_flow.run_message_pipeline(spark, settings, allow_empty=True)
    return result.published["revenue_vs_cost_by_transport_mode"]


def warehouse_load_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed events into a warehouse seeded with the repaired tables, and publish all reports to it.

    The warehouse is simulated with files. Returns the row count and control total of every table and report in it.
    """
    root = scratch_folder(spark, "warehouse")
    warehouse = Warehouse(
        FOLDERS,
        {"root": root},
        tables=WAREHOUSE_TABLES,
        report_schema=WAREHOUSE_REPORTS,
    )
    settings = Settings(root, warehouse=warehouse)
    source = create_scratch_store(spark, data_dir)
    store = settings.open_store(spark)
    repair_keyed_tables(source)
    run_concurrently(
        spark,
        [
            partial(store.table(name).append, df)
            for name, df in source.read_stored_tables().items()
        ],
    )

    reports = whole_flow.run_event_pipeline(
        read_table(spark, data_dir, "shipment_events"), settings, "events"
    ).published
    datasets = {
        WAREHOUSE_TABLES[name].name: df
        for name, df in store.read_stored_tables().items()
    }
    datasets |= {f"{WAREHOUSE_REPORTS}.{name}": df for name, df in reports.items()}
    name_exprs = (
        "split_part(name, '.', 2) AS schema_name",
        "split_part(name, '.', 3) AS table_name",
    )
    return compute_control_totals(datasets, "name").selectExpr(
        *name_exprs, "row_count", "control_total"
    )


def live_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define all reports once as views over the repaired tables, then ingest the messages without another refresh.

    Returns each view's row count and control total as seen by a new reader, before and after ingestion.
    """
    settings = create_replay_settings(spark, base_dir=data_dir, quarantine=True)
    store = settings.open_folder_store(spark)
    repair_keyed_tables(store)
    refresh(store, settings.open_reports(spark), ALL_REPORTS, views="all")

    def compute_view_totals() -> DataFrame:
        views = ReportStore(spark, settings.zone("reports")).read_reports(
            share_inputs=True
        )
        return compute_control_totals(views, "report_name")

    def snapshot_view_totals() -> DataFrame:
        with short_lived(spark, compute_view_totals) as totals_df:
            return materialize(totals_df)

    before_df = snapshot_view_totals()
    replay(
        read_table(spark, data_dir, "shipment_messages"),
        settings.topic,
        lambda: run_ingest(spark, settings),
    )
    return union_with_source(
        {"before": before_df, "after": snapshot_view_totals()}, "stage"
    )


def _refresh_before_and_after_repair(
    spark: SparkSession, data_dir: str, reports: Sequence[Report]
) -> DataFrame:
    store = create_scratch_store(spark, data_dir)
    target = ReportStore(spark, scratch_folder(spark, "reports"))
    before_repair = refresh(store, target, reports)
    repair_keyed_tables(store)
    after_repair = refresh(store, target, reports)
    results = {"stored": before_repair, "repaired": after_repair}
    return union_with_source(
        {
            name: _build_run_log(spark, result, reports)
            for name, result in results.items()
        },
        "run_name",
    )


def _build_run_log(
    spark: SparkSession, result: RefreshResult, reports: Sequence[Report]
) -> DataFrame:
    if result.published:
        counts_df = count_rows_by_source(result.published, "report_name")
    else:
        names_df = create_literal_df(
            spark, "report_name", [report.name for report in reports]
        )
        counts_df = names_df.withColumn("row_count", lit(None).cast("long"))
    status_cols = lit(result.failures).cast("long").alias("failures"), lit(
        bool(result.published)
    ).alias("published")
    return counts_df.select("report_name", *status_cols, "row_count")


def _get_dataset_sizes(datasets: Mapping[str, DataFrame]) -> DataFrame:
    column_counts = map_from_arrays(
        lit(list(datasets)), lit([len(df.columns) for df in datasets.values()])
    )
    return count_rows_by_source(datasets, "dataset_name").withColumn(
        "column_count", column_counts[col("dataset_name")]
    )
