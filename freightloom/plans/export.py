"""Export tables and report results as files for downstream systems."""

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from freightloom.reports.catalog import ALL_REPORTS, with_shared_inputs
from freightloom.session import run_concurrently
from freightloom.sources.files import Folder
from freightloom.sources.folder_table import FORMAT_OPTIONS
from freightloom.sources.store import Store

_EXPORT_MARKER = "_EXPORTED"


def export_zones(
    store: Store,
    root: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> dict[str, dict[str, DataFrame]]:
    """Write the stored tables to ``root/processed`` and all reports to ``root/analytics``, without quality checks.

    Each dataset's files go directly in ``root/<zone>/<name>``, so any tool can read that folder. They are staged
    first and moved into place once all datasets are written. The previous export is archived under ``root/_earlier``.
    Raises ``FileExistsError`` if a target folder exists but was not created by an export. Returns the datasets read
    back from the exported files, keyed by zone and name.
    """
    spark = store.spark
    tables = store.read_stored_tables()
    folder = Folder(store.spark, root)
    options = {**FORMAT_OPTIONS.get(file_format, {}), **(options or {})}
    inputs = with_shared_inputs(tables, ALL_REPORTS)
    zones = {
        "processed": tables,
        "analytics": {report.name: report.build(inputs) for report in ALL_REPORTS},
    }
    datasets = {
        f"{zone}/{name}": df
        for zone, zone_datasets in zones.items()
        for name, df in zone_datasets.items()
    }
    if unmanaged_paths := [
        path
        for path in datasets
        if folder.contains(path) and not folder.contains(f"{path}/{_EXPORT_MARKER}")
    ]:
        raise FileExistsError(
            f"No export has made these folders under {root}: {unmanaged_paths}"
        )

    timestamp = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    staging_name = f"_writing-{timestamp}"
    staging_folder = Folder(spark, folder.new_child(staging_name))

    def stage_dataset(path: str) -> None:
        datasets[path].write.save(staging_folder.child(path), file_format, **options)
        staging_folder.write_text(f"{path}/{_EXPORT_MARKER}", timestamp)

    try:
        run_concurrently(spark, [partial(stage_dataset, path) for path in datasets])
        for path in datasets:
            if folder.contains(path):
                folder.move(path, f"_earlier/until-{timestamp}/{path}")
            folder.move(f"{staging_name}/{path}", path)
    finally:
        folder.remove_if_own(staging_name)

    def read_dataset(path: str) -> DataFrame:
        return spark.read.load(
            folder.child(path), file_format, datasets[path].schema, **options
        )

    return {
        zone: {name: read_dataset(f"{zone}/{name}") for name in zone_datasets}
        for zone, zone_datasets in zones.items()
    }
