"""Deployment settings, usually loaded from a JSON file."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from freightloom.quality.checks import VALUE_RANGES, Ranges
from freightloom.reports.catalog import VIEW_CHOICES
from freightloom.reports.store import ReportStore
from freightloom.schema import STORED_TABLES
from freightloom.sources.store import Store, TableStore
from freightloom.sources.topic import FolderTopic, KafkaTopic, Topic
from freightloom.sources.warehouse import TableLocation, Warehouse, WarehouseStore

AVAILABLE_NOW = "available-now"
"""Alternative to a trigger interval: process all available data, then stop."""

_TOPIC_KINDS = {"kafka": KafkaTopic, "folder": FolderTopic}
_TABLE_FORMATS = ("parquet", "orc")
_ZONES = ("store", "archive", "progress", "processed", "reports", "export", "monitors")


class SettingsError(ValueError):
    """Raised when the settings cannot be read or are invalid for the job."""


@dataclass(frozen=True)
class Settings:
    root: str
    """Root directory for the zones (store, archive, progress, processed, reports, export, monitors)."""
    topic: Topic | None = None
    zones: Mapping[str, str] = field(default_factory=dict)
    """Path overrides for individual zones."""
    base_dir: str | None = None
    """Directory containing the initial data for the stored tables."""
    file_format: str = "parquet"
    file_options: Mapping[str, str] = field(default_factory=dict)
    """File format options for the stored tables and reports. The format must be self-describing."""
    warehouse: Warehouse | None = None
    """Data warehouse to use for the stored tables instead of the store zone."""
    report_database: str | None = None
    """Existing catalog database in which to register a view for each published report."""
    report_views: str | None = None
    """Which reports are views over the live tables rather than materialized: ``large``, ``all`` or ``none``."""
    load_trigger: str = "30 seconds"
    archive_trigger: str = "1 hour"
    archive_by_day: bool = False
    """Whether to partition the archive by arrival date, so a backfill can read only the dates of an outage."""
    quarantine: bool = False
    """Whether ingestion quarantines messages with a missing shipment or customer ID."""
    live_revenue_report: bool = False
    """Whether the ingest command updates the monthly revenue and cost report after every batch."""
    value_ranges: Ranges = field(default_factory=VALUE_RANGES.copy)
    """Expected minimum and maximum values, keyed by table and column."""

    def __post_init__(self):
        if unknown := set(self.zones) - set(_ZONES):
            raise SettingsError(
                f"Unknown zones {sorted(unknown)}; the zones are {list(_ZONES)}"
            )
        if self.file_format not in _TABLE_FORMATS:
            raise SettingsError(
                f"The 'file_format' must be one of {list(_TABLE_FORMATS)}, not {self.file_format!r}"
            )
        if self.views() not in VIEW_CHOICES:
            raise SettingsError(
                f"The 'report_views' must be one of {list(VIEW_CHOICES)}, not {self.report_views!r}"
            )
        if self.warehouse is not None and self.base_dir is not None:
            raise SettingsError("Tables in a warehouse cannot start from a 'base_dir'")

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> "Settings":
        """Build settings from a mapping. Unknown keys raise an error so that typos are not silently ignored."""
        config = dict(config)
        if "topic" in config:
            topic_config = dict(config["topic"])
            kind = topic_config.pop("kind", None)
            if kind not in _TOPIC_KINDS:
                raise SettingsError(
                    f"The topic's kind must be one of {list(_TOPIC_KINDS)}, not {kind!r}"
                )
            config["topic"] = _TOPIC_KINDS[kind](**topic_config)
        if "warehouse" in config:
            locations = {
                name: TableLocation(**location)
                for name, location in config["warehouse"].get("tables", {}).items()
            }
            config["warehouse"] = Warehouse(
                **{**config["warehouse"], "tables": locations}
            )
        return cls(**config)

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        try:
            return cls.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, TypeError, ValueError) as error:
            raise SettingsError(f"{path}: {error}") from error

    def zone(self, name: str) -> str:
        return self.zones.get(name, f"{self.root}/{name}")

    def views(self) -> str:
        """Return which reports are published as views.

        Defaults to ``large``, or ``none`` with a ``report_database``, which can only reference materialized reports.
        """
        return self.report_views or ("none" if self.report_database else "large")

    def require_topic(self) -> Topic:
        if self.topic is None:
            raise SettingsError("This job needs a 'topic' in the settings")
        return self.topic

    def open_store(self, spark: SparkSession) -> Store:
        """Open the store for jobs that read or append to tables."""
        if self.warehouse is not None:
            return WarehouseStore(
                spark, self.warehouse, f"{self.zone('progress')}/receipts"
            )
        return self.open_folder_store(spark)

    def open_folder_store(self, spark: SparkSession) -> TableStore:
        """Open the file-based store for jobs that rewrite tables, which a warehouse connector cannot do safely."""
        if self.warehouse is not None:
            raise SettingsError(
                "This job rewrites tables, so it cannot run on a 'warehouse'"
            )
        return TableStore(
            spark,
            self.zone("store"),
            self.base_dir,
            self.file_format,
            self.file_options,
        )

    def open_reports(self, spark: SparkSession) -> ReportStore | WarehouseStore:
        if self.warehouse is not None and self.warehouse.report_schema is not None:
            return self.open_store(spark)
        return ReportStore(
            spark,
            self.zone("reports"),
            None,
            self.file_format,
            self.file_options,
            self.report_database,
        )


def require_populated_store(store: Store) -> Store:
    """Return the store, raising ``SettingsError`` if it is file-based and none of the stored tables exist.

    Missing tables read as empty, so a mistyped path would otherwise pass every check and publish empty reports.
    """
    if isinstance(store, TableStore) and not any(
        store.table(name).exists() for name in STORED_TABLES
    ):
        raise SettingsError(f"Nothing has been loaded into {store.root}")
    return store
