"""SQL warehouse storage for tables and reports, using any Spark connector that accepts a table name."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freightloom.operators.stacking import create_empty_df
from freightloom.schema import STORED_TABLES
from freightloom.sources.files import Folder
from freightloom.sources.folder_table import FolderTable

FOLDERS = "folders"
"""A file-based substitute for a connector. Table ``a.b.c`` is stored at ``a/b/c`` under the ``root`` option."""


@dataclass(frozen=True)
class TableLocation:
    """A table's name in the warehouse and its table-specific connector options.

    Most connectors read a table in a single task unless partitioning is configured. For ``jdbc``, set
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` in ``read_options``.
    """

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    write_options: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class Warehouse:
    """Connector configuration: the format (such as ``jdbc``), connection options and table name option."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_option: str = "dbtable"
    tables: Mapping[str, TableLocation] = field(default_factory=dict)
    """Locations keyed by this library's table or report name. Unmapped tables and reports keep their name."""
    report_schema: str | None = None
    """The schema to publish reports to. If unset, they are written to the reports zone."""

    def __post_init__(self):
        write_option_names = [
            name for location in self.tables.values() for name in location.write_options
        ]
        writes_to_path = "path" in map(
            str.lower, [self.table_option, *self.options, *write_option_names]
        )
        if writes_to_path and self.report_schema is not None:
            raise ValueError(
                f"Replacing a report at a path would delete files; use the format {FOLDERS!r} instead"
            )


class WarehouseTable:
    """A table accessed through a Spark connector.

    Connectors cannot commit rows and their label atomically, so a commit marker is written after each labelled
    append. A crash between the two steps duplicates that batch in a history table. Keyed tables are unaffected
    because they skip existing keys. Use a ``TableStore`` if history tables need exactly-once writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: Warehouse,
        place: TableLocation,
        schema: StructType,
        markers_dir: str,
    ):
        self._spark = spark
        self._schema = schema
        self._format = warehouse.format
        common_options = {**warehouse.options, warehouse.table_option: place.name}
        self._read_options = common_options | dict(place.read_options)
        self._write_options = common_options | dict(place.write_options)
        self._receipts = Folder(spark, markers_dir)

    def read(self) -> DataFrame:
        """Read the schema's columns, normalizing their names to the case declared in the schema."""
        df = self._spark.read.load(format=self._format, **self._read_options)
        return df.select(*[df[name].alias(name) for name in self._schema.names])

    def create_if_missing(self) -> None:
        """Create the table, if needed, by appending an empty DataFrame.

        Existence cannot be checked first, because connectors report a missing table like any other failure.
        """
        self.append(create_empty_df(self._spark, self._schema))

    def has_load(self, label: str | None) -> bool:
        return label is not None and self._receipts.contains(label)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        if self.has_load(label):
            return
        self._save(rows, "append")
        if label is not None:
            Folder(self._spark, self._receipts.child(label)).create()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table. Whether readers can see a partial write depends on the connector."""
        self._save(rows, "overwrite")

    def _save(self, rows: DataFrame, mode: str) -> None:
        rows.select(*self._schema.names).write.save(
            format=self._format, mode=mode, **self._write_options
        )


class WarehouseStore:
    """A warehouse backend for the stored tables, used by ingestion, bulk loads, backfills, checks and reports."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, markers_dir: str):
        self.spark = spark
        self._warehouse = warehouse
        self._receipts_dir = markers_dir
        self._writable: dict[str, WarehouseTable | FolderTable] = {}

    def table(
        self, name: str, schema: StructType | None = None
    ) -> WarehouseTable | FolderTable:
        """Open the table ``name`` for writing, creating it if it does not exist."""
        if name not in self._writable:
            table = self._open(name, schema or STORED_TABLES[name].schema, name)
            if isinstance(table, WarehouseTable):
                table.create_if_missing()
            self._writable[name] = table
        return self._writable[name]

    def read(self, name: str) -> DataFrame:
        """Read a stored table without creating it, so that read-only credentials are sufficient."""
        return self._open(name, STORED_TABLES[name].schema, name).read()

    def read_stored_tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in STORED_TABLES}

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or overwrite the report ``name`` in the report schema with ``rows`` and read it back."""
        if self._warehouse.report_schema is None or name in STORED_TABLES:
            raise ValueError(
                f"Only reports can be published, and only to a warehouse with a 'report_schema': {name}"
            )
        report = self._open(
            name, rows.schema, f"{self._warehouse.report_schema}.{name}"
        )
        report.replace(rows)
        return report.read()

    def _open(
        self, name: str, schema: StructType, default_name: str
    ) -> WarehouseTable | FolderTable:
        location = self._warehouse.tables.get(name, TableLocation(default_name))
        if self._warehouse.format != FOLDERS:
            return WarehouseTable(
                self.spark,
                self._warehouse,
                location,
                schema,
                f"{self._receipts_dir}/{name}",
            )
        path = "/".join([self._warehouse.options["root"], *location.name.split(".")])
        return FolderTable(
            self.spark,
            path,
            schema,
            options={**location.read_options, **location.write_options},
        )
