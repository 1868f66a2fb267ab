"""Named tables stored under a common root directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freightloom.schema import STORED_TABLES
from freightloom.sources.datasets import table_path
from freightloom.sources.files import Folder
from freightloom.sources.folder_table import FolderTable
from freightloom.sources.scratch import scratch_folder
from freightloom.sources.warehouse import WarehouseStore


class TableStore:
    """A file-based store for the four stored tables, published reports or any other named tables.

    If ``base_dir`` is set, it supplies the initial rows of the stored tables. That data is read in place,
    so existing tables are never copied or modified. If ``database`` is set, each published table is also
    registered there as a catalog view, so that dashboards can query its latest version by name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_dir: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        database: str | None = None,
    ):
        if base_dir is not None and not Folder(spark, base_dir).exists():
            raise FileNotFoundError(
                f"The store's base folder does not exist: {base_dir}"
            )
        self.spark = spark
        self.root = str(root)
        self._base_dir = base_dir
        self._format = file_format
        self._options = options
        self._database = database
        self._tables: dict[str, FolderTable] = {}

    def table(self, name: str, schema: StructType | None = None) -> FolderTable:
        """Return the table ``name``. Stored tables have a predefined schema; for others, ``schema`` is optional."""
        if name not in self._tables:
            self._tables[name] = self._open(name)
        if schema is not None:
            self._tables[name].schema = schema
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_stored_tables(self) -> dict[str, DataFrame]:
        """Read a snapshot of each of the four stored tables. The returned DataFrames do not reflect later writes."""
        return {name: self.read(name) for name in STORED_TABLES}

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or overwrite the table ``name`` with ``rows`` and read it back."""
        table = self.table(name, rows.schema)
        table.replace(rows)
        if self._database is not None:
            (path,) = table.current_paths()
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._database}.{name} AS SELECT * FROM {self._format}.`{path}`"
            )
        return table.read()

    def names(self) -> list[str]:
        """List the names of the tables that have been written to."""
        return sorted(
            name
            for name in Folder(self.spark, self.root).names()
            if not name.startswith("_")
        )

    def location(self) -> dict[str, str | None]:
        """Return the constructor arguments that another application needs to read this store."""
        root = Folder(self.spark, self.root).qualified_path()
        base_dir = (
            self._base_dir and Folder(self.spark, self._base_dir).qualified_path()
        )
        return {"root": root, "base_dir": base_dir, "file_format": self._format}

    def _open(self, name: str) -> FolderTable:
        schema = base_path = None
        if name in STORED_TABLES:
            schema = STORED_TABLES[name].schema
            if (
                self._base_dir is not None
                and Folder(self.spark, table_path(self._base_dir, name)).exists()
            ):
                base_path = table_path(self._base_dir, name)
        return FolderTable(
            self.spark,
            f"{self.root}/{name}",
            schema,
            base_path,
            self._format,
            self._options,
        )


Store = TableStore | WarehouseStore
"""Either storage backend for the stored tables, for jobs that only read or append to them."""


def create_scratch_store(
    spark: SparkSession, base_dir: str | None = None
) -> TableStore:
    """Create a store for trial runs that starts from the tables in ``base_dir``, if any, and writes to scratch."""
    return TableStore(spark, scratch_folder(spark, "store"), base_dir)
