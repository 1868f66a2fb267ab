"""Tables maintained incrementally by a stream. Batch writes to both table types are idempotent."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from freightloom.schema import BOOLEAN, LONG, build_struct
from freightloom.sources.folder_table import FolderTable


class UpsertTable:
    """A large, keyed merge-on-read table. All rows for a key come from the latest batch containing that key.

    Each batch writes only its changed keys, so its cost is independent of table size. Every
    ``fold_every`` batches the changes are compacted into a single snapshot, which limits the number of
    versions per key that a reader has to compare.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        fold_every: int = 64,
    ):
        self._columns = schema.fieldNames()
        self._keys = list(keys)
        self._fold_every = fold_every
        self._table = FolderTable(
            spark,
            path,
            StructType([*schema, *build_struct(_batch=LONG, _removed=BOOLEAN)]),
        )

    def read(
        self,
        without: str | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current rows. Pass the latest batch's label as ``without`` to read the state before that batch.

        ``narrow`` filters stored versions at scan time, before the shuffle that finds the latest version per key. If
        it keeps a version, it must keep all newer versions of that key, including tombstones, which hold only the key.
        """
        versions_df = self._table.read(without)
        return self._newest(narrow(versions_df) if narrow else versions_df).selectExpr(
            *self._columns
        )

    def upsert(
        self, df: DataFrame, label: str, removed_keys: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all rows for its keys, and delete any ``removed_keys`` not present in ``df``."""
        if self._table.has_load(label):
            return
        if len(self._table.current_loads()) >= self._fold_every:
            self._table.discard_own_superseded()
            snapshot = self._table.snapshot()
            self._table.replace(self._newest(snapshot.rows), instead_of=snapshot)
        changes_df = df.selectExpr(*self._columns, "false AS _removed")
        if removed_keys is not None:
            tombstones_df = removed_keys.selectExpr(*self._keys, "true AS _removed")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._table.append(
            changes_df.withColumn(
                "_batch", lit(self._table.next_number()).cast("long")
            ),
            label,
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self._keys).orderBy(desc("_batch"))
        )
        return (
            versions_df.withColumn("_age", version_rank)
            .filter("_age = 1 AND NOT _removed")
            .drop("_age")
        )


class TotalsTable:
    """A table of running aggregates over low-cardinality keys, such as day or region, rewritten by each batch.

    Non-key columns are summed unless ``agg_funcs`` specifies a different aggregate function for them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        agg_funcs: Mapping[str, Callable[[str], Column]] | None = None,
    ):
        self._keys = list(keys)
        self._merge = {
            name: (agg_funcs or {}).get(name, F.sum)
            for name in schema.fieldNames()
            if name not in keys
        }
        self._table = FolderTable(spark, path, schema)

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read()

    def add(self, df: DataFrame, label: str) -> None:
        """Merge ``df`` into the running aggregates. It may contain any number of rows per group."""
        self._table.discard_own_superseded()
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self._merge.items()
        ]
        self._table.replace(
            self.read().unionByName(df).groupBy(*self._keys).agg(*agg_exprs), label
        )
