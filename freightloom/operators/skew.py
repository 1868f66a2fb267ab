"""Detect and salt hot keys, which have too many rows for a single task.

The input is measured in equal-sized *shares*, a few per shuffle partition, and a key is hot if it accounts for
at least one share. As in Spark's range partitioner, this is estimated from a small random sample. The sample
only affects partitioning: every row is processed, and results do not depend on which keys are detected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from freightloom.session import shuffle_partitions

SHARES_PER_PARTITION = 4
SAMPLE_ROWS_PER_SHARE = 50

# Inputs known to be this small fit in a single task, so sampling them is unnecessary.
ONE_TASK_ROWS = 50_000

SALT_COLUMN = "_salt"

Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    """Normalize a single-column or composite key to a list of column names."""
    return [key] if isinstance(key, str) else list(key)


def key_hash(key: Key) -> Column:
    """Return a 64-bit hash of a key of any type and length."""
    return xxhash64(*key_columns(key)) if key else lit(0).cast("long")


def fits_one_task(row_count: int | None) -> bool:
    return row_count is not None and row_count <= ONE_TASK_ROWS


def sample_rows(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Sample about ``SAMPLE_ROWS_PER_SHARE`` rows per share. Sample size scales with partition count, not data size."""
    sample_size = (
        shuffle_partitions(rows.sparkSession)
        * SHARES_PER_PARTITION
        * SAMPLE_ROWS_PER_SHARE
    )
    total_rows = rows.count() if row_count is None else row_count
    return rows.sample(sample_size / max(total_rows, sample_size), seed=0)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a join key's hot values, at most one per share, and the number of salts for each.

    A key detected by sampling gets about one salt per share of rows, so the total is at most two salts per share.
    """

    hashes: tuple[int, ...] = ()
    salts: tuple[int, ...] = ()

    @classmethod
    def find(cls, rows: DataFrame, key: Key, row_count: int | None = None) -> "HotKeys":
        """Sample ``rows`` for hot keys unless they fit one task. Pass ``row_count`` or a tight upper bound if known."""
        return cls() if fits_one_task(row_count) else cls.probed(rows, key, row_count)

    @classmethod
    def probed(
        cls, rows: DataFrame, key: Key, row_count: int | None = None
    ) -> "HotKeys":
        key_counts = (
            sample_rows(rows.select(key_hash(key).alias("hash")), row_count)
            .groupBy("hash")
            .count()
        )
        hot_key_counts = dict(
            sorted(key_counts.filter(col("count") >= SAMPLE_ROWS_PER_SHARE).collect())
        )
        return cls(
            tuple(hot_key_counts),
            tuple(
                count // SAMPLE_ROWS_PER_SHARE + 1 for count in hot_key_counts.values()
            ),
        )

    def spread(self, rows: DataFrame, key: Key, by: str) -> DataFrame:
        """Salt the rows of hot keys.

        The salt is derived from column ``by`` and the input partition ID, so even identical rows can be split up.
        It is deterministic, so a retried task sends each row to the same partition as before.
        """
        return rows.withColumn(
            SALT_COLUMN, pmod(F.hash(by, spark_partition_id()), self._salts_of(key))
        )

    def replicate(self, rows: DataFrame, key: Key) -> DataFrame:
        """Replicate the rows of hot keys once per salt so that they match the salted side of the join."""
        return rows.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._salts_of(key) - 1))
        )

    def holds(self, key: Key) -> Column:
        return key_hash(key).isin(*self.hashes) if self.hashes else lit(False)

    def _salts_of(self, key: Key) -> Column:
        if not self.hashes:
            return lit(1)
        map_entries = ", ".join(
            f"{hashed_key}L, {num_salts}"
            for hashed_key, num_salts in zip(self.hashes, self.salts)
        )
        return when(
            self.holds(key), expr(f"map({map_entries})")[key_hash(key)]
        ).otherwise(1)
