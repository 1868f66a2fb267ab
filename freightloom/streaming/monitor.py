"""Base class for streaming jobs that incrementally maintain a single result.

Monitors do not use watermarks. Messages can arrive months late and must still be counted, so a monitor's result
matches that of a batch job over all messages received so far, regardless of micro-batch boundaries.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from freightloom.loading.loads import Batch
from freightloom.operators.dedup import deduplicate_by_key, filter_new_keys
from freightloom.sources.folder_table import FolderTable
from freightloom.streaming.job import StreamJob


class Monitor(StreamJob):
    """A streaming job that stores its result, state and checkpoint under one ``folder``."""

    reads_store = False
    """Whether the constructor takes the store holding the four tables as an argument after ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/progress")

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last batch. Any application can read it while the job runs."""


def append_new_keys(
    table: FolderTable,
    batch: Batch,
    keys: Sequence[str],
    also_known: DataFrame | None = None,
) -> None:
    """Append the batch's first row by offset for each key not already in ``table`` or ``also_known``."""
    existing_keys = table.read().selectExpr(*keys)
    if also_known is not None:
        existing_keys = existing_keys.union(also_known.selectExpr(*keys))
    deduplicated = deduplicate_by_key(batch.rows, keys, ["msg_offset"])
    table.append(
        filter_new_keys(deduplicated, batch.narrow(existing_keys, *keys), keys),
        batch.label,
    )
