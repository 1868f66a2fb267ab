"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from freightloom.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark is running in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="freightloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory and return its path.

    It is deleted on application exit or, if created by a ``short_lived`` build function, when that block exits.
    """
    return _get_scratch_root(spark).new_temporary_child(f"{prefix}-{uuid4().hex}")


@contextmanager
def short_lived(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> Iterator[DataFrame]:
    """Yield the DataFrame returned by ``build``, which is only valid inside the ``with`` block.

    Scratch directories created by ``build`` are deleted on exit. Those created in the block body are retained, so
    the block can materialize a small result while the large intermediate data is cleaned up.
    """
    root = _get_scratch_root(spark)
    name = f"steps-{uuid4().hex}"
    context = copy_context()
    context.run(_workspace.set, root.new_temporary_child(name))
    try:
        yield context.run(build)
    finally:
        root.remove_if_own(name)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates lineage in a way that survives executor loss, and gives the optimizer the actual data
    size instead of an estimate inflated by joins.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'rows')}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory to persist the state of an iterative job."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _get_scratch_root(spark: SparkSession) -> Folder:
    return Folder(spark, _workspace.get() or get_shared_folder(spark))
