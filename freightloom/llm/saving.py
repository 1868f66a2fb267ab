"""Save and load model arrays on any storage Spark can write to. Nothing is pickled, so loading executes no code."""

from io import BytesIO

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write the named arrays to the directory ``path``, which must not already exist."""
    archive = BytesIO()
    np.savez(archive, **arrays)
    spark.createDataFrame(pa.table({"archive": [archive.getvalue()]})).write.parquet(
        path
    )


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return dict(
        np.load(BytesIO(spark.read.parquet(path).first().archive), allow_pickle=False)
    )
