"""Pass rows to Python workers in size-bounded Arrow chunks, regardless of document length."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

# A task's intermediate arrays take up tens of times the chunk size in memory.
CHUNK_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` and limit Arrow batches to about ``CHUNK_BYTES``.

    A checkout then runs from any working directory; on a cluster, install the package or pass it with ``--py-files``.
    Spark's default batch size suits narrow rows, and with documents would use hundreds of megabytes of off-heap memory
    per task. A batch size already configured on the session is not overridden.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).absolute().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(CHUNK_BYTES))


def split_batches(
    batches: Iterable[pa.Array | pa.RecordBatch],
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Recursively halve batches until they are close to ``CHUNK_BYTES`` or have a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > 2 * CHUNK_BYTES:
            middle = len(batch) // 2
            yield from split_batches([batch.slice(0, middle), batch.slice(middle)])
        elif len(batch):
            yield batch


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``. It must return a mapping from output column name to array."""
    prepare_workers(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(chunk)) for chunk in split_batches(batches))

    return df.mapInArrow(_copy_function_name(apply, func), schema)


def map_column_chunks(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
) -> Column:
    """Apply ``func`` to chunks of ``input_col`` as an Arrow UDF. No other column of ``df`` leaves the JVM."""
    prepare_workers(df.sparkSession)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, split_batches(batches))

    # Mark the UDF nondeterministic, or the optimizer inlines it into later filters and a second worker recomputes it.
    return arrow_udf(_copy_function_name(apply, func), data_type).asNondeterministic()(
        input_col
    )


def with_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], dict], **column_types: str
) -> DataFrame:
    """Add the columns in ``column_types``, computed from ``text`` by ``func``. Null text is treated as empty."""

    def compute_struct(texts: pa.Array) -> pa.Array:
        columns = func(texts)
        return pa.record_batch(
            {name: columns[name] for name in column_types}
        ).to_struct_array()

    struct_type = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    # Name the temporary struct after its first field so that it cannot collide with a column that must be preserved.
    struct_col = next(iter(column_types))
    computed = docs.withColumn(
        struct_col,
        map_column_chunks(
            docs,
            text_or_empty(),
            _copy_function_name(compute_struct, func),
            struct_type,
        ),
    )
    return computed.withColumns({name: col(struct_col)[name] for name in column_types})


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def numbers(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the start offset of each list in ``lists.flatten()``, followed by the end offset of the last."""
    return np.concatenate(
        [[0], np.cumsum(numbers(pc.list_value_length(lists).fill_null(0)))]
    )


def _copy_function_name(wrapper: Callable, wrapped: Callable) -> Callable:
    """Copy the wrapped function's name to the wrapper so that it appears in query plans."""
    wrapper.__name__ = getattr(wrapped, "func", wrapped).__name__
    return wrapper
