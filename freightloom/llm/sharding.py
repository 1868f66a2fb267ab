"""Shard documents along a Hilbert curve to enable data skipping for filters on any of several columns.

Each column is bucketed by its exact quantiles, which preserves ordering and gives a hot value its own wide range of
the axis. Documents are sorted by the Hilbert index of their grid cell and split into contiguous ranges. Consecutive
cells on the curve are adjacent, so each shard covers a compact region and has tight min/max statistics.

Only built-in Spark functions are used, and shard assignment shuffles only metadata.
"""

import json
from collections.abc import Sequence
from functools import partial, reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    expr,
    from_json,
    getbit,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from freightloom.functions.times import MICROSECOND_TIMESTAMP_OPTIONS
from freightloom.llm.corpus import ensure_unique_ids
from freightloom.llm.tables import MaterializedTable, store
from freightloom.operators.sliced_window import (
    OrderedWindow,
    search_sorted,
    apply_ordered_window,
    row_number,
    running_sum,
)
from freightloom.session import run_concurrently

ID_BYTES = 8
MAX_DIMENSIONS = 5


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    n_shards: int,
    balance: Literal["rows", "bytes"] = "rows",
    bits: int = 8,
    **extra_columns: Column,
) -> DataFrame:
    """Assign documents to shards, returning ``doc_id``, ``size``, ``curve_index``, ``shard`` and ``slot``.

    ``shard`` and ``slot`` (the position within the shard) are zero-based. ``size`` is the text's UTF-8 byte length
    (0 for null) plus eight bytes for the ID. Balancing by ``rows`` keeps shard row counts within one of each other;
    balancing by ``bytes`` keeps each shard within one document of the mean size. Each of the ``dimensions`` is
    split into ``2 ** bits`` cells. ``extra_columns`` are additional columns to compute and return.

    Null dimension values sort first. Documents in the same cell are ordered by ID and may span shards, so skewed
    values cannot unbalance them. Null and duplicate IDs are handled by ``ensure_unique_ids``, and other columns are
    ignored. If there are fewer documents than shards, some shards are empty.
    """
    if not 0 < len(dimensions) <= MAX_DIMENSIONS or not 0 < bits <= 12 or n_shards < 1:
        raise ValueError(
            f"Sharding needs a shard or more, 1 to {MAX_DIMENSIONS} dimensions and 1 to 12 bits."
        )
    if balance not in ("rows", "bytes"):
        raise ValueError(f"Unknown balance {balance!r}.")
    axes = {
        f"_axis_{i}": F.col(value) if isinstance(value, str) else value
        for i, value in enumerate(dimensions)
    }
    size = (
        coalesce(octet_length(F.col("text").cast("string")), lit(0)).cast("long")
        + ID_BYTES
    )
    columns = [
        value.alias(name)
        for name, value in {"size": size, **axes, **extra_columns}.items()
    ]
    metadata = store(
        ensure_unique_ids(docs).select("doc_id", *columns), summing=F.col("size")
    )

    cells = run_concurrently(
        docs.sparkSession,
        [partial(_quantile_cell, metadata, axis, bits) for axis in axes],
    )
    bucketed = metadata.rows.withColumns(dict(zip(axes, cells)))
    indexed = store(
        bucketed.withColumn("curve_index", hilbert_index(list(axes), bits)).drop(*axes)
    )

    def add_running_totals(df: DataFrame, window: OrderedWindow) -> DataFrame:
        return window.annotate(
            df, _position=row_number(), _bytes=running_sum(F.col("size"))
        )

    ordered = apply_ordered_window(
        indexed.rows, [], ["curve_index", "doc_id"], add_running_totals, indexed.count
    )
    if balance == "rows":
        shard = expr(f"(_position - 1) * {n_shards} div {max(metadata.count, 1)}")
    else:
        shard = expr(
            f"CAST(2 * _bytes - size AS DECIMAL(24, 0)) * {n_shards} div {max(2 * metadata.total, 1)}"
        )
    sharded = store(ordered.withColumn("shard", shard.cast("int"))).rows
    shard_starts = broadcast(
        sharded.groupBy("shard").agg(F.min("_position").alias("_first"))
    )
    slot = (F.col("_position") - F.col("_first")).alias("slot")
    return sharded.join(shard_starts, "shard").select(
        "doc_id", "size", "curve_index", "shard", slot, *extra_columns
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write ``docs`` to the new directory ``path``, partitioned by shard and sorted in Hilbert curve order.

    The number of tasks writing a shard scales with its size, and each file holds a contiguous range of slots. Files
    contain the columns of ``docs`` plus ``slot``. Existing ``shard`` and ``slot`` columns are replaced.
    """
    sharded = (
        ensure_unique_ids(docs)
        .drop("shard", "slot")
        .join(assignment.select("doc_id", "shard", "slot"), "doc_id")
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def hilbert_index(coord_cols: Sequence[str], bits: int) -> Column:
    """Compute the Hilbert index of the coordinates in ``coord_cols``, each of which must be below ``2 ** bits``.

    Starting from the most significant bit, the coordinate bits select a corner of the current hypercube. A state
    transition table gives that corner's rank along the curve and the curve's orientation within its subcube.
    """
    n_corners = 1 << len(coord_cols)
    transitions = expr(
        f"array({', '.join(map(str, _hilbert_transition_table(len(coord_cols))))})"
    )

    def get_corner(level: int) -> Column:
        return reduce(
            Column.__add__,
            [
                getbit(col, lit(level)) * (1 << axis)
                for axis, col in enumerate(coord_cols)
            ],
        )

    def advance_state(state: Column, corner: Column) -> Column:
        transition = transitions[state["turn"] + corner]
        rank = transition % n_corners
        return struct(
            (transition - rank).alias("turn"),
            (state["index"] * n_corners + rank).alias("index"),
        )

    initial_state = struct(lit(0).alias("turn"), lit(0).cast("long").alias("index"))
    return aggregate(
        array(*map(get_corner, reversed(range(bits)))), initial_state, advance_state
    )["index"]


def _hilbert_transition_table(n_dims: int) -> list[int]:
    """Build a table mapping ``orientation * 2**n_dims + corner`` to ``next_orientation * 2**n_dims + rank``.

    An orientation encodes the curve's entry corner and first axis. Corners are visited in Gray code order,
    following Hamilton, "Compact Hilbert indices", 2006.
    """
    n_corners = 1 << n_dims

    def to_gray_code(rank: int) -> int:
        return rank ^ rank >> 1

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> n_dims - shift) % n_corners

    transitions = [0] * (n_corners * n_dims * n_corners)
    for entry in range(n_corners):
        for axis in range(n_dims):
            for rank in range(n_corners):
                corner = entry ^ rotate_left(to_gray_code(rank), axis + 1)
                next_entry = entry ^ rotate_left(
                    to_gray_code(max(rank - 1, 0) & ~1), axis + 1
                )
                odd_rank = (rank - 1) | 1
                trailing_ones = (
                    (odd_rank ^ odd_rank + 1).bit_length() - 1 if rank else 0
                )
                next_orientation = (
                    next_entry * n_dims + (axis + trailing_ones + 1) % n_dims
                )
                transitions[(entry * n_dims + axis) * n_corners + corner] = (
                    next_orientation * n_corners + rank
                )
    return transitions


def _quantile_cell(metadata: MaterializedTable, axis: str, bits: int) -> Column:
    """Map each value to a quantile cell by its midpoint rank. Only cell boundaries are collected to the driver."""
    counts = metadata.rows.groupBy(F.col(axis).alias("value")).count()

    def add_cumulative_count(df: DataFrame, window: OrderedWindow) -> DataFrame:
        return window.annotate(df, reached=running_sum(F.col("count")))

    cell = expr(
        f"CAST((2 * reached - count) * {1 << bits} div {max(2 * metadata.count, 1)} AS INT)"
    )
    by_cell = (
        apply_ordered_window(counts, [], ["value"], add_cumulative_count)
        .dropna()
        .groupBy(cell.alias("cell"))
    )
    lower_bounds = sorted(
        by_cell.agg(
            to_json(array(F.min("value")), MICROSECOND_TIMESTAMP_OPTIONS)
        ).collect()
    )
    bounds_json = json.dumps([json.loads(text)[0] for _, text in lower_bounds])
    bounds = from_json(
        lit(bounds_json),
        ArrayType(counts.schema["value"].dataType),
        MICROSECOND_TIMESTAMP_OPTIONS,
    )
    cell_ids = expr(
        f"array({', '.join(map(str, [0, *(cell_id for cell_id, _ in lower_bounds)]))})"
    )
    return (
        cell_ids[search_sorted(F.col(axis), bounds, len(lower_bounds))]
        if lower_bounds
        else lit(0)
    )
