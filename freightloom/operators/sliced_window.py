"""Skew-resistant ordered window functions that never process a whole hot key, or a whole table, in one task.

A standard window sorts all rows of a key in a single task. ``apply_ordered_window`` does the same for
non-skewed keys, but range-partitions each hot key into slices of roughly equal size and evaluates the window
over all slices in parallel. State that crosses slices (the previous row, the running count) comes from a
one-row summary per slice. The result matches the standard window regardless of the slice boundaries.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from freightloom.functions.times import MICROSECOND_TIMESTAMP_OPTIONS
from freightloom.operators import skew

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into steps that can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Computes the partial result within the row's own slice."""
    summary: Callable[[Column], Column]
    """Aggregates one slice into a summary value, given the sort key."""
    carry: Callable[[str, WindowSpec], Column]
    """Computes a slice's carry-over value from the summary column of the key's other slices."""
    combine: Callable[[str, str], Column]
    """Combines the ``within`` and ``carry`` columns into the final result."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def lag_struct(*columns: str) -> WindowFunction:
    """Return the previous row's ``columns`` as a struct, or null for a key's first row."""
    values = struct(*columns)
    return WindowFunction(
        within=lambda window: lag(values).over(window),
        summary=lambda sort_key: max_by(values, sort_key),
        carry=lambda last_row, slice_window: lag(last_row).over(slice_window),
        combine=coalesce,
    )


def lead_struct(*columns: str) -> WindowFunction:
    """Return the next row's ``columns`` as a struct, or null for a key's last row."""
    values = struct(*columns)
    return WindowFunction(
        within=lambda window: lead(values).over(window),
        summary=lambda sort_key: min_by(values, sort_key),
        carry=lambda first_row, slice_window: lead(first_row).over(slice_window),
        combine=coalesce,
    )


def running_sum(value: Column) -> WindowFunction:
    """Return the cumulative sum of a non-null ``value``, including the current row."""
    return WindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda subtotal, slice_window: F.sum(subtotal).over(
            _preceding_frame(slice_window)
        ),
        combine=lambda within, carry: col(within) + coalesce(carry, lit(0)),
    )


def row_number() -> WindowFunction:
    """Return the 1-based row number within each key, as a long."""
    return running_sum(lit(1))


def total(value: Column) -> WindowFunction:
    """Return the sum of ``value`` over all rows of the key."""
    return WindowFunction(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda subtotal, slice_window: F.sum(subtotal).over(
            _unbounded_frame(slice_window)
        ),
        combine=lambda _, carry: col(carry),
    )


def max_before(column: str) -> WindowFunction:
    """Return the maximum of ``column`` over the key's preceding rows."""
    return WindowFunction(
        within=lambda window: F.max(column).over(_preceding_frame(window)),
        summary=lambda _: F.max(column),
        carry=lambda slice_max, slice_window: F.max(slice_max).over(
            _preceding_frame(slice_window)
        ),
        combine=greatest,
    )


@dataclass(frozen=True)
class OrderedWindow:
    """A standard window partitioned by ``keys`` and sorted by ``order``, ascending with nulls first."""

    keys: Sequence[str]
    order: Sequence[str]

    def annotate(self, rows: DataFrame, **functions: WindowFunction) -> DataFrame:
        """Add a column for each window function. ``order`` must be unique within each key."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return rows.withColumns(
            {name: func.within(window) for name, func in functions.items()}
        )


@dataclass(frozen=True)
class _SlicedWindow(OrderedWindow):
    slice_number: Column

    def annotate(self, rows: DataFrame, **functions: WindowFunction) -> DataFrame:
        sliced_df = rows.withColumn(_SLICE_COLUMN, self.slice_number)
        slice_id = struct(*self.keys, _SLICE_COLUMN)
        partial_df = OrderedWindow([*self.keys, _SLICE_COLUMN], self.order).annotate(
            sliced_df, **functions
        )

        sort_key = struct(*self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        summary_cols = [
            func.summary(sort_key).alias(name) for name, func in functions.items()
        ]
        carry_cols = [
            func.carry(name, slice_window).alias(f"_carried_{name}")
            for name, func in functions.items()
        ]
        carry_df = (
            sliced_df.groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*summary_cols)
            .select(slice_id.alias("_slice_id"), *carry_cols)
        )

        # Safe to broadcast: there is one row per slice, and the fixed sample size bounds the number of slices.
        joined_df = partial_df.join(
            broadcast(carry_df), slice_id == col("_slice_id"), "left"
        )
        result_cols = {
            name: func.combine(name, f"_carried_{name}")
            for name, func in functions.items()
        }
        return joined_df.withColumns(result_cols).drop(_SLICE_COLUMN, *carry_df.columns)


def apply_ordered_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, OrderedWindow], DataFrame],
    row_count: int | None = None,
) -> DataFrame:
    """Apply ``transform(rows, window)`` with skew handling. ``transform`` must process each key independently.

    Non-skewed and hot keys are planned separately. Non-skewed keys are shuffled once by key, and all aggregations
    and windows reuse that partitioning. Hot keys use the sliced window and map-side partial aggregation. If ``keys``
    is empty, the whole table is treated as one ordered sequence. Pass ``row_count`` if it is known.
    """
    boundaries = (
        []
        if skew.fits_one_task(row_count)
        else _choose_slice_boundaries(rows, keys, order, row_count)
    )
    if not boundaries:
        return transform(
            rows.repartition(*keys) if keys else rows, OrderedWindow(keys, order)
        )
    sliced_window = _SlicedWindow(
        keys, order, _slice_number(rows, keys, order, boundaries)
    )
    if not keys:
        return transform(rows, sliced_window)
    is_hot_key = skew.key_hash(keys).isin(
        sorted({boundary["_key"] for boundary in boundaries})
    )
    non_skewed_df = transform(
        rows.filter(~is_hot_key).repartition(*keys), OrderedWindow(keys, order)
    )
    return non_skewed_df.unionByName(transform(rows.filter(is_hot_key), sliced_window))


def _range_sort_key(keys: Sequence[str], order: Sequence[str]) -> Column:
    return struct(skew.key_hash(keys).alias("_key"), *order)


def _choose_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], row_count: int | None
) -> list[dict]:
    """Pick a boundary every ``SAMPLE_ROWS_PER_SHARE`` sampled rows of a key. Keys with fewer are not split."""
    step = skew.SAMPLE_ROWS_PER_SHARE
    boundary_rows = (
        skew.sample_rows(
            rows.select(_range_sort_key(keys, order).alias("point")), row_count
        )
        .groupBy("point._key")
        .agg(expr("sort_array(collect_list(point)) AS points"))
        .filter(f"size(points) >= {step}")
        .selectExpr(
            f"transform(sequence({step}, size(points), {step}), n -> points[n - 1]) AS cuts"
        )
        .select(to_json("cuts", MICROSECOND_TIMESTAMP_OPTIONS))
        .collect()
    )
    return [
        boundary
        for (boundaries_json,) in boundary_rows
        for boundary in json.loads(boundaries_json)
    ]


def _slice_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], boundaries: list[dict]
) -> Column:
    """Return each row's slice number: the count of boundaries at or before the row.

    The boundaries are a constant in the query plan, so they are stable across task retries. Encoding them as JSON
    yields a single literal regardless of their number or type.
    """
    sort_key = _range_sort_key(keys, order)
    boundaries_type = ArrayType(rows.select(sort_key).schema[0].dataType)
    sorted_boundaries = sort_array(
        from_json(
            lit(json.dumps(boundaries)), boundaries_type, MICROSECOND_TIMESTAMP_OPTIONS
        )
    )
    return search_sorted(sort_key, sorted_boundaries, len(boundaries))


def search_sorted(value: Column, sorted_array: Column, size: int) -> Column:
    """Count the elements <= ``value`` in a sorted, non-empty array of length ``size``, using binary search."""

    def advance(position: Column, stride: Column) -> Column:
        candidate = position + stride
        return when(
            try_element_at(sorted_array, candidate) <= value, candidate
        ).otherwise(position)

    strides = [1 << bit for bit in reversed(range(size.bit_length()))]
    return aggregate(lit(strides), lit(0), advance)
