"""Gaps-and-islands operators: collapse runs of equal values and sessionize time spans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from freightloom.functions.times import hours
from freightloom.operators.sliced_window import (
    OrderedWindow,
    lead_struct,
    row_number,
    lag_struct,
    total,
)


def collapse_consecutive_runs(
    df: DataFrame, window: OrderedWindow, value_columns: Sequence[str]
) -> DataFrame:
    """Return one row per consecutive run of equal ``value_columns`` within a key, using null-safe equality.

    ``window`` must be ordered by a single time column. The output has the keys, the values, ``run_no`` (1-based),
    ``run_start``, ``run_end`` (the next run's start; null for the last run) and ``run_rows``.
    """
    (time_column,) = window.order
    annotated = window.annotate(
        df, _before=lag_struct(*value_columns), _row=row_number(), _rows=total(lit(1))
    )
    run_starts = annotated.filter(
        ~col("_before").eqNullSafe(struct(*value_columns))
    ).drop("_before")
    runs = window.annotate(
        run_starts, run_no=row_number(), _next=lead_struct(time_column, "_row")
    )
    return runs.selectExpr(
        *window.keys,
        "run_no",
        *value_columns,
        f"{time_column} AS run_start",
        f"_next.{time_column} AS run_end",
        "coalesce(_next._row, _rows + 1) - _row AS run_rows",
    )


def sessionize(spans: DataFrame, key: str, max_gap_hours: int) -> DataFrame:
    """Add a per-key session number, ``burst_no``, that increments after each gap longer than ``max_gap_hours``.

    A span runs from ``first_seen`` to ``last_seen``. Pre-aggregate events to one span per key and time bucket
    of ``max_gap_hours``: no gap within a bucket can exceed the limit, and each window partition then has at
    most one row per bucket, regardless of the key's event count.
    """
    window = Window.partitionBy(key).orderBy("first_seen", "last_seen")
    previous_max_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        col("first_seen") - previous_max_end > hours(max_gap_hours), lit(True)
    )
    flagged = spans.withColumn("_is_start", is_session_start)
    return flagged.withColumn("burst_no", count_if("_is_start").over(window)).drop(
        "_is_start"
    )
