"""Detect days where the status history is missing rows and needs a backfill."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    col,
    collect_list,
    count,
    get,
    inline,
    last,
    shiftright,
    sort_array,
    struct,
    weekday,
    when,
)

from freightloom.operators.calendar import fill_missing_periods

BASELINE_WEEKS = 4


def status_history_gaps(
    delivery_status: DataFrame, max_share: float = 0.5, min_expected: int = 5
) -> DataFrame:
    """Return the days whose status row count is below ``max_share`` of the expected count.

    Other checks miss outages because the remaining rows are all valid. The expected count is the median of the last
    four healthy days on the same weekday, which accounts for low weekend volume. Empty and flagged days are excluded
    from the baseline, so an outage never lowers the expected count, however long it lasts.
    """

    def is_gap(row_count: Column, expected_count: Column) -> Column:
        return (expected_count >= min_expected) & (
            row_count < max_share * expected_count
        )

    def prepend_if_healthy(acc: Column, day: Column) -> Column:
        recent_counts = F.slice(
            array_prepend(acc["status_rows"], day["status_rows"]), 1, BASELINE_WEEKS
        )
        updated_acc = array_prepend(
            acc, day.withField("baseline", _median(sort_array(recent_counts)))
        )
        return when(is_gap(day["status_rows"], get(acc, 0)["baseline"]), acc).otherwise(
            updated_acc
        )

    daily_counts_df = (
        delivery_status.filter("last_updated IS NOT NULL")
        .groupBy(col("last_updated").cast("date").alias("status_day"))
        .agg(count("*").alias("status_rows"))
    )
    # Whether a day is healthy depends on the preceding days, so fold each weekday's days in date order.
    sorted_days = sort_array(collect_list(struct("status_day", "status_rows")))
    initial_acc = array().cast(
        "array<struct<status_day: date, status_rows: long, baseline: double>>"
    )
    healthy_days_df = daily_counts_df.groupBy(weekday("status_day")).agg(
        aggregate(sorted_days, initial_acc, prepend_if_healthy).alias("sound")
    )
    baselines_df = healthy_days_df.select(inline("sound")).drop("status_rows")

    weekday_window = Window.partitionBy(weekday("status_day")).orderBy("status_day")
    expected_count = last("baseline", ignorenulls=True).over(
        weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fill_missing_periods(daily_counts_df, "status_day", "day")
        .join(baselines_df, "status_day", "left")
        .select("status_day", "status_rows", expected_count.alias("expected_rows"))
        .filter(is_gap(col("status_rows"), col("expected_rows")))
    )


def _median(sorted_array: Column) -> Column:
    size = F.size(sorted_array)
    return (
        sorted_array[shiftright(size - 1, 1)] + sorted_array[shiftright(size, 1)]
    ) / 2
