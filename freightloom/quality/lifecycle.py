"""Detect shipments whose scans conflict with each other or with their booking, which single-column checks miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    expr,
    when,
)

from freightloom.functions.delivery import is_delivered
from freightloom.operators.sliced_window import (
    OrderedWindow,
    max_before,
    apply_ordered_window,
)
from freightloom.schema import IN_PROGRESS_STATUSES

# Violation condition of each rule, evaluated per shipment and timestamp against prior history. Null is not a violation.
RULES = {
    "moved_after_delivery": "is_under_way AND was_delivered",
    "conflicting_status": "has_two_statuses",
    "attempts_fell": "fewest_attempts < attempts_before",
    "undated_delivery": "is_undated_delivery",
    "before_creation": "date(last_updated) < booked_on",
}


def check_shipment_lifecycle(
    delivery_status: DataFrame, shipment_metadata: DataFrame
) -> DataFrame:
    """Return the number of distinct violation timestamps, plus the first and last, per shipment and violated rule.

    A scan must not be in progress after a delivery, share its timestamp with a different status, show fewer delivery
    attempts than an earlier scan, report a delivery without a delivery date, or predate the shipment's creation day.
    """
    status_columns = ("current_status", "delivery_attempts", "actual_delivery_date")
    valid_df = delivery_status.filter(
        "shipment_id IS NOT NULL AND last_updated IS NOT NULL"
    )
    scans_df = valid_df.select("shipment_id", "last_updated", *status_columns)
    # Union each booking in as a row with a null timestamp, which sorts first. This avoids a skewed join on hot keys.
    bookings_df = shipment_metadata.groupBy("shipment_id").agg(
        expr("date(min(shipment_created_date)) AS created_on")
    )
    timeline = scans_df.unionByName(bookings_df.dropna(), allowMissingColumns=True)
    return apply_ordered_window(
        timeline, ["shipment_id"], ["last_updated"], _find_rule_violations
    )


def _find_rule_violations(timeline: DataFrame, window: OrderedWindow) -> DataFrame:
    per_timestamp_df = timeline.groupBy("shipment_id", "last_updated").agg(
        bool_or(col("current_status").isin(*IN_PROGRESS_STATUSES)).alias(
            "is_under_way"
        ),
        bool_or(is_delivered()).alias("is_delivered"),
        bool_or(is_delivered() & col("actual_delivery_date").isNull()).alias(
            "is_undated_delivery"
        ),
        (F.min("current_status") != F.max("current_status")).alias("has_two_statuses"),
        F.min("delivery_attempts").alias("fewest_attempts"),
        F.max("delivery_attempts").alias("most_attempts"),
        F.max("created_on").alias("created_on"),
    )
    with_history_df = window.annotate(
        per_timestamp_df,
        was_delivered=max_before("is_delivered"),
        attempts_before=max_before("most_attempts"),
        booked_on=max_before("created_on"),
    )
    violated_rules = array_compact(
        array(*[when(expr(condition), name) for name, condition in RULES.items()])
    )
    return (
        with_history_df.select(
            "shipment_id", explode(violated_rules).alias("rule_name"), "last_updated"
        )
        .groupBy("shipment_id", "rule_name")
        .agg(
            count("*").alias("bad_scans"),
            F.min("last_updated").alias("first_at"),
            F.max("last_updated").alias("last_at"),
        )
    )
