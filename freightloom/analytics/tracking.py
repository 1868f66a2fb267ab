"""Shipment tracking analyses over scan history. Results are unaffected by duplicate rows or input order.

Scans can be heavily skewed towards a single tracked container, so order-dependent logic uses
``apply_ordered_window``, and tables are pre-aggregated to one row per shipment before joining.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    max_by,
    min_by,
    when,
)

from freightloom.functions.delivery import delivery_time, is_delivered
from freightloom.functions.times import exact_seconds_between, hours_between, to_hours
from freightloom.operators.calendar import fill_missing_periods
from freightloom.operators.dedup import deduplicate_by_key
from freightloom.operators.joins import salted_join
from freightloom.operators.runs import collapse_consecutive_runs
from freightloom.operators.skew import HotKeys
from freightloom.operators.sliced_window import (
    OrderedWindow,
    lead_struct,
    apply_ordered_window,
    lag_struct,
)
from freightloom.schema import DELAYED, DELIVERED, SENSITIVE


def consecutive_scans(delivery_status: DataFrame, *columns: str) -> DataFrame:
    """Add the previous scan to each scan as a ``before`` struct, dropping each shipment's first scan.

    A scan is a distinct combination of shipment ID, timestamp and ``columns``, all non-null. Timestamp ties
    are broken by ``columns``.
    """

    def add_previous_scan(scans: DataFrame, window: OrderedWindow) -> DataFrame:
        return window.annotate(
            scans.distinct(), before=lag_struct(*window.order)
        ).filter("before IS NOT NULL")

    return apply_ordered_window(
        _valid_scans(delivery_status, *columns),
        ["shipment_id"],
        ["last_updated", *columns],
        add_previous_scan,
    )


def latest_shipment_status(delivery_status: DataFrame) -> DataFrame:
    """Return the latest status and location for each shipment, with an ``is_active`` flag."""
    status_columns = ("current_status", "current_country", "current_address")
    order_by = ["last_updated DESC", *status_columns]
    latest_scans = deduplicate_by_key(
        delivery_status.filter("shipment_id IS NOT NULL"), ["shipment_id"], order_by
    )
    is_active = ~col("current_status").eqNullSafe(DELIVERED)
    return latest_scans.select(
        "shipment_id", *status_columns, "last_updated", is_active.alias("is_active")
    )


def shipment_status_periods(delivery_status: DataFrame) -> DataFrame:
    """Collapse a shipment's consecutive same-status scans into periods, each ending when the next starts."""

    def build_periods(scans: DataFrame, window: OrderedWindow) -> DataFrame:
        return collapse_consecutive_runs(
            _deduplicate_scans(scans), window, ["current_status"]
        )

    scans = _valid_scans(delivery_status, "current_status")
    return apply_ordered_window(
        scans, ["shipment_id"], ["last_updated"], build_periods
    ).selectExpr(
        "shipment_id",
        "int(run_no) AS period_no",
        "current_status",
        "run_start AS started_at",
        "run_end AS ended_at",
        "run_rows AS scans",
    )


def status_transitions(delivery_status: DataFrame) -> DataFrame:
    """Compute counts and durations for each status transition between consecutive scans."""
    return (
        consecutive_scans(delivery_status, "current_status")
        .withColumn(
            "hours", hours_between(col("before.last_updated"), col("last_updated"))
        )
        .groupBy(
            col("before.current_status").alias("from_status"),
            col("current_status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("shipment_id").alias("n_shipments"),
            avg("hours").alias("avg_hours"),
            F.max("hours").alias("max_hours"),
        )
    )


def overdue_shipments(delivery_status: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return undelivered shipments past their latest estimated delivery date, as of the latest scan date."""
    undelivered = (
        delivery_status.filter("shipment_id IS NOT NULL")
        .groupBy("shipment_id")
        .agg(
            F.max("estimated_delivery_date").cast("date").alias("due_date"),
            F.max("last_updated").alias("last_seen"),
            count_if(is_delivered()).alias("deliveries"),
        )
        .filter("deliveries = 0")
    )
    days_overdue = datediff(_latest_scan_time(delivery_status), "due_date").alias(
        "days_overdue"
    )
    overdue = undelivered.select(
        "shipment_id", "due_date", days_overdue, "last_seen"
    ).filter("days_overdue > 0")
    bookings = shipments.groupBy("shipment_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.max("insurance_coverage").alias("insured_value"),
    )
    return overdue.join(bookings, "shipment_id", "left")


def daily_open_backlog(delivery_status: DataFrame) -> DataFrame:
    """Count shipments opened (first scan), closed (first delivery) and left open on each calendar day."""
    lifecycles = (
        delivery_status.filter("shipment_id IS NOT NULL AND last_updated IS NOT NULL")
        .groupBy("shipment_id")
        .agg(
            F.min("last_updated").alias("opened"),
            F.min(delivery_time()).alias("closed"),
        )
    )
    daily_counts = (
        lifecycles.unpivot([], ["opened", "closed"], "change", "time")
        .filter("time IS NOT NULL")
        .groupBy(col("time").cast("date").alias("calendar_day"))
        .agg(
            *[
                count_if(col("change") == change).alias(change)
                for change in ("opened", "closed")
            ]
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    backlog = F.sum(col("opened") - col("closed")).over(Window.orderBy("calendar_day"))
    return fill_missing_periods(daily_counts, "calendar_day", "day").withColumn(
        "open_at_end", backlog
    )


def estimate_revisions(delivery_status: DataFrame) -> DataFrame:
    """Return the revision count, last revision time and net slip for shipments whose estimated date changed."""

    def aggregate_revisions(scans: DataFrame, window: OrderedWindow) -> DataFrame:
        max_estimate = F.max("estimated_delivery_date").cast("date").alias("estimate")
        return (
            window.annotate(
                scans.groupBy("shipment_id", "last_updated").agg(max_estimate),
                before=lag_struct("estimate"),
            )
            .filter("estimate != before.estimate")
            .groupBy("shipment_id")
            .agg(
                count("*").alias("revisions"),
                min_by("before.estimate", "last_updated").alias("first_estimate"),
                max_by("estimate", "last_updated").alias("last_estimate"),
                F.max("last_updated").alias("last_revised_at"),
            )
        )

    scans = _valid_scans(delivery_status, "estimated_delivery_date")
    return apply_ordered_window(
        scans, ["shipment_id"], ["last_updated"], aggregate_revisions
    ).selectExpr(
        "shipment_id",
        "revisions",
        "first_estimate",
        "last_estimate",
        "datediff(last_estimate, first_estimate) AS slip_days",
        "last_revised_at",
    )


def cold_chain_exposure(shipments: DataFrame, delivery_status: DataFrame) -> DataFrame:
    """Return the delay count, delay duration and insured value for each delayed temperature-sensitive shipment.

    Duration is the sum of the intervals from each delayed scan to the next scan, which avoids numbering the
    periods. An ongoing delay is measured up to the latest scan across all shipments.
    """

    def aggregate_delays(scans: DataFrame, window: OrderedWindow) -> DataFrame:
        scan_time = col("last_updated")
        return (
            window.annotate(
                _deduplicate_scans(scans),
                after=lead_struct("last_updated", "current_status"),
            )
            .filter(col("current_status") == DELAYED)
            .groupBy("shipment_id")
            .agg(
                count_if(~col("after.current_status").eqNullSafe(DELAYED)).alias(
                    "delay_periods"
                ),
                F.sum(
                    exact_seconds_between(scan_time, col("after.last_updated"))
                ).alias("past_seconds"),
                F.max(when(col("after").isNull(), scan_time)).alias("open_since"),
            )
        )

    delayed = apply_ordered_window(
        _valid_scans(delivery_status, "current_status"),
        ["shipment_id"],
        ["last_updated"],
        aggregate_delays,
    )
    bookings = shipments.groupBy("shipment_id").agg(
        bool_or(col("temperature_sensitivity") == SENSITIVE).alias("is_sensitive"),
        F.max("insurance_coverage").alias("insured_value"),
    )
    open_seconds = exact_seconds_between(
        col("open_since"), _latest_scan_time(delivery_status)
    )
    return delayed.join(bookings.filter("is_sensitive"), "shipment_id").select(
        "shipment_id",
        "delay_periods",
        to_hours(
            coalesce("past_seconds", lit(0)) + coalesce(open_seconds, lit(0))
        ).alias("delayed_hours"),
        col("open_since").isNotNull().alias("still_delayed"),
        "insured_value",
    )


def order_fulfilment(shipments: DataFrame, delivery_status: DataFrame) -> DataFrame:
    """Count total and delivered shipments per order. An order is complete once all of them are delivered.

    ``completed_at`` and ``split_hours`` (time from first to last delivery) are null for incomplete orders.
    """
    deliveries = (
        delivery_status.filter(is_delivered())
        .groupBy("shipment_id")
        .agg(count("*").alias("reports"), F.min("last_updated").alias("delivered_at"))
    )
    order_shipments = shipments.select("order_id", "shipment_id").dropna()
    hot_keys = HotKeys.find(order_shipments, "shipment_id")
    return (
        salted_join(
            order_shipments.distinct(),
            deliveries,
            "shipment_id",
            hot_keys,
            spread_by="order_id",
            how="left",
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("n_shipments"),
            count("reports").alias("delivered"),
            F.min("delivered_at").alias("first_delivered_at"),
            when(count("reports") == count("*"), F.max("delivered_at")).alias(
                "completed_at"
            ),
        )
        .withColumn(
            "split_hours", hours_between(col("first_delivered_at"), col("completed_at"))
        )
    )


def _valid_scans(delivery_status: DataFrame, *columns: str) -> DataFrame:
    """Select the shipment ID, timestamp and ``columns``, dropping rows where any of them is null."""
    required_columns = ("shipment_id", "last_updated", *columns)
    return delivery_status.selectExpr(*required_columns).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    )


def _deduplicate_scans(scans: DataFrame) -> DataFrame:
    return scans.groupBy("shipment_id", "last_updated").agg(
        F.min("current_status").alias("current_status")
    )


def _latest_scan_time(delivery_status: DataFrame) -> Column:
    return delivery_status.select(F.max("last_updated")).scalar()
