"""Customer analytics: cohort retention, RFM scoring, active customer counts and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    first,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    nullif,
    regexp_replace,
    struct,
    trim,
    trunc,
    unix_date,
)

from freightloom.analytics.orders import customer_order_months, order_days
from freightloom.functions.measures import distinct_sketch, to_money_decimal
from freightloom.operators.graph import connected_components
from freightloom.operators.joins import salted_join
from freightloom.operators.scoring import with_rank_scores
from freightloom.operators.skew import HotKeys
from freightloom.sources.scratch import materialize
from freightloom.sources.store import TableStore

SKETCH_TABLE = "monthly_customer_sketches"
PERIOD_KINDS = ("month", "quarter", "year")


def customer_cohort_retention(
    shipments: DataFrame, shipment_metadata: DataFrame
) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    # After deduplication, each partition of either window has at most one row per calendar month.
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    months_since = expr(
        "12 * (year(order_month) - year(cohort_month)) + month(order_month) - month(cohort_month)"
    )
    return (
        customer_order_months(shipments, shipment_metadata)
        .distinct()
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def customer_rfm_scores(
    shipments: DataFrame, shipment_metadata: DataFrame
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) values per customer, each scored 1 to 5. Ties share a score."""
    purchases = (
        shipments.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "shipment_id")
        .agg(
            coalesce(to_money_decimal(F.max("revenue_generated")), lit(0)).alias(
                "price"
            )
        )
    )
    hot_keys = HotKeys.find(shipments, "shipment_id")
    metrics = materialize(
        salted_join(
            purchases,
            order_days(shipment_metadata),
            "shipment_id",
            hot_keys,
            spread_by="customer_id",
        )
        .groupBy("customer_id")
        .agg(
            unix_date(F.max("order_day")).alias("last_day"),
            count("*").alias("frequency"),
            F.sum("price").alias("spent"),
        )
    )
    as_of_day = metrics.select(F.max("last_day")).scalar()
    return with_rank_scores(
        metrics, {"r_score": "last_day", "f_score": "frequency", "m_score": "spent"}
    ).select(
        "customer_id",
        (as_of_day - col("last_day")).alias("recency_days"),
        "frequency",
        col("spent").cast("double").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
    )


def monthly_customer_sketches(
    shipments: DataFrame, shipment_metadata: DataFrame
) -> DataFrame:
    """Build a fixed-size HyperLogLog ``sketch`` of the distinct customers in each ``order_month``."""
    return (
        customer_order_months(shipments, shipment_metadata)
        .groupBy("order_month")
        .agg(distinct_sketch("customer_id").alias("sketch"))
    )


def write_customer_sketches(store: TableStore) -> DataFrame:
    """Rebuild the store's monthly sketches and return them."""
    sketches = monthly_customer_sketches(
        store.read("shipments"), store.read("shipment_metadata")
    )
    return store.publish(SKETCH_TABLE, sketches)


def active_customer_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, quarter and year using only the monthly sketches."""
    periods = [
        struct(
            lit(grain).alias("period_kind"),
            trunc("order_month", grain).alias("period_start"),
        )
        for grain in PERIOD_KINDS
    ]
    return (
        sketches.select(inline(array(*periods)), "sketch")
        .groupBy("period_kind", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_customers"))
    )


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customers linked directly or transitively by email or phone, using the minimum ID as ``cluster_id``."""
    members = connected_components(_shared_contact_links(customers))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("least_id"), count("*").alias("size")
    )
    clustered = salted_join(
        members,
        clusters,
        "component",
        HotKeys.find(members, "component"),
        spread_by="node",
    )
    customer_ids = (
        customers.selectExpr("customer_id AS node")
        .filter("node IS NOT NULL")
        .distinct()
    )
    return customer_ids.join(clustered, "node", "left").selectExpr(
        "node AS customer_id",
        "coalesce(least_id, node) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def _shared_contact_links(customers: DataFrame) -> DataFrame:
    """Link IDs sharing a contact to their minimum ID, so a placeholder shared by n IDs yields n edges, not n^2."""
    email = concat(lit("email:"), nullif(lower(trim("email")), lit("")))
    phone = concat(
        lit("phone:"), nullif(regexp_replace("phone", "[^0-9]", ""), lit(""))
    )
    contacts = customers.select(
        col("customer_id").alias("source"),
        explode(array(email, phone)).alias("contact"),
    ).filter("source IS NOT NULL AND contact IS NOT NULL")
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("source").alias("target"), F.max("source").alias("greatest"))
        .filter("target != greatest")
    )
    hot_keys = HotKeys.find(contacts, "contact")
    edges = salted_join(
        contacts, shared_contacts, "contact", hot_keys, spread_by="source"
    )
    return edges.select("source", "target")
