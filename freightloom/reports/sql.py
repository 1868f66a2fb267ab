"""DuckDB reference queries for the reports. Tests compare the Spark results against them.

These queries join without pre-aggregating, which validates the weighted sums the Spark jobs use to avoid fan-out.
"""


def _build_group_by_sql(source: str, *group_cols: str, **measures: str) -> str:
    columns = [
        *group_cols,
        *[f"{measure} AS {name}" for name, measure in measures.items()],
    ]
    return f"SELECT {', '.join(columns)} FROM {source} GROUP BY ALL"


def _percentage_of_rows(condition: str) -> str:
    return f"100e0 * count(*) FILTER ({condition}) / nullif(count(*), 0)"


_ROW_COUNT = "count(*)"
_CUSTOMER_COUNT = "count(DISTINCT customer_id)"
_REVENUE = "sum(revenue_generated)"
_COST = "sum(shipment_cost)"
_MONTH = "month(order_date)::INTEGER AS month"
_DATED_SHIPMENTS = "shipments NATURAL JOIN shipment_metadata"

SHIPMENTS_PER_TYPE = _build_group_by_sql(
    "shipments", "shipment_type", total_shipments=_ROW_COUNT
)
SHIPMENTS_PER_PRIORITY = _build_group_by_sql(
    "shipments", "priority_level", total_shipments=_ROW_COUNT
)
REVENUE_AND_COST_PER_MODE = _build_group_by_sql(
    "shipments", "transport_mode", total_revenue=_REVENUE, total_cost=_COST
)
MEAN_COST_PER_PRIORITY = _build_group_by_sql(
    "shipments", "priority_level", avg_cost="avg(shipment_cost)"
)
INSURANCE_AND_PENALTIES = _build_group_by_sql(
    "shipments NATURAL JOIN delivery_status",
    total_insurance="sum(insurance_coverage)",
    total_penalty="sum(delivery_penalty)",
)

CUSTOMERS_PER_REGION = _build_group_by_sql(
    "customers", "customer_region", active_customers=_CUSTOMER_COUNT
)
CUSTOMER_TYPE_SHARES = _build_group_by_sql(
    "customers",
    individual_customer_percentage=_percentage_of_rows("customer_type = 'individual'"),
    business_customer_percentage=_percentage_of_rows("customer_type = 'business'"),
)
_REVENUE_PER_CUSTOMER = _build_group_by_sql(
    "customers NATURAL JOIN shipments",
    "customer_id",
    "first_name || ' ' || last_name AS customer_name",
    total_revenue=_REVENUE,
)
TOP_CUSTOMERS = f"{_REVENUE_PER_CUSTOMER} ORDER BY total_revenue DESC NULLS LAST, customer_id, customer_name LIMIT 10"

STATUS_ROWS_PER_SHIPMENT = _build_group_by_sql(
    "delivery_status", "shipment_id", attempt_count=_ROW_COUNT
)
DISTANCE_PER_SHIPMENT = _build_group_by_sql(
    "delivery_status", "shipment_id", total_distance_traveled="sum(distance_traveled)"
)
ON_TIME_PERCENTAGE = _build_group_by_sql(
    "delivery_status",
    on_time_percentage=f"round({_percentage_of_rows('actual_delivery_date <= estimated_delivery_date')}, 2)",
)
ROWS_PER_DELAY_REASON = _build_group_by_sql(
    "delivery_status WHERE delay_reason <> 'n/a'",
    "delay_reason",
    occurrences=_ROW_COUNT,
)

UNDELIVERED_STATUS_ROWS = """
SELECT shipment_id, current_status, current_address, current_country, last_updated
FROM delivery_status WHERE current_status <> 'delivered'
"""

LATE_STATUS_ROWS = """
SELECT shipment_id, estimated_delivery_date, actual_delivery_date, delay_reason
FROM delivery_status WHERE actual_delivery_date > estimated_delivery_date
"""

VOLUME_PER_DAY = _build_group_by_sql(
    "shipment_metadata", "order_date::DATE AS shipment_date", shipment_volume=_ROW_COUNT
)
VOLUME_PER_QUARTER = _build_group_by_sql(
    "shipment_metadata",
    "quarter(order_date)::INTEGER AS quarter",
    shipment_volume=_ROW_COUNT,
)
ROWS_PER_VEHICLE = _build_group_by_sql(
    "shipment_metadata", "vehicle_id", total_shipments=_ROW_COUNT
)
ROWS_PER_WAREHOUSE = _build_group_by_sql(
    "shipment_metadata", "warehouse_id", total_shipments=_ROW_COUNT
)

CUSTOMERS_PER_MONTH_AND_REGION = _build_group_by_sql(
    f"{_DATED_SHIPMENTS} NATURAL JOIN customers",
    _MONTH,
    "customer_region",
    new_customers=_CUSTOMER_COUNT,
)
CUSTOMERS_PER_MONTH = _build_group_by_sql(
    _DATED_SHIPMENTS, _MONTH, repeat_customers=_CUSTOMER_COUNT
)
REVENUE_AND_COST_PER_MONTH = _build_group_by_sql(
    _DATED_SHIPMENTS, _MONTH, total_revenue=_REVENUE, total_cost=_COST
)
REVENUE_PER_MONTH_AND_TYPE = _build_group_by_sql(
    _DATED_SHIPMENTS, _MONTH, "shipment_type", revenue=_REVENUE
)
VOLUME_PER_MONTH_AND_TYPE = _build_group_by_sql(
    _DATED_SHIPMENTS, _MONTH, "shipment_type", shipment_count=_ROW_COUNT
)
