"""DuckDB reference SQL for the multi-step jobs. Tests compare the Spark results against these queries."""

from collections.abc import Mapping

from freightloom.events.sql import CLEANED_EVENTS, CLEANED_MESSAGES, REJECTED_MESSAGES
from freightloom.loading.sql import REPAIRED_CUSTOMERS, REPAIRED_SHIPMENTS
from freightloom.quality.sql import CHECK_FAILURES
from freightloom.reports import sql as reports
from freightloom.schema import STORED_TABLES, Table

OPERATIONAL_REPORTS = {
    "total_shipments_by_shipment_type": reports.SHIPMENTS_PER_TYPE,
    "shipments_by_priority_level": reports.SHIPMENTS_PER_PRIORITY,
    "revenue_vs_cost_by_transport_mode": reports.REVENUE_AND_COST_PER_MODE,
    "average_shipment_cost_by_priority": reports.MEAN_COST_PER_PRIORITY,
    "insurance_vs_penalty_costs": reports.INSURANCE_AND_PENALTIES,
    "active_customers_by_region": reports.CUSTOMERS_PER_REGION,
    "customer_type_distribution": reports.CUSTOMER_TYPE_SHARES,
    "top_revenue_generating_customers": reports.TOP_CUSTOMERS,
    "delivery_attempts_per_shipment": reports.STATUS_ROWS_PER_SHIPMENT,
    "ontime_delivery_rate": reports.ON_TIME_PERCENTAGE,
    "reasons_for_delay": reports.ROWS_PER_DELAY_REASON,
    "shipment_volume_over_time": reports.VOLUME_PER_DAY,
    "vehicle_utilization": reports.ROWS_PER_VEHICLE,
    "warehouse_utilization": reports.ROWS_PER_WAREHOUSE,
    "current_status_of_active_shipments": reports.UNDELIVERED_STATUS_ROWS,
    "delayed_shipments": reports.LATE_STATUS_ROWS,
    "distance_traveled": reports.DISTANCE_PER_SHIPMENT,
}

HISTORICAL_REPORTS = {
    "customer_acquisition_by_region": reports.CUSTOMERS_PER_MONTH_AND_REGION,
    "customer_retention_trends": reports.CUSTOMERS_PER_MONTH,
    "monthly_revenue_cost": reports.REVENUE_AND_COST_PER_MONTH,
    "shipment_type_revenue": reports.REVENUE_PER_MONTH_AND_TYPE,
    "shipment_types_over_time": reports.VOLUME_PER_MONTH_AND_TYPE,
    "shipment_vol_by_season": reports.VOLUME_PER_QUARTER,
}


def _build_run_log_sql(run_name: str, report_sql: Mapping[str, str]) -> str:
    row_counts_sql = " UNION ALL ".join(
        f"SELECT '{name}', count(*) FROM ({sql})" for name, sql in report_sql.items()
    )
    return f"""
    SELECT '{run_name}' AS run_name, report_name, failures, failures = 0 AS published,
        if(failures = 0, size, NULL) AS row_count
    FROM ({row_counts_sql}) AS sizes (report_name, size), (SELECT sum(failures)::BIGINT AS failures FROM ({CHECK_FAILURES}))"""


def _build_refresh_log_sql(report_sql: Mapping[str, str]) -> str:
    return f"""
    WITH repaired_customers AS ({REPAIRED_CUSTOMERS}), repaired_shipments AS ({REPAIRED_SHIPMENTS})
    {_build_run_log_sql("stored", report_sql)}
    UNION ALL
    (WITH customers AS (FROM repaired_customers), shipments AS (FROM repaired_shipments)
     {_build_run_log_sql("repaired", report_sql)})"""


def _build_dataset_sizes_sql(zone: str, datasets: Mapping[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{zone}' AS zone, '{name}' AS dataset_name, count(*) AS row_count,
            (SELECT count(*) FROM (DESCRIBE {sql}))::INTEGER AS column_count FROM ({sql})"""
        for name, sql in datasets.items()
    )


OPERATIONAL_REFRESH_LOG = _build_refresh_log_sql(OPERATIONAL_REPORTS)
HISTORICAL_REFRESH_LOG = _build_refresh_log_sql(HISTORICAL_REPORTS)

EXPORTED_SIZES = f"""
{_build_dataset_sizes_sql("processed", {name: f"SELECT * FROM {name}" for name in STORED_TABLES})}
UNION ALL {_build_dataset_sizes_sql("analytics", OPERATIONAL_REPORTS | HISTORICAL_REPORTS)}
"""

REVENUE_AND_COST_OF_ACCEPTED_MESSAGES = f"""
WITH shipments AS (
    SELECT DISTINCT ON (shipment_id) *
    FROM ({CLEANED_MESSAGES}) ANTI JOIN ({REJECTED_MESSAGES}) USING (msg_offset)
    ORDER BY msg_offset)
{reports.REVENUE_AND_COST_PER_MODE}
"""


def _build_control_totals_sql(label: str, datasets: Mapping[str, str]) -> str:
    numeric_values_sql = "if(typeof(COLUMNS(*)) IN ('BIGINT', 'DOUBLE'), try_cast(COLUMNS(*)::VARCHAR AS DOUBLE), NULL)"
    return " UNION ALL ".join(
        f"SELECT '{label}', '{name}', count(*), sum(list_sum([*COLUMNS(*)])) FROM (SELECT {numeric_values_sql} FROM ({sql}))"
        for name, sql in datasets.items()
    )


def _build_loaded_table_sql(table: Table, order_by: str) -> str:
    """Build SQL for the table after loading ``batch``. Keyed tables add the first row per new key, by ``order_by``."""
    columns = ", ".join(table.columns)
    if table.key is None:
        return f"FROM main.{table.name} UNION ALL SELECT {columns} FROM batch"
    return f"""FROM repaired_{table.name} UNION ALL (
        SELECT DISTINCT ON ({table.key}) {columns} FROM batch ANTI JOIN repaired_{table.name} USING ({table.key})
        ORDER BY {order_by}, {columns})"""


def _after_load(batch: str, order_by: str, query: str) -> str:
    table_ctes = ", ".join(
        f"{name} AS MATERIALIZED ({_build_loaded_table_sql(table, order_by)})"
        for name, table in STORED_TABLES.items()
    )
    return f"""
    WITH repaired_customers AS ({REPAIRED_CUSTOMERS}), repaired_shipments AS ({REPAIRED_SHIPMENTS}),
        batch AS MATERIALIZED ({batch})
    FROM (WITH {table_ctes} {query})"""


_ALL_REPORTS = OPERATIONAL_REPORTS | HISTORICAL_REPORTS
_ACCEPTED_MESSAGES = (
    f"FROM ({CLEANED_MESSAGES}) ANTI JOIN ({REJECTED_MESSAGES}) USING (msg_offset)"
)
_KEYED_EVENTS = (
    f"FROM ({CLEANED_EVENTS}) WHERE shipment_id IS NOT NULL AND customer_id IS NOT NULL"
)
_WAREHOUSE_CONTENTS = f"""
{_build_control_totals_sql("silver", {name.removeprefix("shipment_"): f"FROM {name}" for name in STORED_TABLES})}
UNION ALL {_build_control_totals_sql("gold", _ALL_REPORTS)}"""

WAREHOUSE_CONTROL_TOTALS = f"""
FROM ({_after_load(_KEYED_EVENTS, "last_updated", _WAREHOUSE_CONTENTS)})
    AS totals (schema_name, table_name, row_count, control_total)
"""

VIEW_CONTROL_TOTALS = f"""
FROM (({_after_load(f"{_ACCEPTED_MESSAGES} LIMIT 0", "msg_offset", _build_control_totals_sql("before", _ALL_REPORTS))})
    UNION ALL ({_after_load(_ACCEPTED_MESSAGES, "msg_offset", _build_control_totals_sql("after", _ALL_REPORTS))}))
    AS totals (stage, report_name, row_count, control_total)
"""
