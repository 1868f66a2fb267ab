"""DuckDB batch queries for the expected output of each streaming job after it has processed all messages.

Tests compare the jobs with these queries to verify that results are independent of batch boundaries and restarts.
"""

from freightloom.events.sql import CLEANED_MESSAGES
from freightloom.reports.sql import REVENUE_AND_COST_PER_MONTH
from freightloom.schema import (
    CUSTOMERS,
    DELIVERY_STATUS,
    SHIPMENT_METADATA,
    SHIPMENTS,
    Table,
)

_WITH_MESSAGES = f"WITH messages AS MATERIALIZED ({CLEANED_MESSAGES})"


def _build_keyed_table_sql(table: Table) -> str:
    return f"""
    SELECT * FROM {table.name} WHERE {table.key} IS NOT NULL
    UNION ALL (
        SELECT DISTINCT ON ({table.key}) {", ".join(table.columns)}
        FROM messages ANTI JOIN {table.name} USING ({table.key})
        WHERE {table.key} IS NOT NULL ORDER BY msg_offset)"""


RECEIVED_MESSAGES = (
    "SELECT msg_offset, received_at, decode(payload) AS value FROM shipment_messages"
)

LOADED_CUSTOMERS = f"{_WITH_MESSAGES} {_build_keyed_table_sql(CUSTOMERS)}"
LOADED_SHIPMENTS = f"{_WITH_MESSAGES} {_build_keyed_table_sql(SHIPMENTS)}"
LOADED_STATUS_ROWS = (
    f"SELECT {', '.join(DELIVERY_STATUS.columns)} FROM ({CLEANED_MESSAGES})"
)
LOADED_METADATA_ROWS = (
    f"SELECT {', '.join(SHIPMENT_METADATA.columns)} FROM ({CLEANED_MESSAGES})"
)

KEY_COUNTS_AFTER_INGEST = f"""
{_WITH_MESSAGES}
SELECT 'raw_archive' AS table_name, count(payload) AS keyed_rows, count(DISTINCT payload) AS distinct_keys
FROM shipment_messages
UNION ALL SELECT 'customers', count(*), count(DISTINCT customer_id) FROM ({_build_keyed_table_sql(CUSTOMERS)})
UNION ALL SELECT 'shipments', count(*), count(DISTINCT shipment_id) FROM ({_build_keyed_table_sql(SHIPMENTS)})
UNION ALL SELECT 'delivery_status', count(shipment_id), count(DISTINCT shipment_id)
FROM (SELECT shipment_id FROM delivery_status UNION ALL SELECT shipment_id FROM messages)
UNION ALL SELECT 'shipment_metadata', count(shipment_id), count(DISTINCT shipment_id)
FROM (SELECT shipment_id FROM shipment_metadata UNION ALL SELECT shipment_id FROM messages)
"""

ROWS_PER_SHIPMENT = f"""
SELECT shipment_id, 1::BIGINT AS shipment_rows, first(customer_id ORDER BY msg_offset) AS customer_id,
    count(*) AS status_rows, count(*) AS metadata_rows
FROM ({CLEANED_MESSAGES}) WHERE shipment_id IS NOT NULL GROUP BY shipment_id
"""

REVENUE_AND_COST_AFTER_INGEST = f"""
{_WITH_MESSAGES},
all_shipments AS ({_build_keyed_table_sql(SHIPMENTS)}),
all_metadata AS (FROM shipment_metadata UNION ALL SELECT {", ".join(SHIPMENT_METADATA.columns)} FROM messages)
FROM (WITH shipments AS (FROM all_shipments), shipment_metadata AS (FROM all_metadata) {REVENUE_AND_COST_PER_MONTH})
"""

TRACKING_TABLE = f"""
SELECT DISTINCT ON (shipment_id)
    shipment_id, msg_offset, current_status, last_updated, current_address, current_country, estimated_delivery_date
FROM ({CLEANED_MESSAGES}) WHERE shipment_id IS NOT NULL
ORDER BY last_updated DESC NULLS LAST, msg_offset DESC
"""

DEDUPLICATED_MESSAGES = """
SELECT min(msg_offset) AS msg_offset, arg_min(received_at, msg_offset) AS received_at,
    octet_length(payload) AS payload_bytes
FROM shipment_messages WHERE payload IS NOT NULL GROUP BY payload
"""

HOURLY_STATUS_COUNTS = f"""
SELECT date_trunc('hour', last_updated) AS hour_start, current_status, count(*) AS events,
    sum(distance_traveled) AS total_distance
FROM ({CLEANED_MESSAGES})
WHERE last_updated BETWEEN received_at - INTERVAL 24 HOURS AND received_at + INTERVAL 24 HOURS
GROUP BY ALL
"""

SLIDING_ON_TIME_RATES = f"""
SELECT time_bucket(INTERVAL 6 HOURS, last_updated) - to_hours(hours_back) AS window_start, transport_mode,
    count(*) AS deliveries, count(*) FILTER (actual_delivery_date <= estimated_delivery_date) AS on_time,
    ((20000 * on_time + deliveries) // (2 * deliveries)) / 100e0 AS on_time_percentage
FROM ({CLEANED_MESSAGES}), range(0, 24, 6) AS windows (hours_back)
WHERE last_updated IS NOT NULL AND actual_delivery_date IS NOT NULL AND estimated_delivery_date IS NOT NULL
GROUP BY window_start, transport_mode
"""

NEW_REVENUE_PER_REGION = f"""
{_WITH_MESSAGES},
new AS (
    SELECT DISTINCT ON (shipment_id) * FROM messages ANTI JOIN shipments USING (shipment_id)
    WHERE shipment_id IS NOT NULL ORDER BY msg_offset),
regions AS (SELECT customer_id, min(customer_region) AS stored_region FROM customers GROUP BY customer_id)
SELECT ifnull(stored_region, new.customer_region) AS customer_region, count(*) AS new_shipments,
    sum(revenue_generated) AS total_revenue, sum(shipment_cost) AS total_cost
FROM new LEFT JOIN regions USING (customer_id) GROUP BY ALL
"""

DELAY_ALERTS = f"""
{_WITH_MESSAGES}
SELECT DISTINCT ON (shipment_id, alert_kind)
    shipment_id, alert_kind, msg_offset, received_at, customer_id, delay_reason, current_country
FROM (SELECT *, 'delayed' AS alert_kind FROM messages WHERE current_status = 'delayed'
      UNION ALL SELECT *, 'late_delivery' FROM messages WHERE actual_delivery_date > estimated_delivery_date)
WHERE shipment_id IS NOT NULL ORDER BY msg_offset
"""

INACTIVITY_GAPS = f"""
{_WITH_MESSAGES},
times AS (
    SELECT DISTINCT shipment_id, last_updated AS silent_since,
        min(last_updated) FILTER (current_status = 'delivered') OVER (PARTITION BY shipment_id) AS delivered_at
    FROM messages WHERE shipment_id IS NOT NULL AND last_updated IS NOT NULL),
gaps AS (
    SELECT *, lead(silent_since) OVER (PARTITION BY shipment_id ORDER BY silent_since) AS resumed_at,
        (SELECT max(received_at) FROM shipment_messages) AS clock
    FROM times)
SELECT shipment_id, silent_since, resumed_at,
    date_diff('microsecond', silent_since, ifnull(resumed_at, clock)) / 3.6e9 AS silent_hours
FROM gaps WHERE ifnull(silent_since < delivered_at, true) AND silent_hours > 48
"""

PICKUP_DELIVERY_MATCHES = f"""
{_WITH_MESSAGES},
milestones AS (
    SELECT DISTINCT shipment_id, current_status, last_updated FROM messages
    WHERE shipment_id IS NOT NULL AND last_updated IS NOT NULL)
SELECT p.shipment_id, p.last_updated AS picked_up_at, d.last_updated AS delivered_at,
    date_diff('microsecond', p.last_updated, d.last_updated) / 3.6e9 AS transit_hours
FROM milestones AS p
LEFT JOIN milestones AS d
  ON d.shipment_id = p.shipment_id AND d.current_status = 'delivered'
 AND d.last_updated BETWEEN p.last_updated AND p.last_updated + INTERVAL 240 HOURS
WHERE p.current_status = 'pending'
"""

VEHICLE_SESSIONS = f"""
{_WITH_MESSAGES},
starts AS (
    SELECT vehicle_id, last_updated AS session_start FROM messages
    WHERE vehicle_id IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY ifnull(
        last_updated > lag(last_updated) OVER (PARTITION BY vehicle_id ORDER BY last_updated) + INTERVAL 4 HOURS, true))
SELECT starts.vehicle_id, session_start, max(last_updated) AS session_end, count(*) AS events,
    count(DISTINCT shipment_id) AS n_shipments, sum(distance_traveled) AS total_distance
FROM messages ASOF JOIN starts ON messages.vehicle_id = starts.vehicle_id AND last_updated >= session_start
GROUP BY ALL
"""

DAILY_ARRIVAL_LAG = f"""
WITH lags AS (
    SELECT *, date_diff('microsecond', last_updated, received_at) / 1e6 AS lag_seconds,
        max(last_updated) OVER (PARTITION BY shipment_id ORDER BY msg_offset) AS newest_so_far
    FROM ({CLEANED_MESSAGES}))
SELECT received_at::DATE AS arrival_day, count(*) AS messages, count(*) - count(last_updated) AS undated,
    count(*) FILTER (lag_seconds > 120) AS late, max(lag_seconds) AS max_lag_seconds,
    count(shipment_id) FILTER (last_updated < newest_so_far) AS out_of_order
FROM lags GROUP BY arrival_day
"""
