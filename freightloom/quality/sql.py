"""DuckDB reference queries for the exact quality checks. Tests compare the Spark results against them."""

from freightloom.quality.checks import VALUE_RANGES

DUPLICATE_KEYS = """
SELECT table_name, key_value, count(*) AS n_records
FROM (SELECT 'customers' AS table_name, customer_id AS key_value FROM customers
      UNION ALL SELECT 'shipments', shipment_id FROM shipments)
GROUP BY ALL
HAVING count(key_value) > 1
"""

MISSING_IDS = """
SELECT 'shipments' AS table_name, 'shipment_id' AS column_name, shipment_id, order_id, customer_id,
    NULL::VARCHAR AS email
FROM shipments WHERE shipment_id IS NULL
UNION ALL
SELECT 'shipments', 'customer_id', shipment_id, order_id, customer_id, NULL FROM shipments WHERE customer_id IS NULL
UNION ALL
SELECT 'customers', 'customer_id', NULL, NULL, NULL, email FROM customers WHERE customer_id IS NULL
"""

CHECK_FAILURES = f"""
WITH checks (table_name, column_name, check_name) AS (VALUES
    ('customers', 'customer_id', 'unique'), ('customers', 'customer_id', 'not_null'),
    ('shipments', 'shipment_id', 'unique'), ('shipments', 'shipment_id', 'not_null'),
    ('shipments', 'customer_id', 'not_null'))
SELECT *, CASE check_name
    WHEN 'unique' THEN (SELECT count(*) FROM ({DUPLICATE_KEYS}) AS r WHERE r.table_name = checks.table_name)
    ELSE (SELECT count(*) FROM ({MISSING_IDS}) AS m
          WHERE m.table_name = checks.table_name AND m.column_name = checks.column_name) END AS failures
FROM checks
"""

UNKNOWN_CATEGORIES = """
WITH strays (table_name, column_name, found_value) AS (
    SELECT 'customers', 'customer_type', customer_type FROM customers
    WHERE customer_type NOT IN ('business', 'individual')
    UNION ALL SELECT 'shipments', 'shipment_type', shipment_type FROM shipments
    WHERE shipment_type NOT IN ('standard', 'express', 'overnight')
    UNION ALL SELECT 'shipments', 'priority_level', priority_level FROM shipments
    WHERE priority_level NOT IN ('low', 'medium', 'high')
    UNION ALL SELECT 'shipments', 'transport_mode', transport_mode FROM shipments
    WHERE transport_mode NOT IN ('truck', 'air', 'ship')
    UNION ALL SELECT 'shipments', 'temperature_sensitivity', temperature_sensitivity FROM shipments
    WHERE temperature_sensitivity NOT IN ('sensitive', 'insensitive')
    UNION ALL SELECT 'delivery_status', 'current_status', current_status FROM delivery_status
    WHERE current_status NOT IN ('pending', 'in transit', 'delivered', 'delayed')
    UNION ALL SELECT 'delivery_status', 'delay_reason', delay_reason FROM delivery_status
    WHERE delay_reason NOT IN ('weather', 'customs', 'traffic', 'n/a'))
SELECT *, count(*) AS n_records FROM strays GROUP BY ALL
"""

UNRECONCILED_SHIPMENTS = """
WITH booked AS (
    SELECT shipment_id, count(*) AS n,
        bool_or(s.customer_id IS NOT NULL
                AND NOT EXISTS (FROM customers AS c WHERE c.customer_id = s.customer_id)) AS orphan
    FROM shipments AS s GROUP BY shipment_id),
tracked AS (SELECT shipment_id, count(*) AS n FROM delivery_status GROUP BY shipment_id),
handled AS (SELECT shipment_id, count(*) AS n FROM shipment_metadata GROUP BY shipment_id)
SELECT shipment_id, ifnull(booked.n, 0) AS shipment_rows, ifnull(tracked.n, 0) AS status_rows,
    ifnull(handled.n, 0) AS metadata_rows, orphan IS TRUE AS unknown_customer
FROM booked FULL JOIN tracked USING (shipment_id) FULL JOIN handled USING (shipment_id)
WHERE shipment_id IS NOT NULL
  AND (shipment_rows <> 1 OR status_rows = 0 OR status_rows <> metadata_rows OR unknown_customer)
"""

_MEASURES = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', {column}, {low}, {high} FROM {table}"
    for table, ranges in VALUE_RANGES.items()
    for column, (low, high) in ranges.items()
)

OUT_OF_RANGE_VALUES = f"""
SELECT table_name, column_name, if(value < low, 'below', 'above') AS side, count(*) AS n_records,
    min(value) AS "least", max(value) AS "greatest"
FROM ({_MEASURES}) AS measures (table_name, column_name, value, low, high)
WHERE value NOT BETWEEN low AND high GROUP BY ALL
"""

STATUS_HISTORY_GAPS = """
WITH RECURSIVE calendar AS (
    SELECT unnest(generate_series(min(last_updated)::DATE, max(last_updated)::DATE, INTERVAL 1 DAY))::DATE AS status_day
    FROM delivery_status),
days AS MATERIALIZED (
    SELECT status_day, count(last_updated) AS status_rows
    FROM calendar LEFT JOIN delivery_status ON last_updated::DATE = status_day GROUP BY status_day),
weeks (status_day, sound) AS (
    SELECT status_day, []::BIGINT[] FROM days WHERE status_day < (SELECT min(status_day) + 7 FROM days)
    UNION ALL
    SELECT status_day + 7, if(status_rows = 0 OR list_median(sound) >= 5 AND status_rows < list_median(sound) / 2,
                              sound, list_prepend(status_rows, sound)[:4])
    FROM weeks JOIN days USING (status_day))
SELECT status_day, status_rows, list_median(sound) AS expected_rows
FROM weeks JOIN days USING (status_day)
WHERE expected_rows >= 5 AND status_rows < expected_rows / 2
"""

LIFECYCLE_VIOLATIONS = """
WITH scans AS MATERIALIZED (
    SELECT DISTINCT shipment_id, last_updated, current_status, delivery_attempts, actual_delivery_date
    FROM delivery_status WHERE shipment_id IS NOT NULL AND last_updated IS NOT NULL),
broken (shipment_id, last_updated, rule_name) AS (
    SELECT shipment_id, scan.last_updated, unnest([
        if(scan.current_status IN ('pending', 'in transit', 'delayed') AND other.current_status = 'delivered'
           AND other.last_updated < scan.last_updated, 'moved_after_delivery', NULL),
        if(other.last_updated = scan.last_updated AND other.current_status <> scan.current_status,
           'conflicting_status', NULL),
        if(other.last_updated < scan.last_updated AND other.delivery_attempts > scan.delivery_attempts,
           'attempts_fell', NULL)])
    FROM scans AS scan JOIN scans AS other USING (shipment_id)
    UNION
    SELECT shipment_id, last_updated, 'undated_delivery' FROM scans
    WHERE current_status = 'delivered' AND actual_delivery_date IS NULL
    UNION
    SELECT shipment_id, last_updated, 'before_creation' FROM scans
    WHERE last_updated::DATE < (
        SELECT min(shipment_created_date)::DATE FROM shipment_metadata WHERE shipment_id = scans.shipment_id))
SELECT shipment_id, rule_name, count(*) AS bad_scans, min(last_updated) AS first_at, max(last_updated) AS last_at
FROM broken WHERE rule_name IS NOT NULL GROUP BY ALL
"""
