"""Reference DuckDB SQL for the load and maintenance queries. Tests compare the Spark results against it."""

from freightloom.events.sql import CLEANED_ARCHIVE, CLEANED_EVENTS, CLEANED_MESSAGES
from freightloom.schema import CUSTOMERS, DELIVERY_STATUS, SHIPMENTS, Table


def _earliest_event_per_key(table: Table) -> str:
    return f"""
    SELECT DISTINCT ON ({table.key}) {", ".join(table.columns)}
    FROM ({CLEANED_EVENTS})
    ORDER BY last_updated, {", ".join(table.value_columns)}"""


def _keyed_metrics(table: Table) -> str:
    return f"""
    SELECT '{table.name}', count(*), count(*) - count(DISTINCT [{table.key}]),
        count(DISTINCT {table.key}) FILTER ({table.key} IN (SELECT {table.key} FROM {table.name}))
    FROM events"""


STORED_SHIPMENTS = "SELECT * FROM shipments"

DEDUPLICATED_CUSTOMERS = _earliest_event_per_key(CUSTOMERS)
NEW_CUSTOMERS = (
    f"SELECT * FROM ({DEDUPLICATED_CUSTOMERS}) ANTI JOIN customers USING (customer_id)"
)
NEW_SHIPMENTS = f"SELECT * FROM ({_earliest_event_per_key(SHIPMENTS)}) ANTI JOIN shipments USING (shipment_id)"

LOAD_METRICS = f"""
WITH events AS ({CLEANED_EVENTS}),
counts (table_name, rows_received, duplicates_in_batch, already_stored) AS (
    {_keyed_metrics(CUSTOMERS)}
    UNION ALL {_keyed_metrics(SHIPMENTS)}
    UNION ALL SELECT 'delivery_status', count(*), 0, 0 FROM events
    UNION ALL SELECT 'shipment_metadata', count(*), 0, 0 FROM events)
SELECT *, rows_received - duplicates_in_batch - already_stored AS rows_written FROM counts
"""

MISSED_STATUS_ROWS = f"""
SELECT {", ".join(DELIVERY_STATUS.columns)} FROM ({CLEANED_ARCHIVE}) WHERE shipment_id IS NOT NULL
EXCEPT SELECT * FROM delivery_status
"""

REPAIRED_CUSTOMERS = f"""
SELECT DISTINCT ON (customer_id) * FROM customers
WHERE customer_id IS NOT NULL
ORDER BY {", ".join(CUSTOMERS.columns)}
"""

REPAIRED_SHIPMENTS = f"""
SELECT DISTINCT ON (shipment_id) * FROM shipments
WHERE shipment_id IS NOT NULL AND customer_id IS NOT NULL
ORDER BY {", ".join(SHIPMENTS.columns)}
"""

MONTHLY_COMPACTION_STATS = """
SELECT date_trunc('month', last_updated)::DATE AS status_month, sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after, count(DISTINCT shipment_id) AS n_shipments, sum(distance_traveled) AS total_distance
FROM (SELECT *, count(*) AS copies FROM delivery_status GROUP BY ALL)
GROUP BY status_month
"""

MERGED_CUSTOMERS = f"""
WITH newest AS (
    SELECT DISTINCT ON (customer_id) {", ".join(CUSTOMERS.columns)}
    FROM ({CLEANED_EVENTS})
    WHERE customer_id IS NOT NULL
    ORDER BY last_updated DESC NULLS LAST, {", ".join(CUSTOMERS.value_columns)})
SELECT *, 'untouched' AS change_kind FROM customers ANTI JOIN newest USING (customer_id)
UNION ALL SELECT *, 'replaced' FROM newest SEMI JOIN customers USING (customer_id)
UNION ALL SELECT *, 'inserted' FROM newest ANTI JOIN customers USING (customer_id)
"""

CUSTOMER_VERSIONS = f"""
WITH statements AS (
    SELECT DISTINCT ON (customer_id, last_updated)
        customer_id, last_updated, struct_pack(email, phone, customer_type, customer_region) AS details
    FROM ({CLEANED_MESSAGES})
    WHERE customer_id IS NOT NULL AND last_updated IS NOT NULL
    ORDER BY msg_offset DESC),
changes AS (
    SELECT * FROM statements
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY last_updated))
SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version_no, details.*,
    last_updated AS valid_from, lead(last_updated) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY last_updated)
"""
