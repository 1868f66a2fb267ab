"""Reference DuckDB SQL for the event queries. The tests compare the Spark results against it."""

from pyspark.sql.types import DataType, StructType

from freightloom.schema import (
    CUSTOMERS,
    DELIVERY_STATUS,
    EVENT,
    BOOLEAN,
    DOUBLE,
    SHIPMENT_METADATA,
    SHIPMENTS,
    TIMESTAMP_NTZ,
)

_NUMBER_KINDS = "'BIGINT', 'UBIGINT', 'DOUBLE'"
_ZONE = r"(Z|[+-]\d\d:\d\d)"


def _parse_timestamp_sql(text: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d([T ][\d:.]+)?') THEN try_cast({text} AS TIMESTAMP)
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d[T ][\d:.]+{_ZONE}')
            THEN make_timestamp(epoch_us(try_cast({text} AS TIMESTAMPTZ))) END"""


def _extract_json_field_sql(path: str, data_type: DataType) -> str:
    json_type = f"json_type(document, '{path}')"
    text = f"json_extract_string(document, '{path}')"
    if isinstance(data_type, StructType):
        field_exprs = ", ".join(
            f"'{field.name}': {_extract_json_field_sql(f'{path}.{field.name}', field.dataType)}"
            for field in data_type
        )
        return f"CASE WHEN {json_type} = 'OBJECT' THEN {{{field_exprs}}} END"
    if data_type == DOUBLE:
        return f"CASE WHEN {json_type} IN ({_NUMBER_KINDS}) THEN try_cast({text} AS DOUBLE) END"
    if data_type == BOOLEAN:
        return f"CASE WHEN {json_type} = 'BOOLEAN' THEN {text} = 'true' END"
    return (
        _parse_timestamp_sql(text)
        if data_type == TIMESTAMP_NTZ
        else f"CASE WHEN {json_type} IN ('VARCHAR', {_NUMBER_KINDS}) THEN {text} END"
    )


def _parse_json_sql(source_sql: str) -> str:
    return f"""
    SELECT *, CASE WHEN json_type(try_cast(text AS JSON)) = 'OBJECT' THEN try_cast(text AS JSON) END AS document
    FROM ({source_sql})"""


def _pad_id_sql(column: str, width: int) -> str:
    return f"{column} || repeat('x', {width} - length({column})) AS {column}"


def _clean_events_sql(source_sql: str, *passthrough_cols: str) -> str:
    return f"""
    SELECT {"".join(f"{name}, " for name in passthrough_cols)}
        {_pad_id_sql("shipment_id", 18)}, {_pad_id_sql("order_id", 17)}, {_pad_id_sql("customer_id", 10)},
        lower(shipment_type) AS shipment_type, shipment_weight,
        shipment_dimensions.length AS shipment_length, shipment_dimensions.width AS shipment_width,
        shipment_dimensions.height AS shipment_height,
        e.origin_address.address AS origin_address, e.origin_address.postal_code AS origin_postal_code,
        e.origin_address.country AS origin_country, e.destination_address.address AS destination_address,
        e.destination_address.postal_code AS destination_postal_code,
        e.destination_address.country AS destination_country, lower(priority_level) AS priority_level,
        if(temperature_sensitivity IS TRUE, 'sensitive', 'insensitive') AS temperature_sensitivity,
        lower(transport_mode) AS transport_mode, shipment_cost, revenue_generated, insurance_coverage,
        customer_first_name AS first_name, customer_last_name AS last_name, customer_email AS email,
        customer_phone AS phone, lower(customer_type) AS customer_type, customer_region,
        lower(current_status) AS current_status, last_updated, estimated_delivery_date, actual_delivery_date,
        current_location.address AS current_address, current_location.postal_code AS current_postal_code,
        current_location.country AS current_country, delivery_attempts,
        lower(ifnull(delay_reason, 'n/a')) AS delay_reason, delivery_penalty, distance_traveled,
        {_parse_timestamp_sql("order_date")} AS order_date, {_parse_timestamp_sql("shipment_created_date")} AS shipment_created_date,
        {_pad_id_sql("warehouse_id", 5)}, {_pad_id_sql("delivery_agent_id", 9)}, {_pad_id_sql("vehicle_id", 7)}
    FROM ({source_sql}) AS e"""


_FIELDS = ", ".join(
    f"{_extract_json_field_sql(f'$.{field.name}', field.dataType)} AS {field.name}"
    for field in EVENT
)
_MESSAGE_DOCUMENTS = _parse_json_sql(
    "SELECT *, decode(payload) AS text FROM shipment_messages"
)

PAYLOAD_TEXTS = "SELECT decode(payload) AS value FROM shipment_messages"
PARSED_MESSAGES = f"SELECT msg_offset, {_FIELDS} FROM ({_MESSAGE_DOCUMENTS})"

CLEANED_EVENTS = _clean_events_sql("FROM shipment_events")
CLEANED_MESSAGES = _clean_events_sql(
    f"SELECT msg_offset, received_at, {_FIELDS} FROM ({_MESSAGE_DOCUMENTS})",
    "msg_offset",
    "received_at",
)
CLEANED_ARCHIVE = _clean_events_sql(
    f"SELECT {_FIELDS} FROM ({_parse_json_sql('SELECT payload AS text FROM archived_payloads')})"
)

FLATTENED_EVENTS = """
SELECT shipment_id, order_id, shipment_type, shipment_weight,
    shipment_dimensions.length AS shipment_length, shipment_dimensions.width AS shipment_width,
    shipment_dimensions.height AS shipment_height, priority_level, insurance_coverage, customer_id,
    customer_first_name AS first_name, customer_last_name AS last_name, customer_email AS email,
    customer_phone AS phone, customer_type, customer_region, current_status, last_updated,
    estimated_delivery_date, actual_delivery_date, current_location.address AS current_address,
    current_location.postal_code AS current_postal_code, current_location.country AS current_country,
    delivery_attempts, e.origin_address.address AS origin_address,
    e.origin_address.postal_code AS origin_postal_code, e.origin_address.country AS origin_country,
    e.destination_address.address AS destination_address,
    e.destination_address.postal_code AS destination_postal_code,
    e.destination_address.country AS destination_country, distance_traveled, transport_mode, shipment_cost,
    revenue_generated, delivery_penalty, order_date, shipment_created_date, transit_time, delay_reason,
    warehouse_id, delivery_agent_id, vehicle_id, temperature_sensitivity
FROM shipment_events AS e
"""

PADDED_IDS = f"""
SELECT shipment_id, order_id, customer_id, warehouse_id, delivery_agent_id, vehicle_id FROM ({CLEANED_EVENTS})
"""

LOWER_CASE_CATEGORIES = """
SELECT shipment_id, lower(customer_type) AS customer_type, lower(shipment_type) AS shipment_type,
    lower(priority_level) AS priority_level, lower(transport_mode) AS transport_mode,
    lower(current_status) AS current_status
FROM shipment_events
"""

SENSITIVITY_LABELS = """
SELECT shipment_id, if(temperature_sensitivity IS TRUE, 'sensitive', 'insensitive') AS temperature_sensitivity
FROM shipment_events
"""

DELAY_REASONS = "SELECT shipment_id, lower(ifnull(delay_reason, 'n/a')) AS delay_reason FROM shipment_events"

EVENT_TIMES = f"""
SELECT shipment_id, last_updated, estimated_delivery_date, actual_delivery_date,
    {_parse_timestamp_sql("order_date")} AS order_date, {_parse_timestamp_sql("shipment_created_date")} AS shipment_created_date
FROM shipment_events
"""

CUSTOMER_ROWS = f"SELECT {', '.join(CUSTOMERS.columns)} FROM ({CLEANED_EVENTS})"
SHIPMENT_ROWS = f"SELECT {', '.join(SHIPMENTS.columns)} FROM ({CLEANED_EVENTS})"
STATUS_ROWS = f"SELECT {', '.join(DELIVERY_STATUS.columns)} FROM ({CLEANED_EVENTS})"
METADATA_ROWS = f"SELECT {', '.join(SHIPMENT_METADATA.columns)} FROM ({CLEANED_EVENTS})"

REJECTED_MESSAGES = rf"""
SELECT msg_offset, received_at,
    CASE WHEN regexp_full_match(ifnull(text, ''), '\s*') THEN 'empty'
         WHEN document IS NULL THEN 'malformed'
         WHEN ifnull(shipment_id, '') = '' THEN 'no_shipment_id'
         WHEN ifnull(customer_id, '') = '' THEN 'no_customer_id' END AS reason,
    octet_length(payload) AS payload_bytes
FROM (SELECT *, {_FIELDS} FROM ({_MESSAGE_DOCUMENTS}))
WHERE reason IS NOT NULL
"""

SCHEMA_DRIFT = f"""
SELECT member.key AS field_name,
    CASE WHEN member.type IN ({_NUMBER_KINDS}) THEN 'number'
         WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_kind,
    member.key IN {tuple(EVENT.names)} AS declared,
    count(DISTINCT msg_offset) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM ({_MESSAGE_DOCUMENTS}), json_each(document) AS member
GROUP BY ALL
"""
