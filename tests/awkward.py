"""Generate a small dataset with a high rate of edge cases.

Values are sampled from short lists to produce duplicate keys, tied timestamps and gaps exactly at the jobs'
thresholds. Keys are skewed: one shipment and one customer account for a third of all rows. All names, addresses
and malformed payloads are synthetic.
"""

import random
from datetime import datetime, timedelta

from pyspark.sql.types import StructType

from freightloom.events.cleaning import ID_WIDTHS
from freightloom.schema import EVENT, BOOLEAN, DOUBLE, STORED_TABLES, TIMESTAMP_NTZ
from tests.building import to_payload

# Daylight saving time starts here in the test session's time zone, so the following hour does not exist.
_DST_TRANSITION = datetime(2025, 3, 9, 2)
_MICROSECOND = timedelta(microseconds=1)

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "A",
    "a",
    "Économy",
    'say "hi"\nthere',
    "true",
    "[x]",
    "～",
    "\U0001f4e6",
]
_CATEGORIES = {
    "current_status": [
        "pending",
        "in transit",
        "delayed",
        "delayed",
        "delivered",
        "Delivered",
        "delivered ",
    ],
    "shipment_type": ["standard", "express", "overnight", "EXPRESS", ""],
    "priority_level": ["low", "high", "High"],
    "transport_mode": ["truck", "air", " Air"],
    "customer_type": ["business", "individual", "Business"],
    "temperature_sensitivity": ["sensitive", "insensitive", "chilled"],
    "delay_reason": ["n/a", "n/a", "N/A", "weather", ""],
}
_DATE_STRINGS = [
    "2024-01-31",
    "2025-01-01T23:30:00-02:00",
    "2025-03-09T02:30:00",
    "2025-02-30",
    "9.3.2025",
    "2025",
    "",
]
_AMOUNTS = [0.0, 0.1, 0.2, 1.005, 2.675, 10.0, 10.0, 99.99, -7.5, 1000.0]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    "null",
    "[]",
    "7",
    "{}",
    "<h1>502</h1>",
    '{"shipment_id": "S1"} and more',
]
_WRONG_TYPE_VALUES = ["12.5", 12, True, [1], {"x": 1}]
_NON_NULL_COLUMNS = {
    "shipments": "temperature_sensitivity",
    "delivery_status": "delay_reason",
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    row_counts = {
        "customers": 60,
        "shipments": 240,
        "delivery_status": 700,
        "shipment_metadata": 700,
    }
    tables = {
        name: _with_duplicates(
            rng,
            [
                _generate_row(rng, STORED_TABLES[name].schema, name)
                for _ in range(row_count)
            ],
        )
        for name, row_count in row_counts.items()
    }
    messages = _generate_messages(rng, 600)
    return tables | {
        "delivery_status": [
            row for row in tables["delivery_status"] if not _is_in_outage(row)
        ],
        "shipment_events": _with_duplicates(
            rng, [{}, *(_generate_row(rng, EVENT) for _ in range(200))]
        ),
        "shipment_messages": rng.sample(messages, len(messages)),
        "archived_payloads": [
            {"payload": row["payload"] and row["payload"].decode()}
            for row in messages[:200]
        ],
    }


def _is_in_outage(row: dict) -> bool:
    return "last_updated" in row and row["last_updated"].day == 14


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _generate_row(
    rng: random.Random, schema: StructType, table: str | None = None
) -> dict:
    return {
        field.name: _generate_value(
            rng, field.name, field.dataType, is_stored=table is not None
        )
        for field in schema
        if rng.random() > 0.1 or field.name == _NON_NULL_COLUMNS.get(table)
    }


def _generate_value(rng: random.Random, name: str, data_type, is_stored: bool):
    if isinstance(data_type, StructType):
        return _generate_row(rng, data_type)
    if data_type == TIMESTAMP_NTZ:
        return _generate_timestamp(rng, name)
    if data_type in (DOUBLE, BOOLEAN):
        return rng.choice(_AMOUNTS if data_type == DOUBLE else [True, False])
    if name in ID_WIDTHS:
        return _generate_id(rng, name, is_stored)
    if name.endswith("_date"):
        return rng.choice(_DATE_STRINGS)
    return rng.choice(
        _CATEGORIES.get(
            name, _EDGE_CASE_STRINGS[-4:] if "country" in name else _EDGE_CASE_STRINGS
        )
    )


def _generate_id(rng: random.Random, name: str, is_stored: bool) -> str:
    """Generate an ID. Raw IDs cover a wider range than stored IDs, and only some are already padded."""
    cardinality = {"shipment_id": 120, "customer_id": 40}.get(name, 5)
    number = (
        0
        if rng.random() < 1 / 3
        else rng.randrange(cardinality if is_stored else 3 * cardinality // 2)
    )
    identifier = rng.choices(
        [f"{name[0].upper()}{number}", f"{name[0]}{number}", ""], [30, 1, 1]
    )[0]
    return (
        identifier.ljust(ID_WIDTHS[name], "x")
        if is_stored or rng.random() < 0.2
        else identifier
    )


def _generate_timestamp(rng: random.Random, name: str) -> datetime:
    if name == "last_updated":
        return (
            _DST_TRANSITION
            + timedelta(hours=4 * rng.randrange(-60, 60))
            + _MICROSECOND * rng.choice([0, 0, 0, 1, -1])
        )
    if "delivery" in name:
        return datetime(2025, 3, 15) + timedelta(hours=12 * rng.randrange(10))
    return datetime(2024, 1, 31, 23, 45) + timedelta(
        days=rng.choice([0, 1, 28, 29, 120, 366, 430, 455, 456, 470])
    )


def _generate_messages(rng: random.Random, count: int) -> list[dict]:
    lags = [
        timedelta(seconds=seconds)
        for seconds in (-86400, -5, 0, 120, 120.5, 86400, 86401, 864000)
    ]
    messages = []
    for _ in range(count):
        event = _generate_row(rng, EVENT)
        received_at = event.get("last_updated", _DST_TRANSITION) + rng.choice(lags)
        if rng.random() < 0.3:
            event[rng.choice([*EVENT.names, "unknown_field"])] = rng.choice(
                [None, *_WRONG_TYPE_VALUES]
            )
        payload = to_payload(event)
        if rng.random() < 0.06:
            payload = to_payload(
                rng.choice([*_MALFORMED_PAYLOADS, payload[:-1], payload[:200]])
            )
        messages.append((received_at, payload))
        if rng.random() < 0.1:
            messages.append((received_at + rng.choice(lags[2:]), payload))
    messages.sort(key=lambda message: message[0])
    return [
        {
            "msg_offset": 2**40 + 3 * index,
            "received_at": received_at,
            "payload": payload,
        }
        for index, (received_at, payload) in enumerate(messages)
    ]
