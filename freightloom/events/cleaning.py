"""Flatten and clean typed events to match the stored table schemas.

Every step is a projection, so it supports both batch and streaming DataFrames and Spark fuses the steps into
one pass. Each step skips missing target columns and passes other columns through. Whitespace is not trimmed.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower

from freightloom.events.parsing import parse_events
from freightloom.functions.cleaning import (
    delay_reason_or_default,
    pad_id,
    sensitivity_label,
)
from freightloom.functions.times import iso_timestamp
from freightloom.schema import EVENT, Table

# Padded width of each ID column, in characters.
ID_WIDTHS = {
    "shipment_id": 18,
    "order_id": 17,
    "customer_id": 10,
    "warehouse_id": 5,
    "delivery_agent_id": 9,
    "vehicle_id": 7,
}

CATEGORY_COLUMNS = (
    "customer_type",
    "shipment_type",
    "priority_level",
    "transport_mode",
    "current_status",
)
DATE_TEXT_COLUMNS = ("order_date", "shipment_created_date")

# Stored column naming: flattened struct fields get a prefix, and contact fields drop their "customer_" prefix.
STRUCT_PREFIXES = {
    "shipment_dimensions": "shipment_",
    "current_location": "current_",
    "origin_address": "origin_",
    "destination_address": "destination_",
}
CONTACT_FIELDS = (
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "customer_phone",
)


def clean_events(events: DataFrame) -> DataFrame:
    """Apply all cleaning steps, producing one output row per input row."""
    for step in (
        flatten_structs,
        pad_ids,
        lower_enums,
        label_sensitivity,
        default_delay_reason,
        cast_timestamps,
    ):
        events = step(events)
    return events


def project_to_table(events: DataFrame, table: Table) -> DataFrame:
    """Clean typed events and project them to the columns of ``table``, without deduplicating."""
    return clean_events(events.selectExpr(*source_fields(table.columns))).selectExpr(
        *table.columns
    )


def clean_messages(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``payload`` with the given stored ``columns``, parsing only the required source fields."""
    envelope_columns = [name for name in messages.columns if name != "payload"]
    return clean_events(parse_events(messages, source_fields(columns))).selectExpr(
        *envelope_columns, *columns
    )


def stored_columns(tables: Iterable[Table]) -> list[str]:
    """Return the distinct column names across the given tables."""
    return list(dict.fromkeys(name for table in tables for name in table.columns))


def source_fields(columns: Iterable[str]) -> list[str]:
    """Return the event fields needed to derive the given stored columns."""
    requested_columns = set(columns)
    return [
        field
        for field in EVENT.fieldNames()
        if requested_columns & _flattened_column_paths(field).keys()
    ]


def flatten_structs(events: DataFrame) -> DataFrame:
    """Flatten events into top-level columns with their stored names. A null struct yields null columns."""
    paths = {
        name: path
        for field in events.columns
        for name, path in _flattened_column_paths(field).items()
    }
    return events.selectExpr(*[f"{path} AS {name}" for name, path in paths.items()])


def pad_ids(rows: DataFrame) -> DataFrame:
    """Pad each ID to its fixed width. This runs before deduplication, so ``CUST1`` and ``CUST1x`` are the same ID."""
    return _transform_columns(
        rows, ID_WIDTHS, lambda name: pad_id(col(name), ID_WIDTHS[name])
    )


def lower_enums(
    rows: DataFrame, columns: Iterable[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Lowercase the categorical columns. Countries and regions keep their case."""
    return _transform_columns(rows, columns, lower)


def label_sensitivity(rows: DataFrame) -> DataFrame:
    return _transform_columns(
        rows, ["temperature_sensitivity"], lambda name: sensitivity_label(col(name))
    )


def default_delay_reason(rows: DataFrame) -> DataFrame:
    return _transform_columns(
        rows, ["delay_reason"], lambda name: delay_reason_or_default(col(name))
    )


def cast_timestamps(
    rows: DataFrame, columns: Iterable[str] = DATE_TEXT_COLUMNS
) -> DataFrame:
    """Cast date strings to timestamps. Unparseable values become null instead of raising an error."""
    return _transform_columns(rows, columns, iso_timestamp)


def _flattened_column_paths(field: str) -> dict[str, str]:
    """Map each stored column name derived from an event field to its source path."""
    if field in STRUCT_PREFIXES:
        return {
            STRUCT_PREFIXES[field] + subfield: f"{field}.{subfield}"
            for subfield in EVENT[field].dataType.names
        }
    return {
        field.removeprefix("customer_") if field in CONTACT_FIELDS else field: field
    }


def _transform_columns(
    rows: DataFrame, columns: Iterable[str], transform: Callable[[str], Column]
) -> DataFrame:
    existing_columns = set(rows.columns)
    column_exprs = {
        name: transform(name) for name in columns if name in existing_columns
    }
    return rows.withColumns(column_exprs) if column_exprs else rows
