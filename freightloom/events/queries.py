"""Parsing, cleaning and encoding queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from freightloom.events import cleaning, drift, encoding, parsing, quarantine
from freightloom.functions.payloads import payload_bytes
from freightloom.schema import CUSTOMERS, DELIVERY_STATUS, SHIPMENT_METADATA, SHIPMENTS
from freightloom.sources.datasets import read_table
from freightloom.sources.scratch import scratch_folder
from freightloom.sources.store import create_scratch_store


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload to a string."""
    return parsing.decode_payload(read_table(spark, data_dir, "shipment_messages"))


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's offset and event fields. The fields are all null for a malformed payload."""
    return parsing.parse_events(
        read_table(spark, data_dir, "shipment_messages").drop("received_at")
    )


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event's dimension and address structs into top-level columns."""
    return cleaning.flatten_structs(read_table(spark, data_dir, "shipment_events"))


def pad_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's six ids, padded to their stored widths."""
    return cleaning.pad_ids(
        read_table(spark, data_dir, "shipment_events").select(*cleaning.ID_WIDTHS)
    )


def lower_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each event's five categorical columns."""
    events = read_table(spark, data_dir, "shipment_events")
    return cleaning.lower_enums(
        events.select("shipment_id", *cleaning.CATEGORY_COLUMNS)
    )


def label_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each event's temperature sensitivity flag to its stored label."""
    events = read_table(spark, data_dir, "shipment_events")
    return cleaning.label_sensitivity(
        events.select("shipment_id", "temperature_sensitivity")
    )


def default_delay_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each event's delay reason, filling nulls with the default."""
    events = read_table(spark, data_dir, "shipment_events")
    return cleaning.default_delay_reason(events.select("shipment_id", "delay_reason"))


def cast_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's five time columns as timestamps, including the two that arrive as strings."""
    timestamp_cols = (
        "last_updated",
        *encoding.DATE_ONLY_FIELDS,
        *cleaning.DATE_TEXT_COLUMNS,
    )
    return cleaning.cast_timestamps(
        read_table(spark, data_dir, "shipment_events").select(
            "shipment_id", *timestamp_cols
        )
    )


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned event as one wide row with the columns of all four silver tables."""
    columns = cleaning.stored_columns(
        [SHIPMENTS, CUSTOMERS, DELIVERY_STATUS, SHIPMENT_METADATA]
    )
    return cleaning.clean_events(
        read_table(spark, data_dir, "shipment_events")
    ).selectExpr(*columns)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each event onto the ``customers`` schema."""
    return cleaning.project_to_table(
        read_table(spark, data_dir, "shipment_events"), CUSTOMERS
    )


def silver_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each event onto the ``shipments`` schema."""
    return cleaning.project_to_table(
        read_table(spark, data_dir, "shipment_events"), SHIPMENTS
    )


def silver_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each event onto the ``delivery_status`` schema."""
    return cleaning.project_to_table(
        read_table(spark, data_dir, "shipment_events"), DELIVERY_STATUS
    )


def silver_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each event onto the ``shipment_metadata`` schema."""
    return cleaning.project_to_table(
        read_table(spark, data_dir, "shipment_events"), SHIPMENT_METADATA
    )


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events as JSON messages and read each payload back with its shipment id and update time."""
    output_dir = scratch_folder(spark, "outbox")
    encoding.write_payload_lines(
        encoding.encode_events(read_table(spark, data_dir, "shipment_events")),
        output_dir,
    )
    key_cols = ("shipment_id", "last_updated")
    return parsing.with_event_fields(
        encoding.read_payload_lines(spark, output_dir), key_cols
    ).select(*key_cols, "payload")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages to the accepted and quarantine tables, and return the quarantined rows."""
    store = create_scratch_store(spark)
    quarantine_table = store.table("quarantine", quarantine.REJECTED_SCHEMA)
    events_table = store.table("accepted_events", quarantine.ACCEPTED_SCHEMA)
    quarantine.quarantine_messages(
        read_table(spark, data_dir, "shipment_messages"), quarantine_table, events_table
    )
    payload_size = payload_bytes(col("payload")).alias("payload_bytes")
    return quarantine_table.read().select(
        "msg_offset", "received_at", "reason", payload_size
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field names and JSON types observed in the messages."""
    return drift.payload_schema_drift(read_table(spark, data_dir, "shipment_messages"))
