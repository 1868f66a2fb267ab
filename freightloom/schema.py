"""Schemas for messages, their event payloads and the four stored tables.

All timestamps are ``timestamp_ntz`` values in UTC, so results do not depend on the session time zone.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()
DATE = DateType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


MESSAGE = build_struct(msg_offset=LONG, received_at=TIMESTAMP_NTZ, payload=BinaryType())

ADDRESS = build_struct(address=STRING, postal_code=STRING, country=STRING)

# Event payload schema, with fields in the order producers write them.
EVENT = build_struct(
    shipment_id=STRING,
    order_id=STRING,
    shipment_type=STRING,
    shipment_weight=DOUBLE,
    shipment_dimensions=build_struct(length=DOUBLE, width=DOUBLE, height=DOUBLE),
    priority_level=STRING,
    insurance_coverage=DOUBLE,
    customer_id=STRING,
    customer_first_name=STRING,
    customer_last_name=STRING,
    customer_email=STRING,
    customer_phone=STRING,
    customer_type=STRING,
    customer_region=STRING,
    current_status=STRING,
    last_updated=TIMESTAMP_NTZ,
    estimated_delivery_date=TIMESTAMP_NTZ,
    actual_delivery_date=TIMESTAMP_NTZ,
    current_location=ADDRESS,
    delivery_attempts=DOUBLE,
    origin_address=ADDRESS,
    destination_address=ADDRESS,
    distance_traveled=DOUBLE,
    transport_mode=STRING,
    shipment_cost=DOUBLE,
    revenue_generated=DOUBLE,
    delivery_penalty=DOUBLE,
    order_date=STRING,
    shipment_created_date=STRING,
    transit_time=DOUBLE,
    delay_reason=STRING,
    warehouse_id=STRING,
    delivery_agent_id=STRING,
    vehicle_id=STRING,
    temperature_sensitivity=BOOLEAN,
)


@dataclass(frozen=True)
class Table:
    """A stored table definition. The grain is one row per ``key`` if set, otherwise one row per event."""

    name: str
    schema: StructType
    key: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name != self.key]


CUSTOMERS = Table(
    "customers",
    build_struct(
        customer_id=STRING,
        first_name=STRING,
        last_name=STRING,
        email=STRING,
        phone=STRING,
        customer_type=STRING,
        customer_region=STRING,
    ),
    key="customer_id",
)

SHIPMENTS = Table(
    "shipments",
    build_struct(
        shipment_id=STRING,
        order_id=STRING,
        customer_id=STRING,
        shipment_type=STRING,
        shipment_weight=DOUBLE,
        shipment_length=DOUBLE,
        shipment_width=DOUBLE,
        shipment_height=DOUBLE,
        origin_address=STRING,
        origin_postal_code=STRING,
        origin_country=STRING,
        destination_address=STRING,
        destination_postal_code=STRING,
        destination_country=STRING,
        priority_level=STRING,
        temperature_sensitivity=STRING,
        transport_mode=STRING,
        shipment_cost=DOUBLE,
        revenue_generated=DOUBLE,
        insurance_coverage=DOUBLE,
    ),
    key="shipment_id",
)

DELIVERY_STATUS = Table(
    "delivery_status",
    build_struct(
        shipment_id=STRING,
        current_status=STRING,
        last_updated=TIMESTAMP_NTZ,
        estimated_delivery_date=TIMESTAMP_NTZ,
        actual_delivery_date=TIMESTAMP_NTZ,
        current_address=STRING,
        current_postal_code=STRING,
        current_country=STRING,
        delivery_attempts=DOUBLE,
        delay_reason=STRING,
        delivery_penalty=DOUBLE,
        distance_traveled=DOUBLE,
    ),
)

SHIPMENT_METADATA = Table(
    "shipment_metadata",
    build_struct(
        shipment_id=STRING,
        order_date=TIMESTAMP_NTZ,
        shipment_created_date=TIMESTAMP_NTZ,
        warehouse_id=STRING,
        delivery_agent_id=STRING,
        vehicle_id=STRING,
    ),
)

STORED_TABLES = {
    table.name: table
    for table in (CUSTOMERS, SHIPMENTS, DELIVERY_STATUS, SHIPMENT_METADATA)
}

# Categorical values that the job logic depends on.
PENDING = "pending"
DELAYED = "delayed"
DELIVERED = "delivered"
IN_PROGRESS_STATUSES = (PENDING, "in transit", DELAYED)
NO_DELAY_REASON = "n/a"
SENSITIVE = "sensitive"
INSENSITIVE = "insensitive"
