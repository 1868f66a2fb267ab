"""Schema drift detection for message payloads.

The parser silently ignores unknown fields and nulls mistyped ones, so a producer that renames a field or
starts quoting a number loses data without any error. This report makes that visible.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    from_json,
    inline,
    map_entries,
    struct,
    transform,
)

from freightloom.events.parsing import with_event_fields
from freightloom.functions.payloads import STRICT_JSON, json_kind, payload_text
from freightloom.schema import EVENT


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per top-level field name and JSON type, with the first and last offset of each.

    Messages share only a few distinct schemas, so they are pre-aggregated by schema before exploding into fields.
    """
    entries = map_entries(
        from_json(payload_text(col("payload")), "map<string, variant>", STRICT_JSON)
    )
    payload_schema = transform(
        entries,
        lambda entry: struct(
            entry.key.alias("field_name"), json_kind(entry.value).alias("json_kind")
        ),
    )
    schema_counts = (
        with_event_fields(messages, fields=())
        .filter("is_object")
        .select("msg_offset", payload_schema.alias("shape"))
        .groupBy("shape")
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first"),
            F.max("msg_offset").alias("last"),
        )
    )
    return (
        schema_counts.select(
            inline(array_distinct("shape")), "messages", "first", "last"
        )
        .groupBy(
            "field_name",
            "json_kind",
            col("field_name").isin(EVENT.names).alias("declared"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
        )
    )
