"""Column expressions for JSON payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    map_from_arrays,
    octet_length,
    schema_of_variant,
    substring_index,
    try_element_at,
)

# By default Spark also accepts single quotes and NaN, which are not valid JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_text(payload: Column) -> Column:
    """Decode a payload as UTF-8. Invalid bytes become U+FFFD instead of failing the job."""
    return make_valid_utf8(payload.cast("string"))


def payload_bytes(payload: Column) -> Column:
    return octet_length(payload).cast("long")


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return text.isNull() | text.rlike(r"(?U)^\s*\z")


def json_kind(value: Column) -> Column:
    """Return the JSON type name of a variant value."""
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    json_types = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "OBJECT": "object",
        "ARRAY": "array",
        "VOID": "null",
    }
    type_map = map_from_arrays(lit(list(json_types)), lit(list(json_types.values())))
    return coalesce(try_element_at(type_map, sql_type), lit("number"))
