"""Parse payloads against the declared event schema. Malformed payloads never fail the job or get dropped."""

from collections.abc import Collection, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    expr,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from freightloom.functions.payloads import STRICT_JSON, json_kind, payload_text
from freightloom.functions.times import iso_timestamp
from freightloom.schema import EVENT, STRING, TIMESTAMP_NTZ, build_struct

_CHECKSUM_FIELD = "_seal"

# In valid JSON: resume at the previous match, skip punctuation, literals and strings, then capture the next number.
_UP_TO_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'


def decode_payload(messages: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Decode ``payload`` into a string column ``value``, dropping all other columns not listed in ``keep``."""
    return messages.select(payload_text(col("payload")).alias("value"), *keep)


def parse_events(
    messages: DataFrame, fields: Collection[str] | None = None
) -> DataFrame:
    """Replace ``payload`` with the parsed event fields, one output row per input row. Supports streaming.

    A payload that is not a complete JSON object yields null in every field. A type mismatch nulls only
    the affected field, except that a number in a string field is kept as a string. Pass ``fields`` to
    parse only those fields and skip the rest.
    """
    return with_event_fields(messages, fields).drop("payload", "is_object")


def with_event_fields(
    messages: DataFrame, fields: Collection[str] | None = None
) -> DataFrame:
    """Like ``parse_events``, but keep ``payload`` and add ``is_object``, which is false for malformed payloads."""
    selected_fields = [
        field for field in EVENT if fields is None or field.name in fields
    ]
    timestamp_cols = [
        field.name for field in selected_fields if field.dataType == TIMESTAMP_NTZ
    ]
    wire_schema = build_struct(
        **{
            field.name: STRING if field.name in timestamp_cols else field.dataType
            for field in selected_fields
        }
    )

    # Wrap the event in a single-element array. The optimizer neither inspects lambdas nor pushes filters
    # through generators, so the payload is parsed once no matter how often its fields are referenced.
    text = col("_text")
    parsed = transform(
        array(_read(text, wire_schema)),
        lambda parse_result: _event_if_valid_object(parse_result, text),
    )
    events = transform(
        parsed,
        lambda parsed_event: _restore_raw_text_fields(parsed_event, text, wire_schema),
    )
    flagged = transform(events, lambda event: event.withField("is_object", lit(True)))
    return (
        messages.withColumn("_text", payload_text(col("payload")))
        .select("*", inline(flagged))
        .withColumns(
            {
                "is_object": expr("is_object IS TRUE"),
                **{name: iso_timestamp(name) for name in timestamp_cols},
            }
        )
        .drop("_text", _CHECKSUM_FIELD)
    )


def _read(text: Column, wire_schema: StructType) -> Column:
    """Parse ``text`` as the second of three ``values``, with ``complaint`` as the corrupt record column.

    Spark's parser stops after the first value, so it accepts trailing garbage. To detect that in one pass, the text is
    placed between two checksum sentinels, which end up first and third only if it holds exactly one JSON value.
    """
    sentinel = concat(lit(f'{{"{_CHECKSUM_FIELD}":"'), _seal(text), lit('"}'))
    wrapped_json = concat(
        lit('{"values":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    schema = build_struct(
        values=ArrayType(
            StructType([*wire_schema, *build_struct(**{_CHECKSUM_FIELD: STRING})])
        ),
        complaint=STRING,
    )
    return from_json(
        wrapped_json, schema, {**STRICT_JSON, "columnNameOfCorruptRecord": "complaint"}
    )


def _seal(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _event_if_valid_object(parse_result: Column, text: Column) -> Column:
    """Return the event if ``text`` is a single well-formed JSON object, otherwise null.

    Spark flags both syntax errors and type mismatches as corrupt. Reparsing with an empty schema tells them apart.
    """
    start_sentinel, event, end_sentinel = (
        get(parse_result["values"], index) for index in range(3)
    )
    is_single_value = (start_sentinel[_CHECKSUM_FIELD] == _seal(text)) & (
        end_sentinel[_CHECKSUM_FIELD] == start_sentinel[_CHECKSUM_FIELD]
    )
    is_well_formed = (
        parse_result["complaint"].isNull()
        | _read(text, build_struct())["complaint"].isNull()
    )
    return when(is_single_value & is_well_formed, event)


def _restore_raw_text_fields(
    parsed_event: Column, text: Column, wire_schema: StructType
) -> Column:
    """Correct string fields that held non-string values, which Spark returns as JSON text with floats reformatted.

    Such values are rare, so only events that appear to contain one are reparsed: numbers are quoted to preserve their
    formatting, and string fields are read as variants to distinguish strings from booleans, objects and arrays.
    """
    paths = list(_string_field_paths(wire_schema))
    if not paths:
        return parsed_event

    def get_string_fields(event: Column) -> Column:
        return array(
            *[reduce(lambda parent, name: parent[name], path, event) for path in paths]
        )

    def resolve_string(value: Column, variant: Column) -> Column:
        return when(~_looks_like_non_string_json(value), value).when(
            json_kind(variant) == "string", variant.cast("string")
        )

    def rebuild_event(values: Column) -> Column:
        return _replace_struct_fields(
            parsed_event, {path: values[index] for index, path in enumerate(paths)}
        )

    quoted_json = regexp_replace(text, _UP_TO_NEXT_NUMBER, '$1"$2"')
    variants = array(
        from_json(quoted_json, _text_as_variants(wire_schema), STRICT_JSON)
    )
    corrected = transform(
        variants,
        lambda event: zip_with(
            get_string_fields(parsed_event), get_string_fields(event), resolve_string
        ),
    )
    return when(
        exists(get_string_fields(parsed_event), _looks_like_non_string_json),
        transform(corrected, rebuild_event)[0],
    ).otherwise(parsed_event)


def _looks_like_non_string_json(value: Column) -> Column:
    is_float = (
        (value < ":") & value.contains(".") & value.rlike(r"^-?\d+\.\d+(E-?\d+)?\z")
    )
    return (
        value.isin("true", "false")
        | value.startswith("{")
        | value.startswith("[")
        | is_float
    )


def _replace_struct_fields(
    struct: Column, replacements: Mapping[tuple[str, ...], Column]
) -> Column:
    updated = struct
    for name in dict.fromkeys(path[0] for path in replacements):
        nested = {
            path[1:]: value for path, value in replacements.items() if path[0] == name
        }
        updated = updated.withField(
            name,
            (
                nested[()]
                if () in nested
                else _replace_struct_fields(struct[name], nested)
            ),
        )
    return updated


def _text_as_variants(schema: StructType) -> StructType:
    field_types = {field.name: field.dataType for field in schema}
    nested = {
        name: _text_as_variants(data_type)
        for name, data_type in field_types.items()
        if isinstance(data_type, StructType)
    }
    return build_struct(
        **nested,
        **{
            name: VariantType()
            for name, data_type in field_types.items()
            if data_type == STRING
        },
    )


def _string_field_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                (field.name, *path) for path in _string_field_paths(field.dataType)
            )
        elif field.dataType == STRING:
            yield (field.name,)
