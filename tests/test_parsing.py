import json
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from freightloom.events import queries
from freightloom.events.drift import payload_schema_drift
from freightloom.events.encoding import DATE_ONLY_FIELDS, encode_events
from freightloom.events.parsing import decode_payload, parse_events
from freightloom.events.quarantine import (
    ACCEPTED_SCHEMA,
    REJECTED_SCHEMA,
    quarantine_messages,
)
from freightloom.functions.times import iso_timestamp
from freightloom.schema import (
    EVENT,
    BOOLEAN,
    DOUBLE,
    STRING,
    TIMESTAMP_NTZ,
    build_struct,
)
from freightloom.sources.datasets import read_table
from tests.building import collect_column, make_df, make_messages_df, to_payload
from tests.comparing import assert_same_rows, get_physical_plan

# Synthetic payloads, intentionally malformed.
MALFORMED_PAYLOADS = [
    '{"shipment_id": "S1", "customer_id": "C1"',
    '{"shipment_id": "S1", "shipment_cost": "bad", "origin_address": {"country": "A"}',
    '{"shipment_id": "S1", "origin_address": {"country": tru}, "customer_id": "C1"}',
    '{"shipment_id": "S1", "customer_id": "C1",}',
    '{"shipment_id": "S1", "customer_id": "C1"} junk',
    '{"shipment_id": "S1", "customer_id": "C1"}{"shipment_id": "S2"}',
    '{"shipment_id": "S1", "customer_id": "C1"}, {}',
    '{"shipment_id": "S1", "customer_id": "C1"}]',
    '{"shipment_id": "S1", "customer_id": "C1"}, 0]',
    '{"shipment_id": "S1", "customer_id": "C1"}, {"_seal": "1"}]}',
    '{"shipment_id": "S1", "customer_id": "C1"}], "more": [{}',
    '{}], "values": [{"shipment_id": "S1", "customer_id": "C1"}',
    '{"shipment_id": "S1", "customer_id": "C1", "extra": [{}',
    '{"shipment_id": "S1", "customer_id": "C1", "shipment_cost": NaN}',
    "{'shipment_id': 'S1', 'customer_id': 'C1'}",
    '[{"shipment_id": "S1", "customer_id": "C1"}]',
    '"text"',
    "null",
    b'{"shipment_id": "\xc3',
]
ESCAPED_KEY_PAYLOAD = r'{"shipment\u005fid": true, "customer_id": "true", "origin_address": {"c\u006funtry": [1]}}'
DUPLICATE_KEY_PAYLOAD = '{"shipment_id":"S","customer_id":"C","x":1,"x":2,"shipment_cost":"12","order_id":{"y":1,"y":2}}'
DECIMAL_VALUES_PAYLOAD = (
    r'{"origin_address": {"address": "No. \"7.5\" \\", "postal_code": 2.50, "country": "1.5"},'
    ' "shipment_id": 12345678.5, "customer_id": -0.00010, "order_id": 1e3, "shipment_cost": 12345678.5}'
)


def parse_payloads(spark, payloads):
    return (
        parse_events(make_messages_df(spark, payloads))
        .orderBy("msg_offset")
        .drop("msg_offset", "received_at")
        .collect()
    )


def test_malformed_payload_yields_one_null_row(spark):
    payloads = [*MALFORMED_PAYLOADS, None, "", " \n"]
    assert [set(event) for event in parse_payloads(spark, payloads)] == [{None}] * len(
        payloads
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    mistyped = {
        "shipment_cost": "12.5",
        "shipment_weight": True,
        "temperature_sensitivity": "true",
        "shipment_dimensions": "40x30x20",
        "last_updated": 1751328000,
        "order_id": False,
        "vehicle_id": {"id": "V1"},
        "warehouse_id": ["W1"],
    }
    (event,) = parse_payloads(
        spark,
        [
            {
                **mistyped,
                "shipment_id": 17,
                "origin_address": {"address": [], "postal_code": 3533},
            }
        ],
    )
    assert [event[name] for name in mistyped] == [None] * len(mistyped)
    assert event.shipment_id == "17"
    assert tuple(event.origin_address) == (None, "3533", None)


def test_preserves_strings_resembling_other_json_types(spark):
    strings = {
        "order_id": "true",
        "vehicle_id": '{"vehicle_id": true}',
        "warehouse_id": "[1]",
        "delay_reason": ": f",
    }
    (event,) = parse_payloads(
        spark, [{**strings, "temperature_sensitivity": True, "customer_id": True}]
    )
    assert {name: event[name] for name in strings} == strings
    assert (event.temperature_sensitivity, event.customer_id) == (True, None)


def test_keys_are_case_sensitive_and_allow_json_whitespace_and_escapes(spark):
    (event,) = parse_payloads(
        spark,
        [
            ' \n{ "Order_Id":"O1" ,\t"shipment\\u005fid" : "\\u00e9 " , "extra":[{}] }\r\n'
        ],
    )
    assert (event.shipment_id, event.order_id) == ("é ", None)


def test_unknown_fields_do_not_collide_with_internal_parser_names(spark):
    payload = {
        "_seal": [1],
        "values": 2,
        "complaint": "x",
        "is_object": False,
        "shipment_id": "S1",
    }
    events = parse_payloads(spark, [payload, {**payload, "shipment_cost": "bad"}])
    assert [event.shipment_id for event in events] == ["S1", "S1"]


def test_detects_type_mismatch_for_escaped_key(spark):
    (event,) = parse_payloads(spark, [ESCAPED_KEY_PAYLOAD])
    assert (event.shipment_id, event.customer_id, event.origin_address.country) == (
        None,
        "true",
        None,
    )


def test_ignores_duplicate_unknown_keys_in_payload_with_type_mismatch(spark):
    (event,) = parse_payloads(spark, [DUPLICATE_KEY_PAYLOAD])
    assert (
        event.shipment_id,
        event.customer_id,
        event.shipment_cost,
        event.order_id,
    ) == ("S", "C", None, None)


def test_number_in_string_field_preserves_original_format(spark):
    (event,) = parse_payloads(spark, [DECIMAL_VALUES_PAYLOAD])
    assert (event.shipment_id, event.customer_id, event.order_id) == (
        "12345678.5",
        "-0.00010",
        "1e3",
    )
    assert (tuple(event.origin_address), event.shipment_cost) == (
        ('No. "7.5" \\', "2.50", "1.5"),
        12345678.5,
    )


def test_invalid_bytes_become_replacement_characters(spark):
    # Synthetic payload containing an invalid UTF-8 byte.
    assert collect_column(
        decode_payload(make_messages_df(spark, [b"a\xffb", None])), "value"
    ) == ["a�b", None]


def test_filter_does_not_reparse_payload(spark, sample_dir):
    events_df = parse_events(
        read_table(spark, sample_dir, "shipment_messages"),
        ["shipment_id", "customer_id"],
    )
    filtered_df = events_df.filter("shipment_id > 'A' AND customer_id > 'A'")
    assert (
        get_physical_plan(filtered_df).count("from_json")
        == get_physical_plan(events_df).count("from_json")
        > 0
    )


def test_parses_iso_8601_timestamps_to_utc(spark):
    expected = {
        "2025-07-01": datetime(2025, 7, 1),
        "2025-07-01T10:30": datetime(2025, 7, 1, 10, 30),
        "2025-07-01 10:30:05": datetime(2025, 7, 1, 10, 30, 5),
        "2025-03-09T02:30:00.000001": datetime(2025, 3, 9, 2, 30, 0, 1),
        "2025-07-01T10:30:00Z": datetime(2025, 7, 1, 10, 30),
        "2025-07-01T01:00:00.5+05:30": datetime(2025, 6, 30, 19, 30, 0, 500000),
        "2025-07-01T10:30-0045": datetime(2025, 7, 1, 11, 15),
        "2025-07-01T10:30:00-03": datetime(2025, 7, 1, 13, 30),
    } | dict.fromkeys(
        [
            "",
            "2025",
            "2025-7-1",
            "2025-02-30",
            "01.07.2025",
            " 2025-07-01",
            "2025-07-01\n",
            "2025-07-01T25:00",
            "now",
        ]
    )
    input_df = make_df(
        spark, build_struct(text=STRING), [{"text": text} for text in expected]
    )
    assert dict(input_df.select("text", iso_timestamp("text")).collect()) == expected


def test_every_message_is_accepted_or_quarantined_unmodified(spark, store):
    invalid_cases = [
        *[(payload, "malformed") for payload in MALFORMED_PAYLOADS],
        *[(payload, "empty") for payload in (None, "", " \t\r\n")],
        ({}, "no_shipment_id"),
        ({"shipment_id": "", "customer_id": "C1"}, "no_shipment_id"),
        (ESCAPED_KEY_PAYLOAD, "no_shipment_id"),
        ({"shipment_id": "S1", "customer_id": True}, "no_customer_id"),
    ]
    valid_payloads = [
        {"shipment_id": " ", "customer_id": 5, "shipment_cost": "bad"},
        DUPLICATE_KEY_PAYLOAD,
        DECIMAL_VALUES_PAYLOAD,
    ]
    rejected = store.table("rejected", REJECTED_SCHEMA)
    accepted = store.table("accepted", ACCEPTED_SCHEMA)
    quarantine_messages(
        make_messages_df(
            spark, [payload for payload, _ in invalid_cases] + valid_payloads
        ),
        rejected,
        accepted,
    )
    assert_same_rows(
        rejected.read().select("payload", "reason"),
        [(to_payload(payload), reason) for payload, reason in invalid_cases],
    )
    expected_ids = enumerate(
        [(" ", "5"), ("S", "C"), ("12345678.5", "-0.00010")], len(invalid_cases)
    )
    assert_same_rows(
        accepted.read().select("msg_offset", struct("shipment_id", "customer_id")),
        expected_ids,
    )


def test_schema_drift_counts_message_once_per_field_and_type(spark):
    drift_df = payload_schema_drift(
        make_messages_df(
            spark, ['{"order_id": 1, "order_id": 2.5, "x": null}', "[]", {"x": None}]
        )
    )
    assert_same_rows(
        drift_df, [("order_id", "number", True, 1, 0, 0), ("x", "null", False, 2, 0, 2)]
    )


def get_value_strategy(data_type):
    if isinstance(data_type, StructType):
        return st.fixed_dictionaries(
            {
                field.name: st.none() | get_value_strategy(field.dataType)
                for field in data_type
            }
        )
    return {
        STRING: st.text(max_size=8) | st.sampled_from(["true", "{}", "[", '"']),
        DOUBLE: st.floats(allow_nan=False, allow_infinity=False),
        BOOLEAN: st.booleans(),
        TIMESTAMP_NTZ: st.datetimes(),
    }[data_type]


def truncate_date_fields(events_df):
    return events_df.withColumns(
        {
            name: col(name).cast("date").cast("timestamp_ntz")
            for name in DATE_ONLY_FIELDS
        }
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(get_value_strategy(EVENT), min_size=5, max_size=10))
def test_encode_parse_round_trip(spark, events):
    events_df = make_df(spark, EVENT, events)
    assert (
        parse_events(encode_events(events_df)).collect()
        == truncate_date_fields(events_df).collect()
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_encoded_events_are_valid_json_with_all_fields(spark, request, data):
    data_dir = request.getfixturevalue(data)
    encoded_df = queries.encode_events(spark, data_dir)
    events_df = read_table(spark, data_dir, "shipment_events")
    for message in encoded_df.collect():
        fields = json.loads(message.payload)
        assert list(fields) == EVENT.names
        assert fields["shipment_id"] == message.shipment_id
        last_updated = fields["last_updated"]
        origin = fields["origin_address"]
        assert (
            last_updated and datetime.fromisoformat(last_updated)
        ) == message.last_updated
        assert origin is None or list(origin) == ["address", "postal_code", "country"]
        assert all(
            fields[name] is None or len(fields[name]) == 10 for name in DATE_ONLY_FIELDS
        )
    assert_same_rows(
        parse_events(encoded_df.select("payload")), truncate_date_fields(events_df)
    )
