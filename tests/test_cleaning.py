from datetime import datetime

from freightloom.events.cleaning import pad_ids, source_fields
from tests.building import make_cleaned_events


def test_ids_are_padded_by_character_count_and_never_truncated(spark):
    expected = {
        "WH7": "WH7xx",
        "WH123": "WH123",
        "WH12345": "WH12345",
        "": "xxxxx",
        " é📦": " é📦xx",
        None: None,
    }
    cleaned_df = make_cleaned_events(
        spark, *[{"warehouse_id": raw_id} for raw_id in expected]
    )
    assert [row.warehouse_id for row in cleaned_df.collect()] == list(expected.values())
    assert pad_ids(cleaned_df).collect() == cleaned_df.collect()


def test_only_true_temperature_flag_maps_to_sensitive(spark):
    rows = make_cleaned_events(
        spark, *[{"temperature_sensitivity": flag} for flag in (True, False, None)]
    ).collect()
    assert [row.temperature_sensitivity for row in rows] == [
        "sensitive",
        "insensitive",
        "insensitive",
    ]


def test_categories_are_lowercased_but_not_trimmed(spark):
    event = {
        "shipment_type": "ÉCONOMY ",
        "delay_reason": "N/A",
        "customer_region": "Velmarra",
    }
    row = make_cleaned_events(spark, event).first()
    assert (row.shipment_type, row.delay_reason, row.customer_region) == (
        "économy ",
        "n/a",
        "Velmarra",
    )


def test_unparseable_dates_become_null(spark):
    row = make_cleaned_events(
        spark, {"order_date": "2025-01-02", "shipment_created_date": "tbd"}
    ).first()
    assert (row.order_date, row.shipment_created_date) == (datetime(2025, 1, 2), None)


def test_empty_event_populates_only_default_values(spark):
    non_null_fields = {
        name: value
        for name, value in make_cleaned_events(spark, {}).first().asDict().items()
        if value is not None
    }
    assert non_null_fields == {
        "delay_reason": "n/a",
        "temperature_sensitivity": "insensitive",
    }


def test_stored_columns_map_to_source_event_fields():
    columns = ["current_country", "current_status", "email", "shipment_height"]
    assert source_fields(columns) == [
        "shipment_dimensions",
        "customer_email",
        "current_status",
        "current_location",
    ]
