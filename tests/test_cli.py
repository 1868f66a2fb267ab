import json
from pathlib import Path

import pytest

from freightloom import cli
from freightloom.config import AVAILABLE_NOW, Settings, SettingsError
from freightloom.sources.topic import KafkaTopic
from freightloom.streaming.live_report import LiveRevenueReport
from freightloom.streaming.shipment_watch import DelayAlerts
from tests.building import collect_column, make_messages_df, write_data_dir
from tests.comparing import assert_same_rows

SALE_EVENT = {
    "shipment_id": "S1",
    "customer_id": "C1",
    "transport_mode": "Air",
    "revenue_generated": 5.0,
}


@pytest.fixture
def settings_file(tmp_path):
    config = {
        "root": str(tmp_path),
        "topic": {"kind": "folder", "path": str(tmp_path / "topic")},
        "load_trigger": AVAILABLE_NOW,
        "archive_trigger": AVAILABLE_NOW,
    }
    path = tmp_path / "settings.json"
    path.write_text(json.dumps(config))
    return str(path)


@pytest.fixture
def settings(settings_file):
    return Settings.from_file(settings_file)


@pytest.fixture
def run(spark, settings_file):
    return lambda *args: cli.main(["--settings", settings_file, *args])


def update_settings_file(settings_file, **overrides):
    path = Path(settings_file)
    path.write_text(json.dumps(json.loads(path.read_text()) | overrides))


def write_events_file(data_dir, *events):
    return f"{write_data_dir(data_dir, shipment_events=list(events))}/shipment_events.parquet"


def test_invalid_message_blocks_refresh_until_tables_are_repaired(
    spark, settings, run, capsys
):
    settings.topic.publish(
        make_messages_df(
            spark,
            [
                SALE_EVENT,
                SALE_EVENT,
                {"shipment_id": "S2", "current_status": "Delayed"},
            ],
        )
    )
    assert run("ingest") == 0
    assert run("check") == run("refresh", "historical") == cli.EXIT_CHECKS_FAILED
    assert "shipments.customer_id not_null: 1 failures" in capsys.readouterr().out
    assert settings.open_reports(spark).names() == []

    assert run("repair") == run("check") == run("refresh", "historical") == 0
    assert_same_rows(
        settings.open_reports(spark).read("monthly_revenue_cost"), [(None, 10.0, None)]
    )

    assert run("compact") == run("summarise") == run("monitor", "delay-alerts") == 0
    assert settings.open_store(spark).read("delivery_status").count() == 2
    assert collect_column(
        settings.open_store(spark).read("shipment_summary"), "status_events"
    ) == [1]
    assert (
        DelayAlerts(spark, f"{settings.zone('monitors')}/delay-alerts").result().count()
        == 1
    )

    assert run("analyse", "latest_shipment_status") == 0
    assert collect_column(
        settings.open_reports(spark).read("latest_shipment_status"), "current_status"
    ) == ["delayed", None]

    run(
        "sql",
        "SELECT concat(transport_mode, '=', total_revenue) FROM revenue_vs_cost_by_transport_mode",
    )
    assert "air=5.0" in capsys.readouterr().out


def test_bulk_loads_are_idempotent_per_label_and_files_can_be_merged(
    spark, settings, run, tmp_path, capsys
):
    events_path = write_events_file(tmp_path / "input", SALE_EVENT)
    for label in ("monday", "monday", "tuesday"):
        assert run("load", events_path, "--label", label) == 0
    assert run("merge-files") == 0
    status_table = settings.open_store(spark).table("delivery_status")
    assert (status_table.read().count(), len(status_table.current_paths())) == (2, 1)
    assert "delivery_status/00000001-00000001-v0-monday" in capsys.readouterr().out


def test_send_writes_events_to_folder_as_json_lines(run, tmp_path):
    events_path = write_events_file(tmp_path / "input", SALE_EVENT)
    assert run("send", events_path, "--folder", str(tmp_path / "outbox")) == 0
    (output_file,) = (tmp_path / "outbox").glob("*.txt")
    assert json.loads(output_file.read_text()).items() >= SALE_EVENT.items()


def test_live_report_includes_batches_ingested_before_it_was_enabled(
    spark, settings, settings_file, run
):
    settings.topic.publish(make_messages_df(spark, [SALE_EVENT]))
    run("ingest")
    update_settings_file(settings_file, live_revenue_report=True)
    settings.topic.publish(
        make_messages_df(
            spark, [SALE_EVENT, SALE_EVENT | {"shipment_id": "S2"}], first_offset=1
        )
    )
    run("ingest")
    report = LiveRevenueReport(
        settings.open_store(spark), f"{settings.zone('monitors')}/revenue/monthly"
    )
    assert_same_rows(report.read(), [(None, 15.0, None)])


def test_trained_model_scores_unlabelled_orders(spark, settings, run, tmp_path):
    priced_event = SALE_EVENT | {"order_date": "2025-01-01", "shipment_cost": 20.0}
    unpriced_event = SALE_EVENT | {"order_date": "2025-02-01", "shipment_id": "S2"}
    model_args = ("shipment_cost", "--model", str(tmp_path / "model"))
    assert (
        run(
            "load",
            write_events_file(tmp_path / "input", priced_event, unpriced_event),
            "--label",
            "all",
        )
        == 0
    )
    assert (
        run("train", *model_args)
        == run("score", *model_args, "--since", "2025-02-01")
        == 0
    )
    predictions = settings.open_reports(spark).read("predicted_shipment_cost")
    assert_same_rows(predictions, [("S2".ljust(18, "x"), 20.0)])


def test_audit_uses_configured_value_ranges(
    spark, settings, settings_file, run, tmp_path, capsys
):
    heavy_shipments = [
        SALE_EVENT | {"shipment_id": str(weight), "shipment_weight": weight}
        for weight in (51.0, 900.0, 901.0)
    ]
    update_settings_file(
        settings_file, value_ranges={"shipments": {"shipment_weight": [1, 900]}}
    )
    assert (
        run(
            "load",
            write_events_file(tmp_path / "input", *heavy_shipments),
            "--label",
            "all",
        )
        == run("audit")
        == 0
    )
    assert "lifecycle_violations: 0 findings" in capsys.readouterr().out
    assert collect_column(
        settings.open_reports(spark).read("implausible_values"), "least"
    ) == [901.0]


def test_churn_scores_later_quarter_with_saved_model(spark, settings, run, tmp_path):
    run(
        "load",
        write_events_file(
            tmp_path / "input", SALE_EVENT | {"order_date": "2024-06-01"}
        ),
        "--label",
        "all",
    )
    for quarter in ("2025-01-01", "2025-04-01"):
        assert (
            run("churn", "--model", str(tmp_path / "model"), "--quarter", quarter) == 0
        )
    assert_same_rows(
        settings.open_reports(spark).read("predicted_churn"), [("C1xxxxxxxx", 1, 1.0)]
    )


def test_upsert_updates_existing_customer_but_load_does_not(
    spark, settings, run, tmp_path
):
    for region in ("North", "South"):
        events_path = write_events_file(
            tmp_path / region, SALE_EVENT | {"customer_region": region}
        )
        run("load", events_path, "--label", region)
    assert collect_column(
        settings.open_store(spark).read("customers"), "customer_region"
    ) == ["North"]
    assert run("upsert-customers", events_path) == 0
    assert collect_column(
        settings.open_store(spark).read("customers"), "customer_region"
    ) == ["South"]


def test_backfill_rebuilds_store_from_archive(
    spark, settings, settings_file, run, tmp_path
):
    settings.topic.publish(make_messages_df(spark, [SALE_EVENT, "junk"]))
    assert run("run-all") == 0
    assert len(settings.open_reports(spark).names()) == 23
    update_settings_file(settings_file, zones={"store": str(tmp_path / "new-store")})
    assert run("backfill") == 0
    for name, rebuilt_df in (
        Settings.from_file(settings_file).open_store(spark).read_stored_tables().items()
    ):
        assert_same_rows(rebuilt_df, settings.open_store(spark).read(name))


def test_settings_default_to_live_streaming_and_fail_on_data_loss():
    topic = {
        "kind": "kafka",
        "bootstrap_servers": "broker.example:9092",
        "name": "events",
    }
    settings = Settings.from_dict({"root": "hdfs:///freight", "topic": topic})
    assert settings.topic == KafkaTopic(
        "broker.example:9092", "events", "latest", None, True
    )
    assert (settings.load_trigger, settings.archive_trigger) == ("30 seconds", "1 hour")
    assert settings.zone("archive") == "hdfs:///freight/archive"


@pytest.mark.parametrize(
    "mistake",
    [
        {"load_triger": "1 minute"},
        {"zones": {"stor": "/x"}},
        {"file_format": "csv"},
        {"report_views": "some"},
        {
            "warehouse": {
                "format": "parquet",
                "table_option": "path",
                "report_schema": "/x/gold",
            }
        },
        {"topic": {"kind": "pigeon"}},
        {
            "topic": {
                "kind": "folder",
                "path": "/x",
                "max_messages_per_batch": 5,
                "messages_per_file": 10,
            }
        },
    ],
)
def test_invalid_settings_are_rejected(mistake, tmp_path):
    (tmp_path / "settings.json").write_text(json.dumps({"root": "/x", **mistake}))
    with pytest.raises(SettingsError):
        Settings.from_file(str(tmp_path / "settings.json"))


@pytest.mark.parametrize("command", [("refresh", "historical"), ("run-all",)])
def test_exits_without_publishing_when_store_was_never_loaded(
    spark, settings, run, capsys, command
):
    with pytest.raises(SystemExit) as exc_info:
        run(*command)
    assert exc_info.value.code == 2
    assert "Nothing has been loaded" in capsys.readouterr().err
    assert settings.open_reports(spark).names() == []
