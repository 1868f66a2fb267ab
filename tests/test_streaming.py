import json
import re
import threading
from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, timezone
from functools import partial, partialmethod
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from freightloom.config import AVAILABLE_NOW, Settings
from freightloom.events.sql import PAYLOAD_TEXTS, REJECTED_MESSAGES
from freightloom.loading.loads import Batch
from freightloom.operators import joins
from freightloom.schema import CUSTOMERS, SHIPMENT_METADATA, SHIPMENTS
from freightloom.session import run_concurrently, setting
from freightloom.sources.datasets import read_table
from freightloom.sources.folder_table import FolderTable
from freightloom.sources.live_tables import UpsertTable
from freightloom.sources.store import TableStore
from freightloom.sources.topic import LATEST, FolderTopic, KafkaTopic, live_subscription
from freightloom.streaming import (
    dashboards,
    fleet,
    queries,
    shipment_watch,
    sql,
    topic_health,
)
from freightloom.streaming.archive import read_archive, start_archive
from freightloom.streaming.ingest import TableLoader, run_ingest
from freightloom.streaming.job import StreamJob, await_all, start_query
from freightloom.streaming.live_report import LiveRevenueReport
from freightloom.streaming.replay import (
    CHECKPOINT_MANAGER,
    lightweight_checkpoints,
    create_rate_limited_topic,
    split_by_offset_range,
)
from tests.building import timestamp_at, collect_column, make_messages_df
from tests.comparing import assert_same_rows, get_physical_plan, fetch_sql_rows


@pytest.fixture
def settings(tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    return Settings(
        str(tmp_path), topic, load_trigger=AVAILABLE_NOW, archive_trigger=AVAILABLE_NOW
    )


@pytest.fixture
def replay_with_crashes(spark, awkward_dir, settings, monkeypatch):
    """Replays the awkward messages in three parts. During the second, every launch dies after one write.

    So the job restarts from each state in which that batch is partly or wholly written but not recorded.
    The third part takes the joins that are meant for batches too large to broadcast.
    """
    write = FolderTable._write

    def replay(launch: Callable[[], None]) -> None:
        first, second, third = split_by_offset_range(
            read_table(spark, awkward_dir, "shipment_messages"), 3
        )
        settings.topic.publish(first)
        launch()
        settings.topic.publish(second)
        assert 1 <= next(crashes for crashes in range(10) if survives(launch))
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
        settings.topic.publish(third)
        launch()

    def survives(launch: Callable[[], None]) -> bool:
        permit = threading.Semaphore(1)

        def write_once_and_die(*arguments):
            if permit.acquire(blocking=False):
                write(*arguments)
            raise OSError("power cut")

        with monkeypatch.context() as patch:
            patch.setattr(FolderTable, "_write", write_once_and_die)
            try:
                launch()
            except StreamingQueryException as error:
                assert "power cut" in str(error)
                return False
        return True

    return replay


def test_the_ingest_survives_crashes_between_its_writes(
    spark, awkward_dir, settings, replay_with_crashes
):
    settings = replace(settings, base_dir=awkward_dir)
    replay_with_crashes(lambda: run_ingest(spark, settings))
    run_ingest(spark, settings)
    tables = settings.open_store(spark).read_stored_tables()
    assert_same_rows(
        read_archive(spark, settings), fetch_sql_rows(awkward_dir, PAYLOAD_TEXTS)
    )
    assert_same_rows(
        tables["customers"].filter("customer_id IS NOT NULL"),
        fetch_sql_rows(awkward_dir, sql.LOADED_CUSTOMERS),
    )
    assert_same_rows(
        tables["shipments"].filter("shipment_id IS NOT NULL"),
        fetch_sql_rows(awkward_dir, sql.LOADED_SHIPMENTS),
    )
    for name, added in (
        ("delivery_status", sql.LOADED_STATUS_ROWS),
        ("shipment_metadata", sql.LOADED_METADATA_ROWS),
    ):
        assert_same_rows(
            tables[name], fetch_sql_rows(awkward_dir, f"FROM {name} UNION ALL {added}")
        )


SQL_BY_MONITOR = {
    shipment_watch.LatestStatus: sql.TRACKING_TABLE,
    shipment_watch.DelayAlerts: sql.DELAY_ALERTS,
    shipment_watch.SilentShipments: sql.INACTIVITY_GAPS,
    shipment_watch.PickupToDelivery: sql.PICKUP_DELIVERY_MATCHES,
    fleet.VehicleSessions: sql.VEHICLE_SESSIONS,
    dashboards.HourlyStatusCounts: sql.HOURLY_STATUS_COUNTS,
    dashboards.SlidingOnTimeRate: sql.SLIDING_ON_TIME_RATES,
    dashboards.RevenueByRegion: sql.NEW_REVENUE_PER_REGION,
    topic_health.ArrivalLag: sql.DAILY_ARRIVAL_LAG,
    topic_health.MessageDeduplicator: f"FROM shipment_messages SEMI JOIN ({sql.DEDUPLICATED_MESSAGES}) USING (msg_offset)",
}


@pytest.mark.parametrize("kind", SQL_BY_MONITOR)
def test_a_monitor_survives_crashes_between_its_writes(
    spark, awkward_dir, settings, replay_with_crashes, kind
):
    def monitor():
        stores = (
            [TableStore(spark, settings.zone("store"), awkward_dir)]
            if kind.reads_store
            else []
        )
        return kind(spark, settings.zone("monitors"), *stores)

    replay_with_crashes(lambda: monitor().catch_up(settings.topic))
    assert_same_rows(
        monitor().result(), fetch_sql_rows(awkward_dir, SQL_BY_MONITOR[kind])
    )


def test_the_live_report_survives_crashes_between_its_writes(
    spark, awkward_dir, settings, replay_with_crashes
):
    def launch():
        store = TableStore(spark, settings.zone("store"), awkward_dir)
        report = LiveRevenueReport(store, settings.zone("reports"))
        report.publish_start()
        loader = TableLoader(
            store,
            settings.zone("progress"),
            [SHIPMENTS, SHIPMENT_METADATA],
            report.update,
        )
        loader.catch_up(settings.topic)
        return report

    replay_with_crashes(launch)
    assert_same_rows(
        launch().read(), fetch_sql_rows(awkward_dir, sql.REVENUE_AND_COST_AFTER_INGEST)
    )


def test_monitors_stay_exact_while_their_tables_fold_merge_and_clear_up(
    spark, awkward_dir, tmp_path, monkeypatch
):
    """What happens every few hours in a long-running job happens here after every other batch."""
    monkeypatch.setattr(
        FolderTable, "__init__", partialmethod(FolderTable.__init__, merge_every=2)
    )
    monkeypatch.setattr(
        UpsertTable, "__init__", partialmethod(UpsertTable.__init__, fold_every=2)
    )
    topic = FolderTopic(
        str(tmp_path / "topic"), max_messages_per_batch=1000, messages_per_file=1000
    )
    for part in split_by_offset_range(
        read_table(spark, awkward_dir, "shipment_messages"), 5
    ):
        topic.publish(part)

    def run(kind):
        monitor = kind(spark, str(tmp_path / kind.__name__))
        monitor.catch_up(topic)
        assert_same_rows(
            monitor.result(), fetch_sql_rows(awkward_dir, SQL_BY_MONITOR[kind])
        )
        assert list((tmp_path / kind.__name__).glob("*/*-batch4-*"))
        assert not list((tmp_path / kind.__name__).glob("*/*-batch0-*"))

    with_history = (
        shipment_watch.SilentShipments,
        shipment_watch.PickupToDelivery,
        fleet.VehicleSessions,
        topic_health.ArrivalLag,
    )
    run_concurrently(spark, [partial(run, kind) for kind in with_history])


def test_a_failed_load_stops_the_archive_too(spark, settings):
    settings.topic.publish(make_messages_df(spark, [{"shipment_id": "S1"}]))
    Path(settings.zone("store")).write_text("a file where the store's folder should be")
    with pytest.raises(StreamingQueryException):
        run_ingest(
            spark, replace(settings, load_trigger="1 second", archive_trigger="1 hour")
        )
    assert spark.streams.active == []


def test_a_new_checkpoint_is_not_mistaken_for_batches_that_were_loaded_before(
    spark, settings, tmp_path
):
    other = replace(
        settings,
        root=str(tmp_path / "other"),
        topic=FolderTopic(str(tmp_path / "other-topic")),
    )
    for number, deployment in enumerate(
        [settings, replace(other, zones={"store": settings.zone("store")})]
    ):
        deployment.topic.publish(
            make_messages_df(spark, [{"shipment_id": f"S{number}"}])
        )
        run_ingest(spark, deployment)
    assert settings.open_store(spark).read("shipments").count() == 2


def test_an_empty_batch_creates_no_table(spark, settings):
    settings.topic.publish(make_messages_df(spark, []))
    run_ingest(spark, settings)
    assert settings.open_store(spark).names() == []


def test_quarantined_messages_are_archived_but_reach_no_table(
    spark, awkward_dir, settings
):
    sent = read_table(spark, awkward_dir, "shipment_messages")
    settings.topic.publish(sent)
    run_ingest(spark, replace(settings, quarantine=True))
    store = settings.open_store(spark)
    rejected = fetch_sql_rows(
        awkward_dir, f"SELECT msg_offset, reason FROM ({REJECTED_MESSAGES})"
    )
    assert_same_rows(store.read("quarantine").select("msg_offset", "reason"), rejected)
    assert read_archive(spark, settings).count() == sent.count()
    for history in ("delivery_status", "shipment_metadata"):
        assert store.read(history).count() == sent.count() - len(rejected)


def test_an_archive_by_day_can_be_read_whole_or_for_some_days(
    spark, awkward_dir, settings
):
    settings = replace(settings, archive_by_day=True)
    days = (date(2025, 3, 8), date(2025, 3, 9))
    settings.topic.publish(read_table(spark, awkward_dir, "shipment_messages"))
    await_all([start_archive(spark, settings)])
    assert_same_rows(
        read_archive(spark, settings), fetch_sql_rows(awkward_dir, PAYLOAD_TEXTS)
    )
    of_days = (
        f"{PAYLOAD_TEXTS} WHERE received_at::DATE BETWEEN '{days[0]}' AND '{days[1]}'"
    )
    assert_same_rows(
        read_archive(spark, settings, days), fetch_sql_rows(awkward_dir, of_days)
    )
    assert "PartitionFilters: [isnotnull(arrival_day" in get_physical_plan(
        read_archive(spark, settings, days)
    )


class OffsetRecorder(StreamJob):
    def __init__(self, spark, progress_dir):
        super().__init__(spark, progress_dir)
        self.batches = []

    def prepare(self, messages):
        return messages

    def apply(self, batch: Batch):
        self.batches.append(collect_column(batch.rows, "msg_offset"))


def test_a_live_subscription_skips_the_backlog_once_and_keeps_its_batch_limit(
    spark, tmp_path
):
    topic = FolderTopic(
        str(tmp_path / "topic"), LATEST, max_messages_per_batch=4, messages_per_file=2
    )
    recorder = OffsetRecorder(spark, str(tmp_path / "progress"))
    for first_offset in (0, 7, 14):
        topic.publish(make_messages_df(spark, [{}] * 7, first_offset))
        recorder.catch_up(topic)
    assert sum(recorder.batches, []) == list(range(7, 21))
    assert max(map(len, recorder.batches)) <= 4


@pytest.mark.parametrize(
    ("batch_limit", "messages_per_file", "n_files", "n_batches"),
    [(None, None, 1, 1), (3000, 1500, 4, 2)],
)
def test_a_bulk_replay_takes_few_files_and_batches(
    spark, tmp_path, monkeypatch, batch_limit, messages_per_file, n_files, n_batches
):
    sent = spark.range(6000).selectExpr(
        "id AS msg_offset", "localtimestamp() AS received_at", "X'7B7D' AS payload"
    )
    sent.write.parquet(str(tmp_path / "shipment_messages.parquet"))
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path))
    received = queries.stream_source(
        spark, str(tmp_path), batch_limit, messages_per_file
    )
    assert_same_rows(
        received.select("msg_offset", "value"),
        [(offset, "{}") for offset in range(6000)],
    )
    assert len(list(tmp_path.glob("topic/part-*"))) == n_files
    assert len(list(tmp_path.glob("inbox/_spark_metadata/[0-9]*"))) == n_batches


def test_a_long_backlog_is_shared_by_consumers_that_each_keep_the_batch_limit(
    spark, tmp_path, monkeypatch
):
    sent = spark.range(8000).selectExpr(
        "id AS msg_offset", "localtimestamp() AS received_at", "X'7B7D' AS payload"
    )
    sent.write.parquet(str(tmp_path / "shipment_messages.parquet"))
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    received = queries.stream_source(spark, str(tmp_path))
    assert_same_rows(
        received.select("msg_offset", "value"),
        [(offset, "{}") for offset in range(8000)],
    )
    assert len(list(tmp_path.glob("topic/part-*"))) == 8
    batches = list(tmp_path.glob("**/inbox/_spark_metadata/[0-9]*"))
    assert len({batch.parent for batch in batches}) == 2
    for batch in batches:
        files = [
            json.loads(entry)["path"] for entry in batch.read_text().splitlines()[1:]
        ]
        assert sum(pq.read_table(file).num_rows for file in files) == 1000


def test_a_consumer_group_skips_the_backlog_once_and_receives_each_later_message_once(
    spark, tmp_path
):
    topic = FolderTopic(
        str(tmp_path / "topic"), LATEST, max_messages_per_batch=2, messages_per_file=2
    )
    batches = [[], [], []]

    def start(consumer, share):
        writer = share.writeStream.foreachBatch(
            lambda rows, _: batches[consumer].append(collect_column(rows, "msg_offset"))
        )
        return start_query(
            writer, str(tmp_path / f"consumer-{consumer}"), AVAILABLE_NOW
        )

    for first_offset in (0, 7, 14):
        topic.publish(make_messages_df(spark, [{}] * 7, first_offset))
        with lightweight_checkpoints(spark, str(tmp_path)):
            await_all(
                map(start, range(3), topic.subscribe_group(spark, str(tmp_path), 3))
            )
    offsets = [sum(own, []) for own in batches]
    assert sorted(sum(offsets, [])) == list(range(7, 21))
    assert all(own and own == sorted(own) for own in offsets)
    assert max(map(len, sum(batches, []))) == 2


def test_light_checkpoints_leave_the_session_as_it_was(spark, tmp_path):
    with lightweight_checkpoints(spark, str(tmp_path)):
        assert spark.conf.get(CHECKPOINT_MANAGER).endswith(
            "FileSystemBasedCheckpointFileManager"
        )
    assert spark.conf.get(CHECKPOINT_MANAGER, None) is None
    with setting(spark, CHECKPOINT_MANAGER, "example.Manager"), lightweight_checkpoints(
        spark, str(tmp_path)
    ):
        assert spark.conf.get(CHECKPOINT_MANAGER) == "example.Manager"


def test_offsets_rise_from_batch_to_batch_however_the_messages_lay(spark, tmp_path):
    topic = FolderTopic(
        str(tmp_path / "topic"), max_messages_per_batch=6, messages_per_file=2
    )
    for first_offset in (0, 30):
        topic.publish(make_messages_df(spark, [{}] * 30, first_offset).repartition(4))
    recorder = OffsetRecorder(spark, str(tmp_path / "progress"))
    recorder.catch_up(topic)
    assert sum(recorder.batches, []) == list(range(60))
    assert max(map(len, recorder.batches)) <= 6


def test_a_batch_limit_does_not_change_which_message_wins(spark, sample_dir, tmp_path):
    topic = create_rate_limited_topic(spark, str(tmp_path / "topic"), 250)
    store = TableStore(spark, str(tmp_path), sample_dir)
    topic.publish(read_table(spark, sample_dir, "shipment_messages").repartition(4))
    TableLoader(store, str(tmp_path / "progress"), [CUSTOMERS, SHIPMENTS]).catch_up(
        topic
    )
    for table, loaded in (
        (CUSTOMERS, sql.LOADED_CUSTOMERS),
        (SHIPMENTS, sql.LOADED_SHIPMENTS),
    ):
        assert len(store.table(table.name).current_loads()) >= 8
        assert_same_rows(
            store.read(table.name).dropna(subset=table.key),
            fetch_sql_rows(sample_dir, loaded),
        )


def test_a_subscription_goes_on_when_the_files_of_an_unfinished_batch_are_lost(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    recorder = OffsetRecorder(spark, str(tmp_path / "progress"))
    topic.publish(make_messages_df(spark, [{}]))
    with patch.object(recorder, "apply", side_effect=OSError), pytest.raises(
        StreamingQueryException
    ):
        recorder.catch_up(topic)
    (expired,) = (tmp_path / "topic").glob("part-*.parquet")
    expired.unlink()
    topic.publish(make_messages_df(spark, [{}], first_offset=1))
    recorder.catch_up(topic)
    assert recorder.batches == [[1]]


def test_a_kafka_subscription_asks_for_the_live_defaults_and_maps_its_records(spark):
    sent_at = datetime(2025, 3, 9, 2, 30, 0, 1, tzinfo=timezone.utc)
    session = Mock()
    reader = session.readStream.format.return_value
    records = spark.range(3).selectExpr(
        "int(id % 2) AS partition", "5 + id div 2 AS offset"
    )
    reader.options.return_value.load.return_value = records.withColumns(
        {"timestamp": lit(sent_at), "value": lit(b"{}")}
    )
    topic = KafkaTopic(
        "broker.example:9092", "events", options={"minPartitions": "64"}, partitions=2
    )
    received = live_subscription(topic).subscribe(session, "unused")
    assert_same_rows(
        received,
        [(offset, sent_at.replace(tzinfo=None), b"{}") for offset in (10, 11, 12)],
    )
    session.readStream.format.assert_called_once_with("kafka")
    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "events",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
        "failOnDataLoss": "false",
        "kafka.session.timeout.ms": "30000",
        "kafka.request.timeout.ms": "40000",
        "minPartitions": "64",
    }
    with pytest.raises(Exception, match="more than 1 'partitions'"):
        replace(topic, partitions=1).subscribe(session, "unused").collect()


def test_publishing_to_kafka_sends_unkeyed_values_with_the_client_options(spark):
    payloads = Mock()
    KafkaTopic(
        "broker.example:9092", "events", options={"kafka.security.protocol": "SSL"}
    ).publish(payloads)
    (sent,) = payloads.select.call_args.args
    assert make_messages_df(spark, ["{}"]).select(sent).dtypes == [("value", "binary")]
    options = (
        payloads.select.return_value.write.format.return_value.options.call_args.kwargs
    )
    assert (options["topic"], options["kafka.security.protocol"]) == ("events", "SSL")
    assert "subscribe" not in options


def run_monitor_batch(spark, monitor, topic, first_offset, *events):
    topic.publish(make_messages_df(spark, events, first_offset))
    monitor.catch_up(topic)
    return monitor.result()


def test_a_late_event_joins_two_sessions(spark, settings):
    def scan(hours, shipment_id):
        return {
            "vehicle_id": "VEH0001",
            "last_updated": timestamp_at(hours),
            "shipment_id": shipment_id,
        }

    monitor = fleet.VehicleSessions(spark, settings.zone("monitors"))
    assert (
        run_monitor_batch(
            spark,
            monitor,
            settings.topic,
            0,
            scan(1, "A"),
            scan(9, "A"),
            scan(13.001, "B"),
        ).count()
        == 3
    )
    sessions = run_monitor_batch(spark, monitor, settings.topic, 3, scan(5, "C"))
    expected = [
        (timestamp_at(1), timestamp_at(9), 3, 2),
        (timestamp_at(13.001), timestamp_at(13.001), 1, 1),
    ]
    assert_same_rows(
        sessions.select("session_start", "session_end", "events", "n_shipments"),
        expected,
    )


def test_late_events_split_and_cancel_silences(spark, settings):
    def scan(hours, status="In Transit"):
        return {
            "shipment_id": "S1",
            "last_updated": timestamp_at(hours),
            "current_status": status,
        }

    def silences(first_offset, *events):
        return run_monitor_batch(
            spark, monitor, settings.topic, first_offset, *events
        ).select("silent_since", "resumed_at")

    monitor = shipment_watch.SilentShipments(spark, settings.zone("monitors"))
    assert_same_rows(
        silences(0, scan(-300), scan(-100)),
        [(timestamp_at(-300), timestamp_at(-100)), (timestamp_at(-100), None)],
    )
    assert_same_rows(
        silences(2, scan(-252), scan(-52), scan(-4)),
        [(timestamp_at(-252), timestamp_at(-100))],
    )
    assert_same_rows(silences(5, scan(-260, "Delivered")), [])


def test_untimely_messages_are_kept_untouched(spark, settings):
    monitor = dashboards.HourlyStatusCounts(spark, settings.zone("monitors"))
    counts = run_monitor_batch(
        spark,
        monitor,
        settings.topic,
        0,
        {"last_updated": timestamp_at(-24)},
        {"last_updated": timestamp_at(-24)},
        "junk",
    )
    assert_same_rows(counts, [(timestamp_at(-24), None, 1, None)])
    assert collect_column(monitor.untimely_messages(), "payload") == [
        b"junk",
        b'{"last_updated": "2025-06-30T00:00:00"}',
    ]


@pytest.mark.parametrize(
    "kind",
    [shipment_watch.SilentShipments, topic_health.ArrivalLag, fleet.VehicleSessions],
)
def test_a_batch_narrows_the_stored_state_before_any_of_it_is_shuffled(
    spark, settings, monkeypatch, kind
):
    def scan(number):
        return {
            "vehicle_id": "VEH0001",
            "shipment_id": f"S{number}",
            "last_updated": timestamp_at(-20 * number),
        }

    def watched(table, versions):
        seen.append((get_physical_plan(newest(table, versions)), versions.count()))
        return newest(table, versions)

    monitor = kind(spark, settings.zone("monitors"))
    newest = UpsertTable._newest
    seen = []
    run_monitor_batch(spark, monitor, settings.topic, 0, *map(scan, range(100)))
    monkeypatch.setattr(UpsertTable, "_newest", watched)
    settings.topic.publish(make_messages_df(spark, [scan(50)], first_offset=100))
    monitor.catch_up(settings.topic)
    ((plan, shuffled_rows),) = seen
    steps = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert shuffled_rows == 1
    assert steps[0] == "Scan" and steps.index("BroadcastHashJoin") < steps.index(
        "Sort"
    ) < steps.index("Window")


def test_the_pairs_of_a_hot_shipment_are_formed_by_many_tasks(spark, settings):
    scans = [
        {
            "shipment_id": "S1",
            "last_updated": timestamp_at(minute / 60),
            "current_status": "Delivered" if minute % 2 else "Pending",
        }
        for minute in range(2000)
    ]
    matches = run_monitor_batch(
        spark,
        shipment_watch.PickupToDelivery(spark, settings.zone("monitors")),
        settings.topic,
        0,
        *scans,
    )
    assert (
        matches.count()
        == matches.filter("transit_hours > 0").distinct().count()
        == 500_500
    )
    files = Path(settings.zone("monitors"), "matches").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) <= 0.3 * 500_500


def test_new_revenue_counts_even_if_the_ingest_has_stored_the_shipment_first(
    spark, settings
):
    def sale(number, region):
        return {
            "shipment_id": f"S{number}",
            "customer_id": "C1",
            "customer_region": region,
            "revenue_generated": 5.0,
        }

    monitor = dashboards.RevenueByRegion(
        spark, settings.zone("monitors"), settings.open_store(spark)
    )
    monitor.catch_up(settings.topic)
    settings.topic.publish(
        make_messages_df(spark, [sale(1, "North"), sale(2, "South")])
    )
    run_ingest(spark, settings)
    monitor.catch_up(settings.topic)
    assert_same_rows(monitor.result(), [("North", 2, 10.0, None)])
