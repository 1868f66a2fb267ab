"""Entry points that run the streaming jobs over the recorded messages in a data directory.

Each function replays ``shipment_messages`` in offset order through a ``FolderTopic``, in several batches with a
restart between them, and returns the job's output. All writes go to scratch directories.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, unhex

from freightloom.config import AVAILABLE_NOW, Settings
from freightloom.functions.payloads import payload_bytes, payload_text
from freightloom.operators.skew import ONE_TASK_ROWS, fits_one_task
from freightloom.operators.stacking import union_all, union_with_source
from freightloom.schema import (
    CUSTOMERS,
    DELIVERY_STATUS,
    SHIPMENT_METADATA,
    SHIPMENTS,
    STORED_TABLES,
    Table,
)
from freightloom.session import shuffle_partitions
from freightloom.sources.datasets import read_table
from freightloom.sources.scratch import scratch_folder
from freightloom.sources.store import create_scratch_store
from freightloom.sources.topic import (
    LIVE_BATCH_MESSAGES,
    FolderTopic,
    live_subscription,
)
from freightloom.streaming import (
    arrival,
    dashboards,
    drill,
    fleet,
    shipment_watch,
    topic_health,
)
from freightloom.streaming.archive import read_archive, start_archive
from freightloom.streaming.ingest import TableLoader, run_ingest
from freightloom.streaming.job import StreamJob, await_all, start_query
from freightloom.streaming.live_report import LiveRevenueReport
from freightloom.streaming.monitor import Monitor
from freightloom.streaming.replay import (
    choose_consumer_count,
    lightweight_checkpoints,
    create_rate_limited_topic,
    replay,
    create_replay_settings,
)


def stream_source(
    spark: SparkSession,
    data_dir: str,
    batch_limit: int | None = LIVE_BATCH_MESSAGES,
    messages_per_file: int | None = None,
    consumers: int | None = None,
) -> DataFrame:
    """Subscribe as a live consumer, publish the recorded messages, and return those that were received.

    The subscription starts at the latest offset, reads at most ``batch_limit`` messages per batch and tolerates missing
    files. Each consumer runs its batches sequentially, so a large backlog is split across a group of ``consumers``, by
    default up to one per core. A bulk replay can also raise the limit or pass ``None`` to produce a few large files
    that tasks write and read in parallel. File size is derived from the limit unless ``messages_per_file`` is given.
    """
    root = scratch_folder(spark, "subscription")
    messages = _read_messages(spark, data_dir)
    path = f"{root}/topic"
    if messages_per_file is not None:
        topic = FolderTopic(path, messages_per_file=messages_per_file)
    elif fits_one_task(batch_limit):
        topic = FolderTopic(path, messages_per_file=batch_limit)
    else:
        topic = (
            FolderTopic(path)
            if batch_limit is None
            else create_rate_limited_topic(spark, path, batch_limit)
        )
    topic = live_subscription(topic, batch_limit)
    streams = topic.subscribe_group(
        spark, root, consumers or choose_consumer_count(messages, batch_limit)
    )
    columns = "msg_offset", "received_at", payload_text(col("payload")).alias("value")
    folders = [root, *(f"{root}/consumer-{index}" for index in range(1, len(streams)))]
    streams_by_folder = {
        folder: stream.select(*columns) for folder, stream in zip(folders, streams)
    }
    topic.publish(messages)
    with lightweight_checkpoints(spark, root):
        await_all(
            start_query(
                df.writeStream.format("parquet").option("path", f"{folder}/inbox"),
                folder,
                AVAILABLE_NOW,
            )
            for folder, df in streams_by_folder.items()
        )
    return union_all(
        spark.read.schema(df.schema).parquet(f"{folder}/inbox")
        for folder, df in streams_by_folder.items()
    )


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every payload and return the archive."""
    settings = create_replay_settings(spark)
    replay(
        _read_messages(spark, data_dir),
        settings.topic,
        lambda: await_all([start_archive(spark, settings)]),
    )
    return read_archive(spark, settings)


def stream_to_silver(
    spark: SparkSession, data_dir: str, batch_limit: int | None = None
) -> DataFrame:
    """Run the full ingest on top of the stored tables and return key counts for the archive and each table.

    ``batch_limit`` is the maximum number of messages per batch. It does not affect the stored data.
    """
    settings = create_replay_settings(spark, base_dir=data_dir, batch_limit=batch_limit)
    replay(
        _read_messages(spark, data_dir),
        settings.topic,
        lambda: run_ingest(spark, settings),
    )
    return _count_keys(spark, settings)


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest into an empty store across an outage, and count rows per shipment to check for loss or duplication."""
    settings = create_replay_settings(spark)
    drill.ingest_with_simulated_outage(_read_messages(spark, data_dir), settings)
    return drill.count_rows_per_shipment(settings.open_store(spark))


def stream_load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``customers`` after appending the first message for each new customer."""
    return _load_one_table(spark, data_dir, CUSTOMERS, base_dir=data_dir).filter(
        "customer_id IS NOT NULL"
    )


def stream_load_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``shipments`` after appending the first message for each new shipment."""
    return _load_one_table(spark, data_dir, SHIPMENTS, base_dir=data_dir).filter(
        "shipment_id IS NOT NULL"
    )


def stream_load_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new ``delivery_status`` table with one row per message."""
    return _load_one_table(spark, data_dir, DELIVERY_STATUS)


def stream_load_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new ``shipment_metadata`` table with one row per message."""
    return _load_one_table(spark, data_dir, SHIPMENT_METADATA)


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly revenue and cost report from the stored tables and update it after each batch."""
    store = create_scratch_store(spark, data_dir)
    report = LiveRevenueReport(store, scratch_folder(spark, "report"))
    report.publish_start()
    loader = TableLoader(
        store,
        scratch_folder(spark, "progress"),
        [SHIPMENTS, SHIPMENT_METADATA],
        report.update,
    )
    _replay_into(loader, data_dir)
    return report.read()


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status and location of each shipment."""
    required_partitions = 1 + _read_messages(spark, data_dir).count() // ONE_TASK_ROWS
    return _run_monitor(
        spark,
        data_dir,
        shipment_watch.LatestStatus,
        min(required_partitions, shuffle_partitions(spark)),
    )


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delay and the first late delivery reported for each shipment."""
    return _run_monitor(spark, data_dir, shipment_watch.DelayAlerts)


def stream_silent_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactivity gaps of more than two days for shipments in transit."""
    return _run_monitor(spark, data_dir, shipment_watch.SilentShipments)


def stream_pickup_to_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup joined to its deliveries, with the elapsed hours."""
    return _run_monitor(spark, data_dir, shipment_watch.PickupToDelivery)


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity sessions of each vehicle."""
    return _run_monitor(spark, data_dir, fleet.VehicleSessions)


def stream_hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour and status, excluding those outside the arrival lag tolerance."""
    return _run_monitor(spark, data_dir, dashboards.HourlyStatusCounts)


def stream_sliding_ontime_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time rate per transport mode over a 24-hour sliding window."""
    return _run_monitor(spark, data_dir, dashboards.SlidingOnTimeRate)


def stream_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and cost by customer region for shipments that are not yet stored."""
    return _run_monitor(
        spark,
        data_dir,
        dashboards.RevenueByRegion,
        create_scratch_store(spark, data_dir),
    )


def stream_delivery_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours to delivery predicted when each scan arrived, alongside the actual hours."""
    return _run_monitor(
        spark, data_dir, arrival.DeliveryEta, create_scratch_store(spark, data_dir)
    )


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages after deduplicating redeliveries."""
    deduplicated = _run_monitor(spark, data_dir, topic_health.MessageDeduplicator)
    return deduplicated.select(
        "msg_offset",
        "received_at",
        payload_bytes(col("payload")).alias("payload_bytes"),
    )


def stream_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics on arrival lag and out-of-order messages."""
    return _run_monitor(spark, data_dir, topic_health.ArrivalLag)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_messages")


def _replay_into(job: StreamJob, data_dir: str) -> None:
    topic = FolderTopic(scratch_folder(job.spark, "topic"))
    replay(_read_messages(job.spark, data_dir), topic, lambda: job.catch_up(topic))


def _run_monitor(
    spark: SparkSession, data_dir: str, kind: type[Monitor], *arguments
) -> DataFrame:
    monitor = kind(spark, scratch_folder(spark, "monitor"), *arguments)
    _replay_into(monitor, data_dir)
    return monitor.result()


def _load_one_table(
    spark: SparkSession, data_dir: str, table: Table, base_dir: str | None = None
) -> DataFrame:
    store = create_scratch_store(spark, base_dir)
    _replay_into(
        TableLoader(store, scratch_folder(spark, "progress"), [table]), data_dir
    )
    return store.read(table.name)


def _count_keys(spark: SparkSession, settings: Settings) -> DataFrame:
    stored_tables = settings.open_store(spark).read_stored_tables()
    # Shuffle SHA-256 digests instead of the payloads, which are 40 times larger.
    keys = {
        "raw_archive": read_archive(spark, settings).select(unhex(sha2("value", 256)))
    } | {
        name: stored_tables[name].select(table.key or "shipment_id")
        for name, table in STORED_TABLES.items()
    }
    count_exprs = ("count(key) AS keyed_rows", "count(DISTINCT key) AS distinct_keys")
    return union_with_source(
        {name: df.toDF("key").selectExpr(*count_exprs) for name, df in keys.items()},
        "table_name",
    )
