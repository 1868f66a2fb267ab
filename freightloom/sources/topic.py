"""Kafka and file-based message topics. Both provide a stream of ``msg_offset``, ``received_at`` and ``payload``."""

import re
import time
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from freightloom.functions.times import as_utc
from freightloom.schema import MESSAGE, LONG, build_struct
from freightloom.sources.files import Folder
from freightloom.sources.folder_table import FolderTable

EARLIEST = "earliest"
LATEST = "latest"

# Batch size for live subscriptions, and Kafka consumer timeouts in milliseconds.
LIVE_BATCH_MESSAGES = 1000
KAFKA_TIMEOUTS = {
    "kafka.session.timeout.ms": "30000",
    "kafka.request.timeout.ms": "40000",
}

# FolderTopic files are sharded across consumers by the last two digits of the file number.
MAX_CONSUMERS = 100

_LANDED_FILE_PATTERN = re.compile(r"part-(\d{15})\.parquet")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    ``starting_offsets`` applies only to the first run; later runs resume from the checkpoint. By default, each batch
    reads all available messages, and the job fails if messages expire before they are read. ``options`` are passed
    to the connector, for example ``minPartitions`` or security settings.

    Offsets from up to ``partitions`` partitions are interleaved into a unique ``msg_offset`` that preserves order
    within each partition. Kafka does not order messages across partitions, so "first message wins" is exact only
    when all messages for a key share a partition. A message from a partition beyond that limit fails the job.
    """

    bootstrap_servers: str
    name: str
    starting_offsets: str = LATEST
    max_messages_per_batch: int | None = None
    fail_on_data_loss: bool = True
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 1024

    def reader_options(self) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            **KAFKA_TIMEOUTS,
        }
        if self.max_messages_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options | dict(self.options)

    def subscribe(self, spark: SparkSession, progress_dir: str) -> DataFrame:
        """Return the message stream. The connector stores its starting offsets in the query's checkpoint."""
        records_df = (
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )
        limit_error = raise_error(
            lit(f"Topic {self.name} has more than {self.partitions} 'partitions'")
        )
        partition = when(
            col("partition") < self.partitions, col("partition")
        ).otherwise(limit_error)
        return records_df.select(
            (col("offset") * self.partitions + partition).alias("msg_offset"),
            as_utc(col("timestamp")).alias("received_at"),
            col("value").alias("payload"),
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Send each row's ``payload`` as an unkeyed message."""
        client_options = {
            key: value
            for key, value in self.reader_options().items()
            if key.startswith("kafka.")
        }
        records_df = messages_df.select(col("payload").cast("binary").alias("value"))
        records_df.write.format("kafka").options(
            **client_options, topic=self.name
        ).mode("append").save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a landing directory of Parquet files, each with at most ``messages_per_file`` rows.

    Files are consumed whole and in arrival order, so the batch limit is enforced by capping the number of files
    per batch. Files hold non-overlapping offset ranges and arrive in offset order, so the limit never affects
    message ordering.

    ``fail_on_data_loss`` only detects files that expire while their batch is running. Spark silently skips files
    deleted earlier, so the directory's retention period must be longer than any outage.
    """

    path: str
    starting_offsets: str = EARLIEST
    max_messages_per_batch: int | None = None
    messages_per_file: int = 1_000_000
    fail_on_data_loss: bool = True

    def __post_init__(self):
        if self.starting_offsets not in (EARLIEST, LATEST):
            raise ValueError(f"starting_offsets must be {EARLIEST!r} or {LATEST!r}")
        if (
            self.max_messages_per_batch is not None
            and self.max_messages_per_batch < self.messages_per_file
        ):
            raise ValueError(
                "max_messages_per_batch must be at least messages_per_file"
            )

    def subscribe(self, spark: SparkSession, progress_dir: str) -> DataFrame:
        """Return the message stream. ``progress_dir`` stores the offset that "latest" resolved to on the first run."""
        return self.subscribe_group(spark, progress_dir, 1)[0]

    def subscribe_group(
        self, spark: SparkSession, progress_dir: str, num_consumers: int
    ) -> list[DataFrame]:
        """Return one stream per consumer in a group. Each file written by ``publish`` goes to exactly one consumer.

        All consumers start at the same offset. The batch limit and message ordering apply per consumer, not across
        the group. Each needs its own checkpoint, and ``num_consumers`` must not change while those are in use.
        """
        if not 1 <= num_consumers <= MAX_CONSUMERS:
            raise ValueError(f"consumers must be from 1 to {MAX_CONSUMERS}")
        Folder(spark, self.path).create()
        reader = spark.readStream.schema(MESSAGE).option(
            "ignoreMissingFiles", not self.fail_on_data_loss
        )
        if self.max_messages_per_batch is not None:
            reader = reader.option(
                "maxFilesPerTrigger",
                self.max_messages_per_batch // self.messages_per_file,
            )
        streams = [
            reader.parquet(self.path, pathGlobFilter=pattern)
            for pattern in _get_consumer_globs(num_consumers)
        ]
        cutoff_offset = (
            self._last_skipped_offset(spark, progress_dir)
            if self.starting_offsets == LATEST
            else None
        )
        return (
            streams
            if cutoff_offset is None
            else [df.filter(col("msg_offset") > cutoff_offset) for df in streams]
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages. They must already have arrival times, and offsets above all previously published ones.

        Files are written in parallel to a hidden staging directory. Spark consumes files by modification time, so
        they are then moved into place one at a time with increasing timestamps. File names also increase, for
        storage systems that assign their own modification times.
        """
        folder = Folder(messages_df.sparkSession, self.path)
        staging_dir = f"_landing-{uuid4().hex}"
        sorted_df = (
            messages_df.select(*MESSAGE.names)
            .repartitionByRange("msg_offset")
            .sortWithinPartitions("msg_offset")
        )
        # Payloads compress about 10x, so small row groups are needed to parallelize parsing across many tasks.
        write_options = {
            "maxRecordsPerFile": self.messages_per_file,
            "parquet.block.size": 4 * 1024 * 1024,
        }
        sorted_df.write.options(**write_options).parquet(folder.new_child(staging_dir))

        staged_files = [
            f
            for f in Folder(messages_df.sparkSession, folder.child(staging_dir)).names()
            if f[:5] == "part-"
        ]
        published_mtimes = [
            int(match[1])
            for match in map(_LANDED_FILE_PATTERN.fullmatch, folder.names())
            if match
        ]
        first_mtime_ms = max([time.time_ns() // 1_000_000, *published_mtimes]) + 1
        for mtime_ms, name in enumerate(
            sorted(staged_files, key=_parse_task_and_file_number), first_mtime_ms
        ):
            folder.move(
                f"{staging_dir}/{name}",
                f"part-{mtime_ms:015d}.parquet",
                modified_at=mtime_ms,
            )
        folder.remove_if_own(staging_dir)

    def _last_skipped_offset(
        self, spark: SparkSession, progress_dir: str
    ) -> int | None:
        offset_table = FolderTable(
            spark, f"{progress_dir}/subscription", build_struct(msg_offset=LONG)
        )
        published_df = spark.read.schema(MESSAGE).parquet(self.path)
        offset_table.append(
            published_df.agg(F.max("msg_offset").alias("msg_offset")), "first-launch"
        )
        return offset_table.read().first().msg_offset


Topic = KafkaTopic | FolderTopic


def live_subscription(
    topic: Topic, batch_limit: int | None = LIVE_BATCH_MESSAGES
) -> Topic:
    """Return a copy of ``topic`` configured to favor freshness over completeness.

    It starts at the latest offset, reads at most ``batch_limit`` messages per batch and tolerates data loss.
    """
    return replace(
        topic,
        starting_offsets=LATEST,
        max_messages_per_batch=batch_limit,
        fail_on_data_loss=False,
    )


def _get_consumer_globs(num_consumers: int) -> list[str | None]:
    """Return a file name glob for each consumer. A single consumer gets ``None`` and reads all files."""
    if num_consumers == 1:
        return [None]
    suffixes = [f"{shard:02d}" for shard in range(MAX_CONSUMERS)]
    return [
        f"*{{{','.join(suffixes[consumer::num_consumers])}}}.parquet"
        for consumer in range(num_consumers)
    ]


def _parse_task_and_file_number(name: str) -> tuple[int, ...]:
    """Parse the task and file numbers from a Spark output file name, ``part-<task>-<job id>-c<file>.<extensions>``."""
    return tuple(map(int, re.match(r"part-(\d+)-[\w-]+-c(\d+)\.", name).groups()))
