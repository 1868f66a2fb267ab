"""Utilities for replaying recorded messages through a streaming job, for reprocessing or testing."""

import math
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from freightloom.config import AVAILABLE_NOW, Settings
from freightloom.session import setting
from freightloom.sources.files import Folder
from freightloom.sources.scratch import scratch_folder
from freightloom.sources.topic import MAX_CONSUMERS, FolderTopic

# Even a small replay includes a restart. A large one is split so that each cached batch fits on a cluster.
MIN_BATCHES = 2
MAX_BATCH_MESSAGES = 500_000_000

_MIN_MESSAGES_PER_FILE = 250
_MIN_BATCHES_PER_CONSUMER = 4

CHECKPOINT_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
_FILESYSTEM_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def create_replay_settings(
    spark: SparkSession,
    base_dir: str | None = None,
    quarantine: bool = False,
    batch_limit: int | None = None,
) -> Settings:
    """Create settings rooted in a new scratch directory, with a ``FolderTopic`` and ``AVAILABLE_NOW`` triggers."""
    root = scratch_folder(spark, "replay")
    return Settings(
        root,
        (
            FolderTopic(f"{root}/topic")
            if batch_limit is None
            else create_rate_limited_topic(spark, f"{root}/topic", batch_limit)
        ),
        base_dir=base_dir,
        load_trigger=AVAILABLE_NOW,
        archive_trigger=AVAILABLE_NOW,
        quarantine=quarantine,
    )


def create_rate_limited_topic(
    spark: SparkSession, path: str, batch_limit: int
) -> FolderTopic:
    """Create a topic with at most ``batch_limit`` messages per batch, split across files for parallel reads."""
    files_per_batch = max(
        1,
        min(
            spark.sparkContext.defaultParallelism, batch_limit // _MIN_MESSAGES_PER_FILE
        ),
    )
    return FolderTopic(
        path,
        max_messages_per_batch=batch_limit,
        messages_per_file=batch_limit // files_per_batch,
    )


def choose_consumer_count(messages: DataFrame, batch_limit: int | None) -> int:
    """Return the number of consumers to use: up to one per core, provided each gets several batches."""
    if batch_limit is None:
        return 1
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(
            cores,
            MAX_CONSUMERS,
            messages.count() // (batch_limit * _MIN_BATCHES_PER_CONSUMER),
        ),
    )


def lightweight_checkpoints(spark: SparkSession, folder: str) -> AbstractContextManager:
    """Return a context manager that reduces commit overhead. Each query needs its own new checkpoint under ``folder``.

    On a mounted file system, Spark by default spawns several processes for every file a batch commits. A plain rename
    is enough when there are no concurrent writers. No-op on other file systems or if a checkpoint manager is already set.
    """
    if spark.conf.get(CHECKPOINT_MANAGER, None) or not Folder(
        spark, folder
    ).qualified_path().startswith("file:"):
        return nullcontext()
    return setting(spark, CHECKPOINT_MANAGER, _FILESYSTEM_CHECKPOINT_MANAGER)


def split_by_offset_range(
    messages: DataFrame, min_parts: int = MIN_BATCHES
) -> list[DataFrame]:
    """Split the messages into contiguous, equal-width offset ranges, which allow data skipping in the scan."""
    count, min_offset, max_offset = messages.select(
        F.count("*"), F.min("msg_offset"), F.max("msg_offset")
    ).first()
    if count == 0:
        return [messages]
    num_chunks = max(min_parts, math.ceil(count / MAX_BATCH_MESSAGES))
    boundaries = sorted(
        {
            min_offset + (max_offset + 1 - min_offset) * i // num_chunks
            for i in range(num_chunks + 1)
        }
    )
    return [
        messages.filter(col("msg_offset").between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def replay(
    messages: DataFrame, topic: FolderTopic, run_job: Callable[[], None]
) -> None:
    """Publish all messages to ``topic`` in offset order, running the job after each chunk.

    Every replay therefore includes a restart, while each chunk is still written and read in parallel.
    """
    for chunk in split_by_offset_range(messages):
        topic.publish(chunk)
        run_job()
