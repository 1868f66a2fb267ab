"""The archive of raw message payloads, which can be replayed to rebuild the stored tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from freightloom.config import Settings, SettingsError
from freightloom.events.parsing import decode_payload
from freightloom.schema import DATE, STRING, build_struct
from freightloom.streaming.job import start_query

ARRIVAL_DAY = "arrival_day"


def start_archive(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Start a query that archives each decoded payload exactly once, using Spark's transactional file sink.

    The topic's batch limit is ignored. The query triggers infrequently to produce large files, so a limit
    sized for frequent batches would increase its lag with every trigger.
    """
    progress_dir = f"{settings.zone('progress')}/archive"
    messages_df = replace(
        settings.require_topic(), max_messages_per_batch=None
    ).subscribe(spark, progress_dir)
    if settings.archive_by_day:
        dated_df = messages_df.withColumn(ARRIVAL_DAY, col("received_at").cast("date"))
        writer = decode_payload(dated_df, keep=[ARRIVAL_DAY]).writeStream.partitionBy(
            ARRIVAL_DAY
        )
    else:
        writer = decode_payload(messages_df).writeStream
    archive_writer = writer.format("parquet").option("path", settings.zone("archive"))
    return start_query(archive_writer, progress_dir, settings.archive_trigger)


def read_archive(
    spark: SparkSession, settings: Settings, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Read one ``value`` per archived message, optionally filtered to arrivals in the inclusive ``date_range``."""
    if date_range is None:
        return (
            spark.read.schema(build_struct(value=STRING))
            .parquet(settings.zone("archive"))
            .select("value")
        )
    if not settings.archive_by_day:
        raise SettingsError(
            "Days can be picked only from an archive that is written with 'archive_by_day'"
        )
    archive_df = spark.read.schema(
        build_struct(value=STRING, **{ARRIVAL_DAY: DATE})
    ).parquet(settings.zone("archive"))
    return archive_df.filter(col(ARRIVAL_DAY).between(*date_range)).select("value")
