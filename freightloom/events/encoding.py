"""Serialize typed events as JSON messages for the Kafka topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_json

from freightloom.functions.times import MICROSECOND_TIMESTAMP_OPTIONS
from freightloom.schema import EVENT

DATE_ONLY_FIELDS = ("estimated_delivery_date", "actual_delivery_date")
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", **MICROSECOND_TIMESTAMP_OPTIONS}


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event as a single-line JSON ``payload`` for ``KafkaTopic.publish`` or ``write_payload_lines``.

    Events round-trip through the parser, except that delivery dates are truncated to midnight.
    """
    field_exprs = [
        f"CAST({name} AS DATE) AS {name}" if name in DATE_ONLY_FIELDS else name
        for name in EVENT.names
    ]
    return events.select(
        to_json(expr(f"struct({', '.join(field_exprs)})"), JSON_WRITE_OPTIONS).alias(
            "payload"
        )
    )


def write_payload_lines(payloads: DataFrame, path: str) -> None:
    """Append the payloads to a directory of UTF-8 text files, one message per line."""
    payloads.select("payload").write.mode("append").text(path)


def read_payload_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files as one ``payload`` row per line."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "payload")
