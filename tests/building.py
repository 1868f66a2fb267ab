"""Helpers for building small test inputs. Rows are dicts, and omitted columns default to null."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freightloom.events.cleaning import clean_events
from freightloom.schema import EVENT, MESSAGE
from freightloom.sources.datasets import SCHEMAS

START = datetime(2025, 7, 1)


def timestamp_at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_cleaned_events(spark: SparkSession, *events: dict) -> DataFrame:
    return clean_events(make_df(spark, EVENT, events))


def make_message_rows(
    payloads: Iterable[dict | str | bytes | None], first_offset: int = 0
) -> list[dict]:
    """Build message rows one minute apart. Dict payloads are serialized as JSON, and strings are encoded as UTF-8."""
    return [
        {
            "msg_offset": offset,
            "received_at": timestamp_at(offset / 60),
            "payload": to_payload(payload),
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_messages_df(
    spark: SparkSession,
    payloads: Iterable[dict | str | bytes | None],
    first_offset: int = 0,
) -> DataFrame:
    return make_df(spark, MESSAGE, make_message_rows(payloads, first_offset)).coalesce(
        1
    )


def to_payload(payload: dict | str | bytes | None) -> bytes | None:
    if isinstance(payload, dict):
        payload = json.dumps(payload, default=datetime.isoformat)
    return payload.encode() if isinstance(payload, str) else payload


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write the tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_column(df: DataFrame, name: str) -> list:
    """Collect a column's values into a sorted list, with nulls last."""
    return sorted(
        (row[0] for row in df.select(name).collect()),
        key=lambda value: (value is None, value),
    )


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
