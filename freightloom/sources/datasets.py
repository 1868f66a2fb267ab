"""Readers for a data directory containing one ``<name>.parquet`` file or directory per table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from freightloom.schema import EVENT, MESSAGE, STORED_TABLES, STRING, build_struct

SCHEMAS = {
    "shipment_messages": MESSAGE,
    "archived_payloads": build_struct(payload=STRING),
    "shipment_events": EVENT,
    **{name: table.schema for name, table in STORED_TABLES.items()},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_stored_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = STORED_TABLES.keys()
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
