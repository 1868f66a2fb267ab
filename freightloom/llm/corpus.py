"""Helpers for reading a corpus and assigning unique document ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    first,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from freightloom.llm.batches import text_or_empty
from freightloom.llm.tables import MaterializedTable, select_join_keys
from freightloom.sources.datasets import table_path
from freightloom.sources.scratch import materialize

FIRST_SURROGATE_ID = 1 << 62
TYPICAL_WORD_BYTES = 6


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def held_out() -> Column:
    """Flag a deterministic 25% of ids as held out from training for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def estimate_word_count(docs: DataFrame) -> int:
    """Estimate the total word count from the text size in bytes. Only used to size partitions."""
    return (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) // TYPICAL_WORD_BYTES


def exclude_documents(docs: DataFrame, excluded_ids: MaterializedTable) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``excluded_ids``, preserving column order."""
    keyed_df = docs.select("doc_id", struct("*").alias("row"))
    return keyed_df.join(
        select_join_keys(excluded_ids, "doc_id"), "doc_id", "left_anti"
    ).select("row.*")


def ensure_unique_ids(docs: DataFrame) -> DataFrame:
    """Make ``doc_id`` unique and non-null without losing any text. Usually ``docs`` is returned unchanged.

    Rows with the same id and text are deduplicated. If different texts share an id, one is chosen deterministically
    to keep it. The others, and texts with a null id, get a surrogate id at or above ``FIRST_SURROGATE_ID``, which
    depends only on the original id and text and sorts after regular ids.
    """
    id_stats = docs.groupBy("doc_id").agg(
        count("*").alias("copies"), F.min(xxhash64(text_or_empty())).alias("owner")
    )
    invalid_ids = id_stats.filter("copies > 1 OR doc_id IS NULL")
    if not invalid_ids.count():
        return docs

    keyed_df = docs.select(
        "doc_id", xxhash64(text_or_empty()).alias("version"), struct("*").alias("row")
    )
    keyed_df = keyed_df.join(materialize(invalid_ids), "doc_id", "left")
    has_valid_id = col("doc_id").isNotNull() & col("owner").isNull()
    surrogate_id = FIRST_SURROGATE_ID + shiftrightunsigned(
        xxhash64("doc_id", "version"), 2
    )
    resolved_id = when(col("version") == col("owner"), col("doc_id")).otherwise(
        surrogate_id
    )
    rekeyed_df = keyed_df.filter(~has_valid_id).select(
        col("row").withField("doc_id", resolved_id).alias("row")
    )
    deduplicated_df = rekeyed_df.groupBy("row.doc_id").agg(first("row").alias("row"))
    return (
        keyed_df.filter(has_valid_id)
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )
