"""Exact deduplication against a persistent digest index.

The index is a Parquet table, bucketed and sorted by digest. Each new batch is reduced to one row per digest and
shuffled into the same buckets. A sort-merge anti-join then finds the new digests, which are appended.
The index is never shuffled regardless of its size, and no text is shuffled to identify duplicates. The index also
needs no sort as long as each bucket is a single file. Every batch adds a file per bucket, so compact it periodically.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from freightloom.llm.corpus import ensure_unique_ids, select_texts, exclude_documents
from freightloom.llm.tables import find_hot_keys, store
from freightloom.operators.joins import salted_join
from freightloom.session import setting, shuffle_partitions
from freightloom.sources.files import Folder
from freightloom.sources.scratch import scratch_folder, short_lived

_LAYOUT_PREFIX = "buckets-"
_AUTO_BUCKETED_SCAN_SETTING = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
_BUCKET_ORDERING_SETTING = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text after removing spaces, tabs and line breaks."""
    return unhex(sha2(regexp_replace(text, r"[\x20\x09-\x0D]", ""), 256))


class DigestIndex:
    """An index mapping the digest of every ingested text to the id of the document kept for it.

    Without a ``path``, the index lasts until the application ends. ``buckets`` defaults to the session's shuffle
    partition count; an existing index keeps its own bucket count. Only one job may write to an index at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        self._spark = spark
        folder = Folder(spark, path or scratch_folder(spark, "digests"))
        existing = [
            name.removeprefix(_LAYOUT_PREFIX)
            for name in folder.names()
            if name.startswith(_LAYOUT_PREFIX)
        ]
        self.buckets = (
            int(existing[0]) if existing else buckets or shuffle_partitions(spark)
        )
        self._files = Folder(spark, folder.child(f"{_LAYOUT_PREFIX}{self.buckets}"))

    def admit(self, docs: DataFrame) -> DataFrame:
        """Ingest a batch and return each document's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

        Texts that differ only in whitespace are duplicates, so null, empty and blank texts form one group. If a text
        is already indexed, the document from the earlier batch is kept. Otherwise the document with the most code
        points is kept, with ties broken by smallest id. ``group_size`` counts the copies in this batch.
        Ingestion is idempotent: rerunning a batch, even after a crash, adds nothing and returns the same result.

        Null and duplicate ids are resolved by ``ensure_unique_ids``, other columns are ignored, and an empty batch
        is a no-op.
        """
        with short_lived(
            self._spark, lambda: self._admit(ensure_unique_ids(docs))
        ) as results:
            return store(results).rows

    def keep_new(self, docs: DataFrame) -> DataFrame:
        """Ingest a batch and return the deduplicated documents with their original columns."""
        docs = ensure_unique_ids(docs)
        with short_lived(self._spark, lambda: self._admit(docs)) as results:
            return exclude_documents(
                docs, store(results.filter("NOT kept").select("doc_id"))
            )

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write a copy to the new folder ``path`` with one sorted file per bucket, optionally changing ``buckets``.

        The copy is staged and only becomes visible as an index once complete. This index is not modified.
        """
        folder = Folder(self._spark, path)
        buckets = buckets or self.buckets
        if folder.exists():
            raise FileExistsError(path)
        staging_folder = Folder(self._spark, folder.child("_draft"))
        with self.as_table() as source, _bucketed_table(
            self._spark, staging_folder, buckets
        ) as target:
            self._spark.table(source).repartition(buckets, "digest").write.insertInto(
                target
            )
        folder.move("_draft", f"{_LAYOUT_PREFIX}{buckets}")
        return DigestIndex(self._spark, path)

    def as_table(self) -> AbstractContextManager[str]:
        """Temporarily register the index as a table and yield its name. Spark only reads bucketing from the catalog."""
        return _bucketed_table(self._spark, self._files, self.buckets)

    def merge_join(self, df: DataFrame, table_name: str, how: str) -> DataFrame:
        """Join ``df`` to the index on ``digest`` using a bucketed sort-merge join."""
        return df.repartition(self.buckets, "digest").join(
            self._spark.table(table_name).hint("merge"), "digest", how
        )

    def _admit(self, docs: DataFrame) -> DataFrame:
        digest = text_digest(col("text")).alias("digest")
        size = length("text").alias("size")
        digests = store(select_texts(docs).select("doc_id", digest, size))
        best_id = F.min(struct(-col("size"), "doc_id"))["doc_id"]
        groups = store(
            digests.rows.groupBy("digest").agg(
                best_id.alias("best_id"), count("*").alias("group_size")
            )
        ).rows
        with self.as_table() as table_name:
            self.merge_join(groups, table_name, "left_anti").select(
                "digest", "best_id"
            ).write.insertInto(table_name)
            canonical_ids = store(
                self.merge_join(groups.drop("best_id"), table_name, "inner")
            ).rows
        results = salted_join(
            digests.rows,
            canonical_ids,
            "digest",
            find_hot_keys(digests, "digest"),
            spread_by="doc_id",
        )
        return results.selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
        )


@contextmanager
def _bucketed_table(spark: SparkSession, files: Folder, buckets: int) -> Iterator[str]:
    name = f"digest_index_{uuid4().hex}"
    files.create()
    location = files.qualified_path().replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT) USING parquet"
        f" CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    try:
        with setting(spark, _AUTO_BUCKETED_SCAN_SETTING, "false"), setting(
            spark, _BUCKET_ORDERING_SETTING, "true"
        ):
            yield name
    finally:
        # The table is external, so dropping it does not delete its files.
        spark.sql(f"DROP TABLE {name}")
