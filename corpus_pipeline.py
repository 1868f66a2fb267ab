"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the ``documents`` and
``labels`` tables, and processes the full output of the previous stage. All stages except the last preserve the input
columns and, unless documented otherwise, their values.

Every stage treats null text as empty, accepts text of any length and extra columns with any name, and returns an empty
result for empty input. From the second stage onward, duplicate rows count as one document and missing IDs are replaced
with surrogate IDs; see ``freightloom.llm.corpus.ensure_unique_ids``.
"""

import argparse
from collections.abc import Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from freightloom.llm.corpus import read_documents, read_labels
from freightloom.llm.exact_dedup import DigestIndex
from freightloom.llm.jaccard_join import drop_near_duplicates
from freightloom.llm.quality_classifier import train_quality_model
from freightloom.llm.queries import packing_plan
from freightloom.llm.similarity import Similarity
from freightloom.llm.substring_dedup import remove_repeated_passages
from freightloom.session import RECOMMENDED_SETTINGS
from freightloom.sources.files import Folder
from freightloom.sources.scratch import scratch_folder, short_lived

NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=5, percent=80)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``sf_dir``. Keep all if there are no negative labels."""
    return train_quality_model(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    ).keep_accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest ID."""
    return DigestIndex(spark).keep_new(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated passages, update ``n_chars`` and drop documents emptied by the removal."""
    passthrough_columns = struct("*").withField("text", lit("")).alias("row")
    cleaned = remove_repeated_passages(
        docs.select("doc_id", "text", passthrough_columns), report_as="spans"
    )
    is_modified = size("spans") > 0
    row = col("row").withField("doc_id", col("doc_id")).withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, length).otherwise(col("row.n_chars"))
        )
    return (
        cleaned.filter(~is_modified | (col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its sequence, position in the sequence and token ID checksum."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, results_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to Parquet for the next stage to read.

    If ``results_dir`` is set, all outputs are retained there and a rerun resumes after the last completed stage, so it
    must not be reused for a different input. Otherwise, each output is kept in the shared scratch directory only until
    the next one is written.
    """
    output_dir = Folder(spark, results_dir or scratch_folder(spark, "stages"))
    docs = read_documents(spark, sf_dir)
    previous_path = None
    for name, stage in STAGES:
        stage_path = _resolve_stage_path(output_dir, name)
        if not output_dir.contains(stage_path):
            with short_lived(spark, partial(stage, spark, docs, sf_dir)) as result:
                result.write.parquet(output_dir.new_child(stage_path))
        if previous_path and not results_dir:
            output_dir.remove_if_own(previous_path)
        docs = spark.read.parquet(output_dir.child(stage_path))
        previous_path = stage_path
    return docs


def _resolve_stage_path(output_dir: Folder, stage: str) -> str:
    """Return the first ``<stage>-<n>`` directory name that is complete or unused, skipping interrupted attempts."""
    paths = (f"{stage}-{attempt}" for attempt in count())
    return next(
        path
        for path in paths
        if output_dir.contains(f"{path}/_SUCCESS") or not output_dir.contains(path)
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a plan of packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "results_dir",
        help="gets each stage's result; name it again to resume a run that broke off",
    )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
    run(spark, args.data_dir, args.results_dir)


if __name__ == "__main__":
    main()
