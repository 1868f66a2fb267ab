"""Corpus queries with production settings, run on the ``documents`` and ``labels`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, expr, lower, sha2, size

from freightloom.llm import bpe, packing
from freightloom.llm.batches import text_or_empty
from freightloom.llm.compression_rules import apply_rules, fit_bands
from freightloom.llm.corpus import held_out, read_documents, read_labels
from freightloom.llm.exact_dedup import DigestIndex
from freightloom.llm.jaccard_join import similarity_classes
from freightloom.llm.language_id import train_language_model
from freightloom.llm.line_dedup import remove_repeated_lines
from freightloom.llm.quality_classifier import train_quality_model
from freightloom.llm.sharding import assign_shards
from freightloom.llm.similarity import Similarity
from freightloom.llm.substring_dedup import remove_repeated_passages
from freightloom.llm.vocabulary import vocabulary_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
SHARDS = 24
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=3, percent=90)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_documents(spark, data_dir)
    model = train_language_model(docs.filter(~held_out()))
    return model.identify(docs).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted"
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token IDs."""
    pieces = packing.tokenize_into_pieces(
        docs, vocabulary_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return packing.pack(packing.with_checksums(pieces))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence packing plan for all documents."""
    return packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and return each text with its removed spans."""
    return _with_removal_stats(
        remove_repeated_lines(_read_texts(spark, data_dir), report_as="removed_spans")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratios and whether it passes the quality rules.

    Compression thresholds are fitted only on documents that pass the base rules and the loose default thresholds,
    so obvious junk cannot skew them regardless of its volume.
    """
    texts = _read_texts(spark, data_dir)
    rules = fit_bands(apply_rules(texts).filter("kept"))
    return apply_rules(texts, rules).drop("text")


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and return each text with its removed spans."""
    return _with_removal_stats(
        remove_repeated_passages(
            _read_texts(spark, data_dir), report_as="removed_spans"
        )
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return similarity_classes(
        read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality with a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    model = train_quality_model(docs, read_labels(spark, data_dir).filter(~held_out()))
    return model.score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum.

    ``law`` is the balancing strategy, here equal row counts. Changing the shard count requires splitting the Hilbert
    curve again, so ``grown_shard`` cannot be precomputed and is null.
    """
    docs = read_documents(spark, data_dir)
    shards = assign_shards(
        docs, SHARD_DIMENSIONS, SHARDS, "rows", text_crc32=crc32(text_or_empty())
    )
    return shards.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    encoded = bpe.encode(
        _read_texts(spark, data_dir),
        vocabulary_path(BYTE_PAIR_RANKS, tokenizer_dir),
        decode_again=True,
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents into a new digest index and return each one's duplicate group and the document to keep."""
    dedup_results = DigestIndex(spark).admit(read_documents(spark, data_dir))
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _with_removal_stats(docs: DataFrame) -> DataFrame:
    removed_bytes = expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return docs.withColumns(
        {"removed_bytes": removed_bytes, "changed": size("removed_spans") > 0}
    )
