"""The command line. Every command reads a Parquet table of documents and writes to a folder that must be new."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from freightloom.llm import bpe, packing
from freightloom.llm.compression_rules import CompressionRules, apply_rules, fit_bands
from freightloom.llm.exact_dedup import DigestIndex
from freightloom.llm.jaccard_join import drop_near_duplicates
from freightloom.llm.language_id import LanguageModel, Training, train_language_model
from freightloom.llm.line_dedup import remove_repeated_lines
from freightloom.llm.quality_classifier import QualityModel, train_quality_model
from freightloom.llm.sharding import assign_shards, write_shards
from freightloom.llm.similarity import Similarity
from freightloom.llm.substring_dedup import PassageRules, remove_repeated_passages
from freightloom.session import RECOMMENDED_SETTINGS


def train_language(docs: DataFrame, output: str, max_documents: int) -> None:
    """Learn languages from the column lang, and save the model."""
    train_language_model(docs, Training(max_documents=max_documents)).save(
        docs.sparkSession, output
    )


def identify_language(docs: DataFrame, output: str, model: str) -> None:
    """Add each document's language by a saved model."""
    LanguageModel.load(docs.sparkSession, model).identify(docs).write.parquet(output)


def train_quality(docs: DataFrame, output: str, labels: str) -> None:
    """Learn quality from a table of doc_id and quality, and save the model."""
    train_quality_model(docs, docs.sparkSession.read.parquet(labels)).save(
        docs.sparkSession, output
    )


def filter_quality(docs: DataFrame, output: str, model: str) -> None:
    """Keep the documents that a saved model accepts."""
    QualityModel.load(docs.sparkSession, model).keep_accepted(docs).write.parquet(
        output
    )


def rules(docs: DataFrame, output: str, like: str | None) -> None:
    """Add word counts, compression ratios and the verdict of the quality rules."""
    limits = (
        fit_bands(docs.sparkSession.read.parquet(like)) if like else CompressionRules()
    )
    apply_rules(docs, limits).write.parquet(output)


def exact_dedup(
    docs: DataFrame, output: str, index: str | None, compact_into: str | None
) -> None:
    """Keep one document per text. With an index, also drop the texts of earlier runs, and perhaps compact it then."""
    digests = DigestIndex(docs.sparkSession, index)
    digests.keep_new(docs).write.parquet(output)
    if compact_into:
        digests.compacted(compact_into)


def near_dedup(docs: DataFrame, output: str, shingle_words: int, percent: int) -> None:
    """Keep one document per group of near copies."""
    drop_near_duplicates(docs, Similarity(shingle_words, percent)).write.parquet(output)


def line_dedup(docs: DataFrame, output: str, min_lines: int, min_bytes: int) -> None:
    """Cut later copies of runs of lines."""
    remove_repeated_lines(docs, min_lines, min_bytes).write.parquet(output)


def passage_dedup(docs: DataFrame, output: str, min_words: int) -> None:
    """Cut later copies of paragraphs and passages."""
    remove_repeated_passages(docs, PassageRules(min_words)).write.parquet(output)


def encode(docs: DataFrame, output: str, ranks: str) -> None:
    """Add each document's byte-pair token ids."""
    bpe.encode(docs, ranks).write.parquet(output)


def pack(
    docs: DataFrame, output: str, tokenizer: str, end_id: int, capacity: int
) -> None:
    """Write training sequences with their token ids."""
    pieces = packing.tokenize_into_pieces(docs, tokenizer, end_id, capacity)
    packing.assemble_sequences(packing.pack(pieces, capacity)).write.parquet(output)


def shard(docs: DataFrame, output: str, by: Sequence[str], shards: int) -> None:
    """Write the documents in shards of equal size that a filter on the given columns can skip."""
    write_shards(docs, assign_shards(docs, by, shards, "bytes"), output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="freightloom.llm", description="Prepare a text corpus on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        job: Callable[..., None], *paths: str, **numbers: int
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument("documents")
        command.add_argument("output")
        for name in paths:
            command.add_argument(f"--{name}", required=True, metavar="PATH")
        for name, default in numbers.items():
            command.add_argument(
                f"--{name.replace('_', '-')}",
                type=int,
                default=default,
                help=f"default {default}",
            )
        return command

    add(train_language, max_documents=Training.max_documents)
    add(identify_language, "model")
    add(train_quality, "labels")
    add(filter_quality, "model")
    add(rules).add_argument(
        "--like",
        metavar="PATH",
        help="good documents to take the compression limits from",
    )
    exact_command = add(exact_dedup)
    exact_command.add_argument("--index", metavar="PATH")
    exact_command.add_argument(
        "--compact-into",
        metavar="PATH",
        help="a new folder, to be the next run's index",
    )
    add(near_dedup, shingle_words=Similarity.shingle_words, percent=Similarity.percent)
    add(line_dedup, min_lines=1, min_bytes=0)
    add(passage_dedup, min_words=PassageRules.min_words)
    add(encode, "ranks")
    add(pack, "tokenizer", capacity=packing.SEQUENCE_TOKENS).add_argument(
        "--end-id", type=int, required=True
    )
    shard_command = add(shard)
    shard_command.add_argument("--by", nargs="+", required=True, metavar="COLUMN")
    shard_command.add_argument("--shards", type=int, required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    spark = (
        SparkSession.builder.appName(f"freightloom {job.__name__}")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
    job(spark.read.parquet(arguments.pop("documents")), **arguments)
