"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from freightloom.llm.corpus import FIRST_SURROGATE_ID

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = [
    onset + vowel
    for onset in ("b", "d", "k", "l", "m", "n", "r", "s", "t", "st")
    for vowel in "aeiou"
]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    "row spans score predicted kept size digest item start end length lane offset piece shard slot count "
    "component_id token_ids quality x ticket owner version n_words lang_pred _salt _position a.b"
).split()


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create documents from an ID-to-text mapping or tuples of the leading columns. Omitted columns are null."""
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
        )
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *[lit("mine").alias(name) for name in CLASHING_COLUMNS])


def index_by_doc_id(df: DataFrame, column: str | None = None) -> dict:
    rows = df.collect()
    result = {row.doc_id: row[column] if column else row for row in rows}
    assert len(result) == len(rows)
    return result


def get_surrogate_id_values(by_doc_id: Mapping[int, object]) -> list:
    return [
        value for doc_id, value in by_doc_id.items() if doc_id >= FIRST_SURROGATE_ID
    ]


def read_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


SAMPLE_TEXT = generate_text(1, 80)
VERY_LONG_TEXT = "\n".join(generate_text(seed, 1000) for seed in range(1000, 1800))
NULL_ID_TEXT = generate_text(2, 70)

# IDs 1 to 7, plus one document with a null ID. Document 1 is duplicated, and document 2 has the same text.
EDGE_CASE_ROWS = [
    (1, SAMPLE_TEXT, "xx", "web", len(SAMPLE_TEXT)),
    (1, SAMPLE_TEXT, "xx", "web", len(SAMPLE_TEXT)),
    (2, SAMPLE_TEXT, None, None, None),
    (3, None, "xx", "web", None),
    (4, "", "xx", "books", 0),
    (5, " \t\r\n\x0b\x0c", None, "books", 6),
    (6, VERY_LONG_TEXT, "xx", None, len(VERY_LONG_TEXT)),
    (7, "É\xa0日本 \U0001f4e6\x00", "yy", "web", 7),
    (None, NULL_ID_TEXT, "xx", "web", len(NULL_ID_TEXT)),
]
