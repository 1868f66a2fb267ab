import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from freightloom.llm import bpe, queries, vocabulary
from freightloom.llm.pair_merging import PairRanks, merge_piece, merge_batch
from freightloom.llm.ragged import Ragged
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm import plain
from tests.llm.building import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    create_documents_df,
    read_texts,
)


@pytest.fixture(scope="module")
def ranks_path():
    return vocabulary.vocabulary_path(queries.BYTE_PAIR_RANKS)


@pytest.fixture(scope="module")
def library(ranks_path):
    return plain.load_tiktoken_encoding(ranks_path, bpe.SPLIT_PATTERN)


def test_digests_match_tiktoken_ids_and_source_texts(spark, sample_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = (
        (doc_id, text, library.encode_ordinary(text))
        for doc_id, text in read_texts(sample_dir).items()
    )
    expected = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    digests_df = queries.byte_pair_digests(spark, sample_dir)
    assert get_physical_plan(digests_df).count(
        "encode_texts"
    ) == 1 and "Exchange" not in get_physical_plan(digests_df)
    assert_same_rows(digests_df, expected)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=5),
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
)
def test_merges_leftmost_lowest_rank_pair_first(pieces, merged_tokens):
    ranks = {
        token.encode(): rank for rank, token in enumerate(["a", "b", *merged_tokens])
    }

    def merge_naively(piece):
        parts = [char.encode() for char in piece]
        while pairs := [
            (ranks[a + b], pos)
            for pos, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            _, pos = min(pairs)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [ranks[part] for part in parts]

    batch_ids = (
        merge_batch(Ragged.of_texts(pa.array(pieces)), PairRanks(ranks))
        .to_lists()
        .to_pylist()
    )
    assert (
        batch_ids
        == [merge_piece(piece.encode(), ranks) for piece in pieces]
        == list(map(merge_naively, pieces))
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks_path, library):
    long_word = "".join(random.Random(0).choices("etaoin", k=30_000))
    texts = [
        "it's  I'LL\n\n\n x  ",
        "<|endoftext|>",
        "日本語\xa0\U0001f4e6\x00\x1c\x85",
        "12345 6.7",
        "a" * 20_001,
        long_word,
    ]
    decoded_df = bpe.decode(
        bpe.encode(create_documents_df(spark, enumerate(texts)), ranks_path), ranks_path
    )
    expected = [(library.encode_ordinary(text), text.encode()) for text in texts]
    assert_same_rows(decoded_df.select("token_ids", "decoded"), expected)


def test_letter_and_digit_splitting_matches_tiktoken_across_unicode_versions(
    spark, ranks_path, library
):
    """A contraction is one token after a letter or digit; any other symbol is grouped with the apostrophe."""
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xAC00),
        *range(0x10000, 0x20000, 3),
        *range(0x20000, 0x40000, 97),
    ]
    texts = [
        f"{chr(code_point)}'s  1{chr(code_point)}23 \n" for code_point in code_points
    ]
    actual = index_by_doc_id(
        bpe.encode(create_documents_df(spark, enumerate(texts)), ranks_path),
        "token_ids",
    )
    assert [
        text
        for n, text in enumerate(texts)
        if actual[n] != library.encode_ordinary(text)
    ] == []


def test_round_trips_edge_case_rows_and_handles_empty_input(
    odd_docs, no_docs, ranks_path
):
    encoded_df = bpe.encode(odd_docs, ranks_path, decode_again=True)
    checks_df = encoded_df.selectExpr(
        "doc_id", "string(decoded) = coalesce(text, '')", "size(token_ids) = 0", "row"
    )
    assert_same_rows(
        checks_df,
        [(doc_id, True, not text, "mine") for doc_id, text, *_ in EDGE_CASE_ROWS],
    )
    assert bpe.encode(no_docs, ranks_path).collect() == []


def test_decode_returns_bytes_for_known_ids_and_rejects_unknown_ids(
    spark, ranks_path, library
):
    partial_utf8_id = library.encode_single_token(b"\xe6")
    token_ids_df = spark.createDataFrame(
        [(None,), ([],), ([partial_utf8_id],)], "token_ids array<int>"
    )
    assert_same_rows(
        bpe.decode(token_ids_df, ranks_path).select("decoded"),
        [(b"",), (b"",), (b"\xe6",)],
    )
    with pytest.raises(PythonException):
        bpe.decode(
            spark.createDataFrame([([10**6],)], "token_ids array<int>"), ranks_path
        ).collect()
