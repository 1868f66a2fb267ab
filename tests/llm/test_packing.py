import math
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from freightloom.llm import packing, queries
from freightloom.llm.ragged import Ragged, mix64
from freightloom.llm.tokenizing import Encoder, WordCache
from freightloom.llm.vocabulary import vocabulary_path
from tests.comparing import assert_same_rows
from tests.llm.building import (
    create_documents_df,
    generate_text,
    get_surrogate_id_values,
    read_texts,
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(
        Path(vocabulary_path(queries.PACKING_TOKENIZER)).read_text(encoding="utf-8")
    )


def get_reference_token_ids(tokenizer_name, texts):
    encodings = Tokenizer.from_file(vocabulary_path(tokenizer_name)).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(texts, encodings)}


def get_sequence_lengths(pieces, capacity):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_packs_all_tokens_contiguously_with_near_optimal_sequence_count(
    spark, sample_dir
):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(chunk),
            zlib.crc32(np.array(chunk, "<u4").tobytes()),
        )
        for doc_id, ids in get_reference_token_ids(
            queries.PACKING_TOKENIZER, read_texts(sample_dir)
        ).items()
        for start in range(0, len(ids), 4096)
        for chunk in [ids[start : start + 4096]]
    ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    sequence_lengths = get_sequence_lengths(pieces, 4096)
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 4096)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 12), max_size=40), st.integers(1, 4))
def test_best_fit_picks_fullest_bin_that_fits_and_closes_fullest_first(
    lengths, max_open_bins
):
    loads, expected_offsets = [], []
    for length in lengths:
        load = max((load for load in loads if load + length <= 12), default=0)
        if load or len(loads) == max_open_bins:
            loads.remove(load or max(loads))
        expected_offsets.append(load)
        loads += [load + length] * (load + length < 12)
    assert [
        offset for _, offset in packing.best_fit(lengths, 12, max_open_bins)
    ] == expected_offsets


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_documents_round_trip_across_many_packing_groups(spark, name):
    texts = {n: generate_text(n, n) for n in range(40)} | {
        40 + n: " ".join(["a"] * n) for n in (30, 31, 32, 63)
    }
    texts |= {
        200: "ΟΔΟΣ It'S e\u0301 \u0301x\xa0y\x1cz  1234",
        201: " <|endoftext|>x\r\n\r\n",
    }
    pieces_df = packing.tokenize_into_pieces(
        create_documents_df(spark, texts), vocabulary_path(name), end_id=1, capacity=32
    )
    packed_df = packing.pack(pieces_df, capacity=32, open_bins=8)
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.orderBy("piece").collect()
    restored_ids = defaultdict(list)
    for piece in packed_rows:
        assert piece.start == len(restored_ids[piece.doc_id]) == 32 * piece.piece
        restored_ids[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored_ids == get_reference_token_ids(name, texts)
    assert sorted(get_sequence_lengths(packed_rows, 32)) == sorted(
        map(len, sequences.values())
    )
    assert_same_rows(
        packing.pack(pieces_df.repartition(5), capacity=32, open_bins=8), packed_rows
    )


def test_full_word_cache_evicts_entries_without_returning_wrong_ids():
    cache = WordCache(largest_id=70_000, n_bytes=2000)
    hashes = mix64(np.arange(300))
    ids = [list(range(69_000 + word, 69_000 + word + word % 12)) for word in range(300)]
    cache.remember(hashes, Ragged.of_lists(ids))
    is_hit, cached_ids = cache.recall(hashes)
    assert 0 < is_hit.sum() < 50
    assert cached_ids.to_lists().to_pylist() == [
        ids[word] for word in np.flatnonzero(is_hit)
    ]


def test_cached_and_separator_like_words_match_reference_tokenizer(encoder):
    for texts in (
        [generate_text(0, 3000), "x" * 500],
        [generate_text(0, 2000), generate_text(1, 50), "x" * 500],
        ["a \x07 b\x07"],
        [""],
    ):
        actual = encoder.encode(pa.array(texts)).to_lists().to_pylist()
        expected = get_reference_token_ids(
            queries.PACKING_TOKENIZER, dict(enumerate(texts))
        )
        assert [[*ids, 1] for ids in actual] == list(expected.values())


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.integers())
def test_per_word_encoding_matches_reference_tokenizer(encoder, seed):
    rng = random.Random(seed)
    fragments = [*"aJstİéß1 .,'!<|\n\xa0\x1c\u030c\u0338", "ll", "<|endoftext|>"]
    texts = {n: "".join(rng.choices(fragments, k=n % 20)) for n in range(2000)}
    actual = encoder.encode(pa.array(texts.values())).to_lists().to_pylist()
    assert [[*ids, 1] for ids in actual] == list(
        get_reference_token_ids(queries.PACKING_TOKENIZER, texts).values()
    )


def test_packs_each_edge_case_row_once_and_handles_empty_input(odd_docs, no_docs):
    pieces = queries.packing_plan(odd_docs).orderBy("piece").collect()
    lengths = defaultdict(list)
    for piece in pieces:
        lengths[piece.doc_id].append(piece.length)
    get_sequence_lengths(pieces, 4096)
    assert lengths[1] == lengths[2] and lengths[3] == lengths[4] == lengths[5] == [1]
    assert len(lengths[6]) > 200 and set(lengths[6][:-1]) == {4096}
    assert len(lengths) == 8 and len(get_surrogate_id_values(lengths)) == 1
    assert queries.packing_plan(no_docs).collect() == []
