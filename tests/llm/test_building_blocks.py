import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freightloom.llm import collisions, components, spans, tables
from freightloom.llm.corpus import ensure_unique_ids
from freightloom.llm.similarity import Similarity
from freightloom.llm.words import Words
from freightloom.session import setting
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm import plain
from tests.llm.building import (
    index_by_doc_id,
    create_documents_df,
    get_surrogate_id_values,
)

TEXTS_STRATEGY = st.lists(
    st.text("abAé日 \n\t\x0b\x1c\xa0", max_size=30), min_size=1, max_size=6
)
hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(TEXTS_STRATEGY)
def test_words_split_only_on_ascii_whitespace_and_never_span_texts(texts):
    words = Words.of(pa.array(["before", *texts]).slice(1))
    vocab = [word.decode() for word in words.spellings()]
    actual = [
        [vocab[code] for code in row] for row in words.codes.to_lists().to_pylist()
    ]
    assert actual == list(map(plain.words, texts))
    assert words.lines().sizes.tolist() == [
        len(plain.words(line))
        for text in texts
        for line in plain.get_non_blank_lines(text)
    ]


@hypothesis_settings
@given(TEXTS_STRATEGY, TEXTS_STRATEGY, st.integers(1, 3), st.integers(1, 100))
def test_similar_rows_matches_brute_force_jaccard(left, right, shingle_size, percent):
    similarity = Similarity(shingle_size, percent)
    actual = similarity.similar_rows(
        similarity.sets(pa.array(left)), similarity.sets(pa.array(right))
    )
    shingle_sets = [
        [plain.get_shingles(text, shingle_size) for text in side]
        for side in (left, right)
    ]
    pairs = (
        (i, j, a, b)
        for i, a in enumerate(shingle_sets[0])
        for j, b in enumerate(shingle_sets[1])
    )
    assert list(zip(*actual)) == [
        (i, j) for i, j, a, b in pairs if a and 100 * len(a & b) >= percent * len(a | b)
    ]


def test_ensure_unique_ids_keeps_distinct_texts_and_is_noop_for_valid_ids(spark):
    valid_df = create_documents_df(spark, {1: "a", 2: "a"})
    assert ensure_unique_ids(valid_df) is valid_df
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (None, "d"),
        (None, "d"),
        (None, "e"),
        (3, None),
        (3, ""),
        (4, "f"),
    ]
    texts = index_by_doc_id(ensure_unique_ids(create_documents_df(spark, rows)), "text")
    assert (texts[1], texts[4], texts[3] or "") == ("a", "f", "")
    assert sorted([texts[2], *get_surrogate_id_values(texts)]) == ["b", "c", "d", "e"]
    assert (
        index_by_doc_id(
            ensure_unique_ids(create_documents_df(spark, rows[::-1]))
        ).keys()
        == texts.keys()
    )


def test_group_totals_avoid_partition_skew_on_hot_key(spark):
    skewed_df = spark.range(12_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, -1, id % 500) AS key"
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        totals_df = tables.with_group_totals(
            tables.store(skewed_df), "key", first=F.min("id")
        )
        assert max(totals_df.rdd.glom().map(len).collect()) < 0.2 * 12_000
    assert_same_rows(
        totals_df, skewed_df.selectExpr("*", "min(id) OVER (PARTITION BY key)")
    )


def test_join_keys_are_broadcast_only_within_threshold(spark, monkeypatch):
    keys = tables.store(spark.range(5))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for threshold, is_broadcast in ((5, True), (4, False)):
            monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", threshold)
            joined_df = spark.range(9).join(
                tables.select_join_keys(keys, "id"), "id", "left_anti"
            )
            assert ("BroadcastExchange" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("one_task_links", [0, components.ONE_TASK_LINKS])
def test_connected_components_match_reference_in_single_task_and_by_contraction(
    spark, monkeypatch, one_task_links
):
    monkeypatch.setattr(components, "ONE_TASK_LINKS", one_task_links)
    chain = random.Random(0).sample(range(-20, 20), 12)
    edges = [
        *zip(chain, chain[1:]),
        *[(100, leaf) for leaf in range(50, 99)],
        (200, 201),
        (201, 200),
    ]
    expected = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = components.label_components(
        spark.createDataFrame(edges, "source long, target long")
    ).rows
    assert_same_rows(
        components_df,
        [
            (node, root, list(expected.values()).count(root))
            for node, root in expected.items()
        ],
    )


def test_find_collisions_returns_all_postings_of_shared_keys_including_hot_keys(spark):
    def to_postings(batch):
        yield collisions.build_postings(
            *(batch[name].to_numpy() for name in ("key", "owner", "tag"))
        )

    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN id * id % 2999 ELSE id div 8 END"
    postings_df = spark.range(6000, numPartitions=3).selectExpr(
        f"xxhash64({key_expr}) AS key",
        "id div 2 AS owner",
        "if(id % 5 = 0, ~id, id) AS tag",
    )
    owners_by_key = defaultdict(lambda: (set(), set()))
    for key, owner, tag in (postings := postings_df.collect()):
        owners_by_key[key][tag < 0].add(owner)
    shared_keys = {
        key
        for key, count in Counter(row.key for row in postings).items()
        if count > 1 and owners_by_key[key][0]
    }

    actual = {
        row.tag: row
        for row in collisions.find_collisions(postings_df, to_postings, 6000).collect()
    }
    assert actual.keys() == {tag for key, _, tag in postings if key in shared_keys}
    assert len(
        {(key, actual[tag].bucket) for key, _, tag in postings if key in shared_keys}
    ) == len(shared_keys)
    for key, owner, tag in postings:
        if key in shared_keys and tag >= 0:
            owners, _ = owners_by_key[key]
            assert (actual[tag].holders, actual[tag].is_first) == (
                min(len(owners), collisions.HOT_KEY_THRESHOLD),
                owner == min(owners),
            )


@hypothesis_settings
@given(st.lists(st.integers(1, 9), min_size=2, max_size=9))
def test_postings_round_trip_through_pack_and_unpack(sizes):
    postings = np.random.default_rng(sizes).integers(-(2**63), 2**63, (3, sum(sizes)))
    packed = collisions._pack(postings, np.array(sizes))
    assert np.array_equal(collisions._unpack(packed), postings)
    assert np.array_equal(
        collisions._unpack(packed.slice(1, 1)),
        postings[:, sizes[0] : sizes[0] + sizes[1]],
    )


def test_match_shard_flushes_postings_above_hot_key_threshold():
    owners = np.arange(1000)[::-1].reshape(50, 20)
    batches = (
        collisions.build_postings(np.full(20, 7), batch_owners, batch_owners)
        for batch_owners in owners
    )
    *flushed, matched = collisions._match_shard(batches)
    assert matched["owner"].to_pylist() == list(range(collisions.HOT_KEY_THRESHOLD))
    assert sum(map(len, flushed)) == 1000 - collisions.HOT_KEY_THRESHOLD


@pytest.mark.parametrize("broadcast_bound", [0, spans.MAX_BROADCAST_KEYS])
def test_remove_spans_merges_byte_ranges_without_joining_lines(
    spark, monkeypatch, broadcast_bound
):
    monkeypatch.setattr(spans, "MAX_BROADCAST_KEYS", broadcast_bound)
    docs = create_documents_df(
        spark,
        {
            1: "é one two\nthree four",
            2: "stays\ngoes",
            3: "all",
            4: None,
            5: " same \n",
        },
    )
    span_rows = [(1, 3, 9), (1, 7, 11), (1, 11, 17), (2, 6, 10), (3, 0, 3)]
    result = index_by_doc_id(
        spans.remove_spans(
            docs,
            spark.createDataFrame(span_rows, "doc_id long, start long, end long"),
            "cut",
        )
    )
    assert {doc_id: row.text for doc_id, row in result.items()} == {
        1: "é\nfour",
        2: "stays",
        3: "",
        4: None,
        5: " same \n",
    }
    assert (result[1].cut, result[5].cut) == ([(3, 17)], [])
