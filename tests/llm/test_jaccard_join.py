import random

import numpy as np
import pytest

from freightloom.llm import linking, queries, sql
from freightloom.llm.jaccard_join import (
    SizeBands,
    _linked_documents,
    allocate_probe_budget,
    similarity_classes,
)
from freightloom.llm.ragged import Ragged
from freightloom.llm.similarity import Similarity
from freightloom.llm.tables import store
from freightloom.session import setting
from tests.comparing import assert_matches_sql
from tests.llm import plain
from tests.llm.building import (
    SAMPLE_TEXT,
    VERY_LONG_TEXT,
    index_by_doc_id,
    create_documents_df,
    replace_random_words,
    generate_text,
    get_surrogate_id_values,
)


def assert_clusters_match_reference(spark, texts, similarity):
    actual = index_by_doc_id(
        similarity_classes(create_documents_df(spark, texts), similarity),
        "component_id",
    )
    assert actual == plain.cluster_by_similarity(
        texts, similarity.shingle_words, similarity.percent
    )
    assert 1 < len(set(actual.values())) < len(actual)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicate_classes(spark, sample_dir),
        sample_dir,
        sql.NEAR_DUPLICATE_CLASSES,
    )


@pytest.mark.parametrize("percent", [50, 90, 100])
def test_no_false_negatives_at_similarity_threshold(spark, percent):
    """Pairs use disjoint vocabularies and fall at or just below the threshold, for every union size up to 250."""
    rng, texts = random.Random(percent), {}
    for pair in range(1000):
        union = [f"p{pair}w{word}" for word in range(1 + pair // 4)]
        n_differing = min(
            len(union) * (100 - percent) // 100 + (pair % 4 == 3), len(union)
        )
        n_left_only = rng.choice([0, n_differing // 2, rng.randint(0, n_differing)])
        texts[2 * pair] = " ".join(union[: len(union) - n_differing + n_left_only])
        texts[2 * pair + 1] = " ".join(union[n_left_only:]).upper()
    actual = index_by_doc_id(
        similarity_classes(create_documents_df(spark, texts), Similarity(1, percent)),
        "component_id",
    )
    assert [actual[2 * pair + 1] == 2 * pair for pair in range(1000)] == [
        pair % 4 != 3 for pair in range(1000)
    ]


def test_small_sets_from_small_vocabulary_match_reference(spark):
    rng = random.Random(0)
    texts = {
        n: " ".join(rng.sample("abcdefghijklmnopqrstuvwxyzÉé", rng.randint(0, 9)))
        for n in range(700)
    }
    assert_clusters_match_reference(spark, texts, Similarity(1, 65))


def test_large_clusters_chains_and_boilerplate_match_reference(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 16)
    base_text = generate_text(0, 150)
    chain = [generate_text(1, 100)]
    for step in range(60):
        chain.append(replace_random_words(chain[-1], 5000 + step, 2))
    texts = (
        [replace_random_words(base_text, n, n % 6) for n in range(400)]
        + chain
        + [f"{SAMPLE_TEXT} {generate_text(n, 5 + n % 12)}" for n in range(90)]
    )
    random.Random(0).shuffle(texts)
    assert_clusters_match_reference(
        spark, dict(enumerate(texts, -50)), Similarity(5, 80)
    )


def test_link_counts_are_exact_and_include_duplicates(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 16)
    texts = (
        [
            replace_random_words(generate_text(n % 2, 100), n % 80, n % 80 % 3)
            for n in range(120)
        ]
        + [SAMPLE_TEXT] * 2
        + ["alone", "", ""]
    )
    shingle_sets = [plain.get_shingles(text, 5) for text in texts]
    expected = [
        sum(
            a is not b and 100 * len(a & b) >= 80 * len(a | b) > 0 for b in shingle_sets
        )
        for a in shingle_sets
    ]
    actual = index_by_doc_id(
        similarity_classes(
            create_documents_df(spark, enumerate(texts)), count_links=True
        ),
        "n_links",
    )
    assert actual == dict(enumerate(expected))


def test_comparison_count_is_linear_in_near_duplicate_cluster_size(spark, monkeypatch):
    original_fn = linking._meetings
    comparison_counts = []

    def record_comparisons(pairs, groups):
        block_pairs_df = original_fn(pairs, groups)
        comparison_counts.append(
            block_pairs_df.selectExpr("sum(size(guests) * size(hosts))").first()[0] or 0
        )
        return block_pairs_df

    monkeypatch.setattr(linking, "_meetings", record_comparisons)
    base_text = generate_text(0, 300)
    clusters_df = similarity_classes(
        create_documents_df(
            spark, {n: replace_random_words(base_text, n, 1) for n in range(3000)}
        )
    )
    assert set(index_by_doc_id(clusters_df, "component_id").values()) == {0}
    assert sum(comparison_counts) < 10 * 3000


def test_candidates_of_one_pivot_are_spread_across_partitions(spark):
    ids_df = spark.range(1, 30_000, numPartitions=8)
    members_df = ids_df.selectExpr(
        "id AS item",
        "id AS component",
        "named_struct('item', 0L, 'component', 0L) AS pivot",
    )
    texts_df = store(
        spark.range(30_000).selectExpr("id AS item", "sha2(string(id), 256) AS text")
    ).rows
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        partition_sizes = (
            linking._pivot_candidates(members_df, texts_df)
            .rdd.glom()
            .map(len)
            .collect()
        )
    assert sum(partition_sizes) == 29_999 and max(partition_sizes) < 0.3 * 29_999


def test_duplicates_of_one_text_are_spread_across_partitions(spark):
    docs = create_documents_df(
        spark,
        {
            0: replace_random_words(SAMPLE_TEXT, 0, 1),
            **dict.fromkeys(range(1, 3000), SAMPLE_TEXT),
        },
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        partitions = _linked_documents(docs, Similarity()).rdd.glom().collect()
    assert sorted(row for rows in partitions for row in rows) == [
        (doc_id, 0) for doc_id in range(3000)
    ]
    assert max(map(len, partitions)) < 0.3 * 3000


@pytest.mark.parametrize("percent", [30, 80, 90, 99, 100])
def test_similar_sets_fall_in_adjacent_bands_with_more_segments_than_differences(
    percent,
):
    bands = SizeBands(Similarity(1, percent))
    sizes = np.arange(1, 20_000)
    max_match_sizes = bands.largest_partner(sizes)
    assert (bands.of(max_match_sizes) - bands.of(sizes)).max() <= 1
    assert (
        bands.segments[bands.of(sizes)] > bands.differences(sizes, max_match_sizes)
    ).all()


def test_probe_budget_is_allocated_to_shortest_posting_lists():
    exact_counts = np.array([900, 0, 1, 0, 5, 5])
    neighbour_counts = np.array([0, 0, 50, 7, 0, 0])
    segments = Ragged.of_sizes(exact_counts, np.array([4, 2]))
    assert allocate_probe_budget(
        exact_counts, neighbour_counts, segments, np.array([4, 2])
    ).tolist() == [0, 2, 1, 1, 1, 1]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = index_by_doc_id(similarity_classes(odd_docs))
    assert [rows[n].component_id for n in range(1, 8)] == [1, 1, 3, 4, 5, 6, 7]
    assert [rows[n].n_shingles for n in range(2, 8)] == [
        76,
        0,
        0,
        0,
        len(plain.get_shingles(VERY_LONG_TEXT, 5)),
        1,
    ]
    assert [
        row.component_id == row.doc_id for row in get_surrogate_id_values(rows)
    ] == [True]
    assert similarity_classes(no_docs).collect() == []
