import random
from os.path import commonprefix

from freightloom.llm import queries
from freightloom.llm.line_dedup import remove_repeated_lines, repeated_runs
from freightloom.llm.suffix_array import earlier_matches, rank_suffixes, suffix_array
from freightloom.llm.tables import store
from freightloom.session import setting
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm import plain
from tests.llm.building import (
    EDGE_CASE_ROWS,
    NULL_ID_TEXT,
    index_by_doc_id,
    create_documents_df,
    get_surrogate_id_values,
    read_texts,
)


def create_symbols_df(spark, sequences):
    rows = [
        (doc_id, pos, symbol)
        for doc_id, sequence in sequences.items()
        for pos, symbol in enumerate(sequence)
    ]
    return spark.createDataFrame(rows, "doc_id long, place int, symbol long")


def test_query_matches_reference_implementation(spark, sample_dir):
    rows = index_by_doc_id(queries.texts_without_repeated_lines(spark, sample_dir))
    texts = read_texts(sample_dir)
    assert {
        doc_id: plain.get_non_blank_lines(row.text) for doc_id, row in rows.items()
    } == plain.deduplicate_lines(texts, 1, 0)
    assert all(
        row.changed == (row.text != texts[doc_id]) for doc_id, row in rows.items()
    )


def test_short_duplicate_runs_are_kept_only_in_first_document(spark):
    # Synthetic pages for testing.
    texts = {n: f"All rights reserved.\nbody {n}" for n in range(40)} | {
        40: "a\nb\nfirst",
        41: "second\na\nb",
    }
    expected = texts | {n: f"body {n}" for n in range(1, 40)} | {41: "second"}
    assert (
        index_by_doc_id(
            remove_repeated_lines(create_documents_df(spark, texts)), "text"
        )
        == expected
    )


def test_suffix_array_is_sorted_with_correct_lcp_lengths(spark):
    sequences = {1: [2, 1, 3, 1, 3, 1], 2: [1, 3, 1, 3, 2], 3: [3, 1], 4: [-5]}
    sorted_suffixes = sorted(
        {
            tuple(sequence[pos:])
            for sequence in sequences.values()
            for pos in range(len(sequence))
        }
    )
    rows = (
        suffix_array(rank_suffixes(create_symbols_df(spark, sequences)))
        .orderBy("slot")
        .collect()
    )
    assert [
        tuple(sequences[row.doc_id][row.place :]) for row in rows
    ] == sorted_suffixes
    assert [row.shared for row in rows] == [
        len(commonprefix(pair)) for pair in zip([(), *sorted_suffixes], sorted_suffixes)
    ]


def test_matches_are_exact_across_suffix_array_slices(spark, always_probe, monkeypatch):
    """Most symbol pairs are hot keys, and open intervals are processed over eight, four, two and then one slice."""
    monkeypatch.setattr("freightloom.llm.suffix_array.SLICE_ROWS", 1)
    rng = random.Random(0)
    sequences = {
        n: rng.choices([0, 1, 2], [6, 3, 1], k=rng.randint(1, 30)) for n in range(200)
    }
    sequences |= {
        200: [0] * 31,
        201: [0, 1] * 15,
        -1: sequences[7],
        202: sequences[9][:16],
    }
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = earlier_matches(create_symbols_df(spark, sequences)).collect()
    assert {
        (doc_id, pos): match_length for doc_id, pos, match_length in actual
    } == plain.find_longest_previous_matches(sequences)


def test_ranking_looks_up_only_required_suffixes_without_replicating_hot_ranks(
    spark, always_probe, monkeypatch
):
    """All sequences are identical, so every rank pair in prefix doubling is a hot key."""
    plans, lookup_counts = [], []

    def store_spy(rows, summing=None):
        plans.append(get_physical_plan(rows))
        stored = store(rows, summing)
        if summing is not None:
            lookup_counts.append(stored.total)
        return stored

    monkeypatch.setattr("freightloom.llm.suffix_array.store", store_spy)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        ranked_df = rank_suffixes(
            create_symbols_df(spark, dict.fromkeys(range(200), [4, 2, 3, 1]))
        )
    sorted_counts_df = (
        ranked_df.groupBy("ranks", "place").count().orderBy("ranks").drop("ranks")
    )
    assert list(map(tuple, sorted_counts_df.collect())) == [
        (3, 200),
        (1, 200),
        (2, 200),
        (0, 200),
    ]
    assert lookup_counts == [800, 600, 200, 0]
    assert any("BroadcastHashJoin" in plan for plan in plans) and not any(
        "Generate" in plan for plan in plans
    )


def test_reports_only_maximal_runs_meeting_min_lines_and_min_bytes(spark):
    texts = {
        1: "header\nmenu\n}\nfirst\na\nb",
        2: "é\n header\r\n\nmenu\n}\nsecond\n}",
        3: "a\nb\nheader",
        4: "menu\n}",
    }
    runs_df = repeated_runs(create_documents_df(spark, texts), min_lines=2, min_bytes=5)
    assert_same_rows(runs_df, [(2, 3, 3, 20), (4, 2, 0, 6)])


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    deduped_df = remove_repeated_lines(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    texts = index_by_doc_id(
        deduped_df.filter("spans = 'mine' AND row = 'mine'"), "text"
    )
    assert all(
        texts[doc_id] == ("" if doc_id == 2 else text)
        for doc_id, text, *_ in EDGE_CASE_ROWS[:-1]
    )
    assert get_surrogate_id_values(texts) == [NULL_ID_TEXT]
    assert remove_repeated_lines(no_docs).collect() == []
