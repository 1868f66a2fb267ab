import hashlib
import re

import pytest

from freightloom.llm import queries, sql
from freightloom.llm.exact_dedup import DigestIndex
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.building import (
    index_by_doc_id,
    create_documents_df,
    get_surrogate_id_values,
)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir), sample_dir, sql.EXACT_DUPLICATES
    )


def test_keeps_longest_duplicate_then_lowest_id_including_in_large_groups(spark):
    texts = (
        {1: "ab", 2: "a b", 3: "a\tb", 4: "A b", 5: "a\xa0b"}
        | dict.fromkeys(range(100, 3000), "hot")
        | {3000: "hot\n"}
    )
    result_df = (
        DigestIndex(spark).admit(create_documents_df(spark, texts)).drop("digest")
    )
    expected = [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    ]
    assert_same_rows(
        result_df, expected + [(n, 3000, 2901, n == 3000) for n in range(100, 3001)]
    )


def test_index_is_persistent_idempotent_and_never_shuffled(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    tables_before = spark.catalog.listTables()
    DigestIndex(spark, path, buckets=3).admit(create_documents_df(spark, {5: "old"}))
    next_batch_df = create_documents_df(spark, {1: "o l d", 2: "new", 3: "new"})
    index = DigestIndex(spark, path, buckets=16)
    for _ in range(2):
        assert index_by_doc_id(index.admit(next_batch_df), "keep_id") == {
            1: 5,
            2: 2,
            3: 2,
        }
    with index.as_table() as table:
        assert_same_rows(
            spark.table(table),
            [
                (hashlib.sha256(b"old").digest(), 5),
                (hashlib.sha256(b"new").digest(), 2),
            ],
        )
        plan = get_physical_plan(
            index.merge_join(
                next_batch_df.selectExpr("binary(text) AS digest"), table, "left_anti"
            )
        )
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert index.buckets == 3 and spark.catalog.listTables() == tables_before


@pytest.mark.parametrize(("buckets", "n_files"), [(None, 2), (5, 5)])
def test_compaction_preserves_results_and_removes_index_side_sort(
    spark, tmp_path, buckets, n_files
):
    def count_sorts(index):
        with index.as_table() as table:
            candidates_df = spark.range(9).selectExpr("binary(string(id)) AS digest")
            plan = get_physical_plan(
                index.merge_join(candidates_df, table, "left_anti")
            )
        return len(re.findall(r"^\(\d+\) Sort$", plan, re.MULTILINE))

    index = DigestIndex(spark, str(tmp_path / "grown"), buckets=2)
    for start_id in (0, 50):
        index.admit(
            create_documents_df(
                spark, {n: f"text {n}" for n in range(start_id, start_id + 50)}
            )
        )
    compacted_index = index.compacted(str(tmp_path / "compact"), buckets)
    assert (
        compacted_index.buckets,
        len(list((tmp_path / "compact").rglob("*.parquet"))),
    ) == (n_files, n_files)
    assert (count_sorts(index), count_sorts(compacted_index)) == (2, 1)
    next_batch_df = create_documents_df(
        spark, {1000 + n: f"text {n}" for n in range(120)}
    )
    assert index_by_doc_id(compacted_index.admit(next_batch_df), "keep_id") == {
        1000 + n: n if n < 100 else 1000 + n for n in range(120)
    }
    with pytest.raises(FileExistsError):
        compacted_index.compacted(str(tmp_path / "grown"))


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    rows = index_by_doc_id(DigestIndex(spark).admit(odd_docs))
    assert [rows[n][1:3] for n in range(1, 8)] == [
        (1, 2),
        (1, 2),
        (5, 3),
        (5, 3),
        (5, 3),
        (6, 1),
        (7, 1),
    ]
    assert [row.kept for row in get_surrogate_id_values(rows)] == [True]
    assert DigestIndex(spark).admit(no_docs).collect() == []
