from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from freightloom.llm import tables
from freightloom.llm.queries import packing_plan
from freightloom.sources.scratch import materialize, get_shared_folder
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.building import (
    index_by_doc_id,
    create_documents_df,
    replace_random_words,
    generate_text,
    get_surrogate_id_values,
)

CLEAN_TEXTS = {n: generate_text(n, 60 + 20 * n) for n in range(30)}
# Synthetic low-quality documents for testing.
LOW_QUALITY_TEXTS = {
    100
    + n: "buy " * (50 + 40 * n) if n % 2 else CLEAN_TEXTS[n].upper().replace(" ", "!! ")
    for n in range(12)
}
DUPLICATE_PASSAGE = " ".join(CLEAN_TEXTS[20].split()[100:160])
INJECTED_DUPLICATES = {
    200: CLEAN_TEXTS[5].replace(" ", "  ", 1),
    201: replace_random_words(CLEAN_TEXTS[10], 0, 3),
    202: f"{generate_text(500, 90)} {DUPLICATE_PASSAGE} {generate_text(501, 90)}",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "xx", "web", len(text))
        for doc_id, text in (
            CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_DUPLICATES
        ).items()
    ]
    create_documents_df(spark, rows).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS))
        for doc_id in CLEAN_TEXTS | LOW_QUALITY_TEXTS
        if doc_id % 3
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def build_expected_packing_plan(spark):
    retained_texts = {n: text for n, text in CLEAN_TEXTS.items() if n != 5}
    return packing_plan(
        create_documents_df(
            spark,
            retained_texts
            | {
                200: CLEAN_TEXTS[5],
                202: f"{generate_text(500, 90)} {generate_text(501, 90)}",
            },
        )
    )


def list_scratch_files(spark) -> set[str]:
    return {
        path.as_uri()
        for path in Path(urlparse(get_shared_folder(spark)).path).rglob("*.parquet")
    }


def test_pipeline_applies_all_stages_and_cleans_up_intermediate_files(spark, data_dir):
    expected_df = build_expected_packing_plan(spark)
    files_before = list_scratch_files(spark)
    plan_df = corpus_pipeline.run(spark, data_dir)
    assert_same_rows(plan_df, expected_df)
    assert list_scratch_files(spark) - files_before == set(plan_df.inputFiles())


def test_output_is_unchanged_when_tasks_fail_after_writing_and_are_retried(
    spark, data_dir, monkeypatch
):
    def fail_once(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.partitionId() == task_context.attemptNumber() == 0:
            raise RuntimeError("This loss is made up for the test.")

    expected_df = build_expected_packing_plan(spark)
    materialize_calls = []

    def materialize_with_task_failure(df):
        materialize_calls.append(df)
        return materialize(df.mapInArrow(fail_once, df.schema))

    monkeypatch.setattr(tables, "materialize", materialize_with_task_failure)
    assert_same_rows(corpus_pipeline.run(spark, data_dir), expected_df)
    assert len(materialize_calls) > len(corpus_pipeline.STAGES)


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    conditions = ["doc_id < 20", "raise_error('broken off') IS NULL", "doc_id > 17"]

    def apply_next_filter(spark, docs, sf_dir):
        return docs.filter(conditions.pop(0))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", apply_next_filter), ("second", apply_next_filter)],
    )
    with pytest.raises(SparkRuntimeException, match="broken off"):
        corpus_pipeline.main([data_dir, str(tmp_path)])
    for _ in range(2):
        assert sorted(
            index_by_doc_id(corpus_pipeline.run(spark, data_dir, str(tmp_path)))
        ) == [18, 19]
    assert sorted(path.parent.name for path in tmp_path.glob("*/_SUCCESS")) == [
        "first-0",
        "second-1",
    ]


def test_removes_duplicate_passage_in_one_pass_and_updates_length(spark, data_dir):
    docs = create_documents_df(
        spark,
        [
            (1, DUPLICATE_PASSAGE, "xx", "web", 999),
            (2, f"é\n{DUPLICATE_PASSAGE}\nb", "xx", "web", 999),
        ],
    )
    expected = [(1, DUPLICATE_PASSAGE, "xx", "web", 999), (2, "é\nb", "xx", "web", 3)]
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs, data_dir)
    assert get_physical_plan(deduped_df).count("_cut_texts") == 1
    assert_same_rows(deduped_df, expected)


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (corpus_pipeline.drop_exact_copies, [1, 5, 6, 7]),
        (corpus_pipeline.drop_near_copies, [1, 3, 4, 5, 6, 7]),
        (corpus_pipeline.cut_repeated_passages, [1, 3, 4, 5, 6, 7]),
    ],
)
def test_dedup_stages_preserve_columns_of_edge_case_rows(
    spark, odd_docs, data_dir, stage, kept_ids
):
    result_df = stage(spark, odd_docs, data_dir)
    assert result_df.dtypes == odd_docs.dtypes
    rows = index_by_doc_id(
        result_df.filter("row = 'mine' AND spans = 'mine' AND `a.b` = 'mine'").select(
            "doc_id"
        )
    )
    assert sorted(rows)[:-1] == kept_ids and len(get_surrogate_id_values(rows)) == 1


def test_quality_filter_and_packing_stages_handle_edge_case_rows(
    spark, odd_docs, data_dir
):
    filtered_df = corpus_pipeline.keep_good_documents(spark, odd_docs, data_dir)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert filtered_df.filter("doc_id IS NULL OR doc_id <= 2").count() == 4
    assert (
        corpus_pipeline.pack_sequences(spark, odd_docs, data_dir)
        .filter("piece = 0")
        .count()
        == 8
    )


def test_empty_corpus_produces_empty_packing_plan(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    plan_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (plan_df.columns[-2:], plan_df.collect()) == (["sequence_id", "offset"], [])
