import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from freightloom.llm import queries
from freightloom.llm.corpus import held_out, read_documents, read_labels
from freightloom.llm.quality_classifier import (
    Gaussian,
    document_statistics,
    train_quality_model,
)
from tests.llm.building import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    create_documents_df,
    generate_text,
)

# The low-quality texts are synthetic test data.
HIGH_QUALITY_TEXTS = [generate_text(seed, 30 * (1 + seed) ** 2) for seed in range(12)]
LOW_QUALITY_TEXTS = [
    degraded_text
    for text in HIGH_QUALITY_TEXTS[:4]
    for degraded_text in (
        text.upper().replace(" ", "!! "),
        "buy " * len(text),
        text.replace(" ", " | "),
    )
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    valid_labels = [
        (n, int(n < len(HIGH_QUALITY_TEXTS)))
        for n in range(len(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
    ]
    invalid_labels = [
        (0, 1),
        (0, None),
        (1, 7),
        (None, 0),
        (500, 0),
        (500, 1),
        (999, 0),
    ]
    docs = create_documents_df(
        spark,
        [
            *enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS),
            (500, "both labels"),
            (None, "no id"),
        ],
    )
    return train_quality_model(
        docs, create_labels_df(spark, valid_labels + invalid_labels)
    )


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, large_dir, tmp_path
):
    labels_df = read_labels(spark, large_dir)
    read_documents(spark, large_dir).write.parquet(str(tmp_path / "documents.parquet"))
    flipped_label = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scores = queries.quality_scores(spark, str(tmp_path))
    assert scores.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = scores.join(labels_df, "doc_id").filter("held_out").collect()
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.97
        )


def test_cholesky_log_density_matches_direct_formula():
    points = np.random.default_rng(0).normal(size=(20, 3))
    mean = points.mean(axis=0)
    covariance = np.cov(points.T)
    distances = [
        (point - mean) @ np.linalg.solve(covariance, point - mean) for point in points
    ]
    expected = (
        np.log(0.25)
        - 0.5 * np.log(np.linalg.det(covariance))
        - 0.5 * np.array(distances)
    )
    assert np.allclose(
        Gaussian.of(0.25, mean, covariance).log_density(points), expected
    )


def test_training_ignores_duplicate_and_invalid_labels(model):
    for label, texts in enumerate((LOW_QUALITY_TEXTS, HIGH_QUALITY_TEXTS)):
        assert np.allclose(
            model.classes[label].mean, document_statistics(pa.array(texts)).mean(axis=0)
        )


def test_filters_low_quality_documents_even_with_clean_prefix(spark, model):
    texts = {
        1: generate_text(50, 300),
        2: generate_text(51, 300) + " spam" * 3000,
        3: generate_text(52, 200).upper().replace(" ", "!! "),
    }
    assert list(
        index_by_doc_id(model.keep_accepted(create_documents_df(spark, texts)))
    ) == [1]


def test_edge_case_rows_are_scored_and_filtering_preserves_columns(
    spark, model, odd_docs
):
    edge_case_model = train_quality_model(
        odd_docs, create_labels_df(spark, [(1, 1), (3, 0)])
    )
    for trained_model in (model, edge_case_model):
        scores = trained_model.score(odd_docs).select("doc_id", "score").collect()
        assert len(scores) == len(EDGE_CASE_ROWS) and all(
            0 <= score <= 1 for _, score in scores
        )
        assert dict(scores)[3] == pytest.approx(dict(scores)[4])
    accepted_df = model.keep_accepted(odd_docs)
    assert accepted_df.dtypes == odd_docs.dtypes
    assert accepted_df.filter("doc_id = 1 AND score = 'mine'").count() == 2


@pytest.mark.parametrize(("known", "score"), [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, no_docs, known, score):
    docs = create_documents_df(spark, {1: "some words", 2: None})
    trained_model = train_quality_model(
        docs if known else no_docs, create_labels_df(spark, known)
    )
    assert index_by_doc_id(trained_model.score(docs), "score") == {1: score, 2: score}
    assert trained_model.score(no_docs).collect() == []
