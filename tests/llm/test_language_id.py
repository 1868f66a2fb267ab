from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from freightloom.llm import queries
from freightloom.llm.corpus import held_out, read_documents
from freightloom.llm.language_id import UNDETERMINED, Training, train_language_model
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    create_documents_df,
    generate_text,
)

FAST_TRAINING_CONFIG = Training(steps=4000, buckets=1 << 14)

# Synthetic languages for testing.
SYLLABLES_BY_LANGUAGE = {
    "aa": ["ka", "ti", "mo", "ru", "sen"],
    "bb": ["él", "ou", "ça", "ier", "sen"],
    "cc": ["да", "ны", "ст", "ов"],
}


@pytest.fixture(scope="module")
def labelled(spark):
    """Return a class-imbalanced training set in which most documents share one language."""
    langs = ["aa"] * 200 + ["bb"] * 30 + ["cc"] * 10
    return create_documents_df(
        spark,
        [
            (n, generate_text(n, 40, SYLLABLES_BY_LANGUAGE[lang]), lang)
            for n, lang in enumerate(langs)
        ],
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_documents(spark, sample_dir)
    mislabelled_df = docs.withColumn(
        "lang", when(held_out(), "zz").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions_df = queries.document_languages(spark, str(tmp_path))
    assert predictions_df.dtypes[:4] == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("lang_pred", "string"),
        ("score", "double"),
    ]
    rows = predictions_df.join(docs, "doc_id").filter("held_out").collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert len(rows) > 200 and accuracy >= 0.98
    assert abs(np.mean([row.score for row in rows]) - accuracy) < 0.03


def test_uses_full_text_and_rejects_low_confidence_predictions(spark, labelled):
    texts = {
        1: generate_text(901, 30, SYLLABLES_BY_LANGUAGE["cc"]).upper(),
        2: generate_text(902, 2000, SYLLABLES_BY_LANGUAGE["aa"])
        + " "
        + generate_text(903, 20_000, SYLLABLES_BY_LANGUAGE["bb"]),
        3: "ภาษาที่ไม่เคยเห็น 完全未知的文字",
        4: "12 + 34 = 46!",
    }
    predictions = index_by_doc_id(
        train_language_model(labelled, FAST_TRAINING_CONFIG).identify(
            create_documents_df(spark, texts)
        )
    )
    assert [(predictions[n].lang_pred, predictions[n].accepted) for n in (1, 2)] == [
        ("cc", True),
        ("bb", True),
    ]
    assert (
        predictions[3].lang_pred in SYLLABLES_BY_LANGUAGE
        and not predictions[3].accepted
    )
    assert (
        predictions[4].lang_pred,
        predictions[4].score,
        predictions[4].accepted,
    ) == (UNDETERMINED, 0, False)


def test_small_sample_keeps_rare_languages_and_is_independent_of_partitioning(labelled):
    config = replace(FAST_TRAINING_CONFIG, max_documents=24, steps=500)
    model, repartitioned_model = (
        train_language_model(docs, config)
        for docs in (labelled, labelled.repartition(5))
    )
    assert model.languages == ("aa", "bb", "cc")
    assert np.array_equal(model.embeddings, repartitioned_model.embeddings)
    with pytest.raises(ValueError, match="distinct values"):
        train_language_model(labelled, replace(FAST_TRAINING_CONFIG, max_languages=2))


def test_every_edge_case_row_gets_a_prediction(odd_docs):
    predictions_df = train_language_model(odd_docs, FAST_TRAINING_CONFIG).identify(
        odd_docs
    )
    expected = {3: UNDETERMINED, 4: UNDETERMINED, 5: UNDETERMINED, 7: "yy"}
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred"),
        [(row[0], expected.get(row[0], "xx")) for row in EDGE_CASE_ROWS],
    )
    assert predictions_df.filter(
        "score BETWEEN 0 AND 1 AND row = 'mine'"
    ).count() == len(EDGE_CASE_ROWS)


def test_predicts_undetermined_without_usable_training_data(spark, no_docs):
    for train_df in (
        no_docs,
        create_documents_df(spark, [(1, "123", "aa"), (2, None, "bb")]),
    ):
        model = train_language_model(train_df, FAST_TRAINING_CONFIG)
        assert index_by_doc_id(
            model.identify(create_documents_df(spark, {1: "words"})), "lang_pred"
        ) == {1: UNDETERMINED}
    assert model.identify(no_docs).collect() == []
