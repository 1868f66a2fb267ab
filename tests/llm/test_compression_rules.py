import base64
import random

from freightloom.llm import queries
from freightloom.llm.compression_rules import (
    INCOMPRESSIBLE,
    REPETITIVE,
    RatioBand,
    CompressionRules,
    apply_rules,
    fit_bands,
)
from tests.comparing import get_physical_plan
from tests.llm import plain
from tests.llm.building import (
    EDGE_CASE_ROWS,
    SAMPLE_TEXT,
    index_by_doc_id,
    create_documents_df,
    generate_text,
    read_texts,
)


def generate_encoded_noise(n_bytes):
    """Return base64-encoded random bytes as synthetic test data."""
    return base64.encodebytes(random.Random(n_bytes).randbytes(n_bytes)).decode()


def assert_counts(row, text):
    expected = plain.compute_base_counts(text)
    assert {name: row[name] for name in expected} == expected
    assert not (row.kept and row.base_failed)


def test_query_matches_reference_counts_and_keeps_prose_without_shuffle(
    spark, sample_dir
):
    result_df = queries.quality_rule_verdicts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    rows = index_by_doc_id(result_df)
    texts = read_texts(sample_dir)
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert_counts(rows[doc_id], text)
    assert sum(row.kept for row in rows.values()) >= 0.98 * sum(
        not row.base_failed for row in rows.values()
    )


def test_query_fits_thresholds_to_corpus_and_is_robust_to_outliers(spark, tmp_path):
    # The synthetic repetitive text passes both the base rules and the default thresholds.
    texts = {n: generate_text(n, 900) for n in range(400)} | {
        400: generate_text(400, 900, ["ba", "de", "ki", "lo", "mu"])
    }
    docs = create_documents_df(
        spark, texts | {500 + n: generate_encoded_noise(4000 + n) for n in range(40)}
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert index_by_doc_id(apply_rules(docs), "kept")[400]
    rejection_reasons = index_by_doc_id(
        queries.quality_rule_verdicts(spark, str(tmp_path)).filter("NOT kept"),
        "compression_fault",
    )
    assert rejection_reasons == {400: REPETITIVE} | dict.fromkeys(
        range(500, 540), INCOMPRESSIBLE
    )


def test_base_rules_at_boundary_values(spark):
    repeated = generate_text(1, 25)
    filler = generate_text(2, 50)
    texts = [
        generate_text(3, 49),
        generate_text(3, 50),
        f"{repeated} {filler} {repeated}",
        f"{repeated} {filler[filler.index(' '):]} {repeated}",
    ]
    texts += ["a a a", "a a a a", "a b c\n \na b c\n \na b c \nA b c", "<#>é|\xa0$%&*"]
    rows = index_by_doc_id(apply_rules(create_documents_df(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        assert_counts(rows[doc_id], text)
    assert [rows[n].base_failed for n in range(4)] == [True, False, False, True]
    assert (
        rows[4].n_repeat_words,
        rows[5].n_repeat_words,
        rows[6].n_dup_lines,
        rows[7].n_symbols,
    ) == (0, 4, 1, 8)


def test_compression_rules_reject_texts_missed_by_base_rules_or_document_level_ratio(
    spark,
):
    template = " ".join(
        f"https://shop.example/catalogue/item/{number:06}" for number in range(200)
    )
    texts = {
        1: generate_text(1, 3000),
        2: template,
        3: generate_encoded_noise(6000),
        4: f"{template} {generate_encoded_noise(6000)}",
        5: generate_text(2, 9000) + generate_encoded_noise(3000),
    }
    rows = index_by_doc_id(apply_rules(create_documents_df(spark, texts)))
    assert not any(row.base_failed for row in rows.values())
    assert [rows[n].compression_fault for n in (1, 2, 3, 5)] == [
        None,
        REPETITIVE,
        INCOMPRESSIBLE,
        None,
    ]
    assert [n for n in texts if rows[n].kept] == [1, 5]
    assert CompressionRules().fault(len(texts[4]), rows[4].compression_ratio) is None


def test_thresholds_depend_on_length_and_are_inclusive():
    rules = CompressionRules(
        bands=(RatioBand(100, 0.4, 0.9), RatioBand(1000, 0.2, 0.6))
    )
    assert [rules.fault(size, 0.3) for size in (99, 100, 999, 1000)] == [
        None,
        REPETITIVE,
        REPETITIVE,
        None,
    ]
    assert [rules.fault(1000, ratio) for ratio in (0.2, 0.6, 0.61)] == [
        None,
        None,
        INCOMPRESSIBLE,
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = apply_rules(odd_docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert_counts(row, row.text)
        assert (row.kept, row.row) == (row.doc_id in (1, 2, 6, None), "mine")
    assert {row.compression_ratio for row in rows if not row.text} == {1}
    assert apply_rules(no_docs).collect() == []


def test_fitted_bands_keep_high_entropy_script_and_reject_repetition(spark):
    # This synthetic script has a large alphabet, so it compresses worse than the default thresholds allow.
    alphabet = [
        chr(code_point)
        for code_point in (
            *range(0x21, 0x7F),
            *range(0x100, 0x800, 19),
            *range(0x1000, 0xD000, 251),
        )
    ]
    rules = fit_bands(
        create_documents_df(
            spark, {n: generate_text(n, 60 + 9 * n, alphabet) for n in range(200)}
        )
    )
    held_out_texts = {
        n: generate_text(1000 + n, 200 * n, alphabet) for n in range(1, 8)
    }
    docs = create_documents_df(
        spark, held_out_texts | {0: " ".join(f"{'pad' * 20}{n}" for n in range(200))}
    )
    assert not any(index_by_doc_id(apply_rules(docs), "kept").values())
    assert index_by_doc_id(
        apply_rules(docs, rules), "compression_fault"
    ) == dict.fromkeys(held_out_texts) | {0: "repetitive"}


def test_bands_without_samples_keep_default_thresholds(odd_docs, no_docs):
    changed_bands = set(fit_bands(odd_docs.filter("doc_id < 6")).bands) - set(
        CompressionRules().bands
    )
    assert [band.from_bytes for band in changed_bands] == [
        1 << len(SAMPLE_TEXT).bit_length() - 1
    ]
    assert fit_bands(no_docs) == CompressionRules()
