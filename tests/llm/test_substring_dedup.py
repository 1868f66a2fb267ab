import pytest

from freightloom.llm import queries
from freightloom.llm.similarity import Similarity
from freightloom.llm.substring_dedup import PassageRules, remove_repeated_passages
from tests.llm import plain
from tests.llm.building import (
    EDGE_CASE_ROWS,
    NULL_ID_TEXT,
    index_by_doc_id,
    create_documents_df,
    replace_random_words,
    generate_text,
    get_surrogate_id_values,
    read_texts,
)


def test_query_matches_reference_implementation(spark, sample_dir):
    rows = index_by_doc_id(queries.texts_without_repeated_passages(spark, sample_dir))
    texts = read_texts(sample_dir)
    assert {
        doc_id: plain.words(row.text) for doc_id, row in rows.items()
    } == plain.deduplicate_paragraphs(texts, 50, 5, 80)
    assert all(
        row.changed == (row.text != texts[doc_id]) == (row.removed_bytes > 0)
        for doc_id, row in rows.items()
    )


def test_removes_duplicate_passages_at_any_offset_unless_below_min_length(spark):
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    repeated_passage = generate_text(3, 60)
    rewrapped = passage.upper().replace(" ", "\n", 7)
    texts = {
        1: f"é start {passage} end {short_passage} one",
        2: f"ü before {rewrapped} after",
        3: f"two {short_passage} two",
        4: f"{repeated_passage}\nbetween\n{repeated_passage}\nlast",
    }
    expected = texts | {2: "ü before\nafter", 4: f"{repeated_passage}\nbetween\nlast"}
    for n in range(100, 900):
        head = f"{generate_text(n, 20)} head{n}"
        tail = f"tail{n} {generate_text(1000 + n, 20)}"
        texts[n], expected[n] = f"{head} {passage} {tail}", f"{head} {tail}"
    assert (
        index_by_doc_id(
            remove_repeated_passages(create_documents_df(spark, texts)), "text"
        )
        == expected
    )


def test_keeps_first_occurrence_of_passage_repeated_within_document(spark):
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    texts = {
        1: f"é {passage} b {passage.upper()} c {passage} d",
        2: f"a {short_passage} b {short_passage} c",
    }
    texts |= {3: "ha " * 300 + "end", 4: "ho " * 99 + "end"}
    expected = texts | {1: f"é {passage} b c d", 3: "ha " * 50 + "end"}
    assert (
        index_by_doc_id(
            remove_repeated_passages(create_documents_df(spark, texts)), "text"
        )
        == expected
    )


def test_clusters_near_duplicates_at_target_recall_and_keeps_dissimilar_paragraphs(
    spark,
):
    def edit_words(text, *positions):
        return " ".join(
            f"{word}!" if position in positions else word
            for position, word in enumerate(text.split())
        )

    # Two edits in 100 words give a similarity of 0.81 with no exact 50-word match. Three edits give 0.73.
    texts = {}
    for n in range(200):
        original = generate_text(n, 100)
        texts |= {
            n: original,
            1000 + n: f"title\n{edit_words(original, 33, 66)}",
            2000 + n: edit_words(original, 25, 50, 75),
        }
    texts[3000] = edit_words(edit_words(texts[0], 33, 66), 20, 55)
    deduplicated = index_by_doc_id(
        remove_repeated_passages(create_documents_df(spark, texts)), "text"
    )
    assert sum(deduplicated[1000 + n] == "title" for n in range(200)) >= 195
    assert all(
        deduplicated[n] == texts[n] and deduplicated[2000 + n] == texts[2000 + n]
        for n in range(200)
    )
    assert deduplicated[3000] == ""


def test_removes_near_duplicate_passage_spanning_short_lines(spark):
    def edit_and_wrap(text, width, *edit_positions):
        words = [
            f"{word}!" if position in edit_positions else word
            for position, word in enumerate(text.split())
        ]
        return "\n".join(
            " ".join(words[start : start + width])
            for start in range(0, len(words), width)
        )

    # The edits are spaced to prevent any exact 50-word match.
    passage = generate_text(1, 90)
    long_passage = generate_text(2, 200)
    unique_text = generate_text(3, 60)
    texts = {
        1: passage,
        2: edit_and_wrap(passage, 20, 45),
        3: f"{unique_text}\n{edit_and_wrap(passage, 7, 44)}",
        4: edit_and_wrap(passage, 20, 20, 45, 70, 80),
    }
    texts |= {
        5: edit_and_wrap(long_passage, 20),
        6: edit_and_wrap(long_passage, 20, 40, 85, 130, 155, 179),
    }
    deduplicated = index_by_doc_id(
        remove_repeated_passages(create_documents_df(spark, texts)), "text"
    )
    assert deduplicated == texts | {
        2: "",
        3: unique_text,
        6: "\n".join(texts[6].split("\n")[6:]),
    }


def test_large_cluster_of_overlapping_duplicates_matches_reference_implementation(
    spark,
):
    base_words = generate_text(0, 60).split()
    texts = {
        n: replace_random_words(" ".join(base_words[n % 17 : 60 - n % 13]), n, n % 4)
        + " x y" * (n % 9)
        for n in range(200)
    }
    deduplicated = index_by_doc_id(
        remove_repeated_passages(
            create_documents_df(spark, texts),
            PassageRules(9, Similarity(2, 90), 0.99999),
        ),
        "text",
    )
    assert {
        doc_id: plain.words(text) for doc_id, text in deduplicated.items()
    } == plain.deduplicate_paragraphs(texts, 9, 2, 90)


@pytest.mark.parametrize(
    ("percent", "recall"), [(80, 0.99), (50, 0.9), (95, 0.9999), (100, 0.99)]
)
def test_lsh_banding_meets_target_recall_within_hash_budget(percent, recall):
    num_bands, rows_per_band = PassageRules(
        similarity=Similarity(5, percent), recall=recall
    ).banding()
    assert (
        num_bands * rows_per_band <= 64
        and 1 - (1 - (percent / 100) ** rows_per_band) ** num_bands >= recall
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    deduplicated_df = remove_repeated_passages(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    texts = index_by_doc_id(
        deduplicated_df.filter("spans = 'mine' AND row = 'mine'"), "text"
    )
    assert all(
        texts[doc_id] == ("" if doc_id == 2 else text)
        for doc_id, text, *_ in EDGE_CASE_ROWS[:-1]
    )
    assert get_surrogate_id_values(texts) == [NULL_ID_TEXT]
    assert remove_repeated_passages(no_docs).collect() == []
