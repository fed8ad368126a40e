"""Tests for substring deduplication."""

import pytest

from helpgauge.llm import queries, queries_sql
from helpgauge.llm.substrings import dedup_substrings
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_edge_case_texts,
    generate_words,
    assert_rows_equal,
    read_stored_rows,
)


def test_removes_only_full_window_matches_and_preserves_whitespace(spark):
    texts = [
        (1, "a b c d e"),
        (2, " x\ta b  c\nd y\nz"),
        (3, "a b c x c d e"),
        (0, "p q r s " * 2),
    ]
    assert_rows_equal(
        dedup_substrings(create_documents_df(spark, texts), 4).select(
            "doc_id", "n_removed", "kept_text"
        ),
        [
            (1, 0, "a b c d e"),
            (2, 4, " x\ty\nz"),
            (3, 0, texts[2][1]),
            (0, 0, texts[3][1]),
        ],
    )


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 900), (7, 3), (12, 2)])
def test_repetitive_random_texts_match_brute_force(spark, width, vocabulary):
    texts = [
        (i, " ".join(generate_words(i, 2 * i, vocabulary))) for i in range(60)
    ] + generate_edge_case_texts(100)
    texts += [
        (70, "a " * 300),
        (71, "a " * 40),
        texts[50],
        (51, texts[52][1]),
        (-1, texts[30][1]),
    ]
    result_df = dedup_substrings(
        create_documents_df(spark, texts, clashing=True), width
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "removed_spans"),
        [
            (
                doc_id,
                len(brute_force.split_words(text)),
                brute_force.positions_to_spans(removed_positions),
            )
            for (doc_id, text), removed_positions in zip(
                texts, brute_force.find_duplicate_words(texts, width)
            )
        ],
    )


def test_deduplicates_passage_shared_by_all_documents(spark):
    passage = generate_words("passage", 55)
    texts = [(i, " ".join([f"start{i}", *passage, f"end{i}"])) for i in range(800)]
    result_df = dedup_substrings(create_documents_df(spark, texts)).select(
        "doc_id", "kept_text"
    )
    assert_rows_equal(
        result_df, [texts[0], *((i, f"start{i} end{i}") for i in range(1, 800))]
    )


def test_empty_input(spark):
    assert dedup_substrings(create_documents_df(spark, [])).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), removed_positions in zip(
        texts, brute_force.find_duplicate_words(texts, 50)
    ):
        words = brute_force.split_words(text)
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                brute_force.sha256(deduplicated_text),
            )
        )
    result_df = queries.repeated_passages(spark, sample_dir)
    assert_rows_equal(result_df, expected)
    assert_matches_sql(result_df, queries_sql.REPEATED_PASSAGES, sample_dir)
