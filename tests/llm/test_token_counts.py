"""Tests that incremental token counts match a full re-encoding of the edited text."""

import random

import pytest
from pyspark.sql import functions as F

from helpgauge.llm import queries, token_counts
from helpgauge.llm.bpe import codec_of
from helpgauge.llm.token_counts import apply_edits, build_tree, count_tokens, edit_text
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_edge_case_texts,
    generate_words,
    assert_rows_equal,
    read_stored_rows,
)

EDITS_TYPE = "array<struct<start: int, end: int, replacement: string>>"


def make_edit(start, end, replacement):
    return {"start": start, "end": end, "replacement": replacement}


@pytest.mark.parametrize("leaf_size", [1, 2, 16])
def test_counts_match_tiktoken_after_repeated_edits(
    vocabulary, tiktoken_ids, monkeypatch, leaf_size
):
    monkeypatch.setattr(token_counts, "PRE_TOKENS_PER_LEAF", leaf_size)
    codec = codec_of(vocabulary)
    rng = random.Random(leaf_size)

    def generate_text(lengths):
        return "".join(rng.choices("  \n''rellsv1.é", k=rng.choice(lengths)))

    for _ in range(600):
        text = generate_text([0, 3, 30, 200])
        tree = build_tree(codec, text)
        for _ in range(5):
            offsets = sorted(rng.choices(range(len(text) + 1), k=2 * rng.randint(1, 4)))
            ends = [
                min(b, a + rng.choice([0, 1, 999]))
                for a, b in zip(offsets[::2], offsets[1::2])
            ]
            edits = [
                make_edit(a, b, generate_text([0, 1, 2, 80]))
                for a, b in zip(offsets[::2], ends)
            ]
            expected = text
            for edit in reversed(edits):
                expected = (
                    expected[: edit["start"]]
                    + edit["replacement"]
                    + expected[edit["end"] :]
                )
            text, _ = edit_text(codec, tree, text, edits)
            assert (text, tree.n_tokens) == (expected, len(tiktoken_ids(expected)))
            assert tree.leaves.sum(axis=0).tolist() == [len(text), tree.n_tokens]


def test_reencodes_only_text_near_edits(vocabulary):
    codec = codec_of(vocabulary)
    text = " ".join(generate_words(0, 20_000))
    edits = [make_edit(start, start + 3, "new words") for start in (0, 50_000, 100_000)]
    assert edit_text(codec, build_tree(codec, text), text, edits)[1] < 500


def test_applies_edge_case_edits_to_stored_trees(
    spark, vocabulary, tiktoken_ids, tmp_path
):
    cases = [
        ("one two", None, "one two"),
        (None, [], None),
        (None, [(0, 0, "new")], "new"),
        ("one two", [(4, 99, None), (-5, 1, "O")], "One "),
        ("one two", [(1, 5, "-"), (2, 6, "+"), None, (None, 1, "x")], "o-+o"),
        ("ab", [(1, 1, "2"), (1, 1, "1")], "a21b"),
    ]
    input_df = spark.createDataFrame(
        [case[:2] for case in cases], f"text string, edits {EDITS_TYPE}"
    )
    count_tokens(input_df, vocabulary).write.parquet(f"{tmp_path}/counted")
    edited_df = apply_edits(spark.read.parquet(f"{tmp_path}/counted"), vocabulary)
    assert_rows_equal(
        edited_df.select("text", "n_tokens"),
        [(c[2], len(tiktoken_ids(c[2]))) for c in cases],
    )


def test_counts_tokens_in_edge_case_rows(spark, vocabulary, tiktoken_ids):
    texts = generate_edge_case_texts(0)
    counts_df = count_tokens(
        create_documents_df(spark, texts, clashing=True), vocabulary
    )
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(i, len(tiktoken_ids(t))) for i, t in texts],
    )


def test_empty_input(spark, vocabulary):
    counts_df = count_tokens(create_documents_df(spark, []), vocabulary)
    edited_df = apply_edits(
        counts_df.withColumn("edits", F.lit(None).cast(EDITS_TYPE)), vocabulary
    )
    assert edited_df.collect() == []


def test_query_on_sample_data(spark, sample_dir, tiktoken_ids):
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        pii_positions = {
            i for _, *span in brute_force.personal_spans(text) for i in range(*span)
        }
        spans = brute_force.positions_to_spans(pii_positions)
        redacted = text
        for start, end in reversed(spans):
            redacted = redacted[:start] + queries.REDACTION + redacted[end:]
        expected.append(
            (doc_id, len(tiktoken_ids(text)), len(spans), len(tiktoken_ids(redacted)))
        )
    assert_rows_equal(
        queries.tokens_after_redaction(spark, sample_dir).drop("reencoded_chars"),
        expected,
    )
