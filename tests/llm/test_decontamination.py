"""Tests for benchmark decontamination."""

import pytest

from helpgauge.llm import queries, queries_sql
from helpgauge.llm.decontamination import decontaminate
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_edge_case_texts,
    generate_words,
    assert_rows_equal,
    read_stored_rows,
)

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def test_removes_matches_ignoring_case_and_punctuation(spark):
    benchmark_df = spark.createDataFrame(
        [(7, "One two three four"), (8, "Émile")], BENCHMARK_ITEM_SCHEMA
    )
    docs_df = create_documents_df(
        spark, [(1, " Say: ONE, two-three!\nNow."), (2, "émile one two"), (3, None)]
    )
    assert_rows_equal(
        decontaminate(docs_df, benchmark_df, window=3).select(
            "doc_id", "n_hit", "item_ids", "clean_text"
        ),
        [(1, 3, [7], " Say: Now."), (2, 0, [], "émile one two"), (3, 0, [], None)],
    )


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 4_000])
def test_edge_case_rows_match_brute_force_across_broadcast_limits(
    spark, max_broadcast_bytes
):
    items = [
        (i, " ".join(generate_words(f"item {i}", 3 + i, vocabulary=4)))
        for i in range(12)
    ]
    items += [items[5], (None, "w0 w0 w0 w0"), (20, None), (21, "?!"), (22, "😀")]
    texts = [
        (i, ", ".join(generate_words(i, 3 * i, vocabulary=4))) for i in range(40)
    ] + generate_edge_case_texts(100)
    texts += [texts[39], (None, texts[38][1]), (39, texts[37][1])]
    docs_df = create_documents_df(spark, texts, clashing=True)
    benchmark_df = spark.createDataFrame(items, BENCHMARK_ITEM_SCHEMA)
    result_df = decontaminate(docs_df, benchmark_df, 5, max_broadcast_bytes)
    hits = brute_force.find_benchmark_hits([text for _, text in texts], items, 5)
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "hit_spans", "item_ids", "contaminated"),
        [
            (
                doc_id,
                len(words),
                brute_force.positions_to_spans(hit_positions),
                sorted(item_ids),
                bool(hit_positions),
            )
            for (doc_id, _), (words, hit_positions, item_ids) in zip(texts, hits)
        ],
    )


def test_empty_tables(spark):
    empty_df = spark.createDataFrame([], BENCHMARK_ITEM_SCHEMA)
    benchmark_df = spark.createDataFrame([(1, "a")], BENCHMARK_ITEM_SCHEMA)
    assert decontaminate(create_documents_df(spark, []), benchmark_df).collect() == []
    assert (
        not decontaminate(create_documents_df(spark, [(1, "a")]), empty_df)
        .first()
        .contaminated
    )


def test_query_on_sample_data(spark, sample_dir):
    doc_ids, texts = zip(*read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    hits = brute_force.find_benchmark_hits(
        texts, read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    )
    expected = []
    for doc_id, (words, hit_positions, item_ids) in zip(doc_ids, hits):
        digest = brute_force.sha256(",".join(sorted(map(str, item_ids))))
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert_rows_equal(result_df, expected)
    assert_matches_sql(result_df, queries_sql.BENCHMARK_OVERLAP, sample_dir)
