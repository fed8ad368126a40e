"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from helpgauge.sources.folders import materialize
from tests.llm.corpora import (
    create_documents_df,
    generate_edge_case_texts,
    generate_words,
    assert_rows_equal,
)

LEAKED_BENCHMARK_TEXT = " ".join(generate_words("leak", 12))


def generate_paragraph(seed):
    return " ".join(generate_words(seed, 80))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    shared_text = f"{generate_paragraph('first')}\n{generate_paragraph('second')}"
    texts = [
        (1, shared_text),
        (2, "too short"),
        (3, shared_text),
        (4, f"{shared_text}\n{generate_paragraph(4)}"),
        (5, generate_paragraph(5)),
        (6, f"{generate_paragraph(5)} more"),
        (7, f"{generate_paragraph(7)} {LEAKED_BENCHMARK_TEXT}"),
        (8, None),
    ]
    tables = {
        "documents": create_documents_df(spark, texts),
        "labels": spark.createDataFrame([(1, 1)], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, LEAKED_BENCHMARK_TEXT)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, corpus_dir, tiktoken_ids):
    expected_texts = {
        1: f"{generate_paragraph('first')}\n{generate_paragraph('second')}",
        4: generate_paragraph(4),
        5: generate_paragraph(5),
    }
    assert_rows_equal(
        corpus_pipeline.run(spark, corpus_dir).select(
            "doc_id", "token_ids", "lossless"
        ),
        [(doc_id, tiktoken_ids(text), True) for doc_id, text in expected_texts.items()],
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [5, 6, 7, 8]),
        ("line_dedup", range(10)),
        ("near_duplicates", range(7)),
        ("decontamination", range(10)),
    ],
)
def test_stage_preserves_schema_and_retained_edge_case_rows(
    spark, corpus_dir, name, kept
):
    docs_df = create_documents_df(spark, generate_edge_case_texts(0), clashing=True)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        result_df, [row for index, row in enumerate(docs_df.collect()) if index in kept]
    )


def test_edge_case_rows_are_encoded_losslessly(spark, corpus_dir):
    docs_df = create_documents_df(spark, generate_edge_case_texts(0), clashing=True)
    encoded_df = corpus_pipeline.encode_texts(spark, docs_df, corpus_dir)
    assert [row.lossless for row in encoded_df.collect()] == [True] * 10


def test_line_dedup_updates_n_chars(spark, corpus_dir):
    docs_df = create_documents_df(spark, [(1, "a\nb"), (2, "a\nb\né")])
    deduplicated_df = corpus_pipeline.delete_repeated_lines(spark, docs_df, corpus_dir)
    assert_rows_equal(
        deduplicated_df.select("text", "n_chars"), [("a\nb", 3), ("é", 1)]
    )


def test_line_dedup_keeps_first_occurrence_of_single_line(spark, corpus_dir):
    docs_df = create_documents_df(
        spark, [(1, "a\nb"), (2, "x\nb\ny"), (3, "b"), (4, "p\nq\np")]
    )
    deduplicated_df = corpus_pipeline.delete_repeated_lines(spark, docs_df, corpus_dir)
    expected = [(1, "a\nb", 3), (2, "x\ny", 3), (4, "p\nq", 3)]
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_input(spark, corpus_dir):
    docs_df = create_documents_df(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
    assert docs_df.collect() == []
