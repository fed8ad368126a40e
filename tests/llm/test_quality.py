"""Tests for quality rules and cutoff calibration."""

import math
import re

import numpy as np
import pytest

from helpgauge.llm import queries
from helpgauge.llm.quality import (
    METRIC_COLUMNS,
    CalibrationPolicy,
    calibrate_cutoffs,
    evaluate_quality,
)
from helpgauge.llm.risk_control import binomial_tail, select_cutoff_levels
from helpgauge.sources.folders import ScratchSpace
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_edge_case_texts,
    generate_words,
    assert_rows_equal,
    read_stored_rows,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_text_with_symbols(seed, interval):
    """Generate synthetic text with a `#` appended once every `interval` words."""
    return " ".join(
        word + "#" * (i % interval == 0)
        for i, word in enumerate(generate_words(seed, 60), 1)
    )


@pytest.mark.parametrize(("successes", "trials"), [(0, 0), (0, 90), (3, 40), (40, 40)])
def test_binomial_tail_is_exact(successes, trials):
    probabilities = (
        math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
        for k in range(successes + 1)
    )
    assert binomial_tail(successes, trials, 0.05) == pytest.approx(sum(probabilities))


def test_cutoff_above_false_rejection_limit_is_rarely_selected_despite_high_recall():
    # Cutoff level 1 rejects 1% of clean documents and level 2 rejects 5.5%. Only level 2 filters
    # out the junk documents.
    rng = np.random.default_rng(0)
    junk_counts = np.array([1, 10_000, 0])
    holdouts = rng.multinomial(400, [0.01, 0.045, 0.945], size=1000)
    selected_levels = [
        select_cutoff_levels(clean_counts, junk_counts, 0.05, 0.05).rungs
        for clean_counts in holdouts
    ]
    assert selected_levels.count((2,)) < 0.05 * len(selected_levels)
    assert select_cutoff_levels(
        np.array([0, 4, 396]), junk_counts, 0.05, 0.05
    ).rungs == (2,)


def test_calibrates_cutoffs_per_stratum(spark, at_both_sizes):
    doc_specs = [("en", 99, 1)] * 200 + [("en", 3, 0)] * 20 + [(None, 3, 1)] * 200
    doc_specs += (
        [(None, 1, 0)] * 20
        + [("thin", 99, 1)] * 5
        + [("thin", 1, 0), ("unseen", 1, None)]
    )
    texts = [
        (i, generate_text_with_symbols(i, interval), lang)
        for i, (lang, interval, _) in enumerate(doc_specs)
    ]
    label_rows = [(i, quality) for i, (_, _, quality) in enumerate(doc_specs)]
    docs_df = create_documents_df(spark, texts)
    labels_df = spark.createDataFrame([*label_rows, (0, 0)] * 2, LABEL_SCHEMA)
    expected = [
        (i, lang == "thin" or quality != 0)
        for i, (lang, _, quality) in enumerate(doc_specs)
    ]
    assert_rows_equal(
        evaluate_quality(docs_df, labels_df).select("doc_id", "kept"), expected
    )
    assert_rows_equal(
        calibrate_cutoffs(docs_df, labels_df).selectExpr(
            "tested_as", "cutoffs[0]", "n_clean", "n_junk"
        ),
        [('["en"]', 0.2, 200, 20), ("[null]", 0.5, 200, 20), ("pooled", None, 5, 1)],
    )


@pytest.mark.parametrize(("langs", "junk_kept"), [("a", False), ("abcd", True)])
def test_more_strata_require_larger_samples(spark, langs, junk_kept):
    # 70 clean documents bound the false rejection rate at 5% at significance level 0.05, but not
    # when that level is split across four strata.
    doc_specs = [(lang, quality) for lang in langs for quality in [1] * 70 + [0]]
    texts = [
        (i, generate_text_with_symbols(i, 99 if quality else 1), lang)
        for i, (lang, quality) in enumerate(doc_specs)
    ]
    labels_df = spark.createDataFrame(
        [(i, quality) for i, (_, quality) in enumerate(doc_specs)], LABEL_SCHEMA
    )
    result_df = evaluate_quality(
        create_documents_df(spark, texts), labels_df, CalibrationPolicy(min_clean=0)
    )
    assert result_df.filter("doc_id = 70").first().kept == junk_kept


def test_unlabeled_edge_case_rows_fall_back_to_base_rule(spark, at_both_sizes):
    repeated_words = generate_words(1, 25)
    texts = [
        *generate_edge_case_texts(0),
        (20, " ".join(repeated_words * 2 + generate_words(2, 50))),
        (21, " ".join(repeated_words * 2 + generate_words(2, 49))),
        (22, "a <b>\n\n \na <b>\na <b> \n \na <b>"),
    ]
    docs_df = create_documents_df(spark, texts, clashing=True)
    result_df = evaluate_quality(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    expected_metrics = [
        (doc_id, *brute_force.compute_quality_counts(text)) for doc_id, text in texts
    ]
    assert_rows_equal(
        result_df.select(
            "doc_id", *METRIC_COLUMNS[:5], "base_failed", "kept", "stratum"
        ),
        [(*row, not row[-1], [True]) for row in expected_metrics],
    )


def test_large_label_join_does_not_shuffle_text(
    spark, as_if_large, monkeypatch, capsys
):
    original_store = ScratchSpace.store

    def explain_and_store(scratch, df):
        df.explain("formatted")
        return original_store(scratch, df)

    monkeypatch.setattr(ScratchSpace, "store", explain_and_store)
    calibrate_cutoffs(
        create_documents_df(spark, [(1, generate_text_with_symbols(1, 99))]),
        spark.createDataFrame([(1, 1)], LABEL_SCHEMA),
    )
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert any("rungs#" in columns for columns in shuffle_inputs)
    assert not any("text#" in columns for columns in shuffle_inputs)


def test_empty_input(spark):
    assert (
        evaluate_quality(
            create_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
        ).collect()
        == []
    )


def test_query_on_sample_data(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        assert rows_by_id[doc_id][1:-1] == brute_force.compute_quality_counts(text)
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality")
    label_matches = [
        rows_by_id[i].kept == bool(quality)
        for i, quality in labels
        if not rows_by_id[i].base_failed
    ]
    assert np.mean(label_matches) > 0.98
