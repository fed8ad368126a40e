"""Tests for the Jaccard similarity join."""

import random

import numpy as np
import pytest

from helpgauge.llm import neighbourhoods, queries, queries_sql
from helpgauge.llm.jaccard import find_jaccard_components
from helpgauge.llm.parity_sketch import JaccardThreshold, generate_pigeonhole_keys
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_edge_case_texts,
    generate_words,
    assert_rows_equal,
    read_stored_rows,
)

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id"


@pytest.mark.parametrize("percent", [30, 80, 95, 100])
def test_sets_at_threshold_share_more_keys_than_can_be_dropped(percent):
    rng = np.random.default_rng(percent)
    threshold = JaccardThreshold(percent)
    for union_size in [*range(1, 300), 5_000]:
        shingles = rng.integers(0, 2**64, union_size, np.uint64)
        n_differing = union_size * (100 - percent) // 100
        for n_left_only in {0, n_differing // 2}:
            left, right = (
                shingles[: union_size - n_differing + n_left_only],
                shingles[n_left_only:],
            )
            left_keys_by_band = {
                band: set(keys)
                for band, _, keys in generate_pigeonhole_keys(left, threshold)
            }
            assert any(
                len(left_keys_by_band.get(band, set()) & set(keys)) > n_droppable
                for band, n_droppable, keys in generate_pigeonhole_keys(
                    right, threshold
                )
            )


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    words = generate_words(0, 200)
    texts = [
        (i, " ".join(words[: size + 4])) for i, size in enumerate([125, 100, 80, 63])
    ]
    texts += [
        (10, "Two Words"),
        (11, "two\nwords"),
        (12, "É"),
        (13, "é"),
        (14, ""),
        (15, ""),
    ]
    assert_rows_equal(
        find_jaccard_components(create_documents_df(spark, texts)).select(
            "doc_id", "component_id"
        ),
        {
            0: 0,
            1: 0,
            2: 0,
            3: 3,
            10: 10,
            11: 10,
            12: 12,
            13: 13,
            14: 14,
            15: 15,
        }.items(),
    )


@pytest.mark.parametrize(("width", "percent", "tile_seats"), [(5, 80, 8), (1, 97, 256)])
def test_large_near_duplicate_clusters_match_brute_force(
    spark, width, percent, tile_seats
):
    rng = random.Random(width)
    texts = generate_edge_case_texts(1000)
    for doc_id in rng.sample(range(400), 400):
        words = generate_words(doc_id % 3, 70)
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(0, 70, 6)] = rng.choice("abc")
        texts.append((doc_id, " ".join(words)))
    texts += [(doc_id, "a crowd of equal texts") for doc_id in range(2000, 2300)]
    texts.append((2000, texts[20][1]))
    result_df = find_jaccard_components(
        create_documents_df(spark, texts, clashing=True), width, percent, tile_seats
    )
    expected = brute_force.jaccard_groups(texts, width, percent)
    assert 20 < len({component_id for _, _, component_id in expected}) < 380
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), expected)


def test_templated_pages_are_compared_with_template_but_not_each_other(
    spark, monkeypatch
):
    template = generate_words("template", 104)
    texts = [
        (i, " ".join(template + generate_words(i, 20 + 20 * (i % 2))))
        for i in range(600)
    ]
    texts.append((600, " ".join(template)))
    tile_row_counts = []
    original_links = neighbourhoods._links

    def links_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(neighbourhoods, "_links", links_spy)
    result_df = find_jaccard_components(
        create_documents_df(spark, texts), tile_seats=16
    )
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS), brute_force.jaccard_groups(texts)
    )
    assert tile_row_counts[1] < tile_row_counts[0]


def test_empty_input(spark):
    assert find_jaccard_components(create_documents_df(spark, [])).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    expected = brute_force.jaccard_groups(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_rows_equal(result_df, expected)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_GROUPS, sample_dir)
