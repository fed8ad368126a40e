"""Test the join, graph, overlap and coverage operators against brute-force results."""

from collections import Counter
from itertools import pairwise, permutations
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpgauge.operators import graphs, overlap
from helpgauge.operators.components import connected_components
from helpgauge.operators.coverage import greedy_cover
from helpgauge.operators.graphs import compute_absorption_probabilities
from helpgauge.operators.joins import join_counted, join_lookup
from helpgauge.operators.sizing import fits_broadcast, is_small
from helpgauge.sources.folders import materialize
from tests.comparison import collect_sorted_rows
from tests.scenarios import create_local_df

READ_SCHEMA = "uid STRING, eid STRING"
TRANSITION_SCHEMA = "node STRING, target STRING, probability DOUBLE"


def create_skewed_facts(spark):
    return spark.range(4000).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id % 50, 1)) AS key", "id"
    )


@pytest.mark.usefixtures("at_both_sizes")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, how):
    facts = create_skewed_facts(spark)
    lookup = spark.range(30).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        join_lookup(facts, lookup, ["key"], how)
    ) == collect_sorted_rows(facts.join(lookup, "key", how))


@pytest.mark.parametrize(
    ("n_rows", "padding", "fits"),
    [(0, 0, True), (1000, 10, True), (1000, 70_000, False)],
)
def test_fits_broadcast_uses_uncompressed_size(spark, n_rows, padding, fits):
    stored_df = materialize(
        spark.range(n_rows).selectExpr(f"repeat('x', {padding}) || id AS key")
    )
    assert is_small(stored_df)
    assert fits_broadcast(stored_df) == fits


def test_small_lookup_is_broadcast_when_fact_size_is_unknown(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    facts = spark.createDataFrame([(1,), (7,), (None,)], "id long")
    joined = join_lookup(facts, spark.range(5), ["id"])
    joined.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert joined.collect() == [(1,)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("join", [join_lookup, join_counted])
def test_large_lookup_join_spreads_skewed_key_across_partitions(spark, configure, join):
    configure(
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    lookup = spark.range(50).selectExpr("id AS key", "IF(id = 0, 2000, 80) AS n_rows")
    joined = join(create_skewed_facts(spark), lookup, ["key"])
    partition_sizes = joined.groupBy(F.spark_partition_id().alias("task")).count()
    assert max(count for _, count in partition_sizes.collect()) < 2 * 4000 / 8


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = Random(0).sample([f"p{number:02}" for number in range(24)], 24)
    edges = [*pairwise(path), *(("s9", f"s{number}") for number in range(5))]
    components = connected_components(
        create_local_df(spark, edges, "node STRING, other STRING")
    )
    nodes = sorted({node for edge in edges for node in edge})
    expected = [(node, "p00" if node in path else "s0") for node in nodes]
    assert collect_sorted_rows(components, "node", "component") == expected


@pytest.mark.parametrize("block_width", [2, 1024])
def test_absorption_probabilities_solve_linear_system(spark, block_width):
    direct_absorption = {"a": 0.5, "b": 0.0, "c": 0.2, "d": 0.0, "e": 0.0}
    edges = [
        ("a", "b", 0.1),
        ("b", "a", 0.1),
        ("b", "c", 0.3),
        ("c", "d", 0.5),
        ("d", "e", 0.9),
    ]
    transitions = [
        (node, None, prob) for node, prob in direct_absorption.items()
    ] + edges
    matrix = np.eye(5)
    for node, target, prob in edges:
        matrix["abcde".index(node), "abcde".index(target)] -= prob

    transitions = create_local_df(spark, transitions, TRANSITION_SCHEMA)
    probabilities = [
        prob
        for _, prob in collect_sorted_rows(
            compute_absorption_probabilities(transitions, 1e-9, block_width)
        )
    ]
    assert probabilities == pytest.approx(
        np.linalg.solve(matrix, list(direct_absorption.values())), abs=1e-9
    )
    assert probabilities[3:] == [0.0, 0.0]


def test_absorption_converges_quickly_on_bot_loop_of_100_000_reads(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_squared", Mock(wraps=graphs._squared))
    transitions = [
        ("a", "b", 1.0),
        ("a", None, 0.0),
        ("b", "a", 1 - 2e-5),
        ("b", None, 1e-5),
    ]
    probabilities = compute_absorption_probabilities(
        create_local_df(spark, transitions, TRANSITION_SCHEMA)
    )
    assert dict(collect_sorted_rows(probabilities)) == pytest.approx(
        {"a": 0.5, "b": 0.5}, abs=1e-9
    )
    assert graphs._squared.call_count < 25


@pytest.mark.parametrize("at_least", [1, 2])
def test_overlap_across_multiple_tiles_and_shards(spark, monkeypatch, at_least):
    monkeypatch.setattr(overlap, "SHARD_BYTES", 1000)
    rng = Random(0)
    catalogue = [f"a{number}" for number in range(20)]
    reads_by_user = {
        f"u{user}": rng.sample(catalogue, rng.randint(1, 6)) for user in range(40)
    }
    reads_by_user["guest"] = [*catalogue, "read once"]
    reads = [
        (user, article)
        for user, articles in reads_by_user.items()
        for article in articles
    ]
    reader_counts = Counter(article for _, article in reads)
    pair_counts = Counter(
        pair
        for articles in reads_by_user.values()
        for pair in permutations(articles, 2)
    )

    actual = overlap.shared_readers(
        create_local_df(spark, reads * 2, READ_SCHEMA), at_least, tile_width=4
    )
    assert collect_sorted_rows(
        actual, "eid", "other_eid", "readers", "other_readers", "shared_readers"
    ) == [
        (eid, other_eid, reader_counts[eid], reader_counts[other_eid], shared_count)
        for (eid, other_eid), shared_count in sorted(pair_counts.items())
        if shared_count >= at_least
    ]


def test_overlap_avoids_pair_explosion_for_user_who_read_every_article(spark):
    # Every article is read by the guest user and one other user, who reads exactly two articles.
    reads = spark.range(60_000).selectExpr(
        "explode(array('guest', string(id div 2))) AS uid", "string(100000 + id) AS eid"
    )
    actual = overlap.shared_readers(reads, at_least=2)
    assert collect_sorted_rows(actual.groupBy("shared_readers").count()) == [
        (2, 60_000)
    ]


def test_greedy_cover_maximizes_marginal_gain_and_stops_at_full_coverage(spark):
    users_by_article = {
        "big": "12345",
        "its twin": "1234",
        "small": "67",
        "tied": "67",
        "tiny": "18",
    }
    reads = create_local_df(
        spark,
        [(user, eid) for eid, uids in users_by_article.items() for user in uids],
        READ_SCHEMA,
    )
    selected = greedy_cover(reads, steps=10)
    assert collect_sorted_rows(selected) == [
        (1, "big", 5),
        (2, "small", 2),
        (3, "tiny", 1),
    ]
