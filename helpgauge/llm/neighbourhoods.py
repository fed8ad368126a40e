"""Clustering of similar shingle sets within candidate neighbourhoods, without materializing pairs.

Each task compares the sets in one tile of a neighbourhood and emits the labels to merge. A large
neighbourhood is first split into overlapping tiles, which connects a cluster of near-duplicates in
linear time. A second pass compares only pairs that could still add an edge. It skips pairs where
both members are in the main component, or where both have too many exclusive shingles, as is
typical of pages generated from the same template.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpgauge.functions.columns import hash_bucket
from helpgauge.llm.parity_sketch import JaccardThreshold, merge_linked_labels
from helpgauge.llm.rows import DOCUMENT_KEYS
from helpgauge.operators.components import connected_components
from helpgauge.operators.joins import join_counted
from helpgauge.sources.folders import ScratchSpace

# A document occupies one slot in a tile, plus one slot per this many shingles.
SHINGLES_PER_SLOT = 1024

# Bit flags for a member's `kind`. Two members that share a flag need not be compared.
_IN_MAIN_COMPONENT, _TOO_OWN = 1, 2
_N_KINDS = 4


def cluster_similar_documents(
    members: DataFrame,
    shingle_sets: DataFrame,
    known_edges: DataFrame,
    threshold: JaccardThreshold,
    tile_seats: int,
) -> DataFrame:
    """Compute connected components from the known edges and those found in each neighbourhood.

    Args:
        members: Materialized rows of `hub` (the neighbourhood id), `doc_id` and `weight` (the
            document's shingle count plus `SHINGLES_PER_SLOT`).
        shingle_sets: Materialized rows of `doc_id`, `version` and sorted `shingles` per member.
        known_edges: Pairs of ids already known to be linked.
        threshold: The minimum Jaccard similarity for an edge.
        tile_seats: The number of slots in half a tile.
    """
    with ScratchSpace(members.sparkSession) as scratch:
        size_aggs = _block_count(tile_seats).alias("n_tiles"), F.count("*").alias(
            "n_rows"
        )
        hubs = scratch.store(members.groupBy("hub").agg(*size_aggs))
        initial_edges = scratch.store(
            _links(_assign_overlapping_tiles(members, hubs), shingle_sets, threshold)
        )
        components = connected_components(initial_edges.union(known_edges))
        large_hubs = hubs.filter(F.col("n_tiles") > 1)
        if large_hubs.isEmpty():
            return components
        large_hub_members = scratch.store(
            labelled(join_counted(members, large_hubs, ["hub"], "semi"), components)
        )
        candidates = scratch.store(
            _classify_members(large_hub_members, large_hubs, shingle_sets, threshold)
        )
        new_edges = scratch.store(
            _links(
                _assign_remaining_tiles(candidates, large_hubs, tile_seats),
                shingle_sets,
                threshold,
            )
        )
        return (
            components
            if new_edges.isEmpty()
            else connected_components(new_edges.union(components))
        )


def _block_count(tile_seats: int) -> Column:
    blocks_by_weight = F.sum("weight") / (tile_seats * SHINGLES_PER_SLOT)
    return F.ceil(F.least(blocks_by_weight, F.count("*") / 2))


def _assign_overlapping_tiles(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """Assign each member by hash to up to two tiles of its neighbourhood."""
    tiles = F.array(
        *(hash_bucket(["doc_id", F.lit(salt)], F.col("n_tiles")) for salt in (0, 1))
    )
    return join_counted(members, hubs, ["hub"]).select(
        "hub",
        F.explode(F.array_distinct(tiles)).alias("tile"),
        "doc_id",
        F.col("doc_id").alias("label"),
    )


def _classify_members(
    members: DataFrame,
    hubs: DataFrame,
    shingle_sets: DataFrame,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Return the labelled members that could meet the threshold, each with its `kind` flags.

    A shingle exclusive to one member is in its symmetric difference with every other member. In a
    similar pair, at least one set has no more exclusive shingles than its share of the allowed
    difference.
    """
    size = F.col("size")
    n_exclusive = F.zeroifnull("n_own")
    percent = threshold.percent
    exceeds_exclusive_limit = F.bool_and(
        n_exclusive * (100 + percent) > size * (100 - percent)
    )
    candidates = (
        _count_exclusive_shingles(
            shingle_sets.join(members.select("doc_id").distinct(), "doc_id")
        )
        .filter(100 * (size - n_exclusive) >= percent * size)
        .groupBy("doc_id")
        .agg(exceeds_exclusive_limit.cast("int").alias("too_own"))
    )
    components = members.groupBy("hub", "label").agg(F.sum("weight").alias("weight"))
    main_components = components.groupBy("hub").agg(
        F.max(F.struct("weight", "label")).alias("main")
    )
    in_main_component = (F.col("label") == F.col("main.label")).cast("int")
    kind = in_main_component * _IN_MAIN_COMPONENT + F.col("too_own") * _TOO_OWN
    eligible_members = join_counted(
        members.join(candidates, "doc_id"), main_components, ["hub"], counts=hubs
    )
    return eligible_members.select(*members.columns, kind.alias("kind"))


def _count_exclusive_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return each set's `size` and `n_own`, its count of shingles in no other set (null if zero)."""
    shingle_counts = (
        shingle_sets.select(*DOCUMENT_KEYS, F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            *(F.min(name).alias(name) for name in DOCUMENT_KEYS),
            F.count("*").alias("n_rows")
        )
    )
    exclusive_counts = (
        shingle_counts.filter(F.col("n_rows") == 1)
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.count("*").alias("n_own"))
    )
    sizes = shingle_sets.select(
        *DOCUMENT_KEYS, F.size("shingles").cast("long").alias("size")
    )
    return sizes.join(exclusive_counts, list(DOCUMENT_KEYS), "left")


def _assign_remaining_tiles(
    members: DataFrame, hubs: DataFrame, tile_seats: int
) -> DataFrame:
    """Split each neighbourhood into blocks by `kind`, with a tile per block pair sharing no flag."""
    block_counts = (
        members.groupBy("hub", "kind")
        .agg(_block_count(tile_seats).alias("count"))
        .groupBy("hub")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("kind", "count"))).alias(
                "n_blocks"
            )
        )
    )
    kind = F.col("kind")
    other_kind = F.col("other_kind")
    n_blocks = F.col("n_blocks")
    block = hash_bucket(["doc_id"], n_blocks[kind]) * _N_KINDS + kind
    other_block = F.col("other_place") * _N_KINDS + other_kind
    return (
        join_counted(members, block_counts, ["hub"], counts=hubs)
        .select("*", F.explode("n_blocks").alias("other_kind", "count"))
        .filter(kind.bitwiseAND(other_kind) == 0)
        .withColumn("other_place", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
        .select(
            "hub",
            F.sort_array(F.array(block, other_block)).alias("tile"),
            "doc_id",
            "label",
        )
    )


def labelled(docs: DataFrame, components: DataFrame) -> DataFrame:
    labelled_docs = docs.join(components.toDF("doc_id", "label"), "doc_id", "left")
    return labelled_docs.withColumn("label", F.coalesce("label", "doc_id"))


def _links(
    tiles: DataFrame, shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        shingles = [row.values.to_numpy().view(np.uint64) for row in tile["shingles"]]
        merged_labels = merge_linked_labels(shingles, labels, threshold)
        return pa.table({"node": labels, "other": merged_labels}).filter(
            labels != merged_labels
        )

    return (
        tiles.join(shingle_sets, "doc_id")
        .groupBy("hub", "tile")
        .applyInArrow(find_tile_edges, "node long, other long")
    )
