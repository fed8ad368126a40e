"""Shared reader counts per article pair, by block-multiplying the user-article matrix with itself.

A self-join on user would emit a row for every pair of articles a user has read, which explodes for
shared accounts that have read them all. Instead, articles are ranked by reader count and split
into tiles. Each task takes a pair of tiles and a shard of users, accumulates co-occurrence counts
in a fixed-size matrix, and emits only the non-zero cells. Most catalogues fit in a single tile.

When pairs need at least two shared readers, one user can be excluded from the product, because
every qualifying pair is still found through another user. The user with the most articles is
excluded, and their contribution is added back afterwards.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.functions.columns import hash_bucket, int_divide
from helpgauge.operators.joins import join_lookup
from helpgauge.operators.ranking import rank_rows
from helpgauge.operators.sizing import estimate_input_bytes
from helpgauge.sources.folders import materialize

TILE_WIDTH = 4096

# Bytes of materialized reads per user shard. Shards grow beyond this once there is one per task.
SHARD_BYTES = 16 * 2**20


def shared_readers(
    reads: DataFrame, at_least: int = 1, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Return pairs of distinct articles with `at_least` readers in common, in both orders.

    Args:
        reads: Non-null (`uid`, `eid`) pairs. Duplicates are counted once.
        at_least: Minimum number of shared readers for a pair to be included.
        tile_width: Maximum articles per tile. Each task holds `tile_width ** 2` counters.

    Returns:
        `eid`, `other_eid`, their `readers` and `other_readers`, and their `shared_readers`.
    """
    reads = materialize(reads.select("uid", "eid").distinct())
    is_excluded_user = F.col("uid").isin(
        _get_top_readers(reads, count=int(at_least > 1))
    )
    reader_counts = reads.groupBy("eid").agg(
        F.count("*").alias("readers"), F.count_if(is_excluded_user).alias("aside")
    )
    articles = rank_rows(
        reader_counts.filter(F.col("readers") >= at_least), "readers", "eid"
    )
    other_articles = articles.toDF(*(f"other_{name}" for name in articles.columns))

    indexed_reads = join_lookup(reads.filter(~is_excluded_user), articles, ["eid"])
    pairs = _count_shared_readers(
        indexed_reads,
        min(tile_width, articles.count() + 1),
        choose_user_shard_count(reads),
    )
    shared_count = F.col("shared") + F.col("aside") * F.col("other_aside")
    return (
        join_lookup(
            join_lookup(pairs, articles, ["rank"]), other_articles, ["other_rank"]
        )
        .select(
            "eid",
            "other_eid",
            "readers",
            "other_readers",
            shared_count.alias("shared_readers"),
        )
        .filter(F.col("shared_readers") >= at_least)
    )


def choose_user_shard_count(reads: DataFrame) -> int:
    """Choose the number of user shards for materialized `reads`, given one matrix per shard."""
    shuffle_partitions = int(
        reads.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return min(estimate_input_bytes(reads) // SHARD_BYTES + 1, shuffle_partitions)


def _get_top_readers(reads: DataFrame, count: int) -> list[str]:
    ranked_users = reads.groupBy("uid").count().orderBy(F.desc("count"))
    return [row["uid"] for row in ranked_users.take(count)]


def _count_shared_readers(reads: DataFrame, width: int, num_shards: int) -> DataFrame:
    """Count `shared` readers per (`rank`, `other_rank`) pair, omitting pairs with none."""
    symmetric_pairs = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "rank", "other_rank"
    )
    return (
        _build_tile_pairs(reads, width)
        .groupBy("tile", "other_tile", hash_bucket(["uid"], num_shards))
        .applyInArrow(
            _make_tile_multiplier(width), "low BIGINT, high BIGINT, readers BIGINT"
        )
        .groupBy("low", "high")
        .agg(F.sum("readers").alias("shared"))
        .select(symmetric_pairs, "shared")
    )


def _build_tile_pairs(reads: DataFrame, width: int) -> DataFrame:
    """Return one row per user and tile pair, with the offsets of the articles read in each tile."""
    tiles = reads.groupBy("uid", int_divide("rank", width).alias("tile")).agg(
        F.collect_list((F.col("rank") % width).cast("int")).alias("slots")
    )
    other_tiles = tiles.toDF("uid", "other_tile", "other_slots")
    return tiles.join(other_tiles, "uid").filter(F.col("tile") <= F.col("other_tile"))


def _make_tile_multiplier(width: int) -> Callable:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def multiply(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(width * width, np.int32)
        for batch in batches:
            offsets = batch["slots"].flatten().to_numpy()
            user_indices = batch["slots"].value_parent_indices()
            # Each read increments one matrix row at its user's offsets in the other tile.
            # Processing `width` reads at a time keeps the index arrays no larger than the matrix.
            for start in range(0, len(offsets), width):
                other_offsets = batch["other_slots"].take(
                    user_indices.slice(start, width)
                )
                rows = offsets[start + other_offsets.value_parent_indices().to_numpy()]
                np.add.at(
                    counts,
                    rows * width + other_offsets.flatten().to_numpy(),
                    np.int32(1),
                )
        cells = np.flatnonzero(counts)
        low = key[0].as_py() * width + cells // width
        high = key[1].as_py() * width + cells % width
        columns = {"low": low, "high": high, "readers": counts[cells].astype(np.int64)}
        yield pa.record_batch(columns).filter(low < high)

    return multiply
