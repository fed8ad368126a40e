"""Suggest unread articles from what a user has read and where other readers went from there.

An article's score for a user is its popularity plus its affinity. Every link between two articles
has a weight, its share of the first one's moves, which is passed on to a user once for each day on
which they read that article. Every unread article has a score, and the best are found exactly.

Scores are never shuffled. A task holds the links into one tile of the catalogue while a shard of
the users streams past. It sums one user's score vector at a time and emits only its best entries,
so its memory does not depend on the number of users.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helpgauge.functions.columns import hash_bucket, int_divide
from helpgauge.functions.times import utc_date
from helpgauge.operators.actions import filter_reads_with_article
from helpgauge.operators.chains import count_transitions, count_article_transitions
from helpgauge.operators.joins import join_lookup
from helpgauge.operators.overlap import TILE_WIDTH, choose_user_shard_count
from helpgauge.operators.ranking import rank_rows, top_n
from helpgauge.rules import DEFAULT_RULES, Rules
from helpgauge.sources.folders import materialize

# The catalogue is dealt into enough tiles that each has at most this many links on average.
TILE_LINKS = 2**22

# Suggestions leave a task in batches of this many rows.
_BATCH_ROWS = 10_000

# Shares of moves are taken as if this many more had gone nowhere, which damps rare articles.
_PRIOR_TRANSITIONS = 10

# The weight of an article's link to itself: nothing makes up for having read it.
_EXCLUDED_SCORE = float("-inf")

# Popularity is a link from this rank, which no article has and every user starts from.
_GLOBAL_SOURCE = 0


def recommend(
    actions: DataFrame,
    rules: Rules = DEFAULT_RULES,
    listed: int = 5,
    tile_width: int = TILE_WIDTH,
) -> DataFrame:
    """For each user with a read, the best articles that others have read and they have not."""
    days = filter_reads_with_article(actions).select(
        "uid", "eid", utc_date("event_time").alias("day")
    )
    readings = materialize(days.distinct())
    articles = _rank_by_popularity(readings)
    links = _links(actions, articles, rules)
    shards = choose_user_shard_count(readings)
    last_rank = articles.count()
    tiles = max(last_rank // tile_width, links.count() // TILE_LINKS) + 1

    own = readings.groupBy("uid", "eid").agg(F.count("*").alias("days"))
    own = join_lookup(own, articles, ["eid"]).select(
        hash_bucket(["uid"], shards).alias("shard"),
        _explode_range(tiles).alias("tile"),
        "uid",
        F.col("rank").alias("source"),
        F.col("days").cast("double").alias("weight"),
    )
    # Dealing the ranks out in turn spreads the popular articles, which have the most links.
    links = links.select(
        _explode_range(shards).alias("shard"),
        (F.col("target") % tiles).alias("tile"),
        "source",
        int_divide("target", tiles).alias("slot"),
        "weight",
    )
    best = (
        own.unionByName(links, allowMissingColumns=True)
        .select("shard", "tile", "uid", "source", "slot", "weight")
        .fillna({"slot": 0})
        .repartition("shard", "tile")
        .sortWithinPartitions("shard", "tile", F.asc_nulls_first("uid"), "source")
        .mapInArrow(
            _make_tile_top_k(listed, tiles, width=last_rank // tiles + 1),
            "uid STRING, rank BIGINT, score DOUBLE",
        )
    )
    chosen = top_n(best, listed, [F.desc("score"), "rank"], per=["uid"])
    return join_lookup(chosen, articles, ["rank"]).select("uid", "place", "eid")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _links(actions: DataFrame, articles: DataFrame, rules: Rules) -> DataFrame:
    """The `weight` that reading the article ranked `source` adds to the one ranked `target`."""
    all_moves = F.sum("moves").over(Window.partitionBy("eid"))
    onward = (
        count_article_transitions(count_transitions(actions, rules))
        .withColumn("weight", F.col("moves") / (all_moves + _PRIOR_TRANSITIONS))
        .join(articles.select("eid", F.col("rank").alias("source")), "eid")
        .join(articles.select("eid", "rank").toDF("other_eid", "target"), "other_eid")
        .select("source", "target", "weight")
    )
    itself = articles.select("rank", "rank", F.lit(_EXCLUDED_SCORE))
    popular = articles.select(F.lit(_GLOBAL_SOURCE), "rank", "popularity")
    return materialize(onward.union(itself).union(popular))


def _make_tile_top_k(listed: int, tiles: int, width: int) -> Callable:
    """Turn rows of `shard`, `tile`, `uid`, `source`, `slot` and `weight` into the best per user.

    The rows must be sorted by the first four. A tile's links have no `uid` and come first. The
    other rows are readings, weighted by their days. A batch may end anywhere.
    """
    schema = pa.schema({"uid": "string", "rank": "int64", "score": "double"})

    # Nested functions are shipped whole, so executors need not have this package installed.
    def rows_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(np.asarray(column).tolist() for column in batch.columns))

    def by_source(links: Iterator[tuple]) -> Iterator[tuple]:
        for source, onward in groupby(links, itemgetter(3)):
            *_, slots, weights = zip(*onward)
            yield source, (np.array(slots), np.array(weights))

    def scores_by_user(rows: Iterator[tuple]) -> Iterator[tuple[str, np.ndarray]]:
        vectors = {}
        popularity = np.full(width, _EXCLUDED_SCORE)
        for uid, own in groupby(rows, itemgetter(2)):
            if uid is None:
                vectors = dict(by_source(own))
                popularity.put(*vectors[_GLOBAL_SOURCE])
                continue
            scores = popularity.copy()
            for *_, source, _, days in own:
                if source in vectors:
                    slots, weights = vectors[source]
                    scores[slots] += days * weights
            # Rounding keeps the order of a floating-point sum from deciding ties.
            yield uid, scores.round(9)

    def suggestions(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, tile), in_tile in groupby(rows, itemgetter(0, 1)):
            for uid, scores in scores_by_user(in_tile):
                for _ in range(min(listed, np.count_nonzero(scores > _EXCLUDED_SCORE))):
                    slot = scores.argmax()
                    yield uid, slot * tiles + tile, scores[slot]
                    scores[slot] = _EXCLUDED_SCORE

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = suggestions(rows_in(batches))
        while rows := list(islice(found, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return best


def _rank_by_popularity(readings: DataFrame) -> DataFrame:
    """Every article with its `popularity`, as a share of the whole, and its `rank` from 1.

    Days are combined by their square roots, so that one outage does not make an article popular.
    """
    steady = (
        readings.groupBy("eid", "day")
        .count()
        .groupBy("eid")
        .agg(F.rint(F.sum(F.sqrt("count")) ** 2).alias("weight"))
    )
    articles = rank_rows(steady, "weight", "eid")
    [[total]] = articles.agg(F.sum("weight")).collect()
    return articles.select(
        "eid", "rank", (F.col("weight") / F.lit(total)).alias("popularity")
    )
