"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.operators.joins import join_counted
from helpgauge.sources.folders import ScratchSpace, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node ID it can reach, as `component`.

    `input_edges` has the columns `node` and `other`. Each iteration reconnects edges to the
    minimum neighbour without increasing the edge count, until every component is a star. The
    number of iterations is logarithmic in the longest path, and the edges of a high-degree node
    are distributed across many tasks.
    """
    endpoints = F.greatest("node", "other").alias("high"), F.least(
        "node", "other"
    ).alias("low")
    step, next_step = _large_star, _small_star
    with ScratchSpace(input_edges.sparkSession) as scratch:
        edges = scratch.store(input_edges.select(*endpoints).distinct())
        while True:
            nodes = scratch.store(_find_min_neighbours(edges))
            if nodes.filter(
                (F.col("least") < F.col("node")) & (F.col("n_rows") > 1)
            ).isEmpty():
                return materialize(
                    nodes.select("node", F.col("least").alias("component"))
                )
            next_edges = scratch.store(
                step(edges, nodes).toDF("high", "low").distinct()
            )
            scratch.release(edges, nodes)
            edges, step, next_step = next_edges, next_step, step


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"), F.count("*").alias("n_rows")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_on_low = join_counted(edges, nodes.withColumnRenamed("node", "low"), ["low"])
    return joined_on_low.select("high", "least")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_on_high = join_counted(
        edges, nodes.withColumnRenamed("node", "high"), ["high"]
    )
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_on_high.select(source_node, "least")
