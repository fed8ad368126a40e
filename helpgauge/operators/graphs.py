"""Random walk absorption probabilities, by repeated squaring of a block transition matrix.

Each iteration doubles the walk length covered, so a cycle that takes a million steps to exit costs
only about twenty extra iterations. Only non-zero blocks and cells are stored, and each task
multiplies one pair of blocks at a time.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.functions.columns import int_divide
from helpgauge.operators.joins import join_lookup
from helpgauge.operators.ranking import rank_rows
from helpgauge.sources.folders import ScratchSpace, materialize

BLOCK_WIDTH = 1024

# The goal is an absorbing state. All other nodes are indexed from 1.
_GOAL_INDEX = 0

# Cells are indexed in row-major order within a block. `under_way` is the block's maximum row sum,
# excluding the goal column: the probability of being at a transient node.
_BLOCK_SCHEMA = "down BIGINT, across BIGINT, cells ARRAY<BIGINT>, chances ARRAY<DOUBLE>, under_way DOUBLE"


def compute_absorption_probabilities(
    steps: DataFrame, tolerance: float = 1e-13, block_width: int = BLOCK_WIDTH
) -> DataFrame:
    """Compute the probability (`chance`) that a random walk from each `node` reaches the goal.

    Args:
        steps: Transitions as `node`, `target` and `probability`. Every node has exactly one row
            with a null target, for its transition to the goal. If a node's probabilities sum to
            less than 1, the remainder is absorbed elsewhere. Walks must end with probability 1.
        tolerance: Maximum allowed error. Iteration stops once the unabsorbed probability is at
            most this value.
        block_width: Maximum nodes per block. Each task holds a few square matrices of this width.
    """
    with ScratchSpace(steps.sparkSession) as scratch:
        steps = scratch.store(steps)
        nodes = rank_rows(steps.groupBy("node").count(), "count", "node").select(
            "node", "rank"
        )
        width = min(block_width, nodes.count() + 1)
        matrix = scratch.store(_build_transition_blocks(steps, nodes, width))
        while _max_unabsorbed_probability(matrix) > tolerance:
            previous_matrix, matrix = matrix, scratch.store(_squared(matrix, width))
            scratch.release(previous_matrix)
        goal_entries = (
            matrix.filter(F.col("across") == 0)
            .select(
                "down",
                F.inline(F.arrays_zip("cells", "chances")).alias("cell", "chance"),
            )
            .filter(F.col("cell") % width == _GOAL_INDEX)
            .withColumn("rank", F.col("down") * width + int_divide("cell", width))
        )
        probabilities = nodes.join(goal_entries, "rank", "left")
        return materialize(
            probabilities.select("node", F.zeroifnull("chance").alias("chance"))
        )


def _build_transition_blocks(
    steps: DataFrame, nodes: DataFrame, width: int
) -> DataFrame:
    targets = nodes.toDF("target", "to")
    indexed_steps = join_lookup(
        join_lookup(steps, nodes, ["node"]), targets, ["target"], "left"
    )
    goal_self_loop = steps.sparkSession.range(1).select(
        F.lit(_GOAL_INDEX), F.lit(_GOAL_INDEX), F.lit(1.0)
    )
    cell_index = F.col("rank") % width * width + F.col("to") % width
    return (
        indexed_steps.select(
            "rank", F.coalesce("to", F.lit(_GOAL_INDEX)).alias("to"), "probability"
        )
        .union(goal_self_loop)
        .groupBy(
            int_divide("rank", width).alias("down"),
            int_divide("to", width).alias("across"),
        )
        .agg(
            F.collect_list(F.struct(cell_index.alias("cells"), "probability")).alias(
                "filled"
            )
        )
        .select(
            "down",
            "across",
            "filled.cells",
            F.col("filled.probability").alias("chances"),
        )
        .withColumn("under_way", F.lit(1.0))
    )


def _max_unabsorbed_probability(matrix: DataFrame) -> float:
    block_row_sums = matrix.groupBy("down").agg(F.sum("under_way").alias("share"))
    return block_row_sums.agg(F.max("share")).first()[0]


def _squared(matrix: DataFrame, width: int) -> DataFrame:
    block = F.struct("cells", "chances")
    left = matrix.select("down", F.col("across").alias("via"), block.alias("first"))
    right = matrix.select(F.col("down").alias("via"), "across", block.alias("second"))
    return (
        left.join(right, "via")
        .groupBy("down", "across")
        .applyInArrow(_make_block_multiplier(width), _BLOCK_SCHEMA)
    )


def _make_block_multiplier(width: int) -> Callable:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def to_dense(block: pa.StructScalar) -> np.ndarray:
        cells = block["cells"].values.to_numpy()
        probabilities = block["chances"].values.to_numpy()
        return np.bincount(cells, probabilities, width * width).reshape(width, width)

    def multiply(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        product = sum(
            to_dense(left) @ to_dense(right)
            for batch in batches
            for left, right in zip(batch["first"], batch["second"])
        )
        if len(cells := np.flatnonzero(product)):
            block = {
                "down": key[0].as_py(),
                "across": key[1].as_py(),
                "cells": cells,
                "chances": product.ravel()[cells],
            }
            if block["across"] == 0:
                product[:, _GOAL_INDEX] = 0
            yield pa.RecordBatch.from_pylist(
                [block | {"under_way": product.sum(axis=1).max()}]
            )

    return multiply
