"""Build a generalized suffix array and its LCP array by distributed prefix doubling.

A suffix's rank orders it by its first `prefix_length` symbols. Combining the ranks at multiples of
that offset orders it by a longer prefix. Each pass combines four ranks, giving two doublings per
sort. Only distinct rank tuples are sorted, so duplicate suffixes do not cause partition skew.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helpgauge.llm.scans import MAX, with_exclusive_scan
from helpgauge.operators.joins import join_counted
from helpgauge.sources.folders import ScratchSpace

DOUBLINGS_PER_PASS = 2

_PART_COLUMNS = [f"part_{index}" for index in range(2**DOUBLINGS_PER_PASS)]
_END_SENTINEL = 0


class SuffixArray(NamedTuple):
    """Sorted suffixes, with identical suffixes deduplicated into one entry.

    Attributes:
        suffixes: The input rows, each with the `rank` of the suffix starting at that position.
        entries: One row per `rank`, for `n_rows` suffixes of `length` symbols. `lcp` is the longest
            common prefix length with the previous entry. Ranks are positive and ordered, with gaps.
    """

    suffixes: DataFrame
    entries: DataFrame


def build_suffix_array(
    symbols: DataFrame, sequence_keys: Sequence[str], scratch: ScratchSpace
) -> SuffixArray:
    """Sort all suffixes of all sequences.

    Args:
        symbols: Materialized rows with the `sequence_keys` columns, a contiguous `position`, the
            `length` of the suffix starting there, and the symbol encoded as a positive `rank`.
        sequence_keys: The columns that identify a sequence.
        scratch: Scratch space in which the result is stored.
    """
    sequence_window = Window.partitionBy(*sequence_keys).orderBy("position")
    max_length = symbols.agg(F.max("length")).first()[0] or 0
    suffixes, levels, prefix_length, stale_dfs = symbols, [], 1, []
    while not levels or prefix_length < max_length:
        parts = {
            part: F.lead("rank", index * prefix_length, _END_SENTINEL).over(
                sequence_window
            )
            for index, part in enumerate(_PART_COLUMNS)
        }
        tuples = scratch.store(suffixes.withColumns(parts).drop("rank"))
        scratch.release(*stale_dfs)
        levels.append(scratch.store(_rank_tuples(tuples)))
        suffixes = join_counted(
            tuples, levels[-1].drop("length"), _PART_COLUMNS
        ).select(symbols.columns)
        prefix_length, stale_dfs = prefix_length * len(_PART_COLUMNS), [tuples]
    return SuffixArray(suffixes, scratch.store(_with_common_prefixes(levels)))


def find_lcp_intervals(entries: DataFrame, min_length: int) -> DataFrame:
    """Split the array into maximal intervals with a common prefix of at least `min_length` symbols.

    Returns:
        `rank`, `n_rows`, `interval` (its first rank) and `depth`. The minimum depth in an interval
        is the length of the prefix that all its suffixes share.
    """
    is_start = F.col("lcp") < min_length
    start_rank = F.when(is_start, F.col("rank"))
    return _with_preceding_max(
        entries.filter(F.col("length") >= min_length), "opened", start_rank
    ).select(
        "rank",
        "n_rows",
        F.coalesce(start_rank, "opened").alias("interval"),
        F.when(is_start, F.col("length")).otherwise(F.col("lcp")).alias("depth"),
    )


def _rank_tuples(tuples: DataFrame) -> DataFrame:
    return (
        tuples.groupBy(*_PART_COLUMNS)
        .agg(F.count("*").alias("n_rows"), F.min("length").alias("length"))
        .orderBy(*_PART_COLUMNS)
        .withColumn("rank", F.monotonically_increasing_id() + 1)
    )


def _with_preceding_max(
    entries: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add the maximum `value` over preceding entries. A rank's upper bits are its partition ID."""
    with_block = entries.withColumn("block", F.shiftright("rank", 33))
    return with_exclusive_scan(
        with_block, MAX, {output_col: value}, group=[], block="block", order=["rank"]
    )


def _with_common_prefixes(levels: list[DataFrame]) -> DataFrame:
    """Compute adjacent entries' LCP from the last level down, expanding only the first mismatch."""
    entry_cols = "rank", "n_rows", "length"
    pairs = _with_preceding_max(levels[-1], "theirs", F.col("rank")).select(
        *entry_cols, F.lit(0).alias("lcp"), F.col("rank").alias("ours"), "theirs"
    )
    for depth, level in reversed(list(enumerate(levels))):
        expanded = _with_parts(_with_parts(pairs, "ours", level), "theirs", level)
        mismatch_index = (
            F.array_position(F.zip_with("ours", "theirs", F.equal_null), False).cast(
                "int"
            )
            - 1
        )
        pairs = expanded.withColumn("equal", mismatch_index).select(
            *entry_cols,
            (F.col("lcp") + F.zeroifnull("equal") * len(_PART_COLUMNS) ** depth).alias(
                "lcp"
            ),
            *(
                F.get(rank_col, "equal").alias(rank_col)
                for rank_col in ("ours", "theirs")
            ),
        )
    return pairs.drop("ours", "theirs")


def _with_parts(pairs: DataFrame, rank_col: str, level: DataFrame) -> DataFrame:
    """Replace `rank_col` with its component ranks, or with null if that suffix has ended."""
    keyed_level = level.withColumnRenamed("rank", "name")
    parts = keyed_level.select("name", F.array(*_PART_COLUMNS).alias(rank_col))
    # Give exhausted suffixes distinct, non-matching join keys to avoid partition skew.
    join_key = F.when(F.col(rank_col) > _END_SENTINEL, F.col(rank_col)).otherwise(
        -F.col("rank")
    )
    keyed_pairs = pairs.withColumn("name", join_key).drop(rank_col)
    return join_counted(keyed_pairs, parts, ["name"], "left", counts=keyed_level).drop(
        "name"
    )
