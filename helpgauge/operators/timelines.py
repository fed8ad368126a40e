"""Window functions over ordered rows that handle skewed partition keys.

`Window.partitionBy("uid")` sends all rows of a shared account to one task. `Timelines` splits long
timelines into slices and partitions by key and slice instead:

1. A small hash sample detects long timelines and picks some of their rows as boundaries (cuts).
2. Each row is assigned a slice by binary search over its key's boundaries. Short timelines have
   no boundaries.
3. Each boundary is an actual row, and is replicated to both adjacent slices. Any two consecutive
   rows therefore share a slice, so `lead` and `lag` are exact after a single shuffle.

Boundaries use the full sort key, not just the timestamp, so a burst of events within one second
can also be split. Sampling affects only the partition balance, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from helpgauge.functions.columns import int_divide
from helpgauge.functions.running import RunningColumn
from helpgauge.operators.sizing import is_small, slice_rows

# These limits cap all data that this module collects or broadcasts. Larger inputs get larger
# slices, and any timeline left unsplit is shorter than thousands of others.
MAX_CUTS = 2**18
MAX_CUT_TIMELINES = 2**12

SAMPLES_PER_SLICE = 4


@dataclass(frozen=True)
class _SliceBoundaries:
    """A local `table` of boundaries per long timeline, and a filter for those timelines' rows."""

    table: DataFrame
    most_per_timeline: int
    applies: Column


@dataclass(frozen=True)
class Timelines:
    """Rows partitioned by key and sorted per key. Methods add columns; `rows` is the result."""

    _rows: DataFrame
    _key: list[str]
    _order: list[str]
    _cuts: _SliceBoundaries | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str] = ("uid",),
        order: Sequence[str] = ("event_time", "seq"),
    ) -> Timelines:
        """Build timelines from `df`. Unless it is small, one cheap job finds the slice boundaries.

        Args:
            df: A deterministic DataFrame, returning the same rows on every evaluation.
            key: The partition columns that identify a timeline. Must be non-null.
            order: The sort columns within a timeline. Must not produce ties.
        """
        boundaries = None if is_small(df) else _compute_slice_boundaries(df, key, order)
        return cls(df, list(key), list(order), boundaries)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    def with_next(self, *columns: str) -> Timelines:
        """Add `next_<column>` from the next row; null at the end of a timeline."""
        window = self._window()
        lead_columns = {f"next_{name}": F.lead(name).over(window) for name in columns}
        return self._with_neighbour(lead_columns, cut_side=1)

    def with_previous(self, *columns: str) -> Timelines:
        """Add `prev_<column>` from the previous row; null at the start of a timeline."""
        window = self._window()
        lag_columns = {f"prev_{name}": F.lag(name).over(window) for name in columns}
        return self._with_neighbour(lag_columns, cut_side=0)

    def with_running(self, **running_columns: RunningColumn) -> Timelines:
        """Add running columns that depend on all preceding or all following rows of a timeline.

        Each is computed within its slice, then combined with one-row summaries of the other slices.
        """
        window = self._window()
        values_df = self._sliced().withColumns(
            {name: spec.value for name, spec in running_columns.items()}
        )
        partial_df = values_df.withColumns(
            {name: spec.within(name, window) for name, spec in running_columns.items()}
        )
        if self._cuts is None:
            return replace(self, _rows=partial_df)

        sort_key = F.struct(*self._order)
        slice_window = Window.partitionBy(*self._key).orderBy("_slice")
        carry_columns = {
            f"_{name}": spec.from_other_slices(name, slice_window)
            for name, spec in running_columns.items()
        }
        carry_df = (
            values_df.filter(self._cuts.applies)
            .groupBy(*self._key, "_slice")
            .agg(
                *(
                    spec.of_slice(name, sort_key).alias(name)
                    for name, spec in running_columns.items()
                )
            )
            .withColumns(carry_columns)
            .drop(*running_columns)
        )
        combined_df = partial_df.join(
            F.broadcast(carry_df), [*self._key, "_slice"], "left"
        ).withColumns(
            {
                name: spec.combined(name, f"_{name}")
                for name, spec in running_columns.items()
            }
        )
        return replace(self, _rows=combined_df.drop(*carry_columns))

    def _window(self) -> WindowSpec:
        partition_columns = self._key if self._cuts is None else [*self._key, "_slice"]
        return Window.partitionBy(*partition_columns).orderBy(*self._order)

    def _with_neighbour(
        self, columns: Mapping[str, Column], cut_side: int
    ) -> Timelines:
        """Add lead or lag `columns`, replicating boundary rows to both adjacent slices.

        `cut_side` selects the copy to keep: the one in the earlier (0) or later (1) slice.
        """
        if self._cuts is None:
            return replace(self, _rows=self._rows.withColumns(columns))
        is_boundary = F.col("_is_cut")
        side = F.col("_side")
        df = (
            self._located()
            .withColumn(
                "_side",
                F.explode(F.when(is_boundary, F.lit([0, 1])).otherwise(F.lit([0]))),
            )
            .withColumns(
                {
                    "_slice": F.col("_slice") + side,
                    "_lent": is_boundary & (side != cut_side),
                }
            )
            .repartition(*self._key, "_slice")
            .withColumns(columns)
            .filter(~F.col("_lent"))
        )
        return replace(self, _rows=df.drop("_is_cut", "_side", "_lent"))

    def _sliced(self) -> DataFrame:
        if self._cuts is None or "_slice" in self._rows.columns:
            return self._rows
        # Repartition explicitly: input already partitioned by key satisfies the window's required
        # distribution, so Spark would skip the shuffle and the skew would remain.
        return self._located().drop("_is_cut").repartition(*self._key, "_slice")

    def _located(self) -> DataFrame:
        """Add `_slice`, the number of boundaries before a row, and the boundary flag `_is_cut`."""
        sort_key = F.col("_place")
        slice_index = F.col("_slice")
        df = self.rows.join(
            F.broadcast(self._cuts.table), self._key, "left"
        ).withColumns({"_place": F.struct(*self._order), "_slice": F.lit(0)})
        # Unroll the binary search, because looping over the array would prevent code generation.
        for bit in reversed(range(self._cuts.most_per_timeline.bit_length())):
            step = 2**bit
            is_past_boundary = F.get("_cuts", slice_index + (step - 1)) < sort_key
            df = df.withColumn(
                "_slice", slice_index + F.when(is_past_boundary, step).otherwise(0)
            )
        is_boundary = F.get("_cuts", slice_index).eqNullSafe(sort_key)
        return df.withColumn("_is_cut", is_boundary).drop("_place", "_cuts")


def _compute_slice_boundaries(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> _SliceBoundaries | None:
    def is_slice_end(_: Column, index: Column) -> Column:
        return (index + 1) % SAMPLES_PER_SLICE == 0

    key_hash = F.xxhash64(*key)
    boundaries_df = (
        _sample_sort_keys(df, key, order)
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list("place")).alias("places"))
        .filter(F.size("places") > SAMPLES_PER_SLICE)
        .select(
            *key,
            F.filter("places", is_slice_end).alias("_cuts"),
            key_hash.alias("_hash"),
        )
        .orderBy(F.size("_cuts").desc())
        .limit(MAX_CUT_TIMELINES)
    )
    boundaries_table = boundaries_df.toArrow()
    if not boundaries_table.num_rows:
        return None
    return _SliceBoundaries(
        table=df.sparkSession.createDataFrame(
            boundaries_table, boundaries_df.schema
        ).drop("_hash"),
        most_per_timeline=pc.max(
            pc.list_value_length(boundaries_table["_cuts"])
        ).as_py(),
        applies=key_hash.isin(boundaries_table["_hash"].to_pylist()),
    )


def _sample_sort_keys(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sample a few rows per expected slice, returning their key and sort key (`place`)."""
    sample_interval = max(slice_rows(df.sparkSession) // SAMPLES_PER_SLICE, 1)
    # Hashing only `seq` lets Spark filter out unsampled rows before parsing their timestamps.
    row_hash = F.xxhash64("seq") if "seq" in order else F.xxhash64(*key, *order)
    sample_row = F.struct(*key, F.struct(*order).alias("place"))
    # Keep one row in each of a fixed number of hash buckets to bound the sample at any input size.
    return (
        df.filter(F.pmod(row_hash, F.lit(sample_interval)) == 0)
        .groupBy(
            F.pmod(
                int_divide(row_hash, sample_interval),
                F.lit(MAX_CUTS * SAMPLES_PER_SLICE),
            )
        )
        .agg(F.min_by(sample_row, row_hash).alias("drawn"))
        .select("drawn.*")
    )
