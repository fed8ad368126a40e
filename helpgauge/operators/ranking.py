"""Top-N selection and global ranking without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpgauge.functions.columns import ColumnOrName
from helpgauge.functions.running import CumulativeSum
from helpgauge.operators.timelines import Timelines
from helpgauge.sources.folders import materialize


def top_n(
    df: DataFrame,
    n: int,
    order: Sequence[ColumnOrName],
    per: Sequence[str] = (),
    name: str = "place",
) -> DataFrame:
    """Return the first `n` rows by `order`, overall or `per` group, numbered from 1 in `name`.

    Spark also applies the `row_number` limit before the shuffle, so no group is shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return df.withColumn(name, row_number).filter(F.col(name) <= n)


def rank_rows(df: DataFrame, by: str, tiebreaker: str) -> DataFrame:
    """Add a 1-based `rank` by descending `by`, then the unique `tiebreaker`, and materialize."""
    keyed_df = materialize(df).withColumns({"_all": F.lit(0), "_negated": -F.col(by)})
    timeline = Timelines.of(keyed_df, ["_all"], ["_negated", tiebreaker])
    ranked_df = timeline.with_running(rank=CumulativeSum(F.lit(1))).rows
    return materialize(ranked_df.drop("_all", "_negated"))
