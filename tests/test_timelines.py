"""Tests that sliced timelines match standard window functions and distribute skewed keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpgauge.functions.running import NextNonNull, PreviousNonNull, CumulativeSum
from helpgauge.operators import timelines
from helpgauge.operators.sizing import SLICE_ROWS_SETTING, SMALL_BYTES_SETTING
from helpgauge.operators.timelines import Timelines
from tests.comparison import collect_sorted_rows


def create_skewed_df(spark, num_rows):
    """Create a DataFrame where one user has half the rows, most with the same event time."""
    return spark.range(num_rows).selectExpr(
        "IF(id % 2 = 0, 'guest', string(id % 301)) AS uid",
        "IF(id % 5 = 0, pmod(hash(id), 50), 25) AS event_time",
        "id AS seq",
        "IF(pmod(hash(id), 97) = 0, id, NULL) AS rare",
    )


def apply_timeline_operators(df):
    return (
        Timelines.of(df)
        .with_next("seq", "rare")
        .with_previous("seq")
        .with_running(
            total=CumulativeSum(F.zeroifnull("prev_seq")),
            before=PreviousNonNull(F.col("rare")),
            after=NextNonNull(F.col("rare")),
        )
        .rows
    )


def apply_reference_windows(df):
    window = Window.partitionBy("uid").orderBy("event_time", "seq")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    return df.withColumn("prev_seq", F.lag("seq").over(window)).withColumns(
        {
            "next_seq": F.lead("seq").over(window),
            "next_rare": F.lead("rare").over(window),
            "total": F.sum(F.zeroifnull("prev_seq")).over(window),
            "before": F.last("rare", ignorenulls=True).over(preceding_window),
            "after": F.first("rare", ignorenulls=True).over(following_window),
        }
    )


@pytest.mark.parametrize("slice_rows", [1, 40, 10**6])
def test_sliced_timelines_match_reference_windows(spark, configure, slice_rows):
    configure({SMALL_BYTES_SETTING: -1, SLICE_ROWS_SETTING: slice_rows})
    df = create_skewed_df(spark, 3000)
    expected_df = apply_reference_windows(df)
    assert collect_sorted_rows(
        apply_timeline_operators(df), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_reaching_slice_limits_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(timelines, "MAX_CUTS", 200)
    monkeypatch.setattr(timelines, "MAX_CUT_TIMELINES", 1)
    df = create_skewed_df(spark, 3000)
    expected_df = apply_reference_windows(df)
    assert collect_sorted_rows(
        apply_timeline_operators(df), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(apply_timeline_operators(create_skewed_df(spark, 0))) == []
    )


@pytest.mark.parametrize("partitioned_by_user", [False, True])
def test_skewed_key_is_distributed_across_tasks(spark, configure, partitioned_by_user):
    configure(
        {
            SMALL_BYTES_SETTING: -1,
            SLICE_ROWS_SETTING: 100,
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = create_skewed_df(spark, 32_000)
    df = df.repartition("uid") if partitioned_by_user else df
    with_next_df = Timelines.of(df).with_next("seq").rows
    task_counts_df = with_next_df.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("next_seq")
    )
    assert max(count for _, count in task_counts_df.collect()) < 2 * 32_000 / 16
