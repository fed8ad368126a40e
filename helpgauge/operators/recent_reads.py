"""Summarize the reads in each issue's lookback window without a range join."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.functions.running import NextNonNull, PreviousNonNull, CumulativeSum
from helpgauge.functions.times import shift_time
from helpgauge.operators.actions import is_issue, is_read
from helpgauge.operators.timelines import Timelines


def issues_with_recent_reads(actions: DataFrame, lookback: timedelta) -> DataFrame:
    """Return each issue with the count and the first and last article of its recent reads.

    A read is recent if it belongs to the same user and precedes the issue by less than `lookback`.
    A range join would pair every issue of a high-volume account with thousands of reads. Instead,
    each issue adds a marker row at the start of its lookback window, and the result is derived
    from the running values at the marker and at the issue.
    """
    is_marker = F.col("is_marker")
    marker_flags = F.when(is_issue(), F.lit([False, True])).otherwise(F.lit([False]))
    sort_time = F.when(is_marker, shift_time("event_time", -lookback)).otherwise(
        F.col("event_time")
    )
    with_markers = actions.withColumn("is_marker", F.explode(marker_flags)).withColumn(
        "moment", sort_time
    )

    # Wrap `eid` in a struct so that reads with a null article ID are not skipped.
    read_struct = F.when(is_read(), F.struct("eid"))
    timelines = Timelines.of(
        with_markers, order=("moment", "is_marker", "seq")
    ).with_running(
        reads_so_far=CumulativeSum(is_read().cast("int")),
        read_before=PreviousNonNull(read_struct),
        read_after=NextNonNull(read_struct),
    )

    cumulative_reads = F.col("reads_so_far")
    recent_read_count = F.sum(
        F.when(is_marker, -cumulative_reads).otherwise(cumulative_reads)
    )
    first_eid = F.max(F.when(is_marker, F.col("read_after.eid")))
    last_eid = F.max(F.when(~is_marker, F.col("read_before.eid")))
    return (
        timelines.rows.filter(is_issue())
        .groupBy("seq", "uid", "eid", "event_time", "type")
        .agg(
            recent_read_count.alias("recent_reads"),
            F.when(recent_read_count > 0, first_eid).alias("first_eid"),
            F.when(recent_read_count > 0, last_eid).alias("last_eid"),
        )
    )
