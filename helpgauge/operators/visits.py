"""Sessionize user events into visits, split on inactivity gaps at least as long as the deadline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.functions.columns import sum_if
from helpgauge.functions.running import RunningColumn, CumulativeSum
from helpgauge.functions.times import is_gap_less_than
from helpgauge.operators.actions import is_issue, is_read
from helpgauge.operators.timelines import Timelines
from helpgauge.rules import DEFAULT_RULES, Rules


def with_visit_number(
    events: DataFrame, rules: Rules = DEFAULT_RULES, **running_columns: RunningColumn
) -> DataFrame:
    """Number each user's visits and events from 1, and add any extra `running_columns`."""
    is_visit_start = ~is_gap_less_than("prev_event_time", "event_time", rules.deadline)
    timelines = Timelines.of(events).with_previous("event_time")
    return timelines.with_running(
        visit_no=CumulativeSum(is_visit_start.cast("int")),
        event_no=CumulativeSum(F.lit(1)),
        **running_columns
    ).rows


def sessionize_visits(actions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per visit. An issue does not end a visit, and visits have no maximum length.

    `result` is `self_served` if the visit has no issue, `direct_issue` if it starts with one, and
    `escalated` otherwise.
    """
    # Pre-aggregating by article gives the distinct article count and keeps strings out of the
    # aggregation buffers, where they would force a sort-based aggregation over all actions.
    partial_aggregates = (
        with_visit_number(actions, rules)
        .groupBy(
            "uid", "visit_no", "type", F.when(is_read(), F.col("eid")).alias("eid")
        )
        .agg(
            F.count("*").alias("actions"),
            F.min("event_no").alias("first_no"),
            F.max("event_no").alias("last_no"),
            F.min("event_time").alias("start"),
            F.max("event_time").alias("end"),
        )
    )
    visit_result = (
        F.when(F.bool_and(is_read()), "self_served")
        .when(F.min_by(is_issue(), "first_no"), "direct_issue")
        .otherwise("escalated")
    )
    return partial_aggregates.groupBy("uid", "visit_no").agg(
        F.min("start").alias("visit_start"),
        F.max("end").alias("visit_end"),
        sum_if(is_read(), "actions").alias("read_count"),
        sum_if(is_issue(), "actions").alias("issue_count"),
        F.count("eid").alias("faqs"),
        F.min_by("eid", F.when(is_read(), F.col("first_no"))).alias("first_eid"),
        F.max_by("eid", F.when(is_read(), F.col("last_no"))).alias("last_eid"),
        visit_result.alias("result"),
    )
