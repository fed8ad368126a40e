"""Data quality checks for the event and outcome tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helpgauge.functions.columns import is_true, sum_if
from helpgauge.functions.times import (
    DAY,
    HOUR,
    elapsed_units,
    to_micros,
    micros_between,
    period_start,
)
from helpgauge.operators.actions import has_user, is_read_or_issue, with_action_time
from helpgauge.operators.joins import join_lookup
from helpgauge.operators.totals import is_failure, is_success
from helpgauge.rules import DEFAULT_RULES, Rules


def validate_events(events: DataFrame) -> DataFrame:
    """Count ignored, rejected and accepted events per load. Each event has exactly one status.

    `accepted_repeats` counts accepted rows that duplicate an earlier row from any load. One scan
    feeds two grouping sets: rows by load and status, and distinct actions with their first load.
    """
    status = (
        F.when(~is_true(is_read_or_issue()), "ignored_type")
        .when(~is_true(has_user()), "no_user")
        .when(F.isnull("event_time"), "bad_time")
        .when(F.isnull("eid"), "accepted_no_eid")
        .otherwise("accepted")
    )
    dedup_keys = ["event_time", "uid", "eid", "type"]
    accepted_keys = (
        F.when(F.isnotnull("event_time"), F.col(name)).alias(name)
        for name in dedup_keys
    )
    group_counts = (
        with_action_time(events)
        .select("seq", "load_no", status.alias("kind"), *accepted_keys)
        .groupingSets([["load_no", "kind"], dedup_keys], "load_no", "kind", *dedup_keys)
        .agg(
            F.count("*").alias("n_rows"), F.min_by("load_no", "seq").alias("first_load")
        )
    )

    def count_with_status(*statuses: str) -> Column:
        return sum_if(F.col("kind").isin(*statuses), "n_rows")

    accepted_count = count_with_status("accepted", "accepted_no_eid")
    return group_counts.groupBy(F.col("first_load").alias("load_no")).agg(
        sum_if(F.isnotnull("kind"), "n_rows").alias("input_rows"),
        *(
            count_with_status(name).alias(name)
            for name in ("ignored_type", "no_user", "bad_time")
        ),
        accepted_count.alias("accepted"),
        count_with_status("accepted_no_eid").alias("accepted_no_eid"),
        (accepted_count - F.count("event_time")).alias("accepted_repeats"),
    )


def find_future_dated_actions(
    actions: DataFrame, tolerance: timedelta = DAY
) -> DataFrame:
    """Return actions dated more than `tolerance` after the last hour of their load's main cluster.

    The cluster runs from the load's median hour to the first gap longer than `tolerance`, so up to
    half of a load may have skewed timestamps. A single future-dated action advances an unguarded
    watermark past all subsequent events.
    """
    hour_window = Window.partitionBy("load_no").orderBy("hour")
    cumulative_share = F.sum("count").over(hour_window) / F.sum("count").over(
        Window.partitionBy("load_no")
    )
    next_within_tolerance = is_true(
        micros_between("hour", F.lead("hour").over(hour_window)) <= to_micros(tolerance)
    )
    load_hours = (
        actions.groupBy("load_no", period_start("event_time", HOUR).alias("hour"))
        .count()
        .withColumn("ends_bulk", (cumulative_share >= 0.5) & ~next_within_tolerance)
        .filter("ends_bulk")
        .groupBy("load_no")
        .agg(F.min("hour").alias("load_hour"))
    )
    return (
        join_lookup(actions, load_hours, ["load_no"])
        .select("seq", "load_no", "uid", "type", "event_time", "load_hour")
        .withColumn("hours_ahead", elapsed_units("load_hour", "event_time", HOUR))
        .filter(F.col("hours_ahead") > tolerance / HOUR)
    )


def audit_outcomes(outcomes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the reads that have multiple verdicts or an invalid one.

    `conflicting`: one row is a success and another a failure. `negative_gap`: the issue precedes
    the read. `incomplete`: a timestamp or an id is null. `wrong_flags`: the flags do not encode
    exactly one verdict, or the verdict is inconsistent with the gap.
    """
    gap = micros_between("event_time", "current_event_time")
    deadline = to_micros(rules.deadline)
    succeeded = is_success() & (F.col("f_def_count") == 0)
    failed = is_failure() & (F.col("s_def_count") == 0)
    # A success by timeout reuses the read's timestamp, so a gap of zero is valid.
    has_invalid_flags = (
        ~(succeeded | failed)
        | (failed & (gap >= deadline))
        | (succeeded & (gap != 0) & (gap < deadline))
    )
    conflicting = (
        F.bool_or(is_success())
        & F.bool_or(is_failure())
        & (F.count_if(is_success() | is_failure()) > 1)
    )
    checks = {
        "conflicting": conflicting,
        "negative_gap": F.bool_or(is_true(gap < 0)),
        "incomplete": F.bool_or(
            gap.isNull() | F.isnull("eid") | F.isnull("current_eid")
        ),
        "wrong_flags": F.bool_or(is_true(has_invalid_flags)),
    }
    return (
        outcomes.groupBy("uid", "event_time", "eid")
        .agg(
            F.count("*").alias("verdicts"),
            *(check.alias(name) for name, check in checks.items()),
        )
        .filter((F.col("verdicts") > 1) | F.greatest(*checks))
    )
