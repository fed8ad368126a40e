"""Batch simulation of the watermark and per-action results of a stream that runs once per load."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helpgauge.functions.columns import ColumnOrName
from helpgauge.functions.times import timestamp_literal, to_micros, shift_time
from helpgauge.operators.actions import is_read, to_actions, with_action_time
from helpgauge.operators.joins import join_lookup
from helpgauge.operators.sizing import materialize_unless_small
from helpgauge.operators.verdicts import (
    is_failed_deflection,
    is_followed_by_issue,
    is_last_action,
    with_next_action,
)
from helpgauge.rules import DEFAULT_RULES, Rules


def with_receipt_time(events: DataFrame) -> DataFrame:
    """Add `received_at` from the file modification time if the stored events lack the column."""
    if "received_at" in events.columns:
        return events
    return events.withColumn("received_at", F.col("_metadata.file_modification_time"))


def is_future_dated(rules: Rules) -> Column:
    """Return whether `event_time` is ahead of `received_at` by more than the allowed clock skew."""
    if rules.max_clock_lead is None:
        return F.lit(False)
    return F.col("event_time") > shift_time("received_at", rules.max_clock_lead)


def peak_time(rules: Rules) -> Column:
    """Return a group's max event time for the watermark, ignoring future-dated actions."""
    return F.max(F.when(~is_future_dated(rules), F.col("event_time")))


def watermark_from_max_event_time(
    max_event_time: ColumnOrName, delay: timedelta
) -> Column:
    """Return the watermark: `max_event_time` minus `delay`, but no earlier than the epoch."""
    return F.greatest(shift_time(max_event_time, -delay), timestamp_literal(0))


def compute_load_max_event_times(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each load's `actions` count and `earlier_peak`, the max event time of prior loads."""
    if rules.max_clock_lead is not None:
        events = with_receipt_time(events)
    earlier_loads = Window.orderBy("load_no").rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_action_time(events)
        .groupBy("load_no")
        .agg(F.count("event_time").alias("actions"), peak_time(rules).alias("peak"))
        .select(
            "load_no",
            "actions",
            F.max("peak").over(earlier_loads).alias("earlier_peak"),
        )
    )


def with_watermark(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the actions with their run's `watermark` and a `late` flag for those it would drop.

    `timer_load_no` is the load whose run would fire a timer set by the action, or null if none.
    """
    timer_expiry_window = Window.orderBy(-F.unix_micros("watermark")).rangeBetween(
        Window.unboundedPreceding, -to_micros(rules.timer) - 1
    )
    runs = (
        compute_load_max_event_times(events, rules)
        .withColumn(
            "watermark",
            watermark_from_max_event_time("earlier_peak", rules.watermark_delay),
        )
        .select(
            "load_no",
            "watermark",
            F.min("load_no").over(timer_expiry_window).alias("timer_load_no"),
        )
    )
    actions = join_lookup(to_actions(events), runs, ["load_no"])
    return actions.withColumn("late", F.col("event_time") <= F.col("watermark"))


def with_timer_verdict(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return all actions, with the verdict `TimerClassifier` would assign to each read.

    `stream_verdict` is `late`, `success`, `failure` or `none`. `timeout_load_no` is set for the
    reads that succeed because their timer fires.
    """
    actions = materialize_unless_small(with_watermark(events, rules).drop("watermark"))
    actions_with_next = with_next_action(
        actions,
        ["load_no"],
        key=("uid", "late"),
        order=("load_no", "event_time", "seq"),
    )
    is_late = F.col("late")
    timer_load_no = F.col("timer_load_no")
    is_idle_until_timeout = is_last_action() | (F.col("next_load_no") > timer_load_no)
    timeout_load_no = F.when(
        is_read() & ~is_late & is_idle_until_timeout, timer_load_no
    )
    verdict = (
        F.when(is_late, "late")
        .when(timeout_load_no.isNotNull(), "success")
        .when(is_failed_deflection(rules), "failure")
        .when(is_followed_by_issue(), "success")
        .otherwise("none")
    )
    return actions_with_next.select(
        *actions.columns,
        verdict.alias("stream_verdict"),
        timeout_load_no.alias("timeout_load_no")
    )
