"""Reports for choosing the threshold, the watermark delay and the streaming classifier."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpgauge.functions.columns import sum_if
from helpgauge.functions.times import (
    MINUTE,
    SECOND,
    elapsed_units,
    period_index,
    shift_time,
    utc_date,
)
from helpgauge.operators.actions import is_issue, is_read, to_actions
from helpgauge.operators.joins import join_lookup
from helpgauge.operators.sizing import materialize_unless_small
from helpgauge.operators.totals import deflection_rate, is_success
from helpgauge.operators.verdicts import (
    is_failed_deflection,
    gap_minutes,
    is_followed_by_issue,
    is_followed_by_read,
    with_next_action,
)
from helpgauge.operators.watermarks import (
    is_future_dated,
    compute_load_max_event_times,
    peak_time,
    watermark_from_max_event_time,
    with_timer_verdict,
)
from helpgauge.rules import DEFAULT_RULES, Rules
from helpgauge.sources.folders import materialize
from helpgauge.streaming.classifiers import TimerClassifier

THRESHOLD_MINUTES = (1, 2, 5, 10, 30, 60, 1440)
DELAY_MINUTES = (0, 1, 5, 15, 60, 1440, 10080)
CLOCK_SKEW_SECONDS = (0, 60, 300, 3600, 86400)


def compute_rates_by_threshold(
    actions: DataFrame, thresholds: Sequence[int] = THRESHOLD_MINUTES
) -> DataFrame:
    """Compute verdict counts and the deflection rate per article and threshold in a single pass."""
    threshold_aggs = []
    for minutes in thresholds:
        failures = F.count_if(F.col("gap_minutes") <= minutes)
        threshold_aggs.append(
            F.struct(
                F.lit(minutes).alias("threshold_minutes"),
                (F.count("*") - failures).alias("successful_deflections"),
                failures.alias("failed_deflections"),
            )
        )
    count_columns = ("successful_deflections", "failed_deflections")
    return (
        with_next_action(actions)
        .filter(is_read() & ~is_followed_by_read())
        .withColumn("gap_minutes", gap_minutes())
        .groupBy("eid")
        .agg(F.array(*threshold_aggs).alias("results"))
        .select("eid", F.inline("results"))
        .select(
            "threshold_minutes",
            "eid",
            *count_columns,
            deflection_rate(*count_columns).alias("deflection_rate")
        )
    )


def estimate_survival_curve(actions: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for the time from read to issue, in whole minutes.

    A subsequent read censors the observation; a read with no next action stays at risk indefinitely.
    The windows run over a histogram with one row per minute, which does not grow with traffic.
    """
    longest_first = Window.orderBy(F.desc_nulls_first("gap_minutes"))
    conditional_survival = 1 - F.col("issues") / F.col("at_risk")
    return (
        with_next_action(actions)
        .filter(is_read())
        .groupBy(gap_minutes().alias("gap_minutes"))
        .agg(
            F.count_if(is_followed_by_issue()).alias("issues"),
            F.count("*").alias("reads"),
        )
        .select(
            "gap_minutes", "issues", F.sum("reads").over(longest_first).alias("at_risk")
        )
        .filter(F.col("issues") > 0)
        .withColumn(
            "survival",
            F.product(conditional_survival).over(Window.orderBy("gap_minutes")),
        )
    )


def count_drops_by_watermark_delay(
    events: DataFrame, delays: Sequence[int] = DELAY_MINUTES
) -> DataFrame:
    """Count reads and issues dropped as late, and users affected, per watermark delay in minutes."""
    load_max_times = materialize(compute_load_max_event_times(events))
    exceeded_delays = [
        F.when(
            F.col("event_time")
            <= watermark_from_max_event_time("earlier_peak", minutes * MINUTE),
            minutes,
        )
        for minutes in delays
    ]
    drop_counts = (
        join_lookup(to_actions(events), load_max_times, ["load_no"])
        .select(
            "uid", "type", F.explode(F.array(*exceeded_delays)).alias("delay_minutes")
        )
        .filter(F.isnotnull("delay_minutes"))
        .groupBy("delay_minutes")
        .agg(
            F.count_if(is_read()).alias("dropped_reads"),
            F.count_if(is_issue()).alias("dropped_issues"),
            F.count_distinct("uid").alias("users_affected"),
        )
    )
    total_dropped = F.col("dropped_reads") + F.col("dropped_issues")
    return (
        load_max_times.agg(F.sum("actions").alias("actions"))
        .withColumn("delay_minutes", F.explode(F.lit(list(delays))))
        .join(drop_counts, "delay_minutes", "left")
        .fillna(0)
        .withColumn("dropped_share", F.try_divide(total_dropped, "actions"))
        .drop("actions")
    )


def count_drops_by_clock_skew(
    actions: DataFrame,
    rules: Rules = DEFAULT_RULES,
    leads: Sequence[int] = CLOCK_SKEW_SECONDS,
) -> DataFrame:
    """Count future-dated and late actions for each clock skew tolerance in `leads`, in seconds.

    `actions` must have `received_at`. All tolerances are evaluated in the same two passes.
    """
    rules_by_skew = {
        seconds: replace(rules, max_clock_lead=seconds * SECOND) for seconds in leads
    }
    prior_loads = Window.orderBy("load_no").rowsBetween(Window.unboundedPreceding, -1)
    prior_max_times = (
        F.max(F.col("peaks")[i]).over(prior_loads) for i in range(len(rules_by_skew))
    )
    watermarks = F.array(
        *(
            watermark_from_max_event_time(max_time, rules.watermark_delay)
            for max_time in prior_max_times
        )
    )
    load_watermarks = (
        actions.groupBy("load_no")
        .agg(F.array(*map(peak_time, rules_by_skew.values())).alias("peaks"))
        .select("load_no", watermarks.alias("watermarks"))
    )
    skew_aggs = (
        F.struct(
            F.lit(seconds).alias("lead_seconds"),
            F.count_if(is_future_dated(skew_rules)).alias("ahead_actions"),
            F.count_if(F.col("event_time") <= F.col("watermarks")[i]).alias(
                "late_actions"
            ),
        )
        for i, (seconds, skew_rules) in enumerate(rules_by_skew.items())
    )
    return (
        join_lookup(actions, load_watermarks, ["load_no"])
        .agg(F.array(*skew_aggs).alias("results"), F.count("*").alias("actions"))
        .select(F.inline("results"), "actions")
        .withColumn("late_share", F.try_divide("late_actions", "actions"))
        .drop("actions")
    )


def find_idle_periods(
    events: DataFrame, idle_threshold: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return the gaps longer than `idle_threshold` in which no event of any type was received.

    Such a gap cannot fit inside a time bucket of width `idle_threshold`, so only each bucket's
    first and last `received_at` are needed.
    """
    idle_start = F.lag("last_receipt").over(Window.orderBy("resumed_at"))
    return (
        events.groupBy(period_index("received_at", idle_threshold))
        .agg(
            F.min("received_at").alias("resumed_at"),
            F.max("received_at").alias("last_receipt"),
        )
        .select(idle_start.alias("silent_from"), "resumed_at")
        .filter(F.col("resumed_at") > shift_time("silent_from", idle_threshold))
        .withColumn(
            "silent_seconds", elapsed_units("silent_from", "resumed_at", SECOND)
        )
    )


def find_premature_timeouts(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the reads that `TimerClassifier` times out despite an issue before the deadline."""
    return (
        with_next_action(
            materialize_unless_small(with_timer_verdict(events, rules)),
            also=["load_no"],
        )
        .filter(F.isnotnull("timeout_load_no") & is_failed_deflection(rules))
        .select(
            "seq",
            "uid",
            "eid",
            "event_time",
            "timeout_load_no",
            F.col("next_eid").alias("issue_eid"),
            F.col("next_event_time").alias("issue_time"),
            F.col("next_load_no").alias("issue_load_no"),
        )
    )


def compare_stream_to_batch(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count reads and users per day for each pair of streaming (timer) and batch verdicts."""
    batch_verdict = (
        F.when(is_followed_by_read(), "none")
        .when(is_failed_deflection(rules), "failure")
        .otherwise("success")
    )
    return (
        with_next_action(materialize_unless_small(with_timer_verdict(events, rules)))
        .filter(is_read())
        .groupBy(
            utc_date("event_time").alias("read_date"),
            "stream_verdict",
            batch_verdict.alias("batch_verdict"),
        )
        .agg(F.count("*").alias("read_count"), F.count_distinct("uid").alias("users"))
    )


def summarize_state_by_run(classifier: TimerClassifier) -> DataFrame:
    """Count the reads added to and removed from state per run, from the classifier's checkpoint."""
    runs = classifier.progress().select("run_no", "load_no")
    state_counts = (
        classifier.held_by_run()
        .groupBy("run_no", F.col("load_no").alias("held_since"))
        .count()
        .join(runs, "run_no")
        .groupBy("run_no")
        .agg(
            sum_if(F.col("held_since") == F.col("load_no"), "count").alias(
                "newly_held"
            ),
            F.sum("count").alias("held_reads"),
        )
    )
    timeouts = (
        classifier.table.read()
        .filter(is_success() & (F.col("current_event_time") == F.col("event_time")))
        .groupBy("load_no")
        .agg(F.count("*").alias("released_by_timer"))
    )
    prev_state_size = F.lag("held_reads", default=0).over(Window.orderBy("run_no"))
    removed_count = prev_state_size + F.col("newly_held") - F.col("held_reads")
    return (
        runs.join(state_counts, "run_no", "left")
        .join(timeouts, "load_no", "left")
        .fillna(0)
        .withColumn("released_by_action", removed_count - F.col("released_by_timer"))
        .select(
            "load_no",
            "newly_held",
            "released_by_timer",
            "released_by_action",
            "held_reads",
        )
    )
