"""User-level reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpgauge.functions.columns import sum_if
from helpgauge.functions.running import NextNonNull, CumulativeSum
from helpgauge.functions.times import MINUTE, elapsed_units, is_gap_less_than
from helpgauge.operators.actions import READ, is_issue, is_read
from helpgauge.operators.timelines import Timelines
from helpgauge.operators.totals import is_failure
from helpgauge.operators.verdicts import (
    is_failed_deflection,
    is_followed_by_read,
    with_next_action,
)
from helpgauge.rules import DEFAULT_RULES, Rules
from helpgauge.sources.folders import materialize

# No single person generates this share of all actions, and at most 200 accounts can reach it.
HEAVY_USER_MIN_SHARE = 0.005


def number_actions(actions: DataFrame) -> DataFrame:
    """Number each user's actions in order and add the previous action's columns."""
    timelines = (
        Timelines.of(actions)
        .with_previous("eid", "type", "event_time")
        .with_running(
            action_no=CumulativeSum(F.lit(1)), next_seq=NextNonNull(F.col("seq"))
        )
    )
    return timelines.rows.select(
        "seq",
        "uid",
        "action_no",
        "event_time",
        "eid",
        "type",
        "prev_eid",
        F.col("prev_type").alias("prev_action_type"),
        F.col("prev_event_time").alias("prev_time"),
        elapsed_units("prev_event_time", "event_time", MINUTE).alias("gap_minutes"),
        F.isnull("next_seq").alias("is_latest"),
    )


def trace_issue_origins(actions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return every issue with its `origin` and the immediately preceding read, if any."""
    follows_read = F.col("prev_type") == READ
    read_time = F.when(follows_read, F.col("prev_event_time"))
    origin = (
        F.when(
            is_gap_less_than(read_time, "event_time", rules.deadline),
            "failed_deflection",
        )
        .when(follows_read, "successful_deflection")
        .when(F.isnotnull("prev_type"), "after_issue")
        .otherwise("first_action")
    )
    timelines = Timelines.of(actions).with_previous("eid", "type", "event_time")
    return timelines.rows.filter(is_issue()).select(
        "seq",
        "uid",
        F.col("eid").alias("issue_eid"),
        F.col("event_time").alias("issue_time"),
        origin.alias("origin"),
        F.when(follows_read, F.col("prev_eid")).alias("read_eid"),
        read_time.alias("read_time"),
        elapsed_units(read_time, "event_time", MINUTE).alias("gap_minutes"),
    )


def build_user_profiles(outcomes: DataFrame) -> DataFrame:
    """Summarize each user's verdicts, including their longest and current failure streaks.

    Failures sort first on timestamp ties, so they extend the preceding streak before any other
    verdict with the same timestamp ends it.
    """
    timestamped = outcomes.filter(F.isnotnull("event_time"))
    counts_by_time = timestamped.groupBy("uid", "event_time").agg(
        F.count("*").alias("verdicts"), F.count_if(is_failure()).alias("failures")
    )
    ends_streak = F.col("verdicts") > F.col("failures")
    streaks = (
        Timelines.of(counts_by_time, order=["event_time"])
        .with_running(streaks_ended=CumulativeSum(ends_streak.cast("int")))
        .rows.groupBy(
            "uid", (F.col("streaks_ended") - ends_streak.cast("int")).alias("streak")
        )
        .agg(
            F.sum("verdicts").alias("verdicts"),
            F.sum("failures").alias("length"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.bool_or(ends_streak).alias("ended"),
        )
    )
    active_streak_length = F.when(F.col("ended"), 0).otherwise(F.col("length"))
    profiles = streaks.groupBy("uid").agg(
        F.sum("verdicts").alias("verdicts"),
        F.sum("length").alias("failures"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.max("length").alias("longest_failure_streak"),
        F.max(active_streak_length).alias("current_failure_streak"),
    )
    article_counts = timestamped.groupBy("uid").agg(
        F.count_distinct("eid").alias("faqs")
    )
    return profiles.join(article_counts, "uid").select(
        "uid",
        "verdicts",
        "failures",
        "faqs",
        "first_time",
        "last_time",
        "longest_failure_streak",
        "current_failure_streak",
    )


def find_heavy_users(
    actions: DataFrame, least_share: float = HEAVY_USER_MIN_SHARE
) -> DataFrame:
    """Return the users with at least `least_share` of all actions, without a full shuffle by user.

    A fixed-size frequent-items sketch finds the candidates with no false negatives. A second pass
    counts actions per candidate, treating all other users as a single group.
    """
    [[candidates]] = actions.freqItems(["uid"], support=0.8 * least_share).collect()
    action_count = F.col("estimated_actions")
    return (
        actions.groupBy(
            F.when(F.col("uid").isin(candidates), F.col("uid")).alias("uid")
        )
        .agg(F.count("*").alias("estimated_actions"))
        .withColumn("total_actions", F.sum(action_count).over(Window.partitionBy()))
        .filter(
            F.isnotnull("uid") & (action_count / F.col("total_actions") >= least_share)
        )
    )


def compute_rates_without_heavy_users(
    actions: DataFrame,
    rules: Rules = DEFAULT_RULES,
    least_share: float = HEAVY_USER_MIN_SHARE,
) -> DataFrame:
    """Compute each article's deflection rate with and without heavy users; `bias` is the difference.

    On a shared account, one person's issue marks another person's read as a failed deflection.
    Reads are classified and each user's actions are counted in the same pass.
    """
    has_verdict = is_read() & ~is_followed_by_read()
    user_article_counts = materialize(
        with_next_action(actions)
        .groupBy("uid", F.when(has_verdict, F.col("eid")).alias("eid"))
        .agg(
            F.count("*").alias("actions"),
            F.count_if(has_verdict).alias("judged"),
            F.count_if(has_verdict & ~is_failed_deflection(rules)).alias("successes"),
        )
    )
    [total_actions] = user_article_counts.agg(F.sum("actions")).first()
    user_shares = user_article_counts.groupBy("uid").agg(
        (F.sum("actions") / F.lit(total_actions)).alias("share")
    )
    heavy_uids = [
        row["uid"]
        for row in user_shares.filter(F.col("share") >= least_share).collect()
    ]
    is_personal = ~F.col("uid").isin(heavy_uids)
    personal_rate = F.try_divide(
        sum_if(is_personal, "successes"), sum_if(is_personal, "judged")
    )
    return (
        user_article_counts.filter(F.col("judged") > 0)
        .groupBy("eid")
        .agg(
            F.sum("judged").alias("verdicts"),
            sum_if(~is_personal, "judged").alias("shared_verdicts"),
            (F.sum("successes") / F.sum("judged")).alias("deflection_rate"),
            personal_rate.alias("personal_rate"),
        )
        .withColumn("bias", F.col("deflection_rate") - F.col("personal_rate"))
    )
