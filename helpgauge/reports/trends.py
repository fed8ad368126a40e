"""Deflection trends computed from the outcome table. Days and weeks are in UTC."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpgauge.functions.times import (
    DAY,
    HOUR,
    period_index,
    period_start,
    shift_time,
    utc_date,
)
from helpgauge.operators.ranking import top_n
from helpgauge.operators.totals import (
    filter_attributable_outcomes,
    deflection_rate,
    is_failure,
    aggregate_by_window,
    verdict_count_aggregates,
    failure_ranking_order,
)
from helpgauge.rules import DEFAULT_RULES, Rules


def compute_daily_totals(outcomes: DataFrame) -> DataFrame:
    """Count successes and failures per article and day, omitting days without a verdict."""
    read_date = utc_date("event_time").alias("read_date")
    return (
        filter_attributable_outcomes(outcomes)
        .groupBy("eid", read_date)
        .agg(*verdict_count_aggregates())
    )


def rank_daily_failing_articles(outcomes: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top articles by failure count, with their share of that day's failures."""
    daily_totals = compute_daily_totals(outcomes)
    top_failing = top_n(
        daily_totals.filter(F.col("failures") > 0),
        limit,
        failure_ranking_order(),
        per=["read_date"],
    )
    failures_by_day = daily_totals.groupBy("read_date").agg(
        F.sum("failures").alias("all_failures")
    )
    share = F.try_divide("failures", "all_failures").alias("failure_share")
    return top_failing.join(failures_by_day, "read_date").select(
        "read_date", "place", "eid", "successes", "failures", share
    )


def rollup_outcomes(outcomes: DataFrame) -> DataFrame:
    """Roll up totals and distinct users by hour, day and all time, per article and overall."""
    timestamped = outcomes.filter(F.isnotnull("event_time")).withColumns(
        {
            "hour": period_start("event_time", HOUR),
            "day": period_start("event_time", DAY),
        }
    )
    grouping_sets = [["hour", "eid"], ["hour"], ["day", "eid"], ["day"], ["eid"], []]
    grain = (
        F.when(F.isnotnull("hour"), "hour")
        .when(F.isnotnull("day"), "day")
        .otherwise("all")
    )
    return (
        timestamped.groupingSets(grouping_sets, "hour", "day", "eid")
        .agg(
            (F.grouping("eid") == 1).alias("all_faqs"),
            *verdict_count_aggregates(),
            F.count_distinct("uid").alias("users"),
        )
        .select(
            grain.alias("grain"),
            F.coalesce("hour", "day").alias("period_start"),
            "all_faqs",
            "eid",
            "successes",
            "failures",
            "users",
            deflection_rate("successes", "failures").alias("deflection_rate"),
        )
    )


def compute_trailing_week_totals(outcomes: DataFrame) -> DataFrame:
    """Compute rolling seven-day totals for every day from an article's first verdict to its last."""
    daily_window = Window.partitionBy("eid").orderBy("read_date")
    day_before_next = F.date_sub(F.lead("read_date").over(daily_window), 1)
    is_gap_day = F.col("day") != F.col("read_date")
    count_columns = ("successes", "failures")
    return (
        compute_daily_totals(outcomes)
        .withColumn("until", F.coalesce(day_before_next, "read_date"))
        .withColumn("day", F.explode(F.sequence("read_date", "until")))
        .select(
            "eid",
            F.col("day").alias("read_date"),
            *(
                F.when(is_gap_day, 0).otherwise(F.col(name)).alias(name)
                for name in count_columns
            ),
        )
        .withColumns(
            {
                f"{name}_7d": F.sum(name).over(daily_window.rowsBetween(-6, 0))
                for name in count_columns
            }
        )
        .withColumn(
            "deflection_rate_7d", deflection_rate("successes_7d", "failures_7d")
        )
    )


def compare_week_on_week(outcomes: DataFrame) -> DataFrame:
    """Compare each article's failure rate with the previous week's using a two-proportion z-test.

    Weeks start on Monday. A positive `z_score` means that the failure rate increased.
    """
    weekly_window = Window.partitionBy("eid").orderBy("week_start")
    weekly_totals = (
        filter_attributable_outcomes(outcomes)
        .groupBy("eid", F.trunc(utc_date("event_time"), "week").alias("week_start"))
        .agg(F.count("*").alias("verdicts"), F.count_if(is_failure()).alias("failures"))
    )
    lag_columns = {
        f"prev_{name}": F.lag(name).over(weekly_window)
        for name in ("week_start", "verdicts", "failures")
    }
    verdicts = F.col("verdicts")
    prev_verdicts = F.col("prev_verdicts")
    rate = F.col("failures") / verdicts
    prev_rate = F.col("prev_failures") / prev_verdicts
    pooled_rate = (F.col("failures") + F.col("prev_failures")) / (
        verdicts + prev_verdicts
    )
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / verdicts + 1 / prev_verdicts)
    )
    return (
        weekly_totals.withColumns(lag_columns)
        .filter(F.date_diff("week_start", "prev_week_start") == 7)
        .select(
            "eid",
            "week_start",
            verdicts,
            prev_verdicts,
            rate.alias("failure_rate"),
            prev_rate.alias("prev_failure_rate"),
            F.try_divide(rate - prev_rate, standard_error).alias("z_score"),
        )
    )


def detect_failure_spikes(
    outcomes: DataFrame,
    rules: Rules = DEFAULT_RULES,
    lookback: timedelta = DAY,
    factor: int = 5,
    min_failures: int = 3,
) -> DataFrame:
    """Return the windows whose failures exceed `factor` times the per-window mean over `lookback`.

    Windows without a full `lookback` of history are excluded. The comparison runs over one row
    per window, so its size does not grow with traffic.
    """
    failed = F.col("failed")
    article_sort_key = F.when(
        F.isnotnull("eid") & (failed > 0), F.struct(-failed, "eid", failed)
    )
    window_totals = (
        aggregate_by_window(
            outcomes,
            rules.window,
            F.count_if(is_failure()).alias("failed"),
            F.min("event_time").alias("earliest"),
        )
        .groupBy("window_start")
        .agg(
            F.sum(failed).alias("failures"),
            F.min(article_sort_key).alias("top"),
            F.min("earliest").alias("earliest"),
        )
    )
    lookback_periods = lookback // rules.window
    by_period = Window.orderBy(period_index("window_start", rules.window))
    failures = F.col("failures")
    prior_failures = F.col("earlier")
    return (
        window_totals.withColumns(
            {
                "earlier": F.zeroifnull(
                    F.sum(failures).over(by_period.rangeBetween(-lookback_periods, -1))
                ),
                "earliest": F.min("earliest").over(by_period),
            }
        )
        .filter(F.col("window_start") >= shift_time("earliest", lookback))
        .filter(
            (failures >= min_failures)
            & (failures * lookback_periods > prior_failures * factor)
        )
        .select(
            "window_start",
            failures,
            (prior_failures / lookback_periods).alias("baseline"),
            F.col("top.eid").alias("top_eid"),
            F.col("top.failed").alias("top_eid_failures"),
        )
    )
