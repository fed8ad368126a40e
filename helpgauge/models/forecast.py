"""Forecast a week of hourly issue volume for staffing."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpgauge.functions.columns import int_divide
from helpgauge.functions.times import HOUR, WEEK, to_micros, micros_between
from helpgauge.operators.actions import is_issue

_HOURS_PER_WEEK = WEEK // HOUR

# Hours more than this many Poisson standard deviations from their median are treated as outages.
_OUTAGE_DEVIATIONS = 4

# Assumed relative error of the seasonal profile (weekday effect times hour-of-day effect).
_PROFILE_ERROR = 0.05

# Scale factor for converting weights to the integer frequencies that `percentile` requires.
_WEIGHT_STEPS = 1000


def forecast_week(
    actions: DataFrame, start: datetime, half_life: timedelta = 8 * WEEK
) -> DataFrame:
    """Return `forecast_issues` and `actual_issues` to date for each hour of the week from `start`.

    An hour's typical count is its weighted mean over earlier weeks, excluding outages and days
    when the source was inactive. Weights decay exponentially with the given `half_life`. The mean
    is noisy at low volume, so it is shrunk towards a weekday by hour-of-day seasonal profile.
    Everything after the first aggregation runs on one row per hour.
    """
    hour = F.col("hour")
    issues = F.col("issues")
    median = F.col("median")
    weeks_ago = -F.floor(hour / _HOURS_PER_WEEK)
    min_weeks_ago = F.min(F.when(hour < 0, weeks_ago)).over(Window.partitionBy("slot"))
    weight = F.when(
        hour < 0, F.pow(0.5, (weeks_ago - min_weeks_ago) / (half_life / WEEK))
    ).otherwise(0.0)
    frequency = F.round(F.col("weight") * _WEIGHT_STEPS).cast("long")
    is_inlier = F.abs(issues - median) <= _OUTAGE_DEVIATIONS * F.sqrt(median + 1)
    inlier_weight = F.when(is_inlier, F.col("weight"))
    weighted_mean = F.try_divide(F.sum(inlier_weight * issues), F.sum(inlier_weight))
    hour_of_week = F.col("slot")
    typical = F.col("typical")
    hour_of_day_window = Window.partitionBy(hour_of_week % 24)
    hourly_stats = (
        _count_hourly_issues(actions, start)
        .withColumn("slot", F.pmod(hour, F.lit(_HOURS_PER_WEEK)))
        .withColumn("weight", weight)
        .withColumn(
            "median",
            F.percentile(issues, 0.5, frequency).over(Window.partitionBy(hour_of_week)),
        )
        .groupBy("slot")
        .agg(
            F.coalesce(weighted_mean, F.max(median)).alias("typical"),
            F.sum("weight").alias("weeks"),
            F.max_by(issues, hour).alias("actual_issues"),
        )
        .withColumn(
            "typical",
            F.coalesce(typical, F.avg(typical).over(hour_of_day_window), F.lit(0.0)),
        )
    )
    day_total = F.sum(typical).over(Window.partitionBy(int_divide(hour_of_week, 24)))
    week_total = F.sum(typical).over(Window.partitionBy())
    profile = F.zeroifnull(
        F.try_divide(day_total * F.sum(typical).over(hour_of_day_window), week_total)
    )
    signal_to_noise = _PROFILE_ERROR**2 * profile * F.col("weeks")
    return hourly_stats.select(
        F.timestamp_micros(
            F.unix_micros(F.lit(start)) + hour_of_week * to_micros(HOUR)
        ).alias("hour_start"),
        "actual_issues",
        ((profile + signal_to_noise * typical) / (1 + signal_to_noise)).alias(
            "forecast_issues"
        ),
    )


def _count_hourly_issues(actions: DataFrame, start: datetime) -> DataFrame:
    """Count `issues` per `hour` for the week from `start` and the active days before it.

    Hours are offsets from `start`. A day is active if its number of hours with an action is at
    least half the historical maximum. Other days are treated as log gaps or clock errors.
    """
    hour = F.floor(micros_between(F.lit(start), "event_time") / to_micros(HOUR))
    forecast_hours = actions.sparkSession.range(
        _HOURS_PER_WEEK, numPartitions=1
    ).withColumn("issues", F.lit(0))
    day = F.col("day")
    active_hours = F.size("by_hour")
    max_active_hours = F.max(F.when(day < 0, active_hours)).over(Window.partitionBy())
    return (
        actions.select(hour.alias("hour"), is_issue().cast("int").alias("issues"))
        .filter(F.col("hour") < _HOURS_PER_WEEK)
        .union(forecast_hours)
        .groupBy("hour")
        .agg(F.sum("issues").alias("issues"))
        .groupBy(F.floor(F.col("hour") / 24).alias("day"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "issues"))).alias(
                "by_hour"
            )
        )
        .withColumn("wanted", (day >= 0) | (2 * active_hours >= max_active_hours))
        .filter("wanted")
        .withColumn("hour", F.explode(F.sequence(day * 24, day * 24 + 23)))
        .select("hour", F.zeroifnull(F.col("by_hour")[F.col("hour")]).alias("issues"))
    )
