"""Queries for deflection trends over time."""

from pyspark.sql import DataFrame, SparkSession

from helpgauge.reports import trends
from helpgauge.sources.dataset import read_outcomes


def worst_faqs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten articles with the most failed deflections for each day.

    Ties are broken by fewest successes, then lowest id. `failure_share` is relative to all of that
    day's failures with a known article.
    """
    return trends.rank_daily_failing_articles(read_outcomes(spark, data_dir))


def deflection_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard rollup of hourly, daily and all-time totals, per article and overall.

    `grain` and `period_start` identify the period. `all_faqs` distinguishes overall totals from
    rows with an unknown article. `users` is an exact distinct count.
    """
    return trends.rollup_outcomes(read_outcomes(spark, data_dir))


def rolling_deflection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's trailing seven-day deflection rate, including days without verdicts.

    Returns one row per article and day from its first verdict to its last, with daily and trailing
    seven-day totals. The rate is null when the window has no verdicts.
    """
    return trends.compute_trailing_week_totals(read_outcomes(spark, data_dir))


def faq_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each article's failure rate week on week using a two-proportion z-test.

    Returns one row per article and week with verdicts in both that week and the previous one. An
    absolute `z_score` above about 3 is unlikely to be noise.
    """
    return trends.compare_week_on_week(read_outcomes(spark, data_dir))


def failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failure spikes that indicate outages, with the top failing article for each.

    A five-minute window is flagged if it has at least three failures and exceeds five times the
    `baseline`, the mean of the preceding 288 windows (24 hours).
    """
    return trends.detect_failure_spikes(read_outcomes(spark, data_dir))
