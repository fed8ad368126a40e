"""Verdict aggregations per article and time window, for both batch and streaming."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpgauge.functions.columns import ColumnOrName, as_column
from helpgauge.functions.times import to_interval_string


def is_failure() -> Column:
    return F.col("f_def_count") == 1


def is_success() -> Column:
    return F.col("s_def_count") == 1


def verdict_count_aggregates(
    success_alias: str = "successes", failure_alias: str = "failures"
) -> list[Column]:
    """Return aggregates that count successful and failed outcomes, with the given aliases."""
    return [
        F.sum("s_def_count").alias(success_alias),
        F.sum("f_def_count").alias(failure_alias),
    ]


def failure_ranking_order() -> list[Column]:
    """Return the sort order shared by all rankings of failing articles."""
    return [F.desc("failures"), F.asc("successes"), F.asc("eid")]


def deflection_rate(successes: ColumnOrName, failures: ColumnOrName) -> Column:
    """Return the fraction of verdicts that are successes, or null if there are no verdicts."""
    return F.try_divide(successes, as_column(successes) + as_column(failures))


def filter_attributable_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the outcomes with a non-null article ID and read time."""
    return outcomes.filter(F.isnotnull("event_time") & F.isnotnull("eid"))


def aggregate_by_window(
    outcomes: DataFrame,
    window: timedelta,
    *aggregates: Column,
    slide: timedelta | None = None
) -> DataFrame:
    """Aggregate outcomes by article and half-open, epoch-aligned window on the read time.

    Outcomes with a null time are skipped; null article IDs form their own group. Windows overlap
    if `slide` is shorter than `window`.
    """
    time_window = F.window(
        "event_time", to_interval_string(window), to_interval_string(slide or window)
    )
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return (
        outcomes.groupBy(time_window, "eid")
        .agg(*aggregates)
        .select(*bounds, "*")
        .drop("window")
    )


def compute_window_totals(
    outcomes: DataFrame, window: timedelta, *extra_aggregates: Column
) -> DataFrame:
    """Count successful and failed deflections per article and window, plus `extra_aggregates`."""
    verdict_counts = verdict_count_aggregates(
        "successful_deflections", "failed_deflections"
    )
    return aggregate_by_window(outcomes, window, *verdict_counts, *extra_aggregates)
