"""Batch classification of the full event history, where no events are dropped as late."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpgauge.functions.times import MINUTE, to_utc_ntz
from helpgauge.jobs.history import rebuild_outcomes
from helpgauge.jobs.restatement import RestatementJob
from helpgauge.operators.actions import is_read
from helpgauge.operators.totals import compute_window_totals
from helpgauge.operators.verdicts import (
    Reread,
    classify,
    is_failed_deflection,
    is_followed_by_issue,
    is_followed_by_read,
    verdict_columns,
    with_next_action,
)
from helpgauge.reports.quality import audit_outcomes
from helpgauge.rules import DEFAULT_RULES, Rules
from helpgauge.sources.dataset import (
    read_actions,
    read_events,
    read_outcomes,
    read_site_events,
)
from helpgauge.sources.folders import create_workspace
from helpgauge.sources.site_log import SITE_ORDER, to_site_actions

SITE_THRESHOLD_MINUTES = (5, 1440)


def classify_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a verdict for each read followed by an issue or by no further action.

    One row per classified read, keyed by `seq`. `s_def_count` and `f_def_count` flag success and
    failure. The `current_*` columns describe the following issue, or the read if there is none.
    """
    return rebuild_outcomes(
        read_events(spark, data_dir), create_workspace(spark, "outcomes")
    ).read()


def classify_history_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify reads, also counting a success when the next read comes only after the deadline.

    Returns the rows of `classify_history` plus the successes that a live system would have emitted
    while the user was inactive.
    """
    return classify(read_actions(spark, data_dir), reread=Reread.EXPIRE)


def deflection_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed deflections per article and five-minute window (the main metric).

    Aggregates the verdicts of `classify_history` by the window containing the read. Windows
    without a verdict are omitted.
    """
    return compute_window_totals(
        classify(read_actions(spark, data_dir)), DEFAULT_RULES.window
    )


def outcome_restatement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge each load into an outcome table, and return the verdict change log.

    A late event can turn a success into a failure or remove a read's verdict. The log has one row
    per load and affected read, with a `change` of `insert`, `update` or `delete`.
    """
    job = RestatementJob(create_workspace(spark, "restatement"))
    job.catch_up(read_events(spark, data_dir))
    return job.log.read()


def outcome_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored reads with duplicate verdicts, rule violations or missing fields.

    One row per user, time and article, with its `verdicts` count and a flag per data quality check.
    """
    return audit_outcomes(read_outcomes(spark, data_dir))


def site_events_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site log deflection totals with five-minute and one-day thresholds and windows.

    A view counts as a read and an error as an issue. The log is so sparse that few errors follow
    within minutes, hence the second threshold. Window bounds are UTC without a time zone.
    """
    actions = to_site_actions(read_site_events(spark, data_dir))
    eligible_reads = with_next_action(actions, order=SITE_ORDER).filter(
        is_read() & ~is_followed_by_read()
    )

    def compute_totals(minutes: int) -> DataFrame:
        verdicts = eligible_reads.select(
            *verdict_columns(
                is_failed_deflection(Rules(minutes)), is_followed_by_issue()
            )
        )
        return compute_window_totals(verdicts, minutes * MINUTE).select(
            F.lit(minutes).alias("threshold_minutes"), "*"
        )

    window_bounds = {name: to_utc_ntz(name) for name in ("window_start", "window_end")}
    return reduce(
        DataFrame.union, map(compute_totals, SITE_THRESHOLD_MINUTES)
    ).withColumns(window_bounds)
