"""Streaming queries that publish, aggregate and monitor new rows in the outcome table."""

from pyspark.sql import DataFrame, SparkSession

from helpgauge import schemas
from helpgauge.sources.dataset import read_outcomes
from helpgauge.sources.folders import create_workspace
from helpgauge.sources.replay import replay_loads
from helpgauge.streaming.alerts import FailureAlerts, TopFailingArticles
from helpgauge.streaming.feeds import (
    ClosedWindowTotals,
    OutcomeFeed,
    TotalsFeed,
    TotalsTable,
)
from helpgauge.streaming.table_stream import TableStream


def outcome_append_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit every outcome exactly once, with the run that delivered it.

    There is one run per load, and `run_no` starts at 1. Rows pass through unchanged, including
    duplicate and incomplete ones.
    """
    return _replay_outcome_stream(OutcomeFeed, spark, data_dir)


def totals_update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit running totals for the articles and five-minute windows that each load changed.

    Late verdicts are never dropped, so a group's last row holds its totals over the whole table.
    """
    return _replay_outcome_stream(TotalsFeed, spark, data_dir).drop("run_no")


def totals_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load's changes into a table of five-minute totals, and return the table.

    One current row per article and window, with the first and last load that contributed to it.
    """
    return _replay_outcome_stream(TotalsTable, spark, data_dir)


def stream_closed_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each window's final totals once, an hour after the window ends.

    The hour is measured in event time. Verdicts for a closed window are dropped, and windows
    still open at the end of the input are omitted.
    """
    return _replay_outcome_stream(ClosedWindowTotals, spark, data_dir)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per article and 30-minute sliding window in which most verdicts are failures.

    The alert fires on the first load after which the window has at least three failures and more
    failures than successes. Later verdicts neither repeat nor retract it.
    """
    return _replay_outcome_stream(FailureAlerts, spark, data_dir)


def stream_worst_faqs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the top ten articles by cumulative failures after each load, with their previous rank.

    Ties are broken by fewest successes, then by lowest id. `prev_place` is null for an article
    that was not in the previous top ten.
    """
    return _replay_outcome_stream(TopFailingArticles, spark, data_dir)


def _replay_outcome_stream(
    kind: type[TableStream], spark: SparkSession, data_dir: str
) -> DataFrame:
    workspace = create_workspace(spark, "feed")
    stream = kind(workspace / "output", workspace / "checkpoint")
    replay_loads(read_outcomes(spark, data_dir), schemas.OUTCOME, stream.run_once)
    return stream.table.read()
