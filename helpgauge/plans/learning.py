"""Queries that fit a model. Predictive models are trained only on data from before `cutoff`."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpgauge.models.avoided import estimate_issues_avoided
from helpgauge.models.forecast import forecast_week
from helpgauge.models.recommendations import recommend
from helpgauge.models.risk import RiskModel, backtest
from helpgauge.models.segments import segment_users
from helpgauge.models.smoothing import smooth_failure_rates
from helpgauge.sources.dataset import read_actions, read_events, read_outcomes
from helpgauge.sources.folders import create_workspace

CUTOFF = datetime(2025, 9, 22, tzinfo=UTC)


def smoothed_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth failure rates with an empirical Bayes prior so rarely read articles are comparable.

    The prior is fitted on all articles. `smoothed_rate` is an article's rate after adding
    `prior_alpha` failures and `prior_beta` successes as pseudo-counts.
    """
    return smooth_failure_rates(read_outcomes(spark, data_dir))


def failure_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the predicted failure risk and actual outcome of each read from `cutoff` onwards.

    `risk` depends only on the read and the user's earlier actions, so it could be served online.
    Predictions come from the saved copy of the model.
    """
    model = RiskModel(create_workspace(spark, "risk-model"))
    return backtest(read_actions(spark, data_dir), cutoff, model)


def faq_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend the top five unread articles for each user, in rank order.

    Candidates are articles that others read adjacent to the ones this user read, falling back to
    popular articles. A user who has read nearly every article gets fewer than five.
    """
    return recommend(
        read_actions(spark, data_dir).filter(F.col("event_time") < F.lit(cutoff))
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by how often they read, file issues and return.

    Returns one row per user, with those three counts and a `segment` from 0 (least active) to 3.
    """
    return segment_users(read_actions(spark, data_dir))


def issue_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly issue counts for the week starting at `cutoff`.

    The forecast uses all earlier weeks, excluding outages and weighting recent weeks more heavily.
    """
    return forecast_week(read_actions(spark, data_dir), cutoff)


def tickets_avoided_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the issues each article prevented, using similar visits without a read as controls.

    `silent_visits` is the naive estimate that credits every reader who filed no issue.
    `avoided_issues` is `expected_issues` minus `filed_visits`, reported with its `standard_error`.
    """
    return estimate_issues_avoided(read_events(spark, data_dir))
