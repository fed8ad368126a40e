"""Queries for user activity and state."""

from pyspark.sql import DataFrame, SparkSession

from helpgauge.jobs.user_state import UserStateTable
from helpgauge.reports import users
from helpgauge.sources.dataset import read_actions, read_outcomes, read_user_state
from helpgauge.sources.folders import create_workspace


def user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's actions and add the previous action and the gap in minutes.

    Ordered by event time, then arrival. `action_no` starts at 1, and `is_latest` flags the last.
    """
    return users.number_actions(read_actions(spark, data_dir))


def issue_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each issue by its preceding action, with the article and gap if that was a read.

    `origin` is `failed_deflection` or `successful_deflection` after a read, otherwise `after_issue`
    or `first_action`. The read columns are null for the last two.
    """
    return users.trace_issue_origins(read_actions(spark, data_dir))


def user_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest action into a copy of the saved state and return the copy.

    `change` is `inserted` for a new user, `kept` if the saved action is newer than all of the
    user's incoming actions, and `updated` otherwise.
    """
    state = UserStateTable(create_workspace(spark, "user-state"))
    state.seed(read_user_state(spark, data_dir))
    return state.merge(read_actions(spark, data_dir))


def user_deflection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's deflection outcomes, including failure streaks.

    Returns one row per user, with verdict, failure and distinct article counts, the first and last
    event times, and the longest and current streaks of consecutive failures.
    """
    return users.build_user_profiles(read_outcomes(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared accounts and bots with at least 0.5% of all actions, which skew verdicts.

    A sketch finds these heavy hitters without keeping a count for every user. Each row has the
    user's action count and the overall total.
    """
    return users.find_heavy_users(read_actions(spark, data_dir))


def shared_account_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much shared accounts and bots bias each article's deflection rate.

    `personal_rate` excludes `shared_verdicts`, the verdicts of users in `approx_heavy_users`. A
    negative `bias` means that these users lower the article's reported rate.
    """
    return users.compute_rates_without_heavy_users(read_actions(spark, data_dir))
