"""Queries for user journeys through the help centre."""

from pyspark.sql import DataFrame, SparkSession

from helpgauge.operators.visits import sessionize_visits
from helpgauge.reports import journeys
from helpgauge.sources.dataset import read_actions


def help_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions into visits and classify how each visit ended.

    A gap of 360 seconds starts a new visit. Each row has the start and end times, the counts of
    reads, issues and distinct articles, the first and last article, and the `result`.
    """
    return sessionize_visits(read_actions(spark, data_dir))


def reading_depth_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a funnel of articles read per visit before the user files an issue or leaves.

    For each `depth`, counts the visits that `reached` it and those that ended there with or without
    an issue. `filing_rate` is the fraction of visits reaching that depth that filed an issue there.
    """
    return journeys.compute_depth_funnel(read_actions(spark, data_dir))


def failure_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each failed deflection to the articles read before the issue.

    A chain is a sequence of consecutive reads ending in a failure. For each article, counts the
    chains that contain, end with and start with it. `shared_failures` uses linear attribution,
    weighting every read in a chain equally.
    """
    return journeys.attribute_failures(read_actions(spark, data_dir))


def top_failing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 reading paths that most often end in a failed deflection.

    A path is the last three articles before the issue, most recent first, padded with nulls if
    there were fewer consecutive reads. Each row has the failure and distinct user counts.
    """
    return journeys.find_top_failing_paths(read_actions(spark, data_dir))


def faq_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitions from each article to another article, an issue or an exit.

    `step` is `read`, `issue` or, if no action follows in under 360 seconds, `exit`. The shares for
    each source article sum to 1.
    """
    return journeys.compute_transitions(read_actions(spark, data_dir))


def faq_escalation_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's probability of leading to an issue, directly or after more reads.

    An article with few `direct_issues` but a high `escalation_chance` leads readers to other
    articles where deflection fails.
    """
    return journeys.compute_escalation_probabilities(read_actions(spark, data_dir))


def faq_topic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles into topics by how often readers navigate between them.

    Returns one row per article, with its group's minimum id as `group_eid` and the group's article
    and read counts. An article without strong links forms its own group.
    """
    return journeys.find_topic_groups(read_actions(spark, data_dir))
