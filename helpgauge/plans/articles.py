"""Queries about articles."""

from pyspark.sql import DataFrame, SparkSession

from helpgauge.reports import articles, reach
from helpgauge.sources.dataset import read_actions, read_outcomes
from helpgauge.sources.folders import create_workspace
from helpgauge.sources.tables import SnapshotTable


def faq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's all-time read, reader and verdict counts and deflection rate.

    Reads are split into `unjudged`, `failures`, and successes (an issue after the deadline, or no
    further action). `median_failure_seconds` is the median time from read to issue for failures.
    """
    return articles.build_scorecard(read_actions(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-article quantiles of the seconds between the last read and the issue.

    The median, 90th and 99th percentiles cover all `pairs` of a read and the issue directly after
    it, with no upper bound on the gap.
    """
    return articles.estimate_gap_quantiles(read_actions(spark, data_dir))


def approx_reader_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each article's daily and trailing 7-day distinct readers from stored daily sketches.

    One row per article and day with a read. `read_count` is exact; `readers` and `readers_7d` are
    typically accurate to within one or two percent.
    """
    sketch_table = SnapshotTable(
        create_workspace(spark, "sketches"), reach.DAILY_SKETCH_SCHEMA
    )
    sketch_table.replace(reach.build_daily_sketches(read_actions(spark, data_dir)))
    return reach.estimate_weekly_reach(sketch_table.read())


def returns_after_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per article, the successes after which the user returned within a week.

    `came_back` counts the successes followed by another verdict for the same user and article, and
    `failed_later` those followed by a failure. `lasting_rate` is the share without a return.
    """
    return articles.compute_success_durability(read_outcomes(spark, data_dir))


def faqs_read_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's top five matches by reader overlap, as candidates to link or merge.

    `similarity` is the Jaccard index of the two reader sets. Pairs need at least two shared
    readers.
    """
    return articles.find_similar_articles(read_actions(spark, data_dir))


def faq_fix_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten articles to rewrite by greedy maximum coverage of users with a failed deflection.

    Articles that fail the same users are not selected together. Each row has the article's
    `failed_users`, the `new_users` among them, and the cumulative number of users covered.
    """
    return articles.prioritize_rewrites(read_outcomes(spark, data_dir))


def verdict_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic review sample of five failures and five successes per article.

    Duplicate verdicts count as one case. `slot` numbers the sampled cases, and `stratum_size` is
    the number of cases they were drawn from.
    """
    return articles.sample_outcomes_for_review(read_outcomes(spark, data_dir))
