"""Article performance reports."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpgauge.functions.columns import sum_if
from helpgauge.functions.running import NextNonNull
from helpgauge.functions.times import WEEK, shift_time
from helpgauge.operators.actions import is_read, filter_reads_with_article
from helpgauge.operators.coverage import greedy_cover
from helpgauge.operators.overlap import shared_readers
from helpgauge.operators.ranking import top_n
from helpgauge.operators.timelines import Timelines
from helpgauge.operators.totals import (
    filter_attributable_outcomes,
    deflection_rate,
    is_failure,
    is_success,
)
from helpgauge.operators.verdicts import (
    is_failed_deflection,
    gap_seconds,
    is_followed_by_issue,
    is_last_action,
    is_followed_by_read,
    with_next_action,
)
from helpgauge.rules import DEFAULT_RULES, Rules
from helpgauge.sources.folders import materialize


def build_scorecard(actions: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each article's read counts by outcome, distinct readers and deflection rate.

    Grouping sets aggregate reads by outcome and by reader in one pass. Failures have few distinct
    gap values, so their exact median is computed from the small histogram of outcomes.
    """
    outcome_cols = ["eid", "next_type", "failed_after"]
    grouped_reads = (
        with_next_action(actions)
        .filter(is_read())
        .withColumn("failed_after", F.when(is_failed_deflection(rules), gap_seconds()))
        .groupingSets([outcome_cols, ["eid", "uid"]], *outcome_cols, "uid")
        .agg(F.when(F.grouping("uid") == 1, F.count("*")).otherwise(0).alias("reads"))
    )
    failed = F.isnotnull("failed_after")
    failures = sum_if(failed, "reads")
    successes = sum_if(~is_followed_by_read() & ~failed, "reads")
    return grouped_reads.groupBy("eid").agg(
        F.sum("reads").alias("read_count"),
        F.count("uid").alias("readers"),
        sum_if(is_followed_by_read(), "reads").alias("unjudged"),
        failures.alias("failures"),
        sum_if(is_followed_by_issue() & ~failed, "reads").alias("slow_issue_successes"),
        sum_if(is_last_action(), "reads").alias("silent_successes"),
        deflection_rate(successes, failures).alias("deflection_rate"),
        F.percentile("failed_after", 0.5, F.col("reads")).alias(
            "median_failure_seconds"
        ),
    )


def estimate_gap_quantiles(
    actions: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate per-article quantiles of the seconds from a read to the issue directly after it.

    Uses a bounded-size sketch whose rank error is at most `relative_error` times the pair count.
    """
    probabilities = [pct / 100 for pct in percentiles]
    quantiles = F.percentile_approx(
        gap_seconds(), probabilities, round(1 / relative_error)
    )
    return (
        with_next_action(actions)
        .filter(is_read() & is_followed_by_issue())
        .groupBy("eid")
        .agg(
            F.count("*").alias("pairs"),
            *(
                quantiles[i].alias(f"p{pct}_seconds")
                for i, pct in enumerate(percentiles)
            ),
        )
    )


def compute_success_durability(
    outcomes: DataFrame, horizon: timedelta = WEEK
) -> DataFrame:
    """Count each article's successes followed by a repeat read or a failure within `horizon`.

    Only the next verdict and next failure for the same user and article matter, so no join is
    needed.
    """
    outcomes_by_time = (
        filter_attributable_outcomes(outcomes)
        .groupBy("uid", "eid", "event_time")
        .agg(
            F.count_if(is_success()).alias("succeeded"),
            F.bool_or(is_failure()).alias("failed"),
        )
    )
    time = F.col("event_time")
    horizon_end = shift_time("event_time", horizon)
    timelines = Timelines.of(
        outcomes_by_time, key=["uid", "eid"], order=["event_time"]
    ).with_running(
        next_return=NextNonNull(time),
        next_failure=NextNonNull(F.when(F.col("failed"), time)),
    )
    successes = F.col("successes")
    return (
        timelines.rows.filter(F.col("succeeded") > 0)
        .groupBy("eid")
        .agg(
            F.sum("succeeded").alias("successes"),
            sum_if(F.col("next_return") <= horizon_end, "succeeded").alias("came_back"),
            sum_if(F.col("next_failure") <= horizon_end, "succeeded").alias(
                "failed_later"
            ),
        )
        .withColumn("lasting_rate", (successes - F.col("came_back")) / successes)
    )


def find_similar_articles(
    actions: DataFrame, limit: int = 5, min_overlap: int = 2
) -> DataFrame:
    """Find each article's most similar articles by Jaccard similarity of their reader sets."""
    overlap = F.col("shared_readers")
    pairs = shared_readers(
        filter_reads_with_article(actions), at_least=min_overlap
    ).withColumn(
        "similarity", overlap / (F.col("readers") + F.col("other_readers") - overlap)
    )
    ranked = top_n(
        pairs, limit, [F.desc("similarity"), overlap.desc(), "other_eid"], per=["eid"]
    )
    return ranked.select("eid", "place", "other_eid", "shared_readers", "similarity")


def prioritize_rewrites(outcomes: DataFrame, limit: int = 10) -> DataFrame:
    """Rank articles to rewrite by greedy maximum coverage of users with failed deflections."""
    failed_pairs = materialize(
        outcomes.filter(is_failure() & F.isnotnull("eid"))
        .select("uid", "eid")
        .distinct()
    )
    failed_user_counts = failed_pairs.groupBy("eid").agg(
        F.count("*").alias("failed_users")
    )
    covered_users = F.sum("new_users").over(Window.orderBy("place"))
    total_failed_users = failed_pairs.select(F.count_distinct("uid")).scalar()
    return (
        greedy_cover(failed_pairs, limit)
        .join(failed_user_counts, "eid")
        .select(
            "place",
            "eid",
            "failed_users",
            "new_users",
            covered_users.alias("covered_users"),
        )
        .withColumn("covered_share", F.col("covered_users") / total_failed_users)
    )


def sample_outcomes_for_review(
    outcomes: DataFrame, size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of outcomes, stratified by article and by success or failure.

    Rows are selected by a seeded hash of their values, so the sample is independent of input order.
    """
    keys = ["eid", "failed"]
    candidates = (
        filter_attributable_outcomes(outcomes)
        .select("eid", is_failure().alias("failed"), "uid", "event_time")
        .distinct()
    )
    row_hash = F.xxhash64(F.lit(seed), *candidates.columns)
    sample = top_n(
        candidates, size, [row_hash, "uid", "event_time"], per=keys, name="slot"
    )
    stratum_sizes = candidates.groupBy(*keys).agg(F.count("*").alias("stratum_size"))
    return sample.join(stratum_sizes, keys).select(
        *keys, "slot", "stratum_size", "uid", "event_time"
    )
