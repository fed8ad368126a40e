"""Estimate how many issues each article prevents.

Many readers who file no issue would not have filed anyway, so counting them all overstates the
benefit. The control group is visits that sought help by search, page or chat but read no article:
their filing rate is the readers' counterfactual baseline. The comparison is stratified by user
kind, since new users, returning users and previous filers behave differently.

This is an observational estimate. It assumes that readers and non-readers within a stratum had
equally urgent problems.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helpgauge.functions.columns import sum_if
from helpgauge.functions.running import CumulativeSum
from helpgauge.operators.actions import (
    CHAT,
    ISSUE,
    PAGE,
    READ,
    SEARCH,
    is_issue,
    is_read,
    filter_events_by_type,
)
from helpgauge.operators.visits import with_visit_number
from helpgauge.rules import DEFAULT_RULES, Rules
from helpgauge.sources.folders import materialize

# Smooth each user kind's baseline with this many pseudo-visits at the overall non-reader rate.
_PRIOR_VISITS = 10


def estimate_issues_avoided(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each article's observed issues with those expected at the non-reader filing rate.

    A visit is attributed to its first article, because later ones are read only if that one failed.

    Returns:
        `eid`, `visits`, `filed_visits`, `silent_visits` (the naive estimate), `expected_issues`,
        `avoided_issues` (negative if the article increases filing) and its `standard_error`. The
        last three are null if there are no control visits.
    """
    visit_counts = materialize(
        _get_help_seeking_visits(events, rules)
        .groupBy("user_kind", "has_read", "eid")
        .agg(F.count("*").alias("visits"), F.count_if("filed").alias("filed"))
    )
    visits = F.col("visits")
    filed = F.col("filed")
    baseline = F.col("baseline")
    expected_issues = F.sum(visits * baseline)
    article_rate = (F.sum(filed) + 1) / (F.sum(visits) + 2)
    variance = F.sum(visits) * article_rate * (1 - article_rate) + F.sum(
        visits**2 * F.col("variance")
    )
    return (
        visit_counts.filter(F.col("has_read") & F.isnotnull("eid"))
        .join(_compute_baselines(visit_counts), "user_kind")
        .groupBy("eid")
        .agg(
            F.sum(visits).alias("visits"),
            F.sum(filed).alias("filed_visits"),
            F.sum(visits - filed).alias("silent_visits"),
            expected_issues.alias("expected_issues"),
            (expected_issues - F.sum(filed)).alias("avoided_issues"),
            F.sqrt(variance).alias("standard_error"),
        )
    )


def _get_help_seeking_visits(events: DataFrame, rules: Rules) -> DataFrame:
    """Return visits not starting with an issue, with the first article read before any issue."""
    sessionized = with_visit_number(
        filter_events_by_type(events, READ, ISSUE, SEARCH, PAGE, CHAT),
        rules,
        issues_so_far=CumulativeSum(is_issue().cast("int")),
    )
    event_no = F.col("event_no")
    read_no = F.when(is_read(), event_no)
    first_issue_no = F.min(F.when(is_issue(), event_no))
    has_read = F.coalesce(F.min(read_no) < first_issue_no, F.bool_or(is_read()))
    user_kind = (
        F.when(F.col("visit_no") == 1, "new")
        .when(F.min("issues_so_far") == 0, "returning")
        .otherwise("earlier_filer")
    )
    return (
        sessionized.groupBy("uid", "visit_no")
        .agg(
            user_kind.alias("user_kind"),
            has_read.alias("has_read"),
            F.when(has_read, F.min_by("eid", read_no)).alias("eid"),
            first_issue_no.isNotNull().alias("filed"),
            first_issue_no.eqNullSafe(F.min(event_no)).alias("opens_with_issue"),
        )
        .filter(~F.col("opens_with_issue"))
    )


def _compute_baselines(visit_counts: DataFrame) -> DataFrame:
    """Compute the smoothed non-reader filing rate and its variance for the three user kinds."""
    control_counts = visit_counts.groupBy("user_kind").agg(
        *(sum_if(~F.col("has_read"), name).alias(name) for name in ("visits", "filed"))
    )
    global_window = Window.partitionBy()
    overall_rate = F.try_divide(
        F.sum("filed").over(global_window), F.sum("visits").over(global_window)
    )
    effective_visits = F.col("visits") + _PRIOR_VISITS
    rate = (F.col("filed") + _PRIOR_VISITS * overall_rate) / effective_visits
    variance = rate * (1 - rate) / effective_visits
    return control_counts.select(
        "user_kind", rate.alias("baseline"), variance.alias("variance")
    )
