"""Test queries with no SQL equivalent against brute-force pandas implementations."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpgauge.models.smoothing import HIGHEST, LOWEST, fit_beta_prior
from helpgauge.plans import articles, journeys, journeys_sql, learning
from helpgauge.plans.common_sql import ACTIONS, OUTCOMES, READS
from helpgauge.reports.articles import sample_outcomes_for_review
from helpgauge.reports.reach import build_daily_sketches, estimate_weekly_reach
from helpgauge.sources.dataset import read_outcomes
from tests.comparison import run_duckdb_query, collect_sorted_rows, to_pandas
from tests.scenarios import create_local_df

ALL_READS_SQL = f"WITH {ACTIONS}, {READS} FROM reads"


def test_escalation_probabilities_satisfy_absorption_equations(spark, data_dir):
    result = to_pandas(journeys.faq_escalation_chance(spark, data_dir)).set_index("eid")
    transitions = run_duckdb_query(journeys_sql.TRANSITIONS, data_dir)
    transitions["issues"] = transitions.moves * (transitions.step == "issue")
    transitions["onward"] = transitions.moves * transitions.to_eid.map(
        result.escalation_chance
    ).fillna(0)
    totals = transitions.groupby("from_eid")[["moves", "issues", "onward"]].sum()

    assert result.read_count.to_dict() == totals.moves.to_dict()
    assert result.direct_issues.to_dict() == totals.issues.to_dict()
    expected = ((totals.issues + totals.onward) / totals.moves).to_dict()
    assert result.escalation_chance.to_dict() == pytest.approx(expected, abs=1e-12)


def test_fix_priorities_match_greedy_max_coverage(spark, data_dir):
    failures = run_duckdb_query(
        "FROM faq_outcomes WHERE f_def_count = 1 AND eid IS NOT NULL", data_dir
    )
    users_by_article = failures.groupby("eid").uid.agg(set).to_dict()
    all_users, covered, expected = set(failures.uid), set(), []
    while len(expected) < 10 and covered != all_users:
        _, eid = min(
            (-len(users - covered), eid) for eid, users in users_by_article.items()
        )
        marginal_gain = len(users_by_article[eid] - covered)
        covered |= users_by_article[eid]
        metrics = (
            len(users_by_article[eid]),
            marginal_gain,
            len(covered),
            len(covered) / len(all_users),
        )
        expected.append((len(expected) + 1, eid, *metrics))
    assert collect_sorted_rows(articles.faq_fix_priorities(spark, data_dir)) == expected


def test_gap_quantile_rank_error_is_within_one_percent(spark, data_dir):
    gaps = run_duckdb_query(f"{ALL_READS_SQL} WHERE next_type = 'i'", data_dir).fillna(
        {"eid": "?"}
    )
    gaps = gaps.groupby("eid").gap.agg(sorted)
    result = collect_sorted_rows(
        articles.approx_gap_quantiles(spark, data_dir).fillna("?")
    )
    assert {eid: n_pairs for eid, n_pairs, *_ in result} == gaps.map(len).to_dict()
    for eid, n_pairs, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.01) * n_pairs)
            max_rank = math.ceil((quantile + 0.01) * n_pairs)
            assert estimate in gaps[eid][max(min_rank - 1, 0) : max_rank]


def test_reader_reach_approximates_exact_counts(spark, data_dir):
    reads = run_duckdb_query(f"{ALL_READS_SQL} WHERE eid IS NOT NULL", data_dir)
    daily_uids = (
        reads.groupby(["eid", reads.event_time.dt.date]).uid.agg(list).to_dict()
    )
    result = collect_sorted_rows(articles.approx_reader_reach(spark, data_dir))
    assert [(eid, day) for eid, day, *_ in result] == sorted(daily_uids)
    for eid, day, read_count, readers, readers_7d in result:
        weekly_uids = {
            uid
            for lag in range(7)
            for uid in daily_uids.get((eid, day - timedelta(lag)), [])
        }
        assert read_count == len(daily_uids[eid, day])
        assert readers == pytest.approx(len(set(daily_uids[eid, day])), rel=0.05, abs=2)
        assert readers_7d == pytest.approx(len(weekly_uids), rel=0.05, abs=2)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    actions = spark.range(200_000).selectExpr(
        "string(id % 150000) AS uid",
        "'a' AS eid",
        "'f' AS type",
        "timestamp_seconds(86400 * (id div 100000)) AS event_time",
    )
    sketches = build_daily_sketches(actions)
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 10_000
    estimates = collect_sorted_rows(
        estimate_weekly_reach(sketches), "readers_7d", "readers"
    )
    np.testing.assert_allclose(
        estimates, [(100_000, 100_000), (150_000, 100_000)], rtol=0.05
    )


def test_review_sample_fills_every_stratum_from_source_rows(spark, data_dir):
    columns = "eid, f_def_count = 1 AS failed, uid, event_time"
    population = run_duckdb_query(
        f"WITH {OUTCOMES} SELECT DISTINCT {columns} FROM attributable", data_dir
    )
    sample = to_pandas(articles.verdict_review_sample(spark, data_dir))
    stratum_sizes = population.groupby(["eid", "failed"]).size()
    strata = sample.groupby(["eid", "failed"])

    assert len(sample[population.columns].drop_duplicates().merge(population)) == len(
        sample
    )
    assert strata.stratum_size.max().to_dict() == stratum_sizes.to_dict()
    expected_slots = stratum_sizes.map(lambda size: list(range(1, min(size, 5) + 1)))
    assert strata.slot.agg(sorted).to_dict() == expected_slots.to_dict()


def test_review_sample_is_deterministic_and_unbiased(spark, sample_dir):
    outcomes = read_outcomes(spark, sample_dir)
    sample = sample_outcomes_for_review(outcomes)
    assert collect_sorted_rows(sample) == collect_sorted_rows(
        sample_outcomes_for_review(outcomes.orderBy(F.rand(1)).repartition(3))
    )

    population = to_pandas(
        sample_outcomes_for_review(outcomes, size=10**6)
    ).sort_values(["event_time", "uid"])
    relative_rank = (
        population.groupby(["eid", "failed"]).cumcount() + 0.5
    ) / population.stratum_size
    assert (
        0.45
        < relative_rank[(population.slot <= 5) & (population.stratum_size > 5)].mean()
        < 0.55
    )


def log_likelihood(counts, alpha, beta):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    return sum(
        log_beta(k + alpha, n - k + beta) - log_beta(alpha, beta) for n, k in counts
    )


def test_fitted_prior_maximizes_likelihood(spark, data_dir):
    result = to_pandas(learning.smoothed_failure_rates(spark, data_dir))
    counts = list(zip(result.verdicts, result.failures))
    [alpha], [beta] = result.prior_alpha.unique(), result.prior_beta.unique()
    grid = np.geomspace(LOWEST, HIGHEST, 16)
    perturbations = (0.999, 1, 1.001)
    candidates = [(a, b) for a in grid for b in grid]
    candidates += [(alpha * a, beta * b) for a in perturbations for b in perturbations]

    max_log_likelihood = max(
        log_likelihood(counts, *np.clip(prior, LOWEST, HIGHEST)) for prior in candidates
    )
    assert log_likelihood(counts, alpha, beta) >= max_log_likelihood - 1e-8
    expected = (result.failures + alpha) / (result.verdicts + alpha + beta)
    np.testing.assert_allclose(result.smoothed_rate, expected)


@pytest.mark.parametrize(
    ("counts", "prior"),
    [
        ([(10, 0), (3, 0)], (LOWEST, HIGHEST)),
        ([(10, 10), (3, 3)], (HIGHEST, LOWEST)),
        ([(10, 0), (10, 10)], (LOWEST, LOWEST)),
        ([(10, 5), (20, 10)], (HIGHEST, HIGHEST)),
    ],
)
def test_prior_is_clamped_to_bounds_for_extreme_counts(spark, counts, prior):
    fitted = fit_beta_prior(
        create_local_df(spark, counts, "verdicts BIGINT, failures BIGINT")
    )
    assert fitted == pytest.approx(prior, rel=1e-6)
