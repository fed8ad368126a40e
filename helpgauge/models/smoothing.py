"""Empirical Bayes smoothing: shrink failure rates with few outcomes towards a shared prior."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpgauge.operators.totals import is_failure
from helpgauge.sources.folders import materialize

# Search bounds for both parameters of the prior.
LOWEST, HIGHEST = 0.01, 1000.0

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def smooth_failure_rates(outcomes: DataFrame) -> DataFrame:
    """Return each article's posterior mean failure rate under a beta prior fit to all articles."""
    articles = materialize(
        outcomes.where(F.isnotnull("eid"))
        .groupBy("eid")
        .agg(F.count("*").alias("verdicts"), F.count_if(is_failure()).alias("failures"))
    )
    alpha, beta = fit_beta_prior(articles)
    rate = (F.col("failures") + alpha) / (F.col("verdicts") + alpha + beta)
    return articles.withColumns(
        {"prior_alpha": F.lit(alpha), "prior_beta": F.lit(beta), "smoothed_rate": rate}
    )


def fit_beta_prior(articles: DataFrame) -> tuple[float, float]:
    """Return the maximum-likelihood beta-binomial alpha and beta for `failures` out of `verdicts`.

    The likelihood depends only on the histograms of failure, success and trial counts per article.
    N trials yield at most sqrt(2N) + 1 distinct values in each, so the three histograms are small
    enough to collect to the driver regardless of the number of articles.
    """
    counts = F.array("failures", F.col("verdicts") - F.col("failures"), "verdicts")
    bins = articles.select(F.posexplode(counts).alias("kind", "number")).groupBy(
        "kind", "number"
    )
    histograms = bins.count().toArrow().to_pandas().sort_values("number")
    failures, successes, trials = (
        _Histogram(
            *histograms.loc[histograms["kind"] == kind, ["number", "count"]]
            .to_numpy()
            .T
        )
        for kind in range(3)
    )

    def fit_beta(alpha: float) -> float:
        return _maximise_by_bisection(
            lambda b: successes.slope(b) - trials.slope(alpha + b), LOWEST, HIGHEST
        )

    def alpha_gradient(alpha: float) -> float:
        return failures.slope(alpha) - trials.slope(alpha + fit_beta(alpha))

    def log_likelihood(alpha: float) -> float:
        beta = fit_beta(alpha)
        return failures.term(alpha) + successes.term(beta) - trials.term(alpha + beta)

    # The likelihood can have several local maxima, so search each subinterval separately.
    intervals = pairwise(np.geomspace(LOWEST, HIGHEST, 11).tolist())
    alpha = max(
        (_maximise_by_bisection(alpha_gradient, low, high) for low, high in intervals),
        key=log_likelihood,
    )
    return alpha, fit_beta(alpha)


@dataclass(frozen=True)
class _Histogram:
    """Histogram of per-article counts, with values in `numbers` and frequencies in `articles`."""

    numbers: np.ndarray
    articles: np.ndarray

    def term(self, prior: float) -> float:
        """Return this histogram's contribution to the log-likelihood."""
        return self.articles @ (_log_gamma(self.numbers + prior) - math.lgamma(prior))

    def slope(self, prior: float) -> float:
        """Return the derivative of `term` with respect to `prior`."""
        return self.articles @ (_digamma(self.numbers + prior) - _digamma(prior))


def _digamma(x: np.ndarray | float) -> np.ndarray:
    """Approximate digamma using the asymptotic series at `x + 20` and the recurrence relation."""
    shifted = x + 20
    series = (
        np.log(shifted)
        - shifted**-1 / 2
        - shifted**-2 / 12
        + shifted**-4 / 120
        - shifted**-6 / 252
    )
    return series - (1 / np.add.outer(np.arange(20), x)).sum(axis=0)


def _maximise_by_bisection(
    gradient: Callable[[float], float], low: float, high: float
) -> float:
    """Locate a local maximum between two positive bounds by bisecting on the sign of `gradient`."""
    if gradient(low) <= 0:
        return low
    if gradient(high) >= 0:
        return high
    while high / low > 1 + 1e-10:
        middle = math.sqrt(low * high)
        low, high = (middle, high) if gradient(middle) > 0 else (low, middle)
    return low
