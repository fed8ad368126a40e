"""Cutoff selection with a bounded false rejection rate (Learn then Test, Angelopoulos et al.).

Each rule has ordered cutoff levels, from 0 (disabled) to the strictest. A stratum's holdout set is
passed as a histogram over the strictest level at which a document passes each rule, so the cost
does not depend on the number of labelled documents.
"""

import math
from typing import NamedTuple

import numpy as np


class CutoffSelection(NamedTuple):
    rungs: tuple[int, ...]
    clean_rejected: int
    junk_rejected: int


def select_cutoff_levels(
    clean_counts: np.ndarray, junk_counts: np.ndarray, max_rate: float, alpha: float
) -> CutoffSelection:
    """Select the cutoff levels with the fewest holdout errors among those certified to be safe.

    All rules are tightened together, one level at a time, while an exact binomial test at `alpha`
    shows that the false rejection rate is below `max_rate`. Fixed-sequence testing, which stops at
    the first failure, bounds the family-wise error rate by `alpha`. Certifying a level also
    certifies every less strict combination, since those reject a subset of the same documents. Any
    of them can therefore be selected on the same holdout set; ties go to the least strict. With
    too few clean documents, all rules stay disabled.

    Args:
        clean_counts: Histogram of clean documents, with one axis per rule.
        junk_counts: Histogram of junk documents, with the same shape.
        max_rate: The maximum fraction of clean documents that may be rejected.
        alpha: The allowed probability that the selected levels exceed `max_rate`.
    """
    false_rejections = _count_rejections(clean_counts)
    true_rejections = _count_rejections(junk_counts)
    certified_level = 0
    for level in range(1, len(clean_counts)):
        n_rejected = int(false_rejections[(level,) * clean_counts.ndim])
        if binomial_tail(n_rejected, int(clean_counts.sum()), max_rate) > alpha:
            break
        certified_level = level
    best_levels = min(
        np.ndindex((certified_level + 1,) * clean_counts.ndim),
        key=lambda levels: (
            false_rejections[levels] - true_rejections[levels],
            sum(levels),
        ),
    )
    return CutoffSelection(
        best_levels,
        int(false_rejections[best_levels]),
        int(true_rejections[best_levels]),
    )


def binomial_tail(successes: int, trials: int, probability: float) -> float:
    """Return the exact binomial CDF: the probability of at most `successes` in `trials`."""
    counts = np.arange(successes)
    log_ratios = np.log(
        (trials - counts) / (counts + 1) * probability / (1 - probability)
    )
    log_pmf = trials * math.log1p(-probability) + np.concatenate(
        [[0.0], np.cumsum(log_ratios)]
    )
    return min(math.exp(np.logaddexp.reduce(log_pmf)), 1.0)


def _count_rejections(histogram: np.ndarray) -> np.ndarray:
    """Count the documents that fail at least one rule, for every combination of cutoff levels."""
    pass_counts = np.flip(histogram)
    for axis in range(histogram.ndim):
        pass_counts = pass_counts.cumsum(axis)
    return histogram.sum() - np.flip(pass_counts)
