"""Exact binomial probabilities and confidence bounds."""

import math

import numpy as np


def at_most(successes: int, trials: int, rate: float) -> float:
    """Return the binomial CDF, ``P(X <= successes)``, for ``trials`` trials with success probability ``rate``."""
    if successes >= trials or rate <= 0:
        return 1.0
    if rate >= 1:
        return 0.0
    counts = np.arange(1, successes + 1)
    log_ratios = np.log((trials - counts + 1) / counts) + math.log(rate / (1 - rate))
    log_terms = trials * math.log1p(-rate) + np.concatenate(
        [[0], np.cumsum(log_ratios)]
    )
    return min(1.0, float(np.exp(log_terms).sum()))


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the true rate at confidence level ``1 - alpha``."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if at_most(successes, trials, middle) > alpha
            else (low, middle)
        )
    return high
