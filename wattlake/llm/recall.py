"""Compute how many trials a randomised search needs to reach a target recall."""

from collections.abc import Callable
from itertools import count
from math import comb

import numpy as np

from wattlake.session import register_module_by_value

register_module_by_value(__name__)


def match_probabilities(n_tokens: int, match_prob: float) -> np.ndarray:
    """Return the binomial PMF over 0 to ``n_tokens`` matches, where each token matches with ``match_prob``."""
    return np.array(
        [
            comb(n_tokens, k) * match_prob**k * (1 - match_prob) ** (n_tokens - k)
            for k in range(n_tokens + 1)
        ]
    )


def min_trials_for_recall(
    n_tokens: int,
    match_prob: float,
    success_prob: Callable[[np.ndarray], np.ndarray],
    recall: float,
) -> int:
    """Return the minimum number of trials needed to find a pair with probability at least ``recall``.

    All trials sample from the same ``n_tokens`` tokens, so they are only conditionally independent
    given the fraction of matching tokens. ``success_prob`` maps that fraction to the probability
    that a single trial succeeds.
    """
    match_pmf = match_probabilities(n_tokens, match_prob)
    failure_probs = 1 - success_prob(np.arange(n_tokens + 1) / n_tokens)
    if not 0 < recall < 1 - match_pmf[failure_probs == 1].sum():
        raise ValueError(f"No number of trials reaches a recall of {recall}.")
    return next(
        n_trials
        for n_trials in count(1)
        if match_pmf @ failure_probs**n_trials <= 1 - recall
    )
