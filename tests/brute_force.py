"""Brute-force reference implementations of ranking metrics over (score, label) pairs."""

from collections.abc import Sequence

import numpy as np

ScoreLabelPairs = Sequence[tuple[float, int]]


def auroc(pairs: ScoreLabelPairs) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores, labels = np.array(pairs).T
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


def average_precision(pairs: ScoreLabelPairs) -> float:
    """Return the mean precision, using each positive's score as an inclusive threshold."""
    scores, labels = np.array(pairs).T
    return np.mean(
        [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
    )
