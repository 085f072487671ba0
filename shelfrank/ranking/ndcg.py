"""Mean NDCG@k as an aggregate over blocks, for evaluating hundreds of scorers in one pass.

This is the same metric as in ``operators.metrics``, which explodes each row per scorer. Here, a
block of complete sessions is reduced to a total: the NDCG sum and the session count. A chunk of a
long session is reduced to a top-k summary: row and positive counts for each of its k highest
distinct scores, plus one bucket for the rest. These merge into a summary of the whole session,
which is sufficient to compute its NDCG.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from shelfrank.operators.metrics import NDCG_DEPTH, cumulative_discounts
from shelfrank.ranking.blocks import count_per_session, start_offsets
from shelfrank.ranking.partials import PartialKey, Partials

# NDCG is summed in fixed point, as two integer digits in this base. The sum is order-independent,
# so early stopping never mistakes rounding noise on an unchanged ranking for an improvement.
_BASE = 2**24


class Quality(NamedTuple):
    """Mean NDCG (0 if none) and count of the sessions with at least two rows and one positive."""

    ndcg: float = 0.0
    sessions: int = 0

    @classmethod
    def of(cls, total: Sequence[int]) -> "Quality":
        """Decode an aggregated fixed-point total into the mean NDCG and session count."""
        high, low, num_sessions = map(int, total)
        return cls(
            min(1.0, (high * _BASE + low) / (_BASE**2 * max(num_sessions, 1))),
            num_sessions,
        )


def has_ndcg(sizes: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Return a mask of the sessions eligible for NDCG: at least two rows and one positive."""
    return (sizes > 1) & (positives > 0)


class NdcgEvaluator:
    """Evaluates scores for one block. Every complete session in it must satisfy ``has_ndcg``."""

    def __init__(
        self,
        sizes: np.ndarray,
        is_positive: np.ndarray,
        long_session: str | None,
        k: int = NDCG_DEPTH,
    ):
        self._is_positive = is_positive
        self._long_session = long_session
        self._k = k
        self._starts = start_offsets(sizes)
        self._session_of_row = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
        position = np.arange(len(is_positive)) - np.repeat(self._starts, sizes)
        idcg = np.repeat(
            ideal_dcg(count_per_session(sizes, is_positive).clip(min=1), k), sizes
        )
        discount = ideal_dcg(position + 1, k) - ideal_dcg(position, k)
        self._worth = np.rint(discount / idcg * _BASE**2)

    def partial(self, scorer: int, scores: np.ndarray) -> tuple[PartialKey, np.ndarray]:
        """Return the block's keyed partial aggregate: an NDCG total or a top-k summary."""
        key = PartialKey(scorer, long_session=self._long_session, k=self._k)
        if self._long_session is not None:
            return key, _summarize_top_k(
                scores, np.ones(len(scores)), self._is_positive, self._k
            )
        order = np.argsort(-scores)
        order = order[np.argsort(self._session_of_row[order], kind="stable")]
        starts_tie_group = np.diff(scores[order], prepend=0.0) != 0
        starts_tie_group[self._starts] = True
        tie_group = np.cumsum(starts_tie_group) - 1
        gain = np.bincount(tie_group, self._is_positive[order]) / np.bincount(tie_group)
        return key, _encode_ndcg_total(
            gain * np.bincount(tie_group, self._worth), len(self._starts)
        )


def merge(key: PartialKey, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two top-k summaries of a long session, or sum any other partials element-wise."""
    if key.long_session is None:
        return one + other
    return _summarize_top_k(*np.hstack([_levels(one), _levels(other)]), key.k)


def compute_ndcg_totals(merged_partials: Partials) -> dict[int, list[int]]:
    """Compute each scorer's NDCG total from its merged totals and fully merged top-k summaries."""
    totals = defaultdict(int)
    for key, values in merged_partials:
        totals[key.scorer] += (
            values
            if key.long_session is None
            else _ndcg_total_from_top_k(values, key.k)
        )
    return {scorer: total.tolist() for scorer, total in totals.items()}


def ideal_dcg(positives: np.ndarray, k: int) -> np.ndarray:
    """Return the ideal DCG@k for each count of positives."""
    return _ideal_dcg_table(k)[np.minimum(positives, k).astype(int)]


def check_cutoff(k: int) -> None:
    """Raise ``ValueError`` if the NDCG cutoff ``k`` is less than 1."""
    if k < 1:
        raise ValueError(f"The NDCG cutoff must be 1 or more, not {k}")


@cache
def _ideal_dcg_table(k: int) -> np.ndarray:
    return np.array(cumulative_discounts(k))


def _encode_ndcg_total(gains: np.ndarray, num_sessions: int) -> np.ndarray:
    return np.array(
        [*divmod(np.rint(gains).astype(np.int64).sum(), _BASE), num_sessions], np.int64
    )


def _summarize_top_k(
    scores: np.ndarray, row_counts: np.ndarray, positives: np.ndarray, k: int
) -> np.ndarray:
    negated_scores, tie_group = np.unique(-scores, return_inverse=True)
    counts = [
        np.bincount(np.minimum(tie_group, k), weights)
        for weights in (row_counts, positives)
    ]
    return np.concatenate([-negated_scores[: k + 1], *counts]).view(np.int64)


def _levels(summary: np.ndarray) -> np.ndarray:
    return summary.view(float).reshape(3, -1)


def _ndcg_total_from_top_k(summary: np.ndarray, k: int) -> np.ndarray:
    _, row_counts, positives = _levels(summary)
    if not has_ndcg(row_counts.sum(), positives.sum()):
        return _encode_ndcg_total(np.zeros(0), 0)
    weights = np.diff(ideal_dcg(np.cumsum(row_counts), k), prepend=0.0) / ideal_dcg(
        positives.sum(), k
    )
    return _encode_ndcg_total(positives / row_counts * weights * _BASE**2, 1)
