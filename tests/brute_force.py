"""Brute-force reference implementations of the ranking metrics and the tree learner."""

import math
from collections import defaultdict
from itertools import product
from statistics import fmean


def ndcg(labels, scores, k=10):
    """Return a session's tie-averaged NDCG@k, or None if it is undefined."""
    if len(labels) < 2 or not any(labels):
        return None
    labels_by_score = defaultdict(list)
    for label, score in zip(labels, scores):
        labels_by_score[score].append(label)
    gains = [fmean(labels_by_score[score]) for score in sorted(scores, reverse=True)]
    return _compute_dcg(gains[:k]) / _compute_dcg(sorted(labels, reverse=True)[:k])


def auc(labels, scores):
    """Return a session's AUC, or None if it is undefined."""
    positives = [score for label, score in zip(labels, scores) if label]
    negatives = [score for label, score in zip(labels, scores) if not label]
    concordance = [
        (pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)
    ]
    return fmean(concordance) if concordance else None


def mean_metric(metric, pdf, label_column, score_column):
    """Return the mean metric and session count, skipping sessions where the metric is undefined."""
    sessions = (group for _, group in pdf.groupby("session_id"))
    values = [
        metric(list(group[label_column]), list(group[score_column]))
        for group in sessions
    ]
    values = [value for value in values if value is not None]
    return (fmean(values) if values else 0.0), len(values)


def find_leaf(tree, row):
    """Return the index of the leaf that a row reaches."""
    node = 0 if tree.threshold else -1
    while node >= 0:
        goes_left = row[tree.split_feature[node]] <= tree.threshold[node]
        node = (tree.left_child if goes_left else tree.right_child)[node]
    return -node - 1


def predict_score(trees, row):
    """Return the sum of a row's leaf values across all trees."""
    total = 0.0
    for tree in trees:
        total += tree.leaf_value[find_leaf(tree, row)]
    return total


def lambdarank(labels, scores, truncation_level=30):
    """Compute one session's gradients and hessians by swapping each pair and recomputing NDCG."""
    order = sorted(range(len(labels)), key=lambda row: -scores[row])
    ranked = [labels[row] for row in order]
    idcg = _compute_dcg(sorted(labels, reverse=True)[:truncation_level])
    gradient = [0.0] * len(labels)
    hessian = [0.0] * len(labels)
    for (pos_rank, pos_row), (neg_rank, neg_row) in product(enumerate(order), repeat=2):
        if labels[pos_row] and not labels[neg_row]:
            swapped = list(ranked)
            swapped[pos_rank], swapped[neg_rank] = 0, 1
            delta_ndcg = (
                abs(
                    _compute_dcg(swapped[:truncation_level])
                    - _compute_dcg(ranked[:truncation_level])
                )
                / idcg
            )
            misorder_prob = 1 / (1 + math.exp(scores[pos_row] - scores[neg_row]))
            for row, sign in [(pos_row, -1), (neg_row, 1)]:
                gradient[row] += sign * delta_ndcg * misorder_prob
                hessian[row] += delta_ndcg * misorder_prob * (1 - misorder_prob)
    return gradient, hessian


def compute_split_gain(rows, feature, threshold, l2, min_rows):
    """Return the split gain from the rows' gradients and hessians, or 0 if a child is too small."""
    children = [
        [row for row in rows if (row[feature] <= threshold) == is_left]
        for is_left in (True, False)
    ]
    if min(map(len, children)) < min_rows:
        return 0.0
    return sum(
        _compute_leaf_score(child, l2) for child in children
    ) - _compute_leaf_score(rows, l2)


def compute_newton_step(rows, l2):
    """Return the optimal L2-regularized leaf value for these rows."""
    return -sum(row["gradient"] for row in rows) / (
        sum(row["hessian"] for row in rows) + l2
    )


def _compute_leaf_score(rows, l2):
    return -compute_newton_step(rows, l2) * sum(row["gradient"] for row in rows)


def _compute_dcg(gains):
    return sum(gain / math.log2(rank + 2) for rank, gain in enumerate(gains))
