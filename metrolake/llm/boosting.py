"""Gradient-boosted trees for two classes, small enough to send to every task."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

MOST_LIMITS = 31


@dataclass
class Tree:
    """Splits by level order: rows above ``limit`` in ``feature`` go right; ``values`` are those of the leaves."""

    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    def leaf(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), dtype=np.int64)
        while len(node) and node[0] < len(self.features):  # all rows are on the same level
            node = 2 * node + 1 + (rows[np.arange(len(rows)), self.features[node]] > self.limits[node])
        return node - len(self.features)


@dataclass
class BoostedTrees:
    start: float
    trees: list[Tree] = field(default_factory=list)

    def chances(self, rows: np.ndarray) -> np.ndarray:
        score = np.full(len(rows), self.start)
        for tree in self.trees:
            score += tree.values[tree.leaf(rows)]
        return 1 / (1 + np.exp(-score))


def _best_split(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, limits: list[np.ndarray], l2: float) -> tuple[int, float]:
    """The feature and limit that lower the loss most; an infinite limit keeps all rows together."""
    best = (0.0, 0, np.inf)
    for feature, tried in enumerate(limits):
        place = np.searchsorted(tried, rows[:, feature], side="left")
        left = [np.cumsum(np.bincount(place, weights, len(tried) + 1))[:-1] for weights in (slope, curve)]
        right = slope.sum() - left[0], curve.sum() - left[1]
        gain = left[0] ** 2 / (left[1] + l2) + right[0] ** 2 / (right[1] + l2) - slope.sum() ** 2 / (curve.sum() + l2)
        if len(tried) and gain.max() > best[0] + 1e-9:
            best = (float(gain.max()), feature, float(tried[gain.argmax()]))
    return best[1:]


def _limits(column: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Values that cut the examples into parts of about equal size."""
    order = np.argsort(column, kind="stable")
    seen = np.cumsum(times[order])
    return np.unique(column[order][np.searchsorted(seen, seen[-1] * np.linspace(0, 1, MOST_LIMITS + 2)[:-1])])


def fit(rows: np.ndarray, labels: np.ndarray, times: np.ndarray | None = None, rounds: int = 40, depth: int = 3, rate: float = 0.3, l2: float = 1.0) -> BoostedTrees:
    """Trees for the chance of label 1, each fitted to what the earlier ones leave (Newton steps on the log loss).

    ``times`` tells how many equal examples each row stands for.
    """
    times = np.ones(len(rows)) if times is None else times
    share = np.clip(np.average(labels, weights=times), 1e-6, 1 - 1e-6)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    limits = [_limits(column, times) for column in rows.T]
    for _ in range(rounds):
        chance = model.chances(rows)
        slope, curve = times * (labels - chance), times * chance * (1 - chance)
        nodes, features, cuts = [np.arange(len(rows))], [], []
        for _ in range(depth):
            below = []
            for node in nodes:
                feature, limit = _best_split(rows[node], slope[node], curve[node], limits, l2)
                right = rows[node, feature] > limit
                features.append(feature)
                cuts.append(limit)
                below += [node[~right], node[right]]
            nodes = below
        values = np.array([rate * slope[node].sum() / (curve[node].sum() + l2) for node in nodes])
        model.trees.append(Tree(np.array(features), np.array(cuts), values))
    return model
