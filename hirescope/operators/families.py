"""Families of columns: which of many 0/1 columns rise and fall together.

Works on counts that Spark has summed up, one per column and pair of columns.
"""

from __future__ import annotations

import numpy as np


def correlations(counts: dict[str, int], together: dict[tuple[str, str], int], n: int) -> tuple[list[str], np.ndarray]:
    """Names in ascending order and Pearson's correlation of their 0/1 columns over ``n`` rows.

    ``counts`` says in how many rows each column is 1 (some, but not all), ``together`` for pairs.
    """
    names = sorted(counts)
    ones = np.array([counts[name] for name in names], dtype=float)
    both = np.diag(ones)
    for i, a in enumerate(names):
        for j, b in enumerate(names[i + 1 :], i + 1):
            both[i, j] = both[j, i] = together.get((a, b), 0)
    spread = np.sqrt(ones * (n - ones))
    return names, (n * both - np.outer(ones, ones)) / np.outer(spread, spread)


def join_nearest(names: list[str], features: np.ndarray) -> list[tuple[int, list[str], list[str], float]]:
    """(step, group, group, distance) until one group is left; ``features`` has a row per name.

    The distance of two groups is the mean Euclidean distance of their members.  Of equally near
    pairs the one with the smallest names is joined.
    """
    groups = [[name] for name in names]
    apart = np.linalg.norm(features[:, None] - features[None], axis=2) if names else np.zeros((0, 0))
    steps = []
    while len(groups) > 1:
        i, j = np.triu_indices(len(groups), 1)
        nearest = apart[i, j].min()
        ties = np.flatnonzero(apart[i, j] <= nearest * (1 + 1e-9))
        a, b = min(((int(i[t]), int(j[t])) for t in ties), key=lambda pair: (groups[pair[0]], groups[pair[1]]))
        steps.append((len(steps) + 1, groups[a], groups[b], float(apart[a, b])))
        sizes = len(groups[a]), len(groups[b])
        merged = (sizes[0] * apart[a] + sizes[1] * apart[b]) / sum(sizes)
        apart[a], apart[:, a], apart[a, a] = merged, merged, 0.0
        apart = np.delete(np.delete(apart, b, 0), b, 1)
        groups[a] = sorted(groups[a] + groups.pop(b))
    return steps
