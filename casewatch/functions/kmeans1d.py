"""Exact k-means on one feature: the optimal split of sorted values into k ranges.

In one dimension the optimal k-means groups are ranges of the sorted values,
so dynamic programming over prefix sums finds the global optimum (Wang and
Song, 2011). The work is O(k n^2) with numpy vector steps, which is small for
the few hundred districts of a province.
"""

from __future__ import annotations

import numpy as np


def optimal_ranges(values: np.ndarray, k: int) -> tuple[np.ndarray, float]:
    """Group index (0 = lowest range) per value in input order, and the minimum SSE."""
    x = np.asarray(values, dtype=float)
    n = len(x)
    if n == 0:
        return np.zeros(0, dtype=int), 0.0
    order = np.argsort(x, kind="stable")
    xs = x[order]
    groups = min(k, len(np.unique(xs)))
    p1 = np.concatenate([[0.0], np.cumsum(xs)])
    p2 = np.concatenate([[0.0], np.cumsum(xs * xs)])

    def cost(i: np.ndarray, j: int) -> np.ndarray:
        # SSE of xs[i:j] for every start i (vector) and one end j
        cnt = j - i
        s = p1[j] - p1[i]
        return (p2[j] - p2[i]) - s * s / np.where(cnt > 0, cnt, 1)

    inf = np.inf
    best = np.full((groups + 1, n + 1), inf)
    cut = np.zeros((groups + 1, n + 1), dtype=int)
    best[0, 0] = 0.0
    for g in range(1, groups + 1):
        for j in range(g, n + 1):
            starts = np.arange(g - 1, j)
            total = best[g - 1, starts] + np.maximum(cost(starts, j), 0.0)
            pick = int(np.argmin(total))
            best[g, j] = total[pick]
            cut[g, j] = starts[pick]
    labels_sorted = np.zeros(n, dtype=int)
    j = n
    for g in range(groups, 0, -1):
        i = cut[g, j]
        labels_sorted[i:j] = g - 1
        j = i
    labels = np.empty(n, dtype=int)
    labels[order] = labels_sorted
    return labels, float(best[groups, n])
