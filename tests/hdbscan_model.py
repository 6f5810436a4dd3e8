"""A brute-force HDBSCAN model for checking the distributed implementation.

Everything is O(n^2) NumPy on plain (unweighted) points: full distance
matrix, core distances, Prim's spanning tree of the mutual reachability
graph, removal of its longest edges from the top down, excess-of-mass
selection without the root, and labels. It follows the published algorithm step by step and is
only meant for a few thousand points.
"""

from __future__ import annotations

import math

import numpy as np


def core_distances(X: np.ndarray, k: int) -> np.ndarray:
    d = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    # Sorted row: index 0 is the point itself (distance 0), index k the k-th other point.
    return np.sort(d, axis=1)[:, k], d


def prim_tree(X: np.ndarray, k: int):
    core, d = core_distances(X, k)
    n = len(X)
    mr = np.maximum(np.maximum(core[:, None], core[None, :]), d)
    in_tree = np.zeros(n, bool)
    best = np.full(n, np.inf)
    src = np.full(n, -1)
    in_tree[0] = True
    best[:] = mr[0]
    src[:] = 0
    edges = []
    for _ in range(n - 1):
        cand = np.where(in_tree, np.inf, best)
        j = int(np.argmin(cand))
        edges.append((int(src[j]), j, float(cand[j])))
        in_tree[j] = True
        closer = mr[j] < best
        best = np.where(closer, mr[j], best)
        src = np.where(closer, j, src)
    return core, edges


def _connected(points: list[int], edges: list[tuple]) -> list[list[int]]:
    part = {p: p for p in points}

    def find(p: int) -> int:
        while part[p] != p:
            part[p] = p = part[part[p]]
        return p

    for a, b, _ in edges:
        part[find(a)] = find(b)
    out: dict[int, list[int]] = {}
    for p in points:
        out.setdefault(find(p), []).append(p)
    return list(out.values())


def _choose(points: list[int], edges: list[tuple], born: float, min_size: int, root: bool = False) -> tuple[float, list[list[int]]]:
    """Total stability and members of the clusters chosen among this cluster and those inside it.

    The longest edges go first, all of one length (to a relative 1e-9) at once.
    """
    whole, stability = points, 0.0
    while True:
        longest = max(w for *_, w in edges)
        edges = [e for e in edges if e[2] < longest * (1 - 1e-9)]
        density = 1 / longest if longest > 0 else math.inf
        large = [part for part in _connected(points, edges) if len(part) >= min_size]
        if len(large) != 1:
            break
        stability += (density - born) * (len(points) - len(large[0]))
        points = large[0]
        inside = set(points)
        edges = [e for e in edges if e[0] in inside]
    stability += (density - born) * len(points)
    below = [_choose(part, [e for e in edges if e[0] in set(part)], density, min_size) for part in large]
    total = sum(s for s, _ in below)
    if root or total > stability:
        return total, [members for _, chosen in below for members in chosen]
    return stability, [whole]


def hdbscan_labels(X: np.ndarray, min_cluster_size: int = 10, min_samples: int | None = None) -> np.ndarray:
    n = len(X)
    labels = np.full(n, -1)
    if n >= 2:
        _, edges = prim_tree(X, min(min_samples or min_cluster_size, n - 1))
        for i, members in enumerate(_choose(list(range(n)), edges, 0.0, min_cluster_size, root=True)[1]):
            labels[members] = i
    return labels


def memberships(ids, labels) -> set[frozenset]:
    groups: dict[int, set] = {}
    for i, lab in zip(ids, labels):
        if lab >= 0:
            groups.setdefault(int(lab), set()).add(int(i))
    return {frozenset(g) for g in groups.values()}
