"""A robust-pruned directed graph over the vectors of one shard, built and searched in bulk.

The graph follows Subramanya and others, "DiskANN" (2019). A greedy search for each point
proposes neighbours: everything that it saw on its way. Relaxed distance pruning keeps the
nearest of them and drops those that are much nearer to a kept one than to the point, which
leaves diverse edges. Searches run for thousands of points at a time, one step of all at once.
"""

from __future__ import annotations

import numpy as np

EDGES = 28
BEAM = 56
RELAXED = 1.2
BATCH = 1024


def _distances(x: np.ndarray, norms: np.ndarray, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Squared distances from each query to its own ``rows``."""
    dots = np.matmul(x[rows], queries[:, :, None])[:, :, 0]
    return norms[rows] - 2 * dots + np.einsum("ij,ij->i", queries, queries)[:, None]


def beam_search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, start: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest ``beam`` points that a greedy search finds for each query, nearest first.

    Returns their numbers (-1 where fewer were found) and squared distances.
    """
    m, norms = len(queries), np.einsum("ij,ij->i", x, x)
    ids = np.full((m, beam), -1, dtype=np.int64)
    dist = np.full((m, beam), np.inf, dtype=np.float32)
    opened = np.ones((m, beam), dtype=bool)
    ids[:, 0], opened[:, 0] = start, False
    dist[:, 0] = _distances(x, norms, queries, ids[:, :1])[:, 0]
    seen = np.zeros((m, len(x)), dtype=bool)
    seen[:, start] = True
    active = np.arange(m)
    while len(active):
        place = np.argmin(opened[active], axis=1)
        more = ~opened[active, place]
        active, place = active[more], place[more]
        if not len(active):
            break
        opened[active, place] = True
        near = graph[ids[active, place]]
        fresh = (near >= 0) & ~seen[active[:, None], near]
        seen[active[:, None], np.where(near >= 0, near, start)] = True
        d = np.where(fresh, _distances(x, norms, queries[active], near), np.inf).astype(np.float32)
        all_d = np.concatenate([dist[active], d], axis=1)
        order = np.argsort(all_d, axis=1, kind="stable")[:, :beam]
        dist[active] = np.take_along_axis(all_d, order, axis=1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], np.where(fresh, near, -1)], axis=1), order, axis=1)
        opened[active] = np.take_along_axis(np.concatenate([opened[active], ~fresh], axis=1), order, axis=1)
    return ids, dist


def _prune(x: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """At most ``EDGES`` diverse neighbours of each point out of its candidates (-1: none)."""
    order = np.sort(candidates, axis=1)
    repeated = np.zeros(order.shape, dtype=bool)
    repeated[:, 1:] = order[:, 1:] == order[:, :-1]
    alive = (order >= 0) & ~repeated & (order != points[:, None])
    v = x[order]
    norm = np.einsum("ijk,ijk->ij", v, v)
    own = x[points]
    to_point = norm - 2 * np.matmul(v, own[:, :, None])[:, :, 0] + np.einsum("ij,ij->i", own, own)[:, None]
    between = norm[:, :, None] + norm[:, None, :] - 2 * np.matmul(v, v.transpose(0, 2, 1))
    out = np.full((len(points), EDGES), -1, dtype=np.int64)
    rows = np.arange(len(points))
    for k in range(EDGES):
        pick = np.argmin(np.where(alive, to_point, np.inf), axis=1)
        has = alive[rows, pick]
        if not has.any():
            break
        out[has, k] = order[rows, pick][has]
        alive &= ~(has[:, None] & (RELAXED**2 * between[rows, pick] <= to_point))
        alive[rows, pick] = False
    return out


def build_graph(x: np.ndarray, seed: int = 1) -> tuple[np.ndarray, int]:
    """Edges of each point (-1 where fewer) and the point where searches start."""
    n, rng = len(x), np.random.default_rng(seed)
    start = int(np.argmin(((x - x.mean(axis=0)) ** 2).sum(axis=1)))
    graph = rng.integers(0, n, (n, EDGES)) if n > 1 else np.full((n, EDGES), -1)
    order = rng.permutation(n)
    for at in range(0, n, BATCH):
        points = order[at:at + BATCH]
        found, _ = beam_search(x, graph, x[points], start, BEAM)
        graph[points] = _prune(x, points, np.concatenate([found, graph[points]], axis=1))
        # The way back: each new edge also offers its point to its end.
        source, target = np.repeat(points, EDGES), graph[points].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        ends, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        for low in range(0, int(count.max()) if len(count) else 0, BEAM):
            part = (place >= low) & (place < low + BEAM)
            offered = np.full((len(ends), BEAM), -1, dtype=np.int64)
            offered[np.repeat(np.arange(len(ends)), count)[part], place[part] - low] = source[part]
            some = np.flatnonzero((offered >= 0).any(axis=1))
            for rows in np.array_split(some, len(some) // BATCH + 1):
                graph[ends[rows]] = _prune(x, ends[rows], np.concatenate([graph[ends[rows]], offered[rows]], axis=1))
    return graph, start
