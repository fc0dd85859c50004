"""Clustering against a brute-force version on small made-up vectors, odd ones included."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from tillroll.llm.centroids import assign, cluster_vectors, squared_distances, with_centroid_digests

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def brute_force(rows, clusters, rounds, dimension):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dimension and all(x is not None and math.isfinite(x) for x in v)]
    hashed = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in hashed[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for j in range(len(centroids)):
            members = [v for (_, v), o in zip(kept, own) if o == j]
            if members:
                centroids[j] = [sum(c) // len(members) for c in zip(*members)]
    found = [(i, *nearest(v)) for i, v in kept]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, j, d, sum(e for _, e, k in found if k == j), sum(e for _, e, _ in found), digest[j]) for i, d, j in found)


def test_clusters_equal_brute_force(spark):
    rnd = np.random.default_rng(3)
    middles = rnd.normal(size=(7, 8))
    rows = [(i, (middles[i % 7] + rnd.normal(size=8) * 0.4).tolist(), "x") for i in range(300)]
    # Odd rows: copies, ties at equal distance, an id twice, and vectors that take no part.
    rows += [(1000 + i, rows[5][1], None) for i in range(40)] + [(2000, [0.0] * 8, "x"), (2001, [0.0] * 8, "x"), (3, [1.0] * 8, "x")]
    rows += [(3000, None, "x"), (3001, [], "x"), (3002, [1.0] * 7, "x"), (3003, [1.0] * 7 + [None], "x"),
             (3004, [1.0] * 7 + [float("nan")], "x"), (3005, [float("inf")] * 8, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = with_centroid_digests(cluster_vectors(table, clusters=12, rounds=4, dimension=8)).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 12, 4, 8)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.5] * 4, "x"), (2, [2.0] * 4, "x"), (None, [-1.0] * 4, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = cluster_vectors(table, clusters=12, rounds=2, dimension=4)
    assert sorted(r.distance for r in got.members.collect()) == [0, 0, 0] and got.centroids.count() == 3
    assert with_centroid_digests(cluster_vectors(table.limit(0), dimension=4)).collect() == []


def test_stored_bounds_spare_measurements_but_change_nothing():
    rnd = np.random.default_rng(4)
    points = np.rint(rnd.normal(size=(2000, 16)) * 300).astype(np.int32)
    history = (points[:30][None] + np.zeros((1, 1, 1))).astype(np.int64)
    cluster, measured, since = np.zeros(2000, np.int32), np.zeros((2000, 30), np.float32), np.zeros((2000, 30), np.int16)
    counts = []
    for _ in range(8):
        _, count = assign(points, cluster, measured, since, history)
        full = np.stack([squared_distances(points, c) for c in history[-1]], axis=1)
        assert (cluster == full.argmin(axis=1)).all()
        counts.append(count)
        moved = [points[cluster == j].sum(axis=0) // max((cluster == j).sum(), 1) for j in range(30)]
        history = np.concatenate([history, np.array(moved, dtype=np.int64)[None]])
    assert counts[-1] < full.size / 4
