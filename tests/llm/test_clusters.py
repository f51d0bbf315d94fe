"""Clusters of whole-number vectors against a plain Python version, odd vectors included."""

import hashlib
import math
import random

import pytest

from candlewick.llm import clusters


def _plain(rows, k, rounds, seed, dimensions):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, own in groups.items():
            centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = {j: sum(d for _, d, c in found if c == j) for j in range(k)}
    return [(i, c, d, total[c], sum(total.values()), centroids[c]) for i, d, c in found]


@pytest.mark.parametrize("dimensions, page", [(4, 7), (5, 1 << 15)])
def test_clusters_equal_those_of_plain_python(spark, dimensions, page):
    draw = random.Random(3)
    rows = [(k, [draw.choice([-1, 1, 3]) + draw.gauss(0, 0.3) for _ in range(dimensions)]) for k in range(300)]
    # Made-up odd rows: repeated rows and ids, ties, no id, wrong lengths, missing and endless components.
    rows += [(1, rows[1][1])] * 40 + [(400 + k, [0.0] * dimensions) for k in range(30)] + [(None, [1.0] * dimensions), (500, None), (501, []), (502, [1.0] * (dimensions + 1))]
    rows += [(503, [None] + [1.0] * (dimensions - 1)), (504, [math.nan] * dimensions), (505, [-math.inf] * dimensions)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string").repartition(3)
    found = clusters.cluster_vectors(table, clusters=9, rounds=4, dimensions=dimensions, page=page).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(_plain(rows, 9, 4, clusters.SEED, dimensions), key=repr)


def test_fewer_vectors_than_clusters(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], "vec_id long, embedding array<float>")
    found = clusters.cluster_vectors(table, dimensions=2).collect()
    assert {(r.vec_id, r.distance, r.inertia) for r in found} == {(1, 0, 0), (2, 0, 0)} and {r.cluster for r in found} == {0, 1}
    assert clusters.cluster_vectors(table, dimensions=3).count() == clusters.cluster_vectors(table.limit(0), dimensions=2).count() == 0
