import hashlib
import math
import random

from quillcast.llm.centroids import cluster_vectors


def plain_clusters(rows, k, rounds, n_dims, scale, seed):
    """The same clusters one vector at a time."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == n_dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(column) // len(m) for column in zip(*m)] if m else c for m, c in zip(members, centroids)]
    placed = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in placed)
    return [(i, c, d, sum(e for _, e, b in placed if b == c), total,
             hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, d, c in placed]


def check(spark, rows, **settings):
    settings = dict(k=3, rounds=4, n_dims=5, scale=1024, seed=3) | settings
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    for pieces in (1, 7):
        got = [tuple(r) for r in cluster_vectors(df.repartition(pieces), **settings).collect()]
        assert sorted(map(str, got)) == sorted(map(str, plain_clusters(rows, **settings)))


def test_equals_plain_clusters(spark):
    chance = random.Random(2)
    rows = [(i, [chance.gauss(i % 3, 0.4) for _ in range(5)]) for i in range(200)]
    odd = [(500, None), (501, []), (502, [1.0] * 4), (503, [1.0, None, 1.0, 1.0, 1.0]), (504, [math.nan] + [0.0] * 4),
           (505, [math.inf] + [0.0] * 4), (None, [0.5] * 5), (7, rows[7][1]), (7, rows[7][1]), (506, [-70000.25] * 5)]
    check(spark, rows + odd)


def test_empty_clusters_stay_and_ties_take_the_smaller_number(spark):
    check(spark, [(i, [float(i % 2)] * 5) for i in range(9)], k=4)


def test_fewer_vectors_than_centroids_and_none(spark):
    check(spark, [(1, [0.1] * 5), (2, [0.2] * 5)])
    check(spark, [])
    check(spark, [(1, None)])
