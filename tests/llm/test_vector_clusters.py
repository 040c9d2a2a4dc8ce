import hashlib
import math
import random

import numpy as np

from tests.llm.support import landed
from trendmark.llm import vector_clusters as vc

SCHEMA = "vec_id bigint, embedding array<float>"


def direct(rows, k=40, rounds=5):
    points = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v])
        for i, v in rows
        if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    name = lambda p: (hashlib.sha256(f"2:{'' if p[0] is None else p[0]}".encode()).hexdigest(), p[1])
    centroids = [p[1] for p in sorted(points, key=name)[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((far(v, c), j) for j, c in enumerate(centroids)) for _, v in points]
    for _ in range(rounds):
        own = assign()
        for j in range(len(centroids)):
            mine = [v for (_, v), (_, at) in zip(points, own) if at == j]
            if mine:
                centroids[j] = [sum(c) // len(mine) for c in zip(*mine)]
    own = assign()
    inertia = lambda j: sum(d for d, at in own if at == j)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, j, d, inertia(j), sum(d for d, _ in own), digest[j]) for (i, _), (d, j) in zip(points, own)]


def vectors(rng, n):
    centres = [[rng.gauss(0, 0.2) for _ in range(64)] for _ in range(12)]
    return [[x + rng.gauss(0, 0.05) for x in rng.choice(centres)] for _ in range(n)]


def test_clusters_match_direct_search(spark, tmp_path):
    rng = random.Random(5)
    rows = list(enumerate(vectors(rng, 300)))
    odd = [None, [], [0.5] * 63, [None] + [0.1] * 63, [math.nan] + [0.1] * 63, [math.inf] * 64, [0.0] * 64, [-3.0] * 64, [900.5] * 64]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [(2000 + i, rows[7][1]) for i in range(40)] + [rows[3], (None, rows[5][1])]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 as cluster", "'x' as coefficients", "1L as distance")
    found = vc.clustered_embeddings(spark, landed(spark, tmp_path, embeddings=table)).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, found), key=key) == sorted(direct(rows), key=key)


def test_fewer_vectors_than_clusters_and_none(spark, tmp_path):
    rows = list(enumerate(vectors(random.Random(1), 3)))
    few = landed(spark, tmp_path / "few", embeddings=spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, vc.clustered_embeddings(spark, few).collect())) == direct(rows)
    none = landed(spark, tmp_path / "none", embeddings=spark.createDataFrame([], SCHEMA))
    assert vc.clustered_embeddings(spark, none).count() == 0


def test_search_prefers_the_smaller_number_in_a_tie():
    rng = np.random.default_rng(0)
    x = vc.transform(rng.integers(-9, 9, (500, 64)))
    centroids = np.concatenate([x[:20], x[:20], x[5:9] + 64])
    best, distance = vc.nearest(x, centroids)
    all_of = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (best == all_of.argmin(axis=1)).all() and (distance == all_of.min(axis=1)).all()
