"""Clusters against a plain-Python version on small made-up vectors."""

import hashlib
import math
import random

from cohortflow.llm.centroids import cluster

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"  # one column clashes with the result's


def plain(rows, k, rounds, size):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (digest(r), r[1]))[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[near(v)[1]].append(v)
        centroids = [[sum(col) // len(m) for col in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *near(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    return sorted(
        (i, c, d, sum(e for _, e, j in found if j == c), total,
         hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, d, c in found
    )


def test_equals_plain_version_on_odd_rows(spark):
    rnd = random.Random(1)
    # Coarse float32 values, so that ties and equal vectors occur.
    rows = [(i, [rnd.randrange(-3, 4) / 8 for _ in range(4)], "x") for i in range(300)]
    rows += [(5, rows[5][1], "x"), (400, None, "x"), (401, [], "x"), (402, [1.0, None, 0.0, 0.0], "x"),
             (403, [math.nan, 0.0, 0.0, 0.0], "x"), (404, [math.inf, 0.0, 0.0, 0.0], "x"), (405, [0.5] * 5, None)]
    rows += [(500 + i, [9.0, 9.0, 9.0, 9.0], None) for i in range(100)]
    got = cluster(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters=5, rounds=6, size=4)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 6, 4)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.25, 0.5], None), (2, [-0.25, 0.001], None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, cluster(df, clusters=8, size=2).collect())) == plain(rows, 8, 10, 2)
    assert cluster(df.limit(0)).count() == 0
