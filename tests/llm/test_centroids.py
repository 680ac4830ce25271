"""Clusters against the same rounds in plain Python."""

import hashlib
import math
import random

from graphmatch.llm import centroids

random.seed(4)
SIZE, CLUSTERS = 4, 5
# Invented vectors: repeated ones, equal distances, and some that cannot be used.
GOOD = [(i, [float(random.choice([-2, -0.51, 0, 0.3, 1])) for _ in range(SIZE)]) for i in range(60)] + [(3, [0.0] * SIZE), (None, [1.0] * SIZE)]
BAD = [(100, None), (101, []), (102, [1.0] * 3), (103, [1.0, None, 0.0, 0.0]), (104, [math.nan, 0.0, 0.0, 0.0]), (105, [-math.inf, 0.0, 0.0, 0.0])]


def in_plain_python(rows, rounds):
    x = [(i, [math.floor(64 * c) for c in v]) for i, v in rows]
    by_hash = sorted(x, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centers = [v for _, v in by_hash[:CLUSTERS]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centers))
    for _ in range(rounds):
        members = [[v for _, v in x if nearest(v)[1] == n] for n in range(len(centers))]
        centers = [[sum(column) // len(m) for column in zip(*m)] if m else c for m, c in zip(members, centers)]
    placed = [(i, *reversed(nearest(v))) for i, v in x]
    total = lambda n: sum(d for _, c, d in placed if n in (None, c))
    return sorted(((i, c, d, total(c), total(None), centers[c]) for i, c, d in placed), key=str)


def test_clusters_equal_plain_rounds(spark):
    schema = "vec_id bigint, embedding array<float>, cluster string"
    vectors = spark.createDataFrame([(i, v, "clash") for i, v in GOOD + BAD], schema)
    for rows, table in ((GOOD, vectors), (GOOD[:2], vectors.where("vec_id < 2"))):
        found = centroids.cluster_vectors(table, CLUSTERS, rounds=3, dimensions=SIZE)
        as_floats = [(i, v if v is None else [float(c) for c in v]) for i, v in rows]
        assert sorted(map(tuple, found.collect()), key=str) == in_plain_python(as_floats, 3)
    assert centroids.cluster_vectors(vectors.where("vec_id >= 100"), CLUSTERS, dimensions=SIZE).count() == 0
