"""Clusters of embeddings against a plain version of the same rounds."""

import hashlib
import math
import random

import numpy as np

from vellum.llm.centroids import Centroids, cluster_vectors, squares


def plain_clusters(vectors, clusters, rounds, seed):
    """Every vector is compared with every centroid."""
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    places = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(places)), key=lambda k: (distance(v, places[k]), k))
    for _ in range(rounds):
        members = [[] for _ in places]
        for v in whole.values():
            members[nearest(v)].append(v)
        places = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, places)]
    return {i: (nearest(v), distance(v, places[nearest(v)]), places[nearest(v)]) for i, v in whole.items()}


def test_clusters_match_a_plain_version(spark):
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(6)]
    vectors = {i: [x + rng.gauss(0, 0.3) for x in rng.choice(centres)] for i in range(400)}
    vectors |= {1000 + i: vectors[i % 3] for i in range(50)}  # copies
    odd = [(2001, None), (2002, [1.0, 2.0]), (2003, [1.0, None, 0.0, 0.0]), (2004, [float("nan"), 0.0, 0.0, 0.0]), (2005, [0.0, -math.inf, 0.0, 0.0]), (2006, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, cluster string").repartition(7)
    rows = cluster_vectors(table, clusters=5, size=4, rounds=6, seed=3).collect()
    want = plain_clusters(vectors, 5, 6, 3)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in rows} == want and len(rows) == len(want)
    for r in rows:
        assert r.inertia == sum(d for _, d, _ in want.values())
        assert r.cluster_inertia == sum(d for k, d, _ in want.values() if k == r.cluster)


def test_search_agrees_with_comparing_all():
    rng = np.random.default_rng(1)
    # Few distinct values give many ties and equal centroids.
    places, vectors = rng.integers(-2, 3, (40, 3)), rng.integers(-3, 4, (2000, 3))
    found = Centroids(places).search(vectors, rng.integers(0, 40, 2000))
    all_distances = np.stack([squares(vectors - p) for p in places], axis=1)
    assert (found.distance == all_distances.min(axis=1)).all()
    assert (found.cluster == all_distances.argmin(axis=1)).all()


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], schema), 8, 2, 3).count() == 0
    few = cluster_vectors(spark.createDataFrame([(1, [0.0, 1.0]), (None, [3.0, 1.0])], schema), 8, 2, 3).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in few) == [(0, 1, 0), (1, 0, 0)]
    # Far too large numbers count as the largest that is allowed; their sums have no value.
    huge = cluster_vectors(spark.createDataFrame([(i, [3e38 * (-1) ** i] * 64) for i in range(40)], schema), 1, 64, 1).collect()
    assert len(huge) == 40 and all(r.distance > 0 and r.inertia is None for r in huge)
