"""Clustering against plain Lloyd rounds that work out every distance."""

import hashlib
import math

import numpy as np

from scoutlake.llm import clusters

COLUMNS = "vec_id long, embedding array<float>, cluster string, seen int"


def plain(rows, count, rounds, start, dimension, scale=256):
    """Lloyd's algorithm in Python's integers."""
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dimension and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"{start}{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:count]]
    for number in range(rounds + 1):
        far = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        best = [d.index(min(d)) for d in far]
        for c in range(len(centroids)) if number < rounds else ():
            own = [v for (_, v), b in zip(kept, best) if b == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, b, min(d)) for (i, _), b, d in zip(kept, best, far)), centroids


def test_equals_plain_rounds(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 8))
    rows = [(i, (centres[rng.integers(9)] + rng.normal(size=8) * .4).tolist()) for i in range(900)]
    # Ties, repeated rows, zero vectors, and vectors that take no part.
    rows += [(1000, [0.0] * 8), (1000, [0.0] * 8), (1001, [0.5] * 8), (1002, [0.5] * 8), rows[3],
             (1003, None), (1004, []), (1005, [1.0] * 7), (1006, [None] + [1.0] * 7), (1007, [math.nan] * 8),
             (1008, [math.inf] + [0.0] * 7)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], COLUMNS)
    found, centroids, worked = clusters.cluster_vectors(frame, 12, 6, start="s:", dimension=8)
    want, final = plain(rows, 12, 6, "s:", 8)
    assert sorted(map(tuple, found.collect())) == want
    assert centroids.tolist() == final
    # Later rounds rule most centroids out without a distance.
    assert worked[0] == 905 * 12 and worked[-1] < worked[0] / 2


def test_displacement_is_that_since_the_last_look():
    history = np.array([[[0, 0]], [[3, 4]], [[0, 1]]])
    assert clusters.displacement(history).ravel().tolist() == [1.0, math.sqrt(18), 0.0]


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(7, [1.0] * 8, "x", 1)], COLUMNS)
    found, centroids, _ = clusters.cluster_vectors(one, 5, 2, dimension=8)
    assert found.collect() == [(7, 0, 0)] and len(centroids) == 1
    found, centroids, _ = clusters.cluster_vectors(one.limit(0), 5, 2, dimension=8)
    assert found.count() == 0 and len(centroids) == 0


def test_embedding_clusters_state_sums_and_digests(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(120)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    want, final = plain(rows, 40, 5, "2:", 64)
    got = clusters.embedding_clusters(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    for r in got:
        assert r.inertia == sum(d for *_, d in want)
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, final[r.cluster])).encode()).hexdigest()
