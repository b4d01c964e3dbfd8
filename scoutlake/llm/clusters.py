"""Centroid clustering that skips distances by ns-bounds.

Lloyd's algorithm on integers: every round assigns each vector to the nearest
centroid and replaces every centroid by the floor of its vectors' mean. Each
vector keeps, for every centroid, the last distance that was worked out and the
round of it. The centroid can have come closer by no more than the norm of its
total displacement since that round, which the history of centroids gives. This
is a tighter bound than the sum of the steps of the rounds between: a centroid
that wanders back costs nothing. Where the loosened bound can't rule a centroid
out, its distance is worked out again, exactly.

Vectors and their bounds are a table that each round rewrites; only sums per
centroid and the centroids reach the driver. Vectors of another dimension, null
ones and those with null or non-finite components take no part. Repeated
vectors count each. With fewer vectors than centroids asked for, every vector
is one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.llm.common import delete_stored, table
from scoutlake.llm.topk import usable
from scoutlake.session import scratch_path, ship_package

# Rounding errors of bounds, relative to the lengths compared.
SLACK = 1e-9


def squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to one centroid."""
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def displacement(history: np.ndarray) -> np.ndarray:
    """How far each centroid of every round lies from where it is now."""
    return np.linalg.norm((history - history[-1]).astype(np.float64), axis=2)


def nearest(vectors: np.ndarray, cluster: np.ndarray, bounds: np.ndarray, seen: np.ndarray,
            history: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Assign vectors to their nearest centroid, the smaller number on ties.

    ``bounds`` and ``seen`` (distance last worked out, and its round, per vector
    and centroid) are brought up to date in place. Returns clusters, squared
    distances and how many distances were worked out.
    """
    now, centroids = len(history) - 1, history[-1]
    peak = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if vectors.shape[1] * (2 * peak) ** 2 >= 1 << 63:
        raise OverflowError("squared distances do not fit 64 bits; scale the vectors down")
    apart = vectors - centroids[cluster]
    least = np.einsum("ij,ij->i", apart, apart)
    own, best, worked = cluster, cluster.copy(), len(vectors)
    rows = np.arange(len(vectors))
    bounds[rows, own], seen[rows, own] = np.sqrt(least), now
    moved = displacement(history)
    limit = np.sqrt(least)
    for number, centroid in enumerate(centroids):
        far = bounds[:, number]
        loosened = far - moved[seen[:, number], number]
        open_ = np.flatnonzero((loosened <= limit + SLACK * (far + limit + 1)) & (own != number))
        found = squared(vectors[open_], centroid)
        bounds[open_, number], seen[open_, number] = np.sqrt(found), now
        worked += len(open_)
        better = (found < least[open_]) | ((found == least[open_]) & (number < best[open_]))
        rows = open_[better]
        best[rows], least[rows] = number, found[better]
    return best, least, worked


def assign(history: np.ndarray):
    """Arrow function that assigns vectors and renews their bounds."""
    count = history.shape[1]

    def matrix(column, width):
        return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            vectors = matrix(rows["vector"], history.shape[2]).astype(np.int64)
            if len(history) == 1:
                # Nothing is known yet: no bound rules anything out.
                cluster = np.zeros(len(vectors), np.int64)
                bounds, seen = np.zeros((len(vectors), count)), np.zeros((len(vectors), count), np.int16)
            else:
                cluster = rows["cluster"].to_numpy().astype(np.int64)
                bounds, seen = matrix(rows["bounds"], count).copy(), matrix(rows["seen"], count).copy()
            cluster, distance, worked = nearest(vectors, cluster, bounds, seen, history)
            ends = pa.array(np.arange(len(vectors) + 1) * count, pa.int32())
            evaluated = np.zeros(len(vectors), np.int64)
            evaluated[0] = worked
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(cluster, pa.int32()), pa.array(distance),
                 pa.ListArray.from_arrays(ends, pa.array(bounds.ravel())),
                 pa.ListArray.from_arrays(ends, pa.array(seen.ravel(), pa.int16())), pa.array(evaluated)],
                names=["id", "vector", "cluster", "distance", "bounds", "seen", "worked"])
    return run


def cluster_vectors(df: DataFrame, count: int, rounds: int, start: str = "", dimension: int = 64, scale: int = 256,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray, list[int]]:
    """Cluster the vectors of ``df`` around ``count`` centroids.

    Components x become the integer floor(scale * x). The first centroids are
    the vectors whose ``start`` followed by their id has the smallest SHA-256;
    after ``rounds`` rounds the vectors are assigned once more. Returns the id
    column with ``cluster`` and ``distance`` (squared), the final centroids, and
    the number of distances worked out in each round.
    """
    spark = df.sparkSession
    ship_package(spark)
    vector = F.col("vector")
    rows = (df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
            .where(usable(vector) & (F.size(vector) == dimension))
            .withColumn("vector", F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))))
    order = F.sha2(F.concat(F.lit(start), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(order, "vector").limit(count).select("vector").collect()
    history = np.array([r[0] for r in first], dtype=np.int64).reshape(1, len(first), dimension)
    kind = rows.schema["id"].dataType.simpleString()
    state = (f"id {kind}, vector array<long>, cluster int, distance long, bounds array<double>, "
             "seen array<short>, worked long")
    stored, worked = None, []
    for number in range(rounds + 1):
        path = scratch_path(spark, f"clusters-{number}")
        rows.mapInArrow(assign(history), state).write.parquet(path)
        if stored:
            delete_stored(spark, stored)
        stored, rows = path, spark.read.schema(state).parquet(path)
        worked.append(rows.agg(F.sum("worked")).first()[0] or 0)
        if number < rounds:
            sums = rows.groupBy("cluster").agg(F.count("*"), *(F.sum(vector[i]) for i in range(dimension))).collect()
            centroids = history[-1].copy()
            for cluster, members, *total in sums:
                centroids[cluster] = [t // members for t in total]
            history = np.concatenate([history, centroids[None]])
    return rows.select(F.col("id").alias(id_col), "cluster", "distance"), history[-1], worked


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding among 40 after five rounds, with the squared
    distances summed per cluster and over all, and a digest of the centroid."""
    found, centroids, _ = cluster_vectors(table(spark, data_dir, "embeddings"), 40, 5, start="2:")
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # One row per centroid.
    clusters = spark.createDataFrame([(c, s, sum(sums.values()), digests[c]) for c, s in sums.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
