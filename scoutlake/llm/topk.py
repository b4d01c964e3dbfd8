"""Exact top-k search by inner product with MaxScore.

Dimensions are the terms of a sparse retrieval problem: a vector's posting in
a dimension counts for a query if it has the query's sign there. Per shard,
the terms of a query are sorted by the most they can add to a score. Terms
whose bounds together stay below the tenth-best score so far are
non-essential: a vector that is posted in none of the others cannot compete.
The others are traversed, and the non-essential ones are probed for as long as
a vector can still get in. The shards' lists are merged by rank.

Vectors that are null, or hold null or non-finite components, take no part.
Repeated vectors are ranked each on its own; ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutlake.llm.common import stage, table
from scoutlake.session import ship_package

SHARD_VECTORS = 8192
QUERY_BLOCK = 2048
PROBE_TERMS = 8


def usable(vector: Column) -> Column:
    """Whether all components are present and finite."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (
        F.abs(x) == float("inf"))) & (F.size(vector) > 0)


class Shard:
    """Candidates of one shard, one posting row per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, rows = ids[order], vectors[order]
        # Doubles add these integers exactly as long as no score can pass 2^53.
        wide = float(np.abs(rows).max(initial=0)) ** 2 * max(1, rows.shape[1]) >= 2.0 ** 52
        self.postings = np.ascontiguousarray(rows.T, dtype=np.int64 if wide else np.float64)
        self.high = self.postings.max(axis=1, initial=0)
        self.low = self.postings.min(axis=1, initial=0)

    def top(self, own_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (id, score) of the shard, without the query's own row."""
        q = query.astype(self.postings.dtype)
        bound = np.maximum(q * self.high, q * self.low)
        terms = np.argsort(bound, kind="stable")[::-1]
        # A first threshold from vectors that are strong in the leading term.
        lead = self.postings[terms[0]] * np.sign(q[terms[0]])
        first = np.argpartition(-lead, min(4 * k, len(lead) - 1))[:4 * k + 1]
        first = first[self.ids[first] != own_id]
        scores = np.sort(q @ self.postings[:, first])[::-1]
        least = scores[k - 1] if len(scores) >= k else -np.inf
        # Most that the terms from each place on can add.
        rest = np.append(np.cumsum(bound[terms][::-1])[::-1], 0)
        split = int(np.argmax(rest < least)) if (rest < least).any() else len(terms)
        essential = terms[:split]
        part = q[essential] @ self.postings[essential]
        alive = part + rest[split] >= least
        if split < len(terms):
            alive &= (self.postings[essential] * np.sign(q[essential])[:, None] > 0).any(axis=0)
        found = np.flatnonzero(alive & (self.ids != own_id))
        part = part[found]
        for at in range(split, len(terms), PROBE_TERMS):
            probe = terms[at:at + PROBE_TERMS]
            part = part + q[probe] @ self.postings[np.ix_(probe, found)]
            near = part + rest[min(at + PROBE_TERMS, len(terms))] >= least
            found, part = found[near], part[near]
        best = np.lexsort((self.ids[found], -part))[:k]
        return list(zip(self.ids[found[best]].tolist(), part[best].astype(np.int64).tolist()))


def search(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The k candidates with the highest inner product for every query.

    Both frames have ``id`` and ``vector`` (integers). Returns ``query_id``,
    ``rank``, ``id`` and ``score``. Candidates are dealt into shards and
    queries into blocks of bounded size; every pair of them is one task's
    group, so neither side has to fit on a machine.
    """
    ship_package(candidates.sparkSession)
    shards = max(1, -(-candidates.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = queries.withColumn("block", own(blocks)).withColumn("shard", spread(shards))
    right = candidates.withColumn("shard", own(shards)).withColumn("block", spread(blocks))

    def best(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(rows):
            size = max(rows["vector"].map(len).max(), asked["vector"].map(len).max())
            pad = lambda column: np.array([np.pad(v, (0, size - len(v))) for v in column])
            shard = Shard(rows["id"].to_numpy(), pad(rows["vector"]))
            for query_id, vector in zip(asked["id"], pad(asked["vector"])):
                found += [(query_id, i, s) for i, s in shard.top(query_id, vector, k)]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    per_shard = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(
        best, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (per_shard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def top_neighbours(spark, data_dir: str) -> DataFrame:
    """The ten best vectors for every hundredth vector, by the inner product
    of their components in steps of 1/1024."""
    rows = table(spark, data_dir, "embeddings").where(usable(F.col("embedding"))).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long")).alias("vector"))
    rows = stage(rows, "search-vectors")
    found = search(rows.where("id % 100 = 0"), rows)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
