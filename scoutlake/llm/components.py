"""Connected components of a link table, found by Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutlake.llm.common import stage


def merge_links(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Add links to a forest held as an array of parents; every node ends up
    pointing at the smallest node that it can reach."""
    while len(a):
        a, b = parent[a], parent[b]
        open_ = a != b
        a, b = a[open_], b[open_]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while True:
            above = parent[parent]
            if np.array_equal(above, parent):
                break
            parent[:] = above


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component``, its smallest reachable node. Nodes
    without links have no row. Each round first links the larger neighbours
    of every node to its smallest neighbour and then the smaller ones, until
    all links point at a smallest node. Both steps aggregate before they
    shuffle, and adaptive execution splits the joins of a hub. A round writes
    its links to the shared checkpoint folder.
    """
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state[0] == 0 or state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.greatest("b", "m").alias("a"), F.col("m").alias("b"))
        links = stage(small.where("a <> b").union(least.select("a", "m")).distinct(), "links")
