"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Fingerprints are sorted by their rank in the binary reflected Gray code, so
neighbours in the order share many bits. Upper nodes of the index hold the
bits that all fingerprints below them share. A search adds up the differing
bits on the way down and drops a whole group once they exceed the limit. The
topmost nodes are bit prefixes: Spark sends each fingerprint to every prefix
within the limit, and each task searches the index below its prefix.

The search is exact. Equal fingerprints are collapsed before it, so groups of
copies cost one search; null and empty texts have fingerprint zero and link
like any other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutlake.llm.common import documents, stage
from scoutlake.llm.components import connected_components, merge_links
from scoutlake.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

# Fingerprints below one prefix on average; prefixes with four times as many
# are split by further bits.
CELL_SIZE = 8192
SPLIT_BITS = 6
FANOUT = 8


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text: words are cut at ASCII white space, and a bit
    is set if it is set in over half of the shingle hashes."""
    from xxhash import xxh64_intdigest
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - width + 1]
    hashes = np.array([xxh64_intdigest(line[a:b], HASH_SEED)
                       for a, b in zip(starts.tolist(), ends[width - 1:].tolist())], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        block = np.unpackbits(hashes[at:at + 4096].view(np.uint8)).reshape(-1, 64)
        ones += block.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a 64-bit integer."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle_words) for t in texts], dtype="int64")
    return simhash(text)


def gray_rank(fp: np.ndarray) -> np.ndarray:
    """Position of each pattern in the binary reflected Gray code."""
    rank = fp.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Levels of groups over fingerprints in Gray order, each group with the
    mask and pattern of the bits that its members share."""

    def __init__(self, fps: np.ndarray):
        self.order = np.argsort(gray_rank(fps), kind="stable")
        both = ones = fps[self.order]
        self.levels = [(np.full(len(fps), ~np.uint64(0)), both)]
        while len(both) > FANOUT:
            heads = np.arange(0, len(both), FANOUT)
            both = np.bitwise_and.reduceat(both, heads)
            ones = np.bitwise_or.reduceat(ones, heads)
            self.levels.append((~(both ^ ones), both))

    def search(self, queries: np.ndarray, max_bits: int, block: int = 4096):
        """Yield (query positions, member positions) within ``max_bits``."""
        top = len(self.levels[-1][1])
        for at in range(0, len(queries), block):
            part = queries[at:at + block]
            q = np.repeat(np.arange(len(part)), top)
            node = np.tile(np.arange(top), len(part))
            for depth, (mask, pattern) in enumerate(reversed(self.levels)):
                if depth:
                    q = np.repeat(q, FANOUT)
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    inside = node < len(pattern)
                    q, node = q[inside], node[inside]
                near = np.bitwise_count((part[q] ^ pattern[node]) & mask[node]) <= max_bits
                q, node = q[near], node[near]
            yield q + at, self.order[node]


def _cell_links(max_bits: int):
    def search(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("id", ignore_index=True)
        fps = cell["fp"].to_numpy().view(np.uint64)
        home = np.flatnonzero(cell["home"].to_numpy())
        parent = np.arange(len(cell))
        if len(home):
            for query, member in GrayIndex(fps[home]).search(fps, max_bits):
                merge_links(parent, query, home[member])
        ids, linked = cell["id"].to_numpy(), np.flatnonzero(parent != np.arange(len(cell)))
        return pd.DataFrame({"a": ids[linked], "b": ids[parent[linked]]})
    return search


def _descend(rows: DataFrame, depth: int, bits: int, max_bits: int) -> DataFrame:
    """Send each fingerprint to the prefixes ``bits`` longer that differ from
    it in at most ``max_bits`` bits so far. A pair with different prefixes
    meets only below the smaller one."""
    masks = [sum(1 << b for b in c) for k in range(min(bits, max_bits) + 1)
             for c in combinations(range(bits), k)]
    own = F.shiftrightunsigned("fp", 64 - depth - bits).bitwiseAND((1 << bits) - 1)
    return (rows.withColumn("own", own)
            .withColumn("mask", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])))
            .withColumn("used", F.col("used") + F.bit_count("mask"))
            .withColumn("next", F.col("own").bitwiseXOR(F.col("mask")))
            .where((F.col("used") <= max_bits) & (~F.col("home") | (F.col("next") <= F.col("own"))))
            .select((F.shiftleft("cell", bits) + F.col("next")).alias("cell"), "fp", "id", "used",
                    (F.col("home") & (F.col("mask") == 0)).alias("home")))


def near_links(fps: DataFrame, max_bits: int = MAX_BITS, cell_size: int = CELL_SIZE) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``max_bits``.

    ``fps`` has distinct ``fp`` values and an ``id`` for each. Links of one
    index part come as a spanning forest: they connect what the pairs connect
    without listing every pair.
    """
    bits = max(0, int(np.ceil(np.log2(max(1, fps.count()) / cell_size))))
    rows = fps.select(F.lit(0).cast("long").alias("cell"), "fp", "id",
                      F.lit(0).alias("used"), F.lit(True).alias("home"))
    depth, links = 0, None
    while True:
        if bits:
            rows = _descend(rows, depth, bits, max_bits)
            depth += bits
        bits = min(SPLIT_BITS, 60 - depth)
        full = rows.where("home").groupBy("cell").count().where(F.col("count") > 4 * cell_size)
        full = stage(full.select("cell"), "full-cells")
        last = bits <= 0 or full.isEmpty()
        ready = rows if last else rows.join(full, "cell", "left_anti")
        found = ready.groupBy("cell").applyInPandas(_cell_links(max_bits), "a long, b long")
        links = found if links is None else links.union(found)
        if last:
            return links
        rows = rows.join(full, "cell", "left_semi")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every row.

    Returns the id column, ``fp`` (64-bit integer) and ``component_id``, the
    smallest id reachable over links of at most ``max_bits`` differing bits.
    """
    ship_package(df.sparkSession)
    marked = stage(df.select(F.col(id_col).cast("long").alias("id"),
                             fingerprint(F.col(text_col), shingle_words).alias("fp")), "fingerprints")
    distinct = stage(marked.groupBy("fp").agg(F.min("id").alias("id")).where("id IS NOT NULL"),
                     "distinct-fingerprints")
    parts = connected_components(near_links(distinct, max_bits))
    groups = distinct.join(parts, distinct.id == parts.node, "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    return marked.join(groups, "fp", "left").select(F.col("id").alias(id_col), "fp", "component_id")


def simhash_components(spark, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        "component_id")
