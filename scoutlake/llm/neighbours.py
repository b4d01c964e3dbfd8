"""Near-duplicate embeddings by NN-descent.

Random hyperplanes give every vector a few first neighbours. There are as many
trees of them as it takes to bring a pair at the threshold together, however
large the table and whatever else lies near the pair. The graph is then
refined by joining neighbours of neighbours until that finds nothing better.
A vector whose whole list lies above the threshold may have more links than
the list holds, and those left out may lead to other groups. So fresh
hyperplanes look for links between components until there are none, and then
every component with such a vector is compared with itself in blocks. A sample of vectors compared with all others measures recall, and more
hyperplanes are added until it suffices.

Equal vectors are collapsed first and counted, so copies cost nothing. Null
and zero vectors, and those with null or non-finite components, link with
nothing and stand alone.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutlake.llm.common import stage, table
from scoutlake.llm.components import connected_components
from scoutlake.llm.topk import usable
from scoutlake.session import ship_package

THRESHOLD = 0.9
# Lists keep neighbours down to this cosine: stepping stones to closer ones.
STEPPING_STONE = 0.8
LIST_LENGTH = 12
# Trees of hyperplanes at least; large tables get more.
TREES = 8
LEAF_VECTORS = 256
LEAF_LIMIT = 1024
BLOCK_VECTORS = 2048
LEAST_RECALL = 0.98
AUDITED = 512


def units(vectors) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def best_of(pairs: DataFrame) -> DataFrame:
    """The LIST_LENGTH closest neighbours of each vector."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return (pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= LIST_LENGTH).drop("place"))


def hyperplanes(sample: np.ndarray, count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A centre and trees of random hyperplanes through it.

    Every unit vector of ``sample`` gets a made-up twin at the threshold. Trees
    are added until LEAST_RECALL of the twins share a leaf with their vector.
    """
    bits = max(0, math.ceil(math.log2(max(1, count / LEAF_VECTORS))))
    random = np.random.default_rng(seed)
    centre = sample.sum(axis=0) / max(1, len(sample))
    away = random.normal(size=sample.shape)
    away -= (away * sample).sum(axis=1, keepdims=True) * sample
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
    twins = THRESHOLD * sample + math.sqrt(1 - THRESHOLD ** 2) * away
    twins /= np.linalg.norm(twins, axis=1, keepdims=True)
    trees, apart = [], np.ones(len(sample), dtype=bool)
    while len(trees) < TREES or apart.sum() > (1 - LEAST_RECALL) * len(sample):
        trees.append(random.normal(size=(bits, sample.shape[1])))
        apart &= (((sample - centre) @ trees[-1].T > 0) != ((twins - centre) @ trees[-1].T > 0)).any(axis=1)
    return centre, np.stack(trees)


def in_leaves(vectors: DataFrame, count: int, sample: np.ndarray, seed: int) -> DataFrame:
    """Every vector once per tree, with the leaf that random hyperplanes give it."""
    centre, planes = hyperplanes(sample, count, seed)
    powers = 1 << np.arange(planes.shape[1])

    @F.pandas_udf("array<long>")
    def leaves(rows: pd.Series) -> pd.Series:
        if not len(rows):
            return pd.Series([], dtype=object)
        flat = units(rows) - centre
        codes = [((flat @ p.T > 0) @ powers).astype(np.int64) for p in planes]
        return pd.Series(list(np.stack(codes, axis=1)))

    return vectors.select("*", F.posexplode(leaves("vector")).alias("tree", "leaf"))


def first_graph(placed: DataFrame, seed: int) -> DataFrame:
    """Neighbours that share a leaf. A leaf with too many vectors is cut by
    hash, differently in each tree."""
    full = stage(placed.groupBy("tree", "leaf").count().where(F.col("count") > LEAF_LIMIT), "full-leaves")
    parts = F.coalesce(F.ceil(F.col("count") / LEAF_VECTORS), F.lit(1))
    placed = placed.join(full, ["tree", "leaf"], "left").withColumn(
        "part", F.pmod(F.xxhash64("id", "tree", F.lit(seed)), parts))

    def closest(leaf: pd.DataFrame) -> pd.DataFrame:
        ids, rows = leaf["id"].to_numpy(), units(leaf["vector"])
        near = rows @ rows.T
        np.fill_diagonal(near, -1)
        k = min(LIST_LENGTH, len(ids))
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        a, cosine = np.repeat(np.arange(len(ids)), k), np.take_along_axis(near, top, 1).ravel()
        kept = cosine >= STEPPING_STONE
        return pd.DataFrame({"a": ids[a[kept]], "b": ids[top.ravel()[kept]], "cosine": cosine[kept]})

    return placed.groupBy("tree", "leaf", "part").applyInPandas(closest, "a long, b long, cosine double")


def with_cosine(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    @F.pandas_udf("double")
    def cosine(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series((units(x) * units(y)).sum(axis=1) if len(x) else np.empty(0))

    a = vectors.select(F.col("id").alias("a"), F.col("vector").alias("va"))
    b = vectors.select(F.col("id").alias("b"), F.col("vector").alias("vb"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", cosine("va", "vb").alias("cosine"))


def descend(graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join neighbours of neighbours until the lists hardly change. A vector
    also considers those that list it."""
    graph = stage(best_of(graph.union(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))), "neighbours")
    fresh = graph
    while True:
        # Paths of two steps with a new edge; each list is short, so a vector
        # gets at most LIST_LENGTH squared candidates.
        step = lambda first, second: first.select("a", F.col("b").alias("via")).join(
            second.select(F.col("a").alias("via"), "b"), "via").where("a <> b").select("a", "b")
        pairs = step(fresh, graph).union(step(graph, fresh)).distinct().join(graph, ["a", "b"], "left_anti")
        found = with_cosine(pairs, vectors).where(F.col("cosine") >= STEPPING_STONE)
        better = stage(best_of(graph.union(found)), "neighbours")
        fresh = stage(better.join(graph, ["a", "b"], "left_anti"), "new-neighbours")
        if fresh.count() <= 0.001 * better.count():
            return better
        graph = better


def links_between(placed: DataFrame) -> DataFrame:
    """Links between vectors of different components that share a leaf.

    Each such link has an end outside the leaf's largest component. Only those
    vectors are compared with the whole leaf, in blocks, so a leaf filled by
    one dense group costs little.
    """
    leaf = ["tree", "leaf"]
    sizes = placed.groupBy(*leaf, "component").agg(F.count("*").alias("n")).groupBy(*leaf).agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("largest"))
    mixed = stage(sizes.where(F.col("n") > F.col("largest.n")).select(
        *leaf, F.col("largest.component").alias("largest"),
        F.ceil((F.col("n") - F.col("largest.n")) / BLOCK_VECTORS).cast("int").alias("rows"),
        F.ceil(F.col("n") / BLOCK_VECTORS).cast("int").alias("columns")), "mixed-leaves")
    own = lambda blocks: F.pmod(F.xxhash64("id"), blocks).cast("int")
    pair = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    column = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda i: pair(i, own("columns")))
    row = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda j: pair(own("rows"), j))
    dealt = placed.join(mixed, leaf).select(*leaf, "id", "vector", "component", "largest", F.explode(
        F.when(F.col("component") == F.col("largest"), column).otherwise(F.array_union(row, column))).alias("block"))

    def closest(block: pd.DataFrame) -> pd.DataFrame:
        ids, part, rows = block["id"].to_numpy(), block["component"].to_numpy(), units(block["vector"])
        few = np.flatnonzero(part != block["largest"].to_numpy())
        near = rows[few] @ rows.T
        near[part[few][:, None] == part[None, :]] = -1
        k = min(LIST_LENGTH, len(ids))
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        a, cosine = np.repeat(few, k), np.take_along_axis(near, top, 1).ravel()
        kept = cosine >= THRESHOLD
        return pd.DataFrame({"a": ids[a[kept]], "b": ids[top.ravel()[kept]]})

    return dealt.groupBy(*leaf, "block").applyInPandas(closest, "a long, b long").distinct()


def enlarged_lists(vectors: DataFrame, full: DataFrame, parts: DataFrame) -> DataFrame:
    """Number of links of every vector whose component holds one of ``full``,
    counted block against block."""
    members = vectors.join(parts, F.col("id") == F.col("node")).select("component", "id", "vector", "copies")
    sizes = parts.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    wanted = full.join(parts, F.col("a") == F.col("node")).select("component").distinct()
    members = members.join(sizes.join(wanted, "component"), "component").withColumn(
        "own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = members.select(
        "component", F.col("own").alias("i"), other.alias("j"), "id", "vector", "copies")
    columns = members.select(other.alias("i"), F.col("own").alias("j"),
                             *[F.col(c).alias(c) for c in ("component", "id", "vector", "copies")])

    def count(x: pd.DataFrame, y: pd.DataFrame) -> pd.DataFrame:
        if not len(x) or not len(y):
            return pd.DataFrame({"a": [], "links": []})
        near = units(x["vector"]) @ units(y["vector"]).T >= THRESHOLD
        near &= x["id"].to_numpy()[:, None] != y["id"].to_numpy()[None, :]
        return pd.DataFrame({"a": x["id"], "links": near @ y["copies"].to_numpy()})

    keys = ["component", "i", "j"]
    return (rows.groupBy(*keys).cogroup(columns.groupBy(*keys)).applyInPandas(count, "a long, links long")
            .groupBy("a").agg(F.sum("links").alias("links")))


def audit(vectors: DataFrame, links: DataFrame) -> float:
    """Mean share of its true links that ``links`` has of a vector, for vectors
    with few or with many links, whichever is lower.

    AUDITED vectors of each kind are compared with all others, and as many of
    those without any known link: what they turn out to have counts as lost,
    in proportion to their number.
    """
    kind = F.when(F.col("links") >= LIST_LENGTH, "many").when(F.col("links") > 0, "few").otherwise("none")
    known = vectors.join(links, F.col("id") == F.col("a"), "left").select(
        "id", "vector", F.coalesce("links", F.lit(0)).alias("links"), kind.alias("kind"))
    totals = {r["kind"]: r["count"] for r in known.groupBy("kind").count().collect()}
    if not totals:
        return 1.0
    sample = pd.concat([known.where(F.col("kind") == k).orderBy(F.xxhash64("id"), "id").limit(AUDITED).toPandas()
                        for k in totals], ignore_index=True)
    ids, rows = sample["id"].to_numpy(), units(sample["vector"])

    def count(frames):
        total = np.zeros(len(ids), dtype=np.int64)
        for frame in frames:
            if len(frame):
                near = rows @ units(frame["vector"]).T >= THRESHOLD
                near &= ids[:, None] != frame["id"].to_numpy()[None, :]
                total += near @ frame["copies"].to_numpy()
        yield pd.DataFrame({"id": ids, "true": total})

    true = vectors.mapInPandas(count, "id long, true long").groupBy("id").agg(F.sum("true").alias("true")).toPandas()
    return recall(sample[["id", "links", "kind"]].merge(true, on="id"), totals)


def recall(sample: pd.DataFrame, totals: dict[str, int]) -> float:
    """Lower of the mean recalls of vectors with few and with many links."""
    share = (np.minimum(sample["links"], sample["true"]) / sample["true"].clip(lower=1)).groupby(sample["kind"]).mean()
    lost = (sample.loc[sample["kind"] == "none", "true"] > 0).mean() * totals["none"] if totals.get("none") else 0
    few = totals.get("few", 0)
    return min(share.get("many", 1.0), share.get("few", 0.0) * few / (few + lost) if few + lost else 1.0)


def near_duplicates(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links and component of every vector: the id column, ``n_links`` and
    ``component_id``, the smallest id reachable over links."""
    ship_package(df.sparkSession)
    valid = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    rows = df.select(F.col(id_col).alias("row_id"), F.col(vector_col).alias("vector"))
    vectors = stage(rows.where(valid).groupBy("vector").agg(
        F.min("row_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    count, size = vectors.count(), vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(AUDITED).toPandas()["vector"]
    sample = units(sample) if count else np.empty((0, size))
    graph, seed = None, 0
    while True:
        seeds = first_graph(in_leaves(vectors, count, sample, seed), seed)
        graph = descend(seeds if graph is None else seeds.union(graph), vectors)
        close = stage(graph.where(F.col("cosine") >= THRESHOLD).select("a", "b"), "links")
        while True:
            seed += 1
            parts = stage(connected_components(close), "components")
            labelled = vectors.join(parts, F.col("id") == F.col("node"), "left").select(
                "id", "vector", F.coalesce("component", "id").alias("component"))
            missed = stage(links_between(in_leaves(labelled, count, sample, seed)), "missed-links")
            if missed.isEmpty():
                break
            close = stage(close.union(missed), "links")
        both = stage(close.union(close.select("b", "a")).distinct(), "links")
        listed = both.join(vectors.select(F.col("id").alias("b"), "copies"), "b").groupBy("a").agg(
            F.sum("copies").alias("links"))
        full = both.groupBy("a").count().where(F.col("count") >= LIST_LENGTH).select("a")
        counted = stage(enlarged_lists(vectors, full, parts), "enlarged-lists")
        links = stage(listed.join(counted, "a", "left_anti").union(counted), "link-counts")
        seed += 1
        if audit(vectors, links) >= LEAST_RECALL:
            break
    known = vectors.join(links, F.col("id") == F.col("a"), "left").join(
        parts, F.col("id") == F.col("node"), "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    found = rows.join(known, "vector", "left")
    return found.select(F.col("row_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("component_id", "row_id").alias("component_id"))


def embedding_components(spark, data_dir: str) -> DataFrame:
    """Links and component of every embedding; the first of each is kept."""
    found = near_duplicates(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
