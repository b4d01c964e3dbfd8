"""Mixing sources to target weights with a hypergeometric splitting tree.

Each source's documents fall into blocks by hash, and the blocks have a random
but fixed order. A source's target says how many times all of its blocks are
drawn and how many are drawn once more. Starting from these quotas, a tree
halves the output shards again and again; at every node the left half gets a
multivariate-hypergeometric share of each source's draws, so that every shard
is a random sample of the whole mix and all draws are used exactly once. The
shards then take disjoint runs of the permuted blocks and shuffle within.

Only counts by source and block pass through the tree. Null texts have size
zero; documents without a source form one source of their own, last in order.
Rows that share an id are mixed alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutlake.llm.common import documents, free_name, stage

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_DOCUMENTS = 2048
# Words of an output shard. Set it so that a mix has thousands of shards at most.
SHARD_WORDS = 3_000_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has a row per source: ``key`` (its order), ``words``. All words
    are shared out by weight; a source stops at ``max_repeats`` times its own
    size and the others share the excess. The level that solves this is the
    largest of the levels at which only the first k sources to fill up are
    full. The windows order one row per source, not documents.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(
        Window.orderBy("key")) - 1) % len(weights))).withColumn("cap", max_repeats * F.col("words").cast("double"))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ranked.withColumn("level", F.greatest(F.lit(0.0), (
        F.sum("words").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(after)))
    return level.withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything))) \
        .drop("cap", "weight", "level")


def _uniform(*parts) -> Column:
    """A number in (0, 1) fixed by its arguments."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + 0.5) / float(1 << 53)


def hypergeometric(population: Column, marked: Column, draws: Column, u: Column) -> Column:
    """How many of ``draws`` items out of ``population`` are among the
    ``marked`` ones, at quantile ``u``. Counts further than ten standard
    deviations from the mean have no measurable weight and are left out."""
    n, k, d = (c.cast("double") for c in (population, marked, draws))
    mean = d * k / F.greatest(n, F.lit(1.0))
    spread = 10 * F.sqrt(mean * (1 - k / F.greatest(n, F.lit(1.0)))) + 2
    low = F.greatest(F.lit(0.0), d + k - n, F.floor(mean - spread).cast("double"))
    high = F.greatest(low, F.least(k, d, F.ceil(mean + spread).cast("double")))
    counts = F.sequence(low.cast("long"), high.cast("long"))

    def grow(state, x):
        # Ratio of the probabilities of x and x - 1; the first weighs one.
        ratio = (k - x + 1) * (d - x + 1) / (x * (n - k - d + x))
        weight = F.when(x == low.cast("long"), F.lit(1.0)).otherwise(state["weight"] * ratio)
        return F.struct(weight.alias("weight"), (state["total"] + weight).alias("total"),
                        F.concat(state["sums"], F.array(state["total"] + weight)).alias("sums"))

    start = F.expr("struct(1D AS weight, 0D AS total, CAST(array() AS array<double>) AS sums)")
    return low.cast("long") + F.aggregate(counts, start, grow, lambda s: F.size(
        F.filter(s["sums"], lambda c: c < u * s["total"])).cast("long"))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal each source's draws out to the shards.

    ``quotas`` has one row with ``draws``, an array of (key, draws). Returns
    ``shard``, ``key`` and ``draws``. A level of the tree halves every group
    of shards; what the left half draws from a source is hypergeometric in
    what the sources before it have left to draw.
    """
    nodes = quotas.select(F.lit(0).alias("first"), F.lit(shards).alias("shards"), "draws")
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        total = F.aggregate("draws", F.lit(0).cast("long"), lambda t, q: t + q["draws"])
        left = F.floor(F.col("shards") / 2)
        start = F.struct(total.alias("population"), F.floor(total * left / F.col("shards")).alias("need"),
                         F.expr("CAST(array() AS array<bigint>)").alias("taken"))

        def deal(state, q):
            part = hypergeometric(state["population"], q["draws"], state["need"],
                                  _uniform(F.lit(seed), F.col("first"), F.col("shards"), q["key"]))
            return F.struct((state["population"] - q["draws"]).alias("population"),
                            (state["need"] - part).alias("need"),
                            F.concat(state["taken"], F.array(part)).alias("taken"))

        nodes = nodes.withColumn("taken", F.aggregate("draws", start, deal, lambda s: s["taken"]))
        share = lambda keep: F.zip_with("draws", "taken", lambda q, t: F.struct(
            q["key"].alias("key"), (t if keep else q["draws"] - t).alias("draws")))
        halves = F.array(
            F.struct(F.col("first"), left.cast("int").alias("shards"), share(True).alias("draws")),
            F.struct((F.col("first") + left).cast("int").alias("first"),
                     (F.col("shards") - left).cast("int").alias("shards"), share(False).alias("draws")))
        nodes = nodes.select(F.explode(halves).alias("half")).select("half.*").where("shards > 0")
    return nodes.select(F.col("first").alias("shard"), F.explode("draws").alias("q")).select("shard", "q.*")


def gap_fillers(spare: DataFrame, seed: int) -> DataFrame:
    """Documents (``key``, ``hash``) that fill each source's ``gap`` best.

    Sizes are tried in random order, so that long and short documents are
    equally likely, and each gives as many documents as fit. What is left then
    is less than any other document; the smallest is added if that ends nearer.
    """
    sizes = spare.groupBy("key", "size").agg(F.count("*").alias("n"), F.first("gap").alias("gap"))
    sizes = sizes.groupBy("key").agg(F.first("gap").alias("gap"), F.array_sort(F.collect_list(F.struct(
        F.xxhash64(F.lit(seed), "key", "size").alias("order"), "size", "n"))).alias("sizes"))
    start = F.struct(F.col("gap").alias("left"), F.lit((1 << 63) - 1).alias("next"),
                     F.expr("CAST(array() AS array<struct<size:bigint,n:bigint>>)").alias("taken"))

    def fill(state, s):
        n = F.least(s["n"], F.floor(state["left"] / s["size"]).cast("long"))
        return F.struct((state["left"] - n * s["size"]).alias("left"),
                        F.when(n < s["n"], F.least(state["next"], s["size"])).otherwise(state["next"]).alias("next"),
                        F.concat(state["taken"], F.array(F.struct(s["size"].alias("size"), n.alias("n")))).alias("taken"))

    def cross(state):
        nearer = state["next"] < 2 * state["left"]
        return F.transform(state["taken"], lambda t: F.struct(t["size"].alias("size"), (
            t["n"] + (nearer & (t["size"] == state["next"])).cast("long")).alias("wanted")))

    wanted = sizes.select("key", F.explode(F.aggregate("sizes", start, fill, cross)).alias("t")).select("key", "t.*")
    order = Window.partitionBy("key", "size").orderBy("hash")
    return (spare.join(wanted.where("wanted > 0"), ["key", "size"]).withColumn("place", F.row_number().over(order))
            .where("place <= wanted").select("key", "hash"))


def mix(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights=WEIGHTS, max_repeats: int = MAX_REPEATS, shard_words: int = SHARD_WORDS,
        block_documents: int = BLOCK_DOCUMENTS, seed: int = 7) -> DataFrame:
    """Decide how often each document enters the mix, and in which shards.

    Returns the id column, ``size`` in words, ``source_size``, ``target`` and
    ``shards``: one entry for each time the mix takes the document. Within a
    source, whole blocks are taken in their permuted order; the block in which
    the target falls gives the documents that still fit, in hashed order. Then
    any other documents that fit fill the gap, and one more is taken if the
    source ends nearer to its target with it.
    """
    source = F.col(source_col).cast("string")
    # Prefixed so that a missing source sorts after every name.
    key = F.when(source.isNull(), F.lit("z")).otherwise(F.concat(F.lit("a"), source))
    sized = stage(df.select(F.col(id_col).alias("id"), key.alias("key"), word_count(F.col(text_col)).alias("size"),
                            F.xxhash64(F.lit(seed), F.col(id_col)).alias("hash")), "mix-sizes")
    sources = sized.groupBy("key").agg(F.sum("size").alias("words"), F.count("*").alias("documents"))
    sources = source_targets(sources, weights, max_repeats)
    turns = F.when(F.col("words") > 0, F.col("target") / F.col("words")).otherwise(0.0)
    sources = stage(
        sources.withColumn("whole", F.floor(turns + 1e-12).cast("int"))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("words")))
        .withColumn("blocks", F.ceil(F.col("documents") / block_documents)), "mix-sources")

    # Blocks in permuted order, with the words before each.
    blocked = sized.join(sources, "key").withColumn("block", F.pmod("hash", "blocks"))
    order = Window.partitionBy("key").orderBy(F.xxhash64(F.lit(seed), "key", "block"), "block")
    blocks = blocked.groupBy("key", "block").agg(
        F.sum("size").alias("block_words"), *[F.first(c).alias(c) for c in ("whole", "rest", "blocks")])
    blocks = blocks.withColumn("position", F.row_number().over(order) - 1).withColumn(
        "left", F.col("rest") - F.sum("block_words").over(order) + F.col("block_words"))
    blocks = stage(blocks.withColumn("again", F.col("left") >= F.col("block_words"))
                   .withColumn("partly", ~F.col("again") & (F.col("left") > 0)), "mix-blocks")

    # The one block per source that is taken in part: documents that fit.
    partly = blocks.where("partly").select("key", "block", "left")
    rows = blocked.select("id", "key", "size", "hash", "block").join(partly, ["key", "block"])
    fitting = rows.groupBy("key", "block").agg(
        F.max("left").alias("left"), F.array_sort(F.collect_list(F.struct(
            "hash", F.col("id").cast("long").alias("id"), "size"))).alias("docs"))
    start = F.struct(F.col("left"), F.expr("CAST(array() AS array<bigint>)").alias("taken"))
    fitting = stage(fitting.select("key", F.aggregate(
        "docs", start,
        lambda s, d: F.when(d["size"] <= s["left"], F.struct(
            (s["left"] - d["size"]).alias("left"), F.concat(s["taken"], F.array(d["hash"])).alias("taken"))).otherwise(s)).alias("fill")), "mix-fill")
    first = fitting.select("key", F.explode("fill.taken").alias("hash")).distinct()
    spare = (blocked.join(blocks.where("NOT again").select("key", "block"), ["key", "block"], "left_semi")
             .join(fitting.select("key", F.col("fill.left").alias("gap")), "key")
             .where((F.col("size") > 0) & (F.col("size") < 2 * F.col("gap"))).join(first, ["key", "hash"], "left_anti")
             .groupBy("key", "hash").agg(F.sum("size").alias("size"), F.first("gap").alias("gap")))
    fitting = first.union(gap_fillers(stage(spare, "mix-spare"), seed)).withColumn("fits", F.lit(True))

    # Quotas through the tree; each shard then owns a run of every source's draws.
    quotas = blocks.groupBy("key").agg(
        (F.sum("whole") + F.sum((F.col("again") | F.col("partly")).cast("int"))).alias("draws"),
        F.sum(F.col("again").cast("int")).alias("last"))
    words = sources.agg(F.sum("words")).first()[0] or 0
    shards = max(1, math.ceil(words / shard_words))
    dealt = split_quotas(quotas.agg(F.array_sort(F.collect_list(F.struct("key", "draws"))).alias("draws")), shards, seed)
    runs = dealt.withColumn("end", F.sum("draws").over(Window.partitionBy("key").orderBy("shard")))
    runs = runs.groupBy("key").agg(F.array_sort(F.collect_list("end")).alias("ends"))
    draw = lambda turn: F.col("position") + turn * F.col("blocks")
    shard_of = lambda d: F.size(F.filter("ends", lambda end: end <= d))
    # What fills the rest of a target is one draw, whichever blocks it is from.
    placed = blocks.join(runs, "key").join(quotas.select("key", "last"), "key").withColumn(
        "extra", F.least("position", "last") + F.col("whole") * F.col("blocks")).select(
        "key", "block", "again",
        F.transform(F.filter(F.sequence(F.lit(0), F.lit(max_repeats)), lambda t: t < F.col("whole")),
                    lambda t: shard_of(draw(t))).alias("every"), shard_of(F.col("extra")).alias("extra"))
    chosen = (blocked.join(placed, ["key", "block"]).join(fitting, ["key", "hash"], "left")
              .withColumn("more", F.col("again") | F.col("fits").isNotNull()))
    return chosen.select(
        F.col("id").alias(id_col), "size", F.col("words").alias("source_size"), "target",
        F.when(F.col("more"), F.concat("every", F.array("extra"))).otherwise(F.col("every")).alias("shards"))


def mixed_rows(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source", seed: int = 7, **options) -> DataFrame:
    """The mix itself: every row of ``df`` as often as the mix takes it, each
    shard in one partition and in random order."""
    taken = mix(df, id_col, text_col, source_col, seed=seed, **options)
    key, shard = free_name(df, "mix_id"), free_name(df, "mix_shard")
    places = taken.groupBy(F.col(id_col).alias(key)).agg(F.first("shards").alias(shard))
    rows = df.join(places, F.col(id_col).eqNullSafe(F.col(key))).withColumn(shard, F.explode(shard))
    return (rows.repartition(shard).sortWithinPartitions(
        shard, F.xxhash64(F.lit(seed), shard, id_col)).select(*df.columns))


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    mixed = mix(documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("shards")).alias("taken"), "shards")
