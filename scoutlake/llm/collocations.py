"""Phrases whose words attract each other, best first.

A phrase of two or three words scores a * a / (l * r) at its weakest cut, where
a counts the phrase and l and r its two parts. Phrases grow word by word from
the left, and the best are found by branch and bound:

- Whatever follows the prefix "x y", a phrase "x y z" scores no more than
  count(x y) / count(x): neither the phrase nor "y z" hides a larger count.
- Prefixes are expanded from the highest bound down. All with a bound above a
  threshold are expanded in one pass over the texts, which is what Spark is good
  at; the threshold starts at the score of a pair well down the list.
- A language is settled once enough phrases survive above its threshold: no
  prefix left can lead to a better one, or to one that ties. Otherwise its
  threshold goes down and the next prefixes are expanded.

A phrase does not survive if a longer one accounts for most of it. So triples
are counted as well if they end in a pair that is above the threshold.

The set of prefixes to expand reaches the tasks as a bit table of fixed size.
A prefix that shares its bit with another is expanded for nothing, which costs
time but changes no result. Null and empty texts hold no words; texts without a
language are one of their own, ``und``.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlake.llm.common import documents, frugal, stage
from scoutlake.session import ship_package

LEAST_COUNT = 10
TOP = 2000
# A longer phrase with this percentage of a phrase's count accounts for it.
ABSORBED_PERCENT = 50
SCALE = 1_000_000
# The first threshold lies at this multiple of the phrases wanted, and goes down
# by the same factor.
REACH = 3
# Parts of a language whose phrases are ranked apart before they meet.
SHARES = 64

# What ends a piece of text; phrases do not go across. Spaces part words.
BREAKS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
BREAK = re.compile("[" + re.escape(BREAKS.decode()) + "]")
KINDS = np.zeros(256, np.int8)
KINDS[list(SPACES)] = 1
KINDS[list(BREAKS)] = 2

# Characters counted at a time.
RUN_CHARACTERS = 2_000_000
MARK_BITS = 26
SEGMENT_BITS = 15


def word_hashes(words) -> np.ndarray:
    return pd.util.hash_array(np.asarray(words, dtype=object), categorize=False)


def phrase_slots(lang: str, words: list[np.ndarray]) -> np.ndarray:
    """Bit of each phrase, from the hashes of its words by position."""
    key = np.full(len(words[0]), word_hashes([lang])[0])
    for hashed in words:
        key = (key ^ hashed) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return (key * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def marked(phrases: DataFrame) -> np.ndarray:
    """Bit table of the phrases (columns ``lang``, ``phrase``), put together in
    segments; its size is that of 2**MARK_BITS bits whatever the data."""
    def slots(batches):
        for batch in batches:
            rows = batch.to_pandas()
            for lang, own in rows.groupby("lang")["phrase"]:
                words = [word_hashes(w) for w in zip(*(p.split(" ") for p in own))]
                yield pa.RecordBatch.from_arrays([pa.array(phrase_slots(lang, words))], names=["slot"])

    def pack(key, group):
        bits = np.zeros(1 << SEGMENT_BITS, bool)
        bits[group["slot"].to_numpy() % len(bits)] = True
        return pa.table({"segment": [key[0].as_py()], "bits": [np.packbits(bits).tobytes()]})

    segments = (phrases.select("lang", "phrase").mapInArrow(slots, "slot long").distinct()
                .groupBy(F.shiftright("slot", SEGMENT_BITS).alias("segment"))
                .applyInArrow(pack, "segment long, bits binary").collect())
    table = np.zeros((1 << MARK_BITS - SEGMENT_BITS, 1 << SEGMENT_BITS - 3), np.uint8)
    for segment, bits in segments:
        table[segment] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def holds(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)


def portions(text: str):
    """Cut a very long text where no phrase goes across."""
    at = 0
    while len(text) - at > RUN_CHARACTERS and (end := BREAK.search(text, at + RUN_CHARACTERS)):
        yield text[at:end.start()]
        at = end.end()
    yield text[at:]


def runs(texts):
    run, size = [], 0
    for text in texts:
        for portion in portions(text):
            run.append(portion)
            size += len(portion)
            if size >= RUN_CHARACTERS:
                yield run
                run, size = [], 0
    if run:
        yield run


def text_words(texts: list[str]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words of the texts as numbers into a list of distinct words, that list,
    and the piece that each word stands in. A to Z count as a to z."""
    data = np.frombuffer("\n".join(texts).encode().lower(), np.uint8)
    kind = KINDS[data]
    inside = np.r_[False, kind == 0, False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[kind == 0].tobytes()))
    coded = words.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary, np.cumsum(kind == 2)[starts]


def count_run(lang: str, texts: list[str], size: int, prefixes, suffixes, both: bool) -> tuple[pa.Array, np.ndarray]:
    """Distinct phrases of ``size`` words and their counts; with bit tables,
    only phrases whose first words or last words (or both) are marked."""
    ids, words, piece = text_words(texts)
    count = max(len(ids) - size + 1, 0)
    take = piece[:count] == piece[size - 1:]
    if prefixes is not None and count:
        hashed = word_hashes(words.to_pylist())[ids]
        slots = phrase_slots(lang, [hashed[i:i + count + 1] for i in range(size - 1)])
        first, last = holds(prefixes, slots[:-1]), holds(suffixes, slots[1:])
        take &= first & last if both else first | last
    at = np.flatnonzero(take)
    # Number the phrases word by word: numbers stay small for any size.
    number = ids[at]
    for step in range(1, size):
        number = np.unique(number, return_inverse=True)[1] * len(words) + ids[at + step]
    _, example, counts = np.unique(number, return_index=True, return_counts=True)
    parts = [words.take(pa.array(ids[at[example] + step])) for step in range(size)]
    return pc.binary_join_element_wise(*parts, " "), counts


def phrase_counts(texts: DataFrame, size: int, prefixes=None, suffixes=None, both: bool = False) -> DataFrame:
    """``lang``, ``phrase`` and ``a``, how often it occurs in ``texts``."""
    context = texts.sparkSession.sparkContext
    tables = context.broadcast((prefixes, suffixes))

    def count(batches):
        for batch in batches:
            column = batch.column("text")
            langs = batch.column("lang").dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                own = column.filter(pc.equal(langs.indices, number))
                for run in runs(text.as_py() for text in own):
                    phrases, counts = count_run(lang, run, size, *tables.value, both)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(phrases), pa.string()), phrases, pa.array(counts, pa.int64())],
                        names=["lang", "phrase", "a"])

    return (texts.mapInArrow(count, "lang string, phrase string, a long")
            .groupBy("lang", "phrase").agg(F.sum("a").alias("a")))


def score(a: Column, left: Column, right: Column) -> Column:
    """floor(SCALE * a * a / (l * r)), exact for counts up to 10**15."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * a * a, left * right)


def part(first: int, last: int) -> Column:
    """Words ``first`` to ``last`` of a phrase, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def with_count(rows: DataFrame, name: str, words: Column, counts: DataFrame) -> DataFrame:
    """Add the count of a part of each phrase."""
    found = counts.select("lang", F.col("phrase").alias("_part"), F.col("a").alias(name))
    return rows.withColumn("_part", words).join(found, ["lang", "_part"]).drop("_part")


def scored_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    both = with_count(with_count(pairs, "l", part(1, 1), words), "r", part(2, 2), words)
    return both.withColumn("score", score(F.col("a"), F.col("l"), F.col("r")))


def scored_triples(triples: DataFrame, pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Triples with the parts and score of their weakest cut, the first on ties."""
    rows = triples
    for name, words_of, counts in (("l1", part(1, 1), words), ("r1", part(2, 3), pairs),
                                   ("l2", part(1, 2), pairs), ("r2", part(3, 3), words)):
        rows = with_count(rows, name, words_of, counts)
    cuts = [F.struct(score(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"),
                     F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    return rows.withColumn("cut", F.least(*cuts)).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def best_rows(rows: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows of every language with their ``rank``. Each
    share of a language is ranked by itself first, so no task gets it whole."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    for keys in (["lang", share], ["lang"]):
        rows = (rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
                .where(F.col("rank") <= count))
    return rows


def collocations(df: DataFrame, top: int = TOP, least_count: int = LEAST_COUNT, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two and three words of every language.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words in
    the language) and ``score``, by score, then count, then phrase.
    """
    spark = df.sparkSession
    ship_package(spark)
    texts = df.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                      F.col(text_col).alias("text")).where("text is not null")
    with frugal(spark):
        words = stage(phrase_counts(texts, 1), "words")
        totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
        words = words.where(F.col("a") >= least_count)
        usual = marked(words)
        found = phrase_counts(texts, 2, usual, usual, both=True).where(F.col("a") >= least_count)
        pairs = stage(scored_pairs(found, words), "pairs")
        langs = {lang: 0 for lang, in pairs.select("lang").distinct().collect()}
        settled, reach = [], top
        while langs:
            reach *= REACH
            # The score at the reach, or 0 where all prefixes are within it.
            last = best_rows(pairs.where(F.col("lang").isin(*langs)), reach).where(F.col("rank") == reach)
            langs = dict.fromkeys(langs, 0) | dict(last.select("lang", "score").collect())
            limits = spark.createDataFrame(list(langs.items()), "lang string, least long")
            survivors = stage(survivors_above(texts, words, pairs, limits, least_count), "survivors")
            counts = dict(survivors.groupBy("lang").count().collect())
            done = [lang for lang, least in langs.items() if counts.get(lang, 0) >= top or not least]
            settled.append(survivors.where(F.col("lang").isin(*done)))
            langs = {lang: 0 for lang in langs if lang not in done}
    if not settled:
        settled = [pairs]
    every = settled[0]
    for more in settled[1:]:
        every = every.union(more)
    return best_rows(every, top).join(F.broadcast(totals), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def survivors_above(texts: DataFrame, words: DataFrame, pairs: DataFrame, limits: DataFrame,
                    least_count: int) -> DataFrame:
    """All phrases that survive and score at least their language's limit.

    ``limits`` has one row per language still open.
    """
    limits = F.broadcast(limits)
    own = pairs.join(limits, "lang")
    bound = score(F.col("a"), F.col("l"), F.col("a"))
    top_pairs = own.where(F.col("score") >= F.col("least"))
    found = phrase_counts(texts.join(limits, "lang", "left_semi"), 3, marked(own.where(bound >= F.col("least"))),
                          marked(top_pairs)).where(F.col("a") >= least_count)
    triples = stage(found, "triples")
    longer = (triples.withColumn("phrase", F.explode(F.array(part(1, 2), part(2, 3))))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = top_pairs.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED_PERCENT * F.col("a")))
    columns = ["lang", "phrase", "a", "l", "r", "score"]
    best = scored_triples(triples, pairs, words).join(limits, "lang").where(F.col("score") >= F.col("least"))
    return kept.select(columns).union(best.select(columns))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language of the documents."""
    return collocations(documents(spark, data_dir))
