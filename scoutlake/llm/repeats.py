"""Passages that repeat anywhere in a corpus, removed byte by byte.

A byte goes if a string of ``length`` bytes that covers it also starts at
another place of the corpus, in the same text or another. The strings are the
leading parts of suffixes, and equal ones meet in a suffix array:

1. Sampled splitters deal the suffixes to buckets by their leading tokens. A
   token is the 64-bit hash of a stretch of bytes, so a suffix travels as two
   numbers instead of a text. Ties are dealt on by position: a passage with a
   billion copies fills many buckets.
2. Every bucket sorts its suffixes by multikey quicksort and compares
   neighbours.
3. The outermost suffixes of the buckets are compared across the borders.

A corpus has as many suffixes as bytes, so most are settled in groups first.
The bytes themselves choose anchors, at least one near the start of every
string, and equal strings choose the same place. The suffixes sorted first are
those at anchors. Their first token is what all strings of an anchor share to
its right, their second token all the bytes of these strings. If both are found
elsewhere, all strings of the anchor repeat; if the first is found nowhere
else, none does. Only where the ways part behind a common first token are the
suffixes of all places sorted, in the same manner.

Results are exact but for two strings whose 128 bits of tokens agree by chance.
Null and short texts have no repeats. Texts of any length are cut into pieces
that overlap, so memory does not grow with them.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlake.llm.common import documents, frugal, stage
from scoutlake.session import ship_package

LENGTH = 200
# Bytes of text held as arrays at a time.
PIECE_BYTES = 1_000_000
SUFFIXES_PER_BUCKET = 1_000_000
# Odd multipliers of the hashes: mixing of eight bytes, and the base of the
# polynomial over them.
MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
BASE = 0xA0761D6478BD642F
GRAM = 8

TEXT = ["text_hash", "text_bytes"]
SUFFIX = f"{TEXT[0]} long, {TEXT[1]} int, start int, stop int, first long, second long"


@lru_cache(maxsize=2)
def powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Stretch:
    """Bytes whose parts can be hashed in constant time."""

    def __init__(self, data: bytes):
        count = len(data) - GRAM + 1
        grams = np.empty(count, np.uint64)
        for shift in range(min(GRAM, count)):
            part = grams[shift::GRAM]
            part[:] = np.frombuffer(data, "<u8", len(part), shift)
        grams *= MIX[0]
        grams ^= grams >> np.uint64(32)
        grams *= MIX[1]
        self.grams = grams
        # Same arrays for all stretches of about one size.
        size = 1 << count.bit_length()
        self.inverse = powers(pow(BASE, -1, 1 << 64), size)
        self.sums = np.zeros(count + 1, np.uint64)
        np.cumsum(grams * powers(BASE, size)[:count], out=self.sums[1:])

    def token(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``start`` to before ``stop``."""
        return ((self.sums[stop - GRAM + 1] - self.sums[start]) * self.inverse[start]).view(np.int64)

    def anchors(self, width: int) -> np.ndarray:
        """For every place, the one among it and the next ``width`` - 1 whose
        eight bytes hash lowest; the leftmost of equal ones."""
        place = np.arange(len(self.grams), dtype=np.uint64)
        least = (self.grams >> np.uint64(33) << np.uint64(32) | place).view(np.int64)
        reach = 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        return least & 0xFFFFFFFF


def pieces(texts: list[bytes], length: int):
    """Join texts to stretches of about PIECE_BYTES, and cut long texts so that
    every string of ``length`` bytes lies whole in one piece.

    Yields for each stretch its bytes, and for each piece the text's number, its
    offset there and in the stretch, and how many strings start in it.
    """
    parts, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, PIECE_BYTES):
            part = text[offset:offset + PIECE_BYTES + length - 1]
            parts.append((part, number, offset, size, len(part) - length + 1))
            size += len(part)
            if size >= PIECE_BYTES:
                yield b"".join(p[0] for p in parts), *np.array([p[1:] for p in parts]).T
                parts, size = [], 0
    if parts:
        yield b"".join(p[0] for p in parts), *np.array([p[1:] for p in parts]).T


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def batch_of(batch: pa.RecordBatch, row: np.ndarray, **columns) -> pa.RecordBatch:
    """Suffixes of the texts in the rows ``row`` of ``batch``."""
    row = pa.array(row)
    names = [f.split()[0] for f in SUFFIX.split(", ")]
    values = {name: batch.column(name).take(row) for name in TEXT}
    values |= {n: pa.array(v, pa.int32() if n in ("start", "stop") else pa.int64()) for n, v in columns.items()}
    return pa.RecordBatch.from_arrays([values[n] for n in names], names=names)


def anchor_suffixes(length: int):
    """Arrow function from texts to one suffix per anchor. ``start`` and
    ``stop`` are the first and last place whose string has this anchor."""
    width = length // 3

    def suffixes(batches):
        for batch in batches:
            texts = [t.encode() for t in batch.column("text").to_pylist()]
            for data, text, offset, begin, count in pieces(texts, length):
                stretch = Stretch(data)
                place = ranges(begin, count)
                anchor = stretch.anchors(width)[place]
                piece = np.repeat(np.arange(len(text)), count)
                new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1])])
                last = np.r_[new[1:], len(place)] - 1
                low, high, anchor, piece = place[new], place[last], anchor[new], piece[new]
                shift = offset[piece] - begin[piece]
                yield batch_of(batch, text[piece], start=low + shift, stop=high + shift,
                               first=stretch.token(anchor, anchor + length - width + 1),
                               second=stretch.token(low, high + length))
    return suffixes


def place_suffixes(length: int):
    """Arrow function from texts with ``places`` (ranges of starts) to one
    suffix per place, with the two halves of its string as tokens."""
    half = length // 2

    def suffixes(batches):
        for batch in batches:
            texts = [t.encode() for t in batch.column("text").to_pylist()]
            wanted = batch.column("places").to_pylist()
            for data, text, offset, begin, count in pieces(texts, length):
                stretch = Stretch(data)
                cut = [(max(p["start"], o), min(p["stop"] + 1, o + n), i)
                       for i, (t, o, n) in enumerate(zip(text.tolist(), offset.tolist(), count.tolist()))
                       for p in wanted[t] if p["start"] < o + n and p["stop"] >= o]
                if not cut:
                    continue
                low, high, piece = np.array(cut).T
                start, piece = ranges(low, high - low), np.repeat(piece, high - low)
                place = start - offset[piece] + begin[piece]
                yield batch_of(batch, text[piece], start=start, stop=start,
                               first=stretch.token(place, place + half),
                               second=stretch.token(place + half, place + length))
    return suffixes


def multikey_quicksort(keys: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several keys. All rows are sorted by the first key, and
    only runs of ties go on to the next."""
    order = np.argsort(keys[0], kind="quicksort")
    tied = np.ones(max(len(order) - 1, 0), bool)
    for done, key in zip(keys, keys[1:]):
        tied &= done[order[1:]] == done[order[:-1]]
        open_ = np.flatnonzero(np.r_[tied, False] | np.r_[False, tied])
        run = np.cumsum(np.r_[True, ~tied])[open_]
        rows = order[open_]
        by_key = np.argsort(key[rows], kind="quicksort")
        order[open_] = rows[by_key[np.argsort(run[by_key], kind="stable")]]
    return order


def compare_bucket(batches):
    """Sort a bucket and compare neighbours.

    Keeps suffixes that a neighbour equals in both tokens (``repeated``) or in
    the first only (``parted``), and the outermost two (``border``), whose other
    neighbours lie in other buckets. Only these still need their tokens.
    """
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    bucket = pa.Table.from_batches(batches).combine_chunks()
    first, second = (bucket[c].to_numpy() for c in ("first", "second"))
    order = multikey_quicksort([first, second])
    first, second = first[order], second[order]
    near = first[1:] == first[:-1]
    equal = near & (second[1:] == second[:-1])
    repeated, parted = (np.r_[False, x] | np.r_[x, False] for x in (equal, near & ~equal))
    border = np.zeros(len(order), bool)
    border[[0, -1]] = True
    keep = np.flatnonzero(repeated | parted | border)
    found = bucket.select([*TEXT, "start", "stop"]).take(pa.array(order[keep]))
    for name, token in (("first", first), ("second", second)):
        found = found.append_column(name, pa.array(token[keep], mask=~border[keep]))
    for name, flag in (("repeated", repeated), ("parted", parted), ("border", border)):
        found = found.append_column(name, pa.array(flag[keep]))
    yield from found.to_batches(max_chunksize=100_000)


def compared(suffixes: DataFrame, count: int, purpose: str) -> DataFrame:
    """Suffixes whose tokens, or at least the first, are found elsewhere too.

    ``count`` is about the number of suffixes and sets that of the buckets.
    Border suffixes with equal tokens are neighbours or have only equal ones
    between them, so grouping them by token compares them across the borders.
    """
    buckets = max(suffixes.sparkSession.sparkContext.defaultParallelism, math.ceil(count / SUFFIXES_PER_BUCKET))
    dealt = suffixes.repartitionByRange(buckets, "first", "second", "text_hash", "start")
    flags = "repeated boolean, parted boolean, border boolean"
    found = stage(dealt.mapInArrow(compare_bucket, f"{SUFFIX}, {flags}"), purpose)
    same_first = Window.partitionBy("first")
    outer = (found.where("border")
             .withColumn("repeated", F.col("repeated") | (F.count("*").over(
                 Window.partitionBy("first", "second")) > 1))
             .withColumn("parted", F.col("parted") | (
                 F.min("second").over(same_first) != F.max("second").over(same_first))))
    return found.where("not border").union(outer).where("repeated or parted")


def repeated_strings(texts: DataFrame, length: int) -> DataFrame:
    """Ranges of places (``start`` to ``stop``) whose strings of ``length``
    bytes repeat; one row per range and text, named by TEXT."""
    size = texts.agg(F.sum(F.col("text_bytes").cast("long"))).first()[0] or 0
    anchors = compared(texts.mapInArrow(anchor_suffixes(length), SUFFIX), 6 * size // length, "anchors")
    places = anchors.where("parted").select(*TEXT, "start", "stop").distinct()
    count = places.agg(F.sum(F.expr("stop - start + 1"))).first()[0] or 0
    # Copies of a text repeat anyway: one of them stands for all.
    chosen = (texts.dropDuplicates(TEXT)
              .join(places.groupBy(*TEXT).agg(F.collect_list(F.struct("start", "stop")).alias("places")), TEXT))
    rest = compared(chosen.mapInArrow(place_suffixes(length), SUFFIX), count, "places")
    both = anchors.where("repeated").union(rest.where("repeated"))
    return both.select(*TEXT, "start", "stop").distinct()


def merged_spans(row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans that cover the same bytes of each row as the given ones, without
    overlap and in order."""
    order = np.lexsort((start, row))
    row, start, stop = row[order], start[order], stop[order]
    # Rows lie far apart on one common scale.
    shift = row << 32
    reach = np.maximum.accumulate(stop + shift)
    new = np.flatnonzero(np.r_[True, (start + shift)[1:] > reach[:-1]]) if len(row) else order
    return row[new], start[new], (reach - shift)[np.r_[new[1:], len(row)] - 1] if len(row) else stop


def cut_out(length: int):
    """Arrow function from texts with ``places`` to the bytes that stay and
    the spans that go."""
    def cut(batches):
        for batch in batches:
            places = batch.column("places")
            flat = places.flatten()
            counts = places.value_lengths().fill_null(0).to_numpy()
            row, start, stop = merged_spans(
                np.repeat(np.arange(len(places)), counts), flat.field("start").to_numpy().astype(np.int64),
                flat.field("stop").to_numpy().astype(np.int64) + length)
            ends = np.searchsorted(row, np.arange(len(places) + 1))
            spans = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(start, pa.int32()), pa.array(stop, pa.int32())], names=["start", "stop"]))
            kept = []
            for text, low, high in zip(batch.column("text"), ends, ends[1:]):
                data = (text.as_py() or "").encode()
                edges = [0, *np.ravel([start[low:high], stop[low:high]], "F").tolist(), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), spans, pa.array(kept, pa.binary())],
                                             names=["id", "spans", "kept"])
    return cut


def remove_repeats(df: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every string of ``length`` bytes that also starts elsewhere.

    Returns one row per row of ``df``: the id column, ``spans`` (byte offsets of
    the runs removed, ends exclusive) and ``kept`` (the other bytes, joined).
    ``length`` must be 32 or more. Rows may share ids and texts.
    """
    if length < 4 * GRAM:
        raise ValueError(f"length must be {4 * GRAM} or more")
    ship_package(df.sparkSession)
    text = F.col("text")
    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        F.xxhash64(text).alias("text_hash"), F.coalesce(F.octet_length(text), F.lit(0)).alias("text_bytes"), "id", "text")
    with frugal(df.sparkSession):
        found = repeated_strings(docs.where(F.col("text_bytes") >= length).drop("id"), length)
        found = stage(found.groupBy(*TEXT).agg(F.collect_list(F.struct("start", "stop")).alias("places")), "repeats")
    kind = df.schema[id_col].dataType.simpleString()
    return (docs.join(found, TEXT, "left").select("id", "text", "places")
            .mapInArrow(cut_out(length), f"id {kind}, spans array<struct<start:int,stop:int>>, kept binary")
            .withColumnRenamed("id", id_col))


def repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document, how many of them repeat elsewhere in strings of
    200, in how many runs, and a digest of the rest."""
    found = remove_repeats(documents(spark, data_dir))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select("doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
                        removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
