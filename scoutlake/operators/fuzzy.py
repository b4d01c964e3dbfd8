"""Best-match fuzzy join between two sets of names.

Scoring follows the widely used weighted ratio: the best of a plain
similarity ratio, a partial (substring-aligned) ratio and token-sorted and
token-set ratios, with the partial scores scaled down when the two lengths
differ a lot. The ratio is ``200 * LCS / (len a + len b)``, LCS being the
longest common subsequence; comparison is case-sensitive.

Both sides are reduced to distinct names and dealt into blocks of bounded
size. Every block of names meets every block of choices in a task of its own,
so each name gets its best choice of all, however weak, and neither side has
to fit on one machine. Only the best choice per name and block leaves a task.

Inside a task most pairs are never scored. Lengths, letter counts and shared
words give the highest score that a pair can reach, for whole blocks at once. A
name's choices are scored from the highest bound down until none left can win.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutlake.session import cpu_partitions, ship_package

BLOCK_NAMES = 128


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence (bit-parallel)."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    if total == 0:
        return 100.0
    return 200.0 * lcs_length(a, b) / total


def partial_ratio(a: str, b: str) -> float:
    """Best ratio of the shorter string against windows of the longer."""
    if not a or not b:
        return 0.0
    if len(a) > len(b):
        a, b = b, a
    best = _partial(a, b)
    if len(a) == len(b):
        best = max(best, _partial(b, a))
    return best


def _partial(short: str, long: str) -> float:
    ls, ll = len(short), len(long)
    best = 0.0
    for start in range(-(ls - 1), ll):
        lo, hi = max(start, 0), min(start + ls, ll)
        window = long[lo:hi]
        best = max(best, ratio(short, window))
        if best == 100.0:
            break
    return best


def _tokens(s: str) -> list[str]:
    return s.split()


def token_sort_ratio(a: str, b: str) -> float:
    return ratio(" ".join(sorted(_tokens(a))), " ".join(sorted(_tokens(b))))


def token_set_ratio(a: str, b: str) -> float:
    ta, tb = set(_tokens(a)), set(_tokens(b))
    if not ta or not tb:
        return 0.0
    inter, da, db = ta & tb, ta - tb, tb - ta
    if inter and (not da or not db):
        return 100.0
    sect = " ".join(sorted(inter))
    ab = " ".join(sorted(da))
    ba = " ".join(sorted(db))
    sect_ab = f"{sect} {ab}".strip()
    sect_ba = f"{sect} {ba}".strip()
    best = ratio(sect_ab, sect_ba)
    if sect:
        best = max(best, ratio(sect, sect_ab), ratio(sect, sect_ba))
    return best


def partial_token_ratio(a: str, b: str) -> float:
    """100 if the names share a word, else the partial ratio of their sorted
    words, with or without repeats."""
    words = sorted(_tokens(a)), sorted(_tokens(b))
    if not words[0] or not words[1]:
        return 0.0
    if set(words[0]) & set(words[1]):
        return 100.0
    return max(partial_ratio(*map(" ".join, words)),
               partial_ratio(*[" ".join(sorted(set(w))) for w in words]))


def weighted_ratio(a: str, b: str) -> float:
    """Weighted similarity in [0, 100]; 0 if either string is empty."""
    if not a or not b:
        return 0.0
    la, lb = len(a), len(b)
    len_ratio = max(la, lb) / min(la, lb)
    best = ratio(a, b)
    if len_ratio < 1.5:
        return max(best, max(token_sort_ratio(a, b), token_set_ratio(a, b)) * 0.95)
    scale = 0.9 if len_ratio <= 8.0 else 0.6
    best = max(best, partial_ratio(a, b) * scale)
    return max(best, partial_token_ratio(a, b) * 0.95 * scale)


def _counts(texts, parts) -> np.ndarray:
    """How often each of ``parts`` occurs in each text."""
    place = {part: i for i, part in enumerate(parts)}
    table = np.zeros((len(texts), len(place)), np.int32)
    for row, text in enumerate(texts):
        for part, count in Counter(text).items():
            if part in place:
                table[row, place[part]] = count
    return table


def highest_scores(names: list[str], choices: list[str]) -> np.ndarray:
    """An upper bound of :func:`weighted_ratio` for every pair.

    A common subsequence has no more letters than two texts share. Comparing
    words may also use them sorted and without repeats, so the bound takes the
    best of these forms; words in common can lift a word score to 100.
    """
    whole, part = [], []
    for form in (str, lambda t: " ".join(_tokens(t)), lambda t: " ".join(set(_tokens(t)))):
        a, b = [form(n) for n in names], [form(c) for c in choices]
        letters = sorted(set("".join(a)) & set("".join(b)))
        common = np.zeros((len(a), len(b)))
        for left, right in zip(_counts(a, letters).T, _counts(b, letters).T):
            common += np.minimum.outer(left, right)
        la, lb = np.array([len(t) for t in a]), np.array([len(t) for t in b])
        whole.append(200 * common / np.maximum(np.add.outer(la, lb), 1))
        part.append(200 * common / np.maximum(np.minimum.outer(la, lb) + common, 1))
    words = [[set(_tokens(t)) for t in side] for side in (names, choices)]
    both = sorted(set().union(*words[0]) & set().union(*words[1]))
    shared = _counts(words[0], both) @ _counts(words[1], both).T > 0
    la, lb = (np.array([max(len(t), 1) for t in side]) for side in (names, choices))
    apart = np.maximum.outer(la, lb) / np.minimum.outer(la, lb)
    scale = np.where(apart <= 8.0, 0.9, 0.6)
    alike = np.maximum(whole[0], 0.95 * np.where(shared, 100, np.maximum(whole[1], whole[2])))
    unlike = np.maximum(whole[0], scale * np.maximum(
        part[0], 0.95 * np.where(shared, 100, np.maximum(part[1], part[2]))))
    return np.where(apart < 1.5, alike, unlike)


def closest(names: list[str], choices: list[str]) -> tuple[list[tuple[str, float, str]], int]:
    """The best of ``choices`` for every name, with its score negated, and how
    many pairs were scored for it."""
    found, scored = [], 0
    if choices:
        for name, bounds in zip(names, highest_scores(names, choices)):
            best = (math.inf, "")
            for i in np.argsort(-bounds, kind="stable"):
                # Scores are rounded, and equal ones compete by choice.
                if bounds[i] + 2e-6 < -best[0]:
                    break
                best = min(best, (-round(weighted_ratio(name, choices[i]), 6), choices[i]))
                scored += 1
            found.append((name, *best))
    return found, scored


def _closest(names: pd.DataFrame, choices: pd.DataFrame) -> pd.DataFrame:
    found, _ = closest(names["name"].tolist(), choices["choice"].tolist())
    return pd.DataFrame(found, columns=["name", "neg", "choice"])


def best_matches(names: DataFrame, name_col: str, choices: DataFrame, choice_col: str,
                 threshold: float = 85.0) -> DataFrame:
    """For each distinct name: its best choice, the score to six decimals, and
    ``matched`` = the choice when the score is strictly above ``threshold``,
    else the name.

    Ties between equally good choices go to the smallest choice in code
    point order. Without any choices, names keep themselves with score 0.
    """
    spark = names.sparkSession
    ship_package(spark)
    left = names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    right = choices.select(F.col(choice_col).alias("choice")).where(F.col("choice").isNotNull()).distinct()
    rows, columns = (max(1, math.ceil(side.count() / BLOCK_NAMES)) for side in (left, right))

    def own(col: str, blocks: int):
        return F.pmod(F.xxhash64(col), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    # Few bytes but costly to score: a fixed number of partitions keeps
    # adaptive coalescing from packing the blocks into one Python worker.
    parts = cpu_partitions(spark)
    asked = left.withColumn("i", own("name", rows)).withColumn("j", every(columns)).repartition(parts, "i", "j")
    offered = right.withColumn("j", own("choice", columns)).withColumn("i", every(rows)).repartition(parts, "i", "j")
    best = (asked.groupBy("i", "j").cogroup(offered.groupBy("i", "j"))
            .applyInPandas(_closest, "name string, neg double, choice string")
            .groupBy("name").agg(F.min(F.struct("neg", "choice")).alias("b"))
            .select("name", F.col("b.choice").alias("best_choice"), (-F.col("b.neg")).alias("score")))
    out = left.join(best, "name", "left").select(
        "name", "best_choice", F.coalesce("score", F.lit(0.0)).alias("score"))
    return out.withColumn("matched", F.when(F.col("score") > threshold, F.col("best_choice"))
                          .otherwise(F.col("name")))
