"""Nearest neighbours among rows with a lower value.

Every row gets the closest rows of its group, by Euclidean distance, whose
value is strictly lower than its own. Groups may be of any size: they are cut
into blocks of rows that lie close together, and the distance between the
boxes around two blocks tells which pairs of blocks can hold a neighbour. The
result is exact.
"""

from __future__ import annotations

from functools import reduce
from itertools import cycle, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutlake.session import lookup_side, materialize

BLOCK_ROWS = 2048
# Columns at whose medians a large block is cut at once.
CUTS = 3
# Blocks whose rows search another block in one task.
CROWD_BLOCKS = 64
# Distances equal to this many decimals count as ties.
DECIMALS = 9
TOLERANCE = 10.0 ** -DECIMALS
CHUNK_CELLS = 2_000_000


def in_blocks(points: DataFrame, group: list[str], columns: list[str], limit: int) -> DataFrame:
    """Add the column ``block``: parts of a group with at most ``limit`` rows.

    A block that is too large is halved at the medians of three columns, then
    of the next three, so that blocks are short in every direction. Where the
    median is the lowest value, rows with that value come apart from the rest;
    rows that differ anywhere are separated in the end.
    """
    keys = [*group, "block"]
    points = materialize(points.withColumn("block", F.lit("")))
    turns = cycle(columns)
    while True:
        cuts = list(dict.fromkeys(islice(turns, CUTS)))
        middle = [F.struct(F.percentile_approx(c, 0.5, 1000).alias("at"), F.min(c).alias("low")).alias(f"cut_{c}")
                  for c in cuts]
        large = lookup_side(points.groupBy(*keys).agg(F.count("*").alias("n"), *middle).where(F.col("n") > limit).drop("n"))
        if large.isEmpty():
            return points
        above = [F.when(F.col(f"cut_{c}.at") > F.col(f"cut_{c}.low"), F.col(c) >= F.col(f"cut_{c}.at"))
                 .otherwise(F.col(c) > F.col(f"cut_{c}.at")).cast("int").cast("string") for c in cuts]
        points = materialize(points.join(large, keys, "left").withColumn(
            "block", F.concat("block", *[F.coalesce(side, F.lit("")) for side in above])).drop(*[f"cut_{c}" for c in cuts]))


def _length(parts) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [p * p for p in parts]))


def _block_pairs(points: DataFrame, group: list[str], columns: list[str], value: str) -> DataFrame:
    """Blocks ``a`` and ``b`` of one group where b holds lower values than a's
    highest, with the least and the greatest distance between their rows."""
    sides = [value, *columns]
    boxes = materialize(points.groupBy(*group, "block").agg(
        F.count("*").alias("n"), *[f(c).alias(f"{end}_{c}") for c in sides for end, f in (("low", F.min), ("high", F.max))]))
    named = lambda side: boxes.select(*group, *[F.col(c).alias(f"{side}_{c}") for c in boxes.columns if c not in group])
    gap = [F.greatest(F.lit(0.0), F.col(f"b_low_{c}") - F.col(f"a_high_{c}"), F.col(f"a_low_{c}") - F.col(f"b_high_{c}"))
           for c in columns]
    reach = [F.greatest(F.col(f"b_high_{c}") - F.col(f"a_low_{c}"), F.col(f"a_high_{c}") - F.col(f"b_low_{c}"))
             for c in columns]
    return named("a").join(named("b"), group).where(F.col(f"b_low_{value}") < F.col(f"a_high_{value}")).select(
        *group, F.col("a_block").alias("a"), F.col("b_block").alias("b"), F.col("b_n").alias("n"),
        (F.col(f"b_high_{value}") < F.col(f"a_low_{value}")).alias("all_lower"),
        *[f"b_{end}_{c}" for c in sides for end in ("low", "high")], _length(gap).alias("gap"), _length(reach).alias("reach"))


def _nearest(columns: list[str], value: str, k: int):
    """Function over the rows that search a block and the rows of that block."""
    def search(seekers: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.explode("names").sort_values("names", kind="stable")
        names, costs = rows["names"].to_numpy(), rows[value].to_numpy(dtype=float)
        at = rows[columns].to_numpy(dtype=float)
        squares = (at ** 2).sum(axis=1)
        found = [pd.DataFrame({"id": [], "name": pd.Series(dtype=object), "distance": [], "tied": [], "other_value": []})]
        step = max(1, CHUNK_CELLS // max(1, len(rows)))
        for first in range(0, len(seekers) if len(rows) else 0, step):
            some = seekers.iloc[first:first + step]
            own, bound = some[columns].to_numpy(dtype=float), some["bound"].to_numpy(dtype=float)
            lower = costs < some[value].to_numpy(dtype=float)[:, None]
            # Squared distances from one matrix product are good to about 15
            # digits of the squares: enough to tell which pairs to measure.
            own_squares = (own ** 2).sum(axis=1)
            rough = own_squares[:, None] + squares - 2 * (own @ at.T)
            slack = 1e-12 * (1 + own_squares + squares.max())
            limit = (bound + TOLERANCE) ** 2
            free = np.flatnonzero(np.isinf(bound))
            if len(free) and len(rows) > k:
                nearest = np.partition(np.where(lower[free], rough[free], np.inf), k - 1, axis=1)[:, k - 1]
                limit[free] = (np.sqrt(np.maximum(nearest + slack[free], 0)) + TOLERANCE) ** 2
            i, j = np.nonzero(lower & (rough <= (limit + slack)[:, None]))
            far = np.sqrt(sum((own[i, c] - at[j, c]) ** 2 for c in range(len(columns))))
            tied = np.round(far, DECIMALS)
            # Columns are in the order of names, which settles ties.
            order = np.lexsort((j, tied, i))
            order = order[tied[order] <= bound[i[order]]]
            i, j, far, tied = i[order], j[order], far[order], tied[order]
            best = np.arange(len(i)) - np.searchsorted(i, i) < k
            i, j = i[best], j[best]
            found.append(pd.DataFrame({"id": some["id"].to_numpy()[i], "name": names[j], "distance": far[best],
                                       "tied": tied[best], "other_value": costs[j]}))
        return pd.concat(found[1:] or found)
    return search


def nearest_lower(rows: DataFrame, group: list[str], columns: list[str], value: str, name: str,
                  k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest rows with a lower ``value`` for each row, all if fewer.

    Returns the group, ``name``, ``other`` (the neighbour's name), ``place``
    from 1, ``distance`` and ``other_value``. Ties go to the smaller name.
    Rows lacking a value or a coordinate take no part. Rows alike in all
    coordinates and the value are searched for once, and as neighbours only
    the first ``k`` names among them can count.
    """
    point = [*group, *columns, value]
    rows = materialize(rows.select(*point, name).na.drop())
    first = Window.partitionBy(*point).orderBy(name)
    points = (rows.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k)
              .groupBy(*point).agg(F.collect_list(name).alias("names")).withColumn("id", F.monotonically_increasing_id()))
    points = in_blocks(points, group, [value, *columns], block_rows)
    pairs = materialize(_block_pairs(points, group, columns, value))

    search, schema = _nearest(columns, value, k), "id long, name string, distance double, tied double, other_value double"
    # Neighbouring blocks search together, so that a block is sent to few places.
    crowd = F.floor(F.row_number().over(Window.partitionBy(*group).orderBy("a")) / CROWD_BLOCKS).alias("crowd")
    crowds = lookup_side(pairs.select(*group, "a").distinct().select("*", crowd))
    seekers = points.withColumnRenamed("block", "a").drop("names").join(crowds, [*group, "a"])
    candidates = points.select(*group, F.col("block").alias("b"), *columns, value, "names")
    place = [*group, "b", "crowd"]

    def visit(looks: DataFrame, open_looks: DataFrame) -> DataFrame:
        """Search the blocks b for the rows in ``open_looks``, which stem from the pairs of blocks in ``looks``."""
        wanted = candidates.join(looks.join(crowds, [*group, "a"]).select(*place).distinct(), [*group, "b"])
        # New column identities, since both sides stem from the same points.
        wanted = wanted.toDF(*wanted.columns)
        return open_looks.select("id", *place, *columns, value, "bound").groupBy(*place).cogroup(
            wanted.groupBy(*place)).applyInPandas(search, schema)

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy("tied", "name"))).where(
            F.col("place") <= k)

    # A first look into the own block and the closest one of only lower values
    # bounds how far the k-th neighbour can be.
    closest = pairs.where(F.col("all_lower") & (F.col("n") >= k)).groupBy(*group, "a").agg(F.min_by("b", "reach").alias("b"))
    looks = materialize(pairs.where("a = b").select(*group, "a", "b").union(closest.select(*group, "a", "b")))
    unbounded = F.lit(float("inf"))
    found = materialize(best(visit(looks, seekers.join(looks, [*group, "a"]).withColumn("bound", unbounded))))
    bound = found.where(F.col("place") == k).select("id", F.col("tied").alias("bound"))
    bounded = materialize(seekers.join(bound, "id", "left").withColumn("bound", F.coalesce("bound", unbounded)))
    widest = bounded.groupBy(*group, "a").agg(F.max("bound").alias("widest"))
    others = materialize(pairs.join(looks, [*group, "a", "b"], "left_anti").join(widest, [*group, "a"]).where(
        F.col("gap") <= F.col("widest") + TOLERANCE))
    if not others.isEmpty():
        gap = _length([F.greatest(F.lit(0.0), F.col(f"b_low_{c}") - F.col(c), F.col(c) - F.col(f"b_high_{c}")) for c in columns])
        open_looks = bounded.join(others, [*group, "a"]).where(
            (F.col(f"b_low_{value}") < F.col(value)) & (gap <= F.col("bound") + TOLERANCE))
        found = best(found.drop("place").unionByName(visit(others, open_looks)))
    return rows.join(points.select("id", *point), point).join(found.withColumnRenamed("name", "other"), "id").select(
        *group, name, value, "other", "place", "distance", "other_value")
