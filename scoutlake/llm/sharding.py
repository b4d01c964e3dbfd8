"""Shards of bounded size by extendible hashing.

A directory indexed by leading hash bits starts with one shard. Only shards
over the byte limit split on one more bit, so small and large regions of the
hash space end up at different depths. The leading 40 bits come from the
document's id. The last 24 come from the row itself, so that rows that share
an id, however many, can still part.

Null texts count no bytes. A single document over the limit gets a shard of
its own.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutlake.llm.common import documents, free_name, stage

SHARD_BYTES = 16 * 1024 * 1024
KEY_BITS = 40
# Bits by which one pass over the undecided rows looks ahead, beyond those
# that the total size calls for.
SPARE_BITS = 6


def _prefix(bits: str, depth: str) -> str:
    return f"CASE WHEN {depth} = 0 THEN 0L ELSE shiftrightunsigned({bits}, CAST(64 - {depth} AS INT)) END"


def extendible_shards(df: DataFrame, limit: int = SHARD_BYTES, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Shard of every row: the id column, ``n_bytes``, ``shard`` (its hash
    prefix in binary digits) and ``shard_bytes``."""
    key = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - KEY_BITS)
    row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), KEY_BITS)
    rows = stage(df.select(F.col(id_col).alias("id"), (F.shiftleft(key, 64 - KEY_BITS) + row).alias("bits"),
                           F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")), "shard-rows")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth, done, left = 0, None, rows
    while True:
        ahead = min(64, depth + max(1, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
        cells = left.groupBy(F.expr(_prefix("bits", str(ahead))).alias("cell")).agg(
            F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
        # Size of every prefix above the cells, then the shortest that fits.
        above = cells.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(ahead)))).withColumn(
            "prefix", F.expr(f"CASE WHEN depth = 0 THEN 0L ELSE shiftrightunsigned(cell, CAST({ahead} - depth AS INT)) END"
                             if ahead < 64 else _prefix("cell", "depth")))
        sizes = above.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
        fits = sizes.where((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("depth") == 64))
        chosen = above.join(fits, ["depth", "prefix"]).groupBy("cell").agg(
            F.min(F.struct("depth", "prefix", "shard_bytes")).alias("s")).select("cell", "s.*")
        chosen = stage(chosen, "shard-directory")
        placed = left.withColumn("cell", F.expr(_prefix("bits", str(ahead))))
        found = placed.join(chosen, "cell").select(
            "id", "n_bytes", F.when(F.col("depth") == 0, "").otherwise(
                F.expr("lpad(bin(prefix), CAST(depth AS INT), '0')")).alias("shard"), "shard_bytes")
        done = found if done is None else done.union(found)
        rest = stage(placed.join(chosen, "cell", "left_anti").select("id", "bits", "n_bytes"), "shard-rows")
        if rest.isEmpty():
            return done.withColumnRenamed("id", id_col)
        left, depth, total = rest, ahead, limit


def write_shards(df: DataFrame, path: str, limit: int = SHARD_BYTES, text_col: str = "text") -> None:
    """Write ``df`` with one folder per shard, named by its bits. Rows are dealt
    one by one, so that those of one id can't make a shard too large. ``df`` must
    not have a column ``shard``."""
    row, shard = free_name(df, "row"), "shard"
    rows = stage(df.withColumn(row, F.monotonically_increasing_id()), "rows-to-shard")
    found = extendible_shards(rows, limit, row, text_col).select(row, F.concat(F.lit("bits-"), shard).alias(shard))
    rows.join(found, row).drop(row).repartition(shard).write.partitionBy(shard).parquet(path)


def document_shards(spark, data_dir: str) -> DataFrame:
    """Shard of every document."""
    return extendible_shards(documents(spark, data_dir))
