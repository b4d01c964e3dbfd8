"""Column-set helpers for wide, schema-on-read tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def move_first(df: DataFrame, column: str) -> DataFrame:
    """Put ``column`` first when the table has it; otherwise unchanged."""
    if column not in df.columns:
        return df
    return df.select(column, *[c for c in df.columns if c != column])


def drop_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop whichever of the columns exist."""
    present = [c for c in columns if c in df.columns]
    return df.drop(*present) if present else df


def drop_overlap(df: DataFrame, base: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop the non-key columns that ``base`` already has, before a merge."""
    keys = set(keys)
    return drop_present(df, [c for c in df.columns if c in base.columns and c not in keys])


def view_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a published view or catalog table whole, e.g. the per-role
    analysis views registered by ``plans.analysis.publish_role_views``."""
    return spark.table(name)


def row_fingerprint(df: DataFrame) -> Column:
    """A 96-bit fingerprint of the whole row: two independent hashes over
    every column and its null flag, so a null never hashes like a shift of
    the columns. Used to drop exact repeats with a narrow shuffle."""
    parts = [F.col(c) for c in df.columns] + [F.col(c).isNull() for c in df.columns]
    return F.struct(F.xxhash64(*parts).alias("h64"), F.hash(*parts).alias("h32"))


def distinct_rows(df: DataFrame, keep: Iterable[str]) -> DataFrame:
    """Exact repeats of whole rows counted once, keeping only ``keep``.

    Instead of shuffling every column to compare whole rows, each row
    carries its fingerprint and only the kept columns travel. Two different
    rows are merged only if they agree on every kept column and collide on
    both hashes (about 2^-96 per pair).
    """
    keep = list(keep)
    return (df.select(*keep, row_fingerprint(df).alias("__row")).distinct()
            .drop("__row"))
