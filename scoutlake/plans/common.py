"""Shared plumbing for the jobs: lazy access to the raw sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.sources.schemas import STAT_TABLES
from scoutlake.sources.tables import read_source, read_stat_tables


class Sources:
    """The raw tables of one data folder, read on first use.

    Reading only builds a plan; columns a job does not use are pruned at the
    Parquet scan.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}
        self._absent: list[str] | None = None

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def players(self) -> DataFrame:
        return self.table("players")

    @property
    def clubs(self) -> DataFrame:
        return self.table("clubs")

    @property
    def competitions(self) -> DataFrame:
        return self.table("competitions")

    @property
    def valuations(self) -> DataFrame:
        return self.table("player_valuations")

    def stats(self, names=STAT_TABLES) -> dict[str, DataFrame]:
        """The stat tables that exist, in the given order; absent ones are
        recorded in ``absent``."""
        found, absent = read_stat_tables(self.spark, self.data_dir, names)
        self._absent = absent
        self._cache.update(found)
        return found

    @property
    def absent(self) -> list[str]:
        if self._absent is None:
            self.stats()
        return list(self._absent or [])


def union_all(frames) -> DataFrame:
    frames = list(frames)
    return reduce(lambda a, b: a.unionByName(b), frames)


def tagged_union(tables: dict[str, DataFrame], columns, tag: str = "table_name") -> DataFrame:
    """Union of the same columns of several tables, each row tagged."""
    return union_all(df.select(F.lit(name).alias(tag), *columns) for name, df in tables.items())
