"""Linking the players of the stat tables to the player register.

The two sources spell names differently, and several players share a name.
Names are therefore compared without accents, case and extra spaces, and a
birth year, where both sides have one, tells namesakes apart.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.functions import full_name, valid_date
from scoutlake.plans.common import Sources, union_all
from scoutlake.session import ship_package


def plain_name(name: str | None) -> str | None:
    """The name without accents, case and extra white space. Letters that are
    not a base letter with a mark, such as ø, stay."""
    if name is None:
        return None
    parts = unicodedata.normalize("NFD", name)
    bare = "".join(c for c in parts if not unicodedata.combining(c))
    return " ".join(bare.casefold().split())


def plain_names(names: Column) -> Column:
    """``plain_name`` for a column; Spark has no function for decomposition."""
    @F.pandas_udf("string")
    def plain(values: pd.Series) -> pd.Series:
        return values.map(plain_name, na_action="ignore")
    return plain(names)


def link(people: DataFrame, players: DataFrame) -> DataFrame:
    """Link distinct (player, born) rows to register players of equal name
    whose birth year, if known, does not contradict ``born``.

    Returns ``player``, ``born``, ``player_id`` (for a single candidate),
    ``status`` and ``candidates``. Rows without a name have no candidate.
    """
    ship_package(people.sparkSession)
    register = players.select(
        plain_names(full_name("first_name", "last_name")).alias("name"),
        F.year(valid_date("date_of_birth")).cast("double").alias("birth_year"),
        F.col("player_id").alias("candidate")).distinct()
    named = people.select("player", "born", plain_names(F.col("player")).alias("name"))
    fits = F.col("born").isNull() | F.col("birth_year").isNull() | (F.col("born") == F.col("birth_year"))
    found = named.join(register, "name", "left").withColumn("candidate", F.when(fits, F.col("candidate")))
    counted = found.groupBy("player", "born").agg(
        F.count_distinct("candidate").alias("candidates"), F.min("candidate").alias("first"))
    single = F.col("candidates") == 1
    return counted.select(
        "player", "born", F.when(single, F.col("first")).alias("player_id"),
        F.when(single, "linked").when(F.col("candidates") > 1, "ambiguous").otherwise("unmatched").alias("status"),
        "candidates")


def link_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player of the stat tables with the register player it stands for."""
    s = Sources(spark, data_dir)
    people = union_all(df.select("player", "born") for df in s.stats().values()).distinct()
    return link(people, s.players)
