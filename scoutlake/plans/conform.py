"""Conforming valuations to the stat source: resolved clubs and season clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.functions import clean_club_name
from scoutlake.plans.clubs import resolve_names, squad_choices
from scoutlake.functions.values import percent
from scoutlake.plans.common import Sources, union_all
from scoutlake.plans.sqlparts import BIG_LEAGUE_CTE, STAT_TABLE_NAMES
from scoutlake.plans.valuations import big_league_rows


def squad_lookup(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct (player, season, squad) over the stat tables."""
    return union_all(df.select("player", "season", "squad") for df in tables.values()).distinct()


def attach_season_club(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``club_in_season``: each squad the player was listed with that
    year. A valuation matching m squads becomes m rows; with none it stays
    one row with a null squad."""
    lk = lookup.select(F.col("player").alias("player_name"), F.col("season").alias("year"),
                       F.col("squad").alias("club_in_season"))
    return rows.join(lk, ["player_name", "year"], "left")


def club_resolution(spark: SparkSession, clubs: DataFrame, stat_table: DataFrame) -> DataFrame:
    """``club_id`` to the resolved squad spelling of its cleaned name.

    Resolution depends only on the cleaned name, so it runs over the clubs
    dimension (distinct cleaned names) rather than over valuation rows.
    """
    named = clubs.select("club_id", clean_club_name("name").alias("cleaned_name"))
    resolved = resolve_names(spark, named, squad_choices(stat_table)).select(
        "cleaned_name", "resolved_name")
    return named.join(resolved, "cleaned_name", "left").select(
        F.col("club_id").alias("current_club_id"), "resolved_name")


def resolved_big_league_rows(spark: SparkSession, s: Sources) -> DataFrame:
    """Big-league valuations with ``club_name`` resolved to squad spelling,
    through a lookup keyed by club id (one row per club)."""
    big = big_league_rows(s.valuations, s.players, s.clubs, s.competitions)
    lookup = club_resolution(spark, s.clubs, s.table("player_possession"))
    return (big.join(lookup, "current_club_id", "left")
            .withColumn("club_name", F.col("resolved_name")).drop("resolved_name"))


def season_club_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Big-league valuations with the squad of that season, if listed."""
    s = Sources(spark, data_dir)
    big = big_league_rows(s.valuations, s.players, s.clubs, s.competitions)
    out = attach_season_club(big, squad_lookup(s.stats()))
    return out.select("player_name", "year", "valuation_date", "market_value_in_eur",
                      "club_name", "club_in_season")


def season_club_report(df: DataFrame) -> DataFrame:
    """How many looked-up rows found a season club."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count("club_in_season").alias("with_season_club"))


def conformed_rows(spark: SparkSession, s: Sources) -> DataFrame:
    rows = resolved_big_league_rows(spark, s)
    out = attach_season_club(rows, squad_lookup(s.stats()))
    return out.withColumn("club_in_year", F.coalesce("club_in_season", "club_name"))


def conform_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named, big-league, 2018-onward valuations with clubs in the stat
    source's spelling and the club of that season (else the current one)."""
    out = conformed_rows(spark, Sources(spark, data_dir))
    return out.select("player_id", "player_name", "year", "valuation_date",
                      "market_value_in_eur", "club_name", "competition_name",
                      "club_in_season", "club_in_year")


def pair_matches(left: DataFrame, left_keys, right: DataFrame, right_keys) -> DataFrame:
    """Number of agreeing (left row, right row) pairs and distinct agreeing
    keys, from per-key counts: the pairs themselves are never built."""
    lk = [F.col(a).alias(f"__k{i}") for i, a in enumerate(left_keys)]
    rk = [F.col(b).alias(f"__k{i}") for i, b in enumerate(right_keys)]
    names = [f"__k{i}" for i in range(len(lk))]
    lc = left.select(*lk).na.drop().groupBy(*names).agg(F.count(F.lit(1)).alias("__a"))
    rc = right.select(*rk).na.drop().groupBy(*names).agg(F.count(F.lit(1)).alias("__b"))
    joined = lc.join(rc, names)
    return joined.agg(F.coalesce(F.sum(F.col("__a") * F.col("__b")), F.lit(0)).cast("long")
                      .alias("matches"), F.count(F.lit(1)).alias("distinct_pairs"))


def name_season_pair_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of stat rows and valuations on player name and year."""
    s = Sources(spark, data_dir)
    big = big_league_rows(s.valuations, s.players, s.clubs, s.competitions)
    return pair_matches(s.table("player_possession"), ["player", "season"],
                        big, ["player_name", "year"])


# Reference SQL (DuckDB, views named like the raw tables).

_SQUADS = " UNION ".join(f"SELECT player, season, squad FROM {t}" for t in STAT_TABLE_NAMES)

SEASON_CLUB_LOOKUP_SQL = f"""
WITH big AS ({BIG_LEAGUE_CTE}), squads AS ({_SQUADS})
SELECT b.player_name, b.year, b.valuation_date, b.market_value_in_eur, b.club_name,
       s.squad AS club_in_season
FROM big b LEFT JOIN squads s ON s.player = b.player_name AND s.season = b.year
"""

NAME_SEASON_PAIR_MATCHES_SQL = f"""
WITH big AS ({BIG_LEAGUE_CTE}),
l AS (SELECT player, season, count(*) AS a FROM player_possession
      WHERE player IS NOT NULL AND season IS NOT NULL GROUP BY 1, 2),
r AS (SELECT player_name, year, count(*) AS b FROM big
      WHERE player_name IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2)
SELECT CAST(coalesce(sum(a * b), 0) AS BIGINT) AS matches, count(*) AS distinct_pairs
FROM l JOIN r ON l.player = r.player_name AND l.season = r.year
"""


def season_club_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many season-club lookup rows found a squad, overall."""
    return season_club_report(season_club_lookup(spark, data_dir)).select(
        "rows", "with_season_club",
        percent(F.col("with_season_club"), F.col("rows")).alias("pct"))
