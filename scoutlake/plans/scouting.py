"""Scouting jobs: cheaper players with a similar profile, and squad values over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlake.functions import valid_date
from scoutlake.operators.nearest import BLOCK_ROWS, nearest_lower
from scoutlake.plans.analysis import role_metric_rows, zscore_rows
from scoutlake.plans.common import Sources
from scoutlake.plans.sqlparts import valid_date_sql
from scoutlake.plans.valuations import PLAYER_CLUB_HISTORY_SQL
from scoutlake.session import materialize

PROFILE = ["z1", "z2", "z3", "z4", "z5"]
# A market value older than this many days says nothing about today.
VALUE_DAYS = 365


def lookalikes(profiles: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each player-season the ``k`` cheaper ones of the same role and
    season with the closest profile. Those without a market value or with an
    incomplete profile take no part."""
    near = nearest_lower(profiles, ["role", "season_text"], PROFILE, "market_value_m", "player_name", k, block_rows)
    return near.select("player_name", "season_text", "role", F.col("other").alias("lookalike"), "place", "distance",
                       (F.col("market_value_m") - F.col("other_value")).alias("saving_m"))


def cheaper_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten cheaper players of the same role and season for every valued
    player-season, by the distance of their standardised metrics."""
    return lookalikes(zscore_rows(materialize(role_metric_rows(Sources(spark, data_dir)))))


def squad_values(vals: DataFrame, clubs: DataFrame) -> DataFrame:
    """Players and their summed market value per club at the end of each month.

    A player counts with the club of their latest valuation day and with the
    latest value given, unless that is over ``VALUE_DAYS`` old. Each month of a
    player is reduced to one row first, and only months without a valuation
    are filled in from the one before, so no table is joined by date.
    """
    dated = vals.select("player_id", valid_date("date").alias("day"), "current_club_id", "market_value_in_eur").where(
        "day IS NOT NULL").withColumn("month", F.trunc("day", "month").cast("date"))
    # The smallest club counts on a day with several, and the highest value.
    club = F.when(F.col("current_club_id").isNotNull(), F.struct("day", (-F.col("current_club_id")).alias("minus_club")))
    value = F.when(F.col("market_value_in_eur").isNotNull(), F.struct("day", F.col("market_value_in_eur").alias("eur")))
    months = dated.groupBy("player_id", "month").agg(F.max(club).alias("club"), F.max(value).alias("value"))
    order = Window.partitionBy("player_id").orderBy("month")
    known = months.select(
        "month", F.last("club", True).over(order).alias("club"), F.last("value", True).over(order).alias("value"),
        F.lead("month").over(order).alias("next")).where("club IS NOT NULL AND value IS NOT NULL")
    latest = dated.agg(F.max("month")).scalar()
    later = F.explode(F.sequence(F.lit(0), F.lit(VALUE_DAYS // 28)))
    held = (known.select("*", later.alias("later")).withColumn("at", F.add_months("month", F.col("later")))
            .where((F.col("next").isNull() | (F.col("at") < F.col("next"))) & (F.col("at") <= latest))
            .withColumn("month_end", F.last_day("at"))
            .where(F.date_diff("month_end", "value.day") <= VALUE_DAYS))
    squads = held.groupBy((-F.col("club.minus_club")).alias("club_id"), "month_end").agg(
        F.count("*").alias("players"), F.sum("value.eur").alias("squad_value"))
    names = clubs.select("club_id", F.col("name").alias("club_name"))
    return squads.join(names, "club_id", "left").select("club_id", "club_name", "month_end", "players", "squad_value")


def monthly_squad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market value of every club's squad at the end of each month."""
    s = Sources(spark, data_dir)
    return squad_values(s.valuations, s.clubs)


# Reference SQL (DuckDB, views named like the raw tables).

MONTHLY_SQUAD_VALUES_SQL = f"""
WITH history AS ({PLAYER_CLUB_HISTORY_SQL}),
dated AS (SELECT player_id, {valid_date_sql('date')} AS day, market_value_in_eur AS value FROM player_valuations),
given AS (SELECT player_id, day, max(value) AS value FROM dated
          WHERE day IS NOT NULL AND value IS NOT NULL GROUP BY player_id, day),
month_ends AS (SELECT last_day(CAST(unnest(generate_series(
                   (SELECT date_trunc('month', min(day)) FROM dated), (SELECT date_trunc('month', max(day)) FROM dated),
                   INTERVAL 1 MONTH)) AS DATE)) AS month_end),
wanted AS (SELECT player_id, month_end FROM (SELECT DISTINCT player_id FROM given), month_ends),
worth AS (SELECT w.player_id, month_end, value FROM wanted w ASOF JOIN given g
              ON w.player_id = g.player_id AND w.month_end >= g.day WHERE month_end - day <= {VALUE_DAYS})
SELECT club_id, any_value(club_name) AS club_name, month_end, count(*) AS players, CAST(sum(value) AS BIGINT) AS squad_value
FROM worth w JOIN history h
  ON w.player_id = h.player_id AND month_end >= valid_from AND (valid_to IS NULL OR month_end < valid_to)
GROUP BY club_id, month_end
"""
