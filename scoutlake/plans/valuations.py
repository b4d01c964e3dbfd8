"""Valuation register jobs: naming ids, big-league selection and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlake.functions import BIG_LEAGUES, full_name, league_label, valid_date
from scoutlake.plans.common import Sources, union_all
from scoutlake.plans.sqlparts import BIG_LEAGUE_CTE, full_name_sql, valid_date_sql


def register_names(players: DataFrame, strict: bool) -> DataFrame:
    """``player_id, player_name`` from the register's name parts."""
    return players.select("player_id",
                          full_name("first_name", "last_name", strict).alias("player_name"))


def denormalize(vals: DataFrame, players: DataFrame, clubs: DataFrame,
                comps: DataFrame) -> DataFrame:
    """Replace the three ids of each valuation by names.

    Left joins on unique dimension keys, so rows never multiply and a null or
    unmatched id gives a null name. The dimensions are small or keyed like
    the facts; Spark broadcasts them when their measured size allows.
    """
    names = register_names(players, strict=True)
    club = clubs.select(F.col("club_id").alias("current_club_id"),
                        F.col("name").alias("club_name"))
    comp = comps.select(F.col("competition_id").alias("player_club_domestic_competition_id"),
                        F.col("name").alias("competition_name"))
    return (vals.join(names, "player_id", "left")
            .join(club, "current_club_id", "left")
            .join(comp, "player_club_domestic_competition_id", "left")
            .select("date", "market_value_in_eur", "player_name", "club_name",
                    "competition_name"))


def big_league_rows(vals: DataFrame, players: DataFrame, clubs: DataFrame,
                    comps: DataFrame, leagues: dict[str, str] = BIG_LEAGUES,
                    since_year: int = 2018) -> DataFrame:
    """Valuations in the chosen leagues from ``since_year``, named and typed.

    The league filter runs on the small competitions table first and the
    inner join with it drops other leagues before the player join shuffles
    anything. Keeps ``player_id`` and ``current_club_id`` for later joins.
    """
    big = (comps.where(F.col("name").isin(list(leagues)))
           .select(F.col("competition_id").alias("player_club_domestic_competition_id"),
                   league_label("name", leagues).alias("competition_name")))
    dated = (vals.withColumn("valuation_date", valid_date("date"))
             .where(F.year("valuation_date") >= since_year)
             .withColumn("year", F.year("valuation_date")))
    names = register_names(players, strict=True)
    club = clubs.select(F.col("club_id").alias("current_club_id"),
                        F.col("name").alias("club_name"))
    return (dated.join(big, "player_club_domestic_competition_id")
            .join(names, "player_id", "left")
            .join(club, "current_club_id", "left")
            .select("player_id", "current_club_id", "player_name", "valuation_date", "year",
                    "market_value_in_eur", "club_name", "competition_name"))


BIG_LEAGUE_COLUMNS = ["player_name", "valuation_date", "year", "market_value_in_eur",
                      "club_name", "competition_name"]


def date_failures(vals: DataFrame) -> DataFrame:
    """Distinct date texts that do not parse, with their row counts."""
    return (vals.where(valid_date("date").isNull())
            .groupBy(F.col("date").alias("date_text")).agg(F.count(F.lit(1)).alias("rows")))


def orphan_ids(vals: DataFrame, players: DataFrame, clubs: DataFrame,
               comps: DataFrame) -> DataFrame:
    """Null and unmatched ids per id column.

    Valuations are first counted per distinct id (partial aggregation), so
    each anti-match join sees one row per id value instead of every row.
    """
    checks = [("player_id", players.select(F.col("player_id").alias("__k"))),
              ("current_club_id", clubs.select(F.col("club_id").alias("__k"))),
              ("player_club_domestic_competition_id",
               comps.select(F.col("competition_id").alias("__k")))]
    parts = []
    for col, ref in checks:
        per_id = vals.groupBy(F.col(col).alias("__k")).agg(F.count(F.lit(1)).alias("__c"))
        known = ref.distinct().withColumn("__known", F.lit(True))
        flagged = per_id.join(known, "__k", "left")
        unmatched = F.col("__k").isNotNull() & F.col("__known").isNull()
        parts.append(flagged.agg(
            F.lit(col).alias("id_column"),
            F.coalesce(F.sum(F.when(F.col("__k").isNull(), F.col("__c"))), F.lit(0)).alias("null_ids"),
            F.coalesce(F.sum(F.when(unmatched, F.col("__c"))), F.lit(0)).alias("unmatched"),
            F.count_if(unmatched).alias("distinct_unmatched")))
    return union_all(parts).select(
        "id_column", F.col("null_ids").cast("long"), F.col("unmatched").cast("long"),
        F.col("distinct_unmatched").cast("long"))


def namesakes(players: DataFrame) -> DataFrame:
    """Full names held by two or more register players, with their ids.

    Names are counted first with a partial aggregate; ids are gathered only
    for the names that turn out to be shared.
    """
    named = players.select(full_name("first_name", "last_name").alias("full_name"), "player_id")
    shared = (named.groupBy("full_name").agg(F.count(F.lit(1)).alias("players"))
              .where(F.col("players") >= 2))
    return (named.join(shared, "full_name", "left_semi").groupBy("full_name")
            .agg(F.count(F.lit(1)).alias("players"),
                 F.sort_array(F.collect_list("player_id")).alias("player_ids")))


def season_keys(big: DataFrame) -> DataFrame:
    """Distinct named (player, year) pairs with their valuation counts."""
    return (big.where(F.col("player_name").isNotNull())
            .groupBy("player_name", "year")
            .agg(F.count(F.lit(1)).alias("valuations"),
                 F.max("market_value_in_eur").alias("max_value")))


# Jobs over a data folder.

def valuations_denormalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valuation with the player's, club's and league's names."""
    s = Sources(spark, data_dir)
    return denormalize(s.valuations, s.players, s.clubs, s.competitions)


def write_valuations_denormalized(spark: SparkSession, data_dir: str, out_path: str) -> None:
    valuations_denormalized(spark, data_dir).write.mode("overwrite").parquet(out_path)


def big_league_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuations of the five big leagues from 2018, relabelled and dated."""
    s = Sources(spark, data_dir)
    return big_league_rows(s.valuations, s.players, s.clubs, s.competitions).select(
        *BIG_LEAGUE_COLUMNS)


def valuation_date_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuation dates the loader turns into null, by text."""
    return date_failures(Sources(spark, data_dir).valuations)


def orphan_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuations whose ids have no match in the register tables."""
    s = Sources(spark, data_dir)
    return orphan_ids(s.valuations, s.players, s.clubs, s.competitions)


def namesake_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full names shared by several players; they multiply joins by name."""
    return namesakes(Sources(spark, data_dir).players)


def valued_season_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (player name, year) pairs of big-league valuations."""
    s = Sources(spark, data_dir)
    return season_keys(big_league_rows(s.valuations, s.players, s.clubs, s.competitions))


def league_year_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuations, mean value (m) and maximum per big league and year over
    rows with a value; the batch twin of the streaming job."""
    s = Sources(spark, data_dir)
    big = big_league_rows(s.valuations, s.players, s.clubs, s.competitions)
    return (big.where(F.col("market_value_in_eur").isNotNull())
            .groupBy("competition_name", "year")
            .agg(F.count(F.lit(1)).alias("valuations"),
                 (F.avg("market_value_in_eur") / 1e6).alias("mean_value_m"),
                 F.max("market_value_in_eur").alias("max_value")))


def approx_distinct_valued_players(spark: SparkSession, data_dir: str,
                                   rsd: float = 0.01) -> DataFrame:
    """Valuations and approximate distinct players per big league and year.

    HyperLogLog++ sketches merge across partitions in bounded memory; the
    default 1% relative standard deviation keeps the error well under 5%.
    """
    s = Sources(spark, data_dir)
    big = big_league_rows(s.valuations, s.players, s.clubs, s.competitions)
    return (big.groupBy("competition_name", "year")
            .agg(F.count(F.lit(1)).alias("valuations"),
                 F.approx_count_distinct("player_id", rsd).alias("players")))


def approx_season_value_quartiles(spark: SparkSession, data_dir: str,
                                  accuracy: int = 1000) -> DataFrame:
    """Approximate value quartiles per big league and year.

    ``percentile_approx`` keeps a bounded sketch per group, so groups of any
    size are summarised in one pass; with accuracy 1000 every returned value
    lies within 0.001 n ranks of the exact one.
    """
    from scoutlake.operators.quantiles import approx_quantiles
    s = Sources(spark, data_dir)
    big = big_league_rows(s.valuations, s.players, s.clubs, s.competitions)
    return approx_quantiles(big, "market_value_in_eur", ["competition_name", "year"],
                            [0.25, 0.5, 0.75], ["q1", "median", "q3"], accuracy)


def club_periods(days: DataFrame) -> DataFrame:
    """Each player's unbroken runs of valuation days at one club, from rows of
    ``player_id, day, club_id, value``.

    ``valid_to`` is the first day of the next run. Rows are reduced to one
    per player and day before any ordering, so repeated rows change nothing.
    """
    days = (days.groupBy("player_id", "day", "club_id").agg(F.max("value").alias("value"))
            .groupBy("player_id", "day").agg(F.min(F.struct("club_id", "value")).alias("c"))
            .select("player_id", "day", "c.*"))
    order = Window.partitionBy("player_id").orderBy("day")
    moved = F.when(F.col("club_id") == F.lag("club_id").over(order), 0).otherwise(1)
    return (days.withColumn("moved", moved).withColumn("spell", F.sum("moved").over(order))
              .groupBy("player_id", "spell").agg(
                  F.min("club_id").alias("club_id"), F.min("day").alias("valid_from"),
                  F.count("*").alias("valuation_days"), F.max("value").alias("peak_value"))
              .withColumn("valid_to", F.lead("valid_from").over(
                  Window.partitionBy("player_id").orderBy("valid_from"))))


def valuation_days(vals: DataFrame) -> DataFrame:
    """``player_id, day, club_id, value`` of the valuations with a valid date and a club."""
    return (vals.where(F.col("current_club_id").isNotNull())
            .select("player_id", valid_date("date").alias("day"), F.col("current_club_id").alias("club_id"),
                    F.col("market_value_in_eur").alias("value")).where("day IS NOT NULL"))


def club_spells(vals: DataFrame, clubs: DataFrame) -> DataFrame:
    """The periods of each player at one club, with the clubs' names."""
    names = clubs.select("club_id", F.col("name").alias("club_name"))
    return club_periods(valuation_days(vals)).join(names, "club_id", "left").select(
        "player_id", "club_id", "club_name", "valid_from", "valid_to", "valuation_days", "peak_value")


def player_club_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club history of every valued player, with validity periods."""
    s = Sources(spark, data_dir)
    return club_spells(s.valuations, s.clubs)


# Reference SQL of the jobs above, for DuckDB over views named like the raw
# tables.

VALUATIONS_DENORMALIZED_SQL = f"""
SELECT v.date, v.market_value_in_eur,
       {full_name_sql('p.first_name', 'p.last_name', True)} AS player_name,
       c.name AS club_name, k.name AS competition_name
FROM player_valuations v
LEFT JOIN players p ON p.player_id = v.player_id
LEFT JOIN clubs c ON c.club_id = v.current_club_id
LEFT JOIN competitions k ON k.competition_id = v.player_club_domestic_competition_id
"""

BIG_LEAGUE_VALUATIONS_SQL = f"""
WITH big AS ({BIG_LEAGUE_CTE})
SELECT player_name, valuation_date, year, market_value_in_eur, club_name, competition_name
FROM big
"""

VALUATION_DATE_FAILURES_SQL = f"""
SELECT date AS date_text, count(*) AS rows
FROM player_valuations WHERE {valid_date_sql('date')} IS NULL GROUP BY date
"""

ORPHAN_VALUATIONS_SQL = """
SELECT 'player_id' AS id_column,
       count(*) FILTER (WHERE v.player_id IS NULL) AS null_ids,
       count(*) FILTER (WHERE v.player_id IS NOT NULL AND p.player_id IS NULL) AS unmatched,
       count(DISTINCT v.player_id) FILTER (WHERE p.player_id IS NULL) AS distinct_unmatched
FROM player_valuations v LEFT JOIN players p ON p.player_id = v.player_id
UNION ALL
SELECT 'current_club_id',
       count(*) FILTER (WHERE v.current_club_id IS NULL),
       count(*) FILTER (WHERE v.current_club_id IS NOT NULL AND c.club_id IS NULL),
       count(DISTINCT v.current_club_id) FILTER (WHERE c.club_id IS NULL)
FROM player_valuations v LEFT JOIN clubs c ON c.club_id = v.current_club_id
UNION ALL
SELECT 'player_club_domestic_competition_id',
       count(*) FILTER (WHERE v.player_club_domestic_competition_id IS NULL),
       count(*) FILTER (WHERE v.player_club_domestic_competition_id IS NOT NULL
                        AND k.competition_id IS NULL),
       count(DISTINCT v.player_club_domestic_competition_id) FILTER (WHERE k.competition_id IS NULL)
FROM player_valuations v
LEFT JOIN competitions k ON k.competition_id = v.player_club_domestic_competition_id
"""

NAMESAKE_PLAYERS_SQL = f"""
SELECT full_name, count(*) AS players, list(player_id ORDER BY player_id) AS player_ids
FROM (SELECT {full_name_sql('first_name', 'last_name')} AS full_name, player_id FROM players)
GROUP BY full_name HAVING count(*) >= 2
"""

VALUED_SEASON_KEYS_SQL = f"""
WITH big AS ({BIG_LEAGUE_CTE})
SELECT player_name, year, count(*) AS valuations, max(market_value_in_eur) AS max_value
FROM big WHERE player_name IS NOT NULL GROUP BY player_name, year
"""

PLAYER_CLUB_HISTORY_SQL = f"""
WITH dated AS (SELECT player_id, {valid_date_sql('date')} AS day, current_club_id AS club_id,
                      market_value_in_eur AS value
               FROM player_valuations WHERE current_club_id IS NOT NULL),
days AS (SELECT player_id, day, min(club_id) AS club_id, arg_min_null(value, club_id) AS value
         FROM (SELECT player_id, day, club_id, max(value) AS value FROM dated
               WHERE day IS NOT NULL GROUP BY player_id, day, club_id)
         GROUP BY player_id, day),
runs AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY day)
                   - row_number() OVER (PARTITION BY player_id, club_id ORDER BY day) AS run FROM days),
spells AS (SELECT player_id, club_id, min(day) AS valid_from, count(*) AS valuation_days,
                  max(value) AS peak_value FROM runs GROUP BY player_id, club_id, run)
SELECT player_id, s.club_id, name AS club_name, valid_from,
       lead(valid_from) OVER (PARTITION BY player_id ORDER BY valid_from) AS valid_to,
       valuation_days, peak_value
FROM spells s LEFT JOIN clubs c ON c.club_id = s.club_id
"""
