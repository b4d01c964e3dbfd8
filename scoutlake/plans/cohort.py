"""Choosing the most complete valued player-seasons and building the star.

A (player, season) is *valued* when a big-league valuation dated that year
names the player. Its *null score* totals the missing cells of its eligible
rows (cleaned, with country and continent present) across the eight stat
tables. The n keys with the lowest score form the cohort; every table is
then cut to them, one row per key, and ids are attached by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.functions import full_name
from scoutlake.plans.cleaning import COPIES, MISSING, cleaning_ctes_sql, name_lookup, repair_tables, usable_rows
from scoutlake.plans.common import Sources, union_all
from scoutlake.plans.sqlparts import BIG_LEAGUE_CTE, full_name_sql
from scoutlake.plans.valuations import big_league_rows
from scoutlake.session import lookup_side

COHORT_SIZE = 8000

# Register columns left out of the player dimension.
DIMENSION_DROPS = ("first_name", "last_name", "current_club_id", "player_code",
                   "date_of_birth", "contract_expiration_date", "agent_name", "image_url",
                   "url", "current_club_domestic_competition_id", "current_club_name",
                   "market_value_in_eur", "position", "sub_position")

# Valuation columns renamed to the stat tables' key names.
VALUATION_RENAMES = {"player_name": "player", "year": "season", "club_in_year": "club_in_season"}


def valued_pairs(big: DataFrame) -> DataFrame:
    return (big.where(F.col("player_name").isNotNull())
            .select(F.col("player_name").alias("player"), F.col("year").alias("season"))
            .distinct())


def key_scores(cleaned: dict[str, DataFrame], valued: DataFrame) -> DataFrame:
    """null_score and tables_present per valued key (``valued`` has each once)
    with eligible rows.

    All tables are added up in one shuffle that carries a number and the table's
    bit per row; repeated or hot keys collapse before it. A row that stands for
    several namesakes counts as often. The valued keys grow with the valuations, so
    they are merged and not broadcast.
    """
    eligible = union_all(
        df.where(F.col("country").isNotNull() & F.col("continent").isNotNull()).select(
            "player", "season", (F.col(MISSING) * F.col(COPIES)).alias("__s"), F.lit(1 << i).alias("__t"))
        for i, df in enumerate(cleaned.values()))
    scores = eligible.groupBy("player", "season").agg(
        F.sum("__s").cast("long").alias("null_score"),
        F.bit_count(F.bit_or("__t")).cast("int").alias("tables_present"))
    return scores.join(valued.hint("merge"), ["player", "season"])


def cohort_inputs(spark: SparkSession, s: Sources) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Big-league valuations, and the usable stat rows with their ``COPIES`` and ``MISSING``."""
    big = big_league_rows(s.valuations, s.players, s.clubs, s.competitions)
    return big, {name: usable_rows(df) for name, df in repair_tables(s.stats(), s.players).items()}


def cohort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null score of every valued player-season across the cleaned tables."""
    s = Sources(spark, data_dir)
    big, cleaned = cohort_inputs(spark, s)
    return key_scores(cleaned, valued_pairs(big))


def best_keys(scores: DataFrame, n: int = COHORT_SIZE) -> DataFrame:
    """The n keys with the lowest null score; ties broken by key.

    A top-n by sort: every partition keeps its own best n and only those
    meet, so the work is bounded by n per partition.
    """
    return scores.orderBy("null_score", "player", "season").limit(n).select(
        "player", "season", "null_score")


def select_cohort(spark: SparkSession, data_dir: str, n: int = COHORT_SIZE) -> DataFrame:
    """The n most complete valued player-seasons."""
    return best_keys(cohort_scores(spark, data_dir), n)


def one_row_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Keep one whole row per key: the smallest by ``order`` then by all
    other columns. A ``min`` over a struct is a partial aggregate, so even a
    key holding a large share of rows never gathers in one task."""
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in order]
    row = F.struct(*[F.col(c) for c in order + rest])
    return df.groupBy(*keys).agg(F.min(row).alias("__row")).select(
        *[F.col(f"__row.{c}").alias(c) for c in df.columns])


def latest_row_per_key(df: DataFrame, keys, order) -> DataFrame:
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in order]
    row = F.struct(*[F.col(c) for c in order + rest])
    return df.groupBy(*keys).agg(F.max(row).alias("__row")).select(
        *[F.col(f"__row.{c}").alias(c) for c in df.columns])


def cut_to_cohort(cleaned: dict[str, DataFrame], conformed: DataFrame,
                  keys: DataFrame) -> dict[str, DataFrame]:
    """Every cleaned table and the conformed valuations cut to the cohort,
    one row per key. A key missing from a table stays missing. Spark
    broadcasts the keys if their measured size allows it."""
    k = keys.select("player", "season")
    out = {}
    for name, df in cleaned.items():
        cut = df.drop(COPIES, MISSING).join(k, ["player", "season"], "left_semi")
        out[name] = one_row_per_key(cut, ["player", "season"], ["rk", "squad", "comp"])
    vk = k.select(F.col("player").alias("player_name"), F.col("season").alias("year"))
    vals = conformed.join(vk, ["player_name", "year"], "left_semi")
    out["player_valuations"] = latest_row_per_key(
        vals, ["player_name", "year"], ["valuation_date", "market_value_in_eur"])
    return out


def named_players(players: DataFrame, selected_names: DataFrame) -> DataFrame:
    """Register players whose full name is a selected name; namesakes each
    keep their own row."""
    named = players.withColumn("__name", full_name("first_name", "last_name"))
    names = selected_names.select(F.col("player").alias("__name")).distinct()
    return named.join(names, "__name", "left_semi").select(*players.columns)


def player_dimension(players: DataFrame, selected_names: DataFrame) -> DataFrame:
    """The selected players with the columns that the dimension keeps."""
    keep = [c for c in players.columns if c not in DIMENSION_DROPS]
    return named_players(players, selected_names).select(*keep)


def star_tables(selected: dict[str, DataFrame], players: DataFrame, keys: DataFrame) -> dict[str, DataFrame]:
    """Attach player_id by name (one id per name, the same in every table),
    drop rk, put player_id first and align valuation key names.

    Ids are looked up once, for the names in ``keys`` only, so what is sent to
    the tasks follows the cohort and not the register.
    """
    ids = lookup_side(name_lookup(named_players(players, keys)).select("player", "player_id"))
    out = {}
    for name, df in selected.items():
        if name == "player_valuations":
            df = df.select("player_name", "year", "valuation_date", "market_value_in_eur",
                           "club_name", "competition_name", "club_in_year")
            df = df.withColumnsRenamed(VALUATION_RENAMES)
        elif "rk" in df.columns:
            df = df.drop("rk")
        df = df.join(ids, "player", "left")
        out[name] = df.select("player_id", *[c for c in df.columns if c != "player_id"])
    return out


def build_star_schema(spark: SparkSession, data_dir: str, n: int = COHORT_SIZE) -> DataFrame:
    """Player dimension for the selected cohort."""
    keys = select_cohort(spark, data_dir, n)
    return player_dimension(Sources(spark, data_dir).players, keys)


# Reference SQL (DuckDB, views named like the raw tables).

def _scores_sql() -> str:
    from scoutlake.sources.schemas import STAT_TABLES, column_names
    parts = []
    for i, t in enumerate(STAT_TABLES):
        nulls = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in column_names(t)
                           if c not in ("player", "season"))
        parts.append(f"SELECT {i} AS t, player, season, {nulls} AS s FROM c_{t} "
                     "WHERE country IS NOT NULL AND continent IS NOT NULL "
                     "AND (player, season) IN (SELECT (player, season) FROM valued)")
    return (cleaning_ctes_sql() + f",\nbig AS ({BIG_LEAGUE_CTE}),\n"
            "valued AS (SELECT DISTINCT player_name AS player, year AS season FROM big "
            "WHERE player_name IS NOT NULL),\n"
            f"e AS ({' UNION ALL '.join(parts)})\n"
            "SELECT player, season, CAST(sum(s) AS BIGINT) AS null_score, "
            "CAST(count(DISTINCT t) AS INTEGER) AS tables_present FROM e GROUP BY player, season")


COHORT_SCORES_SQL = _scores_sql()

SELECT_COHORT_SQL = (f"SELECT player, season, null_score FROM ({COHORT_SCORES_SQL}) "
                     f"ORDER BY null_score, player, season LIMIT {COHORT_SIZE}")

BUILD_STAR_SCHEMA_SQL = f"""
WITH kept AS ({SELECT_COHORT_SQL})
SELECT player_id, last_season, country_of_birth, country_of_citizenship, foot, height_in_cm
FROM players WHERE {full_name_sql('first_name', 'last_name')} IN (SELECT player FROM kept)
"""
