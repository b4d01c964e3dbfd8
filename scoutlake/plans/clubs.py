"""Club names: cleaning, resolution to the stat source's spelling, overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.functions import CLUB_TERMS, clean_club_name
from scoutlake.operators.fuzzy import best_matches
from scoutlake.plans.common import Sources

# Manual overrides from cleaned official club names to the stat source's
# squad spelling, for names fuzzy matching gets wrong.
CLUB_OVERRIDES = {
    "Stade Rennais Football": "Rennes",
    "Manchester United Football": "Manchester Utd",
    "Stade brestois 29": "Brest",
    "Manchester City Football": "Manchester City",
    "Olympique Gymnaste Nice Côte d'Azur": "Nice",
    "Wolverhampton Wanderers Football": "Wolves",
    "Athletic Bilbao": "Athletic Club",
    "Reial Deportiu Espanyol Barcelona S.A.D.": "Espanyol",
    "Verein für Leibesübungen Bochum 1848 Fußballgemeinschaft": "Bochum",
    "Newcastle United Football": "Newcastle Utd",
    "1. Nuremberg": "Nürnberg",
    "Bayern München": "Bayern Munich",
    "Borussia Verein für Leibesübungen 1900 Mönchengladbach": "Gladbach",
    "Le Havre Athletic": "Le Havre",
    "Association la Jeunesse auxerroise": "Auxerre",
}

MATCH_THRESHOLD = 85.0


def cleaned_club_names(clubs: DataFrame) -> DataFrame:
    """One row per distinct official name with its cleaned form."""
    return (clubs.select("name").where(F.col("name").isNotNull()).distinct()
            .select("name", clean_club_name("name").alias("cleaned_name")))


def overrides_table(spark: SparkSession, overrides: dict[str, str] = CLUB_OVERRIDES
                    ) -> DataFrame:
    return spark.createDataFrame(list(overrides.items()), "cleaned_name string, override string")


def squad_choices(stat_table: DataFrame) -> DataFrame:
    """Distinct cleaned squad names of a stat table, the spelling to match,
    each with the squad as the table spells it (the first by code point). Every
    squad is cleaned once, not once per row."""
    return (stat_table.select("squad").where(F.col("squad").isNotNull()).distinct()
            .groupBy(clean_club_name("squad").alias("choice")).agg(F.min("squad").alias("squad")))


def resolve_names(spark: SparkSession, cleaned: DataFrame, choices: DataFrame,
                  overrides: dict[str, str] = CLUB_OVERRIDES,
                  threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Resolve distinct cleaned names: override, else best fuzzy match above
    the threshold, else the cleaned name itself. ``choices`` has the cleaned
    squads (``choice``) and the original spelling that a match resolves to
    (``squad``).

    Returns ``cleaned_name, resolved_name, method, score``. Fuzzy matching
    only runs on names no override covers.
    """
    names = cleaned.select("cleaned_name").where(F.col("cleaned_name").isNotNull()).distinct()
    ov = F.broadcast(overrides_table(spark, overrides))
    with_ov = names.join(ov, "cleaned_name", "left")
    to_match = with_ov.where(F.col("override").isNull()).select("cleaned_name")
    fuzzy = best_matches(to_match, "cleaned_name", choices, "choice", threshold).select(
        F.col("name").alias("cleaned_name"), "best_choice", "score")
    fuzzy = fuzzy.join(choices.select(F.col("choice").alias("best_choice"), "squad"), "best_choice", "left")
    out = with_ov.join(fuzzy, "cleaned_name", "left")
    method = (F.when(F.col("override").isNotNull(), F.lit("override"))
              .when(F.col("score") > threshold, F.lit("fuzzy")).otherwise(F.lit("cleaned")))
    return out.select("cleaned_name",
                      F.coalesce("override", F.when(F.col("score") > threshold, F.col("squad")), "cleaned_name").alias("resolved_name"),
                      method.alias("method"), "best_choice", "score")


def club_name_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official club names with generic words stripped."""
    return cleaned_club_names(Sources(spark, data_dir).clubs)


def fuzzy_club_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most similar cleaned squad name for each distinct cleaned club name;
    taken only above the threshold."""
    s = Sources(spark, data_dir)
    names = cleaned_club_names(s.clubs)
    choices = squad_choices(s.table("player_possession"))
    return best_matches(names, "cleaned_name", choices, "choice", MATCH_THRESHOLD).select(
        F.col("name").alias("cleaned_name"), "best_choice", "score", F.col("matched").alias("matched_name"))


def club_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every official club name mapped to the stat source's spelling."""
    s = Sources(spark, data_dir)
    cleaned = cleaned_club_names(s.clubs)
    resolved = resolve_names(spark, cleaned, squad_choices(s.table("player_possession")))
    return cleaned.join(resolved, "cleaned_name", "left").select(
        "name", "cleaned_name", "resolved_name", "method", "score")


def name_overlap(left: DataFrame, left_col: str, right: DataFrame, right_col: str
                 ) -> tuple[DataFrame, DataFrame]:
    """Overlap of two distinct name sets: (summary row, one-sided names).

    One full outer join of the two distinct sets gives both the counts and
    the names found on one side only.
    """
    a = left.select(F.col(left_col).alias("name")).where(F.col("name").isNotNull()).distinct() \
        .withColumn("__l", F.lit(True))
    b = right.select(F.col(right_col).alias("name")).where(F.col("name").isNotNull()).distinct() \
        .withColumn("__r", F.lit(True))
    both = a.join(b, "name", "full")
    l_only = F.col("__l").isNotNull() & F.col("__r").isNull()
    r_only = F.col("__r").isNotNull() & F.col("__l").isNull()
    shared = F.col("__l").isNotNull() & F.col("__r").isNotNull()
    summary = both.agg(
        F.count_if(F.col("__l").isNotNull()).alias("valuation_names"),
        F.count_if(F.col("__r").isNotNull()).alias("stat_names"),
        F.count_if(shared).alias("shared"),
        F.count_if(l_only).alias("valuation_only"),
        F.count_if(r_only).alias("stat_only"))
    summary = summary.select(
        "valuation_names", "stat_names", "shared",
        F.when(F.col("valuation_names") > 0,
               F.col("shared") * 100.0 / F.col("valuation_names")).otherwise(0.0)
        .alias("shared_pct"), "valuation_only", "stat_only")
    sides = both.where(l_only | r_only).select(
        "name", F.when(l_only, F.lit("valuation")).otherwise(F.lit("stat")).alias("side"))
    return summary, sides


def valuation_club_names(vals: DataFrame, clubs: DataFrame) -> DataFrame:
    """Cleaned names of the clubs valuations point at (distinct ids first)."""
    ids = vals.select(F.col("current_club_id").alias("club_id")).where(
        F.col("club_id").isNotNull()).distinct()
    return clubs.join(ids, "club_id", "left_semi").select(
        clean_club_name("name").alias("club_name"))


def club_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cleaned valuation club names also occur as stat squads."""
    s = Sources(spark, data_dir)
    summary, _ = name_overlap(valuation_club_names(s.valuations, s.clubs), "club_name",
                              s.table("player_possession"), "squad")
    return summary


def club_overlap_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club names found on one side only, before fuzzy matching."""
    s = Sources(spark, data_dir)
    _, sides = name_overlap(valuation_club_names(s.valuations, s.clubs), "club_name",
                            s.table("player_possession"), "squad")
    return sides


def club_overlap_after_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap once big-league valuation clubs are resolved by overrides and
    fuzzy matching."""
    from scoutlake.plans.conform import resolved_big_league_rows
    s = Sources(spark, data_dir)
    rows = resolved_big_league_rows(spark, s)
    summary, _ = name_overlap(rows, "club_name", s.table("player_possession"), "squad")
    return summary


# Reference SQL (DuckDB, views named like the raw tables). DuckDB's word
# boundary is ASCII-only, so boundaries are spelled out with Unicode letter
# and digit classes; two passes remove adjacent terms that share a separator.

def clean_name_sql(col: str) -> str:
    terms = "|".join(CLUB_TERMS)
    pattern = rf"(?i)(^|[^\p{{L}}\p{{N}}_])({terms})($|[^\p{{L}}\p{{N}}_])"
    once = f"regexp_replace({col}, '{pattern}', '\\1\\3', 'g')"
    twice = f"regexp_replace({once}, '{pattern}', '\\1\\3', 'g')"
    return (f"regexp_replace(regexp_replace({twice}, '\\s+', ' ', 'g'), "
            "'^ | $', '', 'g')")


CLUB_NAME_CLEANING_SQL = f"""
SELECT name, {clean_name_sql('name')} AS cleaned_name
FROM (SELECT DISTINCT name FROM clubs WHERE name IS NOT NULL)
"""

CLUB_OVERLAP_SQL = f"""
WITH l AS (SELECT DISTINCT {clean_name_sql('c.name')} AS name FROM clubs c
           WHERE c.club_id IN (SELECT current_club_id FROM player_valuations)),
r AS (SELECT DISTINCT squad AS name FROM player_possession WHERE squad IS NOT NULL),
l2 AS (SELECT name FROM l WHERE name IS NOT NULL)
SELECT (SELECT count(*) FROM l2) AS valuation_names, (SELECT count(*) FROM r) AS stat_names,
       (SELECT count(*) FROM l2 WHERE name IN (SELECT name FROM r)) AS shared,
       CASE WHEN (SELECT count(*) FROM l2) > 0
            THEN (SELECT count(*) FROM l2 WHERE name IN (SELECT name FROM r)) * 100.0
                 / (SELECT count(*) FROM l2) ELSE 0.0 END AS shared_pct,
       (SELECT count(*) FROM l2 WHERE name NOT IN (SELECT name FROM r)) AS valuation_only,
       (SELECT count(*) FROM r WHERE name NOT IN (SELECT name FROM l2)) AS stat_only
"""
