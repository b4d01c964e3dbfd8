"""SQL fragments shared by the reference queries of the jobs.

Each job that can state its result in plain SQL carries that SQL as a
module constant (``*_SQL``); the queries run on DuckDB over views named
after the raw tables and serve as independent checks of the Spark plans.
"""

from __future__ import annotations


def full_name_sql(first: str, last: str, strict: bool = False) -> str:
    joined = (f"regexp_replace(coalesce({first}, '') || ' ' || coalesce({last}, ''), "
              r"'^\s+|\s+$', '', 'g')")
    return f"(CASE WHEN {last} IS NOT NULL THEN {joined} END)" if strict else joined


def valid_date_sql(col: str) -> str:
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"
    return (f"(CASE WHEN regexp_matches({col}, '{pattern}') "
            f"THEN CAST(try_strptime(substr({col}, 1, 10), '%Y-%m-%d') AS DATE) END)")


LEAGUE_CASE = ("CASE k.name WHEN 'premier-league' THEN 'Premier League' "
               "WHEN 'serie-a' THEN 'Serie A' WHEN 'laliga' THEN 'La Liga' "
               "WHEN 'bundesliga' THEN 'Bundesliga' WHEN 'ligue-1' THEN 'Ligue 1' END")

LEAGUE_SLUGS = "('premier-league', 'serie-a', 'laliga', 'bundesliga', 'ligue-1')"


def big_league_cte(source: str = "player_valuations") -> str:
    """Big-league valuations from 2018 with names, as a CTE body."""
    return f"""
SELECT v.player_id, v.date, v.current_club_id, v.player_club_domestic_competition_id,
       {full_name_sql('p.first_name', 'p.last_name', True)} AS player_name,
       {valid_date_sql('v.date')} AS valuation_date,
       CAST(year({valid_date_sql('v.date')}) AS INTEGER) AS year,
       v.market_value_in_eur, c.name AS club_name, {LEAGUE_CASE} AS competition_name
FROM {source} v
JOIN competitions k ON k.competition_id = v.player_club_domestic_competition_id
     AND k.name IN {LEAGUE_SLUGS}
LEFT JOIN players p ON p.player_id = v.player_id
LEFT JOIN clubs c ON c.club_id = v.current_club_id
WHERE year({valid_date_sql('v.date')}) >= 2018
"""


BIG_LEAGUE_CTE = big_league_cte()

STAT_TABLE_NAMES = ("player_defense", "player_gca", "player_misc", "player_shooting",
                    "player_possession", "player_passing_type", "player_passing",
                    "player_standard_stats")
