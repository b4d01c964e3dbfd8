"""Declared schemas of the twelve raw sources.

Reading with a declared schema keeps types stable across files and lets the
Parquet reader prune columns without sampling data first.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Columns every stat table shares, in file order.
STAT_SHARED = ("rk int, player string, nation string, position string, squad string, "
               "comp string, age double, born double, season int, country string, "
               "continent string")

# Measures per stat table, all double unless typed here.
STAT_MEASURES = {
    "player_standard_stats": (
        "general_position string, age_range string, mp double, starts double, min double, "
        "ninety_mins_played double, goals double, assists double, goals_assists double, "
        "non_penalty_goals double, penalty_kicks double, penalty_kicks_attempted double, "
        "yellow_cards double, red_cards double, xg double, non_penalty_xg double, xag double, "
        "progressive_passes double, goals_per_90 double, assists_per_90 double, "
        "non_penalty_xg_per_90 double"),
    "player_shooting": (
        "goals double, shots double, shots_on_target double, shots_on_target_pct double, "
        "shots_per_90 double, goals_per_shot double, avg_shot_distance double, "
        "free_kick_shots double, xg double, non_penalty_xg_per_shot double, "
        "goals_minus_xg double"),
    "player_passing": (
        "passes_completed double, passes_attempted double, pass_completion_pct double, "
        "total_pass_distance double, progressive_pass_distance double, key_passes double, "
        "passes_into_final_third double, passes_into_penalty_area double, "
        "progressive_passes double, assists double, xa double"),
    "player_passing_type": (
        "live_ball_passes double, dead_ball_passes double, free_kick_passes double, "
        "through_balls double, switches double, crosses double, throw_ins double, "
        "corner_kicks double, passes_offside double, passes_blocked double"),
    "player_gca": (
        "shot_creating_actions double, sca_per_90 double, pass_live_sca double, "
        "take_on_sca double, goal_creating_actions double, gca_per_90 double, "
        "pass_live_gca double, defensive_action_gca double"),
    "player_defense": (
        "tackles double, tackles_won double, def_third_tackles double, "
        "dribblers_tackled double, challenges_lost double, tackle_pct double, blocks double, "
        "shots_blocked double, interceptions double, tackles_interceptions double, "
        "clearances double, errors double"),
    "player_possession": (
        "touches double, def_pen_area_touches double, att_pen_area_touches double, "
        "take_ons_attempted double, take_ons_successful double, take_on_succ_pct double, "
        "carries double, total_distance_carried double, progressive_carries double, "
        "miscontrols double, dispossessed double, passes_received double"),
    "player_misc": (
        "yellow_cards double, red_cards double, second_yellow_cards double, fouls double, "
        "fouls_drawn double, offsides double, crosses double, interceptions double, "
        "penalties_won double, penalties_conceded double, own_goals double, "
        "ball_recoveries double, aerials_won double, aerials_lost double, "
        "aerials_won_pct double"),
}

# The eight stat tables in the order the jobs process them.
STAT_TABLES = ("player_defense", "player_gca", "player_misc", "player_shooting",
               "player_possession", "player_passing_type", "player_passing",
               "player_standard_stats")

REGISTER_DDL = {
    "competitions": (
        "competition_id string, competition_code string, name string, sub_type string, "
        "type string, country_id int, country_name string, domestic_league_code string, "
        "confederation string, url string, is_major_national_league boolean"),
    "clubs": (
        "club_id long, club_code string, name string, domestic_competition_id string, "
        "squad_size int, average_age double, foreigners_number int, stadium_name string, "
        "stadium_seats int, net_transfer_record string, last_season int"),
    "players": (
        "player_id long, first_name string, last_name string, last_season int, "
        "current_club_id long, player_code string, country_of_birth string, "
        "country_of_citizenship string, date_of_birth string, sub_position string, "
        "position string, foot string, height_in_cm int, contract_expiration_date string, "
        "agent_name string, image_url string, url string, "
        "current_club_domestic_competition_id string, current_club_name string, "
        "market_value_in_eur long"),
    "player_valuations": (
        "player_id long, date string, market_value_in_eur long, current_club_id long, "
        "player_club_domestic_competition_id string"),
}

SOURCE_TABLES = tuple(REGISTER_DDL) + STAT_TABLES

# Columns that identify a stat row's listing.
STAT_KEYS = ("player", "season", "squad", "comp")


def ddl(name: str) -> str:
    if name in REGISTER_DDL:
        return REGISTER_DDL[name]
    return f"{STAT_SHARED}, {STAT_MEASURES[name]}"


def schema(name: str) -> StructType:
    return StructType.fromDDL(ddl(name))


def short_name(table: str) -> str:
    """Stat table name without the ``player_`` prefix."""
    return table[len("player_"):] if table.startswith("player_") else table


def column_names(name: str) -> list[str]:
    """Declared column names of a source, without a Spark session."""
    return [part.strip().split(" ")[0] for part in ddl(name).split(",")]
