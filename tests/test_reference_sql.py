"""Each job against its own reference SQL, run on DuckDB over the same files."""

import pytest

from conftest import assert_same_rows, duck
from scoutlake.plans import analysis, cleaning, clubs, cohort, conform, profiling, valuations
from scoutlake.streaming import valuations as streaming

CASES = {
    "valuations_denormalized": (valuations.valuations_denormalized,
                                valuations.VALUATIONS_DENORMALIZED_SQL),
    "big_league_valuations": (valuations.big_league_valuations,
                              valuations.BIG_LEAGUE_VALUATIONS_SQL),
    "valuation_date_failures": (valuations.valuation_date_failures,
                                valuations.VALUATION_DATE_FAILURES_SQL),
    "orphan_valuations": (valuations.orphan_valuations, valuations.ORPHAN_VALUATIONS_SQL),
    "player_club_history": (valuations.player_club_history, valuations.PLAYER_CLUB_HISTORY_SQL),
    "namesake_players": (valuations.namesake_players, valuations.NAMESAKE_PLAYERS_SQL),
    "valued_season_keys": (valuations.valued_season_keys, valuations.VALUED_SEASON_KEYS_SQL),
    "season_club_lookup": (conform.season_club_lookup, conform.SEASON_CLUB_LOOKUP_SQL),
    "name_season_pair_matches": (conform.name_season_pair_matches,
                                 conform.NAME_SEASON_PAIR_MATCHES_SQL),
    "null_profile": (profiling.null_profile_job, profiling.NULL_PROFILE_SQL),
    "missing_cells_per_table": (profiling.missing_cells_per_table,
                                profiling.MISSING_CELLS_PER_TABLE_SQL),
    "top_missing_columns": (profiling.top_missing_columns, profiling.TOP_MISSING_COLUMNS_SQL),
    "cohort_key_check": (profiling.cohort_key_check, profiling.COHORT_KEY_CHECK_SQL),
    "repeated_stat_keys": (profiling.repeated_stat_keys, profiling.REPEATED_STAT_KEYS_SQL),
    "load_sources": (profiling.load_sources, profiling.LOAD_SOURCES_SQL),
    "club_name_cleaning": (clubs.club_name_cleaning, clubs.CLUB_NAME_CLEANING_SQL),
    "club_overlap": (clubs.club_overlap, clubs.CLUB_OVERLAP_SQL),
    "column_catalog": (profiling.column_catalog, profiling.COLUMN_CATALOG_SQL),
    "wide_merge_profile": (profiling.wide_merge_profile, profiling.WIDE_MERGE_PROFILE_SQL),
    "usable_columns": (profiling.usable_columns, profiling.USABLE_COLUMNS_SQL),
    "build_star_schema": (cohort.build_star_schema, cohort.BUILD_STAR_SCHEMA_SQL),
    "continent_mapping": (cleaning.continent_mapping, cleaning.CONTINENT_MAPPING_SQL),
    "clean_stat_tables": (cleaning.clean_stat_tables, cleaning.CLEAN_STAT_TABLES_SQL),
    "imputation_audit": (cleaning.imputation_audit, cleaning.IMPUTATION_AUDIT_SQL),
    "attach_player_ids": (cleaning.attach_player_ids, cleaning.ATTACH_PLAYER_IDS_SQL),
    "cohort_scores": (cohort.cohort_scores, cohort.COHORT_SCORES_SQL),
    "select_cohort": (cohort.select_cohort, cohort.SELECT_COHORT_SQL),
    "role_metrics": (analysis.role_metrics, analysis.ROLE_METRICS_SQL),
    "age_pairs": (analysis.age_pairs, analysis.AGE_PAIRS_SQL),
    "young_old_values": (analysis.young_old_values, analysis.YOUNG_OLD_VALUES_SQL),
    "metric_zscores": (analysis.metric_zscores, analysis.METRIC_ZSCORES_SQL),
    "performance_quintiles": (analysis.performance_quintiles,
                              analysis.PERFORMANCE_QUINTILES_SQL),
    "top_leagues_per_quintile": (analysis.top_leagues_per_quintile,
                                 analysis.TOP_LEAGUES_PER_QUINTILE_SQL),
    "metric_importance": (analysis.metric_importance, analysis.METRIC_IMPORTANCE_SQL),
    "season_value_means": (analysis.season_value_means, analysis.SEASON_VALUE_MEANS_SQL),
    "season_value_boxes": (analysis.season_value_boxes, analysis.SEASON_VALUE_BOXES_SQL),
    "young_old_value_boxes": (analysis.young_old_value_boxes,
                              analysis.YOUNG_OLD_VALUE_BOXES_SQL),
    "league_value_boxes": (analysis.league_value_boxes, analysis.LEAGUE_VALUE_BOXES_SQL),
    "league_year_values": (valuations.league_year_values,
                           streaming.STREAM_LEAGUE_YEAR_VALUES_SQL),
    "stream_big_league_valuations": (streaming.stream_big_league_valuations,
                                     streaming.STREAM_BIG_LEAGUE_VALUATIONS_SQL),
    "stream_league_year_values": (streaming.stream_league_year_values,
                                  streaming.STREAM_LEAGUE_YEAR_VALUES_SQL),
    "stream_season_club_coverage": (streaming.stream_season_club_coverage,
                                    streaming.STREAM_SEASON_CLUB_COVERAGE_SQL),
}


def _check(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    rows = df.collect()
    con = duck(folder)
    res = con.sql(sql)
    assert res.columns == df.columns, f"{res.columns} != {df.columns}"
    assert_same_rows(rows, res.fetchall(), df.columns)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
