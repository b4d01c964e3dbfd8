"""Physical plan checks: shapes that do not scale must not appear."""

import re

import pytest

from scoutlake.plans import analysis, cleaning, clubs, cohort, conform, profiling, valuations

JOBS = [
    valuations.valuations_denormalized, valuations.big_league_valuations,
    valuations.orphan_valuations, valuations.namesake_players, valuations.valued_season_keys,
    clubs.fuzzy_club_match, clubs.club_overlap, conform.conform_valuations,
    conform.name_season_pair_matches, profiling.top_missing_columns,
    profiling.missing_value_report, profiling.cohort_key_check, profiling.repeated_stat_keys,
    profiling.wide_merge_profile, profiling.usable_columns, cleaning.clean_stat_tables,
    cleaning.imputation_audit, cohort.select_cohort, cohort.build_star_schema,
    analysis.role_metrics, analysis.age_pairs, analysis.metric_zscores,
    analysis.performance_quintiles, analysis.league_value_boxes, analysis.season_value_boxes,
    analysis.value_evolution, analysis.metric_importance, analysis.league_bias,
    analysis.residual_outliers, analysis.predicted_vs_actual, analysis.residual_diagnostics,
    analysis.fit_summaries,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _bracket_groups(text: str) -> list[str]:
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start:i + 1])
    return groups


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators without a partition spec. The plan prints
    ``Window [exprs], [partition], [order]`` and leaves out empty lists."""
    found = []
    for line in plan.splitlines():
        idx = line.find("Window [")
        if idx < 0:
            continue
        groups = _bracket_groups(line[idx:])
        if len(groups) == 2 and re.search(r"\b(ASC|DESC)\b", groups[1]):
            found.append(line.strip())
    return found


def test_detector_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    bad = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(5).withColumn("r", F.row_number().over(
        Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert unpartitioned_windows(_plan(bad)) and not unpartitioned_windows(_plan(good))


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_unscalable_operators(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan, "row-at-a-time Python UDF"
    assert not unpartitioned_windows(plan)


def test_top_n_per_role_is_limited_before_the_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in _plan(analysis.residual_outliers(spark, sf0001))


def test_scans_prune_columns_and_push_filters(spark, sf0001):
    plan = _plan(valuations.big_league_valuations(spark, sf0001))
    assert "PushedFilters: [In(name, [bundesliga,laliga,ligue-1,premier-league,serie-a])" in plan
    assert "ReadSchema: struct<competition_id:string,name:string>" in plan
    assert "ReadSchema: struct<player_id:bigint,first_name:string,last_name:string>" in plan


def test_role_views_are_published(spark, sf0001):
    counts = {r["view_name"]: r for r in analysis.analysis_views(spark, sf0001).collect()}
    assert len(counts) == 16
    rows = analysis.role_metrics(spark, sf0001).where("role = 'Defender'")
    assert counts["vw_defender_multivar"]["row_count"] == rows.count()
    assert counts["vw_defender_multivar"]["valued_rows"] == rows.where("market_value_m IS NOT NULL").count()
    assert "conv_rate" not in spark.table("vw_forward_position_model").columns
    assert spark.table("vw_age_value_comparison_forward").columns == [
        "young_mv", "older_mv", "young_age", "older_age"]
