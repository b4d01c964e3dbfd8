"""Sketch-based jobs against exact answers on the same data."""

import numpy as np
import pandas as pd

from conftest import duck
from scoutlake.plans import analysis, valuations
from scoutlake.plans.sqlparts import BIG_LEAGUE_CTE


def test_approx_distinct_players_within_five_percent(spark, sf001):
    got = valuations.approx_distinct_valued_players(spark, sf001).toPandas()
    exact = duck(sf001).sql(f"""WITH big AS ({BIG_LEAGUE_CTE})
        SELECT competition_name, year, count(*) AS valuations,
               count(DISTINCT player_id) AS players FROM big GROUP BY 1, 2""").df()
    m = got.merge(exact, on=["competition_name", "year"], suffixes=("", "_exact"))
    assert len(m) == len(exact) == len(got)
    assert (m.valuations == m.valuations_exact).all()
    assert (abs(m.players - m.players_exact) <= 0.05 * m.players_exact).all()


def test_approx_quartiles_within_rank_tolerance(spark, sf001):
    got = valuations.approx_season_value_quartiles(spark, sf001).toPandas()
    rows = duck(sf001).sql(f"""WITH big AS ({BIG_LEAGUE_CTE})
        SELECT competition_name, year, market_value_in_eur AS v FROM big
        WHERE market_value_in_eur IS NOT NULL""").df()
    for (comp, year), part in rows.groupby(["competition_name", "year"]):
        vals = np.sort(part.v.to_numpy())
        n = len(vals)
        mine = got[(got.competition_name == comp) & (got.year == year)].iloc[0]
        assert mine.n == n
        for col, p in [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]:
            lo = np.searchsorted(vals, mine[col], "left")
            hi = np.searchsorted(vals, mine[col], "right")
            target = p * n
            assert lo <= hi and mine[col] in vals
            assert min(abs(r - target) for r in range(lo, hi + 1)) <= 0.01 * n + 1


def test_approx_quintiles_differ_by_at_most_one_near_edges(spark, sf001):
    exact = analysis.performance_quintiles(spark, sf001).toPandas()
    approx = analysis.approx_performance_quintiles(spark, sf001).toPandas()
    m = exact.merge(approx, on=["player_name", "season_text", "role"], suffixes=("", "_a"))
    assert len(m) == len(exact)
    assert ((m.perf_q - m.perf_q_a).abs() <= 1).all()
    share_exact = (m.perf_q == m.perf_q_a).mean()
    assert share_exact > 0.95
