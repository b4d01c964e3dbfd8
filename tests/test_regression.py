"""Distributed least squares against NumPy on the same rows."""

import math

import numpy as np
import pandas as pd
import pytest
from scoutlake.plans import analysis


def lstsq(X, y):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    n, k = X.shape
    ssr = float(resid @ resid)
    sst = float(((y - y.mean()) ** 2).sum())
    cov = ssr / (n - k) * np.linalg.pinv(X.T @ X)
    return beta, np.sqrt(np.diag(cov)), 1 - ssr / sst, ssr


@pytest.fixture(scope="module")
def view(spark, sf001):
    return analysis.role_metric_rows(analysis.Sources(spark, sf001)).toPandas()


def _complete(view, metrics):
    parts = []
    for role, names in metrics.items():
        part = view[view.role == role].dropna(subset=[*names, "market_value_m"])
        parts.append((role, names, part))
    return parts


def test_metric_importance_matches_numpy(spark, sf001, view):
    got = analysis.metric_importance(spark, sf001).toPandas().set_index(["role", "metric"])
    for role, names, part in _complete(view, analysis.ROLE_METRICS):
        r2s = {}
        for m in names:
            X = np.column_stack([np.ones(len(part)), part[m].to_numpy()])
            beta, _, r2, _ = lstsq(X, part["market_value_m"].to_numpy())
            row = got.loc[(role, m)]
            assert row["n"] == len(part)
            assert row["slope"] == pytest.approx(beta[1], rel=1e-7)
            assert row["intercept"] == pytest.approx(beta[0], rel=1e-7)
            assert row["r_squared"] == pytest.approx(r2, rel=1e-7)
            r2s[m] = r2
        for m in names:
            assert got.loc[(role, m), "rank"] == 1 + sum(v > r2s[m] for v in r2s.values())


def test_multivariate_and_outliers_match_numpy(spark, sf001, view):
    coefs = analysis.multivar_coefficients(spark, sf001).toPandas()
    outliers = analysis.residual_outliers(spark, sf001).toPandas()
    diags = analysis.residual_diagnostics(spark, sf001).toPandas().set_index("role")
    for role, names, part in _complete(view, analysis.ROLE_METRICS):
        X = np.column_stack([np.ones(len(part)), part[list(names)].to_numpy()])
        y = part["market_value_m"].to_numpy()
        beta, se, _, _ = lstsq(X, y)
        got = coefs[coefs.role == role].set_index("term")
        for i, term in enumerate(["const", *names]):
            assert got.loc[term, "estimate"] == pytest.approx(beta[i], rel=1e-6, abs=1e-9)
            assert got.loc[term, "std_error"] == pytest.approx(se[i], rel=1e-6)
        resid = y - X @ beta
        ranked = part.assign(residual=resid)
        over = set(ranked.nlargest(10, "residual")[["player_name", "season_text"]]
                   .itertuples(index=False, name=None))
        mine = outliers[(outliers.role == role) & (outliers.type == "Over-valued")]
        assert set(mine[["player_name", "season_text"]].itertuples(index=False, name=None)) == over
        # Diagnostics.
        n = len(resid)
        c = resid - resid.mean()
        m2 = (c ** 2).mean()
        skew = (c ** 3).mean() / m2 ** 1.5
        kurt = (c ** 4).mean() / m2 ** 2
        assert diags.loc[role, "skew"] == pytest.approx(skew, rel=1e-6)
        assert diags.loc[role, "kurtosis"] == pytest.approx(kurt, rel=1e-6)
        jb = n / 6 * (skew ** 2 + (kurt - 3) ** 2 / 4)
        assert diags.loc[role, "jarque_bera"] == pytest.approx(jb, rel=1e-6)
        ordered = ranked.sort_values(["player_name", "season_text"],
                                     key=lambda s: s.map(lambda v: v.encode("utf-8")))
        r = ordered["residual"].to_numpy()
        dw = float((np.diff(r) ** 2).sum() / (r ** 2).sum())
        assert diags.loc[role, "durbin_watson"] == pytest.approx(dw, rel=1e-6)


def test_season_effects_match_group_means(spark, sf001, view):
    got = analysis.value_evolution(spark, sf001).toPandas()
    valued = view.dropna(subset=["market_value_m"])
    for scope, part in [("All Players", valued)] + [(r, valued[valued.role == r])
                                                     for r in analysis.ROLES]:
        means = part.groupby("season")["market_value_m"].mean()
        base = means.index.min()
        mine = got[got.scope == scope].set_index("season")
        assert mine.loc[base, "estimate"] == pytest.approx(means[base], rel=1e-9)
        for s in means.index:
            if s != base:
                assert mine.loc[s, "estimate"] == pytest.approx(means[s] - means[base],
                                                                rel=1e-7, abs=1e-9)
            assert mine.loc[s, "n"] == (part.season == s).sum()
        # Standard errors from the dummy design.
        levels = sorted(means.index)
        X = np.column_stack([np.ones(len(part))] +
                            [(part.season == s).to_numpy(float) for s in levels[1:]])
        _, se, _, _ = lstsq(X, part["market_value_m"].to_numpy())
        assert mine.loc[levels[0], "std_error"] == pytest.approx(se[0], rel=1e-7)
        for i, s in enumerate(levels[1:], start=1):
            assert mine.loc[s, "std_error"] == pytest.approx(se[i], rel=1e-7)


def test_age_value_fit_and_band(spark, sf001):
    pairs = analysis.young_old_values(spark, sf001).toPandas()
    pairs = pairs[pairs.player_type == "Young"]
    fits = analysis.age_value_analysis(spark, sf001).toPandas().set_index("role")
    band = analysis.regression_band(spark, sf001).toPandas()
    for role, part in pairs.groupby("role"):
        x, y = part.age_gap.to_numpy(), part.value_gap.to_numpy()
        X = np.column_stack([np.ones(len(x)), x])
        beta, se, r2, ssr = lstsq(X, y)
        assert fits.loc[role, "slope"] == pytest.approx(beta[1], rel=1e-7)
        assert fits.loc[role, "slope_std_error"] == pytest.approx(se[1], rel=1e-6)
        assert fits.loc[role, "r_squared"] == pytest.approx(r2, rel=1e-7)
        b = band[band.role == role].sort_values("point")
        assert len(b) == 100
        assert b.x.iloc[0] == pytest.approx(x.min()) and b.x.iloc[-1] == pytest.approx(x.max())
        assert np.allclose(b.fitted, beta[0] + beta[1] * b.x, rtol=1e-7)


def test_role_comparison_and_summaries_match_numpy(spark, sf001, view):
    comp = analysis.role_comparison(spark, sf001).toPandas().set_index("role")
    summ = analysis.fit_summaries(spark, sf001).toPandas()
    pos = summ[summ.model == "position"].set_index("group")
    for role, names, part in _complete(view, analysis.POSITION_METRICS):
        X = np.column_stack([np.ones(len(part)), part[list(names)].to_numpy()])
        y = part["market_value_m"].to_numpy()
        beta, _, r2, ssr = lstsq(X, y)
        n, k = X.shape
        assert comp.loc[role, "n"] == n
        assert comp.loc[role, "intercept"] == pytest.approx(beta[0], rel=1e-6)
        assert comp.loc[role, "r_squared"] == pytest.approx(r2, rel=1e-7)
        f = (r2 / (k - 1)) / ((1 - r2) / (n - k))
        assert pos.loc[role, "f_stat"] == pytest.approx(f, rel=1e-6)
        assert pos.loc[role, "df_model"] == k - 1 and pos.loc[role, "df_resid"] == n - k
        assert pos.loc[role, "adj_r_squared"] == pytest.approx(
            1 - (1 - r2) * (n - 1) / (n - k), rel=1e-7)
    assert set(summ.model) == {"age_value", "multivar", "position", "season"}


def test_durbin_watson_across_range_partitions(spark):
    rng = np.random.default_rng(4)
    rows = [(g, f"p{i:04d}", "2020", float(v)) for g in ["a", "b"]
            for i, v in enumerate(rng.normal(size=300))]
    df = spark.createDataFrame(rows, "role string, player_name string, season_text string, "
                                     "residual double")
    got = {r["role"]: r["durbin_watson"] for r in analysis.durbin_watson(
        df, "role", ["player_name", "season_text"], partitions=7).collect()}
    for g in ["a", "b"]:
        r = np.array([v for gg, _, _, v in sorted(rows) if gg == g])
        assert got[g] == pytest.approx(float((np.diff(r) ** 2).sum() / (r ** 2).sum()), rel=1e-9)
