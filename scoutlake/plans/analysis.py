"""Market-value analyses over one row per outfield player-season.

``role_metric_rows`` builds the shared view: per-90 performance metrics from
five stat tables and the market value of that year, in millions. Every
analysis reads it: age pairs, metric importance, league bias with league
fixed effects, season effects, multivariate residual outliers and the role
comparison. Regressions are fitted from distributed moments
(``operators.regression``); quantiles are exact and distributed
(``operators.quantiles``) unless an ``approx_`` job says otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from scoutlake.functions import full_name, row_label, safe_divide, valid_date
from scoutlake.operators.columns import distinct_rows
from scoutlake.operators.distributions import dagostino_k2
from scoutlake.operators.quantiles import approx_quantiles, box_stats, exact_quantiles
from scoutlake.operators.regression import coefficient_table, fit_ols, fit_summary, predict
from scoutlake.plans.common import Sources, union_all
from scoutlake.plans.sqlparts import full_name_sql, valid_date_sql
from scoutlake.session import materialize, range_partitions, ship_package

ROLES = ("Forward", "Midfielder", "Defender")

# The five metrics that describe each role, in a fixed order.
ROLE_METRICS = {
    "Forward": ("goals_per_90", "assists_per_90", "npxg_per90", "conv_rate", "sca_per90"),
    "Midfielder": ("assists_per_90", "progressive_passes_per90", "pass_accuracy",
                   "sca_per90", "tackles_per90"),
    "Defender": ("tackles_per90", "interceptions_per90", "clearances_per90",
                 "blocks_per90", "pass_accuracy"),
}

# Metrics of the per-role position model: forwards leave out conversion rate.
POSITION_METRICS = {
    "Forward": ("goals_per_90", "assists_per_90", "npxg_per90", "sca_per90"),
    "Midfielder": ROLE_METRICS["Midfielder"],
    "Defender": ROLE_METRICS["Defender"],
}

ALL_SCOPE = "All Players"

METRIC_COLUMNS = ("goals_per_90", "assists_per_90", "npxg_per90", "conv_rate", "sca_per90",
                  "progressive_passes_per90", "pass_accuracy", "tackles_per90",
                  "interceptions_per90", "clearances_per90", "blocks_per90")

VIEW_COLUMNS = ("player_name", "season_text", "role", "competition", "market_value_m",
                *METRIC_COLUMNS)



def _key_sums(df: DataFrame, cols) -> DataFrame:
    """Exact repeat rows count once; then sums per (player, season)."""
    return distinct_rows(df, ["player", "season", *cols]).groupBy("player", "season").agg(
        *[F.sum(c).alias(c) for c in cols])


def yearly_market_values(vals: DataFrame, players: DataFrame) -> DataFrame:
    """Per register full name and calendar year: the value of the latest
    valid-dated valuation (equal dates take the highest value), in millions.

    Valuations are reduced per (player_id, year) before the name join, so
    the join sees one row per player and year.
    """
    dated = vals.select("player_id", valid_date("date").alias("d"), "market_value_in_eur") \
        .where(F.col("d").isNotNull())
    best = F.max(F.struct("d", "market_value_in_eur"))
    per_id = dated.groupBy("player_id", F.year("d").alias("season")).agg(best.alias("b"))
    names = players.select("player_id", full_name("first_name", "last_name").alias("player"))
    per_name = per_id.join(names, "player_id").groupBy("player", "season").agg(
        F.max("b").alias("b"))
    return per_name.select("player", "season",
                           (F.col("b.market_value_in_eur") / 1e6).alias("market_value_m"))


def role_metric_rows(s: Sources) -> DataFrame:
    """The analysis view with the extra columns ``season`` (int) and ``age``
    (smallest age among the key's standard rows)."""
    std = distinct_rows(s.table("player_standard_stats"),
                        ["player", "season", "general_position", "comp", "age", "goals",
                         "assists", "ninety_mins_played", "non_penalty_xg"])
    base = std.groupBy("player", "season").agg(
        F.min(F.when(F.col("general_position").isin(list(ROLES)),
                     F.col("general_position"))).alias("role"),
        F.min("comp").alias("competition"), F.min("age").alias("age"),
        *[F.sum(c).alias(c) for c in ("goals", "assists", "ninety_mins_played",
                                      "non_penalty_xg")]).where(F.col("role").isNotNull())
    shooting = _key_sums(s.table("player_shooting"), ["shots"])
    passing = _key_sums(s.table("player_passing"),
                        ["progressive_passes", "passes_completed", "passes_attempted"])
    gca = _key_sums(s.table("player_gca"), ["shot_creating_actions"])
    defense = _key_sums(s.table("player_defense"),
                        ["tackles", "interceptions", "clearances", "blocks"])
    mv = yearly_market_values(s.valuations, s.players)
    rows = reduce(lambda a, b: a.join(b, ["player", "season"], "left"),
                  [base, shooting, passing, gca, defense, mv])
    n90 = F.col("ninety_mins_played")
    return rows.select(
        F.col("player").alias("player_name"), F.col("season").cast("string").alias("season_text"),
        "role", "competition", "market_value_m",
        safe_divide(F.col("goals"), n90).alias("goals_per_90"),
        safe_divide(F.col("assists"), n90).alias("assists_per_90"),
        safe_divide(F.col("non_penalty_xg"), n90).alias("npxg_per90"),
        safe_divide(F.col("goals"), F.col("shots")).alias("conv_rate"),
        safe_divide(F.col("shot_creating_actions"), n90).alias("sca_per90"),
        safe_divide(F.col("progressive_passes"), n90).alias("progressive_passes_per90"),
        safe_divide(F.col("passes_completed") * 100.0, F.col("passes_attempted"))
        .alias("pass_accuracy"),
        safe_divide(F.col("tackles"), n90).alias("tackles_per90"),
        safe_divide(F.col("interceptions"), n90).alias("interceptions_per90"),
        safe_divide(F.col("clearances"), n90).alias("clearances_per90"),
        safe_divide(F.col("blocks"), n90).alias("blocks_per90"),
        "season", "age")


def _rows(s: Sources) -> DataFrame:
    """The analysis view, built once per job and checkpointed: most
    analyses read it from several branches (statistics joined back, fits
    and predictions)."""
    cached = getattr(s, "_role_rows", None)
    if cached is None:
        cached = materialize(role_metric_rows(s))
        s._role_rows = cached
    return cached


def role_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per outfield player-season: per-90 metrics and value (m)."""
    return role_metric_rows(Sources(spark, data_dir)).select(*VIEW_COLUMNS)


def publish_role_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Register the sixteen temporary views that the analyses read, and
    return them by name: per role the age comparison and four cuts of its
    metrics, and the value evolution over all roles.

    The club of a player-season is the first of its squads by name.
    """
    s = Sources(spark, data_dir)
    rows = _rows(s)
    squads = s.table("player_standard_stats").groupBy(
        F.col("player").alias("player_name"), "season").agg(F.min("squad").alias("club_name"))
    rows = rows.join(squads, ["player_name", "season"], "left")
    pairs = age_pair_rows(rows)
    views = {"vw_market_value_evolution": rows.select(
        "role", F.col("season").alias("season_year"), "market_value_m")}
    for role in ROLES:
        own, metrics = rows.where(F.col("role") == role), list(ROLE_METRICS[role])
        label, names = role.lower(), ["player_name", "season_text"]
        position = [m for m in metrics if role != "Forward" or m != "conv_rate"]
        views |= {
            f"vw_age_value_comparison_{label}": pairs.where(F.col("role") == role).select(
                "young_mv", "older_mv", "young_age", "older_age"),
            f"vw_{label}_metric_importance": own.select("market_value_m", *metrics),
            f"vw_{label}_multivar": own.select(*names, "market_value_m", *metrics),
            f"vw_{label}_position_model": own.select("market_value_m", *position),
            f"vw_{label}_perf_league_bias": own.select(
                *names, "club_name", "competition", "market_value_m", *metrics)}
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def analysis_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analysis views and count the rows that each one offers."""
    counts = [view.agg(
        F.lit(name).alias("view_name"), F.count("*").alias("row_count"),
        F.count("market_value_m" if "market_value_m" in view.columns else F.lit(1)).alias("valued_rows"))
        for name, view in publish_role_views(spark, data_dir).items()]
    return reduce(DataFrame.unionByName, counts)


def _role_metric(i: int, metrics=ROLE_METRICS) -> Column:
    """The role's i-th metric (0-based) as one column over all roles."""
    expr = None
    for role, names in metrics.items():
        if i >= len(names):
            continue
        cond = F.col("role") == role
        expr = F.when(cond, F.col(names[i])) if expr is None else expr.when(cond, F.col(names[i]))
    return expr


def _metric_name(i: int, metrics=ROLE_METRICS) -> Column:
    expr = None
    for role, names in metrics.items():
        if i >= len(names):
            continue
        cond = F.col("role") == role
        expr = F.when(cond, F.lit(names[i])) if expr is None else expr.when(cond, F.lit(names[i]))
    return expr


# Age pairs and their values.

def age_pair_rows(rows: DataFrame) -> DataFrame:
    """Youngest against oldest valued player per (role, season, league).

    ``min`` over (age, name, value) and over (-age, name, value) find both
    ends in one partial aggregate; the lowest name wins among equal ages.
    """
    valued = rows.where(F.col("market_value_m").isNotNull() & F.col("age").isNotNull())
    ends = valued.groupBy("role", "season", "competition").agg(
        F.min(F.struct("age", "player_name", "market_value_m")).alias("y"),
        F.min(F.struct((-F.col("age")).alias("neg_age"), "player_name", "market_value_m"))
        .alias("o"))
    return ends.where(F.col("y.age") != -F.col("o.neg_age")).select(
        "role", "season", "competition", F.col("y.age").alias("young_age"),
        (-F.col("o.neg_age")).alias("older_age"),
        (F.col("y.market_value_m") * 1e6).alias("young_mv"),
        (F.col("o.market_value_m") * 1e6).alias("older_mv"))


def age_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Youngest and oldest valued players of each role, season and league."""
    return age_pair_rows(_rows(Sources(spark, data_dir)))


def young_old_rows(pairs: DataFrame) -> DataFrame:
    gaps = pairs.select(
        "role", "season", "competition", "young_mv", "older_mv",
        (F.col("older_age") - F.col("young_age")).alias("age_gap"),
        ((F.col("young_mv") - F.col("older_mv")) / 1e6).alias("value_gap"))
    both = F.explode(F.array(
        F.struct(F.lit("Young").alias("player_type"),
                 (F.col("young_mv") / 1e6).alias("market_value_m")),
        F.struct(F.lit("Old").alias("player_type"),
                 (F.col("older_mv") / 1e6).alias("market_value_m"))))
    return gaps.select("role", "season", "competition", both.alias("t"), "age_gap",
                       "value_gap").select("role", "season", "competition", "t.player_type",
                                           "t.market_value_m", "age_gap", "value_gap")


def young_old_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each age pair as a Young and an Old row, with gaps."""
    return young_old_rows(age_pairs(spark, data_dir))


def young_old_value_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of Young and Old values per role."""
    return box_stats(young_old_values(spark, data_dir), "market_value_m",
                     ["role", "player_type"])


def _age_value_fit(s: Sources) -> tuple[DataFrame, DataFrame]:
    pairs = young_old_rows(age_pair_rows(_rows(s))).where(F.col("player_type") == "Young")
    return fit_ols(pairs, "value_gap", ["age_gap"], ["role"]), pairs


def age_value_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role: value gap (young minus old, m) on age gap."""
    fit, _ = _age_value_fit(Sources(spark, data_dir))
    fit = fit.where(F.col("n") >= 2)
    return fit.groupBy("role").agg(
        F.max("n").alias("n"),
        F.max(F.when(F.col("kind") == "const", F.col("estimate"))).alias("intercept"),
        F.max(F.when(F.col("kind") == "slope", F.col("estimate"))).alias("slope"),
        F.max(F.when(F.col("kind") == "slope", F.col("std_error"))).alias("slope_std_error"),
        F.max(F.when(F.col("kind") == "slope", F.col("p_value"))).alias("slope_p_value"),
        F.max("r_squared").alias("r_squared"))


def regression_band(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Fitted line and 95% confidence band of value gap on age gap, over
    evenly spaced points of the observed age-gap range, per role."""
    fit, pairs = _age_value_fit(Sources(spark, data_dir))
    line = fit.where(F.col("n") >= 2).groupBy("role").agg(
        F.max(F.when(F.col("kind") == "const", F.col("estimate"))).alias("a"),
        F.max(F.when(F.col("kind") == "slope", F.col("estimate"))).alias("b"),
        F.max("ssr").alias("ssr"), F.max("t_crit").alias("t_crit"))
    xs = pairs.na.drop(subset=["age_gap", "value_gap"]).groupBy("role").agg(
        F.count(F.lit(1)).alias("n"), F.min("age_gap").alias("x_min"),
        F.max("age_gap").alias("x_max"), F.avg("age_gap").alias("x_mean"),
        (F.var_pop("age_gap") * F.count(F.lit(1))).alias("sxx"))
    grid = line.join(xs, "role").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("x_min") + F.col("point") * (F.col("x_max") - F.col("x_min")) / float(points - 1)
    defined = (F.col("n") > 2) & (F.col("sxx") > 0)
    s = F.sqrt(F.col("ssr") / (F.col("n") - 2))
    half = F.col("t_crit") * s * F.sqrt(1.0 / F.col("n") + (F.col("x") - F.col("x_mean")) ** 2
                                        / F.col("sxx"))
    out = grid.withColumn("x", x).withColumn("fitted", F.col("a") + F.col("b") * F.col("x"))
    return out.select("role", "point", "x", "fitted",
                      F.when(defined, F.col("fitted") - half).alias("lower"),
                      F.when(defined, F.col("fitted") + half).alias("upper"))


# Performance scores and quintiles.

def zscore_rows(rows: DataFrame) -> DataFrame:
    """z1..z5 of the role's metrics within the role, and their sum."""
    metric_cols = [_role_metric(i).alias(f"__m{i}") for i in range(5)]
    m = rows.select("*", *metric_cols)
    stats = m.groupBy("role").agg(
        *[F.avg(f"__m{i}").alias(f"__mean{i}") for i in range(5)],
        *[F.stddev_pop(f"__m{i}").alias(f"__sd{i}") for i in range(5)])
    # One row per role.
    z = m.join(F.broadcast(stats), "role")
    zs = [F.when(F.col(f"__m{i}").isNotNull() & (F.col(f"__sd{i}") != 0),
                 (F.col(f"__m{i}") - F.col(f"__mean{i}")) / F.col(f"__sd{i}")).alias(f"z{i + 1}")
          for i in range(5)]
    z = z.select(*rows.columns, *zs)
    score = reduce(lambda a, b: a + b, [F.coalesce(F.col(f"z{i}"), F.lit(0.0))
                                        for i in range(1, 6)])
    return z.withColumn("perf_score", score)


def metric_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role-standardised metrics and the summed performance score."""
    z = zscore_rows(_rows(Sources(spark, data_dir)))
    return z.select("player_name", "season_text", "role", "z1", "z2", "z3", "z4", "z5",
                    "perf_score")


QUINTILE_EDGES = ("e0", "e1", "e2", "e3", "e4", "e5")


def quintile_edges(z: DataFrame) -> DataFrame:
    """Exact 0/20/40/60/80/100% edges of perf_score per role, with a flag
    for coinciding edges."""
    edges = exact_quantiles(z, "perf_score", ["role"], [0.0, 0.2, 0.4, 0.6, 0.8, 1.0],
                            list(QUINTILE_EDGES))
    return flag_coinciding(edges)


def flag_coinciding(edges: DataFrame) -> DataFrame:
    dup = reduce(lambda a, b: a | b, [F.col(f"e{i}") == F.col(f"e{i + 1}") for i in range(5)])
    return edges.withColumn("edges_coincide", dup)


def assign_quintiles(z: DataFrame, edges: DataFrame) -> DataFrame:
    """perf_q = number of inner edges strictly below the score (0..4)."""
    good = edges.where(~F.col("edges_coincide")).select("role", "e1", "e2", "e3", "e4")
    q = reduce(lambda a, b: a + b, [(F.col("perf_score") > F.col(f"e{i}")).cast("int")
                                    for i in range(1, 5)])
    return z.join(F.broadcast(good), "role").withColumn("perf_q", q).drop("e1", "e2", "e3", "e4")


def quintile_rows(s: Sources) -> DataFrame:
    z = materialize(zscore_rows(_rows(s)))
    return materialize(assign_quintiles(z, quintile_edges(z)))


def performance_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance quintile 0..4 of each player-season within its role."""
    return quintile_rows(Sources(spark, data_dir)).select(
        "player_name", "season_text", "role", "perf_score", "perf_q")


def quintile_edge_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles whose quantile edges coincide; they get no quintile rows."""
    z = zscore_rows(_rows(Sources(spark, data_dir)))
    return quintile_edges(z).where(F.col("edges_coincide")).select(
        "role", *QUINTILE_EDGES,
        F.lit("quantile edges coincide; bins are not unique").alias("error"))


def approx_performance_quintiles(spark: SparkSession, data_dir: str,
                                 accuracy: int = 1000) -> DataFrame:
    """Quintiles from sketch-based edges (rank error at most n / accuracy),
    for roles too large for exact edges; ties share a bin. As with exact
    edges, a role whose edges coincide has no rows."""
    z = zscore_rows(_rows(Sources(spark, data_dir)))
    edges = flag_coinciding(approx_quantiles(z, "perf_score", ["role"], [0.0, 0.2, 0.4, 0.6, 0.8, 1.0],
                                             list(QUINTILE_EDGES), accuracy))
    return assign_quintiles(z, edges).select("player_name", "season_text", "role", "perf_score", "perf_q")


def top_league_groups(q: DataFrame, k: int = 5) -> DataFrame:
    """Per (role, perf_q): the k leagues with the most rows (ties at the cut
    resolved by league name)."""
    counts = (q.where(F.col("competition").isNotNull())
              .groupBy("role", "perf_q", "competition").agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("role", "perf_q").orderBy(F.col("rows").desc(), "competition")
    return counts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k).drop("__r")


def top_leagues_per_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest leagues of each role and performance quintile."""
    return top_league_groups(quintile_rows(Sources(spark, data_dir)))


def league_value_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value boxes per league within role and quintile, busiest leagues only."""
    q = quintile_rows(Sources(spark, data_dir))
    kept = top_league_groups(q).select("role", "perf_q", "competition")
    rows = q.where(F.col("market_value_m").isNotNull()).join(
        kept, ["role", "perf_q", "competition"], "left_semi")
    return box_stats(rows, "market_value_m", ["role", "perf_q", "competition"])


# Season effects.

def _scoped(rows: DataFrame) -> DataFrame:
    """Each valued row once in the overall scope and once in its role's."""
    valued = rows.where(F.col("market_value_m").isNotNull())
    return valued.withColumn("scope", F.explode(F.array(F.lit(ALL_SCOPE), F.col("role"))))


def season_value_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean value (m) per season, overall and per role."""
    scoped = _scoped(_rows(Sources(spark, data_dir)))
    return scoped.groupBy("scope", "season").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("market_value_m").alias("mean_value_m"))


def season_value_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value boxes per season, overall and per role (no outlier points)."""
    scoped = _scoped(_rows(Sources(spark, data_dir)))
    return box_stats(scoped, "market_value_m", ["scope", "season"], with_outliers=False)


def _season_fit(s: Sources) -> DataFrame:
    scoped = _scoped(_rows(s)).withColumn(
        "__season_key", F.lpad(F.col("season").cast("string"), 11, "0"))
    return fit_ols(scoped, "market_value_m", [], ["scope"], level="__season_key")


def value_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season effects against the earliest season, overall and per role:
    the baseline's mean, and each other season's difference from it."""
    fit = _season_fit(Sources(spark, data_dir))
    return fit.select("scope", F.col("term").cast("int").alias("season"),
                      F.col("level_n").alias("n"), "estimate", "std_error", "t_value",
                      "p_value", "ci_low", "ci_high")


# Metric importance and league bias.

def _complete(rows: DataFrame, metrics=ROLE_METRICS) -> DataFrame:
    """Rows whose role metrics and value are all present, with the role's
    metrics as generic columns x1..xp."""
    p = max(len(v) for v in metrics.values())
    xs = [_role_metric(i, metrics).alias(f"x{i + 1}") for i in range(p)]
    out = rows.where(F.col("role").isin(list(metrics))).select("*", *xs)
    cond = F.col("market_value_m").isNotNull()
    for i in range(p):
        cond = cond & F.col(f"x{i + 1}").isNotNull()
    return out.where(cond)


def _single_metric_fits(s: Sources) -> DataFrame:
    data = _complete(_rows(s))
    long = data.select("role", "market_value_m", F.explode(F.array(*[
        F.struct(_metric_name(i).alias("metric"), F.col(f"x{i + 1}").alias("x"))
        for i in range(5)])).alias("m")).select("role", "m.metric", "market_value_m", "m.x")
    return fit_ols(long, "market_value_m", ["x"], ["role", "metric"])


def metric_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each role metric alone against value, ranked by R²."""
    fit = _single_metric_fits(Sources(spark, data_dir))
    per = fit.groupBy("role", "metric").agg(
        F.max("n").alias("n"),
        F.max(F.when(F.col("kind") == "const", F.col("estimate"))).alias("intercept"),
        F.max(F.when(F.col("kind") == "slope", F.col("estimate"))).alias("slope"),
        F.max("r_squared").alias("r_squared"))
    w = Window.partitionBy("role").orderBy(F.col("r_squared").desc_nulls_last())
    return per.withColumn("rank", F.rank().over(w))


def metric_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of every single-metric fit."""
    fit = _single_metric_fits(Sources(spark, data_dir))
    table = coefficient_table(fit, ["role", "metric"])
    return table.withColumn("term", F.when(F.col("term") == "x", F.col("metric"))
                            .otherwise(F.col("term")))


def league_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """League premiums at equal performance: value on score plus league
    indicators (first league alphabetically is the baseline), per role."""
    z = zscore_rows(_rows(Sources(spark, data_dir)))
    rows = z.where(F.col("market_value_m").isNotNull() & F.col("competition").isNotNull())
    fit = fit_ols(rows, "market_value_m", ["perf_score"], ["role"], level="competition")
    term = F.when(F.col("kind") == "const", F.lit("Intercept")).otherwise(F.col("term"))
    return fit.select("role", term.alias("term"), "n", "estimate", "std_error", "t_value",
                      "p_value", "ci_low", "ci_high")


# Multivariate models: residual outliers, diagnostics, role comparison.

def _multivar(s: Sources) -> tuple[DataFrame, DataFrame]:
    data = materialize(_complete(_rows(s)))
    xs = [f"x{i}" for i in range(1, 6)]
    fit = fit_ols(data, "market_value_m", xs, ["role"])
    pred = predict(data, fit, xs, ["role"]).withColumn(
        "residual", F.col("market_value_m") - F.col("predicted"))
    pred = materialize(pred.select("role", "player_name", "season_text", "market_value_m",
                                   "predicted", "residual"))
    return fit, pred


def _name_terms(fit: DataFrame, metrics=ROLE_METRICS) -> DataFrame:
    """Relabel generic predictors x1..xp with the role's metric names."""
    expr = F.col("term")
    for role, names in metrics.items():
        for i, name in enumerate(names):
            expr = F.when((F.col("role") == role) & (F.col("term") == f"x{i + 1}"),
                          F.lit(name)).otherwise(expr)
    return fit.withColumn("term", expr)


def residual_outliers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most over- and under-valued player-seasons of each role.

    ``row_number() <= n`` per role is planned as a window group limit, which
    keeps only each partition's top n before the shuffle.
    """
    _, pred = _multivar(Sources(spark, data_dir))
    base = pred.select("role", "player_name", "season_text", "residual")
    order_keys = ["player_name", "season_text"]
    over = base.withColumn("__r", F.row_number().over(Window.partitionBy("role").orderBy(
        F.col("residual").desc(), *order_keys))).where(F.col("__r") <= n) \
        .withColumn("type", F.lit("Over-valued"))
    under = base.withColumn("__r", F.row_number().over(Window.partitionBy("role").orderBy(
        F.col("residual").asc(), *order_keys))).where(F.col("__r") <= n) \
        .withColumn("type", F.lit("Under-valued"))
    both = over.unionByName(under)
    return both.select("role", "type",
                       row_label(F.col("player_name"), F.col("season_text")).alias("label"),
                       "player_name", "season_text", "residual")


def multivar_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of each role's multivariate value model."""
    fit, _ = _multivar(Sources(spark, data_dir))
    return coefficient_table(_name_terms(fit), ["role"])


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample predicted and actual value per row, with each role's
    predicted range for the identity line."""
    _, pred = _multivar(Sources(spark, data_dir))
    span = pred.groupBy("role").agg(F.min("predicted").alias("line_min"),
                                    F.max("predicted").alias("line_max"))
    return pred.join(F.broadcast(span), "role").select(
        "role", "player_name", "season_text", "predicted",
        F.col("market_value_m").alias("actual"), "residual", "line_min", "line_max")


def durbin_watson(res: DataFrame, group: str, order, value: str = "residual",
                  partitions: int | None = None) -> DataFrame:
    """Durbin-Watson statistic per group over rows in ``order``.

    Rows are range-partitioned by (group, order), so consecutive rows are
    neighbours inside a partition except at partition boundaries. Each
    partition sums its own squared differences and reports its first and
    last value per group; the boundary pairs are added from that small
    table. No group is gathered into one task.
    """
    order = list(order)
    parts = partitions or range_partitions(res)
    ranged = (res.select(group, *order, value).repartitionByRange(parts, group, *order)
              .withColumn("__pid", F.spark_partition_id()))
    w = Window.partitionBy("__pid", group).orderBy(*order)
    with_prev = ranged.withColumn("__prev", F.lag(value).over(w))
    pos = F.struct(*[F.col(c) for c in order])
    partial = with_prev.groupBy("__pid", group).agg(
        F.sum((F.col(value) - F.col("__prev")) ** 2).alias("__inner"),
        F.sum(F.col(value) ** 2).alias("__ss"),
        F.min_by(value, pos).alias("__first"), F.max_by(value, pos).alias("__last"))
    seq = Window.partitionBy(group).orderBy("__pid")
    joined = partial.withColumn("__edge", (F.col("__first") - F.lag("__last").over(seq)) ** 2)
    return joined.groupBy(group).agg(
        ((F.coalesce(F.sum("__inner"), F.lit(0.0)) + F.coalesce(F.sum("__edge"), F.lit(0.0)))
         / F.sum("__ss")).alias("durbin_watson"))


@pandas_udf(DoubleType())
def _omnibus(n, skew, kurt):
    import pandas as pd
    return pd.Series([dagostino_k2(float(a), float(b), float(c))
                      if a is not None and b is not None and c is not None else float("nan")
                      for a, b, c in zip(n, skew, kurt)], dtype="float64")


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness, kurtosis, Jarque-Bera, omnibus and Durbin-Watson of each
    role's multivariate residuals."""
    _, pred = _multivar(Sources(spark, data_dir))
    ship_package(spark)
    res = materialize(pred.select("role", "player_name", "season_text", "residual"))
    moments = res.groupBy("role").agg(
        F.count(F.lit(1)).alias("n"), F.skewness("residual").alias("skew"),
        (F.kurtosis("residual") + 3.0).alias("kurtosis"))
    jb = (F.col("n") / 6.0) * (F.col("skew") ** 2 + (F.col("kurtosis") - 3.0) ** 2 / 4.0)
    out = moments.withColumn("jarque_bera", jb).withColumn(
        "jb_p_value", F.exp(-F.col("jarque_bera") / 2.0))
    omni = _omnibus(F.col("n").cast("double"), F.col("skew"), F.col("kurtosis"))
    out = out.withColumn("omnibus", F.when(F.col("n") >= 8, omni)).withColumn(
        "omnibus_p_value", F.exp(-F.col("omnibus") / 2.0))
    dw = durbin_watson(res, "role", ["player_name", "season_text"])
    return out.join(dw, "role", "left").select(
        "role", "n", "skew", "kurtosis", "jarque_bera", "jb_p_value", "omnibus",
        "omnibus_p_value", "durbin_watson")


def _position_fits(s: Sources) -> DataFrame:
    rows = _rows(s)
    fits = []
    by_size: dict[int, list[str]] = {}
    for role, names in POSITION_METRICS.items():
        by_size.setdefault(len(names), []).append(role)
    for p, roles in by_size.items():
        metrics = {r: POSITION_METRICS[r] for r in roles}
        data = _complete(rows, metrics)
        fit = fit_ols(data, "market_value_m", [f"x{i}" for i in range(1, p + 1)], ["role"])
        fits.append(fit.where(F.col("n") >= p + 1))
    return union_all(fits)


def role_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline value and fit quality of one multivariate model per role."""
    fit = _position_fits(Sources(spark, data_dir))
    return fit.where(F.col("kind") == "const").select(
        "role", "n", F.col("estimate").alias("intercept"), "r_squared")


def fit_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics of every value model: age-value, multivariate and
    position models per role, and the season model per scope."""
    s = Sources(spark, data_dir)
    age_fit, _ = _age_value_fit(s)
    multivar, _ = _multivar(s)
    parts = [
        fit_summary(age_fit.where(F.col("n") >= 2), ["role"]).withColumn("model", F.lit("age_value"))
        .withColumnRenamed("role", "group"),
        fit_summary(multivar, ["role"]).withColumn("model", F.lit("multivar"))
        .withColumnRenamed("role", "group"),
        fit_summary(_position_fits(s), ["role"]).withColumn("model", F.lit("position"))
        .withColumnRenamed("role", "group"),
        fit_summary(_season_fit(s), ["scope"]).withColumn("model", F.lit("season"))
        .withColumnRenamed("scope", "group"),
    ]
    return union_all(parts).select("model", "group", "n", "df_model", "df_resid", "r_squared",
                                   "adj_r_squared", "f_stat", "f_p_value", "log_likelihood",
                                   "aic", "bic")


# Reference SQL (DuckDB, views named like the raw tables).

def _case_metric(i: int, metrics=ROLE_METRICS) -> str:
    whens = " ".join(f"WHEN role = '{r}' THEN {names[i]}" for r, names in metrics.items())
    return f"CASE {whens} END"


_ROLE_ROWS_CTE = f"""
std AS (SELECT DISTINCT * FROM player_standard_stats),
base AS (SELECT player, season,
    min(CASE WHEN general_position IN ('Forward', 'Midfielder', 'Defender')
        THEN general_position END) AS role,
    min(comp) AS competition, min(age) AS age, sum(goals) AS goals, sum(assists) AS assists,
    sum(ninety_mins_played) AS n90, sum(non_penalty_xg) AS npxg
  FROM std GROUP BY player, season),
sh AS (SELECT player, season, sum(shots) AS shots
  FROM (SELECT DISTINCT * FROM player_shooting) GROUP BY 1, 2),
pa AS (SELECT player, season, sum(progressive_passes) AS prog, sum(passes_completed) AS pc,
    sum(passes_attempted) AS pat FROM (SELECT DISTINCT * FROM player_passing) GROUP BY 1, 2),
gc AS (SELECT player, season, sum(shot_creating_actions) AS sca
  FROM (SELECT DISTINCT * FROM player_gca) GROUP BY 1, 2),
de AS (SELECT player, season, sum(tackles) AS tk, sum(interceptions) AS ic,
    sum(clearances) AS cl, sum(blocks) AS bl FROM (SELECT DISTINCT * FROM player_defense)
  GROUP BY 1, 2),
vals AS (SELECT {full_name_sql('p.first_name', 'p.last_name')} AS player,
    {valid_date_sql('v.date')} AS d, v.market_value_in_eur AS v
  FROM player_valuations v JOIN players p ON p.player_id = v.player_id),
mv AS (SELECT player, season, v / 1e6 AS market_value_m FROM (
    SELECT player, CAST(year(d) AS INTEGER) AS season, v, row_number() OVER (
      PARTITION BY player, year(d) ORDER BY d DESC, v DESC NULLS LAST) AS rn
    FROM vals WHERE d IS NOT NULL) WHERE rn = 1),
rm AS (SELECT b.player AS player_name, CAST(b.season AS VARCHAR) AS season_text, b.role,
    b.competition, mv.market_value_m,
    CASE WHEN n90 <> 0 THEN goals / n90 END AS goals_per_90,
    CASE WHEN n90 <> 0 THEN assists / n90 END AS assists_per_90,
    CASE WHEN n90 <> 0 THEN npxg / n90 END AS npxg_per90,
    CASE WHEN shots <> 0 THEN goals / shots END AS conv_rate,
    CASE WHEN n90 <> 0 THEN sca / n90 END AS sca_per90,
    CASE WHEN n90 <> 0 THEN prog / n90 END AS progressive_passes_per90,
    CASE WHEN pat <> 0 THEN 100.0 * pc / pat END AS pass_accuracy,
    CASE WHEN n90 <> 0 THEN tk / n90 END AS tackles_per90,
    CASE WHEN n90 <> 0 THEN ic / n90 END AS interceptions_per90,
    CASE WHEN n90 <> 0 THEN cl / n90 END AS clearances_per90,
    CASE WHEN n90 <> 0 THEN bl / n90 END AS blocks_per90,
    b.season, b.age
  FROM base b
  LEFT JOIN sh ON sh.player = b.player AND sh.season = b.season
  LEFT JOIN pa ON pa.player = b.player AND pa.season = b.season
  LEFT JOIN gc ON gc.player = b.player AND gc.season = b.season
  LEFT JOIN de ON de.player = b.player AND de.season = b.season
  LEFT JOIN mv ON mv.player = b.player AND mv.season = b.season
  WHERE b.role IS NOT NULL)"""

ROLE_METRICS_SQL = f"WITH {_ROLE_ROWS_CTE}\nSELECT {', '.join(VIEW_COLUMNS)} FROM rm"

_AGE_PAIRS_CTE = _ROLE_ROWS_CTE + """,
valued AS (SELECT * FROM rm WHERE market_value_m IS NOT NULL AND age IS NOT NULL),
ends AS (SELECT role, season, competition,
    min({'a': age, 'n': player_name, 'v': market_value_m}) AS y,
    min({'a': -age, 'n': player_name, 'v': market_value_m}) AS o
  FROM valued GROUP BY role, season, competition),
pairs AS (SELECT role, season, competition, y.a AS young_age, -o.a AS older_age,
    y.v * 1e6 AS young_mv, o.v * 1e6 AS older_mv FROM ends WHERE y.a <> -o.a)"""

AGE_PAIRS_SQL = f"WITH {_AGE_PAIRS_CTE}\nSELECT * FROM pairs"

_YOUNG_OLD_CTE = _AGE_PAIRS_CTE + """,
yo AS (SELECT role, season, competition, 'Young' AS player_type, young_mv / 1e6 AS market_value_m,
    older_age - young_age AS age_gap, (young_mv - older_mv) / 1e6 AS value_gap FROM pairs
  UNION ALL
  SELECT role, season, competition, 'Old', older_mv / 1e6, older_age - young_age,
    (young_mv - older_mv) / 1e6 FROM pairs)"""

YOUNG_OLD_VALUES_SQL = f"WITH {_YOUNG_OLD_CTE}\nSELECT * FROM yo"

_Z_CTE = _ROLE_ROWS_CTE + ",\nm AS (SELECT *, " + ", ".join(
    f"{_case_metric(i)} AS m{i}" for i in range(5)) + " FROM rm),\nzz AS (SELECT *, " + ", ".join(
    f"CASE WHEN m{i} IS NOT NULL AND stddev_pop(m{i}) OVER (PARTITION BY role) <> 0 THEN "
    f"(m{i} - avg(m{i}) OVER (PARTITION BY role)) / stddev_pop(m{i}) OVER (PARTITION BY role) "
    f"END AS z{i + 1}" for i in range(5)) + " FROM m),\nz AS (SELECT *, " + " + ".join(
    f"coalesce(z{i}, 0)" for i in range(1, 6)) + " AS perf_score FROM zz)"

METRIC_ZSCORES_SQL = (f"WITH {_Z_CTE}\nSELECT player_name, season_text, role, z1, z2, z3, z4, "
                      "z5, perf_score FROM z")

_Q_CTE = _Z_CTE + """,
edges AS (SELECT role, quantile_cont(perf_score, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS e
  FROM z GROUP BY role),
good AS (SELECT role, e FROM edges
  WHERE e[1] < e[2] AND e[2] < e[3] AND e[3] < e[4] AND e[4] < e[5] AND e[5] < e[6]),
q AS (SELECT z.*, CAST((perf_score > e[2])::INT + (perf_score > e[3])::INT
    + (perf_score > e[4])::INT + (perf_score > e[5])::INT AS INTEGER) AS perf_q
  FROM z JOIN good USING (role))"""

PERFORMANCE_QUINTILES_SQL = (f"WITH {_Q_CTE}\nSELECT player_name, season_text, role, perf_score, "
                             "perf_q FROM q")

_TOP_CTE = _Q_CTE + """,
counts AS (SELECT role, perf_q, competition, count(*) AS rows FROM q
  WHERE competition IS NOT NULL GROUP BY 1, 2, 3),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY role, perf_q
    ORDER BY rows DESC, competition) AS rn FROM counts) WHERE rn <= 5)"""

TOP_LEAGUES_PER_QUINTILE_SQL = f"WITH {_TOP_CTE}\nSELECT role, perf_q, competition, rows FROM top"


def _box_sql(source: str, value: str, groups: list[str], outliers: bool) -> str:
    g = ", ".join(groups)
    on = " AND ".join(f"d.{c} = s.{c}" for c in groups)
    extra = (", count(*) FILTER (WHERE d.v < s.q1 - 1.5 * (s.q3 - s.q1) "
             "OR d.v > s.q3 + 1.5 * (s.q3 - s.q1)) AS outliers") if outliers else ""
    return f"""
d AS (SELECT {g}, CAST({value} AS DOUBLE) AS v FROM {source} WHERE {value} IS NOT NULL),
s AS (SELECT {g}, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
    quantile_cont(v, 0.75) AS q3 FROM d GROUP BY {g})
SELECT {', '.join('s.' + c for c in groups)}, s.n, s.q1, s.median, s.q3,
    min(d.v) FILTER (WHERE d.v >= s.q1 - 1.5 * (s.q3 - s.q1)) AS whisker_low,
    max(d.v) FILTER (WHERE d.v <= s.q3 + 1.5 * (s.q3 - s.q1)) AS whisker_high{extra}
FROM d JOIN s ON {on}
GROUP BY {', '.join('s.' + c for c in groups)}, s.n, s.q1, s.median, s.q3"""


_SCOPED = ("scoped AS (SELECT 'All Players' AS scope, * FROM rm WHERE market_value_m IS NOT NULL "
           "UNION ALL SELECT role AS scope, * FROM rm WHERE market_value_m IS NOT NULL)")

SEASON_VALUE_MEANS_SQL = (f"WITH {_ROLE_ROWS_CTE},\n{_SCOPED}\nSELECT scope, season, "
                          "count(*) AS rows, avg(market_value_m) AS mean_value_m FROM scoped "
                          "GROUP BY scope, season")

SEASON_VALUE_BOXES_SQL = (f"WITH {_ROLE_ROWS_CTE},\n{_SCOPED},"
                          + _box_sql("scoped", "market_value_m", ["scope", "season"], False))

YOUNG_OLD_VALUE_BOXES_SQL = (f"WITH {_YOUNG_OLD_CTE},"
                             + _box_sql("yo", "market_value_m", ["role", "player_type"], True))

LEAGUE_VALUE_BOXES_SQL = (f"WITH {_TOP_CTE},\nkept AS (SELECT q.* FROM q JOIN top USING "
                          "(role, perf_q, competition)),"
                          + _box_sql("kept", "market_value_m", ["role", "perf_q", "competition"],
                                     True))

def _case_metric_name(i: int, metrics=ROLE_METRICS) -> str:
    whens = " ".join(f"WHEN role = '{r}' THEN '{names[i]}'" for r, names in metrics.items())
    return f"CASE {whens} END"


_LONG_METRICS = " UNION ALL ".join(
    f"SELECT role, {_case_metric(i)} AS x, {_case_metric_name(i)} AS metric, "
    "market_value_m AS y FROM complete" for i in range(5))

METRIC_IMPORTANCE_SQL = f"""WITH {_ROLE_ROWS_CTE},
complete AS (SELECT * FROM rm WHERE market_value_m IS NOT NULL AND role IN
  ('Forward', 'Midfielder', 'Defender') AND {' AND '.join(f'({_case_metric(i)}) IS NOT NULL' for i in range(5))}),
long AS ({_LONG_METRICS}),
fits AS (SELECT role, metric, count(*) AS n,
    CASE WHEN var_pop(x) = 0 THEN avg(y) ELSE regr_intercept(y, x) END AS intercept,
    CASE WHEN var_pop(x) = 0 THEN 0.0 ELSE regr_slope(y, x) END AS slope,
    CASE WHEN var_pop(y) = 0 THEN NULL WHEN var_pop(x) = 0 THEN 0.0 ELSE regr_r2(y, x) END
      AS r_squared
  FROM long GROUP BY role, metric)
SELECT role, metric, n, intercept, slope, r_squared,
       CAST(rank() OVER (PARTITION BY role ORDER BY r_squared DESC NULLS LAST) AS INTEGER) AS rank
FROM fits"""
