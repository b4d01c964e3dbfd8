"""Exact distributed quantiles, quintile bins and sketches."""

import numpy as np
import pandas as pd
import pytest
from scoutlake.plans.analysis import assign_quintiles, quintile_edges


def test_quintile_bins_close_on_the_right_and_ties_share_a_bin(spark):
    scores = [1.0, 2.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0]
    z = spark.createDataFrame([("r", f"p{i}", s) for i, s in enumerate(scores)],
                              "role string, player_name string, perf_score double")
    bins = assign_quintiles(z, quintile_edges(z)).orderBy("player_name").toPandas()
    order = bins.player_name.str[1:].astype(int).argsort()
    assert list(bins.perf_q.to_numpy()[order]) == [0, 0, 0, 0, 2, 2, 3, 3, 4, 4]


def test_coinciding_edges_drop_the_role(spark):
    z = spark.createDataFrame([("flat", f"p{i}", s) for i, s in enumerate([1.0, 1.0, 1.0, 1.0, 1.0, 2.0])]
                              + [("ok", "q", 1.0), ("ok", "r", 2.0)],
                              "role string, player_name string, perf_score double")
    edges = quintile_edges(z)
    flags = {r["role"]: r["edges_coincide"] for r in edges.collect()}
    assert flags == {"flat": True, "ok": False}
    assert set(r["role"] for r in assign_quintiles(z, edges).collect()) == {"ok"}
