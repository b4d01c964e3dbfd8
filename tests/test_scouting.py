"""Cheaper lookalikes, squad values, and streamed club histories."""

import os
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from scoutlake.operators.nearest import in_blocks, nearest_lower
from scoutlake.plans import scouting
from scoutlake.plans.valuations import PLAYER_CLUB_HISTORY_SQL, club_spells
from scoutlake.streaming import histories

VALUATIONS = "player_id long, date string, market_value_in_eur long, current_club_id long"


def brute_force(rows, k):
    """(name, neighbour, place) by comparing every pair."""
    found = set()
    for group, value, name, *at in rows:
        if None in (value, *at):
            continue
        near = sorted((round(float(np.linalg.norm(np.subtract(at, there))), 9), other)
                      for g, v, other, *there in rows if g == group and None not in (v, *there) and v < value)
        found |= {(name, other, place) for place, (_, other) in enumerate(near[:k], 1)}
    return found


@pytest.mark.parametrize("block_rows", [2048, 25])
def test_nearest_lower_equals_comparing_all_pairs(spark, block_rows):
    rng = np.random.default_rng(3)
    # Coarse coordinates and values give many ties; most rows share one group.
    rows = [("a" if i % 5 else "b", None if i % 41 == 0 else float(rng.integers(1, 12)), f"p{i:03d}",
             None if i % 37 == 0 else float(rng.integers(0, 7)), round(float(rng.normal()), 1)) for i in range(500)]
    rows += [("a", 3.0, f"same{i:02d}", 2.0, 0.5) for i in range(60)]
    df = spark.createDataFrame(rows, "team string, cost double, who string, x double, y double")
    found = nearest_lower(df, ["team"], ["x", "y"], "cost", "who", k=4, block_rows=block_rows).collect()
    assert {(r["who"], r["other"], r["place"]) for r in found} == brute_force(rows, 4)
    assert len(found) == len(brute_force(rows, 4)) and all(r["other_value"] < r["cost"] for r in found)


def test_nearest_lower_of_nothing_is_nothing(spark):
    empty = spark.createDataFrame([], "team string, cost double, who string, x double")
    assert nearest_lower(empty, ["team"], ["x"], "cost", "who").count() == 0


def test_blocks_are_few_and_short_in_every_direction(spark):
    rng = np.random.default_rng(5)
    points = spark.createDataFrame([("a", *map(float, at)) for at in rng.random((1600, 3))], "team string, x double, y double, z double")
    sides = [F.max(c) - F.min(c) for c in "xyz"]
    blocks = in_blocks(points, ["team"], ["x", "y", "z"], 400).groupBy("block").agg(F.count("*"), F.greatest(*sides)).collect()
    assert len(blocks) == 8 and all(rows <= 400 and side < 0.6 for _, rows, side in blocks)


def test_squad_values_follow_moves_and_forget_old_values(spark):
    rows = [(1, "2020-01-31", 100, 7), (1, "2020-01-31", 90, 8), (1, "2020-03-01", None, 8), (2, "2020-02-10 00:00:00", 5, 8),
            (2, "2021-03-31", None, None), (3, "2020-02-30", 9, 7), (4, "2020-02-01", None, 7)]
    clubs = spark.createDataFrame([(7, "Seven")], "club_id long, name string")
    vals = spark.createDataFrame(rows + rows[:3], VALUATIONS)
    got = {(r["club_id"], r["month_end"]): (r["club_name"], r["players"], r["squad_value"])
           for r in scouting.squad_values(vals, clubs).collect()}
    assert got[7, date(2020, 1, 31)] == ("Seven", 1, 100) and got[7, date(2020, 2, 29)] == ("Seven", 1, 100)
    assert got[8, date(2020, 2, 29)] == (None, 1, 5) and got[8, date(2020, 3, 31)] == (None, 2, 105)
    # The first player's value is 366 days old at the end of January 2021.
    assert got[8, date(2020, 12, 31)] == (None, 2, 105) and got[8, date(2021, 1, 31)] == (None, 1, 5)
    assert max(day for _, day in got) == date(2021, 1, 31) and (7, date(2020, 3, 31)) not in got


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_squad_values_equal_reference_sql(spark, data, request):
    folder = request.getfixturevalue(data)
    want = duck(folder).sql(scouting.MONTHLY_SQUAD_VALUES_SQL)
    assert_same_rows(scouting.monthly_squad_values(spark, folder).collect(), want.fetchall(), want.columns)


def test_streamed_history_equals_the_batch_one_in_any_order(spark, tmp_path):
    rows = [(1, "2020-01-01", 5, 10), (1, "2020-03-01", None, 10), (1, "2020-02-01", 9, 20), (1, "2020-03-01", 4, 10),
            (1, "2020-02-01", 3, 11), (2, "2021-05-05", None, 30), (2, "bad", 8, 31), (2, "2021-06-05", 8, None),
            (1, "2020-02-01", 7, 10), (3, "1969-12-31", 1, 30), (1, "2020-04-01", 1, 20)]
    clubs = spark.createDataFrame([(10, "Ten"), (20, "Twenty")], "club_id long, name string")
    columns = ["player_id", "club_id", "club_name", "valid_from", "valid_to", "valuation_days", "peak_value"]
    for run, order in enumerate((rows, rows[::-1])):
        landing, out, progress = (str(tmp_path / f"{name}{run}") for name in ("landing", "out", "progress"))
        done = 0
        # The stream stops after each delivery and starts again from its checkpoint.
        for upto in (4, 7, len(order)):
            part = spark.createDataFrame(order[done:upto], VALUATIONS).withColumn(
                "player_club_domestic_competition_id", F.lit(None).cast("string"))
            part.coalesce(1).write.mode("append").parquet(landing)
            done = upto
            histories.run_club_history_stream(spark, landing, out, progress)
            want = club_spells(spark.createDataFrame(order[:done], VALUATIONS), clubs).collect()
            got = histories.read_club_history(spark, out, clubs)
            assert got.columns == columns
            assert_same_rows(got.collect(), [tuple(r[c] for c in columns) for r in want], columns)


def test_streamed_history_keeps_its_state_without_a_python_call_per_player(spark, tmp_path):
    landing = str(tmp_path / "landing")
    spark.createDataFrame([(1, "2020-01-01", 5, 10)], VALUATIONS).withColumn(
        "player_club_domestic_competition_id", F.lit(None).cast("string")).write.parquet(landing)
    query = histories.run_club_history_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "progress"))
    assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["stateStoreSave"]


def test_streamed_history_equals_reference_sql(spark, sf0001):
    con = duck(sf0001)
    want = con.sql(PLAYER_CLUB_HISTORY_SQL)
    assert_same_rows(histories.stream_player_club_history(spark, sf0001).collect(), want.fetchall(), want.columns)
