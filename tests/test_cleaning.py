"""Imputation on small made-up rows: fan-out, fills and present values."""

from pyspark.sql import functions as F

from scoutlake.plans.cleaning import clean_stat_tables, clean_tables, register_pairs
from scoutlake.sources.schemas import schema


def _stats(spark, rows):
    cols = schema("player_gca").fieldNames()
    full = [dict(zip(cols, [None] * len(cols)), **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], schema("player_gca"))


def _players(spark, rows):
    cols = schema("players").fieldNames()
    full = [dict(zip(cols, [None] * len(cols)), **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], schema("players"))


def test_fills_fan_out_and_keep_present_values(spark):
    # Made-up register: two players share the name "Ana Lima".
    players = _players(spark, [
        {"player_id": 1, "first_name": "Ana", "last_name": "Lima", "country_of_birth": "Brazil",
         "country_of_citizenship": "Portugal", "date_of_birth": "1990-05-01 00:00:00"},
        {"player_id": 2, "first_name": "Ana", "last_name": "Lima", "country_of_birth": "Chile",
         "country_of_citizenship": None, "date_of_birth": "bad"},
        {"player_id": 3, "first_name": None, "last_name": "Solo", "country_of_birth": "Peru",
         "country_of_citizenship": "Peru", "date_of_birth": "2001-02-03 00:00:00"},
    ])
    stats = _stats(spark, [
        {"rk": 1, "player": "Ana Lima", "squad": "A", "comp": "Serie A", "season": 2020,
         "nation": None, "country": None, "born": None, "age": None, "continent": None},
        {"rk": 2, "player": "Solo", "squad": "B", "comp": "Serie A", "season": 2021,
         "nation": "XX", "country": "Peru", "born": 1999.0, "age": None,
         "continent": "South America"},
        {"rk": 3, "player": "Nobody", "squad": "C", "comp": "Serie A", "season": 2021,
         "nation": None, "country": None, "born": None, "age": None, "continent": None},
    ])
    cleaned, audit = clean_tables({"player_gca": stats}, players)
    rows = cleaned["player_gca"].orderBy("rk", "nation", "country", "born").collect()
    ana = [r for r in rows if r["player"] == "Ana Lima"]
    # Two namesakes: 2 x 2 ordered pairs; rows whose a-side has no birth year drop.
    assert len(ana) == 2
    assert {(r["nation"], r["country"], r["born"], r["age"]) for r in ana} == {
        ("Portugal", "Brazil", 1990.0, 30.0)}
    solo = [r for r in rows if r["player"] == "Solo"][0]
    # Present values never change; only the missing age is derived.
    assert (solo["nation"], solo["country"], solo["born"], solo["continent"]) == (
        "XX", "Peru", 1999.0, "South America")
    assert solo["age"] == 2021 - 1999
    assert not [r for r in rows if r["player"] == "Nobody"]
    a = audit.collect()[0]
    assert (a["rows_before"], a["rows_dropped"], a["rows_after"]) == (6, 3, 3)
    # Nation fills on all four pairs (Portugal from a=1, Chile from a=2).
    assert a["age_filled"] == 3 and a["nation_filled"] == 4


def test_continent_comes_from_the_learned_map(spark):
    # Made-up rows: one row pairs Peru with its continent, another lacks it.
    players = _players(spark, [{"player_id": 9, "first_name": "Bo", "last_name": "Ek",
                                "country_of_birth": "Peru"}])
    stats = _stats(spark, [
        {"rk": 1, "player": "X Y", "season": 2020, "squad": "A", "comp": "L",
         "country": "Peru", "continent": "South America", "born": 1990.0},
        {"rk": 2, "player": "Bo Ek", "season": 2020, "squad": "A", "comp": "L",
         "country": None, "continent": None, "born": 1991.0},
    ])
    cleaned, _ = clean_tables({"player_gca": stats}, players)
    bo = cleaned["player_gca"].where(F.col("player") == "Bo Ek").collect()[0]
    assert bo["country"] == "Peru" and bo["continent"] == "South America"


def test_a_name_held_by_many_players_has_few_pairs(spark):
    # Made-up register: 3,000 players called "Common Name", and others without a name.
    rows = [{"player_id": i, "first_name": "Common", "last_name": "Name", "country_of_birth": ["Peru", "Chile", None][i % 3],
             "date_of_birth": "1990-05-01 00:00:00"} for i in range(3000)]
    players = _players(spark, rows + [{"player_id": i} for i in range(5000, 9000)])
    names = spark.createDataFrame([("Common Name",), ("Someone Else",)], "player string")
    pairs = register_pairs(players, names).collect()
    assert len(pairs) == 5 and sum(r["__copies"] for r in pairs) == 3000 ** 2


def test_all_tables_are_matched_with_the_register_at_once(spark, sf0001):
    plan = clean_stat_tables(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    # One join with the register, one with the learned continents.
    assert plan.count("Join LeftOuter") == 2
