"""Column functions: names, dates, club cleaning and rounding."""

import pytest
from pyspark.sql import functions as F

from scoutlake.functions import (clean_club_name, full_name, league_label, round_half_even,
                                 valid_date)


def _one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).collect()[0]["out"]


@pytest.mark.parametrize("text,expected", [
    ("2019-05-03", "2019-05-03"), ("2003-11-21 00:00:00", "2003-11-21"),
    ("2020-02-29", "2020-02-29"), ("2019-02-29", None), ("2019-13-45", None),
    ("15/07/2020", None), ("n/a", None), ("", None), (None, None), ("unknown", None),
])
def test_valid_date(spark, text, expected):
    got = _one(spark, valid_date("x"), text)
    assert (got.isoformat() if got else None) == expected


@pytest.mark.parametrize("name,cleaned", [
    ("Royal Kosaeheim FC", "Kosaeheim"), ("Déde FC", "Déde"), ("FC", ""),
    ("Club Atlético de  Madrid ", "Atlético Madrid"), ("FCX Club_a", "FCX Club_a"),
    ("Associazione Sportiva Boraeino", "Boraeino"), ("1. FC Quinorac 1949", "1. Quinorac 1949"),
    ("Sporting CLUB de Lisboa", "Sporting Lisboa"), ("DeMarco sc", "DeMarco"), (None, None),
])
def test_clean_club_name(spark, name, cleaned):
    assert _one(spark, clean_club_name("x"), name) == cleaned


def test_cleaning_is_idempotent_and_case_blind(spark, sf001):
    clubs = spark.read.parquet(f"{sf001}/clubs.parquet")
    once = clubs.select(clean_club_name("name").alias("a"),
                        clean_club_name(F.upper("name")).alias("u"),
                        clean_club_name(clean_club_name("name")).alias("b"))
    rows = once.collect()
    assert all(r["a"] == r["b"] for r in rows)
    assert all(r["u"] == (r["a"].upper() if r["a"] is not None else None) for r in rows)


def test_full_name(spark):
    df = spark.createDataFrame([(" Ana ", None), (None, "Silva"), ("Jo ", "Ka"), (None, None)],
                               "f string, l string")
    rows = df.select(full_name("f", "l").alias("lenient"),
                     full_name("f", "l", strict=True).alias("strict")).collect()
    assert [r["lenient"] for r in rows] == ["Ana", "Silva", "Jo  Ka", ""]
    assert [r["strict"] for r in rows] == [None, "Silva", "Jo  Ka", None]


def test_league_label(spark):
    assert _one(spark, league_label("x"), "laliga") == "La Liga"
    assert _one(spark, league_label("x"), "super-cup") is None


def test_round_half_even(spark):
    assert _one(spark, round_half_even(F.col("x"), 2), 0.125, "x double") == 0.12
    assert _one(spark, round_half_even(F.col("x"), 2), 0.135, "x double") == 0.14
