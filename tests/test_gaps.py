"""Gaps of the stat tables filled from each other, and one-sided club names."""

import pytest

from conftest import assert_same_rows, duck
from scoutlake.plans import clubs, conform, gaps
from scoutlake.plans.common import Sources
from scoutlake.plans.conform import SEASON_CLUB_LOOKUP_SQL
from scoutlake.sources.tables import read_stat_tables

KEYS = "rk int, player string, season int, squad string, comp string"


def test_gaps_take_the_only_known_value(spark):
    a = spark.createDataFrame([(1, "X", 2020, "S", "L", None, None), (1, "X", 2020, "S", "L", None, None),
                               (2, "Y", 2020, "S", "L", "ENG", None), (3, "Z", 2020, "S", "L", None, 5.0)],
                              f"{KEYS}, nation string, goals double")
    b = spark.createDataFrame([(9, "X", 2020, "S", "L", "FRA", 1.0, 7.0), (8, "X", 2020, "T", "L", "ESP", 1.0, 7.0),
                               (7, "Y", 2020, "S", "L", "GER", 3.0, None)], f"{KEYS}, nation string, goals double, own double")
    c = spark.createDataFrame([(1, "X", 2020, "S", "L", 2.0), (1, "Y", 2020, "S", "L", None)], f"{KEYS}, goals double")
    filled, counts = gaps.fill_gaps({"a": a, "b": b, "c": c})
    assert sorted((r["rk"], r["nation"], r["goals"]) for r in filled["a"].where("rk < 3").collect()) == [
        (1, "FRA", None), (1, "FRA", None), (2, "ENG", 3.0)]
    assert {tuple(r) for r in counts.collect()} == {
        ("a", "nation", 3, 2, 0), ("a", "goals", 3, 1, 2), ("b", "nation", 0, 0, 0), ("b", "goals", 0, 0, 0),
        ("c", "goals", 1, 1, 0)}
    assert filled["b"].columns == b.columns
    again = gaps.fill_gaps(filled)[1]
    assert again.where("filled > 0").count() == 0


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_filled_tables_equal_reference_sql_and_keep_their_rows(spark, data, request, tmp_path):
    folder = request.getfixturevalue(data)
    want = duck(folder).sql(gaps.FILL_STAT_GAPS_SQL)
    counts = gaps.write_filled_tables(spark, folder, str(tmp_path))
    assert_same_rows(counts.collect(), want.fetchall(), want.columns)
    before = Sources(spark, folder).table("player_misc")
    after = read_stat_tables(spark, str(tmp_path), ["player_misc"])[0]["player_misc"]
    assert after.columns == before.columns and after.count() == before.count()


def test_club_names_found_on_one_side_only(spark, sf0001):
    con = duck(sf0001)
    names = con.sql(f"""
        SELECT DISTINCT {clubs.clean_name_sql('name')} AS name FROM clubs
        WHERE club_id IN (SELECT current_club_id FROM player_valuations)""").fetchall()
    valued, listed = {n for n, in names if n is not None}, {s for s, in con.sql("SELECT squad FROM player_possession").fetchall()}
    got = {(r["name"], r["side"]) for r in clubs.club_overlap_names(spark, sf0001).collect()}
    assert got == {(n, "valuation") for n in valued - listed} | {(n, "stat") for n in listed - valued}


def test_share_of_valuations_with_a_season_club(spark, sf0001):
    want = duck(sf0001).sql(f"SELECT count(*), count(club_in_season) FROM ({SEASON_CLUB_LOOKUP_SQL})").fetchall()[0]
    got = conform.season_club_match_rate(spark, sf0001).first()
    assert (got["rows"], got["with_season_club"]) == want
    assert got["pct"] == pytest.approx(100 * want[1] / want[0], abs=0.01)


def test_a_listing_carries_one_value_per_column_and_what_differs(spark):
    rows = spark.createDataFrame([("Ana", 2020, "A", "L", 1.0, "X"), ("Ana", 2020, "A", "L", 2.0, None)],
                                 "player string, season int, squad string, comp string, age double, nation string")
    found = gaps.listing_values({"one": rows}, {"one": ["age", "nation"]}).first().asDict()
    assert {c: found[c] for c in found if c not in gaps.STAT_KEYS} == {
        "agreed_age": None, "agreed_nation": "X", "differing": ["age"]}
