"""Linking stat-table players to register players by name and birth year."""

import pytest

from scoutlake.plans.linking import link, plain_name


@pytest.mark.parametrize("a, b", [
    ("José  Núñez ", "jose nunez"), ("Jose\u0301", "JOSÉ"), ("Weiß", "WEISS"), ("\u00a0Ana\tLi", "ana li")])
def test_spellings_of_one_name_agree(a, b):
    assert plain_name(a) == plain_name(b)


def test_letters_without_a_base_letter_stay():
    assert plain_name("Ødegaard") == "ødegaard" != plain_name("Odegaard")


def test_birth_years_tell_namesakes_apart(spark):
    # Made-up players: two namesakes, one of unknown age, and a repeated row.
    players = spark.createDataFrame(
        [(1, "Jo", "Ruiz", "1990-05-01"), (2, "Jó", "RUIZ", "1995-05-01 00:00:00"),
         (3, "Ann", None, "2001-02-30"), (3, "Ann", None, "2001-02-30"), (4, None, None, None)],
        "player_id long, first_name string, last_name string, date_of_birth string")
    people = spark.createDataFrame(
        [("Jo Ruiz", 1990.0), ("jo  ruiz", 1995.0), ("Jo Ruiz", None), ("Jo Ruiz", 1980.0),
         ("Ann", 1999.0), ("Nobody", None), (None, 1990.0)], "player string, born double")
    found = {(r["player"], r["born"]): (r["player_id"], r["status"], r["candidates"])
             for r in link(people, players).collect()}
    assert found == {
        ("Jo Ruiz", 1990.0): (1, "linked", 1), ("jo  ruiz", 1995.0): (2, "linked", 1),
        ("Jo Ruiz", None): (None, "ambiguous", 2), ("Jo Ruiz", 1980.0): (None, "unmatched", 0),
        ("Ann", 1999.0): (3, "linked", 1), ("Nobody", None): (None, "unmatched", 0),
        (None, 1990.0): (None, "unmatched", 0)}
