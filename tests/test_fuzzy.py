"""Fuzzy best-match: scorer values and blocks against brute force."""

import pytest

from scoutlake.operators.fuzzy import best_matches, closest, highest_scores, lcs_length, weighted_ratio
from scoutlake.plans.clubs import cleaned_club_names, squad_choices
from scoutlake.plans.common import Sources


@pytest.mark.parametrize("a,b,score", [
    ("this is a test", "this is a test!", 96.551724),
    ("fuzzy wuzzy was a bear", "wuzzy fuzzy was a bear", 95.0),
    ("Bayern", "Bayern Munich", 90.0),
    ("", "x", 0.0),
])
def test_weighted_ratio_values(a, b, score):
    assert weighted_ratio(a, b) == pytest.approx(score, abs=1e-5)


def test_lcs_matches_dynamic_programming():
    import random
    random.seed(5)
    for _ in range(200):
        a = "".join(random.choice("abcé ") for _ in range(random.randint(0, 12)))
        b = "".join(random.choice("abcé ") for _ in range(random.randint(0, 12)))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1][j + 1] = (table[i][j] + 1 if a[i] == b[j]
                                       else max(table[i][j + 1], table[i + 1][j]))
        assert lcs_length(a, b) == table[-1][-1]


def test_score_of_exactly_threshold_keeps_the_name(spark):
    # LCS 17 of two 20-letter names: ratio exactly 85, not strictly above.
    names = spark.createDataFrame([("abcdefghijklmnopqrst",)], "n string")
    choices = spark.createDataFrame([("abcdefghijklmnopqXYZ",)], "c string")
    row = best_matches(names, "n", choices, "c").collect()[0]
    assert row["score"] == pytest.approx(85.0)
    assert row["matched"] == "abcdefghijklmnopqrst"


def test_club_matches_equal_brute_force(spark, sf001):
    s = Sources(spark, sf001)
    names = cleaned_club_names(s.clubs).where("length(cleaned_name) > 0")
    choices = squad_choices(s.table("player_possession"))
    got = {r["name"]: r for r in best_matches(names, "cleaned_name", choices, "choice").collect()}
    name_list = sorted({r["cleaned_name"] for r in names.collect()})
    choice_list = sorted({r["choice"] for r in choices.collect()})
    for n in name_list:
        best = max(((weighted_ratio(n, c), c) for c in choice_list),
                   key=lambda t: (t[0], [-ord(ch) for ch in t[1]]))
        expected = best[1] if best[0] > 85 else n
        assert got[n]["matched"] == expected, (n, best, got[n])
        if best[0] > 85:
            assert got[n]["score"] == pytest.approx(best[0])


def test_short_names_get_their_best_choice_of_all(spark):
    # Made-up names of few letters, in several blocks on either side.
    import random
    random.seed(11)
    word = lambda: "".join(random.choice("abcB") for _ in range(random.randint(1, 4)))
    names = sorted({" ".join(word() for _ in range(random.randint(1, 3))) for _ in range(200)} | {"", "Boca", "xa by"})
    choices = sorted({" ".join(word() for _ in range(random.randint(1, 2))) for _ in range(150)} | {"B", "a b"})
    got = best_matches(spark.createDataFrame([(n,) for n in names], "n string"), "n",
                       spark.createDataFrame([(c,) for c in choices], "c string"), "c").collect()
    assert len(got) == len(names)
    for r in got:
        score, choice = min((-round(weighted_ratio(r["name"], c), 6), c) for c in choices)
        assert (r["best_choice"], r["score"]) == (choice, -score)
        assert r["matched"] == (choice if -score > 85 else r["name"])


def test_bounds_hold_and_spare_most_pairs(sf001):
    # Made-up short names, where bounds are tightest, then real club names.
    import random
    random.seed(12)
    word = lambda: "".join(random.choice("abcB") for _ in range(random.randint(1, 6)))
    names = [random.choice([" ", "  "]).join(word() for _ in range(random.randint(1, 4))) for _ in range(120)] + ["", " ", "aa aa b"]
    bounds = highest_scores(names, names[::-1])
    for a, row in zip(names, bounds):
        for b, bound in zip(names[::-1], row):
            assert weighted_ratio(a, b) <= bound + 1e-9, (a, b)

    import duckdb
    names = [r[0] for r in duckdb.sql(f"SELECT DISTINCT name FROM '{sf001}/clubs.parquet' ORDER BY 1").fetchall()]
    choices = [r[0] for r in duckdb.sql(f"SELECT DISTINCT squad FROM '{sf001}/player_gca.parquet' ORDER BY 1").fetchall()]
    found, scored = closest(names, choices)
    assert len(found) == len(names) and scored < len(names) * len(choices) / 2
