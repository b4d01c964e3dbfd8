"""Conforming valuations: laws that hold whatever the fuzzy scores are."""

import pytest
from pyspark.sql import functions as F

from scoutlake.plans import clubs, conform, valuations


@pytest.fixture(scope="module")
def conformed(spark, odd):
    return conform.conform_valuations(spark, odd).cache()


def test_every_big_league_valuation_survives(spark, odd, conformed):
    big = valuations.big_league_valuations(spark, odd)
    keys = ["player_name", "year", "valuation_date", "market_value_in_eur"]
    assert conformed.count() >= big.count()
    a, b = big.select(*keys).distinct(), conformed.select(*keys).distinct()
    # Set differences treat nulls as equal, so unnamed rows are compared too.
    assert a.subtract(b).count() == 0 and b.subtract(a).count() == 0


def test_club_in_year_falls_back_to_the_resolved_club(conformed):
    bad = conformed.where(F.col("club_in_year").isNull() & F.col("club_name").isNotNull())
    assert bad.count() == 0
    assert conformed.where(F.col("club_in_season").isNotNull() &
                           (F.col("club_in_year") != F.col("club_in_season"))).count() == 0


def test_overrides_win_over_fuzzy_matches(spark):
    # Made-up names: one covered by an override, one left to fuzzy matching.
    names = spark.createDataFrame([("Bayern München",), ("Tesarheim United",)],
                                  "cleaned_name string")
    choices = spark.createDataFrame([("Bayern Munich", "Bayern Munich"), ("Tesarheim Utd", "Tesarheim Utd FC"),
                                     ("Bayern", "Bayern")], "choice string, squad string")
    got = {r["cleaned_name"]: r for r in clubs.resolve_names(spark, names, choices).collect()}
    assert got["Bayern München"]["resolved_name"] == "Bayern Munich"
    assert got["Bayern München"]["method"] == "override"
    assert got["Tesarheim United"]["method"] == "fuzzy"
    assert got["Tesarheim United"]["resolved_name"] == "Tesarheim Utd FC"


def test_overlap_improves_after_matching(spark, sf001):
    before = clubs.club_overlap(spark, sf001).collect()[0]
    after = clubs.club_overlap_after_matching(spark, sf001).collect()[0]
    assert after["shared_pct"] >= before["shared_pct"]
