"""Quartiles from stored sketches against exact ranks."""

import os

import numpy as np

from scoutlake.plans import summaries
from scoutlake.plans.valuations import big_league_valuations


def check_quartiles(row, values):
    values = np.sort(values)
    assert row["n"] == len(values)
    for name, p in summaries.QUARTILES.items():
        below, upto = np.searchsorted(values, row[name], "left"), np.searchsorted(values, row[name], "right")
        assert upto > below, "a quartile is a value that occurs"
        assert below <= (p + 0.01) * len(values) and upto >= (p - 0.01) * len(values)


def test_spans_stay_within_the_stated_error(spark, sf001):
    rows = big_league_valuations(spark, sf001).select("competition_name", "year", "market_value_in_eur").toPandas().dropna()
    found = summaries.value_quartiles_by_span(spark, sf001).collect()
    for r in found:
        inside = rows[(rows.competition_name == r["competition_name"]) & rows.year.between(r["from_year"], r["to_year"])]
        check_quartiles(r, inside.market_value_in_eur.to_numpy())
    years = rows.groupby("competition_name").year.nunique()
    assert len(found) == sum(n * (n + 1) // 2 for n in years)


def test_new_valuations_are_added_without_the_old_ones(spark, tmp_path):
    # Made-up values: many more than a sketch holds, then a second delivery.
    path = str(tmp_path / "summaries")
    def batch(first, count, year):
        return spark.range(first, first + count).selectExpr("'A' AS competition_name", f"{year} AS year", "id AS market_value_in_eur")
    summaries.add_summaries(batch(0, 60_000, 2020), path)
    kept = set(os.listdir(path))
    summaries.add_summaries(batch(60_000, 40_000, 2020).union(batch(0, 10, 2021)), path)
    assert kept - {"_SUCCESS", "._SUCCESS.crc"} <= set(os.listdir(path))
    rows = {(r["from_year"], r["to_year"]): r for r in summaries.span_quartiles(spark.read.parquet(path)).collect()}
    check_quartiles(rows[2020, 2020], np.arange(100_000))
    check_quartiles(rows[2021, 2021], np.arange(10))
    check_quartiles(rows[2020, 2021], np.r_[np.arange(100_000), np.arange(10)])
