"""Quality profiles against brute-force versions on small, made-up tables."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from scoutlake.operators.quality import column_profile
from scoutlake.plans import profiling
from scoutlake.plans.common import Sources


def _merged_profile(spark, folder):
    tables = Sources(spark, folder).stats()
    merged = profiling.wide_merge(tables)
    prof = {r["column_name"]: (r["rows"], r["missing"]) for r in column_profile(merged).collect()}
    fast = {r["column_name"]: (r["rows"], r["missing"])
            for r in profiling.wide_profile(tables).collect()}
    return merged, prof, fast


def test_wide_profile_equals_the_materialised_merge(spark, sf0001):
    merged, prof, fast = _merged_profile(spark, sf0001)
    assert prof == fast
    assert "crosses_misc" in merged.columns and "crosses_passing_type" in merged.columns
    assert "interceptions_defense" in merged.columns and "interceptions_misc" in merged.columns
    assert merged.columns[:4] == ["player", "season", "squad", "comp"]


def test_wide_profile_equals_merge_with_repeated_keys(spark, odd):
    _, prof, fast = _merged_profile(spark, odd)
    assert prof == fast


def test_key_check_flags_missing_and_extra_keys(spark):
    ref = spark.createDataFrame([("a", 2020), ("b", 2020), ("a", 2021)], "player string, season int")
    other = spark.createDataFrame([("a", 2020), ("c", 2020), ("a", 2020)],
                                  "player string, season int")
    rows = {r["table_name"]: r for r in profiling.key_check(
        {"player_standard_stats": ref, "player_gca": other}).collect()}
    assert rows["player_gca"]["missing"] == 2 and rows["player_gca"]["extra"] == 1
    assert rows["player_standard_stats"]["ok"] and not rows["player_gca"]["ok"]
    assert not rows["player_standard_stats"]["all_ok"]


def test_missing_report_of_a_complete_table_keeps_its_header(spark, tmp_path):
    full = spark.createDataFrame([(1, "x")], "a int, b string")
    report = profiling.missing_report({"t": full})
    assert report.count() == 0
    out = str(tmp_path / "report")
    from scoutlake.sources.tables import csv_sink
    csv_sink(report, out, single_file=True)
    lines = [row for f in os.listdir(out) if f.endswith(".csv")
             for row in csv.reader(open(os.path.join(out, f)))]
    assert lines == [["file", "column_name", "rows", "missing", "pct_missing", "example_non_null"]]


def test_missing_report_example_is_a_present_value(spark, sf001):
    rows = profiling.missing_value_report(spark, sf001).collect()
    assert rows and all(r["missing"] > 0 and r["example_non_null"] != "" for r in rows
                        if r["missing"] < r["rows"])


def test_column_catalog_file_is_sorted_and_distinct(spark, sf001, tmp_path):
    out = str(tmp_path / "catalog")
    profiling.write_column_catalog(spark, sf001, out)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(out)) if f.startswith("part-"))
    names = text.splitlines()
    assert names == sorted(set(names)) and "market_value_in_eur" in names and "rk" in names


def test_absent_stat_table_is_reported_and_skipped(spark, sf0001, tmp_path):
    # A copy of the small folder without one stat table.
    folder = tmp_path / "partial"
    folder.mkdir()
    for f in os.listdir(sf0001):
        if f.endswith(".parquet") and f != "player_gca.parquet":
            os.symlink(os.path.join(sf0001, f), folder / f)
    report, absent = profiling.source_report(spark, str(folder))
    assert absent == ["player_gca"]
    assert "player_gca" not in {r["table_name"] for r in report.collect()}
    copies, absent2 = profiling.write_typed_sources(spark, str(folder), str(tmp_path / "typed"))
    assert absent2 == ["player_gca"] and copies.count() == 11


def test_first_present_skips_missing_cells(spark):
    from scoutlake.operators.quality import first_present
    df = spark.createDataFrame([(3, "c", None), (1, None, None), (2, "b", 7.0)],
                               "pos int, s string, d double")
    row = first_present(df, ["s", "d"], "pos").collect()[0]
    assert row["s"] == "b" and row["d"] == "7.0"
    empty = first_present(df.where("pos = 1"), ["s"], "pos").collect()[0]
    assert empty["s"] == ""


def test_scan_family_by_pattern(spark, sf0001):
    from scoutlake.sources.tables import scan_family
    family = scan_family(spark, sf0001, "player_", ".parquet")
    assert "player_valuations" in family and "player_misc" in family
    assert "players" not in family and len(family) == 9
