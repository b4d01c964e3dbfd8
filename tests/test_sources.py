"""Readers and writers: CSV missing tokens, typed reads, safe replacement."""

import os

import pytest
from pyspark.sql import functions as F

from scoutlake.functions import to_number
from scoutlake.sources.tables import (csv_header, csv_scan, read_source, replace_table,
                                      text_sink)


@pytest.fixture()
def csv_file(tmp_path):
    # Made-up rows with the usual missing-value spellings.
    path = tmp_path / "t.csv"
    path.write_text('id,code,amount\n1,NA,10\n2,null,\n3,EU,"1,234"\n4,,7.5\n5,N/A,1d\n',
                    encoding="utf-8")
    return str(path)


def test_missing_tokens_become_null(spark, csv_file):
    rows = csv_scan(spark, csv_file, "id int, code string, amount double").orderBy("id").collect()
    assert [r["code"] for r in rows] == [None, None, "EU", None, None]
    assert [r["amount"] for r in rows] == [10.0, None, None, 7.5, None]


def test_token_list_is_configurable(spark, csv_file):
    rows = csv_scan(spark, csv_file, "id int, code string", na_tokens=["", "null"],
                    columns=["id", "code"]).orderBy("id").collect()
    assert [r["code"] for r in rows] == ["NA", None, "EU", None, "N/A"]
    assert csv_header(spark, csv_file) == ["id", "code", "amount"]


def test_numeric_coercion(spark):
    df = spark.createDataFrame([("1,234",), ("1d",), ("1995.0",), (" 7 ",), ("NaN",), ("x",)],
                               "v string")
    assert [r[0] for r in df.select(to_number("v")).collect()] == [None, None, 1995.0, 7.0,
                                                                   None, None]


def test_replace_table_can_rewrite_its_own_input(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(10).write.parquet(path)
    current = spark.read.parquet(path)
    previous = replace_table(spark, current.withColumn("id", F.col("id") * 2), path)
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == list(range(0, 20, 2))
    assert previous and os.path.isdir(previous)
    assert not [p for p in os.listdir(tmp_path) if "_staging_" in p]


def test_declared_schema_read(spark, sf0001):
    df = read_source(spark, sf0001, "player_valuations")
    assert dict(df.dtypes) == {"player_id": "bigint", "date": "string",
                               "market_value_in_eur": "bigint", "current_club_id": "bigint",
                               "player_club_domestic_competition_id": "string"}


def test_text_sink_sorts_by_code_point(spark, tmp_path):
    out = str(tmp_path / "names")
    text_sink(spark.createDataFrame([("b",), ("É",), ("a",), ("Z",)], "n string"), "n", out)
    lines = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                    for f in sorted(os.listdir(out)) if f.startswith("part-")).splitlines()
    assert lines == ["Z", "a", "b", "É"]


def test_absent_stat_tables_are_named(spark, tmp_path, caplog):
    from scoutlake.sources.tables import read_stat_tables
    found, absent = read_stat_tables(spark, str(tmp_path), ["player_gca", "player_misc"])
    assert not found and absent == ["player_gca", "player_misc"]
    assert "player_gca, player_misc" in caplog.text
