"""Streaming jobs: results equal the batch definition after a restart."""

import os

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, duck
from scoutlake.streaming import valuations as streaming


def _land(folder, table, parts):
    """Write slices of the valuations as arriving files; the last slice
    repeats rows of the first to check late exact repeats."""
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    for i in parts:
        piece = table.slice(cuts[i], cuts[i + 1] - cuts[i])
        if i == 2:
            import pyarrow as pa
            piece = pa.concat_tables([piece, table.slice(0, 50)])
        pq.write_table(piece, os.path.join(folder, f"player_valuations_{i}.parquet"))


def _reference(static_dir, landing, sql):
    con = duck(static_dir)
    con.sql("DROP VIEW player_valuations")
    con.sql(f"CREATE VIEW player_valuations AS SELECT * FROM read_parquet('{landing}/*.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("runner,sql,reader", [
    (streaming.run_big_league_stream, streaming.STREAM_BIG_LEAGUE_VALUATIONS_SQL, None),
    (streaming.run_league_year_stream, streaming.STREAM_LEAGUE_YEAR_VALUES_SQL,
     ["competition_name", "year"]),
    (streaming.run_coverage_stream, streaming.STREAM_SEASON_CLUB_COVERAGE_SQL, ["year"]),
])
def test_restart_gives_the_batch_result(spark, sf0001, tmp_path, runner, sql, reader):
    table = pq.read_table(os.path.join(sf0001, "player_valuations.parquet"))
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(str(landing), table, [0, 1])
    runner(spark, sf0001, str(landing), out, ckpt, files_per_batch=1)
    _land(str(landing), table, [2])
    runner(spark, sf0001, str(landing), out, ckpt, files_per_batch=1)
    # A third start with nothing new must not change the result.
    runner(spark, sf0001, str(landing), out, ckpt, files_per_batch=1)
    if reader is None:
        got = spark.read.parquet(out)
    else:
        got = streaming.read_latest(spark, out, reader, streaming.COVERAGE_COLUMNS
                                    if reader == ["year"] else streaming.LEAGUE_YEAR_COLUMNS)
    expected = _reference(sf0001, str(landing), sql)
    cols = [c for c in got.columns]
    if "pct" in sql and reader == ["year"]:
        from pyspark.sql import functions as F
        got = got.withColumn("pct", F.col("with_squad") * 100.0 / F.col("valuations"))
        cols = ["year", "valuations", "with_squad", "pct"]
    elif reader is not None:
        cols = ["competition_name", "year", "valuations", "mean_value_m", "max_value"]
    assert_same_rows(got.select(*cols).collect(), expected, cols)


STREAMS = [
    (streaming.stream_big_league_valuations, streaming.STREAM_BIG_LEAGUE_VALUATIONS_SQL),
    (streaming.stream_league_year_values, streaming.STREAM_LEAGUE_YEAR_VALUES_SQL),
    (streaming.stream_season_club_coverage, streaming.STREAM_SEASON_CLUB_COVERAGE_SQL),
]


def _tables_with_split_valuations(sf0001, folder, parts):
    """The test tables, with the valuations as a folder of part files."""
    for name in os.listdir(sf0001):
        if name != "player_valuations.parquet":
            os.symlink(os.path.join(sf0001, name), folder / name)
    table = pq.read_table(os.path.join(sf0001, "player_valuations.parquet"))
    target = folder / "player_valuations.parquet"
    target.mkdir()
    size = -(-table.num_rows // max(1, parts))
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), target / f"part-{i:05d}.snappy.parquet")


@pytest.mark.parametrize("job,sql", STREAMS)
def test_table_stored_as_a_folder_is_read_whole(spark, sf0001, tmp_path, job, sql):
    _tables_with_split_valuations(sf0001, tmp_path, 2)
    got = job(spark, str(tmp_path))
    assert got.count() > 0
    assert_same_rows(got.collect(), duck(sf0001).sql(sql).fetchall(), got.columns)


@pytest.mark.parametrize("job,sql", STREAMS)
def test_nothing_arrived_gives_an_empty_result(spark, sf0001, tmp_path, job, sql):
    _tables_with_split_valuations(sf0001, tmp_path, 0)
    got = job(spark, str(tmp_path))
    assert got.count() == 0 and got.columns == duck(sf0001).sql(sql).columns
