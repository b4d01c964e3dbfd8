"""Valuation jobs that run continuously as valuation files arrive.

The valuation stream is a folder (or file) of Parquet files read with the
declared schema; players, clubs, competitions and stat tables are static.
Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off:

- ``run_big_league_stream`` appends conformed rows to a Parquet table. Exact
  repeats are dropped by streaming deduplication state (no watermark, so
  late repeats are still caught); the file sink commits each batch once.
- ``run_league_year_stream`` and ``run_coverage_stream`` keep running
  aggregates in state and emit the changed groups of each batch (update
  mode). Each batch's updates are written under their batch id, replacing
  any earlier attempt of the same batch, so a retried batch never counts
  twice; readers take each group's row from the latest batch.

Static lookups derived from the register and stat tables (names, listed
keys) are computed once per start rather than in every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.functions import BIG_LEAGUES, full_name, league_label, valid_date
from scoutlake.plans.common import Sources, union_all
from scoutlake.plans.sqlparts import BIG_LEAGUE_CTE, STAT_TABLE_NAMES, big_league_cte
from scoutlake.session import materialize, scratch_path
from scoutlake.sources.schemas import schema
from scoutlake.sources.tables import is_file, path_exists, source_path

SOURCE_COLUMNS = ["player_id", "date", "market_value_in_eur", "current_club_id",
                  "player_club_domestic_competition_id"]


def valuation_stream(spark: SparkSession, path: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Valuation files at ``path``, processed in arrival order.

    A folder, be it a landing folder or a table of part files, is watched
    for every Parquet file in it; a single file is a stream of that file.
    """
    folder, pattern = path, "*.parquet"
    if is_file(spark, path):
        folder, _, pattern = path.rstrip("/").rpartition("/")
    reader = (spark.readStream.schema(schema("player_valuations"))
              .option("pathGlobFilter", pattern))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _big_league(stream: DataFrame, s: Sources, since_year: int = 2018) -> DataFrame:
    """Stream-side filters first (date, league), then the static lookups."""
    big = (s.competitions.where(F.col("name").isin(list(BIG_LEAGUES)))
           .select(F.col("competition_id").alias("player_club_domestic_competition_id"),
                   league_label("name").alias("competition_name")))
    dated = (stream.withColumn("valuation_date", valid_date("date"))
             .where(F.year("valuation_date") >= since_year)
             .withColumn("year", F.year("valuation_date")))
    return dated.join(big, "player_club_domestic_competition_id")


def _named(rows: DataFrame, s: Sources) -> DataFrame:
    """Add player and club names. The name lookup is computed once when the
    stream starts (checkpointed), not again in every micro-batch."""
    names = materialize(s.players.select(
        "player_id", full_name("first_name", "last_name", True).alias("player_name")))
    clubs = s.clubs.select(F.col("club_id").alias("current_club_id"),
                           F.col("name").alias("club_name"))
    return rows.join(names, "player_id", "left").join(clubs, "current_club_id", "left")


BIG_LEAGUE_COLUMNS = ["player_name", "valuation_date", "year", "market_value_in_eur",
                      "club_name", "competition_name"]


def _start(writer, every: str | None, path: str | None = None):
    """Run to the end of the available input (``every=None``), or keep
    running with a processing-time trigger and return the query handle."""
    if every:
        return writer.trigger(processingTime=every).start(path) if path else \
            writer.trigger(processingTime=every).start()
    q = (writer.trigger(availableNow=True).start(path) if path
         else writer.trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def run_big_league_stream(spark: SparkSession, data_dir: str, stream_path: str,
                          out_path: str, checkpoint: str,
                          files_per_batch: int | None = None, every: str | None = None):
    """Append deduplicated big-league rows: everything available, or
    continuously every ``every`` (e.g. "1 minute")."""
    s = Sources(spark, data_dir)
    rows = _big_league(valuation_stream(spark, stream_path, files_per_batch=files_per_batch), s)
    rows = rows.dropDuplicates(SOURCE_COLUMNS)
    out = _named(rows, s).select(*BIG_LEAGUE_COLUMNS)
    writer = (out.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return _start(writer, every, out_path)


LEAGUE_YEAR_COLUMNS = ("competition_name string, year int, valuations long, mean_value_m double, "
                       "max_value long")
COVERAGE_COLUMNS = "year int, valuations long, with_squad long"


def _upsert_batches(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("__batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}"))
    return write


def read_latest(spark: SparkSession, out_path: str, keys, columns: str) -> DataFrame:
    """Current state of an update-mode sink: each group's latest row. Without
    any batch so far it is empty. ``columns`` are the sink's, as DDL."""
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], columns)
    rows = spark.read.schema(f"{columns}, __batch long").parquet(out_path)
    keys = list(keys)
    latest = rows.groupBy(*keys).agg(F.max(F.struct(
        "__batch", *[c for c in rows.columns if c not in keys and c not in ("__batch", "batch")]))
        .alias("__r"))
    values = [c for c in rows.columns if c not in keys and c not in ("__batch", "batch")]
    return latest.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in values])


def run_league_year_stream(spark: SparkSession, data_dir: str, stream_path: str,
                           out_path: str, checkpoint: str,
                           files_per_batch: int | None = None, every: str | None = None):
    """Running count, mean value (m) and maximum per big league and year."""
    s = Sources(spark, data_dir)
    rows = _big_league(valuation_stream(spark, stream_path, files_per_batch=files_per_batch), s)
    agg = (rows.where(F.col("market_value_in_eur").isNotNull())
           .groupBy("competition_name", "year")
           .agg(F.count(F.lit(1)).alias("valuations"),
                (F.avg("market_value_in_eur") / 1e6).alias("mean_value_m"),
                F.max("market_value_in_eur").alias("max_value")))
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_upsert_batches(out_path)))
    return _start(writer, every)


def run_coverage_stream(spark: SparkSession, data_dir: str, stream_path: str,
                        out_path: str, checkpoint: str,
                        files_per_batch: int | None = None, every: str | None = None):
    """Running share of big-league valuations whose (name, year) is listed
    in a stat table, per year."""
    s = Sources(spark, data_dir)
    rows = _named(_big_league(valuation_stream(spark, stream_path, files_per_batch=files_per_batch), s), s)
    # The listed keys of the static stat tables, computed once per start.
    listed = materialize(
        union_all(df.select("player", "season") for df in s.stats().values()).distinct()
        .select(F.col("player").alias("player_name"), F.col("season").alias("year"),
                F.lit(1).alias("__listed")))
    joined = rows.join(listed, ["player_name", "year"], "left")
    agg = joined.groupBy("year").agg(F.count(F.lit(1)).alias("valuations"),
                                     F.count("__listed").alias("with_squad"))
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_upsert_batches(out_path)))
    return _start(writer, every)


def _run(spark: SparkSession, data_dir: str, runner, purpose: str):
    base = scratch_path(spark, purpose)
    out, ckpt = f"{base}/out", f"{base}/checkpoint"
    runner(spark, data_dir, source_path(data_dir, "player_valuations"), out, ckpt)
    return out


def stream_big_league_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed big-league valuations, deduplicated, built as a stream."""
    out = _run(spark, data_dir, run_big_league_stream, "stream-big-league")
    columns = ("player_name string, valuation_date date, year int, market_value_in_eur long, "
               "club_name string, competition_name string")
    if not path_exists(spark, out):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(out)


def stream_league_year_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts, mean values and maxima per league and year."""
    out = _run(spark, data_dir, run_league_year_stream, "stream-league-year")
    return read_latest(spark, out, ["competition_name", "year"], LEAGUE_YEAR_COLUMNS).select(
        "competition_name", "year", "valuations", "mean_value_m", "max_value")


def stream_season_club_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of streamed big-league valuations with a listed squad, by year."""
    out = _run(spark, data_dir, run_coverage_stream, "stream-coverage")
    latest = read_latest(spark, out, ["year"], COVERAGE_COLUMNS)
    return latest.select("year", "valuations", "with_squad",
                         (F.col("with_squad") * 100.0 / F.col("valuations")).alias("pct"))


# Reference SQL of the final results (DuckDB, views named like the raw tables).

STREAM_BIG_LEAGUE_VALUATIONS_SQL = f"""
WITH big AS ({big_league_cte('(SELECT DISTINCT * FROM player_valuations)')})
SELECT player_name, valuation_date, year, market_value_in_eur, club_name, competition_name
FROM big
"""

STREAM_LEAGUE_YEAR_VALUES_SQL = f"""
WITH big AS ({BIG_LEAGUE_CTE})
SELECT competition_name, year, count(*) AS valuations,
       avg(market_value_in_eur) / 1e6 AS mean_value_m, max(market_value_in_eur) AS max_value
FROM big WHERE market_value_in_eur IS NOT NULL GROUP BY competition_name, year
"""

_LISTED = " UNION ".join(f"SELECT player, season FROM {t}" for t in STAT_TABLE_NAMES)

STREAM_SEASON_CLUB_COVERAGE_SQL = f"""
WITH big AS ({BIG_LEAGUE_CTE}), listed AS ({_LISTED})
SELECT b.year, count(*) AS valuations, count(l.player) AS with_squad,
       count(l.player) * 100.0 / count(*) AS pct
FROM big b LEFT JOIN listed l ON l.player = b.player_name AND l.season = b.year
GROUP BY b.year
"""
