"""Club histories that stay current while valuations stream in.

The state of a player is the set of what their valuations say: day, club and
value. A valuation may arrive at any time, and the player's periods are drawn up
anew from the whole set. Each batch writes the whole history of the players that
it touched under its batch id, so a batch that is tried again replaces its first
attempt, and readers take each player's latest version. The result doesn't
depend on the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.plans.valuations import club_periods, valuation_days
from scoutlake.session import scratch_path
from scoutlake.sources.tables import path_exists, read_source, source_path
from scoutlake.streaming.valuations import _start, _upsert_batches, valuation_stream

PERIODS = "player_id long, club_id long, valid_from date, valid_to date, valuation_days long, peak_value long"


def run_club_history_stream(spark: SparkSession, stream_path: str, out_path: str, checkpoint: str,
                            files_per_batch: int | None = None, every: str | None = None):
    """Keep the histories under ``out_path`` current: with everything available,
    or continuously every ``every`` (e.g. "1 minute")."""
    known = valuation_days(valuation_stream(spark, stream_path, files_per_batch)).groupBy("player_id").agg(
        F.collect_set(F.struct("day", "club_id", "value")).alias("days"))
    upsert = _upsert_batches(out_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Dealt by player once, the days need no further shuffle.
        days = batch.repartition("player_id").select("player_id", F.inline("days"))
        upsert(club_periods(days), batch_id)

    return _start(known.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write), every)


def read_club_history(spark: SparkSession, out_path: str, clubs: DataFrame) -> DataFrame:
    """The latest version of every player's history, with the clubs' names."""
    if path_exists(spark, out_path):
        rows = spark.read.schema(f"{PERIODS}, __batch long").parquet(out_path)
    else:
        rows = spark.createDataFrame([], f"{PERIODS}, __batch long")
    latest = rows.groupBy("player_id").agg(F.max("__batch").alias("__batch"))
    names = clubs.select("club_id", F.col("name").alias("club_name"))
    return rows.join(latest, ["player_id", "__batch"], "left_semi").join(names, "club_id", "left").select(
        "player_id", "club_id", "club_name", "valid_from", "valid_to", "valuation_days", "peak_value")


def stream_player_club_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club history of every valued player, built as a stream."""
    base = scratch_path(spark, "stream-club-history")
    run_club_history_stream(spark, source_path(data_dir, "player_valuations"), f"{base}/out", f"{base}/checkpoint")
    return read_club_history(spark, f"{base}/out", read_source(spark, data_dir, "clubs"))
