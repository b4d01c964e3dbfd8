"""Quartiles of market value over any span of years, from stored summaries.

Every league and year has a quantile sketch of a few kilobytes. A new delivery
appends the sketches of its own valuations; nothing that is stored is read or
rewritten for it. A span's quartiles come from merging the sketches of its years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.plans.common import Sources
from scoutlake.plans.valuations import big_league_rows
from scoutlake.session import scratch_path

# Entries of a sketch's top level; the error of a rank is about 0.2 percent.
SKETCH_SIZE = 2000
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def summarise(valuations: DataFrame) -> DataFrame:
    """One sketch per league and year of valuations with a value."""
    return (valuations.where("market_value_in_eur IS NOT NULL").groupBy("competition_name", "year")
            .agg(F.expr(f"kll_sketch_agg_bigint(market_value_in_eur, {SKETCH_SIZE})").alias("sketch")))


def add_summaries(valuations: DataFrame, path: str) -> None:
    """Append the summaries of new valuations to those stored at ``path``. A
    league and year may then have several; they are merged when read."""
    summarise(valuations).write.mode("append").parquet(path)


def span_quartiles(summaries: DataFrame) -> DataFrame:
    """Exact number of valuations and approximate quartiles for every league
    and span between two of its years.

    All joins are between tables of one row per league and year.
    """
    yearly = summaries.groupBy("competition_name", "year").agg(
        F.expr(f"kll_merge_agg_bigint(sketch, {SKETCH_SIZE})").alias("sketch"))
    first = yearly.select("competition_name", F.col("year").alias("from_year"))
    last = yearly.select("competition_name", F.col("year").alias("to_year"))
    spans = first.join(last, "competition_name").where("from_year <= to_year")
    merged = (spans.join(yearly, "competition_name").where("year BETWEEN from_year AND to_year")
              .groupBy("competition_name", "from_year", "to_year")
              .agg(F.expr(f"kll_merge_agg_bigint(sketch, {SKETCH_SIZE})").alias("sketch")))
    return merged.select("competition_name", "from_year", "to_year",
                         F.expr("kll_sketch_get_n_bigint(sketch)").alias("n"),
                         *[F.expr(f"kll_sketch_get_quantile_bigint(sketch, {p}D)").alias(name)
                           for name, p in QUARTILES.items()])


def value_quartiles_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summaries of all big-league valuations and answer every span
    of years from them."""
    s = Sources(spark, data_dir)
    path = scratch_path(spark, "value-summaries")
    add_summaries(big_league_rows(s.valuations, s.players, s.clubs, s.competitions), path)
    return span_quartiles(spark.read.parquet(path))
