"""Fill missing cells of a stat table with what the other stat tables say.

Stat rows belong to one listing if player, season, squad and league agree. A
missing cell takes the listing's value from any table with that column, if all
that give one agree; where they differ it stays missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.plans.common import Sources, union_all
from scoutlake.session import materialize, scratch_path
from scoutlake.sources.schemas import STAT_KEYS, STAT_TABLES, column_names
from scoutlake.sources.tables import write_table


def shared_columns(tables: dict[str, list[str]]) -> dict[str, list[str]]:
    """Per table those columns, other than the keys and the row number, that
    another table has too."""
    every = [c for columns in tables.values() for c in columns]
    return {name: [c for c in columns if every.count(c) > 1 and c not in (*STAT_KEYS, "rk")]
            for name, columns in tables.items()}


def listing_values(tables: dict[str, DataFrame], shared: dict[str, list[str]]) -> DataFrame:
    """The value of each shared column per listing, if all that give one agree,
    and the names of the columns where they differ (``differing``)."""
    wanted = sorted({c for columns in shared.values() for c in columns})
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [df.select(*STAT_KEYS, *shared[name]) for name, df in tables.items()])
    ends = rows.groupBy(*STAT_KEYS).agg(*[f(c).alias(f"{end}_{c}") for c in wanted for end, f in (("low", F.min), ("high", F.max))])
    agree = {c: F.col(f"low_{c}") == F.col(f"high_{c}") for c in wanted}
    return ends.select(*STAT_KEYS, *[F.when(agree[c], F.col(f"low_{c}")).alias(f"agreed_{c}") for c in wanted],
                       F.array_compact(F.array(*[F.when(~agree[c], F.lit(c)) for c in wanted])).alias("differing"))


def fill_gaps(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The filled tables, and per table and shared column the number of cells
    that were missing, that were filled, and that stay missing because the
    tables disagree. No row or present value changes."""
    shared = shared_columns({name: df.columns for name, df in tables.items()})
    values = materialize(listing_values(tables, shared))
    filled, gaps = {}, []
    for name, df in tables.items():
        columns = shared[name]
        known = values.select(*STAT_KEYS, *[f"agreed_{c}" for c in columns])
        filled[name] = df.join(known, list(STAT_KEYS), "left").select(
            *[F.coalesce(c, f"agreed_{c}").alias(c) if c in columns else F.col(c) for c in df.columns])
        if columns:
            empty = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
            gaps.append(df.select(F.lit(name).alias("table_name"), *STAT_KEYS, empty.alias("empty")).where(F.size("empty") > 0))
    # The gaps of all tables are looked up at once, by the columns' names.
    given = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(c.removeprefix("agreed_")))
                                      for c in values.columns if c.startswith("agreed_")]))
    looked_up = union_all(gaps).join(values.select(*STAT_KEYS, given.alias("given"), "differing"), list(STAT_KEYS))
    cells = looked_up.select("table_name", "given", "differing", F.explode("empty").alias("column_name"))
    counts = cells.groupBy("table_name", "column_name").agg(
        F.count("*").alias("missing"), F.count_if(F.array_contains("given", F.col("column_name"))).alias("filled"),
        F.count_if(F.array_contains("differing", F.col("column_name"))).alias("disputed"))
    every = values.sparkSession.createDataFrame([(name, c) for name, columns in shared.items() for c in columns],
                                                "table_name string, column_name string")
    return filled, every.join(counts, ["table_name", "column_name"], "left").na.fill(0)


def write_filled_tables(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the stat tables with their gaps filled to ``out``; returns the counts."""
    filled, counts = fill_gaps(Sources(spark, data_dir).stats())
    for name, df in filled.items():
        write_table(df, f"{out}/{name}.parquet")
    return counts


def fill_stat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the stat tables from each other and count the cells filled."""
    return write_filled_tables(spark, data_dir, scratch_path(spark, "filled-stats"))


# Reference SQL (DuckDB, views named like the raw tables).

_CELLS = " UNION ALL ".join(
    f"SELECT {', '.join(STAT_KEYS)}, '{name}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS cell FROM {name}"
    for name, columns in shared_columns({t: column_names(t) for t in STAT_TABLES}).items() for c in columns)

FILL_STAT_GAPS_SQL = f"""
WITH cells AS ({_CELLS}),
known AS (SELECT {', '.join(STAT_KEYS)}, column_name, count(DISTINCT cell) AS differing FROM cells GROUP BY ALL)
SELECT table_name, column_name, count(*) FILTER (cell IS NULL) AS missing,
       count(*) FILTER (cell IS NULL AND differing = 1) AS filled, count(*) FILTER (cell IS NULL AND differing > 1) AS disputed
FROM cells JOIN known USING ({', '.join(STAT_KEYS)}, column_name)
GROUP BY table_name, column_name
"""
