"""Quality jobs over the raw sources: null profiles, key checks, catalogs."""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlake.functions import percent
from scoutlake.operators.columns import row_fingerprint
from scoutlake.operators.quality import (missing_cells, null_profile,
                                         table_profiles)
from scoutlake.plans.common import Sources, union_all
from scoutlake.sources.schemas import SOURCE_TABLES, STAT_KEYS, STAT_TABLES, short_name
from scoutlake.sources.tables import (path_exists, csv_sink, read_source, read_stat_tables,
                                      source_path, text_sink)

# Order in which the stat tables are merged side by side; the first table's
# columns win over later copies.
MERGE_ORDER = ("player_passing", "player_passing_type", "player_possession",
               "player_shooting", "player_standard_stats", "player_defense",
               "player_gca", "player_misc")


def table_null_profile(spark: SparkSession, data_dir: str,
                       table: str = "player_valuations") -> DataFrame:
    """Null count and unrounded percent for every column of one table."""
    return null_profile(read_source(spark, data_dir, table))


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null profile of the valuations table."""
    return table_null_profile(spark, data_dir, "player_valuations")


def top_missing(tables: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """Per table, the n columns with the highest null percent (two places,
    halves to even) and the number of columns with any null."""
    prof = table_profiles(tables).where(F.col("missing") > 0)
    prof = prof.withColumn("pct_missing", percent(F.col("missing"), F.col("rows"), 2))
    by_table = Window.partitionBy("table_name")
    ranked = Window.partitionBy("table_name").orderBy(
        F.col("missing").desc(), F.col("position"))
    return (prof.withColumn("affected_columns", F.count(F.lit(1)).over(by_table).cast("int"))
            .withColumn("__r", F.row_number().over(ranked))
            .where(F.col("__r") <= n)
            .select("table_name", "column_name", "rows", "missing", "pct_missing",
                    "affected_columns"))


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten worst columns by null percent in each stat table."""
    return top_missing(Sources(spark, data_dir).stats())


def missing_cells_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total null cells of each stat table."""
    return missing_cells(Sources(spark, data_dir).stats())


def missing_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column) with any null: counts, rounded percent
    and an example present value."""
    prof = table_profiles(tables, with_example=True).where(F.col("missing") > 0)
    return prof.select(F.col("table_name").alias("file"), "column_name", "rows", "missing",
                       percent(F.col("missing"), F.col("rows"), 2).alias("pct_missing"),
                       "example_non_null")


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value report over the eight stat tables."""
    return missing_report(Sources(spark, data_dir).stats())


def write_missing_value_report(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the report as one headed CSV; an empty report keeps its header."""
    csv_sink(missing_value_report(spark, data_dir).orderBy("file", "column_name"), out_path, single_file=True)


def column_names(spark: SparkSession, data_dir: str,
                 tables=STAT_TABLES + ("player_valuations",)) -> DataFrame:
    """Distinct column names over the tables, from their schemas only; absent
    tables add none."""
    names = set()
    for t in [t for t in tables if path_exists(spark, source_path(data_dir, t))]:
        names.update(spark.read.parquet(source_path(data_dir, t)).schema.fieldNames())
    return spark.createDataFrame([(n,) for n in sorted(names)], "column_name string")


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct column names of the stat tables and valuations."""
    return column_names(spark, data_dir).orderBy("column_name")


def write_column_catalog(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """UTF-8 text file, one column name per line, in code-point order."""
    text_sink(column_names(spark, data_dir), "column_name", out_path)


def key_check(tables: dict[str, DataFrame], reference: str = "player_standard_stats",
              keys=("player", "season")) -> DataFrame:
    """Compare every table's distinct keys with the reference table's.

    All tables' keys go through one shuffle: each row carries its table's
    bit, and a ``bit_or`` per key gives the set of tables holding it.
    """
    names = list(tables)
    keys = list(keys)
    tagged = union_all(df.select(*keys, F.lit(1 << i).cast("long").alias("__bit"))
                       for i, (_, df) in enumerate(tables.items()))
    masks = tagged.groupBy(*keys).agg(F.bit_or("__bit").alias("__mask"))
    ref_bit = 1 << names.index(reference)

    def has(bit):
        return F.col("__mask").bitwiseAND(F.lit(bit)) != 0

    aggs = [F.count_if(has(ref_bit)).alias("__ref")]
    for i in range(len(names)):
        aggs += [F.count_if(has(1 << i)).alias(f"__t{i}"),
                 F.count_if(has(ref_bit) & ~has(1 << i)).alias(f"__m{i}"),
                 F.count_if(has(1 << i) & ~has(ref_bit)).alias(f"__e{i}")]
    wide = masks.agg(*aggs)
    all_ok = F.lit(True)
    for i in range(len(names)):
        all_ok = all_ok & (F.col(f"__m{i}") == 0) & (F.col(f"__e{i}") == 0)
    wide = wide.withColumn("all_ok", all_ok)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.col(f"__t{i}").alias("table_keys"),
                 F.col(f"__m{i}").alias("missing"), F.col(f"__e{i}").alias("extra"))
        for i, name in enumerate(names)]))
    out = wide.select(F.col("__ref").alias("reference_keys"), "all_ok", rows.alias("r")).select(
        "r.table_name", "reference_keys", "r.table_keys", "r.missing", "r.extra", "all_ok")
    ok = (F.col("missing") == 0) & (F.col("extra") == 0)
    return out.withColumn("ok", ok).select("table_name", "reference_keys", "table_keys",
                                           "missing", "extra", "ok", "all_ok")


def cohort_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does every stat table hold exactly the reference table's keys?"""
    return key_check(Sources(spark, data_dir).stats())


def repeated_keys(tables: dict[str, DataFrame], keys=("player", "season")) -> DataFrame:
    """(player, season) keys seen more than once per table, with how many
    distinct rows and squads they carry.

    Whole rows are counted first by their fingerprint (duplicates collapse
    map-side, nulls match nulls, only the key, squad and fingerprint are
    shuffled), then rolled up per key, so a hot key never gathers in one
    task.
    """
    keys = list(keys)
    parts = []
    for name, df in tables.items():
        whole = df.select(*keys, "squad", row_fingerprint(df).alias("__row")).groupBy(
            *keys, "squad", "__row").agg(F.count(F.lit(1)).alias("__c"))
        parts.append(whole.groupBy(*keys).agg(
            F.sum("__c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("squad").alias("squads"))
            .where(F.col("rows") >= 2).withColumn("table_name", F.lit(name)))
    return union_all(parts).select("table_name", *keys, "rows", "distinct_rows", "squads")


def repeated_stat_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated within a stat table: exact repeats versus moves."""
    return repeated_keys(Sources(spark, data_dir).stats())


def merge_columns(columns: dict[str, list[str]], order=MERGE_ORDER, keys=STAT_KEYS
                  ) -> list[tuple[str, list[tuple[str, str]]]]:
    """For each present table in merge order: (source column, merged name).

    Later tables lose the columns the first table has (keys aside); columns
    still shared by several later tables are suffixed with the table name
    without its ``player_`` prefix.
    """
    present = [t for t in order if t in columns]
    first = present[0]
    base = set(columns[first])
    kept = {t: [c for c in columns[t] if c not in keys and c not in base]
            for t in present[1:]}
    seen = Counter(c for cols in kept.values() for c in cols)
    layout = [(first, [(c, c) for c in columns[first] if c not in keys])]
    for t in present[1:]:
        layout.append((t, [(c, f"{c}_{short_name(t)}" if seen[c] > 1 else c)
                           for c in kept[t]]))
    return layout


def merge_layout(tables: dict[str, DataFrame], order=MERGE_ORDER, keys=STAT_KEYS
                 ) -> list[tuple[str, list[tuple[str, str]]]]:
    """``merge_columns`` for a family of DataFrames."""
    return merge_columns({t: df.columns for t, df in tables.items()}, order, keys)


def wide_merge(tables: dict[str, DataFrame], order=MERGE_ORDER, keys=STAT_KEYS) -> DataFrame:
    """The merged table itself: successive full outer joins on the keys.

    A key with c_i rows in table i yields the product of the c_i. Use
    ``wide_profile`` to profile it without materialising that product.
    """
    keys = list(keys)
    merged = None
    for t, cols in merge_layout(tables, order, keys):
        side = tables[t].select(*keys, *[F.col(c).alias(m) for c, m in cols])
        if merged is None:
            merged = side
            continue
        cond = [merged[k].eqNullSafe(side[k]) for k in keys]
        merged = merged.join(side, cond, "full").select(
            *[F.coalesce(merged[k], side[k]).alias(k) for k in keys],
            *[merged[c] for c in merged.columns if c not in keys],
            *[side[c] for c in side.columns if c not in keys])
    return merged


def wide_profile(tables: dict[str, DataFrame], order=MERGE_ORDER, keys=STAT_KEYS) -> DataFrame:
    """Null profile of ``wide_merge`` computed from per-key counts.

    Each table is reduced to one narrow row per key: its table number, row
    count and an array of per-column null counts. The reductions meet in one
    grouped shuffle, where each key gathers at most one entry per table, and
    each key's contribution to the merged rows follows arithmetically: the
    product of the present tables' counts, and for a column of table i its
    nulls times the other tables' counts (all rows when table i lacks the
    key). The fan-out of repeated keys is never materialised.
    """
    keys = list(keys)
    layout = merge_layout(tables, order, keys)
    parts = []
    for i, (t, cols) in enumerate(layout):
        nulls = F.array(*[F.count_if(F.col(c).isNull()) for c, _ in cols])
        parts.append(tables[t].groupBy(*keys).agg(
            F.lit(i).alias("idx"), F.count(F.lit(1)).alias("c"), nulls.alias("nulls")))
    entries = union_all(parts).groupBy(*keys).agg(
        F.collect_list(F.struct("idx", "c", "nulls")).alias("__e"))
    def table_entry(i: int):
        return F.try_element_at(F.filter("__e", lambda e: e["idx"] == F.lit(i)), F.lit(1))

    per_key = entries.select(
        *keys, "__e",
        F.aggregate("__e", F.lit(1).cast("long"), lambda acc, e: acc * e["c"]).alias("__p"),
        *[table_entry(i).alias(f"__t{i}") for i in range(len(layout))])
    sums = [F.sum("__p").alias("__rows")]
    for k in keys:
        sums.append(F.sum(F.when(F.col(k).isNull(), F.col("__p")).otherwise(0)).alias(f"__miss_{k}"))
    merged_cols = list(keys)
    for i, (_, cols) in enumerate(layout):
        entry = F.col(f"__t{i}")
        for j, (_, m) in enumerate(cols):
            miss = F.when(entry.isNull(), F.col("__p")).otherwise(
                entry["nulls"][j] * (F.col("__p") / entry["c"]).cast("long"))
            sums.append(F.sum(miss).alias(f"__miss_{m}"))
            merged_cols.append(m)
    wide = per_key.agg(*sums)
    usable = [(F.col(f"__miss_{m}") < F.col("__rows")).cast("long") for m in merged_cols]
    wide = wide.withColumn("usable_count", reduce(lambda a, b: a + b, usable))
    rows = F.explode(F.array(*[
        F.struct(F.lit(m).alias("column_name"), F.lit(j).alias("position"),
                 F.col(f"__miss_{m}").cast("long").alias("missing"))
        for j, m in enumerate(merged_cols)]))
    out = wide.select(F.col("__rows").cast("long").alias("rows"), "usable_count",
                      rows.alias("r")).select(
        "r.column_name", "r.position", "rows", "r.missing", "usable_count")
    pct = F.col("missing") * 100.0 / F.col("rows")
    return out.select("column_name", "position", "rows", "missing", pct.alias("pct_missing"),
                      (pct < 100).alias("usable"), "usable_count")


def wide_merge_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of every column of the merged stat tables."""
    prof = wide_profile(Sources(spark, data_dir).stats())
    return prof.orderBy("position").drop("position", "usable_count")


def usable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged stat columns that are not entirely null, and how many."""
    prof = wide_profile(Sources(spark, data_dir).stats()).where(F.col("usable"))
    return prof.orderBy("position").select("column_name", "pct_missing", "usable_count")


def source_report(spark: SparkSession, data_dir: str, tables=SOURCE_TABLES
                  ) -> tuple[DataFrame, list[str]]:
    """Row and column counts of every source read; absent stat tables are
    skipped and returned."""
    stats, absent = read_stat_tables(spark, data_dir, [t for t in tables if t in STAT_TABLES])
    frames = {t: read_source(spark, data_dir, t) for t in tables if t not in STAT_TABLES}
    frames.update(stats)
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))
        for t, df in frames.items()]
    return union_all(parts), absent


def load_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each raw source, read with declared schemas."""
    report, _ = source_report(spark, data_dir)
    return report


def write_typed_sources(spark: SparkSession, data_dir: str, out_dir: str,
                        tables=SOURCE_TABLES) -> tuple[DataFrame, list[str]]:
    """Write one typed Parquet copy per source; absent stat tables are
    skipped and reported. Returns the row report and the absent tables."""
    absent = []
    for t in tables:
        if t in STAT_TABLES:
            found, missing = read_stat_tables(spark, data_dir, [t])
            if missing:
                absent += missing
                continue
            df = found[t]
        else:
            df = read_source(spark, data_dir, t)
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{t}")
    parts = []
    for t in tables:
        if t in absent:
            continue
        copy = spark.read.parquet(f"{out_dir.rstrip('/')}/{t}")
        parts.append(copy.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count",
            F.lit(len(copy.columns)).alias("column_count")))
    return union_all(parts), absent


# Reference SQL (DuckDB, views named like the raw tables).

def _columns(table: str) -> list[str]:
    from scoutlake.sources.schemas import column_names
    return column_names(table)


def _null_rows(table: str) -> str:
    """One row per column of ``table``: its null count, in column order."""
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, {i} AS position, "
             f"count(*) AS rows, count(*) FILTER (WHERE \"{c}\" IS NULL) AS missing FROM {table}"
             for i, c in enumerate(_columns(table))]
    return " UNION ALL ".join(parts)


NULL_PROFILE_SQL = f"""
SELECT column_name, rows, missing, missing * 100.0 / rows AS pct_missing
FROM ({_null_rows('player_valuations')})
"""

_STAT_NULLS = " UNION ALL ".join(f"({_null_rows(t)})" for t in STAT_TABLES)

MISSING_CELLS_PER_TABLE_SQL = f"""
SELECT table_name, max(rows) AS rows, max(rows) * count(*) AS cells,
       CAST(sum(missing) AS BIGINT) AS missing_cells
FROM ({_STAT_NULLS}) GROUP BY table_name
"""

TOP_MISSING_COLUMNS_SQL = f"""
WITH p AS (SELECT * FROM ({_STAT_NULLS}) WHERE missing > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY missing DESC, position) AS rn,
             count(*) OVER (PARTITION BY table_name) AS affected_columns FROM p)
SELECT table_name, column_name, rows, missing,
       round_even(missing * 100.0 / rows, 2) AS pct_missing,
       CAST(affected_columns AS INTEGER) AS affected_columns
FROM r WHERE rn <= 10
"""

_KEYS = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS table_name, player, season FROM {t}" for t in STAT_TABLES)

COHORT_KEY_CHECK_SQL = f"""
WITH k AS ({_KEYS}),
ref AS (SELECT DISTINCT player, season FROM player_standard_stats),
t AS (SELECT DISTINCT table_name FROM k),
per AS (
  SELECT t.table_name,
         (SELECT count(*) FROM ref) AS reference_keys,
         (SELECT count(*) FROM k WHERE k.table_name = t.table_name) AS table_keys,
         (SELECT count(*) FROM ref WHERE NOT EXISTS (
             SELECT 1 FROM k WHERE k.table_name = t.table_name AND k.player = ref.player
             AND k.season = ref.season)) AS missing,
         (SELECT count(*) FROM k WHERE k.table_name = t.table_name AND NOT EXISTS (
             SELECT 1 FROM ref WHERE k.player = ref.player AND k.season = ref.season)) AS extra
  FROM t)
SELECT *, missing = 0 AND extra = 0 AS ok,
       bool_and(missing = 0 AND extra = 0) OVER () AS all_ok
FROM per
"""

REPEATED_STAT_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, player, season, sum(c) AS rows, count(*) AS distinct_rows,
       count(DISTINCT squad) AS squads
FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL) GROUP BY player, season
HAVING sum(c) >= 2""" for t in STAT_TABLES)

LOAD_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"CAST({len(_columns(t))} AS INTEGER) AS column_count FROM {t}" for t in SOURCE_TABLES)

COLUMN_CATALOG_SQL = " UNION ".join(
    f"SELECT column_name FROM (DESCRIBE {t})" for t in STAT_TABLES + ("player_valuations",))


def _merged_sql() -> str:
    """CTE ``merged``: the stat tables joined by successive full outer joins."""
    from scoutlake.sources.schemas import column_names
    layout = merge_columns({t: column_names(t) for t in STAT_TABLES})
    keys = list(STAT_KEYS)
    ctes = []
    prev_cols: list[str] = []
    for i, (t, cols) in enumerate(layout):
        side = ", ".join(keys + [f'"{c}" AS "{m}"' for c, m in cols])
        if i == 0:
            ctes.append(f"m0 AS (SELECT {side} FROM {t})")
        else:
            on = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in keys)
            sel = ", ".join([f"coalesce(a.{k}, b.{k}) AS {k}" for k in keys]
                            + [f'a."{c}"' for c in prev_cols] + [f'b."{m}"' for _, m in cols])
            ctes.append(f"m{i} AS (SELECT {sel} FROM m{i - 1} a FULL OUTER JOIN "
                        f"(SELECT {side} FROM {t}) b ON {on})")
        prev_cols = prev_cols + [m for _, m in cols]
    ctes.append(f"merged AS (SELECT * FROM m{len(layout) - 1})")
    profile = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS rows, "
        f'count(*) FILTER (WHERE "{c}" IS NULL) AS missing FROM merged'
        for c in keys + prev_cols)
    ctes.append(f"prof AS ({profile})")
    return "WITH " + ",\n".join(ctes)


WIDE_MERGE_PROFILE_SQL = (_merged_sql() + "\nSELECT column_name, rows, missing, "
                          "missing * 100.0 / rows AS pct_missing, "
                          "missing * 100.0 / rows < 100 AS usable FROM prof")

USABLE_COLUMNS_SQL = (_merged_sql() + "\nSELECT column_name, missing * 100.0 / rows AS pct_missing, "
                      "count(*) OVER () AS usable_count FROM prof "
                      "WHERE missing * 100.0 / rows < 100")
