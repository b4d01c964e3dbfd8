"""The warehouse build: raw sources to the selected star-schema tables.

Stages run in order and each writes its result before the next reads it,
so lineage stays short and a lost executor only repeats the current stage:

1. conform valuations (named, big-league, resolved clubs, season club);
2. clean the eight stat tables (imputation) and record the audit;
3. score valued player-seasons and keep the n most complete;
4. cut every table to the cohort (one row per key; keys a table lacks are
   reported in ``stage/cohort_key_report``, never invented), attach player
   ids and build the player dimension;
5. publish all tables at once.

Every build writes a table set of its own under ``versions``. Readers ask
:func:`published_table` and get tables of one set, also while a refresh runs or
after one has failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.plans.cleaning import audit_of, repair_tables, usable_rows
from scoutlake.plans.cohort import (COHORT_SIZE, best_keys, cohort_inputs, cut_to_cohort, key_scores,
                                    player_dimension, star_tables, valued_pairs)
from scoutlake.plans.common import Sources, union_all
from scoutlake.plans.conform import conformed_rows
from scoutlake.plans.profiling import key_check
from scoutlake.session import scratch_path
from scoutlake.sources.schemas import STAT_TABLES
from scoutlake.sources.tables import new_version, path_exists, publish_version, published_version


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cohort_key_report(keys: DataFrame, selected: dict[str, DataFrame]) -> DataFrame:
    """Compare the keys of every selected table with the cohort's."""
    tables = {"cohort": keys.select("player", "season")}
    for name, df in selected.items():
        if name == "player_valuations":
            df = df.withColumnsRenamed({"player_name": "player", "year": "season"})
        tables[name] = df.select("player", "season")
    return key_check(tables, reference="cohort")


def build_version(spark: SparkSession, data_dir: str, out: str, n: int = COHORT_SIZE) -> dict[str, DataFrame]:
    """Run every stage into the folder ``out``; returns the finished tables."""
    s = Sources(spark, data_dir)
    conformed = _stage(spark, conformed_rows(spark, s), f"{out}/stage/conformed_valuations")
    repaired = {name: _stage(spark, df, f"{out}/stage/repaired_{name}")
                for name, df in repair_tables(s.stats(), s.players).items()}
    _stage(spark, audit_of(repaired), f"{out}/stage/imputation_audit")
    cleaned = {name: usable_rows(df) for name, df in repaired.items()}
    big = conformed.select("player_name", "year")
    keys = _stage(spark, best_keys(key_scores(cleaned, valued_pairs(big)), n),
                  f"{out}/stage/cohort_keys")
    selected = cut_to_cohort(cleaned, conformed, keys)
    finished = {name: _stage(spark, df, f"{out}/selected_{name}")
                for name, df in star_tables(selected, s.players, keys).items()}
    # Keys absent from a table stay absent; report them per table.
    _stage(spark, cohort_key_report(keys, finished), f"{out}/stage/cohort_key_report")
    finished["players"] = _stage(spark, player_dimension(s.players, keys), f"{out}/selected_players")
    return finished


def published_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table of the warehouse that ``out_dir`` publishes now, for example
    ``selected_players`` or ``stage/cohort_keys``."""
    version = published_version(spark, out_dir)
    if version is None:
        raise FileNotFoundError(f"no warehouse is published in {out_dir}")
    return spark.read.parquet(f"{version}/{name}")


def build_warehouse(spark: SparkSession, data_dir: str, out_dir: str,
                    n: int = COHORT_SIZE) -> DataFrame:
    """Build and publish; returns ``table_name, rows`` of the published tables."""
    version = new_version(out_dir)
    tables = build_version(spark, data_dir, version, n)
    publish_version(spark, out_dir, version)
    return union_all(df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
                     for name, df in tables.items())


def key_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Every key of two table sets with whether it was there ``before`` and is
    there ``after``: (player, season), or player_id of the players."""
    def keys(name: str, df: DataFrame, old: bool) -> DataFrame:
        columns = ("player_id",) if name == "players" else ("player", "season")
        types = {"player": "string", "season": "int", "player_id": "long"}
        return df.select(
            F.lit(name).alias("table_name"),
            *[(F.col(c) if c in columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()],
            F.lit(old).alias("before"), F.lit(not old).alias("after"))

    rows = union_all([keys(n, df, True) for n, df in before.items()] + [keys(n, df, False) for n, df in after.items()])
    return rows.groupBy("table_name", "player", "season", "player_id").agg(
        F.max("before").alias("before"), F.max("after").alias("after"))


def refresh_warehouse(spark: SparkSession, data_dir: str, out_dir: str, n: int = COHORT_SIZE) -> DataFrame:
    """Rebuild a published warehouse from a new delivery of the sources and
    switch all tables over at once.

    Returns per table ``rows_before``, ``added``, ``removed`` and ``rows_after``.
    The player-seasons that entered or left the cohort are published as
    ``cohort_changes``. Without a warehouse in ``out_dir`` everything is new.
    """
    old = published_version(spark, out_dir)
    version = new_version(out_dir)
    after = build_version(spark, data_dir, version, n)
    after["cohort"] = spark.read.parquet(f"{version}/stage/cohort_keys")
    before = {name: spark.read.parquet(f"{old}/{'stage/cohort_keys' if name == 'cohort' else f'selected_{name}'}")
              for name in after if old and (name not in STAT_TABLES or path_exists(spark, f"{old}/selected_{name}"))}
    changes = _stage(spark, key_changes(before, after), f"{version}/stage/key_changes")
    _stage(spark, changes.where("table_name = 'cohort' AND before <> after").select(
        "player", "season", F.when(F.col("after"), "entered").otherwise("left").alias("change")),
        f"{version}/cohort_changes")
    publish_version(spark, out_dir, version)
    counts = changes.where("table_name <> 'cohort'").groupBy("table_name").agg(
        F.count_if("before").alias("rows_before"), F.count_if(F.expr("after AND NOT before")).alias("added"),
        F.count_if(F.expr("before AND NOT after")).alias("removed"), F.count_if("after").alias("rows_after"))
    names = spark.createDataFrame([(name,) for name in after if name != "cohort"], "table_name string")
    return names.join(counts, "table_name", "left").na.fill(0)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse into a fresh folder under the checkpoint root."""
    return build_warehouse(spark, data_dir, scratch_path(spark, "warehouse"))


def check_cohort(keys: DataFrame, selected: dict[str, DataFrame], expected_keys: int | None = None) -> None:
    """Fail unless the selected valuations hold ``expected_keys`` distinct keys
    (by default as many as the cohort) and every table holds the cohort's."""
    expected = keys.count() if expected_keys is None else expected_keys
    found = selected["player_valuations"].select("player_name", "year").distinct().count()
    if found != expected:
        raise ValueError(f"expected {expected} player-seasons in the selected valuations, found {found}")
    differing = cohort_key_report(keys, selected).where(~F.col("ok")).select("table_name").collect()
    if differing:
        raise ValueError(f"keys differ from the cohort in {', '.join(r[0] for r in differing)}")


def publish_complete_cohort(spark: SparkSession, data_dir: str, out_dir: str, n: int = COHORT_SIZE,
                            expected_keys: int | None = None) -> DataFrame:
    """Choose the n most complete valued player-seasons among those in every
    stat table and write the nine tables cut to them; returns the keys.

    Fails if a stat table is absent, if the selected valuations do not hold
    ``expected_keys`` keys (by default as many as were chosen), or if the nine
    tables differ in their keys.
    """
    out = out_dir.rstrip("/")
    s = Sources(spark, data_dir)
    if s.absent:
        raise ValueError(f"a complete cohort needs every stat table; absent: {', '.join(s.absent)}")
    big, plans = cohort_inputs(spark, s)
    cleaned = {name: _stage(spark, df, f"{out}/stage/cleaned_{name}") for name, df in plans.items()}
    scores = key_scores(cleaned, valued_pairs(big)).where(F.col("tables_present") == len(cleaned))
    keys = _stage(spark, best_keys(scores, n), f"{out}/stage/cohort_keys")
    selected = {name: _stage(spark, df, f"{out}/selected_{name}")
                for name, df in cut_to_cohort(cleaned, big, keys).items()}
    check_cohort(keys, selected, expected_keys)
    return keys


def complete_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most complete player-seasons that every stat table holds."""
    return publish_complete_cohort(spark, data_dir, scratch_path(spark, "complete-cohort"))
