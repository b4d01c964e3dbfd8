"""Filling gaps in the stat tables from the player register.

A stat row is matched to register players by full name. Names are not
unique, so a name held by k players turns each matching row into k*k rows,
one per ordered pair (a, b) of its holders: nation and country are filled
from a, country again from b, birth year from a's date of birth, age from
season and birth year, and continent from a country-to-continent map learned
from the data. Rows still lacking a birth year are dropped. Present values
never change.

Most of the k*k rows are equal, so they are worked out once and carry how
many there are (``copies``). Scores and audits multiply by it; only the cleaned
tables themselves spell the copies out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.functions import full_name, null_count, valid_date
from scoutlake.plans.common import Sources, tagged_union, union_all
from scoutlake.plans.sqlparts import STAT_TABLE_NAMES, full_name_sql, valid_date_sql
from scoutlake.session import materialize

IMPUTED = ("nation", "country", "born", "age", "continent")

# Columns that repaired rows carry besides those of their table: how many equal
# rows one stands for, which cells were filled, and how many are still missing
# outside the key.
COPIES, FILLED, MISSING = "__copies", "__filled", "__missing"

# Countries up to which the learned map is sent to every task.
BROADCAST_COUNTRIES = 10_000


def register_pairs(players: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Ordered pairs (a, b) of register players who share a name, or one of
    ``names`` (column ``player``), with what the fill uses of them.

    Equal pairs are one row with their number. b only matters for its country
    of birth, and only where a has none, so a name held by very many players
    has few rows. All sides grow with the register, so none is broadcast.
    """
    register = players.select(
        full_name("first_name", "last_name").alias("__name"),
        F.col("country_of_citizenship").alias("__a_cit"), F.col("country_of_birth").alias("__a_cob"),
        F.year(valid_date("date_of_birth")).cast("double").alias("__a_born"),
    )
    if names is not None:
        register = register.join(names.select(F.col("player").alias("__name")), "__name", "left_semi")
    a = register.groupBy("__name", "__a_cit", "__a_cob", "__a_born").agg(F.count("*").alias("__a_count"))
    born_in = a.groupBy("__name", F.col("__a_cob").alias("__b_cob")).agg(F.sum("__a_count").alias("__b_count"))
    holders = born_in.groupBy("__name").agg(F.sum("__b_count").alias("__b_count")).withColumn(
        "__b_cob", F.lit(None).cast("string"))
    both = a.where("__a_cob IS NOT NULL").join(holders.hint("merge"), "__name").unionByName(
        a.where("__a_cob IS NULL").join(born_in.hint("merge"), "__name"))
    return both.withColumn(COPIES, F.col("__a_count") * F.col("__b_count")).drop("__a_count", "__b_count")


def learn_continents(rows: DataFrame, country: str = "country",
                     continent: str = "continent") -> DataFrame:
    """Country to continent from rows having both; ``continents`` counts the
    distinct continents seen, ``continent`` is the largest of them."""
    return (rows.where(F.col(country).isNotNull() & F.col(continent).isNotNull())
            .groupBy(F.col(country).alias("country"))
            .agg(F.max(continent).alias("continent"),
                 F.count_distinct(continent).alias("continents")))


def continent_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-to-continent map over the raw stat tables, flagging countries
    paired with more than one continent."""
    tables = Sources(spark, data_dir).stats()
    rows = union_all(df.select("country", "continent") for df in tables.values())
    return learn_continents(rows)


def continent_lookup(tables: dict[str, DataFrame], pairs: DataFrame) -> DataFrame:
    """The learned map, from the countries in the stat rows and, where a row
    has none, from those of its namesakes' births. Only the few names of such
    rows are kept and looked up."""
    nameless = F.when(F.col("country").isNull(), F.col("player")).alias("player")
    seen = materialize(union_all(df.where("continent IS NOT NULL").select(nameless, "country", "continent")
                                 for df in tables.values()).distinct())
    births = seen.where("country IS NULL").select("player", "continent").distinct().join(
        pairs.select(F.col("__name").alias("player"), F.col("__a_cob").alias("country")).distinct(), "player")
    learned = materialize(learn_continents(
        seen.select("country", "continent").union(births.select("country", "continent"))).select(
        F.col("country").alias("__map_country"), F.col("continent").alias("__map_continent")))
    return F.broadcast(learned) if learned.count() <= BROADCAST_COUNTRIES else learned


def repair_tables(tables: dict[str, DataFrame], players: DataFrame) -> dict[str, DataFrame]:
    """Every stat row with its gaps filled, also where the birth year stays
    unknown; equal rows of namesakes are one row with ``COPIES``, ``FILLED``
    lists the columns filled, and ``MISSING`` counts the cells still missing.

    The pairs are stored once, hash-partitioned by name, so the joins shuffle
    only the stat side. They are narrow, so each task hashes its share of them and
    the wide stat rows need no sorting.
    """
    pairs = materialize(register_pairs(players).repartition("__name")).hint("shuffle_hash")
    learned = continent_lookup(tables, pairs)
    repaired = {}
    for name, df in tables.items():
        rows = (df.join(pairs, df["player"] == pairs["__name"], "left")
                .withColumn(COPIES, F.coalesce(COPIES, F.lit(1)))
                .withColumn("__nation", F.coalesce("nation", "__a_cit", "__a_cob"))
                .withColumn("__country", F.coalesce("country", "__a_cob", "__b_cob"))
                .withColumn("__born", F.coalesce("born", "__a_born"))
                .withColumn("__age", F.coalesce("age", F.col("season").cast("double") - F.col("__born"))))
        rows = rows.join(learned, rows["__country"] == learned["__map_country"], "left").withColumn(
            "__continent", F.coalesce("continent", "__map_continent"))
        filled = [F.when(F.col(c).isNull() & F.col(f"__{c}").isNotNull(), F.lit(c)) for c in IMPUTED]
        repaired[name] = rows.select(
            *[F.col(f"__{c}").cast(df.schema[c].dataType).alias(c) if c in IMPUTED else F.col(c) for c in df.columns],
            COPIES, F.array_except(F.array(*filled), F.array(F.lit(None).cast("string"))).alias(FILLED)).withColumn(
                MISSING, null_count([c for c in df.columns if c not in ("player", "season")]))
    return repaired


def usable_rows(repaired: DataFrame) -> DataFrame:
    """Repaired rows with a birth year, still with their ``COPIES`` and ``MISSING``."""
    return repaired.where(F.col("born").isNotNull()).drop(FILLED)


def spelled_out(rows: DataFrame) -> DataFrame:
    """One row for each of the ``COPIES``."""
    return rows.withColumn(COPIES, F.explode(F.sequence(F.lit(1).cast("long"), COPIES))).drop(COPIES, MISSING)


def audit_of(repaired: dict[str, DataFrame]) -> DataFrame:
    """Per table: cells filled by each imputation, and rows before, dropped and
    after, all counted with copies. Rows are first added up by what was filled."""
    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col(COPIES))), F.lit(0))

    def kinds(df):
        return df.groupBy(FILLED, F.col("born").isNull().alias("dropped")).agg(F.sum(COPIES).alias(COPIES))

    audit = union_all(kinds(df).agg(
        F.lit(name).alias("table_name"), total(F.lit(True)).alias("rows_before"),
        *[total(F.array_contains(FILLED, c)).alias(f"{c}_filled") for c in IMPUTED],
        total(F.col("dropped")).alias("rows_dropped")) for name, df in repaired.items())
    return audit.withColumn("rows_after", F.col("rows_before") - F.col("rows_dropped"))


def clean_tables(tables: dict[str, DataFrame], players: DataFrame
                 ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Cleaned tables (every source column kept) and the per-table audit of
    cells filled and rows dropped."""
    repaired = repair_tables(tables, players)
    return {name: spelled_out(usable_rows(df)) for name, df in repaired.items()}, audit_of(repaired)


def clean_stat_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The imputed key columns of all eight stat tables, tagged by table.

    The tables are matched with the register in one join. Joined one by one, they
    would be dealt by name alike, and one task would get its share of all eight.
    """
    s = Sources(spark, data_dir)
    rows = tagged_union(s.stats(), ["player", "season", "squad", "comp", "nation", "country", "continent", "born", "age"])
    cleaned, _ = clean_tables({"stats": rows}, s.players)
    return cleaned["stats"]


def write_clean_stat_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the eight cleaned tables (all source columns) and return the
    audit of filled cells and dropped rows."""
    s = Sources(spark, data_dir)
    repaired = {name: materialize(df) for name, df in repair_tables(s.stats(), s.players).items()}
    for name, df in repaired.items():
        spelled_out(usable_rows(df)).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/cleaned_{name}")
    return audit_of(repaired)


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stat table: cells filled by each imputation and rows dropped."""
    s = Sources(spark, data_dir)
    return audit_of(repair_tables(s.stats(), s.players))


def name_lookup(players: DataFrame) -> DataFrame:
    """Register full name to one player id: the id when the name is unique,
    the largest id among namesakes, with the number of candidates."""
    return (players.select(full_name("first_name", "last_name").alias("player"), "player_id")
            .groupBy("player").agg(F.count(F.lit(1)).alias("candidates"),
                                   F.max("player_id").alias("player_id")))


def attach_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stat-table player name with its register id, if any."""
    s = Sources(spark, data_dir)
    names = union_all(df.select("player") for df in s.stats().values()).distinct()
    return names.join(name_lookup(s.players), "player", "left").select(
        "player", "player_id", F.coalesce("candidates", F.lit(0)).alias("candidates"))


# Reference SQL (DuckDB, views named like the raw tables).

def cleaning_ctes_sql() -> str:
    """CTEs: name pairs, matched rows ``m_<table>``, the learned continent map
    and the cleaned tables ``c_<table>`` with every source column."""
    from scoutlake.sources.schemas import STAT_TABLES, column_names
    reg = (f"reg AS (SELECT {full_name_sql('first_name', 'last_name')} AS name, "
           "country_of_citizenship AS cit, country_of_birth AS cob, "
           f"CAST(year({valid_date_sql('date_of_birth')}) AS DOUBLE) AS by FROM players)")
    pairs = ("pairs AS (SELECT a.name, a.cit AS a_cit, a.cob AS a_cob, a.by AS a_born, "
             "b.cob AS b_cob FROM reg a JOIN reg b ON a.name = b.name)")
    ctes = [reg, pairs]
    for t in STAT_TABLES:
        ctes.append(f"m_{t} AS (SELECT s.*, p.a_cit, p.a_cob, p.a_born, p.b_cob, "
                    f"coalesce(s.country, p.a_cob) AS country_a FROM {t} s "
                    "LEFT JOIN pairs p ON p.name = s.player)")
    learned_src = " UNION ALL ".join(f"SELECT country_a, continent FROM m_{t}" for t in STAT_TABLES)
    ctes.append(f"learned AS (SELECT country_a AS map_country, max(continent) AS map_continent "
                f"FROM ({learned_src}) WHERE country_a IS NOT NULL AND continent IS NOT NULL "
                "GROUP BY country_a)")
    for t in STAT_TABLES:
        ctes.append(
            f"f_{t} AS (SELECT m.*, coalesce(nation, a_cit, a_cob) AS f_nation, "
            "coalesce(country, a_cob, b_cob) AS f_country, coalesce(born, a_born) AS f_born "
            f"FROM m_{t} m)")
        ctes.append(
            f"g_{t} AS (SELECT f.*, coalesce(age, season - f_born) AS f_age, "
            "coalesce(continent, CASE WHEN f_country IS NOT NULL THEN l.map_continent END) "
            f"AS f_continent FROM f_{t} f LEFT JOIN learned l ON l.map_country = f.f_country)")
        cols = []
        for c in column_names(t):
            cols.append(f"f_{c} AS {c}" if c in IMPUTED else c)
        ctes.append(f"c_{t} AS (SELECT {', '.join(cols)} FROM g_{t} WHERE f_born IS NOT NULL)")
    return "WITH " + ",\n".join(ctes)


CLEAN_STAT_TABLES_SQL = cleaning_ctes_sql() + "\n" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, player, season, squad, comp, nation, country, continent, "
    f"born, age FROM c_{t}" for t in STAT_TABLE_NAMES)

IMPUTATION_AUDIT_SQL = cleaning_ctes_sql() + "\n" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_before, "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL AND f_{c} IS NOT NULL) AS {c}_filled"
                for c in IMPUTED)
    + ", count(*) FILTER (WHERE f_born IS NULL) AS rows_dropped, "
    "count(*) FILTER (WHERE f_born IS NOT NULL) AS rows_after "
    f"FROM g_{t}" for t in STAT_TABLE_NAMES)

CONTINENT_MAPPING_SQL = f"""
SELECT country, max(continent) AS continent, count(DISTINCT continent) AS continents
FROM ({" UNION ALL ".join(f"SELECT country, continent FROM {t}" for t in STAT_TABLE_NAMES)})
WHERE country IS NOT NULL AND continent IS NOT NULL GROUP BY country
"""

ATTACH_PLAYER_IDS_SQL = f"""
WITH names AS ({" UNION ".join(f"SELECT player FROM {t}" for t in STAT_TABLE_NAMES)}),
reg AS (SELECT {full_name_sql('first_name', 'last_name')} AS player, count(*) AS candidates,
        max(player_id) AS player_id FROM players GROUP BY 1)
SELECT n.player, r.player_id, coalesce(r.candidates, 0) AS candidates
FROM names n LEFT JOIN reg r ON r.player = n.player
"""
