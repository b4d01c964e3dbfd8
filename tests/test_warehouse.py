"""The warehouse build end to end on the smallest data."""

import pytest
from pyspark.sql import functions as F

from scoutlake.plans import cohort, warehouse
from scoutlake.sources.schemas import STAT_TABLES
from scoutlake.sources.tables import published_version


@pytest.fixture(scope="module")
def built(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("warehouse"))
    listing = {r["table_name"]: r["rows"] for r in
               warehouse.build_warehouse(spark, sf0001, out, n=100).collect()}
    return out, listing


def test_every_table_is_published(built):
    _, listing = built
    assert set(listing) == set(STAT_TABLES) | {"player_valuations", "players"}


def test_facts_have_player_id_first_and_one_row_per_key(spark, built):
    out, _ = built
    keys = warehouse.published_table(spark, out, "stage/cohort_keys")
    assert keys.count() <= 100
    for t in STAT_TABLES:
        df = warehouse.published_table(spark, out, f"selected_{t}")
        assert df.columns[0] == "player_id" and "rk" not in df.columns
        assert df.count() == df.select("player", "season").distinct().count()
        assert df.join(keys, ["player", "season"], "left_anti").count() == 0
    vals = warehouse.published_table(spark, out, "selected_player_valuations")
    assert vals.columns[:3] == ["player_id", "player", "season"]
    assert "club_in_season" in vals.columns
    assert vals.count() == vals.select("player", "season").distinct().count()


def test_dimension_keeps_namesakes_and_drops_private_columns(spark, built, sf0001):
    out, _ = built
    dim = warehouse.published_table(spark, out, "selected_players")
    assert dim.columns == ["player_id", "last_season", "country_of_birth",
                           "country_of_citizenship", "foot", "height_in_cm"]
    assert dim.count() == dim.select("player_id").distinct().count()


def test_refresh_with_the_same_delivery_changes_nothing(spark, sf0001, built):
    out, listing = built
    for r in warehouse.refresh_warehouse(spark, sf0001, out, n=100).collect():
        assert (r["rows_before"], r["added"], r["removed"]) == (listing[r["table_name"]], 0, 0)
    assert warehouse.published_table(spark, out, "cohort_changes").count() == 0


def test_interrupted_refresh_leaves_the_old_tables(spark, sf0001, built, monkeypatch):
    out, listing = built
    before = published_version(spark, out)

    def fail(*_):
        raise RuntimeError("made-up failure in the last stage")
    monkeypatch.setattr(warehouse, "player_dimension", fail)
    with pytest.raises(RuntimeError):
        warehouse.refresh_warehouse(spark, sf0001, out, n=50)
    assert published_version(spark, out) == before
    assert warehouse.published_table(spark, out, "selected_players").count() == listing["players"]


def test_key_changes_of_small_tables(spark):
    # Made-up keys: B left, C came; player 3 is new.
    def seasons(*rows):
        return spark.createDataFrame([(*r, "x") for r in rows], "player string, season int, squad string")
    before = {"player_gca": seasons(("A", 2020), ("B", 2020)), "players": spark.createDataFrame([(1,), (2,)], "player_id long")}
    after = {"player_gca": seasons(("A", 2020), ("C", 2021)), "players": spark.createDataFrame([(1,), (2,), (3,)], "player_id long")}
    rows = {tuple(r) for r in warehouse.key_changes(before, after).where("before <> after").collect()}
    assert rows == {("player_gca", "B", 2020, None, True, False), ("player_gca", "C", 2021, None, False, True),
                    ("players", None, None, 3, False, True)}


def test_cohort_is_the_lowest_scores(spark, sf0001):
    scores = cohort.cohort_scores(spark, sf0001)
    kept = cohort.select_cohort(spark, sf0001, n=50)
    worst_kept = kept.agg(F.max("null_score")).collect()[0][0]
    better_left = scores.join(kept, ["player", "season"], "left_anti").where(
        F.col("null_score") < worst_kept).count()
    assert kept.count() == min(50, scores.count()) and better_left == 0


def test_scores_of_all_tables_take_one_join(spark):
    # Made-up rows: A is valued, B isn't, and C has no country in one table.
    columns = "player string, season int, country string, continent string, __copies long, __missing long"
    tables = {f"t{i}": spark.createDataFrame(
        [("A", 2020, "x", "y", 4, i), ("A", 2020, "x", "y", 1, 1), ("B", 2020, "x", "y", 1, 9),
         ("C", 2021, "x" if i else None, "y", 1, 2)], columns) for i in range(3)}
    valued = spark.createDataFrame([("A", 2020), ("C", 2021), ("D", 2021)], "player string, season int")
    scores = cohort.key_scores(tables, valued)
    assert sorted(map(tuple, scores.collect())) == [("A", 2020, 15, 3), ("C", 2021, 4, 2)]
    plan = scores._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_ids_are_looked_up_for_the_cohort_only(spark, monkeypatch):
    # Made-up players; two share a name.
    players = spark.createDataFrame([(1, "A", "B"), (2, "A", "B"), (3, "C", "D"), (4, None, "E")],
                                    "player_id long, first_name string, last_name string")
    keys = spark.createDataFrame([("A B", 2020), ("A B", 2021), ("F", 2020)], "player string, season int")
    seen = []
    monkeypatch.setattr(cohort, "lookup_side", lambda df: seen.append(df) or df)
    star = cohort.star_tables({"player_misc": keys.withColumn("rk", F.lit(1))}, players, keys)["player_misc"]
    assert [tuple(r) for df in seen for r in df.collect()] == [("A B", 2)]
    assert sorted(map(tuple, star.select("player", "season", "player_id").collect())) == [
        ("A B", 2020, 2), ("A B", 2021, 2), ("F", 2020, None)]


def test_complete_cohort_holds_the_same_keys_everywhere(spark, sf0001, tmp_path):
    from scoutlake.plans.warehouse import publish_complete_cohort
    out = str(tmp_path / "cohort")
    keys = {(r["player"], r["season"]) for r in publish_complete_cohort(spark, sf0001, out, n=20).collect()}
    assert 0 < len(keys) <= 20
    for name in ("player_misc", "player_standard_stats"):
        rows = spark.read.parquet(f"{out}/selected_{name}").select("player", "season").collect()
        assert sorted(map(tuple, rows)) == sorted(keys)


def test_cohort_check_names_what_differs(spark):
    from scoutlake.plans.warehouse import check_cohort
    # Made-up keys.
    keys = spark.createDataFrame([("A", 2020), ("B", 2021)], "player string, season int")
    values = keys.withColumnsRenamed({"player": "player_name", "season": "year"})
    check_cohort(keys, {"player_misc": keys, "player_valuations": values}, expected_keys=2)
    with pytest.raises(ValueError, match="expected 3 .* found 2"):
        check_cohort(keys, {"player_misc": keys, "player_valuations": values}, expected_keys=3)
    with pytest.raises(ValueError, match="player_misc"):
        check_cohort(keys, {"player_misc": keys.where("season = 2020"), "player_valuations": values})
