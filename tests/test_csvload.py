"""Typed tables from a folder of CSV files."""

import pytest

from scoutlake.plans.csvload import load_csv_folder
from scoutlake.sources.schemas import column_names
from scoutlake.sources.tables import csv_sink, read_source

TABLES = ("player_valuations", "players", "player_misc")


@pytest.fixture()
def folder(tmp_path):
    # Made-up rows: columns in another order, line breaks, quotes and missing marks.
    (tmp_path / "player_valuations.csv").write_text(
        "date,player_id,market_value_in_eur,current_club_id,player_club_domestic_competition_id\n"
        '2020-01-01,1,100,7,"a\nb, ""c"" \\"\n NA ,2,x1,,"NA"\n', encoding="utf-8")
    (tmp_path / "players.csv").write_text(",".join(column_names("players")) + "\n", encoding="utf-8")
    return str(tmp_path)


def test_cells_keep_their_text_or_become_null(spark, folder, tmp_path):
    report, absent = load_csv_folder(spark, folder, str(tmp_path / "out"), TABLES)
    assert absent == ["player_misc"]
    rows = read_source(spark, str(tmp_path / "out"), "player_valuations").orderBy("player_id").collect()
    assert [tuple(r) for r in rows] == [
        (1, "2020-01-01", 100, 7, 'a\nb, "c" \\'), (2, " NA ", None, None, None)]
    cells = {(r["table_name"], r["column_name"]): (r["row_count"], r["missing"]) for r in report.collect()}
    assert cells["player_valuations", "market_value_in_eur"] == (2, 1)
    assert cells["players", "first_name"] == (0, 0)
    assert len(cells) == len(column_names("players")) + 5


def test_absent_register_fails(spark, tmp_path):
    with pytest.raises(Exception, match="players"):
        load_csv_folder(spark, str(tmp_path), str(tmp_path / "out"), ["players"])


def test_written_text_reads_back(spark, tmp_path):
    # Made-up text with outer spaces, both kinds of line break and quotes.
    texts = [" a ", "x\r\ny", 'say "hi", ok', "back\\slash", "é\t"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "player_id long, first_name string")
    for c in column_names("players")[2:]:
        frame = frame.selectExpr("*", f"CAST(NULL AS STRING) AS {c}")
    csv_sink(frame, str(tmp_path / "players.csv"))
    load_csv_folder(spark, str(tmp_path), str(tmp_path / "out"), ["players"])
    rows = read_source(spark, str(tmp_path / "out"), "players").orderBy("player_id").collect()
    assert [r["first_name"] for r in rows] == texts


def test_only_files_with_line_breaks_in_cells_go_through_one_task(spark, tmp_path):
    from scoutlake.sources.tables import csv_scan
    (tmp_path / "plain.csv").write_text("a,b\n" + '1,"say ""hi"""\n' * 400_000)
    (tmp_path / "broken.csv").write_text("a,b\n" + '1,"two\nlines"\n' * 400_000)
    plain, broken = (csv_scan(spark, str(tmp_path / f"{name}.csv")) for name in ("plain", "broken"))
    assert plain.rdd.getNumPartitions() > 1 and broken.rdd.getNumPartitions() == 1
    assert plain.where("b = 'say \"hi\"'").count() == broken.where("b = 'two\nlines'").count() == 400_000
