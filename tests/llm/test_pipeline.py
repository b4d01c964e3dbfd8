"""Stages of the corpus pipeline on made-up documents with awkward columns."""

import corpus_pipeline
from scoutlake.llm import sharding

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, secret_spans string, "
           "mix_shard string, mix_id int")
ROWS = [(i, text, "en", "web", 1, "spans", "shard", i) for i, text in enumerate(
    ["plain words only", "password = hunter22hunter", None, "", "plain words only"])] + [
    (None, "no id here", "en", "web", 1, "spans", "shard", 9)]


def test_stages_leave_extra_columns_alone(spark):
    docs = spark.createDataFrame(ROWS, COLUMNS)
    hidden = corpus_pipeline.redact_secrets(spark, docs, "")
    assert hidden.columns == docs.columns
    texts = {r["mix_id"]: r["text"] for r in hidden.collect()}
    assert "hunter" not in texts[1] and texts[0] == "plain words only" and len(texts) == len(ROWS)
    assert {r["secret_spans"] for r in hidden.collect()} == {"spans"}
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    rows = mixed.collect()
    assert mixed.columns == docs.columns and {r["mix_shard"] for r in rows} == {"shard"}
    assert None in {r["doc_id"] for r in rows}


def test_written_shards_stay_below_their_limit(spark, tmp_path):
    # One id holds most rows.
    docs = spark.createDataFrame([(i % 3 // 2, "x" * 100) for i in range(200)], "doc_id long, text string")
    path = str(tmp_path / "shards")
    sharding.write_shards(docs, path, limit=2000)
    shards = spark.read.parquet(path).groupBy("shard").count().collect()
    assert sum(r["count"] for r in shards) == 200 and max(r["count"] for r in shards) <= 20
    assert all(r["shard"].startswith("bits-") for r in shards)
