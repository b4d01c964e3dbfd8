"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents that the one before it kept, writes its result
as Parquet and hands the copy on: toxic documents go, one document of each
group of near-duplicates stays, secrets are blacked out, sources are mixed to
their target weights, and the texts of the mix are tokenized.

    run(spark, "/data/corpus")   # a folder with documents.parquet and labels.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.llm import bpe, mixing, secrets, simhash, toxicity
from scoutlake.llm.common import documents, free_name, stage, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. The classifier
    learns from the documents at hand."""
    model = toxicity.fit_documents(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group whose SimHash
    fingerprints link up."""
    found = simhash.near_duplicates(docs)
    extra = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    spans = free_name(docs, "secret_spans")
    found = secrets.scan(docs, spans=spans)
    return found.withColumn("text", secrets.redact(F.col("text"), F.col(spans))).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixing.mixed_rows(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, checked against their decoding."""
    coded = bpe.round_trip(docs)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                        F.octet_length("decoded").cast("long").alias("n_bytes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("source mixing", mix_sources),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table; returns the last one's result."""
    docs = documents(spark, sf_dir)
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
