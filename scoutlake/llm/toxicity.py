"""Toxicity scores from positive and unlabelled text.

Documents labelled toxic are the positives; all other text is unlabelled, not
clean. The classifiers minimise the non-negative positive-unlabelled risk: the
loss of unlabelled text as clean, less the part that the class prior ascribes
to hidden positives, kept from falling below zero.

A document is described by which words and word beginnings occur in it, and
which beginnings several of its words share. Null
and empty texts have none of them and get the score of the bias alone.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutlake.llm.common import documents, stage, table
from scoutlake.session import ship_package

# Bounds of the training sample, drawn in the order of hashed ids, and of the
# vocabulary. Scoring covers every document and its whole text.
MAX_POSITIVE = 4000
MAX_UNLABELLED = 8000
MAX_FEATURES = 4096
FOLDS = 5

# Least log-likelihood ratio of a feature: chance reaches it about once in a
# million features.
MIN_GAIN = 12.0

WORD = re.compile(r"[^\W\d_]+")
PREFIX_LENGTHS = (4, 5, 6)


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, marked by a final dash."""
    return [word, *[word[:n] + "-" for n in PREFIX_LENGTHS if len(word) >= n]]


def doubled(features: list[str]) -> set[str]:
    """The features, and those that several different words share once more
    with a plus: inflected insults recur, chance likenesses rarely do."""
    return set(features) | {f + "+" for f, n in Counter(features).items() if n > 1}


def text_features(text: str | None) -> set[str]:
    return doubled([f for w in set(WORD.findall((text or "").lower())) for f in word_features(w)])


@dataclass
class Model:
    """Feature weights of the averaged classifiers."""
    bias: float
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        total = self.bias + sum(map(self.weights.get, self.weights.keys() & text_features(text)))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def nnpu_weights(rows: list[np.ndarray], positive: np.ndarray, n_features: int, prior: float,
                 seed: int = 0, epochs: int = 300, rate: float = 0.05, decay: float = 1e-3):
    """Linear classifier under the non-negative positive-unlabelled risk with
    logistic loss. ``rows`` hold the feature numbers of each document. Each
    seed sees its own resample of the unlabelled documents."""
    rng = np.random.default_rng(seed)
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feat = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
    unlabelled = np.flatnonzero(~positive)
    share = np.bincount(rng.choice(unlabelled, len(unlabelled)), minlength=len(rows)) / len(unlabelled)
    own = positive / positive.sum()
    w = np.zeros(n_features + 1)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for epoch in range(1, epochs + 1):
        g = w[-1] + np.bincount(doc, w[feat], minlength=len(rows))
        toxic = 1 / (1 + np.exp(-np.clip(g, -30, 30)))
        as_clean = np.logaddexp(0, g)  # loss of calling a document clean
        negative_part = share @ as_clean - prior * (own @ as_clean)
        slope = (share - prior * own) * toxic
        # Below zero the negative part is overfitted: step back on it alone.
        slope = slope + prior * own * (toxic - 1) if negative_part >= 0 else -slope
        grad = np.append(np.bincount(feat, slope[doc], minlength=n_features), slope.sum())
        grad[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad ** 2
        w -= rate * (m / (1 - 0.9 ** epoch)) / (np.sqrt(v / (1 - 0.99 ** epoch)) + 1e-8)
    return w


def fit(sample: DataFrame, prior: float, max_features: int = MAX_FEATURES, classifiers: int = 3) -> Model:
    """Fit on a bounded sample with columns ``text`` and ``positive``.

    Features are counted by document in Spark; only the ``max_features`` that
    separate the two samples best, and their numbers per document, reach the
    fit. Without positives or unlabelled texts every score is the prior.
    """
    totals = {r["positive"]: r["count"] for r in sample.groupBy("positive").count().collect()}
    flat = Model(float(np.log((prior + 1e-6) / (1 - prior + 1e-6))))
    if len(totals) < 2:
        return flat

    def count(frames):
        seen = {True: Counter(), False: Counter()}
        for frame in frames:
            for text, positive in zip(frame["text"], frame["positive"]):
                seen[positive].update(text_features(text))
        names = list(seen[True].keys() | seen[False].keys())
        for at in range(0, len(names), 50_000):
            part = names[at:at + 50_000]
            yield pd.DataFrame({"feature": part, "p": [seen[True][f] for f in part],
                                "u": [seen[False][f] for f in part]})

    counts = (sample.mapInPandas(count, "feature string, p long, u long")
              .groupBy("feature").agg(F.sum("p").alias("p"), F.sum("u").alias("u")))
    n_p, n_u = float(totals[True]), float(totals[False])
    # Log-likelihood ratio of the two document frequencies.
    p, u = F.col("p") + 0.5, F.col("u") + 0.5
    rate = (p + u) / (n_p + n_u + 1)
    gain = p * F.log(p / ((n_p + 0.5) * rate)) + u * F.log(u / ((n_u + 0.5) * rate))
    chosen = [r["feature"] for r in counts.withColumn("gain", gain).where(F.col("gain") >= MIN_GAIN)
              .orderBy(F.desc("gain"), "feature").limit(max_features).collect()]
    if not chosen:
        return flat
    number = {f: i for i, f in enumerate(chosen)}

    def describe(frames):
        for frame in frames:
            yield pd.DataFrame({"positive": frame["positive"], "features": [
                [number[f] for f in number.keys() & text_features(t)] for t in frame["text"]]})

    rows = sample.mapInPandas(describe, "positive boolean, features array<int>").toPandas()
    features = [np.sort(np.asarray(f, dtype=np.int64)) for f in rows["features"]]
    order = sorted(range(len(rows)), key=lambda i: (rows["positive"][i], features[i].tolist()))
    features, positive = [features[i] for i in order], rows["positive"].to_numpy()[order]
    w = np.mean([nnpu_weights(features, positive, len(chosen), prior, s)
                 for s in range(classifiers)], axis=0)
    return Model(float(w[-1]), dict(zip(chosen, w[:-1].tolist())))


def held_out(doc_id: Column) -> Column:
    """The fold that never serves as a source of labels or text for the fit."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """Bounded sample of toxic and of unlabelled texts, and the share of toxic
    documents among the labelled ones."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    order = [F.xxhash64("doc_id"), "doc_id"]
    toxic = known.where("toxic = 1").select("doc_id").distinct().orderBy(*order).limit(MAX_POSITIVE)
    other = (docs.select("doc_id").where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
             .distinct().orderBy(*order).limit(MAX_UNLABELLED))
    # At most MAX_POSITIVE + MAX_UNLABELLED ids: small enough to broadcast.
    ids = toxic.withColumn("positive", F.lit(True)).union(other.withColumn("positive", F.lit(False)))
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "positive")
    return stage(sample.repartition(16), "toxicity-sample"), prior


def score(text: Column, model: Model) -> Column:
    """Score of a text column, from 0 to 1."""
    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        # Words recur: remember which features of the model each one has.
        known: dict[str, list[str]] = {}
        weights, out = model.weights, []
        used = {f.removesuffix("+") for f in weights}
        for text in texts:
            found = []
            for word in set(WORD.findall((text or "").lower())):
                if (hits := known.get(word)) is None:
                    hits = known[word] = [f for f in word_features(word) if f in used]
                if hits:
                    found.extend(hits)
            out.append(model.bias + sum(weights.get(f, 0.0) for f in doubled(found)))
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(out, dtype=float), -30, 30))))
    return toxicity(text)


def fit_documents(docs: DataFrame, labels: DataFrame) -> Model:
    ship_package(docs.sparkSession)
    return fit(*training_sample(docs, labels))


def toxicity_scores(spark, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the
    held-out fold."""
    docs = documents(spark, data_dir)
    model = fit_documents(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
