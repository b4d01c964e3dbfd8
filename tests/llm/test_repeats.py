"""Removal of repeated passages against a search through all strings.

All texts are made up for the tests.
"""

import hashlib
from collections import Counter

import numpy as np

from scoutlake.llm import repeats

COLUMNS = "doc_id long, text string, start int, text_hash string"


def brute_force(texts, length):
    """Spans and remaining bytes of each text, by counting all strings."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p:p + length] for d in data for p in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for p in range(len(d) - length + 1):
            if seen[d[p:p + length]] > 1:
                gone[p + 1:p + 1 + length] = True
        edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2).tolist()
        yield [tuple(e) for e in edges], bytes(b for b, g in zip(d, gone[1:]) if not g)


def check(frame, texts, length):
    rows = repeats.remove_repeats(frame([(i, t, 1, "x") for i, t in enumerate(texts)], COLUMNS), length).collect()
    got = {r["doc_id"]: ([(s["start"], s["stop"]) for s in r["spans"]], bytes(r["kept"])) for r in rows}
    assert len(rows) == len(texts)
    assert got == dict(enumerate(brute_force(texts, length)))
    return got


def words(rng, count):
    return "".join(f"{w} " for w in rng.integers(0, 10**6, count))


def test_equals_counting_all_strings(spark):
    rng = np.random.default_rng(5)
    shared = [words(rng, 30) for _ in range(6)]
    texts = [None, "", "short", "a" * 90, "b" * 41, "b" * 40, "é😀" * 40, "ab" * 70, "xyz" * 30]
    for i in range(160):
        a, b = rng.integers(0, 6, 2)
        at, end = sorted(rng.integers(0, len(shared[a]), 2))
        texts.append(words(rng, rng.integers(0, 20)) + shared[a][at:end] + words(rng, 3) * (i % 3)
                     + shared[b][:rng.integers(30, 60)])
    # Exact copies, near copies, and one passage in very many texts.
    texts += [texts[20]] * 5 + [texts[21][:50] + "#" + texts[21][50:]] * 2
    texts += [words(rng, 2) + shared[0] + words(rng, 2) for _ in range(300)]
    got = check(spark.createDataFrame, texts, 40)
    assert sum(bool(spans) for spans, _ in got.values()) > 300


def test_long_texts_are_searched_across_pieces(spark):
    rng = np.random.default_rng(6)
    passage = words(rng, 60)
    first = words(rng, 170_000)[:repeats.PIECE_BYTES - 150]
    texts = [first + passage + words(rng, 500), "start " + passage + "end", "Word " * 250_000]
    rows = repeats.remove_repeats(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    spans = {r["doc_id"]: [(s["start"], s["stop"]) for s in r["spans"]] for r in rows.collect()}
    assert spans == {0: [(len(first), len(first) + len(passage))], 1: [(6, 6 + len(passage))], 2: [(0, 1_250_000)]}


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], COLUMNS)).count() == 0


def test_digests_of_documents(spark, tmp_path):
    texts = ["x" * 300, "y " * 99, None]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = {r[0]: tuple(r[1:]) for r in repeats.repeat_digests(spark, str(tmp_path)).collect()}
    digest = {t: hashlib.sha256(t.encode()).hexdigest() for t in ("", texts[1])}
    assert rows == {0: (300, 300, 1, digest[""]), 1: (198, 0, 0, digest[texts[1]]), 2: (0, 0, 0, digest[""])}


def test_multikey_quicksort_orders_by_all_keys():
    rng = np.random.default_rng(7)
    keys = [rng.integers(0, n, 5000) for n in (40, 5, 1000)]
    order = repeats.multikey_quicksort(keys)
    assert [k[order].tolist() for k in keys] == [k[np.lexsort(keys[::-1])].tolist() for k in keys]
