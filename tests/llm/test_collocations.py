"""Collocations against a count of all phrases. All texts are made up."""

import re
from collections import Counter

import numpy as np
import pytest

from scoutlake.llm import collocations

COLUMNS = "doc_id int, text string, lang string, n int, score string"


def brute_force(rows, top, least_count=10):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    found = []
    for (lang, phrase), a in counts.items():
        if len(phrase) < 2 or a < least_count:
            continue
        cuts = [(10**6 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        least, k = min(cuts)
        found.append((lang, phrase, a, counts[lang, phrase[:k]], counts[lang, phrase[k:]], totals[lang], least))
    longer = {}
    for lang, phrase, a, *_ in found:
        if len(phrase) == 3:
            for pair in (phrase[:2], phrase[1:]):
                longer[lang, pair] = max(a, longer.get((lang, pair), 0))
    kept = [f for f in found if not (f[:2] in longer and 100 * longer[f[:2]] >= 50 * f[2])]
    kept.sort(key=lambda f: (f[0], -f[6], -f[2], " ".join(f[1]).encode()))
    ranks = Counter()
    for lang, phrase, a, l, r, n, least in kept:
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], " ".join(phrase), a, l, r, n, least


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(2)
    fixed = ["New York City", "new york", "ice cream", "naïve Bayes", "ÉCOLE normale supérieure", "a b c", "x\ty"]
    rows = [(0, None, "en"), (1, "", "en"), (2, " \t. ,", None), (3, "la " * 200, "fr"), (4, "one two three", "tiny")]
    for i in range(600):
        words = [fixed[rng.integers(len(fixed))] if rng.random() < .2 else f"w{int(rng.pareto(.8) * 3) % 400}"
                 for _ in range(rng.integers(1, 60))]
        ends = rng.choice([" ", "  ", ", ", ". ", "\n"], len(words), p=[.8, .05, .05, .05, .05])
        rows.append((i, "".join(w + e for w, e in zip(words, ends)), ["en", "fr", None][i % 3]))
    return rows + [rows[9]] * 12


@pytest.mark.parametrize("top", [3, 25, 2000])
def test_equals_counting_every_phrase(spark, texts, top):
    frame = spark.createDataFrame([(*r, 1, "x") for r in texts], COLUMNS)
    got = sorted(map(tuple, collocations.collocations(frame, top).collect()))
    assert got == sorted(brute_force(texts, top))


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], COLUMNS)).count() == 0


def test_long_texts_are_cut_between_pieces():
    text = "one two, " * 1_200_000
    parts = list(collocations.portions(text))
    assert len(parts) > 2 and ",".join(parts) == text
    assert not any(p.endswith("one") for p in parts)


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 999_999_999_937, 999_999_999_959, 999_999_999_989
    from pyspark.sql import functions as F
    row = spark.range(1).select(collocations.score(F.lit(a), F.lit(l), F.lit(r))).first()
    assert row[0] == 10**6 * a * a // (l * r)
