import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeworks.llm import collocations as col


def slow(docs, longest=3, least=10, top=2000):
    f, n = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f.update((lang, *w[i:i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    able = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    within = Counter()
    for (lang, *w), a in able.items():
        for k in range(2, len(w)):
            for i in range(len(w) - k + 1):
                within[lang, *w[i:i + k]] = max(within[lang, *w[i:i + k]], a)
    rows = {}
    for (lang, *w), a in able.items():
        cuts = [(1000000 * a * a // (f[lang, *w[:k]] * f[lang, *w[k:]]), k) for k in range(1, len(w))]
        score, k = min(cuts)
        if 100 * within[lang, *w] < 50 * a:
            rows.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), f[lang, *w[:k]], f[lang, *w[k:]]))
    return {(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for lang, found in rows.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])}


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(6)
    vocabulary = ["New", "york", "city", "of", "the", "naïve", "漢字", "x" * 30, "x" * 29 + "y", "a\xa0b", "\x1f", "\U0001F600", "￮"] + [f"w{i}" for i in range(60)]
    rows = []
    for _ in range(900):
        words = []
        for _ in range(rng.choice([0, 1, 3, 60])):
            words += rng.choice([["New", "York", "City"], ["of", "the"], ["the"], [rng.choice(vocabulary)], [rng.choice(vocabulary)]])
        rows.append(("".join(w + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "--", " ."]) for w in words), rng.choice(["en", "en", "de", None, "und"])))
    return rows + [(None, "en"), ("", "fr"), ("...", "fr"), (None, None)] + [("one copy of many", "en")] * 30


@pytest.mark.parametrize("limits", [{}, {"CHUNK": 40, "GATHERED": 100}, {"BITS": 64}])
def test_collocations_are_exact(spark, docs, patched, limits):
    patched(col, **limits)
    frame = spark.createDataFrame(docs, "text string, lang string").selectExpr("*", "1 as rank", "'b' as phrase", "2 as n")
    found = [tuple(r) for r in col.collocations(frame.repartition(4), top=50).collect()]
    assert len(found) == len(set(found)) > 60
    assert set(found) == slow(docs, top=50)
    assert col.collocations(frame.limit(0)).count() == 0


def test_phrases_with_one_fingerprint_are_counted_apart(spark, docs, patched):
    patched(col, mix=lambda h: h & np.uint64(7))
    frame = spark.createDataFrame(docs, "text string, lang string")
    assert {tuple(r) for r in col.collocations(frame).collect()} == slow(docs)


def test_longer_phrases(spark, docs):
    frame = spark.createDataFrame(docs, "text string, lang string")
    assert {tuple(r) for r in col.collocations(frame, longest=4, least=5).collect()} == slow(docs, longest=4, least=5)


def test_few_rare_phrases_pass_for_frequent_ones(spark, patched):
    patched(col, BITS=1 << 14)
    frame = spark.createDataFrame([(" ".join(f"w{i}" for i in range(1000)), "en")] * 10, "text string, lang string")
    bits = col._frequent(frame, 1, 10, np.zeros(col.BITS >> 6, np.uint64))
    others = np.random.default_rng(5).integers(0, 1 << 63, 100_000).astype(np.uint64)
    assert 0 < col._known(bits, others).mean() < 0.03  # 1,000 of 16,384 bits are 6 %
