import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lakeworks.llm import languages

# Made-up languages: each draws its syllables with its own frequencies.
SYLLABLES = {"aa": ["ka", "ri", "to", "é", "un "], "bb": ["ka", "ir", "ot", "ü", "un "], "cc": ["ma", "ri ", "lo", "é", "x1 "]}


def made(rng, lang, n):
    return "".join(rng.choices(SYLLABLES[lang], [5, 3, 3, 1, 4], k=n))


def slow_bits(text, texts):
    follow = defaultdict(Counter)
    for t in texts:
        t = b"\0\0\0" + t.lower().encode()
        for i in range(3, len(t)):
            for d in range(4):
                follow[t[i - d:i]][t[i]] += 1
    t, total = b"\0\0\0" + text.lower().encode(), 0.0
    for i in range(3, len(t)):
        for d in (3, 2, 1, 0):
            c = follow.get(t[i - d:i])
            if c and c[t[i]]:
                total += math.log2((sum(c.values()) + len([x for x in c.values() if x])) / c[t[i]])
                break
            if c:
                q = len([x for x in c.values() if x])
                total += math.log2((sum(c.values()) + q) / q)
        else:
            total += 8
    return total


def test_code_lengths_equal_recursion(spark):
    rng = random.Random(4)
    learned = [(made(rng, lang, rng.choice([1, 5, 60])), lang) for lang in SYLLABLES for _ in range(12)]
    trees = languages.fit(spark.createDataFrame([*learned, (None, "aa"), ("zz", None)], "text string, lang string"))
    texts = [made(rng, lang, n) for lang in SYLLABLES for n in (1, 4, 50)] + ["Q!", "é", "ka ", "a" * 40, "KA"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in languages.predict(docs, trees).collect():
        bits = {lang: slow_bits(texts[r.doc_id], [t for t, x in learned if x == lang]) for lang in SYLLABLES}
        best = min(bits, key=bits.get)
        assert math.isclose(r.bits * len(texts[r.doc_id].encode()), bits[best], rel_tol=1e-4)
        assert math.isclose(bits[r.lang_pred], bits[best], rel_tol=1e-4)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(6)
    rows = [(i, made(rng, lang, 80), lang) for i in range(600) for lang in [rng.choice(list(SYLLABLES))]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "", "aa"), (902, "12 !?", "bb"), (None, "karito", None)], "doc_id long, text string, lang string")
    trees = languages.fit(languages.sample(docs, most=100))
    got = languages.predict(docs.withColumn("score", F.lit("x")), trees).collect()
    truth = {i: lang for i, _, lang in rows}
    found = [r.lang_pred == truth[r.doc_id] for r in got if r.doc_id in truth]
    assert len(found) == 600 and sum(found) > 594
    assert {(r.lang_pred, r.score) for r in got if (r.doc_id or 0) >= 900} == {("und", 0.0)}
    none = languages.predict(docs, languages.fit(docs.limit(0))).collect()
    assert {r.lang_pred for r in none} == {"und"}
    assert languages.predict(docs.limit(0), trees).count() == 0
