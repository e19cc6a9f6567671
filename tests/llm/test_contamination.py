import random
import re

from lakeworks.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow_find(text, items):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        for i in range(max(1, len(item) - 9) if item else 0):
            window = item[i:i + 10]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    names |= {name} - {None}
    return len(own), hit, sorted(names)


def test_passages_equal_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    some = ["a", "b", "É", "über", "x1", "C", "d-e"]
    items = [(str(i), " ".join(rng.choices(some, k=rng.choice([1, 9, 10, 11, 25, 40])))) for i in range(3, 20)]
    items += [("3", "a a a a a a a a a a a a"), (None, "q r s t"), ("21", None), ("22", ""), ("23", "!?"), ("9", items[6][1])]
    items = [(n, t) for n, t in items if t is None or len(words(t)) != 1]
    docs = [(0, None), (1, ""), (2, "..."), (3, "a " * 30), (4, "Q,r\ns t"), (4, "Q,r\ns t"), (None, "q r s")]
    for i in range(5, 90):  # made-up texts around passages of the items
        own = rng.choices(some, k=rng.choice([0, 4, 300]))
        passage = (rng.choice(items)[1] or "").split()
        cut = rng.randrange(4)
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(own[:9] + passage[cut:] + own[9:])))
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as items", "1 as n_words")
    bench = spark.createDataFrame(items, "item_id string, text string")
    expected = sorted((str(d), *slow_find(t, items)) for d, t in docs)
    for size in (1 << 20, 300):
        monkeypatch.setattr(contamination, "SLICE_BYTES", size)
        got = contamination.find_items(table, bench).collect()
        found = sorted((str(r.doc_id), r.n_words, {i for s in r.spans for i in range(s.start, s.end)}, r.items) for r in got)
        assert found == expected
    none = contamination.find_items(table, bench.limit(0)).collect()
    assert len(none) == len(docs) and not any(r.spans for r in none)
    assert contamination.find_items(table.limit(0), bench).count() == 0
