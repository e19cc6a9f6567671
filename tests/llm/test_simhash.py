import random

import xxhash

from lakeworks.llm import simhash
from lakeworks.llm.components import connected_components


def slow_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(None)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_groups(prints, distance):
    group = {d: d for d, _ in prints}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, (a, x) in enumerate(prints):
        for b, y in prints[i + 1:]:
            if bin(x ^ y).count("1") <= distance:
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {d: top(d) for d, _ in prints}


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Éa", "ÜB", "Zz"]
    rows = [(1, None, None), (2, "", "x"), (3, " \t\n", "x"), (4, "One", "x"), (5, "one", None), (6, "a b", "x"), (7, "a  B ", "x")]
    for i in range(8, 160, 4):  # made-up texts, each with copies that differ by few words
        base = rng.choices(words, k=rng.choice([3, 12, 300, 900]))
        for j in range(4):
            text = list(base)
            for _ in range(j):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((i + j, " ".join(text), "s"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    for distance in (3, 7):
        got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs, distance=distance).collect()}
        prints = [(d, slow_print(t)) for d, t, _ in rows]
        assert {d: f for d, (f, _) in got.items()} == dict(prints)
        assert {d: c for d, (_, c) in got.items()} == slow_groups(prints, distance)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(2, "a b c"), (2, "a b c"), (1, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert sorted(r.component_id for r in simhash.near_duplicates(docs).collect()) == [1, 1, 1, 1]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_plan_covers_every_distance():
    import numpy as np
    for n in (10, 10**5, 10**8):
        both = np.full((64, 64), n / 4) + np.eye(64) * n / 4
        plan = simhash.plan_parts(n, both, 3)
        used = [b for bits, _ in plan for b in bits]
        assert len(used) == len(set(used))
        assert sum(t + 1 for _, t in plan) == 4  # a pair would need a bit more on every part


def test_components_of_chain_and_cycle(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(1, 2), (2, 3), (3, 1), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {i: 10 for i in range(10, 61)} | {1: 1, 2: 1, 3: 1}
