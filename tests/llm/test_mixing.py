import random
from collections import defaultdict

from lakeworks.llm.mixing import mix


def slow_targets(sizes, weights=(3, 1, 2)):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * sizes[s]}
        for s in full or free:
            target[s] = 2 * sizes[s] if full else level * weight[s]
        left -= sum(2 * sizes[s] for s in full)
        free -= full or free
    return target


def test_mix_reaches_targets_and_agrees(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w\t"] * rng.choice([0, 1, 5, 40, 900])), rng.choice(["a", "a", "a", "b", "c", "é", "Z", None])) for i in range(3000)]
    rows += [(3000, None, "a"), (3001, "", "empty"), (3001, "", "empty"), (None, "x y", "a"), (None, "x y", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as size", "2 as target")
    got = mix(docs).collect()
    assert len(got) == len(rows)
    source = {d: s for d, _, s in rows}
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for d, t, s in rows:
        sizes[s] += len((t or "").split())
    for r in got:
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 2
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
        assert r.source_size == sizes[source[r.doc_id]]
    expected = slow_targets(sizes)
    for s in sizes:
        assert abs(targets[s] - expected[s]) < 1e-6 * max(1, expected[s])
        assert abs(taken[s] - expected[s]) <= 450.5
    again = mix(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert mix(docs.limit(0)).count() == 0


def test_many_sources_of_like_size_meet_their_targets(spark):
    rng = random.Random(5)
    docs = [(i, " ".join(["w"] * rng.choice([20, 300, 2500])), f"s{i % 20:02d}") for i in range(6000)]
    got = mix(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    sizes, taken, copies, number = defaultdict(int), defaultdict(int), defaultdict(int), defaultdict(int)
    for d, t, s in docs:
        sizes[s] += len(t.split())
    expected = slow_targets(sizes)
    assert all(0 < expected[s] <= 2 * sizes[s] for s in sizes)
    for r in got:
        source = f"s{r.doc_id % 20:02d}"
        taken[source] += r.taken
        assert abs(r.target - expected[source]) < 1e-6 * expected[source]
        if expected[source] < sizes[source]:
            copies[r.size] += r.copies
            number[r.size] += 1
    assert all(abs(taken[s] - expected[s]) <= 1250.5 for s in sizes)
    # long documents are likelier, and short ones still come
    share = {n: copies[n] / number[n] for n in copies}
    assert 0.02 < share[20] < share[300] < share[2500] < 0.98
