import math
import random
from collections import Counter
from statistics import linear_regression

import pytest

from lakeworks.llm import backoff


def good_turing(uses):
    """What is left of the counts 0 to 5, by Katz's formula on the fitted line."""
    n = Counter(uses)
    r = sorted(n)
    gaps = [(b - a) / 2 for a, b in zip([0, *r], [*r[1:], 2 * r[-1] - [0, *r][-2]])]
    line = linear_regression([math.log(x) for x in r], [math.log(n[x] / gap) for x, gap in zip(r, gaps)])
    smooth = lambda x: math.exp(line.intercept + line.slope * math.log(x))
    above = 6 * smooth(6) / smooth(1)
    return [0, *(x * ((x + 1) * smooth(x + 1) / (x * smooth(x)) - above) / (1 - above) for x in range(1, 6))]


class Slow:
    """The same model by plain recursion over dictionaries."""

    def __init__(self, texts, order):
        self.order, self.grams = order, [Counter() for _ in range(order)]
        for t in texts:
            s = ["<s>", *t.lower().split(), "</s>"]
            for i in range(len(s)):
                for n in range(1, order + 1):
                    if i >= n - 1:
                        self.grams[n - 1][tuple(s[i - n + 1:i + 1])] += 1
        self.docs = self.grams[0].pop(("<s>",))
        self.off = [good_turing(g.values()) for g in self.grams]

    def kept(self, gram):
        c = self.grams[len(gram) - 1][gram]
        return self.off[len(gram) - 1][c] if c <= 5 else c

    def p(self, word, history):
        g = self.grams[len(history)]
        if not history:
            total = sum(g.values())
            return self.kept((word,)) / total if g[(word,)] else 1 - sum(map(self.kept, g)) / total
        count = self.docs if history == ("<s>",) else self.grams[len(history) - 1][history]
        if not count:
            return self.p(word, history[1:])
        follow = [x for x in g if x[:-1] == history]
        left = count - sum(map(self.kept, follow))
        if left <= 1e-9:
            count, left = count + 1, 1
        if g[(*history, word)]:
            return self.kept((*history, word)) / count
        return left / count / (1 - sum(self.p(x[-1], history[1:]) for x in follow)) * self.p(word, history[1:])

    def score(self, text):
        s = ["<s>", *(text or "").lower().split(), "</s>"]
        return sum(math.log10(self.p(s[i], tuple(s[max(0, i - self.order + 1):i]))) for i in range(1, len(s)))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_recursion(spark, monkeypatch, order):
    monkeypatch.setattr(backoff, "PART", 100)
    rng = random.Random(order)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(60)], k=rng.choice([0, 1, 8, 50]))) for _ in range(80)]
    texts += texts[2:5] * 4  # copies make counts of five common
    rows = [(i, t, i % 5 != 1) for i, t in enumerate(texts)] + [(100, None, False), (101, "Zz new W1", None), (102, "zz W1\t w2", False), (None, "w1", False), (3, texts[3], False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean").selectExpr("*", "1 as size").repartition(5)
    learned = [t for _, t, train in rows if train]
    slow = Slow(learned, order)
    for history in [(), ("w1",), ("<s>",), ("w3",), ("w59",)][:1 if order == 1 else 5]:  # the words and one unknown share all
        assert math.isclose(sum(slow.p(w, history) for w in [*{g[0] for g in slow.grams[0]}, "?"]), 1, rel_tol=1e-9)
    uses = Counter(w for t in learned for w in [*t.split(), "</s>"])
    n, v = sum(uses.values()), len(uses)
    got = backoff.score_texts(docs, order).collect()
    assert len(got) == len(rows)
    of = {d: t for d, t, _ in rows}
    for r in got:
        tokens = [*(of[r.doc_id] or "").lower().split(), "</s>"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(uses[w] > 0 for w in tokens), n)
        assert math.isclose(r.base_score, sum(math.log10((uses[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens), rel_tol=1e-9)
        assert math.isclose(r.score, slow.score(of[r.doc_id]), rel_tol=1e-7)


def test_no_training_texts_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", False), (2, None, None)], "doc_id long, text string, train boolean")
    assert {(r.doc_id, r.n_known, r.score) for r in backoff.score_texts(docs).collect()} == {(1, 0, 0.0), (2, 0, 0.0)}
    assert backoff.score_texts(docs.limit(0)).count() == 0


def test_copies_leave_the_discounts():
    once = {1: 9000, 2: 2000, 3: 800, 4: 400, 5: 250, 6: 170, 9: 60, 30: 4}
    alone = backoff.Discounts(once)
    assert all(0 < kept < r for r, kept in enumerate(alone.keep[1:], 1))
    assert alone.keep[1] < 0.5  # fewer than half of the words seen once are expected again
    five_times = backoff.Discounts({5 * r: n for r, n in once.items()})
    assert five_times.keep == pytest.approx(alone.keep)
    some = backoff.Discounts({**once, 5: 700})
    assert some.keep == pytest.approx(alone.keep, rel=0.1)


def test_discounts_of_few_or_flat_counts():
    for stats in ({}, {1: 7}, {9: 1}, {1: 2, 2: 50, 3: 900}):
        found = backoff.Discounts(stats)
        assert all(0 < kept < r for r, kept in enumerate(found.keep[1:], 1))
        assert (found.types, found.uses) == (sum(stats.values()), sum(r * n for r, n in stats.items()))
