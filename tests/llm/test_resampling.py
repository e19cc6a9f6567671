import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from lakeworks.llm import resampling
from lakeworks.llm.resampling import resample, span_crcs


def test_span_crcs_of_any_length():
    rng = random.Random(1)
    for lengths in ([1], [256, 257, 1], [rng.choice([1, 2, 3, 255, 256, 257, 511, 512, 513, 5000]) for _ in range(200)], [300_000, 3]):
        words = [rng.randbytes(n) for n in lengths]
        data = np.frombuffer(b"?" + b" ".join(words), np.uint8)
        ends = np.cumsum([n + 1 for n in lengths])
        starts = ends - lengths
        assert span_crcs(data, starts, ends).tolist() == [zlib.crc32(w) for w in words]


def slow(docs, target):
    def features(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        return len(w), [zlib.crc32(" ".join(w[i:i + k]).encode()) % 10000 for k in (1, 2, 3) for i in range(len(w) - k + 1)]

    own = [(d, *features(t)) for d, t in docs]
    s, t = Counter(b for _, _, f in own for b in f), Counter(b for x in target for b in features(x)[1])
    ns, nt = s.total() + 10000, t.total() + 10000
    rows = []
    for d, n, f in own:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * ns / ((s[b] + 1) * nt))) for b in f)
        h = int(hashlib.sha256(f"42:{'' if d is None else d}".encode()).hexdigest()[:8], 16)
        rows.append((d, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = [(*r, i + 1) for i, r in enumerate(order[:5 * len(order) // 100])]
    return drawn, Counter(rows)


def test_resample_is_exact(spark, patched):
    patched(resampling, CHUNK=50)
    rng = random.Random(2)
    vocabulary = ["The", "of", "naïve", "x1", "漢字", "wOrd", "Ω", "z" * 300] + [f"w{i}" for i in range(200)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "  ", ", ", "\n\x00", "--"]) for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 2, 19, 20, 21, 150]))) for i in range(700)]
    docs += [(700, None), (701, ""), (702, "!? "), (None, text(30)), (703, docs[5][1]), (703, docs[5][1])] + [(800, text(30))] * 40
    target = [text(40) for _ in range(9)] + [None, ""]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'a' as score", "1 as part", "2 as rank")
    got = [tuple(r) for r in resample(frame.repartition(5), spark.createDataFrame([(t,) for t in target], "text string")).collect()]
    drawn, rows = slow(docs, target)
    assert Counter(r[:5] for r in got) == rows
    assert sorted((r for r in got if r[5]), key=lambda r: r[5]) == drawn and len(drawn) > 10
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).count() == 0
    assert resample(frame.limit(30), empty).count() == 30
