import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeworks.llm import toxicity
from lakeworks.llm.words import split


@pytest.fixture(scope="module")
def corpus(spark):
    # Made-up texts: one word stem in either language marks those labelled 1.
    rng = random.Random(8)
    rows = []
    for i in range(1600):
        lang = rng.choice(["xx", "yy"])
        words = [rng.choice("abcde" if lang == "xx" else "vwxyz") * rng.randrange(1, 4) + str(rng.randrange(60)) for _ in range(rng.choice([5, 40, 300]))]
        label = int(rng.random() < 0.3)
        if label:
            words[rng.randrange(len(words))] = ("grumb" if lang == "xx" else "zorkl") + rng.choice("klmnopqrst") + rng.choice("abc")
        rows.append((i, " ".join(words), label, lang))
    return spark.createDataFrame(rows, "doc_id long, text string, label int, lang string")


def test_held_out_accuracy(corpus):
    model = toxicity.fit(corpus.where(~toxicity.held_out()))
    got = toxicity.score(corpus, model).join(corpus, "doc_id").where(toxicity.held_out()).select("label", "score").toPandas()
    assert ((got["score"] >= toxicity.CUT) == (got["label"] == 1)).mean() > 0.97
    assert got["score"].between(0, 1).all()


def test_batch_scoring_equals_text_by_text(corpus):
    model = toxicity.fit(corpus.limit(200))
    texts = ["", "a1", None, "a1 grumbka", "grumbka a1 bb3 cc4", "", "é " * 50, "x", None]
    words = split(pa.array(texts))
    one = [model.pooled(model.table[toxicity._rows(w)].sum(1))[0] @ model.weigh + model.start for w in (split(pa.array([t])) for t in texts)]
    assert np.allclose(model.logits(words), one, atol=1e-4)


def test_one_class_and_odd_rows(spark, corpus):
    rows = [(1, None, 0, None), (2, "", 0, "xx"), (2, "", None, "xx"), (None, "a", 0, "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, lang string").withColumn("score", F.lit("x"))
    model = toxicity.fit(docs)
    assert all(r.score < toxicity.CUT for r in toxicity.score(docs, model).collect())
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0))).count() == 0
