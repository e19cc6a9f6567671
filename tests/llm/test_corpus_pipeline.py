import base64
import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)

    def text(n):  # made-up prose
        return " ".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") + rng.choice("lnrst") for _ in range(n))

    rows = [(i, text(150) + (" vilework" * (i % 10 == 0)), "xx", f"s{i % 3}", 1) for i in range(600)]
    item = text(25)
    rows += [(1001, rows[1][1], "xx", "s0", 1), (1002, "12 34 !!", "xx", "s0", 1), (1003, text(60) + " " + item + " " + text(60), "xx", "s1", 1), (1004, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.run(spark, str(tmp_path)).collect()
    clean = {i for i in range(600) if i % 10}
    assert {r.doc_id for r in left} == clean
    for i in range(3):
        source = [r for r in left if r.doc_id % 3 == i]
        assert 0 < source[0].target <= 2 * source[0].source_size
        assert abs(sum(r.taken for r in source) - source[0].target) <= 75.5
    assert abs(sum(r.taken for r in left) - 1.5 * sum(r.size for r in left)) <= 3 * 75.5


def test_only_texts_in_no_known_language_go(spark):
    rng = random.Random(2)
    syllables = [c + v for c in "bdfgklmnprst" for v in "aeiou"]
    known = [(i, " ".join("".join(rng.choices(syllables, k=3)) for _ in range(80)), "xx") for i in range(300)]  # made-up prose
    other = [(1000, "съешь ещё этих мягких французских булок " * 10, None), (1001, base64.b64encode(rng.randbytes(3000)).decode(), None), (1002, "12 34 !!", None)]
    short = [(1003, "съешь ещё", None), (1004, "OK!", None), (1005, known[0][1] + " съешь ещё", None)]
    schema = "doc_id long, text string, lang string"
    left = corpus_pipeline.drop_unknown_languages(spark, spark.createDataFrame(known + other + short, schema), "")
    assert {r.doc_id for r in left.collect()} == {*range(300), 1003, 1004, 1005}
    unlabelled = spark.createDataFrame([(i, t, None) for i, t, _ in known + other], schema)
    left = corpus_pipeline.drop_unknown_languages(spark, unlabelled, "")
    assert {r.doc_id for r in left.collect()} == {*range(300), 1000, 1001}
