import numpy as np

from lakeworks.llm import neighbours


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATES", 50)
    rng = np.random.default_rng(9)
    x = rng.normal(size=(400, 12)).astype(np.float32)
    x[100:180] = x[7]  # equal vectors tie
    x[200] *= 1000
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [1.0] * 11 + [None]), (1080, [float("inf")] + [0.0] * 11), (None, [1.0] * 12), (1100, [1.0, 2.0]), (1101, [1.0, 1.0]), (1120, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 as score", "2 as size")
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=9).orderBy("query_id", "rank").collect()
    wide, expected = x.astype(np.float64), []
    for q in range(0, 400, 20):
        scores = (wide * wide[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:9]
        expected += [(q, r + 1, i, scores[i]) for r, i in enumerate(order)]
    expected.append((1100, 1, 1101, 3.0))
    assert [tuple(r) for r in got] == expected
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_error_bound_holds():
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(40, 64)), rng.normal(size=(90, 64)) * rng.lognormal(size=(90, 1))
    about, error = neighbours.tile(a, b)
    assert (np.abs(about - a @ b.T) <= error).all()
    assert error.max() < 0.1 * np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)).max()
