import numpy as np
from pyspark.sql import functions as F

from tickflow.llm import neighbours
from tickflow.llm.neighbours import nearest


def test_equals_comparison_of_all_pairs(spark, monkeypatch):
    # Vectors made up for the test, with many copies of one, repeated rows and unusable ones.
    random = np.random.default_rng(3)
    values = random.normal(size=(900, 16)).astype(np.float32)
    values[100:300] = values[40]
    rows = [(i * 7, v.tolist(), 1) for i, v in enumerate(values)]
    odd = [(-7, None, 1), (-14, [0.0] * 16, 1), (-21, [None] + [1.0] * 15, 1), (-28, [float("nan")] * 16, 1), (-35, [float("inf")] * 16, 1), (-42, [], 1)]
    table = spark.createDataFrame([*rows, rows[5], *odd], "vec_id long, embedding array<float>, rank int")
    ids, exact = np.array([r[0] for r in rows]), values.astype(np.float64)
    expected = []
    for i in np.flatnonzero(ids % 5 == 0):
        scores = (exact[i] * exact).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:20]
        expected += [(int(ids[i]), rank, int(ids[j]), float(scores[j])) for rank, j in enumerate(order, 1)]
    for block, small, tile in ((65536, 4096, (512, 4096)), (70, 50, (16, 30))):
        monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
        monkeypatch.setattr(neighbours, "SMALL_BLOCK", small)
        monkeypatch.setattr(neighbours, "TILE", tile)
        assert sorted(map(tuple, nearest(table, F.col("vec_id") % 5 == 0).collect())) == sorted(expected)


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-2.0])], "vec_id long, embedding array<float>")
    assert list(map(tuple, nearest(table, F.col("vec_id") == 0).collect())) == [(0, 1, 1, -2.0)]
    assert nearest(table.limit(1), F.lit(True)).count() == nearest(table.limit(0), F.lit(True)).count() == 0
