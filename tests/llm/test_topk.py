import numpy as np
import pytest
from pyspark.sql import functions as F

from metrolake.llm import topk


def brute(rows, k):
    out = []
    usable = [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    whole = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in usable]
    for q, a in whole:
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)[:k]
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 1e7])
def test_equals_comparing_all(spark, monkeypatch, scale):
    monkeypatch.setattr(topk, "CANDIDATES_PER_BLOCK", 90)
    monkeypatch.setattr(topk, "QUERIES_PER_BLOCK", 20)
    random = np.random.default_rng(1)
    vectors = (random.normal(size=(300, 40)) * scale * np.geomspace(1, 0.01, 40)).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(i, vectors[0]) for i in range(300, 330)]  # ties
    rows += [(400, None), (405, [float("nan")] * 40), (410, [None] * 40), (415, [float("inf")] + [0.0] * 39), (None, vectors[1]), (420, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", topk.scaled("embedding").alias("vector"))
    found = topk.top_k(df, F.col("vec_id") % 5 == 0, k=7).collect()
    assert sorted(tuple(r) for r in found) == brute(rows, 7)


def test_fewer_candidates_than_k_and_empty(spark):
    df = spark.createDataFrame([(0, [1]), (1, [2]), (2, [3])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in topk.top_k(df, F.col("vec_id") == 0, k=5).orderBy("rank").collect()] == [(0, 1, 2, 3), (0, 2, 1, 2)]
    assert topk.top_k(df.limit(0), F.col("vec_id") == 0).count() == 0
