import numpy as np

from metrolake.llm import sharding


def test_exact_sizes_and_all_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", 10)
    rows = [(i % 97, None if i % 50 == 0 else f"t{i}", "clash") for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(7)
    found = sharding.shuffle_into_shards(docs, 16).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [62] * 5 + [63] * 11
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    key = lambda r: (r[0], r[1] or "")
    assert sorted(((r.doc_id, r.text) for r in found), key=key) == sorted(((a, b) for a, b, _ in rows), key=key)


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1,), (2,)], "doc_id long")
    assert [r.slot for r in sharding.shuffle_into_shards(docs, 16).collect()] == [0, 0]
    assert sharding.shuffle_into_shards(docs.limit(0), 4).count() == 0


def test_matrix_has_its_sums_and_the_hypergeometric_mean():
    rows, sizes = [5, 0, 30, 65], [34, 33, 33]
    draws = np.array([sharding.communication_matrix(rows, sizes, seed) for seed in range(2000)])
    assert (draws.sum(axis=2) == rows).all() and (draws.sum(axis=1) == sizes).all()
    expected = np.outer(rows, sizes) / 100
    assert np.abs(draws.mean(axis=0) - expected).max() < 0.25
    variance = 30 * 0.34 * 0.66 * 70 / 99
    assert abs(draws[:, 2, 0].var() - variance) < 0.1 * variance


def test_large_populations():
    drawn = [sharding.hypergeometric(np.random.default_rng(i), 3 * 10**10, 7 * 10**10, 10**6) for i in range(200)]
    assert abs(np.mean(drawn) - 300_000) < 200
