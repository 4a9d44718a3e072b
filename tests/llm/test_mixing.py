import math

from pyspark.sql import functions as F

from metrolake.llm import mixing


def test_distribution_is_poisson(spark):
    rates = spark.createDataFrame([(0.0,), (0.7,), (5.0,), (900.0,)], "rate double")
    for rate, chances in rates.select("rate", mixing.poisson_distribution("rate")).collect():
        expected = 0.0
        for k, chance in enumerate(chances):
            expected += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else float(k == 0)
            assert math.isclose(chance, min(expected, 1.0), abs_tol=1e-9)
        assert chances[-1] > 1 - 1e-9


def test_sources_reach_their_weights(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.when(F.col("id") % 10 < 7, "big").when(
        F.col("id") % 10 < 9, "small").alias("source"), F.lit(3).alias("copy"))
    sizes = mixing.source_sizes(docs)
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 9.0)], "source string, weight double")
    mixed = mixing.mix(docs, mixing.repetition_rates(sizes, weights))
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(counts[s] - n) < 450 for s, n in (("big", 7500), ("small", 15_000), (None, 7500)))
    clashing = docs.withColumn("order", F.lit(1)).withColumn("doc", F.lit(2)).withColumn("a.b", F.lit(3))
    found = mixing.mix(clashing, mixing.repetition_rates(sizes, weights))
    assert found.columns == ["doc_id", "text", "source", "order", "doc", "a.b", "copy"] and found.count() == mixed.count()
    assert found.select("order", "doc", "`a.b`").distinct().collect() == [(1, 2, 3)]
    assert mixed.groupBy("doc_id").agg(F.max("copy").alias("m"), F.count("*").alias("n")).where("m <> n").count() == 0
    again = mixing.mix(docs.repartition(3), mixing.repetition_rates(sizes, weights))
    assert sorted(map(tuple, mixed.select("doc_id", "copy").collect())) == sorted(map(tuple, again.select("doc_id", "copy").collect()))


def test_odd_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "", "a"), (1, "", "a"), (2, "x" * 200_000, "a")], "doc_id long, text string, source string")
    sizes = mixing.source_sizes(docs)
    mixed = mixing.mix(docs, mixing.repetition_rates(sizes, mixing.tempered_weights(sizes, 1.0)))
    assert mixed.columns == [*docs.columns, "copy"] and mixed.where("doc_id = 1").count() % 2 == 0
    none = docs.limit(0)
    sizes = mixing.source_sizes(none)
    assert mixing.mix(none, mixing.repetition_rates(sizes, mixing.tempered_weights(sizes, 1.0))).count() == 0
