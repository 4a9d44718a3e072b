import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from metrolake.llm import order_minhash as omh

WORDS = [f"{a}{b}" for a in "stone river cloud field night glass".split() for b in "abcdefghij"]


def compare(spark, a, b):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(omh.likeness(omh.signature(F.col("a")), omh.signature(F.col("b")))).first()
    return row[0]


def test_follows_edits_order_and_repeats(spark):
    random = np.random.default_rng(0)
    words = random.choice(WORDS, 400).tolist()
    text = " ".join(words)
    few = words.copy()
    few[50] = "changed"
    half = words[:200] + random.choice(WORDS, 200).tolist()
    moved = words[200:] + words[:200]
    near = [compare(spark, text, " ".join(other)) for other in (words, few, half, random.choice(WORDS, 400).tolist())]
    assert near[0] == 1.0 and near[0] > near[1] > 0.8 > near[2] > near[3]
    assert compare(spark, text, " ".join(moved)) < 0.8  # a set of k-mers would hardly see the move
    assert compare(spark, "a b c " * 50, "a b c " * 200) < 0.6  # nor more repeats


def test_short_texts_keep_their_order(spark):
    moved = [compare(spark, " ".join(words), " ".join(words[15:] + words[:15])) for words in (WORDS[:30], WORDS[30:])]
    assert max(moved) < 0.6


def test_odd_texts(spark):
    assert compare(spark, "", "") == 1.0 and compare(spark, " \n", "one") == 0.0 and compare(spark, "one", "one") == 1.0
    assert compare(spark, "日本語" * 9000, "日本語" * 9000) == 1.0


@pytest.mark.parametrize("buckets", [1, 3, 50])
def test_edited_texts_use_the_next_document(spark, buckets):
    rows = [(i * i, f"text number {i} é" * (i % 4)) for i in range(40)] + [(2, None)]
    found = omh.fingerprints_beside_edits(spark.createDataFrame(rows, "doc_id long, text string"), buckets=buckets).collect()
    ordered = sorted(((i, t or "") for i, t in rows), reverse=True)
    expected = {}
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        expected[i] = text[:len(text) - half] + following[:half]
    assert len(found) == len(rows) and {r.doc_id: r.edited for r in found} == expected
    assert len({hashlib.sha256(r.text.encode()).digest() for r in found}) == len({tuple(r.signature) for r in found})


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(None, "a b"), (None, "c d"), (5, "e f"), (5, "e f"), (5, "g h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert omh.fingerprints_beside_edits(docs).count() == 5
    assert omh.fingerprints_beside_edits(docs.where("doc_id is null")).count() == 2
    assert omh.fingerprints_beside_edits(docs.limit(0)).count() == 0


def test_ids_over_the_whole_range_of_longs(spark):
    ids = [-(1 << 63), -5, 0, 7, (1 << 63) - 1]
    found = omh.fingerprints_beside_edits(spark.createDataFrame([(i, f"{n}" * 4) for n, i in enumerate(ids)], "doc_id long, text string"), buckets=4)
    assert {r.doc_id: r.edited for r in found.collect()} == {ids[4]: "4433", ids[3]: "3322", ids[2]: "2211", ids[1]: "1100", ids[0]: "0044"}


def test_far_off_ids_leave_the_ranges_even(spark):
    ids = [*range(1000), 1 << 62, None]
    rows = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    dealt = rows.select("doc_id", omh.falling_range(rows, "doc_id", 10).alias("at")).collect()
    ranges = {r.doc_id: r.at for r in dealt}
    last = ranges.pop(None)
    falling = [ranges[i] for i in sorted(ranges, reverse=True)]
    assert falling == sorted(falling) and falling[-1] < last
    assert max(falling.count(at) for at in set(falling)) <= 110
