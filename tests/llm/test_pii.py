import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from metrolake.llm import boosting, pii


def spans_by_plain_patterns(text):
    """The strict rules written as one pattern a kind, without care for speed."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    def luhn(m):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits(m)))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(m)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
    found = [(m.start(), m.end(), kind) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text) if valid(m[0])]
    return sorted(found, key=lambda span: (span[0], list(rules).index(span[2])))


def test_rules_equal_plain_patterns():
    draw = random.Random(3)
    for alphabet in ("a1.@-", "12.5 ", "0123456789 -+", "@.ab_é ", "+1() .-9"):
        for _ in range(4000):
            text = "".join(draw.choice(alphabet) for _ in range(draw.randrange(45)))
            assert pii.base_spans(text) == spans_by_plain_patterns(text), text
    assert len(pii.base_spans("x" * 300_000 + "@" * 300_000 + "1" * 300_000 + "." * 300_000 + "+1" + "(" * 300_000)) == 0


def test_trees_learn_a_rule_of_two_features():
    rows = np.random.default_rng(0).uniform(size=(3000, 4))
    labels = ((rows[:, 1] > 0.4) & (rows[:, 3] < 0.7)).astype(float)
    model = boosting.fit(rows[:2000], labels[:2000])
    assert ((model.chances(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97
    assert boosting.fit(rows, np.zeros(3000)).chances(rows).max() < 1e-5


def test_limit_keeps_precision():
    scores, right = np.array([0.9, 0.8, 0.8, 0.7, 0.6]), np.array([1, 1, 1, 0, 1])
    assert pii.least_safe_score(scores, right, 1.0, examples=2) == 0.8
    assert pii.least_safe_score(scores, right, 0.8, examples=2) == 0.6
    assert pii.least_safe_score(scores, right, 1.0, examples=4) == float("inf")
    assert pii.least_safe_score(np.empty(0), np.empty(0), 0.9) == float("inf")


def test_entries_count_as_often_as_they_say():
    scores, right, times = np.array([0.9, 0.8, 0.7]), np.array([1, 0, 1]), np.array([3, 1, 96])
    each = [np.repeat(values, times) for values in (scores, right)]
    for precision in (0.7, 0.98, 0.995):
        assert pii.least_safe_score(scores, right, precision, 2, times) == pii.least_safe_score(*each, precision, 2)
    rows = np.random.default_rng(1).integers(0, 5, size=(60, 3)).astype(float)
    labels, times = (rows[:, 0] > 2).astype(float), np.arange(60) % 4 + 1
    together, apart = boosting.fit(rows, labels, times), boosting.fit(np.repeat(rows, times, axis=0), np.repeat(labels, times))
    assert np.allclose(together.chances(rows), apart.chances(rows))


def test_every_different_text_gives_examples(spark):
    # Made-up part numbers; each text comes twice and holds one run of digits.
    texts = spark.range(25_000).selectExpr("concat('part ', 1000000 + id) as text")
    counted = pii.counted_examples(texts.union(texts)).groupBy("kind").sum("times").collect()
    assert {row[0]: row[1] for row in counted} == dict.fromkeys(pii.KINDS[1:], 25_000)


@pytest.fixture(scope="module")
def judge(spark):
    """Learned from made-up texts: phone numbers with a country code among order and part numbers."""
    draw, texts = random.Random(5), []
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    for i in range(1500):
        texts.append((i, f"Please call our office at +1 ({number(3)}) {number(3)}-{number(4)} before noon, {i}."))
        texts.append((i, f"The parts {number(5)}-{number(5)} and {number(9)} belong to order {number(2)}/{number(7)}, {i}."))
    return pii.train(spark.createDataFrame(texts, "doc_id long, text string"))


def test_finds_numbers_that_the_rules_miss(spark, judge):
    # Made up for the test.
    rows = [(1, "Just phone (555) 010-4477 and ask."), (2, "Part 55501-04477 is gone, so is 123456789."), (3, None), (4, ""),
            (5, "é mail a.b@example.com or +1 (555) 010-4477, not 10.0.0.1"), (6, "x" * 200_000 + " 10.0.0.1")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kind", F.lit("clash"))
    found = table.select("doc_id", pii.find_personal_data(judge, "text").alias("found"), "text")
    shown = {r.doc_id: r for r in found.select("doc_id", "found", pii.redacted("text", "found").alias("clean")).collect()}
    assert [(p.kind, p.start, p.stop, p.sure) for p in shown[1].found] == [("phone", 11, 25, False)]
    assert shown[1].clean == "Just phone [PHONE] and ask."
    assert [shown[i].found for i in (2, 3, 4)] == [[], [], []] and [shown[i].clean for i in (2, 3, 4)] == [rows[1][1], None, ""]
    assert shown[5].clean == "é mail [EMAIL] or [PHONE], not [IP]"
    assert shown[6].clean == "x" * 200_000 + " [IP]"


def test_without_examples_only_the_rules_count(spark):
    judge = pii.train(spark.createDataFrame([(1, None), (2, "no numbers")], "doc_id long, text string"))
    assert judge.trees == {} and pii.added_spans(judge, "(555) 010-4477", []) == []
