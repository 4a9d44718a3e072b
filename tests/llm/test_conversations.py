import hashlib
import heapq
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from metrolake.llm.conversations import repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"
SPEAKERS = {"u": "user", "a": "assistant"}


def by_hand(turns):
    """Faults, cheapest edits and repaired lines of one conversation, by trying all edits in order of cost."""
    faults, seen = [], set()
    for role, text in turns:
        last = text.rstrip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    heap = [(0, "", 0, "", [])]
    while True:
        cost, audit, i, initials, lines = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return faults, cost, audit, lines
        for x in "ua":
            if re.fullmatch("s?(ua)*u?", initials + x):
                heapq.heappush(heap, (cost + 2, audit + "I", i, initials + x, lines + [f"{SPEAKERS[x]}:"]))
        if i == len(turns):
            continue
        (role, text), extra = turns[i], faults[i] == "truncated"
        heapq.heappush(heap, (cost + 3, audit + "D", i + 1, initials, lines))
        if faults[i] in ("blank", "duplicate"):
            continue
        for letter, new in [("K", role), ("R", "user"), ("R", "assistant")]:
            if new and re.fullmatch("s?(ua)*u?", initials + new[0]):
                heapq.heappush(heap, (cost + 2 * (letter == "R") + extra, audit + letter, i + 1, initials + new[0], lines + [f"{new}:{text}"]))


def made_up_conversations(count, turns, seed=0):
    """Random short turns, many of them faulty (made up for the test)."""
    draw = random.Random(seed)
    for conv in range(count):
        yield conv, [(draw.choice(["system", "user", "user", "assistant", "assistant", "tool"]),
                      draw.choice(["Yes.", "No!", "Why?", "So", " ", "", "Well. \n", "And then"]) + draw.choice(["", "", "x."]))
                     for _ in range(draw.randrange(turns + 1))]


@pytest.mark.parametrize("piece_turns", [1000, 3])
def test_equals_trying_all_edits(spark, piece_turns):
    cases = dict(made_up_conversations(120, 7))
    rows = [(conv, turn, *row) for conv, turns in cases.items() for turn, row in enumerate(turns)]
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA), piece_turns).collect()}
    assert set(found) == {conv for conv, turns in cases.items() if turns}
    for conv, r in found.items():
        faults, cost, audit, lines = by_hand(cases[conv])
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()), cases[conv]
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        roles = [role[0] for role, _ in cases[conv]]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles))


def test_a_long_conversation_in_pieces_gives_the_same(spark):
    # Made up: long runs of one speaker, repeated turns and ordinary exchanges.
    roles = ["user"] * 150 + ["user", "assistant"] * 80 + ["assistant"] * 75
    rows = [(1, i, role, f"{i % 290}." if i % 7 else "cut") for i, role in enumerate(roles)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    whole, cut = (repair_report(table, n).collect() for n in (1000, 16))
    assert whole == cut and whole[0].duplicate > 50
    turns = repaired_turns(table, 16).orderBy("turn").collect()
    assert hashlib.sha256("\n".join(f"{t.role}:{t.text}" for t in turns).encode()).hexdigest() == whole[0].repaired_sha256


def test_odd_turns(spark):
    rows = [(1, 5, "user", "A."), (1, None, "system", "S."), (1, 2, "assistant", "B."), (None, None, None, None), (2, 3, "user", None),
            (3, 0, "user", "x" * 200_000 + "."), (3, 9, "assistant", "y.")]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("piece", F.lit("a column with a clashing name"))
    found = {r.conv_id: r for r in repair_report(table).collect()}
    assert (found[1].gaps, found[1].audit, found[1].cost) == (2, "KIKKI", 4)
    assert (found[None].audit, found[None].gaps, found[None].blank) == ("D", 0, 1)
    assert (found[2].audit, found[2].cost) == ("D", 3)
    assert (found[3].gaps, found[3].audit, found[3].cost) == (8, "KK", 0)
    assert repair_report(table.limit(0)).collect() == [] == repaired_turns(table.limit(0)).collect()
