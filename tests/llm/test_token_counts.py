import functools
import random

import pytest

from metrolake.llm import token_counts

PIECES = {" ": -300, " a": -200, "ab": -250, "b": -350, "a": -300, " abc": -900, "c": -400, "bc": -450, "ca": -310, "b ": -355, "c a": -20, "  ": -310,
          " b ": -380}
NO_JOINS = {piece: score for piece, score in PIECES.items() if piece != "c a"}


def brute(text, pieces):
    """The best split by trying all: (tokens, score)."""
    alone = min(pieces.values()) - 10_000

    @functools.cache
    def best(rest):
        if not rest:
            return 0, 0
        ways = [(pieces.get(rest[0], alone), 1)] + [(pieces[rest[:n]], n) for n in range(2, len(rest) + 1) if rest[:n] in pieces]
        return max((score + best(rest[n:])[0], best(rest[n:])[1] - 1) for score, n in ways)

    score, fewer = best(text)
    return -fewer, score


@pytest.mark.parametrize("pieces", [PIECES, NO_JOINS, NO_JOINS | {"a\nb": -100}])
def test_counts_equal_trying_all_splits(pieces):
    trie, draw = token_counts.Trie(pieces), random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choice("aabbcc  \né") for _ in range(draw.randrange(18)))
        cost = trie.text(text)
        assert (cost % token_counts.ONE_SCORE, -(cost // token_counts.ONE_SCORE)) == brute(text, pieces), text


def test_long_words_and_a_full_trie(monkeypatch):
    monkeypatch.setattr(token_counts, "NODES_KEPT", 50)
    trie = token_counts.Trie(NO_JOINS)
    long = "abcab" * 60
    for text in ["abcab ca", long, "ca abcab", f"a {long} b", "abcab ca"]:
        assert (trie.text(text) % token_counts.ONE_SCORE) == brute(text, NO_JOINS)[0]
    assert len(trie.bare) < 100
    joined = token_counts.Trie(PIECES)
    assert joined.text("abc ab" * 3000) % token_counts.ONE_SCORE == 3000 * (brute("abc ab" * 5, PIECES)[0] - brute("abc ab" * 4, PIECES)[0])


def test_whole_texts(spark):
    vocabulary = spark.createDataFrame([("a", -5), ("b", -5), ("ab", -8), (None, -1)], "piece string, score long")
    texts = [None, "", "abb", "ab" * 50_000, "é"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [tuple(r.of) for r in docs.select(token_counts.token_count("text", vocabulary).alias("of")).collect()]
    assert found == [(None, None), (0, 0), (2, -13), (50_000, -400_000), (1, -10_008)]
    assert docs.limit(0).select(token_counts.token_count("text", vocabulary)).count() == 0
