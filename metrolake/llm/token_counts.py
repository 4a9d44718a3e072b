"""Token counts under a unigram vocabulary with scored pieces, with scores shared along a trie.

The best split of a word only needs the best splits of its prefixes.  Distinct
words go into a trie, each node gets the score and token count of its prefix
once, and every word that shares the prefix uses them.

A blank between two words may end the piece before it or begin the one behind
it.  So a word is scored with and without each of its blanks, and a text takes
the best choice for every blank on the way.
"""

from __future__ import annotations

import collections
import functools

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Trie nodes that a worker keeps before it starts a new trie.
NODES_KEPT = 1_000_000
#: Longer words are scored by themselves, so that they don't fill the trie.
LONGEST_KEPT = 64
#: How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10_000
#: A cost is a negated score times this plus a number of tokens: equal scores are told apart by their tokens.
ONE_SCORE = 1 << 40


class Trie:
    """Words with the cost of their best split under ``pieces``, a score (a whole number below 0) for each.

    A node is a number; ``step`` leads from a node and a character, joined in one
    number, to the next node.  A character that is no piece may stand alone.
    """

    def __init__(self, pieces: dict[str, int]):
        self.costs = {piece: -score * ONE_SCORE + 1 for piece, score in pieces.items() if piece}
        self.alone = (UNKNOWN_PENALTY - min(pieces.values(), default=0)) * ONE_SCORE + 1
        # The lengths of pieces by their last two characters: few come into question at any place.
        self.lengths: dict[str, list[int]] = {}
        for piece in self.costs:
            self.lengths.setdefault(piece[-2:], []).append(len(piece))
        self.lengths = {end: sorted(set(lengths)) for end, lengths in self.lengths.items()}
        long = [piece for piece in self.costs if len(piece) > 1]
        self.cuts_lines = not any("\n" in piece for piece in long)
        self.cuts_words = not any(" " in piece[1:-1] for piece in long)
        self.clear()

    def clear(self) -> None:
        self.step: dict[int, int] = {}
        self.bare, self.led = [0], [self.costs.get(" ", self.alone)]  # of each prefix, alone and behind a blank
        self.known: dict[str, tuple[int, int, int, int]] = {}

    def _costs(self, word: str, end: int, path: list[int]) -> tuple[int, int]:
        """The cost of the first ``end`` characters alone and behind a blank; ``path`` leads along the shorter prefixes."""
        costs, bare, led, last = self.costs, self.bare, self.led, path[end - 1]
        alone = costs.get(word[end - 1], self.alone)
        plain, behind = bare[last] + alone, led[last] + alone
        for length in self.lengths.get(word[end - 2:end] if end > 1 else " " + word[0], ()):
            start = end - length
            if start >= 0:
                piece = costs.get(word[start:end])
                if piece is not None:
                    node = path[start]
                    if bare[node] + piece < plain:
                        plain = bare[node] + piece
                    if led[node] + piece < behind:
                        behind = led[node] + piece
            elif start == -1:  # the blank belongs to the piece
                behind = min(behind, costs.get(" " + word[:end], behind))
        return plain, behind

    def word(self, word: str) -> tuple[int, int, int, int]:
        """The cost of a word bare, with the blank behind it, with the one before it, and with both.

        Walks the known prefix and adds nodes for the rest.
        """
        found = self.known.get(word)
        if found is not None:
            return found
        if len(word) > LONGEST_KEPT:
            return tuple(self._whole(text) for text in (word, word + " ", " " + word, f" {word} "))
        if len(self.bare) > NODES_KEPT:
            self.clear()
        step, path, node = self.step, [0], 0
        for end, letter in enumerate(word, 1):
            at = node << 21 | ord(letter)
            node = step.get(at)
            if node is None:
                plain, behind = self._costs(word, end, path)
                node = step[at] = len(self.bare)
                self.bare.append(plain)
                self.led.append(behind)
            path.append(node)
        after, after_both = self._costs(word + " ", len(word) + 1, path)
        found = self.known[word] = self.bare[node], after, self.led[node], after_both
        return found

    def text(self, text: str) -> int:
        """The cost of the best split of a whole text."""
        if not self.cuts_words:  # some piece joins words, so the text counts as one long word
            return self._whole(text)
        lines = text.split("\n") if self.cuts_lines else [text]
        total = (len(lines) - 1) * self.costs.get("\n", self.alone)
        known, look_up = self.known, self.word
        for line in lines:
            if not line:
                continue
            first, *words = line.split(" ")
            free, taken, _, _ = known.get(first) or look_up(first)  # the blank behind is still free, or taken already
            for word in words:
                bare, behind, before, both = known.get(word) or look_up(word)
                before, both, bare, behind = before + free, both + free, bare + taken, behind + taken
                free, taken = before if before < bare else bare, both if both < behind else behind
            total += free
        return total

    def _whole(self, text: str) -> int:
        """The cost of a text by itself; only the costs of the last few prefixes are kept."""
        longest = max((lengths[-1] for lengths in self.lengths.values()), default=1)
        costs = collections.deque([0], maxlen=longest)
        for end in range(1, len(text) + 1):
            best = costs[-1] + self.costs.get(text[end - 1], self.alone)
            for length in self.lengths.get(text[end - 2:end], ()) if end > 1 else ():
                if length <= end and (piece := self.costs.get(text[end - length:end])) is not None:
                    best = min(best, costs[-length] + piece)
            costs.append(best)
        return costs[-1]


@functools.cache
def _trie(pieces: tuple[tuple[str, int], ...]) -> Trie:
    """One trie for all tasks of a Python worker."""
    return Trie(dict(pieces))


def token_count(text: Column | str, vocabulary: DataFrame) -> Column:
    """A struct of ``token_count`` and ``score``: the split of a whole text whose pieces have the greatest sum of scores.

    ``vocabulary`` has ``piece`` and ``score``, a whole number below 0; every task
    gets all of it.  Case, white space and line breaks count.  A character that
    is no piece may stand alone, at 10,000 less than the lowest score.  Among
    equal sums the fewest pieces count.  An empty text has 0 tokens, a null text
    none at all (null).
    """
    pieces = tuple(sorted((row["piece"], int(row["score"])) for row in vocabulary.where("piece is not null and score is not null").collect()))

    @F.pandas_udf("token_count long, score long")
    def count(texts: pd.Series) -> pd.DataFrame:
        trie = _trie(pieces)
        costs = [None if value is None else trie.text(value) for value in texts]
        return pd.DataFrame({"token_count": pd.Series([None if c is None else c % ONE_SCORE for c in costs], dtype="Int64"),
                             "score": pd.Series([None if c is None else -(c // ONE_SCORE) for c in costs], dtype="Int64")})

    return count(text)
