"""Best-fit packing of tokenised documents into training sequences.

Hierarchical residual packing: every task packs its own pieces best-fit and
emits the sequences that are nearly full.  What is left underfull moves on as
one item per sequence, is packed best-fit again with the leftovers of other
tasks, and so on up a tree.  Token ids are written once; only the ids of
underfull sequences are moved, and only when they get their final place.
"""

from __future__ import annotations

import functools
import string
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolake.llm.scratch import stored

#: Words, and parts of words, whose token ids a worker remembers.
WORDS_KEPT = 500_000
#: Underfull sequences that one task merges.
ITEMS_PER_TASK = 200_000
MERGE_ROUNDS = 3
#: Sequences that a task holds open, with their tokens, while it packs.
OPEN_SEQUENCES = 4096

PIECES = "doc_id {id_type}, piece int, start long, length long, ids binary, bin long, place long, used long"


class Memory(dict):
    """Values by key, made when first asked for; a full memory starts anew."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[key] = value = self.make(key)
        return value


class WordTokens:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    The tokenizer treats what lies between blanks by itself, so a text's ids are
    those of its words in a row.  Words are remembered, and so are their parts
    without case and final marks, which many words share.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts, self.words = Memory(self.part_ids), Memory(self.word_ids)

    def part_ids(self, part: str) -> bytes:
        # A part is letters or marks only, so it stays whole; the model spells other letters as bytes.
        spelled = part if part.isascii() else self.tokenizer.pre_tokenizer.pre_tokenize_str(part)[0][0]
        ids = [token.id for token in self.tokenizer.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def word_ids(self, word: str) -> bytes:
        letters = word.rstrip(string.punctuation)
        lower = letters.lower()
        # Latin letters lower one by one and have no loose accents, so they make one part.
        if lower.isalpha() and max(lower) < "\u0250":
            marks = word[len(letters):]
            return self.parts[lower] + self.parts[marks] if marks else self.parts[lower]
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


@functools.cache
def word_tokens(path: str) -> WordTokens:
    """One memory of words for all tasks of a Python worker."""
    return WordTokens(path)


class OpenBins:
    """Partly filled bins by the room that they have left."""

    def __init__(self, capacity: int):
        self.capacity, self.by_room, self.rooms, self.count = capacity, [[] for _ in range(capacity + 1)], 0, 0

    def add(self, room: int, content) -> None:
        self.by_room[room].append(content)
        self.rooms |= 1 << room
        self.count += 1

    def take(self, size: int):
        """The bin with the least room that still fits ``size``, as (room, content), or None."""
        fitting = self.rooms >> size
        if not fitting:
            return None
        room = size + (fitting & -fitting).bit_length() - 1
        content = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        self.count -= 1
        return room, content


def packed_pieces(docs: Iterator[pd.DataFrame], tokenizer: str, capacity: int, end_id: int,
                  full_room: int) -> Iterator[pd.DataFrame]:
    """Pack the documents of one task; the fullest sequences leave first."""
    words, bins, done = word_tokens(tokenizer), OpenBins(capacity), []
    number = TaskContext.get().partitionId() << 33
    ending, columns = np.array([end_id], dtype="<u4").tobytes(), ["doc_id", "piece", "start", "length", "ids", "bin", "place", "used"]

    def close(room: int, content: list) -> None:
        nonlocal number
        place = 0
        for piece in content:
            done.append((*piece, number, place, capacity - room))
            place += piece[3]
        number += 1

    for batch in docs:
        pieces = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = words.ids(text or "") + ending
            pieces += [(doc_id, i, at // 4, len(part) // 4, part) for i, at in enumerate(range(0, len(ids), 4 * capacity))
                       if (part := ids[at:at + 4 * capacity])]
        for piece in sorted(pieces, key=lambda piece: -piece[3]):
            room, content = bins.take(piece[3]) or (capacity, [])
            content.append(piece)
            room -= piece[3]
            if room <= full_room:
                close(room, content)
            else:
                bins.add(room, content)
            if bins.count > OPEN_SEQUENCES:
                close(*bins.take(0))
            if len(done) >= 2000:
                yield pd.DataFrame(done, columns=columns)
                done.clear()
    while bins.count:
        close(*bins.take(0))
    if done:
        yield pd.DataFrame(done, columns=columns)


def merged_bins(items: DataFrame, capacity: int) -> DataFrame:
    """Pack bins (``bin``, ``used``) into others as wholes: (``bin``, ``sequence_id``, ``base``)."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"root": [], "used": []}, dtype=np.int64), *batches], ignore_index=True)
        rows = rows.sort_values(["used", "root"], ascending=[False, True], ignore_index=True)
        bins, places = OpenBins(capacity), []
        for root, used in zip(rows["root"].tolist(), rows["used"].tolist()):
            room, sequence = bins.take(used) or (capacity, root)
            places.append((root, sequence, capacity - room))
            bins.add(room - used, sequence)
        yield pd.DataFrame(places, columns=["root", "merged", "shift"])

    placed = items.select("bin", F.col("bin").alias("root"), F.lit(0).cast("long").alias("base"), "used")
    for merge_round in range(MERGE_ROUNDS):
        roots = placed.groupBy("root").agg(F.max(F.col("base") + F.col("used")).alias("used")).checkpoint()
        tasks = -(-roots.count() // ITEMS_PER_TASK)
        if not tasks:
            break
        moved = (roots.repartition(tasks, F.xxhash64("root", F.lit(merge_round)))
                 .mapInPandas(pack, "root long, merged long, shift long"))
        placed = (placed.join(moved, "root")
                  .select("bin", F.col("merged").alias("root"), (F.col("base") + F.col("shift")).alias("base"), "used").checkpoint())
        if tasks == 1:  # all leftovers have met
            break
    return placed.select("bin", F.col("root").alias("sequence_id"), "base")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, doc_id: str = "doc_id",
                   text: str = "text", nearly_full: float = 0.995) -> DataFrame:
    """Whole documents in sequences of at most ``capacity`` tokens.

    One row a piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    tokens before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset``; the pieces of a sequence leave no gap.
    ``end_id`` follows every document.  Only documents longer than a sequence are
    cut.  Null texts count as empty ones and still take their end token;
    repeated rows are packed as often as they occur.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    full_room = int(capacity * (1 - nearly_full))
    local = stored(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")).mapInPandas(
        lambda batches: packed_pieces(batches, tokenizer, capacity, end_id, full_room), PIECES.format(id_type=id_type)))
    full = local.where(F.col("used") >= capacity - full_room)
    open_ = local.where(F.col("used") < capacity - full_room)
    moved = merged_bins(open_.where("place = 0").select("bin", "used"), capacity)
    columns = ["doc_id", "piece", "start", "length", "ids"]
    return (full.select(*columns, F.col("bin").alias("sequence_id"), F.col("place").alias("offset"))
            .unionByName(open_.join(moved, "bin").select(*columns, "sequence_id", (F.col("base") + F.col("place")).alias("offset"))))
