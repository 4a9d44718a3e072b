"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong speaker.

A conversation is in order when an optional system turn comes first and then
user and assistant take turns, the assistant last.  The cheapest edits that
lead there are found by dynamic programming from the last turn back to the
first: for each state (what was said last) it knows what the rest costs.  A
walk from the front then takes the alphabetically first of the cheapest ways.

Long conversations are cut into pieces that work at the same time.  A piece
starts from a guessed vector of costs.  For any other vector it is run again,
but only until both runs differ by a constant, after which they stay alike; as
only a few vectors exist up to a constant, the piece can soon say what each
one becomes.  One walk over the pieces then tells which vector really arrives.
"""

from __future__ import annotations

import functools
import hashlib
import io
import itertools
import operator
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolake.llm.scratch import stored
from metrolake.operators.integrate import maybe_broadcast

#: Turns in one piece; only longer conversations are cut.
PIECE_TURNS = 4096
WHITE_SPACE = " \t\n\x0b\f\r"

# What was said last: nothing, the system turn, the user, the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: For each state the speaker who has to follow, and the state after that.
FOLLOWS = {NOTHING: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1

Costs = tuple[int, int, int, int]
#: What each state costs after the last turn: insertions until the assistant has spoken.
FINISHED: Costs = (0, 2 * INSERT, INSERT, 0)


def _turn_edits(after: Costs, kind: str, state: int) -> Iterator[tuple[str, str | None, int, int]]:
    """Ways to deal with a turn: letter, new role if any, total cost and the state then.

    ``kind`` is the first letter of the turn's role and the first letter of its fault, or ``-``.
    """
    yield "D", None, DELETE + after[state], state
    if kind[1] in "bd":
        return
    extra, (speaker, then) = CUT_OFF * (kind[1] == "t"), FOLLOWS[state]
    if kind[0] == speaker[0]:
        yield "K", None, extra + after[then], then
    if kind[0] == "s" and state == NOTHING:
        yield "K", None, extra + after[SYSTEM], SYSTEM
    yield "R", speaker, REROLE + extra + after[then], then


@functools.cache
def _before(after: Costs, kind: str) -> Costs:
    """What each state costs before a turn, given the costs after it."""
    costs = [min(total for _, _, total, _ in _turn_edits(after, kind, state)) for state in range(4)]
    for state in (USER, ASSISTANT, USER, NOTHING, SYSTEM):  # a turn may be inserted first
        costs[state] = min(costs[state], INSERT + costs[FOLLOWS[state][1]])
    return tuple(costs)


@functools.cache
def level(after: Costs, kind: str) -> Costs:
    """As :func:`_before` up to a constant: the least cost is 0."""
    costs = _before(after, kind)
    return tuple(c - min(costs) for c in costs)


@functools.cache
def edit(after: Costs, kind: str, state: int) -> tuple[tuple[tuple[str, str | None], ...], int]:
    """The cheapest edits up to and including a turn, alphabetically first among equals, and the state then."""
    costs, steps = _before(after, kind), []
    while True:
        speaker, then = FOLLOWS[state]
        ways = list(_turn_edits(after, kind, state)) + [("I", speaker, INSERT + costs[then], then)]
        letter, role, _, state = min((way for way in ways if way[2] == costs[state]), key=operator.itemgetter(0))
        steps.append((letter, role))
        if letter != "I":
            return tuple(steps), state


def _all_vectors() -> list[Costs]:
    """Every vector of costs that can arise, up to a constant; the one after the last turn comes first."""
    kinds = ["".join(kind) for kind in itertools.product("sua?", "bdt-")]
    found = [FINISHED]
    for costs in found:  # which grows meanwhile
        found += sorted({level(costs, kind) for kind in kinds} - set(found))
    return found


VECTORS = _all_vectors()


def run_back(kinds: list[str], arriving: Costs) -> list[Costs]:
    """The costs before each turn of a piece, and last those that arrive from the turns behind it."""
    run = [arriving]
    for kind in reversed(kinds):
        run.append(level(run[-1], kind))
    return run[::-1]


def fix_up(kinds: list[str], run: list[Costs], arriving: Costs) -> Costs:
    """The costs before a piece if other ones arrive than ``run`` guessed: run again until both agree."""
    for i in reversed(range(len(kinds))):
        if arriving == run[i + 1]:
            return run[0]
        arriving = level(arriving, kinds[i])
    return arriving


def _answers(kinds: list[str], _: int) -> list[int]:
    """For every vector that may arrive behind a piece, the one in front of it."""
    run = run_back(kinds, FINISHED)
    return [VECTORS.index(fix_up(kinds, run, arriving)) for arriving in VECTORS]


def _ends(kinds: list[str], arrives: int) -> list[int]:
    """For every state before a piece, the state after it."""
    run, out = run_back(kinds, VECTORS[arrives]), []
    for state in range(4):
        for kind, after in zip(kinds, run[1:]):
            state = edit(after, kind, state)[1]
        out.append(state)
    return out


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from batch.itertuples(index=False, name=None)


def _per_piece(turns: DataFrame, answer: Callable[[list[str], int], list[int]]) -> DataFrame:
    """``answer`` for the turns of each piece, as ``table``."""
    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (conv, piece, arrives), rows in itertools.groupby(_rows(batches), key=operator.itemgetter(0, 1, 2)):
            yield pd.DataFrame({"conv": [conv], "piece": [piece], "arrives": [arrives], "table": [answer([row[4] for row in rows], arrives)]})

    return (turns.select("conv", "piece", "arrives", "seq", "kind").repartition("conv", "piece")
            .sortWithinPartitions("conv", "piece", "seq").mapInPandas(tables, "conv string, piece long, arrives int, table array<int>"))


def _walked(pieces: DataFrame, column: str, order: Column) -> DataFrame:
    """Sets ``column`` by a walk over a conversation's pieces: 0 at first, then what each ``table`` makes of it."""
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, value = None, 0
        for batch in batches:
            values = []
            for conv, table in zip(batch["conv"], batch["table"]):
                value = value if conv == last else 0
                values.append(value)
                last, value = conv, int(table[value])
            yield batch.drop(columns="table").assign(**{column: values})

    kept = pieces.drop(*{column} - {"conv", "piece"})
    schema = ", ".join(f"{name} {kind}" for name, kind in kept.drop("table").dtypes)
    return kept.repartition("conv").sortWithinPartitions("conv", order).mapInPandas(walk, f"{schema}, {column} int")


def _in_pieces(turns: DataFrame, piece_turns: int) -> DataFrame:
    """Long conversations cut into pieces, each with the vector that arrives behind it and the state before it."""
    ranged = turns.repartitionByRange("conv", "turn", "row").sortWithinPartitions("conv", "turn", "row")
    turns = stored(ranged.withColumn("seq", F.monotonically_increasing_id()), "long-conversations")
    first = turns.groupBy("conv", "role", F.sha2("text", 256)).agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("first"))
    repeated = F.col("first").isNull() & ~F.col("kind").endswith("b")
    turns = stored(turns.join(first, "seq", "left").select(
        "conv", F.expr(f"seq div {piece_turns}").alias("piece"), "seq", "turn", "row", "role", "text",
        F.when(repeated, F.concat(F.left("kind", F.lit(1)), F.lit("d"))).otherwise(F.col("kind")).alias("kind"),
        F.lit(0).alias("arrives")), "conversation-pieces")
    arriving = _walked(_per_piece(turns, _answers), "arrives", F.desc("piece"))
    turns = turns.drop("arrives").join(stored(arriving, "arriving-costs"), ["conv", "piece"])
    starting = stored(_walked(_per_piece(turns, _ends), "starts", F.asc("piece")), "starting-states")
    return turns.drop("arrives").join(starting, ["conv", "piece"]).drop("seq")


def _prepared(conversations: DataFrame, piece_turns: int) -> DataFrame:
    """All turns in order, a conversation in one task at a time, with what is known about each."""
    known = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    initial, said = F.left(known("role"), F.lit(1)), F.rtrim(known("text"), F.lit(WHITE_SPACE))
    fault = F.when(said == "", "b").when(F.right(said, F.lit(1)).isin(*".!?"), "-").otherwise("t")
    turns = conversations.select(
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.monotonically_increasing_id().alias("row"), known("role").alias("role"), known("text").alias("text"),
        F.concat(F.when(initial.isin(*"sua"), initial).otherwise("?"), fault).alias("kind"))
    whole = lambda df: df.select("*", F.lit(None).cast("long").alias("piece"), F.lit(0).alias("arrives"), F.lit(0).alias("starts"))
    long = turns.groupBy("conv").count().where(F.col("count") > piece_turns).select("conv")
    if long.isEmpty():
        turns = whole(turns)
    else:
        long = maybe_broadcast(stored(long, "long-conversation-ids"))
        cut = _in_pieces(turns.join(long, "conv", "left_semi"), piece_turns)
        turns = whole(turns.join(long, "conv", "left_anti")).unionByName(cut)
    return (turns.repartition("conv").sortWithinPartitions("conv", "piece", "turn", "row")
            .select("conv", F.coalesce("piece", F.lit(-1)).alias("piece"), "arrives", "starts", F.col("turn").cast("string"), "role", "text", "kind"))


def _edited(rows: Iterator[tuple]) -> Iterator[tuple[tuple | None, str, tuple]]:
    """Every turn of a conversation with its kind and the edits up to it; the last ones come without a turn."""
    state = NOTHING
    for (piece, arrives, state), part in itertools.groupby(rows, key=operator.itemgetter(1, 2, 3)):
        part = list(part)
        kinds = [row[7] for row in part]
        if piece < 0:  # a whole conversation: repeated turns are not marked yet
            seen = set()
            for i, row in enumerate(part):
                if row[5:7] in seen and kinds[i][1] != "b":
                    kinds[i] = kinds[i][0] + "d"
                seen.add(row[5:7])
        for row, kind, after in zip(part, kinds, run_back(kinds, VECTORS[arrives])[1:]):
            steps, state = edit(after, kind, state)
            yield row, kind, steps
    while state in (SYSTEM, USER):
        speaker, state = FOLLOWS[state]
        yield None, "", (("I", speaker),)


def _report(rows: Iterator[tuple]) -> tuple:
    """The figures of one conversation, read turn by turn."""
    faults, illegal, cost, last = dict.fromkeys("bdt-", 0), 0, 0, ""
    first_turn = last_turn = None
    distinct, audit, digest, between = 0, io.StringIO(), hashlib.sha256(), b""
    for row, kind, steps in _edited(rows):
        if row is not None:
            faults[kind[1]] += 1
            illegal += bool(last) and last + kind[0] not in ("su", "ua", "au")
            last = kind[0]
            if row[4] is not None and row[4] != last_turn:
                first_turn, last_turn, distinct = first_turn or row[4], row[4], distinct + 1
        for letter, role in steps:
            audit.write(letter)
            cost += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[letter] + CUT_OFF * (letter in "KR" and kind[1] == "t")
            if letter != "D":
                digest.update(between + f"{role or row[5]}:{'' if letter == 'I' else row[6]}".encode("utf-8", "surrogatepass"))
                between = b"\n"
    gaps = int(last_turn) - int(first_turn) + 1 - distinct if distinct else 0
    return gaps, faults["b"], faults["d"], faults["t"], illegal, cost, audit.getvalue(), digest.hexdigest()


def _each_conversation(conversations: DataFrame, piece_turns: int, result: Callable[[Iterator[tuple]], Iterator[tuple]],
                       columns: str) -> DataFrame:
    """``result`` gives the output rows of a conversation from its turns in order."""
    names = ["conv", *[column.split()[0] for column in columns.split(", ")]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = ((conv, *row) for conv, rows in itertools.groupby(_rows(batches), key=operator.itemgetter(0)) for row in result(rows))
        while part := list(itertools.islice(found, 1000)):
            yield pd.DataFrame(part, columns=names)

    conv_id = F.when(F.col("conv") != "", F.substring("conv", 2, 1 << 30)).cast(conversations.schema["conv_id"].dataType)
    return (_prepared(conversations, piece_turns).mapInPandas(run, f"conv string, {columns}")
            .select(conv_id.alias("conv_id"), *names[1:]))


def repair_report(conversations: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """What is wrong with every conversation, and its cheapest repair.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out.  Turns without a number come first, equal numbers keep their order.
    Null roles and texts count as empty ones, and null ids are one conversation.

    - ``gaps``: turn numbers that are missing between the least and the greatest.
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no
      text, role and text seen before, or no full stop, exclamation or question
      mark at the end.  The first two have to go.
    - ``illegal``: neighbours whose roles don't follow each other.
    - ``cost`` and ``audit``: the edits in order, with D for deleted (3), I for
      inserted (2), K for kept (0) and R for given to the other speaker (2);
      a truncated turn that stays adds 1.
    - ``repaired_sha256``: SHA-256 of the repaired turns, ``role:text`` a line.

    A conversation is hashed turn by turn in one task, as SHA-256 allows no
    other way; the search for its edits is spread over pieces.
    """
    return _each_conversation(conversations, piece_turns, lambda rows: iter([_report(rows)]), (
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"))


def repaired_turns(conversations: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (from 0 without gaps), ``role`` and ``text``.

    Conversations of which no turn is left have no rows.  See :func:`repair_report` for the rules.
    """
    def turns(rows: Iterator[tuple]) -> Iterator[tuple]:
        kept = ((role or row[5], "" if letter == "I" else row[6]) for row, _, steps in _edited(rows) for letter, role in steps if letter != "D")
        return ((i, role, text) for i, (role, text) in enumerate(kept))

    return _each_conversation(conversations, piece_turns, turns, "turn long, role string, text string")
