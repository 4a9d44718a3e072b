"""Personal data in texts: strict rules first, then boosted trees for what the rules miss.

The rules find well-formed addresses and numbers.  People also write phone
numbers without a country code, or addresses with ``(at)``.  Generous
generators propose such places, often several that overlap, and trees judge
each by its format and its context.

The trees learn from the rules: a proposal inside a place that the rules
confirm is a good example, any other a bad one.  They never see what the rules
go by (the plus sign, the ``@``, the check digit), so they also recognise
places without it.  All texts give examples, counted by their features.  Limits
on the scores are set on examples held back from training, so that hardly any wrong place passes; a kind without enough examples
adds nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolake.llm import boosting

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number of several groups always starts at the first digit of a group.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Proposals: digits in groups, and two words around an @ or a spelled-out one.
DIGIT_RUN = re.compile(r"(?<![0-9])[0-9](?:[ ().\-/]{0,2}[0-9]){6,18}(?![0-9])")
AT_SIGN = re.compile(r"@| ?[(\[] ?at ?[)\]] ?")
BEFORE_AT = re.compile(r"[\w.%+-]{1,64}\Z")
AFTER_AT = re.compile(r"[\w-]{1,63}(?:(?:\.| ?[(\[] ?dot ?[)\]] ?)[\w-]{1,63}){0,8}")
#: Words near a place that tell its kind, by kind.
HINTS = tuple(re.compile(words, re.I) for words in (
    r"mail|contact|write", r"\bip\b|host|server|address", r"card|visa|credit|pay", r"tel|phone|call|mobil|fax"))

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` is looked at once, so long words cost no more than their length."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Places (start, end, kind) that the strict rules confirm, in characters, in order."""
    found = [(*span, "email") for span in _emails(text)]
    found += [(*m.span(), "ip") for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 14, 19), ("phone", PHONE, 10, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append((*match.span(), kind))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _context(text: str, start: int, end: int) -> list[float]:
    near = text[max(0, start - 40):start] + "\n" + text[end:end + 10]
    return [float(bool(hint.search(near))) for hint in HINTS] + [float(text[start - 1:start].isalnum()), float(text[end:end + 1].isalnum())]


def _about(length: int) -> int:
    """A length, in steps that double from 16 on, so that formats stay few."""
    return min(length, 12 + length.bit_length())


def proposals(text: str) -> Iterator[tuple[int, int, str, list[float]]]:
    """Places that may hold personal data: start, end, kind and features; they may overlap."""
    for at in AT_SIGN.finditer(text):
        local, domain = BEFORE_AT.search(text[max(0, at.start() - 64):at.start()]), AFTER_AT.match(text, at.end())
        if local and domain:
            parts = re.split(r"[^\w-]+(?:dot[^\w-]+)?", domain[0])
            yield at.start() - len(local[0]), domain.end(), "email", [
                _about(len(local[0])), sum(c.isdigit() for c in local[0]), len(parts), _about(len(parts[-1])), float(parts[-1].isalpha()),
                _about(len(domain[0])), 0, 0, 0,
                *_context(text, at.start() - len(local[0]), domain.end())]
    for run in DIGIT_RUN.finditer(text):
        groups = [m.span() for m in re.finditer("[0-9]+", run[0])]
        # What stands before a country code is the context of the whole run.
        context = _context(text, run.start() - (text[run.start() - 1:run.start()] == "+"), run.end())
        for i, (first, _) in enumerate(groups):
            for last in range(i, len(groups)):
                lengths = [b - a for a, b in groups[i:last + 1]]
                if 7 <= sum(lengths) <= 19:
                    start, end = run.start() + first, run.start() + groups[last][1]
                    if text[start - 1:start] == "(" and ")" in text[start:end]:
                        start -= 1
                    inner = text[start:end]
                    features = [sum(lengths), len(lengths), lengths[0], lengths[-1], max(lengths), inner.count(" "), inner.count("-"),
                                inner.count("."), inner.count("("), *context]
                    for kind in KINDS[1:]:
                        yield start, end, kind, features


@dataclass
class Judge:
    """For every kind that could be learned: its trees, and the least score that counts."""

    trees: dict[str, boosting.BoostedTrees] = field(default_factory=dict)
    limits: dict[str, float] = field(default_factory=dict)


def least_safe_score(scores: np.ndarray, right: np.ndarray, precision: float, examples: int = 20, times: np.ndarray | None = None) -> float:
    """The lowest limit above which at least this share of the examples is right; infinite without enough of them.

    ``times`` tells how many examples each entry stands for.
    """
    times = np.ones(len(scores)) if times is None else times
    order = np.argsort(-scores, kind="stable")
    scores, found, seen = scores[order], np.cumsum((right * times)[order]), np.cumsum(times[order])
    whole = np.append(scores[1:] != scores[:-1], True) if len(scores) else np.empty(0, dtype=bool)  # equal scores pass together
    safe = np.flatnonzero(whole & (found >= precision * seen) & (found >= examples))
    return float(scores[safe[-1]]) if len(safe) else float("inf")


def counted_examples(docs: DataFrame, text: str = "text") -> DataFrame:
    """All proposals in all different texts, counted by kind, features, ``right`` and ``held_back``.

    Proposals of one format in a like context have equal features, so there are
    far fewer rows than proposals.  Half of the texts are held back.
    """
    texts = docs.select(F.col(f"`{text}`").alias("text")).where(F.col("text").rlike("[0-9@]|[(\\[] ?at ?[)\\]]"))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for value in batch["text"]:
                sure = base_spans(value)
                found.append([{"kind": kind, "right": any(k == kind and a <= start and end <= b for a, b, k in sure), "features": features}
                              for start, end, kind, features in proposals(value)])
            yield pd.DataFrame({"draw": batch["draw"], "found": pd.Series(found, index=batch.index, dtype=object)})

    # Copies of a text count once; what is compared are their examples, not the texts.
    each = (texts.select(F.xxhash64("text", F.lit("personal data")).alias("draw"), "text")
            .mapInPandas(examples, "draw long, found array<struct<kind:string,right:boolean,features:array<double>>>")
            .where(F.size("found") > 0).dropDuplicates(["draw"]))
    return (each.select((F.col("draw") % 2 != 0).alias("held_back"), F.explode("found").alias("example"))
            .groupBy("example.kind", "example.right", "example.features", "held_back").agg(F.count(F.lit(1)).alias("times")))


def train(docs: DataFrame, text: str = "text", precision: float = 0.995) -> Judge:
    """Learn from the proposals in all texts: one half of the texts trains the trees, the other sets the limits."""
    counted = counted_examples(docs, text).toPandas()
    counted["order"] = counted["features"].map(tuple)  # sums of floats depend on the order
    counted = counted.sort_values(["kind", "order", "right"])
    judge = Judge()
    for kind in KINDS:
        parts = [counted[(counted["kind"] == kind) & (counted["held_back"] == held_back)] for held_back in (False, True)]
        if all(part["right"].nunique() == 2 for part in parts):
            (rows, labels, times), (tests, right, tested) = (
                (np.stack(part["features"]), part["right"].to_numpy(dtype=float), part["times"].to_numpy(dtype=float)) for part in parts)
            judge.trees[kind] = boosting.fit(rows, labels, times)
            judge.limits[kind] = least_safe_score(judge.trees[kind].chances(tests), right, precision, times=tested)
    return judge


def added_spans(judge: Judge, text: str, sure: list[Span]) -> list[Span]:
    """Proposals that score high enough, longest first, each clear of the rules' places and of those before it."""
    by_kind: dict[str, list] = {}
    for start, end, kind, features in proposals(text):
        if judge.limits.get(kind, np.inf) <= 1 and not any(a < end and start < b for a, b, _ in sure):
            by_kind.setdefault(kind, []).append((start, end, features))
    scored = []
    for kind, places in by_kind.items():
        scores = judge.trees[kind].chances(np.array([features for _, _, features in places], dtype=float))
        scored += [(start - end, -score, start, end, kind) for score, (start, end, _) in zip(scores, places) if score >= judge.limits[kind]]
    chosen: list[Span] = []
    for _, _, start, end, kind in sorted(scored):
        if not any(a < end and start < b for a, b, _ in chosen):
            chosen.append((start, end, kind))
    return chosen


def find_personal_data(judge: Judge, text: Column | str) -> Column:
    """All places in a whole text, by start: structs of ``kind``, ``start``, ``stop`` and ``sure``.

    Places count characters, the end excluded.  ``sure`` ones follow the strict
    rules and may overlap; the others were added by the trees.  Null and empty
    texts have none.
    """
    @F.pandas_udf("array<struct<kind:string,start:long,stop:long,sure:boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        out = []
        for value in texts:
            sure = base_spans(value) if value else []
            found = [(*span, True) for span in sure] + [(*span, False) for span in (added_spans(judge, value, sure) if value else [])]
            found.sort(key=lambda span: (span[0], KINDS.index(span[2])))
            out.append([{"kind": kind, "start": start, "stop": end, "sure": rule} for start, end, kind, rule in found])
        return pd.Series(out, dtype=object)

    return find(text)


def redacted(text: Column | str, found: Column | str) -> Column:
    """The text with every place replaced by its kind, such as ``[EMAIL]``; places that overlap go together."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series, places: pd.Series) -> pd.Series:
        out = []
        for value, spans in zip(texts, places):
            parts, end = [], 0
            for span in spans if value else ():
                if span["start"] >= end:
                    parts += [value[end:span["start"]], f"[{span['kind'].upper()}]"]
                end = max(end, span["stop"])
            out.append("".join(parts) + value[end:] if parts else value)
        return pd.Series(out, dtype=object)

    return redact(text, found)
