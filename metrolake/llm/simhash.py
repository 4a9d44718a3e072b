"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; documents link when theirs differ in few of them.
Candidates come from a generalised pigeonhole search: correlated bits share a
partition, every partition gets its own distance threshold, and fingerprints
meet only where they agree on a partition up to that threshold.  Thresholds are
allocated by dynamic programming on estimated candidate counts.  They sum to
``max_distance - partitions + 1``, so no pair within the distance is missed.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolake.llm.components import connected_components
from metrolake.llm.scratch import stored

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once, which bounds memory for long texts.
SHINGLES_AT_ONCE = 1 << 16
#: Comparisons of two fingerprints that cost as much as shuffling one key.
KEY_COST = 300


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of the whole text over word shingles; 0 without words.

    Words lie between ASCII white space, A-Z count as a-z, and a text with fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    last = max(1, len(words) - shingle_words + 1)
    spans = list(zip(starts[:last].tolist(), (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(spans), SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[i:i + SHINGLES_AT_ONCE]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprint_column(text: str = "text", shingle_words: int = 4):
    """The fingerprint as a signed long."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(value, shingle_words) for value in texts], dtype=np.uint64)
        return pd.Series(prints.view(np.int64))

    return simhash(text)


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how often each two bits are set together."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, together = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch["print"].to_numpy().astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            n, together = n + len(values), together + bits.T @ bits
        yield pd.DataFrame({"place": np.arange(BITS * BITS + 1), "n": np.append(together.ravel(), n).astype(np.int64)})

    sums = prints.select("print").mapInPandas(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    if sums.empty:
        return 0, np.zeros((BITS, BITS))
    sums = sums.sort_values("place")["n"].to_numpy()
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS).astype(float)


def correlated_partitions(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in partitions of equal width, each with the bits that go with its first ones."""
    share = together.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    relation = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for part in range(parts):
        width = len(left) // (parts - part)
        group = [left.pop(0)]
        while len(group) < width:
            nearest = max(left, key=lambda bit: relation[bit, group].mean())
            left.remove(nearest)
            group.append(nearest)
        groups.append(group)
    return groups


def allocate(n: int, share: np.ndarray, groups: list[list[int]], max_distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds for these partitions, and their estimated cost.

    A threshold of -1 leaves a partition out.  Two fingerprints are candidates
    with the chance that their bits of the partition differ in so few places.
    """
    def cost(group: list[int], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        chance = np.zeros(threshold + 1)
        chance[0] = 1.0
        for bit in group:
            differ = 2 * share[bit] * (1 - share[bit])
            chance = chance * (1 - differ) + np.concatenate(([0.0], chance[:-1])) * differ
        keys = math.comb(len(group), threshold)
        met = sum(c * math.comb(len(group) - d, threshold - d) for d, c in enumerate(chance))
        return KEY_COST * n * keys + n * n / 2 * met

    n = max(n, 1)  # else nothing would speak for few keys
    best = {0: (0.0, [])}
    for group in groups:
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for threshold in range(-1, max_distance + 1):
                option = (total + cost(group, threshold), [*chosen, threshold])
                if (at := used + threshold) not in following or option < following[at]:
                    following[at] = option
        best = following
    return best[max_distance - len(groups) + 1]


def search_masks(n: int, together: np.ndarray, max_distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within the distance agree under one of them."""
    share = together.diagonal() / max(n, 1)
    plans = []
    for parts in range(1 + max_distance // 3, max_distance + 2):
        groups = correlated_partitions(n, together, parts)
        plans.append((*allocate(n, share, groups, max_distance), groups))
    _, thresholds, groups = min(plans, key=lambda plan: plan[0])
    return [sum(1 << bit for bit in group if bit not in left_out)
            for group, threshold in zip(groups, thresholds) if threshold >= 0
            for left_out in itertools.combinations(group, threshold)]


def group_links(members: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that join all members within the distance, fewer than there are members."""
    if len(members) <= 1024:
        close = np.bitwise_count(members[:, None] ^ members) <= max_distance
        if np.count_nonzero(close) == len(members):
            return []
    # Whoever is reached leaves the rest, so a close family costs little more than one look at it.
    links, rest, places = [], members, np.arange(len(members))
    while len(rest) > 1:
        reached, rest, places = [int(places[0])], rest[1:], places[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ members[at]) <= max_distance
            if near.any():
                found = places[near].tolist()
                rest, places = rest[~near], places[~near]
                reached.extend(found)
                links.extend((at, other) for other in found)
    return links


def near_links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that connect all near ones.

    Two fingerprints within the distance end in one component of these links.
    Links are only reported along spanning trees, so a group of many near copies
    gives as many links as it has members and not all its pairs.
    """
    masks = search_masks(*bit_statistics(prints), max_distance)
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(mask))).alias("key"))
                               for i, mask in enumerate(masks)]))
    keyed = prints.select("print", keys.alias("at")).select("at.mask", "at.key", "print")

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame({"mask": [], "key": [], "print": []}, dtype=np.int64)
        for batch in itertools.chain(batches, [None]):
            rows = waiting if batch is None else pd.concat([waiting, batch], ignore_index=True)
            if not len(rows):
                continue
            mask, key, values = (rows[c].to_numpy() for c in ("mask", "key", "print"))
            bounds = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
            bounds = np.concatenate(([0], bounds, [len(rows)] if batch is None else []))
            waiting = rows.iloc[int(bounds[-1]):]  # the last group may go on in the next batch
            prints, found = values.view(np.uint64), []
            for i in np.flatnonzero(np.diff(bounds) > 1):
                start, end = int(bounds[i]), int(bounds[i + 1])
                found.extend((values[start + a], values[start + b]) for a, b in group_links(prints[start:end], max_distance))
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])

    return (keyed.repartition("mask", "key").sortWithinPartitions("mask", "key")
            .mapInPandas(probe, "a long, b long"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    max_distance: int = 4) -> DataFrame:
    """One row a document: ``doc_id``, ``fingerprint`` (signed long) and ``component_id``.

    The component is the smallest ``doc_id`` that links reach, the document's
    own included.  Null and empty texts have fingerprint 0 and link like any
    others.  Repeated rows stay repeated; null ids are ignored unless a
    component has no other.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), fingerprint_column(text, shingle_words).alias("fingerprint")).checkpoint()
    return rows.join(component_of_fingerprint(rows, max_distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def component_of_fingerprint(rows: DataFrame, max_distance: int = 4) -> DataFrame:
    """(``fingerprint``, ``root``, ``component_id``) for rows of (``doc_id``, ``fingerprint``).

    The root is the component's smallest fingerprint, which tells components
    apart even where ids are null or repeated.
    """
    prints = rows.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("first")).checkpoint()
    linked = connected_components(near_links(prints, max_distance)).withColumnRenamed("node", "print")
    labelled = prints.join(linked, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    return labelled.join(smallest, "root").select(F.col("print").alias("fingerprint"), "root", "component_id")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                            max_distance: int = 4) -> DataFrame:
    """The documents with one row left of each component: that with the smallest id.

    All columns stay as they are.  Among repeated rows with the smallest id one stays.
    """
    # The rows are stored with a number, so that a row means the same in both passes.
    whole = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                               F.monotonically_increasing_id().alias("row"),
                               fingerprint_column(text, shingle_words).alias("fingerprint")))
    rows = whole.select(F.col(f"doc.`{doc_id}`").alias("doc_id"), "row", "fingerprint")
    kept = (rows.join(component_of_fingerprint(rows, max_distance), "fingerprint")
            .groupBy("root").agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row")))
    return whole.join(kept, "row", "left_semi").select("doc.*")
