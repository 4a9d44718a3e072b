import itertools

import numpy as np
import pytest
import xxhash

from metrolake.llm import simhash
from metrolake.llm.components import connected_components


def slow_fingerprint(text, size=4):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in lower).split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(ids, prints, limit=4):
    """Smallest id reachable, by comparing all pairs."""
    label = list(ids)
    changed = True
    while changed:
        changed = False
        for i, j in itertools.combinations(range(len(ids)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= limit and label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return label


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a B c", "a b c d", "É a b É É É x\x0by a a a a a a", "one two " * 400])
def test_fingerprint_equals_the_plain_definition(text):
    assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = " ".join(str(i) for i in range(500))
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    assert simhash.fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("n", [10, 10**6, 10**10])
@pytest.mark.parametrize("limit", [0, 1, 4, 7])
def test_every_near_pair_agrees_under_a_mask(n, limit):
    random = np.random.default_rng(n + limit)
    bits = random.random((500, 64)) < 0.5
    together = bits.T.astype(float) @ bits
    masks = simhash.search_masks(n, together * n / 500, limit)
    for _ in range(300):
        flipped = sum(1 << int(b) for b in random.choice(64, limit, replace=False))
        assert any(flipped & mask == 0 for mask in masks)


def test_components_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    seeds = random.integers(0, 1 << 63, 12).tolist()
    prints = [s ^ sum(1 << int(b) for b in random.choice(20, 3, replace=False)) for s in seeds for _ in range(25)]
    prints += [0, 0, 1, 0xFFFFFFFFFFFFFFFF, 0xFFFFFFFFFFFFFFF0]
    ids = random.permutation(len(prints)).tolist()
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame(list(zip(ids, signed)), "doc_id long, fingerprint long")
    found = {r.fingerprint: r.component_id for r in simhash.component_of_fingerprint(rows).collect()}
    assert [found[p] for p in signed] == slow_components(ids, prints)


def test_group_links_join_a_large_group_with_few_links():
    random = np.random.default_rng(5)
    members = np.array([np.uint64(7) ^ np.uint64(1 << int(a) | 1 << int(b)) for a, b in random.integers(0, 60, (3000, 2))], dtype=np.uint64)
    links = simhash.group_links(members, 4)
    assert len(links) == len(members) - 1  # all are within four bits of each other


def test_chain_of_links(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (5, 5)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
    assert connected_components(links.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    long_text = " ".join(f"w{i}" for i in range(300))
    rows = [(7, long_text, "a", 1), (3, long_text + " end", "b", 2), (3, long_text + " end", "b", 3), (9, "quite another text here", "c", 4),
            (None, None, None, None), (1, "", "d", 5), (12, "x" * 100_000, "e", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, fingerprint int")  # names clash with inner ones
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 9, 12]
    found = simhash.near_duplicates(docs)
    assert sorted((r.doc_id or 0, r.component_id) for r in found.collect()) == [(0, 1), (1, 1), (3, 3), (3, 3), (7, 3), (9, 9), (12, 12)]
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_stay_when_ids_are_null_or_repeated(spark):
    texts = ["the river runs past the old mill", "seven clouds above a quiet field", "glass and stone make a cold night"]
    for doc_id in (None, 4):
        docs = spark.createDataFrame([(doc_id, text) for text in [*texts, texts[0]]], "doc_id long, text string")
        assert sorted(r.text for r in simhash.without_near_duplicates(docs).collect()) == sorted(texts)


def test_group_links_keep_families_apart_and_whole():
    random = np.random.default_rng(8)
    family = lambda seed: [seed ^ (1 << int(a) | 1 << int(b)) for a, b in random.integers(0, 30, (900, 2))]
    members = np.array(family(0) + family(0xFFFFFFFF << 32), dtype=np.uint64)
    links = simhash.group_links(members, 4)
    assert len(links) == len(members) - 2 and all((a < 900) == (b < 900) for a, b in links)
