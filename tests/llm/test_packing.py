import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metrolake.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_by_word_ids_equal_whole_text_ids():
    whole, words = Tokenizer.from_file(TOKENIZER), packing.WordTokens(TOKENIZER)
    for text in ["", "  a\n\tb\r\n", "It's  we'll DON'T 42nd", "Ça été́ ́x ἈΣ Σ", "<|endoftext|> a<|startoftext|>b", "a b\x1cc d\x0b!\x0b!", "🙂 日本語 x_y"]:
        assert np.frombuffer(words.ids(text), dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


@pytest.fixture(scope="module")
def docs(spark):
    random = np.random.default_rng(0)
    rows = [(i, " ".join(random.choice(["river", "stone", "Bridge.", "über", "x1"], int(n)))) for i, n in enumerate(random.integers(0, 90, 500))]
    rows += [(1000, None), (1000, None), (None, ""), (1001, "stone " * 1000), (1002, "river " * 99)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("piece", F.lit("clash"))


def test_packed_sequences_hold_all_tokens_without_gaps(spark, docs):
    rows = packing.pack_documents(docs, TOKENIZER, capacity=100).collect()
    whole = Tokenizer.from_file(TOKENIZER)
    expected = sorted(zlib.crc32(np.array(whole.encode(r.text or "", add_special_tokens=False).ids + [1], dtype="<u4").tobytes()) for r in docs.collect())
    pieces, found = {}, []
    for r in rows:
        assert len(r.ids) == 4 * r.length <= 400
        if r.doc_id not in (1000, None):
            pieces.setdefault(r.doc_id, []).append((r.start, r.piece, bytes(r.ids)))
        else:
            found.append(zlib.crc32(r.ids))
    for parts in pieces.values():
        parts.sort()
        assert [(start, piece) for start, piece, _ in parts] == [(100 * i, i) for i in range(len(parts))]
        found.append(zlib.crc32(b"".join(ids for _, _, ids in parts)))
    assert sorted(found) == expected
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 100
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 100 + 1


def test_merged_bins_take_the_tightest_fit(spark):
    items = spark.createDataFrame([(1, 60), (2, 50), (3, 40), (4, 50), (5, 10)], "bin long, used long")
    placed = {r.bin: (r.sequence_id, r.base) for r in packing.merged_bins(items, 100).collect()}
    assert placed[1][0] == placed[3][0] and placed[2][0] == placed[4][0] and placed[5][0] == 5


def test_empty_table(spark, docs):
    assert packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0
