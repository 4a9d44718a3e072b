import os

import pytest

import corpus_pipeline
from metrolake.llm import queries

DATA_DIR = os.environ["TEST_DATA_DIR"]


def test_stages_hand_on_the_columns_of_documents(spark):
    rows = [(i, f"The {i} house stands near number {i * 7} of the river and {i} other words follow here", "en", f"s{i % 3}", 10, "x") for i in range(60)]
    rows += [(100 + i, rows[i][1], "en", "s1", 10, "x") for i in range(20)] + [(200, "?? 12", None, None, None, None), (201, None, None, None, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, found string")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns and after.dtypes == docs.dtypes
        docs = spark.createDataFrame(after.collect(), docs.schema)
        counts.append(docs.count())
    assert counts[0] == 80 and counts[1] <= 60 and counts[2] == counts[1]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_documents_without_any_label_stay(spark):
    docs = spark.createDataFrame([(1, "a house by the river", None), (2, None, "en"), (3, "ein Haus am Fluss", None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.identify_language(spark, docs, "").count() == 3


@pytest.mark.parametrize("name", ["predict_languages", "pack_documents", "find_secrets", "fingerprint_edits", "shard_documents", "count_tokens",
                                  "near_duplicate_documents"])
def test_queries_cover_every_document(spark, name):
    folder = os.path.join(DATA_DIR, "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id")
    found = getattr(queries, name)(spark, folder).select("doc_id").distinct()
    assert found.count() == documents.count() and documents.exceptAll(found).count() == 0


def test_held_out_languages(spark):
    folder = os.path.join(DATA_DIR, "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    found = queries.predict_languages(spark, folder).where("held_out").join(known, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found) > 100
