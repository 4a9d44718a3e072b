"""The corpus jobs over an input folder with the tables ``documents``, ``embeddings`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolake.llm import (language_id, mixing, order_minhash, packing, pii, secrets, sharding, simhash, token_counts, topk, warc,
                           whitening)
from metrolake.llm.scratch import new_folder

SEQUENCE_TOKENS = 4096
SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that the environment names on all machines."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the documents that the model never saw.
    """
    docs = _table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = language_id.train(docs.where(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", language_id.predicted_language(model, "text").alias("of"))
            .select("doc_id", "held_out", F.col("of.lang").alias("lang_pred"), "of.score"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, their places, and how many look live."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    places = lambda findings: F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")
    base = F.filter("findings", lambda x: x["kind"].isin(secrets.BASE_KINDS))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS],
                        F.sha2(places(base), 256).alias("base_sha256"), places(F.col("findings")).alias("spans"),
                        F.size(F.filter("findings", lambda x: x["live"])).cast("long").alias("n_live"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", topk.scaled("embedding").alias("vector"))
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Order MinHash fingerprints of every document, beside those of an edited form and of the next document."""
    pairs = order_minhash.fingerprints_beside_edits(_table(spark, folder, "documents"))
    return pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        order_minhash.as_text(F.col("signature")).alias("fingerprint"),
                        order_minhash.as_text(F.col("edited_signature")).alias("edited_fingerprint"),
                        order_minhash.likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
                        order_minhash.likeness(F.col("signature"), F.col("next_signature")).alias("near_next"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into 16 shards whose row counts differ by one at most."""
    placed = sharding.shuffle_into_shards(_table(spark, folder, "documents").select("doc_id", "text"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the scored pieces of ``token_vocabulary``, and the score of its best split."""
    tokens = token_counts.token_count("text", _table(spark, folder, "token_vocabulary"))
    return _table(spark, folder, "documents").select("doc_id", tokens.alias("of")).select("doc_id", "of.token_count", "of.score")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with small sources lifted: every source weighs the square root of its size."""
    docs = _table(spark, folder, "documents")
    sizes = mixing.source_sizes(docs)
    return mixing.mix(docs, mixing.repetition_rates(sizes, mixing.tempered_weights(sizes, 0.5)))


def mix_by_given_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document stands in a mix whose sources have the weights of ``source_weights``; absent ones don't."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", F.lit(None).cast("string").alias("text"))
    rates = mixing.repetition_rates(mixing.source_counts(docs), _table(spark, folder, "source_weights"))
    return mixing.copies_drawn(docs, rates).select("doc.doc_id", "doc.source", F.col("copies").cast("long").alias("copies"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    path = new_folder(spark, "archives") + "/pages"
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind of what strict rules find, and all places."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", pii.find_personal_data(pii.train(docs), "text").alias("places"))
    count = lambda kind: F.size(F.filter("sure", lambda x: x["kind"] == kind)).cast("long")
    listed = lambda places: F.array_join(F.transform(places, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")
    return (found.withColumn("sure", F.filter("places", lambda x: x["sure"]))
            .select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in pii.KINDS], F.sha2(listed("sure"), 256).alias("base_sha256"),
                    listed("places").alias("spans")))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the first four principal components, in unit variance."""
    vectors = (_table(spark, folder, "embeddings").select("vec_id", topk.scaled("embedding", 256).alias("vector"))
               .where("vector is not null"))
    model = whitening.fit(vectors, components=4)
    explained = [float(e / model.trace) for e in model.eigenvalues]
    return (vectors.select("vec_id", whitening.whitened(model, "vector").alias("of"))
            .select("vec_id", "of.deviation", F.posexplode("of.values").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(F.array(*[F.lit(e) for e in explained]).cast("array<double>"), F.col("place") + 1).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
