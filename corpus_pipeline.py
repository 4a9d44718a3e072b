"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, folder) and returns the documents for the next
one; the last returns the packed sequences.  ``run`` writes each stage as a
table before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolake.llm import language_id, mixing, packing, secrets, simhash
from metrolake.llm.queries import SEQUENCE_TOKENS, tokenizer_file
from metrolake.llm.scratch import stored

#: Documents whose language is less certain than this are rejected.
LEAST_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are clearly written in one of the labelled languages.

    Without any labelled text there is nothing to judge by, so all documents stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        language_id.predicted_language(model, F.col("text")).alias("found"))
    return found.where((F.col("found.lang") != language_id.UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts, and set ``n_chars`` to the new length where it changed."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that every source weighs the square root of its size."""
    sizes = mixing.source_sizes(docs)
    rates = mixing.repetition_rates(sizes, mixing.tempered_weights(sizes, 0.5))
    return mixing.mix(docs, rates).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of an input folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
