"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is what its target share asks for over what it has.
Every document draws its number of copies from the Poisson distribution with
that mean, by inverting the distribution at a number hashed from the document,
so a rerun draws the same copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from metrolake.llm.draws import uniform

#: Tables of copy chances up to this size are sent to all executors; larger ones are joined by source.
BROADCAST_BYTES = 32 * 1024 * 1024


@F.pandas_udf(ArrayType(DoubleType()))
def poisson_distribution(rates: pd.Series) -> pd.Series:
    """The chances of at most 0, 1, 2, ... copies, up to where they reach 1."""
    def chances(rate: float) -> np.ndarray:
        k = np.arange(1, int(rate + 12 * np.sqrt(rate)) + 20)
        logs = np.concatenate(([0.0], np.cumsum(np.log(max(rate, 1e-300)) - np.log(k)))) - rate
        return np.minimum(np.cumsum(np.exp(logs)), 1.0)

    return rates.map(chances)


def tempered_weights(sizes: DataFrame, exponent: float) -> DataFrame:
    """Target weights (``source``, ``weight``) that lift small sources: size to the power ``exponent``."""
    return sizes.select("source", F.pow(F.col("size").cast("double"), F.lit(exponent)).alias("weight"))


def source_sizes(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """Characters of text by source; a null source is one like the others."""
    return docs.groupBy(F.col(f"`{source}`").alias("source")).agg(F.sum(F.coalesce(F.length(F.col(f"`{text}`")), F.lit(0)) + 1).alias("size"))


def source_counts(docs: DataFrame, source: str = "source") -> DataFrame:
    """Documents by source, for mixes in which every document counts alike."""
    return docs.groupBy(F.col(f"`{source}`").alias("source")).agg(F.count("*").alias("size"))


def repetition_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """(``source``, ``rate``): how often a source's documents repeat on average.

    The mix is as large as the corpus.  Sources without a weight get rate 0;
    weights need no particular sum.
    """
    both = sizes.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"), "left").select(
        "s.source", "s.size", F.coalesce("w.weight", F.lit(0.0)).alias("weight"))
    sums = both.agg(F.sum("size"), F.sum("weight")).first()
    scale = float(sums[0] or 0) / float(sums[1] or 1)
    return both.select("source", (F.col("weight") * F.lit(scale) / F.col("size")).alias("rate"))


def copies_drawn(docs: DataFrame, rates: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                 seed: int = 11) -> DataFrame:
    """Every document that is in the mix, as the struct ``doc``, with its number of ``copies``.

    The draw follows from the key alone, or from the text where the key is null,
    so rows with equal keys draw alike.
    """
    drawn = uniform(F.col(f"`{key}`"), F.when(F.col(f"`{key}`").isNull(), F.col(f"`{text}`")), salt=seed)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(f"`{source}`").alias("of"), drawn.alias("drawn"))
    tables = rates.select("source", poisson_distribution("rate").alias("chances")).checkpoint()
    held = tables.agg(F.sum(8 * F.size("chances") + F.octet_length(F.coalesce("source", F.lit(""))))).first()[0] or 0
    if held <= BROADCAST_BYTES:
        tables = F.broadcast(tables)  # else the texts would move twice
    # The one-element array has the number read once a row, not once a chance.
    copies = F.element_at(F.transform(F.array("drawn"), lambda u: F.size(F.filter("chances", lambda chance: chance <= u))), 1)
    return rows.join(tables, F.col("of").eqNullSafe(F.col("source"))).select("doc", copies.alias("copies")).where("copies > 0")


def mix(docs: DataFrame, rates: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
        seed: int = 11) -> DataFrame:
    """All copies of all documents in random order, with the number of the copy in ``copy``.

    Documents whose draw is 0 have no copy.  Null texts, keys and sources take
    part.  A column named ``copy`` is replaced; other names are free.
    """
    kept = [c for c in docs.columns if c != "copy"]
    replicated = (copies_drawn(docs, rates, key, source, text, seed)
                  .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    order = F.xxhash64(F.col(f"doc.`{key}`"), F.col("copy"), F.lit(seed + 1))
    return (replicated.withColumn("order", order).repartition("order").sortWithinPartitions("order")
            .select(*[F.col(f"doc.`{c}`").alias(c) for c in kept], "copy"))
