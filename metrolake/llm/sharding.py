"""A uniform shuffle into shards of exact size.

A communication matrix says how many rows each input partition sends to each
shard.  It is drawn from the multivariate hypergeometric distribution, which is
how the counts fall out in a uniform shuffle.  Each partition then permutes its
rows over its counts, the rows are exchanged, and every shard permutes what it
got.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

#: Rows that are ordered together within a shard.
ROWS_PER_BLOCK = 4096
#: Where a row goes: its shard, a block of the shard, and its sorting key in there.
PLACE = ["_shard", "_block", "_key"]


def hypergeometric(random: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows are good ones; exact for populations of any size."""
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mean = drawn * good / total
    spread = 12 * (mean * (bad / total) * (total - drawn) / max(total - 1, 1)) ** 0.5 + 12
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    k = np.arange(low, high, dtype=float)
    logs = np.concatenate(([0.0], np.cumsum(np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1)))))
    chances = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(chances, random.random() * chances[-1]))


def communication_matrix(rows: list[int], sizes: list[int], seed: int) -> np.ndarray:
    """Counts by partition and shard, with the given row and column sums."""
    random, left = np.random.default_rng(seed), list(sizes)
    matrix = np.zeros((len(rows), len(sizes)), dtype=np.int64)
    for i, count in enumerate(rows):
        others = sum(left)
        for j, room in enumerate(left):
            others -= room
            matrix[i, j] = hypergeometric(random, room, others, count)
            count -= matrix[i, j]
            left[j] -= matrix[i, j]
    return matrix


def dealt(seed: int, partition: int, counts: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Shard, block within the shard and sorting key for each row of a partition, in the rows' order."""
    random = np.random.default_rng([seed, partition])
    shards = random.permutation(np.repeat(np.arange(len(counts)), counts))
    keys = random.integers(0, 1 << 62, len(shards))
    return shards, keys % blocks[shards], keys


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """Every row with its ``shard`` and its ``slot`` there (from 0, without gaps).

    Shard sizes differ by one row at most, and every arrangement is equally
    likely.  Nulls and repeated rows are rows like any others; an empty table
    gives an empty one.  Columns of the same names are replaced.  The input must
    give the same partitions whenever it is read, as stored tables do; else the
    job stops.
    """
    docs = docs.drop("shard", "slot")
    number = F.spark_partition_id().alias("partition")
    held = {r["partition"]: r["count"] for r in docs.select(number).groupBy("partition").count().collect()}
    rows = [held.get(i, 0) for i in range(max(held, default=-1) + 1)]
    sizes = [sum(rows) // shards + (j < sum(rows) % shards) for j in range(shards)]
    matrix = communication_matrix(rows, sizes, seed)
    blocks = np.array([max(1, -(-size // ROWS_PER_BLOCK)) for size in sizes])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, at = TaskContext.get().partitionId(), 0
        to = dealt(seed, partition, matrix[partition], blocks) if partition < len(matrix) else [np.empty(0, dtype=int)] * 3
        for batch in batches:
            now = slice(at, at + batch.num_rows)
            at += batch.num_rows
            if at > len(to[0]):
                break
            yield pa.RecordBatch.from_arrays([*batch.columns, *[pa.array(x[now]) for x in to]], [*batch.schema.names, *PLACE])
        if at != len(to[0]):
            raise RuntimeError("the input gave other partitions on a second reading; store it first")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for partition in batch["id"]:
                to = dict(zip(PLACE, dealt(seed, partition, matrix[partition], blocks)))
                yield pd.DataFrame(to).groupby(PLACE[:2], as_index=False).size()

    # What a partition sends follows from its number alone, so the blocks' sizes need no second look at the rows.
    spark, (shard, block, key) = docs.sparkSession, PLACE
    sent = spark.range(0, len(rows)).mapInPandas(count, f"{shard} long, {block} long, size long")
    held_blocks = sent.groupBy(shard, block).agg(F.sum("size").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(shard).orderBy(block)) - F.col("_size")
    starts = held_blocks.select(shard, block, before.alias("_start"))
    fields = [*docs.schema.fields, *[StructField(c, LongType()) for c in PLACE]]
    moved = docs.mapInArrow(send, StructType(fields)).join(starts, [shard, block])
    place = F.row_number().over(Window.partitionBy(shard, block).orderBy(key)) - 1
    return moved.select(*[F.col(f"`{c}`") for c in docs.columns], F.col(shard).cast("int").alias("shard"),
                        (F.col("_start") + place).alias("slot"))
