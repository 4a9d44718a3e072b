"""Exact top-k search by inner product: columnar branch and bound.

Vectors lie in blocks with one row a dimension.  Scores grow a few dimensions at
a time; what the remaining dimensions can still add is bounded by the remaining
lengths of both vectors, and candidates that cannot reach the k-th best score
any more leave the block before the next dimensions are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 1024
DIMENSIONS_AT_ONCE = 16
#: Whole numbers below this are exact as doubles, which multiply much faster.
EXACT = 2.0**53


def scaled(vector: Column | str, scale: int = 64) -> Column:
    """floor(scale * x) for every component; null if a component is null, infinite or no number."""
    parts = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, parts)


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    """One row a dimension; shorter vectors end in zeros."""
    out = np.zeros((dims, len(vectors)), dtype=np.int64)
    for i, vector in enumerate(vectors):
        out[: len(vector), i] = vector
    return out


def _remaining(matrix: np.ndarray) -> np.ndarray:
    """The length of every vector from each dimension on, rounded up a little."""
    squares = np.cumsum(np.square(matrix[::-1].astype(float)), axis=0)[::-1]
    return np.sqrt(np.vstack((squares, np.zeros((1, matrix.shape[1]))))) * (1 + 1e-9)


def best_of_block(queries: np.ndarray, candidates: np.ndarray, query_ids: np.ndarray, ids: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query (id, ids, scores) of everything that can be among its k best.

    Both matrices have one row a dimension; a query's own id is left out.
    """
    # The queries' heaviest dimensions first: bounds tighten soonest.
    order = np.argsort(-np.square(queries.astype(float)).sum(axis=1), kind="stable")
    queries, candidates = queries[order], candidates[order]
    query_rest, rest = _remaining(queries), _remaining(candidates)
    exact = query_rest[0].max(initial=0) * rest[0].max(initial=0) < EXACT
    number = np.float64 if exact else np.int64
    queries, candidates = queries.astype(number), candidates.astype(number)
    first = queries[:DIMENSIONS_AT_ONCE].T @ candidates[:DIMENSIONS_AT_ONCE]
    for i, query_id in enumerate(query_ids):
        left = np.flatnonzero(ids != query_id)
        scores = first[i, left]
        for done in range(DIMENSIONS_AT_ONCE, len(order) + DIMENSIONS_AT_ONCE, DIMENSIONS_AT_ONCE):
            done = min(done, len(order))
            if len(left) > k:
                open_ = query_rest[done, i] * rest[done, left]
                least = np.partition(scores - open_, len(left) - k)[len(left) - k]
                alive = scores + open_ >= least
                left, scores = left[alive], scores[alive]
            if done == len(order):
                break
            now = slice(done, done + DIMENSIONS_AT_ONCE)
            scores = scores + queries[now, i] @ candidates[now, left]
        yield query_id, ids[left], scores.astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The k best rows for every query among all others: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vector`` holds whole numbers.  Ties go to the smaller id, and queries with
    fewer candidates get them all.  Null vectors and null ids take no part.
    Rows that repeat a query's id count as that query, not as its candidates;
    other repeated rows are candidates each.  Scores are exact up to 64 bits.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")).where(
        "id is not null and vector is not null")
    counts = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    blocks = max(1, -(-counts["all"] // CANDIDATES_PER_BLOCK))
    groups = max(1, -(-counts["asking"] // QUERIES_PER_BLOCK))
    part = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    # Each block of candidates meets each group of queries in a task of its own.
    candidates = rows.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), part(blocks, 0).alias("block"), "id", "vector")
    queries = rows.where("asks").dropDuplicates(["id"]).select(
        part(groups, 1).alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "vector")

    def search(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(block):
            dims = max(asking["vector"].map(len).max(), block["vector"].map(len).max())
            ids = block["id"].to_numpy()
            for query_id, near, scores in best_of_block(_matrix(asking["vector"], dims), _matrix(block["vector"], dims),
                                                        asking["id"].to_numpy(), ids, k):
                best = np.lexsort((near, -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": near[best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    near = (queries.groupBy("group", "block").cogroup(candidates.groupBy("group", "block"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
