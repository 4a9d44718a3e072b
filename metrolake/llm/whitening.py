"""Whitening of embedding vectors along their principal components.

The scatter of the centred vectors is summed up by Spark.  A Cholesky
factorisation with pivoting splits it, and one-sided Jacobi rotations work on
the triangular factor itself until its columns are orthogonal: their squared
lengths are the eigenvalues, and the columns divided by their lengths are the
components.  Small eigenvalues keep their relative accuracy that way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolake.llm.scratch import stored

EPSILON = np.finfo(float).eps
MOST_SWEEPS = 60


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``L`` with as many columns as the matrix has rank, and ``L @ L.T`` equal to the matrix.

    The largest remaining diagonal element is the next pivot.  Rows stay in
    their order, so ``L`` is triangular but for a permutation of its rows.
    """
    left, columns = np.array(matrix, dtype=float), []
    least = len(left) * EPSILON * left.diagonal().max(initial=0.0)
    for _ in range(len(left)):
        pivot = int(left.diagonal().argmax())
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot, :] = left[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).T if columns else np.empty((len(left), 0))


def _pairings(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rounds in which every two of ``n`` columns meet once, each column once a round."""
    players = list(range(n + n % 2))
    for _ in range(len(players) - 1):
        half = len(players) // 2
        pairs = [(a, b) for a, b in zip(players[:half], reversed(players[half:])) if max(a, b) < n]
        yield tuple(np.array(pairs).T)
        players.insert(1, players.pop())


def one_sided_jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor @ factor.T``, largest first, and its unit eigenvectors as columns."""
    turned = factor.copy()
    for _ in range(MOST_SWEEPS):
        furthest = 0.0
        for a, b in _pairings(turned.shape[1]) if turned.shape[1] > 1 else ():
            x, y = turned[:, a], turned[:, b]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            furthest = max(furthest, float((np.abs(xy) / np.sqrt(xx * yy)).max()))
            slant = np.where(xy == 0, 0.0, (yy - xx) / np.where(xy == 0, 1.0, 2 * xy))
            tangent = np.where(xy == 0, 0.0, np.where(slant < 0, -1.0, 1.0) / (np.abs(slant) + np.hypot(1.0, slant)))
            cosine = 1 / np.hypot(1.0, tangent)
            turned[:, a], turned[:, b] = cosine * (x - tangent * y), cosine * (y + tangent * x)
        if furthest <= 4 * EPSILON:
            break
    lengths = np.sqrt((turned * turned).sum(axis=0))
    order = np.argsort(-lengths, kind="stable")
    vectors = turned[:, order] / lengths[order]
    heaviest = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))] if len(order) else 1.0
    return lengths[order] ** 2, vectors * np.sign(heaviest)


@dataclass
class Whitening:
    """What the distinct vectors say: their number, the sum of each dimension, and their main components."""

    n: int
    sums: np.ndarray
    components: np.ndarray       # one column a component, largest eigenvalue first
    eigenvalues: np.ndarray
    trace: float
    identity_error: float = 0.0  # of the whitened vectors' covariance, its largest difference from the identity

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    @property
    def projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.eigenvalues)


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    """One row a vector; shorter vectors end in zeros."""
    if (vectors.map(len) == dims).all():
        return np.stack(vectors.to_numpy()) if len(vectors) else np.empty((0, dims), dtype=np.int64)
    return np.stack([np.pad(v, (0, dims - len(v))) for v in vectors])


def _summed(points: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray], number: str) -> np.ndarray:
    """The sum of ``part`` (a matrix that adds up over rows) over all points; Spark adds up the tasks' shares."""
    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                now = part(_matrix(batch["x"], dims))
                total = now if total is None else total + now
        if total is not None:
            place = np.indices(total.shape).reshape(2, -1)
            yield pd.DataFrame({"i": place[0], "j": place[1], "share": total.ravel()})

    shape = part(np.zeros((1, dims), dtype=np.int64)).shape
    added = points.mapInPandas(shares, f"i int, j int, share {number}").groupBy("i", "j").agg(F.sum("share").alias("share")).toPandas()
    out = np.zeros(shape, dtype=np.int64 if number == "long" else float)
    out[added["i"], added["j"]] = added["share"]
    return out


def fit(vectors: DataFrame, vector: str = "vector", components: int = 4) -> Whitening:
    """Learn from every distinct vector of whole numbers once.

    Null vectors take no part, and shorter vectors count as if they ended in
    zeros.  There are as many components as the vectors span dimensions, at
    most ``components``; a table without two different vectors has none.
    """
    usable = vectors.select(F.col(vector).alias("x")).where("x is not null")
    dims = usable.agg(F.max(F.size("x"))).first()[0] or 0
    padded = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("x")))
    points = stored(usable.select(padded.alias("x")).distinct(), "distinct-vectors")
    n = points.count()
    sums = _summed(points, dims, lambda x: x.sum(axis=0, keepdims=True), "long")[0] if n else np.zeros(dims, dtype=np.int64)

    def covariance(projection: np.ndarray | None) -> np.ndarray:
        def scatter(x: np.ndarray) -> np.ndarray:
            centred = x - sums / n
            centred = centred if projection is None else centred @ projection
            return centred.T @ centred
        return _summed(points, dims, scatter, "double") / n

    if n < 2:
        return Whitening(n, sums, np.empty((dims, 0)), np.empty(0), 0.0)
    spread = covariance(None)
    eigenvalues, found = one_sided_jacobi(pivoted_cholesky(spread))
    model = Whitening(n, sums, found[:, :components], eigenvalues[:components], float(spread.trace()))
    if len(model.eigenvalues):
        model.identity_error = float(np.abs(covariance(model.projection) - np.eye(len(model.eigenvalues))).max())
    return model


def whitened(model: Whitening, vector: Column | str) -> Column:
    """A struct of ``deviation`` and ``values``, the vector's place along each component in unit variance.

    ``deviation`` is the exact sum of ``(n * x - sums) ** 2`` over the
    dimensions, or null where it takes more than 64 bits.  Vectors may not be
    null.
    """
    n, sums, mean, projection, dims = model.n, model.sums, model.mean, model.projection, len(model.sums)

    @F.pandas_udf("deviation long, values array<double>")
    def place(vectors: pd.Series) -> pd.DataFrame:
        x = _matrix(vectors, dims)
        # Whole numbers wrap around at 64 bits, so a sum that fits is right whatever its parts were.
        apart = np.int64(n) * x - sums
        fits = np.square(n * x.astype(float) - sums).sum(axis=1) < 2.0**63
        deviation = pd.Series(np.square(apart).sum(axis=1), dtype="Int64").where(fits)
        return pd.DataFrame({"deviation": deviation, "values": list((x - mean) @ projection)})

    return place(vector)
