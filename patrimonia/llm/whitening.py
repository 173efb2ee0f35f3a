"""Whitening of embeddings by shifted Cholesky QR.

The centred rows ``A`` are never gathered. Each pass sums the small Gram matrix
of the rows as the passes before have left them, factors it by Cholesky, and
the next pass solves the rows against the triangular factors so far, which
makes their columns more orthogonal. A shift keeps the factorisation going
where columns depend on one another. The factors multiply up to one triangular
``R`` with ``A = Q R``, and its singular values and vectors are those of ``A``
without the loss of accuracy that a covariance matrix would bring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrimonia.llm.storage import kept, read_table
from patrimonia.llm.vectors import fixed_point, matrix

PASSES = 6
LOW_BITS = 32
# Directions with less than this part of the largest deviation hold rounding only.
NO_SPREAD = 1e-11
VALUES_AT_ONCE = 1 << 20
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass
class Components:
    """What whitening needs to know: ``n`` vectors with the sums ``sums``, and
    for each component its unit vector, its variance and its share."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.vectors / np.sqrt(self.variances)


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        x = matrix(batch.column("x"))
        step = max(1, VALUES_AT_ONCE // x.shape[1])
        yield from (x[i : i + step] for i in range(0, len(x), step))


def summed(rows: DataFrame, values: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``values`` over all blocks of rows. Every task sends one
    vector of fixed length, and Spark adds them up place by place."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in blocks(batches):
            total = values(x).ravel() if total is None else total + values(x).ravel()
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = rows.select("x").mapInArrow(run, f"place long, value {kind}")
    return parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toArrow()["value"].to_numpy()


def exact_sums(fit: DataFrame, length: int) -> list[int]:
    """Sums of each dimension, exact for components of any size: upper and
    lower bits are added apart."""
    low = (1 << LOW_BITS) - 1
    halves = summed(fit, lambda x: np.stack([(x >> LOW_BITS).sum(axis=0), (x & low).sum(axis=0)]), "long")
    return [(int(a) << LOW_BITS) + int(b) for a, b in halves.reshape(2, length).T]


def triangular_factor(fit: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """``R`` with the same singular values and right vectors as the centred rows."""
    d = len(mean)
    factor = np.eye(d)
    for turn in range(1, PASSES + 1):
        gram = summed(fit, gram_of(mean, factor)).reshape(d, d)
        gram = (gram + gram.T) / 2
        own, sides = np.linalg.eigh(gram)
        own = np.maximum(own, 0)
        # Orthonormal, but for directions that no row has.
        if turn == PASSES or np.minimum(np.abs(own - 1), own).max() < 1e-6:
            break
        shift = 11 * (n * d + d * (d + 1)) * np.finfo(float).eps * own[-1]
        factor = np.linalg.cholesky(gram + (shift if own[0] < shift else 0) * np.eye(d)).T @ factor
    # What the last pass found is folded in, so the product is exact in any case.
    return (np.sqrt(own)[:, None] * sides.T) @ factor


def gram_of(mean: np.ndarray, factor: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    def values(x: np.ndarray) -> np.ndarray:
        solved = np.linalg.solve(factor.T, (x - mean).T)
        return solved @ solved.T

    return values


def fit_components(fit: DataFrame, count: int = 4) -> Components | None:
    """The first ``count`` principal components of distinct vectors ``x``, by
    falling variance; fewer if the vectors span fewer dimensions, and None
    without two different vectors."""
    size = fit.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    if size[0] < 2:
        return None
    n, length = size
    sums = exact_sums(fit, length)
    mean = np.array([s / n for s in sums])
    _, singular, vectors = np.linalg.svd(triangular_factor(fit, mean, n))
    variances = singular**2 / n
    some = np.flatnonzero(singular > singular[0] * NO_SPREAD)[:count]
    vectors = vectors[some].T
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(some))])
    return Components(n, sums, vectors, variances[some], variances[some] / variances.sum())


def distance_from_identity(fit: DataFrame, found: Components) -> float:
    """How far the covariance of the whitened vectors is from the identity."""
    k = len(found.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        w = found.whiten(x)
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    total = summed(fit, moments) / found.n
    mean, second = total[:k], total[k:].reshape(k, k)
    return float(np.abs(second - np.outer(mean, mean) - np.eye(k)).max())


def deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Exact sums of (n x - S)^2 over the dimensions, null beyond a long."""
    rough = ((x.astype(float) * n - np.array(sums, float)) ** 2).sum(axis=1)
    fits = rough < 2.0**62
    exact = np.zeros(len(x), np.int64)
    # Whole numbers wrap, but where the sum fits, so does every part of it.
    wrapped = np.array([s & (2**64 - 1) for s in sums], np.uint64).view(np.int64)
    exact[fits] = ((x[fits] * np.int64(n) - wrapped) ** 2).sum(axis=1)
    return pa.array(exact, mask=~fits)


def whitened_rows(found: Components, error: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(found.variances)
        for batch in batches:
            x = matrix(batch.column("x"))
            if len(x):
                rows = pa.array(np.repeat(np.arange(len(x)), k))
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": batch.column("vec_id").take(rows),
                        "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                        "n": np.full(len(rows), found.n),
                        "deviation": deviations(x, found.n, found.sums).take(rows),
                        "whitened": found.whiten(x).ravel(),
                        "explained": np.tile(found.explained, len(x)),
                        "identity_error": np.full(len(rows), error),
                    }
                )

    return run


def whiten(vectors: DataFrame, count: int = 4) -> DataFrame:
    """Each vector's whitened coordinates along the first ``count`` principal
    components, one row for each component.

    ``vectors`` has ``vec_id`` and ``embedding``. Components are fitted on the
    distinct vectors in units of 1/256: ``n`` of them. ``deviation`` is the
    exact sum of squares of ``n x - S`` with ``S`` their sum, ``explained`` the
    component's share of the variance, and ``identity_error`` how far the
    covariance of the whitened distinct vectors is from the identity.

    A null, non-finite or odd-sized vector gives no row. Repeated rows and rows
    without an id each give their own. Vectors that span fewer dimensions have
    fewer components, and those that are all equal, or none, give no row. A
    ``deviation`` too large for a long is null.
    """
    rows = kept(fixed_point(vectors, F.col("vec_id").cast("long").alias("vec_id")))
    fit = kept(rows.select("x").distinct())
    found = fit_components(fit, count)
    if not found:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    return rows.mapInArrow(whitened_rows(found, distance_from_identity(fit, found)), WHITENED)


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored embeddings along their first four components."""
    return whiten(read_table(spark, folder, "embeddings"))
