"""Whitening of embeddings with a covariance recovered from variances alone.

The variance of a sum holds the covariance of its parts (polarisation):
``Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b)``. So Spark adds up nothing but
squares: of every centred dimension and of the sum of every two. Components are
whole numbers and their sums are exact, in any order and with any partitioning,
which makes the covariance the same in every run. Its size depends on the
dimensions only; the eigenvectors are found where the job was started.

Two passes read the distinct vectors. The first gives each dimension's sum. The
second takes off the whole number next to the mean before squaring; what the
fraction of the mean adds is corrected exactly in the end.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import read, staged

SCALE, SHIFT = 64, 1_000_000
#: Exact sums travel as digits to this base, which Spark can add up in 64 bits.
LIMB, LIMBS = 30, 8
ROWS = 4096
RESULT = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


class Whitening(NamedTuple):
    """``projection`` turns a vector without the mean into its components."""
    count: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x) with whole components floor(64 * c) + 1,000,000, without the vectors that take no part."""
    usable = F.expr(f"""size(embedding) > 0 and forall(embedding, c -> coalesce(
        not isnan(c) and abs(double(c)) < {2 ** 62 // SCALE}, false))""")
    return embeddings.select(F.col("vec_id").cast("long"), "embedding").where(usable).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """The values as 64-bit numbers if sums of ``terms`` of their squares fit, else as Python's unbounded ones."""
    return values if not values.size or int(np.abs(values).max()) ** 2 * terms < 2 ** 63 else values.astype(object)


def _sums(vectors: DataFrame, measure) -> list[int]:
    """``measure`` of blocks of vectors (an array of whole numbers), added up exactly over all of them."""
    def partial(batches):
        total = 0
        for batch in batches:
            values = _matrix(batch.column(0))
            for start in range(0, len(values), ROWS):
                total = total + np.array([int(v) for v in measure(values[start:start + ROWS])], object)
        if isinstance(total, int):
            return
        # Signs stay in the last digit, so that digits of different tasks can be added.
        digits = [[int(v) >> LIMB * k & (1 << LIMB) - 1 for v in total] for k in range(LIMBS - 1)] + [[int(v) >> LIMB * (LIMBS - 1) for v in total]]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), *[pa.array(d, pa.int64()) for d in digits]],
                                         ["entry", *[f"d{k}" for k in range(LIMBS)]])

    names = [f"d{k}" for k in range(LIMBS)]
    rows = vectors.select("x").mapInArrow(partial, "entry int, " + ", ".join(f"{d} bigint" for d in names)).groupBy("entry").agg(
        *[F.sum(d).alias(d) for d in names]).orderBy("entry").collect()  # as many as there are pairs of dimensions
    return [sum(row[d] << LIMB * k for k, d in enumerate(names)) for row in rows]


def covariance(vectors: DataFrame, count: int, sums: list[int]) -> np.ndarray:
    """Covariance (divisor ``count``) of whole vectors whose dimensions add up to ``sums``, correctly rounded."""
    size = len(sums)
    middle = [(2 * s + count) // (2 * count) for s in sums]
    rest = [s - count * m for s, m in zip(sums, middle)]

    def squares(block: np.ndarray) -> list[int]:
        near = np.ascontiguousarray(_exact(block - np.array(middle, np.int64), 4 * ROWS).T)
        return [v for i in range(size) for v in [(near[i] ** 2).sum(), *((near[i + 1:] + near[i]) ** 2).sum(axis=1)]]

    totals = iter(_sums(vectors, squares))
    # Variances times count * count, of each dimension (i, i) and of the sum of each two (i, j).
    spread = {(i, j): count * next(totals) - (rest[i] + (rest[j] if j > i else 0)) ** 2 for i in range(size) for j in range(i, size)}
    result = np.empty((size, size))
    for (i, j), of_sum in spread.items():
        twice = 2 * of_sum if i == j else of_sum - spread[i, i] - spread[j, j]
        result[i, j] = result[j, i] = twice / (2 * count * count)
    return result


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Mean and leading components of distinct whole vectors; None if there are none."""
    count = vectors.count()
    if not count:
        return None
    sums = _sums(vectors, lambda block: _exact(block, ROWS).sum(axis=0))
    matrix = covariance(vectors, count, sums)
    values, directions = np.linalg.eigh(matrix)
    order = np.argsort(-values, kind="stable")[:components]
    # Directions in which the vectors don't differ can't be scaled to unit variance.
    order = order[values[order] > len(sums) * np.finfo(float).eps * max(values.max(), 0)]
    return Whitening(count, sums, directions[:, order] / np.sqrt(values[order]), values[order] / max(np.trace(matrix), np.finfo(float).tiny))


def _centred(block: np.ndarray, fitted: Whitening) -> np.ndarray:
    """The vectors without the mean. The whole part goes first, so that no digits are lost."""
    middle = [s // fitted.count for s in fitted.sums]
    fraction = [(s - fitted.count * m) / fitted.count for s, m in zip(fitted.sums, middle)]
    return (block - np.array(middle, np.int64)).astype(np.float64) - np.array(fraction)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    size = fitted.projection.shape[1]

    def partial(batches):
        total = np.zeros((size + 1, size))
        for batch in batches:
            white = _centred(_matrix(batch.column(0)), fitted) @ fitted.projection
            total += np.vstack((white.T @ white, white.sum(axis=0)))
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["entry", "total"])

    rows = vectors.select("x").mapInArrow(partial, "entry int, total double").groupBy("entry").agg(F.sum("total").alias("total")).orderBy("entry").collect()
    total = np.array([row["total"] for row in rows]).reshape(size + 1, size) / fitted.count
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(size)).max())


def whitened(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """The leading whitened components of every row of ``embeddings``.

    The fit covers each distinct vector of whole components once, so copies carry
    no weight. Returns, per row and component (numbered from 1 by falling share),
    ``n`` distinct vectors, ``deviation`` (the sum of ``(n * x - S) ** 2`` over the
    dimensions, exact), ``whitened``, the ``explained`` share of the variance and the fit's
    ``identity_error``. Vectors that are null or empty or hold null or
    non-finite components (or any that is no 64-bit number after scaling) are left
    out, and so are those of another width than most. Directions without variance give no component: if all vectors are
    equal, or there are none, the result is empty. Repeated rows are all returned,
    null ids stay null, other columns are ignored.
    """
    vectors = staged(whole_vectors(embeddings), "whole-vectors")
    widths = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return embeddings.sparkSession.createDataFrame([], RESULT)
    vectors = vectors.where(F.size("x") == widths["width"])
    distinct = staged(vectors.select("x").distinct(), "distinct-vectors")
    fitted = fit(distinct, components)
    if not fitted.projection.shape[1]:
        return embeddings.sparkSession.createDataFrame([], RESULT)
    error = identity_error(distinct, fitted)

    def project(batches):
        numbers = np.arange(1, fitted.projection.shape[1] + 1, dtype=np.int32)
        for batch in batches:
            block = _matrix(batch.column(1))
            white = _centred(block, fitted) @ fitted.projection
            middle = np.array([s // fitted.count for s in fitted.sums], np.int64)
            rest = np.array([s - fitted.count * (s // fitted.count) for s in fitted.sums], np.int64)
            near = block - middle
            fits = not near.size or (fitted.count * (int(np.abs(near).max()) + 1)) ** 2 * near.shape[1] < 2 ** 63
            deviation = ((near if fits else near.astype(object)) * fitted.count - rest) ** 2
            deviation = pa.array(deviation.sum(axis=1) if fits else [int(v) for v in deviation.sum(axis=1)], pa.int64() if fits else pa.decimal128(38))
            rows = pa.array(np.repeat(np.arange(len(block)), len(numbers)))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0).take(rows), "component": np.tile(numbers, len(block)), "n": np.full(len(rows), fitted.count),
                "deviation": deviation.cast(pa.decimal128(38)).take(rows), "whitened": white.ravel(),
                "explained": np.tile(fitted.explained, len(block)), "identity_error": np.full(len(rows), error)})

    return vectors.mapInArrow(project, RESULT)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen whitened components of every stored embedding."""
    return whitened(read(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
