"""Whitening embeddings: uncorrelated leading components of unit variance.

Vectors are put on an integer grid, so that counts and sums are exact, and each distinct
vector counts once in the fit. The covariance matrix is never formed: the eigenpair solver
only asks for its products with a few vectors, and each product is one distributed pass in
which every task multiplies its own centred vectors and sends back one small block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.jacobi_davidson import leading_eigenpairs
from tripmart.llm.storage import stored

#: Steps of the integer grid in one unit of an embedding.
GRID = 256


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``vectors`` holds the components as columns, ``variances`` falls."""

    n: int
    sums: tuple[int, ...]
    trace: float
    variances: np.ndarray
    vectors: np.ndarray
    identity_error: float


def grid_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, x``: every usable vector in steps of ``1 / GRID``, rounded down.

    A vector that is null or empty, or that holds a null, NaN or infinite entry, is dropped.
    """
    whole = (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * GRID))
    return rows.filter(whole).select(F.col(key).alias("vec_id"), x.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows; all must have one length."""
    lengths = np.diff(np.asarray(column.offsets))
    if len(np.unique(lengths)) > 1:
        raise ValueError("the vectors differ in length")
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _total(fit: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all batches of vectors: added up in each task, then over tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column("x"))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": total})

    sums = fit.select("x").mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    found = sums.toArrow().sort_by("place")  # as many rows as a block has entries
    return np.asarray(found.column("value"))


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening:
    """Learn the leading components from the distinct vectors of a column ``x``.

    Components without variance are left out, so there may be fewer than asked for, or none.
    """
    fit = stored(vectors.select("x").distinct(), "vectors").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = _total(fit, lambda x: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)]), "long")
        if len(found) == 0:
            return Whitening(0, (), 0.0, np.zeros(0), np.zeros((0, 0)), 0.0)
        n, size = int(found[0]), len(found) // 2
        sums, squares = found[1 : size + 1], found[size + 1 :]
        mean = sums / n
        trace = sum(n * int(q) - int(s) ** 2 for q, s in zip(squares, sums, strict=True)) / n**2

        def product(block: np.ndarray) -> np.ndarray:
            def part(x: np.ndarray) -> np.ndarray:
                centred = x - mean
                return centred.T @ (centred @ block)

            return _total(fit, part, "double").reshape(block.shape) / n

        variances, directions = leading_eigenpairs(product, size, components)
        real = variances > 1e-12 * trace
        variances, directions = variances[real], directions[:, real]
        scaled = directions / np.sqrt(variances)
        error = np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max() if len(variances) else 0.0
    finally:
        fit.unpersist()
    return Whitening(n, tuple(map(int, sums)), trace, variances, directions, float(error))


def _deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """For each vector the exact sum of ``(n * x - sums) ** 2``; null if it takes more than 64 bits."""
    sums = np.array(model.sums, dtype=object)
    most = (model.n * float(np.abs(x).max(initial=0)) + float(max(map(abs, model.sums)))) ** 2 * x.shape[1]
    if most < 2**62:
        return pa.array(((model.n * x - sums.astype(np.int64)) ** 2).sum(axis=1))
    exact = ((model.n * x.astype(object) - sums) ** 2).sum(axis=1)
    return pa.array([value if value < 2**63 else None for value in exact], pa.int64())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, component, deviation, whitened``: a row for each vector and component, numbered from 1."""
    scaled = model.vectors / np.sqrt(model.variances)
    mean, count = np.array(model.sums) / max(model.n, 1), len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and count:
                x = _matrix(batch.column("x"))
                row = np.repeat(np.arange(len(x)), count)
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": batch.column("vec_id").take(pa.array(row)),
                        "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                        "deviation": _deviations(x, model).take(pa.array(row)),
                        "whitened": ((x - mean) @ scaled).ravel(),
                    }
                )

    key = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(project, f"vec_id {key}, component int, deviation long, whitened double")


def whitened_embeddings(rows: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every usable vector.

    ``n`` is the number of distinct vectors, ``explained`` the component's share of their variance,
    and ``identity_error`` how far their whitened covariance is from the identity at most.
    Unusable vectors (see ``grid_vectors``) have no rows; rows without a key or with a repeated one
    each keep their own. A table without two different usable vectors gives no rows. Other columns are
    ignored, whatever their names; vectors of different lengths are an error.
    """
    vectors = grid_vectors(rows, key, vector)
    model = fit_whitening(vectors, components)
    shares = F.array(*map(F.lit, (model.variances / (model.trace or 1.0)).tolist())).cast("array<double>")
    return whiten(vectors, model).select(
        "vec_id",
        "component",
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
