"""Whitening of embeddings with components from a spectral divide and conquer.

Vectors are put on a grid (``floor(scale * entry)``, whole numbers), so that equal vectors can be told and counted
exactly.  Means and covariance are taken over the different vectors, in two passes of partial sums; only sums of
the size of one vector and of the covariance reach the driver.  There, the covariance is divided by its spectrum:
the polar factor of the matrix less a shift, found by QR-based dynamically weighted Halley steps, has the
eigenvalues +1 and -1; it splits the space into two invariant subspaces, and each one is divided again until
single components are left.  Their matrix is broadcast and every vector is projected on it.

Defined results: vectors that are null or hold null or non-finite entries are left out.  So are those
whose number of entries differs from the longest of the others, as they can't be compared.  Components without variance
have null values (all have it if there is one different vector).  Sums of deviations beyond a 64-bit number are null.
Repeated rows are whitened each, but count once in the fit.  An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.session import new_work_folder

#: Steps of the entries' grid per unit.
SCALE = 256
_EPSILON = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: equal eigenvectors, with eigenvalues +1 and -1.

    Each step maps singular values towards 1 by a rational function whose weights follow from ``low``, a bound of the smallest
    one; six steps are enough for any matrix that isn't singular in double precision.
    """
    n = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = max(np.linalg.norm(np.linalg.inv(x), 2) ** -1 * 0.9, _EPSILON) if np.linalg.cond(x) < 1 / _EPSILON else _EPSILON
    for _ in range(12):
        d = np.cbrt(4 * max(1 - low**2, 0) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        following = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        following = (following + following.T) / 2
        low = min(low * (a + b * low**2) / (1 + c * low**2), 1.0)
        done = np.linalg.norm(following - x) <= np.cbrt(_EPSILON) and 1 - low < 10 * _EPSILON
        x = following
        if done:
            break
    return x


def _halves(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces, that of the larger eigenvalues first; None if all are equal."""
    n, size = len(matrix), np.linalg.norm(matrix)
    middle = np.trace(matrix) / n
    spread = np.linalg.norm(matrix - middle * np.eye(n))
    if spread <= 4 * n * _EPSILON * size:
        return None
    best = None
    # The mean of the eigenvalues lies between them. Other shifts serve if it meets one of them.
    for shift in (np.median(np.diag(matrix)), middle, middle + 0.1 * spread / n, middle - 0.1 * spread / n):
        factor = polar_factor(matrix - shift * np.eye(n))
        rank = round((n + np.trace(factor)) / 2)
        if not 0 < rank < n:
            continue
        # Columns of the projector with the largest rest span its space; a second pass makes the basis accurate.
        projector = (np.eye(n) + factor) / 2
        rest, chosen = projector.copy(), []
        for _ in range(rank):
            k = int(np.argmax((rest**2).sum(axis=0)))
            chosen.append(k)
            direction = rest[:, k] / np.linalg.norm(rest[:, k])
            rest -= np.outer(direction, direction @ rest)
        basis, _ = np.linalg.qr(projector @ np.linalg.qr(projector[:, chosen])[0], mode="complete")
        upper, lower = basis[:, :rank], basis[:, rank:]
        error = np.linalg.norm(lower.T @ matrix @ upper)
        if best is None or error < best[0]:
            best = error, upper, lower
        if error <= 10 * n * _EPSILON * size:
            break
    return None if best is None else best[1:]


def spectral_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of a symmetric matrix."""
    done, open_ = [], [np.eye(len(covariance))]
    while open_:
        basis = open_.pop()
        inner = basis.T @ covariance @ basis
        halves = _halves((inner + inner.T) / 2) if basis.shape[1] > 1 else None
        if halves is None:
            done.append(basis)
        else:
            open_ += [basis @ half for half in halves]
    vectors, _ = np.linalg.qr(np.hstack(done)) if done else (covariance, None)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """``n`` different vectors with their ``sums``, and the components of their covariance."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        total = self.values.sum()
        return self.values / total if total > 0 else np.full(len(self.values), np.nan)

    def project(self, grid: np.ndarray, components: int) -> np.ndarray:
        """Whitened values by row and component; NaN for components without variance."""
        values = self.values[:components]
        some = values > len(self.values) * _EPSILON * self.values[:1].sum()
        scaled = self.vectors[:, :components] / np.sqrt(np.where(some, values, np.nan))
        return (grid - self.sums / self.n) @ scaled


def _matrix(column: pa.ListArray, dtype=np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def on_grid(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """All columns of the usable rows with ``grid``, the vector in whole steps of ``1 / scale``."""
    vector = F.col("embedding")
    sound = vector.isNotNull() & ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return embeddings.where(sound).withColumn("grid", F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long")))


def _summed(vectors: DataFrame, sums: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``sums(rows)`` over all rows, added up by task and then by cell."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = sums(_matrix(batch.column("grid"))).reshape(-1)
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "total"])

    cells = vectors.select("grid").mapInArrow(partial, f"cell long, total {kind}")
    found = cells.groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").toArrow()
    return found.column("total").to_numpy()


def fit_whitening(distinct: DataFrame) -> Whitening | None:
    """Components of different vectors (``grid``) of equal length; None without any."""
    counted = _summed(distinct, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(counted):
        return None
    n, sums = int(counted[-1]), counted[:-1]
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _summed(distinct, products, "double").reshape(len(sums), -1) / n
    return Whitening(n, sums, *spectral_components((covariance + covariance.T) / 2))


def identity_error(distinct: DataFrame, model: Whitening, components: int) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    covariance = _summed(distinct, lambda x: (w := model.project(x, components)).T @ w, "double") / model.n
    covariance = covariance.reshape(int(len(covariance) ** 0.5), -1)
    error = np.abs(covariance - np.eye(len(covariance)))
    return float(np.nanmax(error)) if np.isfinite(error).any() else float("nan")


def _deviations(grid: np.ndarray, model: Whitening) -> pa.Array:
    """Sum over dimensions of ``(n * x - S) ** 2``, exactly."""
    reach = model.n * int(np.abs(grid).max(initial=0)) + int(np.abs(model.sums).max(initial=0))
    if reach**2 * grid.shape[1] < 1 << 63:
        return pa.array(((model.n * grid - model.sums) ** 2).sum(axis=1))
    exact = ((model.n * grid.astype(object) - model.sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([d if d < 1 << 63 else None for d in exact], pa.int64())


def whiten_embeddings(embeddings: DataFrame, components: int | None = None, scale: int = SCALE) -> tuple[DataFrame, Whitening | None, float]:
    """``vec_id``, ``whitened`` values by component and ``deviation`` of every usable row; the model; its identity error.

    All components are kept unless a number is given.
    """
    spark = embeddings.sparkSession
    rows = on_grid(embeddings.select("vec_id", "embedding"), scale)
    longest = rows.agg(F.max(F.size("grid"))).first()[0] or 0
    rows = rows.where(F.size("grid") == longest)
    folder = new_work_folder(spark, "different-vectors")
    rows.select("grid").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    model = fit_whitening(distinct) if longest else None
    kept = min(components or longest, longest)
    shared = spark.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if model is None or not len(batch):
                continue
            grid = _matrix(batch.column("grid"))
            whitened = model.project(grid, kept)
            offsets = pa.array(np.arange(len(grid) + 1, dtype=np.int32) * kept)
            flat = pa.array(whitened.reshape(-1), from_pandas=True)  # NaN becomes null
            yield pa.record_batch([batch.column("vec_id"), pa.ListArray.from_arrays(offsets, flat), _deviations(grid, model)], ["vec_id", "whitened", "deviation"])

    out = rows.select("vec_id", "grid").mapInArrow(project, "vec_id long, whitened array<double>, deviation long")
    return out, model, identity_error(distinct, model, kept) if model else float("nan")


def embedding_components(spark: SparkSession, tables_dir: str, components: int = 4) -> DataFrame:
    """Each embedding's values on the first whitened components, one row per component."""
    whitened, model, error = whiten_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), components)
    explained = [] if model is None else model.explained[:components].tolist()
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation",
                    "whitened", F.nanvl(F.get(F.lit(explained).cast("array<double>"), "place"), F.lit(None)).alias("explained"),
                    F.nanvl(F.lit(error), F.lit(None)).alias("identity_error")))
