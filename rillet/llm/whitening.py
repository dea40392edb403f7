"""Whitening of embeddings: decorrelated components of unit variance, largest variance first.

Vectors are first put on a fixed grid of whole numbers, so that equal vectors are found
exactly and sums are exact.  Mean and covariance count every different vector once, so
copies do not bend the components.

The covariance is taken apart by spectral divide and conquer.  The polar factor of the
covariance less a shift has eigenvalue 1 where the covariance is above the shift and -1
below it, which gives the projector on the upper invariant subspace.  The covariance,
written in bases of both subspaces, falls into two smaller blocks, which are split in the
same way.  Polar factors come from the QR-based, dynamically weighted Halley iteration
(QDWH).  The matrices have one row per dimension, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.common import stored
from rillet.tables import table_path

STEPS, ORIGIN = 64, 1_000_000
# Entries of this size or more have no exact place on the grid and count as not finite.
LARGEST = 2.0 ** 40
COMPONENTS = 16
EPS = np.finfo(np.float64).eps
OUTPUT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


# ------------------------------------------------ eigenvectors of one matrix ---

def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric, regular matrix, by QDWH iterations."""
    size = len(a)
    x = a / np.linalg.norm(a)
    least = min(1.0, 1 / np.linalg.norm(np.linalg.inv(x)))   # no singular value is smaller
    for _ in range(40):
        square = least * least
        g = (4 * (1 - square) / square ** 2) ** (1 / 3)
        root = np.sqrt(1 + g)
        h = root + np.sqrt(max(0.0, 8 - 4 * g + 8 * (2 - square) / (square * root))) / 2
        b = (h - 1) ** 2 / 4
        c = h + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))[0]
        new = b / c * x + (h - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        moved, x = np.linalg.norm(new - x), (new + new.T) / 2
        least = min(1.0, least * (h + b * square) / (1 + c * square))
        if moved < EPS ** (1 / 3) and 1 - least < 10 * EPS:
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """A basis of the upper, then of the lower invariant subspace, and the size of the upper one.

    None if all eigenvalues are equal to rounding.
    """
    size, scale = len(a), np.linalg.norm(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size))
    if spread <= 4 * EPS * size * scale:
        return None
    # The mean always parts the eigenvalues; the median of the diagonal often parts them evenly.
    nudges = spread / size * np.array([0, 1e-3, -1e-3, 1e-2, -1e-2, 0.1, -0.1])
    random = np.random.default_rng(size).standard_normal((size, size))
    for shift in [np.median(np.diag(a)), *(mean + nudges)]:
        try:
            sign = polar_factor(a - shift * np.eye(size))
        except np.linalg.LinAlgError:       # the shift is an eigenvalue
            continue
        upper = round((np.trace(sign) + size) / 2)
        if not 0 < upper < size:
            continue
        basis = random
        for _ in range(3):
            above = (sign @ basis + basis) / 2
            basis = np.linalg.qr(np.hstack([above[:, :upper], (basis - above)[:, upper:]]))[0]
        if np.linalg.norm(basis[:, upper:].T @ a @ basis[:, :upper]) <= 100 * EPS * size * scale:
            return basis, upper
    return None


def leading_eigenvectors(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    halves = _halves(a) if len(a) > 1 else None
    if halves is None:
        order = np.argsort(-np.diag(a), kind="stable")[:count]
        return np.diag(a)[order], np.eye(len(a))[:, order]
    basis, upper = halves
    block = basis.T @ a @ basis
    block = (block + block.T) / 2
    values, vectors = leading_eigenvectors(block[:upper, :upper], count)
    vectors = basis[:, :upper] @ vectors
    if upper < count:
        rest, others = leading_eigenvectors(block[upper:, upper:], count - upper)
        values, vectors = np.concatenate([values, rest]), np.hstack([vectors, basis[:, upper:] @ others])
    return values, vectors


# -------------------------------------------------------- sums over all rows ---

def grid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``x``: the vector's places on the grid as little-endian 64-bit integers.

    Rows go whose vector is null, empty, or holds an entry that is null, not finite or too large.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch["vector"]), 0).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes[sizes > 0]):
                part = batch.filter(pa.array(sizes == size))
                entries = part["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
                usable = (np.abs(entries) < LARGEST).all(axis=1)
                x = np.floor(STEPS * entries[usable]).astype("<i8") + ORIGIN
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"].filter(pa.array(usable)), pa.array([row.tobytes() for row in x], pa.binary())],
                    ["vec_id", "x"])

    return df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")).mapInArrow(
        run, "vec_id long, x binary")


def _matrix(column: pa.Array) -> np.ndarray:
    """Grid vectors of one length as rows."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(len(column), -1)


@dataclass(frozen=True)
class Centre:
    """``n`` vectors and the exact sum of each dimension, as ``n * whole + rest``."""

    n: int
    whole: np.ndarray
    rest: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> pa.Array:
        """The exact sum of ``(n * x - sum)`` squared; null where 64 bits can't hold it."""
        about = (np.square(self.centred(x) * self.n)).sum(axis=1)
        exact = np.square(self.n * (x - self.whole) - self.rest).sum(axis=1)
        return pa.array(exact, pa.int64(), mask=about > 9.2e18)


def find_centre(fit: DataFrame) -> Centre | None:
    """The centre of all vectors of the most frequent length (the longest of those); None without vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            sizes = pc.binary_length(batch["x"]).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                x = _matrix(batch["x"].filter(pa.array(sizes == size)))
                n, total = sums.get(size, (0, 0))
                sums[size] = n + len(x), total + x.sum(axis=0)
        for n, total in sums.values():
            yield pa.RecordBatch.from_pydict({"size": pa.array([len(total)] * len(total), pa.int32()),
                                              "place": pa.array(range(len(total)), pa.int32()),
                                              "n": pa.array([n] * len(total), pa.int64()), "total": pa.array(total)})

    rows = fit.mapInArrow(run, "size int, place int, n long, total long").groupBy("size", "place").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    best = rows.where("place = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if best is None:
        return None
    # One row per dimension.
    totals = [int(r["total"]) for r in rows.where(F.col("size") == best["size"]).orderBy("place").collect()]
    n = int(best["n"])
    return Centre(n, np.array([t // n for t in totals], np.int64), np.array([t % n for t in totals], np.int64))


def covariance(fit: DataFrame, centre: Centre, change: Callable[[np.ndarray], np.ndarray] = np.asarray) -> np.ndarray:
    """Covariance of the centred vectors after ``change``; each task sends one number per pair of dimensions."""
    length = 8 * len(centre.whole)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = change(centre.centred(_matrix(batch["x"])))
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_pydict({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()),
                                              "v": pa.array(total[i, j])})

    sums = fit.where(F.octet_length("x") == length).mapInArrow(run, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    entries = sums.toPandas()
    out = np.zeros((entries["i"].max() + 1,) * 2)
    out[entries["i"], entries["j"]] = out[entries["j"], entries["i"]] = entries["v"] / centre.n
    return out


# ------------------------------------------------------------------ operator ---

def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every usable vector, one row per vector and component.

    ``component`` counts from 1 by falling variance; ``whitened`` is the value, with mean 0
    and variance 1 over the different vectors; ``explained`` is the component's share of all
    variance.  ``n`` is the number of different vectors, ``deviation`` the exact sum over all
    dimensions of ``(n * x - sum of x)`` squared (null beyond 64 bits), and ``identity_error``
    the largest departure of the whitened vectors' covariance from the identity.

    Vectors that are null, empty, or hold null or non-finite entries are left out, and so
    are vectors of another length than most.  Repeated rows and null ids stay.  Components
    without variance are left out, so a table with fewer than two different vectors gives no rows.
    """
    spark = df.sparkSession
    vectors = grid_vectors(df, id_col, vector_col)
    fit = stored(vectors.select("x").distinct(), "whitening_fit")
    centre = find_centre(fit)
    if centre is None:
        return spark.createDataFrame([], OUTPUT)
    spread = covariance(fit, centre)
    values, directions = leading_eigenvectors(spread, components)
    real = values > len(spread) * EPS * np.trace(spread)
    if not real.any():
        return spark.createDataFrame([], OUTPUT)
    explained = values[real] / np.trace(spread)
    scaled = directions[:, real] / np.sqrt(values[real])   # one column per component
    found = covariance(fit, centre, lambda rows: rows @ scaled)
    error, count = float(np.abs(found - np.eye(len(found))).max()), len(found)
    sent = spark.sparkContext.broadcast((centre, scaled, explained))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, scaled, explained = sent.value
        for batch in batches:
            if not batch.num_rows:
                continue
            x, rows = _matrix(batch["x"]), batch.num_rows
            of = pa.array(np.repeat(np.arange(rows), count))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(of), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * count, centre.n)), centre.deviation(x).take(of),
                 pa.array((centre.centred(x) @ scaled).ravel()), pa.array(np.tile(explained, rows)),
                 pa.array(np.full(rows * count, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.where(F.octet_length("x") == 8 * len(centre.whole)).mapInArrow(run, OUTPUT)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    return whiten(spark.read.parquet(table_path(base_dir, "embeddings")))
