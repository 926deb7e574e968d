"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

The components are the right singular vectors of the centred rows X, found by
Golub-Kahan-Lanczos bidiagonalisation.  Each step is one pass over the rows
that forms u = Xv and Xᵀu block by block, so neither X nor any u is ever in one
place.  A left vector is kept as the coefficients q with u = Xq, which is as
short as a row; the driver orthogonalises both sides against all earlier
vectors and takes the small bidiagonal matrix apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import saved

# Entries become whole numbers, in steps of 1/SCALE, so that sums over any number of rows are exact.
SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8
# Rows are multiplied in blocks of about this many bytes.
BLOCK_BYTES = 4 << 20
# The bidiagonalisation runs to the full dimension up to here; beyond, it may end once the components stand still.
FULL_STEPS = 256
TOLERANCE = 1e-13

BLOCKS = "ids array<long>, dims int, entries binary"
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def integer_blocks(embeddings: DataFrame) -> DataFrame:
    """The usable vectors as blocks of whole numbers ``floor(SCALE * c) + SHIFT``.

    Vectors that are null, empty, or hold a null or non-finite entry are left out.
    """
    entries = F.col("embedding").cast("array<double>")
    usable = embeddings.select(F.col("vec_id").cast("long"), entries.alias("entries")).where(
        (F.size("entries") > 0) & F.forall("entries", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = batch.column("entries").offsets.to_numpy()
            values = np.floor(batch.column("entries").values.to_numpy() * SCALE) + SHIFT
            values = np.clip(values, -2.0 ** 62, 2.0 ** 62).astype(np.int64)
            sizes = np.diff(bounds)
            start = 0
            while start < len(sizes):  # a block ends where the dimension changes or it is full
                most = max(1, BLOCK_BYTES // (8 * int(sizes[start])))
                other = np.flatnonzero(sizes[start:start + most] != sizes[start])
                end = start + (int(other[0]) if len(other) else min(most, len(sizes) - start))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("vec_id").slice(start, end - start).to_pylist()], pa.list_(pa.int64())),
                     pa.array([sizes[start]], pa.int32()),
                     pa.array([values[bounds[start] - bounds[0]:bounds[end] - bounds[0]].tobytes()])],
                    names=["ids", "dims", "entries"])
                start = end

    return usable.mapInArrow(pack, BLOCKS)


def _summed(blocks: DataFrame, dims: int, width: int, part: Callable[[np.ndarray], np.ndarray],
            kind: str = "double") -> np.ndarray:
    """The sum of ``part(rows)``, an array of ``width`` numbers, over all blocks of rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64 if kind == "long" else np.float64)
        for batch in batches:
            for entries in batch.column("entries"):
                total += part(np.frombuffer(entries.as_buffer(), np.int64).reshape(-1, dims))
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["part"])

    parts = blocks.select("entries").mapInArrow(add, f"part array<{kind}>")
    sums = parts.agg(*[F.sum(F.get("part", F.lit(i))) for i in range(width)]).first()
    return np.array([x or 0 for x in sums], np.int64 if kind == "long" else np.float64)


def _orthogonal(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    for _ in range(2):  # the second time removes what rounding left
        vector = vector - others.T @ (others @ vector)
    return vector


def right_singular_vectors(multiply: Callable[[np.ndarray], np.ndarray], dims: int,
                           count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest singular values of X and their right singular vectors (as rows).

    ``multiply(q)`` gives Xᵀu for u = Xq, followed by the squared length of u.
    """
    random = np.random.default_rng(17)
    right, left, images = np.zeros((0, dims)), np.zeros((0, dims)), np.zeros((0, dims))
    diagonal, above = [], []
    v, beta = random.standard_normal(dims), 0.0
    v /= np.linalg.norm(v)
    scale = 0.0
    while True:
        right = np.vstack([right, v])
        q = v - beta * left[-1] if len(left) else v
        product = multiply(q)
        image, square = product[:dims], product[dims]
        for _ in range(2):
            shared = left @ image  # inner products of u with all earlier left vectors
            q, image, square = q - shared @ left, image - shared @ images, square - shared @ shared
        alpha = float(np.sqrt(max(square, 0.0)))
        scale = max(scale, alpha)
        if alpha <= 1e-12 * scale:  # X maps v onto earlier left vectors alone, or onto nothing
            alpha, q, image = 0.0, np.zeros(dims), np.zeros(dims)
        else:
            q, image = q / alpha, image / alpha
        left, images = np.vstack([left, q]), np.vstack([images, image])
        diagonal.append(alpha)
        steps = len(diagonal)
        rest = _orthogonal(image - alpha * v, right)
        beta = float(np.linalg.norm(rest))
        bidiagonal = np.diag(diagonal) + np.diag(above, 1)
        if steps == dims or (steps >= max(FULL_STEPS, 2 * count) and steps % 8 == 0):
            outer, values, inner = np.linalg.svd(bidiagonal)
            if steps == dims or (beta * np.abs(outer[-1, :count]) <= TOLERANCE * values[0]).all():
                return values[:count], inner[:count] @ right
        if beta <= 1e-12 * scale:  # what was reached is closed; go on in a new direction
            beta, rest = 0.0, _orthogonal(random.standard_normal(dims), right)
        v = rest / np.linalg.norm(rest)
        above.append(beta)


@dataclass
class Whitening:
    """Components fitted to ``n`` integer vectors with the per-dimension ``sums``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray  # unit vectors, one a row
    variances: np.ndarray
    explained: np.ndarray  # share of the whole variance
    identity_error: float  # largest difference between the covariance of whitened rows and the identity

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened coordinates; NaN for components without variance."""
        deviations = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return (rows - self.sums / self.n) @ (self.axes / deviations[:, None]).T


def fit(blocks: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all vectors of the most common dimension; None without vectors."""
    common = blocks.groupBy("dims").agg(F.sum(F.size("ids")).alias("n")).orderBy(F.desc("n"), F.desc("dims")).first()
    if common is None:
        return None
    dims, n = common
    blocks = blocks.where(F.col("dims") == dims)
    count = min(components, dims)
    sums = _summed(blocks, dims, dims, lambda rows: rows.sum(0), "long")
    mean = sums / n

    def products(q: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            u = centred @ q
            return np.append(u @ centred, u @ u)
        return _summed(blocks, dims, dims + 1, part)

    values, axes = right_singular_vectors(products, dims, count)
    variances = np.where(values > 1e-10 * max(values[0], 1e-300), values ** 2 / n, 0.0)
    trace = _summed(blocks, dims, 1, lambda rows: np.square(rows - mean).sum(keepdims=True).reshape(1))[0] / n
    found = Whitening(n, sums, axes, variances, variances / trace if trace else variances, 0.0)

    def moments(rows: np.ndarray) -> np.ndarray:
        white = np.nan_to_num(found.project(rows))
        return np.append(white.sum(0), white.T @ white)

    sums_of = _summed(blocks, dims, count * (count + 1), moments) / n
    covariance = sums_of[count:].reshape(count, count) - np.outer(sums_of[:count], sums_of[:count])
    varied = variances > 0
    found.identity_error = float(np.abs(covariance - np.eye(count))[np.ix_(varied, varied)].max(initial=0.0))
    return found


def whiten(blocks: DataFrame, fitted: Whitening) -> DataFrame:
    """One row per vector of the fitted dimension and component, with the columns of ``WHITENED``.

    ``deviation`` is the exact sum over dimensions of ``(n * x - S)^2``, null
    where that exceeds a long; ``whitened`` is null for a component without variance.
    """
    count, dims = len(fitted.axes), len(fitted.sums)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, entries in zip(batch.column("ids"), batch.column("entries")):
                rows = np.frombuffer(entries.as_buffer(), np.int64).reshape(-1, dims)
                # Whole numbers wrap around at 2^64, so the sum is exact wherever it fits.
                with np.errstate(over="ignore"):
                    away = fitted.n * rows - fitted.sums
                    deviation = np.square(away).sum(1)
                size = np.square(fitted.n * rows.astype(float) - fitted.sums).sum(1)
                white = fitted.project(rows).ravel()
                each = lambda values: np.repeat(values, count)
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(pa.array(each(np.arange(len(rows))))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(white), fitted.n)),
                    pa.array(each(deviation), mask=each(size >= 2.0 ** 63)),
                    pa.array(white, mask=np.isnan(white)),
                    pa.array(np.tile(fitted.explained, len(rows))),
                    pa.array(np.full(len(white), fitted.identity_error))],
                    names=[c.split()[0] for c in WHITENED.split(", ")])

    return blocks.where(F.col("dims") == dims).select("ids", "entries").mapInArrow(rows_of, WHITENED)


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every usable vector of ``embeddings`` (``vec_id``, ``embedding``).

    Vectors of another dimension than the most common one can't be compared and
    are left out.  Repeated rows count as often as they stand, a null
    ``vec_id`` stays, other columns are ignored, and an empty table gives none.
    """
    blocks = saved(integer_blocks(embeddings), "whitening")
    fitted = fit(blocks, components)
    if fitted is None:
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    return whiten(blocks, fitted)
