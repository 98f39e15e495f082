"""Whitening of vectors by slicing the spectrum of their covariance.

The covariance is summed exactly in integers. The number of negative pivots in
the LDL' factorisation of a shifted symmetric matrix is the number of its
eigenvalues below the shift. Such counts isolate each of the leading
eigenvalues, Rayleigh quotient iteration then finds the eigenvector with cubic
convergence, and two more counts certify that it has the right number. For the
counts, the covariance is first brought to tridiagonal form, where a
factorisation is short and stable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import map_batches, prepare_python, read_table, to_arrow

COMPONENTS = 32
# An entry's whole number is ``floor(SCALE * entry)``. An offset that all share changes no result here, so none is added.
SCALE = 64
# Entries beyond this are left out, so that sums of whole numbers stay exact.
LARGEST_ENTRY = float(1 << 30)
LARGEST_LONG = 9.2e18
# An eigenvalue counts as zero below this share of the largest.
NO_VARIANCE = 1e-12
EPSILON = np.finfo(float).eps


@dataclass
class Spectrum:
    """The leading eigenpairs of a covariance: unit ``vectors`` in columns, ``values`` falling, and the trace."""

    values: np.ndarray
    vectors: np.ndarray
    trace: float


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.astype(float)
    for k in range(len(a) - 2):
        below = a[k + 1 :, k]
        length = np.linalg.norm(below)
        if length == 0:
            continue
        mirror = below.copy()
        mirror[0] += np.copysign(length, mirror[0])
        mirror /= np.linalg.norm(mirror)
        rest = a[k + 1 :, k + 1 :]
        moved = rest @ mirror
        moved -= (mirror @ moved) * mirror
        rest -= 2 * (np.outer(mirror, moved) + np.outer(moved, mirror))
        a[k + 1 :, k] = 0
        a[k + 1, k] = length
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def count_above(diagonal: np.ndarray, squares: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each shift, how many eigenvalues are greater: the positive pivots of the shifted matrix's LDL'."""
    tiny = EPSILON**2 * max(np.abs(diagonal).max(), np.sqrt(squares.max(initial=0)), np.finfo(float).tiny / EPSILON**2)
    pivot = diagonal[0] - shifts
    above = (pivot > 0).astype(int)
    for entry, square in zip(diagonal[1:], squares, strict=True):
        pivot = entry - shifts - square / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def leading_spectrum(matrix: np.ndarray, count: int = COMPONENTS) -> Spectrum:
    """The ``count`` largest eigenvalues of a covariance that aren't zero, with their eigenvectors."""
    size = len(matrix)
    diagonal, squares = tridiagonal(matrix)
    bound = np.abs(matrix).sum(axis=1).max()
    count = min(count, int(count_above(diagonal, squares, np.array([NO_VARIANCE * bound]))[0]))
    number = np.arange(count)
    low, high = np.zeros(count), np.full(count, bound * (1 + 4 * EPSILON))
    values, vectors = np.zeros(count), np.zeros((size, count))
    slack = 8 * size * EPSILON * bound
    pending = number
    while len(pending):
        # Halve the intervals until neighbours are apart, or as close as doubles can tell.
        for _ in range(12):
            middle = (low + high) / 2
            inside = count_above(diagonal, squares, middle) > number
            low, high = np.where(inside, middle, low), np.where(inside, high, middle)
        for j in pending:
            values[j], vectors[:, j] = rayleigh(matrix, (low[j] + high[j]) / 2, vectors[:, :j])
        above = count_above(diagonal, squares, values - slack)
        certified = (above > number) & (count_above(diagonal, squares, values + slack) <= number)
        narrow = high - low <= slack
        wrong = number[~certified & ~narrow]
        pending = number[wrong[0] :] if len(wrong) else wrong
    return Spectrum(values, vectors, float(np.trace(matrix)))


def rayleigh(matrix: np.ndarray, shift: float, known: np.ndarray) -> tuple[float, np.ndarray]:
    """Eigenvalue and unit eigenvector near ``shift``, orthogonal to the ``known`` ones."""
    size = len(matrix)

    def apart(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - known @ (known.T @ vector)
        return vector / np.linalg.norm(vector)

    vector = apart(np.random.default_rng(known.shape[1]).standard_normal(size))
    scale = np.abs(matrix).sum(axis=1).max()
    for step in range(12):
        try:
            solved = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:
            solved = np.linalg.solve(matrix - (shift + 4 * EPSILON * scale) * np.eye(size), vector)
        vector = apart(solved)
        product = matrix @ vector
        quotient = float(vector @ product)
        if step and np.linalg.norm(product - quotient * vector) <= 4 * EPSILON * scale:
            break
        # The first steps stay at the isolated place, so the iteration can't leave it.
        shift = quotient if step else shift
    return quotient, vector


def whole_numbers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The usable rows of a batch, as places and as vectors of whole numbers."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = values.reshape(batch.num_rows, -1)
    places = np.flatnonzero((np.abs(values) < LARGEST_ENTRY).all(axis=1))  # a null entry is a NaN here
    return places, np.floor(SCALE * values[places])


def added_up(vectors: DataFrame, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the matrix that ``terms`` gives for some of them; its size must not depend on the data."""
    schema = "part int, entries array<double>"
    prepare_python(vectors.sparkSession)
    arrow = to_arrow(vectors.sparkSession, schema)

    def rows(parts: Iterable[int], entries: Iterable[np.ndarray]) -> tuple[list, pa.Schema]:
        return [pa.array(parts, arrow.field(0).type), pa.array(list(entries), arrow.field(1).type)], arrow

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((terms(whole_numbers(batch)[1]) for batch in batches if batch.num_rows), 0)
        if isinstance(total, np.ndarray):
            arrays, names = rows(range(len(total)), total)
            yield pa.RecordBatch.from_arrays(arrays, schema=names)

    def merged(key: tuple, group: pa.Table) -> pa.Table:
        entries = group.column("entries").combine_chunks()
        total = entries.flatten().to_numpy().reshape(group.num_rows, -1).sum(axis=0)
        arrays, names = rows([key[0].as_py()], [total])
        return pa.Table.from_arrays(arrays, schema=names)

    found = vectors.mapInArrow(partial, schema).groupBy("part").applyInArrow(merged, schema).orderBy("part").collect()
    return np.array([row.entries for row in found])


def whitened(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """The vectors (``vec_id, embedding``) along the leading components of their covariance, each scaled to variance 1.

    Entries take part as whole numbers, ``floor(64 * entry) + 1000000``. Returns
    one row per vector and component: ``vec_id, component, n, deviation,
    whitened, explained, identity_error``. ``n`` is the number of vectors,
    ``deviation`` the exact sum of ``(n * x - sum of x) ** 2`` over the
    dimensions (null if 64 bits can't hold it), ``explained`` the component's
    share of all variance and ``identity_error`` the largest difference between
    the covariance of the result and the identity.

    Vectors that are null or empty, or hold an entry that is null, not finite or
    beyond ``LARGEST_ENTRY``, are left out; so are those that don't have the most
    frequent length (of several, the longest). Repeated rows count each time, and
    rows without an id take part. Directions without variance are no components:
    equal vectors, a single vector or an empty table give no rows.
    """
    sizes = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("dims")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("dims")).first()
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    nothing = vectors.sparkSession.createDataFrame([], result)
    if usual is None:
        return nothing
    fitted = vectors.where(F.size("embedding") == usual.dims).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")
    )
    sums = added_up(fitted, lambda x: np.append(len(x), x.sum(axis=0))[None, :])
    n, total = int(sums[0, 0]), sums[0, 1:].astype(np.int64)
    if not n:
        return nothing
    middle = np.rint(total / n)
    off = (total - n * middle.astype(np.int64)) / n  # what rounding the means left, at most a half
    products = added_up(fitted, lambda x: (x - middle).T @ (x - middle))
    spectrum = leading_spectrum(products / n - np.outer(off, off), count)
    if not len(spectrum.values):
        return nothing
    directions = spectrum.vectors / np.sqrt(spectrum.values)

    def projected(x: np.ndarray) -> np.ndarray:
        return (x - middle - off) @ directions

    def moments(x: np.ndarray) -> np.ndarray:
        z = np.column_stack([np.ones(len(x)), projected(x)])
        return z.T @ z

    means = added_up(fitted, moments) / n
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    error = float(np.abs(covariance - np.eye(len(covariance))).max())
    explained = spectrum.values / spectrum.trace

    def rows(batch: pa.RecordBatch) -> dict[str, object]:
        places, x = whole_numbers(batch)
        width, gaps = len(explained), n * x.astype(np.int64) - total
        fits = np.einsum("ij,ij->i", gaps.astype(float), gaps.astype(float)) < LARGEST_LONG
        deviation = pa.array(np.einsum("ij,ij->i", gaps, gaps), mask=~fits)
        each = pa.array(np.repeat(np.arange(len(x)), width))
        return {
            "vec_id": batch.column("vec_id").take(pa.array(places)).take(each),
            "component": np.tile(np.arange(1, width + 1), len(x)),
            "n": np.full(width * len(x), n),
            "deviation": deviation.take(each),
            "whitened": projected(x).ravel(),
            "explained": np.tile(explained, len(x)),
            "identity_error": np.full(width * len(x), error),
        }

    return map_batches(fitted, rows, result)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ``embeddings`` table along its 32 leading components."""
    return whitened(read_table(spark, root, "embeddings"))
