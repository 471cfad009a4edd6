"""Whitens embeddings along the principal components of an exact covariance.

Components are taken as fixed-point integers, ``floor(64 * c)``.  Their scatter matrix, n times
the sum of products less the products of sums, is then a matrix of integers that tasks sum up
without any rounding; only one number for each pair of dimensions reaches the driver.

1. The characteristic polynomial of the scatter is computed modulo many primes, by reduction
   to Hessenberg form, and put together by Chinese remaindering.  It is exact.
2. All its roots are real, so the sign changes of its coefficients, shifted to a point, count
   the roots beyond that point.  Halving intervals isolates every root to ``BITS`` bits,
   repeated roots included.
3. Inverse iteration in the null space of scatter less root gives each component.

Defined results: vectors that are null, empty, hold null or non-finite entries or have another
length than most take no part; directions in which no vector differs have no component, so that
equal vectors alone give none; repeated rows all count; values too large for a long raise an
error; only the named columns are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 64
COMPONENTS = 32
BITS = 192
DIGITS = 100
_LIMB = 20


# The characteristic polynomial

def _primes(count: int) -> np.ndarray:
    """The largest primes under 2^31, whose products fit 64 bits."""
    sieve = np.ones(1 << 16, dtype=bool)
    for i in range(2, 256):
        sieve[i * i::i] = False
    divisors, found, top = np.flatnonzero(sieve)[2:], np.zeros(0, dtype=np.int64), 1 << 31
    while len(found) < count:
        odd = np.arange(top - 1, top - 2_000, -2)
        found = np.concatenate([found, [p for p in odd.tolist() if (p % divisors).all()]])
        top -= 2_000
    return found[:count]


def _inverses(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    return np.array([pow(int(v), -1, int(p)) for v, p in zip(values, primes)])


def _polynomials_mod(matrix: list[list[int]], primes: np.ndarray) -> np.ndarray:
    """Coefficients of det(x - matrix), constant first, modulo each of the primes."""
    h = np.array([[[value % p for value in row] for row in matrix] for p in primes.tolist()], dtype=np.int64)
    size, p, each = len(matrix), primes[:, None], np.arange(len(primes))
    for k in range(size - 2):
        pivot = k + 1 + (h[:, k + 1:, k] != 0).argmax(axis=1)
        for axis in (1, 2):  # swap rows k + 1 and pivot, then the columns
            view = h if axis == 1 else h.transpose(0, 2, 1)
            view[each, k + 1], view[each, pivot] = view[each, pivot], view[each, k + 1].copy()
        head = h[:, k + 1, k]
        factors = h[:, k + 2:, k] * _inverses(np.where(head == 0, 1, head), primes)[:, None] % p
        for i in range(k + 2, size):
            factor = factors[:, i - k - 2, None]
            h[:, i] = (h[:, i] - factor * h[:, k + 1]) % p
            h[:, :, k + 1] = (h[:, :, k + 1] + factor * h[:, :, i]) % p
    leading = np.zeros((size + 1, len(primes), size + 1), dtype=np.int64)  # of the first 0, 1, ... rows
    leading[0, :, 0] = 1
    for k in range(size):
        leading[k + 1, :, 1:] = leading[k, :, :-1]
        below = np.ones_like(primes)
        for i in range(k, -1, -1):
            leading[k + 1] = (leading[k + 1] - (h[:, i, k] * below % primes)[:, None] * leading[i]) % p
            below = below * h[:, i, i - 1] % primes if i else below
    return leading[size]


def characteristic_polynomial(matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of det(x - matrix), constant first, for a matrix of integers
    without negative eigenvalues."""
    size = len(matrix)
    trace = sum(matrix[i][i] for i in range(size))
    # The coefficients are largest where all eigenvalues are equal.
    bits = size * (trace // size + 2).bit_length() + 2
    primes = _primes(bits // 30 + 1)
    coefficients, modulus = [0] * (size + 1), 1
    for p, rest in zip(primes.tolist(), _polynomials_mod(matrix, primes).tolist()):
        inverse = pow(modulus, -1, p)
        coefficients = [c + modulus * ((r - c) * inverse % p) for c, r in zip(coefficients, rest)]
        modulus *= p
    return [c - modulus if 2 * c > modulus else c for c in coefficients]


# Its roots

def _roots_beyond(polynomial: list[int], point: int) -> int:
    """How many roots are larger than ``point``, if all are real."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, i - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def real_roots(polynomial: list[int], bits: int = BITS) -> list[Decimal]:
    """All roots, largest first, of a polynomial whose roots are real and not negative.

    Repeated roots are repeated.  Errors are under the largest root times 2^-``bits``.
    """
    degree = len(polynomial) - 1
    top = max(1, -polynomial[-2])  # the sum of the roots
    shift = max(0, bits - top.bit_length() + degree.bit_length())
    scaled = [c << (shift * (degree - i)) for i, c in enumerate(polynomial)]
    found, open_ = [], [(-1, top << shift, degree, 0)]
    while open_:
        low, high, beyond_low, beyond_high = open_.pop()
        count = beyond_low - beyond_high
        if not count:
            continue
        if high - low == 1:
            found += [high] * count
            continue
        middle = (low + high) // 2
        if count == 1:  # the sign tells on which side of the middle the root is
            value = reduce(lambda total, c: total * middle + c, reversed(scaled))
            beyond = beyond_high if not value or (value < 0) == beyond_high % 2 else beyond_low
        else:
            beyond = _roots_beyond(scaled, middle)
        open_ += [(low, middle, beyond_low, beyond), (middle, high, beyond, beyond_high)]
    with localcontext(prec=DIGITS):
        return [Decimal(root) / (1 << shift) for root in sorted(found, reverse=True)]


# Its components

def _solve(matrix: np.ndarray, right: np.ndarray, tiny: Decimal) -> np.ndarray:
    """Gaussian elimination; a pivot that vanishes counts as ``tiny``."""
    rows, size = np.column_stack([matrix, right]), len(matrix)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or tiny
        rows[k + 1:, k:] -= np.outer(rows[k + 1:, k] / rows[k, k], rows[k, k:])
    found = rows[:, -1].copy()
    for k in range(size - 1, -1, -1):
        found[k] = (found[k] - rows[k, k + 1:size].dot(found[k + 1:])) / rows[k, k]
    return found


def eigenvectors(matrix: list[list[int]], roots: list[Decimal]) -> np.ndarray:
    """Unit vectors for the leading ``roots`` of a symmetric matrix, one a row and at right angles."""
    found: list[np.ndarray] = []
    with localcontext(prec=DIGITS):
        exact = np.array([[Decimal(value) for value in row] for row in matrix], dtype=object)
        for root in roots:
            shifted = exact - root * np.eye(len(matrix), dtype=int)
            # Any start will do, but each component of a repeated root needs another one.
            start = np.random.default_rng(len(found)).integers(1, 1000, len(matrix)).tolist()
            vector = np.array([Decimal(entry) for entry in start], dtype=object)
            for solved in (False, True):
                for other in found:
                    vector = vector - vector.dot(other) * other
                vector = vector / vector.dot(vector).sqrt()
                # The root is so exact that one step leaves nothing of other components.
                vector = vector if solved else _solve(shifted, vector, root.scaleb(-DIGITS))
            found.append(vector)
    return np.array(found, dtype=np.float64)


# Over the table

@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learns: n vectors' sums, the scatter's roots and components, and the share of
    the variance that each explains."""
    n: int
    sums: np.ndarray
    roots: np.ndarray
    components: np.ndarray
    explained: np.ndarray


def _fixed_point(vectors: pa.Array) -> np.ndarray:
    values = np.floor(SCALE * vectors.flatten().to_numpy().astype(np.float64))
    if np.abs(values).max(initial=0) >= 2.0 ** 62:
        raise OverflowError("an entry is too large for a long")
    return values.astype(np.int64).reshape(len(vectors), -1)


def _products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as Python integers."""
    limbs = [rows >> _LIMB * i & (1 << _LIMB) - 1 for i in range(int(np.abs(rows).max(initial=0)).bit_length() // _LIMB)]
    limbs.append(rows >> _LIMB * len(limbs))
    total = np.zeros((rows.shape[1],) * 2, dtype=object)
    for start in range(0, len(rows), 1 << 53 - 2 * _LIMB):  # as many rows as doubles sum exactly
        parts = [limb[start:start + (1 << 53 - 2 * _LIMB)].astype(np.float64) for limb in limbs]
        for i, a in enumerate(parts):
            for k, b in enumerate(parts):
                total += (a.T @ b).astype(np.int64).astype(object) << _LIMB * (i + k)
    return total


def _usable(vectors: DataFrame, vector: str, key: str) -> DataFrame:
    """(key, vector) of the rows that take part, entries as doubles."""
    usable = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return usable.where(F.size("vector") == (common["size"] if common else 0))


def _sums_of_products(usable: DataFrame) -> dict[tuple[int, int], int]:
    """Sums over all rows for each pair of dimensions; dimension 0 is the constant 1."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = _fixed_point(batch.column(0))
                found = _products(np.column_stack([np.ones(len(rows), dtype=np.int64), rows]))
                total = found if total is None else total + found
        if total is not None:
            i, k = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(k, pa.int32()), pa.array(map(Decimal, total[i, k]), pa.decimal128(38, 0))],
                names=["i", "k", "total"])

    rows = usable.select("vector").mapInArrow(sums, "i int, k int, total decimal(38, 0)").groupBy("i", "k").agg(F.sum("total")).collect()
    return {(i, k): int(total) for i, k, total in rows}


def fit(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> Whitening | None:
    """The leading components of all vectors; None if no two of them differ."""
    found = _sums_of_products(_usable(vectors, vector, key))
    if not found:
        return None
    n, size = found[0, 0], max(found)[0]
    sums = [found[0, i] for i in range(1, size + 1)]
    scatter = [[n * found[min(i, k) + 1, max(i, k) + 1] - sums[i] * sums[k] for k in range(size)] for i in range(size)]
    trace = sum(scatter[i][i] for i in range(size))
    if not trace:
        return None
    roots = real_roots(characteristic_polynomial(scatter))
    # A root of 0 is found as one that BITS bits cannot tell from it.
    leading = [root for root in roots[:components] if root > roots[0] * Decimal(2) ** (16 - BITS)]
    return Whitening(n, np.array(sums), np.array(leading, dtype=np.float64), eigenvectors(scatter, leading),
                     np.array([root / trace for root in leading], dtype=np.float64))


def _project(vectors: pa.Array, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """Exact squared distance of each vector from the mean, times n squared, and its whitened entries."""
    values = _fixed_point(vectors)
    largest = int(np.abs(values).max(initial=0)) * model.n + max(map(abs, model.sums.tolist()))
    if largest ** 2 * values.shape[1] >= 1 << 63:
        centred = model.n * values.astype(object) - model.sums
        if (centred ** 2).sum(axis=1).max(initial=0) >= 1 << 63:
            raise OverflowError("a deviation is too large for a long")
    centred = model.n * values - model.sums.astype(np.int64)
    return (centred ** 2).sum(axis=1), centred @ model.components.T / np.sqrt(model.roots)


def whiten(vectors: DataFrame, model: Whitening | None, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``key``, ``deviation`` (the squared distance from the mean in fixed-point units, times n
    squared) and ``whitened``, an entry for each component, of all vectors that take part."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                deviation, whitened = _project(batch.column(1), model)
                ends = pa.array(np.arange(len(whitened) + 1) * whitened.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(deviation), pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))],
                    names=["key", "deviation", "whitened"])

    usable = _usable(vectors, vector, key)
    kind = vectors.schema[key].dataType.simpleString()
    return (usable.where(F.lit(model is not None)).mapInArrow(project, f"key {kind}, deviation long, whitened array<double>")
            .withColumnRenamed("key", key))


def identity_error(whitened: DataFrame, model: Whitening | None) -> float:
    """The largest entry of the covariance of ``whitened`` less the identity, over all rows."""
    if model is None:
        return 0.0

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.roots),) * 2)
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1) if batch.num_rows else total[:0]
            total += rows.T @ rows
        i, k = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(k, pa.int32()), pa.array(total[i, k])],
                                         names=["i", "k", "total"])

    # The whitened mean is zero: exact integers were centred before they were multiplied.
    covariance = (whitened.select("whitened").mapInArrow(sums, "i int, k int, total double")
                  .groupBy("i", "k").agg((F.sum("total") / model.n).alias("value")))
    return covariance.agg(F.max(F.abs(F.col("value") - (F.col("i") == F.col("k")).cast("int")))).first()[0]
