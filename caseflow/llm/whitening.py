"""Whitening of embeddings from the exact characteristic polynomial of their scatter matrix."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import isqrt, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Vector entries are counted in steps of 1 / STEPS.
STEPS = 64

#: Binary digits of a root that lie below the smallest integer.
_FRACTION = 96

_LIMB = 30
_RESULT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")


def _steps(batch: pa.RecordBatch, column: int, size: int) -> np.ndarray:
    """The vectors of a batch as whole steps; entries beyond 2**62 steps count as 2**62."""
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return np.clip(np.floor(values * STEPS), -2.0**62, 2.0**62).astype(np.int64)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of integers, as Python integers."""
    total = np.zeros((rows.shape[1],) * 2, object)
    for i in range(0, len(rows), 4096):
        part = rows[i:i + 4096]
        small = np.abs(part).max() < 2**20  # so that sums of 4096 products are exact in a double
        total += (part.T.astype(float) @ part.astype(float)).astype(np.int64).astype(object) if small else part.T.astype(object) @ part.astype(object)
    return total


def _sums(vectors: DataFrame, size: int) -> np.ndarray:
    """Sums of products of all pairs of entries of the distinct vectors; a last entry of 1 adds their sums and number.

    Tasks add up their own vectors.  The sums travel in limbs of 30 bits, which
    Spark can add without overflow, so the driver gets a table of one matrix.
    """
    def distinct_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([row.tobytes() for row in _steps(batch, 0, size)], pa.binary())], ["steps"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1,) * 2, object)
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, size)
            total += exact_products(np.hstack([rows, np.ones((len(rows), 1), np.int64)]))
        cells = []
        for cell, value in enumerate(total.flat):
            sign, rest, limb = (-1 if value < 0 else 1), abs(value), 0
            while rest:
                cells.append((cell, limb, sign * (rest & (1 << _LIMB) - 1)))
                rest, limb = rest >> _LIMB, limb + 1
        yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*cells) if cells else [()] * 3)], ["cell", "limb", "value"])

    distinct = vectors.select("embedding").mapInArrow(distinct_steps, "steps binary").distinct()
    sums = np.zeros((size + 1) ** 2, object)
    for row in (distinct.mapInArrow(add_up, "cell long, limb long, value long").groupBy("cell", "limb")
                .agg(F.sum("value").alias("value")).collect()):
        sums[row.cell] += row.value << _LIMB * row.limb
    return sums.reshape(size + 1, size + 1)


def _primes(bits: float) -> list[int]:
    """Primes below 2**31, from the largest down, until their product has so many bits."""
    found, at = [], 2**31 - 1
    small = [p for p in range(3, isqrt(2**31) + 1, 2) if all(p % d for d in range(3, isqrt(p) + 1, 2))]
    while bits > 0:
        if all(at % p for p in small):
            found.append(at)
            bits -= log2(at)
        at -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo a prime below 2**31, constant term first.

    Similar row and column steps clear the matrix below its first subdiagonal
    (Hessenberg form); the polynomials of its leading blocks then follow from
    each other.
    """
    h = (matrix % p).astype(np.int64)
    n = len(h)
    for k in range(1, n - 1):
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        swap, back = [k, k + pivots[0]], [k + pivots[0], k]
        h[swap] = h[back]
        h[:, swap] = h[:, back]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k]) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(axis=1)) % p
    blocks = np.zeros((n + 1, n + 1), np.int64)
    blocks[0, 0] = 1
    below = np.ones(0, np.int64)  # products of the subdiagonal from each row down to the current one
    for k in range(n):
        below = np.append(below * h[k, k - 1] % p if k else below, 1)
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (blocks[:k + 1] * (h[:k + 1, k] * below % p)[:, None] % p).sum(axis=0)) % p
    return blocks[n]


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """Exact coefficients of ``det(x - scatter)``, highest power first, of a matrix without negative roots.

    Every prime is a task of its own.  The Chinese remainder theorem joins the
    results; the trace bounds how large the coefficients can be.
    """
    n = len(scatter)
    bits = n * log2(1 + int(np.trace(scatter)) / n) + 2

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            primes = batch.column(0).to_pylist()
            yield pa.record_batch([batch.column(0), pa.array([polynomial_modulo(scatter, p).tolist() for p in primes], pa.list_(pa.int64()))],
                                  ["prime", "remainders"])

    primes = spark.createDataFrame([(p,) for p in _primes(bits)], "prime long")
    whole, modulus = np.zeros(n + 1, object), 1
    for prime, remainders in primes.mapInArrow(solve, "prime long, remainders array<long>").collect():
        whole += (np.array(remainders, object) - whole) * pow(modulus, -1, prime) % prime * modulus
        modulus *= prime
    return [int(c) - modulus * (2 * c > modulus) for c in whole[::-1]]


def largest_roots(polynomial: list[int], most: int) -> list[int]:
    """The largest positive roots in units of 2**-96, rounded up, of a polynomial (highest power first) with real roots only.

    Such a polynomial has as many roots above t as the signs of its coefficients
    change after a shift by t.  That isolates each root; then the sign of the
    polynomial tells on which side of the middle the root lies.  Equal roots
    can't be isolated and are found by counting alone.
    """
    scaled = [c << _FRACTION * i for i, c in enumerate(polynomial)]

    def above(t: int) -> int:
        shifted = list(scaled)
        for end in range(len(shifted), 1, -1):
            for j in range(1, end):
                shifted[j] += t * shifted[j - 1]
        return sum(a != b for a, b in pairwise(c > 0 for c in shifted if c))

    def value(t: int) -> int:
        total = 0
        for c in scaled:
            total = total * t + c
        return total

    top = 1 - scaled[1] if len(scaled) > 1 else 1  # above the sum of all roots
    counts = {0: above(0), top: 0}
    roots = []
    for k in range(1, min(most, counts[0]) + 1):
        low, high = max(t for t, c in counts.items() if c >= k), min(t for t, c in counts.items() if c < k)
        while high - low > 1 and counts[low] - counts[high] > 1:
            middle = (low + high) // 2
            counts[middle] = above(middle)
            low, high = (middle, high) if counts[middle] >= k else (low, middle)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if value(middle) * (-1) ** k > 0 else (low, middle)
        roots.append(high)
    return roots


def null_vectors(scatter: np.ndarray, roots: list[int]) -> np.ndarray:
    """A unit vector for each root, as columns: the null space of ``scatter - root``.

    Inverse iteration from a fixed start.  The remainder of each step is taken
    with exact integers, so close roots cost no precision.
    """
    n, found = len(scatter), np.zeros((len(scatter), 0))
    size = float(np.trace(scatter))
    for root in roots:
        shifted = scatter * 2**_FRACTION
        shifted[np.diag_indices(n)] -= root
        near = (shifted / 2**_FRACTION).astype(float) / size + 1e-14 * np.eye(n)
        v = np.random.default_rng(7).normal(size=n)
        for step in range(8):
            v -= found @ (found.T @ v)
            v /= np.linalg.norm(v)
            fixed = np.array([int(x) for x in np.rint(v * 2.0**60)], object)
            rest = (shifted @ fixed / (2**_FRACTION * 2**60)).astype(float) / size
            v = v - np.linalg.solve(near, rest)
        v -= found @ (found.T @ v)
        found = np.column_stack([found, v / np.linalg.norm(v)])
    return found


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Projects vectors on their principal components, each scaled to a variance of 1.

    Entries are first rounded down to multiples of 1/64.  Mean and covariance are
    those of the distinct rounded vectors, from exact integer sums.  Components
    are numbered from 1 by falling variance; those without variance are left out,
    so a table with fewer than two distinct vectors gives no rows.

    Rows whose vector is null or empty, holds a null or non-finite entry, or
    has another length than most vectors (of equally frequent lengths, than the
    longest) are dropped.  Rows that repeat a vec_id, or have none, are handled
    like any other.  Only ``vec_id`` and ``embedding`` are read.

    Returns a row per vector and component: vec_id, component, n (distinct
    vectors), deviation (squared distance from the mean, times (64 * n)**2; null
    beyond 38 digits), whitened, explained (share of the total variance) and
    identity_error (how far the covariance of the whitened vectors is from the
    identity, at most).
    """
    spark = vectors.sparkSession
    finite = (vectors.select("vec_id", "embedding")
              .where(F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size("embedding") > 0)))
    common = finite.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], _RESULT)
    size = common["size"]
    finite = finite.where(F.size("embedding") == size)
    sums = _sums(finite, size)
    n, totals = int(sums[-1, -1]), sums[-1, :-1]
    scatter = n * sums[:-1, :-1] - np.outer(totals, totals)
    roots = largest_roots(characteristic_polynomial(spark, scatter), components) if scatter.any() else []
    if not roots:
        return spark.createDataFrame([], _RESULT)
    variances = np.array([root / (2**_FRACTION * n**2) for root in roots])
    scaled = null_vectors(scatter, roots) / np.sqrt(variances)
    error = float(np.abs(scaled.T @ (scatter / n**2).astype(float) @ scaled - np.eye(len(roots))).max())
    explained = np.array([root / (int(np.trace(scatter)) << _FRACTION) for root in roots])
    largest_total = max(abs(t) for t in totals)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
                steps = _steps(part, 1, size)
                widest = n * int(np.abs(steps).max()) + largest_total
                exact = size * widest**2 < 2**63
                centred = steps * n - totals.astype(np.int64) if exact else steps.astype(object) * n - totals
                deviation = (centred**2).sum(axis=1)
                deviation = pa.array(deviation if exact else [d if d < 10**38 else None for d in deviation], pa.int64() if exact else pa.decimal128(38, 0))
                whitened = (centred / n).astype(float) @ scaled
                rows, k = len(steps), len(roots)
                each = pa.array(np.repeat(np.arange(rows), k))
                yield pa.record_batch([part.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                                       pa.array(np.full(rows * k, n)), deviation.cast(pa.decimal128(38, 0)).take(each), pa.array(whitened.ravel()),
                                       pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error))],
                                      ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return finite.mapInArrow(project, _RESULT)
