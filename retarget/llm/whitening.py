"""Whitening of embeddings by the exact characteristic polynomial of their scatter.

1. Entries become integers, and tasks add up their products exactly.  Only the scatter, whose
   size depends on the length of the vectors alone, reaches the driver.
2. The characteristic polynomial of the integer scatter is computed modulo many primes,
   each by Hessenberg reduction in a task, and put together by Chinese remaindering.
3. All its roots are real, so the signs of its shifted coefficients count the roots above any
   number, which isolates the largest ones to any precision.
4. Inverse iteration in the null space of the scatter less a root gives its component.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retarget.llm.tables import stored
from retarget.llm.vectors import finite_vectors, usual_length

# Entries beyond this have no exact integer; they count as non-finite.
LARGEST = 2.0**40
LIMB = 20
PRIMES_IN_TASK = 16
# Binary digits of the roots behind the point.
ROOT_BITS = 32


def whiten(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 8,
           scale: int = 1024) -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` for every row
    with a usable vector and each of the first ``components``.

    Entries are rounded down to multiples of 1 / ``scale`` and counted in them.  ``n`` vectors
    are usable: those of the usual length without null and non-finite entries.  ``deviation`` is
    the squared distance from their mean, times the square of n, so a whole number.
    ``whitened`` has mean 0 and variance 1 over all of them in each component, ``explained`` is
    the component's share of the variance, and ``identity_error`` the largest difference of
    the covariance of ``whitened`` from the identity.

    Components without variance have no rows, so equal vectors have none at all.  Repeated
    rows count as often as they come."""
    spark, length = rows.sparkSession, usual_length(rows, vector_column)
    n, sums, scatter = _scatter(rows.select(vector_column), length, scale)
    roots, axes = principal_components(spark, scatter, components) if n else ([], [])
    trace = sum(scatter[i][i] for i in range(length))
    variances = [float(root) / n**2 for root in roots]
    schema = StructType([rows.schema[id_column], *StructType.fromDDL("deviation decimal(38,0), scores array<double>")])
    mean = np.array([float(Decimal(s) / n) for s in sums]) if n else np.zeros(length)
    weights = np.array(axes, float).reshape(len(roots), length).T / np.sqrt(variances)
    scores = stored(rows.select(id_column, vector_column).mapInArrow(
        _scorer(length, scale, n, sums, mean, weights), schema), "whitened")
    pairs = [(i, j) for i in range(len(roots)) for j in range(i + 1)]
    covariance = scores.agg(*(F.covar_pop(F.col("scores")[i], F.col("scores")[j]) for i, j in pairs)).first() if pairs else []
    error = max((abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs, strict=True)), default=0.0)
    explained = F.array(*(F.lit(float(root / trace)) for root in roots)).cast("array<double>")
    return (scores.select(id_column, "deviation", F.posexplode("scores").alias("place", "whitened"))
            .select(id_column, (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def _integers(column: pa.Array, length: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    places, matrix = finite_vectors(column, length)
    small = (np.abs(matrix) < LARGEST).all(axis=1)
    return places[small], np.floor(matrix[small] * scale).astype(np.int64)


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` without rounding, as Python integers.  Entries are cut into parts so short
    that the sums of their products are exact doubles."""
    parts = []
    while not parts or x.any():
        low = ((x + (1 << LIMB - 1)) & ((1 << LIMB) - 1)) - (1 << LIMB - 1)
        parts.append(low.astype(float))
        x = (x - low) >> LIMB
    total = np.zeros((parts[0].shape[1],) * 2, object)
    for start in range(0, len(x), 1 << 13):
        for i, one in enumerate(parts):
            for j, other in enumerate(parts):
                product = one[start:start + (1 << 13)].T @ other[start:start + (1 << 13)]
                total += product.astype(np.int64).astype(object) << LIMB * (i + j)
    return total


def _scatter(vectors: DataFrame, length: int, scale: int) -> tuple[int, list[int], np.ndarray]:
    """How many vectors are usable, their sum, and n squared times their covariance."""
    upper = np.triu_indices(length + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1,) * 2, object)
        for batch in batches:
            _, x = _integers(batch.column(0), length, scale)
            total += exact_products(np.column_stack([np.ones(len(x), np.int64), x]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(upper[0]), pa.array(upper[1]), pa.array(map(Decimal, total[upper]), pa.decimal128(38, 0))], ["i", "j", "value"])

    products = np.zeros((length + 1,) * 2, object)
    for i, j, value in vectors.mapInArrow(add_up, "i long, j long, value decimal(38,0)").groupBy("i", "j").agg(
            F.sum("value")).collect():
        products[i, j] = products[j, i] = int(value)
    n, sums = products[0, 0], products[0, 1:]
    return int(n), sums.tolist(), products[1:, 1:] * n - np.outer(sums, sums)


def _scorer(length: int, scale: int, n: int, sums: list[int], mean: np.ndarray, weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, x = _integers(batch.column(1), length, scale)
            if not len(x):
                continue
            largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
            if length * largest**2 < 1 << 63:
                deviation = pa.array(((x * n - np.array(sums)) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                exact = ((x.astype(object) * n - np.array(sums, object)) ** 2).sum(axis=1)
                deviation = pa.array([Decimal(d) if d < 10**38 else None for d in exact], pa.decimal128(38, 0))
            scores = (x - mean) @ weights
            ends = np.arange(len(x) + 1, dtype=np.int32) * scores.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)), deviation,
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(scores.reshape(-1)))], [batch.schema.names[0], "deviation", "scores"])

    return score


def principal_components(spark: SparkSession, scatter: np.ndarray, count: int) -> tuple[list[Decimal], list[np.ndarray]]:
    """The ``count`` largest positive eigenvalues of an integer scatter matrix, repeated ones as
    often as they come, and a unit eigenvector for each; all are orthogonal."""
    polynomial = characteristic_polynomial(spark, scatter)
    with localcontext(prec=40 + 2 * len(str(scatter.trace()))):
        roots = [Decimal(r) / (1 << ROOT_BITS) for r in largest_roots(polynomial, count, ROOT_BITS) if r > 0]
        matrix, axes = np.vectorize(Decimal, otypes=[object])(scatter), []
        for root in roots:
            axes.append(_null_vector(matrix, root, axes))
    return roots, axes


def _null_vector(matrix: np.ndarray, root: Decimal, others: list[np.ndarray]) -> np.ndarray:
    """A unit vector that ``matrix`` less ``root`` takes close to 0, orthogonal to ``others``."""
    size = len(matrix)
    a, order = matrix - root * np.eye(size, dtype=int).astype(object), np.arange(size)
    for k in range(size):
        best = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, best]], order[[k, best]] = a[[best, k]], order[[best, k]]
        a[k, k] = a[k, k] or Decimal(1) / (1 << 2 * ROOT_BITS)
        a[k + 1:, k] /= a[k, k]
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
    start = np.random.default_rng(len(others)).integers(1, 1000, size)
    vector = _unit(np.array([Decimal(int(x)) for x in start], object), others)
    for _ in range(3):
        vector = vector[order]
        for k in range(size):
            vector[k] -= a[k, :k] @ vector[:k] if k else 0
        for k in reversed(range(size)):
            vector[k] = (vector[k] - (a[k, k + 1:] @ vector[k + 1:] if k + 1 < size else 0)) / a[k, k]
        vector = _unit(vector, others)
    return vector


def _unit(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    for other in others:
        vector = vector - other * (vector @ other)
    return vector / (vector @ vector).sqrt()


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots are larger than ``at``, for a polynomial (highest power first) whose roots
    are all real: the sign changes among its coefficients around ``at``."""
    shifted = list(polynomial)
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += shifted[k - 1] * at
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bits: int) -> list[int]:
    """The ``count`` largest roots, none of them negative, in units of 2 ** -``bits``, rounded up."""
    scaled = [c << bits * k for k, c in enumerate(polynomial)]
    roots, high = [], -scaled[1] if len(scaled) > 1 else 0
    for turn in range(1, min(count, len(scaled) - 1) + 1):
        low = -1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) >= turn else (low, middle)
        roots.append(high)
    return roots


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """The coefficients of det(x - ``scatter``), highest power first."""
    size, trace = len(scatter), int(scatter.trace())
    # The k-th coefficient is a sum of products of k eigenvalues, largest if all are equal.
    bound = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes, product = [], 1
    candidate = (1 << 31) - 1
    while product <= 2 * bound:
        if _is_prime(candidate):
            primes.append(candidate)
            product *= candidate
        candidate -= 2
    groups = -(-len(primes) // PRIMES_IN_TASK)

    def reduce_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.column(0).to_pylist():
                chosen = np.array(primes[group * PRIMES_IN_TASK:(group + 1) * PRIMES_IN_TASK])
                residues = polynomials_modulo(scatter, chosen)
                yield pa.RecordBatch.from_arrays([pa.array(chosen), pa.array(residues.tolist())], ["prime", "residues"])

    totals = [0] * (size + 1)
    for prime, residues in spark.range(0, groups, 1, groups).mapInArrow(
            reduce_group, "prime long, residues array<long>").collect():
        rest = product // prime
        factor = rest * pow(rest, -1, prime)
        totals = [t + r * factor for t, r in zip(totals, residues, strict=True)]
    return [(t + product // 2) % product - product // 2 for t in totals]


def _is_prime(n: int) -> bool:
    """Whether an odd number below 2 ** 31 is prime, by strong tests that are exact there."""
    odd = (n - 1) // ((n - 1) & (1 - n))
    for base in (2, 3, 5, 7):
        x, power = pow(base, odd, n), odd
        while power != n - 1 and x not in (1, n - 1):
            x, power = x * x % n, power * 2
        if x != n - 1 and power != odd:
            return False
    return True


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """The characteristic polynomial of an integer matrix modulo each prime (below 2 ** 31), highest
    power first.  All primes go through the same steps together."""
    size, each = len(matrix), np.arange(len(primes))
    h = np.array([(matrix % int(p)).astype(np.int64) for p in primes]).reshape(len(primes), size, size)
    p1, p2 = primes[:, None], primes[:, None, None]
    # Similar matrices have one polynomial; each step clears a column below its subdiagonal.
    for k in range(1, size - 1):
        pivot = k + np.argmax(h[:, k:, k - 1] != 0, axis=1)
        h[each, k], h[each, pivot] = h[each, pivot].copy(), h[each, k].copy()
        h[each, :, k], h[each, :, pivot] = h[each, :, pivot].copy(), h[each, :, k].copy()
        factors = h[:, k + 1:, k - 1] * _inverse(h[:, k, k - 1], primes)[:, None] % p1
        h[:, k + 1:] = (h[:, k + 1:] - factors[:, :, None] * h[:, k, None] % p2) % p2
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1:] * factors[:, None] % p2).sum(axis=2)) % p1
    # The polynomials of the leading blocks, lowest power first.
    blocks = np.zeros((len(primes), size + 1, size + 1), np.int64)
    blocks[:, 0, 0] = 1
    below = np.ones((len(primes), 0), np.int64)
    for k in range(size):
        grown = np.zeros((len(primes), size + 1), np.int64)
        grown[:, 1:] = blocks[:, k, :-1]
        if k:
            below = np.column_stack([below, np.ones(len(primes), np.int64)]) * h[:, k, k - 1, None] % p1
        factors = np.column_stack([h[:, :k, k] * below % p1, h[:, k, k]])
        blocks[:, k + 1] = (grown - (factors[:, :, None] * blocks[:, :k + 1] % p2).sum(axis=1)) % p1
    return blocks[:, size, ::-1]


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverses modulo primes; 0 for 0."""
    return np.array([pow(int(v), int(p) - 2, int(p)) for v, p in zip(values, primes, strict=True)], np.int64)
