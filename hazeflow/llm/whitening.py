"""Whitens embeddings with components from an exact characteristic polynomial.

Vectors become whole numbers, so their scatter matrix is exact.  Its characteristic polynomial
is computed modulo many primes, by Hessenberg reduction, and put together by Chinese
remaindering.  The polynomial's roots are isolated by counting sign changes and halved down to
many digits; inverse iteration towards the null space gives each root's component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE, SHIFT = 1024, 100_000  # a component c becomes floor(SCALE * c) + SHIFT
COMPONENTS = 8
LARGEST = float(1 << 62) / SCALE  # components from here on don't fit into whole numbers of 64 bits
ROOT_BITS = 80  # binary digits of a root
DIGITS = 60  # decimal digits of the inverse iteration
LIMB = 20  # bits multiplied at once
BLOCK = 1 << 12  # rows whose products of limbs a double still holds exactly


# ---- the exact scatter matrix

def products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of whole numbers, exactly, as Python numbers."""
    total, sign, rest, limbs = 0, np.sign(x), np.abs(x), []
    while rest.any():
        limbs.append((sign * (rest & ((1 << LIMB) - 1))).astype(float))
        rest >>= LIMB
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            total = total + ((a.T @ b).astype(np.int64).astype(object) << LIMB * (i + j))
    return total if limbs else np.zeros((x.shape[1],) * 2, object)


def whole_numbers(column: pa.Array, size: int) -> np.ndarray:
    """``floor(SCALE * c)`` of vectors of one size; the shift is left to the caller."""
    return np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)).astype(np.int64)


def by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each length of vector, in blocks."""
    sizes = np.diff(batch.column("vector").offsets.to_numpy())
    for size in np.unique(sizes).tolist():
        rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
        for i in range(0, len(rows), BLOCK):
            yield size, rows.slice(i, BLOCK)


def scatter(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per length of vector the products of whole numbers summed over all rows.

    A leading one in each vector adds the number of rows and the sums.  Tasks send one matrix of
    the vectors' dimensions each; they are summed line by line on Spark.
    """
    def lines(sums: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([size for size, _ in sums], pa.int32()), pa.array([line for _, line in sums], pa.int32()),
             pa.array([list(map(str, v)) for v in sums.values()], pa.list_(pa.string()))], names=["size", "line", "numbers"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows in by_size(batch):
                x = whole_numbers(rows.column("vector"), size)
                sums[size] = sums.get(size, 0) + products(np.column_stack([np.ones(len(x), np.int64), x]))
        yield lines({(size, i): line for size, total in sums.items() for i, line in enumerate(total)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for size, line, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                sums[size, line] = sums.get((size, line), 0) + np.array(list(map(int, numbers)), object)
        yield lines(sums)

    schema = "size int, line int, numbers array<string>"
    total: dict[int, dict[int, list]] = {}
    for row in vectors.mapInArrow(multiply, schema).repartition("size", "line").mapInArrow(add, schema).collect():
        total.setdefault(row["size"], {})[row["line"]] = list(map(int, row["numbers"]))
    return {size: np.array([found[i] for i in range(size + 1)], object) for size, found in total.items()}


# ---- the characteristic polynomial

def primes_below(limit: int, count: int) -> list[int]:
    """The largest odd primes below ``limit``."""
    found: list[int] = []
    small = np.arange(3, int(limit ** 0.5) + 1, 2)
    small = small[[all(q % p for p in range(3, int(q ** 0.5) + 1, 2)) for q in small.tolist()]]
    at = limit | 1
    while len(found) < count:
        at -= 2
        if (at % small).all():
            found.append(at)
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo a prime below 2**31, lowest first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for j in range(size - 2):
        rows = np.flatnonzero(h[j + 1:, j])
        if not len(rows):
            continue
        pivot = j + 1 + rows[0]
        h[[j + 1, pivot]] = h[[pivot, j + 1]]
        h[:, [j + 1, pivot]] = h[:, [pivot, j + 1]]
        factors = h[j + 2:, j] * pow(int(h[j + 1, j]), -1, p) % p
        h[j + 2:] = (h[j + 2:] - factors[:, None] * h[j + 1] % p) % p
        h[:, j + 1] = (h[:, j + 1] + (h[:, j + 2:] * factors % p).sum(1)) % p
    polynomials = np.zeros((size + 1, size + 1), np.int64)  # of the leading blocks
    polynomials[0, 0] = 1
    for k in range(size):
        below = np.ones(k + 1, np.int64)  # products of the entries under the diagonal, down to row k
        for i in range(k - 1, -1, -1):
            below[i] = int(below[i + 1]) * int(h[i + 1, i]) % p
        factors = h[:k + 1, k] * below % p
        polynomials[k + 1] = (np.roll(polynomials[k], 1) - (factors[:, None] * polynomials[:k + 1] % p).sum(0)) % p
    return polynomials[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of ``det(x - matrix)``, lowest first, for a matrix without negative roots.

    Each task takes some of the primes.
    """
    size = len(matrix)
    # the coefficients' sizes sum to at most (1 + mean root) ** size
    bound = 2 * (2 + int(np.trace(matrix)) // size) ** size
    primes = primes_below(1 << 31, bound.bit_length() // 30 + 1)

    def modulo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([polynomial_modulo(matrix, p) for p in some])],
                                             names=["prime", "coefficients"])

    rows = spark.createDataFrame([(p,) for p in primes], "prime bigint").repartition(min(len(primes), spark.sparkContext.defaultParallelism)) \
        .mapInArrow(modulo, "prime bigint, coefficients array<bigint>").collect()
    whole = 1
    for row in rows:
        whole *= row["prime"]
    total = np.zeros(size + 1, object)
    for row in rows:
        others = whole // row["prime"]
        total = (total + others * pow(others, -1, row["prime"]) * np.array(row["coefficients"], object)) % whole
    return [c - whole if c > whole // 2 else c for c in total.tolist()]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots of a polynomial, all of them real, are larger than ``at``.

    With real roots only, their number is that of the sign changes of the shifted polynomial.
    """
    shifted = np.array(polynomial[::-1], object)
    for k in range(len(shifted), 1, -1):
        shifted[:k] = horner(shifted[:k], at)
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def horner(coefficients: np.ndarray, at: int) -> list[int]:
    """Division by ``x - at``, highest coefficient first; the last number is the value at ``at``."""
    out, value = [], 0
    for c in coefficients:
        value = value * at + c
        out.append(value)
    return out


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """The largest positive roots, falling, each as often as it occurs; no root may be negative or complex."""
    size = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (size - i) for i, c in enumerate(polynomial)]  # its roots are 2**ROOT_BITS times as large

    def within(low: int, high: int, more: int, fewer: int) -> Iterator[int]:
        """Roots above ``low`` and up to ``high``; the numbers of roots above these two are known."""
        if more == fewer or fewer >= count:
            return
        if high - low == 1:
            yield from [high] * (more - fewer)
            return
        middle = (low + high) // 2
        if more - fewer > 1:
            above = roots_above(scaled, middle)
        else:  # a single root changes the polynomial's sign
            above = fewer if horner(scaled[::-1], middle)[-1] * (-1) ** fewer >= 0 else more
        yield from within(middle, high, above, fewer)
        yield from within(low, middle, more, above)

    total = 1 - scaled[size - 1]  # more than the sum of all roots
    return [Fraction(r, 1 << ROOT_BITS) for r in within(0, total, roots_above(scaled, 0), 0)][:count]


# ---- components

def solved(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves linear equations in decimal numbers, also where the matrix is nearly singular."""
    rows, size = np.column_stack([matrix, right]), len(matrix)
    for j in range(size):
        pivot = j + int(np.argmax(np.abs(rows[j:, j])))
        rows[[j, pivot]] = rows[[pivot, j]]
        rows[j, j] = rows[j, j] or Decimal(10) ** -DIGITS
        rows[j + 1:, j:] -= (rows[j + 1:, j] / rows[j, j])[:, None] * rows[j, j:]
    out = np.full(size, Decimal(0))
    for j in range(size - 1, -1, -1):
        out[j] = (rows[j, -1] - rows[j, j + 1:-1] @ out[j + 1:]) / rows[j, j]
    return out


def null_vectors(matrix: np.ndarray, roots: list[Fraction]) -> np.ndarray:
    """A unit vector for each root of a symmetric matrix, all at right angles, as columns."""
    found: list[np.ndarray] = []
    with localcontext(prec=DIGITS):
        decimal = np.vectorize(Decimal, otypes=[object])
        start = decimal(np.random.default_rng(5).normal(size=(len(roots), len(matrix))))
        for root, vector in zip(roots, start):
            moved = decimal(matrix)
            moved[np.diag_indices(len(matrix))] -= Decimal(root.numerator) / Decimal(root.denominator)
            for _ in range(2):
                vector = solved(moved, vector)
                vector = vector / np.abs(vector).max()
                for other in found:
                    vector = vector - other * (other @ vector)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return np.array(found, float).reshape(-1, len(matrix)).T


@dataclass(frozen=True)
class Whitening:
    """What turns vectors of one length into uncorrelated values of variance one."""

    rows: int
    sums: np.ndarray  # per dimension, without the shift
    axes: np.ndarray  # components, each over its standard deviation
    explained: np.ndarray  # each component's share of the variance

    def apply(self, x: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.rows for s in self.sums.tolist()])
        return (x - mean) @ self.axes

    def deviations(self, x: np.ndarray) -> list[Decimal | None]:
        """Squared distances from the mean, times the square of the number of rows."""
        far = ((self.rows * x.astype(object) - self.sums) ** 2).sum(1)
        return [Decimal(v) if v < 10 ** 38 else None for v in far.tolist()]


def fit_whitening(spark: SparkSession, products: np.ndarray, components: int) -> Whitening:
    """The whitening of vectors whose summed products are known; see ``scatter``."""
    rows, sums = products[0, 0], products[0, 1:]
    matrix = rows * products[1:, 1:] - np.outer(sums, sums)  # the covariance times the square of ``rows``
    roots = largest_roots(characteristic_polynomial(spark, matrix), components)
    deviation = np.array([float(r) ** 0.5 / rows for r in roots])
    return Whitening(rows, sums, null_vectors(matrix, roots) / deviation,
                     np.array([float(r / int(np.trace(matrix))) for r in roots]))


def whiten(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Per row and component, from 1 by falling variance: ``id``, ``component``, ``n`` (rows fitted),
    ``deviation``, ``whitened``, ``explained`` (share of the variance) and ``identity_error``.

    Components are those of ``floor(1024 * c) + 100000`` for each entry c.  ``deviation`` is the
    squared distance from the mean times the square of n, exact (null from 39 digits on), and
    ``identity_error`` the largest difference between the covariances of all whitened values and
    those of uncorrelated values of variance one.

    Rows whose vector is null, empty or has null or non-finite entries, or entries too large for
    whole numbers of 64 bits, are left out.  Vectors of each length are fitted apart.  Components
    without variance are left out, so a single row or equal rows return nothing.  Repeated rows
    count each.
    """
    entries = F.col(f"`{vector}`").cast("array<double>")
    valid = vectors.select(F.col(f"`{id}`").alias("id"), entries.alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < LARGEST)))
    spark = vectors.sparkSession
    fitted = {size: fit_whitening(spark, total, components) for size, total in scatter(valid.select("vector")).items()}

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows in by_size(batch):
                white = fitted[size].apply(whole_numbers(rows.column("vector"), size))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(white), size, np.int32)), pa.array(list(white), pa.list_(pa.float64()))],
                                                 names=["size", "white"])

    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    white = valid.select("vector").mapInArrow(values, "size int, white array<double>").groupBy("size").agg(F.greatest(
        *[F.abs(F.covar_pop(F.get("white", F.lit(i)), F.get("white", F.lit(j))) - int(i == j)) for i, j in pairs], F.lit(0.0), F.lit(0.0)).alias("error"))
    errors = {row["size"]: row["error"] for row in white.collect()}

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows in by_size(batch):
                fit, x = fitted[size], whole_numbers(rows.column("vector"), size)
                white, count = fit.apply(x), len(fit.explained)
                place = pa.array(np.repeat(np.arange(len(x)), count))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id").take(place), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(place), fit.rows)), pa.array(fit.deviations(x), pa.decimal128(38, 0)).take(place),
                     pa.array(white.ravel()), pa.array(np.tile(fit.explained, len(x))), pa.array(np.full(len(place), errors[size]))],
                    names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = valid.schema["id"].dataType.simpleString()
    return valid.mapInArrow(results, f"id {kind}, component int, n bigint, deviation decimal(38, 0), whitened double, "
                                     "explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in ``folder`` as eight uncorrelated values of variance one each."""
    white = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return white.withColumnRenamed("id", "vec_id").withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
