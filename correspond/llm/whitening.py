"""Whitening of embeddings: uncorrelated components of unit variance.

Components are rounded down to a grid, so that sums over any number of rows
are integers and don't depend on their order.  Tasks add up products of
components; what reaches the driver is one matrix with a row and a column for
each dimension, however many vectors there are.  Its characteristic polynomial
is computed exactly: modulo many primes, by reduction to Hessenberg form, and
put together by the Chinese remainder theorem.  As all its roots are real, the
signs of its shifted coefficients tell how many lie above any point, which
isolates the variances to any precision.  Inverse iteration then finds each
one's direction.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 2 ** 40  # a component of this size, in grid steps, counts as not finite
BITS = 160         # binary places of numbers in inverse iteration


def primes() -> Iterator[int]:
    """Primes below 2 ** 31, from the largest on; for those, these bases prove primality."""
    for p in range(2 ** 31 - 1, 2, -2):
        power = (p - 1) & (1 - p)
        chains = ([pow(base, (p - 1) // power << i, p) for i in range(power.bit_length() - 1)] for base in (2, 3, 5, 7))
        if all(chain[0] == 1 or p - 1 in chain for chain in chains):
            yield p


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo ``p``, the constant one first."""
    h, n = (matrix % p).astype(np.int64), len(matrix)
    for k in range(n - 2):
        rows = np.flatnonzero(h[k + 1:, k])
        if not len(rows):
            continue
        swap, back = [k + 1, k + 1 + rows[0]], [k + 1 + rows[0], k + 1]
        h[swap] = h[back]
        h[:, swap] = h[:, back]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1]) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(axis=1)) % p
    leading = np.zeros((n + 1, n + 1), np.int64)  # the polynomials of the leading submatrices
    leading[0, 0], below = 1, np.ones(n, np.int64)
    for k in range(1, n + 1):
        if k > 1:
            below[:k - 1] = below[:k - 1] * h[k - 1, k - 2] % p
        weight = h[:k, k - 1] * below[:k] % p
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - (weight[:, None] * leading[:k] % p).sum(axis=0)) % p
    return leading[n]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """The exact coefficients for an integer matrix without negative eigenvalues, constant first."""
    n = len(matrix)
    most = (2 + int(np.trace(matrix)) // n) ** n  # no coefficient is larger
    total, product = [0] * (n + 1), 1
    for p in primes():
        inverse = pow(product, -1, p)
        total = [t + product * ((int(r) - t) * inverse % p) for t, r in zip(total, polynomial_modulo(matrix, p))]
        product *= p
        if product > 2 * most:
            return [t - product if 2 * t > product else t for t in total]
    raise ValueError("the matrix is too large")


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots are larger than ``point``, if all are real: the changes of sign after a shift."""
    shifted = list(polynomial)
    for first in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, first - 1, -1):
            shifted[i] += point * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest positive roots of a polynomial with real roots, each rounded up."""
    top = 1 + max(0, -polynomial[-2])  # no root exceeds the sum of all
    found, todo = [], [(0, top, roots_above(polynomial, 0), 0)]
    while todo and len(found) < count:
        low, high, most, least = todo.pop()
        if most == least:
            continue
        while high - low > 1 and most == least + 1:  # a single root: its side is told by the sign
            middle, value = (low + high) // 2, 0
            for c in reversed(polynomial):
                value = value * middle + c
            low, high = (middle, high) if value and (value < 0) == (least % 2 == 0) else (low, middle)
        if high - low == 1:
            found += [high] * (most - least)
            continue
        middle = (low + high) // 2
        above = roots_above(polynomial, middle)
        todo += [(low, middle, most, above), (middle, high, above, least)]
    return found[:count]


def direction(matrix: np.ndarray, root: int, earlier: list[np.ndarray], start: np.ndarray) -> np.ndarray:
    """The unit vector that ``matrix`` stretches by ``root``, at right angles to the earlier ones.

    All numbers are integers; those of vectors have ``BITS`` binary places.
    """
    a, steps = matrix - np.diag(np.array([root] * len(matrix), object)), []
    for k in range(len(a)):
        i = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, i]] = a[[i, k]]
        a[k, k] = a[k, k] or 1
        factor = a[k + 1:, k] * 2 ** BITS // a[k, k]
        a[k + 1:, k:] -= factor[:, None] * a[k, k:] // 2 ** BITS
        steps.append((i, factor))
    x = start
    for _ in range(3):
        for k, (i, factor) in enumerate(steps):
            x[[k, i]] = x[[i, k]]
            x[k + 1:] -= factor * x[k] // 2 ** BITS
        for k in reversed(range(len(a))):
            x[k] = (x[k] * 2 ** BITS - (a[k, k + 1:] * x[k + 1:]).sum()) // a[k, k]
        for _ in range(2):
            x = x * 2 ** BITS // max(1, math.isqrt(int((x * x).sum())))
            for other in earlier:
                x = x - other * int((x * other).sum()) // 2 ** (2 * BITS)
    return x * 2 ** BITS // max(1, math.isqrt(int((x * x).sum())))


@dataclass
class Whitening:
    """What whitening needs to know about the vectors it was fitted on.

    ``axes`` has a column for each component, scaled to give unit variance, and
    ``explained`` each one's share of the total variance.
    """
    scale: int
    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray

    def apply(self, grid: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Whitened components of each row of grid steps, and its exact squared deviation times n ** 2."""
        whole, rest = zip(*(divmod(s, self.n) for s in self.sums))
        near = grid - np.array(whole, np.int64)
        whitened = (near - np.array([r / self.n for r in rest])) @ self.axes
        size = int(np.abs(near).max(initial=0)) * max(self.n, int(np.abs(near).max(initial=0))) * len(whole)
        near, rest = near.astype(np.int64 if size < 2 ** 63 else object), np.array(rest, np.int64 if size < 2 ** 63 else object)
        squares, mixed, fixed = (near * near).sum(axis=1), (near * rest).sum(axis=1), sum(int(r) ** 2 for r in rest)
        return whitened, [self.n * (self.n * int(s) - 2 * int(m)) + fixed for s, m in zip(squares, mixed)]


def grid_steps(column: pa.Array, scale: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).astype(np.int64).reshape(len(column), -1)


def exact_products(batches: Iterator[np.ndarray]) -> np.ndarray:
    """The sum of all rows' products of each component with each, as Python integers."""
    total = 0
    for rows in batches:
        size = int(np.abs(rows).max(initial=1))
        if size < 2 ** 20:  # sums of 4096 products are exact in double precision
            for start in range(0, len(rows), 4096):
                part = rows[start:start + 4096].astype(np.float64)
                total = total + (part.T @ part).astype(np.int64).astype(object)
        else:
            part = rows.astype(object)
            total = total + part.T @ part
    return total


def fit_whitening(rows: DataFrame, length: int, scale: int, components: int) -> Whitening:
    """Fit on all vectors ``v`` of one ``length``; directions without variance are left out."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ones = lambda grid: np.hstack([grid, np.ones((len(grid), 1), np.int64)])
        total = exact_products(ones(grid_steps(batch[0], scale)) for batch in batches if len(batch))
        if np.ndim(total):
            values = pa.array([decimal.Decimal(int(x)) for x in total.ravel()], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values))), values], ["place", "total"])

    sums = rows.select("v").mapInArrow(add, "place long, total decimal(38, 0)").groupBy("place").agg(F.sum("total"))
    products = np.array([int(r[1]) for r in sorted(sums.collect())], object).reshape(length + 1, length + 1)
    n, total = int(products[-1, -1]), products[-1, :-1]
    scatter = products[:-1, :-1] * n - np.outer(total, total)  # the covariance times n ** 2
    trace = int(np.trace(scatter))
    # Variances are found to within 2 ** -100 of the total.
    places = max(0, 100 - trace.bit_length())
    polynomial = [c << places * (length - i) for i, c in enumerate(characteristic_polynomial(scatter))]
    random, found = np.random.default_rng(0), []
    variances = largest_roots(polynomial, components)
    for root in variances:
        start = np.array([int(x) for x in random.integers(-2 ** 40, 2 ** 40, length)], object)
        found.append(direction(scatter * 2 ** places, root, found, start))
    axes = np.array([[int(x) / 2 ** BITS * n / math.sqrt(root / 2 ** places) for x in axis]
                     for axis, root in zip(found, variances)]).reshape(len(found), length)
    return Whitening(scale, n, [int(t) for t in total], axes.T, np.array([root / (trace << places) for root in variances]))


def whiten_vectors(df: DataFrame, scale: int = 64, components: int = 32, vec_id: str = "vec_id",
                   vector: str = "embedding") -> DataFrame:
    """Whiten all vectors, after rounding each component down to a multiple of ``1 / scale``.

    Returns a row for each vector and component: ``vec_id``, ``component`` (from
    1, by falling variance), ``n`` vectors fitted on, ``deviation`` (the squared
    distance from the mean in steps, times n ** 2, exactly; NULL if it exceeds
    64 bits), ``whitened``, ``explained`` (the component's share of the variance)
    and ``identity_error``, how far the results' covariance is from the identity.

    Vectors of different lengths are fitted separately.  A vector that is NULL
    or empty, or holds a component that is NULL, not finite or beyond 2 ** 40
    steps takes no part.  Components without any variance are left out, so
    equal vectors have none.
    """
    v = df[f"`{vector}`"]
    plain = F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    rows = df.filter(plain & (F.size(v) > 0)).select(df[f"`{vec_id}`"].cast("long").alias("vec_id"), v.alias("v"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double"
    result = df.sparkSession.createDataFrame([], f"{schema}, identity_error double")
    for (length,) in rows.select(F.size("v")).distinct().collect():
        alike = rows.filter(F.size("v") == length)
        model = fit_whitening(alike, length, scale, components)
        if model.axes.shape[1]:
            result = result.union(_whitened(alike, model, schema).withColumn("identity_error", F.lit(_error(alike, model))))
    return result


def _whitened(rows: DataFrame, model: Whitening, schema: str) -> DataFrame:
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = model.axes.shape[1]
        for batch in batches:
            if len(batch):
                values, deviations = model.apply(grid_steps(batch[1], model.scale))
                each = pa.array(np.repeat(np.arange(len(batch)), count))
                yield pa.RecordBatch.from_arrays([
                    batch[0].take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(len(each), model.n)),
                    pa.array([d if d < 2 ** 63 else None for d in deviations], pa.int64()).take(each),
                    pa.array(values.ravel()), pa.array(np.tile(model.explained, len(batch)))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained"])
    return rows.select("vec_id", "v").mapInArrow(whiten, schema)


def _error(rows: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((model.axes.shape[1] + 1,) * 2)
        for batch in batches:
            if len(batch):
                values = np.pad(model.apply(grid_steps(batch[0], model.scale))[0], ((0, 0), (0, 1)), constant_values=1.0)
                total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = rows.select("v").mapInArrow(add, "place long, total double").groupBy("place").agg(F.sum("total")).collect()
    mean = np.array([r[1] for r in sorted(sums)]).reshape((model.axes.shape[1] + 1,) * 2) / model.n
    return float(np.abs(mean[:-1, :-1] - np.outer(mean[-1, :-1], mean[-1, :-1]) - np.eye(len(mean) - 1)).max())
