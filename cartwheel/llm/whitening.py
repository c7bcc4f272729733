"""Whitening of embeddings: leading principal components, each scaled to unit variance.

The components are the leading eigenvectors of the vectors' covariance, found by
spectrum slicing.  For any number s, the LDL' factors of (covariance - s) have as many
positive pivots as there are eigenvalues above s (Sylvester's law of inertia).  Halving an
interval by these counts isolates the k-th largest eigenvalue.  Rayleigh quotient
iteration then finds it and its vector with cubic convergence, and a last count on either
side certifies that it really is number k.

The covariance comes from two passes over the distinct vectors, the second after
subtracting the exact mean, so no precision is lost to large means.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.staging import staged

COMPONENTS = 4
STEPS_PER_UNIT = 256

_EXACT = "decimal(38,0)"
_SLICE = 4096


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.astype(float).copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if not (size := np.linalg.norm(v)):
            continue
        v /= size
        rest = a[k + 1:, k:]
        rest -= 2 * np.outer(v, v @ rest)
        rest = a[k:, k + 1:]
        rest -= 2 * np.outer(rest @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix exceed ``shift``: the positive pivots of its LDL' factors."""
    smallest = np.finfo(float).tiny * (beside ** 2).max(initial=1)
    count, pivot = 0, np.inf
    for d, b in zip((diagonal - shift).tolist(), [0.0, *(beside ** 2).tolist()]):
        pivot = d - b / pivot
        if abs(pivot) < smallest:
            pivot = -smallest
        count += pivot > 0
    return count


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The at most ``k`` largest positive eigenvalues, falling, and their unit vectors as columns.

    Eigenvalues that are zero up to rounding are left out.  Vectors of equal eigenvalues
    are any orthogonal choice.
    """
    n = len(matrix)
    values, vectors = [], np.zeros((n, 0))
    scale = float(np.abs(matrix).sum(axis=1).max()) if n else 0.0
    if not scale:
        return np.zeros(0), vectors
    diagonal, beside = tridiagonal(matrix)
    rounding = 8 * n * np.finfo(float).eps * scale
    random = np.random.default_rng(0)

    def narrowed(low: float, high: float, number: int, width: float) -> tuple[float, float]:
        """Halve until only eigenvalue ``number`` is inside and the interval is below ``width``."""
        while high - low > rounding and (high - low > width or count_above(diagonal, beside, low) > number
                                         or count_above(diagonal, beside, high) < number - 1):
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(diagonal, beside, middle) >= number else (low, middle)
        return low, high

    for number in range(1, min(k, n) + 1):
        if count_above(diagonal, beside, rounding) < number:
            break
        low, high = narrowed(rounding, scale * (1 + 1e-12), number, scale)
        while True:
            shift, x = (low + high) / 2, random.normal(size=n)
            for _ in range(30):
                x -= vectors @ (vectors.T @ x)
                x /= np.linalg.norm(x)
                try:
                    x = np.linalg.solve(matrix - shift * np.eye(n), x)
                except np.linalg.LinAlgError:
                    shift += rounding / 8
                    continue
                x -= vectors @ (vectors.T @ x)
                x /= np.linalg.norm(x)
                before, shift = shift, float(x @ matrix @ x)
                if abs(before - shift) <= rounding / 8:
                    break
            certified = (count_above(diagonal, beside, shift - rounding) >= number
                         and count_above(diagonal, beside, shift + rounding) < number)
            if certified or high - low <= rounding:
                break
            low, high = narrowed(low, high, number, (high - low) / 8)
        values.append(shift)
        vectors = np.column_stack([vectors, x])
    return np.array(values), vectors


def _matrix(rows: pa.RecordBatch, column: str = "x") -> np.ndarray:
    return np.asarray(rows.column(column).flatten()).reshape(rows.num_rows, -1)


def _summed(vectors: DataFrame, add) -> np.ndarray:
    """The sum of the matrices add(x) over all batches of vectors, taken row by row over the cluster."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for i in range(0, batch.num_rows, _SLICE):
                here = add(_matrix(batch.slice(i, _SLICE)))
                total = here if total is None else total + here
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()),
                                              pa.array(list(total), pa.list_(pa.float64()))], ["row", "part"])

    def merge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in parts:
            for row, part in zip(batch.column("row").to_pylist(), _matrix(batch, "part")):
                sums[row] = sums[row] + part if row in sums else part
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                              pa.array(list(sums.values()), pa.list_(pa.float64()))], ["row", "part"])

    schema = "row int, part array<double>"
    rows = vectors.select("x").mapInArrow(partial, schema).repartition("row").mapInArrow(merge, schema).collect()
    return np.array([row["part"] for row in sorted(rows)])


class Whitening:
    """What turns whole-number vectors into whitened ones."""

    def __init__(self, count: int, sums: list[int], covariance: np.ndarray, components: int):
        self.count, self.sums = count, sums
        self.mean = np.array([s // count + s % count / count for s in sums])
        self.values, self.vectors = leading_eigenpairs(covariance, components)
        self.explained = self.values / np.trace(covariance) if len(self.values) else self.values
        self.identity_error = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.vectors / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact squared distance of count * x from the sums; None where 64 bits cannot hold it."""
        reach = int(np.abs(x).max(initial=0)) * self.count + max(map(abs, self.sums))
        if reach ** 2 * len(self.sums) < 2 ** 63:
            return ((x * self.count - np.array(self.sums, np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((x.astype(object) * self.count - np.array(self.sums, object)) ** 2).sum(axis=1).tolist()
        return [d if d < 2 ** 63 else None for d in exact]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct vectors ``x`` (equally long arrays of long); None without any."""
    distinct = staged(vectors.select("x").distinct())
    sums = (distinct.select(F.posexplode("x")).groupBy("pos")
            .agg(F.count("*").alias("n"), F.sum(F.col("col").cast(_EXACT)).alias("total")).orderBy("pos").collect())
    if not sums:
        return None
    count, totals = sums[0]["n"], [int(row["total"]) for row in sums]
    mean = np.array([t // count + t % count / count for t in totals])

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    model = Whitening(count, totals, _summed(distinct, products) / count, components)
    if len(model.values):
        def whitened(x: np.ndarray) -> np.ndarray:
            w = np.column_stack([np.ones(len(x)), model.apply(x)])
            return w.T @ w

        moments = _summed(distinct, whitened) / count
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        model.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return model


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's coordinates on the leading components, one row for each component.

    ``vectors`` has ``vec_id`` and ``embedding``; entries count in steps of 1/256, rounded
    down.  Each distinct vector is fitted once, so copies do not shift the components, but
    every row is returned.  Columns: ``vec_id``, ``component`` (from 1), ``n`` (distinct
    vectors), ``deviation`` (squared distance from the mean, times n squared; null beyond 64
    bits), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened vectors' covariance is from the identity).

    Vectors that are null, empty or hold null or non-finite entries are left out.  Where
    lengths differ, only vectors of the most common length can share components; others
    are left out.  Directions without any variance are no components, so a table of equal
    vectors gives no rows, and neither does an empty one.  Other columns are not read.
    """
    steps = F.transform("embedding", lambda c: F.floor(c * STEPS_PER_UNIT).cast("long"))
    odd = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
             .where((F.size("embedding") > 0) & ~F.coalesce(odd, F.lit(True))).select("vec_id", steps.alias("x")))
    lengths = whole.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    model = None
    if lengths:
        whole = whole.where(F.size("x") == lengths["length"])
        model = fit_whitening(whole, components)
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        k = len(fitted.values)
        for batch in batches:
            for i in range(0, batch.num_rows, _SLICE):
                rows = batch.slice(i, _SLICE)
                x = _matrix(rows)
                each = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(each), fitted.count)),
                     pa.array(fitted.deviations(x), pa.int64()).take(pa.array(each)),
                     pa.array(fitted.apply(x).ravel()), pa.array(np.tile(fitted.explained, len(x))),
                     pa.array(np.full(len(each), fitted.identity_error))],
                    [field.split()[0] for field in schema.split(", ")])

    return whole.mapInArrow(run, schema)


def run_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened ``embeddings`` on their four leading components."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
