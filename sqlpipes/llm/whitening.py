"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are a tall matrix Y that no machine holds. Each pass adds up the small Gram matrix of its rows,
takes the Cholesky factor and solves every row against it, which brings the rows closer to orthogonal; the factors
multiply up to R with Y = QR. The singular value decomposition of the small matrix R then gives the principal axes of Y
and their variances as precisely as one of Y itself would, without squaring its condition number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlpipes.llm.groups import save
from sqlpipes.sources.tables import read_table

COMPONENTS = 4
# Vectors are rounded down to multiples of one over this.
STEPS = 256
# Gram passes: the first has a shift that keeps its factor positive, the next two remove what the shift left behind.
PASSES = 3
# Partial sums of all tasks are added up by this many tasks before they reach the driver.
SUM_TASKS = 16


def whole_steps(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``(key, steps)``: every usable vector in whole steps, as raw 64-bit integers."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = []
            for vector in batch.column(1):
                values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) if vector.is_valid else np.empty(0)
                usable = len(values) and np.isfinite(values).all()
                raw.append(np.floor(STEPS * values).astype("<i8").tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(raw, pa.binary())], ["key", "steps"])

    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.mapInArrow(convert, f"key {rows.schema['key'].dataType.simpleString()}, steps binary").where("steps is not null")


def of_common_length(rows: DataFrame) -> DataFrame:
    """The rows of ``whole_steps`` whose vectors are as long as most; of several such lengths, the greatest."""
    length = F.octet_length("steps")
    common = rows.groupBy(length.alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    return rows.where(length == common["bytes"]) if common else rows


def matrix(column: pa.Array) -> np.ndarray:
    """The raw vectors of a non-empty batch as rows of whole numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(len(column), -1)


def _summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of the array ``of(batch)``, which has the same small size for each."""

    def add(batches: Iterator[pa.RecordBatch], value: Callable[[pa.Array], np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = value(batch.column(0))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(total, kind).tobytes()], pa.binary())], ["total"])

    def stacked(column: pa.Array) -> np.ndarray:
        return sum(np.frombuffer(part, kind) for part in column.to_pylist())

    parts = rows.select("steps").mapInArrow(lambda b: add(b, lambda c: of(matrix(c))), "total binary")
    few = parts.repartition(SUM_TASKS).mapInArrow(lambda b: add(b, stacked), "total binary")
    return sum(np.frombuffer(row.total, kind) for row in few.collect())


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` solved against each upper triangular factor in turn."""
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def shifted_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular Cholesky factor of ``gram`` with ``shift`` added to its diagonal, more if that isn't enough."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def principal_axes(rows: DataFrame, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances and unit axes (as columns) of the vectors ``steps``, by falling variance."""
    size, mean = len(sums), sums / n

    def gram(factors: list[np.ndarray]) -> np.ndarray:
        def part(batch: np.ndarray) -> np.ndarray:
            solved = _solved(batch - mean, factors)
            return (solved.T @ solved).ravel()

        return _summed(rows, part, "<f8").reshape(size, size)

    factors: list[np.ndarray] = []
    for _ in range(PASSES):
        found = gram(factors)
        # The usual bound on what rounding does to a Gram matrix; without any variance there is nothing to shift.
        shift = 11 * (size * n + size * (size + 1)) * np.finfo(float).eps * np.linalg.norm(found, 2) if not factors else 0.0
        factors.append(shifted_factor(found, shift or np.finfo(float).eps * max(np.trace(found), np.finfo(float).tiny)))
    upper = np.eye(size)
    for factor in factors:
        upper = factor @ upper
    # Where the vectors don't vary, the rows found are not orthonormal but zero. Their own Gram matrix puts that right.
    values, axes = np.linalg.eigh(gram(factors))
    _, singular, turned = np.linalg.svd(np.sqrt(np.maximum(values, 0))[:, None] * axes.T @ upper)
    return singular**2 / n, turned.T


def whitened(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Vectors along their first principal axes, each scaled to unit variance.

    Vectors are first rounded down to multiples of 1/256 and counted in these steps. The axes are fitted to every
    distinct vector once, so copies don't pull them. Returns for each vector and component, numbered from 1 by falling
    variance:

    * ``n``, the number of distinct vectors, and ``deviation``, the exact squared distance of n times the vector from
      the sum of all distinct ones, or null where it doesn't fit a long;
    * ``whitened``, the vector's place along the axis in standard deviations;
    * ``explained``, the axis's share of all variance;
    * ``identity_error``, measured over the distinct vectors: how far the covariance of ``whitened`` is from the
      identity matrix at worst.

    Rows whose vector is null, empty or holds null or non-finite entries are left out, and so are vectors of another
    length than most (of several such lengths, the greatest). There are fewer components where the vectors vary in fewer
    directions, and no rows at all where they don't vary. Keys may be null or repeated; other columns are not read.
    Entries must be below 2**44.
    """
    schema = "n long, component int, deviation long, whitened double, explained double, identity_error double"
    rows = save(whole_steps(vectors, key, vector), "steps")
    kind = rows.schema["key"].dataType.simpleString()
    rows = of_common_length(rows)
    distinct = save(rows.select("steps").distinct(), "distinct-steps")
    n = distinct.count()
    if not n:
        return rows.sparkSession.createDataFrame([], f"key {kind}, {schema}").withColumnRenamed("key", key)
    sums = _summed(distinct, lambda batch: batch.sum(axis=0), "<i8")
    variances, axes = principal_axes(distinct, n, sums)
    total = variances.sum()
    varying = int((variances > total * len(sums) * np.finfo(float).eps).sum())
    count = min(components, varying)
    scaled = axes[:, :count] / np.sqrt(variances[:count])
    mean = sums / n

    def spread(batch: np.ndarray) -> np.ndarray:
        found = (batch - mean) @ scaled
        return (found.T @ found).ravel()

    error = float(np.abs(_summed(distinct, spread, "<f8").reshape(count, count) / n - np.eye(count)).max()) if count else 0.0
    exact = [int(s) for s in sums]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not count:
                continue
            steps = matrix(batch.column(1))
            # Python's own integers take over where 64 bits might not do.
            room = (n * int(np.abs(steps).max()) + max(map(abs, exact))) ** 2 * len(exact) < 2**63
            away = n * (steps if room else steps.astype(object)) - np.array(exact, np.int64 if room else object)
            deviation = (away * away).sum(axis=1)
            places = (steps - mean) @ scaled
            each = np.repeat(np.arange(len(batch)), count)
            numbers = np.tile(np.arange(count), len(batch))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)), pa.array(np.full(len(each), n)), pa.array((numbers + 1).astype(np.int32)),
                    pa.array([d if d < 2**63 else None for d in deviation[each].tolist()], pa.int64()), pa.array(places.ravel()),
                    pa.array(variances[numbers] / total), pa.array(np.full(len(each), error)),
                ],
                ["key", "n", "component", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, f"key {kind}, {schema}").withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their first four principal axes."""
    return whitened(read_table(spark, data_dir, "embeddings"))
