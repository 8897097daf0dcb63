"""Whitened vectors against an eigendecomposition of the covariance of all vectors in memory."""

from __future__ import annotations

import os

import numpy as np
import pytest

from sqlpipes.llm.whitening import whitened
from tests.conftest import data_root

SCHEMA = "vec_id long, embedding array<float>, label int, key string, steps long, n long, component int"


def usable(vector) -> bool:
    return vector is not None and len(vector) > 0 and all(x is not None and np.isfinite(x) for x in vector)


def check(vectors: list[tuple[int, list]], rows: list, components: int = 4) -> None:
    steps = [(i, np.floor(256 * np.array(v, np.float64)).astype(int)) for i, v in vectors if usable(v)]
    fitted = np.array(sorted({tuple(v) for _, v in steps}))
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    count = min(components, int((values > 1e-9 * values.sum()).sum()))
    assert len(rows) == count * len(steps)
    found = {(r.vec_id, r.component): r for r in rows}
    for c in range(count):
        ours = np.array([found[i, c + 1].whitened for i, _ in steps])
        theirs = np.array([(v - sums / n) @ axes[:, c] for _, v in steps]) / np.sqrt(values[c])
        np.testing.assert_allclose(ours if ours @ theirs > 0 else -ours, theirs, atol=1e-7)
        np.testing.assert_allclose([found[i, c + 1].explained for i, _ in steps], values[c] / values.sum(), rtol=1e-9)
    for i, v in steps:
        row = found.get((i, 1))
        assert row is None or (row.n, row.deviation) == (n, sum(int(d) ** 2 for d in n * v - sums))
        assert row is None or row.identity_error < 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings(spark, folder):
    table = spark.read.parquet(os.path.join(data_root(), folder, "embeddings.parquet"))
    check([(r.vec_id, r.embedding) for r in table.collect()], whitened(table).collect())


def vectors_of(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", 2, 3, 4) for i, v in vectors], SCHEMA)


def test_ill_conditioned_and_flat_directions(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(400, 3)) * [3e3, 40, 0.5]
    # The fourth entry is the sum of two others, the fifth never changes.
    whole = np.floor(base)
    vectors = [(i, [*map(float, v), float(v[0] + v[1]), 7.0]) for i, v in enumerate(whole)]
    vectors += [(1000 + i, v) for i, (_, v) in enumerate(vectors[:50])] + [(2000 + i, vectors[0][1]) for i in range(300)]
    check(vectors, whitened(vectors_of(spark, vectors)).collect())


def test_deviation_beyond_a_long_is_null(spark):
    rows = whitened(vectors_of(spark, [(1, [2.0**40, 1.0]), (2, [0.0, 2.0])])).collect()
    assert {(r.vec_id, r.deviation) for r in rows} == {(1, None), (2, None)}


def test_odd_vectors(spark):
    vectors = [(1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0])]
    assert whitened(vectors_of(spark, vectors)).collect() == []
    assert whitened(vectors_of(spark, [])).collect() == []
    assert whitened(vectors_of(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect() == []
    mixed = [(1, [0.0, -0.0]), (2, [1.0, 2.0]), (3, [0.5, -2.0]), (4, [1.0, 2.0, 3.0])]
    check(mixed[:3], whitened(vectors_of(spark, vectors + mixed)).collect())
