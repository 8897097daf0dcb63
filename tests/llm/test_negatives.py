"""Hard negatives against all inner products in memory."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sqlpipes.llm import negatives
from sqlpipes.llm.negatives import hard_negatives
from tests.conftest import data_root

SCHEMA = "vec_id long, embedding array<float>, label int, key string, steps long, row int, anchor boolean"


def brute_force(rows: list[tuple], step: int) -> set[tuple]:
    usable = [
        (i, lab, [int(np.floor(256 * float(x))) for x in v])
        for i, v, lab in rows
        if lab is not None and v and all(x is not None and np.isfinite(x) for x in v)
    ]
    ids, labels, vectors = (np.array(c, np.int64) for c in zip(*usable))
    out = set()
    for at in np.flatnonzero(ids % step == 0):
        scores = vectors @ vectors[at]
        order = np.lexsort((ids, -scores))
        own = [i for i in order if labels[i] == labels[at] and i != at][:5]
        for p in own:
            others = [i for i in order if labels[i] != labels[at] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            out |= {(int(ids[at]), int(ids[p]), r, int(ids[i]), int(scores[p]), int(scores[i])) for r, i in enumerate(others, 1)}
    return out


def rows_of(frame) -> list[tuple]:
    return [(r.anchor_id, r.positive_id, r.rank, r.negative_id, r.positive_score, r.negative_score) for r in frame.collect()]


def check(found: list[tuple], want: set[tuple]) -> None:
    assert len(found) == len(want) and set(found) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings_in_several_shards_and_blocks(spark, folder, monkeypatch):
    monkeypatch.setattr(negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 20)
    table = spark.read.parquet(os.path.join(data_root(), folder, "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    check(rows_of(hard_negatives(table, F.col("vec_id") % 10 == 0)), brute_force(rows, 10))


def test_copies_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.integers(-2, 3, 5)], int(draw.integers(0, 3))) for i in range(300)]
    rows += [(1000 + i, [2.0, 1.0, 0.0, 0.0, 1.0], i % 3) for i in range(200)]
    rows += [(2000, None, 1), (2010, [], 1), (2020, [1.0, None, 1.0, 1.0, 1.0], 1), (2030, [float("nan")] * 5, 1), (2040, [1.0] * 5, None)]
    rows += [(3000, [0.0] * 5, 2), (3010, [1.0] * 5, 77)]
    frame = spark.createDataFrame([(i, v, lab, "x", 1, 2, None) for i, v, lab in rows], SCHEMA)
    check(rows_of(hard_negatives(frame, F.col("vec_id") % 10 == 0)), brute_force(rows, 10))
    assert hard_negatives(frame.limit(0), F.lit(True)).collect() == []
    assert hard_negatives(frame, F.lit(None).cast("boolean")).collect() == []
