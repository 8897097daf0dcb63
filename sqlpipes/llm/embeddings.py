"""Near-duplicate embeddings by quantised tile products.

Vectors of one label are compared tile by tile. A tile multiplies vectors rounded to 8-bit integers; each vector knows
how far rounding moved it, which bounds the error of every product rigorously. Pairs whose bound clears the threshold on
either side are settled, and only the rest is computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlpipes.llm.arrays import mix
from sqlpipes.llm.components import components
from sqlpipes.llm.groups import save, with_group_values
from sqlpipes.sources.tables import read_table

COSINE = 0.93
TILE_ROWS = 256


def _prepared(rows: DataFrame) -> DataFrame:
    """Vectors as raw numbers with two checksums; ``size`` is 0 for those that can't be compared."""

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2)
            sizes, raw = np.zeros(len(vectors), np.int64), [b""] * len(vectors)
            sums = np.zeros((2, len(vectors)), np.uint64)
            for i, (label, vector) in enumerate(zip(batch.column(1), vectors)):
                if not label.is_valid or not vector.is_valid:
                    continue
                values = vector.values.to_numpy(zero_copy_only=False)
                if len(values) and np.isfinite(values).all() and values.any():
                    # Adding 0 turns a negative zero into a positive one, so equal vectors have equal bytes.
                    values = values + values.dtype.type(0)
                    sizes[i], raw[i] = len(values), values.tobytes()
                    codes = mix(values.astype(np.float64).view(np.uint64)) + np.arange(len(values), dtype=np.uint64)
                    sums[:, i] = mix(codes).sum(dtype=np.uint64), mix(~codes).sum(dtype=np.uint64)
            columns = [batch.column(0), batch.column(1), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), pa.array(raw, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "label", "size", "sum_one", "sum_two", "vector"])

    return rows.mapInArrow(prepare, "key long, label long, size long, sum_one long, sum_two long, vector binary")


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale that turns them into unit vectors, and the length of what rounding left out."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def similar_pairs(left: np.ndarray, right: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of ``left`` and ``right`` have at least this cosine in double precision, as a matrix."""
    # Scaling by a power of two is exact and keeps squares of huge or tiny components in range.
    left, right = (v * np.exp2(-np.frexp(np.abs(v).max(axis=1, keepdims=True))[1]) for v in (left, right))
    (a, scale_a, off_a), (b, scale_b, off_b) = quantised(left), quantised(right)
    # Products of 8-bit integers are exact in single precision as long as their sum stays below 2**24.
    kind = np.float32 if a.shape[1] * 127**2 < 2**24 else np.float64
    near = (a.astype(kind) @ b.astype(kind).T) * scale_a[:, None] * scale_b
    slack = off_a[:, None] + off_b * (1 + off_a[:, None]) + 1e-9
    sure = near - slack >= cosine
    i, j = np.nonzero((near + slack >= cosine) & ~sure)
    for lo in range(0, len(i), 1 << 16):
        p, q = i[lo : lo + (1 << 16)], j[lo : lo + (1 << 16)]
        exact = (left[p] * right[q]).sum(axis=1) / (np.linalg.norm(left[p], axis=1) * np.linalg.norm(right[q], axis=1))
        sure[p, q] = exact >= cosine
    return sure


def _compare(tiles: DataFrame, cosine: float) -> DataFrame:
    """Per tile: ``links`` of each vector, counted with copies, and pairs ``(key, other)`` that connect what is linked."""

    def close(rows: list[tuple], low: int, high: int) -> list[tuple]:
        size = rows[0][1]
        own, key, copies = (np.array([r[c] for r in rows]) for c in (4, 5, 6))
        data = b"".join(r[7] for r in rows)
        kind = np.float32 if len(data) == 4 * size * len(rows) else np.float64
        vectors = np.frombuffer(data, kind).reshape(len(rows), size).astype(np.float64)
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        if not len(left) or not len(right):
            return []
        similar = similar_pairs(vectors[left], vectors[right], cosine)
        if low == high:
            np.fill_diagonal(similar, False)
        out = [(int(k), int(n), None) for k, n in zip(key[left], similar @ copies[right]) if n]
        if low != high:
            out += [(int(k), int(n), None) for k, n in zip(key[right], similar.T @ copies[left]) if n]
        # A spanning forest of the tile, found by walking from each vector to those not yet reached.
        fresh_left, fresh_right = np.ones(len(left), bool), np.ones(len(right), bool)
        for root in range(len(left)):
            if not fresh_left[root]:
                continue
            fresh_left[root] = False
            front = [(root, True)]
            while front:
                at, on_left = front.pop()
                fresh, found = (fresh_right, similar[at]) if on_left else (fresh_left, similar[:, at])
                reached = np.flatnonzero(found & fresh)
                fresh[reached] = False
                a, b = (left[at], right[reached]) if on_left else (right[at], left[reached])
                out += [(int(key[a]), 0, int(key[x])) for x in b]
                front += [(int(r), not on_left) for r in reached]
        return out

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, rows = None, []
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:4] != tile:
                    out += close(rows, *tile[2:]) if rows else []
                    tile, rows = row[:4], []
                rows.append(row)
            if out:
                yield result(out)
        if rows and (out := close(rows, *tile[2:])):
            yield result(out)

    def result(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["key", "links", "other"])

    return tiles.mapInArrow(compare, "key long, links long, other long")


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = COSINE) -> DataFrame:
    """Groups of near-duplicate vectors; the smallest key of each group stays.

    Vectors of equal integer labels are linked if their cosine is at least ``cosine``. Returns one row per input row:
    the key, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest key that can be reached,
    itself included) and ``kept``. Vectors that are null, empty or zero, hold null or non-finite components, have no
    label or another length than the rest are linked with nothing. Equal vectors are compared once and counted with
    all their copies. Keys must be unique integers; other columns are not read.

    All pairs of a label are compared, so the work grows with the square of the largest label; it is spread over
    tiles of bounded size.
    """
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
    found = save(_prepared(rows), "vectors")
    total = found.count()
    valid = found.where("size > 0")
    classes = with_group_values(
        valid.select("key", "label", "size", "sum_one", "sum_two"),
        ["label", "size", "sum_one", "sum_two"],
        {"first": F.min("key"), "copies": F.count("key")},
        total,
        "key",
    )
    classes = save(classes, "vector-classes")
    firsts = valid.join(classes.where("key = first").select("key", "copies"), "key")
    sizes = firsts.groupBy("label", "size").agg(F.ceil(F.count("*") / TILE_ROWS).alias("blocks"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).alias("block")
    blocked = firsts.join(sizes, ["label", "size"]).select("*", block)
    dealt = blocked.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    tiles = dealt.select("label", "size", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "key", "copies", "vector")
    tile = ["label", "size", "low", "high"]
    links = save(_compare(tiles.repartition(*tile).sortWithinPartitions(*tile), cosine), "vector-links")

    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    reached = components(links.where("other is not null").select(F.col("key").alias("a"), F.col("other").alias("b")))
    known = counted.join(reached.withColumnRenamed("id", "key"), "key", "left").withColumnRenamed("key", "linked")
    marked = classes.join(known, classes["key"] == known["linked"], "left").select("key", "copies", F.col("first").alias("class"), "links", "component")
    grouped = with_group_values(marked, ["class"], {"lowest": F.min("key"), "near": F.min("component"), "others": F.max("links"), "same": F.max("copies")}, total, "key")
    linked = grouped.select("key", (F.coalesce("others", F.lit(0)) + F.col("same") - 1).alias("n_links"), F.coalesce("near", "lowest").alias("component_id"))
    alone = found.where("size = 0").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    out = linked.unionByName(alone)
    return out.select(F.col("key").alias(key), "n_links", "component_id", (F.col("key") == F.col("component_id")).alias("kept"))


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings, with the one of each group that stays."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
