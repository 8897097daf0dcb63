"""Hard negatives: rows of other labels that are nearly as close to an anchor as its own positives.

Vectors are searched through an inverted multi-index. Each half of the dimensions has a codebook of its own, and a pair
of centres, one from each, names a cell. A heap walks through the cells by falling bound: what the two halves of a cell
can score at most, the spread of its rows around the centres included. The walk ends when no cell left can change the
result, so the index saves work but never loses a row.

Rows are dealt into shards of bounded size and anchors into blocks; one task at a time indexes a shard and searches it for
a block of anchors. The best of all shards are then merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlpipes.llm.groups import save
from sqlpipes.llm.whitening import matrix, of_common_length, whole_steps
from sqlpipes.operators.topn import top_n

POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this percentage of the positive's score, and no more than the positive.
LEAST_PERCENT = 80

SHARD_ROWS = 1 << 14
BLOCK_ANCHORS = 1 << 11
# Centres of each half, fitted to a sample of this many vectors. They decide only how fast a search ends.
CENTRES = 16
SAMPLE = 4096


def fit_centres(vectors: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``vectors`` by Lloyd's algorithm from evenly spaced starts."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)]
    for _ in range(rounds):
        nearest = _nearest(vectors, centres)
        filled = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres = np.where(filled[:, None] > 0, sums / np.maximum(filled, 1)[:, None], centres)
    return centres


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


class MultiIndex:
    """Rows of one shard in cells named by the nearest centre of each half."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.cut = books[0].shape[1]
        self.books, self.radii, codes = books, [], []
        for half, book in zip((vectors[:, : self.cut], vectors[:, self.cut :]), books):
            nearest = _nearest(half, book)
            radius = np.zeros(len(book))
            np.maximum.at(radius, nearest, np.linalg.norm(half - book[nearest], axis=1))
            self.radii.append(radius)
            codes.append(nearest)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.ends = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def walk(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Filled cells as ``(bound, rows)``, the bound on their rows' scores falling from cell to cell."""
        halves = (query[: self.cut], query[self.cut :])
        bounds = [book @ half + radius * np.linalg.norm(half) for book, half, radius in zip(self.books, halves, self.radii)]
        # Rounding must not push a bound below a score that reaches it.
        slack = 1e-9 * (1 + sum(np.abs(b).max() for b in bounds))
        first, second = (np.argsort(-b, kind="stable") for b in bounds)
        upper, right = bounds[0][first].tolist(), bounds[1][second].tolist()
        heap = [(-(upper[0] + right[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(right):
                heapq.heappush(heap, (-(upper[i] + right[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(upper):
                heapq.heappush(heap, (-(upper[i + 1] + right[0]), i + 1, 0))
            cell = first[i] * len(right) + second[j]
            if self.ends[cell] < self.ends[cell + 1]:
                yield slack - bound, slice(self.ends[cell], self.ends[cell + 1])


class Best:
    """The best few ``(score, id)`` within a range of scores; of equal scores, smaller ids come first."""

    def __init__(self, count: int, low: float = -np.inf, high: float = np.inf):
        self.count, self.low, self.high = count, low, high
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def needs(self, bound: float) -> bool:
        """Whether rows that score up to ``bound`` can still change the result."""
        return bound >= self.low and (len(self.ids) < self.count or bound >= self.scores[-1])

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        least = self.scores[-1] if len(self.ids) == self.count else self.low
        fit = (scores >= max(least, self.low)) & (scores <= self.high)
        if fit.any():
            scores, ids = np.concatenate([self.scores, scores[fit]]), np.concatenate([self.ids, ids[fit]])
            order = np.lexsort((ids, -scores))[: self.count]
            self.scores, self.ids = scores[order], ids[order]


def find_positives(index: MultiIndex, anchor: int, label: int, query: np.ndarray, count: int) -> Best:
    """The anchor's closest other rows of its own label."""
    best = Best(count)
    for bound, rows in index.walk(query):
        if not best.needs(bound):
            break
        own = (index.labels[rows] == label) & (index.ids[rows] != anchor)
        best.add(index.vectors[rows][own] @ query, index.ids[rows][own])
    return best


def find_negatives(index: MultiIndex, label: int, query: np.ndarray, scores: list[int], count: int, percent: int) -> list[Best]:
    """For each positive's score, the closest rows of other labels within its window."""
    windows = [Best(count, -(-percent * score // 100), score) for score in scores]
    # Nothing lies between the two ends of a window whose score is negative.
    for bound, rows in index.walk(query):
        waiting = [w for w in windows if w.low <= w.high and w.needs(bound)]
        if not waiting:
            break
        other = index.labels[rows] != label
        found, ids = index.vectors[rows][other] @ query, index.ids[rows][other]
        for window in waiting:
            window.add(found, ids)
    return windows


def _books(rows: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    sample = rows.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).select("steps").collect()
    if not sample:
        return None
    vectors = matrix(pa.array([bytes(r.steps) for r in sample], pa.binary())).astype(np.float64)
    cut = (vectors.shape[1] + 1) // 2
    return fit_centres(vectors[:, :cut], CENTRES), fit_centres(vectors[:, cut:], CENTRES)


Search = Callable[[MultiIndex, dict, np.ndarray], list[tuple]]


def _searched(rows: DataFrame, anchors: DataFrame, total: int, queries: int, books, search: Search, schema: str) -> DataFrame:
    """What ``search(index, anchor, vector)`` finds for every anchor in every shard of ``rows``."""
    shards, blocks = -(-total // SHARD_ROWS), -(-queries // BLOCK_ANCHORS)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(n)).cast("int")

    nothing = F.lit(None).cast(anchors.schema["positives"].dataType)
    indexed = rows.select(dealt(shards).alias("shard"), every(blocks).alias("block"), F.lit(0).alias("asks"), "key", "label", "steps", nothing.alias("positives"))
    asking = anchors.select(dealt(blocks).alias("block"), every(shards).alias("shard"), F.lit(1).alias("asks"), "key", "label", "steps", "positives")
    tile = ["shard", "block"]
    tiles = indexed.unionByName(asking).repartition(shards * blocks, *tile).sortWithinPartitions(*tile, "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, waiting, index = None, [], None
        for batch in batches:
            shard, block, asks = (batch.column(c).to_numpy() for c in range(3))
            # Batches are cut where the tile or the kind of row changes.
            cuts = np.flatnonzero(np.diff(shard) | np.diff(block) | np.diff(asks)) + 1
            out = []
            for lo, hi in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(lo, hi - lo)
                if at != (shard[lo], block[lo]):
                    at, waiting, index = (shard[lo], block[lo]), [], None
                if not asks[lo]:
                    waiting.append((part.column(3).to_numpy(), part.column(4).to_numpy(), matrix(part.column(5)).astype(np.float64)))
                    continue
                if index is None and waiting:
                    index, waiting = MultiIndex(*(np.concatenate(c) for c in zip(*waiting)), books), []
                if index is not None:
                    vectors = matrix(part.column(5)).astype(np.float64)
                    for anchor, vector in zip(part.select(["key", "label", "positives"]).to_pylist(), vectors):
                        out += search(index, anchor, vector)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

    names = [field.split()[0] for field in schema.split(", ")]
    return tiles.mapInArrow(run, schema)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, percent: int = LEAST_PERCENT,
) -> DataFrame:
    """For every anchor and each of its closest positives, the closest negatives that are hard but not too close.

    Vectors are rounded down to multiples of 1/256, and a score is the inner product of two vectors counted in these
    steps, a whole number. Higher scores come first; of equal ones, the smaller key. An anchor's positives are its first
    ``positives`` other rows of the same integer label. For each, the first ``negatives`` rows of other labels are
    returned whose score is at least ``percent`` of the positive's and not above it: ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without a key or label, with a null or empty vector, one with null or non-finite entries, or one of another
    length than most take no part. Copies of a vector count as rows of their own. An anchor without positives, or a
    positive without negatives in its window, gives no rows. Keys must be unique integers; other columns are not read.
    """
    known = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    marks = F.struct(
        F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    steps = whole_steps(known.select(marks.alias("row"), F.col(vector).alias("vector")), "row", "vector")
    rows = save(steps.select("key.*", "steps"), "steps")
    rows = of_common_length(rows)
    total, queries = rows.agg(F.count("*"), F.count_if("anchor")).first()
    found = "anchor_id long, positive_id long, positive_score long"
    out = f"{found}, negative_id long, negative_score long"
    if not queries:
        return rows.sparkSession.createDataFrame([], out).select("anchor_id", "positive_id", F.lit(0).alias("rank"), "negative_id", "positive_score", "negative_score")
    books = _books(rows)

    def own(index: MultiIndex, anchor: dict, query: np.ndarray) -> list[tuple]:
        best = find_positives(index, anchor["key"], anchor["label"], query, positives)
        return [(anchor["key"], int(i), int(s)) for i, s in zip(best.ids, best.scores)]

    def others(index: MultiIndex, anchor: dict, query: np.ndarray) -> list[tuple]:
        scores = [p["positive_score"] for p in anchor["positives"]]
        windows = find_negatives(index, anchor["label"], query, scores, negatives, percent)
        return [
            (anchor["key"], p["positive_id"], p["positive_score"], int(i), int(s))
            for p, window in zip(anchor["positives"], windows)
            for i, s in zip(window.ids, window.scores)
        ]

    anchors = rows.where("anchor").select("key", "label", "steps")
    pair = "array<struct<positive_id:long,positive_score:long>>"
    asking = anchors.withColumn("positives", F.lit(None).cast(pair))
    closest = top_n(
        _searched(rows, asking, total, queries, books, own, found), ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], positives
    )
    lists = closest.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = save(anchors.join(lists, F.col("key") == F.col("anchor_id")).drop("anchor_id"), "positives")
    near = _searched(rows, asking, total, queries, books, others, out)
    ranked = top_n(near, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")], negatives)
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
