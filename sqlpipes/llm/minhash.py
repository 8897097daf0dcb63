"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct word shingles. Two small collections of hash groups are computed per document, and
the keys of the search tables are all combinations of a group from the first with one from the second: ``side`` x
``side`` tables for the price of 2 x ``side`` groups. Documents that share a key are candidates, and every link is
confirmed on the full sets.

Documents with equal sets are searched once. Candidates are never written out as pairs: the documents that meet a common
neighbour are compared in square tiles of bounded size, and a tile returns no more links than hold its documents
together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlpipes.llm.arrays import find_words, flat_text, lower_ascii, mix, pieces, shingle_hashes, span_hashes
from sqlpipes.llm.components import components
from sqlpipes.llm.groups import save, with_group_values
from sqlpipes.operators.sizing import small_side
from sqlpipes.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
# The keys of the tables hold GROUP + GROUP hashes; there are enough tables to find a pair with this probability.
GROUP, RECALL = 3, 0.999
TILE_ROWS = 128
# Documents per step, so that a document's number and 52 bits of a shingle's hash fit into one sortable integer.
_ROWS = 4096
_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False


def table_side(percent: int) -> int:
    """The smallest ``side`` whose tables find a pair that is just similar enough with a probability of ``RECALL``."""
    missed, side = 1 - (percent / 100) ** GROUP, 1
    while (1 - missed**side) ** 2 < RECALL:
        side += 1
    return side


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, shingles, offsets)``: the sorted distinct shingles of every text, as 52-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with fewer than ``size`` words is
    one shingle, a text without words has none.
    """
    data, ends = flat_text(column)
    for first, last in pieces(ends):
        for lo in range(first, last, _ROWS):
            hi = min(lo + _ROWS, last)
            part, offsets = lower_ascii(data[ends[lo] : ends[hi]]), ends[lo : hi + 1] - ends[lo]
            starts, stops, texts = find_words(part, offsets, _WORD)
            found, bounds = shingle_hashes(span_hashes(part, starts, stops), texts, size)
            row = np.repeat(np.arange(hi - lo, dtype=np.uint64), np.diff(bounds))
            both = np.sort(row << np.uint64(52) | found >> np.uint64(12))
            both = both[np.append(True, both[1:] != both[:-1])] if len(both) else both
            counts = np.bincount((both >> np.uint64(52)).astype(np.int64), minlength=hi - lo)
            yield lo, hi, both & np.uint64((1 << 52) - 1), np.concatenate([[0], np.cumsum(counts)])


def _per_text(values: np.ndarray, offsets: np.ndarray, reduce: np.ufunc) -> np.ndarray:
    """``reduce`` over the values of each text; 0 for texts without values."""
    out = np.zeros(len(offsets) - 1, np.uint64)
    some = np.flatnonzero(np.diff(offsets))
    if len(some):
        out[some] = reduce.reduceat(values, offsets[some])
    return out


def sketches(docs: DataFrame, key: str, text: str, size: int, side: int) -> DataFrame:
    """``key``, set size ``n``, two checksums of the whole set, and the two collections ``one`` and ``two`` of groups."""
    factors = np.random.default_rng(5).integers(1, 2**63, 2 * side * GROUP, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, shingles, offsets in shingle_sets(batch.column(1), size):
                sums = [_per_text(v, offsets, np.add) for v in (mix(shingles), mix(~shingles))]
                smallest = [_per_text(mix(shingles * f), offsets, np.minimum) for f in factors]
                groups = []
                for g in range(2 * side):
                    joined = np.zeros(hi - lo, np.uint64)
                    for h in smallest[g * GROUP : (g + 1) * GROUP]:
                        joined = mix(joined * np.uint64(31) + h)
                    groups.append(joined.view(np.int64))
                lists = [
                    pa.ListArray.from_arrays(np.arange(0, (hi - lo + 1) * side, side, dtype=np.int32), pa.array(np.stack(half, axis=1).ravel()))
                    for half in (groups[:side], groups[side:])
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], pa.array(np.diff(offsets)), *(pa.array(s.view(np.int64)) for s in sums), *lists],
                    ["key", "n", "sum_one", "sum_two", "one", "two"],
                )

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(sketch, "key long, n long, sum_one long, sum_two long, one array<long>, two array<long>")


def meeting_points(sets: DataFrame) -> DataFrame:
    """``key`` with ``hubs``: for each document, the hubs around which it meets candidates, and how many meet there.

    Two documents that share a table key share a hub. The hub of a key is the document with most company in all tables,
    so a large group of copies gathers around few hubs instead of one per table. A document has at most one hub per
    table.
    """
    tables = F.flatten(F.transform("one", lambda a, i: F.transform("two", lambda b, j: F.xxhash64(a, b, i, j))))
    keys = sets.select("key", F.explode(tables).alias("table_key"))
    shared = keys.groupBy("table_key").agg(F.count("*").alias("company")).where("company > 1")
    met = save(keys.join(shared, "table_key"), "minhash-keys")
    weights = met.groupBy("key").agg(F.sum("company").alias("weight"))
    hubs = met.join(weights, "key").groupBy("table_key").agg(F.max(F.struct("weight", -F.col("key")))["col2"].alias("hub"))
    around = met.join(hubs, "table_key").select("key", (-F.col("hub")).alias("hub")).distinct()
    around = save(around, "minhash-hubs")
    sizes = around.groupBy("hub").agg(F.count("*").alias("members"))
    return around.join(sizes, "hub").groupBy("key").agg(F.collect_list(F.struct("hub", "members")).alias("hubs"))


def _tiles(key: int, hub: int, members: int) -> list[tuple[int, int]]:
    """The tiles of a hub in which a document takes part: its own block against every block."""
    blocks = -(-members // TILE_ROWS)
    own = int(mix(np.array([key ^ hub], np.int64).view(np.uint64))[0] % np.uint64(blocks))
    return [(min(own, other), max(own, other)) for other in range(blocks)]


def _tile_links(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the documents of a tile as all its similar pairs do."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    row, column = row[keep], shared[column[keep]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 1 << 14
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [lo, lo + width])
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - lo)), np.float32)
        part[row[a:b], column[a:b] - lo] = 1
        common += part @ part.T
    both = common.astype(np.int64)
    similar = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    links, waiting = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        if not waiting[root]:
            continue
        waiting[root] = False
        front = [root]
        while front:
            at = front.pop()
            found = np.flatnonzero(similar[at] & waiting)
            waiting[found] = False
            links += [(int(keys[at]), int(keys[f])) for f in found]
            front += found.tolist()
    return links


def confirmed_links(docs: DataFrame, hubs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between documents with a common hub whose full sets are similar enough."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["hub", "low", "high", "key", "shingles"]
        for batch in batches:
            ids, around = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for lo, hi, shingles, offsets in shingle_sets(batch.column(1), size):
                rows = []
                for i in range(lo, hi):
                    own = shingles[offsets[i - lo] : offsets[i - lo + 1]].tobytes()
                    for h in around[i]:
                        rows += [(h["hub"], a, b, ids[i], own) for a, b in _tiles(ids[i], h["hub"], h["members"])]
                        if len(rows) > 2000:
                            yield _batch(rows, names)
                            rows = []
                if rows:
                    yield _batch(rows, names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, keys, sets, links = None, [], [], []
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in range(5)]
            for hub, low, high, k, shingles in zip(*columns):
                if (hub, low, high) != tile:
                    if len(keys) > 1:
                        links += _tile_links(np.array(keys), sets, percent)
                    tile, keys, sets = (hub, low, high), [], []
                keys.append(k)
                sets.append(np.frombuffer(shingles, np.uint64))
            if links:
                yield _batch(links, ["a", "b"])
                links = []
        if len(keys) > 1 and (links := _tile_links(np.array(keys), sets, percent)):
            yield _batch(links, ["a", "b"])

    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    # Most documents meet nobody; their texts are left out before any text is moved.
    hubs = save(hubs, "minhash-meetings")
    texts = texts.join(small_side(hubs.select("key")), "key", "left_semi")
    dealt = texts.join(hubs, "key").select("key", "text", "hubs").mapInArrow(deal, "hub long, low long, high long, key long, shingles binary")
    tiles = dealt.repartition("hub", "low", "high").sortWithinPartitions("hub", "low", "high")
    return tiles.mapInArrow(compare, "a long, b long")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Groups of near-duplicate documents; the smallest key of each group stays.

    Documents are linked if their common shingles are at least ``percent`` of those either has. Returns one row per
    input row: the key, ``n_shingles``, ``component_id`` (the smallest key that can be reached by links, itself
    included) and ``kept``. Null, empty and blank texts have no shingles and are linked with nothing. Keys must be
    unique integers; other columns are not read.
    """
    found = save(sketches(docs, key, text, size, table_side(percent)), "minhash-sketches")
    some, none = found.where("n > 0"), found.where("n = 0")
    total = found.count()
    same = with_group_values(some.select("key", "n", "sum_one", "sum_two"), ["n", "sum_one", "sum_two"], {"first": F.min("key"), "n_shingles": F.first("n")}, total, "key")
    same = save(same, "minhash-classes")
    firsts = same.where("key = first").select("key")
    links = confirmed_links(docs, meeting_points(some.join(firsts, "key")), key, text, size, percent)
    reached = components(links).withColumnRenamed("id", "first")
    joined = with_links(same, reached, total)
    alone = none.select("key", F.lit(0).cast("long").alias("n_shingles"), F.col("key").alias("component_id"))
    out = joined.unionByName(alone)
    return out.select(F.col("key").alias(key), "n_shingles", "component_id", (F.col("key") == F.col("component_id")).alias("kept"))


def with_links(same: DataFrame, reached: DataFrame, total: int) -> DataFrame:
    """Members of equal-set classes with the component of their class.

    Only the first member of a class takes part in links; the others follow it through an aggregate per class, which
    spreads a class that holds much of the table.
    """
    firsts = same.join(reached, (same["key"] == reached["first"]) & (same["key"] == same["first"]), "left")
    marked = firsts.select("key", "n_shingles", same["first"].alias("class"), "component")
    grouped = with_group_values(marked, ["class"], {"lowest": F.min("key"), "linked": F.min("component")}, total, "key")
    return grouped.select("key", "n_shingles", F.coalesce("linked", "lowest").alias("component_id"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents, with the one of each group that stays."""
    return near_groups(read_table(spark, data_dir, "documents"))
