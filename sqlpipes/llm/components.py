"""Connected components of a graph whose edges are rows, without gathering any of them in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlpipes.llm.groups import save, with_group_values


def _towards_smallest(edges: DataFrame, total: int) -> DataFrame:
    """Edges ``(a, b)`` with the smallest neighbour ``m`` of ``a``, itself included."""
    keyed = edges.select("a", "b", F.col("a").alias("own"))
    found = with_group_values(keyed, ["a"], {"m": F.min("b")}, total, "b")
    return found.select(F.col("own").alias("a"), "b", F.least("own", "m").alias("m"))


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of an edge ``(a, b)``; the component is the smallest id that can be reached.

    Each round hooks all larger neighbours of a vertex, then all smaller ones, to its smallest neighbour, until every
    vertex hangs on the smallest of its component. The number of rounds grows with the logarithm of the graph, and each
    is written out. Loops and repeated edges are allowed; ends must not be null.
    """
    edges = save(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        total, check = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not total or (total, check) == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = total, check
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_smallest(both, 2 * total).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = save(large.where("a <> b").distinct(), "components")
        small = _towards_smallest(large, total)
        moved = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(small.select("a", F.col("m").alias("b")))
        edges = save(moved.where("a <> b").distinct(), "components")
