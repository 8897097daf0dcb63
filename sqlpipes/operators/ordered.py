"""Ordered scans per key that stay parallel when one key is hot.

A window ``PARTITION BY key ORDER BY t`` sends every row of a key to one
task. When one account holds a third of all events that task holds a third
of the data. These helpers split each key into time segments, run the window
inside each (key, segment) and repair the segment borders from a small
per-segment summary, whose size grows with the number of segments, not
with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlpipes.sources.files import staged


def _order_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def _with_summary(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """``rows`` with the ``summary`` of their segment.

    Both sides lie by key and segment already. Summaries grow with the rows, and Spark would broadcast them through the
    driver whenever it takes them for small.
    """
    return rows.join(summary.hint("merge"), [key, "_seg"], "left")


def with_neighbours(
    df: DataFrame,
    key: str,
    order: list[str],
    cols: list[str],
    segment: Column,
    prev: bool = True,
    next_: bool = True,
    first: bool = False,
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each column in ``cols``.

    With ``first``, also add ``first_<c>``: the values of the key's first row.

    Neighbours are the previous and next rows of the same ``key`` in
    ``order`` (which must be a total order within a key). ``segment`` is a
    column that is monotone in ``order``, such as the hour of a timestamp.
    """
    seg = df.withColumn("_seg", segment)
    w = Window.partitionBy(key, "_seg").orderBy(*order)
    vals = F.struct(*[F.col(c) for c in cols])
    seg = seg.withColumn("_vals", vals)
    # _vals is never NULL, so a NULL neighbour marks the segment's first or
    # last row.
    seg = seg.withColumn("_prev_in", F.lag("_vals").over(w)).withColumn(
        "_next_in", F.lead("_vals").over(w)
    )
    ordk = _order_struct(order)
    summary = seg.groupBy(key, "_seg").agg(
        F.min_by("_vals", ordk).alias("_first"), F.max_by("_vals", ordk).alias("_last")
    )
    ws = Window.partitionBy(key).orderBy("_seg")
    summary = summary.select(
        key,
        "_seg",
        F.lag("_last").over(ws).alias("_prev_seg_last"),
        F.lead("_first").over(ws).alias("_next_seg_first"),
        F.first("_first").over(ws.rowsBetween(Window.unboundedPreceding, 0)).alias("_key_first"),
    )
    joined = _with_summary(seg, summary, key)
    out = joined
    for c in cols:
        if prev:
            out = out.withColumn(
                f"prev_{c}",
                F.when(F.col("_prev_in").isNull(), F.col(f"_prev_seg_last.{c}")).otherwise(F.col(f"_prev_in.{c}")),
            )
        if next_:
            out = out.withColumn(
                f"next_{c}",
                F.when(F.col("_next_in").isNull(), F.col(f"_next_seg_first.{c}")).otherwise(F.col(f"_next_in.{c}")),
            )
        if first:
            out = out.withColumn(f"first_{c}", F.col(f"_key_first.{c}"))
    return out.drop(
        "_seg", "_vals", "_prev_in", "_next_in", "_prev_seg_last", "_next_seg_first", "_key_first"
    )


def running_sum(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str,
    segment: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to this one.

    Inside a segment the sum is a window; each segment adds the total of the
    key's earlier segments, taken from a per-segment summary.
    """
    seg = df.withColumn("_seg", segment)
    w = Window.partitionBy(key, "_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    seg = seg.withColumn("_in_seg", F.sum(value).over(w))
    totals = seg.groupBy(key, "_seg").agg(F.sum(value).alias("_seg_total"))
    ws = Window.partitionBy(key).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(key, "_seg", F.coalesce(F.sum("_seg_total").over(ws), F.lit(0)).alias("_before"))
    res = _with_summary(seg, totals, key)
    return res.withColumn(out, F.col("_before") + F.col("_in_seg")).drop("_seg", "_in_seg", "_before")


def recent_sum(df: DataFrame, key: str, ts: str, value: str, span_us: int, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows from ``span_us`` before this row's time up to it.

    Both ends count, and so do all rows of the same time; null values count as 0. Rows are windowed in stretches of
    ``span_us``, each with the rows of the one before, so every row is read twice and no key is one task.
    """
    time = F.unix_micros(ts)
    stretch = F.floor(time / span_us)
    spread = df.withColumn("_time", time).withColumn("_own", stretch).select("*", F.explode(F.array("_own", F.col("_own") + 1)).alias("_seg"))
    w = Window.partitionBy(key, "_seg").orderBy("_time").rangeBetween(-span_us, 0)
    summed = spread.withColumn(out, F.coalesce(F.sum(value).over(w), F.lit(0)))
    return summed.where("_seg = _own").drop("_time", "_own", "_seg")


def running_max(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str,
    segment: Column,
    out: str,
    include_row: bool = True,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over the key's rows up to this one.

    Inside a segment the maximum is a window; the maximum of the key's
    earlier segments comes from a per-segment summary. Without
    ``include_row`` only the rows before this one count.
    """
    seg = df.withColumn("_seg", segment)
    w = Window.partitionBy(key, "_seg").orderBy(*order)
    w = w.rowsBetween(Window.unboundedPreceding, 0 if include_row else -1)
    seg = seg.withColumn("_in_seg", F.max(value).over(w))
    tops = seg.groupBy(key, "_seg").agg(F.max(value).alias("_seg_max"))
    ws = Window.partitionBy(key).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select(key, "_seg", F.max("_seg_max").over(ws).alias("_before"))
    res = _with_summary(seg, tops, key)
    return res.withColumn(out, F.greatest("_before", "_in_seg")).drop("_seg", "_in_seg", "_before")


def number_sessions(
    df: DataFrame,
    key: str,
    order: list[str],
    ts: str,
    gap_us: int,
    segment: Column,
    out: str = "session_no",
) -> DataFrame:
    """Add ``out``: the 1-based session number of each row within its key.

    A row starts a session when it is the key's first or follows the key's
    previous row (in ``order``, whose first column is the timestamp ``ts``)
    by more than ``gap_us`` microseconds. One window per (key, segment) flags
    the starts after a row's in-segment predecessor and counts them; a
    summary per segment (first and last time, starts inside) tells whether
    the segment's first row starts a session and how many sessions began in
    the key's earlier segments.
    """
    seg = df.withColumn("_seg", segment)
    w = Window.partitionBy(key, "_seg").orderBy(*order)
    micros = F.unix_micros(F.col(ts))
    seg = seg.withColumn("_gap_new", F.coalesce((micros - F.lag(micros).over(w) > gap_us).cast("int"), F.lit(0)))
    seg = seg.withColumn("_cum", F.sum("_gap_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = seg.groupBy(key, "_seg").agg(
        F.min(micros).alias("_first_us"), F.max(micros).alias("_last_us"), F.sum("_gap_new").alias("_inside")
    )
    ws = Window.partitionBy(key).orderBy("_seg")
    prev_last = F.lag("_last_us").over(ws)
    summary = summary.withColumn(
        "_first_new", F.when(prev_last.isNull() | (F.col("_first_us") - prev_last > gap_us), 1).otherwise(0)
    )
    summary = summary.select(
        key,
        "_seg",
        "_first_new",
        F.coalesce(
            F.sum(F.col("_first_new") + F.col("_inside")).over(ws.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    )
    res = _with_summary(seg, summary, key)
    return res.withColumn(out, F.col("_before") + F.col("_first_new") + F.col("_cum")).drop(
        "_seg", "_gap_new", "_cum", "_first_new", "_before"
    )


def ranks_within(
    df: DataFrame,
    group: str,
    value: str,
    tiebreak: str,
    partitions: int,
) -> DataFrame:
    """Add ``row_number``, ``rank`` and ``dense_rank`` within ``group``.

    Rows are ordered by ``value`` descending (NULLs last); ``row_number``
    breaks ties by ``tiebreak`` ascending, ``rank`` and ``dense_rank`` give
    equal values (NULLs included) the same number.

    A ``Window.partitionBy(group)`` would sort a whole group in one task. Here
    the rows are range-partitioned on (group, value, tiebreak) into
    ``partitions`` contiguous ranges, so a hot group (or a hot value, since
    the tiebreak takes part in the bounds) spreads over many tasks. Each
    range numbers its rows locally; a summary with one row per (range,
    group) then gives every range its offsets: rows before it, distinct
    values before it, and how many rows before it share its first value,
    which repairs ties that cross a range border.
    """
    desc = F.col(value).desc_nulls_last()
    # Staged, because the ranges are used twice and Spark would sample their bounds anew for each use.
    ranged = staged(
        df.repartitionByRange(partitions, F.col(group), desc, F.col(tiebreak)).withColumn("_p", F.spark_partition_id()),
        "ranks",
    )
    w = Window.partitionBy("_p", group).orderBy(desc, F.col(tiebreak))
    local = (
        ranged.withColumn("_lrn", F.row_number().over(w))
        .withColumn("_lrank", F.rank().over(Window.partitionBy("_p", group).orderBy(desc)))
        .withColumn("_ldense", F.dense_rank().over(Window.partitionBy("_p", group).orderBy(desc)))
    )
    summary = local.groupBy("_p", group).agg(
        F.count("*").alias("_n"),
        F.min_by(F.struct(F.col(value).alias("v")), "_lrn").alias("_first"),
        F.max_by(F.struct(F.col(value).alias("v")), "_lrn").alias("_last"),
        F.max("_lrank").alias("_max_lrank"),
        F.max("_ldense").alias("_nd"),
    )
    ws = Window.partitionBy(group).orderBy("_p")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    # A NULL _prev_last means no earlier range; its field v may be a NULL value.
    summary = summary.withColumn("_prev_last", F.lag("_last").over(ws))
    continues = F.col("_prev_last").isNotNull() & F.col("_prev_last.v").eqNullSafe(F.col("_first.v"))
    whole = F.col("_first.v").eqNullSafe(F.col("_last.v"))
    last_cnt = F.col("_n") - F.col("_max_lrank") + 1
    # Rows carrying a range's last value, counted back through earlier ranges
    # that hold only that value: a run restarts where a range does not.
    summary = summary.withColumn("_run_start", F.when(continues & whole, 0).otherwise(1))
    summary = summary.withColumn("_run", F.sum("_run_start").over(ws.rowsBetween(Window.unboundedPreceding, 0)))
    summary = summary.withColumn(
        "_carry",
        F.sum(F.when(F.col("_run_start") == 1, last_cnt).otherwise(F.col("_n"))).over(
            Window.partitionBy(group, "_run").orderBy("_p").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    offsets = summary.select(
        "_p",
        group,
        F.col("_first.v").alias("_first_v"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_row_off"),
        F.when(continues, F.lag("_carry").over(ws)).otherwise(0).alias("_tie_before"),
        # Distinct values of earlier ranges, each border value once; a range
        # that continues its predecessor's last value counts that value too.
        (
            F.coalesce(F.sum("_nd").over(before), F.lit(0))
            - F.coalesce(F.sum(F.when(continues, 1).otherwise(0)).over(before), F.lit(0))
            - F.when(continues, 1).otherwise(0)
        ).alias("_dense_before"),
    )
    j = local.join(offsets, ["_p", group])
    at_first = F.col(value).eqNullSafe(F.col("_first_v"))
    return j.select(
        *df.columns,
        (F.col("_row_off") + F.col("_lrn")).cast("int").alias("row_number"),
        (F.col("_row_off") + F.col("_lrank") - F.when(at_first, F.col("_tie_before")).otherwise(0))
        .cast("int")
        .alias("rank"),
        (F.col("_dense_before") + F.col("_ldense")).cast("int").alias("dense_rank"),
    )
