"""Patterns in each key's ordered rows, as sequences of quantified predicates.

The predicates are ordinary SQL conditions, evaluated by Spark for every row. An automaton built from the quantifiers then
reads the rows once. Rows are dealt out by key and stretch of time, and a stretch also sees as much of the next one as a
match may last, so a busy key is spread over many tasks and still no match is lost at a border.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlpipes.operators.ordered import running_max, running_sum
from sqlpipes.sources.files import staged

# A stretch of time is this many times as long as the longest match, which bounds how many rows are read twice.
STRETCH = 4


@dataclass(frozen=True)
class Step:
    """``least`` to ``most`` rows in a row for which ``condition`` is true; any number if ``most`` is None."""

    condition: str
    least: int = 1
    most: int | None = 1


@dataclass(frozen=True)
class Pattern:
    """Consecutive rows that fit ``steps``, the last at most ``within`` after the first.

    After a match the search goes on behind its last row, or with ``overlap`` at the row after its first.
    """

    name: str
    steps: tuple[Step, ...]
    within: dt.timedelta
    overlap: bool = False


class Automaton:
    """States are sets of places in the pattern, kept as bits; each place stands for one row that fits a condition."""

    def __init__(self, steps: tuple[Step, ...], conditions: list[str]):
        self.fits: list[int] = []
        self.after: list[int] = []
        self.first = self.last = 0
        open_ends, may_begin = 0, True
        for step in steps:
            places = max(step.least, step.most or 1)
            for number in range(places):
                at = 1 << len(self.fits)
                self._link(open_ends, at)
                if may_begin:
                    self.first |= at
                self.fits.append(1 << conditions.index(step.condition))
                self.after.append(at if step.most is None and number == places - 1 else 0)
                # The step may end at this place, or go on, once it has its least number of rows.
                if number + 1 < step.least:
                    open_ends, may_begin = at, False
                elif number + 1 == step.least or number == 0:
                    ends = at | (open_ends if step.least == 0 else 0)
                    open_within, open_ends = at, ends
                else:
                    self._link(open_within, at)
                    open_within, open_ends = at, open_ends | at
            may_begin = may_begin and step.least == 0
        self.last = open_ends
        self.known: dict[tuple[int, int], int] = {}

    def _link(self, sources: int, target: int) -> None:
        for place in range(len(self.after)):
            if sources >> place & 1:
                self.after[place] |= target

    def _fitting(self, places: int, row: int) -> int:
        return sum(1 << p for p, fits in enumerate(self.fits) if places >> p & 1 and fits & row)

    def begin(self, row: int) -> int:
        return self._fitting(self.first, row)

    def move(self, state: int, row: int) -> int:
        """The state after ``row``, whose bits say which conditions it fits; 0 if no match can go on."""
        if (state, row) not in self.known:
            following = 0
            for place, after in enumerate(self.after):
                if state >> place & 1:
                    following |= after
            self.known[state, row] = self._fitting(following, row)
        return self.known[state, row]


@dataclass
class _Attempts:
    """Started matches that are in the same state, so whatever follows ends all of them alike."""

    starts: list[tuple] = field(default_factory=list)
    ends: list[tuple] = field(default_factory=list)


class Search:
    """Finds, for every row at which a match can begin, its latest end within the time allowed.

    A row is ``(time, id, number)``. Attempts that reach the same state are merged, the smaller group into the larger,
    so long runs of alike rows don't multiply the work.
    """

    def __init__(self, automaton: Automaton, within_us: int):
        self.automaton, self.within = automaton, within_us
        self.active: dict[int, _Attempts] = {}
        self.found: list[tuple[tuple, tuple]] = []

    def _settle(self, group: _Attempts) -> list[tuple]:
        """The group's starts, each with the latest of its ends so far that is in time."""
        out = []
        for start, since, best in group.starts:
            at = bisect_right(group.ends, start[0] + self.within, lo=since, key=lambda end: end[0])
            out.append((start, group.ends[at - 1] if at > since else best))
        return out

    def _close(self, group: _Attempts) -> None:
        self.found += [(start, end) for start, end in self._settle(group) if end]

    def read(self, row: tuple, fits: int, may_start: bool) -> None:
        moved: dict[int, _Attempts] = {}
        coming = [(self.automaton.move(state, fits), group) for state, group in self.active.items()]
        if may_start and (state := self.automaton.begin(fits)):
            coming.append((state, _Attempts([(row, 0, None)])))
        for state, group in coming:
            if not state:
                self._close(group)
            elif state not in moved:
                moved[state] = group
            else:
                small, large = sorted((group, moved[state]), key=lambda g: len(g.starts))
                large.starts += [(start, len(large.ends), end) for start, end in self._settle(small)]
                moved[state] = large
        for state, group in moved.items():
            if state & self.automaton.last:
                group.ends.append(row)
        self.active = moved

    def finish(self) -> list[tuple[tuple, tuple]]:
        for group in self.active.values():
            self._close(group)
        found, self.active, self.found = self.found, {}, []
        return found


def _candidates(rows: DataFrame, patterns: list[Pattern], key: str, ts: str, tie: str) -> DataFrame:
    """Every possible start with its end: pattern, key, and time and id of both rows."""
    conditions = list(dict.fromkeys(step.condition for p in patterns for step in p.steps))
    if len(conditions) > 62:
        raise ValueError(f"at most 62 different conditions can be searched at once, got {len(conditions)}")
    longest = max(p.within for p in patterns) // dt.timedelta(microseconds=1)
    width = STRETCH * max(longest, 1)
    bits = [F.when(F.expr(c), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(conditions)]
    time = F.unix_micros(ts)
    own = F.floor(time / width).cast("long")
    seen_by = F.when(time - own * width <= longest, F.array(own, own - 1)).otherwise(F.array(own))
    marked = rows.select(
        F.col(key).cast("long").alias("key"), F.explode(seen_by).alias("stretch"), time.alias("time"), F.col(tie).cast("long").alias("id"),
        sum(bits[1:], bits[0]).cast("long").alias("fits"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [Automaton(p.steps, conditions) for p in patterns]
        limits = [p.within // dt.timedelta(microseconds=1) for p in patterns]
        searches: list[Search] = []
        at, number = None, 0

        def finished() -> list[tuple]:
            return [
                (i, at[0], a[0], a[1], b[0], b[1], b[2] - a[2] + 1) for i, one in enumerate(searches) for a, b in one.finish()
            ]

        def made(out: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

        for batch in batches:
            out = []
            for who, stretch, time, tie, fits in zip(*(c.to_pylist() for c in batch.columns)):
                if at != (who, stretch):
                    out += finished()
                    at, searches = (who, stretch), [Search(a, limit) for a, limit in zip(automata, limits)]
                number += 1
                for one in searches:
                    one.read((time, tie, number), fits, time < (stretch + 1) * width)
            if out:
                yield made(out)
        if out := finished():
            yield made(out)

    names = ["pattern", "key", "start_time", "start_id", "end_time", "end_id", "rows"]
    dealt = marked.repartition("key", "stretch").sortWithinPartitions("key", "stretch", "time", "id")
    return dealt.mapInArrow(search, ", ".join(f"{n} long" for n in names))


def _first_of_overlapping(found: DataFrame) -> DataFrame:
    """Matches from the first on, without those that begin before the one taken last has ended.

    Only matches that hang together by overlaps are gathered in one place.
    """
    day = F.floor(F.col("start_time") / 86_400_000_000)
    spans = found.select(
        F.struct("pattern", "key").alias("who"), F.struct("start_time", "start_id").alias("start"), F.struct("end_time", "end_id").alias("end"), "rows", day.alias("day")
    )
    reached = running_max(spans, "who", ["start"], "end", F.col("day"), "reached", include_row=False)
    apart = F.col("reached").isNull() | (F.struct(F.col("start.start_time"), F.col("start.start_id")) > F.col("reached"))
    numbered = running_sum(reached.withColumn("apart", apart.cast("long")), "who", ["start"], "apart", F.col("day"), "cluster")
    match = F.struct("start", "end", "rows")
    clusters = numbered.groupBy("who", "cluster").agg(F.array_sort(F.collect_list(match)).alias("all"))
    kept = F.expr(
        """aggregate(slice(all, 2, size(all)), slice(all, 1, 1), (kept, next) ->
             CASE WHEN struct(next.start.start_time, next.start.start_id)
                     > struct(element_at(kept, -1).end.end_time, element_at(kept, -1).end.end_id)
                  THEN concat(kept, array(next)) ELSE kept END)"""
    )
    return clusters.select("who.*", F.explode(kept).alias("m")).select("pattern", "key", "m.start.*", "m.end.*", "m.rows")


def match_patterns(rows: DataFrame, patterns: list[Pattern], key: str, ts: str, tie: str) -> DataFrame:
    """Matches of every pattern in each key's rows, ordered by time ``ts`` and the unique whole number ``tie``.

    Every row is tried as a start, in order; of several possible ends the latest within the time allowed counts. Returns
    ``pattern`` (its name), the key, ``start_id``, ``end_id``, ``start_time``, ``end_time`` and ``rows``, the number of rows
    matched. Keys are whole numbers; rows without key, time or tie are left out.
    """
    usable = rows.where(F.col(key).isNotNull() & F.col(ts).isNotNull() & F.col(tie).isNotNull())
    found = staged(_candidates(usable, patterns, key, ts, tie), "matches")
    apart = [i for i, p in enumerate(patterns) if not p.overlap]
    if len(apart) == len(patterns):
        chosen = _first_of_overlapping(found)
    elif apart:
        chosen = found.where(~F.col("pattern").isin(apart)).unionByName(_first_of_overlapping(found.where(F.col("pattern").isin(apart))))
    else:
        chosen = found
    names = F.array(*(F.lit(p.name) for p in patterns))
    return chosen.select(
        names[F.col("pattern").cast("int")].alias("pattern"), F.col("key").alias(key), "start_id", "end_id",
        F.timestamp_micros("start_time").alias("start_time"), F.timestamp_micros("end_time").alias("end_time"), F.col("rows").cast("int").alias("rows"),
    )
