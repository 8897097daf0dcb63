"""Byte n-gram presence vectors of texts and balanced samples of labelled rows, for the text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlpipes.llm.arrays import flat_text, pieces

DIMENSIONS = 1 << 14
# Texts per presence matrix; with one byte per dimension this bounds a matrix to 4 MB.
ROWS = 256

# Row ranges of a string column with their matrix of 0 and 1, DIMENSIONS wide.
Features = Callable[[pa.Array], Iterator[tuple[int, int, np.ndarray]]]


def presence(column: pa.Array, byte_map: np.ndarray, sizes: tuple[int, ...]) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(first row, end row, matrix)`` with a 1 wherever a text holds an n-gram of that hashed dimension.

    ``byte_map`` folds bytes before n-grams are formed; ``sizes`` lists the n-gram lengths. Whole texts are read; an
    empty or null text has a row of zeros.
    """
    data, offsets = flat_text(column)
    for first, last in pieces(offsets):
        for lo in range(first, last, ROWS):
            hi = min(lo + ROWS, last)
            part = byte_map[data[offsets[lo] : offsets[hi]]].astype(np.uint32)
            ends = offsets[lo : hi + 1] - offsets[lo]
            base = np.repeat(np.arange(hi - lo, dtype=np.int64) * DIMENSIONS, np.diff(ends))
            left = np.repeat(ends[1:], np.diff(ends)) - np.arange(len(part))
            flags = np.zeros((hi - lo) * DIMENSIONS, np.uint8)
            code = np.zeros(len(part), np.uint32)
            for n in range(1, max(sizes) + 1):
                code[: len(part) - n + 1] = code[: len(part) - n + 1] * np.uint32(257) + part[n - 1 :]
                if n in sizes:
                    slot = ((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(18)
                    whole = left >= n
                    flags[base[whole] + slot[whole]] = 1
            yield lo, hi, flags.reshape(hi - lo, DIMENSIONS)


def held_out(key: str) -> Column:
    """Whether a row is kept for evaluation: crc32 of its key as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def balanced_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, or all of a rarer one, chosen by a hash of the key.

    The choice depends only on keys and label counts, so a task that runs again chooses the same rows. It reads the
    labels twice and moves nothing but one count per label.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect() if r[label] is not None}
    position = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    keep = F.lit(False)
    for value, n in counts.items():
        keep = keep | ((F.col(label) == F.lit(value)) & (position < F.lit(min(1.0, per_label / n))))
    return rows.where(keep)


def packed_presence(rows: DataFrame, text: str, label: str, features: Features) -> tuple[list, list[np.ndarray]]:
    """Labels and present dimensions of a bounded sample; each text leaves its task as a fixed 2 kB of bits."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(row).tobytes() for _, _, m in features(batch.column(1)) for row in m]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary())], ["label", "bits"])

    sample = rows.select(F.col(label).alias("label"), F.col(text).cast("string").alias("text"))
    kind = sample.schema["label"].dataType.simpleString()
    found = sample.mapInArrow(pack, f"label {kind}, bits binary").collect()
    found.sort(key=lambda r: (r["label"], bytes(r["bits"])))
    return [r["label"] for r in found], [np.flatnonzero(np.unpackbits(np.frombuffer(r["bits"], np.uint8))) for r in found]
