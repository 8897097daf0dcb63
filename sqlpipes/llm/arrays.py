"""Text columns as flat byte arrays, so tasks work on whole batches with numpy instead of word by word.

Arrow hands a task its strings as one UTF-8 buffer with offsets. The functions here find words in that buffer and give
each word a 64-bit fingerprint, all in a few vectorised passes. Batches are cut into pieces of a few megabytes, which
bounds the memory of the temporary arrays whatever the number of rows; only a single text longer than that is a piece
of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 16
# Longer words get a digest of their own: regular ones can defeat any polynomial modulo a power of two.
LONG_WORD = 256

# Multiplier of the polynomial fingerprint; odd, so it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20250601).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def flat_text(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts together take about ``limit`` bytes, or one longer text."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def text_pieces(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of each piece of a string column."""
    data, offsets = flat_text(column)
    for lo, hi in pieces(offsets):
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    while len(_powers) < n:
        size = np.uint64(len(_powers))
        step = np.uint64(pow(_BASE, int(size), 2**64))
        back = np.uint64(pow(pow(_BASE, -1, 2**64), int(size), 2**64))
        _powers = np.concatenate([_powers, _powers * step])
        _inverses = np.concatenate([_inverses, _inverses * back])
    return _powers, _inverses


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so different values stay different."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of every byte span, equal for equal bytes wherever they stand.

    Both ``starts`` and ``ends`` must rise. The bytes are worked through in blocks that fit the processor's cache.
    """
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        first = starts[done]
        stop = max(int(np.searchsorted(ends, first + BLOCK_BYTES, side="right")), done + 1)
        part = data[first : min(ends[stop - 1], first + BLOCK_BYTES)]
        powers, inverses = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * powers[: len(part)], out=sums[1:])
        # Only a long word can end beyond the block, and its digest follows below.
        a, b = starts[done:stop] - first, np.minimum(ends[done:stop] - first, len(part))
        hashes[done:stop] = mix((sums[b] - sums[a]) * inverses[a] + (b - a).astype(np.uint64))
        done = stop
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        hashes[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return hashes


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as maximal runs of bytes marked in ``is_word`` (256 flags), never crossing from one text to the next.

    Returns the start and end of every word and, per text, the n + 1 offsets into these words.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def spans_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of every span, one span after the other."""
    total = int(lengths.sum())
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def shingle_hashes(words: np.ndarray, word_offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``size`` words of each text, with the n + 1 offsets of the texts.

    A text with fewer words, but at least one, gives a single run of all its words.
    """
    counts = np.diff(word_offsets)
    runs = np.where(counts == 0, 0, np.maximum(counts - size + 1, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    at = spans_index(word_offsets[:-1], runs)
    have = np.repeat(np.minimum(counts, size), runs)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        step = np.uint64(pow(_BASE, 2 * k + 1, 2**64))
        total += np.where(k < have, padded[at + k] * step, np.uint64(0))
    return mix(total + have.astype(np.uint64)), offsets
