"""Word fingerprints don't depend on where a word stands."""

from __future__ import annotations

import numpy as np

from sqlpipes.llm.arrays import BLOCK_BYTES, find_words, span_hashes

SPACE = np.ones(256, bool)
SPACE[32] = False


def fingerprints(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    starts, ends, _ = find_words(data, np.array([0, len(data)]), SPACE)
    return span_hashes(data, starts, ends)


def test_fingerprints_across_blocks():
    long = b"x" * (BLOCK_BYTES + 7)
    words = [b"w%d" % (i % 5000) for i in range(40_000)] + [long, b"a", long, b"b" * 300, b"a"]
    assert len(b" ".join(words)) > 3 * BLOCK_BYTES
    alone = {word: int(fingerprints(word)[0]) for word in set(words)}
    assert len(set(alone.values())) == len(alone)
    assert fingerprints(b" ".join(words)).tolist() == [alone[word] for word in words]
    assert len(fingerprints(b"")) == 0
