"""Encoding and packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sqlpipes.llm.bpe import encoder, token_digests, tokenizer_file
from sqlpipes.llm.packing import END_TOKEN, pack, pack_documents

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def encoded(file: str, texts: list[str]) -> list[list[int]]:
    out = []
    for lo, hi, ids, ends in encoder(tokenizer_file(file)).encode(pa.array(texts, pa.string())):
        out += [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])]
    return out


@pytest.mark.parametrize("file", FILES)
def test_ids_equal_the_library(file, odd_texts):
    draw = random.Random(3)
    texts = [t or "" for t in odd_texts.values()]
    texts += ["".join(draw.choice("ab'sre tv lmd 1\n.é  ") for _ in range(draw.randrange(60))) for _ in range(3000)]
    want = Tokenizer.from_file(tokenizer_file(file)).encode_batch(texts, add_special_tokens=False)
    assert encoded(file, texts) == [w.ids for w in want]


@pytest.mark.parametrize("file", FILES)
def test_regular_long_words_keep_their_own_ids(file):
    # Each letter says whether the number of ones in its place is odd; polynomials modulo 2**64 can't tell such words apart.
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts = [word, word.translate(str.maketrans("ab", "ba"))]
    want = Tokenizer.from_file(tokenizer_file(file)).encode_batch(texts, add_special_tokens=False)
    assert encoded(file, texts) == [w.ids for w in want]


@settings(max_examples=60, deadline=None)
@given(st.text(max_size=60))
def test_any_text_round_trips(text):
    (ids,) = encoded(FILES[0], [text])
    assert ids == Tokenizer.from_file(tokenizer_file(FILES[0])).encode(text, add_special_tokens=False).ids
    assert encoder(tokenizer_file(FILES[0])).decode(np.array(ids, np.int32)) == text


def test_digests(odd_docs, no_docs, odd_texts):
    library = Tokenizer.from_file(tokenizer_file(FILES[0]))
    rows = token_digests(odd_docs, tokenizer_file(FILES[0])).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        text = odd_texts[r.doc_id] or ""
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert token_digests(no_docs, tokenizer_file(FILES[0])).count() == 0


def test_pack_fills_sequences_and_balances_cost():
    draw = random.Random(5)
    lengths = [draw.randint(0, 300) for _ in range(500)] + [100] * 40
    pieces = pack(lengths, 128)
    held, sequences = defaultdict(int), defaultdict(list)
    for p in pieces:
        assert p.start == held[p.document] or p.length == 128
        held[p.document] += p.length
        sequences[p.sequence].append((p.offset, p.length))
    assert all(held[i] == n for i, n in enumerate(lengths))
    filled = [sum(n for _, n in s) for s in sequences.values()]
    assert max(filled) == 128 and sum(f < 128 for f in filled) <= 1
    assert all(a + n == b for s in sequences.values() for (a, n), (b, _) in zip(sorted(s), sorted(s)[1:]))
    assert pack([], 128) == [] and pack([0, 0], 128) == []


def test_packed_ids_are_the_documents(odd_docs, no_docs, odd_texts):
    library = Tokenizer.from_file(tokenizer_file(FILES[1]))
    found = defaultdict(list)
    for r in pack_documents(odd_docs, tokenizer_file(FILES[1])).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.offset + r.length <= 4096
        found[r.doc_id].append((r.start, r.ids))
    for i, text in odd_texts.items():
        assert sum((ids for _, ids in sorted(found[i])), []) == library.encode(text or "", add_special_tokens=False).ids + [END_TOKEN]
    assert pack_documents(no_docs, tokenizer_file(FILES[1])).count() == 0
