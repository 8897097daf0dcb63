"""Packing tokenised documents into training sequences of fixed length and similar cost.

A sequence costs what its pieces cost: a linear part for every token and a quadratic part for attention within a piece.
Pieces are assigned longest first, each to the cheapest sequence that still has room, so sequences take about equally
long to train on; where nothing has room for a whole piece, it is cut.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlpipes.llm.bpe import encoder, tokenizer_file
from sqlpipes.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
# Tokens packed together; they bound a task's memory, and leave at most one sequence in a thousand partly empty.
POOL_TOKENS = SEQUENCE_TOKENS * 1024
# Length at which attention costs a piece as much as everything that grows with its tokens.
EVEN_LENGTH = 2048
# Cheapest sequences looked at for one that takes a piece whole, before the piece is cut.
CHOICES = 8


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def cost(length: int) -> float:
    """Estimated cost of a piece, in tokens of the linear part."""
    return length + length * length / EVEN_LENGTH


def pack(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[Piece]:
    """Pieces of documents of these lengths in sequences of ``size`` tokens, of which only one may be partly empty.

    Documents and sequences are numbered from 0. Ties go to the earlier document and sequence. Documents without tokens
    have no piece.
    """
    pieces, rest = [], []
    sequences = 0
    for d, length in enumerate(lengths):
        for start in range(0, length - size + 1, size):
            pieces.append(Piece(d, start, size, sequences, 0))
            sequences += 1
        if length % size:
            rest.append((-(length % size), d))
    room = [size] * -(-sum(-r for r, _ in rest) // size)
    if room:
        # The last sequence takes what is left over, so its room is what the others don't hold.
        room[-1] = sum(-r for r, _ in rest) - size * (len(room) - 1)
    open_ones = [(0.0, s) for s in range(len(room))]
    filled = [0] * len(room)
    for left, d in sorted(rest):
        left, start = -left, lengths[d] - lengths[d] % size
        while left:
            looked = [heapq.heappop(open_ones) for _ in range(min(CHOICES, len(open_ones)))]
            chosen = next((x for x in looked if room[x[1]] >= left), looked[0])
            for x in looked:
                if x is not chosen:
                    heapq.heappush(open_ones, x)
            spent, s = chosen
            taken = min(left, room[s])
            pieces.append(Piece(d, start, taken, sequences + s, filled[s]))
            filled[s] += taken
            room[s] -= taken
            left, start = left - taken, start + taken
            if room[s]:
                heapq.heappush(open_ones, (spent + cost(taken), s))
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, with_ids: bool = True) -> DataFrame:
    """All documents in sequences of ``size`` tokens, one row per piece; every token lies in exactly one piece.

    A document is its token ids and ``end_token``; a null text counts as empty and is the end token alone. Returns the
    key, ``start`` (the document's tokens before the piece), ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the sequence, without gaps
    from 0) and, if asked for, the ``ids`` themselves. Repeated rows are packed each on their own; other columns are not
    read.

    Every task packs the rows it reads, pool by pool, so no text or token is moved between tasks. A sequence's id is made
    of the task's partition and a running number, and stays the same if the task runs again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer)
        first = TaskContext.get().partitionId() << 40
        keys, pool, tokens = [], [], 0
        for batch in batches:
            for lo, hi, ids, ends in bpe.encode(batch.column(1)):
                whole = np.insert(ids.astype("<u4"), ends[1:], end_token)
                ends = ends + np.arange(len(ends))
                keys += batch.column(0)[lo:hi].to_pylist()
                pool += [whole[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                tokens += len(whole)
                if tokens >= POOL_TOKENS:
                    found, first = packed(keys, pool, first)
                    yield found
                    keys, pool, tokens = [], [], 0
        if keys:
            yield packed(keys, pool, first)[0]

    def packed(keys: list, pool: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        pieces = pack([len(p) for p in pool], size)
        own = [pool[p.document][p.start : p.start + p.length] for p in pieces]
        columns = [
            pa.array([keys[p.document] for p in pieces], key_type),
            pa.array([p.start for p in pieces], pa.int64()),
            pa.array([p.length for p in pieces], pa.int64()),
            pa.array([zlib.crc32(o) for o in own], pa.int64()),
            pa.array([len(pool[p.document]) for p in pieces], pa.int64()),
            pa.array([first + p.sequence for p in pieces], pa.int64()),
            pa.array([p.offset for p in pieces], pa.int64()),
        ]
        if with_ids:
            ends = np.concatenate([[0], np.cumsum([p.length for p in pieces])]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(ends, np.concatenate(own).astype(np.int32)))
        return pa.RecordBatch.from_arrays(columns, names), first + 1 + max(p.sequence for p in pieces)

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType
    key_type = {"bigint": pa.int64(), "int": pa.int32()}.get(kind.simpleString(), pa.string())
    names = ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    schema = ", ".join([f"key {kind.simpleString()}", *(f"{n} long" for n in names[1:7]), *["ids array<int>"] * with_ids])
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in sequences of 4096 tokens, with a checksum in place of each piece's ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), with_ids=False)
