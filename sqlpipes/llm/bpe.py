"""Byte-pair encoding and decoding of text columns by speculation and verification.

A tokenizer file is read once per Python worker. Each batch of texts is split into words with vectorised passes over
its bytes, and only words the worker has not met before are encoded:

1. a trie proposes the longest token at every position, and the greedy path through a word is the proposal;
2. the proposal is the byte-pair encoding exactly if every two neighbouring tokens are compatible, that is, if merging
   by rank would not have joined symbols across their border first; this is tested for all distinct pairs at once;
3. only words with an incompatible pair are merged rank by rank.

Tokens are those of the ``tokenizers`` library for the same file: strings of special tokens in a text become their
single id, and nothing is added, cut or padded.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase
from tokenizers.pre_tokenizers import Split

from sqlpipes.llm.arrays import flat_text, pieces, span_hashes, spans_index
from sqlpipes.sources.tables import read_table

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
NO_MERGE = np.int64(1) << 40
# Words remembered per worker before it starts afresh, about 50 bytes each.
CACHED_WORDS = 3_000_000
# Bytes of new words that are encoded at a time.
WORD_BYTES = 1 << 17
# Above this many symbols a word is merged alone, with a heap, instead of in rounds with the others.
LONG_WORD = 128
# From here on Python's lower-case forms may be older than the library's.
_NEWER_LETTERS = re.compile("[\u1c80-\U0010ffff]")
_CONTRACTIONS = (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll")


def _code_point_classes() -> np.ndarray:
    """The class of every code point, as the tokenizers library sees it.

    Python's Unicode tables may be older than the library's, so the library itself is asked about code points that
    Python takes for unassigned.
    """
    classes = np.full(0x110000, OTHER, np.uint8)
    major = np.array([unicodedata.category(chr(c)) for c in range(0x110000)])
    classes[np.char.startswith(major, "L")] = LETTER
    classes[np.char.startswith(major, "N")] = NUMBER
    # White space by the Unicode property, which leaves out the four ASCII separators that isspace() counts.
    classes[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    unknown = "".join(map(chr, np.flatnonzero(major[:0x20000] == "Cn").tolist()))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        for run, _ in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(unknown):
            classes[[ord(c) for c in run]] = kind
    return classes


def _byte_characters() -> dict[str, int]:
    """The printable character by which tokenizer files write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairEncoder:
    """The vocabulary of one tokenizer file, and the words encoded with it so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        # Files with an end-of-word mark lower-case texts, drop white space and split numbers into digits.
        self.word_ends = bool(self.suffix)
        vocabulary: dict[str, int] = model["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) + ")")
        self.size = 1 + max([*vocabulary.values(), *self.specials.values()])
        characters = _byte_characters()
        self.width = 512 if self.suffix else 256

        def symbols(token: str) -> list[int]:
            ended = self.suffix and token.endswith(self.suffix)
            out = [characters[c] for c in (token[: -len(self.suffix)] if ended else token)]
            if ended:
                out[-1] += 256
            return out

        self.bytes_of: list[bytes] = [b""] * self.size
        spelled = {}
        for token, i in vocabulary.items():
            if token not in self.specials:
                spelled[i] = symbols(token)
                self.bytes_of[i] = bytes(s & 255 for s in spelled[i])
        for token, i in self.specials.items():
            self.bytes_of[i] = token.encode()
        self._build_trie(spelled)
        self._build_merges(model["merges"], vocabulary)
        self.classes = _code_point_classes()
        self.byte_classes = self.classes[:256].copy()
        self._forget()

    def _build_trie(self, spelled: dict[int, list[int]]) -> None:
        """The trie as a sorted list of edges ``node * (width + 1) + symbol``; edge k leads to node k + 1.

        Nodes are numbered level by level from the root, 0, so the edges of every further level sort after the others.
        """
        lengths = np.array([len(w) for w in spelled.values()])
        flat = np.fromiter(chain.from_iterable(spelled.values()), np.int64, int(lengths.sum()))
        first = np.cumsum(lengths) - lengths
        node, edges, nodes = np.zeros(len(lengths), np.int64), [], 1
        for depth in range(int(lengths.max())):
            longer = np.flatnonzero(lengths > depth)
            level, which = np.unique(node[longer] * (self.width + 1) + flat[first[longer] + depth], return_inverse=True)
            edges.append(level)
            node[longer] = nodes + which
            nodes += len(level)
        self.edges = np.append(np.concatenate(edges), np.iinfo(np.int64).max)
        self.token_at = np.full(nodes, -1, np.int32)
        self.token_at[node] = list(spelled)
        self.inner = np.zeros(nodes, bool)
        self.inner[self.edges[:-1] // (self.width + 1)] = True
        self.single = self.token_at[self._next(np.zeros(self.width, np.int64), np.arange(self.width))]

    def _next(self, node: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The nodes that ``symbol`` leads to, or 0."""
        edge = node * (self.width + 1) + symbol
        at = np.searchsorted(self.edges, edge)
        return np.where(self.edges[at] == edge, at + 1, 0)

    def _build_merges(self, merges: list, vocabulary: dict[str, int]) -> None:
        n = len(merges)
        left, right, made = (np.empty(n, np.int64) for _ in range(3))
        for k, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left[k], right[k], made[k] = vocabulary[a], vocabulary[b], vocabulary[a + b]
        self.made = made
        self.rank_of = np.full(self.size, -1, np.int64)
        self.left_of, self.right_of = np.arange(self.size), np.arange(self.size)
        self.rank_of[made], self.left_of[made], self.right_of[made] = np.arange(n), left, right
        keys = left * self.size + right
        self.merge_order = np.argsort(keys)
        self.merge_keys = np.append(keys[self.merge_order], np.iinfo(np.int64).max)
        self.merge_rank = dict(zip(keys.tolist(), range(n)))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges, or NO_MERGE."""
        keys = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.merge_keys, keys)
        found = self.merge_keys[at] == keys
        out = np.full(len(keys), NO_MERGE)
        out[found] = self.merge_order[at[found]]
        return out

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each two tokens stay apart when their joined text is encoded.

        The later-made of the two tokens is taken apart again and again. At each step the two symbols at the border
        stood side by side until the merge just undone; had their own merge come earlier, it would have won.
        """
        fine = np.ones(len(left), bool)
        live = np.arange(len(left))
        a, b = left.astype(np.int64), right.astype(np.int64)
        until = np.full(len(left), NO_MERGE)
        while len(live):
            crossed = self._ranks(a, b) < until
            fine[live[crossed]] = False
            made_a, made_b = self.rank_of[a], self.rank_of[b]
            undo_left = made_a > made_b
            until = np.where(undo_left, made_a, made_b + 1)
            a, b = np.where(undo_left, self.right_of[a], a), np.where(undo_left, b, self.left_of[b])
            go_on = ~crossed & (np.maximum(made_a, made_b) >= 0)
            live, a, b, until = live[go_on], a[go_on], b[go_on], until[go_on]
        return fine

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty words, one after the other, and the number of ids of each word."""
        lengths = ends - starts
        # Words laid out one after the other, each followed by an end mark no token contains.
        first = np.cumsum(lengths + 1) - lengths - 1
        symbols = np.full(int((lengths + 1).sum()), self.width, np.int64)
        symbols[spans_index(first, lengths)] = data[spans_index(starts, lengths)]
        if self.suffix:
            symbols[first + lengths - 1] += 256

        token = np.append(self.single, -1)[symbols]
        step = np.ones(len(symbols), np.int64)
        at = np.flatnonzero(symbols < self.width)
        node = self._next(np.zeros(len(at), np.int64), symbols[at])
        depth = 1
        while True:
            deeper = self.inner[node]
            at, node = at[deeper], node[deeper]
            node = self._next(node, symbols[at + depth])
            there = node > 0
            at, node = at[there], node[there]
            if not len(at):
                break
            depth += 1
            whole = self.token_at[node]
            named = whole >= 0
            token[at[named]], step[at[named]] = whole[named], depth

        path = np.zeros(len(symbols), bool)
        here = first
        while len(here):
            path[here] = True
            here = here + step[here]
            here = here[symbols[here] < self.width]
        chosen = np.flatnonzero(path)
        ids = token[chosen]
        counts = np.diff(np.searchsorted(chosen, np.append(first, len(symbols))))
        word = np.repeat(np.arange(len(starts)), counts)

        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(ids[inner].astype(np.int64) * self.size + ids[inner + 1], return_inverse=True)
        fine = self.compatible(pairs // self.size, pairs % self.size)[which]
        failed = np.zeros(len(starts), bool)
        failed[word[inner[~fine]]] = True
        if not failed.any():
            return ids, counts
        again = np.flatnonzero(failed)
        plain = self.single[symbols[spans_index(first[again], lengths[again])]]
        merged, merged_counts = self._merge(plain, lengths[again])
        out_counts = counts.copy()
        out_counts[again] = merged_counts
        out_first = np.cumsum(out_counts) - out_counts
        out = np.empty(int(out_counts.sum()), np.int32)
        out[spans_index(out_first[~failed], counts[~failed])] = ids[~failed[word]]
        out[spans_index(out_first[again], merged_counts)] = merged
        return out, out_counts

    def _encode_blocks(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_words``, a bounded number of bytes at a time: the temporary arrays are many times larger."""
        blocks = pieces(np.concatenate([[0], np.cumsum(ends - starts)]), WORD_BYTES)
        ids, counts = zip(*(self.encode_words(data, starts[a:b], ends[a:b]) for a, b in blocks))
        return np.concatenate(ids), np.concatenate(counts)

    def _merge(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging: in each round, every word joins all pairs of its lowest rank."""
        results: dict[int, np.ndarray] = {}
        first = np.cumsum(counts) - counts
        for w in np.flatnonzero(counts > LONG_WORD).tolist():
            results[w] = np.array(self._merge_long(ids[first[w] : first[w] + counts[w]].tolist()), np.int32)
        short = np.flatnonzero(counts <= LONG_WORD)
        ids = ids[spans_index(first[short], counts[short])].astype(np.int64)
        word = np.repeat(short, counts[short])
        done_ids, done_words = [], []
        while len(ids):
            ranks = np.full(len(ids), NO_MERGE)
            inner = np.flatnonzero(word[1:] == word[:-1])
            ranks[inner] = self._ranks(ids[inner], ids[inner + 1])
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(begins, len(ids)))
            lowest = np.repeat(np.minimum.reduceat(ranks, begins), sizes)
            over = lowest == NO_MERGE
            done_ids.append(ids[over])
            done_words.append(word[over])
            hit = (ranks == lowest) & ~over
            # Of overlapping pairs (aaa), the leftmost merges: every other one of a run of hits.
            places = np.arange(len(ids))
            run = places - np.maximum.accumulate(np.where(hit, -1, places))
            hit &= run % 2 == 1
            ids[hit] = self.made[ranks[hit]]
            keep = ~over
            keep[np.flatnonzero(hit) + 1] = False
            ids, word = ids[keep], word[keep]
        all_words = np.concatenate([*done_words, *(np.full(len(v), w) for w, v in results.items())]).astype(np.int64)
        all_ids = np.concatenate([*done_ids, *results.values()]).astype(np.int32)
        order = np.argsort(all_words, kind="stable")
        return all_ids[order], np.bincount(all_words, minlength=len(counts))

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Exact merging of one long word with a heap of its pairs."""
        size, ranks = self.size, self.merge_rank
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        heap = [(r, i) for i in range(len(ids) - 1) if (r := ranks.get(ids[i] * size + ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j < 0 or ranks.get(ids[i] * size + ids[j]) != rank:
                continue
            ids[i], ids[j] = int(self.made[rank]), -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (r := ranks.get(ids[x] * size + ids[y])) is not None:
                    heapq.heappush(heap, (r, x))
        return [i for i in ids if i >= 0]

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word of the texts, and the n + 1 offsets of the texts into them."""
        n = len(data)
        if not n:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
        kind = self.byte_classes[data]
        lead = np.flatnonzero(data >= 0xC0)
        if len(lead):
            padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.int64)
            b0, b1, b2, b3 = (padded[lead + k] for k in range(4))
            two, three = b0 < 0xE0, b0 < 0xF0
            point = np.where(
                two,
                (b0 & 31) << 6 | b1 & 63,
                np.where(three, (b0 & 15) << 12 | (b1 & 63) << 6 | b2 & 63, (b0 & 7) << 18 | (b1 & 63) << 12 | (b2 & 63) << 6 | b3 & 63),
            )
            found = self.classes[point]
            kind[lead] = found
            kind[lead + 1] = found
            kind[lead[~two] + 2] = found[~two]
            kind[lead[~three] + 3] = found[~three]
        begins = np.ones(n + 4, bool)
        np.not_equal(kind[1:], kind[:-1], out=begins[1:n])
        begins[offsets] = True
        if self.word_ends:
            begins[:n] |= (kind == NUMBER) & (data & 0xC0 != 0x80)
        else:
            edges = np.zeros(n + 1, bool)
            edges[offsets] = True
            resumed = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edges[1:n]) + 1
            last = resumed - 1
            while (inside := data[last] & 0xC0 == 0x80).any():
                last = last - inside
            begins[last] = True
            begins[resumed[data[last] == 32]] = False
        self._contractions(data, offsets, kind, begins)
        starts = np.flatnonzero(begins[:n])
        ends = np.append(starts[1:], n)
        if self.word_ends:
            keep = kind[starts] != SPACE
            starts, ends = starts[keep], ends[keep]
        return starts, ends, np.searchsorted(starts, offsets)

    @staticmethod
    def _contractions(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, begins: np.ndarray) -> None:
        """An apostrophe that starts a word takes a following s, t, m, d, re, ve or ll, and nothing more."""
        quotes = np.flatnonzero((data == 39) & begins[: len(data)])
        quotes = quotes[begins[quotes + 1]]
        if not len(quotes):
            return
        ends = offsets[np.searchsorted(offsets, quotes, side="right")]
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        for tail in _CONTRACTIONS:
            hit = quotes + len(tail) < ends
            for k, byte in enumerate(tail):
                hit &= padded[quotes + 1 + k] == byte
            begins[quotes[hit] + 1] = False
            begins[quotes[hit] + 1 + len(tail)] = True

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.known_first = np.empty(0, np.int64)
        self.known_count = np.empty(0, np.int64)
        self.pool = [np.empty(0, np.int32)]
        self.pooled = 0

    def _encode_plain(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts without special tokens, and the n + 1 offsets of the texts into them."""
        starts, ends, word_offsets = self.split(data, offsets)
        if not len(starts):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        hashes = span_hashes(data, starts, ends)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[at] != distinct if len(self.known) else np.ones(len(distinct), bool)
        new |= at == len(self.known)
        if new.any():
            if len(self.known) > CACHED_WORDS:
                self._forget()
                at, new = np.zeros(len(distinct), np.int64), np.ones(len(distinct), bool)
            ids, counts = self._encode_blocks(data, starts[example[new]], ends[example[new]])
            first = self.pooled + np.cumsum(counts) - counts
            self.known = np.insert(self.known, at[new], distinct[new])
            self.known_first = np.insert(self.known_first, at[new], first)
            self.known_count = np.insert(self.known_count, at[new], counts)
            self.pool = [np.concatenate([*self.pool, ids])]
            self.pooled += len(ids)
            at = np.searchsorted(self.known, distinct)
        counts = self.known_count[at][which]
        ids = self.pool[0][spans_index(self.known_first[at][which], counts)]
        return ids, np.concatenate([[0], np.cumsum(counts)])[word_offsets]

    def _normalised(self, text: str) -> str:
        if not text.isascii():
            if not unicodedata.is_normalized("NFC", text):
                text = NFC().normalize_str(text)
            if _NEWER_LETTERS.search(text):
                return Lowercase().normalize_str(text)
            # The library lower-cases each character alone, where lower() gives a last capital sigma its final form.
            text = text.replace("Σ", "σ")
        return text.lower()

    def encode(self, column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(first row, end row, ids, offsets)`` for pieces of a string column of a few megabytes each."""
        data, offsets = flat_text(column)
        marks = [t.encode() for t in self.specials]
        for lo, hi in pieces(offsets):
            part = data[offsets[lo] : offsets[hi]]
            ends = offsets[lo : hi + 1] - offsets[lo]
            raw = part.tobytes()
            special = any(m in raw for m in marks)
            if not special and not self.word_ends:
                yield lo, hi, *self._encode_plain(part, ends)
                continue
            texts = [raw[a:b].decode() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            # Odd places of a split text are special tokens; they stand between texts encoded on their own.
            split = [self.special_split.split(t) for t in texts] if special else [[t] for t in texts]
            runs = [s for t in split for s in t[::2]]
            if self.word_ends:
                runs = [self._normalised(s) for s in runs]
            ids, run_ends = self._encode_plain(*flat_text(pa.array(runs, pa.large_string())))
            if special:
                out, counts, k = [], [], 0
                for t in split:
                    n = 0
                    for j, s in enumerate(t):
                        if j % 2:
                            got = np.array([self.specials[s]], np.int32)
                        else:
                            got = ids[run_ends[k] : run_ends[k + 1]]
                            k += 1
                        out.append(got)
                        n += len(got)
                    counts.append(n)
                ids, run_ends = np.concatenate(out), np.concatenate([[0], np.cumsum(counts)])
            yield lo, hi, ids, run_ends

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; bytes that are not valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


_encoders: dict[str, BytePairEncoder] = {}


def encoder(path: str) -> BytePairEncoder:
    """The encoder of a tokenizer file, built once per Python worker."""
    if path not in _encoders:
        _encoders[path] = BytePairEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text; one row per input row.

    Returns the key, ``n_tokens``, ``ids_sha256`` (hex digest of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (hex digest of the decoded text in UTF-8). A null text counts as empty: no tokens, and the
    digests of nothing. Repeated rows are encoded each on their own; other columns are not read.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer)
        for batch in batches:
            counts, id_digests, text_digests = [], [], []
            for _, _, ids, ends in bpe.encode(batch.column(1)):
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                    own = ids[a:b]
                    counts.append(b - a)
                    id_digests.append(hashlib.sha256(own.astype("<u4").data).hexdigest())
                    text_digests.append(hashlib.sha256(bpe.decode(own).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["key", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(digest, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document with a byte-level vocabulary of about 50,000 tokens."""
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
