"""Licence scans: notices and identifier tags in whole texts, and what they permit together.

One Aho-Corasick automaton holds every notice phrase as a run of words, so a text is read once however many phrases
there are. Where the automaton meets an identifier tag, the expression behind it (``MIT OR GPL-2.0-only WITH ...``) is
parsed with the shunting-yard algorithm and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlpipes.sources.tables import read_table

# Notice phrases in lower case, words separated by single blanks, with their label. The first three are basic notices.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
PHRASES = BASE_PHRASES | {
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "mit license": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
}
TAG = "spdx license identifier"

# How much each label restricts reuse, from 0 (nothing) to 1 (everything); the longest matching start of a name counts.
RESTRICTION = {
    "cc0": 0.05,
    "public-domain": 0.05,
    "unlicense": 0.05,
    "mit": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "apache": 0.15,
    "cc-by": 0.15,
    "mpl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.5,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nc": 0.8,
    "cc-by-nd": 0.8,
    "reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.9
EXCEPTION_RELIEF = 0.1

# An identifier tag as it is written, and what follows it on its line.
WRITTEN_TAG = b"spdx-license-identifier"
_BEHIND_TAG = re.compile(rb"\s*:\s*([^\r\n]*)")
_WORD = re.compile(rb"\S+")
_TOKEN = re.compile(r"\s*([()]|[a-z0-9][a-z0-9.+-]*)", re.I)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_WORDS = bytearray(b" " * 256)
_WORDS[48:58] = bytes(range(48, 58))
_WORDS[97:123] = _WORDS[65:91] = bytes(range(97, 123))
_WORDS[128:] = bytes(range(128, 256))
_WORDS = bytes(_WORDS)


def restriction(name: str) -> float:
    """How much one licence restricts reuse."""
    known = [k for k in RESTRICTION if name == k or name.startswith(k + "-")]
    return RESTRICTION[max(known, key=len)] if known else UNKNOWN_RESTRICTION


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """The licences an expression names and how much it restricts reuse; None if it isn't an expression.

    Of alternatives (or) the freest counts, of joint licences (and) the strictest; an exception (with) relieves the
    licence before it a little. Text after a complete expression, such as the end of a comment, is ignored.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> bool:
        operator = waiting.pop()
        if operator == "(" or len(values) < 2:
            return False
        (right_names, right), (left_names, left) = values.pop(), values.pop()
        if operator == "with":
            values.append((left_names, max(0.0, left - EXCEPTION_RELIEF)))
        else:
            values.append((left_names | right_names, min(left, right) if operator == "or" else max(left, right)))
        return True

    at, want_value = 0, True
    while found := _TOKEN.match(expression, at):
        token = found[1].lower()
        if token in _PRECEDENCE:
            if want_value:
                return None
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[token]:
                if not apply():
                    return None
            waiting.append(token)
            want_value = True
        elif token == "(":
            if not want_value:
                break
            waiting.append(token)
        elif token == ")":
            if want_value or "(" not in waiting:
                break
            while waiting[-1] != "(":
                if not apply():
                    return None
            waiting.pop()
        else:
            if not want_value:
                break
            values.append(({token}, restriction(token)))
            want_value = False
        at = found.end()
    while waiting:
        if want_value or not apply():
            return None
    return values[0] if len(values) == 1 else None


def _automaton() -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for phrase in [*PHRASES, TAG]:
        machine.add_word(f" {phrase} ", phrase)
    machine.make_automaton()
    return machine


def _expressions(data: bytes, plain: bytes, tags: list[int]) -> Iterator[str]:
    """What follows each identifier tag, given the number of its last word; numbers rise."""
    words = enumerate(_WORD.finditer(plain))
    for tag in tags:
        end = next(word.end() for number, word in words if number == tag)
        if data[max(0, end - len(WRITTEN_TAG)) : end].lower() == WRITTEN_TAG and (behind := _BEHIND_TAG.match(data, end)):
            yield behind[1].decode("utf-8", "replace")


def scan(text: str, machine: ahocorasick.Automaton) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Word count, places of basic notices, first and last of them, basic labels, all labels, restriction."""
    data = text.encode("utf-8", "replace")
    plain = data.translate(_WORDS)
    words = plain.split()
    # Latin-1 gives one character per byte, so non-ASCII words stay whole without being decoded.
    line = f" {b' '.join(words).decode('latin-1')} "
    places, tags, base, labels, strictest = [], [], set(), set(), 0.0
    # Blanks are counted on from hit to hit, as hits come by rising end.
    counted = blanks = 0
    for end, phrase in machine.iter(line):
        blanks += line.count(" ", counted, end + 1)
        counted = end + 1
        if phrase == TAG:
            tags.append(blanks - 2)
            continue
        labels.add(PHRASES[phrase])
        strictest = max(strictest, restriction(PHRASES[phrase]))
        if phrase in BASE_PHRASES:
            base.add(BASE_PHRASES[phrase])
            places.append(blanks - phrase.count(" ") - 2)
    for expression in _expressions(data, plain, tags):
        if result := evaluate(expression):
            labels |= result[0]
            strictest = max(strictest, result[1])
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), strictest


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices of every text; one row per input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case. Returns the key and

    * ``n_words``; ``n_base``, the places where the words of a basic notice stand in a row; ``first_word`` and
      ``last_word``, their smallest and largest start counted from 0 (null without any);
    * ``base_labels`` and ``labels``, distinct and sorted, joined by commas: those of basic notices, and with them
      those of further phrases and identifier tags;
    * ``score``: how much all notices together restrict reuse, from 0 (none found) to 1 (all rights reserved).

    A null text counts as empty: no words, no labels, score 0. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _automaton()
        for batch in batches:
            rows = [scan(t.as_py() or "", machine) for t in batch.column(1)]
            columns = list(zip(*rows)) if rows else [()] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    names = ["key", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
