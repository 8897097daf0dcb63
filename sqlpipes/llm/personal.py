"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust how sure they are.

All of it is built from Spark's own expressions, one row in and one row out, so texts are neither moved between
machines nor handed to Python. Patterns never step back over what they have read (possessive quantifiers) and begin
only where a run of their characters begins, so their time grows with the length of a text and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlpipes.sources.tables import read_table

# Characters before and after a span in which its context words are looked for, and what finding one adds to its score.
CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.3
# Spans of kinds that aren't always kept need at least this score.
LEAST_SCORE = 0.6

_CHUNK = 512


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _bytes_only(span: Column) -> Column:
    """Whether every part of a dotted number is at most 255."""
    return F.forall(F.split(span, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))


def _luhn(span: Column) -> Column:
    """Whether the last digit of a card number fits the others."""

    def weighed(digit: Column, place: Column) -> Column:
        value = digit.cast("int")
        double = F.when(value > 4, 2 * value - 9).otherwise(2 * value)
        return F.when(place % 2 == 1, double).otherwise(value)

    def fits(digits: Column) -> Column:
        weights = F.transform(F.split(F.reverse(digits), ""), weighed)
        return F.aggregate(weights, F.lit(0), lambda total, weight: total + weight) % 10 == 0

    return _bound(_digits(span), lambda digits: F.length(digits).between(16, 19) & fits(digits))


def _phone_length(span: Column) -> Column:
    return F.length(_digits(span)).between(8, 15)


def _mod_97(span: Column) -> Column:
    """Whether an account number, its first four characters moved behind the rest and letters read as 10 to 35, leaves 1."""

    def add(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    plain = F.replace(span, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``always`` keeps every span that passes ``check``, whatever its score."""

    name: str
    pattern: str
    score: float
    words: str
    check: Callable[[Column], Column] | None = None
    always: bool = True


_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = [
    # An address may begin right behind another one, but otherwise only where a run of its characters begins.
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.7, "mail|contact|write to"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.5, "ip|host|server|address", _bytes_only),
    # Shorter runs of digits can't be card numbers, so they aren't even proposed.
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", 0.6, "card|visa|credit|debit|payment", _luhn),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile|fax", _phone_length),
    Kind(
        "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        0.7, "iban|bank|account", _mod_97, always=False,
    ),
    # Nothing in the number itself tells it from any other, so only nearby words can confirm it.
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "ssn|social security", always=False),
]
SPAN = "array<struct<kind:string,start:long,end:long,value:string,score:double>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _running_sum(sizes: Column) -> Column:
    """Sums of the first 1, 2, ... elements of a non-empty array, in time that grows with its length.

    Appending to an array copies it, so sums are made within chunks first and the chunks' own sums are added to them.
    """

    def sums(values: Column, of: Callable[[Column], Column] = lambda x: x) -> Column:
        zero = F.array(F.lit(0).cast("long"))
        return F.aggregate(values, zero, lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + of(x))))

    def join(chunks: Column) -> Column:
        before = F.slice(sums(chunks, lambda chunk: F.element_at(chunk, -1)), 1, F.size(chunks))
        shifted = F.zip_with(chunks, before, lambda chunk, start: F.transform(F.slice(chunk, 2, F.size(chunk) - 1), lambda x: x + start))
        return F.flatten(shifted)

    starts = F.sequence(F.lit(1), F.size(sizes), F.lit(_CHUNK))
    return _bound(F.transform(starts, lambda start: sums(F.slice(sizes, start, _CHUNK))), join)


def _spans(text: Column, kind: Kind) -> Column:
    """All spans of one kind, in order."""

    def place(found: Column) -> Column:
        between = F.split(text, kind.pattern, -1)

        def describe(parts: Column) -> Column:
            near = F.zip_with(
                F.slice(parts, 1, F.size(found)), F.slice(parts, 2, F.size(found)),
                lambda before, after: F.struct(
                    F.length(before).cast("long").alias("gap"),
                    F.concat(F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS), F.lit(" "), F.substring(after, 1, CONTEXT_CHARS)).alias("words"),
                ),
            )
            return _bound(near, lambda near: F.arrays_zip(
                found.alias("value"), near.alias("near"),
                _running_sum(F.zip_with(near, found, lambda n, value: n["gap"] + F.length(value))).alias("end"),
            ))

        return _bound(between, describe)

    def score(span: Column) -> Column:
        known = F.lower(span["near"]["words"]).rlike(rf"\b(?:{kind.words})")
        sure = F.least(F.lit(1.0), F.when(known, F.lit(kind.score + CONTEXT_BONUS)).otherwise(F.lit(kind.score)))
        return F.struct(
            F.lit(kind.name).alias("kind"), (span["end"] - F.length(span["value"])).alias("start"), span["end"].alias("end"),
            span["value"].alias("value"), F.round(sure, 2).alias("score"),
        )

    found = _bound(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, place(found)))
    if kind.check:
        found = F.filter(found, lambda span: kind.check(span["value"]))
    spans = F.transform(found, score)
    if not kind.always:
        spans = F.filter(spans, lambda span: span["score"] >= LEAST_SCORE)
    return F.coalesce(spans.cast(SPAN), F.array().cast(SPAN))


def personal_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every text; one row per input row, with the key and ``spans``.

    A span has its ``kind`` (see ``KINDS``), ``start`` and ``end`` in characters from 0, the end excluded, its text as
    ``value``, and a ``score`` from 0 to 1 that is higher where a word typical of its kind stands nearby. Spans of one
    kind don't overlap; those of different kinds may. They are in the order of ``KINDS``, then by start.

    A null or empty text has no spans. Keys may be null or repeated, as rows are not joined; other columns are not read.
    """
    texts = docs.select(F.col(key).alias(key), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    return texts.select(key, F.concat(*(_spans(F.col("_text"), kind) for kind in KINDS)).alias("spans"))


def span_digests(found: DataFrame) -> DataFrame:
    """Per text: how many spans of each kind that is always kept, a digest of these spans, and all spans as text."""
    always = [kind.name for kind in KINDS if kind.always]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    others = [c for c in found.columns if c != "spans"]
    return found.select(
        *others,
        *(count(name) for name in always),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(always))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return span_digests(personal_spans(read_table(spark, data_dir, "documents")))
