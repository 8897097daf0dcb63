"""Personal data against Python's regular expressions; every address and number here is made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from sqlpipes.llm.personal import personal_spans, span_digests
from tests.conftest import data_root

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, span: str) -> bool:
    digits = [int(c) for c in span if c.isdigit() and c.isascii()]
    if kind == "ip":
        return all(int(part) <= 255 for part in span.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def basic_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
        if passes(kind, m[0])
    ]


TRICKY = [
    "a@b.c_d@e.f x@y.z@q.r.s .@-.- no@dot @@a@b..c d@e.f.",
    "1.2.3.4.5.6.7.8 256.1.1.1 0000255.01.2.3 1.2.3 99999999999999999999999.1.1.1 12.3.4.5.6",
    "card 4111 1111 1111 1111 4111-1111-1111-1112 4111  1111111111111 41111111111111110 0 4111 1111 1111 1111 0000",
    "call +49 (30) 1234-567 or +1 2 +12345678 +1234567890123456 ++49 30 123456-- +4 ((((((((1",
    "🙂é +49 30 1234567 🙂 日本 a.b@c.de 🙂 4111111111111111",
    "a" * 6000 + " " + "1" * 6000 + " " + "1 " * 9000 + "+1" + "." * 9000 + " x@" + "a." * 9000,
    "me@here.org, " * 3000,
]


def test_basic_spans_are_those_of_the_patterns(spark, odd_texts, no_docs):
    texts = dict(odd_texts) | {100 + i: t for i, t in enumerate(TRICKY)}
    rows = [(i, t, None, "x", 1, "w", 2) for i, t in texts.items()] + [(None, TRICKY[0], None, "x", 1, "w", 2)] * 2
    found = span_digests(personal_spans(spark.createDataFrame(rows, no_docs.schema))).collect()
    assert len(found) == len(rows)
    for row in found:
        want = basic_spans(texts[row.doc_id] if row.doc_id is not None else TRICKY[0])
        assert [s for s in row.spans.split(",") if s.split(":")[0] in PATTERNS] == want
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in want) for k in PATTERNS]
    assert span_digests(personal_spans(no_docs)).collect() == []


def test_all_documents_match_the_patterns(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in span_digests(personal_spans(docs)).collect():
        assert row.base_sha256 == hashlib.sha256(",".join(basic_spans(texts[row.doc_id])).encode()).hexdigest()


@pytest.mark.parametrize("text, want", [
    ("pay to DE89 3704 0044 0532 0130 00, thanks", [("iban", "DE89 3704 0044 0532 0130 00", 0.7)]),
    ("IBAN: GB82WEST12345698765432", [("iban", "GB82WEST12345698765432", 1.0)]),
    ("pay to DE88 3704 0044 0532 0130 00, thanks", []),
    ("her SSN is 123-45-6789", [("ssn", "123-45-6789", 0.6)]),
    ("part 123-45-6789", []),
    ("phone: +49 30 1234567", [("phone", "+49 30 1234567", 0.9)]),
    ("see +49 30 1234567", [("phone", "+49 30 1234567", 0.6)]),
])
def test_checksums_and_nearby_words(spark, text, want):
    row = personal_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s.kind, s.value, s.score) for s in row.spans] == want
    assert all(text[s.start : s.end] == s.value for s in row.spans)


def test_very_long_texts_take_time_in_proportion(spark):
    text = "a" * 1_000_000 + " " + "1" * 1_000_000 + " " + "1 " * 500_000 + "+1" + "." * 1_000_000 + " me@here.org" * 50_000
    row = span_digests(personal_spans(spark.createDataFrame([(1, text)], "doc_id long, text string"))).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (50_000, 0, 0, 0)
    assert row.spans.endswith(f"email:{len(text) - 11}:{len(text)}")
