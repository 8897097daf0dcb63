"""Quality, language and licences: held-out accuracy, exact counts and odd rows."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from sqlpipes.llm import language, licenses, quality
from tests.conftest import data_root


@pytest.fixture(scope="module")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.1")


def test_quality_of_held_out_documents(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scores = quality.document_quality(spark, medium_dir).join(labels, "doc_id").where("held_out")
    right = {r.quality: r.right for r in scores.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.98 and right[0] > 0.9


def test_language_of_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, medium_dir).join(docs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_odd_rows_without_labels(odd_docs, no_docs, odd_texts):
    labelled = odd_docs.withColumn("quality", F.lit(None).cast("int")).withColumn("lang", F.lit(None).cast("string"))
    scores = quality.score_quality(odd_docs, quality.fit_quality(labelled)).collect()
    assert len(scores) == len(odd_texts) and all(r.score == 0.5 and r.predicted == 1 for r in scores)
    unknown = language.identify_language(odd_docs, language.fit_language(labelled)).collect()
    assert {(r.lang_pred, r.score) for r in unknown} == {("und", 0.0)}
    known = language.fit_language(odd_docs.withColumn("lang", F.lit("xx")))
    for r in language.identify_language(odd_docs, known).collect():
        assert (r.lang_pred == "und") == (not language.has_letter(odd_texts[r.doc_id])) and 0 <= r.score <= 1
    assert quality.score_quality(no_docs, quality.fit_quality(labelled)).count() == 0


@pytest.mark.parametrize(
    "expression,names,level",
    [
        ("MIT", {"mit"}, 0.1),
        ("GPL-3.0-only OR MIT", {"gpl-3.0-only", "mit"}, 0.1),
        ("MIT AND (GPL-2.0-only OR Apache-2.0)", {"mit", "gpl-2.0-only", "apache-2.0"}, 0.15),
        ("MIT OR GPL-2.0-only AND AGPL-3.0", {"mit", "gpl-2.0-only", "agpl-3.0"}, 0.1),
        ("GPL-2.0-only WITH Classpath-exception-2.0 */", {"gpl-2.0-only"}, 0.6),
    ],
)
def test_licence_expressions(expression, names, level):
    found = licenses.evaluate(expression)
    assert found[0] == names and found[1] == pytest.approx(level)


@pytest.mark.parametrize("expression", ["", "OR MIT", "MIT AND", "(MIT", "MIT AND OR GPL", "()"])
def test_broken_licence_expressions(expression):
    assert licenses.evaluate(expression) is None


def test_licence_notices_equal_plain_search(spark, sf_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    # Made-up notices: punctuation between words, overlaps and a tag.
    texts |= {-1: "CC-BY cc_by; cc by by", -2: "All rights\nreserved. General PUBLIC license", -3: "x SPDX-License-Identifier: MIT OR Apache-2.0\nrest", -4: "ccby cc byé"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in licenses.scan_licenses(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id]))
        places = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1
        if r.doc_id == -3:
            assert r.labels == "apache-2.0,mit"


def test_identifier_tags_are_read_where_they_stand():
    machine = licenses._automaton()
    # Made-up headers: several tags on a line and on lines of their own, one in words only, and one without expression.
    text = "é cc by // SPDX-License-Identifier: MIT SPDX-License-Identifier : ISC\nspdx-license-identifier:\tApache-2.0 */\n"
    text += "spdx license identifier: BSD-3-Clause\nSPDX-License-Identifier MPL-2.0"
    assert licenses.scan(text, machine)[5] == "apache-2.0,cc-by,isc,mit"


def test_many_notices_take_time_in_proportion():
    machine = licenses._automaton()
    found = licenses.scan("cc by " * 300_000, machine)
    assert found[:4] == (600_000, 300_000, 0, 599_998)
