"""A quality classifier for documents: naive Bayes features in a linear support vector machine.

Each text is the set of its byte n-grams. An n-gram's indicator is scaled by the log ratio of its frequency in good
and in poor documents, and a linear hinge-loss model is fitted on these vectors by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlpipes.llm.arrays import find_words, flat_text, span_hashes
from sqlpipes.llm.ngrams import DIMENSIONS, balanced_sample, held_out, packed_presence, presence
from sqlpipes.sources.tables import read_table

SIZES = (1, 2, 3)
SAMPLE_PER_LABEL = 3000
_AS_IS = np.arange(256, dtype=np.uint8)
_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False
# Shares of word pairs that are one word twice; each share reached is an indicator of its own in the last dimensions.
REPEATED_SHARES = (0.02, 0.1, 0.3, 0.6)


def quality_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Presence of byte n-grams, and of word pairs that repeat one word, for row ranges of a string column.

    Which word is repeated differs from text to text, so these pairs count as one class, not as n-grams of their own.
    """
    data, offsets = flat_text(column)
    for lo, hi, flags in presence(column, _AS_IS, SIZES):
        part, ends = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        starts, stops, texts = find_words(part, ends, _WORD)
        words = span_hashes(part, starts, stops)
        same = np.zeros(len(words) + 1, np.int64)
        same[2:] = np.cumsum(words[1:] == words[:-1]) if len(words) else 0
        first, last = texts[:-1], texts[1:]
        twice = same[last] - same[np.minimum(first + 1, last)]
        share = twice / np.maximum(last - first - 1, 1)
        flags[:, -len(REPEATED_SHARES) :] = share[:, None] >= np.array(REPEATED_SHARES)
        yield lo, hi, flags


class QualityModel(NamedTuple):
    """Scaling and weights per n-gram dimension, and the intercept."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float


def fit_quality(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Fit on at most about ``per_label`` rows of each label (1 good, 0 poor).

    Rows with a null label are left out. Without rows of both labels the model knows nothing and scores 0.5.
    """
    labels, grams = packed_presence(balanced_sample(labelled, label, key, per_label), text, label, quality_features)
    good = np.array(labels, int) == 1
    if good.all() or not good.any():
        return QualityModel(np.zeros(DIMENSIONS, np.float32), np.zeros(DIMENSIONS, np.float32), 0.0)
    counts = np.ones((2, DIMENSIONS))
    for is_good, found in zip(good.astype(int), grams):
        counts[is_good, found] += 1
    shares = counts / np.array([[(~good).sum() + 2], [good.sum() + 2]])
    ratio = np.log(shares[1] / shares[0])
    # One scale for all texts keeps a short text's few n-grams as weak as they are; on average rows have length 1.
    ratio /= max(np.mean([np.linalg.norm(ratio[g]) for g in grams]), 1e-9)
    weight, bias = _dual_descent(grams, np.where(good, 1.0, -1.0), ratio)
    return QualityModel(ratio.astype(np.float32), weight.astype(np.float32), bias)


def _dual_descent(grams: list[np.ndarray], signs: np.ndarray, ratio: np.ndarray, cost: float = 1.0, rounds: int = 20) -> tuple[np.ndarray, float]:
    """Hinge-loss weights and intercept for rows ``ratio[grams]``, one dual variable at a time."""
    rows = [ratio[g] for g in grams]
    squares = [float(r @ r) + 1.0 for r in rows]
    alpha = np.zeros(len(rows))
    weight, bias = np.zeros(len(ratio)), 0.0
    shuffle = np.random.default_rng(7)
    for _ in range(rounds):
        moved = 0.0
        for i in shuffle.permutation(len(rows)).tolist():
            margin = signs[i] * (weight[grams[i]] @ rows[i] + bias)
            new = min(max(alpha[i] - (margin - 1) / squares[i], 0.0), cost)
            step = (new - alpha[i]) * signs[i]
            if step:
                weight[grams[i]] += step * rows[i]
                bias += step
                alpha[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-2:
            break
    return weight, bias


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's key with ``score`` (0 to 1, higher: better) and ``predicted`` (1 if the score is at least 0.5).

    A null or empty text has no n-grams and is scored by the intercept alone. Rows are scored each on their own, so
    repeated rows get equal scores; other columns are not read.
    """
    scaled = model.ratio * model.weight
    bias = model.bias

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = [np.empty(0)]
            for _, _, flags in quality_features(batch.column(1)):
                margins.append(flags.astype(np.float32) @ scaled + bias)
            scores = 1 / (1 + np.exp(-2 * np.concatenate(margins).astype(float)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["key", "score", "predicted"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, score double, predicted int").withColumnRenamed("key", key)


def labelled_documents(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """A bounded, balanced sample of labelled documents outside the held-out third, with columns of their own.

    The sample of labels is at most about twice ``per_label`` rows, which is why it may be broadcast to the scan of the
    documents: their texts are not shuffled.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col("quality")).where("quality is not null")
    sample = balanced_sample(known.where(~held_out("labelled_id")), "quality", "labelled_id", per_label)
    texts = docs.select("doc_id", "text")
    return texts.join(F.broadcast(sample), texts["doc_id"] == sample["labelled_id"]).select("doc_id", "text", "quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model learnt from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(labelled_documents(docs, read_table(spark, data_dir, "labels")))
    scores = score_quality(docs, model)
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
