"""Language identification with string kernels.

The kernel of two texts is the cosine of their blended n-gram spectra, counting each byte n-gram of length 1 to 4 as
present or absent. A sample of texts serves as Nyström landmarks; kernel ridge regression on them, one output per
language, gives the classifier. Because the kernel is a product of presence vectors, landmarks and regression weights
multiply into one matrix beforehand, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlpipes.llm.ngrams import DIMENSIONS, balanced_sample, held_out, packed_presence, presence
from sqlpipes.sources.tables import read_table

SIZES = (1, 2, 3, 4)
SAMPLE_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 64
UNDETERMINED = "und"

# Letters in lower case and the bytes of non-ASCII characters stay; everything else is a blank.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    return presence(column, _LETTERS, SIZES)


class LanguageModel(NamedTuple):
    """The known languages and, per n-gram dimension, the weight towards each of them."""

    languages: list[str]
    weights: np.ndarray


def _unit_rows(grams: list[np.ndarray]) -> np.ndarray:
    rows = np.zeros((len(grams), DIMENSIONS), np.float32)
    for row, found in zip(rows, grams):
        row[found] = 1 / np.sqrt(max(len(found), 1))
    return rows


def fit_language(
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
    landmarks: int = LANDMARKS_PER_LANGUAGE,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Fit on at most about ``per_language`` texts of each language, ``landmarks`` of them as landmarks.

    Rows without a language are left out. A table without labelled rows gives a model that knows no language.
    """
    names, grams = packed_presence(balanced_sample(labelled, label, key, per_language), text, label, _features)
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((DIMENSIONS, 0), np.float32))
    kind = np.array([languages.index(n) for n in names])
    chosen = np.concatenate([np.flatnonzero(kind == k)[:: max(1, int((kind == k).sum()) // landmarks)][:landmarks] for k in range(len(languages))])
    marks = _unit_rows([grams[i] for i in chosen])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    strong = values > 1e-6 * values[-1]
    root = vectors[:, strong] / np.sqrt(values[strong])
    # The sample passes in blocks, so its dense rows never stand in memory together.
    square, product = np.zeros((root.shape[1],) * 2), np.zeros((root.shape[1], len(languages)))
    targets = np.eye(len(languages))[kind]
    for lo in range(0, len(grams), 512):
        mapped = (_unit_rows(grams[lo : lo + 512]) @ marks.T) @ root
        square += mapped.T @ mapped
        product += mapped.T @ targets[lo : lo + 512]
    fitted = np.linalg.solve(square + ridge * len(grams) * np.eye(len(square)), product)
    return LanguageModel(languages, (marks.T @ (root @ fitted)).astype(np.float32))


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's key with ``lang_pred`` and ``score``, the regression output of that language cut to 0 to 1.

    A text that is null or has no letter gets ``und`` and 0, as does every text if the model knows no language. Equal
    outputs go to the language first in the alphabet. Other columns are not read.
    """
    languages = np.array([*model.languages, UNDETERMINED], object)
    weights = model.weights

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [np.empty(0, int)], [np.empty(0)]
            for lo, hi, flags in _features(batch.column(1)):
                if not len(model.languages):
                    best.append(np.full(hi - lo, -1))
                    score.append(np.zeros(hi - lo))
                    continue
                size = flags.sum(axis=1, dtype=np.int64)
                outputs = (flags.astype(np.float32) @ weights) / np.sqrt(np.maximum(size, 1))[:, None]
                top = outputs.argmax(axis=1)
                value = np.clip(outputs[np.arange(len(top)), top], 0, 1)
                none = [not has_letter(t) for t in batch.column(1)[lo:hi].to_pylist()]
                top[none], value[none] = -1, 0
                best.append(top)
                score.append(value)
            names = languages[np.concatenate(best)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(np.concatenate(score).astype(float))], ["key", "lang_pred", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(identify, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model learnt from documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language(docs.where(~held_out("doc_id") & F.col("lang").isNotNull()))
    found = identify_language(docs, model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
