"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents its predecessor kept and returns a table; all but the last return documents with their
columns unchanged. ``run`` writes each stage to the shared folder and reads it again for the next, so a lost executor
costs no more than work of the stage at hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlpipes.llm.bpe import tokenizer_file
from sqlpipes.llm.exact import exact_groups
from sqlpipes.llm.groups import save
from sqlpipes.llm.minhash import near_groups
from sqlpipes.llm.packing import pack_documents
from sqlpipes.llm.passages import repeated_passages, without_passages
from sqlpipes.llm.quality import fit_quality, labelled_documents, score_quality
from sqlpipes.operators.sizing import small_side
from sqlpipes.sources.tables import read_table

# Training data keeps one of all documents that have at least this percentage of their shingles in common.
NEAR_PERCENT = 80

# Rows are handed to Python in batches of this size. Each batch is held on both sides, several times over while it is
# copied, and Spark's own default leaves an executor little memory for anything else.
BATCH_BYTES = "2m"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` without the ids in ``dropped``; the ids are broadcast if they are few enough."""
    ids = save(dropped.select("doc_id"), name)
    return docs.join(small_side(ids), "doc_id", "left_anti").select(*docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from labelled documents in ``docs``."""
    with _small_batches(spark):
        model = fit_quality(labelled_documents(docs, read_table(spark, data_dir, "labels")))
        return _without(docs, score_quality(docs, model).where("predicted = 0"), "poor-documents")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group with identical texts."""
    return _without(docs, exact_groups(docs).where(~F.col("kept")), "exact-copies")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    with _small_batches(spark):
        return _without(docs, near_groups(docs, percent=NEAR_PERCENT).where(~F.col("kept")), "near-copies")


def fresh_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without long passages that an earlier document holds too; a document with nothing else is dropped."""
    with _small_batches(spark):
        passages = save(repeated_passages(docs), "passages")
    return without_passages(docs, passages).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of equal length and similar cost that hold every document."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("repeated passages", fresh_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed sequences."""
    rows = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        rows = save(stage(spark, rows, data_dir), f"stage-{name.replace(' ', '-')}")
    return rows
