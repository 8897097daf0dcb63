"""Exact duplicates by deterministic naming of text blocks.

Every text is cut into blocks of a fixed size. Distinct blocks are sorted and numbered, so a block becomes an integer
that equal blocks and no others share. Neighbouring integers are then paired, and pairs are named the same way, until
each text is down to one integer. Nothing rests on a hash: two texts have the same name only if they are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlpipes.llm.groups import save, with_group_values
from sqlpipes.sources.tables import read_table

BLOCK_CHARACTERS = 4096


def name_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", block: int = BLOCK_CHARACTERS) -> DataFrame:
    """Columns ``key``, ``blocks``, ``name`` and ``digest`` (SHA-256 of the text), one row per input row.

    Two rows have the same text exactly if ``blocks`` and ``name`` are equal. A null text counts as empty. Keys must be
    unique; other columns are not read.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    sizes = texts.select(F.greatest(F.ceil(F.length("text") / block), F.lit(1)).alias("n")).agg(F.sum("n"), F.max("n")).first()
    total, longest = sizes[0] or 0, sizes[1] or 1
    cut = F.when(F.length("text") <= block, F.array("text")).otherwise(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block}}}"), F.lit(0)))
    blocks = texts.select("key", F.unhex(F.sha2("text", 256)).alias("digest"), F.posexplode(cut).alias("place", "value"))
    blocks = blocks.withColumn("digest", F.when(F.col("place") == 0, F.col("digest")))
    names = save(with_group_values(blocks, ["value"], {}, total, "key", named="name"), "text-blocks")
    digests = names.where("place = 0").select("key", "digest")
    names = names.select("key", F.col("place").cast("long"), "name")
    counted = names.groupBy("key").agg(F.max("place").alias("last"))

    level = names.join(counted, "key").select("key", (F.col("last") + 1).alias("blocks"), "place", "name")
    finished = level.where("blocks = 1")
    level, width = level.where("blocks > 1"), 1
    while width < longest:
        width *= 2
        half = F.col("place") % 2
        pairs = level.groupBy("key", "blocks", F.floor(F.col("place") / 2).alias("place")).agg(
            F.max(F.when(half == 0, F.col("name"))).alias("left"),
            # A last block without a partner is paired with a number that no block has.
            F.coalesce(F.max(F.when(half == 1, F.col("name"))), F.lit(-(2**62))).alias("right"),
        )
        level = save(with_group_values(pairs, ["left", "right"], {}, total, "key", named="name"), "text-pairs")
        finished = finished.unionByName(level.where(F.col("blocks") <= width).select("key", "blocks", "place", "name"))
        level = level.where(F.col("blocks") > width)
    return finished.join(digests, "key").select("key", "blocks", "name", "digest")


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", block: int = BLOCK_CHARACTERS) -> DataFrame:
    """Groups of rows with identical texts; the row with the largest key of each group stays.

    Returns one row per input row: the key, ``keep_id`` (the key that stays), ``group_size``, ``kept`` and
    ``text_sha256``. Null and empty texts are one group. An empty table gives an empty result.
    """
    named = save(name_texts(docs, key, text, block), "text-names")
    grouped = with_group_values(
        named.withColumn("blocks", F.col("blocks").cast("long")),
        ["blocks", "name"],
        {"keep_id": F.max("key"), "group_size": F.count("key")},
        named.count(),
        "key",
    )
    return grouped.select(
        F.col("key").alias(key),
        "keep_id",
        "group_size",
        (F.col("key") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical documents, with the one of each group that stays."""
    return exact_groups(read_table(spark, data_dir, "documents"))
