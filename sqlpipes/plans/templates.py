"""Named SQL templates applied to different tables.

A template is SQL text whose table and column names are parameters, bound
with ``IDENTIFIER(:name)``; values are bound as named parameters. Spark
parses the text once per application and an unknown table is an analysis
error, never an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def apply_template(spark: SparkSession, sql: str, args: dict) -> DataFrame:
    """Run template ``sql`` with ``args`` bound to its ``:name`` markers."""
    return spark.sql(sql, args=args)


def apply_to_tables(
    spark: SparkSession, sql: str, applications: list[dict], tables: dict[str, DataFrame]
) -> DataFrame:
    """Apply one template once per argument set and union the results.

    ``tables`` maps names to DataFrames; each is registered as a temporary
    view under that name so the template can name it with ``IDENTIFIER``.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    parts = [apply_template(spark, sql, a) for a in applications]
    return reduce(DataFrame.unionByName, parts)
