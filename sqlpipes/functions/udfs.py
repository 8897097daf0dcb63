"""User functions registered for pipeline SQL.

Scalar functions are SQL functions, which Catalyst inlines into generated
code. The aggregate computes its partial state with a vectorised pandas
step per batch of rows and merges the partials with built-in sums, so no
group has to fit in one task. The table function is a Python UDTF used
with ``LATERAL``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import udtf

# Fare bands of payment amounts, in cents: below 250 is low, below 400 mid,
# from 400 high.
FARE_BAND_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION fare_band(cents BIGINT)
RETURNS STRING
RETURN CASE
  WHEN cents IS NULL THEN NULL
  WHEN cents < 250 THEN 'low'
  WHEN cents < 400 THEN 'mid'
  ELSE 'high'
END
"""


def register_fare_band(spark: SparkSession) -> None:
    spark.sql(FARE_BAND_SQL)


def log_partials(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Partial state of the geometric mean, per Arrow batch: (group, n, sum of ln).

    A vectorised Python step over each batch of rows, so memory is bounded
    by the batch size whatever the size of a group.
    """
    schema = T.StructType(
        [df.schema[g] for g in group]
        + [T.StructField("_n", T.LongType()), T.StructField("_sl", T.DoubleType())]
    )

    def partials(batches):
        import numpy as np

        for pdf in batches:
            pdf = pdf[pdf[value].notna()]
            if pdf.empty:
                continue
            pdf = pdf.assign(_l=np.log(pdf[value].astype("float64")))
            agg = pdf.groupby(group, dropna=False).agg(_n=("_l", "size"), _sl=("_l", "sum")).reset_index()
            yield agg[[*group, "_n", "_sl"]]

    return df.select(*group, value).mapInPandas(partials, schema)


def geomean(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Geometric mean of positive ``value`` per ``group``: exp(mean(ln(value))).

    A user-defined aggregate in two phases: a vectorised partial step per
    batch of rows (``log_partials``) and a merge of the partial states with
    built-in sums, which Spark pre-aggregates before the shuffle. Output:
    group columns, n, geomean.
    """
    parts = log_partials(df, group, value)
    return parts.groupBy(*group).agg(
        F.sum("_n").alias("n"), F.exp(F.sum("_sl") / F.sum("_n")).alias("geomean")
    )


JOB_ARG_ROW = T.StructType(
    [
        T.StructField("arg_key", T.StringType()),
        T.StructField("arg_value", T.StringType()),
        T.StructField("is_param", T.BooleanType()),
        T.StructField("param_name", T.StringType()),
    ]
)


@udtf(returnType=JOB_ARG_ROW)
class JobArgRows:
    """Expand a job's argument map into one row per entry.

    Keys starting with ``gp.`` are job-wide parameters, exposed under the
    name without that prefix.
    """

    def eval(self, args: dict):
        if not args:
            return
        for key, value in args.items():
            is_param = key.startswith("gp.")
            yield key, value, is_param, key[3:] if is_param else None


def register_job_arg_rows(spark: SparkSession) -> None:
    spark.udtf.register("job_arg_rows", JobArgRows)


def param_prefix_stripped(key: Column) -> Column:
    return F.when(key.startswith("gp."), F.substring(key, 4, 1 << 30))
