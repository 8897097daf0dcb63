"""sqlpipes: SQL pipelines over tables and streams, on Spark.

Pipelines declare sources, shared views and sinks once and run them as batch
jobs or Structured Streaming queries. Every operator is a function from
DataFrames to DataFrames; Spark does all parsing, planning and execution.
"""

__all__ = ["session"]
