"""Join-side sizing: broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference tables up to this many rows are shipped to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The count runs a job over ``df`` (cheap for a dimension table) so the
    bound is proven rather than assumed; a larger side is returned as is and
    joins by shuffle, where adaptive execution can still pick a strategy
    from runtime sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
