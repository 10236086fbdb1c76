"""Join helpers that keep broadcasts behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest dimension (in rows) that tripgrid will broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however
    large the input really is.  Beyond the bound the plain DataFrame is returned
    and Spark falls back to a shuffled join, which adaptive execution can still
    re-plan from runtime statistics.  ``max_rows`` defaults to
    ``DEFAULT_BROADCAST_ROWS``.
    """
    max_rows = DEFAULT_BROADCAST_ROWS if max_rows is None else max_rows
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_within(df: DataFrame, row_bound: int, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when a known upper bound on its rows is small enough.

    For tables whose size follows from metadata (one row per input file or
    split), so no rows need to be read to decide.
    """
    max_rows = DEFAULT_BROADCAST_ROWS if max_rows is None else max_rows
    return F.broadcast(df) if row_bound <= max_rows else df
