"""Broadcast joins guarded by a measured size.

A broadcast hint is only safe for a side whose size is bounded.  ``small``
measures a lookup table (row count and JSON-encoded bytes, in one cheap
action over at most ``max_rows + 1`` rows) and hints a broadcast only under
both limits; above them the plan keeps a shuffle join, which adaptive
execution may still convert or split for skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 200_000
DEFAULT_MAX_BYTES = 64 * 1024 * 1024


def measure(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> tuple[int, int]:
    """Rows (capped at ``max_rows + 1``) and their approximate encoded size in bytes."""
    probe = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))), F.lit(0))
        .alias("bytes")).first()
    return int(probe["rows"]), int(probe["bytes"])


def small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows and ``max_bytes`` bytes, else ``df``."""
    rows, size = measure(df, max_rows)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df
