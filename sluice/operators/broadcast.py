"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count marked for broadcast; the tables broadcast here hold one row per topic partition,
# capture query partition, Spark partition or micro-batch.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a bounded count shows at most ``max_rows`` rows; otherwise returned
    unmarked, so the optimizer plans a shuffle join instead."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
