"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup side is broadcast to every task instead of shuffling both sides.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``side`` marked for broadcast when a count proves it has at most ``max_rows`` rows.

    The count is a small job over an already narrow lookup; beyond the bound the side is left to
    the ordinary shuffle join.
    """
    if side.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(side)
    return side
