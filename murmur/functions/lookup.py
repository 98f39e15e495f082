"""Broadcasting lookup tables, but only those of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def bounded(table: DataFrame) -> DataFrame:
    """``table`` of narrow rows, marked for broadcast if it has at most ``BROADCAST_ROWS`` of them.

    Joins with a larger one shuffle both sides; their plan and rows are otherwise the same.
    """
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table
