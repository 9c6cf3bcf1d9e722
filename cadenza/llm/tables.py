"""Joins with tables of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of ids that every executor can hold, some tens of MB.
BROADCAST_ROWS = 1_000_000


def broadcast_up_to(ids: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``ids``, a written table of narrow rows, broadcast if it has ``max_rows`` or fewer.

    A larger one is returned as it is, and Spark shuffles both sides of the join.
    """
    return F.broadcast(ids) if ids.count() <= max_rows else ids
