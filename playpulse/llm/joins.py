"""Joins with tables that are usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_up_to(table: DataFrame, rows: int) -> DataFrame:
    """``table`` marked for broadcast if it has ``rows`` rows at most; beyond that Spark joins it by a shuffle."""
    return F.broadcast(table) if table.count() <= rows else table
