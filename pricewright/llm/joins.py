"""Helpers for joining small result tables back to a large text table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if `table` has at most `BROADCAST_ROWS` rows.

    Expects a materialized table with a few fixed-width columns. Broadcasting avoids shuffling the
    text side of the join. Larger tables are returned unchanged.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
