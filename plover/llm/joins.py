"""Broadcasts that are checked for size, and a key for texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tables of at most so many narrow rows are sent to every executor; larger ones are shuffled.
BROADCAST_ROWS = 200_000


def if_small(table: DataFrame) -> DataFrame:
    """The table with a broadcast hint, if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def text_key(text: Column) -> Column:
    """16 bytes that tell texts apart where ids are missing or repeated; null for null."""
    return F.unhex(F.md5(text))
