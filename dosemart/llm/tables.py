"""Intermediate tables in the shared folder, and size-checked joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosemart.session import stored

__all__ = ["BROADCAST_ROWS", "join_checked", "stored"]

#: Rows of a key and a few numbers that a broadcast may hold: at most about 50 MB.
BROADCAST_ROWS = 500_000


def join_checked(df: DataFrame, right: DataFrame, on: str, how: str) -> DataFrame:
    """Join ``df`` with ``right``, a table of short rows written before.

    Up to BROADCAST_ROWS rows are broadcast, so that wide rows of ``df`` stay
    where they are; beyond that both sides are shuffled.
    """
    few = right.count() <= BROADCAST_ROWS
    return df.join(F.broadcast(right) if few else right, on, how)
