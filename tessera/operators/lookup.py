"""Small tables that large ones are joined with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table that is sent to every task, by its measured size.
BROADCAST_BYTES = 256 << 20


def measured_side(table: DataFrame, row_bytes: Column) -> DataFrame:
    """``table`` as the smaller side of a join.

    It is kept and measured first (``row_bytes`` is about the size of a row).
    Up to ``BROADCAST_BYTES`` it goes to every task of the larger side, which
    then needs no shuffle and has no hot keys; a larger table is joined by
    whatever adaptive execution chooses.
    """
    kept = table.cache()
    size = kept.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(kept) if size <= BROADCAST_BYTES else kept
