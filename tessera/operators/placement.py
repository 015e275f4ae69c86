"""Exact physical placement of rows and its audit.

Hash partitioning (``repartition(n, col)``) only spreads keys; it cannot put
a chosen key in a chosen partition.  ``place_by_id`` sends each row to the
partition named by an integer column (``repartitionById``), so a hot key can
be pinned to its own partition while the rest is spread round-robin.

``partition_audit`` counts rows per physical partition with
``spark_partition_id()``, evaluated after the placement shuffle, and lists
empty partitions too.  One aggregate serves both the row count and the
audit of a predicate (for example "origin is the pinned key").
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round_robin_or_pinned(key: Column, pinned: str, row_id: Column, partitions: int) -> Column:
    """Partition 0 for the pinned key, else ``row_id mod (partitions - 1) + 1``.

    A NULL key is not the pinned key.  The row id, not a hash, spreads the
    rest, so consecutive rows go to consecutive partitions.
    """
    spread = F.pmod(row_id, F.lit(partitions - 1)) + 1
    return F.when(F.coalesce(key == F.lit(pinned), F.lit(False)), F.lit(0)).otherwise(spread).cast("int")


def place_by_id(df: DataFrame, partition_col: str, partitions: int) -> DataFrame:
    """Move every row to the physical partition named by ``partition_col``."""
    return df.repartitionById(partitions, F.col(partition_col).cast("int"))


def partition_audit(placed: DataFrame, partitions: int, audit: Column,
                    rows_col: str = "rows", audit_col: str = "pinned_rows") -> DataFrame:
    """Rows and rows matching ``audit`` in each physical partition 0..n-1."""
    counts = (placed.groupBy(F.spark_partition_id().alias("partition"))
              .agg(F.count(F.lit(1)).alias(rows_col), F.count_if(F.coalesce(audit, F.lit(False))).alias(audit_col)))
    every = placed.sparkSession.range(partitions).select(F.col("id").cast("int").alias("partition"))
    return (every.join(counts, "partition", "left")
            .select("partition",
                    F.coalesce(F.col(rows_col), F.lit(0)).cast("long").alias(rows_col),
                    F.coalesce(F.col(audit_col), F.lit(0)).cast("long").alias(audit_col)))
