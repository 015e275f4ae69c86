"""Database tables through Spark's JDBC source.

A plain JDBC read is one query on one task.  ``read_jdbc_table`` splits the
read into ``num_partitions`` ranges of a numeric key; Spark issues one
``WHERE key >= lo AND key < hi`` query per range (the first range also takes
NULL keys and everything below the lower bound, the last everything above
the upper bound), so every row is read exactly once whatever the bounds.
The bounds only shape the split; they never filter rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest ``key`` of ``table``, asked of the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = (spark.read.format("jdbc").option("url", url).option("dbtable", query)
           .options(**(properties or {})).load()
           .select(F.col("lo").cast("long"), F.col("hi").cast("long")).first())
    lo, hi = (row[0], row[1]) if row else (None, None)
    return (0, 0) if lo is None else (int(lo), int(hi))


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    partition_column: str | None = None, num_partitions: int = 1,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    properties: dict[str, str] | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` over JDBC, in parallel key ranges when asked.

    When ``partition_column`` is given without bounds, the bounds are read
    from the database first.  ``properties`` carries the driver class,
    credentials and ``customSchema``; string columns should be declared
    there (for example ``"Date STRING"``) so that text filters are pushed
    into the database as text comparisons.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)).options(**(properties or {})))
    if partition_column and num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            lower_bound, upper_bound = key_bounds(spark, url, table, partition_column, properties)
        if upper_bound <= lower_bound:
            upper_bound = lower_bound + 1
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
