"""Run each streaming job once over a folder of input tables and read its result.

Each run gets a new sink and checkpoint folder under the cluster's
checkpoint directory, processes every file available (``availableNow``)
and returns the sink's current table as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.session import scratch_path
from tessera.sources.tables import table_path
from tessera.streaming import jobs


def _run(spark: SparkSession, root: str, table: str, name: str,
         start: Callable, read: Callable) -> DataFrame:
    base = scratch_path(spark, name)
    # A table is one file in ``root`` or a folder of part files.
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, table))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    source = (jobs.StreamSource(table_path(root, table), glob="*.parquet")
              if files.getFileStatus(path).isDirectory() else jobs.StreamSource(root, glob=f"{table}.parquet"))
    query = start(spark, source, f"{base}/sink", f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return read(spark, f"{base}/sink")


def churn_cohort_stream(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "telco_customers", "churn_cohort_stream",
                jobs.start_cohort_stream, jobs.read_cohort_sink)


def flight_origin_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "departure_lines", "flight_origin_counts_stream",
                jobs.start_origin_counts_stream, jobs.read_origin_counts)


def retail_hourly_orders_stream(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "retail_orders", "retail_hourly_orders_stream",
                jobs.start_hourly_orders_stream, jobs.read_hourly_orders)


def vj_pair_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "gene_calls", "vj_pair_counts_stream",
                jobs.start_vj_counts_stream, jobs.read_vj_counts)
