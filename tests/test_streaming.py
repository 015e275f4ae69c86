"""Streaming jobs: stopped and restarted over arriving files, they end with
exactly the batch answer."""

from __future__ import annotations

import functools
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.plans import churn, retail
from tessera.sources.tables import read_table
from tessera.streaming import jobs

from compare import assert_same


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files (in row order) and return their paths."""
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    buckets = ordered.withColumn("_b", F.ntile(parts).over(Window.orderBy("_i")))
    files = []
    for b in range(1, parts + 1):
        out = f"{folder}/part{b:03d}"
        buckets.filter(F.col("_b") == b).drop("_i", "_b").coalesce(1).write.parquet(out)
        files += [f"{out}/{f}" for f in sorted(os.listdir(out)) if f.endswith(".parquet")]
    return files


def _land(files, landing, upto):
    """Copy the first ``upto`` files into the landing folder, as if they arrived."""
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = f"{landing}/f{i:03d}.parquet"
        if not os.path.exists(target):
            shutil.copy(f, target)
            # Files are read in arrival (modification-time) order.
            os.utime(target, (1_000_000 + i, 1_000_000 + i))


def _run_in_two_stops(spark, tmp_path, table_df, start, read, parts=6, per_trigger=2):
    files = _split(table_df, str(tmp_path / "split"), parts)
    landing = str(tmp_path / "landing")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    source = jobs.StreamSource(landing, max_files_per_trigger=per_trigger)
    for upto in (parts // 2, parts):
        _land(files, landing, upto)
        start(spark, source, sink, ckpt, available_now=True).awaitTermination()
    # a restart with nothing new must not change the result
    start(spark, source, sink, ckpt, available_now=True).awaitTermination()
    return read(spark, sink)


@pytest.fixture(scope="module")
def root(tables):
    return f"{tables}/odd"


def test_cohort_stream_survives_restarts(spark, tmp_path, root):
    raw = read_table(spark, root, "telco_customers")
    got = _run_in_two_stops(spark, tmp_path, raw, jobs.start_cohort_stream, jobs.read_cohort_sink)
    expected = churn.silver_cohort(raw)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_origin_counts_stream_survives_restarts(spark, tmp_path, root):
    lines = read_table(spark, root, "departure_lines")
    # Snapshots every two batches, so the reader combines a snapshot and later batches.
    start = functools.partial(jobs.start_origin_counts_stream, snapshot_every=2)
    got = _run_in_two_stops(spark, tmp_path, lines, start, jobs.read_origin_counts, parts=5, per_trigger=1)
    assert os.path.isdir(tmp_path / "sink" / "snapshot")
    expected = jobs.origin_counts(lines)
    assert_same(got.toPandas(), expected.select("origin", "lines").toPandas())


@pytest.mark.parametrize("table_set, zone", [("sf0.01", "UTC"), ("odd", "Asia/Kolkata")])
def test_hourly_orders_stream_counts_lines_however_late(spark, tmp_path, tables, table_set, zone):
    # The odd table is shuffled in time: its lines arrive up to a year late.
    orders = read_table(spark, f"{tables}/{table_set}", "retail_orders")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = _run_in_two_stops(spark, tmp_path, orders, jobs.start_hourly_orders_stream, jobs.read_hourly_orders,
                                parts=6, per_trigger=1).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    clean = retail.clean_lines(orders)
    expected = (clean.groupBy(F.date_trunc("hour", "InvoiceDate").alias("window_start"))
                .agg(F.count_distinct("InvoiceNo").alias("orders"), F.count(F.lit(1)).alias("lines")))
    assert_same(got, expected.toPandas())


def test_vj_counts_stream_survives_restarts(spark, tmp_path, root):
    calls = read_table(spark, root, "gene_calls")
    start = functools.partial(jobs.start_vj_counts_stream, snapshot_every=3)
    got = _run_in_two_stops(spark, tmp_path, calls, start, jobs.read_vj_counts, parts=7, per_trigger=1)
    assert_same(got.toPandas(), jobs.vj_counts(calls).toPandas())
