"""Structured Streaming versions of the incremental jobs.

Sources are folders of Parquet files read with a declared schema; files
that land later are picked up by the next micro-batch.  Every job keeps its
progress (and, for aggregations, its state) in a checkpoint folder, so a
stopped job resumes where it left off.

Sinks are exactly-once:

* Row-wise jobs (the silver cohort, clean order lines) append through the file sink, whose
  own log records which files each batch committed; readers of the folder
  see only committed files.
* Aggregating jobs run in update mode.  Each micro-batch writes the rows it
  changed into its own ``log/batch_id=<n>`` folder (a replay after a
  failure adds an attempt with the same rows), and every few batches a
  snapshot of the merged table.  The current table is the latest row per key over
  the newest snapshot and the batches after it (``current_counts``), so the
  result does not depend on batch sizes, stops or restarts, and reading it
  does not grow with the age of the stream.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import field, field_count
from tessera.plans.churn import silver_cohort
from tessera.plans.flights import HEADER_LINE
from tessera.plans.retail import COLUMNS as RETAIL_COLUMNS
from tessera.plans.retail import passing_lines
from tessera.sources.tables import SCHEMAS


@dataclass(frozen=True)
class StreamSource:
    """A folder of Parquet files, optionally narrowed by a file-name glob."""

    folder: str
    glob: str | None = None
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.folder)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


SNAPSHOT_EVERY = 20


def changelog_writer(sink: str, keys: list[str], values: list[str], snapshot_every: int = SNAPSHOT_EVERY):
    """``foreachBatch`` function for an update-mode aggregate.

    Each batch's changed rows go to ``<sink>/log/batch_id=<n>/attempt=<a>``;
    every ``snapshot_every`` batches the merged current table is also written
    to ``<sink>/snapshot/batch_id=<n>/attempt=<a>``, so readers never scan
    more than one snapshot and the batches after it.  A batch replayed after
    a failure writes a new attempt folder with the same rows, so nothing is
    ever deleted and readers, which keep one value per key and batch, see
    the same table.
    """
    root = sink.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = "a" + uuid.uuid4().hex
        batch.write.parquet(f"{root}/log/batch_id={batch_id}/attempt={attempt}")
        if (batch_id + 1) % snapshot_every == 0:
            spark = batch.sparkSession
            current = current_counts(spark, root, keys, values, upto=batch_id)
            current.write.parquet(f"{root}/snapshot/batch_id={batch_id}/attempt={attempt}")
    return write


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def current_counts(spark: SparkSession, sink: str, keys: list[str], values: list[str],
                   upto: int | None = None) -> DataFrame:
    """The latest value of every key: the newest snapshot plus the batches after it."""
    root = sink.rstrip("/")
    log = _read_or_none(spark, f"{root}/log")
    snaps = _read_or_none(spark, f"{root}/snapshot")
    if upto is not None:
        log = log.filter(F.col("batch_id") <= upto) if log is not None else None
        snaps = snaps.filter(F.col("batch_id") < upto) if snaps is not None else None
    parts = []
    if snaps is not None:
        newest = snaps.agg(F.max("batch_id")).first()[0]
        if newest is not None:
            parts.append(snaps.filter(F.col("batch_id") == newest))
            log = log.filter(F.col("batch_id") > newest) if log is not None else None
    if log is not None:
        parts.append(log)
    if not parts:
        raise ValueError(f"no batches written under {root}")
    merged = parts[0].select(*keys, *values, "batch_id")
    for part in parts[1:]:
        merged = merged.unionByName(part.select(*keys, *values, "batch_id"))
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    return merged.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# --- silver cohort -------------------------------------------------------------------

def start_cohort_stream(spark: SparkSession, source: StreamSource, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append every arriving telecom row that passes the cohort rules to ``sink``."""
    raw = source.read(spark, SCHEMAS["telco_customers"])
    writer = silver_cohort(raw).writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(writer, checkpoint, available_now)


def read_cohort_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)


# --- flight lines per origin ------------------------------------------------------------

def origin_counts(lines: DataFrame, header: str = HEADER_LINE) -> DataFrame:
    """Running count of lines per origin (fourth field, untrimmed)."""
    kept = lines.filter((F.col("value") != F.lit(header)) & (field_count("value") >= 4))
    return kept.groupBy(field("value", 3).alias("origin")).agg(F.count(F.lit(1)).alias("lines"))


def start_origin_counts_stream(spark: SparkSession, source: StreamSource, sink: str, checkpoint: str,
                               available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    counts = origin_counts(source.read(spark, SCHEMAS["departure_lines"]))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        changelog_writer(sink, ["origin"], ["lines"], snapshot_every))
    return _start(writer, checkpoint, available_now)


def read_origin_counts(spark: SparkSession, sink: str) -> DataFrame:
    return current_counts(spark, sink, ["origin"], ["lines"])


# --- hourly retail orders ---------------------------------------------------------------

def start_hourly_orders_stream(spark: SparkSession, source: StreamSource, sink: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Append every arriving order line that passes the cleaning rules to ``sink``.

    The sink is partitioned by invoice date.  Repeats are removed and orders
    counted when it is read, so a line counts however late it arrives and the
    stream keeps no state.
    """
    lines = passing_lines(source.read(spark, SCHEMAS["retail_orders"]))
    writer = (lines.withColumn("invoice_date", F.to_date("InvoiceDate")).writeStream
              .format("parquet").option("path", sink).partitionBy("invoice_date").outputMode("append"))
    return _start(writer, checkpoint, available_now)


def read_hourly_orders(spark: SparkSession, sink: str) -> DataFrame:
    """Orders (distinct invoices) and clean lines per hour of local invoice time."""
    lines = spark.read.schema(SCHEMAS["retail_orders"]).parquet(sink).dropDuplicates(RETAIL_COLUMNS)
    # Built from its parts, an hour does not depend on the session's time zone.
    hour = F.expr("make_timestamp_ntz(year(InvoiceDate), month(InvoiceDate), day(InvoiceDate), "
                  "hour(InvoiceDate), 0, 0)")
    return (lines.groupBy(hour.alias("window_start"), "InvoiceNo").agg(F.count(F.lit(1)).alias("lines"))
            .groupBy("window_start").agg(F.count("InvoiceNo").alias("orders"), F.sum("lines").alias("lines")))


# --- V-J pairs per repertoire -------------------------------------------------------------

def vj_counts(calls: DataFrame) -> DataFrame:
    called = calls.filter(F.col("v_call").isNotNull() & F.col("j_call").isNotNull())
    return called.groupBy("repertoire_id", "v_call", "j_call").agg(F.count(F.lit(1)).alias("sequences"))


def start_vj_counts_stream(spark: SparkSession, source: StreamSource, sink: str, checkpoint: str,
                           available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    counts = vj_counts(source.read(spark, SCHEMAS["gene_calls"]))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        changelog_writer(sink, ["repertoire_id", "v_call", "j_call"], ["sequences"], snapshot_every))
    return _start(writer, checkpoint, available_now)


def read_vj_counts(spark: SparkSession, sink: str) -> DataFrame:
    return current_counts(spark, sink, ["repertoire_id", "v_call", "j_call"], ["sequences"])

