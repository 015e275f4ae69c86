"""CSV and text-line sources and sinks.

CSV is read with a declared schema and written so that it reads back to the
same values: a null, an empty string and a string of spaces stay distinct,
embedded commas, quotes and line breaks survive, and doubles are written in
their shortest round-trip form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.lookup import measured_side

# Options for reading CSV exports: header line, doubled quotes inside quoted
# fields, no white-space trimming, empty fields are NULL.
CSV_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Spark reads an empty quoted field as the NULL text, so folders this library
# writes mark NULL with the NUL character instead; an empty string is then
# written as "" and read back as an empty string.
NULL_MARK = "\u0000"
CSV_WRITE = {**CSV_READ, "nullValue": NULL_MARK, "emptyValue": '""'}
CSV_READ_WRITTEN = {**CSV_READ, "nullValue": NULL_MARK, "emptyValue": ""}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multi_line: bool = True, written_here: bool = False, **options: str) -> DataFrame:
    """Read CSV files with a header line.

    With a ``schema`` no inference pass is made.  ``multi_line`` allows
    quoted fields that contain line breaks; each file is then read by one
    task, which is why writers should produce many part files.
    ``written_here`` reads a folder produced by ``write_csv``.
    """
    reader = spark.read.options(**(CSV_READ_WRITTEN if written_here else CSV_READ)).option("multiLine", str(multi_line).lower())
    reader = reader.option("mode", "FAILFAST").options(**options)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write ``df`` as CSV part files with a header, replacing ``path``."""
    df.write.mode("overwrite").options(**CSV_WRITE).options(**options).csv(path)


def read_positioned_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with ``_file`` and ``_pos``, the 0-based line number in its file.

    A text scan reads each file in byte-range splits, in line order within a
    split, and ``monotonically_increasing_id`` numbers rows within each scan
    partition.  One small aggregate per split (first id and line count),
    ordered by file and split start, gives each split's first line number,
    so line numbers come from arithmetic with no shuffle of lines.  Both
    passes scan the same files with the same split plan, so the ids agree.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"))
    splits = lines.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file split.
    splits = splits.select("_file", "_start", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    return (lines.join(measured_side(splits, 48 + F.length("_file")), ["_file", "_start"])
            .select("value", "_file", (F.col("_base") + F.col("_id") - F.col("_first")).alias("_pos")))


def write_schema_text(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Write the tree form of ``df``'s schema as a one-line text table."""
    spark.createDataFrame([(df.schema.treeString(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

