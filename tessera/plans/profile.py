"""Data profile of the raw inputs: one row per table and column.

Every table is turned into narrow (column, value) pairs, which are counted by
pair and then by column.  Pairs are combined before they are shuffled, so a
column with few values costs next to nothing and a frequent value never
gathers in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import RAW_TABLES, SCHEMAS, read_table


def _as_text(field: T.StructField) -> Column:
    """Text that is equal exactly for equal values of the column."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        value = value + F.lit(0.0)  # -0.0 and 0.0 are equal
    elif isinstance(field.dataType, T.TimestampType):
        value = F.unix_micros(value)  # local times repeat when clocks go back
    return value.cast("string")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, position, data_type, rows, nulls, distinct_values)."""
    described, pairs = [], []
    for name, df in tables.items():
        fields = df.schema.fields
        described += [(name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(fields)]
        texts = df.select(*[_as_text(f).alias(str(i + 1)) for i, f in enumerate(fields)])
        pairs.append(texts.unpivot([], texts.columns, "position", "value")
                     .select(F.lit(name).alias("table_name"), F.col("position").cast("int"), "value"))
    counts = (reduce(DataFrame.unionByName, pairs).groupBy("table_name", "position", "value")
              .agg(F.count(F.lit(1)).alias("n")).groupBy("table_name", "position")
              .agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
                   F.count("value").alias("distinct_values")))
    columns = next(iter(tables.values())).sparkSession.createDataFrame(
        described, "table_name string, column_name string, position int, data_type string")
    found = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "distinct_values")]
    return columns.join(counts, ["table_name", "position"], "left").select(
        "table_name", "column_name", "position", "data_type", *found)


def table_profile(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Profile of every raw input table under ``root``."""
    return profile_tables({name: read_table(spark, root, name) for name in tables or RAW_TABLES})


def _profile_sql(table: str) -> str:
    fields = SCHEMAS[table].fields
    parts = [
        f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {i + 1} AS position, "
        f"'{f.dataType.simpleString()}' AS data_type, count(*)::BIGINT AS rows, "
        f"count(*) FILTER (WHERE \"{f.name}\" IS NULL)::BIGINT AS nulls, "
        f"count(DISTINCT \"{f.name}\")::BIGINT AS distinct_values FROM {table}"
        for i, f in enumerate(fields)]
    return " UNION ALL ".join(parts)


# Reference SQL (DuckDB, over views named after the tables) stating what the
# profile returns; the tests compare the query with it.
TABLE_PROFILE_SQL = "SELECT table_name, column_name, position::INTEGER AS position, data_type, rows, nulls, " \
    "distinct_values FROM (" + " UNION ALL ".join(_profile_sql(t) for t in RAW_TABLES) + ")"
