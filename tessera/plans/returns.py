"""Returned goods of the online shop, set against the purchases they take back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans import retail


def _spread(lines: DataFrame, total: int, *keys: str) -> DataFrame:
    """``lines`` with equal ``keys`` together, in one task for every 100,000 of ``total`` lines.

    What a task holds then stays the same, however long the table is.
    """
    return lines.repartition(total // 100_000 + 1, *keys)


def matched_returns(raw: DataFrame) -> DataFrame:
    """Every return line with the units ``taken`` back from purchases and those ``unmatched``.

    A return takes back units that its customer bought before and no other
    return has taken.  With P units bought and R handed in up to a return,
    all returns so far have taken R + min(0, least P - R so far), which two
    running values give: no return needs to look for its purchases.  Returns
    without a customer are unmatched.
    """
    is_return = F.col("InvoiceNo").startswith("C") & (F.col("Quantity") < 0)
    units = F.abs(F.col("Quantity").cast("long"))
    known = raw.where(F.col("CustomerID").isNotNull() & (retail.is_purchase() | is_return))
    lines = (_spread(known, raw.count(), "CustomerID", "StockCode").dropDuplicates(retail.COLUMNS)
             .withColumns({"is_return": is_return, "units": units}))
    # One sort per customer and product; a purchase counts for returns of the same minute.
    so_far = (Window.partitionBy("CustomerID", "StockCode")
              .orderBy("InvoiceDate", "is_return", "UnitPrice", "InvoiceNo", "units")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = Window.partitionBy("CustomerID", "StockCode").orderBy("handed_in", F.desc("least"))
    moves = (lines.withColumns({"handed_in": F.sum(F.when(F.col("is_return"), F.col("units")).otherwise(0)).over(so_far),
                                "bought": F.sum(F.when(F.col("is_return"), 0).otherwise(F.col("units"))).over(so_far)})
             .withColumn("room", F.when(F.col("is_return"), F.col("bought") - F.col("handed_in")))
             .withColumn("least", F.least(F.lit(0), F.min("room").over(so_far)))
             .where("is_return").withColumn("all_taken", F.col("handed_in") + F.col("least")))
    taken = F.col("all_taken") - F.coalesce(F.lag("all_taken").over(total), F.lit(0))
    matched = moves.withColumn("taken", taken).select(*retail.COLUMNS, "units", "taken")
    guests = (raw.where(F.col("CustomerID").isNull() & is_return).dropDuplicates(retail.COLUMNS)
              .select(*retail.COLUMNS, units.alias("units"), F.lit(0).cast("long").alias("taken")))
    return matched.unionByName(guests).select(*retail.COLUMNS, "taken", (F.col("units") - F.col("taken")).alias("unmatched"))


def product_returns(raw: DataFrame, returns: DataFrame) -> DataFrame:
    """Units sold and returned, revenue and refunds per product."""
    sales = (retail.clean_lines(_spread(raw, raw.count(), "InvoiceNo", "StockCode"))
             .select("StockCode", F.col("Quantity").cast("long").alias("sold"),
                     (F.col("Quantity") * F.col("UnitPrice")).alias("revenue")))
    back = returns.select("StockCode", F.col("taken").alias("returned"), "unmatched",
                          (F.col("taken") * F.col("UnitPrice")).alias("refunds"))
    names = ["sold", "returned", "unmatched", "revenue", "refunds"]
    sums = (sales.unionByName(back, allowMissingColumns=True).groupBy("StockCode")
            .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]))
    return sums.withColumn("net_revenue", F.round(F.col("revenue") - F.col("refunds"), 4))


def returns_report(spark: SparkSession, root: str) -> DataFrame:
    raw = retail.raw_lines(spark, root)
    return product_returns(raw, matched_returns(raw))


def run_returns_job(spark: SparkSession, input_root: str, output_dir: str) -> DataFrame:
    """Write the product table and the returns with unmatched units; returns the former.

    Earlier outputs under ``output_dir`` are replaced.
    """
    out, raw = output_dir.rstrip("/"), retail.raw_lines(spark, input_root)
    matched_returns(raw).write.mode("overwrite").parquet(f"{out}/returns")
    returns = spark.read.parquet(f"{out}/returns")
    returns.where("unmatched > 0").write.mode("overwrite").parquet(f"{out}/unmatched_returns")
    product_returns(raw, returns).write.mode("overwrite").parquet(f"{out}/product_returns")
    return spark.read.parquet(f"{out}/product_returns")
