"""Online-shop order lines: cleaning and order patterns by hour, country and product.

Distinct-invoice counts per group are planned by Spark as a two-level
aggregate: first by (group, invoice), spread over all partitions, then by
group.  The market that holds most lines (about 89%) is therefore reduced
before its final count.  Totals that are not sums of the groups (distinct
invoices over all countries) are scalar subqueries, computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import SCHEMAS, read_table

COLUMNS = SCHEMAS["retail_orders"].fieldNames()


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "retail_orders")


def _cancelled() -> F.Column:
    return F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False))


def _non_positive() -> F.Column:
    return ~F.coalesce((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0), F.lit(False))


def is_purchase() -> F.Column:
    """Whether a line is no cancellation and has a positive quantity and price."""
    return ~_cancelled() & ~_non_positive()


def passing_lines(raw: DataFrame) -> DataFrame:
    """Drop cancellations and non-positive quantities or prices."""
    return raw.filter(is_purchase())


def clean_lines(raw: DataFrame) -> DataFrame:
    """Drop cancellations, non-positive quantities or prices, and exact repeats.

    Repeats are rows equal in all eight columns (NULL equal to NULL).
    """
    return passing_lines(raw).dropDuplicates(COLUMNS)


def retail_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_lines(raw_lines(spark, root))


def counts_by_rule(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Raw rows and the rows removed by each cleaning rule, ``clean`` being the clean lines.

    One scan of three columns and the number of clean rows, which a written
    table knows without being read.  (Counters kept while writing would count
    the rows of repeated tasks again.)
    """
    rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(_cancelled()).alias("cancelled_rows"),
                   F.count_if(~_cancelled() & _non_positive()).alias("non_positive_rows"))
    kept = clean.agg(F.count(F.lit(1))).scalar()
    repeats = F.col("raw_rows") - F.col("cancelled_rows") - F.col("non_positive_rows") - F.col("clean_rows")
    return rows.withColumn("clean_rows", kept).select(
        "raw_rows", "cancelled_rows", "non_positive_rows", repeats.alias("repeat_rows"), "clean_rows")


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_lines(spark, root)
    return counts_by_rule(raw, clean_lines(raw))


def hourly_orders(clean: DataFrame) -> DataFrame:
    """Distinct invoices and lines per hour of the stored invoice time."""
    return (clean.groupBy(F.hour("InvoiceDate").alias("hour"))
            .agg(F.count_distinct("InvoiceNo").alias("orders"), F.count(F.lit(1)).alias("lines")))


def country_orders(clean: DataFrame) -> DataFrame:
    """Invoices, customers, lines and invoice share per country.

    One pass: clean lines collapse to (country, invoice, customer) with
    their line count, and a rollup over country gives every country's
    distinct invoices and customers plus, in its grand-total row, the
    distinct invoices of all countries (an invoice that spans countries
    counts once there).
    """
    base = (clean.groupBy("Country", "InvoiceNo", "CustomerID")
            .agg(F.count(F.lit(1)).alias("_lines")))
    rolled = base.rollup("Country").agg(
        F.count_distinct("InvoiceNo").alias("orders"),
        F.count_distinct("CustomerID").alias("customers"),
        F.sum("_lines").cast("long").alias("lines"),
        F.grouping_id().alias("_gid"))
    # One row per country plus the grand total.
    total = F.max(F.when(F.col("_gid") == 1, F.col("orders"))).over(Window.partitionBy())
    return (rolled.withColumn("share", F.col("orders") / total).filter(F.col("_gid") == 0)
            .select("Country", "orders", "customers", "lines", "share"))


def product_orders(clean: DataFrame, by: list[str]) -> DataFrame:
    """Distinct invoices and total quantity per product (and ``by``)."""
    per_invoice = (clean.groupBy(*by, "StockCode", "InvoiceNo")
                   .agg(F.sum("Quantity").alias("_q")))
    return per_invoice.groupBy(*by, "StockCode").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_q").cast("long").alias("quantity"))


def leading_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products on most invoices; ties by smaller code."""
    products = product_orders(clean, [])
    top = products.orderBy(F.col("orders").desc(), F.col("StockCode").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("orders").desc(), F.col("StockCode").asc()))
    return top.select(rank.alias("rank"), "StockCode", "orders", "quantity")


def leading_products_by_country(clean: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products on most invoices in each country."""
    products = product_orders(clean, ["Country"])
    w = Window.partitionBy("Country").orderBy(F.col("orders").desc(), F.col("StockCode").asc())
    return (products.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("Country", "rank", "StockCode", "orders"))


def hourly_orders_by_country(clean: DataFrame) -> DataFrame:
    """Invoices per country and hour, as a share of the country's invoices.

    One pass: a rollup over (country, hour) counts distinct invoices per
    hour and, in the per-country rows, over all hours.
    """
    pairs = (clean.select("Country", F.hour("InvoiceDate").alias("hour"), "InvoiceNo").distinct())
    rolled = pairs.rollup("Country", "hour").agg(F.count_distinct("InvoiceNo").alias("orders"),
                                                 F.grouping_id().alias("_gid"))
    per_country = Window.partitionBy("Country")
    country_total = F.max(F.when(F.col("_gid") == 1, F.col("orders"))).over(per_country)
    return (rolled.filter(F.col("_gid") <= 1)
            .withColumn("share_of_country", F.col("orders") / country_total)
            .filter(F.col("_gid") == 0)
            .select("Country", "hour", "orders", "share_of_country"))


def distinct_customers_by_country(spark: SparkSession, root: str, rsd: float = 0.015) -> DataFrame:
    """Raw lines and an HyperLogLog estimate of distinct customers per country."""
    return (raw_lines(spark, root).groupBy("Country")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("CustomerID", rsd).alias("customers_estimate")))


def orders_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return hourly_orders(retail_clean(spark, root))


def orders_by_country(spark: SparkSession, root: str) -> DataFrame:
    return country_orders(retail_clean(spark, root))


def top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return leading_products(retail_clean(spark, root), k)


def top_products_by_country(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return leading_products_by_country(retail_clean(spark, root), k)


def country_hour_orders(spark: SparkSession, root: str) -> DataFrame:
    return hourly_orders_by_country(retail_clean(spark, root))


def headline_findings(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: sizes, the midday share of orders, and the leading country and product.

    Midday orders have a line from 10:00 until before 15:00.  Ties go to the
    smaller text.  Without clean lines counts are 0 and the rest is NULL.
    """
    hour = F.hour("InvoiceDate")
    invoices = (clean.groupBy("InvoiceNo")
                .agg(F.count(F.lit(1)).alias("lines"), F.max((hour >= 10) & (hour < 15)).alias("midday"))
                .agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("clean_rows"), F.count(F.lit(1)).alias("orders"),
                     F.count_if("midday").alias("midday_orders")))

    def leading(column: str, renamed: str) -> DataFrame:
        counts = clean.select(column, "InvoiceNo").distinct().groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        best = F.min(F.struct((-F.col("n")).alias("n"), F.col(column).alias("name")))
        return counts.agg(best.alias("b")).select(F.col("b.name").alias(renamed), (-F.col("b.n")).alias(f"{renamed}_orders"))

    # Each side of these joins is one row.
    found = (invoices.withColumn("one", F.lit(1)).join(leading("Country", "top_country").withColumn("one", F.lit(1)), "one")
             .join(leading("StockCode", "top_product").withColumn("one", F.lit(1)), "one"))
    return found.select(
        raw.agg(F.count(F.lit(1))).scalar().alias("raw_rows"), "clean_rows", "orders", "midday_orders",
        F.try_divide("midday_orders", "orders").alias("midday_share"), "top_country",
        F.try_divide("top_country_orders", "orders").alias("top_country_share"), "top_product", "top_product_orders")


def patterns_report(spark: SparkSession, root: str) -> DataFrame:
    return headline_findings(raw_lines(spark, root), retail_clean(spark, root))


def run_retail_job(spark: SparkSession, input_root: str, output_dir: str) -> DataFrame:
    """Clean the order lines, write every pattern table and return the headline findings.

    The lines are cleaned once; all patterns read the clean table that was
    written.  Earlier outputs under ``output_dir`` are replaced.
    """
    out, raw = output_dir.rstrip("/"), raw_lines(spark, input_root)
    clean_lines(raw).write.mode("overwrite").parquet(f"{out}/retail_clean")
    clean = spark.read.parquet(f"{out}/retail_clean")
    tables = {
        "row_counts": counts_by_rule(raw, clean),
        "orders_by_hour": hourly_orders(clean),
        "orders_by_country": country_orders(clean),
        "top_products": leading_products(clean),
        "top_products_by_country": leading_products_by_country(clean),
        "retail_country_hour_orders": hourly_orders_by_country(clean),
        "report": headline_findings(raw, clean),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/report")


# Reference SQL (DuckDB, over views named after the tables) stating what the
# queries above return; the tests compare each query with it.
CLEAN_SQL = """
SELECT DISTINCT * FROM retail_orders
WHERE Quantity > 0 AND UnitPrice > 0 AND NOT starts_with(InvoiceNo, 'C')
"""

ROW_COUNTS_SQL = """
SELECT (SELECT count(*) FROM retail_orders)::BIGINT AS raw_rows,
       (SELECT count(*) FROM retail_orders WHERE starts_with(InvoiceNo, 'C'))::BIGINT AS cancelled_rows,
       (SELECT count(*) FROM retail_orders
        WHERE NOT starts_with(InvoiceNo, 'C') AND NOT (Quantity > 0 AND UnitPrice > 0))::BIGINT AS non_positive_rows,
       ((SELECT count(*) FROM retail_orders
         WHERE Quantity > 0 AND UnitPrice > 0 AND NOT starts_with(InvoiceNo, 'C'))
        - (SELECT count(*) FROM (""" + CLEAN_SQL + """)))::BIGINT AS repeat_rows,
       (SELECT count(*) FROM (""" + CLEAN_SQL + """))::BIGINT AS clean_rows
"""

ORDERS_BY_HOUR_SQL = """
SELECT hour(InvoiceDate)::INTEGER AS hour, count(DISTINCT InvoiceNo)::BIGINT AS orders, count(*)::BIGINT AS lines
FROM (""" + CLEAN_SQL + """) c GROUP BY 1
"""

ORDERS_BY_COUNTRY_SQL = """
WITH c AS (""" + CLEAN_SQL + """)
SELECT Country, count(DISTINCT InvoiceNo)::BIGINT AS orders, count(DISTINCT CustomerID)::BIGINT AS customers,
       count(*)::BIGINT AS lines, count(DISTINCT InvoiceNo) / (SELECT count(DISTINCT InvoiceNo) FROM c) AS share
FROM c GROUP BY Country
"""

TOP_PRODUCTS_SQL = """
WITH p AS (
  SELECT StockCode, count(DISTINCT InvoiceNo)::BIGINT AS orders, sum(Quantity)::BIGINT AS quantity
  FROM (""" + CLEAN_SQL + """) c GROUP BY StockCode)
SELECT (row_number() OVER (ORDER BY orders DESC, StockCode ASC))::INTEGER AS rank, StockCode, orders, quantity
FROM p ORDER BY orders DESC, StockCode ASC LIMIT 10
"""

TOP_PRODUCTS_BY_COUNTRY_SQL = """
WITH p AS (
  SELECT Country, StockCode, count(DISTINCT InvoiceNo)::BIGINT AS orders
  FROM (""" + CLEAN_SQL + """) c GROUP BY Country, StockCode),
r AS (SELECT *, row_number() OVER (PARTITION BY Country ORDER BY orders DESC, StockCode ASC) AS rank FROM p)
SELECT Country, rank::INTEGER AS rank, StockCode, orders FROM r WHERE rank <= 3
"""

COUNTRY_HOUR_ORDERS_SQL = """
WITH c AS (""" + CLEAN_SQL + """),
h AS (SELECT Country, hour(InvoiceDate)::INTEGER AS hour, count(DISTINCT InvoiceNo)::BIGINT AS orders
      FROM c GROUP BY 1, 2),
t AS (SELECT Country, count(DISTINCT InvoiceNo) AS n FROM c GROUP BY 1)
SELECT h.Country, h.hour, h.orders, h.orders / t.n AS share_of_country FROM h JOIN t ON h.Country = t.Country
"""

HOURLY_ORDERS_SQL = """
SELECT date_trunc('hour', InvoiceDate) AS window_start, count(DISTINCT InvoiceNo)::BIGINT AS orders,
       count(*)::BIGINT AS lines
FROM (""" + CLEAN_SQL + """) c GROUP BY 1
"""


def revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines and revenue (quantity times unit price) per calendar month."""
    clean = retail_clean(spark, root)
    month = F.date_format("InvoiceDate", "yyyy-MM").alias("month")
    per_invoice = (clean.groupBy(month, "InvoiceNo")
                   .agg(F.count(F.lit(1)).alias("_lines"),
                        F.sum(F.col("Quantity").cast("decimal(20,0)") * F.col("UnitPrice").cast("decimal(20,4)"))
                        .alias("_revenue")))
    return (per_invoice.groupBy("month")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("_lines").cast("long").alias("lines"),
                 F.sum("_revenue").cast("double").alias("revenue")))


REVENUE_BY_MONTH_SQL = """
SELECT strftime(InvoiceDate, '%Y-%m') AS month, count(DISTINCT InvoiceNo)::BIGINT AS orders,
       count(*)::BIGINT AS lines,
       sum(CAST(Quantity AS DECIMAL(20, 0)) * CAST(UnitPrice AS DECIMAL(20, 4)))::DOUBLE AS revenue
FROM (""" + CLEAN_SQL + """) c GROUP BY 1
"""

PATTERNS_REPORT_SQL = """
WITH c AS (""" + CLEAN_SQL + """),
o AS (SELECT InvoiceNo, bool_or(hour(InvoiceDate) BETWEEN 10 AND 14) AS midday FROM c GROUP BY 1),
n AS (SELECT Country, count(DISTINCT InvoiceNo) AS orders FROM c GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1),
p AS (SELECT StockCode, count(DISTINCT InvoiceNo) AS orders FROM c GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1)
SELECT (SELECT count(*) FROM retail_orders)::BIGINT AS raw_rows, (SELECT count(*) FROM c)::BIGINT AS clean_rows,
       count(*)::BIGINT AS orders, count_if(midday)::BIGINT AS midday_orders, count_if(midday) / count(*) AS midday_share,
       (SELECT Country FROM n) AS top_country, (SELECT orders FROM n) / count(*) AS top_country_share,
       (SELECT StockCode FROM p) AS top_product, (SELECT orders FROM p)::BIGINT AS top_product_orders
FROM o
"""
