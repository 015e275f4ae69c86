"""Customers of the online shop: how recently and often they buy, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans import retail


def customer_recency(spark: SparkSession, root: str) -> DataFrame:
    """Days since the last order, number of orders and spend per customer.

    Days count up to the latest date in the shop, guest orders included.
    """
    raw = retail.raw_lines(spark, root)
    # Repeated lines change no date, so this part needs no clean table.
    latest = retail.passing_lines(raw).agg(F.max(F.to_date("InvoiceDate"))).scalar()
    per_invoice = (retail.clean_lines(raw).where(F.col("CustomerID").isNotNull()).groupBy("CustomerID", "InvoiceNo")
                   .agg(F.max("InvoiceDate").alias("last"), F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("spend")))
    return (per_invoice.groupBy("CustomerID")
            .agg(F.date_diff(latest, F.to_date(F.max("last"))).alias("recency_days"),
                 F.count(F.lit(1)).alias("orders"), F.sum("spend").alias("spend")))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of the customers of each first month who order again in every later month.

    Months in which nobody of a cohort ordered have a row too.
    """
    clean = retail.retail_clean(spark, root).where(F.col("CustomerID").isNotNull())
    active = clean.select("CustomerID", F.trunc("InvoiceDate", "month").alias("month")).distinct()
    # A customer has at most one row per month here.
    first = F.min("month").over(Window.partitionBy("CustomerID"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (active.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # From here on there is one row per cohort and month.
    last = F.max(F.add_months("cohort_month", F.col("months_since"))).over(Window.partitionBy())
    cohorts = (counts.withColumn("last", last).where("months_since = 0")
               .select("cohort_month", F.col("active_customers").alias("customers"),
                       F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int")))
                       .alias("months_since")))
    active_customers = F.coalesce("active_customers", F.lit(0))
    return (cohorts.join(counts, ["cohort_month", "months_since"], "left")
            .select("cohort_month", "months_since", "customers", active_customers.alias("active_customers"),
                    (active_customers / F.col("customers")).alias("retention")))


# Reference SQL (DuckDB) stating what the queries above return.
CUSTOMER_RECENCY_SQL = """
WITH c AS (""" + retail.CLEAN_SQL + """)
SELECT CustomerID, date_diff('day', max(InvoiceDate)::DATE, (SELECT max(InvoiceDate)::DATE FROM c))::INTEGER AS recency_days,
       count(DISTINCT InvoiceNo)::BIGINT AS orders, sum(Quantity * UnitPrice) AS spend
FROM c WHERE CustomerID IS NOT NULL GROUP BY CustomerID
"""

COHORT_RETENTION_SQL = """
WITH c AS (SELECT DISTINCT CustomerID, date_trunc('month', InvoiceDate)::DATE AS month
           FROM (""" + retail.CLEAN_SQL + """) WHERE CustomerID IS NOT NULL),
f AS (SELECT CustomerID, min(month) AS cohort_month FROM c GROUP BY CustomerID),
s AS (SELECT cohort_month, count(*)::BIGINT AS customers FROM f GROUP BY cohort_month),
g AS (SELECT cohort_month, customers,
             unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM c)) + 1)) AS k FROM s)
SELECT g.cohort_month, g.k::INTEGER AS months_since, g.customers, count(c.CustomerID)::BIGINT AS active_customers,
       count(c.CustomerID) / g.customers AS retention
FROM g LEFT JOIN f ON f.cohort_month = g.cohort_month
LEFT JOIN c ON c.CustomerID = f.CustomerID AND date_diff('month', g.cohort_month, c.month) = g.k
GROUP BY g.cohort_month, g.k, g.customers
"""
