"""Debit-card consumption by customer segment.

The base question: among CZK customers in 2013, which customer in each
segment consumed least over the year, and how far apart are the segments'
minimums (SME-LAM, LAM-KAM, KAM-SME)?  The "annual average" of the
original question averages over that one chosen customer, so it equals
the customer's yearly total.

Monthly rows are summed per customer before the join, which shrinks the
joined input about twelvefold.  The per-segment choice is a hash aggregate
over a struct (NULL total first, then smallest total, then smallest id), so
the largest segment (about 60% of customers) is reduced on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.grouping import Key, first_reason, gaps_long, group_first, pivot_gaps
from tessera.sources.jdbc import read_jdbc_table
from tessera.sources.tables import read_table

CURRENCY = "CZK"
FIRST_MONTH, LAST_MONTH = "201301", "201312"
# Segments compared, and the ordered pairs whose gaps are reported.
SEGMENTS = ["SME", "LAM", "KAM"]
GAP_PAIRS = [("SME", "LAM"), ("LAM", "KAM"), ("KAM", "SME")]
SIX_DIGITS = r"^[0-9]{6}\z"


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "card_customers"), read_table(spark, root, "yearmonth")


def customer_totals(customers: DataFrame, yearmonth: DataFrame, currency: str = CURRENCY,
                    first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """(Segment, CustomerID, year_total) for one currency and month range.

    Months are compared as text, both ends included.  ``year_total`` sums
    non-NULL consumption and is NULL when every month is NULL.
    """
    months = (yearmonth.filter(F.col("Date").between(first_month, last_month))
              .groupBy("CustomerID").agg(F.sum("Consumption").alias("year_total")))
    people = customers.filter(F.col("Currency") == F.lit(currency)).select("CustomerID", "Segment")
    return months.join(people, "CustomerID").select("Segment", "CustomerID", "year_total")


def segment_minimums(totals: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per segment, the customer with the lowest total (NULL first, ties by id)."""
    by = by or []
    order = [Key(F.col("year_total"), nulls_first=True), Key(F.col("CustomerID"))]
    payload = {"CustomerID": F.col("CustomerID"), "annual_avg_consumption": F.col("year_total")}
    return group_first(totals, [*by, "Segment"], order, payload)


def segment_minimum_customers(spark: SparkSession, root: str) -> DataFrame:
    return segment_minimums(customer_totals(*_inputs(spark, root)))


def segment_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Three rows: the gap between each ordered pair of segment minimums."""
    mins = segment_minimum_customers(spark, root)
    return gaps_long(pivot_gaps(mins, "Segment", "annual_avg_consumption", GAP_PAIRS), GAP_PAIRS)


# The same question in SQL: add up each customer's year before the join, then
# look the segments' lowest totals up in one map.  A customer whose amounts
# are all missing counts as the lowest, with an unknown total.
SEGMENT_GAPS_SQL = """
SELECT lowest['SME'] - lowest['LAM'] AS diff_SME_LAM,
       lowest['LAM'] - lowest['KAM'] AS diff_LAM_KAM,
       lowest['KAM'] - lowest['SME'] AS diff_KAM_SME
FROM (SELECT map_from_entries(collect_list(struct(Segment, least_spent))) AS lowest
      FROM (SELECT Segment, if(bool_or(spent IS NULL), NULL, min(spent)) AS least_spent
            FROM {customers}
            JOIN (SELECT CustomerID, sum(Consumption) AS spent
                  FROM {yearmonth}
                  WHERE Date >= :first_month AND Date <= :last_month
                  GROUP BY CustomerID) USING (CustomerID)
            WHERE Currency = :currency AND Segment IS NOT NULL
            GROUP BY Segment))
"""


def segment_gaps_sql_form(spark: SparkSession, customers: DataFrame, yearmonth: DataFrame) -> DataFrame:
    """The three gaps as one row, through Spark SQL with bound parameters."""
    return spark.sql(SEGMENT_GAPS_SQL,
                     args={"currency": CURRENCY, "first_month": FIRST_MONTH, "last_month": LAST_MONTH},
                     customers=customers, yearmonth=yearmonth)


def segment_gaps_sql(spark: SparkSession, root: str) -> DataFrame:
    return segment_gaps_sql_form(spark, *_inputs(spark, root))


def segment_average_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Customers, summed yearly totals and their mean per segment."""
    totals = customer_totals(*_inputs(spark, root))
    return (totals.groupBy("Segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("year_total").alias("total_consumption"))
            .withColumn("annual_avg_consumption", F.col("total_consumption") / F.col("customers")))


def customer_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and year: months, months with consumption, and the total.

    Only six-digit ``yyyyMM`` dates count; the year is their first four
    digits.  All currencies are kept.
    """
    customers, yearmonth = _inputs(spark, root)
    per_year = (yearmonth.filter(F.col("Date").rlike(SIX_DIGITS))
                .groupBy("CustomerID", F.substring("Date", 1, 4).cast("int").alias("year"))
                .agg(F.count(F.lit(1)).alias("months"),
                     F.count("Consumption").alias("consumption_months"),
                     F.sum("Consumption").alias("year_total")))
    return (per_year.join(customers, "CustomerID")
            .select("CustomerID", "year", "Segment", "Currency", "months", "consumption_months", "year_total"))


def segment_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The segment gaps for every year present, three rows per year.

    A month text belongs to year Y when it lies between 'Y01' and 'Y12' as
    text, which means it starts with Y and its remainder lies between '01'
    and '12'.  Years come from the six-digit months of CZK customers.
    """
    customers, yearmonth = _inputs(spark, root)
    people = customers.filter(F.col("Currency") == F.lit(CURRENCY)).select("CustomerID", "Segment")
    # One pass over the joined months: per (year text, segment, customer),
    # whether a six-digit month names the year, whether any month falls in
    # it, and the total of the months that do.
    in_year = F.expr("substring(Date, 5)").between("01", "12")
    per = (yearmonth.join(people, "CustomerID")
           .groupBy(F.substring("Date", 1, 4).alias("_y"), "Segment", "CustomerID")
           .agg(F.max(F.col("Date").rlike(SIX_DIGITS)).alias("_six"), F.max(in_year).alias("_in"),
                F.sum(F.when(in_year, F.col("Consumption"))).alias("year_total")))
    years = per.filter("_six").select("_y").distinct()
    totals = per.filter("_in").join(years, "_y", "left_semi").select("_y", "Segment", "CustomerID", "year_total")
    mins = segment_minimums(totals, by=["_y"])
    wide = pivot_gaps(mins, "Segment", "annual_avg_consumption", GAP_PAIRS, by=["_y"])
    every_year = years.join(wide, "_y", "left")
    return (gaps_long(every_year, GAP_PAIRS, by=["_y"])
            .select(F.col("_y").cast("int").alias("year"), "difference_type", "difference_value"))


def segment_monthly_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per month text: consumption of each named segment and customers seen."""
    customers, yearmonth = _inputs(spark, root)
    people = customers.filter(F.col("Currency") == F.lit(CURRENCY)).select("CustomerID", "Segment")
    joined = yearmonth.join(people, "CustomerID")
    sums = [F.sum(F.when(F.col("Segment") == F.lit(s), F.col("Consumption"))).alias(s) for s in SEGMENTS]
    return joined.groupBy("Date").agg(*sums, F.count_distinct("CustomerID").alias("customers"))


def consumption_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of yearly totals per segment.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its
    rank error is at most ``n / accuracy``.
    """
    totals = customer_totals(*_inputs(spark, root)).filter(F.col("year_total").isNotNull())
    q = F.percentile_approx("year_total", [0.5, 0.9], accuracy)
    return (totals.groupBy("Segment")
            .agg(F.count(F.lit(1)).alias("customers"), q.alias("_q"))
            .select("Segment", "customers", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def yearmonth_checks(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Split monthly rows into (clean rows, failing rows with a reason).

    Reasons, first applying: 'date' unless a six-digit month 01-12,
    'orphan' when no customer has the id, 'consumption' when it is NULL.
    """
    return _checked_months(*_inputs(spark, root))


def _checked_months(customers: DataFrame, yearmonth: DataFrame) -> tuple[DataFrame, DataFrame]:
    known = customers.select("CustomerID", F.lit(True).alias("_known"))
    checked = yearmonth.join(known, "CustomerID", "left").withColumn("reason", first_reason([
        ("date", ~F.col("Date").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z")),
        ("orphan", F.col("_known").isNull()),
        ("consumption", F.col("Consumption").isNull()),
    ]))
    cols = ["CustomerID", "Date", "Consumption"]
    bad = checked.filter(F.col("reason").isNotNull()).select(*cols, "reason")
    good = checked.filter(F.col("reason").isNull()).select(*cols)
    return good, bad


def yearmonth_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return yearmonth_checks(spark, root)[1]


def run_segments_job(spark: SparkSession, output_dir: str, input_root: str | None = None,
                     jdbc_url: str | None = None, jdbc_properties: dict[str, str] | None = None,
                     read_partitions: int = 8) -> DataFrame:
    """Whole debit-card job; replaces its outputs under ``output_dir``.

    Reads ``customers`` and ``yearmonth`` from the database at ``jdbc_url``
    (``yearmonth`` in parallel ranges of CustomerID) or, without a URL,
    from the Parquet copies under ``input_root``.  Writes the per-segment
    minimum table, the gaps from the DataFrame form and from the SQL form,
    and the monthly rows that fail validation, and fails if the two forms
    disagree.  Returns the gaps.
    """
    if jdbc_url:
        customers = read_jdbc_table(spark, jdbc_url, "customers", properties=jdbc_properties)
        yearmonth = read_jdbc_table(spark, jdbc_url, "yearmonth", partition_column="CustomerID",
                                    num_partitions=read_partitions, properties=jdbc_properties)
    else:
        customers, yearmonth = _inputs(spark, input_root)
    out = output_dir.rstrip("/")
    good, bad = _checked_months(customers, yearmonth)
    bad.write.mode("overwrite").parquet(f"{out}/yearmonth_quarantine")
    mins = segment_minimums(customer_totals(customers, yearmonth))
    mins.select("Segment", "annual_avg_consumption").orderBy("Segment").write.mode("overwrite").parquet(
        f"{out}/segment_minimums")
    gaps = gaps_long(pivot_gaps(mins, "Segment", "annual_avg_consumption", GAP_PAIRS), GAP_PAIRS)
    gaps.write.mode("overwrite").parquet(f"{out}/segment_gaps")
    segment_gaps_sql_form(spark, customers, yearmonth).write.mode("overwrite").parquet(f"{out}/segment_gaps_sql")
    written = spark.read.parquet(f"{out}/segment_gaps")
    wide = spark.read.parquet(f"{out}/segment_gaps_sql")
    check = gaps_long(wide.select(*[F.col(f"diff_{a}_{b}") for a, b in GAP_PAIRS]), GAP_PAIRS)
    disagree = written.join(check, "difference_type").filter(
        ~written["difference_value"].eqNullSafe(check["difference_value"])).count()
    if disagree:
        raise AssertionError(f"DataFrame and SQL forms disagree on {disagree} segment gaps")
    return written


# Reference SQL (DuckDB, over views named after the tables) stating what the
# queries above return; the tests compare each query with it.
_SPENT_SQL = """(
  SELECT Segment, CustomerID, spent FROM card_customers
  JOIN (SELECT CustomerID, sum(Consumption) AS spent FROM yearmonth
        WHERE Date >= '201301' AND Date <= '201312' GROUP BY CustomerID) USING (CustomerID)
  WHERE Currency = 'CZK')"""

SEGMENT_MINIMUMS_SQL = """
SELECT DISTINCT ON (Segment) Segment, CustomerID, spent AS annual_avg_consumption
FROM """ + _SPENT_SQL + """ ORDER BY Segment, spent NULLS FIRST, CustomerID
"""

SEGMENT_GAPS_LONG_SQL = """
WITH lowest AS (""" + SEGMENT_MINIMUMS_SQL + """)
SELECT pair AS difference_type, a.annual_avg_consumption - b.annual_avg_consumption AS difference_value
FROM (SELECT unnest(['SME-LAM', 'LAM-KAM', 'KAM-SME']) AS pair)
LEFT JOIN lowest a ON a.Segment = pair[:3] LEFT JOIN lowest b ON b.Segment = pair[5:]
"""

SEGMENT_AVERAGE_SQL = """
SELECT Segment, count(*)::BIGINT AS customers, sum(spent) AS total_consumption,
       sum(spent) / count(*) AS annual_avg_consumption
FROM """ + _SPENT_SQL + """ GROUP BY Segment
"""

CUSTOMER_YEAR_TOTALS_SQL = """
SELECT y.CustomerID, CAST(substr(y.Date, 1, 4) AS INTEGER) AS year, c.Segment, c.Currency,
       count(*)::BIGINT AS months, count(y.Consumption)::BIGINT AS consumption_months,
       sum(y.Consumption) AS year_total
FROM yearmonth y JOIN card_customers c ON y.CustomerID = c.CustomerID
WHERE regexp_full_match(y.Date, '[0-9]{6}')
GROUP BY y.CustomerID, year, c.Segment, c.Currency
"""

SEGMENT_YEAR_GAPS_SQL = """
WITH seen AS (SELECT * FROM yearmonth JOIN card_customers USING (CustomerID) WHERE Currency = 'CZK'),
years AS (SELECT DISTINCT Date[:4] AS year FROM seen WHERE regexp_full_match(Date, '[0-9]{6}')),
lowest AS (
  SELECT DISTINCT ON (year, Segment) year, Segment, spent
  FROM (SELECT year, Segment, CustomerID, sum(Consumption) AS spent
        FROM years JOIN seen ON Date >= year || '01' AND Date <= year || '12' GROUP BY ALL)
  ORDER BY year, Segment, spent NULLS FIRST, CustomerID)
SELECT years.year::INTEGER AS year, pair AS difference_type, a.spent - b.spent AS difference_value
FROM years CROSS JOIN (SELECT unnest(['SME-LAM', 'LAM-KAM', 'KAM-SME']) AS pair)
LEFT JOIN lowest a ON a.year = years.year AND a.Segment = pair[:3]
LEFT JOIN lowest b ON b.year = years.year AND b.Segment = pair[5:]
"""

SEGMENT_MONTHLY_PIVOT_SQL = """
SELECT y.Date,
       sum(CASE WHEN c.Segment = 'SME' THEN y.Consumption END) AS SME,
       sum(CASE WHEN c.Segment = 'LAM' THEN y.Consumption END) AS LAM,
       sum(CASE WHEN c.Segment = 'KAM' THEN y.Consumption END) AS KAM,
       count(DISTINCT y.CustomerID)::BIGINT AS customers
FROM yearmonth y JOIN card_customers c ON y.CustomerID = c.CustomerID
WHERE c.Currency = 'CZK'
GROUP BY y.Date
"""

YEARMONTH_QUARANTINE_SQL = """
WITH r AS (
  SELECT y.CustomerID, y.Date, y.Consumption,
         CASE WHEN NOT regexp_full_match(y.Date, '[0-9]{4}(0[1-9]|1[0-2])') THEN 'date'
              WHEN NOT EXISTS (SELECT 1 FROM card_customers c WHERE c.CustomerID = y.CustomerID) THEN 'orphan'
              WHEN y.Consumption IS NULL THEN 'consumption' END AS reason
  FROM yearmonth y)
SELECT CustomerID, Date, Consumption, reason FROM r WHERE reason IS NOT NULL
"""


def consumption_change(spark: SparkSession, root: str) -> DataFrame:
    """Monthly consumption per segment and currency against the same month a year earlier.

    The difference is split into customers gained, customers lost, and the
    change of those with both months.  Each amount is sent once as this
    month's and once as next year's earlier one, so that a customer's two
    months meet in an aggregate and need no join.
    """
    customers, yearmonth = _inputs(spark, root)
    known = yearmonth.where(F.col("Consumption").isNotNull() & F.col("Date").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z"))
    amounts = known.join(customers, "CustomerID")
    months = amounts.select("Date").distinct()
    next_year = F.lpad((F.col("Date").cast("int") + 100).cast("string"), 6, "0")
    none = F.lit(None).cast("double")
    who = ["CustomerID", "Segment", "Currency"]
    both = (amounts.select(*who, "Date", F.col("Consumption").alias("now"), none.alias("before"))
            .union(amounts.select(*who, next_year, none, "Consumption"))
            .groupBy(*who, "Date").agg(F.sum("now").alias("now"), F.sum("before").alias("before")))

    def total(amount: F.Column, name: str) -> F.Column:
        return F.coalesce(F.sum(amount), F.lit(0.0)).alias(name)

    now, before = F.col("now"), F.col("before")
    sums = both.groupBy("Segment", "Currency", "Date").agg(
        total(before, "previous"), total(F.when(before.isNull(), now), "gained"), total(F.when(now.isNull(), before), "lost"),
        total(now - before, "changed"), total(now, "consumption"))
    # There are at most twelve months per four-digit year.
    return (sums.join(F.broadcast(months), "Date", "left_semi")
            .join(F.broadcast(months.select(next_year.alias("Date"))), "Date", "left_semi")
            .select("Segment", "Currency", "Date", "previous", "gained", "lost", "changed", "consumption"))


CONSUMPTION_CHANGE_SQL = """
WITH a AS (SELECT CustomerID, Segment, Currency, Date, sum(Consumption) AS amount
           FROM yearmonth JOIN card_customers USING (CustomerID)
           WHERE Consumption IS NOT NULL AND regexp_full_match(Date, '[0-9]{4}(0[1-9]|1[0-2])') GROUP BY ALL),
b AS (SELECT * REPLACE (lpad((Date::INTEGER + 100)::VARCHAR, 6, '0') AS Date) FROM a),
j AS (SELECT coalesce(a.Segment, b.Segment) AS Segment, coalesce(a.Currency, b.Currency) AS Currency,
             coalesce(a.Date, b.Date) AS Date, a.amount AS x, b.amount AS y
      FROM a FULL JOIN b ON a.CustomerID = b.CustomerID AND a.Date = b.Date)
SELECT Segment, Currency, Date, coalesce(sum(y), 0) AS previous, coalesce(sum(x) FILTER (WHERE y IS NULL), 0) AS gained,
       coalesce(sum(y) FILTER (WHERE x IS NULL), 0) AS lost, coalesce(sum(x - y), 0) AS changed, coalesce(sum(x), 0) AS consumption
FROM j WHERE Date IN (SELECT Date FROM a) AND Date IN (SELECT Date FROM b) GROUP BY Segment, Currency, Date
"""
