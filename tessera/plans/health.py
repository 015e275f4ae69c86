"""Health survey: diabetes class distribution and indicator profiles.

Each output is one aggregation pass over the survey keyed by the diabetes
class (``Diabetes_012``; NULL is its own class).  Windows are only used on
the aggregated rows (one per class), never on survey rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.grouping import attach_share, first_reason, reconcile
from tessera.sources.files import read_csv, write_csv, write_schema_text
from tessera.sources.tables import HEALTH_INDICATORS, SCHEMAS, read_table

CLASS = "Diabetes_012"
# The five indicators the survey report compares across classes.
REPORT_INDICATORS = ["HighBP", "HighChol", "BMI", "PhysActivity", "Age"]
# 0/1 answers, and whole-number answers with their inclusive ranges.
FLAG_COLUMNS = ["HighBP", "HighChol", "CholCheck", "Smoker", "Stroke", "HeartDiseaseorAttack",
                "PhysActivity", "Fruits", "Veggies", "HvyAlcoholConsump", "AnyHealthcare",
                "NoDocbcCost", "DiffWalk", "Sex"]
RANGE_COLUMNS = {"BMI": (12, 98), "GenHlth": (1, 5), "MentHlth": (0, 30), "PhysHlth": (0, 30),
                 "Age": (1, 13), "Education": (1, 6), "Income": (1, 8)}


def _survey(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "health_indicators")


def class_distribution_of(df: DataFrame) -> DataFrame:
    """Rows per class and the class's share of all rows (fraction, 6 places)."""
    counts = df.groupBy(CLASS).agg(F.count(F.lit(1)).alias("count"))
    return attach_share(counts, "count", "percentage", digits=6)


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    return class_distribution_of(_survey(spark, root))


def class_means_dfapi(df: DataFrame, indicators: list[str] = REPORT_INDICATORS) -> DataFrame:
    """Mean of each indicator per class, named ``avg_<indicator>``."""
    return df.groupBy(CLASS).agg(*[F.avg(c).alias(f"avg_{c}") for c in indicators])


# The same means from their parts: sum over number of answers.
CLASS_MEANS_SQL = "SELECT {columns} FROM {{survey}} GROUP BY ALL".format(columns=", ".join(
    [CLASS] + [f"sum({c}) / nullif(count({c}), 0) AS avg_{c}" for c in REPORT_INDICATORS]))


def class_means_sql(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.sql(CLASS_MEANS_SQL, survey=df)


def class_report_of(df: DataFrame) -> DataFrame:
    """Count, share and the five indicator means per class, in one pass."""
    counts = df.groupBy(CLASS).agg(F.count(F.lit(1)).alias("count"),
                                   *[F.avg(c).alias(f"avg_{c}") for c in REPORT_INDICATORS])
    shared = attach_share(counts, "count", "percentage", digits=6)
    return shared.select(CLASS, "count", "percentage", *[f"avg_{c}" for c in REPORT_INDICATORS])


def class_report(spark: SparkSession, root: str) -> DataFrame:
    return class_report_of(_survey(spark, root))


def means_reconcile_of(spark: SparkSession, df: DataFrame) -> DataFrame:
    """DataFrame-form and SQL-form means side by side with their differences."""
    metrics = [f"avg_{c}" for c in REPORT_INDICATORS]
    return reconcile(class_means_dfapi(df), class_means_sql(spark, df), [CLASS], metrics)


def means_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return means_reconcile_of(spark, _survey(spark, root))


def class_trend_of(df: DataFrame, indicators: list[str] = REPORT_INDICATORS) -> DataFrame:
    """Each indicator's mean per class with the change from the next lower class."""
    means = class_means_dfapi(df.filter(F.col(CLASS).isNotNull()), indicators)
    stacked = ", ".join(f"'{c}', avg_{c}" for c in indicators)
    long = means.select(CLASS, F.expr(f"stack({len(indicators)}, {stacked}) AS (indicator, mean)"))
    prev = F.lag("mean").over(Window.partitionBy("indicator").orderBy(CLASS))
    change = F.col("mean") - prev
    return (long.withColumn("change", change)
            .withColumn("direction", F.when(F.col("change") > 0, "up")
                        .when(F.col("change") < 0, "down").when(F.col("change") == 0, "flat"))
            .select("indicator", CLASS, "mean", "change", "direction"))


def class_trend(spark: SparkSession, root: str) -> DataFrame:
    return class_trend_of(_survey(spark, root))


def indicator_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, non-NULL answers and mean of all 21 indicators per class, long form."""
    df = _survey(spark, root)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(HEALTH_INDICATORS):
        aggs += [F.count(c).alias(f"_nn{i}"), F.avg(c).alias(f"_m{i}")]
    wide = df.groupBy(CLASS).agg(*aggs)
    stacked = ", ".join(f"'{c}', _nn{i}, _m{i}" for i, c in enumerate(HEALTH_INDICATORS))
    return wide.select(F.expr(f"stack({len(HEALTH_INDICATORS)}, {stacked}) AS (indicator, non_null, mean)"),
                       CLASS, F.col("_rows").alias("rows")).select(
        "indicator", CLASS, "rows", "non_null", "mean")


def bmi_quartiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate BMI quartiles per class (rank error at most n / accuracy)."""
    df = _survey(spark, root).filter(F.col("BMI").isNotNull())
    q = F.percentile_approx("BMI", [0.25, 0.5, 0.75], accuracy)
    return (df.groupBy(CLASS).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(CLASS, "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def _whole_in(c: str, lo: int, hi: int) -> F.Column:
    x = F.col(c)
    return x.isNotNull() & (x == F.floor(x)) & x.between(lo, hi)


def row_checks(df: DataFrame) -> DataFrame:
    """The survey with ``reason``: 'class', 'flag', 'range' or 'valid'."""
    bad_class = ~F.coalesce(F.col(CLASS).isin(0.0, 1.0, 2.0), F.lit(False))
    bad_flag = None
    for c in FLAG_COLUMNS:
        b = ~F.coalesce(F.col(c).isin(0.0, 1.0), F.lit(False))
        bad_flag = b if bad_flag is None else bad_flag | b
    bad_range = None
    for c, (lo, hi) in RANGE_COLUMNS.items():
        b = ~F.coalesce(_whole_in(c, lo, hi), F.lit(False))
        bad_range = b if bad_range is None else bad_range | b
    reason = F.coalesce(first_reason([("class", bad_class), ("flag", bad_flag), ("range", bad_range)]),
                        F.lit("valid"))
    return df.withColumn("reason", reason)


def row_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rows per first failing rule ('valid' for rows that pass)."""
    return row_checks(_survey(spark, root)).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def run_health_job(spark: SparkSession, input_csv: str, output_dir: str) -> DataFrame:
    """Whole survey job from the CSV export; replaces outputs under ``output_dir``.

    Writes the input schema as text, the class distribution as CSV (ordered
    by class), the means from both query forms, their comparison, the trend
    behind the findings, and the valid and quarantined rows.  Returns the
    class report.
    """
    out = output_dir.rstrip("/")
    df = read_csv(spark, input_csv, SCHEMAS["health_indicators"], multi_line=False)
    write_schema_text(spark, df, f"{out}/schema")
    write_csv(class_distribution_of(df).orderBy(CLASS).coalesce(1), f"{out}/class_distribution")
    class_means_dfapi(df).orderBy(CLASS).write.mode("overwrite").parquet(f"{out}/means_dfapi")
    class_means_sql(spark, df).orderBy(CLASS).write.mode("overwrite").parquet(f"{out}/means_sql")
    means_reconcile_of(spark, df).write.mode("overwrite").parquet(f"{out}/means_reconcile")
    class_trend_of(df).write.mode("overwrite").parquet(f"{out}/class_trend")
    checked = row_checks(df)
    checked.filter(F.col("reason") != "valid").write.mode("overwrite").parquet(f"{out}/quarantine")
    checked.filter(F.col("reason") == "valid").drop("reason").write.mode("overwrite").parquet(f"{out}/clean")
    report = class_report_of(df)
    report.write.mode("overwrite").parquet(f"{out}/class_report")
    return spark.read.parquet(f"{out}/class_report")


# Reference SQL (DuckDB, over views named after the tables) stating what the
# queries above return; the tests compare each query with it.
CLASS_DISTRIBUTION_SQL = """
SELECT Diabetes_012, count(*)::BIGINT AS count,
       round(count(*) / sum(count(*)) OVER (), 6) AS percentage
FROM health_indicators GROUP BY Diabetes_012
"""

CLASS_REPORT_SQL = """
SELECT Diabetes_012, count(*)::BIGINT AS count,
       round(count(*) / sum(count(*)) OVER (), 6) AS percentage,
       avg(HighBP) AS avg_HighBP, avg(HighChol) AS avg_HighChol, avg(BMI) AS avg_BMI,
       avg(PhysActivity) AS avg_PhysActivity, avg(Age) AS avg_Age
FROM health_indicators GROUP BY Diabetes_012
"""

MEANS_RECONCILE_SQL = """
WITH m AS (
  SELECT Diabetes_012, avg(HighBP) AS a1, avg(HighChol) AS a2, avg(BMI) AS a3,
         avg(PhysActivity) AS a4, avg(Age) AS a5
  FROM health_indicators GROUP BY Diabetes_012)
SELECT Diabetes_012,
       a1 AS avg_HighBP_dfapi, a1 AS avg_HighBP_sql, a1 - a1 AS diff_HighBP,
       a2 AS avg_HighChol_dfapi, a2 AS avg_HighChol_sql, a2 - a2 AS diff_HighChol,
       a3 AS avg_BMI_dfapi, a3 AS avg_BMI_sql, a3 - a3 AS diff_BMI,
       a4 AS avg_PhysActivity_dfapi, a4 AS avg_PhysActivity_sql, a4 - a4 AS diff_PhysActivity,
       a5 AS avg_Age_dfapi, a5 AS avg_Age_sql, a5 - a5 AS diff_Age
FROM m
"""

CLASS_TREND_SQL = """
WITH m AS (
  SELECT Diabetes_012, avg(HighBP) AS HighBP, avg(HighChol) AS HighChol, avg(BMI) AS BMI,
         avg(PhysActivity) AS PhysActivity, avg(Age) AS Age
  FROM health_indicators WHERE Diabetes_012 IS NOT NULL GROUP BY Diabetes_012),
l AS (
  SELECT 'HighBP' AS indicator, Diabetes_012, HighBP AS mean FROM m UNION ALL
  SELECT 'HighChol', Diabetes_012, HighChol FROM m UNION ALL
  SELECT 'BMI', Diabetes_012, BMI FROM m UNION ALL
  SELECT 'PhysActivity', Diabetes_012, PhysActivity FROM m UNION ALL
  SELECT 'Age', Diabetes_012, Age FROM m),
c AS (SELECT *, mean - lag(mean) OVER (PARTITION BY indicator ORDER BY Diabetes_012) AS change FROM l)
SELECT indicator, Diabetes_012, mean, change,
       CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' WHEN change = 0 THEN 'flat' END AS direction
FROM c
"""

INDICATOR_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS indicator, Diabetes_012, count(*)::BIGINT AS rows, count({c})::BIGINT AS non_null, "
    f"avg({c}) AS mean FROM health_indicators GROUP BY Diabetes_012"
    for c in HEALTH_INDICATORS)

ROW_VALIDATION_SQL = (
    "WITH r AS (SELECT CASE WHEN NOT coalesce(Diabetes_012 IN (0, 1, 2), false) THEN 'class' "
    "WHEN " + " OR ".join(f"NOT coalesce({c} IN (0, 1), false)" for c in FLAG_COLUMNS) + " THEN 'flag' "
    "WHEN " + " OR ".join(f"NOT coalesce({c} = floor({c}) AND {c} BETWEEN {lo} AND {hi}, false)"
                          for c, (lo, hi) in RANGE_COLUMNS.items()) + " THEN 'range' "
    "ELSE 'valid' END AS reason FROM health_indicators) "
    "SELECT reason, count(*)::BIGINT AS rows FROM r GROUP BY reason")
