"""Diabetes risk from the health survey: odds ratios and a screening report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.logistic import LogisticModel, fit_logistic
from tessera.plans.health import CLASS, REPORT_INDICATORS
from tessera.sources.tables import read_table

CUTOFFS = list(range(5, 55, 5))


def _complete() -> Column:
    """Whether a row has the class and all indicators."""
    known = F.col(CLASS).isNotNull()
    for name in REPORT_INDICATORS:
        known = known & F.col(name).isNotNull()
    return known


def outcome_rows(survey: DataFrame) -> DataFrame:
    """Rows with every needed value and ``diabetic``, 1 for class 2 and 0 for the others."""
    return survey.where(_complete()).withColumn("diabetic", (F.col(CLASS) == 2).cast("double"))


def risk_model(survey: DataFrame) -> LogisticModel:
    return fit_logistic(outcome_rows(survey), "diabetic", REPORT_INDICATORS)


def diabetes_odds_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Odds ratio of diabetes per indicator, the other indicators held equal."""
    return risk_model(read_table(spark, root, "health_indicators")).odds_ratios(spark)


def cutoff_table(survey: DataFrame, model: LogisticModel) -> DataFrame:
    """What screening at each risk cut-off would catch and miss; one pass over the survey."""
    judged = outcome_rows(survey).select("diabetic", model.probability().alias("risk"))
    sick = F.sum("diabetic").cast("long")
    sums = [F.count(F.lit(1)).alias("rows"), sick.alias("sick")]
    for percent in CUTOFFS:
        flagged = F.col("risk") >= percent / 100
        sums += [F.count_if(flagged).alias(f"f{percent}"), F.count_if(flagged & (F.col("diabetic") == 1)).alias(f"c{percent}")]
    stacked = ", ".join(f"{percent}, f{percent}, c{percent}" for percent in CUTOFFS)
    table = judged.agg(*sums).selectExpr("rows", "sick", f"stack({len(CUTOFFS)}, {stacked}) AS (cutoff_percent, flagged, caught)")
    healthy = F.col("rows") - F.col("sick")
    return table.select(
        "cutoff_percent", "flagged", "caught", (F.col("sick") - F.col("caught")).alias("missed"),
        F.try_divide("caught", "sick").alias("sensitivity"),
        F.try_divide(healthy - F.col("flagged") + F.col("caught"), healthy).alias("specificity"),
        F.try_divide("caught", "flagged").alias("precision"))


def diabetes_screening_report(spark: SparkSession, root: str) -> DataFrame:
    survey = read_table(spark, root, "health_indicators")
    return cutoff_table(survey, risk_model(survey))


def run_screening_job(spark: SparkSession, input_root: str, output_dir: str) -> DataFrame:
    """Write every fitted row with its risk, the incomplete rows, the coefficients and the report.

    Returns the report.  Earlier outputs are replaced, and none is touched
    when the model cannot be fitted.
    """
    survey = read_table(spark, input_root, "health_indicators")
    model = risk_model(survey)
    tables = {
        "respondents": outcome_rows(survey).withColumn("risk", model.probability()),
        "incomplete": survey.where(~_complete()),
        "diabetes_odds_ratios": model.odds_ratios(spark),
        "report": cutoff_table(survey, model),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/{name}")
    return spark.read.parquet(f"{output_dir.rstrip('/')}/report")
