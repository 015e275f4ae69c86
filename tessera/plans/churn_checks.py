"""Checks of the churn models, and the revenue they see at risk.

The checks read the table of cells that the models are fitted on
(``churn.survival_cells``), never the customers: a model's error on customers
it has not seen, the constancy of its hazard ratios, and its calibration.
``revenue_at_risk`` turns the Cox model into an expected loss per customer.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.lookup import measured_side
from tessera.operators.sequence import number_in_order
from tessera.plans import churn
from tessera.plans.churn import AFT_COVARIATES, COX_COVARIATES, DURATION, EVENT
from tessera.survival import kaplan_meier as km
from tessera.survival.aft import AftModel
from tessera.survival.concordance import concordance
from tessera.survival.cox import CoxModel, cumulative_hazard, fit_cox, proportionality_test

COX_NAMES = [name for name, _, _ in COX_COVARIATES]
AFT_NAMES = [name for name, _, _ in AFT_COVARIATES]
MONTHS = [12, 24, 36, 48, 60]


def cross_validation(cohort: DataFrame, folds: int = 5) -> DataFrame:
    """How well the Cox model orders customers it was not fitted on.

    Customers are numbered by id and dealt to the folds in turn, so all rows
    of one customer share a fold.  Each fold is ranked by a model fitted on
    the others; pairs are formed within the fold only.  The folds run side
    by side.  Raises ``FitError`` when any fit does.
    """
    numbered = number_in_order(cohort.select("customerID").distinct(), [F.col("customerID").asc()], "number")
    dealt = numbered.select("customerID", ((F.col("number") - 1) % folds).alias("fold"))
    columns = [F.col(DURATION), F.col(EVENT), *[churn.indicator(src, level).alias(name) for name, src, level in COX_COVARIATES]]
    cells = cohort.join(dealt, "customerID").groupBy("fold", *columns).agg(F.count(F.lit(1)).alias("n")).cache()

    def score(fold: int) -> tuple:
        own = cells.filter(F.col("fold") == fold)
        model = fit_cox(cells.filter(F.col("fold") != fold), DURATION, EVENT, COX_NAMES, weight="n")
        rows, events = own.agg(F.sum("n"), F.sum(F.col("n") * F.col(EVENT))).first()
        found = concordance(own, DURATION, EVENT, churn.linear_risk(model, COX_COVARIATES), weight="n").first()
        return fold, model.rows, rows or 0, int(events or 0), found["comparable"], found["concordance"]

    try:
        cells.count()
        with ThreadPoolExecutor(max_workers=folds) as pool:
            scores = list(pool.map(score, range(folds)))
    finally:
        cells.unpersist()
    return cohort.sparkSession.createDataFrame(
        scores, "fold int, train_rows long, test_rows long, test_events long, comparable long, concordance double")


def cox_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    return cross_validation(churn.churn_cohort(spark, root))


def cox_proportionality_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether each indicator's hazard ratio stays the same over the whole tenure."""
    with churn.survival_cells(churn.raw_customers(spark, root)) as cells:
        return proportionality_test(cells.filter("cohort"), DURATION, EVENT, churn.cox_model(cells), weight="n")


def calibration(cells: DataFrame, model: AftModel, months: list[int] | None = None) -> DataFrame:
    """Share still active that the AFT model predicts and the share observed.

    One row per covariate, its value 0 or 1, and month.  The observed share
    is the group's Kaplan-Meier survival, NULL beyond its longest tenure.
    """
    months = months or MONTHS
    # Every cell belongs to one group per covariate.
    groups = F.explode(F.array(*[F.struct(F.lit(name).alias("covariate"), F.col(name).cast("int").alias("value"))
                                 for name in AFT_NAMES]))
    median = model.median_expr([F.col(name) for name in AFT_NAMES])
    rows = (cells.select(DURATION, EVENT, "n", median.alias("median"), groups.alias("group"))
            .select("group.*", DURATION, EVENT, "n", "median"))
    shape = math.exp(model.log_k)
    predicted = rows.groupBy("covariate", "value").agg(
        F.sum("n").alias("subjects"), F.max(DURATION).alias("longest"),
        *[(F.sum(F.col("n") / (1 + F.pow(month / F.col("median"), F.lit(shape)))) / F.sum("n")).alias(f"p{month}")
          for month in months])
    curve = km.event_table(rows, DURATION, EVENT, ["covariate", "value"], weight="n")
    observed = curve.groupBy("covariate", "value").agg(
        *[F.min(F.when(F.col("time") <= month, F.col("survival"))).alias(f"o{month}") for month in months])
    stacked = ", ".join(f"{month}, p{month}, o{month}" for month in months)
    return (predicted.join(observed, ["covariate", "value"])
            .selectExpr("covariate", "value", "subjects", "longest",
                        f"stack({len(months)}, {stacked}) AS (month, predicted, seen)")
            .select("covariate", "value", F.col("month").cast("int"), "subjects", "predicted",
                    F.when(F.col("month") <= F.col("longest"), F.col("seen")).alias("observed")))


def aft_calibration(spark: SparkSession, root: str) -> DataFrame:
    with churn.survival_cells(churn.raw_customers(spark, root)) as cells:
        found = calibration(cells.filter("cohort"), churn.aft_model(cells))
        # At most two groups per covariate, taken while the cells are kept.
        return spark.createDataFrame(found.collect(), found.schema)


def retention_outlook(cells: DataFrame, model: CoxModel, months: int = 12) -> DataFrame:
    """(tenure, growth): per tenure seen, the baseline hazard of each of the next ``months``, summed up.

    Tenures that end less than ``months`` before the longest one have no outlook.
    """
    longest = cells.agg(F.max(DURATION)).first()[0]
    tenures = cells.select(DURATION).distinct().where(F.col(DURATION) + months <= F.lit(longest))
    asked = tenures.select(DURATION, F.explode(F.sequence(F.lit(0), F.lit(months))).alias("month")).withColumn(
        "time", F.col(DURATION) + F.col("month"))
    hazard = F.exp(churn.linear_risk(model, COX_COVARIATES))
    sums = cumulative_hazard(cells, DURATION, EVENT, hazard, asked, weight="n")
    path = F.sort_array(F.collect_list(F.struct("month", "hazard")))
    return (asked.join(sums, "time").groupBy(DURATION).agg(path.alias("path"))
            .select(DURATION, F.expr("transform(slice(path, 2, size(path)), p -> p.hazard - path[0].hazard)").alias("growth")))


def revenue_at_risk(raw: DataFrame, months: int = 12) -> DataFrame:
    """Per active cohort customer, the chance to stay and the revenue churn is expected to cost.

    ``retention_12`` is the chance to stay another ``months`` months (12 by
    default), ``expected_revenue`` the monthly charges weighted by the chance
    to be there to pay them, ``revenue_at_risk`` what is missing to full
    payment.  All are NULL where so long a tenure was never observed.
    """
    with churn.survival_cells(raw) as cells:
        model = churn.cox_model(cells)
        outlook = measured_side(retention_outlook(cells.filter("cohort"), model, months), F.lit(48 + 8 * months))
    hazard = F.exp(churn.linear_risk(model, COX_COVARIATES))
    cohort = churn.silver_cohort(raw)
    active = (cohort.filter(F.col(EVENT) == 0).dropDuplicates(["customerID"])
              .select("customerID", DURATION, "MonthlyCharges",
                      *[churn.indicator(src, level).alias(name) for name, src, level in COX_COVARIATES])
              .withColumn("h", hazard))
    stays = active.join(outlook, DURATION, "left").withColumn("stays", F.expr("transform(growth, g -> exp(-h * g))"))
    expected = F.col("MonthlyCharges") * F.aggregate("stays", F.lit(0.0), lambda total, stay: total + stay)
    return stays.select("customerID", DURATION, "MonthlyCharges", F.element_at("stays", -1).alias("retention_12"),
                        expected.alias("expected_revenue"),
                        (months * F.col("MonthlyCharges") - expected).alias("revenue_at_risk"))


def churn_revenue_at_risk(spark: SparkSession, root: str) -> DataFrame:
    return revenue_at_risk(churn.raw_customers(spark, root))


def run_retention_job(spark: SparkSession, input_root: str, output_dir: str) -> DataFrame:
    """Write the customers with their revenue at risk, replacing ``output_dir``'s table.

    Nothing is written unless the model could be fitted.
    """
    path = f"{output_dir.rstrip('/')}/revenue_at_risk"
    churn_revenue_at_risk(spark, input_root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
