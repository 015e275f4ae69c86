"""Telecom churn as time-to-event data.

Tenure (months) is the time observed and ``Churn`` says whether the
customer left at its end; otherwise the customer is censored.  The cleaned
"silver" cohort holds month-to-month customers with internet service, a
known tenure and a Yes/No label.  On it the job fits a Kaplan-Meier curve,
log-rank tests, a Cox model on four indicators and a log-logistic AFT model
on nine, and reports key metrics.  All fits run as Spark aggregations; no
cohort row is collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import decimal_text, is_decimal_text
from tessera.operators.grouping import first_reason
from tessera.session import scratch_path
from tessera.sources.files import read_csv, write_csv
from tessera.sources.tables import SCHEMAS, read_table
from tessera.survival import kaplan_meier as km
from tessera.survival.aft import AftModel, fit_loglogistic_aft
from tessera.survival.concordance import concordance
from tessera.survival.cox import CoxModel, fit_cox
from tessera.survival.logrank import pairwise_logrank

DURATION, EVENT = "tenure", "churn"
# Indicator covariates as (output name, source column, level that gives 1.0).
COX_COVARIATES = [
    ("dependents_Yes", "Dependents", "Yes"),
    ("internetService_DSL", "InternetService", "DSL"),
    ("onlineBackup_Yes", "OnlineBackup", "Yes"),
    ("techSupport_Yes", "TechSupport", "Yes"),
]
AFT_COVARIATES = [
    ("partner_Yes", "Partner", "Yes"),
    ("multipleLines_Yes", "MultipleLines", "Yes"),
    ("internetService_DSL", "InternetService", "DSL"),
    ("onlineSecurity_Yes", "OnlineSecurity", "Yes"),
    ("onlineBackup_Yes", "OnlineBackup", "Yes"),
    ("deviceProtection_Yes", "DeviceProtection", "Yes"),
    ("techSupport_Yes", "TechSupport", "Yes"),
    ("paymentMethod_Bank transfer (automatic)", "PaymentMethod", "Bank transfer (automatic)"),
    ("paymentMethod_Credit card (automatic)", "PaymentMethod", "Credit card (automatic)"),
]
# Category columns the cohort's one-hot encoding replaces, with the prefix
# each indicator column gets.
ONE_HOT_COLUMNS = [("Dependents", "dependents"), ("InternetService", "internetService"),
                   ("OnlineBackup", "onlineBackup"), ("TechSupport", "techSupport"),
                   ("PaperlessBilling", "paperlessBilling")]
HORIZONS = [12, 24, 36, 48, 60, 72]
CONTRACTS = ["Month-to-month", "One year", "Two year"]
SERVICES = ["DSL", "Fiber optic", "No"]


def raw_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telco_customers")


def _labelled() -> Column:
    return F.coalesce(F.col("Churn").isin("Yes", "No"), F.lit(False))


def _survival_subject() -> Column:
    """Cohort rules other than the contract: internet service, tenure, label."""
    service = F.coalesce(F.col("InternetService") != F.lit("No"), F.lit(False))
    return service & F.col("tenure").isNotNull() & _labelled()


def to_silver(raw: DataFrame) -> DataFrame:
    """Row-wise conversion to the silver columns (no filtering)."""
    cols = []
    for name in raw.columns:
        if name == "tenure":
            cols.append(F.col("tenure").cast("double").alias("tenure"))
        elif name == "Churn":
            cols.append(F.when(F.col("Churn") == "Yes", 1).when(F.col("Churn") == "No", 0)
                        .cast("int").alias("churn"))
        else:
            cols.append(F.col(name))
    cols.append(decimal_text("TotalCharges").alias("TotalCharges_num"))
    return raw.select(*cols)


def cohort_filter() -> Column:
    return F.coalesce(F.col("Contract") == F.lit("Month-to-month"), F.lit(False)) & _survival_subject()


def silver_cohort(raw: DataFrame) -> DataFrame:
    """Month-to-month internet customers with a known tenure and Yes/No label.

    Repeated rows stay.  ``tenure`` becomes a double, ``Churn`` becomes
    ``churn`` (1 for Yes, 0 for No) and ``TotalCharges_num`` holds the
    charges text as a number when it is one.
    """
    return to_silver(raw.filter(cohort_filter()))


def churn_cohort(spark: SparkSession, root: str) -> DataFrame:
    return silver_cohort(raw_customers(spark, root))


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that fail a check, with the first failing check as ``reason``."""
    reason = first_reason([
        ("churn_label", ~_labelled()),
        ("tenure", F.col("tenure").isNull() | (F.col("tenure") < 0)),
        ("internet_service", ~F.coalesce(F.col("InternetService").isin(*SERVICES), F.lit(False))),
        ("contract", ~F.coalesce(F.col("Contract").isin(*CONTRACTS), F.lit(False))),
        ("total_charges", (F.col("tenure") > 0) & ~is_decimal_text("TotalCharges")),
    ])
    return raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def churn_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return quarantine(raw_customers(spark, root)).select("customerID", "reason")


def rate_by_contract_service(spark: SparkSession, root: str) -> DataFrame:
    """Churn prevalence and mean tenure per (Contract, InternetService)."""
    rows = raw_customers(spark, root).filter(_labelled())
    return (rows.groupBy("Contract", "InternetService")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("Churn") == "Yes").alias("churned"),
                 F.avg("tenure").alias("avg_tenure"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers"))
            .select("Contract", "InternetService", "customers", "churned", "churn_rate", "avg_tenure"))


def indicator(source: str, level: str) -> Column:
    """1.0 when ``source`` is exactly ``level``, else 0.0 (NULL gives 0.0)."""
    return F.when(F.col(source) == F.lit(level), 1.0).otherwise(0.0)


def design_frame(cohort: DataFrame, covariates: list[tuple[str, str, str]]) -> DataFrame:
    """Duration, event and the chosen 0/1 covariates; rows with a NULL dropped.

    A level absent from the cohort still gives its column, all 0.0.
    """
    frame = cohort.select(F.col(DURATION).cast("double").alias(DURATION),
                          F.col(EVENT).cast("double").alias(EVENT),
                          *[indicator(src, level).alias(name) for name, src, level in covariates])
    return frame.na.drop()


def design_cox(spark: SparkSession, root: str) -> DataFrame:
    return design_frame(churn_cohort(spark, root), COX_COVARIATES)


def design_aft(spark: SparkSession, root: str) -> DataFrame:
    return design_frame(churn_cohort(spark, root), AFT_COVARIATES)


def one_hot(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Replace each category column by one 0/1 column ``<prefix>_<level>`` per level.

    Levels are the distinct non-NULL values found, sorted.  Each column's
    levels come from a distributed ``distinct``; only their names, which
    become column names, reach the driver.
    No level is dropped; a NULL gives 0.0 in every indicator of its column.
    """
    levels: dict[str, list] = {}
    for src, _ in columns:
        levels[src] = [r[0] for r in df.select(src).where(F.col(src).isNotNull()).distinct()
                       .orderBy(src).collect()]
    prefixes = dict(columns)
    out: list[Column] = []
    for name in df.columns:
        if name not in prefixes:
            out.append(F.col(name))
            continue
        out += [F.col(name).eqNullSafe(F.lit(level)).cast("double").alias(f"{prefixes[name]}_{level}")
                for level in levels[name]]
    return df.select(*out)


def cohort_one_hot(spark: SparkSession, root: str) -> DataFrame:
    return one_hot(churn_cohort(spark, root), ONE_HOT_COLUMNS)


# --- Kaplan-Meier and log-rank -------------------------------------------------

def _cohort_curve(spark: SparkSession, root: str) -> DataFrame:
    return km.event_table(churn_cohort(spark, root), DURATION, EVENT)


def km_curve(spark: SparkSession, root: str) -> DataFrame:
    return km.curve_columns(_cohort_curve(spark, root), survival_name="Population", with_censored=True)


def km_band(spark: SparkSession, root: str) -> DataFrame:
    return km.with_band(_cohort_curve(spark, root)).select("time", "lower_95", "upper_95")


def km_median(spark: SparkSession, root: str) -> DataFrame:
    return km.medians(_cohort_curve(spark, root))


def survival_at_horizons(spark: SparkSession, root: str) -> DataFrame:
    return km.at_horizons(_cohort_curve(spark, root), HORIZONS)


def _contract_subjects(spark: SparkSession, root: str) -> DataFrame:
    return to_silver(raw_customers(spark, root).filter(_survival_subject()))


def km_curve_by_contract(spark: SparkSession, root: str) -> DataFrame:
    table = km.event_table(_contract_subjects(spark, root), DURATION, EVENT, ["Contract"])
    return km.curve_columns(table, ["Contract"])


def km_band_by_contract(spark: SparkSession, root: str) -> DataFrame:
    """95% Greenwood band of each contract type's Kaplan-Meier curve."""
    table = km.event_table(_contract_subjects(spark, root), DURATION, EVENT, ["Contract"])
    return km.with_band(table).select("Contract", "time", "lower_95", "upper_95")


def km_median_by_contract(spark: SparkSession, root: str) -> DataFrame:
    """Subjects, events and median churn-free tenure per contract type.

    Everything comes from the per-contract curve table in one pass: its
    events and censorings add up to the subjects.
    """
    table = km.event_table(_contract_subjects(spark, root), DURATION, EVENT, ["Contract"])
    first = F.min(F.when(F.col("survival") <= 0.5 + km.MEDIAN_SLACK, F.col("time")))
    return table.groupBy("Contract").agg(
        F.sum(F.col("events") + F.col("censored")).cast("long").alias("subjects"),
        F.sum("events").cast("long").alias("events"),
        F.coalesce(first, F.lit(float("inf"))).alias("median_survival_time"))


def km_curve_by_gender(spark: SparkSession, root: str) -> DataFrame:
    table = km.event_table(churn_cohort(spark, root), DURATION, EVENT, ["gender"])
    return km.curve_columns(table, ["gender"])


def logrank_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return pairwise_logrank(churn_cohort(spark, root), "gender", DURATION, EVENT)


def logrank_by_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise log-rank tests of churn-free survival between payment methods of the cohort."""
    return pairwise_logrank(churn_cohort(spark, root), "PaymentMethod", DURATION, EVENT)


def logrank_by_contract(spark: SparkSession, root: str) -> DataFrame:
    return pairwise_logrank(_contract_subjects(spark, root), "Contract", DURATION, EVENT)


# --- Regression models ----------------------------------------------------------

@contextmanager
def survival_cells(raw: DataFrame) -> Iterator[DataFrame]:
    """All that the churn models need to know of the raw export, read once.

    One row per distinct (cohort, gender, tenure, churn, indicators) with
    its number ``n`` of raw rows.  ``cohort`` tells the model cohort from
    the other rows, which only their number describes.  The table is kept
    until the block ends.
    """
    inside = cohort_filter()
    sources = {name: indicator(src, level) for name, src, level in COX_COVARIATES + AFT_COVARIATES}
    columns = {"gender": F.col("gender"), DURATION: F.col("tenure").cast("double"),
               EVENT: (F.col("Churn") == "Yes").cast("double"), **sources}
    cells = (raw.select(inside.alias("cohort"), *[F.when(inside, c).alias(name) for name, c in columns.items()])
             .groupBy("cohort", *columns).agg(F.count(F.lit(1)).alias("n")).cache())
    try:
        yield cells
    finally:
        cells.unpersist()


def _in_cohort(cells: DataFrame) -> DataFrame:
    return cells.filter("cohort")


def cox_model(cells: DataFrame) -> CoxModel:
    return fit_cox(_in_cohort(cells), DURATION, EVENT, [name for name, _, _ in COX_COVARIATES], weight="n")


def aft_model(cells: DataFrame) -> AftModel:
    return fit_loglogistic_aft(_in_cohort(cells), DURATION, EVENT, [name for name, _, _ in AFT_COVARIATES], weight="n")


def cox_fit(spark: SparkSession, root: str) -> DataFrame:
    with survival_cells(raw_customers(spark, root)) as cells:
        return cox_model(cells).summary(spark)


def cox_hazard_ratios(spark: SparkSession, root: str) -> DataFrame:
    summary = cox_fit(spark, root)
    order = F.array_position(F.array(*[F.lit(n) for n, _, _ in COX_COVARIATES]), F.col("covariate"))
    return summary.select("covariate", order.cast("int").alias("position"),
                          F.col("exp_coef").alias("hazard_ratio"),
                          F.col("exp_coef_lower_95").alias("lower_95"),
                          F.col("exp_coef_upper_95").alias("upper_95"))


def linear_risk(model: CoxModel, covariates: list[tuple[str, str, str]]) -> Column:
    """``sum(coef * x)`` over the design's indicator columns."""
    total = F.lit(0.0)
    for coef, (name, _, _) in zip(model.coef, covariates):
        total = total + F.lit(float(coef)) * F.col(name)
    return total


def cox_concordance_of(cells: DataFrame, model: CoxModel) -> DataFrame:
    return concordance(_in_cohort(cells), DURATION, EVENT, linear_risk(model, COX_COVARIATES), weight="n")


def cox_concordance(spark: SparkSession, root: str) -> DataFrame:
    """How well the fitted Cox model orders the customers it was fitted on."""
    with survival_cells(raw_customers(spark, root)) as cells:
        found = cox_concordance_of(cells, cox_model(cells))
        return spark.createDataFrame(found.collect(), found.schema)


def aft_fit(spark: SparkSession, root: str) -> DataFrame:
    with survival_cells(raw_customers(spark, root)) as cells:
        return aft_model(cells).summary(spark)


def aft_log_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """The log-likelihood that the AFT fit reached; it needs no scan of its own."""
    with survival_cells(raw_customers(spark, root)) as cells:
        return spark.createDataFrame([(aft_model(cells).log_likelihood,)], "log_likelihood double")


def _customers(cohort: DataFrame, covariates: list[tuple[str, str, str]]) -> DataFrame:
    """One row per distinct customer with the model's indicator columns."""
    return (cohort.dropDuplicates(["customerID"])
            .select("customerID", *[indicator(src, level).alias(name) for name, src, level in covariates]))


def aft_predicted_median(spark: SparkSession, root: str) -> DataFrame:
    """Predicted median tenure (the model's alpha) per distinct cohort customer."""
    with survival_cells(raw_customers(spark, root)) as cells:
        model = aft_model(cells)
    people = _customers(churn_cohort(spark, root), AFT_COVARIATES)
    return people.select("customerID", model.median_expr(
        [F.col(n) for n, _, _ in AFT_COVARIATES]).alias("predicted_median"))


def hazard_levels(cells: DataFrame, model: CoxModel) -> DataFrame:
    """Partial hazard and its dense rank, highest first, per pattern of the Cox indicators.

    There are at most two to the power of the number of indicators.
    """
    names = [name for name, _, _ in COX_COVARIATES]
    hazard = F.exp(linear_risk(model, COX_COVARIATES)).alias("partial_hazard")
    rank = F.dense_rank().over(Window.orderBy(F.desc("partial_hazard")))
    found = _in_cohort(cells).select(*names).distinct().select(*names, hazard).withColumn("rank", rank)
    return cells.sparkSession.createDataFrame(found.collect(), found.schema)


def churn_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Cox partial hazard per distinct cohort customer and its dense rank, highest first.

    Hazard and rank follow from the customer's indicators, so they are
    looked up in a table of patterns and customers are never ordered.
    """
    with survival_cells(raw_customers(spark, root)) as cells:
        levels = hazard_levels(cells, cox_model(cells))
    customers = _customers(churn_cohort(spark, root), COX_COVARIATES)
    return (customers.join(F.broadcast(levels), [name for name, _, _ in COX_COVARIATES])
            .select("customerID", "partial_hazard", "rank"))


def fitted_models(cells: DataFrame) -> tuple[CoxModel, AftModel]:
    """Both regressions.  Their many small jobs run side by side."""
    cells.count()  # fills the table once, before both read it
    with ThreadPoolExecutor(max_workers=2) as pool:
        cox, aft = pool.submit(cox_model, cells), pool.submit(aft_model, cells)
        return cox.result(), aft.result()


def key_metrics(cells: DataFrame, cox: CoxModel, aft: AftModel) -> DataFrame:
    """The row of key metrics, all of it from the cells and the fitted models."""
    curve = km.event_table(_in_cohort(cells), DURATION, EVENT, weight="n")
    row = cells.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("cohort"), F.col("n"))), F.lit(0))).first()
    return cells.sparkSession.createDataFrame(
        [(*row, km.medians(curve).first()[0], cox_concordance_of(cells, cox).first()["concordance"], aft.log_likelihood)],
        "raw_rows long, cohort_rows long, km_median double, cox_concordance double, aft_log_likelihood double")


def churn_survival_report(spark: SparkSession, root: str) -> DataFrame:
    """Key metrics of the churn job; the raw export is read once."""
    with survival_cells(raw_customers(spark, root)) as cells:
        return key_metrics(cells, *fitted_models(cells))


def run_churn_job(spark: SparkSession, input_path: str, output_dir: str, csv_input: bool = False) -> DataFrame:
    """Whole churn job; replaces every output under ``output_dir``.

    Reads the raw export with its declared schema (a CSV export when
    ``csv_input``, else the Parquet folder holding ``telco_customers``),
    writes the silver cohort, the quarantined rows with their reason, the
    curve, the gender log-rank tests, both model summaries and the
    key-metrics row, and returns the metrics.  Nothing is replaced unless
    both models could be fitted.
    """
    schema = SCHEMAS["telco_customers"]
    raw = read_csv(spark, input_path, schema) if csv_input else raw_customers(spark, input_path)
    with survival_cells(raw) as cells:
        cox, aft = fitted_models(cells)
        subjects = _in_cohort(cells)
        tables = {
            "silver": silver_cohort(raw),
            "quarantine": quarantine(raw),
            "km_curve": km.curve_columns(km.event_table(subjects, DURATION, EVENT, weight="n"),
                                         survival_name="Population", with_censored=True),
            "logrank_pairwise": pairwise_logrank(subjects, "gender", DURATION, EVENT, weight="n"),
            "cox_fit": cox.summary(spark),
            "aft_fit": aft.summary(spark),
            "key_metrics": key_metrics(cells, cox, aft),
        }
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/{name}")
    return spark.read.parquet(f"{output_dir.rstrip('/')}/key_metrics")


def csv_round_trip(cohort: DataFrame, folder: str) -> DataFrame:
    """Write the cohort as CSV part files with a header, then read them back."""
    write_csv(cohort, folder)
    return read_csv(cohort.sparkSession, folder, cohort.schema, written_here=True)


def silver_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The cohort after a CSV round trip through a new folder of this run."""
    return csv_round_trip(churn_cohort(spark, root), scratch_path(spark, "silver_csv"))


# Reference SQL (DuckDB, over views named after the tables) stating what the
# queries above return; the tests compare each query with it.
_DECIMAL_TEXT_SQL = r"regexp_matches(TotalCharges, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')"
_SILVER_COLUMNS_SQL = """
customerID, gender, SeniorCitizen, Partner, Dependents, CAST(tenure AS DOUBLE) AS tenure, PhoneService,
MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV,
StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges,
(CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END)::INTEGER AS churn,
CASE WHEN coalesce(""" + _DECIMAL_TEXT_SQL + """, false) THEN CAST(trim(TotalCharges) AS DOUBLE) END
  AS TotalCharges_num
"""
_SUBJECT_RULES_SQL = "InternetService <> 'No' AND tenure IS NOT NULL AND Churn IN ('Yes', 'No')"

COHORT_SQL = ("SELECT " + _SILVER_COLUMNS_SQL + " FROM telco_customers WHERE Contract = 'Month-to-month' AND "
              + _SUBJECT_RULES_SQL)

QUARANTINE_SQL = """
WITH r AS (
  SELECT customerID,
    CASE WHEN NOT coalesce(Churn IN ('Yes', 'No'), false) THEN 'churn_label'
         WHEN tenure IS NULL OR tenure < 0 THEN 'tenure'
         WHEN NOT coalesce(InternetService IN ('DSL', 'Fiber optic', 'No'), false) THEN 'internet_service'
         WHEN NOT coalesce(Contract IN ('Month-to-month', 'One year', 'Two year'), false) THEN 'contract'
         WHEN tenure > 0 AND NOT coalesce(""" + _DECIMAL_TEXT_SQL + """, false) THEN 'total_charges' END AS reason
  FROM telco_customers)
SELECT customerID, reason FROM r WHERE reason IS NOT NULL
"""

RATE_BY_CONTRACT_SERVICE_SQL = """
SELECT Contract, InternetService, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE Churn = 'Yes')::BIGINT AS churned,
       count(*) FILTER (WHERE Churn = 'Yes') / count(*) AS churn_rate, avg(tenure) AS avg_tenure
FROM telco_customers WHERE Churn IN ('Yes', 'No') GROUP BY Contract, InternetService
"""

DESIGN_COX_SQL = """
SELECT tenure, CAST(churn AS DOUBLE) AS churn,
       CASE WHEN Dependents = 'Yes' THEN 1.0 ELSE 0.0 END AS dependents_Yes,
       CASE WHEN InternetService = 'DSL' THEN 1.0 ELSE 0.0 END AS internetService_DSL,
       CASE WHEN OnlineBackup = 'Yes' THEN 1.0 ELSE 0.0 END AS onlineBackup_Yes,
       CASE WHEN TechSupport = 'Yes' THEN 1.0 ELSE 0.0 END AS techSupport_Yes
FROM (""" + COHORT_SQL + """) c
"""


def _km_sql(subjects_sql: str, groups: list[str], survival_name: str, with_censored: bool,
            band: bool = False) -> str:
    """Kaplan-Meier table in DuckDB; the running product is a recursive step
    so that it multiplies in time order, one factor at a time."""
    g = ", ".join(groups)
    gsel = g + ", " if groups else ""
    part = "PARTITION BY " + g if groups else ""
    has_zero = ("NOT EXISTS (SELECT 1 FROM counts c0 WHERE c0.time = 0"
                + "".join(f" AND c0.{x} IS NOT DISTINCT FROM k.{x}" for x in groups) + ")")
    same = "".join(f" AND r.{x} IS NOT DISTINCT FROM p.{x}" for x in groups)
    censored = ", (m - events)::BIGINT AS censored" if with_censored else ""
    return f"""
WITH RECURSIVE s AS ({subjects_sql}),
counts AS (SELECT {gsel}CAST(tenure AS DOUBLE) AS time, count(*) AS m, sum(churn) AS events
           FROM s GROUP BY ALL),
keys AS (SELECT DISTINCT {g if groups else "1 AS one"} FROM counts),
t AS (SELECT * FROM counts UNION ALL
      SELECT {", ".join(f"k.{x}" for x in groups) + ", " if groups else ""}0.0, 0, 0 FROM keys k WHERE {has_zero}),
r AS (SELECT *, sum(m) OVER ({part} ORDER BY time DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk,
             row_number() OVER ({part} ORDER BY time) AS rn
      FROM t),
f AS (SELECT *, CASE WHEN events = 0 THEN 1.0 ELSE 1.0 - events / at_risk END AS factor,
             CASE WHEN at_risk > events THEN events / (at_risk * (at_risk - events)) END AS term FROM r),
p AS (SELECT {gsel}rn, time, m, events, at_risk, factor AS surv, term AS gw FROM f WHERE rn = 1
      UNION ALL
      SELECT {", ".join(f"r.{x}" for x in groups) + ", " if groups else ""}r.rn, r.time, r.m, r.events, r.at_risk,
             p.surv * r.factor, CASE WHEN r.term IS NULL THEN p.gw WHEN p.gw IS NULL THEN r.term
                                     ELSE p.gw + r.term END
      FROM p JOIN f r ON r.rn = p.rn + 1{same})
""" + (f"""
SELECT {gsel}time,
       CASE WHEN surv > 0 AND surv < 1 THEN pow(surv, exp(1.959964 * sqrt(gw) / abs(ln(surv)))) ELSE surv END
         AS lower_95,
       CASE WHEN surv > 0 AND surv < 1 THEN pow(surv, exp(-1.959964 * sqrt(gw) / abs(ln(surv)))) ELSE surv END
         AS upper_95
FROM p
""" if band else f"""
SELECT {gsel}time, at_risk::BIGINT AS at_risk, events::BIGINT AS events{censored}, surv AS {survival_name}
FROM p
""")


_CONTRACT_SUBJECTS_SQL = "SELECT " + _SILVER_COLUMNS_SQL + " FROM telco_customers WHERE " + _SUBJECT_RULES_SQL
KM_CURVE_SQL = _km_sql(COHORT_SQL, [], "Population", True)
KM_CURVE_BY_CONTRACT_SQL = _km_sql(_CONTRACT_SUBJECTS_SQL, ["Contract"], "survival", False)
KM_CURVE_BY_GENDER_SQL = _km_sql(COHORT_SQL, ["gender"], "survival", False)

KM_MEDIAN_SQL = f"""
SELECT coalesce(min(time) FILTER (WHERE Population <= 0.5 + 1e-12), 'Infinity'::DOUBLE) AS median_survival_time
FROM ({KM_CURVE_SQL}) k
"""

KM_MEDIAN_BY_CONTRACT_SQL = f"""
WITH k AS ({KM_CURVE_BY_CONTRACT_SQL}),
med AS (SELECT Contract, coalesce(min(time) FILTER (WHERE survival <= 0.5 + 1e-12), 'Infinity'::DOUBLE)
          AS median_survival_time FROM k GROUP BY Contract),
n AS (SELECT Contract, count(*)::BIGINT AS subjects, sum(churn)::BIGINT AS events
      FROM ({_CONTRACT_SUBJECTS_SQL}) s GROUP BY Contract)
SELECT n.Contract, n.subjects, n.events, med.median_survival_time
FROM n JOIN med ON n.Contract IS NOT DISTINCT FROM med.Contract
"""

KM_BAND_SQL = _km_sql(COHORT_SQL, [], "survival", False, band=True)
KM_BAND_BY_CONTRACT_SQL = _km_sql(_CONTRACT_SUBJECTS_SQL, ["Contract"], "survival", False, band=True)

SURVIVAL_AT_HORIZONS_SQL = f"""
WITH k AS ({KM_CURVE_SQL}),
h(horizon) AS (VALUES (12), (24), (36), (48), (60), (72)),
c AS ({COHORT_SQL})
SELECT h.horizon::INTEGER AS horizon,
       (SELECT Population FROM k WHERE k.time <= h.horizon ORDER BY k.time DESC LIMIT 1) AS survival,
       (SELECT count(*) FROM c WHERE c.tenure >= h.horizon)::BIGINT AS at_risk
FROM h
"""

SILVER_CSV_EXPORT_SQL = COHORT_SQL
COHORT_STREAM_SQL = COHORT_SQL
