"""Cox proportional-hazards regression with Efron's handling of tied times.

The partial likelihood is maximised by Newton's method with step halving.
Each step is one Spark aggregation over the cell table
(``survival.design.cells``):

1. Per distinct time: the events ``d``, the sum of the events' covariates
   and linear predictors, and the weighted sums ``r``, ``r x`` and
   ``r x x'`` (``r = exp(x b)``) over all subjects and over the events.
2. A reverse running sum over time turns the all-subject sums into
   risk-set sums ``R0, R1, R2`` (one window when there are few distinct
   times, a two-level scan otherwise; see ``operators.running``).
3. Efron's correction replaces the risk set of the l-th tied event by
   ``R - (l/d) E``.  Every term needed is linear in six scalar sums over
   ``l = 0..d-1`` (of ``ln A0``, ``1/A0``, ``w/A0``, ``1/A0^2``, ``w/A0^2``,
   ``w^2/A0^2`` with ``w = l/d``), folded JVM-side in chunks of
   ``EFRON_CHUNK`` values so a time with millions of ties is split over
   rows rather than held in one array.
4. A global sum returns the log-likelihood, the gradient and the
   information matrix: ``1 + p + p(p+1)/2`` numbers reach the driver.

Covariates are centred first; the partial likelihood does not change.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.stats import chi2_1_upper_tail, neg_log2, py_neg_log2, py_normal_two_sided_p
from tessera.operators.running import SINGLE_TASK_ROWS, Running, running
from tessera.survival.design import FitError, cached_cells, cells, frame_facts, newton_step, upper_pairs

Z_95 = 1.959964
EFRON_CHUNK = 4096


@dataclass
class CoxModel:
    covariates: list[str]
    coef: np.ndarray
    covariance: np.ndarray
    log_likelihood: float
    iterations: int
    rows: int
    events: int
    gradient: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @property
    def se(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    def summary_rows(self) -> list[tuple]:
        out = []
        for name, b, s in zip(self.covariates, self.coef, self.se):
            z = b / s
            p = py_normal_two_sided_p(z)
            lo, hi = b - Z_95 * s, b + Z_95 * s
            row = (b, math.exp(b), s, lo, hi, math.exp(lo), math.exp(hi), 0.0, z, p, py_neg_log2(p))
            out.append((name, *[float(x) for x in row]))
        return out

    def summary(self, spark: SparkSession) -> DataFrame:
        """The coefficient table: one row per covariate, in model order."""
        schema = ("covariate string, coef double, exp_coef double, se_coef double, coef_lower_95 double, "
                  "coef_upper_95 double, exp_coef_lower_95 double, exp_coef_upper_95 double, cmp_to double, "
                  "z double, p double, neg_log2_p double")
        return spark.createDataFrame(self.summary_rows(), schema)


def _prepare(table: DataFrame, means: list[float]) -> DataFrame:
    """Cells with centred covariates ``c<j>``, sized to their row count, cached."""
    p = len(means)
    centred = table.select("t", "e", "w", *[(F.col(f"x{j}") - F.lit(means[j])).alias(f"c{j}") for j in range(p)])
    return cached_cells(centred)


_FIRST = "CASE WHEN _c = 0 THEN {} ELSE 0D END"


def _gradient_term(j: int) -> str:
    """What a row of ``_tie_sums`` adds to the gradient of covariate ``j``."""
    return f"({_FIRST.format(f'sx{j}')} - (R1_{j} * f.Sa - E1_{j} * f.Sb))"


def _tie_sums(table: DataFrame, beta: np.ndarray, two_level: bool = False) -> DataFrame:
    """Sums per event time, and per chunk ``_c`` of its ties, at ``beta``.

    Expressions are written as SQL text so that each costs one call into
    the JVM however many terms it has.
    """
    p = len(beta)
    pairs = upper_pairs(p)
    eta = " + ".join(f"({float(beta[j])!r}) * c{j}" for j in range(p)) or "0D"
    scored = table.selectExpr("t", "e", "w", *[f"c{j}" for j in range(p)], f"{eta} AS eta")
    scored = scored.selectExpr("*", "exp(eta) AS r")
    aggs = ["sum(w * e) AS d", "sum(w * e * eta) AS seta", "sum(w * r) AS W0", "sum(w * e * r) AS E0"]
    aggs += [f"sum(w * e * c{j}) AS sx{j}" for j in range(p)]
    aggs += [f"sum(w * r * c{j}) AS W1_{j}" for j in range(p)]
    aggs += [f"sum(w * e * r * c{j}) AS E1_{j}" for j in range(p)]
    aggs += [f"sum(w * r * c{j} * c{k}) AS W2_{j}_{k}" for j, k in pairs]
    aggs += [f"sum(w * e * r * c{j} * c{k}) AS E2_{j}_{k}" for j, k in pairs]
    per_time = scored.groupBy("t").agg(*[F.expr(a) for a in aggs])

    risk_cols = ["W0"] + [f"W1_{j}" for j in range(p)] + [f"W2_{j}_{k}" for j, k in pairs]
    sums = [Running("R" + c[1:], F.col(c)) for c in risk_cols]
    risk = running(per_time, ["t"], sums, descending=True, two_level=two_level).where("d > 0")

    # Split the tied events of each time into chunks and fold the six Efron sums.
    chunked = risk.selectExpr("*", f"explode(sequence(0L, CAST(floor((d - 1) / {EFRON_CHUNK}) AS BIGINT))) AS _c")
    fold = (
        f"aggregate(sequence(_c * {EFRON_CHUNK}, least(CAST(d AS BIGINT), (_c + 1) * {EFRON_CHUNK}) - 1), "
        "named_struct('L', 0D, 'Sa', 0D, 'Sb', 0D, 'T0', 0D, 'T1', 0D, 'T2', 0D), "
        "(acc, l) -> named_struct("
        "'L', acc.L + ln(R0 - (l / d) * E0), "
        "'Sa', acc.Sa + 1D / (R0 - (l / d) * E0), "
        "'Sb', acc.Sb + (l / d) / (R0 - (l / d) * E0), "
        "'T0', acc.T0 + 1D / pow(R0 - (l / d) * E0, 2), "
        "'T1', acc.T1 + (l / d) / pow(R0 - (l / d) * E0, 2), "
        "'T2', acc.T2 + pow(l / d, 2) / pow(R0 - (l / d) * E0, 2))) AS f")
    return chunked.selectExpr("*", fold)


def _step_sums(table: DataFrame, beta: np.ndarray, two_level: bool = False) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and information at ``beta`` in one Spark job."""
    p = len(beta)
    pairs = upper_pairs(p)
    folded = _tie_sums(table, beta, two_level)
    terms = [f"sum({_FIRST.format('seta')} - f.L) AS ll"]
    terms += [f"sum({_gradient_term(j)}) AS g{j}" for j in range(p)]
    for j, k in pairs:
        terms.append(
            f"sum(R2_{j}_{k} * f.Sa - E2_{j}_{k} * f.Sb - (R1_{j} * R1_{k} * f.T0 "
            f"- (R1_{j} * E1_{k} + E1_{j} * R1_{k}) * f.T1 + E1_{j} * E1_{k} * f.T2)) AS h{j}_{k}")
    row = folded.agg(*[F.expr(t) for t in terms]).first()

    grad = np.array([row[f"g{j}"] for j in range(p)], dtype=float)
    info = np.zeros((p, p))
    for j, k in pairs:
        info[j, k] = info[k, j] = row[f"h{j}_{k}"]
    return float(row["ll"]), grad, info


def fit_cox(design: DataFrame, duration: str, event: str, covariates: list[str],
            max_iter: int = 50, tol: float = 1e-10, weight: str | None = None) -> CoxModel:
    """Fit the Cox model on ``design`` (no intercept, no penalty, Efron ties).

    A row counts as many equal subjects as its column ``weight`` says.
    Raises ``FitError`` when there is no event, a covariate is constant, the
    likelihood has no single maximum, or Newton's method does not converge in ``max_iter`` steps.
    """
    collapsed = cached_cells(cells(design, duration, event, covariates, weight))
    try:
        facts = frame_facts(collapsed, covariates)
        table = _prepare(collapsed, facts.means)
    finally:
        collapsed.unpersist()
    try:
        p = len(covariates)
        beta = np.zeros(p)
        two_level = table.select("t").distinct().count() > SINGLE_TASK_ROWS
        ll, grad, info = _step_sums(table, beta, two_level)
        start = info
        for it in range(1, max_iter + 1):
            step = newton_step(info, grad, start)
            size = 1.0
            while True:
                cand = beta + size * step
                ll_new, grad_new, info_new = _step_sums(table, cand, two_level)
                if np.isfinite(ll_new) and ll_new >= ll - 1e-12 * abs(ll):
                    break
                size /= 2.0
                if size < 1e-8:
                    raise FitError("Cox fit: step halving failed to increase the likelihood")
            beta, ll, grad, info = cand, ll_new, grad_new, info_new
            if np.max(np.abs(size * step)) < tol or np.max(np.abs(grad)) / facts.rows < 1e-12:
                return CoxModel(list(covariates), beta, np.linalg.inv(info), ll, it, facts.rows,
                                facts.events, grad)
        raise FitError(f"Cox fit did not converge in {max_iter} steps")
    finally:
        table.unpersist()


def proportionality_test(design: DataFrame, duration: str, event: str, model: CoxModel,
                         weight: str | None = None) -> DataFrame:
    """Score test per covariate that its hazard ratio is the same at all times.

    Each event time adds a vector to the gradient; the vectors sum to zero
    at the optimum, and a trend of theirs over time speaks for a hazard
    ratio that changes.  (covariate, test_statistic, p, neg_log2_p), the
    statistic being chi-square with one degree of freedom.  Raises
    ``FitError`` when all events share one time.
    """
    table = cells(design, duration, event, model.covariates, weight)
    centred = table.select("t", "e", "w", *[F.col(f"x{j}").alias(f"c{j}") for j in range(len(model.coef))])
    times = centred.groupBy("t").agg(F.sum(F.col("w") * F.col("e")).alias("d"))
    total, mean, spread = times.agg(
        F.sum("d"), F.sum(F.col("d") * F.col("t")) / F.sum("d"), F.var_pop(F.when(F.col("d") > 0, F.col("t")))).first()
    if not spread:
        raise FitError("all events share one time")
    drift = [f"sum((t - {mean!r}) * {_gradient_term(j)}) AS a{j}" for j in range(len(model.coef))]
    row = _tie_sums(centred, model.coef).agg(F.expr(f"sum({_FIRST.format('d')} * pow(t - {mean!r}, 2)) AS s"),
                                             *[F.expr(term) for term in drift]).first()
    turned = model.covariance @ np.array(row[1:], float)
    statistics = total * turned ** 2 / (np.diag(model.covariance) * row["s"])
    found = design.sparkSession.createDataFrame(
        [(name, float(value)) for name, value in zip(model.covariates, statistics)], "covariate string, test_statistic double")
    found = found.withColumn("p", chi2_1_upper_tail(F.col("test_statistic")))
    return found.withColumn("neg_log2_p", neg_log2(F.col("p")))


def cumulative_hazard(design: DataFrame, duration: str, event: str, hazard: Column, times: DataFrame,
                      weight: str | None = None) -> DataFrame:
    """(time, hazard): the baseline hazard summed up to each of ``times`` (time).

    At an event time it grows by the events there over the summed partial
    ``hazard`` of the subjects still at risk; it is 0 before the first event.
    """
    w = F.lit(1) if weight is None else F.col(weight)
    sums = (design.groupBy(F.col(duration).cast("double").alias("time"))
            .agg(F.sum(w * F.col(event)).cast("double").alias("d"), F.sum(w * hazard).alias("r")))
    at_risk = running(sums, ["time"], [Running("risk", F.col("r"))], descending=True)
    growth = at_risk.select("time", F.when(F.col("d") > 0, F.col("d") / F.col("risk")).otherwise(0.0).alias("growth"))
    asked = times.select(F.col("time").cast("double")).distinct()
    steps = (growth.unionByName(asked.withColumn("growth", F.lit(0.0))).groupBy("time").agg(F.sum("growth").alias("growth")))
    return running(steps, ["time"], [Running("hazard", F.col("growth"))]).select("time", "hazard")
