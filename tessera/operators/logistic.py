"""Logistic regression fitted by Spark aggregations.

Rows are collapsed to their distinct values with a count.  Each Newton step
is one aggregation over that table; only the gradient and the information
matrix reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.stats import py_normal_two_sided_p
from tessera.survival.design import FitError, cached_cells, newton_step, upper_pairs

Z_95 = 1.959964


@dataclass
class LogisticModel:
    terms: list[str]  # the intercept first
    coef: np.ndarray
    covariance: np.ndarray
    log_likelihood: float
    rows: int

    def odds_ratios(self, spark: SparkSession) -> DataFrame:
        """One row per term with its odds ratio and 95% interval."""
        rows = []
        for term, b, se in zip(self.terms, self.coef.tolist(), np.sqrt(np.diag(self.covariance)).tolist()):
            rows.append((term, b, se, math.exp(b), math.exp(b - Z_95 * se), math.exp(b + Z_95 * se), b / se,
                         py_normal_two_sided_p(b / se)))
        return spark.createDataFrame(rows, "term string, coef double, se_coef double, odds_ratio double, "
                                           "lower_95 double, upper_95 double, z double, p double")

    def probability(self) -> Column:
        """The fitted probability of a row that has the model's columns."""
        total = F.lit(float(self.coef[0]))
        for b, term in zip(self.coef[1:].tolist(), self.terms[1:]):
            total = total + F.lit(b) * F.col(term)
        return 1 / (1 + F.exp(-total))


def _step_sums(cells: DataFrame, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and information at ``beta`` in one aggregation."""
    size = len(beta)
    eta = " + ".join(f"({b!r}) * x{i}" for i, b in enumerate(beta.tolist()))
    scored = cells.selectExpr("*", f"{eta} AS eta").selectExpr("*", "1D / (1D + exp(-eta)) AS q")
    pairs = upper_pairs(size)
    row = scored.selectExpr(
        "sum(w * (y * eta - greatest(eta, 0D) - log1p(exp(-abs(eta))))) AS ll",
        *[f"sum(w * (y - q) * x{i})" for i in range(size)],
        *[f"sum(w * q * (1D - q) * x{i} * x{j})" for i, j in pairs]).first()
    info = np.zeros((size, size))
    for (i, j), value in zip(pairs, row[1 + size:]):
        info[i, j] = info[j, i] = value
    return row[0], np.array(row[1:1 + size], float), info


def fit_logistic(rows: DataFrame, outcome: str, covariates: list[str], max_iter: int = 50) -> LogisticModel:
    """Fit P(``outcome`` = 1) on ``covariates`` and an intercept by maximum likelihood.

    Rows must have no NULL in these columns.  Raises ``FitError`` when the
    outcome or a covariate is constant, or no finite optimum exists.
    """
    columns = [F.lit(1.0).alias("x0"), *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(covariates, 1)]]
    cells = cached_cells(rows.groupBy(F.col(outcome).cast("double").alias("y"), *columns)
                         .agg(F.count(F.lit(1)).cast("double").alias("w")))
    try:
        names = ["y", *[f"x{i}" for i in range(1, len(columns))]]
        total, *ranges = cells.agg(F.sum("w"), *[F.min(c) < F.max(c) for c in names]).first()
        constant = [name for name, varies in zip([outcome, *covariates], ranges) if not varies]
        if constant:
            raise FitError(f"constant columns cannot be fitted: {', '.join(constant)}")
        beta = np.zeros(len(columns))
        ll, grad, start = _step_sums(cells, beta)
        info = start
        for _ in range(max_iter):
            step, size = newton_step(info, grad, start), 1.0
            while True:
                found = _step_sums(cells, beta + size * step)
                if found[0] >= ll - 1e-12 * abs(ll):
                    break
                size /= 2
                if size < 1e-8:
                    raise FitError("step halving failed to increase the likelihood")
            beta, (ll, grad, info) = beta + size * step, found
            if np.abs(size * step * np.sqrt(np.diag(info))).max() < 1e-9:
                return LogisticModel(["Intercept", *covariates], beta, np.linalg.inv(info), ll, int(total))
        raise FitError(f"no convergence in {max_iter} steps")
    finally:
        cells.unpersist()
