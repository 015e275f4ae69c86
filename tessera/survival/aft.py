"""Log-logistic accelerated-failure-time regression.

Model: ``S(t) = 1 / (1 + (t / alpha)^k)`` with ``ln alpha = x a`` (``x``
including an intercept) and one shape ``k``.  With ``z = k (ln t - x a)``
and event flag ``e``, a subject adds
``e (ln k - ln t + z) - (1 + e) ln(1 + exp z)`` to the log-likelihood.

Newton's method runs in the parameters ``theta = (g, k)`` with ``g = k a``,
where ``z = k ln t - g x`` is linear and the log-likelihood is concave, so
steps are well defined from any start.  Each step is one Spark aggregation
over the cell table; only the gradient and the information matrix reach
the driver.  The reported parameters are ``a = g / k`` and ``ln k``, with
standard errors from the inverse observed information carried over by the
delta method (exact at the optimum, where the gradient vanishes).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.stats import py_neg_log2, py_normal_two_sided_p
from tessera.survival.design import FitError, cached_cells, cells, frame_facts, newton_step, upper_pairs

Z_95 = 1.959964


@dataclass
class AftModel:
    covariates: list[str]
    a: np.ndarray          # coefficients of ln(alpha): covariates, then intercept
    log_k: float
    covariance: np.ndarray  # of (a..., ln k)
    log_likelihood: float
    iterations: int
    rows: int
    events: int

    @property
    def params(self) -> list[tuple[str, str, float]]:
        names = [("alpha_", c) for c in self.covariates] + [("alpha_", "Intercept"), ("beta_", "Intercept")]
        values = list(self.a) + [self.log_k]
        return [(p, c, float(v)) for (p, c), v in zip(names, values)]

    def summary_rows(self) -> list[tuple]:
        se = np.sqrt(np.diag(self.covariance))
        out = []
        for (param, cov, b), s in zip(self.params, se):
            z = b / s
            p = py_normal_two_sided_p(z)
            lo, hi = b - Z_95 * s, b + Z_95 * s
            row = (b, math.exp(b), s, lo, hi, math.exp(lo), math.exp(hi), 0.0, z, p, py_neg_log2(p))
            out.append((param, cov, *[float(x) for x in row]))
        return out

    def summary(self, spark: SparkSession) -> DataFrame:
        schema = ("param string, covariate string, coef double, exp_coef double, se_coef double, "
                  "coef_lower_95 double, coef_upper_95 double, exp_coef_lower_95 double, "
                  "exp_coef_upper_95 double, cmp_to double, z double, p double, neg_log2_p double")
        return spark.createDataFrame(self.summary_rows(), schema)

    def median_expr(self, covariate_cols: list[Column]) -> Column:
        """Predicted median (= alpha) for subjects with these covariate values."""
        lin = F.lit(float(self.a[-1]))
        for coef, c in zip(self.a[:-1], covariate_cols):
            lin = lin + F.lit(float(coef)) * c.cast("double")
        return F.exp(lin)


def _softplus(z: Column) -> Column:
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def _prepare(table: DataFrame, p: int) -> DataFrame:
    """Cells with ``v = (-x..., -1, ln t)`` as columns ``v<i>``, cached."""
    v = [(-F.col(f"x{j}")).alias(f"v{j}") for j in range(p)]
    v += [F.lit(-1.0).alias(f"v{p}"), F.log("t").alias(f"v{p + 1}")]
    return cached_cells(table.select("e", "w", *v))


def _step_sums(table: DataFrame, theta: np.ndarray, p: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and information in (g, k) at ``theta``.

    ``z = theta . v`` and ``s = sigmoid(z)`` are computed once per cell; the
    sums are SQL text, one call into the JVM each.
    """
    q = p + 2
    k = float(theta[-1])
    z = " + ".join(f"({float(theta[i])!r}) * v{i}" for i in range(q))
    scored = table.selectExpr("e", "w", *[f"v{i}" for i in range(q)], f"{z} AS z")
    scored = scored.selectExpr("*", "1D / (1D + exp(-z)) AS s",
                               "greatest(z, 0D) + log1p(exp(-abs(z))) AS sp")
    scored = scored.selectExpr("*", "w * (e - (1D + e) * s) AS resid", "w * (1D + e) * s * (1D - s) AS curv")
    pairs = upper_pairs(q)
    aggs = [f"sum(w * (e * ({math.log(k)!r} - v{q - 1} + z) - (1D + e) * sp)) AS ll", "sum(w * e) AS D"]
    aggs += [f"sum(resid * v{i}) AS g{i}" for i in range(q)]
    aggs += [f"sum(curv * v{i} * v{j}) AS h{i}_{j}" for i, j in pairs]
    row = scored.agg(*[F.expr(a) for a in aggs]).first()
    d = float(row["D"])
    grad = np.array([row[f"g{i}"] for i in range(q)], dtype=float)
    grad[-1] += d / k
    info = np.zeros((q, q))
    for i, j in pairs:
        info[i, j] = info[j, i] = row[f"h{i}_{j}"]
    info[-1, -1] += d / (k * k)
    return float(row["ll"]), grad, info


def fit_loglogistic_aft(design: DataFrame, duration: str, event: str, covariates: list[str],
                        max_iter: int = 100, tol: float = 1e-10, weight: str | None = None) -> AftModel:
    """Fit the log-logistic AFT model by maximum likelihood.

    A row counts as many equal subjects as its column ``weight`` says.
    Raises ``FitError`` on a non-positive duration, no events, a constant
    covariate or no convergence.
    """
    p = len(covariates)
    collapsed = cached_cells(cells(design, duration, event, covariates, weight))
    try:
        facts = frame_facts(collapsed, covariates)
        if not facts.min_duration > 0:
            raise FitError("log-logistic AFT needs positive durations; found one <= 0")
        table = _prepare(collapsed, p)
    finally:
        collapsed.unpersist()
    try:
        mean_log_t = table.agg(F.sum(F.col("w") * F.col(f"v{p + 1}")) / F.sum("w")).first()[0]
        theta = np.zeros(p + 2)
        theta[p] = mean_log_t
        theta[p + 1] = 1.0
        ll, grad, info = _step_sums(table, theta, p)
        start = info
        for it in range(1, max_iter + 1):
            step = newton_step(info, grad, start)
            size = 1.0
            while True:
                cand = theta + size * step
                if cand[-1] > 0:
                    ll_new, grad_new, info_new = _step_sums(table, cand, p)
                    if np.isfinite(ll_new) and ll_new >= ll - 1e-12 * abs(ll):
                        break
                size /= 2.0
                if size < 1e-10:
                    raise FitError("AFT fit: step halving failed to increase the likelihood")
            theta, ll, grad, info = cand, ll_new, grad_new, info_new
            if np.max(np.abs(size * step)) < tol or np.max(np.abs(grad)) / facts.rows < 1e-12:
                k = theta[-1]
                g = theta[:-1]
                cov_theta = np.linalg.inv(info)
                jac = np.zeros((p + 2, p + 2))
                for j in range(p + 1):
                    jac[j, j] = 1.0 / k
                    jac[j, -1] = -g[j] / (k * k)
                jac[-1, -1] = 1.0 / k
                cov = jac @ cov_theta @ jac.T
                return AftModel(list(covariates), g / k, math.log(k), cov, ll, it, facts.rows, facts.events)
        raise FitError(f"AFT fit did not converge in {max_iter} steps")
    finally:
        table.unpersist()


def log_likelihood_at(design: DataFrame, duration: str, event: str, covariates: list[str],
                      model: AftModel) -> DataFrame:
    """One-row table: the log-likelihood of ``design`` under ``model``."""
    k = math.exp(model.log_k)
    t = F.col(duration).cast("double")
    e = F.col(event).cast("double")
    lin = F.lit(float(model.a[-1]))
    for coef, c in zip(model.a[:-1], covariates):
        lin = lin + F.lit(float(coef)) * F.col(c).cast("double")
    z = F.lit(k) * (F.log(t) - lin)
    term = e * (F.lit(model.log_k) - F.log(t) + z) - (F.lit(1.0) + e) * _softplus(z)
    return design.agg(F.sum(term).alias("log_likelihood"))
