"""Diabetes risk: the fit against a plain Newton iteration, the report against the risks."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators.logistic import fit_logistic
from tessera.plans import screening
from tessera.plans.health import REPORT_INDICATORS
from tessera.survival.design import FitError


def test_screening_job(spark, tables, tmp_path):
    root, out = f"{tables}/sf0.01", str(tmp_path)
    report = screening.run_screening_job(spark, root, out).toPandas().set_index("cutoff_percent")
    rows = spark.read.parquet(f"{out}/respondents").toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[REPORT_INDICATORS]])
    y, b = rows.diabetic.to_numpy(), np.zeros(6)
    for _ in range(30):
        q = 1 / (1 + np.exp(-x @ b))
        info = (x * (q * (1 - q))[:, None]).T @ x
        b = b + np.linalg.solve(info, x.T @ (y - q))
    odds = spark.read.parquet(f"{out}/diabetes_odds_ratios").toPandas().set_index("term").loc[["Intercept", *REPORT_INDICATORS]]
    assert odds.coef.tolist() == pytest.approx(b.tolist(), rel=1e-7)
    assert odds.se_coef.tolist() == pytest.approx(np.sqrt(np.diag(np.linalg.inv(info))).tolist(), rel=1e-6)
    assert rows.risk.sum() == pytest.approx(y.sum(), rel=1e-9) and (odds.lower_95 < odds.odds_ratio).all()
    for percent, row in report.iterrows():
        flagged = rows.risk.to_numpy() >= percent / 100
        caught = (flagged & (y == 1)).sum()
        assert (row.flagged, row.caught, row.missed) == (flagged.sum(), caught, y.sum() - caught)
        assert row.specificity == pytest.approx((~flagged & (y == 0)).sum() / (y == 0).sum())
    assert spark.read.parquet(f"{out}/incomplete").count() + len(rows) == \
        spark.read.parquet(f"{root}/health_indicators.parquet").count()


def test_fits_without_an_optimum_fail(spark):
    frame = spark.createDataFrame([(float(i % 2), float(i % 2), 1.0, float(i % 5)) for i in range(40)],
                                  "y double, same double, one double, x double")
    for covariates, said in ((["one"], "constant"), (["same"], "without bound"), (["x", "x"], "dependent")):
        with pytest.raises(FitError, match=said):
            fit_logistic(frame, "y", covariates)
