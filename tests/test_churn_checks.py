"""Checks of the churn models against plain NumPy versions."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.plans import churn, churn_checks
from tessera.survival.cox import fit_cox, proportionality_test
from tessera.survival.design import FitError


@pytest.fixture(scope="module")
def root(tables):
    return f"{tables}/sf0.01"


@pytest.fixture(scope="module")
def cohort(spark, root):
    frame = churn.churn_cohort(spark, root)
    names = [churn.indicator(src, level).alias(name) for name, src, level in churn.COX_COVARIATES]
    return frame.select("customerID", "tenure", "churn", "MonthlyCharges", *names).toPandas()


def _index(t, e, risk):
    """Comparable pairs and concordance, pair by pair."""
    later = (t[None, :] > t[:, None]) | ((t[None, :] == t[:, None]) & (e[None, :] == 0))
    pairs = later & (e[:, None] == 1)
    good = (risk[:, None] > risk[None, :] + 1e-12) & pairs
    tied = (np.abs(risk[:, None] - risk[None, :]) <= 1e-12) & pairs
    return pairs.sum(), (good.sum() + 0.5 * tied.sum()) / pairs.sum()


def test_cross_validation_scores_unseen_customers(spark, root, cohort):
    found = {r.fold: r for r in churn_checks.cox_cross_validation(spark, root).collect()}
    fold = {c: i % 5 for i, c in enumerate(sorted(set(cohort.customerID)))}
    part = cohort.customerID.map(fold).to_numpy()
    x = cohort[churn_checks.COX_NAMES].to_numpy()
    assert sorted(found) == list(range(5)) and sum(r.test_rows for r in found.values()) == len(cohort)
    for k in (0, 3):
        rest = spark.createDataFrame(cohort[part != k][["tenure", "churn", *churn_checks.COX_NAMES]])
        model = fit_cox(rest, "tenure", "churn", churn_checks.COX_NAMES)
        own = part == k
        comparable, index = _index(cohort.tenure.to_numpy()[own], cohort.churn.to_numpy()[own], x[own] @ model.coef)
        row = found[k]
        assert (row.train_rows, row.test_rows, row.test_events) == ((~own).sum(), own.sum(), cohort.churn[own].sum())
        assert row.comparable == comparable and row.concordance == pytest.approx(index, rel=1e-9)


def test_proportionality_matches_score_residuals(spark):
    rng = np.random.default_rng(8)
    n = 400
    x = rng.integers(0, 2, (n, 2)).astype(float)
    t = np.ceil(rng.exponential(np.where(x[:, 0] == 1, 6, 10)))
    e = (rng.random(n) < 0.7).astype(int)
    frame = spark.createDataFrame([(float(a), int(b), float(c), float(d)) for a, b, (c, d) in zip(t, e, x)],
                                  "t double, e int, x0 double, x1 double")
    model = fit_cox(frame, "t", "e", ["x0", "x1"])
    weight = np.exp(x @ model.coef)
    times = np.unique(t[e == 1])
    deaths = np.array([((t == s) & (e == 1)).sum() for s in times])
    u = []
    for s, d in zip(times, deaths):
        risk, tied = t >= s, (t == s) & (e == 1)
        total = x[tied].sum(axis=0)
        for k in range(d):  # Efron: the k-th of d tied events
            share = weight * risk - k / d * weight * tied
            total = total - share @ x / share.sum()
        u.append(total)
    u, centred = np.array(u), times - (times * deaths).sum() / deaths.sum()
    assert np.abs(u.sum(axis=0)).max() < 1e-6
    a = centred @ u
    expected = deaths.sum() * (model.covariance @ a) ** 2 / (np.diag(model.covariance) * (deaths * centred ** 2).sum())
    found = proportionality_test(frame, "t", "e", model).collect()
    assert [r.covariate for r in found] == ["x0", "x1"]
    assert [r.test_statistic for r in found] == pytest.approx(expected.tolist(), rel=1e-6)
    with pytest.raises(FitError, match="one time"):
        proportionality_test(frame.where("t = 3 or e = 0"), "t", "e", model)


def test_calibration_of_every_group(spark, root):
    found = churn_checks.aft_calibration(spark, root).toPandas()
    assert len(found) == 9 * 2 * 5 and found.groupby(["covariate", "month"]).subjects.sum().nunique() == 1
    design = churn.design_aft(spark, root).toPandas()
    with churn.survival_cells(churn.raw_customers(spark, root)) as cells:
        model = churn.aft_model(cells)
    median = np.exp(design[churn_checks.AFT_NAMES].to_numpy() @ model.a[:-1] + model.a[-1])
    for (name, value, month), row in found.set_index(["covariate", "value", "month"]).iterrows():
        own = (design[name] == value).to_numpy()
        t, e = design.tenure.to_numpy()[own], design.churn.to_numpy()[own]
        assert row.predicted == pytest.approx((1 / (1 + (month / median[own]) ** np.exp(model.log_k))).mean(), rel=1e-9)
        if month > t.max():
            assert np.isnan(row.observed)
        else:
            curve = np.prod([1 - ((t == s) & (e == 1)).sum() / (t >= s).sum() for s in np.unique(t) if s <= month])
            assert row.observed == pytest.approx(curve, rel=1e-9)


def test_revenue_at_risk_follows_the_baseline(spark, root, cohort, tmp_path):
    found = churn_checks.run_retention_job(spark, root, str(tmp_path)).toPandas().set_index("customerID")
    hazard = churn.churn_risk_scores(spark, root).toPandas().set_index("customerID").partial_hazard
    active = cohort[cohort.churn == 0].drop_duplicates("customerID").set_index("customerID")
    assert sorted(found.index) == sorted(active.index)
    h, t, e = cohort.customerID.map(hazard).to_numpy(), cohort.tenure.to_numpy(), cohort.churn.to_numpy()
    growth = {s: ((t == s) & (e == 1)).sum() / h[t >= s].sum() for s in np.unique(t)}

    def total(until):
        return sum(g for s, g in growth.items() if s <= until)

    for customer, row in list(found.iterrows())[::7]:
        charges = active.MonthlyCharges[customer]
        if row.tenure + 12 > t.max():
            assert np.isnan(row.retention_12) and np.isnan(row.expected_revenue) and np.isnan(row.revenue_at_risk)
            continue
        stays = [np.exp(-hazard[customer] * (total(row.tenure + m) - total(row.tenure))) for m in range(1, 13)]
        assert row.retention_12 == pytest.approx(stays[-1], rel=1e-9)
        if not np.isnan(charges):
            assert row.expected_revenue == pytest.approx(charges * sum(stays), rel=1e-9)
            assert row.revenue_at_risk == pytest.approx(12 * charges - charges * sum(stays), rel=1e-6, abs=1e-9)
