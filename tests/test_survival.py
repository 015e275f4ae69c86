"""Survival estimators against published values and brute-force NumPy versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import churn
from tessera.survival import aft, concordance, cox, kaplan_meier as km, logrank
from tessera.survival.design import FitError

# Remission times of the 42-patient leukaemia trial (Freireich et al., 1963);
# "+" marks a censored time.
TREATED = "6 6 6 7 10 13 16 22 23 6+ 9+ 10+ 11+ 17+ 19+ 20+ 25+ 32+ 32+ 34+ 35+".split()
CONTROL = "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23".split()


@pytest.fixture(scope="module")
def leukaemia(spark):
    rows = [(float(v.rstrip("+")), 0 if v.endswith("+") else 1, 0) for v in TREATED]
    rows += [(float(v), 1, 1) for v in CONTROL]
    return spark.createDataFrame(rows, "time double, event int, control int")


def test_kaplan_meier_curve_and_band(leukaemia):
    table = km.with_band(km.event_table(leukaemia.filter("control = 0"), "time", "event"))
    got = {r.time: r for r in table.collect()}
    expected = {6: 0.857143, 7: 0.806723, 10: 0.752941, 13: 0.690196, 16: 0.627451, 22: 0.537815, 23: 0.448179}
    for t, s in expected.items():
        assert got[float(t)].survival == pytest.approx(s, abs=1e-6)
    assert (got[6.0].lower_95, got[6.0].upper_95) == pytest.approx((0.619718, 0.951552), abs=1e-6)
    assert (got[23.0].lower_95, got[23.0].upper_95) == pytest.approx((0.188052, 0.680143), abs=1e-6)
    assert got[0.0].survival == 1.0 and got[0.0].at_risk == 21


def test_control_curve_reaches_zero_and_medians(leukaemia):
    table = km.event_table(leukaemia, "time", "event", ["control"])
    last = table.filter("control = 1").orderBy(F.col("time").desc()).first()
    assert last.survival == 0.0
    medians = {r.control: r.median_survival_time for r in km.medians(table, ["control"]).collect()}
    assert medians == {0: 23.0, 1: 8.0}


def test_logrank_statistic(leukaemia):
    row = logrank.pairwise_logrank(leukaemia, "control", "time", "event").first()
    assert row.test_statistic == pytest.approx(16.792941, abs=1e-6)
    assert row.p == pytest.approx(4.168809e-05, rel=1e-6)
    assert row.neg_log2_p == pytest.approx(-math.log2(row.p))


def test_cox_efron(leukaemia):
    model = cox.fit_cox(leukaemia, "time", "event", ["control"])
    assert model.coef[0] == pytest.approx(1.572125, abs=1e-6)
    assert model.se[0] == pytest.approx(0.412397, abs=1e-6)
    assert model.log_likelihood == pytest.approx(-85.008425, abs=1e-6)


def test_concordance(leukaemia):
    risk = F.col("control") * F.lit(1.572125)
    row = concordance.concordance(leukaemia, "time", "event", risk).first()
    assert (row.concordant, row.tied_risk, row.comparable) == (335, 314, 713)
    assert row.concordance == pytest.approx(0.690042, abs=1e-6)


def test_loglogistic_aft(leukaemia):
    model = aft.fit_loglogistic_aft(leukaemia, "time", "event", ["control"])
    assert list(model.a) + [model.log_k] == pytest.approx([-1.265463, 3.158154, 0.604123], abs=1e-6)
    assert list(np.sqrt(np.diag(model.covariance))) == pytest.approx([0.325661, 0.248363, 0.150122], abs=1e-6)
    assert model.log_likelihood == pytest.approx(-107.661417, abs=1e-6)
    ll = aft.log_likelihood_at(leukaemia, "time", "event", ["control"], model).first()[0]
    assert ll == pytest.approx(model.log_likelihood, abs=1e-9)


# --- brute force on random data with many ties --------------------------------------------

def _random_sample(seed: int, n: int = 300):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 2, size=(n, 2)).astype(float)
    t = np.ceil(rng.exponential(10 * np.exp(-0.5 * x[:, 0] + 0.3 * x[:, 1]))).clip(1, 30)
    e = (rng.random(n) < 0.7).astype(int)
    g = rng.choice(["a", "b", "c"], size=n)
    return t, e, x, g


def _efron_loglik(beta, t, e, x):
    ll = 0.0
    eta = x @ beta
    for time in np.unique(t[e == 1]):
        dead = (t == time) & (e == 1)
        risk = t >= time
        d = dead.sum()
        r_sum = np.exp(eta[risk]).sum()
        e_sum = np.exp(eta[dead]).sum()
        ll += eta[dead].sum() - sum(math.log(r_sum - (l / d) * e_sum) for l in range(d))
    return ll


def test_cox_matches_brute_force(spark):
    t, e, x, _ = _random_sample(1)
    df = spark.createDataFrame([(float(a), int(b), float(c), float(d)) for a, b, (c, d) in zip(t, e, x)],
                               "t double, e int, x0 double, x1 double")
    model = cox.fit_cox(df, "t", "e", ["x0", "x1"])
    assert model.log_likelihood == pytest.approx(_efron_loglik(model.coef, t, e, x), abs=1e-8)
    step = 1e-4
    for j in range(2):
        for sign in (-1, 1):
            moved = model.coef.copy()
            moved[j] += sign * step
            assert _efron_loglik(moved, t, e, x) <= model.log_likelihood + 1e-10


def test_concordance_matches_brute_force(spark):
    t, e, x, _ = _random_sample(2)
    risk = x @ np.array([0.7, -0.2])
    df = spark.createDataFrame([(float(a), int(b), float(r)) for a, b, r in zip(t, e, risk)],
                               "t double, e int, r double")
    row = concordance.concordance(df, "t", "e", F.col("r")).first()
    conc = tied = comp = 0
    for i in range(len(t)):
        if e[i] != 1:
            continue
        for j in range(len(t)):
            if t[j] > t[i] or (t[j] == t[i] and e[j] == 0):
                comp += 1
                conc += risk[i] > risk[j]
                tied += risk[i] == risk[j]
    assert (row.concordant, row.tied_risk, row.comparable) == (conc, tied, comp)


def test_logrank_matches_brute_force(spark):
    t, e, _, g = _random_sample(3)
    df = spark.createDataFrame([(float(a), int(b), str(c)) for a, b, c in zip(t, e, g)],
                               "t double, e int, g string")
    got = {(r.group_a, r.group_b): r.test_statistic for r in
           logrank.pairwise_logrank(df, "g", "t", "e").collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    for (a, b), stat in got.items():
        keep = (g == a) | (g == b)
        tt, ee, in_a = t[keep], e[keep], g[keep] == a
        u = v = 0.0
        for time in np.unique(tt[ee == 1]):
            n = (tt >= time).sum()
            na = ((tt >= time) & in_a).sum()
            d = ((tt == time) & (ee == 1)).sum()
            da = ((tt == time) & (ee == 1) & in_a).sum()
            u += da - d * na / n
            if n > 1:
                v += d * (na / n) * (1 - na / n) * (n - d) / (n - 1)
        assert stat == pytest.approx(u * u / v, rel=1e-10)


# --- refusals ----------------------------------------------------------------------------

def test_fits_refuse_bad_frames(spark):
    no_events = spark.createDataFrame([(1.0, 0, 0.0), (2.0, 0, 1.0)], "t double, e int, x double")
    with pytest.raises(FitError):
        cox.fit_cox(no_events, "t", "e", ["x"])
    constant = spark.createDataFrame([(1.0, 1, 1.0), (2.0, 0, 1.0)], "t double, e int, x double")
    with pytest.raises(FitError):
        cox.fit_cox(constant, "t", "e", ["x"])
    with pytest.raises(FitError):
        aft.fit_loglogistic_aft(constant, "t", "e", ["x"])
    zero = spark.createDataFrame([(0.0, 1, 1.0), (2.0, 0, 0.0), (3.0, 1, 1.0)], "t double, e int, x double")
    with pytest.raises(FitError):
        aft.fit_loglogistic_aft(zero, "t", "e", ["x"])
    from_zero = spark.createDataFrame([(0.0, 1, 1.0), (1.0, 1, 0.0), (2.0, 0, 1.0), (3.0, 0, 0.0)],
                                      "t double, e int, x double")
    cox.fit_cox(from_zero, "t", "e", ["x"])


@pytest.mark.parametrize("fit", [cox.fit_cox, aft.fit_loglogistic_aft])
def test_fits_refuse_frames_without_an_optimum(spark, fit):
    # Made-up subjects: those with y = 1 never have the event; z repeats x.
    rows = [(float(i % 17 + 1), int(i % 3 > 0 and i % 4 > 0), float(i % 2), float(i % 4 == 0), float(i % 2))
            for i in range(120)]
    frame = spark.createDataFrame(rows, "t double, e int, x double, y double, z double")
    with pytest.raises(FitError, match="without bound"):
        fit(frame, "t", "e", ["x", "y"])
    with pytest.raises(FitError, match="dependent"):
        fit(frame, "t", "e", ["x", "z"])


def test_churn_fits_converge(spark, tables):
    with churn.survival_cells(churn.raw_customers(spark, f"{tables}/sf0.01")) as cells:
        model = churn.cox_model(cells)
    assert np.max(np.abs(model.gradient)) / model.rows < 1e-6
    ratios = churn.cox_hazard_ratios(spark, f"{tables}/sf0.01").collect()
    assert [r.position for r in sorted(ratios, key=lambda r: r.position)] == [1, 2, 3, 4]
    assert all(0 < r.lower_95 < r.hazard_ratio < r.upper_95 for r in ratios)
    summary = churn.aft_fit(spark, f"{tables}/sf0.01").collect()
    assert [(r.param, r.covariate) for r in summary][-2:] == [("alpha_", "Intercept"), ("beta_", "Intercept")]
    assert len(summary) == 11


def test_risk_scores_and_medians_follow_the_models(spark, tables):
    root = f"{tables}/sf0.01"
    scores = churn.churn_risk_scores(spark, root)
    assert scores.count() == scores.select("customerID").distinct().count()
    by_hazard = scores.groupBy("partial_hazard").agg(F.countDistinct("rank").alias("ranks")).collect()
    assert all(r.ranks == 1 for r in by_hazard)
    ranks = sorted({r["rank"] for r in scores.select("rank").distinct().collect()})
    assert ranks == list(range(1, len(ranks) + 1))
    med = churn.aft_predicted_median(spark, root)
    assert med.filter(F.col("predicted_median") <= 0).count() == 0


def test_degenerate_inputs_give_null_not_errors(spark):
    # One event with no one left at risk after it: nothing is comparable.
    df = spark.createDataFrame([(5.0, 1, "a"), (1.0, 0, "b")], "t double, e int, g string")
    row = concordance.concordance(df, "t", "e", F.lit(1.0)).first()
    assert row.comparable == 0 and row.concordance is None
    # Groups that never share a risk set with an event give V = 0.
    lr = logrank.pairwise_logrank(df, "g", "t", "e").first()
    assert lr.test_statistic is None or lr.test_statistic >= 0


def test_concordance_with_continuous_risks(spark):
    rng = np.random.default_rng(11)
    n = 400
    t = np.ceil(rng.exponential(20, n))
    e = (rng.random(n) < 0.6).astype(int)
    risk = rng.normal(size=n).round(2)
    df = spark.createDataFrame([(float(a), int(b), float(r)) for a, b, r in zip(t, e, risk)],
                               "t double, e int, r double")
    row = concordance.concordance(df, "t", "e", F.col("r")).first()
    conc = tied = comp = 0
    for i in range(n):
        if e[i] != 1:
            continue
        partners = (t > t[i]) | ((t == t[i]) & (e == 0))
        comp += partners.sum()
        conc += (partners & (risk < risk[i])).sum()
        tied += (partners & (risk == risk[i])).sum()
    assert (row.concordant, row.tied_risk, row.comparable) == (conc, tied, comp)


def test_logrank_by_payment_method_covers_every_pair(spark, tables):
    root = f"{tables}/sf0.01"
    methods = sorted(r[0] for r in churn.churn_cohort(spark, root).select("PaymentMethod")
                     .where(F.col("PaymentMethod").isNotNull()).distinct().collect())
    rows = churn.logrank_by_payment_method(spark, root).collect()
    assert sorted((r.group_a, r.group_b) for r in rows) == [
        (a, b) for i, a in enumerate(methods) for b in methods[i + 1:]]
    assert all(r.test_statistic >= 0 and 0 <= r.p <= 1 for r in rows)


def test_weighted_rows_count_as_equal_subjects(spark):
    rng = np.random.default_rng(12)
    rows = [(float(rng.integers(1, 12)), int(rng.random() < 0.6), str(rng.integers(0, 2)), float(rng.integers(0, 2)),
             int(rng.integers(1, 5))) for _ in range(150)]
    grouped = spark.createDataFrame(rows, "t double, e int, g string, x double, n long")
    single = grouped.selectExpr("t", "e", "g", "x", "explode(sequence(1L, n)) AS copy")
    for fit in (cox.fit_cox, aft.fit_loglogistic_aft):
        plain, weighted = fit(single, "t", "e", ["x"]), fit(grouped, "t", "e", ["x"], weight="n")
        assert weighted.rows == plain.rows and weighted.log_likelihood == pytest.approx(plain.log_likelihood, rel=1e-12)
    ll = aft.log_likelihood_at(single, "t", "e", ["x"], weighted).first()[0]
    assert ll == pytest.approx(weighted.log_likelihood, rel=1e-9)
    for one, many in ((concordance.concordance(single, "t", "e", F.col("x")),
                       concordance.concordance(grouped, "t", "e", F.col("x"), weight="n")),
                      (km.event_table(single, "t", "e", ["g"]), km.event_table(grouped, "t", "e", ["g"], weight="n")),
                      (logrank.pairwise_logrank(single, "g", "t", "e"),
                       logrank.pairwise_logrank(grouped, "g", "t", "e", weight="n"))):
        assert sorted(map(repr, one.collect())) == sorted(map(repr, many.collect()))
