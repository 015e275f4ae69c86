"""The two-level running scan gives the same values as one window."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.running import Running, running
from tessera.survival import kaplan_meier as km


@pytest.mark.parametrize("descending", [False, True])
def test_two_level_matches_single_window(spark, descending):
    rng = np.random.default_rng(7)
    rows = [(str(g) if g else None, float(t), int(v), float(f))
            for g, t, v, f in zip(rng.integers(0, 3, 2000), rng.permutation(2000), rng.integers(0, 9, 2000),
                                  rng.uniform(0.9, 1.0, 2000))]
    df = spark.createDataFrame(rows, "g string, t double, v long, f double")
    values = [Running("s", F.col("v")), Running("p", F.col("f"), "product")]
    one = running(df, ["t"], values, ["g"], descending=descending, two_level=False)
    two = running(df, ["t"], values, ["g"], descending=descending, two_level=True, single_task_rows=300)
    a = {(r.g, r.t): (r.s, r.p) for r in one.collect()}
    b = {(r.g, r.t): (r.s, r.p) for r in two.collect()}
    assert a.keys() == b.keys()
    for key, (s, p) in a.items():
        assert b[key][0] == s and b[key][1] == pytest.approx(p, rel=1e-9)


def test_kaplan_meier_two_level(spark):
    rng = np.random.default_rng(3)
    rows = [(float(t), int(e)) for t, e in zip(rng.exponential(50, 3000).round(1), rng.random(3000) < 0.6)]
    df = spark.createDataFrame(rows, "t double, e int")
    one = {r.time: r for r in km.event_table(df, "t", "e", two_level=False).collect()}
    two = {r.time: r for r in km.event_table(df, "t", "e", two_level=True).collect()}
    assert one.keys() == two.keys()
    for t, r in one.items():
        assert two[t].at_risk == r.at_risk
        assert two[t].survival == pytest.approx(r.survival, rel=1e-9, abs=1e-15)
