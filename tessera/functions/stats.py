"""Tail probabilities used by the test statistics.

Spark SQL has no ``erfc``; the complementary error function of Apache
Commons Math, which ships with Spark, is called through ``reflect``.  The
driver-side helpers use Python's own ``math.erfc`` for the handful of
numbers a model summary holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def erfc(x: Column) -> Column:
    """Complementary error function of a double column; NULL stays NULL."""
    value = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"),
                            F.lit("erfc"), x.cast("double")).cast("double")
    return F.when(x.isNotNull(), value)


def chi2_1_upper_tail(stat: Column) -> Column:
    """P(X > stat) for a chi-square variable with one degree of freedom."""
    return erfc(F.sqrt(stat / F.lit(2.0)))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided standard-normal p-value of ``z``."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))


def neg_log2(p: Column) -> Column:
    """-log2(p), the evidence against the null in bits; infinite when p is 0."""
    return F.when(p == 0, F.lit(math.inf)).otherwise(-F.log2(p))


def py_normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def py_neg_log2(p: float) -> float:
    return -math.log2(p) if p > 0 else math.inf
