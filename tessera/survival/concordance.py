"""Harrell's concordance index without pairing rows.

An ordered pair (i, j) is comparable when i has the event and j lasts
longer, or as long but censored; it is concordant when i's risk is higher
and tied when the risks are equal.  In the order (time, flag) with flag 0
for events and 1 for censoring, the partners of an event at time ``t`` are
exactly the points strictly after (t, 0).

Risks are replaced by their dense rank ``r`` (0-based).  Rank ``r_j`` is
below ``r_i`` exactly when, at the highest bit where the two differ, ``r_i``
has a 1 and ``r_j`` a 0.  So for every bit level ``b``, points are grouped by
their bits above ``b``; within a group a reverse running count of points
whose bit ``b`` is 0 gives, for each event whose bit ``b`` is 1, the partners
of lower rank that first differ at ``b``.  Two more levels count partners of
equal rank (grouped by the whole rank) and all partners (one group).  Every
level is the same running sum (``operators.running``), so the whole index is
one aggregation over ``levels x distinct (time, flag, risk)`` rows, exact for
any number of distinct risks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.running import Running, running
from tessera.operators.sequence import number_in_order
from tessera.survival.design import rows_of


def concordance(subjects: DataFrame, duration: str, event: str, risk: Column,
                weight: str | None = None) -> DataFrame:
    """One row: concordant, tied_risk, comparable and the concordance index.

    A row counts as many equal subjects as its column ``weight`` says.
    """
    points = (subjects.groupBy(F.col(duration).cast("double").alias("t"),
                               F.col(event).cast("double").alias("e"), risk.alias("risk"))
              .agg(rows_of(weight).cast("long").alias("m")))
    classes = points.select("risk").distinct()
    ranked = number_in_order(classes, [F.col("risk").asc()], "_k")
    n_classes = ranked.count()
    bits = max(1, math.ceil(math.log2(max(n_classes, 2))))
    grid = (points.join(ranked, "risk")
            .select("t", "m", (F.col("_k") - 1).cast("long").alias("rank"),
                    F.when(F.col("e") > 0, 0).otherwise(1).alias("flag")))

    level = F.col("level")
    below = level < bits
    bit = F.expr("shiftright(rank, CAST(level AS INT)) & 1")
    is_event = F.col("flag") == 0
    prefix = (F.when(below, F.expr("shiftright(rank, CAST(level + 1 AS INT))"))
              .when(level == bits, F.col("rank")).otherwise(F.lit(0).cast("long")))
    partner = F.when(below, F.when(bit == 0, F.col("m")).otherwise(0)).otherwise(F.col("m"))
    chooser = F.when(is_event & (~below | (bit == 1)), F.col("m")).otherwise(0)
    levels = (grid.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(bits + 1))))
              .groupBy("level", prefix.alias("prefix"), "t", "flag")
              .agg(F.sum(partner).alias("z"), F.sum(chooser).alias("o")))
    later = running(levels, ["t", "flag"], [Running("_after", F.col("z"))], ["level", "prefix"], descending=True)
    pairs = F.col("o") * (F.col("_after") - F.col("z"))
    sums = later.agg(
        F.coalesce(F.sum(F.when(F.col("level") < bits, pairs)), F.lit(0)).cast("long").alias("concordant"),
        F.coalesce(F.sum(F.when(F.col("level") == bits, pairs)), F.lit(0)).cast("long").alias("tied_risk"),
        F.coalesce(F.sum(F.when(F.col("level") == bits + 1, pairs)), F.lit(0)).cast("long").alias("comparable"))
    # NULL when no pair is comparable.
    return sums.withColumn(
        "concordance", F.try_divide(F.col("concordant") + F.lit(0.5) * F.col("tied_risk"), F.col("comparable")))
