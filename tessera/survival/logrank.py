"""Pairwise log-rank tests between groups of subjects.

For a pair (a, b), the statistic compares group a's events with those
expected under equal hazards, at every event time of the two groups:
``U = sum(d_a - d n_a / n)`` and the hypergeometric variance
``V = sum(d (n_a/n)(1 - n_a/n)(n - d)/(n - 1))``; ``U^2 / V`` is chi-square
with one degree of freedom.

Subjects are reduced to (group, time, subjects, events).  Each such row is
sent to the pairs its group belongs to through an equi-join with a small
membership table (two rows per pair), and a reverse running sum per pair
(``operators.running``) gives the numbers at risk, so a group with no
subject at some time is still counted at risk there.  Pairs are built from the distinct groups inside
Spark; their number is checked before use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.stats import chi2_1_upper_tail, neg_log2
from tessera.operators.running import Running, running
from tessera.survival.design import rows_of


def group_pairs(groups: DataFrame, group: str) -> DataFrame:
    """(group_a, group_b) for every pair of distinct groups with a < b.

    Only the names of the groups are gathered into one array to form them.
    """
    distinct = groups.select(group).distinct()
    arr = distinct.agg(F.sort_array(F.collect_set(group)).alias("_g"))
    pairs = F.expr(
        "flatten(transform(sequence(1, greatest(size(_g) - 1, 1)), i -> "
        "transform(sequence(i + 1, greatest(size(_g), i + 1)), j -> "
        "named_struct('a', element_at(_g, i), 'b', element_at(_g, j)))))")
    return (arr.filter(F.size("_g") >= 2).select(F.explode(pairs).alias("_p"))
            .select(F.col("_p.a").alias("group_a"), F.col("_p.b").alias("group_b"))
            .filter(F.col("group_a") < F.col("group_b")))


def pairwise_logrank(subjects: DataFrame, group: str, duration: str, event: str,
                     weight: str | None = None) -> DataFrame:
    """(group_a, group_b, test_statistic, p, neg_log2_p) for every pair of groups.

    Subjects with a NULL group are left out.  A row counts as many equal
    subjects as its column ``weight`` says.
    """
    kept = subjects.filter(F.col(group).isNotNull())
    happened = F.col(event).cast("long")
    cells = (kept.groupBy(F.col(group).alias("_grp"), F.col(duration).cast("double").alias("time"))
             .agg(rows_of(weight).cast("long").alias("_m"),
                  F.sum(happened if weight is None else happened * F.col(weight)).cast("long").alias("_d")))
    pairs = group_pairs(cells.select(F.col("_grp")), "_grp")
    members = pairs.select("group_a", "group_b", F.explode(F.array("group_a", "group_b")).alias("_grp"))
    in_a = F.col("_grp") == F.col("group_a")
    grid = (cells.join(members, "_grp")
            .groupBy("group_a", "group_b", "time")
            .agg(F.sum(F.when(in_a, F.col("_m")).otherwise(0)).alias("_ma"),
                 F.sum(F.when(~in_a, F.col("_m")).otherwise(0)).alias("_mb"),
                 F.sum(F.when(in_a, F.col("_d")).otherwise(0)).alias("_da"),
                 F.sum(F.when(~in_a, F.col("_d")).otherwise(0)).alias("_db")))
    counts = [Running("_na", F.col("_ma")), Running("_nb", F.col("_mb"))]
    at_risk = (running(grid, ["time"], counts, ["group_a", "group_b"], descending=True)
               .withColumn("n_a", F.col("_na").cast("double"))
               .withColumn("n", (F.col("_na") + F.col("_nb")).cast("double"))
               .withColumn("d", (F.col("_da") + F.col("_db")).cast("double"))
               .filter(F.col("d") > 0))
    frac = F.col("n_a") / F.col("n")
    u = F.col("_da") - F.col("d") * frac
    v = F.when(F.col("n") > 1, F.col("d") * frac * (1 - frac) * (F.col("n") - F.col("d")) / (F.col("n") - 1)) \
        .otherwise(F.lit(0.0))
    sums = at_risk.groupBy("group_a", "group_b").agg(F.sum(u).alias("_u"), F.sum(v).alias("_v"))
    # NULL when the pair carries no information (V = 0).
    stat = F.try_divide(F.col("_u") * F.col("_u"), F.col("_v"))
    out = sums.withColumn("test_statistic", stat).withColumn("p", chi2_1_upper_tail(F.col("test_statistic")))
    return out.select("group_a", "group_b", "test_statistic", "p", neg_log2(F.col("p")).alias("neg_log2_p"))
