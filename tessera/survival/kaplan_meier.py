"""Kaplan-Meier survival curves, their confidence band, medians and horizons.

Subjects are first reduced to one row per (group, distinct time) with the
number of subjects and events there; everything else runs on that table.
The number at risk is a reverse running sum of subjects over time and the
survival a running product of ``1 - d/n`` (``product`` as a window
aggregate, which reaches exactly 0 when every subject at risk has the
event).  Both windows are partitioned by group and see one row per distinct
time, not one per subject; past a million distinct times they become a
two-level scan (``operators.running``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.running import SINGLE_TASK_ROWS, Running, running
from tessera.survival.design import rows_of

# Two-sided 95% normal quantile used for the band.
Z_95 = 1.959964
# Slack allowed above 0.5 when looking for the median.
MEDIAN_SLACK = 1e-12


def event_table(subjects: DataFrame, duration: str, event: str, groups: list[str] | None = None,
                two_level: bool | None = None, weight: str | None = None) -> DataFrame:
    """(groups..., time, at_risk, events, censored, survival) per distinct time.

    ``event`` is 1 for an event and 0 for censoring; a row counts as many
    equal subjects as its column ``weight`` says.  Time 0 is added to a
    group that has no subject at time 0, with no events and survival 1.
    Running values use ``operators.running`` (one window when the table of
    distinct times is small, a two-level scan otherwise).
    """
    groups = groups or []
    happened = F.col(event).cast("long")
    counts = (subjects.groupBy(*groups, F.col(duration).cast("double").alias("time"))
              .agg(rows_of(weight).cast("long").alias("_m"),
                   F.sum(happened if weight is None else happened * F.col(weight)).cast("long").alias("events")))
    starts = (counts.groupBy(*groups).agg(F.max(F.col("time") == 0.0).alias("_has0"))
              .filter(~F.col("_has0"))
              .select(*groups, F.lit(0.0).alias("time"), F.lit(0).cast("long").alias("_m"),
                      F.lit(0).cast("long").alias("events")))
    table = counts.unionByName(starts)
    if two_level is None:
        two_level = table.count() > SINGLE_TASK_ROWS
    table = running(table, ["time"], [Running("at_risk", F.col("_m"))], groups, descending=True,
                    two_level=two_level).withColumn("at_risk", F.col("at_risk").cast("long"))
    factor = F.when(F.col("events") == 0, F.lit(1.0)).otherwise(
        F.lit(1.0) - F.col("events") / F.col("at_risk"))
    greenwood = F.when(F.col("at_risk") > F.col("events"),
                       F.col("events") / (F.col("at_risk") * (F.col("at_risk") - F.col("events"))))
    table = running(table, ["time"], [Running("survival", factor, "product"), Running("_g", greenwood)],
                    groups, two_level=two_level)
    return (table.withColumn("censored", (F.col("_m") - F.col("events")).cast("long"))
            .select(*groups, "time", "at_risk", "events", "censored", "survival", "_g"))


def with_band(table: DataFrame, z: float = Z_95) -> DataFrame:
    """Add the exponential Greenwood band ``lower_95`` / ``upper_95``.

    Where survival is 0 or 1 both bounds equal it.
    """
    s = F.col("survival")
    w = F.lit(z) * F.sqrt(F.col("_g")) / F.abs(F.log(s))
    inner = (s > 0) & (s < 1)
    lower = F.when(inner, F.pow(s, F.exp(w))).otherwise(s)
    upper = F.when(inner, F.pow(s, F.exp(-w))).otherwise(s)
    return table.withColumn("lower_95", lower).withColumn("upper_95", upper)


def medians(table: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Smallest time whose survival is at most 0.5 per group; +Infinity if none."""
    groups = groups or []
    first = F.min(F.when(F.col("survival") <= 0.5 + MEDIAN_SLACK, F.col("time")))
    return table.groupBy(*groups).agg(
        F.coalesce(first, F.lit(float("inf"))).alias("median_survival_time"))


def at_horizons(table: DataFrame, horizons: list[int]) -> DataFrame:
    """Survival at the largest curve time <= h, and subjects still at risk at h.

    Survival never rises, so its value at the last time <= h is the
    smallest survival up to h; the subjects at risk are those whose time is
    at least h.  Both are conditional aggregates in one pass over the curve.
    """
    m = F.col("events") + F.col("censored")
    aggs = []
    for h in horizons:
        aggs += [F.min(F.when(F.col("time") <= h, F.col("survival"))).alias(f"_s{h}"),
                 F.sum(F.when(F.col("time") >= h, m).otherwise(0)).alias(f"_n{h}")]
    wide = table.agg(*aggs)
    stacked = ", ".join(f"{h}, _s{h}, _n{h}" for h in horizons)
    return wide.select(F.expr(f"stack({len(horizons)}, {stacked}) AS (horizon, survival, at_risk)")).select(
        F.col("horizon").cast("int"), "survival", F.col("at_risk").cast("long"))


def curve_columns(table: DataFrame, groups: list[str] | None = None, survival_name: str = "survival",
                  with_censored: bool = False) -> DataFrame:
    """Public columns of an event table, survival renamed as asked."""
    cols: list[str | Column] = [*(groups or []), "time", "at_risk", "events"]
    if with_censored:
        cols.append("censored")
    cols.append(F.col("survival").alias(survival_name))
    return table.select(*cols)
