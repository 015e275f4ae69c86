"""Running sums and products in a total order, without one task holding every row.

A window ordered over a whole table runs in a single task.  ``running``
counts the rows first: small tables (the usual case once rows are grouped
by distinct time) use that window; larger ones use a two-level scan:

1. Bucket boundaries are approximate quantiles of the first order column
   (``approxQuantile``; ``buckets - 1`` numbers reach the driver).  A row's
   bucket is the number of boundaries below its value, found by a binary
   search, so ties always share a bucket.
2. A window partitioned by (groups, bucket) gives running values inside
   each bucket: one shuffle, each window partition about
   ``rows / buckets`` rows.
3. Bucket totals (one row per group and bucket) are accumulated in bucket
   order and joined back as offsets (adaptive execution broadcasts them
   when their measured size is small): added for sums, multiplied for
   products.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.sequence import count_below

SINGLE_TASK_ROWS = 1_000_000
# Most buckets of the two-level scan; their boundaries travel in the plan.
MAX_BUCKETS = 4096


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is 'sum' or 'product' of ``source``."""

    name: str
    source: Column
    kind: str = "sum"


def _agg(kind: str, col: Column) -> Column:
    return F.product(col) if kind == "product" else F.sum(col)


def running(df: DataFrame, order: list[str], values: list[Running], groups: list[str] | None = None,
            descending: bool = False, single_task_rows: int = SINGLE_TASK_ROWS,
            two_level: bool | None = None) -> DataFrame:
    """Add each running aggregate, over rows up to and including the current one.

    ``order`` columns must identify a row within its group; the first one
    must be numeric.  ``descending`` runs from the largest key down.
    ``two_level`` forces a method; by default the rows are counted.
    """
    groups = groups or []
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    rows = None
    if two_level is None:
        rows = df.count()
        two_level = rows > single_task_rows
    if not two_level:
        w = Window.partitionBy(*groups).orderBy(*sort).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.select("*", *[_agg(v.kind, v.source).over(w).alias(v.name) for v in values])

    rows = rows if rows is not None else df.count()
    buckets = min(MAX_BUCKETS, max(2, math.ceil(2 * rows / single_task_rows)))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.approxQuantile(order[0], probs, 1.0 / (4 * buckets))))
    bounds_lit = F.array(*[F.lit(float(b)) for b in bounds]) if bounds else F.array().cast("array<double>")
    keyed = df.withColumn("_bounds", bounds_lit)
    bucket = count_below("_bounds", f"CAST({order[0]} AS DOUBLE)")
    keyed = keyed.withColumn("_bucket", (-bucket if descending else bucket).cast("long")).drop("_bounds")

    inner = (Window.partitionBy(*groups, "_bucket").orderBy(*sort)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = keyed.select("*", *[_agg(v.kind, v.source).over(inner).alias(f"_in_{v.name}") for v in values])
    totals = keyed.groupBy(*groups, "_bucket").agg(*[_agg(v.kind, v.source).alias(f"_t_{v.name}") for v in values])
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and bucket.
    offsets = totals.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_bucket").alias("_ob"), *[
        F.coalesce(_agg(v.kind, F.col(f"_t_{v.name}")).over(before), F.lit(1.0 if v.kind == "product" else 0))
        .alias(f"_o_{v.name}") for v in values])
    cond = F.col("_bucket") == F.col("_ob")
    for i, g in enumerate(groups):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    joined = local.join(offsets, cond)
    out = []
    for v in values:
        combine = (F.col(f"_o_{v.name}") * F.col(f"_in_{v.name}") if v.kind == "product"
                   else F.col(f"_o_{v.name}") + F.col(f"_in_{v.name}"))
        out.append(combine.alias(v.name))
    return joined.select(*df.columns, *out)
