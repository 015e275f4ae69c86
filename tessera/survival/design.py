"""Model frames for survival regressions and checks on them.

Rows are reduced to cells: one row per distinct (duration, event,
covariates) with a weight.  With indicator covariates and durations in
whole months the cell table is small however many rows there are, and
every Newton step of a fit is one aggregation over it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class FitError(RuntimeError):
    """The data cannot be fitted: no event, a constant covariate, bad durations
    or no convergence."""


@dataclass(frozen=True)
class FrameFacts:
    rows: int
    events: int
    means: list[float]
    min_duration: float


def frame_facts(cell_table: DataFrame, covariates: list[str]) -> FrameFacts:
    """Rows, events, covariate means and ranges, smallest duration, from cells.

    Reads the (cached, small) cell table rather than the input rows.  Raises
    ``FitError`` for an empty frame, no events or a constant covariate.
    """
    w = F.col("w")
    aggs = [F.sum(w).alias("n"), F.sum(w * F.col("e")).alias("e"), F.min("t").alias("tmin")]
    for i in range(len(covariates)):
        x = F.col(f"x{i}")
        aggs += [(F.sum(w * x) / F.sum(w)).alias(f"m{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = cell_table.agg(*aggs).first()
    n = int(row["n"] or 0)
    if n == 0:
        raise FitError("the model frame has no rows")
    events = int(row["e"] or 0)
    if events == 0:
        raise FitError("the model frame has no events")
    constant = [c for i, c in enumerate(covariates) if row[f"lo{i}"] == row[f"hi{i}"]]
    if constant:
        raise FitError(f"constant covariates cannot be estimated: {', '.join(constant)}")
    return FrameFacts(n, events, [float(row[f"m{i}"]) for i in range(len(covariates))], float(row["tmin"]))


def rows_of(weight: str | None) -> Column:
    """How many subjects a group of rows stands for.

    Rows that were collapsed before carry their number of subjects in the
    column ``weight``; otherwise each row is one subject.
    """
    return F.count(F.lit(1)) if weight is None else F.sum(weight)


def cells(df: DataFrame, duration: str, event: str, covariates: list[str], weight: str | None = None) -> DataFrame:
    """(t, e, x0..x{p-1}, w): rows collapsed to distinct values with a count."""
    cols = [F.col(duration).cast("double").alias("t"), F.col(event).cast("double").alias("e")]
    cols += [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(covariates)]
    return df.groupBy(*cols).agg(rows_of(weight).cast("double").alias("w"))


def cached_cells(table: DataFrame, single_task_rows: int = 2_000_000) -> DataFrame:
    """Cache a cell table, in one partition when it is small.

    The table is counted first.  Up to ``single_task_rows`` cells are kept
    in one partition, which already satisfies the per-time grouping, the
    running sums and the global sums of a Newton step, so a step runs as one
    task with no shuffle.  A larger table stays spread over the cluster.
    """
    counted = table.cache()
    n = counted.count()
    if n > single_task_rows:
        return counted
    small = counted.coalesce(1).cache()
    small.count()
    counted.unpersist()
    return small


def upper_pairs(p: int) -> list[tuple[int, int]]:
    """Index pairs (j, k) with j <= k of a symmetric p-by-p matrix."""
    return [(j, k) for j in range(p) for k in range(j, p)]


def newton_step(info: np.ndarray, grad: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The Newton step, or ``FitError`` where the likelihood has no single maximum.

    ``start`` is the information at the first step.  A coefficient whose
    information has all but vanished since runs off to infinity, as with a
    level without events; dependent covariates have no unique coefficients.
    """
    scale = np.diag(info)
    if not (np.isfinite(info).all() and (scale > 1e-8 * np.diag(start)).all()):
        raise FitError("a coefficient grows without bound: some covariate separates the events")
    if np.linalg.eigvalsh(info / np.sqrt(np.outer(scale, scale)))[0] < 1e-10:
        raise FitError("the covariates are linearly dependent")
    return np.linalg.solve(info, grad)
