"""Grouped operators built from aggregates that combine on the map side.

``group_first`` picks one row per group by a sort order with an aggregate
over a struct (``min(struct(order keys, payload))``) instead of a
``row_number`` window.  Spark sorts for it rather than hashes, as structs
have no fixed width, but each task combines its rows first, so a group
holding a third of all rows costs one small buffer per task rather than one
task sorting the whole group.

``pivot_gaps`` turns per-group values into named differences between pairs
of groups, as one row (``wide``) or one row per pair (``long``), without
collecting anything to the driver.

``reconcile`` joins two results on their keys (NULL matching NULL) and adds
``left - right`` per metric.

``attach_share`` divides a count by a total held in a window over an
already aggregated (small) table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Key:
    """One sort key: ``expr`` ascending or descending, NULLs first or last."""

    expr: Column
    descending: bool = False
    nulls_first: bool = False


def _sort_fields(keys: list[Key]) -> list[Column]:
    """Struct fields whose ascending order is the requested order.

    Each key becomes a NULL-rank flag followed by the value; descending
    numeric keys are negated.
    """
    out: list[Column] = []
    for i, k in enumerate(keys):
        null_rank = F.when(k.expr.isNull(), F.lit(0 if k.nulls_first else 1)).otherwise(F.lit(1 if k.nulls_first else 0))
        out.append(null_rank.alias(f"_n{i}"))
        out.append((-k.expr if k.descending else k.expr).alias(f"_v{i}"))
    return out


def group_first(df: DataFrame, group_cols: list[str], order: list[Key],
                payload: dict[str, Column], extra_aggs: list[Column] | None = None) -> DataFrame:
    """One row per group: ``payload`` taken from the group's first row in ``order``.

    Descending keys must be numeric (they are negated); timestamps can be
    ordered through ``unix_micros``.  ``extra_aggs`` are other aggregates over
    the whole group, computed in the same pass.
    """
    names = list(payload)
    best = F.min(F.struct(*_sort_fields(order), *[c.alias(n) for n, c in payload.items()])).alias("_best")
    agg = df.groupBy(*group_cols).agg(best, *(extra_aggs or []))
    extras = [c for c in agg.columns if c not in group_cols and c != "_best"]
    return agg.select(*group_cols, *extras, *[F.col(f"_best.{n}").alias(n) for n in names])


def pivot_gaps(values: DataFrame, group_col: str, value_col: str,
               pairs: list[tuple[str, str]], by: list[str] | None = None) -> DataFrame:
    """Differences ``value(a) - value(b)`` for each pair, one wide row per ``by``.

    Columns are named ``diff_<a>_<b>``.  A difference is NULL when either
    group is missing or its value is NULL.  ``values`` holds one row per
    group (per ``by``).
    """
    by = by or []
    groups = sorted({g for pair in pairs for g in pair})
    picked = {g: F.max(F.when(F.col(group_col) == F.lit(g), F.col(value_col))) for g in groups}
    wide = values.groupBy(*by).agg(*[picked[g].alias(f"_g_{g}") for g in groups])
    return wide.select(*by, *[(F.col(f"_g_{a}") - F.col(f"_g_{b}")).alias(f"diff_{a}_{b}") for a, b in pairs])


def gaps_long(wide: DataFrame, pairs: list[tuple[str, str]], by: list[str] | None = None,
              type_col: str = "difference_type", value_col: str = "difference_value") -> DataFrame:
    """Unpivot ``pivot_gaps`` output to one row per pair, typed ``a-b``."""
    by = by or []
    stacked = ", ".join(f"'{a}-{b}', diff_{a}_{b}" for a, b in pairs)
    return wide.select(*by, F.expr(f"stack({len(pairs)}, {stacked}) AS ({type_col}, {value_col})"))


def reconcile(left: DataFrame, right: DataFrame, keys: list[str], metrics: list[str],
              suffixes: tuple[str, str] = ("_dfapi", "_sql"), how: str = "inner") -> DataFrame:
    """Join two results on ``keys`` (NULL equals NULL) and add ``diff_<m>``.

    ``how='full'`` also shows keys present on one side only.
    """
    ls, rs = suffixes
    l = left.select(*[F.col(k).alias(f"_lk{i}") for i, k in enumerate(keys)],
                    *[F.col(m).alias(m + ls) for m in metrics])
    r = right.select(*[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)],
                     *[F.col(m).alias(m + rs) for m in metrics])
    cond = None
    for i in range(len(keys)):
        c = F.col(f"_lk{i}").eqNullSafe(F.col(f"_rk{i}"))
        cond = c if cond is None else cond & c
    joined = l.join(r, cond, how)
    key_cols = [F.coalesce(F.col(f"_lk{i}"), F.col(f"_rk{i}")).alias(k) for i, k in enumerate(keys)]
    out = []
    for m in metrics:
        base = m[4:] if m.startswith("avg_") else m
        out += [F.col(m + ls), F.col(m + rs), (F.col(m + ls) - F.col(m + rs)).alias(f"diff_{base}")]
    return joined.select(*key_cols, *out)


def attach_share(agg: DataFrame, count_col: str, share_col: str, partition: list[str] | None = None,
                 digits: int | None = None) -> DataFrame:
    """``count / sum(count)`` over the aggregated rows (per ``partition``).

    Meant for tables that are already aggregated: the window sees one row
    per group, not one per input row.
    """
    w = Window.partitionBy(*(partition or []))
    share = F.col(count_col) / F.sum(count_col).over(w)
    return agg.withColumn(share_col, F.round(share, digits) if digits is not None else share)


def first_reason(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition is true, else NULL.

    A NULL condition counts as false.
    """
    expr = None
    for name, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    return expr
