"""Operators on their own, and the physical plans the queries produce."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.grouping import Key, first_reason, gaps_long, group_first, pivot_gaps, reconcile
from tessera.operators.placement import partition_audit, place_by_id
from tessera.operators.sequence import number_in_order
from tessera.plans import courses, flights, genes, health, retail, segments
from tessera.plans import churn


def test_numbering_in_order_same_on_both_paths(spark):
    df = spark.range(5000).select((F.col("id") % 97).alias("k"), (F.col("id") % 13).alias("v"))
    order = [F.col("k").desc(), F.col("v").asc()]
    small = number_in_order(df, order).orderBy("position").collect()
    large = number_in_order(df.repartition(7), order, single_task_rows=0).orderBy("position").collect()
    assert [r.position for r in large] == list(range(1, 5001))
    assert [(r.k, r.v) for r in small] == [(r.k, r.v) for r in large]


def test_rows_land_in_their_partition(spark):
    df = spark.range(1000).withColumn("p", (F.col("id") % 4).cast("int"))
    placed = place_by_id(df, "p", 4)
    wrong = placed.filter(F.spark_partition_id() != F.col("p")).count()
    assert wrong == 0
    audit = {r.partition: (r.rows, r.pinned_rows)
             for r in partition_audit(placed.filter(F.col("p") != 2), 4, F.col("id") < 10).collect()}
    assert audit == {0: (250, 3), 1: (250, 3), 2: (0, 0), 3: (250, 2)}


def test_group_first_orders_nulls_as_asked(spark):
    df = spark.createDataFrame([("a", None, 3), ("a", 1.0, 2), ("a", 1.0, 1), ("b", 5.0, 9), ("b", None, 8)],
                               "g string, v double, id long")
    lowest_nulls_first = group_first(df, ["g"], [Key(F.col("v"), nulls_first=True), Key(F.col("id"))],
                                     {"id": F.col("id")})
    assert {r.g: r.id for r in lowest_nulls_first.collect()} == {"a": 3, "b": 8}
    highest = group_first(df, ["g"], [Key(F.col("v"), descending=True), Key(F.col("id"))], {"id": F.col("id")},
                          [F.count(F.lit(1)).alias("n")])
    assert {r.g: (r.id, r.n) for r in highest.collect()} == {"a": (1, 3), "b": (9, 2)}


def test_pivot_gaps_and_reconcile(spark):
    vals = spark.createDataFrame([("SME", 1.0), ("LAM", None), ("KAM", 4.0), (None, 7.0)], "Segment string, v double")
    pairs = [("SME", "LAM"), ("KAM", "SME")]
    long = {r.difference_type: r.difference_value for r in gaps_long(pivot_gaps(vals, "Segment", "v", pairs), pairs)
            .collect()}
    assert long == {"SME-LAM": None, "KAM-SME": 3.0}
    left = spark.createDataFrame([(None, 1.0), (1.0, 2.0)], "k double, avg_x double")
    right = spark.createDataFrame([(None, 1.5), (2.0, 2.0)], "k double, avg_x double")
    rows = reconcile(left, right, ["k"], ["avg_x"]).collect()
    assert [(r.k, r.diff_x) for r in rows] == [(None, -0.5)]
    full = reconcile(left, right, ["k"], ["avg_x"], how="full").count()
    assert full == 3
    reason = first_reason([("a", F.lit(None).cast("boolean")), ("b", F.lit(True))])
    assert spark.range(1).select(reason).first()[0] == "b"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, tables):
    root = f"{tables}/sf0.01"
    plan = _plan(segments.segment_gaps(spark, root))
    assert "PushedFilters: [IsNotNull(Date), GreaterThanOrEqual(Date,201301), LessThanOrEqual(Date,201312)" in plan
    assert "PushedFilters: [IsNotNull(Currency), EqualTo(Currency,CZK)" in plan
    catalog = _plan(courses.catalog(spark, root))
    assert "IsNotNull(instructors_id)" in catalog


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(retail.orders_by_hour(spark, f"{tables}/sf0.01"))
    assert "ReadSchema: struct<InvoiceNo:string,StockCode:string" in plan  # repeats need all columns
    plan = _plan(genes.pair_frequency(spark, f"{tables}/sf0.01"))
    assert "ReadSchema: struct<v_call:string,j_call:string>" in plan
    plan = _plan(health.class_distribution(spark, f"{tables}/sf0.01"))
    assert "ReadSchema: struct<Diabetes_012:double>" in plan


@pytest.mark.parametrize("query", [
    flights.origin_share, flights.line_placement, courses.catalog, courses.instructor_top_course,
    segments.segment_gaps, segments.segment_year_gaps, health.indicator_profile, retail.row_counts,
    retail.orders_by_country, retail.top_products_by_country, genes.pair_by_repertoire, churn.km_curve,
    churn.logrank_by_contract])
def test_plans_stay_in_the_jvm_without_cartesian_joins(spark, tables, query):
    plan = _plan(query(spark, f"{tables}/sf0.01"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
