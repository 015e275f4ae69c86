"""Laws the results must obey, and operators against brute force on random input."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.grouping import Key, group_first
from tessera.operators.sequence import number_in_storage_order
from tessera.plans import churn, flights, genes, health, retail, segments
from tessera.sources.tables import SCHEMAS, read_table

from compare import assert_same

FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@pytest.fixture(scope="module")
def root(tables):
    return f"{tables}/sf0.01"


def test_shares_sum_to_one(spark, root):
    assert math.isclose(sum(r.percentage for r in health.class_distribution(spark, root).collect()), 1, abs_tol=1e-5)
    assert math.isclose(sum(r.share for r in flights.origin_share(spark, root).collect()), 1, abs_tol=1e-4)
    by_rep = genes.pair_by_repertoire(spark, root).groupBy("repertoire_id").agg(F.sum("share").alias("s"))
    assert all(math.isclose(r.s, 1, rel_tol=1e-9) for r in by_rep.collect())
    lines = flights.origin_share(spark, root).agg(F.sum("lines")).first()[0]
    assert lines == flights.kept_lines(spark, root).count()


def test_gaps_sum_to_zero(spark, root):
    gaps = [r.difference_value for r in segments.segment_gaps(spark, root).collect()]
    assert None not in gaps and abs(sum(gaps)) < 1e-6
    per_year = segments.segment_year_gaps(spark, root).groupBy("year").agg(
        F.sum("difference_value").alias("s"), F.count("difference_value").alias("n")).collect()
    assert all(abs(r.s) < 1e-6 for r in per_year if r.n == 3)


def test_survival_never_rises(spark, root):
    for table, group in ((churn.km_curve(spark, root).withColumnRenamed("Population", "survival"), []),
                         (churn.km_curve_by_contract(spark, root), ["Contract"]),
                         (churn.km_curve_by_gender(spark, root), ["gender"])):
        rows = table.orderBy(*group, "time").collect()
        for prev, cur in zip(rows, rows[1:]):
            if all(prev[g] == cur[g] for g in group):
                assert cur.survival <= prev.survival + 1e-15
        assert all(0.0 <= r.survival <= 1.0 for r in rows)
    horizons = [r.survival for r in churn.survival_at_horizons(spark, root).orderBy("horizon").collect()]
    assert horizons == sorted(horizons, reverse=True)


def test_row_counts_add_up(spark, root):
    r = retail.row_counts(spark, root).first()
    assert r.raw_rows == r.cancelled_rows + r.non_positive_rows + r.repeat_rows + r.clean_rows
    assert r.clean_rows == retail.retail_clean(spark, root).count()
    valid = health.row_validation(spark, root).agg(F.sum("rows")).first()[0]
    assert valid == read_table(spark, root, "health_indicators").count()


@pytest.mark.parametrize("query", [segments.segment_gaps, segments.customer_year_totals, health.class_report,
                                   retail.orders_by_country, genes.pair_by_repertoire, churn.km_curve,
                                   churn.logrank_by_contract])
def test_results_do_not_depend_on_file_layout(spark, root, tmp_path, query):
    for name in SCHEMAS:
        read_table(spark, root, name).repartition(5).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same(query(spark, str(tmp_path)).toPandas(), query(spark, root).toPandas(), rel=1e-9)


@FAST
@given(st.lists(st.booleans(), min_size=1, max_size=300), st.integers(1, 4), st.sampled_from([4, 64, 1 << 20]))
def test_storage_numbering_matches_enumeration(spark, tmp_path_factory, keep, files, block):
    folder = str(tmp_path_factory.mktemp("lines"))
    rows = [(f"{i}:{'k' if k else 'd'}",) for i, k in enumerate(keep)]
    size = -(-len(rows) // files)
    for p in range(files):
        chunk = rows[p * size:(p + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, "value string").coalesce(1).write.mode("append").parquet(
                f"{folder}/t.parquet")
    df = spark.read.parquet(f"{folder}/t.parquet")
    ordered = []
    for f in sorted(df.inputFiles()):
        ordered += [r.value for r in spark.read.parquet(f).collect()]
    expected = [v for v in ordered if v.endswith(":k")]
    got = number_in_storage_order(df, F.col("value").endswith(":k"), block_rows=block)
    assert [r.value for r in got.orderBy("row_id").collect()] == expected
    assert sorted(r.row_id for r in got.collect()) == list(range(len(expected)))


@FAST
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-3, 3)),
                          st.integers(0, 50)), min_size=1, max_size=60))
def test_group_first_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "g string, v long, id long")
    got = {r.g: r.id for r in group_first(df, ["g"], [Key(F.col("v"), descending=True), Key(F.col("id"))],
                                          {"id": F.col("id")}).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = [r for r in rows if r[0] == g]
        members.sort(key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        expected[g] = members[0][2]
    assert got == expected
