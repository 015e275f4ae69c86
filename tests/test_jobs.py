"""Whole jobs write their outputs, and a second run replaces them."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from tessera.plans import churn, courses, flights, genes, health, retail, segments
from tessera.sources.tables import read_table
from tessera.survival.aft import log_likelihood_at
from tessera.survival.concordance import concordance
from tessera.survival.design import FitError


def _twice(job, *args):
    first = job(*args).collect()
    second = job(*args).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, second))
    return second


def test_flights_job(spark, tables, tmp_path):
    out = str(tmp_path / "flights")
    rows = _twice(flights.run_flights_job, spark, f"{tables}/sf0.001", out)
    assert sorted(r.partition for r in rows) == [0, 1, 2, 3]
    preview = spark.read.parquet(f"{out}/preview").collect()
    assert len(preview) == 5 and all(r.partition == 0 for r in preview)
    kept = flights.kept_lines(spark, f"{tables}/sf0.001").count()
    good = spark.read.parquet(f"{out}/good_lines").count()
    bad = spark.read.parquet(f"{out}/quarantine").count()
    assert good + bad == kept == sum(r.rows for r in rows)


def test_courses_job(spark, tables, tmp_path):
    out = str(tmp_path / "courses")
    rows = _twice(courses.run_courses_job, spark, f"{tables}/sf0.001", out)
    assert len(rows) == courses.catalog(spark, f"{tables}/sf0.001").count()
    assert spark.read.parquet(f"{out}/top_spark_instructor").count() <= 1
    ranking = spark.read.parquet(f"{out}/interview_course_ranking")
    assert ranking.agg(F.max("position")).first()[0] == ranking.count()


def test_segments_job(spark, tables, tmp_path):
    out = str(tmp_path / "segments")
    rows = _twice(segments.run_segments_job, spark, out, f"{tables}/sf0.001")
    assert sorted(r.difference_type for r in rows) == ["KAM-SME", "LAM-KAM", "SME-LAM"]
    assert spark.read.parquet(f"{out}/segment_minimums").columns == ["Segment", "annual_avg_consumption"]
    assert spark.read.parquet(f"{out}/yearmonth_quarantine").count() == \
        segments.yearmonth_quarantine(spark, f"{tables}/sf0.001").count()


def test_health_job_from_csv(spark, tables, tmp_path):
    survey = read_table(spark, f"{tables}/sf0.001", "health_indicators")
    csv = str(tmp_path / "survey_csv")
    survey.write.mode("overwrite").option("header", "true").csv(csv)
    out = str(tmp_path / "health")
    rows = _twice(health.run_health_job, spark, csv, out)
    assert sum(r["count"] for r in rows) == survey.count()
    files = glob.glob(f"{out}/class_distribution/*.csv")
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "Diabetes_012,count,percentage"
    assert "Diabetes_012" in "".join(r.value for r in spark.read.text(f"{out}/schema").collect())
    rec = spark.read.parquet(f"{out}/means_reconcile").collect()
    assert all(abs(r.diff_BMI or 0.0) < 1e-9 for r in rec)


def test_churn_job(spark, tables, tmp_path):
    out = str(tmp_path / "churn")
    rows = _twice(churn.run_churn_job, spark, f"{tables}/sf0.01", out)
    assert rows[0].cohort_rows == spark.read.parquet(f"{out}/silver").count()
    for name in ("km_curve", "logrank_pairwise", "cox_fit", "aft_fit", "quarantine"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0, name


def test_churn_report_reads_the_export_once(spark, tables):
    raw = churn.raw_customers(spark, f"{tables}/sf0.01")
    cohort = churn.silver_cohort(raw)
    with churn.survival_cells(raw) as cells:
        assert cells.agg(F.sum("n")).first()[0] == raw.count()
        models = churn.fitted_models(cells)
        row = churn.key_metrics(cells, *models).first()
        plan = cells._jdf.queryExecution().withCachedData().toString()
        assert "InMemoryRelation" in plan and plan.count("Relation") == 1
    frame = churn.design_frame(cohort, churn.COX_COVARIATES)
    assert (row.raw_rows, row.cohort_rows) == (raw.count(), cohort.count())
    assert row.km_median == churn.km_median(spark, f"{tables}/sf0.01").first()[0]
    direct = concordance(frame, "tenure", "churn", churn.linear_risk(models[0], churn.COX_COVARIATES)).first()
    assert row.cox_concordance == direct.concordance
    likelihood = log_likelihood_at(churn.design_frame(cohort, churn.AFT_COVARIATES), "tenure", "churn",
                                   [name for name, _, _ in churn.AFT_COVARIATES], models[1]).first()[0]
    assert row.aft_log_likelihood == pytest.approx(likelihood, rel=1e-9)


def test_churn_job_writes_nothing_when_a_fit_fails(spark, tables, tmp_path):
    # An export in which nobody leaves, made up for the test.
    raw = read_table(spark, f"{tables}/sf0.001", "telco_customers").withColumn("Churn", F.lit("No"))
    raw.write.parquet(str(tmp_path / "telco_customers.parquet"))
    with pytest.raises(FitError):
        churn.run_churn_job(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_churn_job_from_csv(spark, tables, tmp_path):
    raw = read_table(spark, f"{tables}/sf0.001", "telco_customers")
    csv = str(tmp_path / "telco_csv")
    raw.write.mode("overwrite").option("header", "true").csv(csv)
    out = str(tmp_path / "churn_csv")
    row = churn.run_churn_job(spark, csv, out, csv_input=True).first()
    assert row.raw_rows == raw.count()


def test_retail_job(spark, tables, tmp_path):
    out = str(tmp_path / "retail")
    (row,) = _twice(retail.run_retail_job, spark, f"{tables}/sf0.001", out)
    counts = spark.read.parquet(f"{out}/row_counts").first()
    assert counts.clean_rows == row.clean_rows == spark.read.parquet(f"{out}/retail_clean").count()
    for name in ("top_products_by_country", "retail_country_hour_orders", "orders_by_hour"):
        assert spark.read.parquet(f"{out}/{name}").count() > 0, name


def test_genes_job(spark, tables, tmp_path):
    out = str(tmp_path / "genes")
    rows = _twice(genes.run_genes_job, spark, f"{tables}/sf0.001", out)
    calls = read_table(spark, f"{tables}/sf0.001", "gene_calls").count()
    assert sum(r.sequences for r in rows) == calls
    assert sum(r.paired for r in rows) + spark.read.parquet(f"{out}/quarantine").count() == calls


def test_command_line(spark, tables, tmp_path):
    from tessera.__main__ import main
    from tessera.session import CLUSTER_CONF
    out = str(tmp_path / "cli")
    try:
        assert main(["segments", "--input", f"{tables}/sf0.001", "--output", out]) == 0
        assert spark.read.parquet(f"{out}/segment_gaps").count() == 3
        landing = str(tmp_path / "landing")
        read_table(spark, f"{tables}/sf0.001", "gene_calls").write.parquet(landing)
        sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
        assert main(["stream", "vj_counts", "--source", landing, "--sink", sink, "--checkpoint", ckpt,
                     "--available-now"]) == 0
        assert spark.read.parquet(f"{sink}/log").count() > 0
    finally:
        # The command line asks for the cluster settings; the shared test session drops them again.
        for key in CLUSTER_CONF:
            spark.conf.unset(key)
