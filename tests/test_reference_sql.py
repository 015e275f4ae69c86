"""Every query with a reference SQL statement gives the same rows as DuckDB.

Run on the sf0.01 tables and on the small tables with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from tessera.plans import churn, courses, flights, genes, health, profile, retail, segments, shop_customers
from tessera.streaming import runs

from compare import assert_same, duckdb_frame

CASES = {
    "flight_partition_placement": (flights.partition_placement, flights.PARTITION_PLACEMENT_SQL),
    "flight_line_placement": (flights.line_placement, flights.LINE_PLACEMENT_SQL),
    "flight_line_quarantine": (flights.bad_lines, flights.LINE_QUARANTINE_SQL),
    "flight_origin_share": (flights.origin_share, flights.ORIGIN_SHARE_SQL),
    "flight_origin_counts_stream": (runs.flight_origin_counts_stream, flights.ORIGIN_COUNTS_SQL),
    "flight_delay_by_origin": (flights.delay_by_origin, flights.DELAY_BY_ORIGIN_SQL),
    "course_catalog": (courses.catalog, courses.CATALOG_SQL),
    "top_spark_instructor": (courses.top_spark_instructor, courses.TOP_SPARK_INSTRUCTOR_SQL),
    "interview_course_ranking": (courses.interview_course_ranking, courses.INTERVIEW_RANKING_SQL),
    "course_rating_by_job_title": (courses.rating_by_job_title, courses.RATING_BY_JOB_TITLE_SQL),
    "instructor_top_course": (courses.instructor_top_course, courses.INSTRUCTOR_TOP_COURSE_SQL),
    "courses_created_by_year": (courses.created_by_year, courses.CREATED_BY_YEAR_SQL),
    "segment_gaps": (segments.segment_gaps, segments.SEGMENT_GAPS_LONG_SQL),
    "segment_minimum_customers": (segments.segment_minimum_customers, segments.SEGMENT_MINIMUMS_SQL),
    "segment_average_consumption": (segments.segment_average_consumption, segments.SEGMENT_AVERAGE_SQL),
    "segment_year_gaps": (segments.segment_year_gaps, segments.SEGMENT_YEAR_GAPS_SQL),
    "customer_year_totals": (segments.customer_year_totals, segments.CUSTOMER_YEAR_TOTALS_SQL),
    "segment_monthly_pivot": (segments.segment_monthly_pivot, segments.SEGMENT_MONTHLY_PIVOT_SQL),
    "segment_consumption_change": (segments.consumption_change, segments.CONSUMPTION_CHANGE_SQL),
    "yearmonth_quarantine": (segments.yearmonth_quarantine, segments.YEARMONTH_QUARANTINE_SQL),
    "health_class_distribution": (health.class_distribution, health.CLASS_DISTRIBUTION_SQL),
    "health_class_report": (health.class_report, health.CLASS_REPORT_SQL),
    "health_means_reconcile": (health.means_reconcile, health.MEANS_RECONCILE_SQL),
    "health_class_trend": (health.class_trend, health.CLASS_TREND_SQL),
    "health_indicator_profile": (health.indicator_profile, health.INDICATOR_PROFILE_SQL),
    "health_row_validation": (health.row_validation, health.ROW_VALIDATION_SQL),
    "churn_cohort": (churn.churn_cohort, churn.COHORT_SQL),
    "churn_quarantine": (churn.churn_quarantine, churn.QUARANTINE_SQL),
    "churn_rate_by_contract_service": (churn.rate_by_contract_service, churn.RATE_BY_CONTRACT_SERVICE_SQL),
    "churn_design_cox": (churn.design_cox, churn.DESIGN_COX_SQL),
    "km_curve": (churn.km_curve, churn.KM_CURVE_SQL),
    "km_band": (churn.km_band, churn.KM_BAND_SQL),
    "km_median": (churn.km_median, churn.KM_MEDIAN_SQL),
    "survival_at_horizons": (churn.survival_at_horizons, churn.SURVIVAL_AT_HORIZONS_SQL),
    "km_curve_by_contract": (churn.km_curve_by_contract, churn.KM_CURVE_BY_CONTRACT_SQL),
    "km_median_by_contract": (churn.km_median_by_contract, churn.KM_MEDIAN_BY_CONTRACT_SQL),
    "km_band_by_contract": (churn.km_band_by_contract, churn.KM_BAND_BY_CONTRACT_SQL),
    "km_curve_by_gender": (churn.km_curve_by_gender, churn.KM_CURVE_BY_GENDER_SQL),
    "silver_csv_export": (churn.silver_csv_export, churn.SILVER_CSV_EXPORT_SQL),
    "churn_cohort_stream": (runs.churn_cohort_stream, churn.COHORT_STREAM_SQL),
    "retail_clean": (retail.retail_clean, retail.CLEAN_SQL),
    "retail_row_counts": (retail.row_counts, retail.ROW_COUNTS_SQL),
    "orders_by_hour": (retail.orders_by_hour, retail.ORDERS_BY_HOUR_SQL),
    "orders_by_country": (retail.orders_by_country, retail.ORDERS_BY_COUNTRY_SQL),
    "top_products": (retail.top_products, retail.TOP_PRODUCTS_SQL),
    "top_products_by_country": (retail.top_products_by_country, retail.TOP_PRODUCTS_BY_COUNTRY_SQL),
    "retail_country_hour_orders": (retail.country_hour_orders, retail.COUNTRY_HOUR_ORDERS_SQL),
    "retail_hourly_orders_stream": (runs.retail_hourly_orders_stream, retail.HOURLY_ORDERS_SQL),
    "retail_revenue_by_month": (retail.revenue_by_month, retail.REVENUE_BY_MONTH_SQL),
    "vj_pair_frequency": (genes.pair_frequency, genes.PAIR_FREQUENCY_SQL),
    "vj_pair_by_repertoire": (genes.pair_by_repertoire, genes.PAIR_BY_REPERTOIRE_SQL),
    "vj_pair_counts_stream": (runs.vj_pair_counts_stream, genes.PAIR_COUNTS_SQL),
    "gene_usage_by_locus": (genes.gene_usage_by_locus, genes.GENE_USAGE_BY_LOCUS_SQL),
    "retail_patterns_report": (retail.patterns_report, retail.PATTERNS_REPORT_SQL),
    "retail_customer_recency": (shop_customers.customer_recency, shop_customers.CUSTOMER_RECENCY_SQL),
    "retail_cohort_retention": (shop_customers.cohort_retention, shop_customers.COHORT_RETENTION_SQL),
    "vj_pair_enrichment": (genes.pair_enrichment, genes.PAIR_ENRICHMENT_SQL),
    "gene_pair_report": (genes.repertoire_report, genes.REPERTOIRE_REPORT_SQL),
    "airport_peak_hour": (flights.airport_peak_hour, flights.AIRPORT_PEAK_HOUR_SQL),
    "table_profile": (profile.table_profile, profile.TABLE_PROFILE_SQL),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, tables, table_set, name):
    query, sql = CASES[name]
    folder = f"{tables}/{table_set}"
    got = query(spark, folder).toPandas()
    assert_same(got, duckdb_frame(folder, sql))


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_both_forms_of_the_segment_gaps_agree(spark, tables, table_set):
    rows = {r.difference_type: r.difference_value for r in segments.segment_gaps(spark, f"{tables}/{table_set}").collect()}
    (wide,) = segments.segment_gaps_sql(spark, f"{tables}/{table_set}").collect()
    assert wide.asDict() == {f"diff_{pair.replace('-', '_')}": pytest.approx(value, rel=1e-12) if value is not None else None
                             for pair, value in rows.items()}
