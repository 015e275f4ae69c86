"""Approximate queries stay within their allowed error of the exact answer."""

from __future__ import annotations

import math

import numpy as np
import pytest

from compare import duckdb_frame
from tessera.plans import flights, genes, health, retail, segments


def _close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def _rank_ok(value: float, values: list[float], q: float) -> bool:
    """``value`` is one of ``values`` whose 1-based rank is within 1% of n of ceil(q n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, tables):
    return f"{tables}/{request.param}"


def test_distinct_routes(spark, folder):
    got = {r.origin: (r.lines, r.routes_estimate) for r in flights.distinct_routes(spark, folder).collect()}
    exact = duckdb_frame(folder, """
        WITH h AS (SELECT value FROM departure_lines LIMIT 1),
        k AS (SELECT string_split(value, ',') AS f FROM departure_lines WHERE value <> (SELECT value FROM h))
        SELECT f[4] AS origin, count(*) AS lines, count(DISTINCT f[5]) AS routes FROM k WHERE len(f) >= 5 GROUP BY 1""")
    assert len(got) == len(exact)
    for origin, lines, routes in exact.itertuples(index=False):
        assert got[origin][0] == lines and _close_count(got[origin][1], routes), origin


def test_distinct_customers_by_country(spark, folder):
    got = {r.Country: (r.lines, r.customers_estimate)
           for r in retail.distinct_customers_by_country(spark, folder).collect()}
    exact = duckdb_frame(folder, "SELECT Country, count(*), count(DISTINCT CustomerID) FROM retail_orders GROUP BY 1")
    assert len(got) == len(exact)
    for country, lines, customers in exact.itertuples(index=False):
        assert got[country][0] == lines and _close_count(got[country][1], customers), country
        if customers == 0:
            assert got[country][1] == 0


def test_distinct_junctions(spark, folder):
    got = {r.repertoire_id: r for r in genes.junction_diversity(spark, folder).collect()}
    exact = duckdb_frame(folder, """
        SELECT repertoire_id, count(*), count(*) FILTER (WHERE productive),
               count(DISTINCT junction_aa) FILTER (WHERE productive) FROM gene_calls GROUP BY 1""")
    for rep, seqs, prod, junctions in exact.itertuples(index=False):
        assert (got[rep].sequences, got[rep].productive) == (seqs, prod)
        assert _close_count(got[rep].junctions_estimate, junctions)


def test_bmi_quartiles(spark, folder):
    got = health.bmi_quartiles(spark, folder).collect()
    raw = duckdb_frame(folder, "SELECT Diabetes_012, BMI FROM health_indicators WHERE BMI IS NOT NULL")
    for row in got:
        cls = row.Diabetes_012
        values = raw[raw.Diabetes_012.isna()].BMI.tolist() if cls is None else \
            raw[raw.Diabetes_012 == cls].BMI.tolist()
        assert row.n == len(values)
        assert row.q25 <= row.q50 <= row.q75
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert _rank_ok(v, values, q), (cls, q)


def test_consumption_quantiles(spark, folder):
    got = segments.consumption_quantiles(spark, folder).collect()
    totals = duckdb_frame(folder, """
        SELECT c.Segment, sum(y.Consumption) AS t FROM yearmonth y JOIN card_customers c USING (CustomerID)
        WHERE c.Currency = 'CZK' AND y.Date BETWEEN '201301' AND '201312' GROUP BY c.Segment, y.CustomerID""")
    totals = totals[totals.t.notna()]
    assert len(got) == totals.Segment.nunique(dropna=False)
    for row in got:
        values = totals[totals.Segment.isna()].t.tolist() if row.Segment is None else \
            totals[totals.Segment == row.Segment].t.tolist()
        assert row.customers == len(values)
        assert _rank_ok(row.p50, values, 0.5) and _rank_ok(row.p90, values, 0.9)
        assert row.p50 <= row.p90
        assert np.isfinite(row.p90)
