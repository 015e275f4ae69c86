"""Returns against a plain ledger of every customer's purchases."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.plans import retail, returns


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_returns_take_back_earlier_purchases(spark, tables, tmp_path, table_set):
    root = f"{tables}/{table_set}"
    found = {r.StockCode: r for r in returns.run_returns_job(spark, root, str(tmp_path)).collect()}
    raw = {tuple(r) for r in retail.raw_lines(spark, root).collect()}
    events = []
    expected = defaultdict(lambda: [0, 0, 0, 0.0, 0.0])
    for invoice, code, _, quantity, date, price, customer, _ in raw:
        if not invoice.startswith("C") and quantity > 0 and price > 0:
            expected[code][0] += quantity
            expected[code][3] += quantity * price
            events.append((date, 0, 0.0, quantity, code, customer))
        elif invoice.startswith("C") and quantity < 0:
            events.append((date, 1, price, -quantity, code, customer))
    owned = defaultdict(int)
    for _, is_return, price, units, code, customer in sorted(events, key=lambda e: e[:4]):
        if not is_return:
            owned[customer, code] += units
            continue
        taken = min(units, owned[customer, code]) if customer is not None else 0
        owned[customer, code] -= taken
        row = expected[code]
        row[1], row[2], row[4] = row[1] + taken, row[2] + units - taken, row[4] + taken * price
    assert found.keys() == expected.keys()
    for code, (sold, back, unmatched, revenue, refunds) in expected.items():
        row = found[code]
        assert (row.sold, row.returned, row.unmatched) == (sold, back, unmatched), code
        assert (row.revenue, row.refunds) == pytest.approx((revenue, refunds))
        assert row.net_revenue == pytest.approx(revenue - refunds, abs=1e-4)
    assert sum(r.unmatched for r in spark.read.parquet(str(tmp_path / "unmatched_returns")).collect()) == \
        sum(row[2] for row in expected.values())


def test_tasks_stay_small_however_many_lines(spark):
    raw = spark.range(450_000).selectExpr(
        "if(id % 9 = 0, 'C', '') || id AS InvoiceNo", "string(id % 89) AS StockCode", "'LAMP' AS Description",
        "if(id % 9 = 0, -1, 2) AS Quantity", "timestamp_ntz'2011-01-01' + make_dt_interval(0, 0, 0, id) AS InvoiceDate",
        "double(3) AS UnitPrice", "id % 1009 AS CustomerID", "'France' AS Country")
    found = returns.matched_returns(raw)
    tasks = found.groupBy(F.spark_partition_id()).agg(F.count("*").alias("lines")).collect()
    assert sum(t.lines for t in tasks) == 50_000 and max(t.lines for t in tasks) < 20_000
    # Purchases and returns are sorted once together, the returns once more.
    assert found._jdf.queryExecution().executedPlan().toString().count("Sort [") == 2
