"""Small hand-built tables with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import churn, courses, flights, health, segments
from tessera.sources.tables import HEALTH_INDICATORS, SCHEMAS

HEADER = "date,delay,distance,origin,destination"


def _line(origin: str, i: int = 0) -> str:
    return f"0101{i:04d},-3,500,{origin},SFO"


def _write(spark, folder, name, rows, parts: int = 1):
    """Write ``rows`` as table ``name`` under ``folder`` in ``parts`` files."""
    df = spark.createDataFrame(rows, SCHEMAS[name])
    path = f"{folder}/{name}.parquet"
    if parts == 1:
        df.coalesce(1).write.mode("overwrite").parquet(path)
    else:
        size = -(-len(rows) // parts)
        for p in range(parts):
            chunk = spark.createDataFrame(rows[p * size:(p + 1) * size], SCHEMAS[name]).coalesce(1)
            chunk.write.mode("append").parquet(path)
    return folder


def test_flights_headers_and_placement(spark, tmp_path):
    lines = [HEADER, _line("ATL"), _line("SFO"), _line("JFK"), HEADER, _line("ATL"), _line("SFO"),
             _line("ORD"), _line("ATL")]
    root = _write(spark, str(tmp_path), "departure_lines", [(v,) for v in lines])
    got = {r.partition: (r.rows, r.pinned_rows) for r in flights.partition_placement(spark, root).collect()}
    assert got == {0: (3, 3), 1: (0, 0), 2: (2, 0), 3: (2, 0)}


@pytest.mark.parametrize("text", [False, True])
def test_flights_header_follows_an_empty_file(spark, tmp_path, text):
    folder = tmp_path / "departure_lines.parquet"
    rows = spark.createDataFrame([(HEADER,), (_line("ATL"),), (HEADER,), (_line("SFO"),)], "value string").coalesce(1)
    for part, frame in (("a b", rows.limit(0)), ("b", rows)):
        (frame.write.text if text else frame.write.parquet)(str(tmp_path / part))
        (file,) = (tmp_path / part).glob("part-*")
        folder.mkdir(exist_ok=True)
        (folder / f"{part}-{file.suffix[1:]}").write_bytes(file.read_bytes())
    root = str(folder) if text else str(tmp_path)
    assert flights.first_line(spark, root, text) == HEADER
    kept = flights.kept_lines(spark, root, text).orderBy("row_id").collect()
    assert [(r.row_id, r.value) for r in kept] == [(0, _line("ATL")), (1, _line("SFO"))]


def test_flights_odd_lines(spark, tmp_path):
    # Deliberately malformed flight lines, made up for the test.
    lines = [HEADER, _line(" ATL"), _line("atl"), '0101,1,2', _line('"ATL"'), HEADER + " ", _line("ATL"),
             "x,y,z,,w", _line("ATL") + "," + "junk" * 1000]
    root = _write(spark, str(tmp_path), "departure_lines", [(v,) for v in lines])
    placed = {r.row_id: r for r in flights.line_placement(spark, root).collect()}
    assert sorted(placed) == list(range(8))
    assert placed[2].origin is None and placed[2].partition == 2 % 3 + 1
    assert placed[6].origin == "" and placed[6].partition == 6 % 3 + 1
    assert [i for i, r in placed.items() if r.partition == 0] == [5, 7]
    bad = {r.row_id: r.reason for r in flights.bad_lines(spark, root).collect()}
    assert bad == {0: "origin", 1: "origin", 2: "field_count", 3: "origin", 4: "date",
                   6: "date", 7: "field_count"}


@pytest.mark.parametrize("broadcast", [1 << 20, 0])
def test_storage_order_numbering_over_files_and_blocks(spark, tmp_path, monkeypatch, broadcast):
    from tessera.operators import lookup
    from tessera.operators.sequence import number_in_storage_order
    from tessera.sources.tables import read_table
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast)
    lines = []
    for i in range(300):
        lines.append(HEADER if i % 37 == 0 else _line("ATL" if i % 5 else "SFO", i))
    root = _write(spark, str(tmp_path), "departure_lines", [(v,) for v in lines], parts=4)
    df = read_table(spark, root, "departure_lines")
    numbered = number_in_storage_order(df, F.col("value") != HEADER, block_rows=16)
    files = sorted(df.inputFiles())
    expected = []
    for f in files:
        expected += [r.value for r in spark.read.parquet(f).collect()]
    expected = [v for v in expected if v != HEADER]
    got = [r.value for r in numbered.orderBy("row_id").collect()]
    assert got == expected
    ids = [r.row_id for r in numbered.orderBy("row_id").collect()]
    assert ids == list(range(len(expected)))


def test_courses_edge_cases(spark, tmp_path):
    def ts(y, m, d):
        return dt.datetime(y, m, d, tzinfo=dt.timezone.utc)
    rows = [(1, "Spark Basics", 4.9, ts(2018, 1, 1), 10), (2, "PySPARK Interviews", 4.66, ts(2019, 5, 1), 11),
            (3, "Sparkling Wine", None, ts(2020, 1, 1), 10), (4, "Spark Interview Prep", 4.74, ts(2018, 6, 1), 99),
            (5, "Interviewing 101", 4.25, ts(2021, 1, 1), 10), (6, None, 4.0, None, None)]
    root = _write(spark, str(tmp_path), "courses", rows)
    _write(spark, root, "instructors", [(10, "Ten", "Lecturer"), (11, "Eleven", "Engineer")])
    top = courses.top_spark_instructor(spark, root).collect()
    assert [(r.display_name, r.job_title) for r in top] == [("Eleven", "Engineer")]
    ranked = courses.interview_course_ranking(spark, root).orderBy("position").collect()
    assert [(r.id, r.course_rating, r.position) for r in ranked] == [(2, 4.7, 1), (4, 4.7, 2), (5, 4.3, 3)]
    assert courses.catalog(spark, root).count() == 4
    best = {r.instructors_id: (r.courses, r.id) for r in courses.instructor_top_course(spark, root).collect()}
    assert best == {10: (3, 1), 11: (1, 2), 99: (1, 4)}


def test_half_way_ratings_round_up(spark):
    df = spark.createDataFrame([(1, "interview", 4.25), (2, "interview", 4.35), (3, "interview", None)],
                               "id long, title string, rating double").withColumn("created", F.current_timestamp())
    got = {r.id: r.course_rating for r in courses.ranked_courses(df).collect()}
    assert got == {1: 4.3, 2: 4.4, 3: None}


def _cards(spark, folder, extra_customers=(), extra_months=()):
    customers = [(1, "SME", "CZK"), (2, "SME", "CZK"), (3, "LAM", "CZK"), (4, "KAM", "CZK"), (5, "KAM", "EUR"),
                 *extra_customers]
    months = [(1, "201301", 10.0), (1, "201312", 20.0), (1, "201401", -500.0), (2, "201306", 30.0),
              (3, "201305", -5.0), (4, "201307", 100.0), (5, "201307", 1.0), *extra_months]
    _write(spark, folder, "card_customers", customers)
    _write(spark, folder, "yearmonth", months)
    return folder


def test_segment_gaps_edge_cases(spark, tmp_path):
    root = _cards(spark, str(tmp_path / "a"))
    gaps = {r.difference_type: r.difference_value for r in segments.segment_gaps(spark, root).collect()}
    assert gaps == {"SME-LAM": 35.0, "LAM-KAM": -105.0, "KAM-SME": 70.0}
    row = segments.segment_gaps_sql(spark, root).first()
    assert (row.diff_SME_LAM, row.diff_LAM_KAM, row.diff_KAM_SME) == (35.0, -105.0, 70.0)
    mins = {r.Segment: r.CustomerID for r in segments.segment_minimum_customers(spark, root).collect()}
    assert mins == {"SME": 1, "LAM": 3, "KAM": 4}

    root = _cards(spark, str(tmp_path / "b"), [(6, "LAM", "CZK")], [(6, "201302", None), (6, "2013-05", 1.0)])
    gaps = {r.difference_type: r.difference_value for r in segments.segment_gaps(spark, root).collect()}
    assert gaps == {"SME-LAM": None, "LAM-KAM": None, "KAM-SME": 70.0}
    bad = {(r.CustomerID, r.Date): r.reason for r in segments.yearmonth_quarantine(spark, root).collect()}
    assert bad == {(6, "201302"): "consumption", (6, "2013-05"): "date"}


def test_segment_year_gaps_cover_every_year(spark, tmp_path):
    root = _cards(spark, str(tmp_path))
    rows = segments.segment_year_gaps(spark, root).collect()
    by_year = {(r.year, r.difference_type): r.difference_value for r in rows}
    assert by_year[(2013, "SME-LAM")] == 35.0
    assert by_year[(2014, "SME-LAM")] is None and by_year[(2014, "KAM-SME")] is None
    assert len(rows) == 6


def test_health_shares_and_means(spark, tmp_path):
    classes = [0.0, 0.0, 0.0, 1.0, 2.0, 2.0]
    bmi = [20.0, 22.0, None, 28.0, 30.0, 34.0]
    rows = []
    for c, b in zip(classes, bmi):
        values = {name: 1.0 for name in HEALTH_INDICATORS}
        values["BMI"] = b
        rows.append((c, *[values[n] for n in HEALTH_INDICATORS]))
    root = _write(spark, str(tmp_path), "health_indicators", rows)
    report = {r.Diabetes_012: r for r in health.class_report(spark, root).collect()}
    assert [report[c].percentage for c in (0.0, 1.0, 2.0)] == [0.5, 0.166667, 0.333333]
    assert [report[c].avg_BMI for c in (0.0, 1.0, 2.0)] == [21.0, 28.0, 32.0]
    trend = {(r.indicator, r.Diabetes_012): r.direction for r in health.class_trend(spark, root).collect()}
    assert trend[("BMI", 0.0)] is None and trend[("BMI", 1.0)] == "up" and trend[("HighBP", 2.0)] == "flat"
    assert {r.reason: r.rows for r in health.row_validation(spark, root).collect()} == {"range": 1, "valid": 5}


# Telecom export rows made up for the tests.
def _telco(customer, churn_label="No", tenure=5, service="DSL", contract="Month-to-month", charges="10.5",
           dependents="No"):
    return (customer, "Female", 0, "No", dependents, tenure, "Yes", "No", service, "No", "No", "No", "No",
            "No", "No", contract, "No", "Mailed check", 20.0, charges, churn_label)


def test_churn_cohort_rules(spark, tmp_path):
    rows = [_telco("a", charges=" "), _telco("b", churn_label="yes"), _telco("c", tenure=None),
            _telco("d", service=None), _telco("e", churn_label="Yes", charges=" 12.5 "),
            _telco("f", contract="month-to-month"), _telco("g", tenure=0, charges="N/A"),
            _telco("h", service="No")]
    root = _write(spark, str(tmp_path), "telco_customers", rows)
    cohort = {r.customerID: r for r in churn.churn_cohort(spark, root).collect()}
    assert sorted(cohort) == ["a", "e", "g"]
    assert cohort["a"].TotalCharges_num is None and cohort["e"].TotalCharges_num == 12.5
    assert cohort["e"].churn == 1 and cohort["a"].tenure == 5.0
    reasons = {r.customerID: r.reason for r in churn.churn_quarantine(spark, root).collect()}
    assert reasons == {"a": "total_charges", "b": "churn_label", "c": "tenure", "d": "internet_service",
                       "f": "contract"}


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # Made-up text values chosen to stress CSV quoting.
    rows = [_telco("x1", charges=None), _telco("x2", charges=""), _telco("x3", charges=" "),
            _telco('q"uote,comma', charges="ü, ñ"), _telco("x4\nnewline", charges="1e5")]
    raw = spark.createDataFrame(rows, SCHEMAS["telco_customers"])
    cohort = churn.silver_cohort(raw)
    back = churn.csv_round_trip(cohort, str(tmp_path / "csv"))
    assert back.schema == cohort.schema
    assert sorted(back.collect()) == sorted(cohort.collect())


def test_one_hot_replaces_columns_in_place(spark):
    df = spark.createDataFrame([("a", "Yes", 1), ("b", None, 2), ("c", "No", 3)], "id string, Dependents string, n int")
    out = churn.one_hot(df, [("Dependents", "dependents")])
    assert out.columns == ["id", "dependents_No", "dependents_Yes", "n"]
    assert {r.id: (r.dependents_No, r.dependents_Yes) for r in out.collect()} == {
        "a": (0.0, 1.0), "b": (0.0, 0.0), "c": (1.0, 0.0)}


def test_text_lines_number_like_the_table(spark, tables, tmp_path):
    from tessera.sources.tables import read_table
    root = f"{tables}/sf0.01"
    lines = read_table(spark, root, "departure_lines")
    text_dir = str(tmp_path / "text")
    # Several files, each read in several splits.
    lines.repartition(1).write.option("maxRecordsPerFile", 20000).text(text_dir)
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        from_text = flights.line_placement(spark, text_dir, text=True)
        assert spark.read.text(text_dir).rdd.getNumPartitions() > 1
        expected = flights.line_placement(spark, root)
        assert from_text.count() == expected.count()
        assert from_text.exceptAll(expected).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
