"""Column functions on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from railpulse.functions import (
    disruption_rate, health_score, hour_of_day, normalize_key, parse_iso_instant, reliability_grade,
    round_ratio, service_status, title_case, utc_date, utc_hour, wait_minutes,
)
from railpulse.functions.measures import raw_health_score

UTC = dt.timezone.utc


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("out")).collect()]


def test_title_case_capitalises_every_letter_digit_run(spark):
    rows = [("hammersmith-city",), ("king's cross",), ("1st x_y",), ("",), (None,), ("  padded ",), ("ÉCOLE du nord",)]
    out = one(spark, title_case("s"), rows, "s string")
    assert out == ["Hammersmith-City", "King'S Cross", "1st X_Y", "", None, "  Padded ", "École Du Nord"]


def test_normalize_key_trims_only_ordinary_spaces(spark):
    rows = [(" ABC ",), ("abc ",), ("AbC",), (None,)]
    assert one(spark, normalize_key("s"), rows, "s string") == ["abc", "abc ", "abc", None]


def test_parse_iso_instant_accepts_full_instants_only(spark):
    rows = [("2024-01-15T14:32:00Z",), ("2024-01-15T14:32:00+01:00",), ("bad",), ("14:32",), ("",), ("2025",),
            ("20240115T143200Z",), ("2024-01-15T14:32:00.123456789Z",), ("2024-01-15T14:32:00",),
            ("2024-02-30T10:00:00Z",), (None,), ("2024-01-15T14:32:00-05:30",)]
    out = one(spark, parse_iso_instant("s"), rows, "s string")
    want = [dt.datetime(2024, 1, 15, 14, 32), dt.datetime(2024, 1, 15, 13, 32), None, None, None, None,
            dt.datetime(2024, 1, 15, 14, 32), dt.datetime(2024, 1, 15, 14, 32, 0, 123456),
            dt.datetime(2024, 1, 15, 14, 32), None, None, dt.datetime(2024, 1, 15, 20, 2)]
    assert out == want


def test_round_ratio_is_exact_and_rounds_halves_away_from_zero(spark):
    rows = [(41, 40), (1, 3), (-5, 2), (5, 2), (0, 0), (100, 16), (None, 1), (4, 3)]
    assert one(spark, round_ratio("n", "d", 2), rows, "n long, d long") == [
        Decimal("1.03"), Decimal("0.33"), Decimal("-2.50"), Decimal("2.50"), None, Decimal("6.25"), None,
        Decimal("1.33")]
    assert one(spark, round_ratio("n", "d", 1), [(100, 16), (-1, 20), (1, 20)], "n long, d long") == [
        Decimal("6.3"), Decimal("-0.1"), Decimal("0.1")]


def test_health_score_and_labels_on_band_edges(spark):
    # (severity sum, readings)
    rows = [(0, 1), (6, 1), (9, 1), (20, 1), (25, 1), (-5, 1), (1603, 100), (1601, 100), (401, 100), (10, 1)]
    df = spark.createDataFrame(rows, "s long, n long")
    got = df.select(health_score("s", "n").alias("h"), service_status(raw_health_score("s", "n")).alias("l")).collect()
    assert [float(r.h) for r in got] == [100.0, 70.0, 55.0, 0.0, 0.0, 100.0, 19.9, 20.0, 80.0, 50.0]
    assert [r.l for r in got] == ["Good", "Minor Issues", "Minor Issues", "Suspended", "Suspended", "Good",
                                  "Suspended", "Severe Disruption", "Good", "Minor Issues"]


def test_disruption_rate_is_null_without_readings(spark):
    rows = [(10, 100), (0, 100), (50, 50), (0, 0), (1, 16)]
    out = one(spark, disruption_rate("k", "n"), rows, "k long, n long")
    assert out == [Decimal("10.0"), Decimal("0.0"), Decimal("100.0"), None, Decimal("6.3")]


def test_reliability_grades(spark):
    rows = [(16,), (16,), (15,), (6,), (5,), (0,), (1,)]
    assert one(spark, reliability_grade("t"), rows, "t long") == ["Poor", "Poor", "Fair", "Fair", "Good",
                                                                     "Excellent", "Good"]


def test_wait_minutes(spark):
    rows = [(3,), (9,), (120,), (600,), (90,), (150,)]
    assert one(spark, wait_minutes("w"), rows, "w int") == [Decimal("0.1"), Decimal("0.2"), Decimal("2.0"),
                                                              Decimal("10.0"), Decimal("1.5"), Decimal("2.5")]


def test_time_buckets_are_utc_whatever_the_session_zone(spark):
    ts = dt.datetime(2024, 1, 15, 23, 59, 59, tzinfo=UTC)
    df = spark.createDataFrame([(ts,), (None,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = df.select(utc_hour("t").alias("h"), utc_date("t").alias("d"), hour_of_day("t").alias("k"),
                        F.unix_micros(utc_hour("t")).alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0].d == dt.date(2024, 1, 15) and got[0].k == 23
    assert got[0].m == int(dt.datetime(2024, 1, 15, 23, tzinfo=UTC).timestamp()) * 1_000_000
    assert got[1].h is None and got[1].d is None and got[1].k is None
