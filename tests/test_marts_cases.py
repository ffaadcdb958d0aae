"""Marts and windows on small hand-built status and disruption rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from railpulse.operators import aggregates, marts, reports, staging, windows
from railpulse.schemas import LINE_STATUS, STATION_DISRUPTIONS
from pyspark.sql import types as T


def nullable(schema: T.StructType) -> T.StructType:
    """The same columns, all nullable: raw files do not enforce NOT NULL."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])

UTC = dt.timezone.utc


def status_rows(spark, rows):
    """rows: (id, line_id, line_name, severity, category, ingested_at)."""
    full = [(i, lid, name, sev, None, None, cat, None, ts) for i, lid, name, sev, cat, ts in rows]
    return spark.createDataFrame(full, nullable(LINE_STATUS))


def disruption_rows(spark, rows):
    """rows: (id, station_id, station_name, ingested_at)."""
    full = [(i, sid, name, "Lift Fault", "RealTime", None, None, ts) for i, sid, name, ts in rows]
    return spark.createDataFrame(full, nullable(STATION_DISRUPTIONS))


def day(d, h=8):
    return dt.datetime(2024, 1, d, h, 0, tzinfo=UTC)


def test_previous_observed_day_and_exact_change(spark):
    rows = [(1, "a", "A", 1, None, day(1)), (2, "a", "A", 1, None, day(1)), (3, "a", "A", 2, None, day(1)),
            (4, "a", "A", 1, None, day(3)), (5, "a", "A", 2, None, day(3)), (6, "a", "A", 2, None, day(3))]
    m = marts.mart_disruption_trends(staging.stg_line_status(status_rows(spark, rows)))
    got = {r.trend_date: r for r in m.collect()}
    first, third = got[dt.date(2024, 1, 1)], got[dt.date(2024, 1, 3)]
    assert first.prev_day_severity is None and first.severity_change is None
    assert abs(third.prev_day_severity - 4 / 3) < 1e-12
    assert third.severity_change == Decimal("0.33")
    assert third.avg_severity == Decimal("1.67")


def test_rate_counts_readings_above_six(spark):
    rows = [(i, "a", "A", 6, None, day(2)) for i in range(15)] + [(99, "a", "A", 7, None, day(2))]
    m = marts.mart_line_performance(staging.stg_line_status(status_rows(spark, rows))).collect()[0]
    assert m.disrupted_readings == 1 and m.disruption_rate_pct == Decimal("6.3")
    assert m.status_readings == 16 and m.disruption_types == 1


def test_renamed_line_keeps_one_row_per_name_and_latest_breaks_ties_by_name(spark):
    rows = [(1, " CENTRAL", "central", 10, None, day(4)), (2, "central", "Central Line", 9, "RealTime", day(4)),
            (3, "central", "central", 10, None, day(3))]
    stg = staging.stg_line_status(status_rows(spark, rows))
    hourly = marts.mart_line_performance(stg)
    assert hourly.count() == 3
    latest = windows.latest_per_line(hourly).collect()
    assert len(latest) == 1 and latest[0].line_name == "Central" and latest[0].ingested_hour.day == 4


def test_null_hour_counts_as_newest(spark):
    rows = [(1, "a", "A", 10, None, day(4)), (2, "a", "A", 5, None, None)]
    latest = windows.latest_per_line(marts.mart_line_performance(staging.stg_line_status(status_rows(spark, rows))))
    r = latest.collect()[0]
    assert r.ingested_hour is None and r.health_score == Decimal("75.0")


def test_ranks_share_ties_and_leave_gaps_and_grades(spark):
    totals = [("s1", 16), ("s2", 16), ("s3", 15), ("s4", 6), ("s5", 5)]
    rows, i = [], 0
    for sid, n in totals:
        for k in range(n):
            i += 1
            rows.append((i, sid, None, day(1 + k % 20)))
    m = marts.mart_station_reliability(staging.stg_station_disruptions(disruption_rows(spark, rows)))
    got = {r.station_id: r for r in m.collect()}
    assert [got[s].disruption_rank for s, _ in totals] == [1, 1, 3, 4, 5]
    assert [got[s].reliability_grade for s, _ in totals] == ["Poor", "Poor", "Fair", "Fair", "Good"]
    assert got["s1"].station_name == "Unknown Station"


def test_daily_mean_of_41_over_40_days_rounds_up(spark):
    start = dt.datetime(2024, 1, 1, 9, tzinfo=UTC)
    rows = [(i, "x", "X", start + dt.timedelta(days=i)) for i in range(40)] + [(100, "x", "X", start)]
    m = marts.mart_station_reliability(staging.stg_station_disruptions(disruption_rows(spark, rows))).collect()[0]
    assert (m.total_disruptions, m.days_with_disruptions, m.max_daily_disruptions) == (41, 40, 2)
    assert m.avg_daily_disruptions == Decimal("1.03")


def test_one_station_id_with_two_names_gives_two_rows(spark):
    rows = [(1, "ABC", "Alpha", day(1)), (2, "abc ", "Alpha Road", day(1))]
    m = marts.mart_station_reliability(staging.stg_station_disruptions(disruption_rows(spark, rows)))
    assert sorted(r.station_name for r in m.collect()) == ["Alpha", "Alpha Road"]


def test_network_kpis_are_zero_on_empty_input(spark):
    empty_status = status_rows(spark, [])
    empty_disruptions = disruption_rows(spark, [])
    stg = staging.stg_line_status(empty_status)
    latest = windows.latest_per_line(marts.mart_line_performance(stg))
    stations = marts.mart_station_reliability(staging.stg_station_disruptions(empty_disruptions))
    r = reports.network_kpis(latest, empty_status, stations).collect()[0]
    assert tuple(r) == (0, 0, 0, 0)


def test_hourly_and_daily_readings_sum_to_staged_rows(spark, sf001):
    from railpulse.plans.models import Models

    m = Models(spark, sf001)
    staged = m.stg_line_status.count()
    assert aggregates.hourly_line_stats(m.stg_line_status).agg({"status_readings": "sum"}).first()[0] == staged
    assert aggregates.daily_line_stats(m.stg_line_status).agg({"total_readings": "sum"}).first()[0] == staged
    scores = m.mart_line_performance.agg({"health_score": "min"}).first()[0], \
        m.mart_line_performance.agg({"health_score": "max"}).first()[0]
    assert Decimal(0) <= scores[0] <= scores[1] <= Decimal(100)


def test_top_stations_cut_through_ties(spark, sf001):
    from railpulse.plans.models import Models

    league = reports.station_league(Models(spark, sf001).mart_station_reliability)
    top = reports.top_stations(league).collect()
    assert len(top) == 20
    assert [r.disruption_rank for r in top] == sorted(r.disruption_rank for r in top)
