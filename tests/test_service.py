"""Incidents, waits, unusual hours and the run log on small made-up rows."""

from __future__ import annotations

import datetime as dt

from railpulse.operators import service, staging
from railpulse.plans import schedule
from railpulse.schemas import LINE_ARRIVALS
from tests.test_ingest_cases import directory, landed, line
from tests.test_marts_cases import day, disruption_rows, nullable, status_rows


def arrival_rows(spark, rows):
    """rows: (line_id, station_id, wait, ingested_at)."""
    full = [(i, None, lid, None, sid, "Stop", None, None, None, wait, None, ts) for i, (lid, sid, wait, ts) in enumerate(rows)]
    return staging.stg_line_arrivals(spark.createDataFrame(full, nullable(LINE_ARRIVALS)))


def test_an_incident_ends_after_more_than_the_gap(spark):
    first, tick = day(1), dt.timedelta(microseconds=1)
    times = [first, first, day(2), day(3) + tick, None]
    rows = disruption_rows(spark, [(i, " A1", "Stop", t) for i, t in enumerate(times)] + [(9, None, "Stop", first)])
    got = service.disruption_incidents(staging.stg_station_disruptions(rows)).orderBy("first_seen")
    got = got.selectExpr("station_id", "description", "unix_micros(last_seen) - unix_micros(first_seen)", "polls").collect()
    assert [tuple(r) for r in got] == [("a1", "", 86_400_000_000, 2), ("a1", "", 0, 1)]


def test_next_wait_counts_once_a_poll(spark):
    stg = arrival_rows(spark, [("L", "S", 60, day(1)), ("l ", "s", 300, day(1)), ("l", "s", 121, day(2)), ("l", "s", 0, day(3)),
                               ("l", "s", 5, None)])
    assert [tuple(r) for r in service.mart_station_waits(stg).collect()] == [("l", "s", 8, 2, 90.5, 121)]


def test_waits_are_compared_in_hours_with_any_disruption(spark):
    stg = arrival_rows(spark, [("l", "a", 100, day(1)), ("l", "a", 50, day(2)), ("l", "b", 30, day(1)), ("l", "a", 7, day(3))])
    rows = disruption_rows(spark, [(1, "A", "A", day(1)), (2, "a", "A", day(1)), (3, "c", "C", day(2))])
    got = service.waits_during_disruptions(stg, staging.stg_station_disruptions(rows)).orderBy("station_id").collect()
    assert [tuple(r) for r in got] == [("a", 1, 1, 100.0, 50.0), ("b", 0, 1, None, 30.0)]


def test_only_far_hours_are_unusual(spark):
    rows = [(d, "x", "X", 20 if d == 20 else 5, None, day(d)) for d in range(1, 21)]
    rows += [(100 + d, "same", "Same", 7, None, day(d)) for d in range(1, 21)] + [(200, "once", "Once", 20, None, day(1))]
    got = service.line_anomalies(status_rows(spark, rows)).selectExpr("line_id", "day(ingested_hour)", "usual_severity").collect()
    assert [tuple(r) for r in got] == [("x", 20, 5.75)]


def test_run_log_and_gated_marts(spark, scratch_dir):
    good = [line("central", "Central", [{"statusSeverity": 10}])]
    arrivals = [{"lineId": f"l{i}", "naptanId": "s", "stationName": "Stop", "timeToStation": 60} for i in range(8)]
    stop = [{"stationAtcoCode": "HUB1", "type": "Closure"}]
    rows = [("line_status", 1, 0, 200, good), ("line_status", 1, 0, 200, good),
            ("line_status", 2, 0, 200, [line("central", "Central", [{"statusSeverity": 21}])]),
            ("line_status", 3, 0, 200, [line("central", "Central", [{"statusSeverity": None}])]),
            ("line_status", 4, 0, 500, None), ("line_status", 5, 0, 200, "[{"), ("line_status", 6, 0, 200, []),
            ("line_arrivals", 1, 0, 200, arrivals), ("line_arrivals", 2, 0, 200, arrivals[1:]), ("line_arrivals", 3, 0, 404, None)]
    polls = {1: [(404, None)] * 5, 2: [(200, stop)] + [(404, None)] * 4, 3: [(200, [])] * 5, 4: [(200, stop)] * 4 + [(503, None)]}
    rows += [("station_disruptions", b, r, *answer) for b, answers in polls.items() for r, answer in enumerate(answers)]
    log = schedule.run_polls(spark, landed(spark, rows), directory(spark), scratch_dir, database="run_log_marts")
    assert {(r.feed, r.batch_id): (r.rows_appended, r.outcome) for r in log.collect()} == {
        ("line_status", 1): (1, "refreshed"), ("line_status", 2): (1, "invalid"), ("line_status", 3): (0, "failed"),
        ("line_status", 4): (0, "failed"), ("line_status", 5): (0, "failed"), ("line_status", 6): (0, "invalid"),
        ("line_arrivals", 1): (8, "refreshed"), ("line_arrivals", 2): (7, "invalid"), ("line_arrivals", 3): (0, "failed"),
        ("station_disruptions", 1): (0, "invalid"), ("station_disruptions", 2): (1, "refreshed"),
        ("station_disruptions", 3): (0, "refreshed"), ("station_disruptions", 4): (0, "failed")}
    # The invalid poll came after the last refresh, so its reading is not in the mart.
    assert spark.table("run_log_marts.mart_line_performance").agg({"max_severity": "max"}).first()[0] == 10
    assert spark.table("stg_line_arrivals").count() == 8
    results = spark.read.parquet(f"{scratch_dir}/tests/*")
    assert results.where("not passed").count() == 0
    # Each refresh has its results, of the feed that it belongs to.
    assert {(r.model, r.batch_id) for r in results.where("model like 'stg%'").collect()} == {
        ("stg_line_status", 1), ("stg_line_arrivals", 1), ("stg_station_disruptions", 2), ("stg_station_disruptions", 3)}


def test_no_polls_leave_an_empty_log(spark, scratch_dir):
    log = schedule.run_polls(spark, landed(spark, []), directory(spark), scratch_dir, database="no_marts")
    assert log.columns == ["feed", "batch_id", "rows_appended", "outcome"] and log.count() == 0
