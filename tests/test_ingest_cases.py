"""Ingestion from hand-made landed responses.

The JSON bodies below are made up for the tests; they imitate the feeds'
shapes, including absent keys, explicit nulls, lone objects and junk.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.plans import ingest
from railpulse.sources import landing, tables

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 15, 12, 0, 5, tzinfo=UTC)


def landed(spark, rows):
    """rows: (feed, batch_id, response_no, http_status, body)."""
    full = [(f, b, r, T0 + dt.timedelta(seconds=r), s, body if isinstance(body, str) or body is None
             else json.dumps(body)) for f, b, r, s, body in rows]
    return spark.createDataFrame(full, schemas.FEED_RESPONSES)


def directory(spark):
    return spark.createDataFrame([("HUB2", "Hub Two's"), ("HUB1", "Hub One")],
                                 schemas.STATION_DIRECTORY)


def line(id_, name, statuses=..., **extra):
    rec = {"$type": "Line", "modeName": "tube"}
    if id_ is not ...:
        rec["id"] = id_
    if name is not ...:
        rec["name"] = name
    if statuses is not ...:
        rec["lineStatuses"] = statuses
    rec.update(extra)
    return rec


def test_lone_object_is_one_record_and_other_values_give_none(spark):
    df = landed(spark, [
        ("line_status", 1, 0, 200, line("central", "Central", [{"statusSeverity": 10}])),
        ("line_status", 2, 0, 200, "3"),
        ("line_status", 3, 0, 200, "[{\"id\": \"x\""),
        ("line_status", 4, 0, 500, None),
    ])
    p = landing.read_payloads(df).collect()
    assert [(r.batch_id, r.record_no, r.record_key) for r in p] == [(1, 0, "central")]
    assert p[0].n_keys == 5


def test_status_entries_defaults_and_rejection(spark):
    body = [
        line("central", "Central", [{"statusSeverity": 10, "statusSeverityDescription": "Good Service"},
                                     {"statusSeverity": 9, "reason": "r", "disruption": {"category": "PlannedWork"}}]),
        line("empty", "Empty", []),
        line("absent", "Absent"),
        line(..., ..., [{"statusSeverityDescription": "No key"}]),
    ]
    bad = [line("jubilee", "Jubilee", [{"statusSeverity": None}])]
    null_list = [line("victoria", "Victoria", None)]
    df = landed(spark, [("line_status", 10, 0, 200, body), ("line_status", 11, 0, 200, bad),
                        ("line_status", 12, 0, 200, null_list), ("line_status", 10, 0, 200, body)])
    flat = ingest.flatten_line_status(df).orderBy("batch_id", "record_no", "entry_no").collect()
    assert [(r.batch_id, r.line_id, r.status_severity) for r in flat] == [
        (10, "central", 10), (10, "central", 9), (10, "", 0), (11, "jubilee", None)]
    assert flat[1].disruption_category == "PlannedWork" and flat[0].disruption_category is None
    enforce = {r.batch_id: (r.null_values, r.accepted) for r in ingest.enforce_required(df).collect()}
    assert enforce == {10: (0, True), 11: (1, False), 12: (1, False)}
    rows = ingest.line_status_rows(df).orderBy("id").collect()
    assert [(r.id, r.batch_id, r.record_no, r.entry_no) for r in rows] == [(1, 10, 0, 0), (2, 10, 0, 1), (3, 10, 3, 0)]
    states = {(r.batch_id, r.record_no, r.entry_no): r.key_state for r in ingest.json_field_default(df).collect()}
    assert states[(10, 3, 0)] == "absent" and states[(11, 0, 0)] == "null" and states[(10, 0, 0)] == "value"


def test_stamp_ids_are_gap_free_across_polls(spark):
    polls = [("line_status", b, 0, 200, [line(f"l{b}", "L", [{"statusSeverity": 1}] * (b % 3 + 1))])
             for b in range(20, 40)]
    stamped = ingest.stamp_batch(landed(spark, polls)).orderBy("batch_id", "record_no", "entry_no").collect()
    assert [r.id for r in stamped] == list(range(1, len(stamped) + 1))
    assert all(r.ingested_at is not None for r in stamped)


def test_arrivals_waits_times_and_poll_rejection(spark):
    preds = [{"lineId": "central", "naptanId": "STN1", "stationName": "One", "expectedArrival": "2024-01-15T14:32:00Z"},
             {"lineId": "central", "naptanId": "STN1", "stationName": "One", "timeToStation": -1},
             {"lineId": "central", "naptanId": "STN1", "stationName": "One", "timeToStation": 0,
              "expectedArrival": "2024-01-15T14:32:00+01:00"},
             {"lineId": "central", "naptanId": "STN1", "stationName": "One", "timeToStation": 3, "expectedArrival": "bad"},
             {"timeToStation": 9, "expectedArrival": "14:32"}]
    df = landed(spark, [("line_arrivals", 5, 0, 200, preds),
                        ("line_arrivals", 6, 0, 200, [{"lineId": "x", "timeToStation": None}]),
                        ("line_arrivals", 7, 0, 200, [{"lineId": None, "naptanId": "A", "stationName": "A",
                                                       "timeToStation": 5}])])
    rows = ingest.line_arrival_rows(df).orderBy("id").collect()
    assert [(r.batch_id, r.record_no, r.time_to_station) for r in rows] == [(5, 2, 0), (5, 3, 3), (5, 4, 9)]
    assert rows[0].expected_arrival == dt.datetime(2024, 1, 15, 13, 32)
    assert rows[1].expected_arrival is None and rows[2].line_id == "" and rows[2].station_name == ""
    metrics = {(r.batch_id, r.line_id): (r.kept, r.dropped) for r in ingest.ingest_metrics(df).collect()}
    assert metrics[(5, "central")] == (2, 2) and metrics[(5, "")] == (1, 0)
    flat = ingest.flatten_arrivals(df).filter(F.col("batch_id") == 6).collect()
    assert len(flat) == 1 and flat[0].time_to_station is None


def test_disruptions_merge_responses_and_resolve_names(spark):
    ok = [{"stationAtcoCode": "HUB2", "type": "Lift Fault", "affectedStops": [
        {"atcoCode": "hub2", "commonName": "Hub 2"}, {"atcoCode": "UNKNOWN1", "commonName": "Somewhere"},
        {"commonName": "No code"}]},
        {"stationAtcoCode": "NOPE", "affectedStops": []},
        {"stationAtcoCode": "HUB1"}]
    df = landed(spark, [
        ("station_disruptions", 100, 0, 200, ok), ("station_disruptions", 100, 1, 404, None),
        ("station_disruptions", 100, 2, 200, []),
        ("station_disruptions", 101, 0, 200, ok), ("station_disruptions", 101, 1, 500, None),
        ("station_disruptions", 102, 0, 200, [{"stationAtcoCode": None}]),
    ])
    merged = {r.batch_id: (r.responses, r.failed, r.records) for r in landing.merge_response_batches(df).collect()}
    assert merged == {100: (3, False, 3), 101: (2, True, 0), 102: (1, False, 1)}
    rows = ingest.station_disruption_rows(df, directory(spark)).orderBy("id").collect()
    assert [r.batch_id for r in rows] == [100] * 5
    assert [(r.station_id, r.station_name) for r in rows] == [
        ("hub2", "Hub Two's"), ("UNKNOWN1", "Somewhere"), ("", "No code"),
        ("NOPE", "Unknown Station"), ("HUB1", "Hub One")]
    assert rows[0].ingested_at == T0.replace(tzinfo=None)


def test_values_of_the_wrong_kind_reject_their_poll(spark):
    good = [{"statusSeverity": 10}]
    status = {1: [line("a", "A", good)], 2: [line("a", "A", [{"statusSeverity": "n/a"}])], 3: [line("a", "A", ["closed"])],
              4: [line("a", "A", "closed")], 5: [line("a", "A", good), "closed"], 6: [line(None, "A", []), line("a", "A", good)]}
    df = landed(spark, [("line_status", k, 0, 200, v) for k, v in status.items()])
    assert {r.batch_id for r in ingest.line_status_rows(df).collect()} == {1}
    stop = {"lineId": "a", "naptanId": "S", "stationName": "S"}
    arrivals = {1: [{**stop, "timeToStation": 5}], 2: [{**stop, "timeToStation": "soon"}], 3: [{**stop, "timeToStation": 5}, "x"]}
    df = landed(spark, [("line_arrivals", k, 0, 200, v) for k, v in arrivals.items()])
    assert {r.batch_id for r in ingest.line_arrival_rows(df).collect()} == {1}
    disruptions = {1: [{"stationAtcoCode": "S"}], 2: [{"stationAtcoCode": "S", "affectedStops": "all"}], 3: ["x"],
                   4: [{"stationAtcoCode": "S", "affectedStops": ["x"]}]}
    df = landed(spark, [("station_disruptions", k, 0, 200, v) for k, v in disruptions.items()])
    assert {r.batch_id for r in ingest.station_disruption_rows(df, directory(spark)).collect()} == {1}


def test_one_response_with_many_records_keeps_its_order(spark):
    body = [line(f"l{n}", "L", [{"statusSeverity": n % 20}] * (n % 3)) for n in range(20_000)]
    rows = ingest.line_status_rows(landed(spark, [("line_status", 1, 0, 200, body)])).orderBy("id").collect()
    assert [(r.id, r.record_no, r.entry_no) for r in rows] == [
        (k, n, e) for k, (n, e) in enumerate(((n, e) for n in range(20_000) for e in range(n % 3)), 1)]


def test_a_gated_refresh_that_runs_twice_reports_each_feed_once(spark, scratch_dir):
    from railpulse.streaming.gated import GatedRefresh

    stop = [{"stationAtcoCode": "HUB1"}]
    batch = landed(spark, [("line_status", 1, 0, 200, [line("a", "A", [{"statusSeverity": 10}])]),
                           ("line_arrivals", 2, 0, 200, [{"lineId": "a", "timeToStation": 60}])]
                   + [("station_disruptions", 3, n, 200, stop) for n in range(5)])
    refresh = GatedRefresh(scratch_dir, directory(spark), database="gated_refresh_test")
    refresh(batch, 0)
    reports = spark.read.parquet(f"{scratch_dir}/reports").orderBy("feed")
    assert [(r.feed, r.rows_appended, r.valid, r.refreshed, r.failed_tests) for r in reports.collect()] == [
        ("line_arrivals", 1, False, False, 0), ("line_status", 1, True, True, 0), ("station_disruptions", 5, True, True, 0)]
    refresh(batch, 0)
    again = spark.read.parquet(f"{scratch_dir}/reports").collect()
    assert sorted((r.feed, r.rows_appended, r.valid) for r in again) == [
        ("line_arrivals", 1, False), ("line_status", 1, True), ("station_disruptions", 5, True)]
    assert spark.table("gated_refresh_test.mart_station_reliability").first().total_disruptions == 5


def test_replaying_a_poll_appends_nothing(spark, scratch_dir):
    df = landed(spark, [("line_status", 1, 0, 200, [line("a", "A", [{"statusSeverity": 10}])]),
                        ("line_status", 2, 0, 200, [line("b", "B", [{"statusSeverity": 5}])])])
    path = f"{scratch_dir}/raw/line_status"
    first = ingest.ingest_feed(spark, df, "line_status", path)
    second = ingest.ingest_feed(spark, df, "line_status", path)
    assert (first.rows_appended, second.rows_appended) == (2, 0)
    more = landed(spark, [("line_status", 3, 0, 200, [line("c", "C", [{"statusSeverity": 1}])])])
    third = ingest.ingest_feed(spark, more, "line_status", path)
    stored = tables.stored_rows(spark, path).orderBy("id").collect()
    assert third.rows_appended == 1 and [r.id for r in stored] == [1, 2, 3]


def test_stream_batch_body_keeps_copies_out_on_a_persisted_batch(spark, scratch_dir):
    from railpulse.streaming.ingest import IngestBatches

    stop = [{"stationAtcoCode": "HUB1", "affectedStops": [{"atcoCode": "HUB1", "commonName": "Hub"}]}]
    rows = [("station_disruptions", 300, r, 200, stop) for r in range(5)]
    rows += [("station_disruptions", 300, 2, 200, stop)]  # the same response landed twice
    rows += [("station_disruptions", 301, r, 200 if r else 404, stop if r else None) for r in range(5)]
    rows += [("line_status", 7, 0, 200, [line("a", "A", [{"statusSeverity": 10}])])]
    batch = landed(spark, rows).persist()
    IngestBatches(f"{scratch_dir}/raw", directory(spark))(batch, 0)
    stored = tables.stored_rows(spark, f"{scratch_dir}/raw/station_disruptions")
    expected = ingest.station_disruption_rows(landed(spark, rows), directory(spark))
    assert stored.count() == expected.count() == 9
    assert sorted(r.id for r in stored.collect()) == list(range(1, 10))
    batch.unpersist()


def test_an_open_disruption_poll_ends_with_its_last_response_or_a_failure(spark, scratch_dir):
    from railpulse.streaming.ingest import IngestBatches

    stop = [{"stationAtcoCode": "HUB1"}]
    handler = IngestBatches(f"{scratch_dir}/raw", directory(spark), ("station_disruptions",))

    def step(epoch: int, *rows) -> tuple[int, set]:
        """Rows appended by a micro-batch, and the polls still open after it."""
        batch = landed(spark, [("station_disruptions", poll, n, code, stop) for poll, n, code in rows])
        appended = handler(batch, epoch)["station_disruptions"]
        waiting = tables.existing_ids(spark, f"{scratch_dir}/raw/_pending_disruptions/epoch={epoch}")
        return appended, set() if waiting is None else {r.batch_id for r in waiting.collect()}

    assert step(0, (1, 0, 200), (1, 1, 500), (2, 0, 200), (2, 1, 200)) == (0, {2})
    last = [(2, n, 200) for n in (2, 3, 4)]
    assert step(1, *last) == (5, set())
    assert step(1, *last) == (0, set())
    assert step(2, (1, 0, 200), (2, 1, 200), (3, 0, 404)) == (0, {3})


def test_ingest_reports_the_predictions_it_dropped(spark, scratch_dir):
    def arrival(wait):
        return {"lineId": "a", "naptanId": "S", "stationName": "S", "timeToStation": wait}

    rows = [("line_arrivals", 1, 0, 200, [arrival(-5), arrival(30), arrival(-1)])] * 2
    rows += [("line_arrivals", 2, 0, 200, [arrival(-5), {**arrival(3), "lineId": None}])]
    report = ingest.ingest_feed(spark, landed(spark, rows), "line_arrivals", scratch_dir)
    assert (report.rows_appended, report.rows_dropped) == (1, 2)
