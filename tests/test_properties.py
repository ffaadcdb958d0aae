"""Property checks: exact rounding against Python's decimal arithmetic, gated refresh behaviour."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from railpulse import schemas
from railpulse.functions import round_ratio
from railpulse.sources import tables


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=40),
       st.integers(0, 3))
def test_round_ratio_matches_decimal_half_up(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", scale).alias("r")).collect()]
    q = Decimal(1).scaleb(-scale)
    # Halves away from zero: round the magnitude half up, then restore the sign.
    want = [(abs(Decimal(n)) / Decimal(d)).quantize(q, rounding=ROUND_HALF_UP) * (1 if n >= 0 else -1)
            for n, d in pairs]
    assert got == want


def _status_body(severity):
    # A made-up status response for one line.
    return json.dumps([{"id": "a", "name": "A", "lineStatuses": [{"statusSeverity": severity}]}])


def test_gated_refresh_keeps_raw_rows_but_skips_marts_when_invalid(spark, scratch_dir):
    from railpulse.streaming.gated import GatedRefresh

    t0 = dt.datetime(2024, 1, 15, 12, 0, tzinfo=dt.timezone.utc)
    good = [("line_status", 1, 0, t0, 200, _status_body(10))]
    bad = [("line_status", 2, 0, t0 + dt.timedelta(minutes=15), 200, _status_body(30))]
    # A bad poll with a good one in the same micro-batch.
    both = [("line_status", 3, 0, t0 + dt.timedelta(minutes=30), 200, _status_body(30)),
            ("line_status", 4, 0, t0 + dt.timedelta(days=1), 200, _status_body(5))]
    handler = GatedRefresh(scratch_dir, spark.createDataFrame([], schemas.STATION_DIRECTORY))
    for epoch, rows in enumerate((good, bad, both, both[:0])):
        handler(spark.createDataFrame(rows, schemas.FEED_RESPONSES), epoch)
    reports = {r.batch_id: r for r in spark.read.parquet(f"{scratch_dir}/reports").collect()}
    assert {k: (r.valid, r.refreshed, r.rows_appended) for k, r in reports.items()} == {
        1: (True, True, 1), 2: (False, False, 1), 3: (False, False, 1), 4: (True, True, 1)}
    assert tables.stored_rows(spark, f"{scratch_dir}/raw/line_status").count() == 4
    hours = handler.mart(spark, "mart_line_performance").rows().collect()
    assert sorted((r.ingested_date.day, r.max_severity) for r in hours) == [(15, 10), (16, 5)]
    trends = {r.trend_date.day: r.severity_change for r in handler.mart(spark, "mart_disruption_trends").rows().collect()}
    assert trends == {15: None, 16: Decimal("-5.00")}
