"""Status alerts: late and repeated polls, any cut into batches, and a job that stops between its two writes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from railpulse.plans.models import Models
from railpulse.sources.runs import RunTable
from railpulse.streaming.alerts import RaiseAlerts, follow_status, start_status_alerts, status_changes, stored_alerts
from tests.test_marts_cases import status_rows

T0 = dt.datetime(2025, 10, 1, 12, tzinfo=dt.timezone.utc)

# Made-up polls: (line, minute, severities), in the order in which they arrive.
POLLS = [("a", 0, [10]), ("a", 15, [9, 10]), ("a", 5, [3]), ("a", 15, [10, 9]), ("A ", 30, [10, 9, 9]), ("b", 0, [5]),
         ("a", 45, [10]), ("a", 30, [9, 10]), ("a", 60, [10]), ("b", 10, [4])]
ALERTS = {("a", 15, "10", "9,10"), ("a", 45, "9,10", "10"), ("b", 10, "5", "4")}


def rows_of(spark, first, last):
    """The rows of some of the polls; ids go on from poll to poll."""
    rows = [(10 * n + i, line, "Line", severity, None, T0 + dt.timedelta(minutes=minute))
            for n, (line, minute, severities) in enumerate(POLLS) if first <= n < last for i, severity in enumerate(severities)]
    return status_rows(spark, rows)


def minutes(alerts):
    found = alerts.withColumn("minute", (F.unix_seconds("ingested_at") - int(T0.timestamp())) / 60).collect()
    assert len(found) == len({(r.line_id, r.minute) for r in found})
    return {(r.line_id, int(r.minute), r.old_severities, r.new_severities) for r in found}


@pytest.mark.parametrize("cuts", [[10], [1, 4, 10], [3, 7, 8, 10]])
def test_alerts_do_not_depend_on_the_batches(spark, scratch_dir, cuts):
    handler = RaiseAlerts(f"{scratch_dir}/state", f"{scratch_dir}/alerts")
    for epoch, (first, last) in enumerate(zip([0, *cuts], cuts)):
        for _ in range(2):
            handler(rows_of(spark, first, last), epoch)
    handler(rows_of(spark, 0, 0), len(cuts))
    assert minutes(stored_alerts(spark, f"{scratch_dir}/alerts")) == ALERTS


def test_a_batch_that_stopped_half_way_raises_its_alerts_once(spark, scratch_dir, monkeypatch):
    handler = RaiseAlerts(f"{scratch_dir}/state", f"{scratch_dir}/alerts")
    handler(rows_of(spark, 0, 4), 0)
    append = RunTable.append

    def stop_at_state(table, *args, **kwargs):
        if table.path.endswith("state"):
            raise OSError("made-up failure")
        return append(table, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(RunTable, "append", stop_at_state)
        with pytest.raises(OSError):
            handler(rows_of(spark, 4, 10), 1)
    handler(rows_of(spark, 4, 10), 1)
    assert minutes(stored_alerts(spark, f"{scratch_dir}/alerts")) == ALERTS


def test_the_stream_equals_one_pass_over_the_table(spark, sf001, scratch_dir):
    raw = Models(spark, sf001).raw_line_status
    polls = raw.groupBy("ingested_at").agg(F.min("id").alias("first_id"))
    top = raw.agg(F.max("id")).first()[0]
    rows = raw.join(polls, raw.ingested_at.eqNullSafe(polls.ingested_at)).drop(polls.ingested_at)
    source = f"{scratch_dir}/status"
    os.makedirs(source)
    for part in range(3):
        rows.where(F.floor(F.col("first_id") * 3 / (top + 1)) == part).drop("first_id").coalesce(1).write.parquet(f"{scratch_dir}/{part}")
        for name in os.listdir(f"{scratch_dir}/{part}"):
            if name.endswith(".parquet"):
                os.link(f"{scratch_dir}/{part}/{name}", f"{source}/{part}-{name}")
        query = start_status_alerts(spark, source, f"{scratch_dir}/state", f"{scratch_dir}/alerts", f"{scratch_dir}/ck", available_now=True)
        query.awaitTermination()
    streamed, once = stored_alerts(spark, f"{scratch_dir}/alerts"), status_changes(follow_status(raw))
    assert streamed.count() == once.count() > 0
    assert streamed.exceptAll(once).count() == 0
