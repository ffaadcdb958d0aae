"""Run tables: what counts after appends, merges, removals and jobs that meet or stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from railpulse.plans import upkeep
from railpulse.sources import tables
from railpulse.sources.runs import RunTable, TableChanged

T0 = dt.datetime(2025, 10, 1, 12, tzinfo=dt.timezone.utc)


def polls(spark, ids, days=0):
    """Made-up rows, one day apart for each ten ids; every tenth id has no time."""
    rows = [(i, i % 3, None if i % 10 == 9 else T0 + dt.timedelta(days=days + i // 10)) for i in ids]
    return spark.createDataFrame(rows, "id long, value int, ingested_at timestamp")


def ids(table: RunTable) -> list[int]:
    return sorted(r.id for r in table.rows().collect())


def test_many_appends_leave_few_runs(spark, scratch_dir):
    table = RunTable(spark, scratch_dir, fan_out=4)
    for n in range(21):
        assert table.append(polls(spark, [2 * n, 2 * n + 1]))[1] == 2
        assert table.newest().last_id == 2 * n + 1
    assert ids(table) == list(range(42))
    assert len(table.newest().runs) == 3
    assert table.append(polls(spark, [])) == (None, 0)


def test_versions_are_found_without_a_listing(spark, scratch_dir):
    table = RunTable(spark, scratch_dir)
    assert table.newest().number == 0 and table.rows() is None
    for n in range(1, 12):
        table.commit(lambda now: now)
        assert table.newest().number == n


def test_jobs_that_meet_lose_no_rows(spark, scratch_dir):
    table = RunTable(spark, scratch_dir)
    table.append(polls(spark, range(20)))
    seen = table.newest()
    table.append(polls(spark, [20]))
    # New ids were counted from a version that is no longer the newest.
    with pytest.raises(TableChanged):
        table.append(polls(spark, [20]), seen)
    # Rows that came in while a removal was at work stay.
    table.replace_dates(seen, {"2025-10-01"}, None)
    assert ids(table) == [9, *range(10, 21)]
    with pytest.raises(TableChanged):
        table.replace_dates(seen, {"2025-10-02"}, None)


def test_small_files_are_merged_once(spark, scratch_dir):
    table = RunTable(spark, scratch_dir)
    for part in range(4):
        table.append(polls(spark, range(part, 40, 4)))

    def files():
        return {str(r.ingested_date): (r.row_count, r.files) for r in upkeep.files_by_date(table.rows()).collect()}

    before, stored = files(), ids(table)
    upkeep.merge_small_files(table)
    number = table.newest().number
    assert max(n for _, n in before.values()) > 1 and {d: (n, 1) for d, (n, _) in before.items()} == files()
    upkeep.merge_small_files(table)
    assert table.newest().number == number and ids(table) == stored == list(range(40))
    upkeep.merge_small_files(table, target_size=200)
    assert ids(table) == stored


def test_repair_moves_copies_and_invalid_rows_to_quarantine(spark, scratch_dir):
    rows = [(1, 5, T0), (2, 5, T0), (3, 5, None), (4, 5, None), (5, -1, T0), (6, -1, T0), (7, None, T0), (8, 5, T0 + dt.timedelta(days=1))]
    table = RunTable(spark, f"{scratch_dir}/t")
    table.append(spark.createDataFrame(rows, "id long, value int, ingested_at timestamp"))
    removed = upkeep.repair(table, F.col("value") < 0, f"{scratch_dir}/quarantine")
    assert {(r.id, r.reason, r.value) for r in removed.collect()} == {
        (2, "repeated", 5), (4, "repeated", 5), (5, "invalid", -1), (6, "repeated", -1)}
    assert ids(table) == [1, 3, 7, 8]
    assert upkeep.repair(table, "value < 0", f"{scratch_dir}/again").count() == 0


def test_a_backlog_is_appended_in_steps_of_whole_polls(spark, scratch_dir):
    rows = polls(spark, range(95))
    assert tables.append_backlog(spark, rows, f"{scratch_dir}/t", polls_per_step=3) == 95
    table = RunTable(spark, f"{scratch_dir}/t")
    assert ids(table) == list(range(95)) and len(table.newest().runs) >= 3
    assert tables.append_backlog(spark, rows, f"{scratch_dir}/t", polls_per_step=3) == 0
    assert tables.append_backlog(spark, rows.where("false"), f"{scratch_dir}/t") == 0


def test_a_backlog_looks_up_stored_ids_once(spark, scratch_dir, monkeypatch):
    reads, rows_of = [], RunTable.rows
    monkeypatch.setattr(RunTable, "rows", lambda self, runs=None: reads.append(runs) or rows_of(self, runs))
    assert tables.append_backlog(spark, polls(spark, range(95)), f"{scratch_dir}/t", polls_per_step=3) == 95
    assert len(reads) == 1


def test_a_backlog_skips_rows_that_another_job_appends_meanwhile(spark, scratch_dir, monkeypatch):
    append, others = RunTable.append, [polls(spark, range(60, 95)).where("ingested_at IS NOT NULL")]

    def append_and_meet(self, *args, **kwargs):
        added = append(self, *args, **kwargs)
        if others:
            append(self, others.pop())
        return added

    monkeypatch.setattr(RunTable, "append", append_and_meet)
    tables.append_backlog(spark, polls(spark, range(95)), f"{scratch_dir}/t", polls_per_step=3)
    assert ids(RunTable(spark, f"{scratch_dir}/t")) == list(range(95))


def test_rows_stay_in_place_while_copies_are_looked_for(spark, scratch_dir):
    table = RunTable(spark, f"{scratch_dir}/t")
    table.append(spark.createDataFrame([(i, i // 2, T0) for i in range(20)], "id long, value int, ingested_at timestamp"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for tables whose keys Spark's own estimate takes to be too large to send.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repeated = upkeep.repeated_rows(table.rows())
        plan = repeated._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin [_hash" in plan and sorted(r.id for r in repeated.collect()) == list(range(1, 20, 2))
        assert upkeep.repair(table, "value < 0", f"{scratch_dir}/quarantine", few=3).count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert ids(table) == list(range(0, 20, 2))
