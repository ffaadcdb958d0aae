"""What the repeated snapshots tell over time: status periods, missed polls, and how regularly services run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions import normalize_key


def missed_polls(raw: DataFrame, every_minutes: int) -> DataFrame:
    """Unbroken runs of scheduled polls without any row, between the first and the last poll that has one.

    A poll's slot lasts until the next one begins; slots start at the full hour
    (UTC). Only the distinct slots are put in order, at most one row per scheduled poll.
    """
    width = every_minutes * 60
    slots = raw.where("ingested_at is not null").select(
        F.floor(F.unix_micros("ingested_at") / (width * 1_000_000)).alias("slot")).distinct()
    before = F.lag("slot").over(Window.orderBy("slot"))
    holes = slots.withColumn("missed", F.col("slot") - before - 1).where("missed > 0")
    return holes.select(
        F.timestamp_seconds((F.col("slot") - F.col("missed")) * width).alias("first_missed"),
        F.timestamp_seconds((F.col("slot") - 1) * width).alias("last_missed"), F.col("missed").cast("long").alias("missed_polls"))


def severity_set() -> Column:
    """The distinct severities of a group in ascending order, such as ``5,9``."""
    ordered = F.array_sort(F.collect_set("status_severity"))
    return F.array_join(F.transform(ordered, lambda s: s.cast("string")), ",")


def status_snapshots(raw_status: DataFrame) -> DataFrame:
    """Each line's status at each poll: its distinct severities, and the first id. Repeated rows change nothing."""
    known = raw_status.where("line_id is not null and status_severity is not null and ingested_at is not null")
    return known.groupBy(normalize_key("line_id").alias("line_id"), "ingested_at").agg(
        severity_set().alias("status_severities"), F.min("id").alias("first_id"))


def line_status_history(raw_status: DataFrame) -> DataFrame:
    """Periods in which a line's status stayed the same; the last one is still open (null ``valid_to``).

    The windows run over one row per line and poll, and time without polls ends no period.
    """
    in_order = Window.partitionBy("line_id").orderBy("ingested_at")
    changed = F.coalesce(F.col("status_severities") != F.lag("status_severities").over(in_order), F.lit(True))
    periods = (status_snapshots(raw_status).withColumn("changed", changed.cast("int"))
               .withColumn("period", F.sum("changed").over(in_order))
               .groupBy("line_id", "period", "status_severities")
               .agg(F.min("ingested_at").alias("valid_from"), F.count(F.lit(1)).alias("polls")))
    following = F.lead("valid_from").over(Window.partitionBy("line_id").orderBy("valid_from"))
    return periods.select("line_id", "status_severities", "valid_from", following.alias("valid_to"), "polls")


def next_waits(raw_arrivals: DataFrame) -> DataFrame:
    """The wait for the next service of each line at each station in each poll."""
    coming = raw_arrivals.where("time_to_station > 0 and line_id is not null and station_id is not null and ingested_at is not null")
    return coming.groupBy(normalize_key("line_id").alias("line_id"), normalize_key("station_id").alias("station_id"), "ingested_at") \
        .agg(F.min("time_to_station").alias("wait"))


def waits_by_status(raw_arrivals: DataFrame, raw_status: DataFrame) -> DataFrame:
    """Waits for the next service by the line's status at that time, and their mean in seconds.

    The status is that of the newest snapshot at or before the wait, however
    old. It is looked up once for each line and poll, not for each wait.
    """
    per_poll = next_waits(raw_arrivals).groupBy("line_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("waits"), F.sum("wait").alias("seconds"))
    snapshots = status_snapshots(raw_status).select(
        "line_id", "ingested_at", F.lit(None).cast("long").alias("waits"), F.lit(None).cast("long").alias("seconds"), "status_severities")
    until_now = Window.partitionBy("line_id").orderBy("ingested_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = (per_poll.withColumn("status_severities", F.lit(None).cast("string")).unionByName(snapshots)
             .withColumn("status_severities", F.last("status_severities", ignorenulls=True).over(until_now)))
    return known.where("waits is not null and status_severities is not null").groupBy("line_id", "status_severities").agg(
        F.sum("waits").alias("waits"), (F.sum("seconds") / F.sum("waits")).alias("avg_wait_seconds"))


def service_regularity(raw_arrivals: DataFrame) -> DataFrame:
    """Gaps between the services predicted at a platform, and the extra wait that uneven gaps cause.

    Someone who arrives at random waits half the mean gap if all gaps are equal,
    and longer the more they differ. The difference is taken from exact sums, so
    it is never negative.
    """
    usable = raw_arrivals.where("time_to_station > 0 and line_id is not null and station_id is not null "
                                "and ingested_at is not null and platform_name <> ''")
    boards = usable.groupBy(normalize_key("line_id").alias("line_id"), normalize_key("station_id").alias("station_id"),
                            "platform_name", "ingested_at").agg(F.array_sort(F.collect_set("time_to_station")).alias("times"))
    gaps = F.zip_with(F.slice("times", F.lit(2), F.size("times")), "times", lambda later, time: later - time)
    spread = boards.where(F.size("times") > 1).select("line_id", "station_id", F.explode(F.filter(gaps, lambda g: g.isNotNull())).alias("gap"))
    exact = "decimal(38,0)"
    sums = spread.groupBy("line_id", "station_id").agg(
        F.count(F.lit(1)).alias("gaps"), F.sum("gap").alias("total"), F.sum(F.col("gap").cast("long") * F.col("gap")).alias("squares"))
    n, total, squares = (F.col(c).cast("decimal(19,0)") for c in ("gaps", "total", "squares"))
    excess = (n * squares - total * total).cast(exact).cast("double") / (2 * n * total).cast(exact).cast("double")
    return sums.select(
        "line_id", "station_id", "gaps", (F.col("total") / F.col("gaps")).alias("avg_gap_seconds"),
        (F.col("squares") / (2 * F.col("total"))).alias("expected_wait_seconds"), excess.alias("excess_wait_seconds"))
