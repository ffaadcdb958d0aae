"""How the service does over time: disruption incidents, waits for the next service, and unusual hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions import hour_of_day, normalize_key, utc_hour

NOTICE = ["station_id", "disruption_type", "category", "description"]


def disruption_incidents(stg: DataFrame, gap: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Merge the notices that every poll repeats into incidents with a start and an end.

    Staged rows equal in station, type, category and description are sightings
    of one notice. A sighting more than ``gap`` after the previous one starts a
    new incident. Repeated sightings are dropped before the rows of a notice
    meet, so a task sorts at most one row for each poll of a notice.
    """
    sightings = stg.where("_loaded_at is not null").select(*NOTICE, "_loaded_at").distinct()
    in_order = Window.partitionBy(*NOTICE).orderBy("_loaded_at")
    starts = F.coalesce(F.col("_loaded_at") - F.lag("_loaded_at").over(in_order) > F.lit(gap), F.lit(True))
    numbered = sightings.withColumn("starts", starts.cast("int")).withColumn("incident", F.sum("starts").over(in_order))
    return numbered.groupBy(*NOTICE, "incident").agg(
        F.min("_loaded_at").alias("first_seen"), F.max("_loaded_at").alias("last_seen"), F.count(F.lit(1)).alias("polls"),
    ).drop("incident")


def mart_station_waits(stg: DataFrame) -> DataFrame:
    """Per line, station and UTC hour of day: the mean and the longest wait for the next service.

    The next wait in a poll is the shortest staged wait of the line at the
    station, on any platform. Every poll with a prediction weighs the same.
    """
    next_waits = stg.where("_loaded_at is not null").groupBy("line_id", "station_id", "_loaded_at").agg(
        F.min("time_to_station_seconds").alias("wait"))
    return next_waits.groupBy("line_id", "station_id", hour_of_day("_loaded_at").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("polls"),
        (F.sum("wait") / F.count(F.lit(1))).alias("avg_next_wait_seconds"),
        F.max("wait").alias("max_next_wait_seconds"),
    )


def waits_during_disruptions(stg_arrivals: DataFrame, stg_disruptions: DataFrame) -> DataFrame:
    """Per station: arrivals and their mean wait in seconds, in disrupted and in clear hours.

    Only hours in which any station has a disruption row count, as other hours
    say nothing about disruptions. Arrivals are summed per station and hour
    first, so the joins see neither single arrivals nor repeated notices.
    """
    hourly = stg_arrivals.where("ingested_hour is not null").groupBy("station_id", F.col("ingested_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.sum("time_to_station_seconds").alias("waits"))
    disrupted = stg_disruptions.where("disruption_hour is not null").select(
        "station_id", F.col("disruption_hour").alias("hour"), F.lit(True).alias("disrupted")).distinct()
    judged = hourly.join(disrupted.select("hour").distinct(), "hour", "left_semi").join(
        disrupted, ["station_id", "hour"], "left")

    def total(column: str, when_disrupted: bool) -> Column:
        return F.sum(F.when(F.col("disrupted").isNotNull() == when_disrupted, F.col(column)).otherwise(0))

    return judged.groupBy("station_id").agg(
        total("arrivals", True).alias("disrupted_arrivals"),
        total("arrivals", False).alias("clear_arrivals"),
        F.try_divide(total("waits", True), total("arrivals", True)).alias("avg_wait_disrupted"),
        F.try_divide(total("waits", False), total("arrivals", False)).alias("avg_wait_clear"),
    )


def line_anomalies(raw_status: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hours in which a line's mean severity was far from what is usual at that hour of day.

    ``deviation`` is the distance from the mean of the line's hourly means at
    that UTC hour of day, in sample standard deviations. An hour of day that
    was observed once, or never varied, has no unusual hours.
    """
    rows = raw_status.where("line_id is not null and status_severity is not null and ingested_at is not null")
    hourly = rows.groupBy(normalize_key("line_id").alias("line_id"), utc_hour("ingested_at").alias("ingested_hour")).agg(
        (F.sum("status_severity") / F.count(F.lit(1))).alias("avg_severity"))
    # One row a day; the order makes floating-point sums repeatable.
    same_hour = Window.partitionBy("line_id", hour_of_day("ingested_hour")).orderBy("ingested_hour").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    compared = hourly.select(
        "*", F.avg("avg_severity").over(same_hour).alias("usual_severity"),
        F.stddev_samp("avg_severity").over(same_hour).alias("spread")).where("spread > 0")
    deviation = (F.col("avg_severity") - F.col("usual_severity")) / F.col("spread")
    return compared.withColumn("deviation", deviation).where(F.abs("deviation") > threshold).drop("spread")
