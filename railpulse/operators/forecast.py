"""Forecast a line's severity for the coming hour from the hours before it.

A forecast has three parts: what is usual at that hour of day over all lines,
how far the line usually is from that, and how much of the line's last surprise
still holds after the hours that have passed since. Each part is learned anew as
time goes on, only from earlier hours, and is drawn towards "nothing special"
while there is little to learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions import hour_of_day, normalize_key, utc_date, utc_hour

GOOD_SERVICE = 10.0
HOURS_TO_TRUST = 20
SURPRISES_TO_TRUST = 30
LONGEST_MEMORY = 6


def hourly_severity(raw_status: DataFrame) -> DataFrame:
    """The mean severity per line and UTC hour."""
    known = raw_status.where("line_id is not null and status_severity is not null and ingested_at is not null")
    return known.groupBy(normalize_key("line_id").alias("line_id"), utc_hour("ingested_at").alias("ingested_hour")).agg(
        (F.sum("status_severity") / F.count(F.lit(1))).alias("severity"))


def usual_severity(hourly: DataFrame) -> DataFrame:
    """Per hour: the mean over all lines at that hour of day on earlier days.

    The windows run over one row per hour, however many lines and polls there are.
    """
    per_hour = hourly.groupBy("ingested_hour").agg(F.sum("severity").alias("total"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.orderBy("ingested_hour").rowsBetween(Window.unboundedPreceding, -1)
    same_hour = Window.partitionBy(hour_of_day("ingested_hour")).orderBy("ingested_hour").rowsBetween(Window.unboundedPreceding, -1)
    overall = F.coalesce(F.sum("total").over(earlier) / F.sum("lines").over(earlier), F.lit(GOOD_SERVICE))
    total, lines = (F.coalesce(F.sum(c).over(same_hour), F.lit(0)) for c in ("total", "lines"))
    return per_hour.withColumn("overall", overall).select(
        "ingested_hour", ((total + HOURS_TO_TRUST * F.col("overall")) / (lines + HOURS_TO_TRUST)).alias("usual"))


def expected_severity(hourly: DataFrame) -> DataFrame:
    """Adds what is usual for the line at that hour, its last surprise and the hours since then."""
    in_order = Window.partitionBy("line_id").orderBy("ingested_hour")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    off = F.col("severity") - F.col("usual")
    line_part = F.coalesce(F.sum(off).over(earlier), F.lit(0)) / (F.count(off).over(earlier) + HOURS_TO_TRUST)
    hours = F.unix_seconds("ingested_hour") - F.unix_seconds(F.lag("ingested_hour").over(in_order))
    return (hourly.join(usual_severity(hourly), "ingested_hour")
            .withColumn("expected", F.col("usual") + line_part)
            .withColumns({"surprise": F.col("severity") - F.col("expected"), "hours_since": (hours / 3600).cast("int")})
            .withColumn("last_surprise", F.lag("surprise").over(in_order))
            .withColumn("ingested_date", utc_date("ingested_hour")))


def lasting_share(expected: DataFrame) -> DataFrame:
    """Per date and hours since a surprise: the share of it that lasted so long, by all earlier dates."""
    pairs = expected.where(F.col("hours_since") <= LONGEST_MEMORY).groupBy("hours_since", "ingested_date").agg(
        F.sum(F.col("surprise") * F.col("last_surprise")).alias("common"),
        F.sum(F.col("last_surprise") * F.col("last_surprise")).alias("squares"), F.count(F.lit(1)).alias("pairs"))
    earlier = Window.partitionBy("hours_since").orderBy("ingested_date").rowsBetween(Window.unboundedPreceding, -1)
    common, squares, n = (F.sum(c).over(earlier) for c in ("common", "squares", "pairs"))
    return pairs.select("hours_since", "ingested_date",
                        (F.try_divide(common, squares) * n / (n + SURPRISES_TO_TRUST)).alias("share"))


def forecast_severity(hourly: DataFrame, days: int = 14) -> DataFrame:
    """Actual and predicted severity per line and hour over the last ``days`` UTC dates.

    A prediction reads no row of its own hour or later. Without any earlier row
    it is that of good service. ``hourly`` is read several times, so store it first.
    """
    expected = expected_severity(hourly)
    newest = hourly.agg(F.max(utc_date("ingested_hour"))).scalar()
    lasting = F.coalesce(F.col("share") * F.col("last_surprise"), F.lit(0))
    return (expected.where(F.col("ingested_date") > F.date_sub(newest, days))
            .join(lasting_share(expected), ["hours_since", "ingested_date"], "left")
            .select("line_id", "ingested_hour", F.col("severity").alias("actual_severity"),
                    (F.col("expected") + lasting).alias("predicted_severity")))
