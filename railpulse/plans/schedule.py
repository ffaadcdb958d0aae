"""Work off landed polls as the scheduled jobs would: ingest, validate, refresh only when valid, log each run.

One poll of one feed is one run. All runs that have landed are worked off
together: a refresh rebuilds its marts from all history, so only the one after
a feed's last valid run leaves a trace, and only that one is made, over the
rows that were there at that time. The data tests of the staged rows have a
result for every valid run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.operators import marts, quality, staging
from railpulse.operators.quality import Rule
from railpulse.plans import ingest, refresh
from railpulse.sources import landing, tables
from railpulse.sources.raw import scan_raw

RUN_LOG = "feed string, batch_id bigint, rows_appended bigint, outcome string, poll_time timestamp"


def judge_runs(polls: DataFrame, rejected: DataFrame, stored: DataFrame | None, feed: str) -> DataFrame:
    """The run log of a feed: rows appended and outcome (``failed``, ``invalid`` or ``refreshed``) per poll.

    A poll without rows is invalid, but for disruptions an earlier poll with
    rows is enough, as no disruption is good news.
    """
    runs = polls.join(rejected.withColumn("rejected", F.lit(True)), "batch_id", "left")
    if stored is None:
        runs = runs.withColumns({"rows": F.lit(0), "valid": F.lit(False)})
    else:
        counts = stored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"), quality.valid_poll(feed).alias("valid"))
        runs = runs.join(counts, "batch_id", "left")
        if feed == "station_disruptions":
            runs = runs.withColumn("valid", F.col("batch_id") >= stored.agg(F.min("batch_id")).scalar())
    outcome = (F.when(F.col("failed") | F.col("rejected").isNotNull(), "failed")
               .when(F.col("valid"), "refreshed").otherwise("invalid"))
    return runs.select(F.lit(feed).alias("feed"), "batch_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows_appended"),
                       outcome.alias("outcome"), "poll_time")


def run_polls(spark: SparkSession, landed: DataFrame, directory: DataFrame, root: str, database: str = "marts") -> DataFrame:
    """Run every landed poll; returns the run log: ``feed, batch_id, rows_appended, outcome``.

    ``root`` is a new folder. It gets the raw tables (``raw``), the log
    (``runs``), the marts and the results of the data tests by run (``tests``).
    """
    last_valid, refreshed = {}, {}
    for feed in schemas.FEEDS:
        raw, rejected = f"{root}/raw/{feed}", f"{root}/rejected/{feed}"
        ingest.ingest_feed(spark, landed, feed, raw, directory, rejected)
        runs = judge_runs(landing.poll_outcomes(landed, feed), spark.read.schema("batch_id bigint").parquet(rejected),
                          tables.stored_rows(spark, raw), feed)
        runs.write.parquet(f"{root}/runs/{feed}")
        refreshed[feed] = spark.read.schema(RUN_LOG).parquet(f"{root}/runs/{feed}").where("outcome = 'refreshed'")
        last_valid[feed] = refreshed[feed].agg(F.max("batch_id"), F.max_by(F.unix_micros("poll_time"), "batch_id")).first()

    def raw_rows(feed: str, there: Column) -> DataFrame:
        return scan_raw(tables.stored_rows(spark, f"{root}/raw/{feed}").where(there), feed, keep_partition=True, keep_poll=True)

    def replace(name: str, mart: DataFrame) -> DataFrame:
        return spark.read.parquet(tables.replace_table(spark, mart, f"{root}/marts", name, database))

    def test(feed: str, staged: DataFrame, rules: list[Rule]) -> None:
        own = [rule for rule in rules if rule.model == f"stg_{feed}"]
        quality.rules_by_poll(staged, own, refreshed[feed]).write.parquet(f"{root}/tests/{feed}")

    batch, _ = last_valid["line_status"]
    if batch is not None:
        staged = staging.stg_line_status(raw_rows("line_status", F.col("batch_id") <= batch))
        replace("mart_line_performance", marts.mart_line_performance(staged))
        test("line_status", staged, refresh.STATUS_TESTS)
    batch, _ = last_valid["line_arrivals"]
    if batch is not None:
        staged = staging.stg_line_arrivals(raw_rows("line_arrivals", F.col("batch_id") <= batch))
        tables.publish_views(spark, {"stg_line_arrivals": staged.drop("batch_id")})
        test("line_arrivals", staged, refresh.ARRIVAL_TESTS)
    batch, micros = last_valid["station_disruptions"]
    if batch is not None:
        staged = staging.stg_station_disruptions(raw_rows("station_disruptions", F.col("batch_id") <= batch))
        stations = replace("mart_station_reliability", marts.mart_station_reliability(staged))
        if tables.stored_rows(spark, f"{root}/raw/line_status") is not None:
            status = staging.stg_line_status(raw_rows("line_status", F.unix_micros("ingested_at") <= micros))
            replace("mart_disruption_trends", marts.mart_disruption_trends(status))
        test("station_disruptions", staged, refresh.DISRUPTION_TESTS)
        mart_rules = [rule for rule in refresh.DISRUPTION_TESTS if rule.model == "mart_station_reliability"]
        results = quality.run_rules({"mart_station_reliability": stations}, mart_rules)
        results.select(F.lit(batch).alias("batch_id"), "*").write.mode("append").parquet(f"{root}/tests/station_disruptions")
    logs = [f"{root}/runs/{feed}" for feed in schemas.FEEDS]
    return spark.read.schema(RUN_LOG).parquet(*logs).drop("poll_time")
