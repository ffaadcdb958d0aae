"""Named jobs over a folder of tables: each takes ``(spark, tables_dir)``.

The folder holds ``<name>.parquet`` for ``feed_responses``, ``line_status``,
``line_arrivals``, ``station_disruptions`` and ``station_directory``. Jobs that
write (appends, marts, exports) write under a fresh folder of the session's
shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.functions import hour_of_day, normalize_key, title_case, utc_date, utc_hour
from railpulse.operators import aggregates, forecast, history, marts, quality, reports, service, staging, windows
from railpulse.plans import dashboard, ingest, refresh, schedule, upkeep
from railpulse.plans.models import Models
from railpulse.session import run_dir
from railpulse.sources import landing, tables
from railpulse.sources.raw import scan_raw
from railpulse.sources.runs import RunTable


def _m(spark: SparkSession, tables_dir: str) -> Models:
    return Models(spark, tables_dir)


def _utc(micros: int | None) -> dt.datetime | None:
    """An aware UTC datetime from microseconds since the epoch."""
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(micros))


def _newest(df: DataFrame, column: str = "ingested_at") -> dt.datetime | None:
    """The newest instant of a column as an aware UTC datetime (one scalar brought to the driver).

    Read as epoch microseconds, so the driver's local time zone plays no part.
    """
    return _utc(df.agg(F.max(F.unix_micros(column))).first()[0])


# ----------------------------------------------------------- staged views

def stg_line_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).stg_line_status


def stg_line_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).stg_line_arrivals


def stg_station_disruptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).stg_station_disruptions


def scan_raw_line_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw status table with its declared columns, values untouched."""
    return scan_raw(_m(spark, tables_dir).table("line_status"), "line_status")


def cast_integer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).stg_line_status.select("id", F.col("status_severity").cast("int"))


def normalize_station_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw station codes of the arrivals, their normalised key and row counts."""
    raw = _m(spark, tables_dir).raw_line_arrivals
    return raw.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows")).select(
        "station_id", normalize_key("station_id").alias("normalized"), "rows"
    )


def title_case_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw line names of the status table, and each title-cased."""
    raw = _m(spark, tables_dir).raw_line_status
    return raw.select("line_name").distinct().select("line_name", title_case("line_name").alias("titled"))


def fill_disruption_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _m(spark, tables_dir).raw_station_disruptions
    return raw.select("id", *staging.disruption_defaults(raw))


def time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC hour, date and hour of day of every raw status row's ingestion time."""
    raw = _m(spark, tables_dir).raw_line_status
    return raw.select("id", utc_hour("ingested_at").alias("ingested_hour"),
                      utc_date("ingested_at").alias("ingested_date"), hour_of_day("ingested_at").alias("hour_of_day"))


def drop_departed(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _m(spark, tables_dir).raw_line_arrivals
    return ingest.drop_departed(raw).select("id", "line_id", "station_id", "time_to_station")


def recent_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status rows of the last 5 minutes before the newest ingestion time."""
    raw = _m(spark, tables_dir).raw_line_status
    as_of = refresh.default_as_of(raw)
    return staging.recent_rows(raw, as_of).select("id", "line_id", "status_severity", "ingested_at")


def resolve_station_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _m(spark, tables_dir)
    rows = m.raw_station_disruptions.select("id", "station_id", "station_name")
    from railpulse.operators.flatten import resolve_names

    return resolve_names(rows, m.station_directory, fallback="station_name", out="resolved_name").select(
        "id", "station_id", "resolved_name"
    )


# ------------------------------------------------------------ aggregates

def hourly_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.hourly_line_stats(_m(spark, tables_dir).stg_line_status)


def daily_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.daily_line_stats(_m(spark, tables_dir).stg_line_status)


def station_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.station_daily_counts(_m(spark, tables_dir).stg_station_disruptions)


def station_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.station_totals(_m(spark, tables_dir).stg_station_disruptions)


def _stored_mart(spark: SparkSession, mart: DataFrame, name: str, database: str = "marts") -> DataFrame:
    """Replace the mart table ``name`` and return its stored rows."""
    return spark.read.parquet(tables.replace_table(spark, mart, run_dir(spark, "marts"), name, database))


def mart_line_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the hourly line health mart and return it."""
    return _stored_mart(spark, _m(spark, tables_dir).mart_line_performance, "mart_line_performance")


def mart_disruption_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the daily trend mart and return it."""
    return _stored_mart(spark, _m(spark, tables_dir).mart_disruption_trends, "mart_disruption_trends")


def mart_station_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the station reliability mart and return it."""
    return _stored_mart(spark, _m(spark, tables_dir).mart_station_reliability, "mart_station_reliability")


def line_health_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest hourly health row per line, straight from raw status."""
    hourly = _m(spark, tables_dir).mart_line_performance
    return windows.latest_per_line(hourly, [
        "line_id", "line_name", "ingested_hour", "avg_severity", "health_score", "service_status",
        "disruption_rate_pct",
    ])


def severity_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.severity_day_over_day(aggregates.daily_severity(_m(spark, tables_dir).stg_line_status))


def rank_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = aggregates.station_totals_exact(aggregates.station_daily_totals(_m(spark, tables_dir).stg_station_disruptions))
    ranked = windows.rank_stations(totals)
    return ranked.select("station_id", "station_name", F.col("total_disruptions").cast("long"), "disruption_rank")


def latest_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _m(spark, tables_dir).latest_per_line


def line_disruption_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.line_disruption_summary(_m(spark, tables_dir).mart_disruption_trends)


def hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_volume(_m(spark, tables_dir).raw_line_status)


def severity_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.severity_heatmap(aggregates.hourly_severity(_m(spark, tables_dir).stg_line_status))


def severity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The severity heatmap as the dashboard draws it: a row per line name, a column per hour of day."""
    return reports.severity_matrix(severity_heatmap(spark, tables_dir))


def line_summary_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The disruption summary per line name, lowest total rate first."""
    return reports.line_summary_chart(line_disruption_summary(spark, tables_dir))


def disruption_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each station disruption lasted, from the notices that every poll repeats."""
    return service.disruption_incidents(_m(spark, tables_dir).stg_station_disruptions)


def mart_station_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the mart of waits for the next service per line, station and hour of day, and return it."""
    return _stored_mart(spark, service.mart_station_waits(_m(spark, tables_dir).stg_line_arrivals), "mart_station_waits")


def waits_during_disruptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether waits grow while a station is disrupted."""
    m = _m(spark, tables_dir)
    return service.waits_during_disruptions(m.stg_line_arrivals, m.stg_station_disruptions)


def line_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a line's severity was far from usual."""
    return service.line_anomalies(_m(spark, tables_dir).raw_line_status)


def missed_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled polls that left no rows, in each raw table."""
    raw = _m(spark, tables_dir).raw()
    return reduce(DataFrame.unionAll, [
        history.missed_polls(raw[name], minutes).select(F.lit(name).alias("table_name"), "first_missed", "last_missed", "missed_polls")
        for name, minutes in (("line_status", 15), ("line_arrivals", 15), ("station_disruptions", 30))])


def line_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of unchanged status for each line."""
    return history.line_status_history(_m(spark, tables_dir).raw_line_status)


def waits_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long passengers wait for the next service under each status of its line."""
    m = _m(spark, tables_dir)
    return history.waits_by_status(m.raw_line_arrivals, m.raw_line_status)


def service_regularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly services are spaced at each station, and the extra wait that uneven gaps cause."""
    return history.service_regularity(_m(spark, tables_dir).raw_line_arrivals)


def network_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _m(spark, tables_dir)
    return reports.network_kpis(m.latest_per_line, m.raw_line_status, m.mart_station_reliability)


def station_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.station_league(_m(spark, tables_dir).mart_station_reliability)


def top_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    league = reports.station_league(_m(spark, tables_dir).mart_station_reliability)
    return reports.top_stations(league).drop("avg_daily_disruptions")


def line_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.line_board(_m(spark, tables_dir).latest_per_line)


def ordered_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the trend mart, the station mart and the line summary in delivery order; returns all their rows."""
    m, folder = _m(spark, tables_dir), run_dir(spark, "ordered-outputs")
    m.store_marts(f"{folder}/marts")
    return dashboard.write_datasets(spark, dashboard.ordered_outputs(m), folder)


def feed_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _m(spark, tables_dir)
    return reports.feed_overview(m.raw(), m.mart_line_performance)


def disruption_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disrupted readings per line over the 7 dates ending at the newest date."""
    m = _m(spark, tables_dir)
    daily = aggregates.daily_line_stats(m.stg_line_status)
    as_of = daily.agg(F.max("trend_date")).first()[0] or dt.date(1970, 1, 1)
    return reports.disruption_frequency(daily, as_of)


def avg_severity_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.avg_severity_by_line(_m(spark, tables_dir).stg_line_status)


def status_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's status at noon UTC on the middle day of the observed span."""
    m = _m(spark, tables_dir)
    bounds = m.raw_line_status.agg(F.min(F.unix_micros("ingested_at")), F.max(F.unix_micros("ingested_at"))).first()
    if bounds[0] is None:
        instant = _utc(0)
    else:
        instant = _utc((bounds[0] + bounds[1]) // 2)
    return reports.status_as_of(m.stg_line_status, instant)


def service_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.label_counts(_m(spark, tables_dir).mart_line_performance, "service_status", "hours")


def reliability_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.label_counts(_m(spark, tables_dir).mart_station_reliability, "reliability_grade", "stations")


def health_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.label_counts(_m(spark, tables_dir).mart_line_performance, "health_score", "hours")


def round_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    from railpulse.functions import round_ratio

    totals = aggregates.station_totals_exact(aggregates.station_daily_totals(_m(spark, tables_dir).stg_station_disruptions))
    return totals.select(
        "station_id", "station_name", F.col("total_disruptions").cast("long").alias("total"),
        F.col("daily_rows").alias("days"),
        round_ratio("total_disruptions", "daily_rows", 2, precision=10).alias("avg_daily_disruptions"),
    )


def disruption_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    from railpulse.functions import disruption_rate as rate

    stg = _m(spark, tables_dir).stg_line_status
    per_line = stg.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("status_severity") > 6).alias("disrupted")
    )
    return per_line.select("line_id", "readings", F.col("disrupted").cast("long"),
                           rate("disrupted", "readings").cast("decimal(4,1)").alias("disruption_rate_pct"))


def forecast_line_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's severity by the hour over the last 14 days, as it was and as the hours before foretold it."""
    path = f"{run_dir(spark, 'forecast')}/hourly_severity"
    forecast.hourly_severity(_m(spark, tables_dir).raw_line_status).write.parquet(path)
    return forecast.forecast_severity(spark.read.parquet(path))


def wait_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of staged waits in minutes per normalised line."""
    stg = _m(spark, tables_dir).stg_line_arrivals
    minutes = F.col("time_to_station_minutes").alias("minutes")
    return stg.groupBy("line_id", minutes).agg(F.count(F.lit(1)).alias("arrivals"))


# ---------------------------------------------------------------- checks

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(_m(spark, tables_dir).raw_line_arrivals, "ingested_at")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_m(spark, tables_dir).mart_station_reliability, "station_id")


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(_m(spark, tables_dir).stg_line_status, "status_severity",
                                         refresh.SEVERITY_VALUES)


def check_positive_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_positive_wait(_m(spark, tables_dir).stg_line_arrivals)


def check_severity_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_severity_range(_m(spark, tables_dir).stg_line_status)


def validate_line_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _m(spark, tables_dir).raw_line_status
    return quality.validate_line_status(raw, refresh.default_as_of(raw))


def validate_line_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _m(spark, tables_dir).raw_line_arrivals
    return quality.validate_line_arrivals(raw, refresh.default_as_of(raw))


def validate_station_disruptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _m(spark, tables_dir).raw_station_disruptions
    return quality.validate_station_disruptions(raw, refresh.default_as_of(raw))


def quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared data test and its failures (the report is returned, not raised)."""
    return refresh.quality_suite(refresh.all_models(_m(spark, tables_dir)))


# ------------------------------------------------------------- ingestion

def read_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.read_payloads(_m(spark, tables_dir).feed_responses)


def merge_response_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.merge_response_batches(_m(spark, tables_dir).feed_responses)


def flatten_line_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.flatten_line_status(_m(spark, tables_dir).feed_responses)


def flatten_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.flatten_arrivals(_m(spark, tables_dir).feed_responses)


def flatten_disruptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _m(spark, tables_dir)
    return ingest.flatten_disruptions(m.feed_responses, m.station_directory)


def enforce_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.enforce_required(_m(spark, tables_dir).feed_responses)


def json_field_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.json_field_default(_m(spark, tables_dir).feed_responses)


def parse_arrival_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_arrival_time(_m(spark, tables_dir).feed_responses)


def stamp_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.stamp_batch(_m(spark, tables_dir).feed_responses)


def ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_metrics(_m(spark, tables_dir).feed_responses)


def _ingest(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    m = _m(spark, tables_dir)
    path = f"{run_dir(spark, 'ingest')}/{feed}"
    directory = m.station_directory if feed == "station_disruptions" else None
    ingest.ingest_feed(spark, m.feed_responses, feed, path, directory)
    stored = tables.stored_rows(spark, path)
    columns = {
        "line_status": ingest.STATUS_RAW_COLUMNS,
        "line_arrivals": ingest.ARRIVAL_RAW_COLUMNS,
        "station_disruptions": ingest.DISRUPTION_RAW_COLUMNS,
    }[feed]
    return stored.select(*columns)


def ingest_line_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "line_status")


def ingest_line_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "line_arrivals")


def ingest_station_disruptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "station_disruptions")


def scheduled_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every landed poll of the three feeds through ingest, validation and refresh; returns the run log."""
    m = _m(spark, tables_dir)
    return schedule.run_polls(spark, m.feed_responses, m.station_directory, run_dir(spark, "scheduled-runs"))


def trends_from_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed status polls, then build the daily trend mart from the rows ingested."""
    m = _m(spark, tables_dir)
    path = f"{run_dir(spark, 'trends-from-landed')}/line_status"
    ingest.ingest_feed(spark, m.feed_responses, "line_status", path)
    raw = scan_raw(tables.stored_rows(spark, path), "line_status")
    return _stored_mart(spark, marts.mart_disruption_trends(staging.stg_line_status(raw)), "mart_disruption_trends")


# ---------------------------------------------------------- table jobs

def append_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the status polls to an empty table, each as a whole, and report rows per poll time."""
    path = f"{run_dir(spark, 'append')}/line_status"
    tables.append_backlog(spark, _m(spark, tables_dir).raw_line_status, path)
    stored = tables.stored_rows(spark, path)
    return stored.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("rows_appended"))


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register raw and staged models as views and count each through SQL."""
    m = _m(spark, tables_dir)
    views = {f"raw_{k}": v for k, v in m.raw().items()}
    views.update(m.staged())
    names = tables.publish_views(spark, views)
    counts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def materialize_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.materialize_marts(spark, _m(spark, tables_dir), run_dir(spark, "marts"))


def line_status_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.line_status_refresh(spark, _m(spark, tables_dir), run_dir(spark, "status-refresh"), strict=False)


def line_arrivals_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.line_arrivals_refresh(spark, _m(spark, tables_dir), strict=False)


def station_disruptions_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.station_disruptions_refresh(spark, _m(spark, tables_dir), run_dir(spark, "disruptions-refresh"), strict=False)


def create_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the layers and raw tables, load all rows, declare them again, and describe each stored column.

    The second declaration must keep all rows; ``filled`` counts a column's
    stored values afterwards.
    """
    import uuid

    m = _m(spark, tables_dir)
    warehouse, suffix = run_dir(spark, "layers"), f"_{uuid.uuid4().hex[:8]}"
    names = tables.create_layers(spark, warehouse, suffix)
    for name, df in m.raw().items():
        tables.load_raw_table(spark, df, names[name])
    names = tables.create_layers(spark, warehouse, suffix)
    described = None
    for name, schema in schemas.RAW_TABLES.items():
        counts = spark.table(names[name]).agg(*[F.count(f.name).alias(f.name) for f in schema.fields])
        columns = F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.lit(f.name in schemas.REQUIRED[name]).alias("required"), F.col(f.name).alias("filled"))
            for i, f in enumerate(schema.fields, 1)])
        rows = counts.select(F.lit(name).alias("table_name"), F.explode(columns).alias("c")).select("table_name", "c.*")
        described = rows if described is None else described.unionAll(rows)
    return described


def _raw_run_tables(m: Models, folder: str) -> dict[str, RunTable]:
    """The three raw tables, stored as run tables under ``folder``."""
    stored = {name: RunTable(m.spark, f"{folder}/{name}") for name in m.raw()}
    for name, rows in m.raw().items():
        stored[name].append(rows)
    return stored


def apply_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove rows older than 90 days from the three raw tables.

    The bound is 90 days before the newest ingestion time of the three tables.
    """
    m = _m(spark, tables_dir)
    newest = max((t for t in (_newest(df) for df in m.raw().values()) if t is not None), default=None)
    as_of = newest or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for name, table in _raw_run_tables(m, run_dir(spark, "retention")).items():
        counts = upkeep.apply_retention(table, as_of)
        rows.append((name, counts["rows_kept"], counts["rows_removed"]))
    return spark.createDataFrame(rows, "table_name string, rows_kept bigint, rows_removed bigint")


def repair_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move copies and invalid rows of the raw tables to quarantine, rebuild the marts, and list the removed rows."""
    m, folder = _m(spark, tables_dir), run_dir(spark, "repair")
    removed = [spark.createDataFrame([], "table_name string, id bigint, reason string")]
    for name, table in _raw_run_tables(m, f"{folder}/raw").items():
        if table.rows() is None:
            continue
        found = upkeep.repair(table, upkeep.INVALID_ROWS[name], f"{folder}/quarantine/{name}")
        removed.append(found.select(F.lit(name).alias("table_name"), "id", "reason"))
        setattr(m, f"raw_{name}", scan_raw(table.rows(), name, keep_partition=True))
    refresh.materialize_marts(spark, m, f"{folder}/marts")
    return reduce(DataFrame.unionAll, removed)


def publish_tested_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the marts and publish those that pass their tests; one row per mart."""
    return refresh.publish_tested_marts(spark, _m(spark, tables_dir), run_dir(spark, "tested-marts"))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all datasets behind the dashboard; returns all their rows."""
    m, folder = _m(spark, tables_dir), run_dir(spark, "dashboard")
    m.store_marts(f"{folder}/marts")
    return dashboard.write_datasets(spark, dashboard.load_dashboard(m), folder)
