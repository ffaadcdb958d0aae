"""Table sinks: layers, idempotent appends, swapped mart tables, views.

Raw tables are run tables (see ``railpulse.sources.runs``): an append counts
as a whole or not at all, and polls that are stored are skipped, so a replay
adds no rows. Read raw tables with ``stored_rows``. Marts are written to a new
folder and a catalog table is then pointed at it, so readers of the table see
either the old or the new mart, never a half-written one.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.functions import utc_date
from railpulse.session import run_dir
from railpulse.sources.runs import NO_DATE, PARTITION_COLUMN, RUN_COLUMN, Run, RunTable

LAYERS = ("raw", "staging", "marts")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def create_layers(spark: SparkSession, warehouse: str, suffix: str = "") -> dict[str, str]:
    """Declare the three namespaces and the three typed raw tables, idempotently.

    The raw tables are external Parquet tables partitioned by UTC ingestion
    date under ``<warehouse>/raw/<table>``. ``suffix`` is appended to the
    namespace names, so separate deployments can share one catalog.
    Returns table name -> qualified name.
    """
    root = warehouse.rstrip("/")
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}{suffix} LOCATION '{root}/{layer}'")
    names = {}
    for name, schema in schemas.RAW_TABLES.items():
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        qualified = f"raw{suffix}.{name}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}, batch_id bigint, {PARTITION_COLUMN} date, {RUN_COLUMN} string) "
            f"USING parquet PARTITIONED BY ({PARTITION_COLUMN}, {RUN_COLUMN}) LOCATION '{root}/raw/{name}'"
        )
        names[name] = qualified
    return names


def table_location(spark: SparkSession, qualified: str) -> str:
    """Storage folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def load_raw_table(spark: SparkSession, rows: DataFrame, qualified: str) -> int:
    """Append raw rows to a layered raw table and register the date partitions of this run.

    Rows whose id the table already has are skipped. Partitions dropped from
    the table earlier stay dropped.
    """
    target = spark.table(qualified)
    for f in target.schema.fields:
        if f.name not in rows.columns and f.name not in (PARTITION_COLUMN, RUN_COLUMN):
            rows = rows.withColumn(f.name, F.lit(None).cast(f.dataType))
    rows = rows.select(*[c for c in target.columns if c not in (PARTITION_COLUMN, RUN_COLUMN)])
    rows = rows.join(target.select("id").distinct(), "id", "left_anti").select(rows.columns)
    location = table_location(spark, qualified)
    run, n, _ = RunTable(spark, location).write(rows)
    if run is not None:
        register_run(spark, qualified, location, run)
    return n


def register_run(spark: SparkSession, qualified: str, location: str, run: Run) -> None:
    """Add the date partitions of a run folder to a layered raw table, in one catalog operation."""
    parts = []
    for d in run.dates:
        value, folder = ("NULL", "__HIVE_DEFAULT_PARTITION__") if d == NO_DATE else (f"'{d}'", d)
        parts.append(f"PARTITION ({PARTITION_COLUMN}={value}, {RUN_COLUMN}='{run.name}') "
                     f"LOCATION '{location}/{RUN_COLUMN}={run.name}/{PARTITION_COLUMN}={folder}'")
    spark.sql(f"ALTER TABLE {qualified} ADD {' '.join(parts)}")


def existing_ids(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet rows at ``path`` if it holds any data file, else None."""
    if not _exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        # The folder exists but an empty append left no data file in it.
        return None


def stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of the raw table at ``path``, or None if there are none."""
    return RunTable(spark, path).rows()


def append_raw(spark: SparkSession, rows: DataFrame, path: str, key: str = "batch_id") -> int:
    """Append rows to the raw table at ``path`` in one step; return the rows added.

    Rows whose ``key`` (a poll) is already stored are skipped, which makes
    replaying a poll a no-op; a replayed poll keeps its time, so stored dates
    before the first one in ``rows`` are not read. Adds the ``ingested_date``
    partition column.
    An empty input appends nothing and returns 0.
    """
    table = RunTable(spark, path)
    version = table.newest()
    return table.append(_not_stored(rows, table.rows(version.runs), key), version)[1]


def _not_stored(rows: DataFrame, current: DataFrame | None, key: str) -> DataFrame:
    """The rows whose ``key`` the table with the rows ``current`` doesn't hold."""
    if current is None or key not in current.columns:
        return rows
    date = F.col(PARTITION_COLUMN)
    first = rows.agg(F.min(utc_date("ingested_at"))).scalar()
    seen = current.where(date.isNull() | (date >= first)).select(key).distinct()
    return rows.join(seen, key, "left_anti")


def append_backlog(spark: SparkSession, rows: DataFrame, path: str, polls_per_step: int = 2000) -> int:
    """Append a backlog of polls (rows sharing one ``ingested_at``) in the order of their first ids.

    Each step adds ``polls_per_step`` polls or so, each whole. A job that stops
    keeps the steps it has made and skips their rows when it runs again. The
    rows are first dealt to one folder per step, so that each is read once more
    and not once per step. Stored ids are looked up once, before the first step,
    and for each further step once another job has appended rows.
    """
    table = RunTable(spark, path)
    start = table.newest()
    rows = _not_stored(rows, table.rows(start.runs), "id")
    polls = rows.groupBy("ingested_at").agg(F.min("id").alias("_first"))
    steps = -(-polls.count() // polls_per_step)
    if steps == 0:
        return 0
    cuts = sorted(set(polls.approxQuantile("_first", [k / steps for k in range(1, steps)], 0.001))) if steps > 1 else []
    step = sum([(F.col("_first") >= cut).cast("int") for cut in cuts], F.lit(0)).alias("step")
    polls = polls.select(F.col("ingested_at").alias("_poll"), step)
    folder = run_dir(spark, "backlog")
    rows.join(polls, F.col("ingested_at").eqNullSafe(F.col("_poll"))).drop("_poll").write.partitionBy("step").parquet(folder)
    dealt = spark.read.parquet(folder)
    last_ids = dict(dealt.groupBy("step").agg(F.max("id")).collect())
    added, last_id, alone = 0, start.last_id, True
    for k in sorted(last_ids):
        part, now = dealt.where(F.col("step") == k).drop("step"), table.newest()
        alone = alone and (now.last_id, now.last_batch) == (last_id, start.last_batch)
        added += table.append(part, now)[1] if alone else append_raw(spark, part, path, "id")
        last_id = max(last_id, last_ids[k] or 0)
    return added


def write_version(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` to a fresh folder ``<root>/<name>/v-<id>`` and return it."""
    path = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return path


def replace_table(spark: SparkSession, df: DataFrame, root: str, name: str, database: str = "marts") -> str:
    """Replace the catalog table ``database.name`` by a full recomputation.

    The new rows are written first, to their own folder; only then is the
    table re-pointed. Returns the new folder.
    """
    path = write_version(df, root, name)
    show_version(spark, path, root, name, database)
    return path


def show_version(spark: SparkSession, path: str, root: str, name: str, database: str = "marts") -> None:
    """Point the catalog table ``database.name`` at the written folder ``path``, in a single catalog operation."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root.rstrip('/')}/_{database}'")
    qualified = f"{database}.{name}"
    if spark.catalog.tableExists(qualified):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {qualified}")
    else:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema.fields)
        spark.sql(f"CREATE TABLE {qualified} ({ddl}) USING parquet LOCATION '{path}'")


def publish_views(spark: SparkSession, models: dict[str, DataFrame]) -> list[str]:
    """Register each model as a temporary view so SQL can name it."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return list(models)
