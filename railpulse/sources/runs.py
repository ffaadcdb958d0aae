"""Tables that grow by runs, with one small file that says which rows count.

A run is a folder of Parquet files below the table, partitioned by UTC date.
The newest version file lists the runs and their dates, the largest id and the
last micro-batch. Every change (an append, a merge of small runs, a removal)
writes its rows first and then adds one version, so a reader sees all of a change
or nothing of it, and what a stopped job left behind is never read. Files that
no longer count stay on disk for readers of older versions.

Whenever ``fan_out`` runs of one level have gathered they are merged into one run
of the next level. A table of n appends so has a few times log(n) runs, and a row
is rewritten about log(n) times. Versions are numbered without holes; keep them all.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from railpulse.functions import utc_date

PARTITION_COLUMN = "ingested_date"
RUN_COLUMN = "run"
NO_DATE = ""


class TableChanged(RuntimeError):
    """Another job changed the table in a way that the rows at hand don't fit; run again."""


@dataclass(frozen=True)
class Run:
    """A folder of rows: the dates that count, and whether the folder holds others that no longer do."""

    name: str
    dates: tuple[str, ...]
    cut: bool = False
    level: int = 0


@dataclass(frozen=True)
class Version:
    """What the table holds: its runs, the largest id ever stored and the last micro-batch."""

    number: int = 0
    runs: tuple[Run, ...] = ()
    last_id: int = 0
    last_batch: int = -1

    @property
    def dates(self) -> set[str]:
        return {d for run in self.runs for d in run.dates}


def date_filter(dates: Collection[str]):
    """Rows of these dates (ISO text, ``NO_DATE`` for rows without one)."""
    found = F.col(PARTITION_COLUMN).isin([F.lit(d).cast("date") for d in sorted(dates) if d != NO_DATE])
    return F.col(PARTITION_COLUMN).isNull() | found if NO_DATE in dates else F.coalesce(found, F.lit(False))


def observed(obs: Observation, name: str = "rows") -> int:
    """A number an observation collected; 0 when it collected nothing.

    When adaptive execution proves the observed input empty it drops the
    whole plan, metrics node included, and the observation stays empty.
    """
    if obs._jo is not None and obs._jo.getRow().length() == 0:
        return 0
    return int(obs.get.get(name, 0) or 0)


class RunTable:
    """The table at ``path``. ``combine``, if given, shrinks rows when runs are merged, as for partial aggregates."""

    def __init__(self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame] | None = None,
                 fan_out: int = 16):
        self.spark, self.path, self.combine, self.fan_out = spark, path.rstrip("/"), combine, fan_out

    # -------------------------------------------------------------- versions

    def _at(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _has(self, number: int) -> bool:
        path, fs = self._at(f"_versions/{number}.json")
        return fs.exists(path)

    def newest(self) -> Version:
        """The current version, found in steps that double and then halve (no folder listing)."""
        high = 1
        while self._has(high):
            high *= 2
        low = high // 2
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self._has(middle) else (low, middle)
        if low == 0:
            return Version()
        path, fs = self._at(f"_versions/{low}.json")
        stream = fs.open(path)
        content = json.loads(bytes(stream.readAllBytes()))
        stream.close()
        return Version(**{**content, "runs": tuple(Run(**{**r, "dates": tuple(r["dates"])}) for r in content["runs"])})

    def _store(self, version: Version) -> bool:
        """Add a version file; False if another job has added that number."""
        draft, fs = self._at(f"_versions/draft-{uuid.uuid4().hex}")
        path, _ = self._at(f"_versions/{version.number}.json")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(asdict(version)).encode()))
        stream.close()
        sc = self.spark.sparkContext
        files = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(path.toUri(), sc._jsc.hadoopConfiguration())
        try:
            files.rename(draft, path, sc._gateway.new_array(sc._jvm.org.apache.hadoop.fs.Options.Rename, 0))
        except Py4JJavaError as error:
            fs.delete(draft, False)
            if self._has(version.number):
                return False
            raise error
        return True

    def commit(self, change: Callable[[Version], Version]) -> Version:
        """Add the version that ``change`` makes of the newest one; tried again if another job was faster."""
        while True:
            now = self.newest()
            new = replace(change(now), number=now.number + 1)
            if self._store(new):
                return new

    # ------------------------------------------------------------------ rows

    def rows(self, runs: Collection[Run] | None = None) -> DataFrame | None:
        """The rows that count, of the given runs or of the newest version; None if there are none."""
        runs = self.newest().runs if runs is None else runs
        if not runs:
            return None
        folders = [f"{self.path}/{RUN_COLUMN}={run.name}" for run in runs]
        df = self.spark.read.option("basePath", self.path).parquet(*folders)
        df = df.withColumn(PARTITION_COLUMN, F.col(PARTITION_COLUMN).cast("date"))
        cut = [run for run in runs if run.cut]
        if cut:
            counts = ~F.col(RUN_COLUMN).isin([run.name for run in cut])
            for run in cut:
                counts = counts | ((F.col(RUN_COLUMN) == run.name) & date_filter(run.dates))
            df = df.where(counts)
        return df.drop(RUN_COLUMN)

    def write(self, rows: DataFrame, spread: tuple[str, ...] | None = ()) -> tuple[Run | None, int, int]:
        """Write rows to a folder that doesn't count yet; returns it with the number of rows and the largest id.

        Each date gets one set of files; adaptive execution splits a large date.
        With ``spread``, rows alike in date and these columns share one file;
        with None, rows are written as they are partitioned.
        """
        name = f"r{uuid.uuid4().hex}"
        if PARTITION_COLUMN not in rows.columns:
            rows = rows.withColumn(PARTITION_COLUMN, utc_date("ingested_at"))
        top = F.max("id") if "id" in rows.columns else F.max(F.lit(0))
        dealt = rows
        if spread is not None:
            dealt = rows.repartition(PARTITION_COLUMN, *spread) if spread else rows.hint("rebalance", PARTITION_COLUMN)
            dealt = dealt.drop(*spread)
        seen = Observation(f"run-{name}")
        dealt = dealt.observe(seen, F.count(F.lit(1)).alias("rows"), top.alias("id"))
        dealt.write.partitionBy(PARTITION_COLUMN).parquet(f"{self.path}/{RUN_COLUMN}={name}")
        pattern, fs = self._at(f"{RUN_COLUMN}={name}/{PARTITION_COLUMN}=*")
        values = [str(f.getPath().getName()).split("=", 1)[1] for f in fs.globStatus(pattern) or []]
        dates = tuple(sorted(NO_DATE if v == "__HIVE_DEFAULT_PARTITION__" else v for v in values))
        return (Run(name, dates) if dates else None), observed(seen), observed(seen, "id")

    # --------------------------------------------------------------- changes

    def append(self, rows: DataFrame, since: Version | None = None, batch: int | None = None,
               spread: tuple[str, ...] | None = ()) -> tuple[Run | None, int]:
        """Add rows in one step; returns their run and number.

        ``since`` is the version that new ids were counted from: if other rows
        came in meanwhile, nothing is added and :class:`TableChanged` is raised.
        A micro-batch that is already in (``batch``) adds nothing.
        """
        since = self.newest() if since is None else since
        if batch is not None and batch <= since.last_batch:
            return None, 0
        run, n, last_id = self.write(rows, spread)
        if run is None and batch is None:
            return None, 0

        def add(now: Version) -> Version:
            if now.last_id != since.last_id or now.last_batch != since.last_batch:
                raise TableChanged(f"other rows were appended to {self.path}")
            return replace(now, runs=now.runs + ((run,) if run else ()), last_id=max(now.last_id, last_id),
                           last_batch=now.last_batch if batch is None else batch)

        self._merge_full_levels(self.commit(add))
        return run, n

    def _merge_full_levels(self, version: Version) -> None:
        for level in range(1 + max((run.level for run in version.runs), default=0)):
            small = [run for run in version.runs if run.level == level]
            if len(small) >= self.fan_out:
                version = self._merge(small, level + 1)

    def _merge(self, small: list[Run], level: int) -> Version:
        rows = self.rows(small)
        merged, _, _ = self.write(self.combine(rows) if self.combine else rows)

        def swap(now: Version) -> Version:
            if not set(small) <= set(now.runs):
                return now
            new = (replace(merged, level=level),) if merged else ()
            return replace(now, runs=new + tuple(run for run in now.runs if run not in small))

        return self.commit(swap)

    def replace_dates(self, old: Version, dates: Collection[str], rows: DataFrame | None,
                      spread: tuple[str, ...] = (), level: int = 0) -> Version:
        """Put ``rows`` in the place of all rows that version ``old`` holds of ``dates``, in one step.

        Runs appended since then stay. Raises :class:`TableChanged` if another job has replaced rows of ``old``.
        """
        new, _, last_id = self.write(rows, spread) if rows is not None else (None, 0, 0)

        def swap(now: Version) -> Version:
            if not set(old.runs) <= set(now.runs):
                raise TableChanged(f"rows of {self.path} were replaced by another job")
            kept = []
            for run in now.runs:
                left = tuple(d for d in run.dates if run not in old.runs or d not in dates)
                if left:
                    kept.append(replace(run, dates=left, cut=run.cut or left != run.dates))
            return replace(now, runs=((replace(new, level=level),) if new else ()) + tuple(kept),
                           last_id=max(now.last_id, last_id))

        version = self.commit(swap)
        self._merge_full_levels(version)
        return version
