"""Stored tables on plain Parquet: versioned history, appended fact, keyed marts.

There is no table format here, so updates follow three rules:

* a job never overwrites a folder it reads: changed buckets of the history go to a
  new version folder, which becomes visible only when it is listed in the
  table's commit log, after the fact;
* the fact only grows: unseen rows are appended, partitioned by event date;
* a mart is upserted by writing the run's rows to a folder of its own.  A commit lists the folders
  that make up every mart, so a run shows whole or not at all.  Readers keep, per key, the row with the
  greatest ``updated_at`` (then run number).  Compaction merges the folders of a mart into one and commits
  that in their place; an interrupted one changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from aerolake.functions.timefn import ts_lit, yyyymm
from aerolake.schemas import (CLEAN_STAGING_SCHEMA, FACT_COLUMNS, FACT_SCHEMA, HISTORY_COLUMNS, HISTORY_SCHEMA,
                              MART_COLUMNS, MART_KEYS, MART_MONTH_COLUMN)
from aerolake.operators.facts import EVENT_DATE, event_date
from aerolake.operators.history import close_and_reopen, merge_aircraft_dim

_LOG_SCHEMA = "version BIGINT, as_of TIMESTAMP, committed_at TIMESTAMP, parts ARRAY<STRING>"


def read_or_none(reader, path: str) -> DataFrame | None:
    try:
        return reader(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) \
                or "Path does not exist" in str(exc):
            return None
        raise


class CommitLog:
    """An append-only log of committed versions of one table (a folder of JSON files)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def entries(self) -> DataFrame | None:
        return read_or_none(lambda p: self.spark.read.schema(_LOG_SCHEMA).json(p), self.path)

    def latest(self) -> tuple[int, dt.datetime] | tuple[None, None]:
        log = self.entries()
        if log is None:
            return None, None
        row = (log.orderBy(F.col("version").desc())
               .select("version", F.unix_micros("as_of").alias("as_of")).first())
        if row is None:
            return None, None
        as_of = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=row["as_of"])
        return int(row["version"]), as_of

    def parts(self) -> list[str]:
        """The folders that the latest version consists of, if it lists any."""
        log = self.entries()
        row = None if log is None else log.orderBy(F.col("version").desc()).select("parts").first()
        return [] if row is None else row.parts or []

    def commit(self, version: int, as_of, parts: list[str] | None = None) -> None:
        entry = self.spark.range(1).select(F.lit(version).cast("bigint").alias("version"),
                                           ts_lit(as_of).alias("as_of"),
                                           F.current_timestamp().alias("committed_at"),
                                           F.lit(parts or []).cast("array<string>").alias("parts"))
        entry.coalesce(1).write.mode("append").json(self.path)


class BucketTable:
    """Rows in buckets of aircraft, with a log that tells which folder holds each bucket.

    A run writes the buckets it changes into a new version folder; the others stay where they are.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, buckets: int = 64):
        self.spark, self.path, self.schema, self.buckets = spark, path.rstrip("/"), schema, buckets
        self.log = CommitLog(spark, f"{self.path}/_commits")

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("icao24"), F.lit(self.buckets)).cast("int")

    def _parts(self, buckets=None, outside: bool = False) -> list[str]:
        """The folders of some buckets (None: all), or of all others."""
        parts = self.log.parts()
        return parts if buckets is None else [p for p in parts if (int(p.rsplit("=", 1)[1]) in buckets) != outside]

    def stored(self, buckets=None) -> DataFrame:
        """The committed rows, of some buckets only if they are given."""
        parts = self._parts(buckets)
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{p}" for p in parts])

    def replace(self, rows: DataFrame, as_of, buckets=None) -> int:
        """Write ``rows`` in place of all that some buckets hold (None: all buckets) and commit it as the next version."""
        kept = [] if buckets is None else self._parts(buckets, outside=True)
        current, _ = self.log.latest()
        version = 0 if current is None else current + 1
        folder = f"v={version:09d}"
        (rows.select(*self.schema.fieldNames(), self.bucket().alias("bucket")).repartition("bucket").sortWithinPartitions("bucket", "icao24")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{folder}"))
        written = read_or_none(lambda p: self.spark.read.schema("icao24 string, bucket int").parquet(p), f"{self.path}/{folder}")
        found = [] if written is None else sorted(r.bucket for r in written.select("bucket").distinct().collect())
        self.log.commit(version, as_of, [*kept, *[f"{folder}/bucket={b}" for b in found]])
        return version


class HistoryTable(BucketTable):
    """The aircraft history; before its first version it reads as ``seed``."""

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None, buckets: int = 64):
        super().__init__(spark, path, HISTORY_SCHEMA, buckets)
        self.seed = seed

    def read(self) -> DataFrame:
        if self.seed is not None and self.log.latest()[0] is None:
            return self.seed.select(*HISTORY_COLUMNS)
        return self.stored()

    def write(self, history: DataFrame, as_of) -> int:
        """Write ``history`` whole as the next version and commit it."""
        return self.replace(history, as_of)

    def merge(self, latest: DataFrame, as_of) -> int:
        """Merge the latest attributes of aircraft as of a run and commit the result; the number of versions opened."""
        before = self.read()
        written = close_and_reopen(before, latest, as_of)
        touched = {r.bucket: r.opened for r in written.groupBy(self.bucket().alias("bucket")).agg(
            F.count_if("is_current").alias("opened")).collect()}
        if not self.log.parts():  # nothing is stored in buckets yet
            self.write(merge_aircraft_dim(before, latest, as_of), as_of)
        elif touched:
            merged = merge_aircraft_dim(self.stored(touched), latest.where(self.bucket().isin(list(touched))), as_of)
            self.replace(merged, as_of, touched)
        return sum(touched.values())


class FileLog:
    """Which files earlier runs of a job have read; a run counts once ``log`` has its commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.log = CommitLog(spark, f"{self.path}/_commits")

    def last_run(self) -> int:
        run, _ = self.log.latest()
        return -1 if run is None else run

    def new_files(self, staging: DataFrame) -> list[str]:
        """The paths of ``staging`` (``path``) that no committed run has read."""
        done = read_or_none(lambda p: self.spark.read.schema("path string, run bigint").parquet(p), f"{self.path}/files")
        if done is not None:
            staging = staging.join(done.where(F.col("run") <= self.last_run()), "path", "left_anti")
        return sorted(r.path for r in staging.collect())

    def note_files(self, files: list[str], run: int) -> None:
        (self.spark.createDataFrame([(f,) for f in files], "path string")
         .write.mode("overwrite").parquet(f"{self.path}/files/run={run}"))


class StagingLog(FileLog):
    """Which staging files are in the detail layer already, and what of them later runs still need.

    Each run writes a folder, which counts once it is committed; a run that is repeated replaces it.
    """

    def carried(self) -> DataFrame:
        """The cleaned reports that the last run carried forward."""
        if self.last_run() < 0:
            return self.spark.createDataFrame([], CLEAN_STAGING_SCHEMA)
        return self.spark.read.schema(CLEAN_STAGING_SCHEMA).parquet(f"{self.path}/carried/run={self.last_run()}")

    def commit(self, files: list[str], carried: DataFrame, as_of) -> None:
        run = self.last_run() + 1
        self.note_files(files, run)
        carried.select(*CLEAN_STAGING_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/carried/run={run}")
        self.log.commit(run, as_of)


class FactTable:
    """The position fact: stored rows, optionally on top of a read-only base table.

    Appended rows are partitioned by the UTC date of their event time, so
    event-time filters and the insert-if-absent test prune by folder.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark, self.path, self.base = spark, path.rstrip("/"), base

    def _own(self) -> DataFrame | None:
        schema = T.StructType(FACT_SCHEMA.fields + [T.StructField(EVENT_DATE, T.DateType())])
        return read_or_none(lambda p: self.spark.read.schema(schema).parquet(p), self.path)

    def read(self, with_event_date: bool = False) -> DataFrame:
        parts = []
        if self.base is not None:
            parts.append(event_date(self.base.select(*FACT_COLUMNS)) if with_event_date
                         else self.base.select(*FACT_COLUMNS))
        own = self._own()
        if own is not None:
            parts.append(own if with_event_date else own.select(*FACT_COLUMNS))
        if not parts:
            empty = self.spark.createDataFrame([], FACT_SCHEMA)
            return event_date(empty) if with_event_date else empty
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, rows: DataFrame) -> None:
        (event_date(rows.select(*FACT_COLUMNS))
         .write.mode("append").partitionBy(EVENT_DATE).parquet(self.path))

    def replace_dates(self, rows: DataFrame) -> None:
        """Write rows in place of those appended before for the same event dates; other dates stay."""
        (event_date(rows.select(*FACT_COLUMNS)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(EVENT_DATE).parquet(self.path))


class MartStore:
    """Keyed marts as folders of appended rows, read back newest-per-key as some commit left them.

    One process writes at a time; others may read meanwhile.  Folders that no commit lists are invisible, and
    those that a compaction replaced stay for readers that still use them.
    """

    _COMMITS = ("version BIGINT, run BIGINT, as_of TIMESTAMP, committed_at TIMESTAMP, "
                "parts ARRAY<STRUCT<mart: STRING, path: STRING>>")

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._log, self._written = f"{self.root}/_commits", {}

    def state(self, version: int | None = None) -> Row | None:
        """The last commit, or the one numbered ``version``: ``version, run, parts``; None before the first."""
        log = read_or_none(lambda p: self.spark.read.schema(self._COMMITS).json(p), self._log)
        if log is None:
            return None
        if version is not None:
            log = log.where(F.col("version") == version)
        return log.orderBy(F.desc("version")).select("version", "run", "parts").first()

    def _commit(self, run: int, as_of, parts: list[tuple[str, str]]) -> None:
        before = self.state()
        entry = self.spark.createDataFrame([(0 if before is None else before.version + 1, run, parts)],
                                           "version BIGINT, run BIGINT, parts ARRAY<STRUCT<mart: STRING, path: STRING>>")
        (entry.withColumns({"as_of": ts_lit(as_of), "committed_at": F.current_timestamp()})
         .coalesce(1).write.mode("append").json(self._log))

    def _parts(self) -> list[tuple[str, str]]:
        before = self.state()
        return [] if before is None else [(p.mart, p.path) for p in before.parts]

    def next_run(self) -> int:
        before = self.state()
        return 0 if before is None else before.run + 1

    def _write(self, name: str, rows: DataFrame) -> str:
        path, by = f"{self.root}/{name}/part={uuid.uuid4().hex}", []
        if name in MART_MONTH_COLUMN:
            column = MART_MONTH_COLUMN[name]
            rows, by = rows.withColumn("month", yyyymm(F.col(column), dict(rows.dtypes)[column] == "date")), ["month"]
        rows.write.partitionBy(*by).parquet(path)
        return path

    def upsert(self, name: str, rows: DataFrame, run: int) -> bool:
        """Write one run's rows of mart ``name``, to be seen once the run is committed; none write nothing."""
        if rows.isEmpty():
            return False
        rows = rows.select(*MART_COLUMNS[name]).withColumn("run_id", F.lit(run).cast("bigint"))
        self._written.setdefault(run, []).append((name, self._write(name, rows)))
        return True

    def commit_run(self, run: int, as_of) -> None:
        """Show all rows of a run at once."""
        self._commit(run, as_of, self._parts() + self._written.pop(run, []))

    def adopt(self, name: str, path: str, as_of) -> None:
        """Take rows stored elsewhere, with their ``run_id``, as part of a mart; they stay where they are."""
        last = self.spark.read.parquet(path).agg(F.max("run_id")).first()[0]
        self._commit(max(self.next_run() - 1, last or 0), as_of, [*self._parts(), (name, path)])

    def versions(self, name: str, version: int | None = None) -> DataFrame | None:
        """All stored rows of a mart with their ``run_id``, and the number of ``versions`` each stands for."""
        state = self.state(version)
        paths = [p.path for p in state.parts if p.mart == name] if state else []
        if not paths:
            return None
        base = f"{self.root}/{name}"
        own = [p for p in paths if p.startswith(f"{base}/part=")]
        reader = self.spark.read.schema(f"{_MART_TYPES[name]}, run_id bigint, versions bigint")
        found = [reader.parquet(p) for p in paths if p not in own] + ([reader.option("basePath", base).parquet(*own)] if own else [])
        columns = [*MART_COLUMNS[name], "run_id", F.coalesce("versions", F.lit(1)).alias("versions")]
        return reduce(DataFrame.unionByName, [rows.select(*columns) for rows in found])

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The mart as the last commit (or an earlier ``version``) left it, one row per key."""
        versions = self.versions(name, version)
        if versions is None:
            return empty_mart(self.spark, name)
        rows = latest_versions(versions, MART_KEYS[name]).select(*MART_COLUMNS[name])
        # An hour that lost its last aircraft is stored as nought.
        return rows.where("unique_aircraft > 0") if "unique_aircraft" in rows.columns else rows

    def last_run(self, name: str) -> DataFrame:
        """Only the rows that the last committed run stored."""
        state, versions = self.state(), self.versions(name)
        if versions is None:
            return empty_mart(self.spark, name)
        return latest_versions(versions.where(F.col("run_id") == state.run), MART_KEYS[name]).select(*MART_COLUMNS[name])

    def compact(self, name: str, as_of, parts: int = 1) -> bool:
        """Merge the folders of a mart into one with a row per key; False if it has ``parts`` of them at most."""
        others = [p for p in self._parts() if p[0] != name]
        if len(self._parts()) - len(others) < max(parts, 1):
            return False
        merged = compacted(self.versions(name), MART_KEYS[name])
        self._commit(self.next_run() - 1, as_of, [*others, (name, self._write(name, merged))])
        return True


def latest_versions(versions: DataFrame, keys: list[str], run: str = "run_id") -> DataFrame:
    """Per key, the row with the greatest ``updated_at``, then the greatest run."""
    order = [F.col("updated_at").desc()]
    if run in versions.columns:
        order.append(F.col(run).desc())
    w = Window.partitionBy(*keys).orderBy(*order)
    return versions.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def run_effects(versions: DataFrame, keys: list[str]) -> DataFrame:
    """What each run did to a mart, as its readers saw it: one row per ``run_id``.

    ``written`` keys are ``added`` (new), ``replaced`` (the run's row is the one now seen) or ``outdated`` (an
    earlier run's row with a later ``updated_at`` stays); of those replaced, ``moved`` changed their region.
    ``visible`` is the number of keys after the run.
    """
    rows = versions.dropDuplicates([*keys, "run_id"])
    earlier = Window.partitionBy(*keys).orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.max(F.struct("updated_at", "run_id", "region")).over(earlier)
    judged = rows.select("run_id", "updated_at", "region", seen.alias("seen"))
    added, replaced = F.col("seen").isNull(), F.col("updated_at") >= F.col("seen.updated_at")
    runs = judged.groupBy("run_id").agg(
        F.count("*").alias("written"), F.count_if(added).alias("added"), F.count_if(replaced).alias("replaced"),
        F.count_if(~replaced).alias("outdated"),
        F.count_if(replaced & ~F.col("region").eqNullSafe(F.col("seen.region"))).alias("moved"))
    # One row per run is left here, so one task can sum them up.
    return runs.withColumn("visible", F.sum("added").over(Window.orderBy("run_id")))


def compacted(versions: DataFrame, keys: list[str], run: str = "run_id") -> DataFrame:
    """One row per key, its newest version unchanged, with the number of ``versions`` it replaces.

    Newest: the greatest ``updated_at``, then the greatest run.  Already compacted rows keep counting.
    """
    weight = F.col("versions") if "versions" in versions.columns else F.lit(1)
    kept = [c for c in versions.columns if c != "versions"]
    newest = F.max_by(F.struct(*kept), F.struct("updated_at", run, F.xxhash64(*kept)))
    return (versions.groupBy(*[F.col(k).alias(f"_{k}") for k in keys])
            .agg(newest.alias("row"), F.sum(weight).cast("bigint").alias("versions")).select("row.*", "versions"))


_MART_TYPES = {
    "mart_flights_current": "icao24 string, callsign string, airline_code string, longitude double, "
                            "latitude double, baro_altitude double, velocity double, true_track double, "
                            "origin_country string, region string, last_seen timestamp, updated_at timestamp",
    "mart_airport_traffic_hourly": "airport_iata string, airport_name string, hour timestamp, "
                                   "unique_aircraft bigint, updated_at timestamp",
    "mart_airline_stats_daily": "airline_code string, date date, flight_count bigint, avg_altitude double, "
                                "avg_speed double, countries int, updated_at timestamp",
    "mart_region_traffic_current": "region string, aircraft_count bigint, snapshot_time timestamp, "
                                   "updated_at timestamp",
    "mart_flight_anomalies": "icao24 string, callsign string, anomaly_type string, detected_at timestamp, "
                             "latitude double, longitude double, details string, updated_at timestamp",
}


def empty_mart(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], _MART_TYPES[name])


RUN_EFFECTS_SQL = """
WITH v AS (SELECT DISTINCT icao24, run_id, updated_at, region FROM flight_mart_versions),
     judged AS (SELECT v.*, (SELECT arg_max(struct_pack(u := e.updated_at, r := e.region), (e.updated_at, e.run_id))
                             FROM v e WHERE e.icao24 = v.icao24 AND e.run_id < v.run_id) AS seen FROM v),
     runs AS (SELECT run_id, count(*) AS written, count(*) FILTER (seen IS NULL) AS added,
                     count(*) FILTER (updated_at >= seen.u) AS replaced, count(*) FILTER (updated_at < seen.u) AS outdated,
                     count(*) FILTER (updated_at >= seen.u AND region IS DISTINCT FROM seen.r) AS moved
              FROM judged GROUP BY run_id)
SELECT *, CAST(sum(added) OVER (ORDER BY run_id) AS BIGINT) AS visible FROM runs
"""
