"""The staging table: one row per received report, under year/month/day/hour folders."""

from __future__ import annotations

import json
import logging
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions.numeric import nan_to_null
from aerolake.functions.timefn import utc_parts
from aerolake.schemas import (CLEAN_STAGING_COLUMNS, DOUBLE_STATE_COLUMNS, RAW_STAGING_SCHEMA)

PARTITION_COLUMNS = ["year", "month", "day", "hour"]
# Types that do not merge and broken footers surface as errors of the JVM.
_READ_ERRORS = (PySparkException, Py4JJavaError)
_log = logging.getLogger(__name__)
_OFFSET = r"(Z|[+-]\d{2}:?\d{2})$"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with a UTC offset, with or without fractional seconds, as an instant.

    Text without an offset, or that does not parse, gives null.
    """
    return F.when(text.rlike(_OFFSET), text.try_cast("timestamp"))


def _found_schema(spark: SparkSession, paths: list[str], base: str | None) -> T.StructType:
    reader = spark.read.option("mergeSchema", "true")
    return (reader.option("basePath", base) if base else reader).parquet(*paths).schema


def staging_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` of every staging file, at any depth."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "[!_.]*").load(path).select("path"))


def _by_types(spark: SparkSession, files: list[str], base: str | None, failed: list) -> dict[str, list[str]]:
    """Group files by the types they hold; those that cannot be read go to ``failed``.

    A list that does not agree is halved, so the work grows with the number of places where types change.
    """
    try:
        return {_found_schema(spark, files, base).json(): files}
    except _READ_ERRORS as error:
        if len(files) == 1:
            _log.warning("staging file %s cannot be read", files[0])
            failed.append((files[0], str(error)[:500]))
            return {}
    groups: dict[str, list[str]] = {}
    for half in (files[:len(files) // 2], files[len(files) // 2:]):
        for found, some in _by_types(spark, half, base, failed).items():
            groups.setdefault(found, []).extend(some)
    return groups


def scan_staging(spark: SparkSession, path: str, unreadable_to: str | None = None,
                 files: list[str] | None = None) -> DataFrame:
    """Read staging recursively in the fixed staging schema, whatever types its files hold.

    Files that agree are read together; where they do not (an event time stored as a whole number in
    some, say), each kind is read with its own types and cast.  Columns a file lacks read as null.
    A file that is not Parquet is reported in the log and, with ``unreadable_to``, in a table of
    ``path, reason`` there; the others are still read.  With ``files`` only those below ``path`` are read.
    """
    if files is not None and not files:
        return spark.createDataFrame([], RAW_STAGING_SCHEMA)
    base = path if files else None
    try:
        groups = {_found_schema(spark, files or [path], base).json(): files or [path]}
    except _READ_ERRORS as error:
        if isinstance(error, PySparkException) and error.getCondition() == "PATH_NOT_FOUND":
            raise
        files = sorted(files or [r.path for r in staging_files(spark, path).collect()])
        base, failed = (path if base or len(files) > 1 else None), []
        groups = _by_types(spark, files, base, failed)
        if unreadable_to and failed:
            spark.createDataFrame(failed, "path string, reason string").write.mode("overwrite").parquet(unreadable_to)
    parts = []
    for found, paths in groups.items():
        types = {f.name: f.dataType for f in T.StructType.fromJson(json.loads(found)).fields}
        schema = T.StructType([T.StructField(f.name, types.get(f.name, f.dataType)) for f in RAW_STAGING_SCHEMA.fields])
        reader = spark.read.schema(schema)
        rows = (reader.option("basePath", base) if base else reader).parquet(*paths)
        parts.append(rows.select(*[F.col(f.name) if schema[f.name].dataType == f.dataType
                                   else F.col(f.name).try_cast(f.dataType).alias(f.name) for f in RAW_STAGING_SCHEMA.fields]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], RAW_STAGING_SCHEMA)


def clean_staging(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): typed staging rows, and the rows without an aircraft id.

    NaN in any double becomes null, event time becomes a bigint and a UTC
    timestamp ``ts``, and ingestion time is parsed from its ISO-8601 text.
    """
    typed = {c: nan_to_null(F.col(c)) for c in DOUBLE_STATE_COLUMNS}
    typed["time_position"] = nan_to_null(F.col("time_position")).try_cast("bigint")
    typed["ingestion_ts"] = parse_instant(F.col("ingestion_ts"))
    cleaned = raw.withColumns(typed).withColumn("ts", F.timestamp_seconds("time_position"))
    good = cleaned.where(F.col("icao24").isNotNull()).select(*CLEAN_STAGING_COLUMNS)
    rejected = raw.where(F.col("icao24").isNull())
    return good, rejected


def with_folder_columns(states: DataFrame, time_col: str = "ingestion_ts") -> DataFrame:
    """Add year, month, day and hour: the UTC parts of the ingestion time."""
    return states.withColumns(utc_parts(F.col(time_col)))


def to_staging_format(states: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Cast typed state rows to the staging storage schema.

    Event time is stored as a double and ingestion time as ISO-8601 text with
    microseconds and offset, as staging has always held them, so one fixed
    schema reads every staging file.  ``extra`` columns are carried first.
    """
    ts_text = F.date_format(F.col("ingestion_ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    cols = []
    for field in RAW_STAGING_SCHEMA.fields:
        if field.name == "ingestion_ts":
            cols.append(F.when(states["ingestion_ts"].isNotNull(), ts_text).alias("ingestion_ts")
                        if dict(states.dtypes)["ingestion_ts"] != "string" else F.col("ingestion_ts"))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return states.select(*(extra or []), *cols)


def write_staging(states: DataFrame, path: str, mode: str = "append") -> None:
    """Write staging Parquet partitioned by year, month, day and hour.

    Rows must already carry the folder columns.  Each task writes the folders
    present in its own rows, so no shuffle is needed and a busy hour is not
    funnelled through one task.
    """
    (to_staging_format(states).write.mode(mode).partitionBy(*PARTITION_COLUMNS).parquet(path))


def typed_staging(raw: DataFrame) -> DataFrame:
    """Staging rows with typed times, keeping the folder columns (rows as a reader sees them)."""
    return raw.withColumns({
        "time_position": nan_to_null(F.col("time_position")).try_cast("bigint"),
        "ingestion_ts": parse_instant(F.col("ingestion_ts")),
    })
