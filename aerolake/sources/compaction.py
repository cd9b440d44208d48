"""Merge the many small files that flushes leave in staging into few files per hour folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.numeric import nan_to_null
from aerolake.schemas import DOUBLE_STATE_COLUMNS, RAW_STAGING_SCHEMA
from aerolake.sources.staging import PARTITION_COLUMNS, scan_staging, staging_files
from aerolake.sources.store import FileLog

_FOLDER = "year int, month int, day int, hour int"


class CompactedStaging:
    """Staging in which merged hour folders below ``path`` stand in for the files flushed to ``flushed``.

    A commit lists the merged folders and the flushed files they replace, so readers see the old or the new files of a
    folder, and a rewrite that is interrupted changes nothing.  Replaced files are not deleted: readers may still use them.
    """

    def __init__(self, spark: SparkSession, flushed: str, path: str):
        self.spark, self.flushed, self.path = spark, flushed.rstrip("/"), path.rstrip("/")
        self.files = FileLog(spark, self.path)

    def _new_files(self) -> list[str]:
        return self.files.new_files(staging_files(self.spark, self.flushed))

    def _flushed(self, files: list[str]) -> DataFrame:
        one_file_table = len(files) == 1 and files[0].endswith(self.flushed)
        return scan_staging(self.spark, self.flushed, files=None if one_file_table else files)

    def _merged(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], RAW_STAGING_SCHEMA)
        reader = self.spark.read.schema(RAW_STAGING_SCHEMA).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{p}" for p in parts]).select(*RAW_STAGING_SCHEMA.fieldNames())

    def read(self) -> DataFrame:
        """All of staging: merged folders, and files flushed since."""
        return self._merged(self.files.log.parts()).unionByName(self._flushed(self._new_files()))

    def compact(self, as_of, rows_per_file: int = 500_000) -> DataFrame:
        """Merge newly flushed files into their hour folders, every distinct row once, in the fixed staging schema.

        Rows are copies if they are equal in every column, NaN being the same as null.  Returns ``rows_before`` and
        ``rows_after`` per rewritten folder.  The rows of a folder are dealt to its files by their hash, so
        copies meet there, and one shuffle serves both the removal of copies and the layout.  A task holds the
        rows of the files it writes in memory, nearly a kilobyte each: ``rows_per_file`` at most, and a quarter
        more where small folders share a task.
        """
        files = self._new_files()
        flushed = self._flushed(files)
        touched = {"/".join(f"{c}={r[c]}" for c in PARTITION_COLUMNS) for r in flushed.select(*PARTITION_COLUMNS).distinct().collect()}
        if not touched:
            return self.spark.createDataFrame([], f"{_FOLDER}, rows_before bigint, rows_after bigint")
        parts = self.files.log.parts()
        merged = [p for p in parts if p.split("/", 1)[1] in touched]
        rows = flushed.unionByName(self._merged(merged)).withColumns(
            {c: nan_to_null(F.col(c)) for c in ["time_position", *DOUBLE_STATE_COLUMNS]})
        run = self.files.last_run() + 1
        # One row per hour folder: kept, since both the layout and the result need it.
        rows.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("rows_before")).write.mode("overwrite").parquet(f"{self.path}/_before/run={run}")
        before = self.spark.read.schema(f"{_FOLDER}, rows_before bigint").parquet(f"{self.path}/_before/run={run}")
        # All files in a line, by the number of rows ahead of them: those that begin in one stretch of it share a task.
        # Stretches are shorter than the files of a folder that has several, so these stay apart.
        ahead = F.sum("rows_before").over(Window.orderBy(*PARTITION_COLUMNS)) - F.col("rows_before")
        files_in_folder = F.ceil(F.col("rows_before") / rows_per_file)
        begin = F.col("ahead") + F.pmod(F.xxhash64(*rows.columns), files_in_folder) * F.col("rows_before") / files_in_folder
        stretch = rows_per_file / 4
        tasks = int(before.agg(F.sum("rows_before")).first()[0] / stretch) + 1
        (rows.join(before.withColumn("ahead", ahead), PARTITION_COLUMNS)
         .select(*rows.columns, F.floor(begin / stretch).cast("int").alias("task"))
         .repartitionById(tasks, "task").distinct().drop("task")
         .write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(f"{self.path}/v={run:09d}"))
        self.files.note_files(files, run)
        written = [f"v={run:09d}/{folder}" for folder in sorted(touched)]
        self.files.log.commit(run, as_of, [p for p in parts if p not in merged] + written)
        after = self._merged(written).groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("rows_after"))
        return before.join(after, PARTITION_COLUMNS)


# Reference SQL (DuckDB): distinct rows per folder, NaN read as null.
COMPACT_STAGING_SQL = """
WITH rows AS (SELECT * REPLACE (""" + ", ".join(
    f"CASE WHEN lower(CAST({c} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {c} END AS {c}"
    for c in ["time_position", *DOUBLE_STATE_COLUMNS]) + """) FROM staged_states)
SELECT year, month, day, hour, rows_before, rows_after
FROM (SELECT year, month, day, hour, count(*) AS rows_before FROM rows GROUP BY ALL)
JOIN (SELECT year, month, day, hour, count(*) AS rows_after FROM (SELECT DISTINCT * FROM rows) GROUP BY ALL)
USING (year, month, day, hour)
"""
