"""Staging compaction over several flushes, and emergency alerts over late reports and restarts."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from aerolake.operators.dedupe import dedupe_observations
from aerolake.schemas import RAW_STAGING_SCHEMA
from aerolake.sources.compaction import CompactedStaging
from aerolake.sources.staging import clean_staging, scan_staging, write_staging
from aerolake.streaming.emergencies import EmergencyWatch, stream_emergencies
from tests.helpers import normalize

NOW = dt.datetime(2025, 6, 14, 12, tzinfo=dt.timezone.utc)
T0 = 1_749_859_200


def staged(spark, rows):
    base = {"on_ground": False, "ingestion_ts": "2025-06-14T10:00:00.000000+00:00", "year": 2025, "month": 6, "day": 14, "hour": 10}
    return spark.createDataFrame([tuple({**base, **r}.get(f.name) for f in RAW_STAGING_SCHEMA.fields) for r in rows], RAW_STAGING_SCHEMA)


def counts(df):
    return sorted((r.hour, r.rows_before, r.rows_after) for r in df.collect())


def test_compaction_keeps_every_distinct_row_once(spark, scratch):
    flushed, merged = f"{scratch}/staging", f"{scratch}/merged"
    a = {"icao24": "a", "time_position": float(T0), "longitude": None}
    write_staging(staged(spark, [a, a, {**a, "longitude": math.nan}, {**a, "callsign": ""}, {"icao24": None}, {**a, "hour": 11}]), flushed)
    # A flush whose event times are whole numbers.
    (staged(spark, [a, {**a, "icao24": "b"}]).withColumn("time_position", F.col("time_position").cast("bigint"))
     .write.mode("append").partitionBy("year", "month", "day", "hour").parquet(flushed))
    before = normalize(dedupe_observations(clean_staging(scan_staging(spark, flushed))[0]).collect())
    table = CompactedStaging(spark, flushed, merged)
    assert counts(table.compact(NOW)) == [(10, 7, 4), (11, 1, 1)]
    assert table.read().count() == 5
    assert normalize(dedupe_observations(clean_staging(table.read())[0]).collect()) == before
    assert counts(table.compact(NOW)) == []

    # A later flush is seen at once, and merged into its hour alone by the next run.
    write_staging(staged(spark, [a, {**a, "icao24": "c"}]), flushed)
    assert table.read().count() == 7
    assert counts(table.compact(NOW)) == [(10, 6, 5)]
    assert CompactedStaging(spark, flushed, merged).read().count() == 6

    # Folders of a run that was stopped before its commit are not read.
    staged(spark, [{**a, "icao24": "lost"}]).write.partitionBy("year", "month", "day", "hour").parquet(f"{merged}/v=000000002")
    table.files.note_files([f"file:{flushed}/none"], 2)
    assert table.read().count() == 6 and table.read().where("icao24 = 'lost'").isEmpty()


def test_compaction_splits_busy_hours_by_size(spark, scratch):
    rows = [{"icao24": f"{i % 50:03d}", "time_position": float(i % 100)} for i in range(400)]
    write_staging(staged(spark, rows), f"{scratch}/staging")
    table = CompactedStaging(spark, f"{scratch}/staging", f"{scratch}/merged")
    assert counts(table.compact(NOW, rows_per_file=100)) == [(10, 400, 100)]
    assert len(table.read().inputFiles()) <= 4


def test_no_compaction_task_gets_more_than_a_file_and_a_quarter(spark, scratch):
    sizes = {h: 1000 for h in range(4)} | {h: 10 for h in range(4, 20)}
    write_staging(staged(spark, [{"icao24": f"{i:04d}", "hour": h} for h, n in sizes.items() for i in range(n)]), f"{scratch}/staging")
    table = CompactedStaging(spark, f"{scratch}/staging", f"{scratch}/merged")
    assert counts(table.compact(NOW, rows_per_file=200)) == [(h, n, n) for h, n in sizes.items()]
    rows = table.read().withColumn("path", F.input_file_name()).withColumn("task", F.regexp_extract("path", r"part-(\d+)", 1))
    files = {r.hour: r.n for r in rows.groupBy("hour").agg(F.countDistinct("path").alias("n")).collect()}
    assert files == {h: 5 if n == 1000 else 1 for h, n in sizes.items()}
    # Files differ a little in size, as rows are dealt by their hash.
    assert rows.groupBy("task").count().agg(F.max("count")).first()[0] < 1.25 * 200 + 50


def alerts(watch):
    return sorted((r.icao24, r.squawk, int(r.started_at.timestamp()) - T0, int(r.last_at.timestamp()) - T0, r.reports, r.longitude)
                  for r in watch.alerts().collect())
