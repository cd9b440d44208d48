"""Readers lose no rows: folder tables, files of other types, broken files, strict JSON, one run clock."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from aerolake import clock, jobs
from aerolake.plans import detail, serving
from aerolake.sources import  tables
from aerolake.sources.lookups import read_airports
from aerolake.sources.staging import scan_staging
from aerolake.sources.store import FactTable, HistoryTable
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

AS_OF = dt.datetime(2025, 6, 14, 12, tzinfo=dt.timezone.utc)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("name", ["stream_to_staging", "stream_airport_traffic_hourly", "stream_current_flights"])
def test_streams_read_folder_tables(spark, scratch, name):
    root = data_dir("sf0.001")
    for table in ("feed_messages", "staged_states", "position_facts", "aircraft_versions", "airports"):
        spark.read.parquet(tables.table_path(root, table)).repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    want = rows(getattr(jobs, name)(spark, root))
    assert want
    assert_same_rows(getattr(jobs, name)(spark, scratch), want)


def test_staging_of_mixed_types_and_broken_files(spark, scratch):
    staged = tables.staged(spark, data_dir("sf0.001")).limit(300)
    staged.coalesce(1).write.parquet(f"{scratch}/s")
    whole = staged.withColumn("time_position", F.lit(1749902000).cast("bigint"))
    whole.coalesce(1).write.mode("append").parquet(f"{scratch}/s")
    assert scan_staging(spark, f"{scratch}/s").count() == 600
    assert scan_staging(spark, f"{scratch}/s").where("time_position = 1749902000").count() >= 300
    with open(f"{scratch}/s/broken.parquet", "wb") as f:  # deliberately no Parquet
        f.write(b"not a table")
    assert scan_staging(spark, f"{scratch}/s", f"{scratch}/unreadable").count() == 600
    assert spark.read.parquet(f"{scratch}/unreadable").first().path.endswith("broken.parquet")


def test_lookup_is_empty_only_when_absent(spark, scratch):
    assert read_airports(spark, f"{scratch}/none.parquet").count() == 0
    spark.createDataFrame([("AAA", 1.0)], "iata string, lat double").write.parquet(f"{scratch}/airports.parquet")
    with pytest.raises(Exception):
        read_airports(spark, f"{scratch}/airports.parquet").count()


def test_run_clock_ignores_the_data(spark):
    assert clock.run_clock(spark) == AS_OF
    assert clock.run_clock(spark, "2025-06-14 13:00:00").hour == 13


def test_refresh_reads_the_incoming_dates_and_replaces_its_rejects(spark, scratch):
    root = data_dir("sf0.001")
    staged, base = tables.staged(spark, root), FactTable(spark, f"{scratch}/f")
    staged = staged.unionByName(staged.limit(1).withColumn("icao24", F.lit(None).cast("string")))
    base.append(tables.facts(spark, root))
    history = HistoryTable(spark, f"{scratch}/h", seed=tables.history(spark, root))
    counts = []
    for _ in range(2):
        detail.refresh_detail(spark, staged, history, base, AS_OF, quarantine_path=f"{scratch}/q")
        counts.append((base.read().count(), spark.read.parquet(f"{scratch}/q").count()))
    assert counts[0] == counts[1] and counts[0][1] == 1
    from aerolake.operators.facts import event_dates, unseen_facts
    observed, _ = detail.staged_observations(staged)
    dates = event_dates(detail.clean_staging(staged)[0])
    plan = unseen_facts(observed, base.read(with_event_date=True), dates)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(event_date" in plan.replace("cast(", "")


def test_top_airports_bounds_the_scan(spark):
    plan = jobs.top_airports(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(time_position" in plan


def test_adhoc_sql_returns_every_row(spark):
    many = spark.range(1200).toDF("n")
    assert serving.query_marts(spark, {"many": many}, "SELECT n FROM many").count() == 1200
    context = jobs.query_marts(spark, data_dir("sf0.001"))
    assert context.count() == jobs.mart_flights_current(spark, data_dir("sf0.001")).count()
    regions = context.groupBy("region").agg(F.count("*").alias("n"), F.max("region_aircraft").alias("r"))
    assert regions.where("n != r").count() == 0
