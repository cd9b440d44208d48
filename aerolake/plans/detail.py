"""Staging to detail: one refresh run, and a replay of past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.timefn import as_utc, floor_hour, ts_lit
from aerolake.operators.dedupe import dedupe_observations, latest_attributes, newest_reports
from aerolake.operators.facts import enrich, event_dates, unseen_facts
from aerolake.schemas import CLEAN_STAGING_SCHEMA, FACT_SCHEMA
from aerolake.session import new_work_folder
from aerolake.sources.staging import clean_staging, scan_staging, staging_files
from aerolake.sources.store import FactTable, HistoryTable, StagingLog


def staged_observations(raw_staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(enriched, quarantined): deduplicated, enriched staging rows, and rows without an id."""
    clean, rejected = clean_staging(raw_staging)
    return enrich(dedupe_observations(clean)), rejected


def refresh_detail(spark: SparkSession, raw_staging: DataFrame, history: HistoryTable,
                   fact: FactTable, as_of, quarantine_path: str | None = None) -> DataFrame:
    """One staging-to-detail run at ``as_of``.

    Cleans and deduplicates all of staging, merges the latest attributes into
    the history, appends unseen positions to the fact (partitioned by event
    date) and then commits the merged history as a new version, so a failure
    between the two leaves a state that a rerun completes.  A rerun with the
    same staging and ``as_of`` adds no fact row and changes no history row.
    Returns ``table_name, row_count`` for both whole tables after the run.
    """
    as_of = as_utc(as_of)
    observations, rejected = staged_observations(raw_staging)
    if quarantine_path:
        # One folder per run clock, so a rerun replaces its own rejects.
        rejected.write.mode("overwrite").parquet(f"{quarantine_path}/as_of={as_of:%Y%m%dT%H%M%S%f}")
    dates = event_dates(clean_staging(raw_staging)[0])
    fact.append(unseen_facts(observations, fact.read(with_event_date=True), dates))
    history.merge(latest_attributes(observations), as_of)
    counts = [("aircraft_versions", history.read().count()), ("position_facts", fact.read().count())]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def refresh_new_staging(spark: SparkSession, staging_path: str, log: StagingLog, history: HistoryTable,
                        fact: FactTable, as_of, quarantine_path: str | None = None) -> DataFrame:
    """One staging-to-detail run that reads only the staging files that arrived since the last one.

    It leaves the detail layer that :func:`refresh_detail` would.  Of the files read before, two reports per
    aircraft still matter and are carried in ``log``: its newest, so that an older one in a new file never
    rolls back its attributes, and its newest without an event time, which new ones of that kind compete with.
    The files count as read after both tables are written, so a run that failed halfway can be repeated.
    Returns what was added: ``table_name, event_hour, rows_added``.
    """
    as_of = as_utc(as_of)
    files = log.new_files(staging_files(spark, staging_path))
    work = new_work_folder(spark, "new-staging")
    clean, rejected = clean_staging(scan_staging(spark, staging_path, files=files))
    if quarantine_path:
        rejected.write.mode("overwrite").parquet(f"{quarantine_path}/as_of={as_of:%Y%m%dT%H%M%S%f}")
    carried = log.carried()
    timeless = carried.where(F.col("time_position").isNull())
    observations = enrich(dedupe_observations(clean.unionByName(timeless)))
    unseen_facts(observations, fact.read(with_event_date=True), event_dates(clean)).write.parquet(f"{work}/positions")
    added = spark.read.schema(FACT_SCHEMA).parquet(f"{work}/positions")

    reports = dedupe_observations(clean.unionByName(carried))
    newest = newest_reports(reports)
    newest_timeless = newest_reports(reports.where(F.col("time_position").isNull()))
    newest.unionByName(newest_timeless).distinct().write.parquet(f"{work}/carried")
    carried = spark.read.schema(CLEAN_STAGING_SCHEMA).parquet(f"{work}/carried")
    if not added.isEmpty():
        fact.append(added)
    opened = history.merge(latest_attributes(carried), as_of)
    if files:
        log.commit(files, carried, as_of)
    hour = floor_hour(F.timestamp_seconds("time_position")).alias("event_hour")
    versions = spark.createDataFrame([("aircraft_versions", None, opened)] if opened else [],
                                     "table_name string, event_hour timestamp, rows_added bigint")
    return added.groupBy(F.lit("position_facts").alias("table_name"), hour).agg(
        F.count("*").alias("rows_added")).unionByName(versions)


def visible_at(staging_clean: DataFrame, as_of) -> DataFrame:
    """The staged rows a run at ``as_of`` could have seen: those ingested at or before it."""
    return staging_clean.where(F.col("ingestion_ts") <= ts_lit(as_of))


def replay_history(spark: SparkSession, raw_staging: DataFrame, history: HistoryTable,
                   run_times: list) -> DataFrame:
    """Re-run the history merge at each of ``run_times`` in order (a backfill).

    Each run sees every staged row ingested at or before its clock, as the
    scheduled run would have, and merges into the history the previous run
    wrote; each run's history is committed before the next one reads it.
    Returns the history after the last run.
    """
    clean, _ = clean_staging(raw_staging)
    for run_at in sorted(as_utc(t) for t in run_times):
        seen = enrich(dedupe_observations(visible_at(clean, run_at)))
        history.merge(latest_attributes(seen), run_at)
    return history.read()
