"""Watch the staging stream for emergency squawk codes.

What is stored are the emergency reports, one per aircraft, code and event time; alerts are worked out from them
when they are read.  So a report that comes late, however old, starts, extends or joins alerts, and
copies, the order of arrival, batch bounds and replayed batches change nothing.  A batch rewrites only the
buckets of aircraft that it has reports of.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolake.operators.dedupe import CLEAN_STAGING_SQL, keep_first
from aerolake.schemas import CLEAN_STAGING_SCHEMA
from aerolake.sources.staging import clean_staging
from aerolake.sources.store import BucketTable

# Squawk codes for unlawful interference, radio failure and general emergency.
EMERGENCY_CODES = ["7500", "7600", "7700"]
REPORT_COLUMNS = ["icao24", "squawk", "ts", "longitude", "latitude", "ingestion_ts"]
REPORT_SCHEMA = T.StructType([CLEAN_STAGING_SCHEMA[c] for c in REPORT_COLUMNS])


def emergencies(reports: DataFrame, gap: str = "15 minutes") -> DataFrame:
    """One row per emergency: a longest run of reports of an aircraft and code, each at most ``gap`` after the last.

    ``reports`` holds one report per aircraft, code and event time.
    """
    place = F.max_by(F.struct("longitude", "latitude"), "ts")
    return (reports.groupBy("icao24", "squawk", F.session_window("ts", gap))
            .agg(F.min("ts").alias("started_at"), F.max("ts").alias("last_at"), F.count("*").alias("reports"), place.alias("last"))
            .select("icao24", "squawk", "started_at", "last_at", "reports", "last.longitude", "last.latitude"))


class EmergencyWatch:
    """The emergency reports seen so far, stored below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.reports = BucketTable(spark, path, REPORT_SCHEMA)

    def add(self, staged_raw: DataFrame) -> None:
        """Store the emergency reports of raw staging rows.

        Of reports at one time the last ingested counts, then that with the smallest longitude and latitude.
        """
        clean, _ = clean_staging(staged_raw)
        found = clean.where(F.col("ts").isNotNull() & F.col("squawk").isin(EMERGENCY_CODES)).select(*REPORT_COLUMNS).persist()
        try:
            touched = {r.bucket for r in found.select(self.reports.bucket().alias("bucket")).distinct().collect()}
            if touched:
                order = [F.col("ingestion_ts").desc_nulls_last(), F.col("longitude").asc_nulls_last(), F.col("latitude").asc_nulls_last()]
                merged = keep_first(found.unionByName(self.reports.stored(touched)), ["icao24", "squawk", "ts"], order)
                self.reports.replace(merged, dt.datetime.now(dt.timezone.utc), touched)
        finally:
            found.unpersist()

    def alerts(self) -> DataFrame:
        return emergencies(self.reports.stored())


def stream_emergencies(staged_raw: DataFrame, watch: EmergencyWatch, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Start the watch over a staging stream; ``watch.alerts()`` is up to date after each batch."""
    return (staged_raw.writeStream.foreachBatch(lambda df, batch_id: watch.add(df))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())


# Reference SQL (DuckDB): runs by comparing each report with the one before.
STREAM_EMERGENCIES_SQL = """
WITH once AS (
  SELECT icao24, squawk, ts, longitude, latitude FROM (""" + CLEAN_STAGING_SQL + """)
  WHERE ts IS NOT NULL AND squawk IN ('7500', '7600', '7700')
  QUALIFY row_number() OVER (PARTITION BY icao24, squawk, ts ORDER BY ingestion_ts DESC NULLS LAST,
                             longitude ASC NULLS LAST, latitude ASC NULLS LAST) = 1),
starts AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 15 MINUTE, true) AS starts FROM once
           WINDOW w AS (PARTITION BY icao24, squawk ORDER BY ts)),
runs AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY icao24, squawk ORDER BY ts) AS run FROM starts)
SELECT icao24, squawk, min(ts) AS started_at, max(ts) AS last_at, count(*) AS reports,
       arg_max(struct_pack(v := longitude), ts).v AS longitude, arg_max(struct_pack(v := latitude), ts).v AS latitude
FROM runs GROUP BY icao24, squawk, run
"""
