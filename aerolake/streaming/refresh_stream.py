"""Keep the detail layer and all five marts fresh from the staging stream.

Each micro-batch lands its reports by event date, rewrites the fact for just the dates it touched,
merges the aircraft history, and then rebuilds the marts.  Every step replaces its own output, so a
batch that is replayed after a failure changes nothing, and copies of a report that arrive in
different batches are judged together, as one read of all staging would.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.timefn import as_utc
from aerolake.operators.dedupe import dedupe_observations, latest_attributes, newest_reports
from aerolake.operators.facts import EVENT_DATE, enrich, event_date, unseen_facts
from aerolake.plans.marts import refresh_marts
from aerolake.schemas import CLEAN_STAGING_COLUMNS, CLEAN_STAGING_SCHEMA
from aerolake.sources.staging import clean_staging
from aerolake.sources.store import FactTable, HistoryTable, MartStore, read_or_none
from aerolake.streaming.marts_stream import TRAFFIC_MART
from aerolake.streaming.staging_stream import BATCH_COLUMN, write_batch_output

LANDED_SCHEMA = T.StructType(CLEAN_STAGING_SCHEMA.fields + [T.StructField(EVENT_DATE, T.DateType()),
                                                            T.StructField(BATCH_COLUMN, T.LongType())])


class DetailRefresher:
    """The tables one refreshing stream keeps below ``path``, on top of a stored detail layer."""

    def __init__(self, spark: SparkSession, path: str, history: DataFrame, fact: DataFrame, airports: DataFrame):
        self.spark, self.path, self.airports, self.base = spark, path.rstrip("/"), airports, fact
        self.history = HistoryTable(spark, f"{self.path}/aircraft_versions", seed=history)
        self.fact = FactTable(spark, f"{self.path}/position_facts", base=fact)
        self.marts = MartStore(spark, f"{self.path}/marts")

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good, rejected = clean_staging(batch)
            write_batch_output(event_date(good), f"{self.path}/landed", batch_id, [EVENT_DATE])
            write_batch_output(rejected, f"{self.path}/quarantine", batch_id, [])
        finally:
            batch.unpersist()

    def _refresh_fact(self, landed: DataFrame, batch_id: int) -> list[dt.date]:
        """Replace the positions of all event dates that the batch touches; those dates."""
        touched = landed.where(F.col(BATCH_COLUMN) == batch_id).select(EVENT_DATE).distinct().collect()
        dates = [r[0] for r in touched if r[0] is not None]
        of_dates = F.col(EVENT_DATE).isin(dates)
        if len(dates) < len(touched):
            of_dates = of_dates | F.col(EVENT_DATE).isNull()
        observations = enrich(dedupe_observations(landed.where(of_dates)))
        self.fact.replace_dates(unseen_facts(observations, event_date(self.base), dates))
        return dates

    def _refresh_history(self, landed: DataFrame, batch_id: int, as_of: dt.datetime) -> None:
        """Merge the newest report of every aircraft seen so far; a late, older report changes nothing."""
        def newest(batch: int) -> str:
            return f"{self.path}/newest_reports/{BATCH_COLUMN}={batch}"

        reports = landed.where(F.col(BATCH_COLUMN) == batch_id).select(*CLEAN_STAGING_COLUMNS)
        before = read_or_none(lambda p: self.spark.read.schema(CLEAN_STAGING_SCHEMA).parquet(p), newest(batch_id - 1))
        if before is not None:
            reports = reports.unionByName(before)
        newest_reports(dedupe_observations(reports)).write.mode("overwrite").parquet(newest(batch_id))
        latest = latest_attributes(self.spark.read.schema(CLEAN_STAGING_SCHEMA).parquet(newest(batch_id)))
        self.history.merge(latest, as_of)

    def refresh(self, batch: DataFrame, batch_id: int, as_of: dt.datetime) -> None:
        self._land(batch, batch_id)
        landed = read_or_none(lambda p: self.spark.read.schema(LANDED_SCHEMA).parquet(p), f"{self.path}/landed")
        dates = self._refresh_fact(landed, batch_id)
        self._refresh_history(landed, batch_id, as_of)
        # The first run counts airport traffic over all dates, later ones over those whose positions changed.
        refresh_marts(self.spark, self.fact.read(), self.history.read(), self.airports, self.marts, as_of,
                      dates if self.marts.state() else None)


def stream_marts(staged_raw: DataFrame, refresher: DetailRefresher, checkpoint: str,
                 clock: Callable[[], dt.datetime] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start the refreshing stream; ``clock`` gives each trigger's run time (default: now)."""
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
    return (staged_raw.writeStream
            .foreachBatch(lambda df, batch_id: refresher.refresh(df, batch_id, as_utc(clock())))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 minutes"}))
            .start())


def mart_figures(store: MartStore) -> DataFrame:
    """All five marts after the last run, in one shape: what, when, and its main figure.

    Rows that only earlier runs produced are left out; of airport traffic a run writes only what changed, so all is read.
    """
    details = F.coalesce(*[F.get_json_object("details", f"$.{name}") for name in ("baro_altitude", "velocity")])
    shapes = {
        "mart_flights_current": ("icao24", "last_seen", F.col("origin_country"), F.col("velocity")),
        "mart_airport_traffic_hourly": ("airport_iata", "hour", F.col("airport_name"), F.col("unique_aircraft")),
        "mart_airline_stats_daily": ("airline_code", "date", F.lit(""), F.col("flight_count")),
        "mart_region_traffic_current": ("region", "snapshot_time", F.lit(""), F.col("aircraft_count")),
        "mart_flight_anomalies": ("icao24", "detected_at", F.col("anomaly_type"), details),
    }
    out = None
    for name, (entity, moment, label, value) in shapes.items():
        rows = (store.read(name) if name == TRAFFIC_MART else store.last_run(name)).select(
            F.lit(name).alias("mart_name"), F.col(entity).alias("entity"),
            F.col(moment).cast("timestamp").alias("moment"), label.alias("label"), value.cast("double").alias("value"))
        out = rows if out is None else out.unionByName(rows)
    return out
