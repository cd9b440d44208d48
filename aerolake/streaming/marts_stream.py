"""Keep marts current from streams.

Two jobs:

* airport traffic from the staging stream, with no watermark, so a report
  arriving hours late still counts in its event hour.  The near-airport pairs
  are deduplicated in the state store on (airport, hour, aircraft) and counted
  per (airport, hour); in update mode each micro-batch emits only the hours it
  touched, which are upserted into the keyed mart store.  The state lives in
  the checkpoint, so a restart neither loses nor double-counts an aircraft.
* current flights from the stored fact read as a stream.  Each micro-batch
  appends the rows still inside the trailing 15-minute window to a small
  window table; the view applies the window again at each reader's clock.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake.functions.timefn import as_utc, floor_hour
from aerolake.operators.slices import recent_states
from aerolake.operators.spatial import near_airports
from aerolake.plans.marts import mart_flights_current
from aerolake.schemas import FACT_SCHEMA
from aerolake.sources.staging import clean_staging
from aerolake.sources.store import MartStore, read_or_none
from aerolake.streaming.staging_stream import write_batch_output

TRAFFIC_MART = "mart_airport_traffic_hourly"
MOST_PARTS = 24  # batches stored before they are merged


def near_airport_hours(staged_raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Distinct (airport, event hour, aircraft) of staged rows near an airport (box and 50 km)."""
    clean, _ = clean_staging(staged_raw)
    located = (clean.where(F.col("time_position").isNotNull())
               .withColumn("hour", floor_hour(F.col("ts"))))
    return (near_airports(located, airports)
            .select("airport_iata", "airport_name", "hour", "icao24")
            .dropDuplicates(["airport_iata", "hour", "icao24"]))


def _upsert_traffic(counts: DataFrame, batch_id: int, store: MartStore) -> None:
    rows = counts.select("airport_iata", "airport_name", "hour",
                         F.col("count").cast("bigint").alias("unique_aircraft"),
                         F.current_timestamp().alias("updated_at"))
    rows = rows.persist()  # the store looks whether there are rows before it writes them
    try:
        # A replayed batch is stored again under the same number, with the same rows.
        store.upsert(TRAFFIC_MART, rows, batch_id)
        now = dt.datetime.now(dt.timezone.utc)
        store.commit_run(batch_id, now)
        store.compact(TRAFFIC_MART, now, parts=MOST_PARTS)
    finally:
        rows.unpersist()


def stream_airport_traffic(staged_raw: DataFrame, airports: DataFrame, store: MartStore,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the airport-traffic stream; the mart is read with ``store.read(TRAFFIC_MART)``."""
    counts = (near_airport_hours(staged_raw, airports)
              .groupBy("airport_iata", "airport_name", "hour").count())
    return (counts.writeStream.outputMode("update")
            .foreachBatch(lambda df, batch_id: _upsert_traffic(df, batch_id, store))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 minutes"}))
            .start())


class CurrentFlightsView:
    """The recent positions kept by :func:`stream_current_flights`, read as current flights.

    The window is applied when the view is read, so aircraft age out without new data.
    """

    def __init__(self, spark: SparkSession, root: str, history: DataFrame, minutes: int = 15):
        self.spark, self.history, self.minutes = spark, history, minutes
        self.window_path = f"{root.rstrip('/')}/window"

    def read(self, as_of: dt.datetime) -> DataFrame:
        window = read_or_none(lambda p: self.spark.read.schema(FACT_SCHEMA).parquet(p), self.window_path)
        if window is None:
            window = self.spark.createDataFrame([], FACT_SCHEMA)
        return mart_flights_current(window, self.history, as_of, recent_states(window, as_of, self.minutes))

    def add(self, batch: DataFrame, batch_id: int, as_of: dt.datetime) -> None:
        write_batch_output(recent_states(batch, as_of, self.minutes), self.window_path, batch_id, [])


def stream_current_flights(facts: DataFrame, view: CurrentFlightsView,
                           checkpoint: str, clock: Callable[[], dt.datetime] | None = None,
                           trigger: dict | None = None) -> StreamingQuery:
    """Start the current-flights stream; ``clock`` gives each trigger's run time (default: now)."""
    clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        view.add(df, batch_id, as_utc(clock()))

    return (facts.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start())
