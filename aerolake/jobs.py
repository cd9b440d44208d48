"""Table-level entry points: each job reads a lake folder and returns its result.

Every function takes ``(spark, root)``, where ``root`` holds the input tables
as ``<root>/<name>.parquet`` (see ``aerolake.sources.tables``).  Jobs that
write (staging loads, detail and mart refreshes, streams) write below a fresh
folder of the shared ``spark.checkpoint.dir`` and return what they wrote, read
back.  The run clock comes from ``aerolake.clock.run_clock``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake import clock
from aerolake.functions.numeric import nan_to_null
from aerolake.functions.text import airline_code
from aerolake.operators import (dedupe, delivery, encounters, facts as fact_ops, flights, history as hist_ops, reconcile,
                                repair, slices, spatial, speed)
from aerolake.operators.aggregates import airline_aggregates as airline_aggregate_rows
from aerolake.plans import detail, marts, serving
from aerolake.schemas import (FACT_COLUMNS, FACT_SCHEMA, HISTORY_COLUMNS, MART_COLUMNS, MESSAGE_SCHEMA,
                              RAW_STAGING_SCHEMA)
from aerolake.session import apply_engine_conf, new_work_folder
from aerolake.sources import messages, payloads, tables
from aerolake.sources.compaction import CompactedStaging
from aerolake.sources.staging import clean_staging as clean_raw_staging
from aerolake.sources.staging import scan_staging, typed_staging, write_staging
from aerolake.sources.store import FactTable, HistoryTable, MartStore, run_effects
from aerolake.streaming import emergencies, refresh_stream
from aerolake.streaming.sources import table_stream
from aerolake.streaming.staging_stream import stream_to_staging as start_landing

ANOMALY_COLUMNS = MART_COLUMNS["mart_flight_anomalies"]


def _setup(spark: SparkSession) -> None:
    apply_engine_conf(spark)


def _fact_and_clock(spark: SparkSession, root: str):
    _setup(spark)
    fact = tables.facts(spark, root)
    return fact, clock.run_clock(spark)


def _recent(spark, root):
    fact, as_of = _fact_and_clock(spark, root)
    return slices.recent_states(fact, as_of), fact, as_of


# ---- slices of the fact -------------------------------------------------

def recent_states(spark: SparkSession, root: str) -> DataFrame:
    """Stored positions ingested in the 15 minutes before the run clock."""
    return _recent(spark, root)[0].select(*FACT_COLUMNS)


def states_today(spark: SparkSession, root: str) -> DataFrame:
    """Stored positions whose event time is on the run's UTC day or later."""
    fact, as_of = _fact_and_clock(spark, root)
    return slices.states_today(fact, as_of)


def located_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Stored positions with both coordinates, tagged with their UTC event hour."""
    _setup(spark)
    return slices.located_by_hour(tables.facts(spark, root)).select(
        "icao24", "time_position", "latitude", "longitude", "hour")


def low_flying_states(spark: SparkSession, root: str) -> DataFrame:
    """Recent airborne positions below 500 m with both coordinates."""
    return slices.low_flying_states(_recent(spark, root)[0]).select(*FACT_COLUMNS)


def latest_positions(spark: SparkSession, root: str) -> DataFrame:
    """Per recently seen aircraft, its recent position with the latest event time."""
    return dedupe.latest_positions(_recent(spark, root)[0]).select(*FACT_COLUMNS)


def with_origin_country(spark: SparkSession, root: str) -> DataFrame:
    """Latest recent positions with the origin country of the current history version."""
    recent, _, _ = _recent(spark, root)
    return marts.with_origin_country(dedupe.latest_positions(recent), tables.history(spark, root)) \
        .select("icao24", "time_position", "origin_country")


# ---- spatial ----------------------------------------------------------------

def near_airports(spark: SparkSession, root: str) -> DataFrame:
    """Every stored position paired with each airport whose box and 50 km circle contain it."""
    _setup(spark)
    return spatial.near_airports(tables.facts(spark, root), tables.airports(spark, root)).select(
        "icao24", "time_position", "ingestion_ts", "airport_iata", "distance_km")


def far_from_airports(spark: SparkSession, root: str) -> DataFrame:
    """Low-flying recent positions with no airport within 50 km."""
    recent, _, _ = _recent(spark, root)
    return spatial.far_from_airports(slices.low_flying_states(recent), tables.airports(spark, root)) \
        .select("icao24", "callsign", "time_position", "ingestion_ts", "latitude", "longitude",
                "baro_altitude")


def flight_legs(spark: SparkSession, root: str) -> DataFrame:
    """Stored positions grouped into flights, with their length and the airports at both ends."""
    _setup(spark)
    return flights.flight_legs(tables.facts(spark, root), tables.airports(spark, root))


def close_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of aircraft under 5 nautical miles and 300 metres of altitude apart in the air, per hour."""
    _setup(spark)
    return encounters.close_encounters(tables.facts(spark, root))


# ---- speeds -------------------------------------------------------------------

_SPEED_COLUMNS = ["icao24", "callsign", "time_position", "longitude", "latitude", "velocity",
                  "ingestion_ts", "p95"]


def speed_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Exact 95th percentile of recent speeds (null with ten speeds or fewer)."""
    return speed.speed_threshold(_recent(spark, root)[0])


def speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact speed percentiles over all stored history, in total and per altitude band."""
    _setup(spark)
    return speed.speed_profile(tables.facts(spark, root))


def approx_speed_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 95th percentile of speeds ingested over the seven days before the run clock."""
    fact, as_of = _fact_and_clock(spark, root)
    week = slices.recent_states(fact, as_of, minutes=7 * 24 * 60)
    return speed.approx_speed_threshold(week)


def above_speed_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Recent positions strictly faster than the threshold, with the threshold as p95."""
    recent, _, _ = _recent(spark, root)
    return speed.above_speed_threshold(recent, speed.speed_threshold(recent)).select(*_SPEED_COLUMNS)


def cap_speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    """The first fifty speed outliers, newest ingestion first, ranked."""
    recent, _, _ = _recent(spark, root)
    above = speed.above_speed_threshold(recent, speed.speed_threshold(recent))
    return speed.cap_speed_outliers(above).select("rank", *_SPEED_COLUMNS)


# ---- staging, detail and history --------------------------------------------

def _clean(spark, root):
    _setup(spark)
    return clean_raw_staging(tables.staged(spark, root))


def clean_staging(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging rows; rows without an aircraft id are written to a quarantine folder."""
    good, rejected = _clean(spark, root)
    rejected.write.mode("overwrite").parquet(new_work_folder(spark, "quarantine") + "/staged_states")
    return good


def compact_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staging rewritten to few files per hour folder without whole-row copies; rows per folder before and after."""
    _setup(spark)
    staging = CompactedStaging(spark, tables.table_path(root, "staged_states"), new_work_folder(spark, "compacted-staging"))
    return staging.compact(clock.run_clock(spark))


def dedupe_observations(spark: SparkSession, root: str) -> DataFrame:
    """One staged row per aircraft and event time: the most recently ingested copy."""
    return dedupe.dedupe_observations(_clean(spark, root)[0])


def with_airline_code(spark: SparkSession, root: str) -> DataFrame:
    """Airline code of every distinct staged callsign (null included)."""
    _setup(spark)
    return (tables.staged(spark, root).select("callsign").distinct()
            .withColumn("airline_code", airline_code(F.col("callsign"))))


def with_region(spark: SparkSession, root: str) -> DataFrame:
    """Region of every distinct staged (latitude, longitude) pair, NaN read as null."""
    _setup(spark)
    pts = tables.staged(spark, root).select(nan_to_null(F.col("latitude")).alias("latitude"),
                                            nan_to_null(F.col("longitude")).alias("longitude"))
    return fact_ops.with_region(pts.distinct())


def _latest(spark, root):
    observations, _ = detail.staged_observations(tables.staged(spark, root))
    return dedupe.latest_attributes(observations)


def latest_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Per aircraft, callsign, country and airline code of its newest ingested staged row."""
    _setup(spark)
    return _latest(spark, root)


def new_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Staged aircraft without a current history version."""
    _setup(spark)
    return hist_ops.new_aircraft(_latest(spark, root), tables.history(spark, root))


def changed_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Staged aircraft whose latest callsign or country differs from the current version."""
    _setup(spark)
    return hist_ops.changed_aircraft(_latest(spark, root), tables.history(spark, root))


def merge_aircraft_dim(spark: SparkSession, root: str) -> DataFrame:
    """The history after a type-2 merge at the run clock, written as a new table version."""
    fact, as_of = _fact_and_clock(spark, root)
    table = HistoryTable(spark, new_work_folder(spark, "history") + "/aircraft_versions",
                         seed=tables.history(spark, root))
    table.write(hist_ops.merge_aircraft_dim(table.read(), _latest(spark, root), as_of), as_of)
    return table.read()


def close_and_reopen(spark: SparkSession, root: str) -> DataFrame:
    """The history rows a merge at the run clock writes anew."""
    fact, as_of = _fact_and_clock(spark, root)
    return hist_ops.close_and_reopen(tables.history(spark, root), _latest(spark, root), as_of)


def repair_aircraft_history(spark: SparkSession, root: str) -> DataFrame:
    """The history without versions that changed nothing, written as a new table version, with what each row merges."""
    fact, as_of = _fact_and_clock(spark, root)
    work = new_work_folder(spark, "repaired-history")
    repair.merge_repeated_versions(tables.history(spark, root)).write.parquet(f"{work}/merged")
    merged = spark.read.parquet(f"{work}/merged")
    HistoryTable(spark, f"{work}/aircraft_versions").write(merged, as_of)
    return merged


def country_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft and positions per day and country, by the history version valid at each event time."""
    _setup(spark)
    return hist_ops.country_traffic_daily(tables.facts(spark, root), tables.history(spark, root))


def unseen_facts(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated, enriched staged positions not yet in the stored fact."""
    _setup(spark)
    observations, _ = detail.staged_observations(tables.staged(spark, root))
    return fact_ops.unseen_facts(observations, tables.facts(spark, root))


def append_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact after an insert-if-absent load of staging, appended by event date."""
    _setup(spark)
    staged = tables.staged(spark, root)
    observations, _ = detail.staged_observations(staged)
    table = FactTable(spark, new_work_folder(spark, "fact") + "/position_facts",
                      base=tables.facts(spark, root))
    dates = fact_ops.event_dates(clean_raw_staging(staged)[0])
    table.append(fact_ops.unseen_facts(observations, table.read(with_event_date=True), dates))
    return table.read()


def reconcile_detail(spark: SparkSession, root: str) -> DataFrame:
    """Positions per event hour that are missing from the fact, have no source in staging, or differ from it."""
    return reconcile.reconcile_detail(_clean(spark, root)[0], tables.facts(spark, root))


def refresh_detail(spark: SparkSession, root: str) -> DataFrame:
    """One staging-to-detail run at the run clock; row counts of both tables after it."""
    fact, as_of = _fact_and_clock(spark, root)
    work = new_work_folder(spark, "detail")
    return detail.refresh_detail(
        spark, tables.staged(spark, root),
        HistoryTable(spark, f"{work}/aircraft_versions", seed=tables.history(spark, root)),
        FactTable(spark, f"{work}/position_facts", base=fact), as_of,
        quarantine_path=f"{work}/quarantine/staged_states")


def detail_over_runs(spark: SparkSession, root: str) -> DataFrame:
    """History after replaying the merge at the run clock minus 40 and 20 minutes, and at it."""
    _, as_of = _fact_and_clock(spark, root)
    table = HistoryTable(spark, new_work_folder(spark, "history") + "/aircraft_versions",
                         seed=tables.history(spark, root))
    runs = [as_of - dt.timedelta(minutes=m) for m in (40, 20, 0)]
    return detail.replay_history(spark, tables.staged(spark, root), table, runs).select(*HISTORY_COLUMNS)


# ---- payloads and messages ----------------------------------------------------

def explode_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One row per state array of every landed poll payload."""
    _setup(spark)
    return payloads.explode_snapshots(tables.payloads(spark, root))


def decode_state_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Named, typed values of every state array."""
    _setup(spark)
    return payloads.decode_state_vectors(tables.payloads(spark, root)).drop("polled_at")


def normalize_states(spark: SparkSession, root: str) -> DataFrame:
    """Decoded states in message form: trimmed callsign, on_ground defaulted, poll time stamped."""
    _setup(spark)
    return payloads.normalize_states(payloads.decode_state_vectors(tables.payloads(spark, root)))


def load_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Bootstrap staging from the landed payloads; returns the staging written."""
    _setup(spark)
    good, rejected = payloads.snapshot_states(tables.payloads(spark, root))
    work = new_work_folder(spark, "snapshot")
    write_staging(good.drop("poll_id", "state_index"), f"{work}/staging")
    rejected.write.mode("append").parquet(f"{work}/quarantine/states")
    return typed_staging(scan_staging(spark, f"{work}/staging"))


def parse_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic messages decoded into typed state rows."""
    _setup(spark)
    return messages.parse_messages(tables.messages(spark, root))


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic messages that cannot be decoded, with their topic position."""
    _setup(spark)
    return messages.quarantine_bad_messages(tables.messages(spark, root))


def publish_states(spark: SparkSession, root: str) -> DataFrame:
    """Decoded poll states published as keyed messages; returns the messages written."""
    _setup(spark)
    good, _ = payloads.snapshot_states(tables.payloads(spark, root))
    topic_path = new_work_folder(spark, "topic") + "/positions"
    frame = messages.to_messages(good).select("poll_id", "state_index", "msg_key", "msg_value")
    messages.publish(frame, "positions", fmt="parquet", path=topic_path)
    written = spark.read.parquet(topic_path)
    return written.select("poll_id", "state_index", F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("msg_value"))


def audit_topic_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Missing, repeated and altered messages per producer and partition of the position topic."""
    _setup(spark)
    return delivery.audit_topic_delivery(spark.read.parquet(tables.table_path(root, "topic_records")))


# ---- marts ----------------------------------------------------------------------

def _detail(spark, root):
    fact, as_of = _fact_and_clock(spark, root)
    return fact, tables.history(spark, root), tables.airports(spark, root), as_of


def mart_flights_current(spark: SparkSession, root: str) -> DataFrame:
    """Latest recent position of every aircraft seen in the last 15 minutes."""
    fact, hist, _, as_of = _detail(spark, root)
    return marts.mart_flights_current(fact, hist, as_of)


def mart_airport_traffic_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct aircraft near each airport per event hour, over all stored history."""
    fact, _, airports, as_of = _detail(spark, root)
    return marts.mart_airport_traffic_hourly(fact, airports, as_of)


def airport_traffic_true_circle(spark: SparkSession, root: str) -> DataFrame:
    """Hourly airport traffic within a true 50 km circle (no half-degree box)."""
    fact, _, airports, as_of = _detail(spark, root)
    return marts.airport_traffic(fact, airports, as_of, box_deg=None).drop("updated_at")


def mart_airline_stats_daily(spark: SparkSession, root: str) -> DataFrame:
    """Today's airline figures, rounded half to even."""
    fact, as_of = _fact_and_clock(spark, root)
    return marts.mart_airline_stats_daily(fact, as_of)


def airline_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Today's per-airline figures before filling and rounding."""
    fact, as_of = _fact_and_clock(spark, root)
    return airline_aggregate_rows(slices.states_today(fact, as_of))


def mart_region_traffic_current(spark: SparkSession, root: str) -> DataFrame:
    """Recently seen aircraft per region of their latest recent position."""
    fact, as_of = _fact_and_clock(spark, root)
    return marts.mart_region_traffic_current(fact, as_of)


def low_altitude_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly rows for recent low positions far from every airport."""
    fact, _, airports, as_of = _detail(spark, root)
    return marts.low_altitude_anomalies(fact, airports, as_of)


def unusual_speed_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly rows for at most fifty recent positions above the 95th-percentile speed."""
    fact, as_of = _fact_and_clock(spark, root)
    return marts.unusual_speed_anomalies(fact, as_of)


def mart_flight_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Both anomaly kinds of one run together."""
    fact, _, airports, as_of = _detail(spark, root)
    return marts.mart_flight_anomalies(fact, airports, as_of)


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the five marts at the run clock; per-mart row and stored counts."""
    fact, hist, airports, as_of = _detail(spark, root)
    store = MartStore(spark, new_work_folder(spark, "marts"))
    return marts.refresh_marts(spark, fact, hist, airports, store, as_of)


def refresh_airport_traffic(spark: SparkSession, root: str) -> DataFrame:
    """The airport traffic rows that staged, not yet stored positions change; they are stored in the mart."""
    fact, _, airports, as_of = _detail(spark, root)
    staged = tables.staged(spark, root)
    dates = fact_ops.event_dates(clean_raw_staging(staged)[0])
    observations, _ = detail.staged_observations(staged)
    work = new_work_folder(spark, "airport-traffic")
    marts.airport_traffic_changes(fact_ops.unseen_facts(observations, fact), fact, airports, as_of, dates) \
        .write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    store = MartStore(spark, f"{work}/marts")
    run = store.next_run()
    store.upsert("mart_airport_traffic_hourly", changes, run)
    store.commit_run(run, as_of)
    return changes


def latest_mart_versions(spark: SparkSession, root: str) -> DataFrame:
    """The regional mart as stored after runs 30 and 15 minutes before the clock, and at it."""
    fact, hist, airports, as_of = _detail(spark, root)
    store = MartStore(spark, new_work_folder(spark, "marts"))
    runs = [as_of - dt.timedelta(minutes=m) for m in (30, 15, 0)]
    marts.replay_marts(spark, fact, hist, airports, store, runs, ["mart_region_traffic_current"])
    return store.read("mart_region_traffic_current")


def anomaly_store_over_runs(spark: SparkSession, root: str) -> DataFrame:
    """The anomaly mart as stored after runs 10 and 5 minutes before the clock, and at it."""
    fact, hist, airports, as_of = _detail(spark, root)
    store = MartStore(spark, new_work_folder(spark, "marts"))
    runs = [as_of - dt.timedelta(minutes=m) for m in (10, 5, 0)]
    marts.replay_marts(spark, fact, hist, airports, store, runs, ["mart_flight_anomalies"])
    return store.read("mart_flight_anomalies")


# ---- serving ----------------------------------------------------------------------

def _stored_airport_mart(spark, root):
    fact, _, airports, as_of = _detail(spark, root)
    return marts.mart_airport_traffic_hourly(fact, airports, as_of), as_of


def _stored_region_mart(spark, root):
    fact, as_of = _fact_and_clock(spark, root)
    return marts.mart_region_traffic_current(fact, as_of), as_of


def _stored_airline_mart(spark, root):
    fact, as_of = _fact_and_clock(spark, root)
    return marts.mart_airline_stats_daily(fact, as_of), as_of


def _stored_anomaly_mart(spark, root):
    fact, _, airports, as_of = _detail(spark, root)
    return marts.stored_anomalies(marts.anomaly_observations(fact, airports, as_of)), as_of


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Panel: total airport traffic per hour, oldest first."""
    return serving.hourly_traffic(_stored_airport_mart(spark, root)[0])


def total_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Panel: total aircraft currently tracked."""
    return serving.total_aircraft(_stored_region_mart(spark, root)[0])


def anomaly_count(spark: SparkSession, root: str) -> DataFrame:
    """Panel: stored anomalies detected in the last hour."""
    mart, as_of = _stored_anomaly_mart(spark, root)
    return serving.anomaly_count(mart, as_of)


def top_airports(spark: SparkSession, root: str) -> DataFrame:
    """Panel: the fifteen busiest airports of the last six hours."""
    fact, _, airports, as_of = _detail(spark, root)
    mart = marts.mart_airport_traffic_hourly(fact, airports, as_of, since=as_of - dt.timedelta(hours=6))
    return serving.top_airports(mart, as_of)


def region_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Panel: regions by current aircraft count."""
    return serving.region_ranking(_stored_region_mart(spark, root)[0])


def top_airlines(spark: SparkSession, root: str) -> DataFrame:
    """Panel: today's twenty airlines with most aircraft."""
    mart, as_of = _stored_airline_mart(spark, root)
    return serving.top_airlines(mart, as_of)


def top_five_airlines(spark: SparkSession, root: str) -> DataFrame:
    """Question: which five airlines have the most aircraft in the air today."""
    mart, as_of = _stored_airline_mart(spark, root)
    return serving.top_airlines(mart, as_of, k=5)


def anomaly_feed(spark: SparkSession, root: str) -> DataFrame:
    """Panel: the fifty newest anomalies of the last 24 hours."""
    mart, as_of = _stored_anomaly_mart(spark, root)
    return serving.anomaly_feed(mart, as_of)


def recent_anomalies_hour(spark: SparkSession, root: str) -> DataFrame:
    """Question: which anomalies were detected in the last hour, newest first."""
    mart, as_of = _stored_anomaly_mart(spark, root)
    return serving.anomaly_feed(mart, as_of, hours=1)


def busiest_airport(spark: SparkSession, root: str) -> DataFrame:
    """Question: the airport with most aircraft in the latest stored hour."""
    return serving.busiest_airport(_stored_airport_mart(spark, root)[0])


def aircraft_in_region(spark: SparkSession, root: str, region: str = "Europe") -> DataFrame:
    """Question: how many aircraft are currently in a region (Europe unless given)."""
    return serving.aircraft_in_region(_stored_region_mart(spark, root)[0], region)


def compare_airlines(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Question: today's speed and altitude of named airlines.

    Without names, the two airlines with the smallest codes are compared.
    """
    mart, as_of = _stored_airline_mart(spark, root)
    airlines = tables.airlines(spark, root)
    if names is None:
        names = [r["airline_name"] for r in airlines.orderBy("icao_code").limit(2).collect()]
    return serving.compare_airlines(mart, airlines, names, as_of)


def query_marts(spark: SparkSession, root: str, sql: str = serving.FLIGHT_CONTEXT) -> DataFrame:
    """Any read-only statement over the five stored marts; without one, the context of current flights."""
    fact, hist, airports, as_of = _detail(spark, root)
    store = MartStore(spark, new_work_folder(spark, "marts"))
    marts.refresh_marts(spark, fact, hist, airports, store, as_of)
    return serving.query_store(store, sql)


def audit_mart_runs(spark: SparkSession, root: str) -> DataFrame:
    """What each refresh run did to the stored current-flights mart: aircraft added, replaced or left alone."""
    _setup(spark)
    name = "mart_flights_current"
    store = MartStore(spark, new_work_folder(spark, "audited"))
    store.adopt(name, tables.table_path(root, "flight_mart_versions"), clock.run_clock(spark))
    return run_effects(store.versions(name), ["icao24"])


def compact_marts(spark: SparkSession, root: str) -> DataFrame:
    """The stored versions of the current-flights mart rewritten to one row per aircraft."""
    _setup(spark)
    name, as_of = "mart_flights_current", clock.run_clock(spark)
    store = MartStore(spark, new_work_folder(spark, "compacted"))
    store.adopt(name, tables.table_path(root, "flight_mart_versions"), as_of)
    store.compact(name, as_of)
    return store.versions(name)


# ---- streams (run to completion over what is available) ---------------------------

def _land_stream(spark: SparkSession, source: DataFrame, work: str) -> DataFrame:
    """Land a message stream in staging until it is drained; the staging written, with topic positions."""
    start_landing(source, f"{work}/staging", f"{work}/quarantine", f"{work}/checkpoint",
                  trigger={"availableNow": True}).awaitTermination()
    schema = T.StructType([T.StructField("topic_partition", T.IntegerType()),
                           T.StructField("msg_offset", T.LongType())] + RAW_STAGING_SCHEMA.fields)
    staged = typed_staging(spark.read.schema(schema).parquet(f"{work}/staging"))
    return staged.select("topic_partition", "msg_offset", *RAW_STAGING_SCHEMA.fieldNames())


def stream_to_staging(spark: SparkSession, root: str) -> DataFrame:
    """Land the feed messages through the streaming job; returns the staging it wrote."""
    _setup(spark)
    source = table_stream(spark, tables.table_path(root, "feed_messages"), MESSAGE_SCHEMA)
    return _land_stream(spark, source, new_work_folder(spark, "stream-staging"))


def ingest_polls(spark: SparkSession, root: str) -> DataFrame:
    """Landed polls published to a topic, read back as a stream and landed in staging; the staging written."""
    _setup(spark)
    good, rejected = payloads.snapshot_states(tables.payloads(spark, root))
    work = new_work_folder(spark, "ingest")
    rejected.write.parquet(f"{work}/rejected-states")
    messages.publish(messages.to_messages(good).select("msg_key", "msg_value"), "positions", fmt="parquet",
                     path=f"{work}/topic")
    topic = messages.read_topic_stream(spark, fmt="parquet", path=f"{work}/topic")
    return _land_stream(spark, topic, work).drop("topic_partition", "msg_offset")


def stream_airport_traffic_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly airport traffic kept by the staging stream; returns the mart after all staging."""
    from aerolake.streaming.marts_stream import TRAFFIC_MART, stream_airport_traffic
    _setup(spark)
    work = new_work_folder(spark, "stream-traffic")
    store = MartStore(spark, f"{work}/marts")
    source = table_stream(spark, tables.table_path(root, "staged_states"), RAW_STAGING_SCHEMA)
    stream_airport_traffic(source, tables.airports(spark, root), store, f"{work}/checkpoint",
                           trigger={"availableNow": True}).awaitTermination()
    return store.read(TRAFFIC_MART).drop("updated_at")


def stream_current_flights(spark: SparkSession, root: str) -> DataFrame:
    """Current flights kept fresh from the fact read as a stream; the view after the last trigger."""
    from aerolake.streaming.marts_stream import CurrentFlightsView
    from aerolake.streaming.marts_stream import stream_current_flights as start
    _, as_of = _fact_and_clock(spark, root)
    work = new_work_folder(spark, "stream-current")
    view = CurrentFlightsView(spark, f"{work}/view", tables.history(spark, root))
    source = table_stream(spark, tables.table_path(root, "position_facts"), FACT_SCHEMA)
    start(source, view, f"{work}/checkpoint", clock=lambda: as_of,
          trigger={"availableNow": True}).awaitTermination()
    return view.read(as_of)


def stream_marts(spark: SparkSession, root: str) -> DataFrame:
    """Detail layer and all five marts kept fresh from the staging stream; the marts after all staging."""
    fact, hist, airports, as_of = _detail(spark, root)
    work = new_work_folder(spark, "stream-marts")
    refresher = refresh_stream.DetailRefresher(spark, work, hist, fact, airports)
    source = table_stream(spark, tables.table_path(root, "staged_states"), RAW_STAGING_SCHEMA)
    refresh_stream.stream_marts(source, refresher, f"{work}/checkpoint", clock=lambda: as_of,
                                trigger={"availableNow": True}).awaitTermination()
    return refresh_stream.mart_figures(refresher.marts)


def stream_emergencies(spark: SparkSession, root: str) -> DataFrame:
    """Emergency squawk codes in the staging stream; one alert per emergency after all staging."""
    _setup(spark)
    work = new_work_folder(spark, "stream-emergencies")
    watch = emergencies.EmergencyWatch(spark, f"{work}/reports")
    source = table_stream(spark, tables.table_path(root, "staged_states"), RAW_STAGING_SCHEMA)
    emergencies.stream_emergencies(source, watch, f"{work}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return watch.alerts()
