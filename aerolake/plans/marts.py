"""The five marts, built from the detail layer at one run clock ``as_of``.

Each mart is a lazy plan over the fact (and history or airports); see
:func:`refresh_marts` for building and storing all of them in one run.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.numeric import round_half_even
from aerolake.functions.timefn import as_utc, floor_hour, ts_lit, utc_date
from aerolake.operators.aggregates import (aircraft_per_airport_hour, aircraft_per_region,
                                           airline_aggregates)
from aerolake.operators.dedupe import keep_first, latest_positions
from aerolake.operators.history import current_versions
from aerolake.operators.slices import (located_by_hour, low_flying_states, recent_states,
                                       states_today)
from aerolake.operators.spatial import far_from_airports, near_airports, with_airports_near
from aerolake.operators.speed import above_speed_threshold, cap_speed_outliers, speed_threshold
from aerolake.schemas import FACT_COLUMNS, MART_COLUMNS, MART_KEYS
from aerolake.session import new_work_folder
from aerolake.sources.store import MartStore

LOW_ALTITUDE, UNUSUAL_SPEED = "low_altitude", "unusual_speed"


def current_origin(history: DataFrame) -> DataFrame:
    """icao24 and origin country of each aircraft's current version (latest opened if several)."""
    cur = current_versions(history)
    return keep_first(cur, ["icao24"], [F.col("valid_from").desc()]).select("icao24", "origin_country")


def with_origin_country(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Attach the current version's origin country (null when the aircraft has none)."""
    return latest.join(current_origin(history), "icao24", "left")


def mart_flights_current(fact: DataFrame, history: DataFrame, as_of,
                         recent: DataFrame | None = None) -> DataFrame:
    """Latest recent position of every aircraft seen in the last 15 minutes, with its country.

    ``last_seen`` is the event time, or ``as_of`` when it is unknown; text
    columns are never null.  Ground positions are included.
    """
    recent = recent_states(fact, as_of) if recent is None else recent
    rows = with_origin_country(latest_positions(recent), history)
    now = ts_lit(as_of)
    text = ["icao24", "callsign", "airline_code", "origin_country", "region"]
    return rows.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in text else F.col(c)
          for c in MART_COLUMNS["mart_flights_current"][:-2]
          if c != "last_seen"],
        F.coalesce(F.timestamp_seconds("time_position"), now).alias("last_seen"),
        now.alias("updated_at")).select(*MART_COLUMNS["mart_flights_current"])


def airport_traffic(fact: DataFrame, airports: DataFrame, as_of, radius_km: float = 50.0,
                    box_deg: float | None = 0.5, since=None) -> DataFrame:
    """Distinct aircraft near each airport per UTC event hour, over all stored history.

    With ``since`` only hours that start at or after it, a bound that reaches the scan of the fact.
    """
    if since is not None:
        fact = fact.where(F.col("time_position") >= math.ceil(as_utc(since).timestamp() / 3600) * 3600)
    pairs = near_airports(located_by_hour(fact).where(F.col("time_position").isNotNull()),
                          airports, radius_km, box_deg)
    return aircraft_per_airport_hour(pairs).withColumn("updated_at", ts_lit(as_of))


def mart_airport_traffic_hourly(fact: DataFrame, airports: DataFrame, as_of, since=None) -> DataFrame:
    return airport_traffic(fact, airports, as_of, since=since).select(*MART_COLUMNS["mart_airport_traffic_hourly"])


def airport_traffic_changes(unseen: DataFrame, fact: DataFrame, airports: DataFrame, as_of,
                            dates: list | None = None) -> DataFrame:
    """The rows of the airport traffic mart that loading ``unseen`` positions into ``fact`` changes.

    ``old_aircraft`` is the count before, null for an hour that the mart did not hold.  Only event
    hours that an unseen position touches are counted again, however old they are.  ``dates`` names
    the UTC event dates that ``unseen`` can hold, so that the fact is read for those days alone.
    """
    if dates is not None:
        day = utc_date(F.timestamp_seconds("time_position"))
        fact = fact.where(day.isin(dates))
        if dates:
            fact = fact.where(F.col("time_position") >= int(as_utc(f"{dates[0]}T00:00:00").timestamp()))
    keys = ["airport_iata", "airport_name", "hour"]

    def seen(positions: DataFrame, stored: bool) -> DataFrame:
        near = near_airports(located_by_hour(positions).where(F.col("time_position").isNotNull()), airports)
        return near.select(*keys, "icao24", F.lit(stored).alias("stored"))

    aircraft = (seen(fact, True).unionByName(seen(unseen, False))
                .groupBy(*keys, "icao24").agg(F.max("stored").alias("stored")))
    counts = aircraft.groupBy(*keys).agg(F.count_if("stored").alias("old"), F.count("*").alias("unique_aircraft"))
    return counts.where("unique_aircraft > old").select(
        "airport_iata", "airport_name", "hour", F.nullif(F.col("old"), F.lit(0)).alias("old_aircraft"),
        "unique_aircraft", ts_lit(as_of).alias("updated_at"))


def mart_airline_stats_daily(fact: DataFrame, as_of) -> DataFrame:
    """Today's figures per airline, means filled with 0 and rounded half to even to one decimal."""
    agg = airline_aggregates(states_today(fact, as_of))
    now = ts_lit(as_of)
    return agg.select(
        "airline_code", utc_date(now).alias("date"), "flight_count",
        round_half_even(F.coalesce(F.col("avg_altitude"), F.lit(0.0)), 1).alias("avg_altitude"),
        round_half_even(F.coalesce(F.col("avg_speed"), F.lit(0.0)), 1).alias("avg_speed"),
        F.col("countries").cast("int").alias("countries"), now.alias("updated_at"))


def mart_region_traffic_current(fact: DataFrame, as_of, recent: DataFrame | None = None) -> DataFrame:
    """Aircraft per region of their latest recent position; empty regions get no row."""
    recent = recent_states(fact, as_of) if recent is None else recent
    now = ts_lit(as_of)
    return aircraft_per_region(latest_positions(recent)).select(
        "region", "aircraft_count", now.alias("snapshot_time"), now.alias("updated_at"))


def _anomaly(rows: DataFrame, kind: str, details, as_of) -> DataFrame:
    now = ts_lit(as_of)
    return rows.select(
        "icao24", F.coalesce(F.col("callsign"), F.lit("")).alias("callsign"),
        F.lit(kind).alias("anomaly_type"), now.alias("detected_at"), "latitude", "longitude",
        F.to_json(details).alias("details"), now.alias("updated_at"),
        "ingestion_ts", "time_position")


def low_altitude_observations(fact: DataFrame, airports: DataFrame, as_of,
                              recent: DataFrame | None = None) -> DataFrame:
    """Low-altitude anomaly rows, still carrying the observation's ingestion and event time."""
    recent = recent_states(fact, as_of) if recent is None else recent
    far = far_from_airports(low_flying_states(recent), airports)
    return _anomaly(far, LOW_ALTITUDE, F.struct("baro_altitude"), as_of)


def unusual_speed_observations(fact: DataFrame, as_of, recent: DataFrame | None = None) -> DataFrame:
    """Unusual-speed anomaly rows (at most 50), still carrying ingestion and event time."""
    recent = recent_states(fact, as_of) if recent is None else recent
    capped = cap_speed_outliers(above_speed_threshold(recent, speed_threshold(recent)))
    details = F.struct("velocity", round_half_even(F.col("p95"), 1).alias("p95_threshold"))
    return _anomaly(capped, UNUSUAL_SPEED, details, as_of)


def low_altitude_anomalies(fact, airports, as_of, recent=None) -> DataFrame:
    return low_altitude_observations(fact, airports, as_of, recent).select(
        *MART_COLUMNS["mart_flight_anomalies"])


def unusual_speed_anomalies(fact, as_of, recent=None) -> DataFrame:
    return unusual_speed_observations(fact, as_of, recent).select(*MART_COLUMNS["mart_flight_anomalies"])


def anomaly_observations(fact, airports, as_of, recent=None) -> DataFrame:
    return low_altitude_observations(fact, airports, as_of, recent).unionByName(
        unusual_speed_observations(fact, as_of, recent))


def mart_flight_anomalies(fact, airports, as_of, recent=None) -> DataFrame:
    """Both anomaly kinds of one run; one observation may appear once of each kind."""
    return anomaly_observations(fact, airports, as_of, recent).select(
        *MART_COLUMNS["mart_flight_anomalies"])


def stored_anomalies(observations: DataFrame) -> DataFrame:
    """One anomaly row per mart key: the most recently ingested observation, then latest event."""
    order = [F.col("ingestion_ts").desc_nulls_last(), F.col("time_position").desc_nulls_last(),
             F.col("latitude").asc_nulls_last(), F.col("longitude").asc_nulls_last(),
             F.col("details").asc_nulls_last()]
    return keep_first(observations, MART_KEYS["mart_flight_anomalies"], order).select(
        *MART_COLUMNS["mart_flight_anomalies"])


def build_marts(fact: DataFrame, history: DataFrame, airports: DataFrame, as_of,
                recent: DataFrame | None = None) -> dict[str, DataFrame]:
    """Plans of all five marts from one fact frame; ``mart_flight_anomalies`` keeps its observation columns."""
    recent = recent_states(fact, as_of) if recent is None else recent
    return {
        "mart_flights_current": mart_flights_current(fact, history, as_of, recent),
        "mart_airport_traffic_hourly": mart_airport_traffic_hourly(fact, airports, as_of),
        "mart_airline_stats_daily": mart_airline_stats_daily(fact, as_of),
        "mart_region_traffic_current": mart_region_traffic_current(fact, as_of, recent),
        "mart_flight_anomalies": anomaly_observations(fact, airports, as_of, recent),
    }


def mart_slices(fact: DataFrame, airports: DataFrame, as_of, dates: list | None = None) -> DataFrame:
    """The positions that any mart of a run needs, each with what it is needed for.

    ``recent`` and ``today`` mark the slices of the current and the daily marts, and ``airports_near`` lists
    the airports at which a position counts, for event dates in ``dates`` only, if given.  Positions
    that count at airports alone keep no more than the aircraft and the event time.
    """
    as_of = as_utc(as_of)
    midnight = int(as_of.replace(hour=0, minute=0, second=0, microsecond=0).timestamp())
    recent = F.col("ingestion_ts") >= ts_lit(as_of - dt.timedelta(minutes=15))
    today = F.col("time_position") >= F.lit(midnight)
    counted = F.col("time_position").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    if dates is not None:
        counted = counted & utc_date(F.timestamp_seconds("time_position")).isin(dates)
    needed = fact.select(*FACT_COLUMNS).where(recent | today | counted)
    rows = (with_airports_near(needed, airports)
            .withColumns({"recent": F.coalesce(recent, F.lit(False)), "today": F.coalesce(today, F.lit(False)),
                          "airports_near": F.when(counted & (F.size("airports_near") > 0), F.col("airports_near"))})
            .where(F.col("recent") | F.col("today") | F.col("airports_near").isNotNull()))
    whole = F.col("recent") | F.col("today")
    return rows.select(*[F.col(c) if c in ("icao24", "time_position") else F.when(whole, F.col(c)).alias(c) for c in FACT_COLUMNS],
                       "recent", "today", "airports_near")


def traffic_of_slices(slices: DataFrame, as_of) -> DataFrame:
    """The airport traffic mart from :func:`mart_slices`."""
    pairs = slices.select("icao24", floor_hour(F.timestamp_seconds("time_position")).alias("hour"),
                          F.explode("airports_near").alias("a")).select("icao24", "hour", "a.*")
    return aircraft_per_airport_hour(pairs).withColumn("updated_at", ts_lit(as_of)).select(
        *MART_COLUMNS["mart_airport_traffic_hourly"])


def changed_traffic(counted: DataFrame, stored: DataFrame, as_of, dates: list | None) -> DataFrame:
    """The rows of ``counted`` that differ from the stored mart; hours that are gone get the count 0.

    ``counted`` holds all hours of the event dates ``dates`` (None: all dates).
    """
    if dates is not None:
        stored = stored.where(utc_date(F.col("hour")).isin(dates))
    keys = ["airport_iata", "hour"]
    now, before = counted.alias("now"), stored.alias("before")
    pairs = now.join(before, [F.col(f"now.{k}") == F.col(f"before.{k}") for k in keys], "full")
    either = lambda c: F.coalesce(F.col(f"now.{c}"), F.col(f"before.{c}")).alias(c)
    count = F.coalesce("now.unique_aircraft", F.lit(0))
    return pairs.where(~count.eqNullSafe(F.col("before.unique_aircraft"))).select(
        either("airport_iata"), either("airport_name"), either("hour"), count.cast("bigint").alias("unique_aircraft"),
        ts_lit(as_of).alias("updated_at"))


def refresh_marts(spark: SparkSession, fact: DataFrame, history: DataFrame, airports: DataFrame,
                  store: MartStore, as_of, dates: list | None = None, most_parts: int = 24) -> DataFrame:
    """Build the five marts at ``as_of`` from one read of the fact and upsert each.

    A single scan keeps the positions that some mart needs (:func:`mart_slices`) in a work table that all marts are
    built from.  Of the traffic mart only hours whose count changed are written.  ``dates`` names the
    UTC event dates on which positions were added or replaced since the store's last run, so that older
    ones are not counted again; None counts all.  The run shows once all marts are written, and marts
    in ``most_parts`` parts or more are then compacted.  Returns ``mart_name, row_count, stored_count``;
    ``row_count`` of the traffic mart is that of the hours counted.
    """
    as_of = as_utc(as_of)
    path = new_work_folder(spark, "mart-slices")
    mart_slices(fact, airports, as_of, dates).write.parquet(path)
    slices = spark.read.parquet(path)
    recent = slices.where("recent").select(*FACT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    run = store.next_run()
    plans = build_marts(slices.where("today").select(*FACT_COLUMNS), history, airports, as_of, recent)
    plans["mart_airport_traffic_hourly"] = traffic_of_slices(slices, as_of)
    counts = []
    try:
        for name, plan in plans.items():
            plan = plan.persist(StorageLevel.MEMORY_AND_DISK)
            row_count = plan.count()
            if name == "mart_flight_anomalies":
                rows = stored_anomalies(plan)
            elif name == "mart_airport_traffic_hourly":
                rows = changed_traffic(plan, store.read(name), as_of, dates)
            else:
                rows = plan
            store.upsert(name, rows, run)
            plan.unpersist()
            counts.append((name, row_count))
        store.commit_run(run, as_of)
    finally:
        recent.unpersist()
    for name in plans:
        store.compact(name, as_of, parts=most_parts)
    result = [(name, n, store.read(name).count()) for name, n in counts]
    return spark.createDataFrame(result, "mart_name string, row_count bigint, stored_count bigint")


def replay_marts(spark: SparkSession, fact: DataFrame, history: DataFrame, airports: DataFrame,
                 store: MartStore, run_times: list, names: list[str]) -> None:
    """Re-run the named marts at each of ``run_times`` (a backfill) and upsert them in order.

    Each run sees only the positions ingested at or before its clock, as the
    scheduled run would have; rows are stamped with that clock.
    """
    for run_at in sorted(as_utc(t) for t in run_times):
        visible = fact.where(F.col("ingestion_ts") <= ts_lit(run_at))
        plans = build_marts(visible, history, airports, run_at)
        run = store.next_run()
        for name in names:
            rows = stored_anomalies(plans[name]) if name == "mart_flight_anomalies" else plans[name]
            store.upsert(name, rows, run)
        store.commit_run(run, run_at)


# Reference SQL (DuckDB) for the marts; {as_of} is a TIMESTAMPTZ literal.
_RECENT_LATEST = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY icao24
    ORDER BY time_position DESC NULLS LAST, ingestion_ts DESC NULLS LAST) AS rn
  FROM position_facts WHERE ingestion_ts >= {as_of} - INTERVAL 15 MINUTE) WHERE rn = 1
"""

MART_FLIGHTS_CURRENT_SQL = """
WITH latest AS (""" + _RECENT_LATEST + """),
     cur AS (SELECT icao24, origin_country FROM (
       SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY valid_from DESC) AS rn
       FROM aircraft_versions WHERE is_current) WHERE rn = 1)
SELECT coalesce(l.icao24, '') AS icao24, coalesce(l.callsign, '') AS callsign,
       coalesce(l.airline_code, '') AS airline_code, l.longitude, l.latitude, l.baro_altitude,
       l.velocity, l.true_track, coalesce(c.origin_country, '') AS origin_country,
       coalesce(l.region, '') AS region,
       coalesce(to_timestamp(l.time_position), {as_of}) AS last_seen, {as_of} AS updated_at
FROM latest l LEFT JOIN cur c USING (icao24)
"""

MART_AIRPORT_TRAFFIC_HOURLY_SQL = """
WITH pairs AS (
  SELECT a.iata, a.name, f.icao24, to_timestamp(f.time_position - f.time_position % 3600) AS hour
  FROM position_facts f JOIN airports a
    ON f.latitude BETWEEN a.latitude - 0.5 AND a.latitude + 0.5
   AND f.longitude BETWEEN a.longitude - 0.5 AND a.longitude + 0.5
  WHERE f.time_position IS NOT NULL
    AND 2 * 6371.0 * atan2(sqrt(pow(sin(radians(a.latitude - f.latitude) / 2), 2)
        + cos(radians(f.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - f.longitude) / 2), 2)),
        sqrt(1 - pow(sin(radians(a.latitude - f.latitude) / 2), 2)
        - cos(radians(f.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - f.longitude) / 2), 2))) <= 50)
SELECT iata AS airport_iata, name AS airport_name, hour, count(DISTINCT icao24) AS unique_aircraft,
       {as_of} AS updated_at
FROM pairs GROUP BY iata, name, hour
"""

AIRLINE_AGGREGATES_SQL = """
SELECT airline_code, count(DISTINCT icao24) AS flight_count, avg(baro_altitude) AS avg_altitude,
       avg(velocity) AS avg_speed, count(DISTINCT region) AS countries
FROM position_facts
WHERE to_timestamp(time_position) >= date_trunc('day', {as_of}) AND airline_code <> ''
GROUP BY airline_code
"""

MART_AIRLINE_STATS_DAILY_SQL = """
SELECT airline_code, CAST({as_of} AS DATE) AS date, flight_count,
       round_even(coalesce(avg_altitude, 0) * 10, 0) / 10 AS avg_altitude,
       round_even(coalesce(avg_speed, 0) * 10, 0) / 10 AS avg_speed,
       CAST(countries AS INTEGER) AS countries, {as_of} AS updated_at
FROM (""" + AIRLINE_AGGREGATES_SQL + """)
"""

MART_REGION_TRAFFIC_CURRENT_SQL = """
SELECT region, count(DISTINCT icao24) AS aircraft_count, {as_of} AS snapshot_time, {as_of} AS updated_at
FROM (""" + _RECENT_LATEST + """) GROUP BY region
"""

WITH_ORIGIN_COUNTRY_SQL = """
SELECT l.icao24, l.time_position, c.origin_country
FROM (""" + _RECENT_LATEST + """) l LEFT JOIN (SELECT icao24, origin_country FROM (
  SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY valid_from DESC) AS rn
  FROM aircraft_versions WHERE is_current) WHERE rn = 1) c USING (icao24)
"""

AIRPORT_TRAFFIC_TRUE_CIRCLE_SQL = """
WITH pairs AS (
  SELECT a.iata, a.name, f.icao24, to_timestamp(f.time_position - f.time_position % 3600) AS hour
  FROM position_facts f JOIN airports a
    ON 2 * 6371.0 * atan2(sqrt(pow(sin(radians(a.latitude - f.latitude) / 2), 2)
        + cos(radians(f.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - f.longitude) / 2), 2)),
        sqrt(1 - pow(sin(radians(a.latitude - f.latitude) / 2), 2)
        - cos(radians(f.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - f.longitude) / 2), 2))) <= 50
  WHERE f.time_position IS NOT NULL AND f.latitude IS NOT NULL AND f.longitude IS NOT NULL)
SELECT iata AS airport_iata, name AS airport_name, hour, count(DISTINCT icao24) AS unique_aircraft
FROM pairs GROUP BY iata, name, hour
"""
