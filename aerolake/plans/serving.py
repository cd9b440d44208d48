"""Dashboard panels and example questions, read from the stored marts.

Each function takes a mart as stored (one row per key, see
``MartStore.read``) and returns the panel's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.numeric import round_half_even
from aerolake.functions.timefn import as_utc, ts_lit, utc_date
from aerolake.schemas import MART_COLUMNS
from aerolake.sources.store import MartStore

# How busy each current flight's airline and region are, and how often it was flagged.
FLIGHT_CONTEXT = """
SELECT f.icao24, f.callsign, f.airline_code, f.region, a.flight_count AS airline_aircraft,
       r.aircraft_count AS region_aircraft, coalesce(n.anomalies, 0) AS anomalies
FROM mart_flights_current f
LEFT JOIN mart_airline_stats_daily a ON a.airline_code = f.airline_code AND a.date = to_date(f.updated_at)
LEFT JOIN mart_region_traffic_current r ON r.region = f.region
LEFT JOIN (SELECT icao24, count(*) AS anomalies FROM mart_flight_anomalies GROUP BY icao24) n
  ON n.icao24 = f.icao24
"""


def hourly_traffic(airport_mart: DataFrame) -> DataFrame:
    """Total airport traffic per hour (an aircraft near two airports counts twice), oldest first."""
    return (airport_mart.groupBy(F.col("hour").alias("time"))
            .agg(F.sum("unique_aircraft").cast("bigint").alias("value")).orderBy("time"))


def total_aircraft(region_mart: DataFrame) -> DataFrame:
    """Sum of the stored regional counts; 0 on an empty mart."""
    return region_mart.agg(F.coalesce(F.sum("aircraft_count"), F.lit(0)).cast("bigint").alias("total"))


def anomaly_count(anomaly_mart: DataFrame, as_of, hours: int = 1) -> DataFrame:
    since = as_utc(as_of) - dt.timedelta(hours=hours)
    return anomaly_mart.where(F.col("detected_at") >= ts_lit(since)).agg(
        F.count(F.lit(1)).cast("bigint").alias("anomalies"))


def top_airports(airport_mart: DataFrame, as_of, hours: int = 6, k: int = 15) -> DataFrame:
    """The ``k`` airports with the most summed hourly distinct aircraft since ``as_of - hours``."""
    since = as_utc(as_of) - dt.timedelta(hours=hours)
    return (airport_mart.where(F.col("hour") >= ts_lit(since))
            .groupBy("airport_iata", "airport_name")
            .agg(F.sum("unique_aircraft").cast("bigint").alias("aircraft"))
            .orderBy(F.col("aircraft").desc(), F.col("airport_iata").asc()).limit(k))


def region_ranking(region_mart: DataFrame) -> DataFrame:
    return (region_mart.select("region", "aircraft_count", "snapshot_time")
            .orderBy(F.col("aircraft_count").desc(), F.col("region").asc()))


def top_airlines(airline_mart: DataFrame, as_of, k: int = 20) -> DataFrame:
    """Today's ``k`` airlines with most aircraft; mean altitude and speed as whole numbers."""
    return (airline_mart.where(F.col("date") == utc_date(ts_lit(as_of)))
            .orderBy(F.col("flight_count").desc(), F.col("airline_code").asc()).limit(k)
            .select("airline_code", "flight_count",
                    round_half_even(F.col("avg_altitude")).alias("avg_altitude"),
                    round_half_even(F.col("avg_speed")).alias("avg_speed"), "countries")
            .orderBy(F.col("flight_count").desc(), F.col("airline_code").asc()))


def anomaly_feed(anomaly_mart: DataFrame, as_of, hours: int = 24, k: int = 50) -> DataFrame:
    """The ``k`` newest anomalies of the last ``hours``, coordinates to two decimals."""
    since = as_utc(as_of) - dt.timedelta(hours=hours)
    order = [F.col("detected_at").desc(), F.col("anomaly_type").asc(), F.col("icao24").asc()]
    return (anomaly_mart.where(F.col("detected_at") >= ts_lit(since)).orderBy(*order).limit(k)
            .select("icao24", "callsign", "anomaly_type", "detected_at",
                    round_half_even(F.col("latitude"), 2).alias("latitude"),
                    round_half_even(F.col("longitude"), 2).alias("longitude"), "details")
            .orderBy(*order))


def busiest_airport(airport_mart: DataFrame) -> DataFrame:
    """The airport with the most distinct aircraft in the latest stored hour (ties by code)."""
    return (airport_mart.orderBy(F.col("hour").desc(), F.col("unique_aircraft").desc(), F.col("airport_iata").asc()).limit(1)
            .select("airport_iata", "airport_name", "hour", "unique_aircraft"))


def aircraft_in_region(region_mart: DataFrame, region: str) -> DataFrame:
    """The stored aircraft count of one region (exact text match), 0 when absent."""
    return (region_mart.where(F.col("region") == F.lit(region))
            .agg(F.coalesce(F.sum("aircraft_count"), F.lit(0)).cast("bigint").alias("aircraft"))
            .select(F.lit(region).alias("region"), "aircraft"))


def compare_airlines(airline_mart: DataFrame, airlines: DataFrame, names: list[str], as_of) -> DataFrame:
    """Today's figures of the airlines named (by exact airline name)."""
    named = airlines.where(F.col("airline_name").isin(list(names)))
    today = airline_mart.where(F.col("date") == utc_date(ts_lit(as_of)))
    return (today.join(named, today["airline_code"] == named["icao_code"], "inner")
            .select("airline_name", "airline_code", "flight_count", "avg_speed", "avg_altitude"))


def query_marts(spark: SparkSession, marts: dict[str, DataFrame], sql: str) -> DataFrame:
    """Run an ad-hoc read-only query over the stored marts; all of its rows.

    The text is defined as a temporary view first: Spark's parser accepts only
    a query there, so statements that write or drop (``DROP TABLE``,
    ``WITH ... INSERT``) are rejected before anything runs.  This is a guard
    against mistakes, not a security sandbox.  The dialect is Spark SQL.
    """
    for name, df in marts.items():
        df.createOrReplaceTempView(name)
    view = "aerolake_adhoc_query"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {sql}")
    return spark.table(view)


def query_store(store: MartStore, sql: str, version: int | None = None) -> DataFrame:
    """Run a read-only query over the marts of an existing store, all as one commit left them.

    Without ``version`` that is the last one.  Nothing is built: the marts are read as they are stored.
    """
    state = store.state(version)
    at = None if state is None else state.version
    return query_marts(store.spark, {name: store.read(name, at) for name in MART_COLUMNS}, sql)


# Reference SQL (DuckDB) for panels over the marts built in one run (see aerolake.plans.marts).
def _over(mart_sql: str) -> str:
    return "(" + mart_sql + ")"


def serving_sql() -> dict[str, str]:
    """Panel SQL composed over the mart SQL; {as_of} is a TIMESTAMPTZ literal."""
    from aerolake.plans.marts import (MART_AIRLINE_STATS_DAILY_SQL, MART_AIRPORT_TRAFFIC_HOURLY_SQL,
                                      MART_REGION_TRAFFIC_CURRENT_SQL)
    airport, region = _over(MART_AIRPORT_TRAFFIC_HOURLY_SQL), _over(MART_REGION_TRAFFIC_CURRENT_SQL)
    airline = _over(MART_AIRLINE_STATS_DAILY_SQL)
    return {
        "hourly_traffic": f"SELECT hour AS time, sum(unique_aircraft)::BIGINT AS value FROM {airport} "
                          "GROUP BY hour ORDER BY time",
        "total_aircraft": f"SELECT coalesce(sum(aircraft_count), 0)::BIGINT AS total FROM {region}",
        "top_airports": f"SELECT airport_iata, airport_name, sum(unique_aircraft)::BIGINT AS aircraft "
                        f"FROM {airport} WHERE hour >= {{as_of}} - INTERVAL 6 HOUR "
                        "GROUP BY airport_iata, airport_name ORDER BY aircraft DESC, airport_iata LIMIT 15",
        "region_ranking": f"SELECT region, aircraft_count, snapshot_time FROM {region} "
                          "ORDER BY aircraft_count DESC, region",
        "top_airlines": f"SELECT airline_code, flight_count, round_even(avg_altitude, 0) AS avg_altitude, "
                        f"round_even(avg_speed, 0) AS avg_speed, countries FROM {airline} "
                        "ORDER BY flight_count DESC, airline_code LIMIT 20",
        "top_five_airlines": f"SELECT airline_code, flight_count, round_even(avg_altitude, 0) AS avg_altitude, "
                             f"round_even(avg_speed, 0) AS avg_speed, countries FROM {airline} "
                             "ORDER BY flight_count DESC, airline_code LIMIT 5",
        "busiest_airport": f"SELECT airport_iata, airport_name, hour, unique_aircraft FROM {airport} "
                           f"WHERE hour = (SELECT max(hour) FROM {airport}) "
                           "ORDER BY unique_aircraft DESC, airport_iata LIMIT 1",
        "aircraft_in_region": f"SELECT 'Europe' AS region, coalesce(sum(aircraft_count), 0)::BIGINT AS aircraft "
                              f"FROM {region} WHERE region = 'Europe'",
    }
