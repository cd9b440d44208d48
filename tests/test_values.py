"""Hand-worked values of the anomaly marts and the panels over them, exact percentiles, and stored states."""

import datetime as dt
import json
import random

import numpy as np

from aerolake.operators.speed import exact_percentiles
from aerolake.plans import marts, serving
from aerolake.schemas import AIRLINE_SCHEMA, AIRPORT_SCHEMA, FACT_SCHEMA, MART_COLUMNS
from aerolake.sources import tables
from aerolake.sources.store import MartStore, run_effects
from tests.conftest import data_dir

AS_OF = dt.datetime(2025, 6, 14, 12, tzinfo=dt.timezone.utc)
NOON = dt.datetime(2025, 6, 14, 12)
SECONDS = int(AS_OF.timestamp())


def _facts(spark, rows):
    """Positions with the given values; the others are those of a plane in the air, seen a minute ago."""
    usual = {"callsign": "AAA1", "time_position": SECONDS - 60, "longitude": 10.0, "latitude": 50.0, "baro_altitude": 9000.0,
             "velocity": 100.0, "true_track": 0.0, "vertical_rate": 0.0, "on_ground": False, "airline_code": "AAA", "region": "Europe",
             "ingestion_ts": AS_OF - dt.timedelta(minutes=1)}
    return spark.createDataFrame([{**usual, **r} for r in rows], FACT_SCHEMA)


def _airports(spark):
    return spark.createDataFrame([("XXX", "XXXX", "Made-up", 50.0, 10.0, "N")], AIRPORT_SCHEMA)


def test_low_altitude_anomalies(spark):
    old = AS_OF - dt.timedelta(minutes=16)
    fact = _facts(spark, [
        {"icao24": "far", "baro_altitude": 499.9, "latitude": 51.0, "callsign": None},
        {"icao24": "near", "baro_altitude": 300.0, "latitude": 50.4},  # 44 km from the airport
        {"icao24": "edge", "baro_altitude": 500.0, "latitude": 51.0}, {"icao24": "zero", "baro_altitude": 0.0, "latitude": 51.0},
        {"icao24": "parked", "baro_altitude": 10.0, "latitude": 51.0, "on_ground": True},
        {"icao24": "old", "baro_altitude": 300.0, "latitude": 51.0, "ingestion_ts": old},
        {"icao24": "lost", "baro_altitude": 300.0, "latitude": None}])
    rows = marts.low_altitude_anomalies(fact, _airports(spark), AS_OF).collect()
    assert [(r.icao24, r.callsign, r.anomaly_type, r.detected_at, r.latitude, r.longitude) for r in rows] == [
        ("far", "", "low_altitude", NOON, 51.0, 10.0)]
    assert json.loads(rows[0].details) == {"baro_altitude": 499.9}


def test_unusual_speed_anomalies(spark):
    # Speeds 1 to 21: the 95th percentile is 20, and only 21 is strictly above it.
    fact = _facts(spark, [{"icao24": f"p{v}", "velocity": float(v)} for v in range(1, 22)] + [{"icao24": "none", "velocity": None}])
    rows = marts.unusual_speed_anomalies(fact, AS_OF).collect()
    assert [(r.icao24, r.anomaly_type, r.updated_at, json.loads(r.details)) for r in rows] == [
        ("p21", "unusual_speed", NOON, {"velocity": 21.0, "p95_threshold": 20.0})]
    assert marts.unusual_speed_anomalies(fact.where("velocity < 11"), AS_OF).count() == 0  # too few speeds


def test_both_anomalies_of_one_position(spark):
    fact = _facts(spark, [{"icao24": f"p{v}", "velocity": float(v)} for v in range(1, 21)]
                  + [{"icao24": "both", "velocity": 500.0, "baro_altitude": 100.0, "latitude": 52.0}])
    rows = marts.mart_flight_anomalies(fact, _airports(spark), AS_OF).collect()
    assert sorted((r.icao24, r.anomaly_type) for r in rows) == [("both", "low_altitude"), ("both", "unusual_speed")]


def test_anomaly_panels(spark):
    at = lambda minutes: AS_OF - dt.timedelta(minutes=minutes)
    made = [(f"a{m}", "", "low_altitude", at(m), 1.005 + m, 2.349, "{}", at(m)) for m in (0, 59, 60, 61, 24 * 60 - 1, 24 * 60 + 1)]
    mart = spark.createDataFrame(made, "icao24 string, callsign string, anomaly_type string, detected_at timestamp, "
                                       "latitude double, longitude double, details string, updated_at timestamp")
    assert serving.anomaly_count(mart, AS_OF).first()[0] == 3
    feed = serving.anomaly_feed(mart, AS_OF).collect()
    assert [r.icao24 for r in feed] == ["a0", "a59", "a60", "a61", "a1439"] and {r.longitude for r in feed} == {2.35}
    assert [r.icao24 for r in serving.anomaly_feed(mart, AS_OF, hours=1).collect()] == ["a0", "a59", "a60"]


def test_compared_airlines(spark):
    day = AS_OF.date()
    mart = spark.createDataFrame([("AAA", day, 3, 9000.5, 210.1, 2, AS_OF), ("BBB", day, 1, 100.0, 90.0, 1, AS_OF),
                                  ("AAA", day - dt.timedelta(days=1), 9, 1.0, 1.0, 1, AS_OF), ("CCC", day, 5, 1.0, 1.0, 1, AS_OF)],
                                 "airline_code string, date date, flight_count long, avg_altitude double, avg_speed double, countries int, updated_at timestamp")
    airlines = spark.createDataFrame([("AAA", "Alpha"), ("BBB", "Beta"), ("CCC", "Gamma"), ("DDD", "Delta")], AIRLINE_SCHEMA)
    rows = serving.compare_airlines(mart, airlines, ["Alpha", "Beta", "Delta"], AS_OF).collect()
    assert sorted(map(tuple, rows)) == [("Alpha", "AAA", 3, 210.1, 9000.5), ("Beta", "BBB", 1, 90.0, 100.0)]


def test_exact_percentiles_of_any_distribution(spark):
    r = random.Random(1)
    groups = {"same": [5.0] * 400, "few": [1.0] * 10, "tiny": [1 + i * 1e-15 for i in range(50)], "wide": [10.0 ** r.randint(-300, 300) for _ in range(500)],
              "plain": [r.gauss(200, 50) for _ in range(999)], "two": [1.0] * 500 + [2.0] * 500, "huge": [-1.7e308, 1.7e308] * 6, None: [float(i) for i in range(12)]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None, float("nan")]], "g string, v double")
    got = {x.g: x for x in exact_percentiles(df, "g", "v", [0.0, 0.5, 0.95, 1.0], bins=16).collect()}
    assert {g: x.n for g, x in got.items()} == {g: len(v) for g, v in groups.items()} and got["few"].percentiles is None
    for g, values in groups.items():
        if g not in ("few", "huge"):
            assert np.allclose(got[g].percentiles, np.quantile(values, [0.0, 0.5, 0.95, 1.0]), rtol=1e-12, atol=0)


def test_effects_of_runs(spark):
    at = lambda m: AS_OF + dt.timedelta(minutes=m)
    made = [("a", 1, at(0), "X"), ("b", 1, at(0), "X"), ("b", 1, at(0), "X"), ("a", 2, at(5), "Y"), ("c", 2, at(5), "X"),
            ("a", 3, at(-5), "Z"), ("b", 3, at(-5), "Z"), ("b", 4, at(0), "X")]
    rows = run_effects(spark.createDataFrame(made, "icao24 string, run_id long, updated_at timestamp, region string"), ["icao24"])
    assert [tuple(r) for r in rows.orderBy("run_id").collect()] == [
        (1, 2, 2, 0, 0, 0, 2), (2, 2, 1, 1, 0, 1, 3), (3, 2, 0, 0, 2, 0, 3), (4, 1, 0, 1, 0, 0, 3)]


def test_statements_over_a_stored_state_build_no_mart(spark, scratch, monkeypatch):
    root = data_dir("sf0.001")
    fact, history, airports = tables.facts(spark, root), tables.history(spark, root), tables.airports(spark, root)
    store = MartStore(spark, scratch)
    assert serving.query_store(store, "SELECT count(*) FROM mart_flights_current").first()[0] == 0
    marts.refresh_marts(spark, fact, history, airports, store, AS_OF)
    monkeypatch.setattr(marts, "build_marts", None)
    first = store.state().version
    count = serving.query_store(MartStore(spark, scratch), "SELECT count(*) FROM mart_flights_current").first()[0]
    assert count == marts.mart_flights_current(fact, history, AS_OF).count()
    store.upsert("mart_flights_current", store.read("mart_flights_current").limit(1).selectExpr(
        "'new' AS icao24", *MART_COLUMNS["mart_flights_current"][1:]), store.next_run())
    store.commit_run(store.next_run(), AS_OF)
    statement = "SELECT count(*) FROM mart_flights_current"
    assert [serving.query_store(store, statement, v).first()[0] for v in (first, None)] == [count, count + 1]
