"""Flights, delivery audit, dated countries, traffic changes and the whole ingest path on small rows."""

import datetime as dt
from collections import Counter

from aerolake import jobs
from aerolake.operators.delivery import audit_topic_delivery
from aerolake.operators.facts import unseen_facts
from aerolake.operators.flights import flight_legs
from aerolake.operators.history import country_traffic_daily
from aerolake.plans.detail import staged_observations
from aerolake.plans.marts import airport_traffic_changes, mart_airport_traffic_hourly
from aerolake.schemas import AIRPORT_SCHEMA, FACT_COLUMNS, FACT_SCHEMA, HISTORY_SCHEMA
from aerolake.sources import tables
from tests.conftest import SAMPLE_AS_OF, data_dir

MIDNIGHT = int(dt.datetime(2025, 6, 14, tzinfo=dt.timezone.utc).timestamp())


def utc(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def positions(spark, rows):
    """Facts from (icao24, seconds after midnight, longitude, on_ground), all on the equator."""
    full = [dict.fromkeys(FACT_COLUMNS) | {
        "icao24": i, "time_position": None if t is None else MIDNIGHT + t, "longitude": lon, "latitude": 0.0,
        "on_ground": ground, "airline_code": "", "region": "Other", "ingestion_ts": utc(2025, 6, 14, 12)}
        for i, t, lon, ground in rows]
    return spark.createDataFrame([tuple(r[c] for c in FACT_COLUMNS) for r in full], FACT_SCHEMA)


def test_flight_runs_over_midnight_and_ends_on_ground_or_after_a_gap(spark):
    fact = positions(spark, [
        ("a", -1800, 10.0, False), ("a", 0, 11.0, False), ("a", 0, 11.0, False), ("a", 1800, 12.0, False),
        ("a", 3601, 12.0, False),                                # one second too late
        ("a", 3700, 12.0, True), ("a", 3800, 13.0, False),       # landed in between
        ("b", 50, None, False), ("b", None, 1.0, False)])
    airports = spark.createDataFrame([("BBB", "", "east", 0.0, 10.1, ""), ("AAA", "", "west", 0.0, 9.9, "")],
                                     AIRPORT_SCHEMA)
    legs = flight_legs(fact, airports).orderBy("departed_at").collect()
    assert [(r.positions, r.arrived_at.timestamp() - MIDNIGHT) for r in legs] == [(3, 1800), (1, 3601), (1, 3800)]
    assert abs(legs[0].distance_km - 2 * 111.195) < 0.01 and legs[1].distance_km == 0
    assert legs[0].origin_iata in ("AAA", "BBB") and legs[0].destination_iata is None


def test_no_airports_leave_flights_without_ends(spark):
    legs = flight_legs(positions(spark, [("a", 5, 10.0, False)]), spark.createDataFrame([], AIRPORT_SCHEMA)).collect()
    assert [(r.origin_iata, r.destination_iata) for r in legs] == [(None, None)]


def test_delivery_counts_gaps_repeats_and_changes(spark):
    def record(value, *headers):
        return "t", 0, value, [(k, v) for k, v in headers] if headers else None

    def stamped(value, producer, sequence):
        return record(value, ("producer_id", producer), ("sequence", sequence))

    rows = [stamped(b"x", b"p", b"0"), stamped(b"x", b"p", b"0"), stamped(b"y", b"p", b"3"), stamped(b"z", b"p", b"3"),
            record(b"x", ("sequence", b"9"), ("producer_id", b"p"), ("sequence", b"1")),  # the last header counts
            record(b"x"), stamped(b"x", b"", b"1"), stamped(b"x", b"\xff", b"1"), stamped(b"x", b"p", b"1\n")]
    df = spark.createDataFrame(rows, "topic string, partition int, value binary, "
                                     "headers array<struct<key string, value binary>>")
    got = {r.producer_id: tuple(r)[3:] for r in audit_topic_delivery(df).collect()}
    assert got == {"p": (5, 4, 1, 2, 1), None: (4, None, None, None, None)}


def test_country_is_the_one_valid_at_event_time(spark):
    history = spark.createDataFrame([
        ("a", None, "Old", "", utc(2025, 1, 1), utc(2025, 6, 14, 1), False),
        ("a", None, "New", "", utc(2025, 6, 14, 1), utc(9999, 12, 31), True),
        ("b", None, None, "", utc(2025, 1, 1), utc(9999, 12, 31), True)], HISTORY_SCHEMA)
    fact = positions(spark, [("a", 3599, 1.0, False), ("a", 3600, 1.0, False), ("a", 3600, 1.0, False),
                             ("b", 5, 1.0, False), ("c", 5, 1.0, False), ("c", None, 1.0, False)])
    got = {(r.origin_country, r.aircraft, r.positions) for r in country_traffic_daily(fact, history).collect()}
    assert got == {("Old", 1, 1), ("New", 1, 2), ("", 2, 2)}


def test_changed_traffic_rows_turn_the_old_mart_into_the_new_one(spark):
    root = data_dir("odd")
    fact, airports = tables.facts(spark, root), tables.airports(spark, root)
    unseen = unseen_facts(staged_observations(tables.staged(spark, root))[0], fact)

    def mart(rows):
        return {(r.airport_iata, r.hour): r.unique_aircraft
                for r in mart_airport_traffic_hourly(rows, airports, SAMPLE_AS_OF).collect()}

    old, loaded = mart(fact), fact.unionByName(unseen)
    changes = airport_traffic_changes(unseen, fact, airports, SAMPLE_AS_OF).collect()
    assert changes and all(r.old_aircraft == old.get((r.airport_iata, r.hour)) for r in changes)
    assert old | {(r.airport_iata, r.hour): r.unique_aircraft for r in changes} == mart(loaded)
    assert airport_traffic_changes(unseen.limit(0), loaded, airports, SAMPLE_AS_OF).isEmpty()


def test_polls_arrive_in_staging_through_the_topic_as_if_loaded_directly(spark):
    root = data_dir("odd")
    landed, loaded = jobs.ingest_polls(spark, root), jobs.load_snapshot(spark, root)
    assert landed.dtypes == loaded.dtypes
    assert Counter(map(tuple, landed.collect())) == Counter(map(tuple, loaded.collect()))
