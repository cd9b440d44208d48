"""Hand-worked cases for the operators, on small rows built here (odd rows included)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake.functions.geo import region_of
from aerolake.functions.numeric import round_half_even
from aerolake.functions.text import airline_code
from aerolake.operators import dedupe, facts, history, slices, spatial, speed
from aerolake.schemas import CLEAN_STAGING_SCHEMA, FACT_SCHEMA, HISTORY_SCHEMA

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 6, 14, 12, 0, tzinfo=UTC)


def t(h, m=0, s=0):
    return dt.datetime(2025, 6, 14, h, m, s, tzinfo=UTC)


def fact_row(icao="a1", tp=1749902000, lat=50.0, lon=8.0, alt=1000.0, vel=100.0, ground=False,
             ingested=None, callsign="ABC1"):
    return (icao, callsign, tp, lon, lat, alt, vel, 0.0, 0.0, ground, "ABC", "Europe",
            ingested or t(11, 50))


def test_airline_code_examples(spark):
    values = ["dlh4a ", "DEABC", "N12345", "AB", "", None, " abc1", "ßxy9", "a1b"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = {r.c: r.code for r in df.select("c", airline_code(F.col("c")).alias("code")).collect()}
    assert got["dlh4a "] == "DLH" and got["DEABC"] == "DEA"
    assert got["N12345"] == got["AB"] == got[""] == got[None] == got["a1b"] == ""
    assert got[" abc1"] == "ABC"


def test_region_examples(spark):
    pts = [(36.0, 10.0, "Europe"), (35.0, 45.0, "Europe"), (-5.0, 120.0, "Asia"), (20.0, 50.0, "Asia"),
           (15.0, -60.0, "NorthAmerica"), (60.0, 100.0, "Other"), (None, 8.0, "Other")]
    df = spark.createDataFrame(pts, "lat double, lon double, want string")
    rows = df.select("want", region_of(F.col("lat"), F.col("lon")).alias("got")).collect()
    assert all(r.want == r.got for r in rows)


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (2.5,), (-0.25,)], "x double")
    got = [r.y for r in df.select(round_half_even(F.col("x"), 1).alias("y")).collect()]
    assert got[0] == 0.2 and got[3] == -0.2
    assert [r.z for r in df.select(round_half_even(F.col("x")).alias("z")).collect()][2] == 2.0


def test_recent_window_and_low_flying(spark):
    rows = [fact_row(ingested=t(11, 45)), fact_row(icao="a2", ingested=t(11, 44, 59))]
    rows += [fact_row(icao=f"l{i}", alt=a) for i, a in enumerate([0.0, 0.5, 499.5, 500.0, None])]
    rows += [fact_row(icao="g", alt=100.0, ground=True), fact_row(icao="n", alt=100.0, lat=None)]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    recent = slices.recent_states(fact, AS_OF)
    assert "a2" not in {r.icao24 for r in recent.collect()}
    low = {r.baro_altitude for r in slices.low_flying_states(recent).collect()}
    assert low == {0.5, 499.5}


def clean_row(icao, tp, ingested, callsign="X", lon=1.0, last_contact=1):
    return (icao, callsign, "C", tp, last_contact, lon, 50.0, 100.0, False, 10.0, 0.0, 0.0, 100.0,
            None, False, 0, ingested, None)


def test_dedupe_keeps_newest_and_collapses_repeats(spark):
    rows = [clean_row("a", 100, t(11, 50), "OLD"), clean_row("a", 100, t(11, 51), "NEW"),
            clean_row("a", 100, t(11, 51), "NEW"), clean_row("a", None, t(11, 0)),
            clean_row("a", None, t(11, 5), "LATE"), clean_row("b", 7, None), clean_row("b", 7, t(1))]
    df = spark.createDataFrame(rows, CLEAN_STAGING_SCHEMA)
    out = {(r.icao24, r.time_position): r for r in dedupe.dedupe_observations(df).collect()}
    assert len(out) == 3
    assert out[("a", 100)].callsign == "NEW"
    assert out[("a", None)].callsign == "LATE"
    assert out[("b", 7)].ingestion_ts is not None


def test_latest_attributes_keeps_newer_null(spark):
    rows = [clean_row("a", 1, t(11, 0), "ABC1"), clean_row("a", 2, t(11, 5), None)]
    df = spark.createDataFrame(rows, CLEAN_STAGING_SCHEMA)
    (row,) = dedupe.latest_attributes(df).collect()
    assert row.callsign is None and row.airline_code == ""


def _latest(spark, pairs):
    return spark.createDataFrame([(i, c, "C", "") for i, c in pairs],
                                 "icao24 string, callsign string, origin_country string, airline_code string")


def test_scd2_over_runs(spark):
    hist = spark.createDataFrame([], HISTORY_SCHEMA)
    runs = [("X", t(10)), ("X", t(11)), ("Y", t(12))]
    for callsign, at in runs:
        hist = history.merge_aircraft_dim(hist, _latest(spark, [("a", callsign)]), at)
        hist = spark.createDataFrame(hist.collect(), HISTORY_SCHEMA)
    rows = sorted(hist.collect(), key=lambda r: r.valid_from)
    assert [(r.callsign, r.is_current) for r in rows] == [("X", False), ("Y", True)]
    assert rows[0].valid_to == rows[1].valid_from == t(12).replace(tzinfo=None)


def test_scd2_null_callsign_is_stable_and_new_aircraft(spark):
    hist = spark.createDataFrame([], HISTORY_SCHEMA)
    for at in (t(10), t(11)):
        hist = history.merge_aircraft_dim(hist, _latest(spark, [("a", None)]), at)
        hist = spark.createDataFrame(hist.collect(), HISTORY_SCHEMA)
    assert hist.count() == 1
    latest = _latest(spark, [("a", ""), ("b", "Q")])
    assert {r.icao24 for r in history.new_aircraft(latest, hist).collect()} == {"b"}
    changed = history.changed_aircraft(latest, hist).collect()
    assert [(r.icao24, r.old_callsign, r.new_callsign) for r in changed] == [("a", None, "")]
    written = history.close_and_reopen(hist, latest, t(12)).collect()
    assert len(written) == 3
    assert sum(1 for r in history.merge_aircraft_dim(hist, latest, t(12)).collect() if r.is_current) == 2


def test_unseen_facts_null_event_time_replay(spark):
    stored = spark.createDataFrame([fact_row(tp=None, ingested=t(11)), fact_row(tp=5)], FACT_SCHEMA)
    incoming = spark.createDataFrame(
        [fact_row(tp=None, ingested=t(11)), fact_row(tp=None, ingested=t(11, 1)), fact_row(tp=5),
         fact_row(tp=6)], FACT_SCHEMA)
    got = sorted((r.time_position, r.ingestion_ts) for r in facts.unseen_facts(incoming, stored).collect()
                 if r.time_position is not None) 
    assert got == [(6, t(11, 50).replace(tzinfo=None))]
    assert facts.unseen_facts(incoming, stored).where("time_position is null").count() == 1


AIRPORTS = [("AAA", "A", "Alpha", 50.0, 8.0, "X"), ("BBB", "B", "Beta", 50.25, 8.5, "X")]


@pytest.mark.parametrize("lat,lon,near,far", [
    (50.0, 8.25, {"AAA", "BBB"}, False), (50.0, 7.5, {"AAA"}, False), (50.0, 7.4, set(), False),
    (49.56, 8.0, {"AAA"}, False), (49.5, 8.0, set(), True)])
def test_spatial_cases(spark, lat, lon, near, far):
    airports = spark.createDataFrame(AIRPORTS, "iata string, icao string, name string, latitude double, "
                                               "longitude double, country string")
    pos = spark.createDataFrame([fact_row(lat=lat, lon=lon)], FACT_SCHEMA)
    assert {r.airport_iata for r in spatial.near_airports(pos, airports).collect()} == near
    assert (spatial.far_from_airports(pos, airports).count() == 1) is far


def test_circle_wraps_the_antimeridian_and_reaches_the_pole(spark):
    airports = spark.createDataFrame([("E", "E", "East", 10.0, 179.9, "X"), ("P", "P", "Pole", 89.9, 0.0, "X")],
                                     "iata string, icao string, name string, latitude double, "
                                     "longitude double, country string")
    pos = spark.createDataFrame([fact_row(lat=10.0, lon=-179.9), fact_row(icao="p", lat=89.95, lon=170.0)],
                                FACT_SCHEMA)
    got = {(r.icao24, r.airport_iata) for r in spatial.near_airports(pos, airports, box_deg=None).collect()}
    assert got == {("a1", "E"), ("p", "P")}
    assert spatial.near_airports(pos, airports).count() == 0
    assert spatial.far_from_airports(pos, airports).count() == 0


def _speeds(spark, values):
    return spark.createDataFrame([fact_row(icao=f"s{i}", vel=float(v), ingested=t(11, 50, i % 60))
                                  for i, v in enumerate(values)], FACT_SCHEMA)


def test_speed_threshold_cases(spark):
    assert speed.speed_threshold(_speeds(spark, range(1, 11))).first().threshold is None
    assert speed.speed_threshold(_speeds(spark, [5] * 11)).first().threshold == 5.0
    df = _speeds(spark, range(1, 12))
    th = speed.speed_threshold(df)
    assert th.first().threshold == pytest.approx(10.5)
    assert speed.above_speed_threshold(df, th).count() == 1
    assert speed.above_speed_threshold(_speeds(spark, [5] * 11), speed.speed_threshold(_speeds(spark, [5] * 11))).count() == 0
    big = _speeds(spark, range(1, 2001))
    above = speed.above_speed_threshold(big, speed.speed_threshold(big))
    assert above.count() == 100
    capped = speed.cap_speed_outliers(above).collect()
    assert len(capped) == 50 and [r["rank"] for r in capped] == list(range(1, 51))


def test_latest_positions_prefers_event_time_then_ingestion(spark):
    rows = [fact_row(tp=10, ingested=t(11, 59)), fact_row(tp=20, ingested=t(11, 46)),
            fact_row(icao="n", tp=None, ingested=t(11, 50), callsign="OLD"),
            fact_row(icao="n", tp=None, ingested=t(11, 55), callsign="NEW")]
    out = {r.icao24: r for r in dedupe.latest_positions(spark.createDataFrame(rows, FACT_SCHEMA)).collect()}
    assert out["a1"].time_position == 20 and out["n"].callsign == "NEW"
