"""Physical plans: no Python in the hot path, no nested loops, filters reach the scan."""

import math
import random

from aerolake import jobs
from aerolake.operators import spatial
from aerolake.schemas import AIRPORT_SCHEMA, FACT_SCHEMA
from tests.conftest import SAMPLE_AS_OF, data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _with_clock(spark, fn, *args):
    spark.conf.set("spark.aerolake.asOf", SAMPLE_AS_OF)
    try:
        return fn(spark, *args)
    finally:
        spark.conf.unset("spark.aerolake.asOf")


def test_no_python_no_nested_loops(spark):
    root = data_dir("sf0.001")
    for name in ["mart_airport_traffic_hourly", "airport_traffic_true_circle", "far_from_airports",
                 "mart_flight_anomalies", "dedupe_observations", "merge_aircraft_dim",
                 "above_speed_threshold", "parse_messages", "decode_state_vectors"]:
        plan = plan_of(_with_clock(spark, getattr(jobs, name), root))
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan, f"{name} plans {banned}"


def test_recent_slice_pushes_ingestion_filter(spark):
    df = _with_clock(spark, jobs.recent_states, data_dir("sf0.001"))
    plan = plan_of(df)
    assert "GreaterThanOrEqual(ingestion_ts" in plan


def test_dedupe_limits_before_the_shuffle(spark):
    df = jobs.dedupe_observations(spark, data_dir("sf0.001"))
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin(math.radians(lat2 - lat1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    h = min(max(h, 0.0), 1.0)
    return 2 * 6371.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def test_grid_join_equals_brute_force(spark):
    rng = random.Random(7)
    airports = [(f"A{i}", "X", f"n{i}", rng.uniform(-89.9, 89.9), rng.uniform(-180, 180), "c")
                for i in range(40)]
    airports += [("POL", "X", "pole", 89.8, 10.0, "c"), ("W", "X", "west", 0.0, -179.95, "c")]
    points = []
    for i in range(3000):
        a = airports[rng.randrange(len(airports))]
        lat = max(-90.0, min(90.0, a[3] + rng.uniform(-1.5, 1.5)))
        lon = ((a[4] + rng.uniform(-3, 3) + 180) % 360) - 180
        points.append((f"p{i}", None, i, lon, lat, 100.0, 1.0, 0.0, 0.0, False, "", "Other", None))
    pos = spark.createDataFrame(points, FACT_SCHEMA)
    ap = spark.createDataFrame(airports, AIRPORT_SCHEMA)
    for box in (0.5, None):
        got = {(r.icao24, r.airport_iata) for r in spatial.near_airports(pos, ap, box_deg=box).collect()}
        want = set()
        for p in points:
            for a in airports:
                in_box = box is None or (a[3] - box <= p[4] <= a[3] + box and a[4] - box <= p[3] <= a[4] + box)
                if in_box and _haversine(p[4], p[3], a[3], a[4]) <= 50.0:
                    want.add((p[0], a[0]))
        assert got == want
    far = {r.icao24 for r in spatial.far_from_airports(pos, ap).collect()}
    want_far = {p[0] for p in points if all(_haversine(p[4], p[3], a[3], a[4]) >= 50.0 for a in airports)}
    assert far == want_far
