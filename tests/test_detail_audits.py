"""Close encounters, reconciliation and history repair on rows whose results are known."""

import datetime as dt
import math
import random

from aerolake.operators.encounters import close_encounters
from aerolake.operators.reconcile import reconcile_detail
from aerolake.operators.repair import merge_repeated_versions
from aerolake.schemas import CLEAN_STAGING_SCHEMA, FACT_SCHEMA, HISTORY_SCHEMA

T0 = 1_749_859_195  # five seconds before a full hour, UTC


def rows_of(schema, rows):
    return [tuple(r.get(f.name) for f in schema.fields) for r in rows]


def facts(spark, rows):
    return spark.createDataFrame(rows_of(FACT_SCHEMA, [{"on_ground": False, **r} for r in rows]), FACT_SCHEMA)


def report(icao24, t, lon, lat, alt=9000.0, **more):
    return {"icao24": icao24, "time_position": t, "longitude": lon, "latitude": lat, "baro_altitude": alt, **more}


def km_between(a, b):
    p, q = math.radians(a["latitude"]), math.radians(b["latitude"])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b["longitude"] - a["longitude"]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def test_encounters_equal_all_pairs(spark):
    rng = random.Random(5)
    places = [(179.99, 10.0), (0.0, 89.97), (12.0, -89.99), (8.5, 47.4)]  # the date line, both poles, plain land
    reports = []
    for i in range(500):
        lon, lat = rng.choice(places)
        lon = (lon + rng.uniform(-0.1, 0.1) * (1 if abs(lat) < 80 else 1800) + 180) % 360 - 180
        reports.append(report(f"a{rng.randrange(40):02d}", T0 + rng.randrange(120), lon,
                              max(-90.0, min(90.0, lat + rng.uniform(-0.1, 0.1))), rng.uniform(8000, 9500)))
    want = {}
    for a in reports:
        for b in reports:
            wait = b["time_position"] - a["time_position"]
            if a["icao24"] != b["icao24"] and 0 <= wait <= 10 and abs(a["baro_altitude"] - b["baro_altitude"]) < 300:
                km = km_between(a, b)
                if km < 9.26:
                    key = (*sorted([a["icao24"], b["icao24"]]), a["time_position"] // 3600)
                    first, closest = want.get(key, (math.inf, math.inf))
                    want[key] = min(first, a["time_position"]), min(closest, km)
    found = close_encounters(facts(spark, reports + reports[:50])).collect()
    got = {(r.icao24_a, r.icao24_b, r.hour.timestamp() // 3600): (r.first_at.timestamp(), r.closest_km) for r in found}
    assert len(found) == len(got) and got.keys() == want.keys() and len(want) > 50
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-6 for k in want)


def test_encounter_limits(spark):
    base = report("a", T0, 8.0, 47.0)
    apart = [report("late", T0 + 11, 8.0, 47.0), report("high", T0, 8.0, 47.0, 9300.0), report("far", T0, 8.0, 47.0833),
             report("ground", T0, 8.0, 47.0, on_ground=True), report("unknown", T0, 8.0, 47.0, None)]
    assert [r.icao24_b for r in close_encounters(facts(spark, [base, *apart])).collect() if r.icao24_a == "a"] == []
    found = close_encounters(facts(spark, [base, report("b", T0 + 10, 8.0, 47.0)])).collect()
    assert [(r.icao24_a, r.icao24_b, r.hour.minute, r.first_at.timestamp()) for r in found] == [("a", "b", 0, T0)]


def test_reconcile_counts_positions(spark):
    same, other = report("a", T0, 1.0, 2.0, callsign=None), report("a", T0, 1.0, 2.0, callsign="")
    staged = [same, other, report("b", T0, 1.0, 2.0), report("c", T0, 1.0, 2.0), report("d", None, 1.0, 2.0)]
    stored = [same, report("b", T0, 1.0, 2.5), report("b", T0, 1.0, 2.5), report("e", T0 + 3600, 1.0, 2.0)]
    clean = spark.createDataFrame(rows_of(CLEAN_STAGING_SCHEMA, [{"on_ground": False, **r} for r in staged]), CLEAN_STAGING_SCHEMA)
    got = {r.hour.timestamp(): tuple(r)[1:] for r in reconcile_detail(clean, facts(spark, stored)).collect()}
    hour = T0 - T0 % 3600
    assert got == {hour: (3, 2, 1, 0, 1), hour + 3600: (0, 1, 0, 1, 0)}


def test_repair_merges_only_adjoining_equal_versions(spark):
    day = lambda d: dt.datetime(2025, 6, d, tzinfo=dt.timezone.utc)
    made = [("x", None, "A", "", 1, 2, False), ("x", None, "A", "", 2, 3, False), ("x", "", "A", "", 3, 4, False),
            ("x", "", "A", "", 5, 6, False), ("x", "", "A", "", 6, 7, False), ("x", "", "A", "", 7, 8, True),
            ("y", "", "A", "", 8, 9, True)]
    history = spark.createDataFrame([(*r[:4], day(r[4]), day(r[5]), r[6]) for r in made], HISTORY_SCHEMA)
    repaired = merge_repeated_versions(history)
    got = sorted((r.icao24, r.valid_from.day, r.valid_to.day, r.callsign, r.is_current, r.versions) for r in repaired.collect())
    assert got == [("x", 1, 3, None, False, 2), ("x", 3, 4, "", False, 1), ("x", 5, 8, "", True, 3), ("y", 8, 9, "", True, 1)]
    assert {r.versions for r in merge_repeated_versions(repaired.drop("versions")).collect()} == {1}
