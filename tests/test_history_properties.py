"""Properties of the history merge over random run sequences (built with hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerolake.operators import history
from aerolake.schemas import HISTORY_SCHEMA

UTC = dt.timezone.utc
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)

callsigns = st.sampled_from([None, "", "ABC1", "XYZ2", "abc1"])
run = st.dictionaries(st.sampled_from(["a", "b", "c"]), callsigns, max_size=3)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(runs=st.lists(run, min_size=1, max_size=4))
def test_merge_invariants(spark, runs):
    hist = spark.createDataFrame([], HISTORY_SCHEMA)
    for i, attrs in enumerate(runs):
        at = dt.datetime(2025, 6, 14, 10, i, tzinfo=UTC)
        latest = spark.createDataFrame(
            [(k, v, "C", "") for k, v in sorted(attrs.items())],
            "icao24 string, callsign string, origin_country string, airline_code string")
        hist = spark.createDataFrame(history.merge_aircraft_dim(hist, latest, at).collect(), HISTORY_SCHEMA)
        replay = history.merge_aircraft_dim(hist, latest, at).collect()
        assert sorted(map(tuple, replay), key=str) == sorted(map(tuple, hist.collect()), key=str)
    rows = hist.collect()
    by_aircraft = {}
    for r in rows:
        by_aircraft.setdefault(r.icao24, []).append(r)
    for versions in by_aircraft.values():
        versions.sort(key=lambda r: r.valid_from)
        assert sum(r.is_current for r in versions) == 1
        assert versions[-1].is_current and versions[-1].valid_to == OPEN_END
        for older, newer in zip(versions, versions[1:]):
            assert older.valid_to == newer.valid_from
            assert (older.callsign, older.origin_country) != (newer.callsign, newer.origin_country)
