"""The mart store: committed runs, compaction between them, and refreshes that read the fact once."""

import datetime as dt

from pyspark.sql import functions as F

from aerolake.plans import marts
from aerolake.schemas import FACT_COLUMNS, FACT_SCHEMA, MART_COLUMNS
from aerolake.sources import tables
from aerolake.sources.store import MartStore
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, spark_rows

AS_OF = dt.datetime(2025, 6, 14, 12, tzinfo=dt.timezone.utc)
FLIGHTS, REGIONS, TRAFFIC = "mart_flights_current", "mart_region_traffic_current", "mart_airport_traffic_hourly"


def _regions(spark, rows):
    """Regions with their counts, as the run at ``AS_OF`` plus so many minutes stores them."""
    return spark.createDataFrame([(r, n, AS_OF + dt.timedelta(minutes=m), AS_OF + dt.timedelta(minutes=m)) for r, n, m in rows],
                                 "region string, aircraft_count bigint, snapshot_time timestamp, updated_at timestamp")


def _counts(frame):
    return {r.region: r.aircraft_count for r in frame.collect()}


def test_readers_see_committed_runs_only(spark, scratch):
    store = MartStore(spark, scratch)
    assert store.read(REGIONS).count() == 0 and store.state() is None
    store.upsert(REGIONS, _regions(spark, [("Europe", 5, 0), ("Asia", 3, 0)]), 0)
    assert store.read(REGIONS).count() == 0
    store.commit_run(0, AS_OF)
    MartStore(spark, scratch).upsert(REGIONS, _regions(spark, [("Europe", 99, 5)]), 1)  # a run that then failed
    assert _counts(store.read(REGIONS)) == {"Europe": 5, "Asia": 3}
    store.upsert(REGIONS, _regions(spark, [("Europe", 6, 5)]), store.next_run())
    store.commit_run(store.next_run(), AS_OF)
    assert _counts(store.read(REGIONS)) == {"Europe": 6, "Asia": 3}
    assert _counts(store.read(REGIONS, version=0)) == {"Europe": 5, "Asia": 3}
    assert _counts(store.last_run(REGIONS)) == {"Europe": 6}


def test_runs_after_a_compaction_are_merged_by_the_next(spark, scratch):
    store = MartStore(spark, scratch)
    for run, (count, minutes) in enumerate([(1, 0), (2, 5), (3, 3), (4, 10), (5, 15)]):
        store.upsert(REGIONS, _regions(spark, [("Europe", count, minutes), (f"R{run}", run, minutes)]), run)
        store.commit_run(run, AS_OF)
        if run in (1, 3):
            seen = _counts(store.read(REGIONS))
            assert store.compact(REGIONS, AS_OF) and _counts(store.read(REGIONS)) == seen
            assert store.versions(REGIONS).count() == len(seen)
    assert _counts(store.read(REGIONS)) == {"Europe": 5, "R0": 0, "R1": 1, "R2": 2, "R3": 3, "R4": 4}
    assert store.versions(REGIONS).agg(F.sum("versions")).first()[0] == 10
    assert not store.compact(REGIONS, AS_OF, parts=3) and not store.compact(FLIGHTS, AS_OF)


def test_compaction_keeps_the_newest_version(spark, scratch):
    at = lambda m: AS_OF + dt.timedelta(minutes=m)
    made = spark.createDataFrame([("a", at(1), 1, None), ("a", at(2), 1, "x"), ("a", at(2), 2, None), ("a", at(2), 2, None), ("b", at(1), 9, "y")],
                                 "icao24 string, updated_at timestamp, run_id long, callsign string")
    made.write.parquet(f"{scratch}/made")
    store = MartStore(spark, f"{scratch}/store")
    store.adopt(FLIGHTS, f"{scratch}/made", AS_OF)
    assert store.next_run() == 10
    for _ in range(2):
        store.compact(FLIGHTS, AS_OF)
        got = store.versions(FLIGHTS).select("icao24", F.col("updated_at").alias("u"), "run_id", "callsign", "versions")
        assert sorted((r.icao24, r.run_id, r.callsign, r.versions) for r in got.collect()) == [("a", 2, None, 4), ("b", 9, "y", 1)]


def _lake(spark):
    root = data_dir("sf0.001")
    return tables.facts(spark, root), tables.history(spark, root), tables.airports(spark, root)


def test_refresh_stores_the_marts_as_defined(spark, scratch):
    fact, history, airports = _lake(spark)
    store = MartStore(spark, scratch)
    marts.refresh_marts(spark, fact, history, airports, store, AS_OF)
    for name, plan in marts.build_marts(fact, history, airports, AS_OF).items():
        want = marts.stored_anomalies(plan) if name == "mart_flight_anomalies" else plan
        assert_same_rows(store.read(name), spark_rows(want.select(*MART_COLUMNS[name])))


def test_one_scan_of_the_fact_feeds_all_marts(spark):
    fact, _, airports = _lake(spark)
    plan = marts.mart_slices(fact, airports, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[0].count("position_facts") == 1


def test_later_runs_write_changed_hours_only(spark, scratch):
    fact, history, airports = _lake(spark)
    near = airports.orderBy("iata").first()
    store = MartStore(spark, scratch)
    marts.refresh_marts(spark, fact, history, airports, store, AS_OF)
    before = store.read(TRAFFIC)
    kept = spark.createDataFrame(before.collect(), before.schema)
    # A report that comes three days late, and one of an aircraft that was counted already.
    known = fact.where("time_position is not null").limit(1)
    late = spark.createDataFrame([{"icao24": "late01", "time_position": int(AS_OF.timestamp()) - 3 * 86400, "latitude": near.latitude,
                                   "longitude": near.longitude, "ingestion_ts": AS_OF, "on_ground": False,
                                   "airline_code": "", "region": "Other"}], FACT_SCHEMA)
    more = fact.unionByName(late).unionByName(known)
    late_day = (AS_OF - dt.timedelta(days=3)).date()
    marts.refresh_marts(spark, more, history, airports, store, AS_OF + dt.timedelta(minutes=5), dates=[late_day])
    written = store.last_run(TRAFFIC).collect()
    hour = dt.datetime(2025, 6, 11, 12)
    assert [(r.airport_iata, r.hour) for r in written if r.airport_iata == near.iata] == [(near.iata, hour)]
    assert {r.hour for r in written} == {hour}
    keys = ["airport_iata", "hour", "unique_aircraft"]
    full = marts.mart_airport_traffic_hourly(more, airports, AS_OF)
    assert_same_rows(store.read(TRAFFIC).select(*keys), spark_rows(full.select(*keys)))
    # The late report is withdrawn: its hour is counted down, or goes.
    marts.refresh_marts(spark, fact, history, airports, store, AS_OF + dt.timedelta(minutes=10), dates=[late_day])
    assert_same_rows(store.read(TRAFFIC).select(*keys), spark_rows(kept.select(*keys)))


def test_refreshes_compact_a_mart_in_many_parts(spark, scratch):
    fact, history, airports = _lake(spark)
    store = MartStore(spark, scratch)
    for minutes in (10, 5, 0):
        marts.refresh_marts(spark, fact.select(*FACT_COLUMNS), history, airports, store, AS_OF - dt.timedelta(minutes=minutes), most_parts=2)
    assert sum(p.mart == FLIGHTS for p in store.state().parts) == 1
    assert store.read(FLIGHTS).where(F.col("updated_at") == F.lit(AS_OF)).count() == marts.mart_flights_current(fact, history, AS_OF).count()
