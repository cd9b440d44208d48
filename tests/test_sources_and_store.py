"""Payload and message decoding, the keyed mart store, ad-hoc SQL and refresh reruns."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from aerolake.plans import detail, marts, serving
from aerolake.sources import  tables
from aerolake.sources.store import FactTable, HistoryTable, MartStore
from tests.conftest import data_dir

UTC = dt.timezone.utc
POLLED = dt.datetime(2025, 6, 14, 11, 0, 5, tzinfo=UTC)

# Payloads invented for the test: a full and a short state, a non-array element,
# and broken or empty documents.
FULL = ["00a001", "aaa101  ", "NATION_0", 1706702340, 1706702341, 8.25, 50.0, 900.0, None, 120.5, 90.0,
        -2.5, [1, 2], 925.0, "0421", False, 0, "extra"]
PAYLOADS = [
    (1, POLLED, json.dumps({"time": 1, "states": [FULL, ["00a002", None, "NATION_1"], "junk", [None, "x"]]})),
    (2, POLLED, '{"states": null}'),
    (3, POLLED, '{"time": 5}'),
    (4, POLLED, '{"states": []}'),
    (5, POLLED, '{"states": [["a", 1'),
    (6, POLLED, '[["a"]]'),
]


def _msg(offset, value):
    raw = value if isinstance(value, bytes) else value.encode("utf-8")
    return (b"k", bytearray(raw), "positions", 0, offset, POLLED)


def test_mart_store_upsert_keeps_older_keys(spark, scratch):
    store = MartStore(spark, scratch)
    cols = "region string, aircraft_count bigint, snapshot_time timestamp, updated_at timestamp"
    t1, t2 = dt.datetime(2025, 6, 14, 11, tzinfo=UTC), dt.datetime(2025, 6, 14, 12, tzinfo=UTC)
    run = store.next_run()
    store.upsert("mart_region_traffic_current",
                 spark.createDataFrame([("Europe", 5, t1, t1), ("Asia", 3, t1, t1)], cols), run)
    store.commit_run(run, t1)
    run = store.next_run()
    store.upsert("mart_region_traffic_current", spark.createDataFrame([("Europe", 4, t2, t2)], cols), run)
    store.commit_run(run, t2)
    assert not store.upsert("mart_region_traffic_current", spark.createDataFrame([], cols), run + 1)
    mart = store.read("mart_region_traffic_current")
    assert {(r.region, r.aircraft_count) for r in mart.collect()} == {("Europe", 4), ("Asia", 3)}
    assert serving.total_aircraft(mart).first().total == 7
    assert serving.total_aircraft(mart.limit(0)).first().total == 0


def test_query_marts_is_read_only(spark):
    mart = spark.createDataFrame([("Europe", 4)], "region string, aircraft_count bigint")
    out = serving.query_marts(spark, {"mart_region_traffic_current": mart},
                              "SELECT region FROM mart_region_traffic_current")
    assert out.count() == 1
    for bad in ["DROP TABLE mart_region_traffic_current",
                "WITH x AS (SELECT 1) INSERT INTO mart_region_traffic_current SELECT * FROM x"]:
        with pytest.raises(Exception):
            serving.query_marts(spark, {"mart_region_traffic_current": mart}, bad)


def test_refresh_detail_twice_changes_nothing(spark, scratch):
    root = data_dir("sf0.001")
    as_of = dt.datetime(2025, 6, 14, 12, tzinfo=UTC)
    hist = HistoryTable(spark, f"{scratch}/h", seed=tables.history(spark, root))
    fact = FactTable(spark, f"{scratch}/f", base=tables.facts(spark, root))
    first = {r.table_name: r.row_count for r in
             detail.refresh_detail(spark, tables.staged(spark, root), hist, fact, as_of).collect()}
    snapshot = sorted(map(tuple, hist.read().collect()), key=str)
    second = {r.table_name: r.row_count for r in
              detail.refresh_detail(spark, tables.staged(spark, root), hist, fact, as_of).collect()}
    assert first == second
    assert sorted(map(tuple, hist.read().collect()), key=str) == snapshot
    current = hist.read().where("is_current").groupBy("icao24").count().where("count > 1")
    assert current.count() == 0
    keyed = fact.read().where("time_position is not null").groupBy("icao24", "time_position").count()
    assert keyed.where("count > 1").count() == 0


def test_refresh_marts_stores_one_row_per_key(spark, scratch):
    root = data_dir("sf0.001")
    as_of = dt.datetime(2025, 6, 14, 12, tzinfo=UTC)
    store = MartStore(spark, scratch)
    out = {r.mart_name: r for r in marts.refresh_marts(
        spark, tables.facts(spark, root), tables.history(spark, root), tables.airports(spark, root),
        store, as_of).collect()}
    assert len(out) == 5
    flights = store.read("mart_flights_current").count()
    assert out["mart_flights_current"].stored_count == flights
    regions = store.read("mart_region_traffic_current").agg(F.sum("aircraft_count")).first()[0]
    assert regions == flights
