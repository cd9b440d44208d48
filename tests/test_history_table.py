"""The stored aircraft history: merges rewrite the buckets of changed aircraft only."""

import datetime as dt

from aerolake.operators.history import merge_aircraft_dim
from aerolake.sources import tables
from aerolake.sources.store import HistoryTable
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, spark_rows

AS_OF = dt.datetime(2025, 6, 14, 12, tzinfo=dt.timezone.utc)
LATEST = "icao24 string, callsign string, origin_country string, airline_code string"


def test_one_changed_aircraft_writes_one_bucket(spark, scratch):
    seed = tables.history(spark, data_dir("sf0.001"))
    table = HistoryTable(spark, scratch, seed=seed)
    current = seed.where("is_current").select("icao24", "callsign", "origin_country", "airline_code")
    assert table.merge(current, AS_OF) == 0
    assert_same_rows(table.read(), spark_rows(seed.select(*table.read().columns)))
    before, one = set(table.log.parts()), current.orderBy("icao24").first()
    changes = spark.createDataFrame([(one.icao24, "NEW1", one.origin_country, "NEW")], LATEST)
    latest = current.where(current.icao24 != one.icao24).unionByName(changes)
    later = AS_OF + dt.timedelta(minutes=5)
    assert table.merge(latest, later) == 1
    assert len(before - set(table.log.parts())) == len(set(table.log.parts()) - before) == 1
    assert_same_rows(table.read(), spark_rows(merge_aircraft_dim(seed, latest, later)))
    version = table.log.latest()[0]
    assert table.merge(latest, later + dt.timedelta(minutes=5)) == 0 and table.log.latest()[0] == version


def test_a_history_that_starts_empty(spark, scratch):
    table = HistoryTable(spark, scratch)
    assert table.read().count() == 0 and table.merge(spark.createDataFrame([], LATEST), AS_OF) == 0
    assert table.merge(spark.createDataFrame([("a", None, "N", ""), ("b", "BBB1", None, "BBB")], LATEST), AS_OF) == 2
    assert {(r.icao24, r.callsign, r.is_current) for r in table.read().collect()} == {("a", None, True), ("b", "BBB1", True)}
