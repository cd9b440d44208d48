"""Refreshes that read new staging files only leave what a reread of all staging would."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake.plans import detail
from aerolake.sources import tables
from aerolake.sources.staging import scan_staging, staging_files, write_staging
from aerolake.sources.store import FactTable, HistoryTable, StagingLog
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, spark_rows

NOON = dt.datetime(2025, 6, 14, 12, tzinfo=dt.timezone.utc)


def _tables(spark, root, folder):
    return (HistoryTable(spark, f"{folder}/h", seed=tables.history(spark, root)),
            FactTable(spark, f"{folder}/f", base=tables.facts(spark, root)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_three_arrivals_equal_rereads(spark, scratch, scale):
    root, staging = data_dir(scale), f"{scratch}/staging"
    # Hashed parts put old reports, and copies of stored ones, into late files.
    staged = tables.staged(spark, root).withColumn("_part", F.pmod(F.xxhash64("icao24", "ingestion_ts"), F.lit(3)))
    log, new, whole = StagingLog(spark, f"{scratch}/log"), _tables(spark, root, f"{scratch}/new"), _tables(spark, root, f"{scratch}/whole")
    for part in range(3):
        as_of = NOON + dt.timedelta(minutes=5 * part)
        write_staging(staged.where(F.col("_part") == part).coalesce(1), staging)
        before = new[1].read().count()
        added = detail.refresh_new_staging(spark, staging, log, *new, as_of).collect()
        detail.refresh_detail(spark, scan_staging(spark, staging), *whole, as_of)
        for ours, theirs in zip(new, whole):
            assert_same_rows(ours.read(), spark_rows(theirs.read()))
        assert sum(r.rows_added for r in added if r.table_name == "position_facts") == new[1].read().count() - before
    assert log.new_files(staging_files(spark, staging)) == []
    assert detail.refresh_new_staging(spark, staging, log, *new, NOON + dt.timedelta(hours=1)).count() == 0


def test_a_run_that_failed_before_its_commit_is_repeated(spark, scratch, monkeypatch):
    root, staging = data_dir("sf0.001"), f"{scratch}/staging"
    write_staging(tables.staged(spark, root).coalesce(1), staging)
    log, new, whole = StagingLog(spark, f"{scratch}/log"), _tables(spark, root, f"{scratch}/new"), _tables(spark, root, f"{scratch}/whole")

    def lost(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(StagingLog, "commit", lost)
        with pytest.raises(RuntimeError):
            detail.refresh_new_staging(spark, staging, log, *new, NOON)
    detail.refresh_new_staging(spark, staging, log, *new, NOON)
    detail.refresh_detail(spark, scan_staging(spark, staging), *whole, NOON)
    for ours, theirs in zip(new, whole):
        assert_same_rows(ours.read(), spark_rows(theirs.read()))


def test_types_are_searched_by_halves(spark, scratch, monkeypatch):
    from aerolake.sources import staging as module
    rows = tables.staged(spark, data_dir("sf0.001")).limit(64).repartition(16)
    rows.write.parquet(f"{scratch}/s/a")
    rows.withColumn("time_position", F.lit(7).cast("bigint")).repartition(16).write.parquet(f"{scratch}/s/b")
    scans, found = [], module._found_schema
    monkeypatch.setattr(module, "_found_schema", lambda *a: scans.append(a) or found(*a))
    got = scan_staging(spark, f"{scratch}/s")
    assert got.count() == 128 and got.where("time_position = 7").count() == 64
    assert len(scans) < 12  # not one for each of the 32 files
