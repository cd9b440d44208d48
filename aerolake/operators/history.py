"""The aircraft history: a type-2 slowly changing dimension of callsign and country.

A merge at ``as_of`` opens a version for every aircraft without a current
row, closes and reopens (at the same instant) every aircraft whose latest
callsign or origin country differs from its current row, and passes every
other row through.  Comparison is null-safe: null equals null, but null and
any text differ.  Validity intervals are half-open, ``[valid_from, valid_to)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.timefn import OPEN_END, ts_lit, utc_date
from aerolake.schemas import HISTORY_COLUMNS


def current_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def new_aircraft(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Aircraft of ``latest`` without a current version (all-closed histories count as new)."""
    return latest.join(current_versions(history).select("icao24"), "icao24", "left_anti")


def _differs(old_prefix: str = "old_", new_prefix: str = "new_"):
    return ~(F.col(f"{old_prefix}callsign").eqNullSafe(F.col(f"{new_prefix}callsign"))
             & F.col(f"{old_prefix}origin_country").eqNullSafe(F.col(f"{new_prefix}origin_country")))


def changed_aircraft(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Aircraft whose latest callsign or origin country differs from the current version."""
    cur = current_versions(history).select(
        "icao24", F.col("callsign").alias("old_callsign"),
        F.col("origin_country").alias("old_origin_country"))
    new = latest.select("icao24", F.col("callsign").alias("new_callsign"),
                        F.col("origin_country").alias("new_origin_country"))
    return (cur.join(new, "icao24", "inner").where(_differs())
            .select("icao24", "old_callsign", "new_callsign", "old_origin_country",
                    "new_origin_country"))


def _merged_rows(history: DataFrame, latest: DataFrame, as_of):
    """Current versions matched with the latest attributes in one full outer join.

    Yields the rows the run keeps or writes for each current-or-seen aircraft,
    each flagged ``_written`` when the run creates or alters it.
    """
    now, end = ts_lit(as_of), ts_lit(OPEN_END)
    cur = current_versions(history).select(*[F.col(c).alias(f"old_{c}") for c in HISTORY_COLUMNS])
    new = latest.select(F.col("icao24").alias("new_icao24"),
                        *[F.col(c).alias(f"new_{c}") for c in
                          ("callsign", "origin_country", "airline_code")])
    joined = cur.join(new, F.col("old_icao24") == F.col("new_icao24"), "full_outer")
    has_old, has_new = F.col("old_icao24").isNotNull(), F.col("new_icao24").isNotNull()
    changed = has_old & has_new & _differs()
    kept_or_closed = F.struct(
        *[F.col(f"old_{c}").alias(c) for c in HISTORY_COLUMNS[:5]],
        F.when(changed, now).otherwise(F.col("old_valid_to")).alias("valid_to"),
        F.when(changed, F.lit(False)).otherwise(F.col("old_is_current")).alias("is_current"),
        changed.alias("_written"))
    opened = F.struct(
        F.col("new_icao24").alias("icao24"), F.col("new_callsign").alias("callsign"),
        F.col("new_origin_country").alias("origin_country"),
        F.col("new_airline_code").alias("airline_code"), now.alias("valid_from"),
        end.alias("valid_to"), F.lit(True).alias("is_current"), F.lit(True).alias("_written"))
    rows = F.array(F.when(has_old, kept_or_closed), F.when(has_new & (~has_old | changed), opened))
    return joined.select(F.inline(F.filter(rows, lambda r: r.isNotNull())))


def merge_aircraft_dim(history: DataFrame, latest: DataFrame, as_of) -> DataFrame:
    """The whole history after a merge at ``as_of``: one row per version.

    Closed versions pass through untouched; only current rows take part in the
    (single) full outer join on icao24.
    """
    closed = history.where(~F.col("is_current")).select(*HISTORY_COLUMNS)
    return closed.unionByName(_merged_rows(history, latest, as_of).select(*HISTORY_COLUMNS))


def close_and_reopen(history: DataFrame, latest: DataFrame, as_of) -> DataFrame:
    """Only the rows a merge writes anew: closed versions and the versions that replace or start them."""
    return _merged_rows(history, latest, as_of).where("_written").select(*HISTORY_COLUMNS)


def country_traffic_daily(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Aircraft and positions per UTC day and country, by the version valid at each event time.

    Positions without a valid version, or whose version has no country, count under "".  Positions
    are first counted per aircraft and second, and meet only the versions that touch their day, so
    neither a busy aircraft nor one with a long history gathers in one task.
    """
    t = F.col("time_position")
    seconds = (fact.where(t.isNotNull()).groupBy("icao24", "time_position").agg(F.count("*").alias("n"))
               .withColumn("day", utc_date(F.timestamp_seconds(t))))
    versions = history.select(F.col("icao24").alias("_icao24"), "valid_from", "valid_to", "origin_country")
    days = seconds.select("icao24", "day").distinct()
    start = F.timestamp_seconds(F.unix_date("day") * F.lit(86400).cast("bigint"))
    end = F.timestamp_seconds((F.unix_date("day") + 1) * F.lit(86400).cast("bigint"))
    of_day = days.join(versions, (F.col("icao24") == F.col("_icao24")) & (F.col("valid_from") < end)
                       & (F.col("valid_to") > start)).drop("_icao24")
    s, v = seconds.alias("s"), of_day.alias("v")
    at = F.timestamp_seconds("s.time_position")
    matched = s.join(v, (F.col("s.icao24") == F.col("v.icao24")) & (F.col("s.day") == F.col("v.day"))
                     & (F.col("v.valid_from") <= at) & (at < F.col("v.valid_to")), "left")
    country = F.coalesce(F.max_by("v.origin_country", "v.valid_from"), F.lit(""))
    return (matched.groupBy("s.icao24", "s.day", "s.time_position")
            .agg(country.alias("origin_country"), F.max("s.n").alias("n"))
            .groupBy("day", "origin_country", "icao24").agg(F.sum("n").alias("n"))
            .groupBy("day", "origin_country")
            .agg(F.count("*").alias("aircraft"), F.sum("n").alias("positions")))


COUNTRY_TRAFFIC_DAILY_SQL = """
SELECT CAST(to_timestamp(time_position) AS DATE) AS day, origin_country,
       count(DISTINCT icao24) AS aircraft, count(*) AS positions
FROM (SELECT f.icao24, f.time_position, coalesce((
        SELECT arg_max(struct_pack(c := v.origin_country), v.valid_from) FROM aircraft_versions v
        WHERE v.icao24 = f.icao24 AND v.valid_from <= to_timestamp(f.time_position)
          AND to_timestamp(f.time_position) < v.valid_to).c, '') AS origin_country
      FROM position_facts f WHERE f.time_position IS NOT NULL)
GROUP BY ALL
"""


# Reference SQL (DuckDB) over the latest staged attributes (see aerolake.operators.dedupe).
def _latest_sql() -> str:
    from aerolake.operators.dedupe import LATEST_ATTRIBUTES_SQL
    return LATEST_ATTRIBUTES_SQL


def new_aircraft_sql() -> str:
    return ("SELECT * FROM (" + _latest_sql() + ") l WHERE NOT EXISTS "
            "(SELECT 1 FROM aircraft_versions v WHERE v.is_current AND v.icao24 = l.icao24)")


def changed_aircraft_sql() -> str:
    return ("SELECT v.icao24, v.callsign AS old_callsign, l.callsign AS new_callsign, "
            "v.origin_country AS old_origin_country, l.origin_country AS new_origin_country "
            "FROM aircraft_versions v JOIN (" + _latest_sql() + ") l USING (icao24) "
            "WHERE v.is_current AND (v.callsign IS DISTINCT FROM l.callsign "
            "OR v.origin_country IS DISTINCT FROM l.origin_country)")
