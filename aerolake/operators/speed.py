"""Unusual speeds: the 95th-percentile bar and the rows above it."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_SPEEDS = 11


def speed_threshold(recent: DataFrame, q: float = 0.95, min_rows: int = MIN_SPEEDS) -> DataFrame:
    """One row: ``n_speeds`` and the exact, linearly interpolated ``q`` percentile of velocity.

    ``threshold`` is null unless there are at least ``min_rows`` speeds.  The
    exact percentile keeps a value histogram per partition and merges them on
    one reducer, which is fine for the 15-minute window it is meant for; use
    :func:`exact_percentiles` or :func:`approx_speed_threshold` for wide windows.
    """
    n = F.count("velocity")
    return recent.agg(n.alias("n_speeds"),
                      F.when(n >= F.lit(min_rows), F.percentile("velocity", q)).alias("threshold"))


def approx_speed_threshold(states: DataFrame, q: float = 0.95, accuracy: int = 10_000,
                           min_rows: int = MIN_SPEEDS) -> DataFrame:
    """As :func:`speed_threshold` with a bounded-memory quantile sketch.

    The rank error is at most ``n_speeds / accuracy``; ``n_speeds`` stays exact.
    """
    n = F.count("velocity")
    return states.agg(n.alias("n_speeds"),
                      F.when(n >= F.lit(min_rows),
                             F.percentile_approx("velocity", q, accuracy)).alias("threshold"))


def exact_percentiles(rows: DataFrame, group: str, value: str, shares: list[float],
                      min_rows: int = MIN_SPEEDS, bins: int = 256) -> DataFrame:
    """``group, n`` and ``percentiles``, exact and linearly interpolated, for any number of rows.

    No task gathers the values of a group.  Each pass counts them in ``bins`` equal parts of the range that still
    holds a wanted rank, and the part that has it is the next range, until that is a single value.  A pass
    sends the driver at most ``bins`` rows per group and rank.  Null and NaN values are left out; groups with fewer
    than ``min_rows`` values have no percentiles (null).
    """
    spark = rows.sparkSession
    values = rows.select(F.col(group).alias("group"), F.col(value).cast("double").alias("value")).where("value is not null and not isnan(value)")
    groups = values.groupBy("group").agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect()
    ranks = {(r["group"], k): (r.low, r.high, 0) for r in groups if r.n >= min_rows
             for share in shares for k in (math.floor(share * (r.n - 1)), math.ceil(share * (r.n - 1)))}
    while any(low < high for low, high, _ in ranks.values()):
        ranges = sorted({(g, low, high) for (g, _), (low, high, _) in ranks.items() if low < high}, key=str)
        listed = spark.createDataFrame([(i, *r) for i, r in enumerate(ranges)],
                                       T.StructType([T.StructField("range", T.IntegerType()), T.StructField("of", values.schema["group"].dataType),
                                                     T.StructField("low", T.DoubleType()), T.StructField("high", T.DoubleType())]))
        within = F.col("group").eqNullSafe(F.col("of")) & F.col("value").between(F.col("low"), F.col("high"))
        # Divided first, so that even the widest range of numbers does not overflow.
        place = (F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
        part = F.least(F.floor(place * bins), F.lit(bins - 1))
        counted: dict[int, list] = {}
        for r in (values.join(F.broadcast(listed), within).groupBy("range", part.alias("part"))
                  .agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).orderBy("range", "part").collect()):
            counted.setdefault(r.range, []).append(r)
        for (g, k), (low, high, below) in ranks.items():
            if low < high:
                for r in counted[ranges.index((g, low, high))]:
                    if k < below + r.n:
                        ranks[g, k] = (r.low, r.high, below)
                        break
                    below += r.n

    def percentile(g, n: int, share: float) -> float:
        at = share * (n - 1)
        low, high = ranks[g, math.floor(at)][0], ranks[g, math.ceil(at)][0]
        return low if low == high else (math.ceil(at) - at) * low + (at - math.floor(at)) * high

    found = [(r["group"], r.n, [percentile(r["group"], r.n, share) for share in shares] if r.n >= min_rows else None) for r in groups]
    return spark.createDataFrame(found, T.StructType([T.StructField(group, values.schema["group"].dataType), T.StructField("n", T.LongType()),
                                                      T.StructField("percentiles", T.ArrayType(T.DoubleType()))]))


def speed_profile(fact: DataFrame) -> DataFrame:
    """Median and 95th percentile of speed per 1,000 metres of altitude, and over all rows (``altitude_from`` null)."""
    band = (1000 * F.floor(F.col("baro_altitude") / 1000)).cast("int")
    speeds = fact.where(F.col("velocity").isNotNull()).select("velocity", band.alias("altitude_from"))
    # Rows without an altitude count in the total only.
    both = speeds.where("altitude_from is not null").unionByName(speeds.withColumn("altitude_from", F.lit(None).cast("int")))
    found = exact_percentiles(both, "altitude_from", "velocity", [0.5, 0.95])
    return found.select("altitude_from", F.col("n").alias("n_speeds"), F.get("percentiles", F.lit(0)).alias("median_speed"),
                        F.get("percentiles", F.lit(1)).alias("p95_speed"))


def threshold_value(threshold: DataFrame) -> Column:
    """The threshold as a scalar subquery column, evaluated once and broadcast by Spark."""
    return threshold.select("threshold").scalar()


def above_speed_threshold(recent: DataFrame, threshold: DataFrame) -> DataFrame:
    """Rows whose velocity is strictly above the threshold, with it as ``p95``.

    No rows when the threshold is null.
    """
    p95 = threshold_value(threshold)
    return recent.withColumn("p95", p95).where(F.col("velocity") > F.col("p95"))


def outlier_order() -> list[Column]:
    """Newest ingestion first, then aircraft, then event time (nulls last)."""
    return [F.col("ingestion_ts").desc(), F.col("icao24").asc(), F.col("time_position").asc_nulls_last()]


def cap_speed_outliers(outliers: DataFrame, k: int = 50) -> DataFrame:
    """The first ``k`` outliers, newest ingestion first (not the ``k`` fastest), with ``rank``.

    A sort with a limit is planned as a top-k: each partition keeps its own
    ``k`` best rows and only those meet in one task.
    """
    top = outliers.orderBy(*outlier_order()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*outlier_order())).cast("int"))


# Reference SQL (DuckDB).
SPEED_THRESHOLD_SQL = """
SELECT count(velocity) AS n_speeds,
       CASE WHEN count(velocity) > 10 THEN quantile_cont(velocity, 0.95) END AS threshold
FROM position_facts WHERE ingestion_ts >= {as_of} - INTERVAL 15 MINUTE
"""

ABOVE_SPEED_THRESHOLD_SQL = """
WITH recent AS (SELECT * FROM position_facts WHERE ingestion_ts >= {as_of} - INTERVAL 15 MINUTE),
     t AS (SELECT CASE WHEN count(velocity) > 10 THEN quantile_cont(velocity, 0.95) END AS p95 FROM recent)
SELECT icao24, callsign, time_position, longitude, latitude, velocity, ingestion_ts, t.p95
FROM recent, t WHERE velocity > t.p95
"""

CAP_SPEED_OUTLIERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingestion_ts DESC, icao24, time_position NULLS LAST) AS INTEGER) AS rank, *
FROM (""" + ABOVE_SPEED_THRESHOLD_SQL + """)
ORDER BY ingestion_ts DESC, icao24, time_position NULLS LAST LIMIT 50
"""

SPEED_PROFILE_SQL = """
WITH speeds AS (SELECT velocity, CAST(1000 * floor(baro_altitude / 1000) AS INTEGER) AS altitude_from
                FROM position_facts WHERE velocity IS NOT NULL)
SELECT altitude_from, count(*) AS n_speeds,
       CASE WHEN count(*) > 10 THEN quantile_cont(velocity, 0.5) END AS median_speed,
       CASE WHEN count(*) > 10 THEN quantile_cont(velocity, 0.95) END AS p95_speed
FROM (SELECT * FROM speeds WHERE altitude_from IS NOT NULL UNION ALL SELECT velocity, NULL FROM speeds)
GROUP BY altitude_from
"""
