"""Undo versions of the aircraft history that were opened although nothing had changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_repeated_versions(history: DataFrame) -> DataFrame:
    """The history with every chain of equal, adjoining versions as one row, and how many ``versions`` it merges.

    A version continues the one before it if it starts where that one ends, with the same callsign, country
    and airline code (null equals null, and differs from "").  So an aircraft has the same attributes at any
    instant as before, and repairing a repaired history merges nothing.
    """
    order = Window.partitionBy("icao24").orderBy("valid_from", "valid_to")
    same = [F.lag(c).over(order).eqNullSafe(F.col(c)) for c in ("callsign", "origin_country", "airline_code")]
    continues = F.coalesce((F.lag("valid_to").over(order) == F.col("valid_from")) & same[0] & same[1] & same[2], F.lit(False))
    chains = (history.withColumn("continues", continues)
              .withColumn("chain", F.count_if(~F.col("continues")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    last = F.max(F.struct("valid_from", "valid_to", "is_current"))
    # The attributes are equal all along a chain, so they are part of its key.
    return (chains.groupBy("icao24", "chain", "callsign", "origin_country", "airline_code")
            .agg(F.min("valid_from").alias("valid_from"), last.alias("last"), F.count("*").alias("versions"))
            .select("icao24", "callsign", "origin_country", "airline_code", "valid_from", "last.valid_to",
                    "last.is_current", "versions"))


# Reference SQL (DuckDB): each version is followed along its chain.
REPAIR_HISTORY_SQL = """
WITH RECURSIVE ordered AS (
  SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY valid_from, valid_to) AS n FROM aircraft_versions),
links AS (
  SELECT b.*, a.icao24 IS NOT NULL AS continues
  FROM ordered b LEFT JOIN ordered a
    ON a.icao24 = b.icao24 AND a.n = b.n - 1 AND a.valid_to = b.valid_from
   AND a.callsign IS NOT DISTINCT FROM b.callsign AND a.origin_country IS NOT DISTINCT FROM b.origin_country
   AND a.airline_code IS NOT DISTINCT FROM b.airline_code),
chains AS (
  SELECT *, valid_from AS started, 1 AS versions FROM links WHERE NOT continues
  UNION ALL
  SELECT l.*, c.started, c.versions + 1 FROM links l JOIN chains c ON l.icao24 = c.icao24 AND l.n = c.n + 1 AND l.continues)
SELECT icao24, callsign, origin_country, airline_code, started AS valid_from, valid_to, is_current,
       CAST(versions AS BIGINT) AS versions
FROM chains QUALIFY row_number() OVER (PARTITION BY icao24, started, callsign, n - versions ORDER BY versions DESC) = 1
"""
