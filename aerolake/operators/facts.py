"""The position fact: enrichment and the insert-if-absent load.

The fact is keyed by ``(icao24, time_position)``.  A stored row is never
updated.  Rows without an event time cannot be matched on it, so for those the
ingestion time joins the key: a replay adds nothing, while newer reports still
arrive.  The fact is stored partitioned by event date, and the membership test
names the dates that the incoming rows carry, so a
refresh reads a few date partitions of the fact rather than all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import region_of
from aerolake.functions.text import airline_code
from aerolake.functions.timefn import utc_date
from aerolake.schemas import FACT_COLUMNS

EVENT_DATE = "event_date"


def with_region(df: DataFrame) -> DataFrame:
    return df.withColumn("region", region_of(F.col("latitude"), F.col("longitude")))


def enrich(observations: DataFrame) -> DataFrame:
    """Add the airline code (from the callsign) and the region (from the position)."""
    return with_region(observations.withColumn("airline_code", airline_code(F.col("callsign"))))


def project_fact(enriched: DataFrame) -> DataFrame:
    """Keep the fact columns; origin country lives only in the history."""
    return enriched.select(*FACT_COLUMNS)


def event_date(df: DataFrame) -> DataFrame:
    """Add the UTC date of the event time, the fact's partition column (null stays null)."""
    if EVENT_DATE in df.columns:
        return df
    return df.withColumn(EVENT_DATE, utc_date(F.timestamp_seconds("time_position")))


def _match_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_null_tp_ingested",
                         F.when(F.col("time_position").isNull(), F.col("ingestion_ts")))


def event_dates(clean_staging: DataFrame) -> list:
    """The UTC event dates that staged rows carry: a short list, null left out."""
    dates = event_date(clean_staging.select("time_position")).select(EVENT_DATE).distinct()
    return sorted(r[0] for r in dates.collect() if r[0] is not None)


def unseen_facts(incoming: DataFrame, fact: DataFrame, dates: list | None = None) -> DataFrame:
    """Incoming fact rows whose key is not stored yet.

    ``dates`` (see :func:`event_dates`) names the event dates that ``incoming`` can hold.  On a fact
    partitioned by event date, only those folders are then read, and the rows without a date.
    """
    if dates is not None and EVENT_DATE in fact.columns:
        fact = fact.where(F.col(EVENT_DATE).isin(dates) | F.col(EVENT_DATE).isNull())
    incoming = _match_key(event_date(project_fact(incoming)))
    stored = _match_key(fact).select(
        "icao24", "time_position", "_null_tp_ingested")
    i, s = incoming.alias("i"), stored.alias("s")
    cond = ((F.col("i.icao24") == F.col("s.icao24"))
            & F.col("i.time_position").eqNullSafe(F.col("s.time_position"))
            & F.col("i._null_tp_ingested").eqNullSafe(F.col("s._null_tp_ingested")))
    return i.join(s, cond, "left_anti").select(*[F.col(f"i.{c}") for c in FACT_COLUMNS])
