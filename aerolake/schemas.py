"""Fixed schemas of every layer, and the keys of the marts.

Nothing is inferred: staging, messages and payload values are read against
these types, and stored tables are written with them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, I, TS = (T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(),
                     T.IntegerType(), T.TimestampType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The seventeen positional values of a feed state array, in feed order
# (longitude comes before latitude).
STATE_VECTOR_FIELDS = [
    ("icao24", S), ("callsign", S), ("origin_country", S), ("time_position", L),
    ("last_contact", L), ("longitude", D), ("latitude", D), ("baro_altitude", D),
    ("on_ground", B), ("velocity", D), ("true_track", D), ("vertical_rate", D),
    ("sensors", T.ArrayType(I)), ("geo_altitude", D), ("squawk", S), ("spi", B),
    ("position_source", I),
]

# A staged report: the state fields without sensors, plus ingestion time.
STATE_FIELDS = [f for f in STATE_VECTOR_FIELDS if f[0] != "sensors"]
STATE_COLUMNS = [name for name, _ in STATE_FIELDS]

# Staging as stored: event time is a double (NaN when missing), ingestion
# time is ISO-8601 text, and the flush folder supplies year/month/day/hour.
RAW_STAGING_SCHEMA = _struct(
    ("icao24", S), ("callsign", S), ("origin_country", S), ("time_position", D),
    ("last_contact", L), ("longitude", D), ("latitude", D), ("baro_altitude", D),
    ("on_ground", B), ("velocity", D), ("true_track", D), ("vertical_rate", D),
    ("geo_altitude", D), ("squawk", S), ("spi", B), ("position_source", I),
    ("ingestion_ts", S), ("year", I), ("month", I), ("day", I), ("hour", I),
)
DOUBLE_STATE_COLUMNS = ["longitude", "latitude", "baro_altitude", "velocity", "true_track",
                        "vertical_rate", "geo_altitude"]

# Staging after cleaning: typed times and the event timestamp ts.
CLEAN_STAGING_SCHEMA = _struct(*STATE_FIELDS, ("ingestion_ts", TS), ("ts", TS))
CLEAN_STAGING_COLUMNS = CLEAN_STAGING_SCHEMA.fieldNames()

HISTORY_SCHEMA = _struct(
    ("icao24", S), ("callsign", S), ("origin_country", S), ("airline_code", S),
    ("valid_from", TS), ("valid_to", TS), ("is_current", B),
)
HISTORY_COLUMNS = HISTORY_SCHEMA.fieldNames()

FACT_SCHEMA = _struct(
    ("icao24", S), ("callsign", S), ("time_position", L), ("longitude", D), ("latitude", D),
    ("baro_altitude", D), ("velocity", D), ("true_track", D), ("vertical_rate", D),
    ("on_ground", B), ("airline_code", S), ("region", S), ("ingestion_ts", TS),
)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()

AIRPORT_SCHEMA = _struct(("iata", S), ("icao", S), ("name", S), ("latitude", D),
                         ("longitude", D), ("country", S))
AIRLINE_SCHEMA = _struct(("icao_code", S), ("airline_name", S))

PAYLOAD_SCHEMA = _struct(("poll_id", L), ("polled_at", TS), ("payload", S))
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_key", T.BinaryType()), T.StructField("msg_value", T.BinaryType()),
    T.StructField("topic", S), T.StructField("topic_partition", I),
    T.StructField("msg_offset", L), T.StructField("published_at", TS),
])

# Mart columns and keys.  Every mart ends with updated_at.
MART_COLUMNS = {
    "mart_flights_current": ["icao24", "callsign", "airline_code", "longitude", "latitude",
                             "baro_altitude", "velocity", "true_track", "origin_country",
                             "region", "last_seen", "updated_at"],
    "mart_airport_traffic_hourly": ["airport_iata", "airport_name", "hour", "unique_aircraft",
                                    "updated_at"],
    "mart_airline_stats_daily": ["airline_code", "date", "flight_count", "avg_altitude",
                                 "avg_speed", "countries", "updated_at"],
    "mart_region_traffic_current": ["region", "aircraft_count", "snapshot_time", "updated_at"],
    "mart_flight_anomalies": ["icao24", "callsign", "anomaly_type", "detected_at", "latitude",
                              "longitude", "details", "updated_at"],
}
MART_KEYS = {
    "mart_flights_current": ["icao24"],
    "mart_airport_traffic_hourly": ["airport_iata", "hour"],
    "mart_airline_stats_daily": ["airline_code", "date"],
    "mart_region_traffic_current": ["region"],
    "mart_flight_anomalies": ["anomaly_type", "detected_at", "icao24"],
}
# Column whose month partitions a mart on disk; the current marts are small.
MART_MONTH_COLUMN = {
    "mart_airport_traffic_hourly": "hour",
    "mart_airline_stats_daily": "date",
    "mart_flight_anomalies": "detected_at",
}
