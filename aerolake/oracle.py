"""Reference SQL (DuckDB dialect) stating what queries return, gathered by name.

The statements live beside the code they describe; each reads the input
tables as views named after them.  ``{as_of}`` placeholders are filled with
the run clock as a TIMESTAMPTZ literal.
"""

from __future__ import annotations

from aerolake.functions.timefn import as_utc
from aerolake.operators import dedupe, delivery, encounters, flights, history, reconcile, repair, slices, spatial, speed
from aerolake.plans import marts, serving
from aerolake.sources import compaction, store
from aerolake.streaming import emergencies


def statements() -> dict[str, str]:
    """Query name to SQL template."""
    out = {
        "recent_states": slices.RECENT_STATES_SQL,
        "states_today": slices.STATES_TODAY_SQL,
        "located_by_hour": slices.LOCATED_BY_HOUR_SQL,
        "low_flying_states": slices.LOW_FLYING_STATES_SQL,
        "dedupe_observations": dedupe.DEDUPE_OBSERVATIONS_SQL,
        "latest_positions": dedupe.LATEST_POSITIONS_SQL,
        "near_airports": spatial.NEAR_AIRPORTS_SQL,
        "far_from_airports": spatial.FAR_FROM_AIRPORTS_SQL,
        "speed_threshold": speed.SPEED_THRESHOLD_SQL,
        "speed_profile": speed.SPEED_PROFILE_SQL,
        "audit_mart_runs": store.RUN_EFFECTS_SQL,
        "above_speed_threshold": speed.ABOVE_SPEED_THRESHOLD_SQL,
        "mart_flights_current": marts.MART_FLIGHTS_CURRENT_SQL,
        "mart_airport_traffic_hourly": marts.MART_AIRPORT_TRAFFIC_HOURLY_SQL,
        "airline_aggregates": marts.AIRLINE_AGGREGATES_SQL,
        "mart_airline_stats_daily": marts.MART_AIRLINE_STATS_DAILY_SQL,
        "mart_region_traffic_current": marts.MART_REGION_TRAFFIC_CURRENT_SQL,
        "latest_attributes": dedupe.LATEST_ATTRIBUTES_SQL,
        "new_aircraft": history.new_aircraft_sql(),
        "changed_aircraft": history.changed_aircraft_sql(),
        "cap_speed_outliers": speed.CAP_SPEED_OUTLIERS_SQL,
        "with_origin_country": marts.WITH_ORIGIN_COUNTRY_SQL,
        "audit_topic_delivery": delivery.AUDIT_TOPIC_DELIVERY_SQL,
        "flight_legs": flights.FLIGHT_LEGS_SQL,
        "compact_staging": compaction.COMPACT_STAGING_SQL,
        "stream_emergencies": emergencies.STREAM_EMERGENCIES_SQL,
        "close_encounters": encounters.CLOSE_ENCOUNTERS_SQL,
        "reconcile_detail": reconcile.RECONCILE_DETAIL_SQL,
        "repair_aircraft_history": repair.REPAIR_HISTORY_SQL,
        "country_traffic_daily": history.COUNTRY_TRAFFIC_DAILY_SQL,
        "airport_traffic_true_circle": marts.AIRPORT_TRAFFIC_TRUE_CIRCLE_SQL,
    }
    out.update(serving.serving_sql())
    return out


def render(template: str, as_of) -> str:
    literal = "TIMESTAMPTZ '" + as_utc(as_of).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00'"
    return template.replace("{as_of}", literal)


def oracle_sql(as_of) -> dict[str, str]:
    """Query name to runnable DuckDB SQL at run clock ``as_of``."""
    return {name: render(sql, as_of) for name, sql in statements().items()}
