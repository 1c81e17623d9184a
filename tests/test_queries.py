"""Every job query equals its reference SQL on the small and the odd-rows tables."""

import pytest

from civiclake.plans import (
    activities,
    checks,
    incidents,
    networks,
    overview,
    rain,
    registries,
    replay,
    reports,
    river,
    satellite,
    satellite_gauges,
    situation,
    storms,
    weather,
)
from tests.reference import mismatch

QUERIES = {
    "rain_15min": (rain.rain_15min, rain.CLEANED_RAIN_15MIN_SQL),
    "rain_5min": (rain.rain_5min, rain.CLEANED_RAIN_5MIN_SQL),
    "rain_network2": (rain.rain_network2, rain.CLEANED_RAIN_NETWORK2_SQL),
    "rain_since_cursor": (rain.rain_since_cursor, rain.RAIN_SINCE_CURSOR_SQL),
    "rain_since_cursor_componentwise": (rain.rain_since_cursor_componentwise, rain.RAIN_SINCE_CURSOR_COMPONENTWISE_SQL),
    "rain_5min_since_cursor_componentwise": (
        rain.rain_5min_since_cursor_componentwise,
        rain.RAIN_5MIN_SINCE_CURSOR_COMPONENTWISE_SQL,
    ),
    "rain_daily_replay": (replay.rain_daily_replay, rain.RAIN_DAILY_REPLAY_SQL),
    "rain_rerun_after_stop": (replay.rain_rerun_after_stop, rain.RAIN_RERUN_AFTER_STOP_SQL),
    "rain_monthly_layout": (replay.rain_monthly_layout, rain.RAIN_MONTHLY_LAYOUT_SQL),
    "rain_key_checks": (checks.rain_key_checks, checks.RAIN_KEY_CHECKS_SQL),
    "weather_street": (weather.weather_street, weather.CLEANED_WEATHER_STREET_SQL),
    "weather_synoptic": (weather.weather_synoptic, weather.CLEANED_WEATHER_SYNOPTIC_SQL),
    "weather_synoptic_backfill": (weather.weather_synoptic_backfill, weather.WEATHER_SYNOPTIC_BACKFILL_SQL),
    "weather_street_since_cursor": (weather.weather_street_since_cursor, weather.WEATHER_STREET_SINCE_CURSOR_SQL),
    "weather_synoptic_since_cursor": (weather.weather_synoptic_since_cursor, weather.WEATHER_SYNOPTIC_SINCE_CURSOR_SQL),
    "weather_duplicate_keys": (checks.weather_duplicate_keys, checks.WEATHER_DUPLICATE_KEYS_SQL),
    "weather_key_checks": (checks.weather_key_checks, checks.WEATHER_KEY_CHECKS_SQL),
    "river_level": (river.river_level, river.CLEANED_RIVER_LEVEL_SQL),
    "river_since_cursor": (river.river_since_cursor, river.RIVER_SINCE_CURSOR_SQL),
    "river_since_cursor_componentwise": (river.river_since_cursor_componentwise, river.RIVER_SINCE_CURSOR_COMPONENTWISE_SQL),
    "rain_5min_since_cursor": (rain.rain_5min_since_cursor, rain.RAIN_5MIN_SINCE_CURSOR_SQL),
    "rain_network2_since_cursor": (rain.rain_network2_since_cursor, rain.RAIN_NETWORK2_SINCE_CURSOR_SQL),
    "rain_network2_since_cursor_componentwise": (
        rain.rain_network2_since_cursor_componentwise,
        rain.RAIN_NETWORK2_SINCE_CURSOR_COMPONENTWISE_SQL,
    ),
    "weather_street_since_cursor_componentwise": (
        weather.weather_street_since_cursor_componentwise,
        weather.WEATHER_STREET_SINCE_CURSOR_COMPONENTWISE_SQL,
    ),
    "weather_synoptic_since_cursor_componentwise": (
        weather.weather_synoptic_since_cursor_componentwise,
        weather.WEATHER_SYNOPTIC_SINCE_CURSOR_COMPONENTWISE_SQL,
    ),
    "satellite_rain_rate": (satellite.satellite_rain_rate, satellite.CLEANED_SATELLITE_RAIN_RATE_SQL),
    "satellite_rain_rate_hourly": (satellite.satellite_rain_rate_hourly, satellite.SATELLITE_RAIN_RATE_HOURLY_SQL),
    "satellite_since_cursor": (satellite.satellite_since_cursor, satellite.SATELLITE_SINCE_CURSOR_SQL),
    "satellite_since_cursor_componentwise": (
        satellite.satellite_since_cursor_componentwise,
        satellite.SATELLITE_SINCE_CURSOR_COMPONENTWISE_SQL,
    ),
    "satellite_cursor": (satellite.satellite_cursor, satellite.SATELLITE_CURSOR_SQL),
    "satellite_duplicate_scans": (satellite.satellite_duplicate_scans, satellite.SATELLITE_DUPLICATE_SCANS_SQL),
    "incidents_current": (incidents.incidents_current, incidents.INCIDENTS_CURRENT_SQL),
    "incidents_last_30_days": (incidents.incidents_last_30_days, incidents.INCIDENTS_LAST_30_DAYS_SQL),
    "incidents_daily_replay": (incidents.incidents_daily_replay, incidents.INCIDENTS_DAILY_REPLAY_SQL),
    "incidents_versions": (incidents.incidents_versions, incidents.INCIDENT_VERSIONS_SQL),
    "incidents_versions_last_30_days": (
        incidents.incidents_versions_last_30_days,
        incidents.INCIDENT_VERSIONS_LAST_30_DAYS_SQL,
    ),
    "incidents_local_start": (incidents.incidents_local_start, incidents.INCIDENT_LOCAL_START_SQL),
    "activities_current": (activities.activities_current, activities.ACTIVITIES_CURRENT_SQL),
    "activities_verbatim": (activities.activities_verbatim, activities.ACTIVITIES_VERBATIM_SQL),
    "activities_last_30_days": (activities.activities_last_30_days, activities.ACTIVITIES_LAST_30_DAYS_SQL),
    "incidents_versions_daily_replay": (incidents.incidents_versions_daily_replay, incidents.INCIDENT_VERSIONS_DAILY_REPLAY_SQL),
    "satellite_water_since_cursor": (satellite.satellite_water_since_cursor, satellite.SATELLITE_WATER_SINCE_CURSOR_SQL),
    "agency_response_times": (reports.agency_response_times, reports.AGENCY_RESPONSE_TIMES_SQL),
    "incident_agency_callouts": (reports.incident_agency_callouts, reports.INCIDENT_AGENCY_CALLOUTS_SQL),
    "station_outages": (reports.station_outages, reports.STATION_OUTAGES_SQL),
    "incident_rain": (situation.incident_rain, situation.INCIDENT_RAIN_SQL),
    "incident_cameras": (situation.incident_cameras, situation.INCIDENT_CAMERAS_SQL),
    "open_incidents": (situation.open_incidents, situation.OPEN_INCIDENTS_SQL),
    "rain_totals": (networks.rain_totals, networks.RAIN_TOTALS_SQL),
    "rain_events": (networks.rain_events, networks.RAIN_EVENTS_SQL),
    "rain_accumulation_check": (networks.rain_accumulation_check, networks.RAIN_ACCUMULATION_CHECK_SQL),
    "satellite_gauge_comparison": (satellite_gauges.satellite_gauge_comparison, satellite_gauges.SATELLITE_GAUGE_COMPARISON_SQL),
    "storm_tracks": (storms.storm_tracks, storms.STORM_TRACKS_SQL),
    "daily_bulletin": (overview.daily_bulletin, overview.DAILY_BULLETIN_SQL),
    "wind_intensity": (overview.wind_intensity, overview.WIND_INTENSITY_SQL),
    "stations_city_gauges": (registries.stations_city_gauges, registries.CITY_GAUGES_SQL),
    "stations_street_weather": (registries.stations_street_weather, registries.STREET_WEATHER_STATIONS_SQL),
    "procedures": (registries.procedures, registries.PROCEDURES_SQL),
    "procedures_unaccented": (registries.procedures_unaccented, registries.PROCEDURES_UNACCENTED_SQL),
    "procedure_agencies": (registries.procedure_agencies, registries.PROCEDURE_AGENCIES_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_dir, name, tables):
    query, sql = QUERIES[name]
    root = f"{data_dir}/{tables}"
    problem = mismatch(query(spark, root), sql, root)
    assert problem is None, problem
