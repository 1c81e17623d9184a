"""Descriptions of the curated tables and their columns.

Table descriptions are listed per job; column descriptions follow from the
column's name, since the same names carry the same meaning in every table. A
column without a description cannot be published.
"""

from __future__ import annotations

import re

TABLE_DOCS: dict[str, str] = {
    "rain_15min": "Rain accumulations per city gauge and reading time, one cleaned reading each, every 15 minutes.",
    "rain_5min": "Rain accumulations per city gauge and reading time from the 5-minute feed, 5 minutes to a month.",
    "rain_network2": "Rain accumulations per gauge of the second network, every 10 minutes.",
    "rain_state_network": "Rain accumulations per gauge of the state network, up to 30 days.",
    "rain_siren_network": "Rain accumulations per gauge of the siren network, every 15 minutes.",
    "weather_street": "Readings of the street weather stations, every 15 minutes.",
    "weather_synoptic": "Hourly readings of the synoptic weather stations.",
    "weather_synoptic_backfill": "Synoptic weather readings reloaded from a given date.",
    "weather_airfield": "Airfield weather reports.",
    "river_level": "Water height per river gauge and reading time, every 10 minutes.",
    "satellite_rain_rate": "Satellite rain rate per grid cell and scan time.",
    "satellite_water": "Satellite precipitable water per grid cell and scan time.",
    "satellite_infrared": "Satellite long-wave infrared brightness temperature per grid cell and scan time.",
    "satellite_rain_rate_hourly": "Satellite rain rate per grid cell and scan hour.",
    "satellite_water_hourly": "Satellite precipitable water per grid cell and scan hour.",
    "incidents_current": "Newest version of each incident handled by the operations centre.",
    "incidents_versions": "Every distinct version of every incident.",
    "activities_current": "Newest agency activity per incident, text without accents.",
    "activities_verbatim": "Newest agency activity per incident, text as delivered.",
    "stations_city_gauges": "Registry of the city's rain gauges.",
    "stations_street_weather": "Registry of the street weather stations.",
    "stations_network2": "Station list of the second rain network.",
    "stations_siren": "Station list of the siren network.",
    "stations_state_rain": "Station list of the state rain network.",
    "stations_state_river": "Station list of the state river network.",
    "stations_synoptic": "Registry of the synoptic weather stations.",
    "stations_airfield": "Registry of the airfield weather stations.",
    "wind_bands": "Wind intensity classes and their speed bounds.",
    "cameras": "Registry of street cameras.",
    "procedures": "Standard operating procedures of the operations centre.",
    "procedures_unaccented": "Standard operating procedures, titles without accents.",
    "procedure_agencies": "Agencies and their actions for each standard operating procedure.",
}

_COLUMN_DOCS: dict[str, str] = {
    "primary_key": "Row key built from the raw identifying texts.",
    "id_estacao": "Id of the station within its network.",
    "estacao": "Name the station goes by.",
    "data_medicao": "Reading time, local wall clock.",
    "horario": "Time of day of the reading, HH:MM:SS.",
    "data_particao": "Calendar date of the row; the table is stored by its month.",
    "latitude": "Degrees north of the equator; the city lies south, so below zero.",
    "longitude": "Degrees east of Greenwich; the city lies west, so below zero.",
    "id_evento": "Id of the incident, shared by all its versions and activities.",
    "id_pop": "Standard operating procedure id.",
    "pop": "Standard operating procedure title.",
    "sigla": "Agency acronym.",
    "descricao": "What happened or was done, in words.",
    "status": "How far the handling has come, for example open or closed.",
    "data_inicio": "Start instant.",
    "data_fim": "End instant.",
    "data_chegada": "Arrival instant of the agency.",
    "temperatura": "Air temperature, °C.",
    "temperatura_minima": "Lowest air temperature of the past hour, °C.",
    "temperatura_maxima": "Highest air temperature of the past hour, °C.",
    "temperatura_orvalho": "Dew point, °C.",
    "temperatura_orvalho_minimo": "Lowest dew point of the past hour, °C.",
    "temperatura_orvalho_maximo": "Highest dew point of the past hour, °C.",
    "sensacao_termica": "Apparent temperature, °C.",
    "pressao": "Air pressure at the station, hPa.",
    "pressao_minima": "Lowest air pressure of the past hour, hPa.",
    "pressao_maxima": "Highest air pressure of the past hour, hPa.",
    "umidade": "Relative humidity, whole percent.",
    "umidade_minima": "Lowest relative humidity of the past hour, percent.",
    "umidade_maxima": "Highest relative humidity of the past hour, percent.",
    "direcao_vento": "Direction the wind comes from, degrees clockwise from north.",
    "velocidade_vento": "Wind speed, in the unit the station reports.",
    "rajada_vento_max": "Strongest gust of the past hour, m/s.",
    "radiacao_global": "Global solar radiation of the past hour, kJ/m².",
    "condicoes_tempo": "Weather at the airfield in words, such as rain or haze.",
    "ceu": "Cloud cover over the airfield in words.",
    "teto": "Height of the lowest cloud layer that covers most of the sky, as reported.",
    "visibilidade": "Distance at which objects can be made out, as reported.",
    "altura_agua": "Height of the water above the gauge's zero, m.",
    "rrqpe": "Rain rate estimated from the satellite image, mm/h.",
    "tpw": "Water vapour in the whole air column, as mm of rain.",
    "cmi": "Brightness temperature of the long-wave infrared band, K; cold means high clouds.",
    "bairro": "Neighbourhood where the incident happened.",
    "prazo": "How soon the incident should be dealt with.",
    "gravidade": "How severe the incident is.",
    "tipo": "Kind of incident, planned or not.",
    "cota": "Height of the station above sea level, m.",
    "x": "Easting of the station on the city's map grid, m.",
    "y": "Northing of the station on the city's map grid, m.",
    "endereco": "Street address of the station.",
    "situacao": "Whether the station is in operation.",
    "data_inicio_operacao": "When the station began to measure.",
    "data_fim_operacao": "When the station stopped measuring; NULL while it runs.",
    "data_atualizacao": "When this registry entry was last changed.",
    "data_implantacao": "When the station was installed.",
    "tipo_estacao": "How the station measures and reports, for example automatically.",
    "regiao_hidrografica": "Hydrographic region that the station lies in.",
    "bacia": "River basin that the station lies in.",
    "reservatorio_monitorado": "River or reservoir whose level the station watches.",
    "altitude": "Height of the station above sea level, m.",
    "entidade_responsavel": "Organisation that runs the station.",
    "intensidade_vento": "Name of the wind class.",
    "velocidade_minima": "Wind speed from which the class applies.",
    "velocidade_maxima": "Wind speed up to which the class applies.",
    "id_camera": "Id of the camera.",
    "endereco_camera": "Street or crossing that the camera looks at.",
    "posicao_camera": "How and where the camera is mounted.",
    "pop_titulo": "Title of the standard operating procedure.",
    "orgao": "Full name of the agency.",
    "acao": "What the agency does under the procedure.",
    "month": "First day of the row's month, by which the table is stored.",
    "last_update": "Rank of the version within its incident (1 is the newest).",
}


def column_doc(name: str) -> str:
    """Description of a curated column, derived from its name."""
    if name in _COLUMN_DOCS:
        return _COLUMN_DOCS[name]
    m = re.fullmatch(r"acumulado_chuva_(.+)", name)
    if m:
        return f"Rain accumulated over the window '{m.group(1)}', in mm; NULL when negative or unreadable."
    raise KeyError(f"column {name} has no description")
