"""Explicit schemas of the raw staging feeds.

Payload columns are read as text exactly as delivered; only the delivery
partition columns are typed, and each feed family has its own partition
layout (integer year/month/day, text year/month/date, typed year/month/date
with or without an hour). Reading with an explicit schema keeps partition
discovery from turning ``01`` into an integer and makes every cleaning step
see the raw text.
"""

from __future__ import annotations

from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# Delivery partition layouts.
YMD_INT = [StructField("ano", IntegerType()), StructField("mes", IntegerType()), StructField("dia", IntegerType())]
YMD_TEXT = _text("ano", "mes", "dia")
YM_DATE_TEXT = _text("ano_particao", "mes_particao", "data_particao")
YM_DATE_TYPED = [
    StructField("ano_particao", IntegerType()),
    StructField("mes_particao", IntegerType()),
    StructField("data_particao", DateType()),
]
YM_DATE_HOUR = YM_DATE_TYPED + [StructField("hora", IntegerType())]
DATE_TEXT = _text("data_particao")

# The delivery partition layouts by name.
LAYOUTS: dict[str, list[StructField]] = {
    "year_month_day_int": YMD_INT,
    "year_month_day_text": YMD_TEXT,
    "year_month_date_text": YM_DATE_TEXT,
    "year_month_date_typed": YM_DATE_TYPED,
    "year_month_date_hour": YM_DATE_HOUR,
    "date_text": DATE_TEXT,
}

RAIN_15MIN_MEASURES = [
    "acumulado_chuva_15_min",
    "acumulado_chuva_1_h",
    "acumulado_chuva_4_h",
    "acumulado_chuva_24_h",
    "acumulado_chuva_96_h",
]
RAIN_5MIN_MEASURES = [
    f"acumulado_chuva_{w}"
    for w in ("5min", "10min", "15min", "30min", "1h", "2h", "3h", "4h", "6h", "12h", "24h", "96h", "mes")
]
RAIN_NETWORK2_MEASURES = [
    f"acumulado_chuva_{w}" for w in ("10_min", "1_h", "3_h", "6_h", "12_h", "24_h", "48_h", "72_h", "96_h")
]
RAIN_STATE_MEASURES = RAIN_15MIN_MEASURES + ["acumulado_chuva_30_d"]

STREET_WEATHER_MEASURES = [
    "temperatura",
    "pressao_atmosferica",
    "temperatura_orvalho",
    "umidade_ar",
    "direcao_vento",
    "velocidade_vento",
    "sensacao_termica",
]
SYNOPTIC_MEASURES = [
    "pressao",
    "pressao_minima",
    "pressao_maxima",
    "temperatura_orvalho",
    "temperatura_orvalho_minimo",
    "temperatura_orvalho_maximo",
    "umidade",
    "umidade_minima",
    "umidade_maxima",
    "temperatura",
    "temperatura_minima",
    "temperatura_maxima",
    "rajada_vento_max",
    "direcao_vento",
    "velocidade_vento",
    "radiacao_global",
    "acumulado_chuva_1_h",
]
SYNOPTIC_INTEGER_MEASURES = ["umidade", "umidade_minima", "umidade_maxima", "direcao_vento"]
AIRFIELD_COLUMNS = ["temperatura", "umidade", "condicoes_tempo", "ceu", "teto", "visibilidade"]

REGISTRY_COLUMNS = [
    "id_estacao",
    "estacao",
    "latitude",
    "longitude",
    "cota",
    "x",
    "y",
    "endereco",
    "situacao",
    "data_inicio_operacao",
    "data_fim_operacao",
    "data_atualizacao",
]

SCHEMAS: dict[str, StructType] = {
    "rain_gauge_feed": StructType(_text("id_estacao", "data_medicao", *RAIN_15MIN_MEASURES) + YMD_INT),
    "rain_siren_feed": StructType(_text("id_estacao", "data_medicao", *RAIN_15MIN_MEASURES) + YM_DATE_TYPED),
    "rain_fast_feed": StructType(_text("id_estacao", "data_medicao", *RAIN_5MIN_MEASURES) + YM_DATE_TEXT),
    "rain_network2_feed": StructType(_text("id_estacao", "data_medicao", *RAIN_NETWORK2_MEASURES) + YM_DATE_TEXT),
    "rain_state_feed": StructType(_text("id_estacao", "data_medicao", *RAIN_STATE_MEASURES) + YM_DATE_TEXT),
    "rain_partner_feed": StructType(
        _text("rede", "id_estacao", "latitude", "longitude", "data_medicao", *RAIN_STATE_MEASURES) + YM_DATE_TEXT
    ),
    "street_weather_feed": StructType(_text("id_estacao", "data_medicao", *STREET_WEATHER_MEASURES) + YM_DATE_TEXT),
    "weather_station_feed": StructType(_text("id_estacao", "data", "horario", *SYNOPTIC_MEASURES) + YMD_TEXT),
    "airfield_weather_feed": StructType(_text("id_estacao", "data_medicao", *AIRFIELD_COLUMNS) + YM_DATE_TEXT),
    "river_level_feed": StructType(_text("id_estacao", "data_medicao", "altura_agua") + YM_DATE_TEXT),
    "satellite_grid_feed": StructType(_text("horario", "latitude", "longitude", "rrqpe") + YM_DATE_HOUR),
    "incident_feed": StructType(
        _text(
            "id_evento",
            "id_pop",
            "pop",
            "bairro",
            "data_inicio",
            "data_fim",
            "prazo",
            "descricao",
            "gravidade",
            "latitude",
            "longitude",
            "status",
            "tipo",
            "created_at",
        )
        + DATE_TEXT
    ),
    "agency_activity_feed": StructType(
        _text("id_evento", "sigla", "data_chegada", "data_inicio", "data_fim", "descricao", "status", "created_at")
        + DATE_TEXT
    ),
    "satellite_water_feed": StructType(_text("horario", "latitude", "longitude", "tpw") + YM_DATE_HOUR),
    "satellite_infrared_feed": StructType(_text("horario", "latitude", "longitude", "cmi") + YM_DATE_HOUR),
    "rain_station_registry": StructType(_text(*REGISTRY_COLUMNS)),
    "network2_station_registry": StructType(_text("id_estacao", "estacao", "latitude", "longitude")),
    "siren_station_registry": StructType(_text("id_estacao", "estacao", "latitude", "longitude")),
    "state_rain_station_registry": StructType(
        _text(
            "id_estacao",
            "estacao",
            "tipo_estacao",
            "regiao_hidrografica",
            "bacia",
            "latitude",
            "longitude",
            "altitude",
            "data_implantacao",
        )
    ),
    "state_river_station_registry": StructType(
        _text(
            "id_estacao",
            "estacao",
            "tipo_estacao",
            "reservatorio_monitorado",
            "regiao_hidrografica",
            "bacia",
            "latitude",
            "longitude",
            "altitude",
            "data_implantacao",
        )
    ),
    "synoptic_station_registry": StructType(
        _text(
            "id_estacao",
            "estacao",
            "latitude",
            "longitude",
            "situacao",
            "tipo_estacao",
            "entidade_responsavel",
            "data_inicio_operacao",
            "data_fim_operacao",
            "data_atualizacao",
        )
    ),
    "airfield_station_registry": StructType(
        _text("id_estacao", "estacao", "latitude", "longitude", "altitude", "data_atualizacao")
    ),
    "wind_band_table": StructType(
        _text("intensidade_vento", "velocidade_minima", "velocidade_maxima", "data_atualizacao")
    ),
    "camera_registry": StructType(
        _text("id_camera", "endereco_camera", "latitude", "longitude", "posicao_camera")
    ),
    "procedure_catalog": StructType(_text("id_pop", "pop_titulo")),
    "procedure_agency": StructType(_text("id_pop", "sigla", "orgao", "acao")),
}
