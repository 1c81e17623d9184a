"""Full rebuilds of the small registry tables: stations, wind bands, cameras, procedures.

Each rebuild types the registry's text columns in one projection,
de-duplicates where the registry is known to repeat rows, and replaces the
stored table whole through ``civiclake.sources.store.full_refresh`` (which
materialises first, so a failing strict conversion writes nothing). The
registries are small, so an id ordering (a range-partitioned sort) costs
nothing; the rebuild job sorts the rows it stores, while a query returns them
in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civiclake.functions.columns import (
    parse_date,
    parse_decimal,
    strip_accents,
)
from civiclake.operators.clean import conform_lenient, filter_ids, strict
from civiclake.operators.dedupe import distinct_rows
from civiclake.operators.ordering import check_integer_ids
from civiclake.session import use_utc
from civiclake.sources.scan import read_feed

# Street weather stations registered among the city's rain gauges.
STREET_WEATHER_STATION_IDS = ["1", "11", "16", "19", "20", "22", "28", "32"]


def _dbl(c: str):
    return parse_decimal(c, allow_nan=False).alias(c)


CITY_GAUGE_COLUMNS = {
    "id_estacao": "string",
    "estacao": "string",
    "latitude": "double",
    "longitude": "double",
    "cota": "double",
    "x": "double",
    "y": "double",
    "endereco": "string",
    "situacao": "string",
    "data_inicio_operacao": "timestamp_ntz",
    "data_fim_operacao": "timestamp_ntz",
    "data_atualizacao": "timestamp_ntz",
}


def clean_city_gauges(registry: DataFrame) -> DataFrame:
    """Rain gauge registry typed and de-duplicated; fails on a non-integer id."""
    return check_integer_ids(distinct_rows(conform_lenient(registry, CITY_GAUGE_COLUMNS)), "id_estacao")


def clean_street_weather_stations(registry: DataFrame) -> DataFrame:
    """The eight street weather stations, matched on exact id text."""
    return clean_city_gauges(filter_ids(registry, "id_estacao", STREET_WEATHER_STATION_IDS))


def clean_station_positions(registry: DataFrame) -> DataFrame:
    """Id, name and position, de-duplicated (second network and sirens)."""
    return distinct_rows(registry.select("id_estacao", "estacao", _dbl("latitude"), _dbl("longitude")))


def _strict_double(c: str):
    return strict(parse_decimal(c), c, c).alias(c)


def _strict_date(c: str):
    return strict(parse_date(c), c, c).alias(c)


def clean_state_rain_stations(registry: DataFrame) -> DataFrame:
    """State rain network stations; strict conversions, repeated rows kept."""
    return check_integer_ids(
        registry.select(
            "id_estacao",
            "estacao",
            "tipo_estacao",
            "regiao_hidrografica",
            "bacia",
            _strict_double("latitude"),
            _strict_double("longitude"),
            "altitude",
            _strict_date("data_implantacao"),
        ),
        "id_estacao",
    )


def clean_state_river_stations(registry: DataFrame) -> DataFrame:
    """State river network stations with monitored water body; strict, repeats kept."""
    return check_integer_ids(
        registry.select(
            "id_estacao",
            "estacao",
            "tipo_estacao",
            "reservatorio_monitorado",
            "regiao_hidrografica",
            "bacia",
            _strict_double("latitude"),
            _strict_double("longitude"),
            "altitude",
            _strict_date("data_implantacao"),
        ),
        "id_estacao",
    )


def clean_synoptic_stations(registry: DataFrame) -> DataFrame:
    """Synoptic station registry; dates only from whole ``YYYY-MM-DD`` text."""
    return distinct_rows(
        registry.select(
            "id_estacao",
            "estacao",
            _dbl("latitude"),
            _dbl("longitude"),
            "situacao",
            "tipo_estacao",
            "entidade_responsavel",
            *[parse_date(c).alias(c) for c in ("data_inicio_operacao", "data_fim_operacao", "data_atualizacao")],
        )
    )


def clean_airfield_stations(registry: DataFrame) -> DataFrame:
    """Airfield station registry with numeric altitude."""
    return distinct_rows(
        registry.select(
            "id_estacao",
            "estacao",
            _dbl("latitude"),
            _dbl("longitude"),
            _dbl("altitude"),
            parse_date("data_atualizacao").alias("data_atualizacao"),
        )
    )


def clean_wind_bands(bands: DataFrame) -> DataFrame:
    """Wind intensity classes with their speed bounds."""
    return distinct_rows(
        bands.select(
            "intensidade_vento",
            _dbl("velocidade_minima"),
            _dbl("velocidade_maxima"),
            parse_date("data_atualizacao").alias("data_atualizacao"),
        )
    )


def clean_cameras(cameras: DataFrame) -> DataFrame:
    """Street camera registry; every row kept."""
    return cameras.select("id_camera", "endereco_camera", _dbl("latitude"), _dbl("longitude"), "posicao_camera")


def clean_procedures(catalog: DataFrame) -> DataFrame:
    """Procedure catalogue copied as is; fails on a non-integer id."""
    return check_integer_ids(catalog.select("id_pop", "pop_titulo"), "id_pop")


def clean_procedures_unaccented(catalog: DataFrame) -> DataFrame:
    """Procedure titles without accents; fails on a non-integer id."""
    return check_integer_ids(catalog.select("id_pop", strip_accents("pop_titulo").alias("pop_titulo")), "id_pop")


def clean_procedure_agencies(table: DataFrame) -> DataFrame:
    """Agencies and actions per procedure, copied as is."""
    return table.select("id_pop", "sigla", "orgao", "acao")


# ---------------------------------------------------------------- queries


def stations_city_gauges(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild of the rain gauge registry."""
    use_utc(spark)
    return clean_city_gauges(read_feed(spark, root, "rain_station_registry"))


def stations_street_weather(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild of the eight street weather stations' registry."""
    use_utc(spark)
    return clean_street_weather_stations(read_feed(spark, root, "rain_station_registry"))


def procedures(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild of the procedure catalogue."""
    return clean_procedures(read_feed(spark, root, "procedure_catalog"))


def procedures_unaccented(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild of the procedure catalogue without accents."""
    return clean_procedures_unaccented(read_feed(spark, root, "procedure_catalog"))


def procedure_agencies(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild of the procedure-to-agency table."""
    return clean_procedure_agencies(read_feed(spark, root, "procedure_agency"))


_DT = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') "
    "WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(TRY_CAST({c} AS DATE) AS TIMESTAMP) END"
)
_DBL = "CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN (CAST({c} AS DOUBLE) + 0.0) END"

CITY_GAUGES_SQL = f"""
SELECT DISTINCT id_estacao, estacao, {", ".join(_DBL.format(c=c) + " AS " + c for c in ("latitude", "longitude", "cota", "x", "y"))},
  endereco, situacao, {", ".join(_DT.format(c=c) + " AS " + c for c in ("data_inicio_operacao", "data_fim_operacao", "data_atualizacao"))}
FROM rain_station_registry
"""
STREET_WEATHER_STATIONS_SQL = CITY_GAUGES_SQL.replace(
    "FROM rain_station_registry",
    "FROM rain_station_registry WHERE id_estacao IN (" + ", ".join(f"'{i}'" for i in STREET_WEATHER_STATION_IDS) + ")",
)
PROCEDURES_SQL = "SELECT id_pop, pop_titulo FROM procedure_catalog"
PROCEDURE_AGENCIES_SQL = "SELECT id_pop, sigla, orgao, acao FROM procedure_agency"
PROCEDURES_UNACCENTED_SQL = "SELECT id_pop, strip_accents(pop_titulo) AS pop_titulo FROM procedure_catalog"

