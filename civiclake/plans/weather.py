"""Weather station jobs: typed, de-duplicated readings.

Three feeds: street stations (15 minutes, one datetime column), synoptic
stations (hourly, date and time in separate columns) and airfield reports.
Each job is one projection that types every column, followed by a
whole-row ``distinct``: rows whose typed values agree merge, while a
conflicting re-delivery of the same station and time stays as a second row
under the same key. Negative values and sentinels are kept as measured.
Keys are built from the raw, uncleaned id and time text in the same
projection, so ``1.0`` and ``1`` give different keys even though both ids
clean to ``1``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.columns import (
    concat_key,
    parse_date,
    parse_date_prefix,
    parse_decimal,
    parse_local_datetime,
    parse_rounded,
    parse_time_of_day,
    strip_id_suffix,
)
from civiclake.operators.dedupe import distinct_rows
from civiclake.operators.incremental import after_event_time, backfill_from, since_cursor_date, since_cursor_ymd
from civiclake.operators.ordering import days_together
from civiclake.session import use_utc
from civiclake.sources.scan import read_feed
from civiclake.sources.schemas import SYNOPTIC_INTEGER_MEASURES, SYNOPTIC_MEASURES


def type_weather_street(feed: DataFrame) -> DataFrame:
    """Street stations: seven measures, humidity and wind direction as integers; repeats stay."""
    return feed.select(
        strip_id_suffix("id_estacao").alias("id_estacao"),
        parse_local_datetime("data_medicao").alias("data_medicao"),
        parse_decimal("temperatura").alias("temperatura"),
        parse_decimal("pressao_atmosferica").alias("pressao"),
        parse_decimal("temperatura_orvalho").alias("temperatura_orvalho"),
        parse_rounded("umidade_ar").alias("umidade"),
        parse_rounded("direcao_vento").alias("direcao_vento"),
        parse_decimal("velocidade_vento").alias("velocidade_vento"),
        parse_decimal("sensacao_termica").alias("sensacao_termica"),
        parse_date_prefix("data_medicao").alias("data_particao"),
        concat_key("id_estacao", "data_medicao").alias("primary_key"),
    )


def clean_weather_street(feed: DataFrame, by_day: bool = False) -> DataFrame:
    """Typed readings of the street stations, equal ones once."""
    return distinct_rows(days_together(type_weather_street(feed), by_day))


def synoptic_reading_time(feed: DataFrame):
    """Reading time of a synoptic row: its date and time text joined and parsed."""
    return parse_local_datetime(F.concat(F.col("data"), F.lit(" "), F.col("horario")))


def clean_weather_synoptic(feed: DataFrame, by_day: bool = False) -> DataFrame:
    """Synoptic stations: 17 measures, four of them integers; separate date and time."""
    measures = [
        (parse_rounded(m) if m in SYNOPTIC_INTEGER_MEASURES else parse_decimal(m)).alias(m) for m in SYNOPTIC_MEASURES
    ]
    typed = feed.select(
        F.concat(F.col("id_estacao"), F.lit("_"), F.col("data"), F.lit(" "), F.col("horario")).alias("primary_key"),
        strip_id_suffix("id_estacao").alias("id_estacao"),
        *measures,
        parse_time_of_day("horario").alias("horario"),
        parse_date("data").alias("data_particao"),
    )
    return distinct_rows(days_together(typed, by_day))


def clean_weather_airfield(feed: DataFrame, by_day: bool = False) -> DataFrame:
    """Airfield reports: integer temperature and humidity, four conditions as text."""
    typed = feed.select(
        F.col("id_estacao"),
        parse_local_datetime("data_medicao").alias("data_medicao"),
        parse_rounded("temperatura").alias("temperatura"),
        parse_rounded("umidade").alias("umidade"),
        "condicoes_tempo",
        "ceu",
        "teto",
        "visibilidade",
        parse_date_prefix("data_medicao").alias("data_particao"),
        concat_key("id_estacao", "data_medicao").alias("primary_key"),
    )
    return distinct_rows(days_together(typed, by_day))


# ---------------------------------------------------------------- queries


def weather_street(spark: SparkSession, root: str) -> DataFrame:
    """First load of the street weather table."""
    use_utc(spark)
    return clean_weather_street(read_feed(spark, root, "street_weather_feed"))


def weather_synoptic(spark: SparkSession, root: str) -> DataFrame:
    """First load of the synoptic weather table."""
    use_utc(spark)
    return clean_weather_synoptic(read_feed(spark, root, "weather_station_feed"))


def weather_street_since_cursor(
    spark: SparkSession, root: str, cursor: dt.datetime = dt.datetime(2024, 3, 31, 18)
) -> DataFrame:
    """One incremental street run: deliveries since the cursor date, readings after its midnight."""
    use_utc(spark)
    day = cursor.date()
    feed = since_cursor_date(read_feed(spark, root, "street_weather_feed"), day)
    feed = after_event_time(feed, parse_local_datetime("data_medicao"), day)
    return clean_weather_street(feed)


def weather_synoptic_since_cursor(
    spark: SparkSession, root: str, cursor: dt.datetime = dt.datetime(2024, 3, 31, 18)
) -> DataFrame:
    """One incremental synoptic run: deliveries since the cursor date, readings after its midnight."""
    use_utc(spark)
    day = cursor.date()
    feed = since_cursor_ymd(read_feed(spark, root, "weather_station_feed"), day, text_parts=True)
    feed = after_event_time(feed, synoptic_reading_time(feed), day)
    return clean_weather_synoptic(feed)


def weather_street_since_cursor_componentwise(
    spark: SparkSession, root: str, cursor: dt.datetime = dt.datetime(2024, 3, 31, 18)
) -> DataFrame:
    """Street run under the legacy load rule: partitions compared part by part as text."""
    use_utc(spark)
    day = cursor.date()
    feed = since_cursor_date(read_feed(spark, root, "street_weather_feed"), day, componentwise=True)
    feed = after_event_time(feed, parse_local_datetime("data_medicao"), day)
    return clean_weather_street(feed)


def weather_synoptic_since_cursor_componentwise(
    spark: SparkSession, root: str, cursor: dt.datetime = dt.datetime(2024, 3, 31, 18)
) -> DataFrame:
    """Synoptic run under the legacy load rule: unpadded year, month and day texts compared as text."""
    use_utc(spark)
    day = cursor.date()
    feed = since_cursor_ymd(read_feed(spark, root, "weather_station_feed"), day, componentwise=True, text_parts=True)
    feed = after_event_time(feed, synoptic_reading_time(feed), day)
    return clean_weather_synoptic(feed)


def weather_synoptic_backfill(spark: SparkSession, root: str, run_date: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """Synoptic history reloaded from ``run_date`` on, with no cursor involved."""
    use_utc(spark)
    feed = read_feed(spark, root, "weather_station_feed")
    return clean_weather_synoptic(backfill_from(feed, run_date))


# DuckDB reference SQL over the raw feed, used by the tests.
_DEC = "CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN (CAST({c} AS DOUBLE) + 0.0) WHEN lower({c}) = 'nan' THEN 'NaN'::DOUBLE END"
_RND = "CASE WHEN isnan({d}) THEN NULL ELSE TRY_CAST(round({d}) AS BIGINT) END"
_TS = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
_DATE10 = "CASE WHEN regexp_full_match(substr({c}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(substr({c}, 1, 10) AS DATE) END"


def _d(c: str) -> str:
    return _DEC.format(c=c)


def _r(c: str) -> str:
    return _RND.format(d=_d(c))


CLEANED_WEATHER_STREET_SQL = f"""
SELECT DISTINCT
  regexp_replace(id_estacao, '\\.0$', '') AS id_estacao,
  {_TS.format(c="data_medicao")} AS data_medicao,
  {_d("temperatura")} AS temperatura,
  {_d("pressao_atmosferica")} AS pressao,
  {_d("temperatura_orvalho")} AS temperatura_orvalho,
  {_r("umidade_ar")} AS umidade,
  {_r("direcao_vento")} AS direcao_vento,
  {_d("velocidade_vento")} AS velocidade_vento,
  {_d("sensacao_termica")} AS sensacao_termica,
  {_DATE10.format(c="data_medicao")} AS data_particao,
  id_estacao || '_' || data_medicao AS primary_key
FROM street_weather_feed
"""

CLEANED_WEATHER_SYNOPTIC_SQL = f"""
SELECT DISTINCT
  id_estacao || '_' || data || ' ' || horario AS primary_key,
  regexp_replace(id_estacao, '\\.0$', '') AS id_estacao,
  {", ".join((_r(m) if m in SYNOPTIC_INTEGER_MEASURES else _d(m)) + " AS " + m for m in SYNOPTIC_MEASURES)},
  CASE WHEN regexp_full_match(horario, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN horario END AS horario,
  CASE WHEN regexp_full_match(data, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(data AS DATE) END AS data_particao
FROM weather_station_feed
"""

WEATHER_SYNOPTIC_BACKFILL_SQL = CLEANED_WEATHER_SYNOPTIC_SQL.replace(
    "FROM weather_station_feed",
    "FROM weather_station_feed WHERE make_date(CAST(ano AS INT), CAST(mes AS INT), CAST(dia AS INT)) >= DATE '2024-06-01'",
)

WEATHER_STREET_SINCE_CURSOR_SQL = CLEANED_WEATHER_STREET_SQL.replace(
    "FROM street_weather_feed",
    "FROM street_weather_feed WHERE TRY_CAST(data_particao AS DATE) >= DATE '2024-03-31' "
    f"AND {_TS.format(c='data_medicao')} > TIMESTAMP '2024-03-31 00:00:00'",
)
WEATHER_SYNOPTIC_SINCE_CURSOR_SQL = CLEANED_WEATHER_SYNOPTIC_SQL.replace(
    "FROM weather_station_feed",
    "FROM weather_station_feed WHERE make_date(CAST(ano AS INT), CAST(mes AS INT), CAST(dia AS INT)) >= DATE '2024-03-31' "
    "AND " + _TS.format(c="data || ' ' || horario") + " > TIMESTAMP '2024-03-31 00:00:00'",
)
WEATHER_STREET_SINCE_CURSOR_COMPONENTWISE_SQL = CLEANED_WEATHER_STREET_SQL.replace(
    "FROM street_weather_feed",
    "FROM street_weather_feed WHERE ano_particao >= '2024' AND mes_particao >= '3' AND data_particao >= '2024-03-31' "
    f"AND {_TS.format(c='data_medicao')} > TIMESTAMP '2024-03-31 00:00:00'",
)
WEATHER_SYNOPTIC_SINCE_CURSOR_COMPONENTWISE_SQL = CLEANED_WEATHER_SYNOPTIC_SQL.replace(
    "FROM weather_station_feed",
    "FROM weather_station_feed WHERE ano >= '2024' AND mes >= '3' AND dia >= '31' "
    "AND " + _TS.format(c="data || ' ' || horario") + " > TIMESTAMP '2024-03-31 00:00:00'",
)
