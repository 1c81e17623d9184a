"""Daily and monthly overviews of all stations: who reported, the day's extremes, and how hard the wind blew."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.columns import parse_instant, wall_clock
from civiclake.plans import rain, river, weather
from civiclake.plans.reports import CITY_ZONE, INSTANT_SQL, reading_tables
from civiclake.session import scratch_path, use_utc
from civiclake.sources.scan import read_feed

# Base-2 logarithm of a sketch's registers: estimates are within 1 % in two of three cases.
SKETCH_SIZE = 14
# Wind classes by the speed, in m/s, at which each begins.
WIND_CLASSES = {"Calmo": 0.0, "Brando": 1.5, "Médio": 4.0, "Vivo": 7.5, "Severo": 12.0}


def summarise_days(tables: dict[str, DataFrame]) -> DataFrame:
    """One mergeable summary per table and day: rows, and sketches of the stations and keys seen."""
    days = [
        table.where(F.col("data_particao").isNotNull())
        .groupBy(F.lit(name).alias("tabela"), F.col("data_particao").alias("dia"))
        .agg(
            F.count(F.lit(1)).alias("linhas"),
            F.hll_sketch_agg("id_estacao", SKETCH_SIZE).alias("estacoes"),
            F.hll_sketch_agg("primary_key", SKETCH_SIZE).alias("chaves"),
        )
        for name, table in tables.items()
    ]
    return functools.reduce(DataFrame.unionByName, days)


def stations_seen(spark: SparkSession, root: str) -> DataFrame:
    """About how many stations and readings each table received per day and month.

    The days are summarised and stored once. Months are merged from the stored
    days, as a later run would do with only the new days to read.
    """
    stored = scratch_path(spark, "days-seen")
    summarise_days(reading_tables(spark, root)).write.parquet(stored)
    days = spark.read.parquet(stored)

    def estimated(period: str, start: Column) -> DataFrame:
        merged = days.groupBy("tabela", start.alias("inicio")).agg(
            F.sum("linhas").alias("linhas"), F.hll_union_agg("estacoes").alias("estacoes"), F.hll_union_agg("chaves").alias("chaves")
        )
        counts = [F.hll_sketch_estimate(name).alias(name) for name in ("estacoes", "chaves")]
        return merged.select("tabela", F.lit(period).alias("periodo"), "inicio", "linhas", *counts)

    return estimated("dia", F.col("dia")).unionByName(estimated("mes", F.trunc("dia", "month")))


def daily_bulletin(spark: SparkSession, root: str) -> DataFrame:
    """One line per day: greatest 24-hour rain and where, river height, gust, heat, and incidents begun.

    Each table is reduced to its days before the four meet.
    """
    use_utc(spark)

    def counted(name: str) -> Column:
        return F.when((F.col(name) >= 0) & ~F.isnan(name), F.col(name))

    day = F.col("data_particao").alias("data")
    # The minimum of negative rain is the most rain; of stations with as much, it is the smallest id.
    wettest = F.min(F.when(counted("acumulado_chuva_24_h").isNotNull(), F.struct((-F.col("acumulado_chuva_24_h")).alias("dry"), F.col("id_estacao").isNull().alias("unnamed"), "id_estacao")))
    rained = rain.rain_15min(spark, root).groupBy(day).agg(wettest.alias("wettest"))
    rained = rained.select("data", (-F.col("wettest.dry")).alias("chuva_24h_mm"), "wettest.id_estacao")
    rivers = river.river_level(spark, root).groupBy(day).agg(F.max(counted("altura_agua")).alias("rio_m"))
    synoptic = weather.weather_synoptic(spark, root).groupBy(day).agg(
        F.max(counted("rajada_vento_max")).alias("rajada_ms"), F.max(counted("temperatura_maxima")).alias("temperatura_max")
    )
    begun = read_feed(spark, root, "incident_feed").groupBy("id_evento").agg(F.min(parse_instant("data_inicio")).alias("begin"))
    begun = begun.groupBy(wall_clock("begin", CITY_ZONE).cast("date").alias("data")).agg(F.count(F.lit(1)).alias("incidentes"))
    days = [table.where(F.col("data").isNotNull()) for table in (rained, rivers, synoptic, begun)]
    together = functools.reduce(lambda left, right: left.join(right, "data", "full"), days)
    return together.select(
        "data", (F.col("chuva_24h_mm") + 0.0).alias("chuva_24h_mm"), "id_estacao", "rio_m", "rajada_ms", "temperatura_max", F.coalesce("incidentes", F.lit(0).cast("long")).alias("incidentes")
    )


def wind_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Readings per station, month and wind class, of street and synoptic weather stations."""
    speed = F.col("velocidade_vento")
    name = functools.reduce(lambda found, item: found.when(speed >= item[1], item[0]), sorted(WIND_CLASSES.items(), key=lambda item: -item[1]), F)
    counts = [
        table.where((speed >= 0) & ~F.isnan(speed) & F.col("data_particao").isNotNull())
        .groupBy(F.lit(label).alias("tabela"), "id_estacao", F.trunc("data_particao", "month").alias("mes"), name.alias("intensidade_vento"))
        .agg(F.count(F.lit(1)).alias("leituras"))
        for label, table in (("weather_street", weather.weather_street(spark, root)), ("weather_synoptic", weather.weather_synoptic(spark, root)))
    ]
    return counts[0].unionByName(counts[1])


# DuckDB reference SQL over the raw feeds, used by the tests.
def _greatest(name: str) -> str:
    return f"max(CASE WHEN {name} >= 0 AND NOT isnan({name}) THEN {name} END)"


DAILY_BULLETIN_SQL = f"""
WITH rained AS (
  SELECT data_particao AS data, {_greatest("acumulado_chuva_24_h")} AS mm,
    min(id_estacao) FILTER (acumulado_chuva_24_h = top) AS id_estacao
  FROM (SELECT *, {_greatest("acumulado_chuva_24_h")} OVER (PARTITION BY data_particao) AS top FROM ({rain.CLEANED_RAIN_15MIN_SQL})) GROUP BY 1),
rivers AS (SELECT data_particao AS data, {_greatest("altura_agua")} AS m FROM ({river.CLEANED_RIVER_LEVEL_SQL}) GROUP BY 1),
synoptic AS (SELECT data_particao AS data, {_greatest("rajada_vento_max")} AS gust, {_greatest("temperatura_maxima")} AS heat FROM ({weather.CLEANED_WEATHER_SYNOPTIC_SQL}) GROUP BY 1),
begun AS (
  SELECT CAST(b AT TIME ZONE '{CITY_ZONE}' AS DATE) AS data, count(*) AS n
  FROM (SELECT min({INSTANT_SQL.format(c="data_inicio")}) AS b FROM incident_feed GROUP BY id_evento) GROUP BY 1)
SELECT data, mm AS chuva_24h_mm, id_estacao, m AS rio_m, gust AS rajada_ms, heat AS temperatura_max, coalesce(n, 0) AS incidentes
FROM rained FULL JOIN rivers USING (data) FULL JOIN synoptic USING (data) FULL JOIN begun USING (data) WHERE data IS NOT NULL
"""

WIND_INTENSITY_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS tabela, id_estacao, CAST(date_trunc('month', data_particao) AS DATE) AS mes,
  CASE WHEN velocidade_vento < 1.5 THEN 'Calmo' WHEN velocidade_vento < 4 THEN 'Brando' WHEN velocidade_vento < 7.5 THEN 'Médio'
    WHEN velocidade_vento < 12 THEN 'Vivo' ELSE 'Severo' END AS intensidade_vento, count(*) AS leituras
FROM ({sql}) WHERE velocidade_vento >= 0 AND NOT isnan(velocidade_vento) AND data_particao IS NOT NULL GROUP BY ALL"""
    for table, sql in (("weather_street", weather.CLEANED_WEATHER_STREET_SQL), ("weather_synoptic", weather.CLEANED_WEATHER_SYNOPTIC_SQL))
)
_SEEN = " UNION ALL ".join(
    f"SELECT '{name}' AS tabela, id_estacao, primary_key, data_particao FROM ({sql})"
    for name, sql in {
        "rain_15min": rain.CLEANED_RAIN_15MIN_SQL,
        "rain_5min": rain.CLEANED_RAIN_5MIN_SQL,
        "rain_network2": rain.CLEANED_RAIN_NETWORK2_SQL,
        "weather_street": weather.CLEANED_WEATHER_STREET_SQL,
        "weather_synoptic": weather.CLEANED_WEATHER_SYNOPTIC_SQL,
        "river_level": river.CLEANED_RIVER_LEVEL_SQL,
    }.items()
)
# Exact numbers, which the estimates come near.
STATIONS_SEEN_SQL = f"""
WITH seen AS (SELECT * FROM ({_SEEN}) WHERE data_particao IS NOT NULL)
SELECT tabela, 'dia' AS periodo, data_particao AS inicio, count(*) AS linhas, count(DISTINCT id_estacao) AS estacoes, count(DISTINCT primary_key) AS chaves
FROM seen GROUP BY ALL
UNION ALL SELECT tabela, 'mes', CAST(date_trunc('month', data_particao) AS DATE), count(*), count(DISTINCT id_estacao), count(DISTINCT primary_key)
FROM seen GROUP BY ALL
"""
